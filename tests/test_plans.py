"""Physical plan properties: pushdown, pruning, partial aggregation, no Python UDFs."""

import pytest

from vitrine import jobs
from vitrine.plans import sales
from vitrine.shop import Shop
from vitrine.sources.tables import Lakehouse


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_filter_reaches_the_silver_scan(spark, small_root, tmp_path):
    lake = Lakehouse(spark, str(tmp_path))
    fact = lake.replace(Shop(spark, small_root).fact, "silver", "fact_pedido")
    assert "mes_pedido" not in fact.columns
    plan = _plan(sales.daily_sales(fact))
    assert "PushedFilters: [IsNotNull(data_pedido), GreaterThanOrEqual(data_pedido" in plan


def test_fold_prunes_columns_and_aggregates_map_side(spark, small_root):
    plan = _plan(jobs.daily_sales(spark, small_root))
    scan = [line for line in plan.splitlines() if "pedidos.parquet" in line][0]
    assert "endereco_entrega" not in scan and "replicated_at" not in scan
    assert "partial_max_by" in plan


@pytest.mark.parametrize("name", ["rfv_segments", "executive_kpis", "sales_by_region",
                                  "delivery_by_state", "reconcile_orders", "check_constraints",
                                  "approx_daily_customers", "generate_customers"])
def test_no_python_in_the_plan(spark, small_root, name):
    plan = _plan(getattr(jobs, name)(spark, small_root))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_dimension_join_after_pre_aggregation(spark, small_root):
    plan = _plan(jobs.sales_by_region(spark, small_root))
    # The fact is aggregated per customer before it meets the customer dimension.
    join_at = plan.find("Join")
    assert "HashAggregate(keys=[id_cliente" in plan[join_at:]


def test_queries_over_published_silver_prune_dates(spark, small_root, tmp_path):
    from vitrine.plans.refresh import layer_refresh
    from vitrine.shop import SilverShop
    layer_refresh(spark, small_root, str(tmp_path)).collect()
    silver = SilverShop(spark, str(tmp_path))
    raw = Shop(spark, small_root)
    daily = sales.daily_sales(silver.fact)
    assert "PartitionFilters: [isnotnull(mes_pedido" in _plan(daily)
    assert sorted(daily.collect()) == sorted(sales.daily_sales(raw.fact).collect())
    assert silver.fact.drop("mes_pedido").columns == raw.fact.columns


def test_code_labels_never_shuffle_the_fact(spark, small_root):
    """Even with size-based broadcasting switched off, code tables stay broadcast."""
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(Shop(spark, small_root).fact)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    for column in ("id_canalvenda", "id_status", "id_entregue"):
        assert f"hashpartitioning({column}" not in plan
    assert plan.count("BroadcastHashJoin") == 3
