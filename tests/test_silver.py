"""Current state and the silver star schema against reference SQL."""

import pytest
from pyspark.sql import functions as F

from vitrine import jobs
from vitrine.plans import silver
from vitrine.shop import Shop

CASES = [
    ("current_orders", silver.CURRENT_ORDERS_SQL),
    ("current_customers", silver.CURRENT_CUSTOMERS_SQL),
    ("current_products", silver.CURRENT_PRODUCTS_SQL),
    ("current_lines", silver.CURRENT_LINES_SQL),
    ("fact", silver.FACT_ORDER_SQL),
    ("customers", silver.DIM_CUSTOMER_SQL),
    ("products", silver.DIM_PRODUCT_SQL),
]


@pytest.mark.parametrize("attr,sql", CASES)
@pytest.mark.parametrize("root_name", ["small_root", "odd_root"])
def test_frames_match_reference(spark, oracle, request, attr, sql, root_name):
    root = request.getfixturevalue(root_name)
    df = getattr(Shop(spark, root), attr)
    oracle(df, sql, root)


def test_current_orders_one_row_per_id(spark, odd_root):
    shop = Shop(spark, odd_root)
    ids = shop.raw.pedidos.select("id").distinct().count()
    assert shop.current_orders.count() == ids


def test_silver_orders_drop_negative_totals_only(spark, small_root):
    orders = Shop(spark, small_root).current_orders.where("id <= 3").withColumn(
        "total", F.when(F.col("id") == 1, F.lit(-0.01)).when(F.col("id") == 2, F.lit(0.0)).otherwise(5.0))
    kept = silver.silver_orders(orders.withColumn("ingestion_ts_utc", F.current_timestamp())).collect()
    assert sorted((r.id, str(r.total)) for r in kept) == [(2, "0.00"), (3, "5.00")]


def test_fact_job_writes_and_reads_back(spark, small_root, oracle):
    df = jobs.fact_order(spark, small_root)
    oracle(df, silver.FACT_ORDER_SQL, small_root)
