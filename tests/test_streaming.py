"""Incremental jobs: bronze ingest, change-stream merges and the layer refresh.

Each test builds its own raw folder by splitting a raw table, in arrival
order, into several files that "arrive" across runs.
"""

import os
import shutil
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from vitrine.model import RAW_SCHEMAS, RAW_TABLES
from vitrine.operators.cdc import current_orders
from vitrine.plans import gold
from vitrine.plans.refresh import layer_refresh
from vitrine.sources.raw import read_raw
from vitrine.streaming import bronze, changes


def _split(src_root, dst_root, table, parts):
    """Write ``table`` as ``parts`` files in arrival order; return their paths (not yet placed)."""
    staging = tempfile.mkdtemp(prefix="arrivals-", dir=dst_root)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    paths = []
    for k in range(parts):
        path = os.path.join(staging, f"part-{k:03d}.parquet")
        con.execute(f"""COPY (SELECT * EXCLUDE (bucket) FROM (
            SELECT *, ntile({parts}) OVER (ORDER BY replicated_at, change_seq, id) AS bucket
            FROM read_parquet('{src_root}/{table}.parquet')) WHERE bucket = {k + 1})
            TO '{path}' (FORMAT parquet)""")
        paths.append(path)
    return paths


def _raw_root(src_root, split_table="pedidos", parts=4):
    root = tempfile.mkdtemp(prefix="raw-")
    for table in RAW_TABLES:
        if table != split_table:
            shutil.copy(f"{src_root}/{table}.parquet", f"{root}/{table}.parquet")
    os.makedirs(f"{root}/{split_table}.parquet")
    return root, _split(src_root, root, split_table, parts)


def _arrive(root, table, path):
    shutil.copy(path, f"{root}/{table}.parquet/{os.path.basename(path)}")


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture
def work(spark):
    return tempfile.mkdtemp(prefix="lake-")


def test_bronze_ingest_is_incremental_and_exactly_once(spark, odd_root, work):
    root, parts = _raw_root(odd_root)
    for p in parts[:2]:
        _arrive(root, "pedidos", p)
    args = (spark, root, "pedidos", f"{work}/bronze", f"{work}/ckpt")
    first = bronze.bronze_ingest(*args).count()
    assert first == read_raw(spark, root, "pedidos").count()
    for p in parts[2:]:
        _arrive(root, "pedidos", p)
    after = bronze.bronze_ingest(*args)
    raw = read_raw(spark, root, "pedidos")
    _same(after.drop("ingestion_ts_utc"), raw)
    assert after.where(F.col("ingestion_ts_utc").isNull()).count() == 0
    again = bronze.bronze_ingest(*args)
    assert again.count() == raw.count()
    props = {r.key: r.value for r in spark.sql(
        f"SHOW TBLPROPERTIES {bronze.bronze_database(f'{work}/bronze')}.pedidos").collect()}
    assert props.get("quality") == "bronze"


def test_bronze_ingest_leaves_other_tables_alone(spark, small_root, work):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS bronze LOCATION '{work}/other'")
    spark.sql("CREATE TABLE bronze.pedidos USING parquet AS SELECT 1 AS mine")
    try:
        bronze.bronze_ingest(spark, small_root, "pedidos", f"{work}/bronze", f"{work}/ckpt")
        with pytest.raises(ValueError, match="another table"):
            bronze.bronze_ingest(spark, small_root, "pedidos", f"{work}/b", f"{work}/c", database="bronze")
        assert [r.mine for r in spark.table("bronze.pedidos").collect()] == [1]
    finally:
        spark.sql("DROP DATABASE bronze CASCADE")


def test_change_streams_over_an_empty_table_are_empty(spark, work):
    folder = f"{work}/raw/pedidos.parquet"
    spark.createDataFrame([], RAW_SCHEMAS["pedidos"]).write.parquet(folder)
    orders = changes.order_changes_stream_merge(spark, f"{work}/raw", f"{work}/lake", f"{work}/c1")
    assert orders.count() == 0 and "id_cliente" in orders.columns
    revenue = changes.streaming_monthly_revenue(spark, f"{work}/raw", f"{work}/lake", f"{work}/c2")
    assert revenue.columns == ["mes", "qtd_pedidos", "receita_total", "ticket_medio"] and revenue.count() == 0


def test_bronze_refresh_matches_reference(spark, small_root, work, oracle):
    oracle(bronze.bronze_refresh(spark, small_root, f"{work}/bronze", f"{work}/ckpt"),
           bronze.BRONZE_REFRESH_SQL, small_root)


def test_bronze_refresh_counts(spark, small_root, work):
    out = {r.table_name: r.rows for r in
           bronze.bronze_refresh(spark, small_root, f"{work}/bronze", f"{work}/ckpt").collect()}
    for table in RAW_TABLES:
        assert out[table] == read_raw(spark, small_root, table).count()
    again = {r.table_name: r.rows for r in
             bronze.bronze_refresh(spark, small_root, f"{work}/bronze", f"{work}/ckpt").collect()}
    assert again == out


def test_stream_merge_equals_batch_fold_across_restarts(spark, odd_root, work):
    root, parts = _raw_root(odd_root, parts=5)
    for p in parts[:2]:
        _arrive(root, "pedidos", p)
    changes.order_changes_stream_merge(spark, root, work, f"{work}/ckpt", max_files_per_trigger=1)
    for p in parts[2:]:
        _arrive(root, "pedidos", p)
    got = changes.order_changes_stream_merge(spark, root, work, f"{work}/ckpt",
                                             max_files_per_trigger=1)
    _same(got, current_orders(read_raw(spark, root, "pedidos")))


def test_replayed_batch_leaves_snapshot_unchanged(spark, small_root, work):
    from vitrine.sources.tables import Lakehouse
    lake = Lakehouse(spark, work)
    batch = read_raw(spark, small_root, "pedidos")
    changes.apply_order_batch(lake, batch, 0)
    changes.apply_order_batch(lake, batch, 1)
    first = lake.read("current", "pedidos")
    changes.apply_order_batch(lake, batch, 1)
    _same(lake.read("current", "pedidos"), first)


def test_streaming_revenue_equals_batch_gold(spark, odd_root, work):
    root, parts = _raw_root(odd_root, parts=6)
    for p in parts[:3]:
        _arrive(root, "pedidos", p)
    changes.streaming_monthly_revenue(spark, root, work, f"{work}/ckpt", max_files_per_trigger=2)
    for p in parts[3:]:
        _arrive(root, "pedidos", p)
    got = changes.streaming_monthly_revenue(spark, root, work, f"{work}/ckpt",
                                            max_files_per_trigger=1)
    want = gold.monthly_revenue(current_orders(read_raw(spark, root, "pedidos"))
                                .where(F.col("total") >= 0))
    _same(got.drop("ticket_medio"), want.drop("ticket_medio"))
    tickets = {r.mes: r.ticket_medio for r in got.collect()}
    for r in want.collect():
        assert tickets[r.mes] == pytest.approx(r.ticket_medio, rel=1e-12)


def test_layer_refresh_rerun_and_new_arrivals(spark, small_root, work):
    root, parts = _raw_root(small_root, parts=3)
    for p in parts[:2]:
        _arrive(root, "pedidos", p)
    first = layer_refresh(spark, root, work).collect()
    assert layer_refresh(spark, root, work).collect() == first
    _arrive(root, "pedidos", parts[2])
    incremental = layer_refresh(spark, root, work)
    scratch = layer_refresh(spark, root, tempfile.mkdtemp(prefix="lake-"))
    _same(incremental.drop("ticket_medio"), scratch.drop("ticket_medio"))
    direct = gold.monthly_revenue(current_orders(read_raw(spark, root, "pedidos"))
                                  .where(F.col("total") >= 0))
    _same(incremental.drop("ticket_medio"), direct.drop("ticket_medio"))


def test_batch_rewrites_only_touched_id_ranges(spark, small_root, work):
    from vitrine.sources.tables import Lakehouse
    lake = Lakehouse(spark, work)
    raw = read_raw(spark, small_root, "pedidos")
    changes.apply_order_batch(lake, raw, 0, width=100)
    before = dict(enumerate(lake.current_version("current", "pedidos")[1]))
    late = raw.where(F.col("id") < 50)
    changes.apply_order_batch(lake, late, 1, width=100)
    after = lake.current_version("current", "pedidos")[1]
    assert len(after) == len(before)
    changed = [p for p in after if p not in before.values()]
    assert len(changed) == 1 and changed[0].endswith("bucket=0")
    _same(lake.read("current", "pedidos"), current_orders(raw))


def test_bronze_restart_after_stop_is_exactly_once(spark, small_root, work):
    import time
    root, parts = _raw_root(small_root, parts=3)
    for p in parts:
        _arrive(root, "pedidos", p)
    args = (spark, root, "pedidos", f"{work}/bronze", f"{work}/ckpt")
    query = bronze.start_bronze_ingest(*args, available_now=False, max_files_per_trigger=1)
    deadline = time.time() + 120
    while not query.recentProgress and time.time() < deadline:
        time.sleep(0.5)
    query.stop()
    first = spark.read.parquet(f"{work}/bronze/pedidos").count()
    assert 0 < first < read_raw(spark, root, "pedidos").count()
    resumed = bronze.bronze_ingest(*args)
    _same(resumed.drop("ingestion_ts_utc"), read_raw(spark, root, "pedidos"))


def test_refresh_rewrites_only_touched_months(spark, small_root, work):
    from vitrine.shop import Shop, SilverShop
    from vitrine.sources.tables import Lakehouse
    root, parts = _raw_root(small_root, parts=1)
    _arrive(root, "pedidos", parts[0])
    layer_refresh(spark, root, work).collect()
    lake = Lakehouse(spark, work)

    def months(name):
        return {p.rsplit("=", 1)[1]: p for p in lake.current_version("silver", name)[1]}

    before = {name: months(name) for name in ("pedidos", "fact_pedido")}
    customers = lake.current_version("silver", "dim_cliente")
    # Made-up corrections: some February orders change their total, and one moves to May.
    new = f"{work}/new.parquet"
    duckdb.connect().execute(f"""COPY (
        SELECT * EXCLUDE (n)
                 REPLACE (9e17::BIGINT + id AS change_seq, 12.5::DOUBLE AS total,
                          CASE WHEN n = 1 THEN DATE '2026-05-03' ELSE data_pedido END AS data_pedido) FROM (
            SELECT *, row_number() OVER (ORDER BY id) AS n FROM (
                SELECT * FROM read_parquet('{small_root}/pedidos.parquet')
                QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_seq DESC) = 1)
            WHERE data_pedido BETWEEN DATE '2026-02-01' AND DATE '2026-02-28') WHERE n < 6) TO '{new}' (FORMAT parquet)""")
    _arrive(root, "pedidos", new)
    revenue = layer_refresh(spark, root, work)
    for name, old in before.items():
        now = months(name)
        assert {m for m in now if now[m] != old.get(m)} == {"2026-02-01", "2026-05-01"} and set(old) <= set(now)
    assert lake.current_version("silver", "dim_cliente") == customers
    shop = Shop(spark, root)
    _same(SilverShop(spark, work).fact.drop("mes_pedido"), shop.fact)
    _same(revenue.drop("ticket_medio"), gold.monthly_revenue(shop.current_orders.where("total >= 0")).drop("ticket_medio"))


def test_refresh_follows_new_labels(spark, small_root, work):
    from vitrine.shop import Shop, SilverShop
    root = tempfile.mkdtemp(prefix="raw-")
    for table in RAW_TABLES:
        if table != "lookups":
            shutil.copy(f"{small_root}/{table}.parquet", f"{root}/{table}.parquet")
    os.makedirs(f"{root}/lookups.parquet")
    # The label of one sales channel arrives only after the first refresh.
    for name, which in (("first", "NOT"), ("second", "")):
        duckdb.connect().execute(f"""COPY (SELECT * FROM read_parquet('{small_root}/lookups.parquet')
            WHERE {which} (lookup = 'canalvenda' AND id = 2)) TO '{root}/lookups.parquet/{name}.parquet' (FORMAT parquet)""")
        layer_refresh(spark, root, work).collect()
        fact = SilverShop(spark, work).fact
        assert (fact.where("canal_venda is null").count() > 0) == (name == "first")
        _same(fact.drop("mes_pedido"), Shop(spark, root).fact)


def test_refresh_without_rows(spark, small_root, work):
    from vitrine.shop import SilverShop
    root = tempfile.mkdtemp(prefix="raw-")
    for table in RAW_TABLES:
        limit = "" if table == "lookups" else "LIMIT 0"
        duckdb.connect().execute(f"""COPY (SELECT * FROM read_parquet('{small_root}/{table}.parquet') {limit})
            TO '{root}/{table}.parquet' (FORMAT parquet)""")
    assert layer_refresh(spark, root, work).count() == 0
    silver = SilverShop(spark, work)
    assert silver.fact.count() == silver.customers.count() == silver.products.count() == 0
