"""Layer refresh: raw to bronze to current state to silver to gold, driven by what is new.

Every layer is a durable table, and each refresh starts from the rows that have
arrived in bronze since the last one. These are merged into the current state,
of which only the id ranges they fall in are read and written. Orders that
changed in this way touch the months they are in and the months they leave;
silver orders, the order fact and gold revenue are redone for those months
alone. A refresh without new rows changes nothing, and one after new arrivals
equals a refresh from scratch.

Snapshots are named by the stream's batch number and built from the one before,
so a refresh that fails half-way is simply run again.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.model import RAW_SCHEMAS, RAW_TABLES
from vitrine.operators import cdc
from vitrine.plans import gold, silver
from vitrine.session import reusable
from vitrine.sources.tables import Lakehouse
from vitrine.streaming.bronze import bronze_refresh
from vitrine.streaming.changes import merge_latest, read_buckets, touched_buckets, write_buckets

CHANGE_TABLES = ("clientes", "produtos", "pedidos", "itenspedido")
DIMENSIONS = {"clientes": ("dim_cliente", silver.dim_customer), "produtos": ("dim_produto", silver.dim_product)}
GOLD = ("gold", "faturamento_mensal")


def fold_bronze(bronze: DataFrame, table: str) -> DataFrame:
    """Current state of bronze rows; keeps the winning version's bronze stamp."""
    return cdc.current_rows(bronze, table)


def merge_changes(lake: Lakehouse, table: str, batch: DataFrame, version: int) -> DataFrame | None:
    """Merge new bronze rows into ``current.<table>``; returns the rows that are new or newer than the stored ones.

    ``before`` on these rows is the order date of the version they replace
    (orders only). None when there is nothing new.
    """
    changes = reusable(fold_bronze(batch, table))
    buckets = touched_buckets(changes)
    if not buckets:
        return None
    old, folders = read_buckets(lake, "current", table, version, buckets)
    no_day = F.lit(None).cast("date")
    if old is None:
        write_buckets(lake, "current", table, version, changes, buckets, folders)
        return changes.withColumn("before", no_day)
    stored = old.select("id", F.col("change_seq").alias("stored_seq"),
                        (F.col("data_pedido") if table == "pedidos" else no_day).alias("before"))
    newer = reusable(changes.join(stored, "id", "left")
                     .where(F.col("stored_seq").isNull() | (F.col("change_seq") > F.col("stored_seq")))
                     .select(*changes.columns, "before"))
    write_buckets(lake, "current", table, version, merge_latest(old, changes), buckets, folders)
    return newer


def refresh_months(lake: Lakehouse, name: str, rows: DataFrame, key: str, changed: DataFrame,
                   months: list, version: int) -> DataFrame:
    """Put ``rows`` in place of the ``changed`` orders in silver ``name``; returns the rows of ``months``.

    ``changed`` holds the ids (``key``) of all orders to take out. Only the
    folders of ``months`` are read and written.
    """
    rows = silver.with_order_month(rows)
    before = lake.version_before("silver", name, version)
    if before:
        stored = lake.read_version(before).where(F.col(silver.ORDER_MONTH).isin(months))
        rows = stored.join(changed, key, "left_anti").unionByName(rows)
    lake.replace_parts(rows, "silver", name, version, silver.ORDER_MONTH, months)
    return lake.read("silver", name).where(F.col(silver.ORDER_MONTH).isin(months))


def refresh_orders(lake: Lakehouse, codes: cdc.CodeTables, changed: DataFrame, version: int) -> None:
    """Bring silver orders, the order fact and gold revenue up to date with changed orders."""
    touched = changed.select(F.explode(F.array("data_pedido", "before")).alias("day")).where("day is not null")
    # At most one value a calendar month.
    months = sorted(r[0] for r in touched.select(F.trunc("day", "month")).distinct().collect())
    if not months:
        return
    orders = changed.drop("before")
    with ThreadPoolExecutor() as pool:  # two independent writes
        fact = pool.submit(refresh_months, lake, "fact_pedido", silver.fact_order(orders, codes), "id_pedido",
                           changed.select(F.col("id").alias("id_pedido")), months, version)
        redone = refresh_months(lake, "pedidos", silver.silver_orders(orders), "id", changed.select("id"), months, version)
        fact.result()
    monthly = gold.monthly_revenue(redone)
    before = lake.version_before(*GOLD, version)
    if before:
        starts = [gold.month_start_utc(F.lit(month)) for month in months]
        monthly = lake.read_version(before).where(~F.col("mes").isin(*starts)).unionByName(monthly)
    lake.write_version(monthly, *GOLD, version=version)


def apply_batch(batch: DataFrame, version: int, lake: Lakehouse, table: str, codes: cdc.CodeTables) -> None:
    """Carry one batch of new bronze rows through the layers above."""
    changed = merge_changes(lake, table, batch, version)
    if changed is None:
        return
    if table == "pedidos":
        refresh_orders(lake, codes, changed, version)
    elif table in DIMENSIONS:
        name, build = DIMENSIONS[table]
        lake.write_version(build(lake.read("current", table), codes), "silver", name, version=version)


def carry_up(spark: SparkSession, lake: Lakehouse, codes: cdc.CodeTables) -> None:
    """Consume all bronze rows that no refresh has taken yet, all tables side by side."""
    queries = []
    try:
        for table in CHANGE_TABLES:
            schema = T.StructType([*RAW_SCHEMAS[table].fields, T.StructField("ingestion_ts_utc", T.TimestampType())])
            queries.append(spark.readStream.schema(schema).parquet(f"{lake.root}/bronze/{table}").writeStream
                           .foreachBatch(partial(apply_batch, lake=lake, table=table, codes=codes))
                           .option("checkpointLocation", f"{lake.root}/_checkpoints/current/{table}")
                           .trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


def relabel(lake: Lakehouse, codes: cdc.CodeTables) -> None:
    """Build the labelled silver tables anew, since a code's label has changed."""
    for table, (name, build) in DIMENSIONS.items():
        lake.write_version(build(lake.read("current", table), codes), "silver", name)
    fact = silver.with_order_month(silver.fact_order(lake.read("current", "pedidos"), codes))
    version, paths, _ = lake.current_version("silver", "fact_pedido")
    # The same version number again: the next batch of orders builds on it.
    months = [path.rsplit("=", 1)[1] for path in paths]
    lake.replace_parts(fact, "silver", "fact_pedido", version, silver.ORDER_MONTH, months)


def fill_gaps(spark: SparkSession, lake: Lakehouse, codes: cdc.CodeTables) -> None:
    """Create the tables that no row has reached yet, so that all layers can be read."""
    for table in CHANGE_TABLES:
        if lake.exists("current", table):
            continue
        none = fold_bronze(spark.read.parquet(f"{lake.root}/bronze/{table}").where("false"), table)
        if table == "pedidos":
            lake.create_if_absent(silver.with_order_month(silver.silver_orders(none)), "silver", "pedidos")
            lake.create_if_absent(silver.with_order_month(silver.fact_order(none, codes)), "silver", "fact_pedido")
            lake.create_if_absent(gold.monthly_revenue(none), *GOLD)
        elif table in DIMENSIONS:
            name, build = DIMENSIONS[table]
            lake.create_if_absent(build(none, codes), "silver", name)


def layer_refresh(spark: SparkSession, raw_root: str, lake_root: str) -> DataFrame:
    """Refresh every layer under ``lake_root`` and return the gold monthly revenue."""
    lake = Lakehouse(spark, lake_root)
    bronze_refresh(spark, raw_root, f"{lake.root}/bronze", f"{lake.root}/_checkpoints/bronze", RAW_TABLES).collect()

    labels = reusable(cdc.distinct_lookups(spark.read.parquet(f"{lake.root}/bronze/lookups")))
    codes = cdc.CodeTables(labels)
    known = lake.exists("current", "lookups")
    same = known and labels.exceptAll(lake.read("current", "lookups")).isEmpty()
    carry_up(spark, lake, codes)
    fill_gaps(spark, lake, codes)
    if not same:
        if known:
            relabel(lake, codes)
        lake.replace(labels, "current", "lookups")
    return lake.read(*GOLD).orderBy("mes")
