"""Keep current state and gold revenue up to date from the order change stream.

Both jobs consume the raw order change log as a stream and, in
``foreachBatch``, fold each micro-batch into a snapshot. A snapshot is written
as a new version named by the batch id (see ``sources.tables.Lakehouse``) and
built from the latest version *before* that batch, so a batch replayed after
a failure rebuilds the same snapshot instead of applying itself twice. The
streaming checkpoint records which batches are committed; a restart resumes
after the last one.

Ordering comes from ``change_seq`` alone: a late row with a smaller sequence,
or a re-delivered row, loses to the stored version and changes nothing.

Snapshots keyed by order id are stored in id ranges ("buckets" of
``BUCKET_WIDTH`` consecutive ids), each in its own folder. A micro-batch reads
and rewrites only the buckets its changes fall in; the new version's log entry
lists the untouched buckets' folders unchanged plus the rewritten ones. New
orders get increasing ids and updates follow soon after insertion, so a batch
touches few (recent) buckets and its cost follows the batch, not the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.model import RAW_SCHEMAS
from vitrine.operators.cdc import current_orders, latest_versions
from vitrine.plans.gold import REVENUE, month_start_utc
from vitrine.sources.tables import Lakehouse
from vitrine.streaming.bronze import raw_stream

CURRENT_LAYER = "current"
GOLD_LAYER = "gold"
BUCKET_WIDTH = 1 << 20
_BUCKET = "bucket"
BUCKET_FILES = 8  # tasks that write one id range together


def merge_latest(snapshot: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` into ``snapshot``: per id, the larger ``change_seq`` wins."""
    if snapshot is None:
        return latest_versions(changes)
    columns = snapshot.columns
    both = snapshot.unionByName(changes.select(*columns))
    return latest_versions(both, "id", "change_seq",
                           [c for c in columns if c not in ("id", "change_seq")]) \
        .select(*columns)


def _previous(lake: Lakehouse, layer: str, name: str, batch_id: int) -> DataFrame | None:
    prev = lake.version_before(layer, name, batch_id)
    return lake.read_version(prev) if prev else None

# Raw files that one micro-batch takes, so that a long history comes in several.
FILES_A_BATCH = 64


def bucket_of(key: str = "id", width: int = BUCKET_WIDTH):
    """The id-range bucket of a key column."""
    return F.floor(F.col(key) / F.lit(width)).cast("bigint")


def _bucket_folders(entry) -> dict[int, str]:
    """Bucket number -> folder of a logged bucketed version."""
    if entry is None:
        return {}
    return {int(path.rsplit(f"/{_BUCKET}=", 1)[1]): path for path in entry[1]}


def touched_buckets(changes: DataFrame, width: int = BUCKET_WIDTH) -> list[int]:
    """The buckets a batch of changes falls in (at most one value per bucket)."""
    return [r[0] for r in changes.select(bucket_of("id", width)).distinct().collect()]


def read_buckets(lake: Lakehouse, layer: str, name: str, version: int,
                 buckets: list[int]) -> tuple[DataFrame | None, dict[int, str]]:
    """Rows of the given buckets in the version before ``version``, and its folder map."""
    folders = _bucket_folders(lake.version_before(layer, name, version))
    paths = [folders[b] for b in buckets if b in folders]
    rows = lake.spark.read.parquet(*paths) if paths else None
    return rows, folders


def write_buckets(lake: Lakehouse, layer: str, name: str, version: int, rows: DataFrame,
                  buckets: list[int], folders: dict[int, str],
                  width: int = BUCKET_WIDTH) -> None:
    """Write rewritten buckets and log a version of them plus the untouched ones."""
    folder = lake.new_folder(layer, name, version)
    (rows.withColumn(_BUCKET, bucket_of("id", width))
     .repartition(_BUCKET, F.pmod(F.xxhash64("id"), F.lit(BUCKET_FILES)))
     .write.mode("overwrite").partitionBy(_BUCKET).parquet(folder))
    kept = {b: p for b, p in folders.items() if b not in set(buckets)}
    kept.update({b: f"{folder}/{_BUCKET}={b}" for b in buckets})
    lake.commit(layer, name, version, [kept[b] for b in sorted(kept)], rows.columns)


def apply_order_batch(lake: Lakehouse, batch: DataFrame, batch_id: int,
                      name: str = "pedidos", width: int = BUCKET_WIDTH) -> None:
    """Fold one micro-batch of order changes into the current-orders snapshot.

    Only the id buckets the batch touches are read and rewritten.
    """
    changes = current_orders(batch).persist()
    try:
        buckets = touched_buckets(changes, width)
        if not buckets:
            return
        old, folders = read_buckets(lake, CURRENT_LAYER, name, batch_id, buckets)
        merged = merge_latest(old, changes)
        write_buckets(lake, CURRENT_LAYER, name, batch_id, merged, buckets, folders, width)
    finally:
        changes.unpersist()


def start_order_merge(spark: SparkSession, raw_root: str, lake: Lakehouse, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream that keeps ``current.pedidos`` in ``lake`` up to date."""
    stream = raw_stream(spark, raw_root, "pedidos", max_files_per_trigger)
    writer = (stream.writeStream
              .foreachBatch(lambda df, batch_id: apply_order_batch(lake, df, batch_id))
              .option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    return writer.start()


def order_changes_stream_merge(spark: SparkSession, raw_root: str, lake_root: str,
                               checkpoint: str,
                               max_files_per_trigger: int | None = FILES_A_BATCH) -> DataFrame:
    """Consume all order changes that have arrived and return the current-orders snapshot.

    A log without rows gives an empty snapshot.
    """
    lake = Lakehouse(spark, lake_root)
    start_order_merge(spark, raw_root, lake, checkpoint,
                      max_files_per_trigger).awaitTermination()
    if lake.current_version(CURRENT_LAYER, "pedidos") is None:
        return current_orders(spark.createDataFrame([], RAW_SCHEMAS["pedidos"]))
    return lake.read(CURRENT_LAYER, "pedidos")


# Streaming gold revenue --------------------------------------------------------

STATE_COLUMNS = ("id", "change_seq", "data_pedido", "total")


def revenue_deltas(previous: DataFrame | None, batch: DataFrame):
    """Winning versions of a batch and the month deltas they cause.

    Returns ``(winners, deltas)``: ``winners`` holds the batch versions that
    beat the stored one (``id, change_seq, data_pedido, total``); ``deltas``
    holds ``(mes, d_orders, d_revenue)`` rows that retract each superseded
    version's contribution and add the new one's. Negative totals contribute
    nothing, so an order whose total turns negative drops out of its month.
    """
    latest = latest_versions(batch.select(*STATE_COLUMNS))
    latest = latest.select(*STATE_COLUMNS)
    if previous is None:
        winners = latest
        old = None
    else:
        old = previous.select(*[F.col(c).alias(f"old_{c}") for c in STATE_COLUMNS])
        joined = latest.join(old, latest["id"] == old["old_id"], "left")
        winners_full = joined.where(F.col("old_change_seq").isNull()
                                    | (F.col("change_seq") > F.col("old_change_seq")))
        winners = winners_full.select(*STATE_COLUMNS)
    added = (winners.where(F.col("total") >= 0)
             .select(month_start_utc(F.col("data_pedido")).alias("mes"),
                     F.lit(1).cast("bigint").alias("d_orders"),
                     F.col("total").cast(REVENUE).alias("d_revenue")))
    if old is None:
        return winners, added
    retracted = (winners_full.where(F.col("old_id").isNotNull() & (F.col("old_total") >= 0))
                 .select(month_start_utc(F.col("old_data_pedido")).alias("mes"),
                         F.lit(-1).cast("bigint").alias("d_orders"),
                         (-F.col("old_total")).cast(REVENUE).alias("d_revenue")))
    return winners, added.unionByName(retracted)


def apply_revenue_batch(lake: Lakehouse, batch: DataFrame, batch_id: int,
                        width: int = BUCKET_WIDTH) -> None:
    """Fold one micro-batch into the order state and the gold monthly revenue.

    The order state (id, sequence, date, total) is bucketed like the current
    orders, so only the buckets the batch touches are read and rewritten; the
    gold table holds one row per month and is rewritten whole.
    """
    changes = current_orders(batch).select(*STATE_COLUMNS).persist()
    try:
        buckets = touched_buckets(changes, width)
        if not buckets:
            return
        state, folders = read_buckets(lake, CURRENT_LAYER, "pedidos_receita", batch_id, buckets)
        winners, deltas = revenue_deltas(state, changes)
        gold = _previous(lake, GOLD_LAYER, "faturamento_mensal_stream", batch_id)
        base = deltas if gold is None else gold.select(
            "mes", F.col("qtd_pedidos").alias("d_orders"),
            F.col("receita_total").cast(REVENUE).alias("d_revenue")).unionByName(deltas)
        new_gold = (base.groupBy("mes")
                    .agg(F.sum("d_orders").cast("bigint").alias("qtd_pedidos"),
                         F.sum("d_revenue").cast(REVENUE).alias("receita_total"))
                    .where(F.col("qtd_pedidos") > 0)
                    .select("mes", "qtd_pedidos", "receita_total",
                            F.try_divide(F.col("receita_total").cast("double"),
                                         F.col("qtd_pedidos")).alias("ticket_medio")))
        # Gold first: it is computed from the previous state, which stays readable.
        lake.write_version(new_gold, GOLD_LAYER, "faturamento_mensal_stream", version=batch_id)
        write_buckets(lake, CURRENT_LAYER, "pedidos_receita", batch_id,
                      merge_latest(state, winners), buckets, folders, width)
    finally:
        changes.unpersist()


def start_streaming_revenue(spark: SparkSession, raw_root: str, lake: Lakehouse,
                            checkpoint: str,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream that keeps gold monthly revenue current."""
    stream = raw_stream(spark, raw_root, "pedidos", max_files_per_trigger)
    return (stream.writeStream
            .foreachBatch(lambda df, batch_id: apply_revenue_batch(lake, df, batch_id))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def streaming_monthly_revenue(spark: SparkSession, raw_root: str, lake_root: str,
                              checkpoint: str,
                              max_files_per_trigger: int | None = FILES_A_BATCH) -> DataFrame:
    """Consume all order changes that have arrived and return gold monthly revenue.

    A log without rows gives no months.
    """
    lake = Lakehouse(spark, lake_root)
    start_streaming_revenue(spark, raw_root, lake, checkpoint,
                            max_files_per_trigger).awaitTermination()
    if lake.current_version(GOLD_LAYER, "faturamento_mensal_stream") is None:
        return spark.createDataFrame(
            [], "mes timestamp, qtd_pedidos bigint, receita_total decimal(28,2), ticket_medio double")
    return lake.read(GOLD_LAYER, "faturamento_mensal_stream").orderBy("mes")
