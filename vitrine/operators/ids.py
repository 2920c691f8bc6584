"""Serial keys for newly arrived rows, continuing after the current maximum.

Consecutive numbering is a running count in key order. Computing it with one
global window would pull every row into one task; instead the arrivals are
range-partitioned by the ordering key and sorted within each partition, each
row's position inside its partition is read from ``monotonically_increasing_id``
(partition index in the high bits, position in the low bits), and a small
per-partition count table gives each partition its offset. Only that table
(one row per partition) is broadcast, and only the current maximum key
reaches the driver. The numbered rows are written out once
before the offsets are joined, so a recomputation after a lost executor sees
the same partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.sources.tables import Lakehouse

_POSITION_BITS = 33


def append_with_ids(existing: DataFrame, arrivals: DataFrame, order_by: str,
                    lake: Lakehouse, partitions: int | None = None,
                    key: str = "id") -> DataFrame:
    """``arrivals`` with ``key`` = max(existing key) + 1, + 2, ... in ``order_by`` order.

    ``order_by`` must be unique among the arrivals so the numbering does not
    depend on partitioning. With no existing row numbering starts at 1.
    """
    spark = arrivals.sparkSession
    n = partitions or spark.sparkContext.defaultParallelism
    base = existing.agg(F.max(key)).first()[0] or 0
    positioned = (arrivals.repartitionByRange(n, order_by)
                  .sortWithinPartitions(order_by)
                  .withColumn("_part", F.spark_partition_id())
                  .withColumn("_pos", F.monotonically_increasing_id()
                              - F.shiftleft(F.spark_partition_id().cast("bigint"),
                                            _POSITION_BITS)))
    positioned = lake.replace(positioned, "staging", "numbered_arrivals")
    counts = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part")
                                    .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"))
    numbered = positioned.join(F.broadcast(offsets), "_part")
    return numbered.select(
        *[c for c in arrivals.columns if c != key],
        (F.lit(base).cast("bigint") + F.col("_before") + F.col("_pos") + 1)
        .cast("bigint").alias(key))


def append_rows_with_ids(lake: Lakehouse, layer: str, name: str, arrivals: DataFrame,
                         order_by: str, key: str = "id") -> DataFrame:
    """Number ``arrivals`` after the table's current maximum key and append them.

    Returns the appended rows with their new keys. Repeated loads accumulate:
    each load numbers after the keys the previous one added.
    """
    existing = lake.read(layer, name) if lake.exists(layer, name) else \
        arrivals.sparkSession.createDataFrame([], f"{key} bigint")
    numbered = append_with_ids(existing, arrivals, order_by, lake, key=key)
    numbered = lake.replace(numbered, "staging", f"{name}_new_ids")
    table_columns = lake.read(layer, name).columns if lake.exists(layer, name) \
        else [c for c in numbered.columns if c != order_by]
    lake.append(numbered.select(*table_columns), layer, name)
    return numbered
