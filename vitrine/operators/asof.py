"""As-of join: for each event, the version of its key that was in force at that moment.

Both sides carry a sequence number. Matching them with a range condition would
compare every event of a key with every version of it. Here events and versions
are instead lined up in sequence order and each event takes over the last
version before it, in one pass.

A best-selling product may own a large part of all events, so a key's events
must not meet in one task. The sequence is therefore cut into stretches that
hold about ``STRETCH_ROWS`` events; each (key, stretch) is lined up on its own,
and what was in force when a stretch began comes from a second pass over one
row per key and stretch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STRETCH_ROWS = 1_000_000


def stretch_width(events: DataFrame, seq: str, rows: int = STRETCH_ROWS) -> int:
    """Sequence numbers per stretch, so that a stretch holds about ``rows`` events."""
    low, high, count = events.agg(F.min(seq), F.max(seq), F.count(seq)).first()
    return (high - low) // max(1, count // rows) + 1 if count else 1


def in_force(events: DataFrame, versions: DataFrame, key: str, seq: str, value: str,
             width: int | None = None) -> DataFrame:
    """``events`` with ``value``: that of the key's version with the largest ``seq`` not above the event's.

    An event before its key's first version gets the first version's value; an
    event whose key has no version, or whose key or ``seq`` is NULL, is dropped.
    Repeated versions with one ``seq`` must agree. A version's NULL value counts
    as a value. ``versions`` needs the columns ``key``, ``seq`` and ``value``.
    """
    width = width or stretch_width(events, seq)
    stretch = F.floor(F.col(seq) / F.lit(width)).alias("_stretch")
    rows = events.where(F.col(key).isNotNull() & F.col(seq).isNotNull())
    known = versions.select(key, seq, stretch, F.struct(value).alias("_version"))
    lined = rows.select(key, seq, stretch, F.struct(*events.columns).alias("_event")).unionByName(
        known, allowMissingColumns=True)

    # Versions sort before events of the same sequence number.
    so_far = (Window.partitionBy(key, "_stretch").orderBy(seq, F.col("_event").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inside = (lined.withColumn("_inside", F.last("_version", ignorenulls=True).over(so_far))
              .where(F.col("_event").isNotNull()))

    ends = lined.groupBy(key, "_stretch").agg(
        F.max_by("_version", F.when(F.col("_version").isNotNull(), F.col(seq))).alias("_last"),
        F.min_by("_version", F.when(F.col("_version").isNotNull(), F.col(seq))).alias("_first"))
    by_stretch = Window.partitionBy(key).orderBy("_stretch")
    before = F.last("_last", ignorenulls=True).over(by_stretch.rowsBetween(Window.unboundedPreceding, -1))
    first = F.first("_first", ignorenulls=True).over(
        by_stretch.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    carried = ends.select(key, "_stretch", F.coalesce(before, first).alias("_carried"))

    return (inside.join(carried, [key, "_stretch"])
            .withColumn("_found", F.coalesce("_inside", "_carried"))
            .where(F.col("_found").isNotNull())
            .select("_event.*", F.col("_found")[value].alias(value)))
