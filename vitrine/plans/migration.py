"""How customers move between RFV segments from one month end to the next.

At each month end a customer is scored by the orders of the year before. Orders
are first summed per customer and day, so a very large account is small before
all days of a customer are brought together. Only then are they counted into the
up to thirteen month ends that look back on them, so those rows are never
shuffled. A customer's segments lie in one row, where neighbours are compared.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.plans.rfv import SEGMENTS, segment_number
from vitrine.plans.sales import in_range

DEFAULT_START = "2025-01-01"
DEFAULT_END = "2026-06-30"
LOOK_BACK_DAYS = 365


def month_ends(start: str | dt.date, end: str | dt.date) -> list[dt.date]:
    """Last days of calendar months from ``start`` to ``end``, both included."""
    start, end = (dt.date.fromisoformat(x) if isinstance(x, str) else x for x in (start, end))
    found, first = [], start.replace(day=1)
    while True:
        first = (first + dt.timedelta(days=32)).replace(day=1)
        last = first - dt.timedelta(days=1)
        if last > end:
            return found
        found.append(last)


def segments_by_month(fact: DataFrame, ends: list[dt.date]) -> DataFrame:
    """``(id_cliente, segments)``: map from month end to segment number, where the year before has orders."""
    days = (in_range(fact, ends[0] - dt.timedelta(days=LOOK_BACK_DAYS), ends[-1]).where("id_cliente is not null")
            .groupBy("id_cliente", "data_pedido").agg(F.count("*").alias("pedidos"), F.sum("total_pedido").alias("gasto")))
    # With a fixed number, small partitions are not merged: their rows multiply once they are read.
    days = days.repartition(int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions")), "id_cliente")
    seen_at = F.filter(F.array(*map(F.lit, ends)),
                       lambda end: F.col("data_pedido").between(F.date_sub(end, LOOK_BACK_DAYS), end))
    at = (days.withColumn("fim", F.explode(seen_at)).groupBy("id_cliente", "fim")
          .agg(F.max("data_pedido").alias("ultima"), F.sum("pedidos").alias("pedidos"),
               F.coalesce(F.sum("gasto"), F.lit(0)).alias("gasto")))
    number = segment_number(F.datediff("fim", "ultima"), F.col("pedidos"), F.col("gasto"))
    return (at.select("id_cliente", F.struct("fim", number.alias("segment")).alias("entry"))
            .groupBy("id_cliente").agg(F.map_from_entries(F.collect_list("entry")).alias("segments")))


def segment_migration(customers: DataFrame, fact: DataFrame, start: str | dt.date = DEFAULT_START,
                      end: str | dt.date = DEFAULT_END) -> DataFrame:
    """Customers per month and pair of segments at the end of the month before and of this one.

    Every row of the customer dimension counts in every month, also before its
    first order or sign-up. ``percentual`` is the share of those that were in
    ``segmento_anterior``. Fewer than two month ends in the range give no rows.
    """
    ends = month_ends(start, end)
    idle = segment_number(F.lit(None).cast("int"), F.lit(0), F.lit(0))
    steps = F.array(*[F.struct(F.lit(now.replace(day=1)).alias("mes"), F.lit(before).alias("before"), F.lit(now).alias("now"))
                      for before, now in zip(ends, ends[1:])])
    if len(ends) < 2:
        ends, steps = [dt.date(2000, 1, 31)], F.array().cast("array<struct<mes: date, before: date, now: date>>")
    names = F.array(*[F.lit(name) for name, _ in SEGMENTS])

    def name_at(end: str):
        return F.element_at(names, F.coalesce(F.try_element_at("segments", F.col(end)), idle))
    moves = (customers.select("id_cliente").join(segments_by_month(fact, ends), "id_cliente", "left")
             .select("segments", F.inline(steps))
             .groupBy("mes", name_at("before").alias("segmento_anterior"), name_at("now").alias("segmento_atual"))
             .agg(F.count("*").alias("clientes")))
    before = F.sum("clientes").over(Window.partitionBy("mes", "segmento_anterior"))
    return moves.withColumn("percentual", F.col("clientes") * F.lit(100.0) / before)
