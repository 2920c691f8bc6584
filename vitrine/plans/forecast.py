"""Forecast each sales channel's daily revenue.

A channel is expected to go on at the level of its last four weeks, times the
weekday's usual share. How far days stray from that is read off the past: each of
the last twelve weeks' days is compared with what the four weeks before it would
have forecast, and the middle four fifths of these ratios give the range. All
steps after the first sum work on one row per channel and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.plans.sales import as_date

LEVEL_DAYS = 28
TEST_DAYS = 84
INSIDE = (0.1, 0.9)    # quantiles of the past ratios that bound the range
USUAL_DAYS = 8         # days of ordinary revenue that hold a weekday's share near 1


def sales_forecast(fact: DataFrame, as_of: str | dt.date = "2026-05-31", days: int = 30) -> DataFrame:
    """``(data, canal_venda, receita_prevista, limite_inferior, limite_superior)`` for the ``days`` after ``as_of``.

    Only orders up to ``as_of`` are used. Each channel that has any gets a row a
    day, NULL being a channel of its own; one without sales in the last four
    weeks is expected to sell nothing. Days without orders count as 0.
    """
    today = as_date(as_of)
    sold = (fact.where(F.col("data_pedido") <= today).groupBy("canal_venda", "data_pedido")
            .agg(F.sum("total_pedido").cast("double").alias("receita")))
    first = F.date_sub(today, LEVEL_DAYS + TEST_DAYS - 1)
    # One map per channel fills the days without orders and needs no join on a NULL channel.
    recent = F.when(F.col("data_pedido") >= first, F.struct("data_pedido", "receita"))
    series = (sold.groupBy("canal_venda").agg(F.map_from_entries(F.collect_list(recent)).alias("by_day"))
              .select("canal_venda", "by_day", F.explode(F.sequence(first, today)).alias("data"))
              .select("canal_venda", "data", F.coalesce(F.try_element_at("by_day", F.col("data")), F.lit(0.0)).alias("receita")))
    before = Window.partitionBy("canal_venda").orderBy("data").rowsBetween(-LEVEL_DAYS, -1)
    tested = (series.withColumn("nivel", F.avg("receita").over(before)).withColumn("dia", F.dayofweek("data")))
    held = F.col("data") > F.date_add(first, LEVEL_DAYS - 1)

    usual = F.lit(USUAL_DAYS) * F.sum("nivel") / F.count_distinct("data")
    shares = tested.where(held).groupBy("dia").agg(F.coalesce(
        F.try_divide(F.sum("receita") + usual, F.sum("nivel") + usual), F.lit(1.0)).alias("parte"))
    ratio = F.when(held, F.try_divide("receita", F.col("nivel") * F.col("parte")))
    channels = tested.join(shares, "dia").groupBy("canal_venda").agg(
        F.avg(F.when(F.col("data") > F.date_sub(today, LEVEL_DAYS), F.col("receita"))).alias("nivel"),
        F.coalesce(F.percentile(ratio, F.lit(INSIDE[0])), F.lit(1.0)).alias("low"),
        F.coalesce(F.percentile(ratio, F.lit(INSIDE[1])), F.lit(1.0)).alias("high"))
    coming = channels.withColumn("data", F.explode(F.sequence(F.date_add(today, 1), F.date_add(today, days))))
    expected = F.col("nivel") * F.col("parte")
    return (coming.withColumn("dia", F.dayofweek("data")).join(shares, "dia")
            .select("data", "canal_venda", expected.alias("receita_prevista"),
                    (expected * F.least("low", F.lit(1.0))).alias("limite_inferior"),
                    (expected * F.greatest("high", F.lit(1.0))).alias("limite_superior")))
