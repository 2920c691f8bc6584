"""Restated revenue: what each month-end report said about every order month.

Orders arrive late and are corrected later, so last month's report and this
month's disagree about the same order month. Replaying every report from the
raw log would read it once a report. Instead each order contributes the moments
at which the reports changed their mind about it: a minus for the version that
a report drops and a plus for the one it takes up. Adding these up along the
reports gives all of them in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.cdc import to_money
from vitrine.plans.gold import REVENUE


def utc_month(moment: Column) -> Column:
    """First day of a timestamp's calendar month in UTC, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(moment) / F.lit(86_400_000_000)).cast("int")), "month")


def report_changes(order_changes: DataFrame) -> DataFrame:
    """``(relatorio, mes, pedidos, receita)``: what each report adds to and takes from an order month.

    Sums to nothing where a report learns nothing new, so every month with
    arrivals has a row.
    """
    arrived = (order_changes
               .groupBy("id", utc_month(F.col("replicated_at")).alias("relatorio"))
               .agg(F.max(F.struct("change_seq", to_money("total").alias("total"),
                                   F.trunc("data_pedido", "month").alias("mes"))).alias("newest")))
    along = Window.partitionBy("id").orderBy("relatorio")
    known = arrived.withColumn("now", F.max("newest").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    known = known.withColumn("before", F.lag("now").over(along))

    def step(version: str, sign: int) -> Column:
        counts = F.col(version).isNotNull() & (F.col(f"{version}.total") >= 0)
        return F.struct(F.coalesce(f"{version}.mes", "now.mes").alias("mes"),
                        F.when(counts, F.lit(sign)).otherwise(0).alias("pedidos"),
                        F.when(counts, F.col(f"{version}.total") * sign).otherwise(0).alias("receita"))

    return (known.select("relatorio", F.inline(F.array(step("now", 1), step("before", -1))))
            .groupBy("relatorio", "mes").agg(F.sum("pedidos").alias("pedidos"), F.sum("receita").alias("receita")))


def revenue_restatement(order_changes: DataFrame) -> DataFrame:
    """Orders and revenue per report and order month, with the change since the report before.

    There is one report per calendar month from the first arrival to the last.
    A report counts each order once, by the newest version that had arrived by
    the month's end, if that version's total is not negative. ``variacao`` is
    NULL where the report before held no order of the month.
    """
    steps = report_changes(order_changes)
    last = F.max("relatorio").over(Window.partitionBy())  # over one row a report and month
    # One row for every report from the month's first mention on, also where nothing changed.
    grid = (steps.withColumn("last", last).groupBy("mes").agg(F.min("relatorio").alias("first"), F.max("last").alias("last"))
            .select("mes", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("relatorio")))
    along = Window.partitionBy("mes").orderBy("relatorio")
    so_far = along.rowsBetween(Window.unboundedPreceding, 0)
    held = (grid.join(steps, ["relatorio", "mes"], "left")
            .select("relatorio", "mes", F.sum("pedidos").over(so_far).alias("qtd_pedidos"),
                    F.sum("receita").over(so_far).cast(REVENUE).alias("receita_total")))
    before = F.when(F.lag("qtd_pedidos").over(along) > 0, F.lag("receita_total").over(along))
    return (held.withColumn("variacao", (F.col("receita_total") - before).cast(REVENUE))
            .where("qtd_pedidos > 0"))


REVENUE_RESTATEMENT_SQL = """
WITH reports AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(replicated_at)), date_trunc('month', max(replicated_at)),
                                     INTERVAL 1 MONTH)) AS DATE) AS relatorio FROM pedidos),
known AS (
  SELECT r.relatorio, p.id, CAST(date_trunc('month', p.data_pedido) AS DATE) AS mes,
         CAST(p.total AS DECIMAL(18,2)) AS total
  FROM reports r JOIN pedidos p ON p.replicated_at < r.relatorio + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY r.relatorio, p.id ORDER BY p.change_seq DESC) = 1),
told AS (
  SELECT relatorio, mes, count(*) AS qtd_pedidos, sum(total) AS receita_total
  FROM known WHERE total >= 0 GROUP BY ALL)
SELECT t.relatorio, t.mes, t.qtd_pedidos, t.receita_total, t.receita_total - b.receita_total AS variacao
FROM told t LEFT JOIN told b ON b.mes = t.mes AND b.relatorio + INTERVAL 1 MONTH = t.relatorio"""
