"""Customer retention by month of first purchase."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.measures import percent
from vitrine.plans.gold import REVENUE
from vitrine.plans.silver import FACT_CTES, with_ctes


def months_after(later: str, earlier: str) -> Column:
    """Whole calendar months from one first-of-month date to another."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Active customers, orders and revenue of each cohort in every month since its first.

    A cohort is all customers whose earliest order falls in one month. It has a
    row for each calendar month up to the latest with any order, with zeros
    where nobody of it bought. Orders are summed per customer and month first,
    so a counter account with millions of orders is one row a month from then on.
    """
    monthly = (fact.groupBy("id_cliente", F.trunc("data_pedido", "month").alias("mes"))
               .agg(F.count("*").alias("pedidos"), F.sum("total_pedido").alias("receita")))
    first = F.min("mes").over(Window.partitionBy("id_cliente"))
    active = (monthly.withColumn("coorte", first).groupBy("coorte", "mes")
              .agg(F.count("*").alias("ativos"), F.sum("pedidos").alias("pedidos"), F.sum("receita").alias("receita")))
    # From here on there is one row per cohort and month.
    last = F.max("mes").over(Window.partitionBy())
    grid = (active.withColumn("last", last).where("mes = coorte")
            .select("coorte", F.col("ativos").alias("clientes_coorte"),
                    F.explode(F.sequence("coorte", "last", F.expr("interval 1 month"))).alias("mes")))
    so_far = Window.partitionBy("coorte").orderBy("mes").rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0).cast("bigint")
    return (grid.join(active, ["coorte", "mes"], "left")
            .select("coorte", months_after("mes", "coorte").alias("meses"), "clientes_coorte",
                    F.coalesce("ativos", zero).alias("clientes_ativos"),
                    F.coalesce("pedidos", zero).alias("total_pedidos"),
                    F.coalesce("receita", F.lit(0)).cast(REVENUE).alias("receita_total"),
                    percent(F.coalesce("ativos", zero), F.col("clientes_coorte")).alias("retencao"),
                    F.sum("receita").over(so_far).cast(REVENUE).alias("receita_acumulada")))


COHORT_RETENTION_SQL = with_ctes(*FACT_CTES, """bought AS (
  SELECT id_cliente, CAST(date_trunc('month', data_pedido) AS DATE) AS mes, total_pedido,
         min(CAST(date_trunc('month', data_pedido) AS DATE)) OVER (PARTITION BY id_cliente) AS coorte
  FROM fact)""", """grid AS (
  SELECT coorte, n, CAST(unnest(generate_series(coorte, (SELECT max(mes) FROM bought), INTERVAL 1 MONTH)) AS DATE) AS mes
  FROM (SELECT coorte, count(DISTINCT id_cliente) AS n FROM bought GROUP BY 1))""", """filled AS (
  SELECT g.coorte, g.mes, g.n, count(DISTINCT b.id_cliente) AS active, count(b.id_cliente) AS orders,
         coalesce(sum(b.total_pedido), 0) AS revenue
  FROM grid g LEFT JOIN bought b ON b.coorte = g.coorte AND b.mes = g.mes GROUP BY ALL)""", select="""
SELECT coorte, CAST(date_diff('month', coorte, mes) AS INTEGER) AS meses, n AS clientes_coorte,
       active AS clientes_ativos, orders AS total_pedidos, revenue AS receita_total,
       active * 100.0::DOUBLE / n AS retencao,
       sum(revenue) OVER (PARTITION BY coorte ORDER BY mes) AS receita_acumulada
FROM filled""")
