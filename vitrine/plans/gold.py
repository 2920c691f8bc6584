"""The gold layer: monthly revenue from the silver orders.

``mes`` is the first day of the order's calendar month at 00:00 UTC, built
with an explicit UTC zone so the bucket does not move with the session time
zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.measures import mean
from vitrine.plans.silver import CURRENT_ORDERS_CTE, with_ctes

REVENUE = "decimal(28,2)"


def month_start_utc(day: Column) -> Column:
    """The first instant (UTC) of the calendar month of a date."""
    return F.make_timestamp(F.year(day), F.month(day), F.lit(1), F.lit(0), F.lit(0),
                            F.lit(0), F.lit("UTC"))


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Orders, revenue and mean ticket per calendar month of ``data_pedido``, oldest first.

    ``orders`` is the silver orders table (current orders with ``total >= 0``).
    """
    return (orders.groupBy(month_start_utc(F.col("data_pedido")).alias("mes"))
            .agg(F.count(F.lit(1)).alias("qtd_pedidos"),
                 F.sum("total").cast(REVENUE).alias("receita_total"),
                 mean("total").alias("ticket_medio"))
            .orderBy("mes"))


def recent_months(monthly: DataFrame, n: int = 24) -> DataFrame:
    """The ``n`` latest months, newest first (top-k, no global sort)."""
    return monthly.orderBy(F.desc("mes")).limit(n)


MONTHLY_REVENUE_SQL = with_ctes(CURRENT_ORDERS_CTE, select="""
SELECT CAST(date_trunc('month', data_pedido) AS TIMESTAMP) AS mes, count(*) AS qtd_pedidos,
       sum(total) AS receita_total, avg(CAST(total AS DOUBLE)) AS ticket_medio
FROM current_orders WHERE total >= 0 GROUP BY 1 ORDER BY mes""")

RECENT_MONTHS_SQL = with_ctes(CURRENT_ORDERS_CTE, select="""
SELECT CAST(date_trunc('month', data_pedido) AS TIMESTAMP) AS mes, count(*) AS qtd_pedidos,
       sum(total) AS receita_total, avg(CAST(total AS DOUBLE)) AS ticket_medio
FROM current_orders WHERE total >= 0 GROUP BY 1 ORDER BY mes DESC LIMIT 24""")
