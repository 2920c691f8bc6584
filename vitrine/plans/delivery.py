"""Delivery analytics over the order fact, and the delivery page built from them.

Transit time (``dias_em_transporte``) runs from dispatch to delivery and comes
with the fact; order-to-door time is computed where a query asks for it. Per
state figures aggregate the fact per customer before joining the customer
dimension, so the join sees one row per customer.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.formats import currency_br, days_text, percent_text
from vitrine.functions.measures import grand_total, mean, percent
from vitrine.plans.sales import DEFAULT_END, DEFAULT_START, in_range
from vitrine.session import reusable
from vitrine.plans.silver import FACT_CTES, FACT_CUSTOMER_CTES, with_ctes

FAST_DAYS = 3
DELIVERED_STATUS = "Entregue"


def delivered_in_range(fact: DataFrame, start, end) -> DataFrame:
    """Fact rows in the order-date range that have a delivery date."""
    return in_range(fact, start, end).where(F.col("data_entrega").isNotNull())


def delivery_time_by_channel(fact: DataFrame, start=DEFAULT_START,
                             end=DEFAULT_END) -> DataFrame:
    """Mean days from order to delivery per channel, fastest first."""
    days = F.datediff("data_entrega", "data_pedido")
    done = F.col("status_pedido") == DELIVERED_STATUS
    return (delivered_in_range(fact, start, end)
            .groupBy("canal_venda")
            .agg(F.avg(days).alias("dias_medios_entrega"),
                 F.avg(F.when(done, days)).alias("dias_medios_entrega_sucesso"),
                 F.count(F.lit(1)).alias("total_entregas"),
                 F.count_if(F.coalesce(done, F.lit(False))).alias("entregas_concluidas"))
            .orderBy(F.asc("dias_medios_entrega"), F.asc_nulls_last("canal_venda")))


def delivery_status_mix(fact: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Delivered versus not delivered: count, share, transit time and freight."""
    per_status = (in_range(fact, start, end)
                  .groupBy("status_entrega")
                  .agg(F.count(F.lit(1)).alias("quantidade"),
                       F.avg("dias_em_transporte").alias("tempo_medio"),
                       mean("frete").alias("frete_medio")))
    return (per_status
            .select("status_entrega", "quantidade",
                    percent(F.col("quantidade"), grand_total("quantidade")).alias("percentual"),
                    "tempo_medio", "frete_medio")
            .orderBy(F.desc("quantidade"), F.asc_nulls_last("status_entrega")))


def delivery_by_state(fact: DataFrame, customers: DataFrame, start=DEFAULT_START,
                      end=DEFAULT_END) -> DataFrame:
    """Deliveries, transit time, share within three days and freight per state as stored."""
    transit = F.col("dias_em_transporte")
    per_customer = (delivered_in_range(fact, start, end)
                    .groupBy("id_cliente")
                    .agg(F.count(F.lit(1)).alias("n"),
                         F.sum(transit).alias("transit_sum"),
                         F.count(transit).alias("transit_n"),
                         F.count_if(F.coalesce(transit <= FAST_DAYS, F.lit(False))).alias("fast"),
                         F.sum("frete").alias("freight_sum"),
                         F.count("frete").alias("freight_n")))
    return (per_customer
            .join(customers.select("id_cliente", "estado"), "id_cliente")
            .groupBy("estado")
            .agg(F.sum("n").cast("bigint").alias("total_entregas"),
                 F.try_divide(F.sum("transit_sum").cast("double"), F.sum("transit_n"))
                 .alias("tempo_medio"),
                 percent(F.sum("fast"), F.sum("n")).alias("taxa_rapida"),
                 F.try_divide(F.sum("freight_sum").cast("double"), F.sum("freight_n"))
                 .alias("frete_medio"))
            .orderBy(F.desc("total_entregas"), F.asc_nulls_last("estado")))


def delivery_timeline(fact: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Mean transit time, deliveries and freight per order date."""
    return (delivered_in_range(fact, start, end)
            .groupBy(F.col("data_pedido").alias("data"))
            .agg(F.avg("dias_em_transporte").alias("dias_entrega"),
                 F.count(F.lit(1)).alias("total_entregas_dia"),
                 mean("frete").alias("frete_medio_dia"))
            .orderBy("data"))


def delivery_headline(by_channel: DataFrame) -> DataFrame:
    """The fastest channel's row: its mean days and delivery count.

    Shown on the page as the period's headline figures; ``canal_venda`` is
    kept so it is plain which channel they come from.
    """
    return (by_channel
            .orderBy(F.asc("dias_medios_entrega"), F.asc_nulls_last("canal_venda"))
            .limit(1)
            .select("canal_venda", "dias_medios_entrega", "total_entregas"))


def top_delivery_states(by_state: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` states with most deliveries and their mean transit time."""
    return (by_state
            .orderBy(F.desc("total_entregas"), F.asc_nulls_last("estado"))
            .limit(n)
            .select("estado", "total_entregas", "tempo_medio"))


def delivery_state_report(by_state: DataFrame) -> DataFrame:
    """Per-state deliveries as a display table with formatted figures."""
    return (by_state
            .orderBy(F.desc("total_entregas"), F.asc_nulls_last("estado"))
            .select(F.col("estado").alias("Estado"),
                    F.col("total_entregas").alias("Entregas"),
                    days_text(F.col("tempo_medio")).alias("Tempo Médio"),
                    percent_text(F.col("taxa_rapida")).alias("Entrega Rápida"),
                    currency_br(F.col("frete_medio")).alias("Frete Médio")))


def delivery_dashboard(fact: DataFrame, customers: DataFrame, start=DEFAULT_START,
                       end=DEFAULT_END) -> dict[str, DataFrame]:
    """Every view of the delivery page over one materialised, range-filtered fact."""
    window = reusable(in_range(fact, start, end))
    by_channel = delivery_time_by_channel(window, start, end)
    by_state = delivery_by_state(window, customers, start, end)
    return {
        "headline": delivery_headline(by_channel),
        "channels": by_channel,
        "status_mix": delivery_status_mix(window, start, end),
        "top_states": top_delivery_states(by_state),
        "states": delivery_state_report(by_state),
        "timeline": delivery_timeline(window, start, end),
    }


def approx_daily_customers(fact: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact orders and approximate distinct customers per order day, whole history.

    Each day keeps an HLL sketch (Apache DataSketches): small days stay in its
    exact coupon list, large days switch to ``2**lg_config_k`` registers
    (about 0.8% standard error at the default). Sketches merge across map
    tasks, so a very busy day never needs one task to hold its customer set.
    """
    return (fact.groupBy(F.col("data_pedido").alias("data"))
            .agg(F.count(F.lit(1)).alias("total_pedidos"),
                 F.hll_sketch_agg("id_cliente", lg_config_k).alias("_sketch"))
            .select("data", "total_pedidos",
                    F.hll_sketch_estimate("_sketch").cast("double").alias("clientes_aprox"))
            .orderBy("data"))


def delivery_time_quantiles(fact: DataFrame, customers: DataFrame,
                            quantiles=(("mediana", 0.5), ("p90", 0.9))) -> DataFrame:
    """Median and 90th percentile of transit days per state, whole history.

    Transit days take few distinct values (they are bounded by the date
    span), so the quantiles are read off exact counts: deliveries are counted
    per (customer, transit days) map-side, joined to the customer's state,
    re-counted per (state, transit days), and a cumulative count per state
    finds the first value whose rank reaches ``ceil(q * n)``. The window runs
    over one row per distinct transit-day value of a state, never over
    deliveries, so a state holding most deliveries is no harder than any
    other; the result is exact, which is within any approximation bound.
    """
    transit = F.col("dias_em_transporte")
    per_customer = (fact.where(transit.isNotNull())
                    .groupBy("id_cliente", "dias_em_transporte")
                    .agg(F.count(F.lit(1)).alias("n")))
    per_value = (per_customer.join(customers.select("id_cliente", "estado"), "id_cliente")
                 .groupBy("estado", "dias_em_transporte").agg(F.sum("n").alias("n")))
    by_state = Window.partitionBy("estado")
    running = Window.partitionBy("estado").orderBy("dias_em_transporte") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = per_value.select("estado", "dias_em_transporte",
                              F.sum("n").over(running).alias("upto"),
                              F.sum("n").over(by_state).alias("entregas"))
    # The rank is computed in decimal so 0.9 * 70 is 63, not 63.00000000000001.
    picks = [F.min(F.when(F.col("upto") >= F.ceil(F.col("entregas") * F.lit(Decimal(str(q)))),
                          F.col("dias_em_transporte"))).alias(name)
             for name, q in quantiles]
    return (ranked.groupBy("estado")
            .agg(F.first("entregas").cast("bigint").alias("entregas"), *picks)
            .orderBy(F.desc("entregas"), F.asc_nulls_last("estado")))


# Reference SQL (DuckDB) for the default parameters.
_RANGE = "data_pedido BETWEEN DATE '2026-04-01' AND DATE '2026-06-30'"

DELIVERY_TIME_BY_CHANNEL_SQL = with_ctes(*FACT_CTES, select=f"""
SELECT canal_venda, avg(date_diff('day', data_pedido, data_entrega)) AS dias_medios_entrega,
       avg(CASE WHEN status_pedido = 'Entregue' THEN date_diff('day', data_pedido, data_entrega) END)
         AS dias_medios_entrega_sucesso,
       count(*) AS total_entregas,
       count(*) FILTER (WHERE status_pedido = 'Entregue') AS entregas_concluidas
FROM fact WHERE {_RANGE} AND data_entrega IS NOT NULL
GROUP BY canal_venda ORDER BY dias_medios_entrega, canal_venda NULLS LAST""")

DELIVERY_STATUS_MIX_SQL = with_ctes(*FACT_CTES, select=f"""
SELECT status_entrega, count(*) AS quantidade,
       count(*) * 100.0 / sum(count(*)) OVER () AS percentual,
       avg(dias_em_transporte) AS tempo_medio, avg(CAST(frete AS DOUBLE)) AS frete_medio
FROM fact WHERE {_RANGE} GROUP BY status_entrega ORDER BY quantidade DESC, status_entrega""")

DELIVERY_BY_STATE_SQL = with_ctes(*FACT_CUSTOMER_CTES, select=f"""
SELECT c.estado, count(*) AS total_entregas, avg(f.dias_em_transporte) AS tempo_medio,
       count(*) FILTER (WHERE f.dias_em_transporte <= 3) * 100.0 / count(*) AS taxa_rapida,
       avg(CAST(f.frete AS DOUBLE)) AS frete_medio
FROM fact f JOIN dim_customer c ON c.id_cliente = f.id_cliente
WHERE f.{_RANGE} AND f.data_entrega IS NOT NULL
GROUP BY c.estado ORDER BY total_entregas DESC, estado NULLS LAST""")

DELIVERY_TIMELINE_SQL = with_ctes(*FACT_CTES, select=f"""
SELECT data_pedido AS data, avg(dias_em_transporte) AS dias_entrega, count(*) AS total_entregas_dia,
       avg(CAST(frete AS DOUBLE)) AS frete_medio_dia
FROM fact WHERE {_RANGE} AND data_entrega IS NOT NULL GROUP BY data_pedido ORDER BY data""")

DELIVERY_HEADLINE_SQL = with_ctes(*FACT_CTES, select=f"""
SELECT canal_venda, avg(date_diff('day', data_pedido, data_entrega)) AS dias_medios_entrega,
       count(*) AS total_entregas
FROM fact WHERE {_RANGE} AND data_entrega IS NOT NULL
GROUP BY canal_venda ORDER BY dias_medios_entrega, canal_venda NULLS LAST LIMIT 1""")

TOP_DELIVERY_STATES_SQL = with_ctes(*FACT_CUSTOMER_CTES, select=f"""
SELECT c.estado, count(*) AS total_entregas, avg(f.dias_em_transporte) AS tempo_medio
FROM fact f JOIN dim_customer c ON c.id_cliente = f.id_cliente
WHERE f.{_RANGE} AND f.data_entrega IS NOT NULL
GROUP BY c.estado ORDER BY total_entregas DESC, estado NULLS LAST LIMIT 10""")

DELIVERY_TIME_QUANTILES_SQL = with_ctes(*FACT_CUSTOMER_CTES, """per_value AS (
  SELECT c.estado, f.dias_em_transporte AS d, count(*) AS n
  FROM fact f JOIN dim_customer c ON c.id_cliente = f.id_cliente
  WHERE f.dias_em_transporte IS NOT NULL GROUP BY c.estado, f.dias_em_transporte)""",
    """ranked AS (
  SELECT estado, d, sum(n) OVER (PARTITION BY estado ORDER BY d) AS upto,
         sum(n) OVER (PARTITION BY estado) AS total
  FROM per_value)""", select="""
SELECT estado, CAST(max(total) AS BIGINT) AS entregas,
       min(d) FILTER (WHERE upto >= ceil(total * 0.5)) AS mediana,
       min(d) FILTER (WHERE upto >= ceil(total * 0.9)) AS p90
FROM ranked GROUP BY estado ORDER BY entregas DESC, estado NULLS LAST""")

DELIVERY_STATE_REPORT_SQL = with_ctes(*FACT_CUSTOMER_CTES, select=f"""
SELECT estado AS "Estado", total_entregas AS "Entregas",
       format('{{:.1f}}', tempo_medio) || ' dias' AS "Tempo Médio",
       format('{{:.1f}}', taxa_rapida) || '%' AS "Entrega Rápida",
       coalesce('R$ ' || translate(format('{{:,.2f}}', frete_medio), ',.', '.,'), 'R$ 0,00')
         AS "Frete Médio"
FROM (SELECT c.estado, count(*) AS total_entregas, avg(f.dias_em_transporte) AS tempo_medio,
             count(*) FILTER (WHERE f.dias_em_transporte <= 3) * 100.0 / count(*) AS taxa_rapida,
             avg(CAST(f.frete AS DOUBLE)) AS frete_medio
      FROM fact f JOIN dim_customer c ON c.id_cliente = f.id_cliente
      WHERE f.{_RANGE} AND f.data_entrega IS NOT NULL GROUP BY c.estado)
ORDER BY total_entregas DESC, estado NULLS LAST""")
