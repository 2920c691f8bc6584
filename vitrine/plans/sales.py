"""Sales analytics over the order fact, and the sales page built from them.

Every query takes the fact (one row per order, see ``plans.silver``) and an
inclusive order-date range; cancelled orders count. Because the fact is at
order grain, "distinct orders" is a row count, which avoids the row-multiplying
expansion Spark needs for several distinct counts in one aggregate.

Joins to a dimension aggregate the fact to the dimension key first: the join
then sees one row per product or customer instead of one per order, and the
partial aggregation before the shuffle absorbs hot keys (a best-selling
product, a walk-in counter account). The per-key partial sums add up exactly
to the per-group totals, so the result is unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.formats import compact_count, currency_br, signed_percent, turnover
from vitrine.functions.measures import grand_total, mean, percent
from vitrine.session import reusable
from vitrine.plans.silver import (FACT_CTES, FACT_CUSTOMER_CTES, FACT_PRODUCT_CTES,
                                  ORDER_MONTH, with_ctes)

DEFAULT_START = "2026-04-01"
DEFAULT_END = "2026-06-30"
DEFAULT_AS_OF = "2026-06-30"
RECENT_DAYS = 90
COMPARISON_SHIFT_DAYS = 90
REVENUE = "decimal(28,2)"


def as_date(value) -> Column:
    """A date literal from an ISO string or a ``datetime.date``."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.date):
        return F.lit(value)
    return F.lit(value).cast("date")


def in_range(fact: DataFrame, start, end) -> DataFrame:
    """Fact rows with ``data_pedido`` from ``start`` to ``end``, both included.

    A published fact carries its month folder column; the same range is then
    stated on it too, so Spark skips the months outside the range.
    """
    start_d, end_d = as_date(start), as_date(end)
    rows = fact.where(F.col("data_pedido").between(start_d, end_d))
    if ORDER_MONTH in fact.columns:
        rows = rows.where(F.col(ORDER_MONTH).between(F.trunc(start_d, "month"),
                                                     F.trunc(end_d, "month")))
    return rows


def executive_kpis(fact: DataFrame, start=DEFAULT_START, end=DEFAULT_END,
                   as_of=DEFAULT_AS_OF, recent_days: int = RECENT_DAYS,
                   shift_days: int = COMPARISON_SHIFT_DAYS) -> DataFrame:
    """One row of period KPIs against the period ``shift_days`` earlier.

    One scan covers both periods. Rows are first aggregated per customer with
    conditional sums (a shuffle of at most one row per customer and map task),
    then a global aggregate adds them up; the distinct customer counts become
    counts of customers with a non-zero flag.
    """
    start_d, end_d = as_date(start), as_date(end)
    prev_start, prev_end = F.date_sub(start_d, shift_days), F.date_sub(end_d, shift_days)
    day = F.col("data_pedido")
    total = F.col("total_pedido")
    current = day.between(start_d, end_d)
    recent = current & (day >= F.date_sub(as_date(as_of), recent_days))
    previous = day.between(prev_start, prev_end)
    delivered = current & (F.col("status_pedido") == "Entregue")

    per_customer = (in_range(fact, F.least(prev_start, start_d), end_d)
                    .groupBy("id_cliente")
                    .agg(F.count_if(current).alias("orders"),
                         F.sum(F.when(current, total)).alias("revenue"),
                         F.count(F.when(current, total)).alias("revenue_n"),
                         F.count_if(F.coalesce(delivered, F.lit(False))).alias("delivered"),
                         F.count_if(recent).alias("recent_orders"),
                         F.sum(F.when(current, F.when(recent, total).otherwise(F.lit(0))))
                         .alias("recent_revenue"),
                         F.sum(F.when(previous, total)).alias("prev_revenue"),
                         F.count(F.when(previous, total)).alias("prev_n")))
    totals = per_customer.agg(
        F.count_if(F.col("orders") > 0).alias("total_clientes"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("total_pedidos"),
        F.sum("revenue").cast(REVENUE).alias("receita_total"),
        F.try_divide(F.sum("revenue").cast("double"), F.sum("revenue_n")).alias("ticket_medio"),
        F.coalesce(F.sum("delivered"), F.lit(0)).cast("bigint").alias("pedidos_entregues"),
        F.count_if(F.col("recent_orders") > 0).alias("clientes_ativos_30d"),
        F.sum("recent_revenue").cast(REVENUE).alias("receita_30d"),
        F.sum("prev_revenue").cast(REVENUE).alias("receita_periodo_anterior"),
        F.try_divide(F.sum("prev_revenue").cast("double"), F.sum("prev_n"))
        .alias("ticket_medio_anterior"))

    def change(new: Column, old: Column) -> Column:
        return F.when(old > 0, (new.cast("double") - old.cast("double")) * 100.0
                      / old.cast("double")).otherwise(F.lit(0.0))

    return totals.select(
        "*",
        change(F.col("receita_30d"), F.col("receita_periodo_anterior")).alias("variacao_receita"),
        change(F.col("ticket_medio"), F.col("ticket_medio_anterior")).alias("variacao_ticket"))


def daily_sales(fact: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Orders, customers, revenue, ticket and units per order day, by date."""
    return (in_range(fact, start, end)
            .groupBy(F.col("data_pedido").alias("data"))
            .agg(F.count(F.lit(1)).alias("total_pedidos"),
                 F.count_distinct("id_cliente").alias("clientes_unicos"),
                 F.sum("total_pedido").cast(REVENUE).alias("receita_total"),
                 mean("total_pedido").alias("ticket_medio_dia"),
                 F.sum("quantidade").cast("bigint").alias("itens_vendidos"))
            .orderBy("data"))


def _per_key(fact: DataFrame, key: str) -> DataFrame:
    """Orders, units, revenue and revenue count per ``key`` (pre-join aggregate)."""
    return (fact.groupBy(key)
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("quantidade").alias("units"),
                 F.sum("total_pedido").alias("revenue"),
                 F.count("total_pedido").alias("revenue_n")))


def top_categories(fact: DataFrame, products: DataFrame, start=DEFAULT_START,
                   end=DEFAULT_END, limit: int = 10) -> DataFrame:
    """Categories by revenue with their share of all revenue (taken before the limit)."""
    per_product = _per_key(in_range(fact, start, end), "id_produto")
    per_category = (per_product.join(products.select("id_produto", "categoria"), "id_produto")
                    .groupBy("categoria")
                    .agg(F.sum("orders").cast("bigint").alias("total_pedidos"),
                         F.sum("units").cast("bigint").alias("unidades_vendidas"),
                         F.sum("revenue").cast(REVENUE).alias("receita_total"),
                         F.try_divide(F.sum("revenue").cast("double"), F.sum("revenue_n"))
                         .alias("ticket_medio_categoria")))
    return (per_category
            .withColumn("percentual_receita",
                        percent(F.col("receita_total"), grand_total("receita_total")))
            .orderBy(F.desc("receita_total"), F.asc_nulls_last("categoria"))
            .limit(limit))


def sales_by_region(fact: DataFrame, customers: DataFrame, start=DEFAULT_START,
                    end=DEFAULT_END) -> DataFrame:
    """Revenue, customers, orders and units per (estado, cidade) as stored."""
    per_customer = _per_key(in_range(fact, start, end), "id_cliente")
    return (per_customer
            .join(customers.select("id_cliente", "estado", "cidade"), "id_cliente")
            .groupBy("estado", "cidade")
            .agg(F.count(F.lit(1)).alias("clientes_regiao"),
                 F.sum("orders").cast("bigint").alias("total_pedidos"),
                 F.sum("revenue").cast(REVENUE).alias("receita_total"),
                 F.try_divide(F.sum("revenue").cast("double"), F.sum("revenue_n"))
                 .alias("ticket_medio_regiao"),
                 F.sum("units").cast("bigint").alias("unidades_vendidas"))
            .orderBy(F.desc("receita_total"), F.asc_nulls_last("estado"),
                     F.asc_nulls_last("cidade")))


def top_products(fact: DataFrame, products: DataFrame, start=DEFAULT_START,
                 end=DEFAULT_END, limit: int = 20) -> DataFrame:
    """Product groups (name, category, brand, stock) by revenue, with stock turnover."""
    keys = ["nome_produto", "categoria", "marca", "estoque"]
    per_product = _per_key(in_range(fact, start, end), "id_produto")
    grouped = (per_product.join(products.select("id_produto", *keys), "id_produto")
               .groupBy(*keys)
               .agg(F.sum("orders").cast("bigint").alias("total_pedidos"),
                    F.sum("units").cast("bigint").alias("unidades_vendidas"),
                    F.sum("revenue").cast(REVENUE).alias("receita_total")))
    return (grouped
            .withColumn("estoque_atual", F.col("estoque"))
            .withColumn("giro_estoque",
                        F.when(F.col("estoque") > 0,
                               F.col("unidades_vendidas").cast("double") / F.col("estoque"))
                        .otherwise(F.lit(0.0)))
            .orderBy(F.desc("receita_total"), *[F.asc_nulls_last(k) for k in keys])
            .limit(limit))


def channel_performance(fact: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Sales and delivery success per sales channel, by revenue."""
    return (in_range(fact, start, end)
            .groupBy("canal_venda")
            .agg(F.count(F.lit(1)).alias("total_pedidos"),
                 F.count_distinct("id_cliente").alias("clientes_unicos"),
                 F.sum("total_pedido").cast(REVENUE).alias("receita_total"),
                 mean("total_pedido").alias("ticket_medio"),
                 F.sum("quantidade").cast("bigint").alias("itens_vendidos"),
                 mean("frete").alias("frete_medio"),
                 F.count_if(F.col("status_entrega") == "Entregue").alias("entregas_sucesso"))
            .orderBy(F.desc("receita_total"), F.asc_nulls_last("canal_venda")))


def brand_turnover(fact: DataFrame, products: DataFrame, start=DEFAULT_START,
                   end=DEFAULT_END) -> DataFrame:
    """Units sold against stock per brand and category over a date range.

    Every product of the catalogue counts towards its group's stock, sold or
    not; units and revenue come from the orders in the range (whole order to
    its header product). ``giro_estoque`` is units over stock, 0 without
    stock. Sorted by turnover, highest first.
    """
    per_product = _per_key(in_range(fact, start, end), "id_produto")
    catalogue = products.select("id_produto", "marca", "categoria", "estoque")
    return (catalogue.join(per_product, "id_produto", "left")
            .groupBy("marca", "categoria")
            .agg(F.count(F.lit(1)).alias("produtos"),
                 F.sum("estoque").cast("bigint").alias("estoque_total"),
                 F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("unidades_vendidas"),
                 F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE).alias("receita_total"))
            .withColumn("giro_estoque",
                        F.when(F.col("estoque_total") > 0,
                               F.col("unidades_vendidas").cast("double") / F.col("estoque_total"))
                        .otherwise(F.lit(0.0)))
            .orderBy(F.desc("giro_estoque"), F.asc_nulls_last("marca"),
                     F.asc_nulls_last("categoria")))


# Derived views ---------------------------------------------------------------

def moving_average(window_rows: int = 7) -> Column:
    """Mean revenue of each day's row and the ``window_rows - 1`` rows before it, over the daily result.

    Rows, not calendar days: days without orders are skipped. NULL until a
    full window exists. There is one row per day, so the single ordering
    partition stays small.
    """
    w = Window.orderBy("data").rowsBetween(-(window_rows - 1), 0)
    revenue = F.col("receita_total")
    return F.when(F.count(revenue).over(w) == window_rows,
                  F.try_divide(F.sum(revenue).over(w).cast("double"), F.lit(window_rows)))


def revenue_moving_avg(daily: DataFrame, window_rows: int = 7) -> DataFrame:
    """Each day's revenue and its moving average (see ``moving_average``)."""
    return daily.select("data", "receita_total", moving_average(window_rows).alias("media_movel")).orderBy("data")


def kpi_report(kpis: DataFrame) -> DataFrame:
    """The KPI row plus delivery rate and the header's display texts."""
    return kpis.select(
        "*",
        percent(F.col("pedidos_entregues"), F.col("total_pedidos")).alias("taxa_entrega"),
        currency_br(F.col("receita_30d")).alias("receita_fmt"),
        currency_br(F.col("ticket_medio")).alias("ticket_fmt"),
        signed_percent(F.col("variacao_receita")).alias("variacao_fmt"),
        compact_count(F.col("total_pedidos")).alias("pedidos_fmt"))


def channel_revenue_index(channels: DataFrame) -> DataFrame:
    """Each channel's revenue as a percentage of the largest channel's."""
    top = F.max("receita_total").over(Window.partitionBy())
    return (channels.select("canal_venda", "receita_total",
                            percent(F.col("receita_total"), top).alias("receita_normalizada"))
            .orderBy(F.desc("receita_total"), F.asc_nulls_last("canal_venda")))


def top_city_state_share(regions: DataFrame, n: int = 5) -> DataFrame:
    """Each state's share of the revenue of the ``n`` top-selling cities."""
    top = (regions.orderBy(F.desc("receita_total"), F.asc_nulls_last("estado"),
                           F.asc_nulls_last("cidade"))
           .limit(n))
    per_state = top.groupBy("estado").agg(F.sum("receita_total").cast(REVENUE).alias("receita"))
    return (per_state
            .withColumn("percentual", percent(F.col("receita"), grand_total("receita")))
            .orderBy(F.desc("receita"), F.asc_nulls_last("estado")))


def product_leaderboard(products: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` product groups as display cards."""
    order = [F.desc("receita_total"), F.asc_nulls_last("nome_produto"),
             F.asc_nulls_last("categoria"), F.asc_nulls_last("marca"),
             F.asc_nulls_last("estoque")]
    first = products.orderBy(*order).limit(n)
    return (first.select(
        F.row_number().over(Window.orderBy(*order)).alias("posicao"),
        F.substring("nome_produto", 1, 30).alias("produto"),
        currency_br(F.col("receita_total")).alias("receita"),
        F.col("unidades_vendidas").alias("unidades"),
        turnover(F.col("giro_estoque")).alias("giro"))
        .orderBy("posicao"))


def sales_dashboard(fact: DataFrame, customers: DataFrame, products: DataFrame,
                    start=DEFAULT_START, end=DEFAULT_END,
                    as_of=DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Every view of the sales page over one persisted, range-filtered fact.

    The fact is cut to the widest range any view needs (the KPI comparison
    period reaches ``COMPARISON_SHIFT_DAYS`` back) and materialised once
    (``session.reusable``), so the six queries share one computation of it.
    """
    start_d = as_date(start)
    window = reusable(in_range(fact, F.date_sub(start_d, COMPARISON_SHIFT_DAYS), end))
    kpis = executive_kpis(window, start, end, as_of)
    daily = daily_sales(window, start, end)
    regions = reusable(sales_by_region(window, customers, start, end))
    top = top_products(window, products, start, end)
    channels = reusable(channel_performance(window, start, end))
    return {
        "kpis": kpi_report(kpis),
        "daily": daily.withColumn("media_movel", moving_average()),
        "categories": top_categories(window, products, start, end),
        "regions": regions,
        "city_state_share": top_city_state_share(regions),
        "products": product_leaderboard(top),
        "channels": channels,
        "channel_index": channel_revenue_index(channels),
    }


def page_rows(views: dict[str, DataFrame]) -> DataFrame:
    """A page's views as one frame of ``(view, payload)`` JSON rows."""
    frames = [df.select(F.lit(name).alias("view"),
                        F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]),
                                  {"ignoreNullFields": "false"})
                        .alias("payload"))
              for name, df in views.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


# Reference SQL (DuckDB) for the default parameters.
_RANGE = "data_pedido BETWEEN DATE '2026-04-01' AND DATE '2026-06-30'"

EXECUTIVE_KPIS_SQL = with_ctes(*FACT_CTES, f"""k AS (
  SELECT count(DISTINCT id_cliente) AS total_clientes, count(DISTINCT id_pedido) AS total_pedidos,
         sum(total_pedido) AS receita_total, avg(CAST(total_pedido AS DOUBLE)) AS ticket_medio,
         count(*) FILTER (WHERE status_pedido = 'Entregue') AS pedidos_entregues,
         count(DISTINCT CASE WHEN data_pedido >= DATE '2026-06-30' - INTERVAL 90 DAY
                        THEN id_cliente END) AS clientes_ativos_30d,
         sum(CASE WHEN data_pedido >= DATE '2026-06-30' - INTERVAL 90 DAY
                  THEN total_pedido ELSE 0 END) AS receita_30d
  FROM fact WHERE {_RANGE})""", """p AS (
  SELECT sum(total_pedido) AS receita_periodo_anterior,
         avg(CAST(total_pedido AS DOUBLE)) AS ticket_medio_anterior
  FROM fact WHERE data_pedido BETWEEN DATE '2026-04-01' - INTERVAL 90 DAY
                                  AND DATE '2026-06-30' - INTERVAL 90 DAY)""", select="""
SELECT k.*, p.receita_periodo_anterior, p.ticket_medio_anterior,
  CASE WHEN p.receita_periodo_anterior > 0
       THEN (CAST(k.receita_30d AS DOUBLE) - CAST(p.receita_periodo_anterior AS DOUBLE)) * 100
            / CAST(p.receita_periodo_anterior AS DOUBLE) ELSE 0 END AS variacao_receita,
  CASE WHEN p.ticket_medio_anterior > 0
       THEN (k.ticket_medio - p.ticket_medio_anterior) * 100 / p.ticket_medio_anterior
       ELSE 0 END AS variacao_ticket
FROM k CROSS JOIN p""")

DAILY_SALES_SQL = with_ctes(*FACT_CTES, select=f"""
SELECT data_pedido AS data, count(DISTINCT id_pedido) AS total_pedidos,
       count(DISTINCT id_cliente) AS clientes_unicos, sum(total_pedido) AS receita_total,
       avg(CAST(total_pedido AS DOUBLE)) AS ticket_medio_dia, sum(quantidade) AS itens_vendidos
FROM fact WHERE {_RANGE} GROUP BY data_pedido ORDER BY data""")

TOP_CATEGORIES_SQL = with_ctes(*FACT_PRODUCT_CTES, select=f"""
SELECT categoria, total_pedidos, unidades_vendidas, receita_total, ticket_medio_categoria,
       percentual_receita FROM (
  SELECT p.categoria, count(DISTINCT f.id_pedido) AS total_pedidos,
         sum(f.quantidade) AS unidades_vendidas, sum(f.total_pedido) AS receita_total,
         avg(CAST(f.total_pedido AS DOUBLE)) AS ticket_medio_categoria,
         CAST(sum(f.total_pedido) AS DOUBLE) * 100
           / CAST(sum(sum(f.total_pedido)) OVER () AS DOUBLE) AS percentual_receita
  FROM fact f JOIN dim_product p ON p.id_produto = f.id_produto
  WHERE f.{_RANGE} GROUP BY p.categoria)
ORDER BY receita_total DESC, categoria NULLS LAST LIMIT 10""")

SALES_BY_REGION_SQL = with_ctes(*FACT_CUSTOMER_CTES, select=f"""
SELECT c.estado, c.cidade, count(DISTINCT f.id_cliente) AS clientes_regiao,
       count(DISTINCT f.id_pedido) AS total_pedidos, sum(f.total_pedido) AS receita_total,
       avg(CAST(f.total_pedido AS DOUBLE)) AS ticket_medio_regiao,
       sum(f.quantidade) AS unidades_vendidas
FROM fact f JOIN dim_customer c ON c.id_cliente = f.id_cliente
WHERE f.{_RANGE} GROUP BY c.estado, c.cidade
ORDER BY receita_total DESC, estado NULLS LAST, cidade NULLS LAST""")

TOP_PRODUCTS_SQL = with_ctes(*FACT_PRODUCT_CTES, select=f"""
SELECT p.nome_produto, p.categoria, p.marca, p.estoque, count(DISTINCT f.id_pedido) AS total_pedidos,
       sum(f.quantidade) AS unidades_vendidas, sum(f.total_pedido) AS receita_total,
       p.estoque AS estoque_atual,
       CASE WHEN p.estoque > 0 THEN CAST(sum(f.quantidade) AS DOUBLE) / p.estoque ELSE 0 END
         AS giro_estoque
FROM fact f JOIN dim_product p ON p.id_produto = f.id_produto
WHERE f.{_RANGE} GROUP BY p.nome_produto, p.categoria, p.marca, p.estoque
ORDER BY receita_total DESC, nome_produto NULLS LAST, categoria NULLS LAST, marca NULLS LAST,
         estoque NULLS LAST LIMIT 20""")

CHANNEL_PERFORMANCE_SQL = with_ctes(*FACT_CTES, select=f"""
SELECT canal_venda, count(DISTINCT id_pedido) AS total_pedidos,
       count(DISTINCT id_cliente) AS clientes_unicos, sum(total_pedido) AS receita_total,
       avg(CAST(total_pedido AS DOUBLE)) AS ticket_medio, sum(quantidade) AS itens_vendidos,
       avg(CAST(frete AS DOUBLE)) AS frete_medio,
       count(*) FILTER (WHERE status_entrega = 'Entregue') AS entregas_sucesso
FROM fact WHERE {_RANGE} GROUP BY canal_venda ORDER BY receita_total DESC, canal_venda NULLS LAST""")

REVENUE_MOVING_AVG_SQL = with_ctes(*FACT_CTES, select=f"""
SELECT data, receita_total,
       CASE WHEN count(*) OVER w = 7 THEN CAST(sum(receita_total) OVER w AS DOUBLE) / 7 END
         AS media_movel
FROM (SELECT data_pedido AS data, sum(total_pedido) AS receita_total
      FROM fact WHERE {_RANGE} GROUP BY data_pedido)
WINDOW w AS (ORDER BY data ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
ORDER BY data""")

CHANNEL_REVENUE_INDEX_SQL = with_ctes(*FACT_CTES, select=f"""
SELECT canal_venda, receita_total,
       CAST(receita_total AS DOUBLE) * 100 / nullif(CAST(max(receita_total) OVER () AS DOUBLE), 0)
         AS receita_normalizada
FROM (SELECT canal_venda, sum(total_pedido) AS receita_total FROM fact WHERE {_RANGE}
      GROUP BY canal_venda)
ORDER BY receita_total DESC, canal_venda NULLS LAST""")

TOP_CITY_STATE_SHARE_SQL = with_ctes(*FACT_CUSTOMER_CTES, select=f"""
SELECT estado, sum(receita_total) AS receita,
       CAST(sum(receita_total) AS DOUBLE) * 100
         / CAST(sum(sum(receita_total)) OVER () AS DOUBLE) AS percentual
FROM (SELECT c.estado, c.cidade, sum(f.total_pedido) AS receita_total
      FROM fact f JOIN dim_customer c ON c.id_cliente = f.id_cliente
      WHERE f.{_RANGE} GROUP BY c.estado, c.cidade
      ORDER BY receita_total DESC, estado NULLS LAST, cidade NULLS LAST LIMIT 5)
GROUP BY estado ORDER BY receita DESC, estado NULLS LAST""")

_CURRENCY = "coalesce('R$ ' || translate(format('{{:,.2f}}', CAST({x} AS DOUBLE)), ',.', '.,'), 'R$ 0,00')"

KPI_REPORT_SQL = f"""
SELECT k.*,
       k.pedidos_entregues * 100.0 / nullif(k.total_pedidos, 0) AS taxa_entrega,
       {_CURRENCY.format(x="k.receita_30d")} AS receita_fmt,
       {_CURRENCY.format(x="k.ticket_medio")} AS ticket_fmt,
       coalesce(replace(format('{{:+.1f}}', k.variacao_receita), '.', ',') || '%', '0,0%')
         AS variacao_fmt,
       CASE WHEN k.total_pedidos IS NULL THEN '0'
            WHEN k.total_pedidos >= 1000000 THEN format('{{:.1f}}', k.total_pedidos / 1e6) || 'M'
            WHEN k.total_pedidos >= 1000 THEN format('{{:.1f}}', k.total_pedidos / 1e3) || 'K'
            ELSE CAST(k.total_pedidos AS VARCHAR) END AS pedidos_fmt
FROM ({EXECUTIVE_KPIS_SQL}) k"""

PRODUCT_LEADERBOARD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY receita_total DESC, nome_produto NULLS LAST,
                                categoria NULLS LAST, marca NULLS LAST, estoque NULLS LAST)
            AS INTEGER) AS posicao,
       substr(nome_produto, 1, 30) AS produto,
       {_CURRENCY.format(x="receita_total")} AS receita,
       unidades_vendidas AS unidades,
       format('{{:.2f}}', giro_estoque) || 'x' AS giro
FROM ({TOP_PRODUCTS_SQL}) t
ORDER BY posicao LIMIT 10"""

BRAND_TURNOVER_SQL = with_ctes(*FACT_PRODUCT_CTES, select=f"""
SELECT p.marca, p.categoria, count(*) AS produtos, sum(p.estoque) AS estoque_total,
       coalesce(sum(s.units), 0) AS unidades_vendidas,
       CAST(coalesce(sum(s.revenue), 0) AS DECIMAL(28,2)) AS receita_total,
       CASE WHEN sum(p.estoque) > 0 THEN coalesce(sum(s.units), 0) / sum(p.estoque)
            ELSE 0 END AS giro_estoque
FROM dim_product p
LEFT JOIN (SELECT id_produto, sum(quantidade) AS units, sum(total_pedido) AS revenue
           FROM fact WHERE {_RANGE} GROUP BY id_produto) s ON s.id_produto = p.id_produto
GROUP BY p.marca, p.categoria
ORDER BY giro_estoque DESC, marca NULLS LAST, categoria NULLS LAST""")
