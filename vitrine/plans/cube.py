"""Gold sales cube: monthly sales by channel, state and category, with all subtotals.

Orders and revenue add up, distinct customers do not: one who buys through two
channels counts once in the total. Counting them exactly for each of the eight
groupings would copy every order eight times. Instead each customer's rows of a
month are marked once: the first of all, the first of each channel and the first
of each category. A state belongs to the customer, so it needs no mark. Every
distinct count is then a sum of marks, and the cube is built from a few summed
cells a month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.plans.gold import REVENUE
from vitrine.plans.sales import in_range
from vitrine.plans.silver import FACT_CTES, FACT_CUSTOMER_CTES, FACT_PRODUCT_CTES, with_ctes

FIRST_DAY, LAST_DAY = "0001-01-01", "9999-12-31"
AXES = ("canal_venda", "estado", "categoria")
# Marks by which a customer counts, by the axes that split a customer's own rows.
MARKS = {(): "once", ("canal_venda",): "by_channel", ("categoria",): "by_category",
         ("canal_venda", "categoria"): "by_both"}


def sales_cells(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sums and customer marks per month, channel, state and category."""
    bought = (fact.groupBy(F.trunc("data_pedido", "month").alias("mes"), "id_cliente", "canal_venda", "id_produto")
              .agg(F.count("*").alias("pedidos"), F.sum("total_pedido").alias("receita"),
                   F.sum("quantidade").alias("itens"))
              .join(products.select("id_produto", "categoria"), "id_produto", "left")
              .groupBy("mes", "id_cliente", "canal_venda", "categoria")
              .agg(*[F.sum(x).alias(x) for x in ("pedidos", "receita", "itens")]))

    def first_of(axes: tuple[str, ...]) -> Column:
        rows = Window.partitionBy("mes", "id_cliente", *axes).orderBy("canal_venda", "categoria")
        return ((F.row_number().over(rows) == 1) & F.col("id_cliente").isNotNull()).cast("bigint")

    marked = bought.select("*", *[first_of(axes).alias(mark) for axes, mark in MARKS.items()])
    return (marked.join(customers.select("id_cliente", "estado"), "id_cliente", "left")
            .groupBy("mes", *AXES)
            .agg(*[F.sum(x).alias(x) for x in ("pedidos", "receita", "itens", *MARKS.values())]))


def sales_cube(fact: DataFrame, customers: DataFrame, products: DataFrame,
               start=FIRST_DAY, end=LAST_DAY) -> DataFrame:
    """Orders, distinct customers, revenue and units for every subset of channel, state and category.

    ``nivel`` names the subset: 4 for the channel, plus 2 for the state, plus 1
    for the category. Columns outside it are NULL; NULL inside it is a group of
    its own (customer or product unknown). ``start`` and ``end`` bound the order
    date, both included.
    """
    cells = sales_cells(in_range(fact, start, end), customers, products)
    kept = {axis: F.lit(1) - F.grouping(axis) for axis in AXES}
    customers_by_marks = F.lit(None)
    for axes, mark in MARKS.items():
        wanted = [kept[x] == int(x in axes) for x in ("canal_venda", "categoria")]
        customers_by_marks = F.when(wanted[0] & wanted[1], F.sum(mark)).otherwise(customers_by_marks)
    subsets = [["mes", *(a for i, a in enumerate(AXES) if level >> (2 - i) & 1)] for level in range(8)]
    return (cells.groupingSets([[F.col(c) for c in s] for s in subsets], "mes", *AXES)
            .agg((kept["canal_venda"] * 4 + kept["estado"] * 2 + kept["categoria"]).cast("int").alias("nivel"),
                 F.sum("pedidos").alias("total_pedidos"), customers_by_marks.alias("clientes_unicos"),
                 F.sum("receita").cast(REVENUE).alias("receita_total"), F.sum("itens").alias("itens_vendidos"))
            .select("mes", "nivel", *AXES, "total_pedidos", "clientes_unicos", "receita_total", "itens_vendidos"))


SALES_CUBE_SQL = with_ctes(*FACT_CUSTOMER_CTES, *FACT_PRODUCT_CTES[len(FACT_CTES):], """wide AS (
  SELECT CAST(date_trunc('month', f.data_pedido) AS DATE) AS mes, f.canal_venda, c.estado, p.categoria,
         f.id_cliente, f.total_pedido, f.quantidade
  FROM fact f LEFT JOIN dim_customer c USING (id_cliente) LEFT JOIN dim_product p USING (id_produto))""", select="""
SELECT mes, CAST(7 - grouping(canal_venda, estado, categoria) AS INTEGER) AS nivel, canal_venda, estado, categoria,
       count(*) AS total_pedidos, count(DISTINCT id_cliente) AS clientes_unicos,
       sum(total_pedido) AS receita_total, sum(quantidade) AS itens_vendidos
FROM wide GROUP BY mes, CUBE (canal_venda, estado, categoria)""")
