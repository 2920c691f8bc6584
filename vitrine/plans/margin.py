"""Gross margin: what order lines earned over what their products cost when sold.

A product's cost price changes over time, so each line is costed at the version
of its product that was in force when the line was first written. Revenue is
the lines' stored subtotal, before freight and discount.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.measures import percent
from vitrine.model import MONEY
from vitrine.operators.asof import in_force
from vitrine.operators.cdc import to_money
from vitrine.plans.gold import REVENUE
from vitrine.plans.silver import FACT_PRODUCT_CTES, with_ctes


def sold_lines(line_changes: DataFrame) -> DataFrame:
    """Current order lines with ``sold_seq``, the sequence number that first wrote them."""
    picked = ("id_pedido", "id_produto", "quantidade", "subtotal")
    return (line_changes.groupBy("id")
            .agg(*[F.max_by(c, "change_seq").alias(c) for c in picked], F.min("change_seq").alias("sold_seq"))
            .withColumn("subtotal", to_money("subtotal")))


def gross_margin(line_changes: DataFrame, product_changes: DataFrame, fact: DataFrame,
                 products: DataFrame, stretch: int | None = None) -> DataFrame:
    """Units, revenue, cost and margin per order month and brand.

    ``line_changes`` and ``product_changes`` are change logs; late and repeated
    rows change nothing. Lines of orders outside ``fact`` and of unknown
    products are left out. Products without a brand form a group of their own.
    ``stretch`` overrides how the as-of join splits busy products.
    """
    costs = product_changes.select(F.col("id").alias("id_produto"), F.col("change_seq").alias("sold_seq"),
                                   to_money("preco_custo").alias("custo_unitario"))
    costed = in_force(sold_lines(line_changes), costs, "id_produto", "sold_seq", "custo_unitario", stretch)
    months = fact.select("id_pedido", F.trunc("data_pedido", "month").alias("mes"))
    by_product = (costed.join(months, "id_pedido").groupBy("mes", "id_produto")
                  .agg(F.sum("quantidade").alias("unidades"), F.sum("subtotal").alias("receita"),
                       F.sum((F.col("quantidade") * F.col("custo_unitario")).cast(MONEY)).alias("custo")))
    return (by_product.join(products.select("id_produto", "marca"), "id_produto")
            .groupBy("mes", "marca")
            .agg(F.sum("unidades").alias("unidades"), F.sum("receita").cast(REVENUE).alias("receita"),
                 F.sum("custo").cast(REVENUE).alias("custo"))
            .withColumn("margem", (F.col("receita") - F.col("custo")).cast(REVENUE))
            .withColumn("margem_percentual", percent(F.col("margem"), F.col("receita"))))


GROSS_MARGIN_SQL = with_ctes(*FACT_PRODUCT_CTES, """lines AS (
  SELECT id, min(change_seq) AS sold_seq, arg_max(id_pedido, change_seq) AS id_pedido,
         arg_max(id_produto, change_seq) AS id_produto, arg_max(quantidade, change_seq) AS quantidade,
         CAST(arg_max(subtotal, change_seq) AS DECIMAL(18,2)) AS subtotal
  FROM itenspedido GROUP BY id)""", """costed AS (
  SELECT l.*, CAST(coalesce(
           (SELECT arg_max(preco_custo, change_seq) FROM produtos p
            WHERE p.id = l.id_produto AND p.change_seq <= l.sold_seq),
           (SELECT arg_min(preco_custo, change_seq) FROM produtos p WHERE p.id = l.id_produto))
         AS DECIMAL(18,2)) AS unit_cost
  FROM lines l)""", select="""
SELECT CAST(date_trunc('month', f.data_pedido) AS DATE) AS mes, d.marca, sum(c.quantidade) AS unidades,
       sum(c.subtotal) AS receita, sum(c.quantidade * c.unit_cost) AS custo,
       sum(c.subtotal) - sum(c.quantidade * c.unit_cost) AS margem,
       CAST(sum(c.subtotal) - sum(c.quantidade * c.unit_cost) AS DOUBLE) * 100
         / nullif(CAST(sum(c.subtotal) AS DOUBLE), 0) AS margem_percentual
FROM costed c JOIN fact f ON f.id_pedido = c.id_pedido JOIN dim_product d ON d.id_produto = c.id_produto
GROUP BY 1, 2""")
