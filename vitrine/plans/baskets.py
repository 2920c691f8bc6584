"""Basket affinity: products that are bought together in one order.

The pairs of a basket are found by joining it with itself. A bulk order with
very many products would put all its pairs into one task, so large baskets are
cut into blocks of products first and the blocks are paired in different tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.measures import percent
from vitrine.plans.silver import CURRENT_LINES_CTE, CURRENT_ORDERS_CTE, with_ctes
from vitrine.session import reusable

BLOCK_PRODUCTS = 500


def baskets(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct ``(id_pedido, id_produto)`` of lines that name a current order."""
    return (lines.select("id_pedido", "id_produto").distinct()
            .join(orders.select(F.col("id").alias("id_pedido")), "id_pedido", "left_semi"))


def pair_counts(held: DataFrame, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """``(id_produto_a, id_produto_b, cestas_juntas)``: baskets that hold both products, a < b."""
    size = F.count("*").over(Window.partitionBy("id_pedido"))
    blocks = F.ceil(size / F.lit(block)).cast("int")
    sized = held.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("id_produto"), "blocks"))
    left = sized.select("id_pedido", "block", F.col("id_produto").alias("id_produto_a"))
    right = sized.select("id_pedido", F.col("id_produto").alias("id_produto_b"),
                         F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - F.lit(1).cast("bigint"))).alias("block"))
    return (left.join(right, ["id_pedido", "block"]).where("id_produto_a < id_produto_b")
            .groupBy("id_produto_a", "id_produto_b").agg(F.count("*").alias("cestas_juntas")))


def basket_affinity(lines: DataFrame, orders: DataFrame, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """Every pair of products found together, with its confidence both ways and its lift.

    A basket is the set of products on an order's lines. ``confianca_ab`` is the
    share of baskets with a that also hold b; a ``lift`` above 1 says that the
    two meet more often than chance would have it.
    """
    held = reusable(baskets(lines, orders))
    total = held.select(F.count_distinct("id_pedido").alias("n"))
    single = held.groupBy("id_produto").agg(F.count("*").alias("cestas"))
    a = single.select(F.col("id_produto").alias("id_produto_a"), F.col("cestas").alias("cestas_a"))
    b = single.select(F.col("id_produto").alias("id_produto_b"), F.col("cestas").alias("cestas_b"))
    together = F.col("cestas_juntas")
    return (pair_counts(held, block).join(a, "id_produto_a").join(b, "id_produto_b").crossJoin(F.broadcast(total))
            .select("id_produto_a", "id_produto_b", "cestas_juntas", "cestas_a", "cestas_b",
                    percent(together, F.col("cestas_a")).alias("confianca_ab"),
                    percent(together, F.col("cestas_b")).alias("confianca_ba"),
                    (together.cast("double") * F.col("n") / (F.col("cestas_a").cast("double") * F.col("cestas_b")))
                    .alias("lift")))


BASKET_AFFINITY_SQL = with_ctes(CURRENT_ORDERS_CTE, CURRENT_LINES_CTE, """held AS (
  SELECT DISTINCT id_pedido, id_produto FROM current_lines
  WHERE id_pedido IN (SELECT id FROM current_orders))""", """single AS (
  SELECT id_produto, count(*) AS n FROM held GROUP BY 1)""", select="""
SELECT a.id_produto AS id_produto_a, b.id_produto AS id_produto_b, count(*) AS cestas_juntas,
       any_value(sa.n) AS cestas_a, any_value(sb.n) AS cestas_b,
       count(*) * 100.0::DOUBLE / any_value(sa.n) AS confianca_ab,
       count(*) * 100.0::DOUBLE / any_value(sb.n) AS confianca_ba,
       count(*)::DOUBLE * (SELECT count(DISTINCT id_pedido) FROM held)
         / (any_value(sa.n)::DOUBLE * any_value(sb.n)) AS lift
FROM held a JOIN held b ON a.id_pedido = b.id_pedido AND a.id_produto < b.id_produto
JOIN single sa ON sa.id_produto = a.id_produto JOIN single sb ON sb.id_produto = b.id_produto
GROUP BY 1, 2""")
