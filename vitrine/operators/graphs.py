"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import reusable


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; root is the smallest node it reaches.

    Each turn points every node's neighbours at the smallest one among them, so
    chains halve and any graph becomes stars in a few turns. A node with very
    many links is only ever aggregated or joined, never gathered. Each turn's
    links are stored, which cuts the plan's lineage. An empty input gives an
    empty result; links of a node to itself and repeated links change nothing.
    """
    links = reusable(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .where("a <> b").distinct())
    before = None
    while (now := _state(links)) != before:
        before = now
        if not now[0]:
            break
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        wide = (both.join(low, "a").where("b > a")
                .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        low = wide.groupBy("a").agg(F.min("b").alias("low"))
        near = (wide.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                .union(low))
        links = reusable(near.distinct())
    roots = links.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("root"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
