"""Exact deduplication with the frequent texts taken out before the shuffle.

Texts are equal when they are identical after lower-casing A-Z; each is stood
for by its SHA-256 digest. A text that fills a large share of the rows would
send them all to one task. A Misra-Gries summary (``freqItems``) finds every
digest that may be that frequent, at most ``1 / SUPPORT`` of them. Their rows
are counted exactly, and the winners are broadcast, so copies of frequent texts
are settled where they are read. All other digests are grouped by an ordinary
shuffle, where none holds more than ``SUPPORT`` of the rows.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.session import reusable

SUPPORT = 0.001


def digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of a text with A-Z lower-cased; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.length(text) == F.octet_length(text)
    folded = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.sha2(folded.cast("binary"), 256)


def frequent_winners(digests: DataFrame, support: float = SUPPORT) -> DataFrame:
    """``(text_sha256, keep_id, group_size)`` of the texts that fill ``support`` of the rows.

    ``digests`` has ``doc_id`` and ``text_sha256``. The summary may name rarer
    digests too; every one it names is counted exactly, so each row is right.
    """
    named = (digests.stat.freqItems(["text_sha256"], support)
             .select(F.explode("text_sha256_freqItems").alias("text_sha256")))
    return (digests.join(F.broadcast(named), "text_sha256", "left_semi").groupBy("text_sha256")
            .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))


def mark_copies(docs: DataFrame) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs(doc_id, text)``.

    Of equal texts the row with the largest ``doc_id`` stays. Null and empty
    texts are equal. Rows that repeat a ``doc_id`` share its fate. A row without
    a ``doc_id`` counts in its group, but stays only if no row of it has one. An
    empty table gives an empty result; other columns are not read.
    """
    digests = reusable(docs.select("doc_id", digest(F.col("text")).alias("text_sha256")))
    winners = reusable(frequent_winners(digests))
    group = Window.partitionBy("text_sha256")
    settled = digests.join(F.broadcast(winners), "text_sha256")
    others = (digests.join(F.broadcast(winners), "text_sha256", "left_anti")
              .withColumn("keep_id", F.max("doc_id").over(group))
              .withColumn("group_size", F.count("*").over(group)))
    return settled.unionByName(others).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without copies: of equal texts, one row with the largest ``doc_id``.

    All columns are returned as they are, whatever their names. Repeated rows
    leave one, and so do equal texts that all lack a ``doc_id``.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("doc_id"), digest(F.col("text")).alias("text_sha256"))
    winners = F.broadcast(reusable(frequent_winners(rows.select("doc_id", "text_sha256"))))
    best = Window.partitionBy("text_sha256").orderBy(F.col("doc_id").desc_nulls_last())
    return (rows.join(winners, "text_sha256", "left")
            .where("group_size is null or doc_id <=> keep_id")
            .withColumn("place", F.row_number().over(best)).where("place = 1").select("row.*"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal texts in the ``documents`` table under ``root``, and the row that stays of each."""
    return mark_copies(spark.read.parquet(f"{root}/documents.parquet"))
