"""Clean, deduplicate, mix and pack a document collection for language-model training.

``STAGES`` lists the steps in order. Each takes the documents that the step
before kept, as they were stored, and returns the ones that it keeps with the
columns they came with; the last returns where each document lies in the packed
training sequences. Documents without a ``doc_id`` go through all steps like the
others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import exact_dedup, jaccard_join, language_id, mixing, packing
from vitrine.session import reusable, work_dir

FEW_IDS = 100_000  # ids that may be sent to every executor


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; ``lang`` becomes the language found."""
    model = language_id.learn(docs.where(~language_id.held_out(F.col("doc_id"))))
    rows = docs.select(F.struct("*").alias("row"), language_id.language(spark, model, F.col("text")).lang.alias("found"))
    return rows.where(F.col("found") != language_id.UNKNOWN).select(
        F.col("row").withField("lang", F.col("found")).alias("row")).select("row.*")


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by near-duplicate texts, the one with the smallest ``doc_id``.

    Texts that share a ``doc_id``, or have none, are told apart by a hash of
    the text; equal texts must be gone already.
    """
    again = reusable(docs.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("shared_id")))
    if again.limit(FEW_IDS + 1).count() <= FEW_IDS:
        again = F.broadcast(again)
    own = F.when(F.col("doc_id").isNull() | F.col("shared_id").isNotNull(), F.xxhash64("doc_id", "text")).otherwise(F.col("doc_id"))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text").join(again, F.col("doc_id") == F.col("shared_id"), "left")
    first = (jaccard_join.near_duplicates(rows.select(own.alias("doc_id"), "text"))
             .where("doc_id = component_id").select(F.col("doc_id").alias("own_id")).distinct())
    return rows.select("row", own.alias("own_id")).join(first, "own_id", "left_semi").select("row.*")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample of the documents with sources, languages and topics nearer to even."""
    return mixing.sample(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("exact_copies", without_copies),
    ("near_copies", without_near_copies),
    ("mix", mixed),
    ("pack", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``, storing what each one keeps."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
