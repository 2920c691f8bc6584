"""Mix a corpus to target weights by iterative proportional fitting.

A corpus has too much of some sources, languages and topics. Given target shares
for each of the three, the operator rakes the tokens of every combination that
occurs until their sums agree with all targets at once, and samples documents
with the resulting probabilities. No document is taken twice, so a combination
gives at most all it has, and what it lacks is made up by the others.
"""

from __future__ import annotations

import warnings
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.session import reusable

DIMENSIONS = ("source", "lang", "topic")
KEEP = 0.6          # expected share of all tokens in the sample
EVENNESS = 0.8      # targets are the shares now to this power: 1 keeps them, 0 makes all equal
TOLERANCE = 1e-4    # largest change of a weight, relative to its tokens, at which raking stops
TURNS = 5           # turns a job
MOST_JOBS = 12
BROADCAST_CELLS = 200_000

# Subject areas, first match wins; texts that match none are "general".
TOPICS = (
    ("legal", r"(?i)\b(licen[cs]ed?|copyright|warranty|lizenz|licencia)\b"),
    ("contact", r"[\w.+-]@[\w-]+\.\w|\(\d{2,4}\) ?\d{3}"),
    ("tabular", r"\S \| \S+ \| \S"),
    ("code", r"[{};]\s*\n|</\w+>"),
)


def topic(text: Column) -> Column:
    """The subject area of a text by the rules in ``TOPICS``; null counts as general."""
    return reduce(lambda rest, rule: F.when(text.rlike(rule[1]), rule[0]).otherwise(rest),
                  reversed(TOPICS), F.lit("general"))


def tokens(text: Column) -> Column:
    """Number of words parted by white space, a text's weight in the mix; null and blank texts weigh 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint")


def described(docs: DataFrame) -> DataFrame:
    """``docs`` as a struct ``row`` beside its ``doc_id``, dimensions, weight and lot for sampling."""
    lot = F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id", "text"), 11) / F.lit(float(1 << 53))
    return docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("doc_id"), F.col("source").alias("source"), F.col("lang").alias("lang"),
                       topic(F.col("text")).alias("topic"), tokens(F.col("text")).alias("n_tokens"), lot.alias("lot"))


def even_targets(cells: DataFrame, dimension: str, evenness: float = EVENNESS) -> DataFrame:
    """Target share of each value: its share of tokens now, to the power ``evenness``."""
    sums = cells.groupBy(dimension).agg(F.pow(F.sum("n_tokens"), F.lit(evenness)).alias("raised"))
    return sums.select(dimension, (F.col("raised") / F.sum("raised").over(Window.partitionBy())).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], keep: float = KEEP) -> DataFrame:
    """``cells`` with ``weight``, the tokens to take of each, and ``probability``.

    ``cells`` has one row for each combination of the dimensions, with its
    ``n_tokens``. ``targets`` has ``(value, target)`` for each dimension; values
    without a target are not taken, and targets need not sum to 1. Each turn
    scales the weights to the targets of one dimension after the other and cuts
    what exceeds a cell's tokens. Where the targets cannot all be met, the
    weights settle between them.
    """
    cells = cells.where("n_tokens > 0")
    for name, target in targets.items():
        target = target.toDF("value", f"{name}_target")
        cells = (cells.join(target, F.col(name).eqNullSafe(F.col("value")), "left").drop("value")
                 .fillna(0.0, [f"{name}_target"]))
    whole = cells.agg(F.sum("n_tokens")).first()[0] or 0
    cells = cells.withColumn("weight", F.col("n_tokens") * F.lit(float(keep)))
    for _ in range(MOST_JOBS):
        for _ in range(TURNS):
            cells = cells.withColumn("before", F.col("weight"))
            for name in targets:
                now = F.sum("weight").over(Window.partitionBy(name))
                cells = cells.withColumn("weight", F.when(now > 0, F.col("weight") * F.col(f"{name}_target")
                                                          * F.lit(whole * keep) / now).otherwise(0.0))
            cells = cells.withColumn("weight", F.least("weight", F.col("n_tokens").cast("double")))
        cells = reusable(cells)
        change = cells.agg(F.max(F.abs(F.col("weight") - F.col("before")) / F.col("n_tokens"))).first()[0]
        if (change or 0) <= TOLERANCE:
            break
    else:
        warnings.warn(f"weights still change by {change:.2g} of their tokens after {MOST_JOBS * TURNS} turns", stacklevel=2)
    return cells.select(*targets, "weight", (F.col("weight") / F.col("n_tokens")).alias("probability"))


def _drawn(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """``docs`` with the probability of their cell, and whether they are drawn.

    The weights are broadcast if they are few, which keeps documents where they
    are; else both sides meet by an ordinary join.
    """
    weights = reusable(weights)
    side = weights.toDF(*(f"of_{x}" for x in DIMENSIONS), "weight", "probability")
    if weights.count() <= BROADCAST_CELLS:
        side = F.broadcast(side)
    same = reduce(lambda a, b: a & b, [F.col(x).eqNullSafe(F.col(f"of_{x}")) for x in DIMENSIONS])
    return (docs.join(side, same, "left").fillna(0.0, ["weight", "probability"])
            .withColumn("sampled", (F.col("lot") < F.col("probability"))))


def mixing_weights(docs: DataFrame, keep: float = KEEP) -> DataFrame:
    """Tokens to take and sampling probability of each source, language and topic in ``described`` rows."""
    cells = reusable(docs.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("n_tokens")))
    return rake(cells, {x: even_targets(cells, x) for x in DIMENSIONS}, keep)


def sample_plan(docs: DataFrame, keep: float = KEEP) -> DataFrame:
    """One row for every document with its dimensions, sampling probability and draw.

    ``probability`` is the chance of the document's combination of source,
    language and topic, and ``sampled`` the draw, which depends on the document
    alone: every run draws the same. Null is a source or language of its own.
    Texts without words weigh nothing and are never drawn. Repeated rows are
    drawn together. An empty table gives an empty result.
    """
    docs = reusable(described(docs).drop("row"))
    return _drawn(docs, mixing_weights(docs, keep)).select(
        "doc_id", *DIMENSIONS, "n_tokens", "probability", "sampled")


def sample(docs: DataFrame, keep: float = KEEP) -> DataFrame:
    """The rows of ``docs`` that ``sample_plan`` draws, with all their columns as they are."""
    docs = described(docs)
    return _drawn(docs, mixing_weights(docs, keep)).where("sampled").select("row.*")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Sampling plan for the ``documents`` table under ``root``."""
    return sample_plan(spark.read.parquet(f"{root}/documents.parquet"))
