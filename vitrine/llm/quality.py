"""Text quality by a vote of the most similar labelled texts.

A text is described by how its kinds of characters follow each other and by how
much it repeats itself. A singular value decomposition of labelled texts turns
these counts into a few latent dimensions. The labelled vectors are broadcast;
every document is compared with all of them in blocks of exact cosine products,
and its nearest neighbours' labels are weighted by their similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import hashing
from vitrine.llm.batches import text_chunks
from vitrine.llm.language_id import held_out

SAMPLE = 6000               # labelled documents that vote
SAMPLE_CHARACTERS = 50_000  # longer documents are not taken into the sample
DIMENSIONS = 32
NEIGHBOURS = 25
SHARPNESS = 20.0            # how fast a neighbour's weight falls with its distance
GOOD = 0.7                  # score from which a text is predicted to be good
NO_LABELS = 0.5             # score of every text if there is no labelled one

# Kinds of bytes: letters, capitals, digits, blanks, line ends, and each ASCII mark on its own.
_KINDS = np.zeros(256, np.int64)
_KINDS[65:91], _KINDS[48:58], _KINDS[[9, 32]], _KINDS[[10, 13]] = 1, 2, 3, 4
_MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]
_KINDS[_MARKS] = np.arange(5, 5 + len(_MARKS))
_COUNT = 5 + len(_MARKS)


@dataclass
class Model:
    """Centre and axes of the latent space; vectors and labels of the voters."""

    centre: np.ndarray
    axes: np.ndarray
    voters: np.ndarray
    labels: np.ndarray


def describe(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of features for every text."""
    texts = len(starts) - 1
    kinds = _KINDS[data]
    owner = np.repeat(np.arange(texts), np.diff(starts))
    inside = owner[1:] == owner[:-1]
    codes = owner[1:] * _COUNT ** 2 + kinds[:-1] * _COUNT + kinds[1:]
    pairs = np.bincount(codes[inside], minlength=texts * _COUNT ** 2).reshape(texts, -1)
    shares = np.sqrt(pairs / np.maximum(pairs.sum(axis=1, keepdims=True), 1))
    hashes, before = hashing.word_hashes(data, starts)
    more = np.zeros((texts, 5))
    for i, (a, b) in enumerate(zip(before[:-1].tolist(), before[1:].tolist(), strict=True)):
        if b > a:
            words = hashes[a:b]
            twos = hashing.mix(words[1:] * np.uint64(3) + words[:-1])
            more[i] = ((words[1:] == words[:-1]).sum() / (b - a), len(np.unique(words)) / (b - a) ** 0.9,
                       1 - len(np.unique(twos)) / max(len(twos), 1), np.log10(b - a) / 5,
                       (starts[i + 1] - starts[i]) / (b - a) / 20)
    return np.hstack([shares, more])


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)).astype(np.float32)


def train(texts: list[str], labels: list[int]) -> Model | None:
    """The latent space and voters that labelled texts give; none without texts."""
    if not texts:
        return None
    features = np.vstack([describe(x.data, x.starts) for x in text_chunks(pa.array(texts, pa.string()))])
    centre = features.mean(axis=0)
    values, vectors = np.linalg.eigh((features - centre).T @ (features - centre))
    axes = vectors[:, np.argsort(-values)[:DIMENSIONS]]
    return Model(centre, axes, _unit((features - centre) @ axes), np.array(labels, np.float32))


def votes(model: Model | None, texts: pa.Array) -> np.ndarray:
    """Score of every text, from 0 to 1."""
    if model is None:
        return np.full(len(texts), NO_LABELS)
    scores, count = [np.zeros(0)], min(NEIGHBOURS, len(model.labels))
    for chunk in text_chunks(texts):
        near = _unit((describe(chunk.data, chunk.starts) - model.centre) @ model.axes) @ model.voters.T
        best = np.argpartition(-near, count - 1, axis=1)[:, :count]
        near = np.take_along_axis(near, best, axis=1)
        weights = np.exp(SHARPNESS * (near - near.max(axis=1, keepdims=True)))
        scores.append((weights * model.labels[best]).sum(axis=1) / weights.sum(axis=1))
    return np.clip(np.concatenate(scores), 0, 1).astype(np.float64)


def learn(docs: DataFrame, labels: DataFrame) -> Model | None:
    """Learn from a bounded sample of ``docs(doc_id, text)`` that ``labels(doc_id, quality)`` has labels for.

    The sample is the same in every run. Rows without an id, text or label are
    not used.
    """
    chosen = (labels.where("quality is not null and doc_id is not null").groupBy("doc_id")
              .agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE))
    rows = (docs.where(F.octet_length("text") <= SAMPLE_CHARACTERS).select("doc_id", "text")
            .join(F.broadcast(chosen), "doc_id").orderBy("doc_id").limit(SAMPLE).collect())
    return train([r.text for r in rows], [r.quality for r in rows])


def quality(spark: SparkSession, model: Model | None, text: Column) -> Column:
    """Quality score of a text column; a null text counts as empty."""
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(votes(sent.value, texts))
    return run(text)


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs(doc_id, text)``.

    ``score`` is higher where a good text is likelier; ``predicted`` is 1 from
    ``GOOD`` on. Labels of held-out rows are not learned from, and no score
    depends on anything but the text. Empty texts are scored like others. An
    empty table gives an empty result; other columns are not read.
    """
    model = learn(docs, labels.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        quality(docs.sparkSession, model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of the ``documents`` table under ``root``, learned from its ``labels`` table."""
    return score(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
