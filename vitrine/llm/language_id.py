"""Language identification of code-switched text with a linear-chain conditional random field.

Every word gets a score for each language from its first and last letters, its
letter triples and the word itself (its affixes, n-grams and lexicon entry).
Learned transitions say how likely the language changes between words, and the
forward-backward algorithm turns both into the probability of each language at
each word. A text's language is the one with the most words.

The model is learned from a bounded sample of labelled documents. All texts are
then labelled whole, in stretches of at most ``STRETCH`` words that are worked
on side by side, so one very long text takes no longer than many short ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm import hashing
from vitrine.llm.batches import flat_texts, text_chunks

SAMPLE_A_LANGUAGE = 200     # labelled documents that the model is learned from, for each language
SAMPLE_CHARACTERS = 20_000  # longer documents are not taken into the sample
SAMPLE_WORDS = 80_000      # words of the sample that training takes, in stretches from all its documents
STRETCH = 64
ROUNDS = 25
UNKNOWN = "und"
_SLOTS = 1 << 16
_RESULT = "lang string, score double, shares array<double>"


@dataclass
class Model:
    """Languages, weights of hashed features, and log weights of language changes."""

    languages: list[str]
    weights: np.ndarray
    changes: np.ndarray


def _features(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words before each text; four features a word; all letter triples, and where each word's begin."""
    begins, ends, before = hashing.words(data, starts)
    sums = hashing.running_hash(data, fold_case=True)
    spans = [(begins, np.minimum(begins + 3, ends)), (np.maximum(ends - 2, begins), ends),
             (np.maximum(ends - 4, begins), ends), (begins, ends)]
    whole = np.stack([(hashing.span_hashes(sums, a, b) + np.uint64(i)) % np.uint64(_SLOTS - 1)
                      for i, (a, b) in enumerate(spans)], axis=1).astype(np.int32)
    counts = np.maximum(ends - begins - 2, 0)
    first = np.cumsum(counts) - counts
    at = np.arange(counts.sum()) + np.repeat(begins - first, counts)
    low = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    triples = ((low[at] << 16 | low[at + 1] << 8 | low[at + 2]) * np.uint32(2654435761) >> np.uint32(16)).astype(np.int32)
    return before, whole, triples, np.append(first, len(triples))


def _word_scores(weights: np.ndarray, whole: np.ndarray, triples: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Score of every language at every word."""
    scores = weights[0][whole].sum(axis=1)
    sums = np.zeros((len(triples) + 1, weights.shape[2]))
    np.cumsum(weights[1][triples], axis=0, out=sums[1:])
    return scores + (sums[first[1:]] - sums[first[:-1]]) / np.sqrt(np.maximum(np.diff(first), 1))[:, None]


def _stretches(before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and length of the stretches that the texts are cut into."""
    counts = -(-np.diff(before) // STRETCH)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = np.repeat(before[:-1], counts) + place * STRETCH
    return starts, np.minimum(np.repeat(before[1:], counts) - starts, STRETCH)


def _chances(scores: np.ndarray, changes: np.ndarray, starts: np.ndarray,
             lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all stretches at once: languages of words, and expected changes."""
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    odds = np.exp(scores - scores.max(axis=1, keepdims=True))
    turn = np.exp(changes)
    ahead, back = np.empty_like(odds), np.ones_like(odds)
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), "left")
    for t in range(longest):
        at = starts[:active[t]] + t
        now = odds[at] * (ahead[at - 1] @ turn) if t else odds[at]
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    total = np.zeros_like(turn)
    for t in range(longest - 2, -1, -1):
        at = starts[:active[t + 1]] + t
        later = odds[at + 1] * back[at + 1]
        now = later @ turn.T
        total += turn * (ahead[at].T @ (later / (ahead[at] * now).sum(axis=1, keepdims=True)))
        back[at] = now / now.sum(axis=1, keepdims=True)
    chances = ahead * back
    return chances / chances.sum(axis=1, keepdims=True), total


def train(texts: list[str], labels: list[str]) -> Model:
    """Learn a model by maximum likelihood from texts that are each in one language.

    Stretches of different texts are put one after the other, so that the model
    also sees changes of language within a stretch.
    """
    languages = sorted(set(labels))
    if not languages:
        return Model([], np.zeros((2, _SLOTS, 0), np.float32), np.zeros((0, 0)))
    draw = np.random.default_rng(7)
    before, whole, triples, first = _features(*flat_texts(pa.array(texts, pa.string())))
    owner = np.repeat(np.searchsorted(languages, labels), np.diff(before))
    pieces = np.arange(0, len(owner), 20)
    pieces = draw.permutation(pieces)[:SAMPLE_WORDS // 20]
    words = (pieces[:, None] + np.arange(20)).ravel()
    words = words[words < len(owner)]
    whole, truth = whole[words], owner[words]
    counts = np.diff(first)[words]
    at = np.arange(counts.sum()) + np.repeat(first[words] - np.cumsum(counts) + counts, counts)
    triples, first = triples[at], np.append(0, np.cumsum(counts))
    triple_owner, share = np.repeat(np.arange(len(words)), counts), 1 / np.sqrt(np.maximum(counts, 1))
    starts, lengths = _stretches(np.array([0, len(words)]))
    right = np.eye(len(languages))[truth]
    seen = np.zeros((len(languages), len(languages)))
    linked = np.ones(len(words), bool)
    linked[starts] = False
    later = np.flatnonzero(linked)
    np.add.at(seen, (truth[later - 1], truth[later]), 1)
    model = Model(languages, np.zeros((2, _SLOTS, len(languages)), np.float32), np.zeros_like(seen))
    speed, speed_changes = np.full(model.weights.shape, 1e-6), np.full(seen.shape, 1e-6)
    for _ in range(ROUNDS):
        scores = _word_scores(model.weights, whole, triples, first)
        chances, total = _chances(scores, model.changes, starts, lengths)
        miss = right - chances
        step = np.stack([
            np.stack([np.bincount(whole.ravel(), np.repeat(miss[:, k], 4), _SLOTS) for k in range(len(languages))], 1),
            np.stack([np.bincount(triples, (miss[:, k] * share)[triple_owner], _SLOTS) for k in range(len(languages))], 1),
        ]) - 0.01 * model.weights
        speed += step ** 2
        model.weights += (0.3 * step / np.sqrt(speed)).astype(np.float32)
        step = seen - total
        speed_changes += step ** 2
        model.changes += 0.3 * step / np.sqrt(speed_changes)
    return model


def learn(docs: DataFrame) -> Model:
    """Learn from labelled rows of ``docs(doc_id, text, lang)``, a bounded sample for each language.

    The sample is the same in every run. Rows without text, label or ``doc_id``
    are not used.
    """
    able = docs.where("lang is not null and doc_id is not null").where(
        F.octet_length("text").between(1, SAMPLE_CHARACTERS))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = able.select("doc_id", "lang").withColumn("place", place).where(F.col("place") <= SAMPLE_A_LANGUAGE)
    rows = (able.select("doc_id", "text", "lang").join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")
            .orderBy("doc_id").collect())
    return train([r.text for r in rows], [r.lang for r in rows])


def _has_letter(data: np.ndarray) -> bool:
    low = data | 32
    return bool(((low >= 97) & (low <= 122)).any()) or any(map(str.isalpha, data.tobytes().decode("utf8", "replace")))


def label(model: Model, texts: pa.Array) -> pa.Array:
    """Language, score and share of each language for every text."""
    names, scores, shares = [], [], []
    for chunk in text_chunks(texts):
        before, whole, triples, first = _features(chunk.data, chunk.starts)
        if model.languages:
            chances, _ = _chances(_word_scores(model.weights, whole, triples, first), model.changes, *_stretches(before))
            sums = np.vstack([np.zeros(len(model.languages)), np.cumsum(chances, axis=0)])
            mass = sums[before[1:]] - sums[before[:-1]]
        for i, (a, b) in enumerate(zip(chunk.starts[:-1].tolist(), chunk.starts[1:].tolist(), strict=True)):
            if model.languages and _has_letter(chunk.data[a:b]):
                share = mass[i] / mass[i].sum()
                best = int(share.argmax())
                names.append(model.languages[best])
                scores.append(min(float(share[best]), 1.0))
                shares.append(share)
            else:
                names.append(UNKNOWN)
                scores.append(0.0)
                shares.append(np.zeros(len(model.languages)))
    return pa.StructArray.from_arrays(
        [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(shares, pa.list_(pa.float64()))],
        ["lang", "score", "shares"])


def language(spark: SparkSession, model: Model, text: Column) -> Column:
    """A struct of the ``lang``, ``score`` and ``shares`` (in order of ``model.languages``) of a text column.

    ``lang`` is ``und`` with score 0 if the text is null or has no letter, or if
    the model knows no language.
    """
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf(_RESULT)
    def run(texts: pa.Array) -> pa.Array:
        return label(sent.value, texts)
    # Spark would run a deterministic function again for each filter on its result.
    return run.asNondeterministic()(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure with: a quarter, by its id's CRC-32."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def identify(docs: DataFrame) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score, shares)`` for every row of ``docs(doc_id, text, lang)``.

    ``score`` is the share of the text in the predicted language, ``shares`` that
    of every language. The model learns from rows that are not held out; the
    label of a row has no part in its prediction. Repeated rows are labelled
    alike. An empty table gives an empty result; other columns are not read.
    """
    model = learn(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", language(docs.sparkSession, model, F.col("text")).alias("found"))
    names = F.array(*map(F.lit, model.languages)).cast("array<string>")
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("found.lang").alias("lang_pred"),
                        F.col("found.score").alias("score"),
                        F.map_from_arrays(names, "found.shares").alias("shares"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of the ``documents`` table under ``root``."""
    return identify(spark.read.parquet(f"{root}/documents.parquet"))
