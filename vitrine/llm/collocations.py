"""Phrases of words that stand together more often than their parts would by chance.

Counting every short sequence of words in a plain table would first write out all
of them. Here each task indexes its texts instead: an FM-index over word numbers,
that is the texts' suffixes in order of their first words and the word before
each. A phrase is a stretch of neighbouring suffixes. Knowing the word before
each suffix extends all phrases to the left at once, and the order of the
suffixes extends them to the right, so every distinct phrase comes out once per
index, with its count. The phrases travel in compressed lists, dealt by their
first two words, and where a phrase's lists meet its counts are added up.

Phrases are short, so suffixes are only put in order as deep as the longest one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm import batches, hashing
from vitrine.session import reusable

LONGEST = 3  # words
LEAST = 10  # occurrences
PERCENT = 50
TOP = 2000
SHARD_BYTES = 4 << 20  # text in one index
BUCKET_BYTES = 8 << 20  # text whose phrases are added up together
UNKNOWN = "und"
LISTS = "lang string, bucket int, phrases binary, size int, counts binary"

_STOPS = np.zeros(256, np.int32)
_STOPS[list(b".,;:!?\n\x0b\x0c\r")] = 1
# Lower case for A-Z, a space for everything that parts words.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[_STOPS > 0] = 32


class PhraseIndex:
    """FM-index of numbered words; 0 ends a piece, and no phrase reaches over it.

    ``order`` holds where each suffix starts, sorted by its first ``depth`` words.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self.text = np.r_[text, np.zeros(depth, text.dtype)]
        self.depth = depth
        names, size = text, int(text.max(initial=0)) + 1
        for i in range(1, depth):
            names = np.unique(names * np.int64(size) + self.text[i:len(text) + i], return_inverse=True)[1]
        self.order = np.argsort(names, kind="stable").astype(np.int32)
        self.before = self.text[self.order - 1]

    def words(self) -> np.ndarray:
        """Where the suffixes of each single word begin in ``order``, as marks."""
        first = self.text[self.order]
        return np.r_[True, first[1:] != first[:-1]][:len(first)]

    def extend_left(self, marks: np.ndarray) -> np.ndarray:
        """Marks of all phrases made by putting a word before each phrase of ``marks``.

        Suffixes with the same word before them keep their order when that word
        is taken in, so sorting by it gives the new suffixes' places.
        """
        source = np.argsort(self.before, kind="stable")
        word, phrase = self.before[source], np.cumsum(marks)[source]
        return np.r_[True, (word[1:] != word[:-1]) | (phrase[1:] != phrase[:-1])][:len(marks)]

    def extend_right(self, marks: np.ndarray, length: int) -> np.ndarray:
        """Marks of all phrases made by putting a word after each phrase of ``length`` words."""
        word = self.text[self.order + length]
        return marks | np.r_[True, word[1:] != word[:-1]][:len(marks)]

    def phrases(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Each distinct phrase as a row of its words, and its count, by length."""
        marks = self.words()
        for length in range(1, self.depth + 1):
            if length == 2:
                marks = self.extend_left(marks)
            elif length > 2:
                marks = self.extend_right(marks, length - 1)
            first = np.flatnonzero(marks)
            held = self.text[self.order[first][:, None] + np.arange(length)]
            inside = (held > 0).all(1)
            yield held[inside], np.diff(np.r_[first, len(marks)])[inside]


def numbered_words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Word numbers with 0 after each piece, the words that the numbers from 1 on stand for, and their hashes."""
    plain = _PLAIN[data]
    begins, ends, before = hashing.words(plain, starts)
    keys = hashing.span_hashes(hashing.running_hash(plain), begins, ends)
    keys, example, number = np.unique(keys, return_index=True, return_inverse=True)
    piece = np.cumsum(_STOPS[data])[begins]
    last = np.r_[piece[1:] != piece[:-1], True][:len(begins)]
    last[before[1:][before[1:] > 0] - 1] = True
    raw = plain.tobytes()
    words = pa.array([raw[a:b] for a, b in zip(begins[example].tolist(), ends[example].tolist(), strict=True)], pa.binary())
    return np.insert(number.astype(np.int32) + 1, np.flatnonzero(last) + 1, 0), words.cast(pa.string()), keys


def packed(phrases: pa.Array, counts: np.ndarray) -> dict:
    """A list of phrases, each ended by a line feed, and their counts as compressed bytes."""
    text = phrases.buffers()[2]
    bounds = np.frombuffer(phrases.buffers()[1], np.int32)[phrases.offset:][[0, len(phrases)]].tolist()
    return {"phrases": pa.compress(text[bounds[0]:bounds[1]], "zstd", asbytes=True), "size": bounds[1] - bounds[0],
            "counts": batches.planes(counts)}


def unpacked(phrases: bytes, size: int) -> pa.Array:
    """The phrases that ``packed`` has written."""
    text = pa.decompress(phrases, size, "zstd")
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10).astype(np.int32) + 1
    lines = pa.StringArray.from_buffers(len(ends), pa.py_buffer(np.r_[np.int32(0), ends]), text)
    return lines


def _count(longest: int, buckets: int):
    """Task that lists each index's phrases with their counts; the empty phrase counts all words."""
    def lists(lang: str, chunk: batches.Texts) -> Iterator[dict]:
        text, words, keys = numbered_words(chunk.data, chunk.starts)
        yield {"lang": lang, "bucket": 0, **packed(pa.array(["\n"]), np.array([np.count_nonzero(text)]))}
        for held, counts in PhraseIndex(text, longest).phrases():
            with np.errstate(over="ignore"):
                start = hashing.mix(sum((keys[x - 1] * np.uint64(3 + i) for i, x in enumerate(held.T[:2])), np.uint64(0)))
            bucket = (start % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            parts = [words.take(pa.array(x[order] - 1)) for x in held.T]
            phrases = pc.binary_join_element_wise(pc.binary_join_element_wise(*parts, " "), "\n", "")
            counts, cuts = counts[order], np.searchsorted(bucket[order], np.arange(buckets + 1)).tolist()
            for b, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                if hi > lo:
                    yield {"lang": lang, "bucket": b, **packed(phrases[lo:hi], counts[lo:hi])}

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("lang", pa.string()), ("bucket", pa.int32()), ("phrases", pa.binary()), ("size", pa.int32()),
                            ("counts", pa.binary())])
        for batch in rows:
            for lang in pc.unique(batch.column(0)).to_pylist():
                texts = batch.column(1).filter(pc.equal(batch.column(0), lang))
                for chunk in batches.text_chunks(texts, SHARD_BYTES):
                    yield pa.RecordBatch.from_pylist(list(lists(lang, chunk)), schema)
                    batches.release_memory()
    return run


def _add_up(least: int):
    """Group task that sums the counts of one bucket's phrases and keeps the frequent ones."""
    def run(table: pa.Table) -> pa.Table:
        phrases = pa.chunked_array([unpacked(p.as_py(), n.as_py()) for p, n in zip(table["phrases"], table["size"])])
        counts = pa.array(batches.joined(table["counts"], np.int64))
        sums = pa.table({"phrase": phrases, "f": counts}).group_by("phrase", use_threads=False).aggregate([("f", "sum")])
        kept = sums.filter(pc.or_(pc.greater_equal(sums["f_sum"], least), pc.equal(sums["phrase"], "\n")))
        del phrases, counts, sums
        batches.release_memory()
        return pa.table({"lang": pa.repeat(table["lang"][0], len(kept)),
                         "phrase": pc.binary_slice(kept["phrase"].cast(pa.binary()), 0, -1).cast(pa.string()),
                         "f": kept["f_sum"]})
    return run


def phrase_counts(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """``(lang, phrase, f)`` of all phrases up to ``longest`` words that occur ``least`` times in a language.

    The row with the empty phrase holds the number of all words. Parts of a
    frequent phrase are frequent themselves, so they are always there.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return (texts.mapInArrow(_count(longest, size // BUCKET_BYTES + 1), LISTS)
            .groupBy("lang", "bucket").applyInArrow(_add_up(least), "lang string, phrase string, f bigint"))


def _slice(start: int, length: int) -> Column:
    return F.array_join(F.slice("words", start + 1, length), " ")


def mine(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, percent: int = PERCENT,
         top: int = TOP) -> DataFrame:
    """Each language's ``top`` phrases of two words or more, the most tightly bound first.

    Words are lower-cased (A-Z) and parted by spaces and tabs; punctuation and
    line ends part pieces, and no phrase reaches over them. With ``a``
    occurrences of a phrase and ``l`` and ``r`` of its two parts, the score is
    ``a * a / (l * r)`` in millionths, at the cut that scores lowest (of equal
    ones, the first). A phrase within a longer one that makes up ``percent`` of
    its occurrences is left out. ``n`` counts the language's words. Rows without
    a language count as "und"; null and empty texts add nothing.
    """
    frequent = reusable(phrase_counts(docs, longest, least))
    phrases = (frequent.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words"))
               .where("size > 1").withColumnRenamed("f", "a"))

    cuts = F.explode(F.array_compact(F.array(*[
        F.when(F.col("size") > k, F.struct(F.lit(k).alias("k"), _slice(0, k).alias("head"),
                                           F.array_join(F.slice("words", k + 1, longest), " ").alias("tail")))
        for k in range(1, longest)])))
    heads, tails = (frequent.select("lang", F.col("phrase").alias(part), F.col("f").alias(count))
                    for part, count in (("head", "l"), ("tail", "r")))
    a, l, r = (F.col(x).cast("decimal(15,0)") for x in "alr")
    cut = (phrases.select("lang", "phrase", "a", cuts.alias("cut")).select("lang", "phrase", "a", "cut.*")
           .join(heads, ["lang", "head"]).join(tails, ["lang", "tail"])
           .withColumn("top", a * a * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("bottom", l * r)
           .withColumn("score", F.expr("top div bottom")))
    scored = (cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    inner = F.array_compact(F.array(*[F.when(F.col("size") >= i + n + (i == 0), _slice(i, n))
                                      for n in range(2, longest) for i in range(longest - n + 1)]))
    longer = (phrases.select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    own = (scored.join(longer, ["lang", "phrase"], "left")
           .where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * percent)))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = frequent.where("phrase = ''").select("lang", F.col("f").alias("n"))
    return (own.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """``mine`` over the documents table under ``root``."""
    return mine(spark.read.parquet(f"{root}/documents.parquet"))
