"""Groups of near-duplicate documents by b-bit MinHash.

A document is the set of its runs of four words. The smallest value that a random
function takes on a set is the same for two sets as often as they agree (Jaccard
similarity), so a few hundred such minima tell how alike two sets are.

1. **Signatures.** Each document keeps the lowest two bits of its minima, packed
   into 64 bytes, and a hash of every *band* of six full minima.
2. **Candidates.** Documents that agree in a whole band meet. With a similarity
   of 0.8, all bands fail to match about once in 300,000 pairs. Each document is
   linked to one other of its band only, so a frequent band costs no more than
   its documents; everything linked in this way is one *neighbourhood*.
3. **Estimates.** Within a neighbourhood, counting equal bits, less those that
   are equal by chance, gives the similarity of any two documents.
4. **Proof.** Pairs whose estimate comes near the limit, and that are not already
   in one group, are compared by their full sets. Only true links count.

Documents with equal sets are one from the second step on. A large neighbourhood
is cut into blocks, and each two blocks are compared in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm import batches, hashing
from vitrine.llm.graphs import connected_components
from vitrine.session import reusable

WORDS = 4
PERCENT = 80
BANDS, ROWS = 42, 6
BITS = 2  # kept of each minimum
MARGIN = 0.15  # five standard errors of the estimate
BLOCK = 2000  # documents compared with each other in one task

_PER_WORD = 64 // BITS
_NOISE = 0.5 ** BITS
_LOWEST = np.uint64(sum(1 << BITS * i for i in range(_PER_WORD)))


def set_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One number for each set, the same for equal sets; no set may be empty."""
    with np.errstate(over="ignore"):
        sums = np.add.reduceat(hashing.mix(np.concatenate(sets)), np.cumsum([0, *map(len, sets[:-1])]))
    return hashing.mix(sums).view(np.int64)


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest value of each random function on each set, a row per function; no set may be empty."""
    values = np.concatenate(sets).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    draws = hashing.mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64))
    out = np.empty((len(draws), len(sets)), np.uint32)
    for i, draw in enumerate(draws):
        turned = (values ^ np.uint32(draw >> np.uint64(32))) * np.uint32(draw & np.uint64(0xFFFFFFFF) | np.uint64(1))
        out[i] = np.minimum.reduceat(turned ^ (turned >> np.uint32(15)), starts)
    return out


def packed_bits(lowest: np.ndarray) -> np.ndarray:
    """The low bits of all minima, as one row of 64-bit numbers a set."""
    bits = lowest.astype(np.uint64) & np.uint64((1 << BITS) - 1)
    words = np.zeros((lowest.shape[1], -(-len(bits) // _PER_WORD)), np.uint64)
    for i, row in enumerate(bits):
        words[:, i // _PER_WORD] |= row << np.uint64(BITS * (i % _PER_WORD))
    return words


def estimate(bits: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of one set to others by their packed bits, corrected for bits that agree by chance."""
    differ = bits ^ others
    for i in range(1, BITS):
        differ = differ | (bits ^ others) >> np.uint64(i)
    agree = 1 - np.bitwise_count(differ & _LOWEST).sum(-1) / (BANDS * ROWS)
    return (agree - _NOISE) / (1 - _NOISE)


def _sign(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        for chunk in batches.text_chunks(batch.column(1)):
            sets = hashing.shingle_sets(chunk.data, chunk.starts, WORDS)
            sizes = np.array([len(x) for x in sets], np.int64)
            held = [x for x in sets if len(x)]
            where = np.cumsum(sizes > 0) - 1
            keys, bits, bands = np.zeros(0, np.int64), [], np.zeros((0, BANDS), np.int64)
            if held:
                lowest = minima(held)
                keys = set_keys(held)
                with np.errstate(over="ignore"):
                    mixed = np.arange(BANDS, dtype=np.uint64)[:, None]
                    for row in lowest.reshape(BANDS, ROWS, -1).transpose(1, 0, 2):
                        mixed = hashing.mix(mixed * np.uint64(31) + row)
                bits = [x.tobytes() for x in packed_bits(lowest)]
                bands = np.ascontiguousarray(mixed.T).view(np.int64)
            full = pa.array(np.where(sizes > 0, where, 0), mask=sizes == 0)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(held) + 1) * BANDS, pa.int32()), pa.array(bands.ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(chunk.first, len(sets)), pa.array(sizes), pa.array(keys).take(full),
                 pa.array(bits, pa.binary()).take(full), lists.take(full)], ["doc_id", "n_shingles", "key", "bits", "bands"])


def signatures(docs: DataFrame) -> DataFrame:
    """Set size, a key that equal sets share, packed bits and band hashes of each row of ``docs(doc_id, text)``."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _sign, "doc_id bigint, n_shingles bigint, key bigint, bits binary, bands array<bigint>")


def neighbourhoods(sets: DataFrame) -> DataFrame:
    """``(node, root)``: keys of sets that are linked by bands they have in common, over any number of steps."""
    bands = sets.select("key", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("key").alias("a"), F.max("key").alias("b")).where("a < b").select("band", "a")
    return connected_components(bands.join(shared, "band").where("key <> a").select("a", F.col("key").alias("b")).distinct())


def similar(sets: list[np.ndarray], keys: np.ndarray, blocks: np.ndarray, bits: np.ndarray,
            percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that join the similar ones of some sets, at most one a set, as pairs of ``keys``.

    With two different ``blocks``, only sets of different ones are compared.
    """
    sizes = np.array([len(x) for x in sets])
    _, names, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # What only one document has is in no intersection.
    shared = counts[names] > 1
    begins = np.r_[0, np.cumsum(shared)][np.r_[0, np.cumsum(sizes)]]
    names = names[shared]
    group, links = np.arange(len(sets)), []
    marked = np.zeros(len(counts), bool)
    apart = blocks.min() != blocks.max()
    for i in range(len(sets) - 1):
        rest = np.arange(i + 1, len(sets))
        rest = rest[(group[rest] != group[i]) & (~apart | (blocks[rest] != blocks[i]))]
        rest = rest[estimate(bits[i], bits[rest]) >= percent / 100 - MARGIN]
        lengths = (begins[1:] - begins[:-1])[rest]
        rest, lengths = rest[lengths > 0], lengths[lengths > 0]
        if not len(rest):
            continue
        own = names[begins[i]:begins[i + 1]]
        marked[own] = True
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1]) + np.repeat(begins[rest] - ends + lengths, lengths)
        both = np.add.reduceat(marked[names[at]].astype(np.int64), ends - lengths)
        marked[own] = False
        for j in rest[100 * both >= percent * (sizes[i] + sizes[rest] - both)].tolist():
            if group[i] != group[j]:
                links.append((int(keys[i]), int(keys[j])))
                group[group == group[j]] = group[i]
    return links


def _compare(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each run of rows of one neighbourhood and pair of blocks; rows come in that order."""
    columns = ["root", "tile", "key", "block", "bits", "text"]
    waiting = None

    def links(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        at = [table[x].to_numpy() for x in ("root", "tile")]
        cuts = np.flatnonzero(np.r_[True, (at[0][1:] != at[0][:-1]) | (at[1][1:] != at[1][:-1]), True]).tolist()
        found = []
        for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
            part = table.slice(lo, hi - lo)
            bits = np.frombuffer(b"".join(part["bits"].to_pylist()), np.uint64).reshape(hi - lo, -1)
            keys, blocks = part["key"].to_numpy(), part["block"].to_numpy()
            sets = hashing.shingle_sets(*batches.flat_texts(part["text"].combine_chunks()), WORDS)
            # Another text with the same id may have come along.
            right = [i for i, x in enumerate(sets) if len(x) and set_keys([x])[0] == keys[i]]
            if len(right) > 1:
                found += similar([sets[i] for i in right], keys[right], blocks[right], bits[right])
        batches.release_memory()
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    for batch in rows:
        table = pa.Table.from_batches([batch]).select(columns)
        waiting = table if waiting is None else pa.concat_tables([waiting, table])
        last = [waiting[x].to_numpy() for x in ("root", "tile")]
        open_from = int(np.flatnonzero(np.r_[True, (last[0][1:] != last[0][:-1]) | (last[1][1:] != last[1][:-1])])[-1])
        if open_from:
            yield links(waiting.slice(0, open_from))
            waiting = waiting.slice(open_from)
    if waiting is not None:
        yield links(waiting)


def near_duplicates(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """Each document's set size and its group of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` that links lead to) and ``kept`` (whether the row has that id) for
    every row of ``docs(doc_id, text, ...)``. Texts without words have no shingles
    and no links. Rows that share an id are grouped by their own texts. A row
    without an id is in the group of the texts equal to its own, and in none
    (null) if those have no id either.
    """
    signed = reusable(signatures(docs))
    sets = reusable(signed.where("n_shingles > 0 and doc_id is not null").groupBy("key")
                    .agg(F.min("doc_id").alias("first_id"), F.first("bits").alias("bits"), F.first("bands").alias("bands")))
    size = F.count("*").over(Window.partitionBy("root"))
    members = (sets.select("key", "first_id", "bits").join(neighbourhoods(sets).withColumnRenamed("node", "key"), "key")
               .withColumn("blocks", F.ceil(size / F.lit(block)))
               .withColumn("block", F.pmod("key", "blocks"))
               .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
               .withColumn("tile", F.least("block", "other") * F.col("blocks") + F.greatest("block", "other")))
    texts = (docs.select(F.col("doc_id").cast("long").alias("first_id"), "text")
             .join(members.select("first_id", "root", "tile", "key", "block", "bits"), "first_id"))
    links = (texts.repartition("root", "tile").sortWithinPartitions("root", "tile")
             .mapInArrow(_compare, "a bigint, b bigint"))
    groups = connected_components(links).select(F.col("node").alias("key"), "root").join(sets.select("key", "first_id"), "key")
    groups = groups.join(groups.groupBy("root").agg(F.min("first_id").alias("group_id")), "root")
    found = (sets.select("key", "first_id").join(groups.select("key", "group_id"), "key", "left")
             .select("key", F.coalesce("group_id", "first_id").alias("found")))
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("found"))
    return (signed.select("doc_id", "n_shingles", "key").join(found, "key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), F.lit(False)).alias("kept")))


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """``near_duplicates`` of the documents table under ``root``."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
