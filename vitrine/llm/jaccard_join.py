"""Exact join of near-duplicate documents: word shingles with Jaccard similarity 0.75 or more.

A document's set is its distinct runs of five words. The join has three parts:

1. **Shared shingles.** A partner shares at least three quarters of a
   document's shingles, so a document of whose shingles fewer occur elsewhere
   has none. One exchange of packed shingle hashes finds those that occur in
   more than one document; the few documents that remain carry on with only
   their shared shingles, and equal sets carry on as one.
2. **Neighbourhoods.** A second exchange counts in how many of these sets each
   shingle occurs and puts the rarest first. So few shingles of a set may be
   missing in a similar one that both have one of their first ones in common
   (prefix filter). Sets that are linked by such a shingle, over any number of
   steps, are one neighbourhood. Frequent lines and passages come last in the
   order and link nothing.
3. **Links.** The sets of a neighbourhood meet in one task, which compares all
   that it has not yet linked and returns only the links that join groups. A
   large neighbourhood is cut into blocks, and each two blocks are compared in
   a task of their own. All comparisons are exact.

Shingles are compared by 48-bit hashes: two different ones of a compared pair
agree with a chance of about one in a billion.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import batches, hashing, sharing
from vitrine.llm.graphs import connected_components
from vitrine.session import reusable

WORDS = 5
PERCENT = 75
BITS = 48     # of a shingle's hash
BLOCK = 2000  # sets compared with each other in one task
POSTINGS_A_BLOCK = 1_000_000

_DOCS = "doc_id bigint, n_shingles bigint, set_id bigint, shared array<bigint>"


def _post(size: int, buckets: int):
    """Task that posts shingles by hash, and set sizes by document."""
    def flush(ids: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        docs, sizes = np.array(ids, np.int64), np.array([len(s) for s in sets], np.int64)
        with np.errstate(over="ignore"):
            marks = np.array([hashing.mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
        rows = sharing.rows(docs % buckets, buckets, buckets, docs=docs, sets=marks, sizes=sizes)
        return sharing.batch(rows + sharing.post(np.concatenate(sets) >> np.uint64(64 - BITS), np.repeat(docs, sizes), buckets, BITS))

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sets, count = [], [], 0
        for part in parts:
            names = part.column(0).to_pylist()
            for chunk in batches.text_chunks(part.column(1)):
                new = hashing.shingle_sets(chunk.data, chunk.starts, size)
                ids += names[chunk.first:chunk.first + len(new)]
                sets += new
                count += sum(map(len, new))
                if count >= POSTINGS_A_BLOCK:
                    yield flush(ids, sets)
                    ids, sets, count = [], [], 0
        if ids:
            yield flush(ids, sets)
    return run


def _gather(percent: int):
    """Group task: each document's set size, and its shared shingles if a partner is possible.

    Shingles that come with a count are ordered by it, the others by their hash.
    """
    def run(table: pa.Table) -> pa.Table:
        heads = table.filter(table.column("sets").is_valid())
        docs, first = np.unique(batches.joined(heads.column("docs"), np.int64), return_index=True)
        sets = batches.joined(heads.column("sets"), np.int64)[first]
        sizes = batches.joined(heads.column("sizes"), np.int64)[first]
        posts = table.filter(table.column("keys").is_valid())
        keys = batches.joined(posts.column("keys"), np.uint64).view(np.int64)
        owners = np.searchsorted(docs, batches.joined(posts.column("docs"), np.int64))
        counts = np.bincount(owners, minlength=len(docs))
        keep = (100 * counts >= percent * sizes) & (counts > 0)
        chosen = keep[owners]
        rarity = batches.joined(posts.column("places"), np.int64)
        rarity = rarity[chosen] if len(rarity) else np.zeros(chosen.sum(), np.int64)
        keys, owners = keys[chosen], owners[chosen]
        order = np.lexsort((keys, rarity, owners))
        keys, owners = keys[order], owners[order]
        new = np.r_[True, (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])][:len(keys)]
        keys, owners = keys[new], owners[new]
        offsets = np.r_[0, np.cumsum(np.bincount(owners, minlength=len(docs)))].astype(np.int32)
        shared = pa.ListArray.from_arrays(pa.array(offsets, mask=np.r_[~keep, False]), pa.array(keys))
        return pa.table({"doc_id": docs, "n_shingles": sizes, "set_id": sets, "shared": shared})
    return run


def shared_shingles(docs: DataFrame, size: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, set_id, shared)`` for every document of ``docs(doc_id, text)``.

    ``set_id`` is equal for equal sets. ``shared`` lists the shingles that occur
    in other documents too, where they are enough for a partner; else it is null.
    """
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (docs.where("doc_id is not null").select("doc_id", "text")
            .mapInArrow(_post(size, buckets), sharing.BLOCKS)
            .groupBy("bucket").applyInArrow(sharing.give_back(buckets), sharing.BLOCKS)
            .groupBy("bucket").applyInArrow(_gather(percent), _DOCS))


def _post_sets(buckets: int):
    """Task that posts the shingles of sets by hash, and the sets' sizes by document."""
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            docs, sizes, sets = (part.column(i).to_numpy() for i in range(3))
            keys = part.column(3).flatten().to_numpy().view(np.uint64)
            order = np.argsort(keys)
            keys, owners = keys[order], np.repeat(docs, pc.list_value_length(part.column(3)).to_numpy())[order]
            yield sharing.batch(sharing.rows(docs % buckets, buckets, buckets, docs=docs, sets=sets, sizes=sizes)
                                + sharing.rows(sharing.ranges(keys, BITS, buckets), buckets, 0, keys=keys, docs=owners))
    return run


def _count(buckets: int):
    """Group task: shingles of more than one set go back to their documents with the number of sets."""
    def run(table: pa.Table) -> pa.Table:
        if table.column("bucket")[0].as_py() >= buckets:
            return table
        keys, docs = batches.joined(table.column("keys"), np.uint64), batches.joined(table.column("docs"), np.int64)
        _, names, counts = np.unique(keys, return_inverse=True, return_counts=True)
        counts = counts[names]
        order = np.argsort(keys, kind="stable")  # near keys compress well
        keys, docs, counts = keys[order], docs[order], counts[order]
        keep = counts > 1
        return pa.Table.from_batches([sharing.batch(sharing.rows(
            docs[keep] % buckets, buckets, buckets, keys=keys[keep], docs=docs[keep], places=counts[keep]))])
    return run


def rarest_first(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``sets`` as ``shared_shingles`` gives them, with the shingles that two of them have, rarest first.

    Sets that have no possible partner among the others are left out. There are
    far fewer shingles than in all documents, so fewer buckets hold them.
    """
    buckets = -(-int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 4)
    return (sets.select("doc_id", "n_shingles", "set_id", "shared").mapInArrow(_post_sets(buckets), sharing.BLOCKS)
            .groupBy("bucket").applyInArrow(_count(buckets), sharing.BLOCKS)
            .groupBy("bucket").applyInArrow(_gather(percent), _DOCS).where("shared is not null"))


def neighbourhoods(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``(node, root)``: documents whose sets are linked by first shingles, over any number of steps.

    Similar sets are always in one neighbourhood: each lacks so few shingles of
    the other that one of its first, in the order that all sets have, is common.
    """
    first = F.slice("shared", 1, F.size("shared") - F.ceil(F.col("n_shingles") * percent / 100).cast("int") + 1)
    posts = sets.select("doc_id", F.explode(first).alias("key"))
    lists = posts.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("key", "a")
    return connected_components(posts.join(lists, "key").where("doc_id <> a").select("a", F.col("doc_id").alias("b")).distinct())


def similar(docs: np.ndarray, sizes: np.ndarray, blocks: np.ndarray, shared: pa.ListArray,
            percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that join the similar ones of some sets, at most one a set, as pairs of ``docs``.

    With two different ``blocks``, only sets of different ones are compared.
    """
    values, names = np.unique(shared.flatten().to_numpy(), return_inverse=True)
    begins = np.r_[0, np.cumsum(pc.list_value_length(shared).to_numpy())]
    lengths = np.diff(begins)
    marked = np.zeros(len(values), bool)
    apart = blocks.min() != blocks.max()
    group, links = np.arange(len(docs)), []
    for i in range(len(docs) - 1):
        rest = np.arange(i + 1, len(docs))
        rest = rest[(group[rest] != group[i]) & (~apart | (blocks[rest] != blocks[i]))
                    & (100 * np.minimum(sizes[rest], sizes[i]) >= percent * np.maximum(sizes[rest], sizes[i]))]
        if not len(rest):
            continue
        own = names[begins[i]:begins[i + 1]]
        marked[own] = True
        ends = np.cumsum(lengths[rest])
        at = np.arange(ends[-1]) + np.repeat(begins[rest] - ends + lengths[rest], lengths[rest])
        both = np.add.reduceat(marked[names[at]].astype(np.int64), ends - lengths[rest])
        marked[own] = False
        for j in rest[100 * both >= percent * (sizes[i] + sizes[rest] - both)].tolist():
            if group[i] != group[j]:
                links.append((int(docs[i]), int(docs[j])))
                group[group == group[j]] = group[i]
    return links


def _compare(table: pa.Table) -> pa.Table:
    """Group task: the links of a neighbourhood, or of two blocks of it."""
    docs, sizes, blocks = (table.column(x).to_numpy() for x in ("doc_id", "n_shingles", "block"))
    found = similar(docs, sizes, blocks, table.column("shared").combine_chunks())
    return pa.table([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])


def links(sets: DataFrame, block: int = BLOCK) -> DataFrame:
    """``(a, b)``: enough of the links between similar ``sets`` to join all that reach each other."""
    near = neighbourhoods(sets)
    blocks = near.groupBy("root").agg(F.ceil(F.count("*") / F.lit(block)).alias("blocks"))
    members = (near.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
               .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
               .withColumn("tile", F.least("block", "other") * F.col("blocks") + F.greatest("block", "other")))
    return (sets.join(members.withColumnRenamed("node", "doc_id"), "doc_id")
            .select("root", "tile", "doc_id", "n_shingles", "block", "shared")
            .groupBy("root", "tile").applyInArrow(_compare, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every document of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` that a document reaches over
    links, itself included. Words are parted by ASCII white space and compared
    with A-Z lower-cased; a text of fewer than five words is one shingle. A null
    text, or one without words, has no shingles and no links. Rows without a
    ``doc_id`` are left out, repeated rows count once, other columns are not
    read. An empty table gives an empty result.
    """
    docs = reusable(shared_shingles(docs))
    firsts = docs.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    sets = docs.where("shared is not null")
    sets = sets.join(sets.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).select("doc_id"), "doc_id")
    groups = connected_components(links(reusable(rarest_first(sets))))
    return (docs.join(firsts, "set_id", "left").join(groups, F.col("first_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("root", F.when(F.col("n_shingles") > 0, F.col("first_id")),
                                                       "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table under ``root``."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
