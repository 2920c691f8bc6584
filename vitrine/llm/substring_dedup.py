"""Remove every byte that an exact string of 100 bytes covers which also starts earlier.

1. **Anchors.** Each 100-byte string of a text is stood for by the 32-byte gram
   in it whose hash is smallest, so equal strings have equal anchors. Neighbour
   strings mostly share theirs. One exchange finds anchors that occur more than
   once; text around all others cannot repeat.
2. **Suffix arrays.** The text around shared anchors is dealt out by anchor, so
   equal strings meet in one shard. A shard keeps one copy of equal stretches
   and sorts all their suffixes in numpy by Larsson and Sadakane's refinement:
   each turn doubles the sorted depth and sorts only what is still tied.
   Suffixes tied to a depth of 100 bytes begin with the same string.
3. **Removal.** All but the first occurrence of a string are marked, and the
   marked stretches cut from their documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm import batches, hashing, sharing

LENGTH = 100
GRAM = 32
POSTINGS_A_BLOCK = 500_000
REGION_BYTES_A_BLOCK = 8 << 20
_RUN = 128  # strings of one anchor are at most LENGTH - GRAM + 1 in a row


def anchors(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbour strings with one anchor: text, first string, number of strings, anchor's hash."""
    count = len(data) - LENGTH + 1
    if count <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    sums = hashing.running_hash(data)
    at = np.arange(len(data) - GRAM + 1)
    hashes = hashing.span_hashes(sums, at, at + GRAM)
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    wide, window = 1, LENGTH - GRAM + 1
    while wide * 2 <= window:
        least = np.minimum(least[:-wide], least[wide:])
        wide *= 2
    least = np.minimum(least[:count], least[window - wide:window - wide + count])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    whole = text[:count] == text[LENGTH - 1:]
    new = np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:count] != text[:count - 1])] & whole
    first = np.flatnonzero(new)
    ends = np.append(first[1:], count)
    last = np.minimum(ends, starts[text[first] + 1] - LENGTH + 1)
    return text[first], first - starts[text[first]], last - first, hashes[anchor[first]]


def _post(buckets: int):
    """Task that posts the anchors of its texts."""
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, count = [], 0

        def flush() -> pa.RecordBatch:
            keys, docs, places = (np.concatenate(x) for x in zip(*found, strict=True))
            return sharing.batch(sharing.post(keys, docs, buckets, places=places))

        for part in parts:
            names = part.column(0).to_numpy()
            for chunk in batches.text_chunks(part.column(1)):
                text, first, number, keys = anchors(chunk.data, chunk.starts)
                found.append((keys >> np.uint64(16), names[chunk.first + text], first * _RUN + number))
                count += len(keys)
                if count >= POSTINGS_A_BLOCK:
                    yield flush()
                    found, count = [], 0
        if count:
            yield flush()
    return run


def _by_document(table: pa.Table) -> pa.Table:
    """Group task: the packed places, and keys if any, of each document of a bucket."""
    docs = batches.joined(table.column("docs"), np.int64)
    places = batches.joined(table.column("places"), np.int64)
    keys = batches.joined(table.column("keys"), np.uint64)
    order = np.lexsort((places, docs))
    docs, places, keys = docs[order], places[order], keys[order] if len(keys) else keys
    names, first = np.unique(docs, return_index=True)
    cuts = np.append(first, len(docs)).tolist()
    return pa.table({
        "doc_id": names, "places": pa.array([places[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
        "keys": pa.array([keys[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})


def _regions(shards: int):
    """Task that sends the text around shared anchors to the anchors' shards."""
    schema = pa.schema([("shard", pa.int32()), *((x, pa.binary()) for x in ("texts", "sizes", "docs", "starts"))])

    def flush(found: list[tuple]) -> pa.RecordBatch:
        shard = np.array([x[0] for x in found])
        order = np.argsort(shard, kind="stable")
        cuts = np.searchsorted(shard[order], np.arange(shards + 1)).tolist()
        out = []
        for s, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if b > a:
                mine = [found[i] for i in order[a:b]]
                out.append({"shard": s, "texts": b"".join(x[3] for x in mine),
                            "sizes": batches.planes(np.array([len(x[3]) for x in mine])),
                            "docs": batches.planes(np.array([x[1] for x in mine])),
                            "starts": batches.planes(np.array([x[2] for x in mine]))})
        return pa.RecordBatch.from_pylist(out, schema)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for part in parts:
            for name, text, places, keys in zip(*(part.column(i) for i in range(4)), strict=True):
                data, name = memoryview(text.as_buffer()), name.as_py()
                place = np.frombuffer(places.as_buffer(), np.int64)
                shard = (hashing.mix(np.frombuffer(keys.as_buffer(), np.uint64)) % np.uint64(shards)).tolist()
                for s, start, number in zip(shard, (place // _RUN).tolist(), (place % _RUN).tolist()):
                    found.append((s, name, start, bytes(data[start:start + number + LENGTH - 1])))
                    size += number + LENGTH
                if size >= REGION_BYTES_A_BLOCK:
                    yield flush(found)
                    found, size = [], 0
        if found:
            yield flush(found)
    return run


def tied_suffixes(data: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For each position, a number that is equal for positions followed by the same ``length`` bytes.

    Positions that stand alone before that depth keep a number of their own. The
    numbers are places in the suffix array, those of tied suffixes the first of
    their run.
    """
    size = len(data)
    padded = np.append(data, np.zeros(length + 8, np.uint8))
    keys = np.zeros(size, np.uint64)
    for i in range(8):
        keys = keys << np.uint64(8) | padded[i:i + size]
    order = np.argsort(keys)
    new = np.r_[True, keys[order][1:] != keys[order][:-1]][:size]
    rank = np.zeros(size + length, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(size), 0))
    tied = order[~(new & np.r_[new[1:], True][:size])]
    depth = 8
    while depth < length and len(tied):
        step = min(depth, length - depth)  # the last turn overlaps the one before
        keys = rank[tied] << 32 | rank[tied + step]
        sort = np.argsort(keys)
        tied, keys = tied[sort], keys[sort]
        groups = keys >> 32
        new = np.r_[True, keys[1:] != keys[:-1]]
        at = np.arange(len(tied))
        head = np.maximum.accumulate(np.where(np.r_[True, groups[1:] != groups[:-1]], at, 0))
        rank[tied] = groups + np.maximum.accumulate(np.where(new, at, 0)) - head
        tied = tied[~(new & np.r_[new[1:], True])]
        depth += step
    return rank[:size]


def _mark(buckets: int):
    """Group task for a shard: stretches of strings that also start earlier, by document."""
    def run(table: pa.Table) -> pa.Table:
        docs = batches.joined(table.column("docs"), np.int64)
        starts = batches.joined(table.column("starts"), np.int64)
        sizes = batches.joined(table.column("sizes"), np.int64)
        texts = np.frombuffer(b"".join(x.as_py() for x in table.column("texts")), np.uint8)
        order = np.lexsort((starts, docs))
        begins = (np.cumsum(sizes) - sizes)[order].tolist()
        docs, starts, sizes = docs[order], starts[order], sizes[order]
        seen: dict[bytes, int] = {}
        same = np.array([seen.setdefault(texts[a:a + n].tobytes(), i)
                         for i, (a, n) in enumerate(zip(begins, sizes.tolist()))], np.int64)
        first = np.flatnonzero(same == np.arange(len(same)))
        again = (docs[same] != docs) | (starts[same] != starts)
        data = np.concatenate([texts[begins[i]:begins[i] + sizes[i]] for i in first.tolist()])
        # One entry for each 100-byte string of the distinct stretches.
        counts = sizes[first] - LENGTH + 1
        owner = np.repeat(np.arange(len(first)), counts)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        tie = tied_suffixes(data)[offset + (np.cumsum(sizes[first]) - sizes[first])[owner]]
        when, place = np.unique(docs, return_inverse=True)[1][first][owner], starts[first][owner] + offset
        order = np.lexsort((place, when, tie))
        head = np.maximum.accumulate(np.where(np.r_[True, tie[order][1:] != tie[order][:-1]], np.arange(len(order)), 0))
        later = np.zeros(len(order), bool)
        later[order] = (when[order] != when[order][head]) | (place[order] != place[order][head])
        # Runs of marked strings become stretches of bytes.
        flag = np.r_[False, later, False]
        edge = np.r_[True, owner[1:] != owner[:-1]]
        opens = np.flatnonzero(later & (~flag[:-2] | edge))
        closes = np.flatnonzero(later & (~flag[2:] | np.r_[edge[1:], True]))
        out_docs = np.concatenate([docs[first][owner[opens]], docs[again]])
        out_starts = np.concatenate([place[opens], starts[again]])
        out_sizes = np.concatenate([closes - opens + LENGTH, sizes[again]])
        return pa.Table.from_batches([sharing.batch(sharing.rows(
            out_docs % buckets, buckets, 0, docs=out_docs, places=out_starts * 256 + out_sizes))])
    return run


def _cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task that removes the marked stretches from each text."""
    for part in parts:
        rows = []
        for name, text, places in zip(*(part.column(i) for i in range(3)), strict=True):
            data = memoryview(text.as_buffer()) if text.is_valid else memoryview(b"")
            kept, removed, spans, at = [], 0, 0, 0
            if places.is_valid:
                place = np.frombuffer(places.as_buffer(), np.int64)
                begins, ends = place // 256, np.maximum.accumulate(place // 256 + place % 256)
                new = np.r_[True, begins[1:] > ends[:-1]]
                for a, b in zip(begins[new].tolist(), ends[np.r_[new[1:], True]].tolist(), strict=True):
                    kept.append(data[at:a])
                    removed, spans, at = removed + b - a, spans + 1, b
            kept.append(data[at:])
            left = b"".join(kept)
            rows.append((name.as_py(), len(data), removed, spans, hashlib.sha256(left).hexdigest(), left))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(zip(*rows), [*[pa.int64()] * 4, pa.string(), pa.binary()])],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept)`` for every row of ``docs(doc_id, text)``.

    Texts are UTF-8 bytes, so ``kept`` may part a character. Earlier means a
    smaller ``doc_id``, or an earlier start in the same document. Texts under 100
    bytes, null and empty ones are kept whole, and so are rows without a
    ``doc_id``, which no text is compared with. Repeated rows count as one
    document. An empty table gives an empty result; other columns are not read.
    """
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if docs.schema["doc_id"].dataType != T.LongType():  # a cast without effect would keep Spark from sharing the shuffle
        docs = docs.withColumn("doc_id", F.col("doc_id").cast("bigint"))
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    lists = "doc_id bigint, places binary, keys binary"
    named = docs.where("doc_id is not null")  # both joins below read one shuffle of these
    shared = (named.where(F.length("text") >= LENGTH).mapInArrow(_post(buckets), sharing.BLOCKS)
              .groupBy("bucket").applyInArrow(sharing.give_back(buckets), sharing.BLOCKS)
              .groupBy("bucket").applyInArrow(_by_document, lists))
    marked = (named.join(shared, "doc_id").mapInArrow(
        _regions(buckets), "shard int, texts binary, sizes binary, docs binary, starts binary")
        .groupBy("shard").applyInArrow(_mark(buckets), sharing.BLOCKS)
        .groupBy("bucket").applyInArrow(_by_document, lists))
    nameless = docs.where("doc_id is null").withColumn("places", F.lit(None).cast("binary"))
    return named.join(marked.select("doc_id", "places"), "doc_id", "left").unionByName(nameless).mapInArrow(
        _cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What repeats in the ``documents`` table under ``root``, and the digest of what does not."""
    return remove_repeats(spark.read.parquet(f"{root}/documents.parquet")).drop("kept")
