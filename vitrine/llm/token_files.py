"""Files of token ids in patched frame-of-reference blocks.

Ids are stored in blocks of 128. A block keeps its smallest id and the distance
of each other one from it, packed at a width that fits nine tenths of them; the
high bits of the rest stand in a list of exceptions. An index says where each
block begins, so any stretch can be read alone. One row of a file is a shard: a
run of whole documents in ascending order of ``doc_id``.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.batches import from_planes, planes
from vitrine.llm.tokens import encoded, tokenizer_path
from vitrine.session import work_dir

BLOCK = 128
FITTING = 0.9
SHARD_IDS = 1 << 20
END_ID = 0
TOKENIZER = "byte_bpe_50k.json"

_HEAD = struct.Struct("<4sQIII")  # mark, ids, blocks, exceptions, packed words
_MARK = b"PFB1"
_SHARD = ("part int, shard int, first bigint, n_ids bigint, "
          "doc_ids binary, known binary, lengths binary, block_data binary")


def _lanes(width: int) -> Iterator[tuple[int, int, int]]:
    """For each of 32 values of ``width`` bits: its word, shift, and the bits that spill over."""
    for i in range(32):
        yield i * width // 32, i * width % 32, max(0, i * width % 32 + width - 32)


def pack_ids(ids: np.ndarray) -> bytes:
    """Ids below 2**32 as packed blocks."""
    blocks = -(-len(ids) // BLOCK)
    padded = np.concatenate([ids, np.repeat(ids[-1:], blocks * BLOCK - len(ids))]).astype(np.uint32)
    table = padded.reshape(blocks, BLOCK)
    least = table.min(axis=1) if blocks else np.zeros(0, np.uint32)
    rest = table - least[:, None]
    fitting = np.partition(rest, int(FITTING * (BLOCK - 1)), axis=1)[:, int(FITTING * (BLOCK - 1))] if blocks else least
    widths = np.ceil(np.log2(fitting.astype(np.float64) + 1)).astype(np.int64)
    high = rest.astype(np.uint64) >> widths[:, None].astype(np.uint64)
    places = np.flatnonzero(high)
    starts = np.append(0, np.cumsum(widths * (BLOCK // 32)))
    words = np.zeros(starts[-1], np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        mine = np.flatnonzero(widths == width)
        values = np.ascontiguousarray((rest[mine] & np.uint32((1 << width) - 1)).reshape(-1, 32).T)
        out = np.zeros((width, values.shape[1]), np.uint32)
        for value, (word, shift, over) in zip(values, _lanes(width), strict=True):
            out[word] |= value << np.uint32(shift)
            if over:
                out[word + 1] |= value >> np.uint32(width - over)
        at = starts[mine][:, None] + np.arange(width * (BLOCK // 32))
        words[at] = out.T.reshape(len(mine), -1)
    return b"".join([_HEAD.pack(_MARK, len(ids), blocks, len(places), len(words)),
                     starts[:-1].astype("<u4").tobytes(), least.astype("<u4").tobytes(), widths.astype("u1").tobytes(),
                     places.astype("<u4").tobytes(), high.ravel()[places].astype("<u4").tobytes(),
                     words.astype("<u4").tobytes()])


def unpack_ids(data: bytes) -> np.ndarray:
    """The ids that ``pack_ids`` has packed."""
    mark, count, blocks, exceptions, size = _HEAD.unpack_from(data)
    if mark != _MARK:
        raise ValueError("not a block of token ids")
    at, parts = _HEAD.size, []
    for kind, length in (("<u4", blocks), ("<u4", blocks), ("u1", blocks), ("<u4", exceptions), ("<u4", exceptions),
                         ("<u4", size)):
        parts.append(np.frombuffer(data, kind, length, at))
        at += parts[-1].nbytes
    starts, least, widths, places, high, words = parts
    rest = np.zeros((blocks, BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        mine = np.flatnonzero(widths == width)
        packed = words[starts[mine][:, None].astype(np.int64) + np.arange(width * (BLOCK // 32))].reshape(-1, width).T
        packed = np.ascontiguousarray(packed)
        values = np.empty((32, packed.shape[1]), np.uint32)
        for i, (word, shift, over) in enumerate(_lanes(width)):
            values[i] = packed[word] >> np.uint32(shift)
            if over:
                values[i] |= packed[word + 1] << np.uint32(width - over)
            values[i] &= np.uint32((1 << width) - 1)
        rest[mine] = values.T.reshape(len(mine), BLOCK)
    flat = rest.reshape(-1)
    flat[places] |= high << widths[places // BLOCK].astype(np.uint32)
    return (rest + least[:, None]).reshape(-1)[:count]


def write_ids(docs: DataFrame, folder: str, path: str | None = None, end_id: int = END_ID) -> None:
    """Encode ``docs(doc_id, text)`` and write their ids to ``folder`` in ascending order of ``doc_id``.

    Each document ends with ``end_id``; a null or empty text has only that.
    Repeated rows are written as often as they occur, rows without a ``doc_id``
    first. Other columns are not read. ``first`` of a shard counts the ids that its
    task has written before.
    """
    path = path or tokenizer_path(TOKENIZER)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard, first = TaskContext.get().partitionId(), 0, 0
        names, found, count = [], [], 0

        def flush() -> pa.RecordBatch:
            ids = np.concatenate(found)
            doc_ids = np.array([x or 0 for x in names], np.int64)
            row = {"part": part, "shard": shard, "first": first, "n_ids": len(ids), "doc_ids": planes(doc_ids),
                   "known": np.array([x is not None for x in names]).tobytes(),
                   "lengths": planes(np.array([len(x) for x in found], np.int64)), "block_data": pack_ids(ids)}
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("part", pa.int32()), ("shard", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()),
                *((x, pa.binary()) for x in ("doc_ids", "known", "lengths", "block_data"))]))

        for batch in batches:
            for name, ids in encoded(path, batch):
                names.append(name)
                found.append(np.append(ids, np.uint32(end_id)))
                count += len(found[-1])
                if count >= SHARD_IDS:
                    yield flush()
                    names, found, count, shard, first = [], [], 0, shard + 1, first + count
        if names:
            yield flush()

    (docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, _SHARD).write.parquet(folder))


def read_ids(spark: SparkSession, folder: str, with_ids: bool = False) -> DataFrame:
    """Documents of the files in ``folder``: ``(doc_id, start, n_tokens, ids_crc32)``, with ``ids`` if asked for.

    ``start`` counts the ids of all documents before. Shards know how many of their
    own task stand before them, so only one small row for each task that wrote is
    summed and broadcast, and the shards stay where they are read.
    """
    shards = spark.read.parquet(folder)
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("size"))
    before = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    kinds = [("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())]
    kinds += [("ids", pa.list_(pa.int64()))] * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, start = unpack_ids(row["block_data"]).astype("<u4"), row["before"] + row["first"]
                names = pa.array(from_planes(row["doc_ids"], np.int64), mask=~np.frombuffer(row["known"], bool))
                lengths = from_planes(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                cuts = [ids[a:b] for a, b in zip((ends - lengths).tolist(), ends.tolist(), strict=True)]
                columns = [names, start + ends - lengths, lengths, [zlib.crc32(x) for x in cuts]]
                columns += [[x.astype(np.int64) for x in cuts]] * with_ids
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, (_, kind) in zip(columns, kinds)],
                                                 [name for name, _ in kinds])

    return shards.join(F.broadcast(before), "part").mapInArrow(
        run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<bigint>" * with_ids)


def document_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write the ``documents`` table under ``root`` as token ids, and read the files back."""
    folder = work_dir(spark, "token-ids")
    write_ids(spark.read.parquet(f"{root}/documents.parquet"), folder)
    return read_ids(spark, folder)
