"""Pack documents into as few training sequences as possible.

Documents are encoded, cut only where they exceed a sequence, and packed by
best-fit decreasing in groups of bounded size. Dual feasible functions give a
lower bound on the number of sequences that each group needs. Sequences beyond
the bound, and the least filled one of each group, give their documents back;
these meet in fewer groups and are packed again, until one group is left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.tokens import encoded, tokenizer_path
from vitrine.session import reusable

SEQUENCE = 4096
END_ID = 1
TOKENIZER = "word_bpe_49k.json"
GROUP_PIECES = 50_000

_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
_PLACED = f"{_PIECES}, turn int, bin bigint, offset bigint, open boolean"


def pieces(docs: DataFrame, path: str, sequence: int = SEQUENCE, end_id: int = END_ID,
           with_ids: bool = False) -> DataFrame:
    """One row for every piece of every row of ``docs(doc_id, text)``, with ``ids`` if asked for."""
    kinds = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
             ("ids_crc32", pa.int64())] + [("ids", pa.list_(pa.int32()))] * with_ids

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = []
            for name, ids in encoded(path, part):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for piece, at in enumerate(range(0, len(ids), sequence)):
                    cut = ids[at:at + sequence]
                    rows.append((name, piece, at, len(cut), zlib.crc32(cut), *([cut.view(np.int32)] if with_ids else [])))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, (_, kind) in zip(zip(*rows), kinds)],
                                                 [name for name, _ in kinds])
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, _PIECES + ", ids array<int>" * with_ids)


def fewest_bins(lengths: np.ndarray, size: int) -> int:
    """A lower bound on the bins of ``size`` that ``lengths`` need.

    The largest of two families of dual feasible functions: one counts pieces
    over half a bin and what smaller ones of a least length add, for every such
    length; the other rounds lengths to multiples of ``1 / k`` of a bin.
    """
    counts = np.bincount(lengths, minlength=size + 1)
    sums = np.cumsum(counts * np.arange(size + 1))
    number = np.cumsum(counts)
    half = size // 2
    least = np.arange(1, half + 1)
    large, medium = number[size] - number[size - least], number[size - least] - number[half]
    room = medium * size - (sums[size - least] - sums[half])
    small = sums[half] - sums[least - 1]
    best = max(-(-int(sums[size]) // size), int((large + medium + np.maximum(0, -((room - small) // size))).max()))
    x = np.arange(size + 1)
    for k in range(2, 30):
        exact = x * (k + 1) % size == 0
        parts = np.where(exact, x * k, x * (k + 1) // size * size)  # in units of 1 / (k * size)
        best = max(best, -(-int((parts * counts).sum()) // (k * size)))
    return best


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: the bin and place of each piece, and how full the bins are."""
    bins, offsets, filled = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    with_room: list[list[int]] = [[] for _ in range(size + 1)]
    some = 0  # bit i is set if a bin has room for exactly i
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fits = some >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                some &= ~(1 << room)
        else:
            room, at = size, len(filled)
            filled.append(0)
        bins[i], offsets[i] = at, filled[at]
        filled[at] += length
        if room > length:
            with_room[room - length].append(at)
            some |= 1 << (room - length)
    return bins, offsets, np.array(filled, np.int64)


def _pack_group(size: int, turn: int, last: bool):
    """Group task: pack the pieces; mark those of the bins that the group gives back as open."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        lengths = table.column("length").to_numpy()
        bins, offsets, filled = best_fit(lengths, size)
        back = np.zeros(len(filled), bool)
        if not last:
            back[np.argsort(filled, kind="stable")[:len(filled) - fewest_bins(lengths, size) + 1]] = True
            back &= filled < size
        group = table.column("part")[0].as_py()
        out = table.select(["doc_id", "piece", "start", "length", "ids_crc32"])
        for name, values in (("turn", np.full(len(bins), turn, np.int32)), ("bin", group * (1 << 20) + bins),
                             ("offset", offsets), ("open", back[bins])):
            out = out.append_column(name, pa.array(values))
        return out
    return run


def pack(found: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """``pieces`` with the sequence that each is in, and its place there."""
    left, placed, turn = reusable(found), [], 0
    while True:
        groups = ceil(left.count() / GROUP_PIECES)
        part = F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(max(groups, 1)))
        packed = reusable(left.withColumn("part", part).groupBy("part")
                          .applyInArrow(_pack_group(sequence, turn, groups <= 1), _PLACED))
        placed.append(packed.where("not open"))
        if groups <= 1:
            break
        left, turn = packed.where("open").select(*found.columns), turn + 1
    out = placed[0]
    for more in placed[1:]:
        out = out.union(more)
    return out.select("doc_id", "piece", "start", "length", "ids_crc32",
                      (F.col("bin") * 64 + F.col("turn")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, path: str | None = None, sequence: int = SEQUENCE) -> DataFrame:
    """Pieces of all ``docs(doc_id, text)`` and the sequence that each is packed into.

    Every document ends with an end id, so a null or empty text is one piece of
    one id. Repeated rows are packed as often as they occur, and so are rows
    without a ``doc_id``. Other columns are not read. An empty table gives an
    empty result.
    """
    return pack(pieces(docs, path or tokenizer_path(TOKENIZER), sequence), sequence)


def packed_sequences(docs: DataFrame, path: str | None = None, sequence: int = SEQUENCE) -> DataFrame:
    """The packed sequences themselves: ``(sequence_id, ids, doc_ids)``, documents with distinct ids."""
    path = path or tokenizer_path(TOKENIZER)
    places = pack(pieces(docs, path, sequence), sequence).select("doc_id", "piece", "sequence_id", "offset")
    members = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (pieces(docs, path, sequence, with_ids=True).join(places, ["doc_id", "piece"])
            .groupBy("sequence_id").agg(members.alias("members"))
            .select("sequence_id", F.flatten("members.ids").alias("ids"), F.col("members.doc_id").alias("doc_ids")))


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Packing of the ``documents`` table under ``root`` into sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"))
