"""Find keys that occur more than once in a collection, without gathering frequent ones.

Tasks post the hashed keys of their documents in packed blocks, one row for each
bucket of keys. Where a bucket's blocks meet, keys that only one posting has are
dropped, and the others go back to their documents. A key that occurs several
times within one task's block is known to be shared there and then: its postings
go straight to their documents, and one posting without a document stands for
them. So no key's list outgrows the number of blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vitrine.llm import batches

_PACKED = ("keys", "docs", "places", "sets", "sizes")
BLOCKS = "bucket int, " + ", ".join(f"{x} binary" for x in _PACKED)
_SCHEMA = pa.schema([("bucket", pa.int32()), *((x, pa.binary()) for x in _PACKED)])


def rows(bucket: np.ndarray, buckets: int, base: int, **columns: np.ndarray) -> list[dict]:
    """One row of packed columns a bucket; ``bucket`` says where each value goes."""
    order = np.argsort(bucket.astype(np.min_scalar_type(buckets)), kind="stable")  # short numbers sort faster
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    dealt = {k: v[order] for k, v in columns.items()}
    return [{"bucket": base + b, **{k: batches.planes(v[lo:hi]) for k, v in dealt.items()}}
            for b, (lo, hi) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)) if hi > lo]


def batch(found: list[dict]) -> pa.RecordBatch:
    """Rows of packed columns as an Arrow batch."""
    return pa.RecordBatch.from_pylist(found, _SCHEMA)


def ranges(keys: np.ndarray, bits: int, buckets: int) -> np.ndarray:
    """The bucket of each key of so many bits, 48 at most; near keys share one, so that they compress well."""
    return (keys * np.uint64(buckets) >> np.uint64(bits)).astype(np.int64)


def post(keys: np.ndarray, docs: np.ndarray, buckets: int, bits: int | None = None, **places: np.ndarray) -> list[dict]:
    """Postings of one block: buckets from ``buckets`` on are of documents, those below of keys.

    Keys are dealt out by ``ranges`` where ``bits`` tells their length, else by remainder.
    """
    order = np.argsort(keys, kind="stable")
    keys, columns = keys[order], {"docs": docs[order], **{k: v[order] for k, v in places.items()}}
    first = np.r_[True, keys[1:] != keys[:-1]][:len(keys)]
    alone = first & np.r_[first[1:], True][:len(keys)]
    known = {k: v[~alone] for k, v in columns.items()}
    found = rows(known["docs"] % buckets, buckets, buckets, keys=keys[~alone], **known)
    lot = ranges(keys, bits, buckets) if bits else (keys % np.uint64(buckets)).astype(np.int64)
    once = first & ~alone
    return (found + rows(lot[alone], buckets, 0, keys=keys[alone], **{k: v[alone] for k, v in columns.items()})
            + rows(lot[once], buckets, 0, keys=keys[once]))


def give_back(buckets: int):
    """Group task for the rows of one bucket: shared keys go to the buckets of their documents."""
    def run(table: pa.Table) -> pa.Table:
        if table.column("bucket")[0].as_py() >= buckets:
            return table
        keys = batches.joined(table.column("keys"), np.uint64)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        # Rows without documents stand for postings that have gone back already.
        owned = np.repeat(table.column("docs").is_valid().to_numpy(), pc.binary_length(table.column("keys")).to_numpy() // 8)
        columns = {k: np.zeros(len(keys), np.int64) for k in ("docs", "places") if table.column(k).null_count < len(table)}
        for name, values in columns.items():
            values[owned] = batches.joined(table.column(name), np.int64)
            columns[name] = values[order]
        same = keys[1:] == keys[:-1]
        keep = (np.r_[same, False] | np.r_[False, same])[:len(keys)] & owned[order]
        if not keep.any():
            return pa.Table.from_batches([], _SCHEMA)
        kept = {k: v[keep] for k, v in columns.items()}
        return pa.Table.from_batches([batch(rows(kept["docs"] % buckets, buckets, buckets, keys=keys[keep], **kept))])
    return run
