"""Texts of Arrow batches as flat byte arrays, for vectorised work inside tasks.

``mapInArrow`` hands a task batches of rows. Walking their texts character by
character in Python is slow, so the operators view a batch's texts as one byte
array plus the start of each text, in chunks that fit the processor cache, and
work on that with numpy.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20


class Texts(NamedTuple):
    """Some texts of a batch: ``data[starts[i]:starts[i + 1]]`` is text ``first + i``."""

    first: int
    data: np.ndarray
    starts: np.ndarray


def flat_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as bytes, and the offsets that part them; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)
    bounds = bounds[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    flat = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return flat[bounds[0]:bounds[-1]], bounds - bounds[0]


def release_memory() -> None:
    """Give the system back what finished batches held, since workers live on for later stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The column's texts in chunks of about ``chunk_bytes``; no text is cut."""
    data, bounds = flat_texts(texts)
    first = 0
    while first < len(bounds) - 1:
        last = int(np.searchsorted(bounds, bounds[first] + chunk_bytes, "right")) - 1
        last = min(max(last, first + 1), len(bounds) - 1)
        yield Texts(first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last
    release_memory()


def planes(values: np.ndarray) -> bytes:
    """Whole numbers as bytes, grouped by significance.

    Neighbouring values mostly agree in their high bytes, which then form long
    runs that the shuffle's compression removes.
    """
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()


def from_planes(data: bytes, dtype: type) -> np.ndarray:
    """The values that ``planes`` has written."""
    width = np.dtype(dtype).itemsize
    flat = np.frombuffer(data, np.uint8).reshape(width, -1)
    return np.ascontiguousarray(flat.T).view(dtype).reshape(-1)


def joined(column: pa.ChunkedArray | pa.Array, dtype: type) -> np.ndarray:
    """The values of all non-null ``planes`` cells of a column, one after the other."""
    parts = [from_planes(x.as_buffer(), dtype) for x in column if x.is_valid]
    return np.concatenate(parts) if parts else np.zeros(0, dtype)
