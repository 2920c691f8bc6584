"""64-bit fingerprints of words and word sequences, for whole batches at once."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15  # any odd number has an inverse modulo 2**64
_INVERSE = pow(BASE, -1, 1 << 64)
_SPACES = b" \t\n\r\x0b\x0c"


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    with np.errstate(over="ignore"):
        out = values ^ (values >> np.uint64(32))
        out = out * np.uint64(0xD6E8FEB86659FD93)
        out ^= out >> np.uint64(32)
        out *= np.uint64(0xD6E8FEB86659FD93)
        out ^= out >> np.uint64(32)
    return out


def _letters(fold: bool) -> np.ndarray:
    """One random 64-bit number a byte value; with ``fold``, A-Z share those of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))
    if fold:
        codes[65:91] = codes[97:123]
    return codes


_EXACT, _FOLDED = _letters(False), _letters(True)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(_SPACES)] = True
_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``count``, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < count:
        with np.errstate(over="ignore"):
            steps = np.full(max(count, 1 << 16), base, np.uint64)
            steps[0] = 1
            have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:count]


def running_hash(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Prefix sums from which ``span_hashes`` gets the hash of any stretch of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    with np.errstate(over="ignore"):
        np.cumsum((_FOLDED if fold_case else _EXACT)[data] * powers(BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the stretches from ``starts`` to ``ends``; equal bytes give equal hashes."""
    with np.errstate(over="ignore"):
        return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts])


def words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every word, and for each text the number of words before it.

    Words are runs of bytes other than ASCII white space; no word spans two texts.
    """
    solid = ~_IS_SPACE[data]
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    inner = starts[(starts > 0) & (starts < len(data))]
    opens[inner] = solid[inner]
    closes[inner - 1] = solid[inner - 1]
    begins, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return begins, ends, np.searchsorted(begins, starts)


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word with A-Z lower-cased, and for each text the words before it."""
    begins, ends, before = words(data, starts)
    return span_hashes(running_hash(data, True), begins, ends), before


def shingle_sets(data: np.ndarray, starts: np.ndarray, size: int = 5) -> list[np.ndarray]:
    """For each text, the sorted hashes of its distinct runs of ``size`` words.

    A text with fewer words has one shingle, the whole sequence; one without
    words has none.
    """
    hashes, before = word_hashes(data, starts)
    runs = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    with np.errstate(over="ignore"):
        for i in range(size):
            runs += hashes[i:i + len(runs)] * np.uint64(2 * i + 3)
            runs = mix(runs)
        sets = []
        for a, b in zip(before[:-1].tolist(), before[1:].tolist(), strict=True):
            if b - a >= size:
                sets.append(np.unique(runs[a:b - size + 1]))
            elif b > a:
                short = np.uint64(b - a)
                for h in hashes[a:b]:
                    short = mix(np.array([short * np.uint64(31) + h]))[0]
                sets.append(np.array([short]))
            else:
                sets.append(np.zeros(0, np.uint64))
    return sets
