"""Find stretches of text that repeat themselves at once, and keep one round of each.

Pages that a crawler or a generator got stuck on say the same words over and
over: menus, log lines, looping sentences. A *run* is such a stretch: its words
recur every ``period`` words, at least twice over, and it goes on for as long as
they do.

Comparing every stretch with the next one takes quadratic time, so the words are
compressed first. Neighbouring pairs are replaced by a rule, the most frequent
pairs first, until one symbol is left of each text (Re-Pair). Equal stretches
then share their rules. Every run lies across the middle of some rule that holds
it whole, so it is enough to look at each rule's middle once, and to copy what is
found to all places where the rule is used. Rules inside a long run see only a
part of it; such parts are dropped in favour of the whole.

Each text is looked at on its own, in the task that reads it; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm import batches, hashing

LEAST_WORDS = 12
BLOCK = 1 << 20  # distances looked at together
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Nodes(NamedTuple):
    """Uses of grammar rules: words ``start`` to ``end``, of two parts that meet at ``middle``."""

    rule: np.ndarray
    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray


def recurring(words: np.ndarray, text: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in a sequence of ``size`` words that their text holds more than once."""
    covered = np.zeros(len(words) + 1, np.int64)
    count = len(words) - size + 1
    if count > 1:
        with np.errstate(over="ignore"):
            keys = text[:count].astype(np.uint64)
            for i in range(size):
                keys = hashing.mix(keys * np.uint64(3) + words[i:i + count].astype(np.uint64))
        inside = np.flatnonzero(text[:count] == text[size - 1:])
        order = inside[np.argsort(keys[inside], kind="stable")]
        same = keys[order[1:]] == keys[order[:-1]]
        found = order[np.r_[same, False] | np.r_[False, same]] if len(order) else order
        covered[found] += 1
        covered[found + size] -= 1
    return np.cumsum(covered[:-1]) > 0


def grammar(words: np.ndarray, piece: np.ndarray) -> Nodes:
    """All uses of the rules that compress ``words``; no rule reaches over two pieces.

    A pass replaces every pair that no overlapping pair outranks. Rank is the
    power of two in a pair's frequency, then a hash, so that equal stretches are
    replaced alike and every pass shortens the text by a good part.
    """
    names, starts, ends = words.astype(np.int64), np.arange(len(words)), np.arange(1, len(words) + 1)
    free, found = int(words.max(initial=0)) + 1, []
    while True:
        at = np.flatnonzero(piece[1:] == piece[:-1])
        if not len(at):
            break
        pairs, pair, counts = np.unique(names[at] << 32 | names[at + 1], return_inverse=True, return_counts=True)
        level = np.log2(counts).astype(np.uint64) + np.uint64(1)
        rank = np.zeros(len(names) + 1, np.uint64)
        rank[at + 1] = (level << np.uint64(58) | hashing.mix(pairs.astype(np.uint64)) >> np.uint64(6))[pair]
        here = rank[1:-1]
        top = np.flatnonzero((here > 0) & (here >= rank[:-2]) & (here >= rank[2:]))
        # Overlapping uses of one pair (a word said many times over): take every other one.
        opens = np.r_[True, np.diff(top) > 1]
        top = top[(top - top[np.maximum.accumulate(np.where(opens, np.arange(len(top)), 0))]) % 2 == 0]
        rule = free + pair[np.searchsorted(at, top)]
        found.append((rule, starts[top], starts[top + 1], ends[top + 1]))
        free += len(pairs)
        names[top], ends[top] = rule, ends[top + 1]
        left = np.ones(len(names), bool)
        left[top + 1] = False
        names, starts, ends, piece = names[left], starts[left], ends[left], piece[left]
    return Nodes(*(np.concatenate(x) for x in zip(*found))) if found else Nodes(*[np.zeros(0, np.int64)] * 4)


class Matcher:
    """Length of the common stretch that starts or ends at two places, for many pairs at once."""

    def __init__(self, words: np.ndarray, longest: int):
        self.levels = [words.astype(np.int64)]
        while 2 << (len(self.levels) - 1) <= min(longest, len(words)):
            last, step = self.levels[-1], 1 << (len(self.levels) - 1)
            pairs = last[:-step] * (len(words) + 1) + last[step:]
            self.levels.append(np.unique(pairs, return_inverse=True)[1])

    def _shared(self, a: np.ndarray, b: np.ndarray, room: np.ndarray, back: bool) -> np.ndarray:
        length = np.zeros(len(a), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            step, names = 1 << level, self.levels[level]
            shift = -length - step if back else length
            same = names.take(a + shift, mode="clip") == names.take(b + shift, mode="clip")
            length += np.where(same & (length + step <= room), step, 0)
        return length

    def after(self, a: np.ndarray, b: np.ndarray, room: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and ``b`` on, at most ``room``."""
        return self._shared(a, b, room, False)

    def before(self, a: np.ndarray, b: np.ndarray, room: np.ndarray) -> np.ndarray:
        """Equal words just before ``a`` and ``b``, at most ``room``."""
        return self._shared(a, b, room, True)


def middle_runs(words: np.ndarray, rules: Nodes, least: int) -> np.ndarray:
    """Runs across the middle of each rule, as rows (index of the rule, start in it, length, period).

    A run with some period reaches at least one period to the right or to the
    left of the middle, so the word next to the middle must recur at that distance.
    """
    found = [np.zeros((0, 4), np.int64)]
    longest = int((rules.end - rules.start).max(initial=0))
    match = Matcher(words, longest)
    half = (rules.end - rules.start) // 2
    for side, reach in ((0, np.minimum(rules.end - rules.middle, half)), (1, np.minimum(rules.middle - rules.start, half))):
        sums = np.r_[0, np.cumsum(reach)]
        first = 0
        while first < len(reach):
            last = max(first + 1, int(np.searchsorted(sums, sums[first] + BLOCK, "right")) - 1)
            rule = np.repeat(np.arange(first, last), reach[first:last])
            period = np.arange(sums[first], sums[last]) - sums[rule] + 1
            middle = rules.middle[rule]
            # Words a period apart, of which the second copy starts (0) or ends (1) at the middle.
            near = middle - 1 if side == 0 else middle - period
            keep = words[near] == words[near + period]
            rule, period, middle = rule[keep], period[keep], middle[keep]
            a = middle if side == 0 else middle - period
            more = match.after(a, a + period, rules.end[rule] - a - period)
            less = match.before(a, a + period, a - rules.start[rule])
            length = less + period + more
            keep = length >= np.maximum(least, 2 * period)
            found.append(np.stack([rule, a - less - rules.start[rule], length, period], 1)[keep])
            first = last
    runs = np.concatenate(found)
    # One stretch may recur at several distances; its period is the smallest.
    runs = runs[np.lexsort(runs.T[::-1])]
    return runs[np.r_[True, (runs[1:, :3] != runs[:-1, :3]).any(1)][:len(runs)]]


def maximal(start: np.ndarray, length: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) that are no part of another row of the same period, by start and period."""
    order = np.lexsort((-length, start, period))
    start, end, period = start[order], (start + length)[order], period[order]
    top = int(end.max(initial=0)) + 1
    reached = np.maximum.accumulate(end + period * top)
    whole = np.r_[True, (end + period * top)[1:] > reached[:-1]][:len(end)]
    runs = np.stack([start, end - start, period], 1)[whole]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def find_runs(words: np.ndarray, text: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """Runs of at least ``least`` words as rows (start, length, period), by start and period.

    ``words`` are whole numbers, equal for equal words, of several texts one
    after the other; ``text`` numbers the text of each word. No run spans two texts.
    """
    # Two rounds of a run share at least half its words, in one sequence.
    at = np.flatnonzero(recurring(words, text, -(-least // 2)))
    if not len(at):
        return np.zeros((0, 3), np.int64)
    words = np.unique(words[at], return_inverse=True)[1]
    piece = np.cumsum(np.r_[0, (np.diff(at) > 1) | (np.diff(text[at]) != 0)])
    nodes = grammar(words, piece)
    nodes = Nodes(*(x[nodes.end - nodes.start >= least] for x in nodes))
    _, example, rule = np.unique(nodes.rule, return_index=True, return_inverse=True)
    runs = middle_runs(words, Nodes(*(x[example] for x in nodes)), least)
    # Copy each rule's runs to all its uses.
    sums = np.searchsorted(runs[:, 0], np.arange(len(example) + 1))
    held = (sums[1:] - sums[:-1])[rule]
    use = np.repeat(np.arange(len(rule)), held)
    run = runs[np.arange(len(use)) - np.repeat(np.cumsum(held) - held, held) + sums[rule[use]]]
    whole = maximal(nodes.start[use] + run[:, 1], run[:, 2], run[:, 3])
    whole[:, 0] = at[whole[:, 0]]
    return whole


def _collapse(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows_batch in rows:
        for chunk in batches.text_chunks(rows_batch.column(1)):
            begins, ends, before = hashing.words(chunk.data, chunk.starts)
            words = hashing.span_hashes(hashing.running_hash(chunk.data), begins, ends)
            text = np.repeat(np.arange(len(before) - 1), np.diff(before))
            runs = find_runs(words, text)
            again = np.zeros(len(words) + 1, np.int64)
            np.add.at(again, runs[:, 0] + runs[:, 2], 1)
            np.add.at(again, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(again[:-1]) == 0
            data, texts = chunk.data.tobytes(), []
            for i, (a, b) in enumerate(zip(chunk.starts[:-1].tolist(), chunk.starts[1:].tolist(), strict=True)):
                parts, keep = data[a:b].split(), kept[before[i]:before[i + 1]]
                texts.append(b" ".join(parts if keep.all() else [parts[j] for j in np.flatnonzero(keep)]))
            owner = text[runs[:, 0]]
            bounds = np.searchsorted(owner, np.arange(len(before)))
            runs[:, 0] -= before[owner]
            found = pa.StructArray.from_arrays([pa.array(x) for x in runs.T], fields=list(RUN))
            yield pa.RecordBatch.from_arrays(
                [rows_batch.column(0).slice(chunk.first, len(texts)),
                 pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), found), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every document's runs, and its text with one round of each.

    Returns a row per row of ``docs(doc_id, text, ...)``: ``doc_id``, ``runs``
    (start, length and period in words, by start) and ``collapsed`` (the words
    left, one space apart). Words are parted by ASCII white space and compared
    exactly. A word goes if any run holds it after that run's first period.
    Empty and null texts give no runs and an empty text; repeated rows and rows
    without an id are treated like any other.
    """
    name = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _collapse, f"doc_id {name}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest one and digests of all runs and of the text left, per document.

    ``exponent_milli`` says how many rounds the longest run has, in thousandths.
    Documents without runs have nulls there. Of equally long runs the first counts.
    """
    found = collapse_runs(docs).withColumn("top", F.expr(
        "array_min(transform(runs, r -> struct(-r.length as size, r.start, r.period)))"))
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("top.start").alias("start"),
        (-F.col("top.size")).alias("length"), F.col("top.period").alias("period"),
        F.expr("1000 * -top.size div top.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))

