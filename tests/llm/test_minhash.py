"""Near-duplicate groups by MinHash against comparing all pairs."""

import itertools
import random

import numpy as np
import pytest

from vitrine.llm import minhash


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def all_pairs(sets):
    group = {x: x for x in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if v == high else v for k, v in group.items()}
    return group


@pytest.fixture(scope="module")
def texts():
    """Random texts, copies with ever more words changed (a chain of near-duplicates), and odd ones."""
    draw = random.Random(6)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(12):
        words = draw.choices(vocabulary, k=draw.randint(5, 250))
        for _ in range(12):
            texts.append(" ".join(words))
            for _ in range(draw.randrange(1 + len(words) // 30)):
                words[draw.randrange(len(words))] = draw.choice(vocabulary)
    return [*texts, texts[0].upper(), texts[1] + "\n", None, "", " \t", "a b c", "A  b c", "a b c d", "x " * 900, "x " * 9]


@pytest.mark.parametrize("block", [2000, 5])
def test_groups(spark, texts, block):
    names = [(i * 37) % 1009 - 300 for i in range(len(texts))]  # some below zero, in no order
    docs = spark.createDataFrame([(n, t, "clash", i) for i, (n, t) in enumerate(zip(names, texts))],
                                 "doc_id bigint, text string, key string, node int").repartition(4)
    sets = {n: shingles(t) for n, t in zip(names, texts)}
    group = all_pairs(sets)
    assert 12 < len(set(group.values())) < len(group) - 50
    found = {r.doc_id: tuple(r)[1:] for r in minhash.near_duplicates(docs, block).collect()}
    assert found == {n: (len(sets[n]), group[n], group[n] == n) for n in sets}


def test_repeated_and_missing_ids(spark):
    long = " ".join(f"w{i}" for i in range(100))
    rows = [(5, long), (5, long), (5, "other text of four"), (3, "other text of four"), (7, long + " more"), (None, long),
            (None, "on its own"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted(minhash.near_duplicates(docs).collect(), key=str)
    want = [(5, 97, 5, True), (5, 97, 5, True), (5, 1, 3, False), (3, 1, 3, True), (7, 98, 5, False), (None, 97, 5, False),
            (None, 1, None, False), (None, 0, None, False)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert minhash.near_duplicates(docs.where("false")).count() == 0


def test_estimates_are_near_the_truth():
    draw = np.random.default_rng(1)
    pool = draw.integers(0, 2**63, 3000).astype(np.uint64)
    sets = [np.unique(pool[i * 50:i * 50 + 1000]) for i in range(21)]
    bits = minhash.packed_bits(minhash.minima(sets))
    for i, found in enumerate(minhash.estimate(bits[0], bits)):
        assert found == pytest.approx((1000 - i * 50) / (1000 + i * 50), abs=minhash.MARGIN)
