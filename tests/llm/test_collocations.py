"""Phrase mining against plain counting."""

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from vitrine.llm import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_count(rows, longest, least, percent, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        kept = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in kept.items():
            inside = [b for q, b in kept.items() if len(q) > len(p)
                      and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))]
            if any(100 * b >= percent * a for b in inside):
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    words = ["one", "Two", "three", "é", "É", "ab-c", "x", "y", "z", "new york", "new  york city", "a. b", "c\td", "e\nf", "日本"]
    texts = [draw.choice([" ", "  ", "\t"]).join(draw.choices(words, range(len(words), 0, -1), k=draw.randrange(60)))
             for _ in range(300)]
    return [(draw.choice(["en", "fr", "und", None]), t) for t in [*texts, *texts[:20], None, "", " . ", "x " * 500]]


@pytest.mark.parametrize(("longest", "least", "percent", "top", "parts"), [
    (3, 10, 50, 2000, 1), (3, 10, 50, 5, 9), (2, 1, 50, 99, 3), (4, 5, 80, 2000, 20), (5, 3, 30, 50, 2)])
def test_phrases_match_plain_counts(spark, rows, longest, least, percent, top, parts):
    docs = spark.createDataFrame([(la, t, i, "clash") for i, (la, t) in enumerate(rows)],
                                 "lang string, text string, count int, phrase string").repartition(parts)
    want = plain_count(rows, longest, least, percent, top)
    assert want and sorted(tuple(r) for r in collocations.mine(docs, longest, least, percent, top).collect()) == want


def test_counts_past_64_bits(spark, monkeypatch):
    big = 3 * 10**12
    table = spark.createDataFrame([("en", "", 9 * big), ("en", "a", 2 * big), ("en", "b", big + 1), ("en", "a b", big)],
                                  "lang string, phrase string, f bigint")
    monkeypatch.setattr(collocations, "phrase_counts", lambda *_: table)
    row, = collocations.mine(table).collect()
    assert row.score == 10**6 * big * big // (2 * big * (big + 1))


def test_empty_table(spark):
    assert collocations.mine(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_index_lists_each_phrase_once():
    text = np.array([1, 2, 1, 2, 1, 0, 2, 1, 0, 0, 3, 0])
    index = collocations.PhraseIndex(text, 4)
    found = {tuple(p): n for held, counts in index.phrases() for p, n in zip(held.tolist(), counts.tolist())}
    pieces = [[1, 2, 1, 2, 1], [2, 1], [3]]
    assert found == Counter(tuple(p[i:j]) for p in pieces for i, j in itertools.combinations(range(len(p) + 1), 2) if j - i <= 4)
