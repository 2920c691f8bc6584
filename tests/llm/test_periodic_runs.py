"""Periodic runs against a brute-force search."""

import random

import numpy as np

from vitrine.llm import periodic_runs


def brute_force(words, least=12):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(least, 2 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def collapsed(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def looping_texts():
    """Random words over small and large vocabularies, with loops in them, some nested or side by side."""
    draw = random.Random(3)
    texts = []
    for _ in range(150):
        vocabulary = "abcdefghijklmnopqrstuvwxyz"[:draw.choice([1, 2, 3, 5, 26])]
        words = draw.choices(vocabulary, k=draw.randrange(40))
        for _ in range(draw.randrange(4)):
            loop = (draw.choices(vocabulary, k=draw.randint(1, 15)) + words[-3:]) * draw.randint(1, 5)
            words += loop[:draw.randint(1, len(loop))] + draw.choices(vocabulary, k=draw.randrange(5))
        texts.append(words)
    fibonacci = ["a", "a b"]
    while len(fibonacci) < 13:
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    return [*texts, ["a"] * 1000, (["x", "y"] * 20 + ["z"]) * 6, fibonacci[-1].split()]


def test_runs_match_brute_force():
    texts = looping_texts()
    words = np.array([ord(w) for t in texts for w in t], np.uint64)
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    first = np.cumsum([0, *map(len, texts)])
    want = [(s + first[i], n, q) for i, t in enumerate(texts) for s, n, q in brute_force(t)]
    assert [tuple(r) for r in periodic_runs.find_runs(words, text)] == want
    assert len(want) > 100


def test_runs_in_blocks(monkeypatch):
    monkeypatch.setattr(periodic_runs, "BLOCK", 7)
    test_runs_match_brute_force()


def test_documents(spark):
    texts = [*map(" ".join, looping_texts()), None, "", " \t\n", "A a " * 9, "é ç\x0bx\r\n" * 7, "word " * 30_000 + "end"]
    rows = [(i if i % 9 else None, t, "clash", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[5]], "doc_id bigint, text string, runs string, start int").repartition(3)
    got = sorted((r.doc_id or -1, r.collapsed, [tuple(x) for x in r.runs]) for r in periodic_runs.collapse_runs(docs).collect())
    want = []
    for i, t, *_ in [*rows, rows[5]]:
        words = (t or "").encode().split()
        runs = brute_force(words) if len(words) < 9999 else [(0, 30_000, 1)]
        want.append((i or -1, collapsed([w.decode() for w in words], runs), runs))
    assert got == sorted(want)
    assert periodic_runs.run_digests(docs.where("false")).count() == 0


def test_longest_run_of_a_document(spark):
    text = "a b c " * 8 + "x " * 12 + "y " + "p q r s " * 6
    row = periodic_runs.run_digests(spark.createDataFrame([(1, text), (2, "none")], "doc_id bigint, text string")).orderBy("doc_id")
    first, second = row.collect()
    assert tuple(first)[:6] == (1, 3, 0, 24, 3, 8000)
    assert tuple(second)[:6] == (2, 0, None, None, None, None)
    # SHA-256 of the empty text.
    assert second.runs_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
