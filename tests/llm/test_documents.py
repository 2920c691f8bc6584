"""Operators on documents against brute force, on small made-up rows that include odd ones."""

import hashlib
import itertools
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from vitrine.llm import (exact_dedup, jaccard_join, mixing, packing, quality,
                         substring_dedup, token_files)

SCHEMA = "doc_id bigint, text string, lang string, source string, row string, text_sha256 string"


def made_up_texts():
    """Random words with copies, near copies, shared passages, and texts that are empty, short or repeat themselves."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(300)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(60, 200))) for _ in range(25)]
    shared = " ".join(draw.choices(vocabulary, k=60))
    near = []
    for text in texts[:8] * 3:
        words = text.split()
        words[draw.randrange(len(words))] = "changed"
        near.append(" ".join(words))
    return [*texts, *near, *texts[:3], texts[4].upper(), *(f"{x} {shared} {x[::-1]}" for x in texts[10:14]),
            None, "", " ", "one two", "One  Two", "one two three", "é É ç", "same " * 300, "x" * 5000, "12 !?", "a\nb"]


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts()
    return [(i * 7, t, "en" if i % 2 else None, None if i % 5 == 0 else f"s{i % 3}", "r", "clash")
            for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def odd(spark, rows):
    """The rows with two repeated, and some without an id."""
    return spark.createDataFrame([*rows, rows[0], rows[3], (None, "one two", None, None, None, None),
                                  (None, None, None, None, None, None)], SCHEMA)


def test_near_duplicates(docs, rows):
    sets = {}
    for name, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets[name] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {x: x for x in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if v == high else v for k, v in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(docs).collect()}
    assert found == {k: (len(sets[k]), group[k]) for k in sets}
    assert len(set(group.values())) < len(group)


def test_common_passage_brings_no_documents_together(spark):
    """Only pairs of near copies are compared, though all texts have most of their shingles in common with others."""
    draw = random.Random(3)
    words = lambda count: [f"w{draw.randrange(10**6)}" for _ in range(count)]
    passage, texts = words(60), []
    for _ in range(30):
        text = passage + words(60)
        texts += [" ".join(text), " ".join([*text[:-1], "changed"])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    sets = jaccard_join.rarest_first(jaccard_join.shared_shingles(docs))
    near = {r.node: r.root for r in jaccard_join.neighbourhoods(sets).collect()}
    assert near == {i: i - i % 2 for i in range(60)}


def test_blocks_of_a_neighbourhood_lose_no_link(spark):
    """Each text is similar to the next two only, and any two blocks are compared."""
    draw = random.Random(4)
    words = [f"w{draw.randrange(10**6)}" for _ in range(400)]
    docs = spark.createDataFrame([(i, " ".join(words[10 * i:10 * i + 150])) for i in range(25)], "doc_id bigint, text string")
    sets = jaccard_join.rarest_first(jaccard_join.shared_shingles(docs)).persist()
    for block in (3, 2000):
        links = {(min(r), max(r)) for r in jaccard_join.links(sets, block).collect()}
        assert all(b - a <= 2 for a, b in links)
        reached = {0}
        for _ in range(25):
            reached |= {x for pair in links if reached & set(pair) for x in pair}
        assert reached == set(range(25))
    sets.unpersist()


def test_exact_copies(docs, odd, rows):
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    digest = {r[0]: hashlib.sha256((r[1] or "").translate(low).encode()).hexdigest() for r in rows}
    groups = {d: [k for k in digest if digest[k] == d] for d in digest.values()}
    want = {(k, max(groups[d]), len(groups[d]), k == max(groups[d]), d) for k, d in digest.items()}
    assert {tuple(r) for r in exact_dedup.mark_copies(docs).collect()} == want
    kept = exact_dedup.drop_copies(odd)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(map(max, groups.values()))


def test_removed_repeats(docs, rows):
    seen, want = set(), {}
    for name, text, *_ in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 2, bool)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i + 1:i + 101] = True
            seen.add(data[i:i + 100])
        left = bytes(b for b, x in zip(data, gone[1:]) if not x)
        want[name] = (len(data), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), left)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
             for r in substring_dedup.remove_repeats(docs).collect()}
    assert found == want


def test_token_files_round_trip(spark, docs, rows, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)
    tokenizer, start, want = Tokenizer.from_file(path), 0, []
    for name, text, *_ in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((name, start, len(ids), zlib.crc32(np.array(ids, "<u4")), ids))
        start += len(ids)
    token_files.write_ids(docs, f"{tmp_path}/ids", path)
    found = token_files.read_ids(spark, f"{tmp_path}/ids", with_ids=True).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == want


def test_token_files_are_read_in_place(spark, odd, tmp_path, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)
    monkeypatch.setattr(token_files, "SHARD_IDS", 1000)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        token_files.write_ids(odd, f"{tmp_path}/ids", path)
        token_files.write_ids(odd.limit(0), f"{tmp_path}/none", path)
        read = token_files.read_ids(spark, f"{tmp_path}/ids")
        plan = read._jdf.queryExecution().executedPlan().toString()
        found = [tuple(r)[:3] for r in read.orderBy("start").collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    shards = [r["count"] for r in spark.read.parquet(f"{tmp_path}/ids").groupBy("part").count().collect()]
    assert len(shards) > 1 and max(shards) > 1
    assert [r[0] for r in found] == sorted((r.doc_id for r in odd.collect()), key=lambda x: -1 if x is None else x)
    assert [r[1] for r in found] == [0, *itertools.accumulate(r[2] for r in found)][:-1]
    assert token_files.read_ids(spark, f"{tmp_path}/none").count() == 0
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("values", [[], [5], range(1000), [7] * 300, [0, 2**32 - 1] * 100, [*range(500), 2**31]])
def test_packed_ids_round_trip(values):
    ids = np.array(values, np.uint32)
    assert (token_files.unpack_ids(token_files.pack_ids(ids)) == ids).all()


def test_packing_is_gapless_and_complete(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    placed = packing.pack_documents(docs, path, sequence=512).collect()
    sequences = {}
    for r in placed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for members in sequences.values():
        ends = list(itertools.accumulate(n for _, n in sorted(members)))
        assert [a for a, _ in sorted(members)] == [0, *ends[:-1]] and ends[-1] <= 512
    lengths = {r[0]: len(tokenizer.encode(r[1] or "", add_special_tokens=False).ids) + 1 for r in rows}
    assert {k: sum(r.length for r in placed if r.doc_id == k) for k in lengths} == lengths
    pieces = np.array([r.length for r in placed])
    assert packing.fewest_bins(pieces, 512) <= len(sequences) == len(packing.best_fit(pieces, 512)[2])


def test_fewest_bins_is_a_bound_that_best_fit_meets():
    draw = np.random.default_rng(2)
    for _ in range(50):
        lengths = draw.integers(1, 101, draw.integers(1, 60))
        bins, _, filled = packing.best_fit(lengths, 100)
        assert packing.fewest_bins(lengths, 100) <= len(filled) and (np.bincount(bins, lengths) == filled).all()
    assert packing.fewest_bins(np.full(6, 51), 100) == 6


def test_mix_meets_feasible_targets(spark):
    cells = spark.createDataFrame(
        [(s, la, "general", n) for s, la, n in (("a", "x", 600), ("a", "y", 200), ("b", "x", 100), ("b", "y", 100))],
        "source string, lang string, topic string, n_tokens bigint")
    share = lambda values: spark.createDataFrame(values, "value string, target double")
    raked = mixing.rake(cells, {"source": share([("a", 0.7), ("b", 0.3)]), "lang": share([("x", 0.6), ("y", 0.4)]),
                                "topic": share([("general", 1.0)])}, keep=0.5).collect()
    sums = lambda at: {v: sum(r.weight for r in raked if r[at] == v) / 500 for v in {r[at] for r in raked}}
    assert sums(0) == pytest.approx({"a": 0.7, "b": 0.3}, abs=0.01)
    assert sums(1) == pytest.approx({"x": 0.6, "y": 0.4}, abs=0.01)
    assert all(0 <= r.probability <= 1 for r in raked)


def test_mix_counts_words_and_bounds_topic_marks(spark):
    # Made-up texts and address.
    want = [("one\ttwo\nthree  four\r\n", 4, "general"), (" \n\t", 0, "general"), (None, 0, "general"),
            ("a hotel. and a microphone", 5, "general"), ("ask a.b@example.org now", 3, "contact"),
            ("Copyright\nby nobody", 3, "legal"), ("copyrighted", 1, "general")]
    texts = spark.createDataFrame([(i, x[0]) for i, x in enumerate(want)], "i int, text string")
    found = texts.orderBy("i").select("text", mixing.tokens(texts.text), mixing.topic(texts.text)).collect()
    assert [tuple(r) for r in found] == want


def test_mix_tells_of_unsettled_weights(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MOST_JOBS", 1)
    monkeypatch.setattr(mixing, "TOLERANCE", -1.0)
    cells = spark.createDataFrame([("a", 5)], "source string, n_tokens bigint")
    with pytest.warns(UserWarning, match="still change"):
        mixing.rake(cells, {"source": spark.createDataFrame([("a", 1.0)], "value string, target double")})
