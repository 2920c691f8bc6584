"""Learned operators by accuracy on texts they have not seen, and neighbours by recall."""

import random

import numpy as np
import pyarrow as pa
import pytest

from vitrine.llm import graphs, language_id, neighbours, quality

SYLLABLES = {"one": ["ba", "do", "ki", "lu"], "two": ["sch", "ein", "ung", "ver"]}


def made_up(language, words, draw):
    return " ".join("".join(draw.choices(SYLLABLES[language], k=draw.randint(1, 4))) for _ in range(words))


def test_languages_of_unseen_and_mixed_texts():
    draw = random.Random(1)
    labels = ["one", "two"] * 40
    model = language_id.train([made_up(x, 60, draw) for x in labels], labels)
    mixed = f"{made_up('one', 90, draw)} {made_up('two', 30, draw)}"
    found = language_id.label(model, pa.array([made_up(x, 40, draw) for x in labels] + [mixed, "", "12 !", None]))
    found = found.to_pylist()
    assert [r["lang"] for r in found[:80]] == labels
    assert found[80]["lang"] == "one" and abs(found[80]["score"] - 0.75) < 0.05
    assert [(r["lang"], r["score"]) for r in found[81:]] == [("und", 0.0)] * 3


def test_quality_of_unseen_texts():
    draw = random.Random(2)
    make = [lambda: made_up("one", 80, draw).replace(" ", "$$ !! "), lambda: made_up("one", 80, draw).capitalize() + "."]
    labels = [0, 1] * 60
    model = quality.train([make[x]() for x in labels], labels)
    scores = quality.votes(model, pa.array([make[x]() for x in labels] + ["", None]))
    assert ((scores[:120] >= 0.7) == np.array(labels, bool)).all() and ((0 <= scores) & (scores <= 1)).all()


def test_neighbours_recall_and_odd_vectors(spark):
    vectors = np.random.default_rng(3).normal(size=(600, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[100:160] = vectors[100]
    odd = [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [None] * 16), (1080, [1.0])]
    table = spark.createDataFrame([*enumerate(vectors.tolist()), *odd], "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0")).collect()
    hits = 0
    for query in range(0, 600, 20):
        near = vectors @ vectors[query]
        near[query] = -np.inf
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r[0] for r in mine] == list(range(1, 21))
        assert np.allclose([near[r[1]] for r in mine], [r[2] for r in mine])
        hits += len({r[1] for r in mine} & set(np.lexsort((np.arange(600), -near.round(12)))[:20].tolist()))
    assert len(found) == 600 and hits >= 0.9 * 600
    assert neighbours.nearest_neighbours(table.where("false"), table).count() == 0


def test_connected_components(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(50, i) for i in range(51, 70)] + [(5, 5), (70, 71), (71, 70)]
    found = {r.node: r.root for r in graphs.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{i: 10 for i in range(10, 41)}, **{i: 50 for i in range(50, 70)}, 70: 70, 71: 70}


@pytest.mark.parametrize("count", [1, 2, 15, 60])
def test_every_query_gets_its_neighbours_in_small_tables(spark, count):
    vectors = np.random.default_rng(count).normal(size=(count, 24))
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(vectors)] * 2, "vec_id bigint, embedding array<double>")
    got = neighbours.nearest_neighbours(table, table).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in got} == ({i: min(20, count - 1) for i in range(count)} if count > 1 else {})


def test_small_tables_are_searched_whole(spark):
    vectors = np.random.default_rng(3).normal(size=(15, 24))
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    near = vectors @ vectors.T
    for r in neighbours.nearest_neighbours(table, table).collect():
        others = sorted((j for j in range(15) if j != r.query_id), key=lambda j: -near[r.query_id, j])
        assert r.vec_id == others[r["rank"] - 1] and abs(r.score - near[r.query_id, r.vec_id]) < 1e-12
