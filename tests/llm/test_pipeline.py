"""The corpus pipeline from documents to sequences, and ids and letters that need care."""

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from vitrine.llm import jaccard_join, packing, substring_dedup, tokens


def words(draw, count):
    return " ".join(draw.choice(("the", "and", "house", "river", "green")) + f"{draw.randrange(5000)}" for _ in range(count))


@pytest.mark.parametrize("offset", [0, -1000])
def test_links_do_not_depend_on_the_sign_of_ids(spark, offset):
    draw = random.Random(2)
    texts = [words(draw, 120) for _ in range(10)]
    rows = [(i + offset, t) for i, t in enumerate([*texts, *(f"{t} more" for t in texts)])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    assert len({r.component_id for r in jaccard_join.near_duplicates(docs).collect()}) == 10
    assert sum(r.n_removed > 0 for r in substring_dedup.remove_repeats(docs).collect()) == 10


def test_letter_whose_small_form_has_two_characters():
    import pyarrow as pa
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    texts = ["TÜRKİYE BİRLİĞİ, ANKARA VALİLİĞİ.", "İ", "plain, text."]
    ids, starts = tokens.Encoder(path).encode(pa.array(texts))
    want = [Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids for t in texts]
    assert [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:])] == want


def test_near_copies_go_and_texts_that_share_an_id_stay(spark):
    draw = random.Random(7)
    first, second, third, fourth = (words(draw, 100) for _ in range(4))
    rows = [(1, first), (2, f"{first} more"), (3, second), (3, third), (None, fourth), (None, f"{fourth} more"), (None, None)]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id bigint, text string, row string")
    kept = corpus_pipeline.without_near_copies(spark, docs, "")
    assert kept.columns == docs.columns and {r.row for r in kept.collect()} == {"kept"}
    texts = [r.text for r in kept.collect()]
    assert len(texts) == 5 and {first, second, third, None} <= set(texts)
    assert corpus_pipeline.without_near_copies(spark, docs.where("false"), "").count() == 0


def test_pipeline_runs_over_documents(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    placed = corpus_pipeline.run(spark, small_root).collect()
    assert placed and {r.doc_id for r in placed} <= {r.doc_id for r in docs.select("doc_id").collect()}


def test_language_is_told_once_a_row(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    plan = corpus_pipeline.known_language(spark, docs, small_root)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
