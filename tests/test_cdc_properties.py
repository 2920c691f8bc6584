"""The change-log fold against a brute-force fold, on generated change logs."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from vitrine.operators.cdc import latest_versions
from vitrine.streaming.changes import merge_latest

# Made-up change logs: (id, change_seq, value) with re-deliveries and late rows.
versions = st.lists(st.tuples(st.integers(1, 6), st.integers(1, 40),
                              st.one_of(st.none(), st.text(max_size=3))),
                    min_size=0, max_size=40)


def _log(raw):
    """One value per (id, seq), as the source guarantees; some rows delivered twice."""
    first = {}
    for key, seq, value in raw:
        first.setdefault((key, seq), value)
    rows = [(k, s, v) for (k, s), v in first.items()]
    rows += rows[: len(rows) // 3]
    random.Random(len(rows)).shuffle(rows)
    return rows


def _brute(rows):
    best = {}
    for key, seq, value in rows:
        if key not in best or seq > best[key][0]:
            best[key] = (seq, value)
    return sorted((k, v, s) for k, (s, v) in best.items())


@settings(max_examples=25, deadline=None)
@given(versions, st.integers(1, 5))
def test_fold_equals_brute_force(spark, raw, partitions):
    rows = _log(raw)
    df = spark.createDataFrame(rows, "id bigint, change_seq bigint, valor string") \
        .repartition(partitions)
    got = sorted(tuple(r) for r in latest_versions(df).select("id", "valor", "change_seq")
                 .collect())
    assert got == _brute(rows)


@settings(max_examples=15, deadline=None)
@given(versions, st.integers(1, 4))
def test_merging_in_batches_equals_one_fold(spark, raw, cut):
    rows = _log(raw)
    schema = "id bigint, valor string, change_seq bigint"
    batches = [rows[i::cut] for i in range(cut)]
    snapshot = None
    for batch in batches:
        df = spark.createDataFrame([(k, v, s) for k, s, v in batch], schema)
        snapshot = merge_latest(snapshot, df)
    got = sorted(tuple(r) for r in snapshot.collect()) if snapshot is not None else []
    assert got == _brute(rows)
