"""Serial ids for new rows against a brute-force numbering, under any partitioning."""

import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st

from vitrine.operators.ids import append_with_ids
from vitrine.sources.tables import Lakehouse


@settings(max_examples=12, deadline=None)
@given(st.sets(st.integers(1, 10_000), max_size=60), st.lists(st.integers(1, 500), max_size=5),
       st.integers(1, 7))
def test_ids_follow_the_maximum_in_key_order(spark, arrivals, existing, partitions):
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="ids-"))
    old = spark.createDataFrame([(k, f"c{k}") for k in arrivals], "old_id bigint, nome string") \
        .repartition(partitions)
    base = spark.createDataFrame([(k,) for k in existing], "id bigint")
    got = {r.old_id: (r.id, r.nome) for r in
           append_with_ids(base, old, "old_id", lake, partitions=partitions).collect()}
    start = max(existing, default=0)
    want = {k: (start + i + 1, f"c{k}") for i, k in enumerate(sorted(arrivals))}
    assert got == want
