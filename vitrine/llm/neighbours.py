"""Approximate nearest neighbours by cross-polytope hashing, with exact reranking.

Each table turns the vectors by fast Hadamard transforms with random signs, and
puts a vector into the bucket of the signed axis nearest to it. A query looks
into the buckets of its nearest axes in every table and ranks all vectors there
by their true inner product. How many buckets it takes is measured: a fixed
number of sample queries is compared with all vectors, and the fewest buckets
that hold enough of their true neighbours are used for all.

Equal vectors are searched for once, and of equal candidates only the few with
the smallest ids can be in a result, so copies cost nothing. Large buckets are
dealt out over several groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.session import reusable

TABLES = 6
NEAREST = 20
RECALL = 0.96         # aimed at, measured on the sample queries
SAMPLE_QUERIES = 200
GROUP_ROWS = 20_000   # candidates that one task ranks at once
QUERY_EVERY = 20
EVERY = 1 << 20       # more buckets than a table has


def _signs(size: int) -> np.ndarray:
    """Random signs for the three turns of every table."""
    return np.random.default_rng(11).choice([-1.0, 1.0], (TABLES, 3, size)).astype(np.float32)


def rotated(vectors: np.ndarray) -> np.ndarray:
    """Every vector as each table turns it: ``[table, vector, coordinate]``."""
    size = 1 << max(1, int(np.ceil(np.log2(max(vectors.shape[1], 2)))))
    padded = np.zeros((len(vectors), size), np.float32)
    padded[:, :vectors.shape[1]] = vectors
    out = np.empty((TABLES, len(vectors), size), np.float32)
    for table, signs in enumerate(_signs(size)):
        turned = padded
        for sign in signs:
            turned = turned * sign
            half = 1
            while half < size:
                pairs = turned.reshape(len(vectors), -1, 2, half)
                turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2)
                turned = turned.reshape(len(vectors), size)
                half *= 2
            turned = turned / np.float32(np.sqrt(size))
        out[table] = turned
    return out


def axes(vectors: np.ndarray, count: int = 1) -> np.ndarray:
    """The ``count`` nearest signed axes of each vector in each table: ``[table, vector, place]``."""
    turned = rotated(vectors)
    both = np.concatenate([turned, -turned], axis=2)
    if count == 1:
        return both.argmax(axis=2)[:, :, None]
    return np.argsort(-both, axis=2, kind="stable")[:, :, :count]


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` of the vectors that can take part.

    Null and zero vectors and those with null or non-finite components cannot,
    nor can ones of another length than most.
    """
    vectors = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")).where(
        "vec_id is not null and embedding is not null and exists(embedding, x -> x <> 0) and "
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    size = vectors.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return vectors.where(F.size("embedding") == (size.size if size else 0))


def _probes(candidates: DataFrame, queries: DataFrame, nearest: int) -> int:
    """The fewest buckets a table in which the sample queries find ``RECALL`` of their true neighbours."""
    sample = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_QUERIES).collect()
    if not sample:
        return 1
    wanted = np.array([r.embedding for r in sample])
    own = np.array([r.vec_id for r in sample])

    def best(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            ids, vectors = part.column(0).to_numpy(), _matrix(part.column(1))
            near = np.where(ids == own[:, None], -np.inf, wanted @ vectors.T)
            top = np.argsort(-near, axis=1, kind="stable")[:, :nearest]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(len(own)), top.shape[1])), pa.array(np.take_along_axis(near, top, 1).ravel()),
                 part.column(1).take(pa.array(top.ravel()))], ["query", "score", "embedding"])
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    true = (candidates.mapInArrow(best, "query bigint, score double, embedding array<double>")
            .withColumn("place", place).where(F.col("place") <= nearest).collect())
    if not true:
        return 1
    order = np.argsort(axes(wanted, EVERY), axis=2)  # place of every axis for each query
    bucket = axes(np.array([r.embedding for r in true]))[:, :, 0]
    first = order[:, [r.query for r in true]][np.arange(TABLES)[:, None], np.arange(len(true)), bucket].min(axis=0)
    return int(np.sort(first)[min(len(first) - 1, int(np.ceil(RECALL * len(first))))]) + 1


def _buckets(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task that names each vector's bucket in every table."""
    for part in parts:
        vectors = _matrix(part.column(1))
        found = axes(vectors)[:, :, 0]
        codes = found + np.arange(TABLES)[:, None] * 2 * rotated(vectors[:1]).shape[2]
        yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(codes.T.astype(np.int32)), pa.list_(pa.int32()))],
                                         ["vec_id", "embedding", "codes"])


def _rank(nearest: int):
    """Group task: the best candidates of a group for each query that looks into its buckets."""
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(candidates):
            codes, ids = candidates.column("code").to_numpy(), candidates.column("vec_id").to_numpy()
            order = np.argsort(codes, kind="stable")
            vectors, wanted = _matrix(candidates.column("embedding"))[order], _matrix(queries.column("embedding"))
            codes, ids, names = codes[order], ids[order], queries.column("vec_id").to_numpy()
            asked = queries.column("codes").combine_chunks()
            flat, owner = asked.flatten().to_numpy(), np.repeat(np.arange(len(asked)), np.diff(asked.offsets.to_numpy()))
            for code in np.unique(codes).tolist():
                a, b = np.searchsorted(codes, [code, code + 1])
                who = owner[flat == code]
                for at in range(0, len(who), 1000):
                    some = who[at:at + 1000]
                    near = wanted[some] @ vectors[a:b].T
                    top = np.lexsort((np.broadcast_to(ids[a:b], near.shape), -near), axis=1)[:, :nearest]
                    found.append((np.repeat(names[some], top.shape[1]), ids[a:b][top].ravel(),
                                  np.take_along_axis(near, top, 1).ravel()))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [[], [], []]
        kinds = pa.int64(), pa.int64(), pa.float64()
        return pa.table([pa.array(x, k) for x, k in zip(columns, kinds)], ["first_id", "vec_id", "score"])
    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``nearest`` vectors of largest inner product for each query.

    Both inputs have ``(vec_id, embedding)``; a query is not its own neighbour.
    Ties go to the smaller ``vec_id``. Vectors that ``usable`` leaves out take no
    part, repeated rows count once. Fewer candidates give fewer rows, and an
    empty table none. Other columns are not read.
    """
    vectors, queries = usable(vectors).dropDuplicates(["vec_id"]), usable(queries).dropDuplicates(["vec_id"])
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    candidates = reusable(vectors.withColumn("copy", copy).where(F.col("copy") <= nearest + 1).drop("copy"))
    firsts = queries.groupBy("embedding").agg(F.min("vec_id").alias("vec_id")).select("vec_id", "embedding")
    firsts = reusable(firsts)
    probes = _probes(candidates, firsts, nearest)
    placed = reusable(candidates.mapInArrow(_buckets, "vec_id bigint, embedding array<double>, codes array<int>")
                      .select("vec_id", "embedding", F.explode("codes").alias("code")))
    # Buckets are as many as axes, whatever the data: large ones get several groups, small ones share one.
    groups: dict[int, tuple[int, int]] = {}
    group, filled = 0, 0
    for code, count in sorted(placed.groupBy("code").count().collect()):
        if filled and filled + count > GROUP_ROWS:
            group, filled = group + 1, 0
        parts = -(-count // GROUP_ROWS)
        groups[code] = (group, parts)
        group, filled = (group + parts, 0) if parts > 1 else (group, filled + count)

    def ask(tables: int, probes: int):
        """Task that sends each query to the groups of its nearest buckets in the first tables."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                wanted = _matrix(batch.column(1))
                found = axes(wanted, probes)[:tables]
                size = 2 * rotated(wanted[:1]).shape[2]
                for i, name in enumerate(batch.column(0).to_pylist()):
                    asked: dict[int, list[int]] = {}
                    for code in (found[:, i] + np.arange(tables)[:, None] * size).ravel().tolist():
                        first, parts = groups.get(code, (0, 0))
                        for group in range(first, first + parts):
                            asked.setdefault(group, []).append(code)
                    rows += [(group, name, i, codes) for group, codes in asked.items()]
                if rows:
                    at, names, places, codes = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(at, pa.int32()), pa.array(names, pa.int64()), batch.column(1).take(pa.array(places)),
                         pa.array(codes, pa.list_(pa.int32()))], ["group", "vec_id", "embedding", "codes"])
        return run

    deal = F.create_map(*(F.lit(x) for code, (first, _) in groups.items() for x in (code, first))) if groups else None
    parts = F.create_map(*(F.lit(x) for code, (_, n) in groups.items() for x in (code, n))) if groups else None
    at = (deal[F.col("code")] + F.pmod(F.xxhash64("vec_id"), parts[F.col("code")])) if groups else F.lit(0)
    placed = placed.withColumn("group", at.cast("int"))
    best = Window.partitionBy("first_id").orderBy(F.desc("score"), "vec_id")

    def search(some: DataFrame, tables: int, probes: int) -> DataFrame:
        found = (some.mapInArrow(ask(tables, probes), "group int, vec_id bigint, embedding array<double>, codes array<int>")
                 .groupBy("group").cogroup(placed.groupBy("group"))
                 .applyInArrow(_rank(nearest + 1), "first_id bigint, vec_id bigint, score double"))
        return (found.groupBy("first_id", "vec_id").agg(F.max("score").alias("score"))
                .withColumn("place", F.row_number().over(best)).where(F.col("place") <= nearest + 1).drop("place"))
    found = reusable(search(firsts, TABLES, probes))
    # Queries whose buckets hold too few vectors look into every bucket of one table, which holds them all.
    enough = found.groupBy("first_id").count().where(F.col("count") >= min(nearest + 1, candidates.count()))
    short = reusable(firsts.join(enough, F.col("vec_id") == F.col("first_id"), "left_anti"))
    if not short.isEmpty():
        found = found.join(enough, "first_id", "left_semi").unionByName(search(short, 1, EVERY))
    members = queries.join(firsts.withColumnRenamed("vec_id", "first_id"), "embedding").select(
        F.col("vec_id").alias("query_id"), "first_id")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (members.join(found, "first_id").where("query_id <> vec_id").withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score"))


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Neighbours of every twentieth vector of the ``embeddings`` table under ``root`` among all of them."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
