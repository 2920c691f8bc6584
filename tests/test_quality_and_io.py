"""Constraint checks, code-table seeding, JDBC round trip and the raw schema check."""

import uuid

import duckdb
import pytest
from pyspark.sql import functions as F

from vitrine import jobs
from vitrine.operators import quality
from vitrine.shop import Shop
from vitrine.sources import codes
from vitrine.sources.raw import SchemaMismatch, read_raw
from vitrine.sources.tables import Lakehouse


@pytest.mark.parametrize("root_name", ["small_root", "odd_root"])
def test_check_constraints_match_reference(spark, oracle, request, root_name):
    root = request.getfixturevalue(root_name)
    oracle(jobs.check_constraints(spark, root), quality.CHECK_CONSTRAINTS_SQL, root)


def test_check_constraints_finds_odd_rows(spark, odd_root):
    got = {(r.table_name, r.column_name, r.rule): r.violations
           for r in jobs.check_constraints(spark, odd_root).collect()}
    assert got[("pedidos", "id_cliente", "foreign_key")] > 0
    assert got[("pedidos", "id", "primary_key")] == 0


def test_check_constraints_counts_missing_dates_and_repeated_keys(spark, small_root):
    shop = Shop(spark, small_root)
    # Made-up faults: a row without a sequence number and a repeated tax number.
    people = (shop.current_customers.where("id <= 5").withColumn("cpf", F.lit("1"))
              .withColumn("change_seq", F.when(F.col("id") > 1, F.col("change_seq"))))
    report = quality.check_constraints(people, shop.current_products, shop.current_orders, shop.raw.itenspedido.limit(3),
                                       shop.lookups.distinct())
    got = {(r.table_name, r.column_name, r.rule): r.violations for r in report.collect()}
    assert got[("clientes", "change_seq", "not_null")] == 1 and got[("clientes", "cpf", "unique")] == 5
    assert got[("clientes", "email", "unique")] == 0
    assert {t for t, c, _ in got if c in ("change_seq", "replicated_at")} == {
        "clientes", "produtos", "pedidos", "itenspedido", "lookups"}


def test_seed_lookups_skips_tables_with_rows(spark, small_root, tmp_path):
    lake = Lakehouse(spark, str(tmp_path))
    lookups = Shop(spark, small_root).lookups
    # A code table that already holds a (made-up) row must be left as it is.
    lake.replace(spark.createDataFrame([(1, "Já carregado")], "id int, nome string"),
                 "raw", "status")
    first = {(r.lookup, r.id): r.nome for r in codes.seed_lookups(lookups, lake).collect()}
    assert first[("status", 1)] == "Já carregado" and ("status", 2) not in first
    second = {(r.lookup, r.id): r.nome for r in codes.seed_lookups(lookups, lake).collect()}
    assert second == first
    want = {(r.lookup, r.id): r.nome for r in lookups.distinct().collect()
            if r.lookup != "status"}
    assert {k: v for k, v in first.items() if k[0] != "status"} == want


def test_raw_read_rejects_wrong_schema(spark, small_root, tmp_path):
    df = spark.read.parquet(f"{small_root}/pedidos.parquet")
    df.withColumn("total", F.col("total").cast("string")).write.parquet(
        f"{tmp_path}/pedidos.parquet")
    df.drop("frete").write.parquet(f"{tmp_path}/x/pedidos.parquet")
    with pytest.raises(SchemaMismatch, match="total"):
        read_raw(spark, str(tmp_path), "pedidos")
    with pytest.raises(SchemaMismatch, match="missing column frete"):
        read_raw(spark, f"{tmp_path}/x", "pedidos")


def test_raw_read_keeps_every_row(spark, odd_root):
    con = duckdb.connect()
    n = con.execute(f"SELECT count(*) FROM '{odd_root}/pedidos.parquet'").fetchone()[0]
    assert read_raw(spark, odd_root, "pedidos").count() == n
