"""Customer history, clean records, mailing lists, segment migration and the replica audit on worked cases."""

import datetime as dt
import os
import shutil
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from vitrine import jobs
from vitrine.model import RAW_SCHEMAS
from vitrine.operators import audit
from vitrine.plans import contacts, migration
from vitrine.shop import Shop
from vitrine.sources.tables import Lakehouse
from vitrine.streaming import history


def customer(id, seq=1, **values):
    """A made-up customer version."""
    base = {f.name: None for f in RAW_SCHEMAS["clientes"]}
    return tuple((base | {"id": id, "change_seq": seq, "change_op": "insert"} | values).values())


def customers(spark, *rows):
    return spark.createDataFrame(list(rows), RAW_SCHEMAS["clientes"])


@pytest.mark.parametrize("job,sql", [(jobs.customer_history, history.CUSTOMER_HISTORY_SQL),
                                     (jobs.clean_customers, contacts.CLEAN_CUSTOMERS_SQL),
                                     (jobs.replication_audit, audit.REPLICATION_AUDIT_SQL)])
@pytest.mark.parametrize("root_name", ["small_root", "odd_root"])
def test_jobs_match_reference(spark, oracle, request, job, sql, root_name):
    root = request.getfixturevalue(root_name)
    assert oracle(job(spark, root), sql, root)


def test_late_versions_split_extend_and_start_periods(spark):
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="history-"))

    def now():
        return sorted((r.id, r.versao, r.nome, r.seq_inicio, r.seq_fim, r.atual) for r in lake.read("silver", "clientes_historico").collect())
    batches = [[customer(1, 10, nome="A"), customer(1, 30, nome="A"), customer(1, 30, nome="A"), customer(250, 5)],
               [customer(1, 20, nome="B")], [customer(1, 5, nome="A"), customer(1, 40, nome="A")], [customer(1, 2, nome="a")]]
    wanted = [[(1, 1, "A", 10, None, True)],
              [(1, 1, "A", 10, 20, False), (1, 2, "B", 20, 30, False), (1, 3, "A", 30, None, True)],
              [(1, 1, "A", 5, 20, False), (1, 2, "B", 20, 30, False), (1, 3, "A", 30, None, True)],
              [(1, 1, "a", 2, 5, False), (1, 2, "A", 5, 20, False), (1, 3, "B", 20, 30, False), (1, 4, "A", 30, None, True)]]
    for number, (batch, want) in enumerate(zip(batches, wanted)):
        for _ in range(2):  # a replayed batch changes nothing
            history.apply_customer_batch(lake, customers(spark, *batch), number, width=100)
            assert now() == want + [(250, 1, None, 5, None, True)]


def test_history_resumes_over_files(spark, small_root):
    root, work = tempfile.mkdtemp(prefix="raw-"), tempfile.mkdtemp(prefix="history-")
    os.makedirs(f"{root}/clientes.parquet")
    whole = jobs.customer_history(spark, small_root)
    for part in range(3):
        duckdb.connect().execute(f"""COPY (SELECT * FROM read_parquet('{small_root}/clientes.parquet') WHERE change_seq % 3 = {part})
            TO '{root}/clientes.parquet/{part}.parquet' (FORMAT parquet)""")
        got = history.customer_history(spark, root, work, f"{work}/_checkpoints", 1)
    assert got.exceptAll(whole).count() == whole.exceptAll(got).count() == 0
    current = Shop(spark, small_root).current_customers.drop("change_seq")
    assert got.where("atual").select(current.columns).exceptAll(current).count() == 0
    assert got.where("atual").count() == current.count()
    shutil.copy(f"{root}/clientes.parquet/0.parquet", f"{root}/clientes.parquet/again.parquet")
    again = history.customer_history(spark, root, work, f"{work}/_checkpoints")
    assert again.exceptAll(whole).count() == whole.exceptAll(again).count() == 0


def test_clean_values(spark):
    rows = customers(
        spark,
        customer(1, nome=" Ana  \tLuísa ", sobrenome="", email=" ANA@X.com ", cpf="123.456.789 01", estado=" sp",
                 telefone="+55 (11) 91234-5678", cep="01234567", cidade="　"),
        customer(2, email="a@b@c", cpf="123", estado="XX", telefone="55 11 8 1234 5678", cep="x"),
        customer(3, email="a b@c", cpf=" ", estado="\n", telefone="", cep="٠١٢٣٤٥٦٧"))
    checked = contacts.checked_customers(rows)
    got = {r.id: r for r in contacts.clean_customers(checked).collect()}
    assert tuple(got[1])[1:] == ("Ana Luísa", None, "ana@x.com", "123.456.789-01", "55 (11) 9 1234-5678", None, None, None,
                                 "SP", "01234-567", [])
    assert set(tuple(got[2])[1:-1]) == {None} and got[2].invalidos == ["cep", "cpf", "email", "estado", "telefone"]
    assert got[3].invalidos == ["cep", "email"]
    assert ("estado", "XX") in [(r.coluna, r.valor) for r in contacts.quarantine(checked).where("id_cliente = 2").collect()]
    clean = contacts.clean_customers(checked)
    twice = contacts.clean_customers(contacts.checked_customers(clean.drop("invalidos")))
    assert twice.drop("invalidos").exceptAll(clean.drop("invalidos")).count() == 0


def test_mailing_lists(spark):
    people = customers(spark, customer(1, email="a@x", id_emailmarketing=1), customer(2, email=" A@X", id_emailmarketing=1),
                       customer(3, email="b@x", id_emailmarketing=1), customer(4, email="B@x", id_emailmarketing=2),
                       customer(5, email="c@x", id_emailmarketing=9), customer(6, email="none", id_emailmarketing=1),
                       customer(7, email="A@x", id_emailmarketing=1))
    codes = spark.createDataFrame([("emailmarketing", 1, "Sim"), ("emailmarketing", 2, "Não"), ("emailmarketing", 1, "Sim")],
                                  "lookup string, id int, nome string")
    spent = spark.createDataFrame([(i, f"n{i}", "s", "r", Decimal(v)) for i, v in enumerate((5, 9, 1, 1, 1, 1, 9), 1)],
                                  "id_cliente bigint, nome_completo string, segmento_cliente string, recomendacao_acao string, "
                                  "valor_total_gasto decimal(28,2)")
    got = contacts.campaign_audiences(people, codes, spent).collect()
    assert [tuple(r) for r in got] == [("a@x", 2, "n2", "s", "r")]


def test_mailing_lists_of_the_shop(spark, small_root):
    got = jobs.campaign_audiences(spark, small_root)
    assert got.count() == got.select("email").distinct().count() > 0
    table = jobs.rfv_segments(spark, small_root).select("id_cliente", "nome_completo", "segmento_cliente", "recomendacao_acao")
    assert got.drop("email").exceptAll(table).count() == 0


def test_month_ends():
    assert migration.month_ends("2024-01-31", "2024-03-30") == [dt.date(2024, 1, 31), dt.date(2024, 2, 29)]
    assert migration.month_ends("2025-12-02", "2025-12-30") == []


def test_differences_between_two_copies(spark):
    schema = "id bigint, x string, y int, change_op string, change_seq bigint, replicated_at timestamp"
    source = spark.createDataFrame([(1, "a", 1, "i", 1, None), (1, "a", 1, "i", 1, None), (2, None, 1, "i", 2, None),
                                    (3, "a", None, "i", 3, None), (4, "a", 1, "i", 4, None), (4, "b", 2, "u", 9, None)], schema)
    replica = spark.createDataFrame([(1, "a", 1, "u", 7, None), (2, "1", None, "i", 2, None), (4, "a", 1, "i", 4, None),
                                     (5, "a", 1, "i", 5, None)], schema)
    got = sorted(tuple(r) for r in audit.differences(source, replica).collect())
    assert got == [(2, "desatualizado", ["x", "y"]), (3, "ausente", []), (4, "desatualizado", ["x", "y"]), (5, "excedente", [])]
    assert audit.differences(source, source).count() == audit.differences(source.limit(0), source.limit(0)).count() == 0
    nothing = audit.replica_as_of(source.withColumn("replicated_at", F.lit("2026-01-01").cast("timestamp")), "2025-01-01T00:00:00Z")
    assert [x.count() for x in nothing] == [0, 0]


def test_copies_are_compared_in_one_read_of_each(spark):
    folder = tempfile.mkdtemp(prefix="copies-")
    schema = "id bigint, x string, y double, change_op string, change_seq bigint, replicated_at timestamp"
    source = [(None, "a", 1.0, "i", 1, None), (1, "a", 1.0, "i", None, None), (2, "a", 1.0, "i", None, None),
              (4, "", 0.0, "i", 4, None), (5, "a", float("nan"), "i", 5, None), (6, None, 1.0, "i", 6, None)]
    replica = [(None, "b", 1.0, "i", 1, None), (1, "b", 1.0, "i", None, None), (2, "b", 1.0, "i", 3, None),
               (3, "a", 1.0, "i", None, None), (4, "", -0.0, "i", 4, None), (5, "a", float("nan"), "i", 5, None),
               (6, "", None, "i", 6, None)]
    for name, rows in (("source", source), ("replica", replica)):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}")
    got = audit.differences(spark.read.parquet(f"{folder}/source"), spark.read.parquet(f"{folder}/replica"))
    assert sorted(tuple(r) for r in got.collect()) == [(2, "desatualizado", ["x"]), (6, "desatualizado", ["x", "y"])]
    assert got._jdf.queryExecution().sparkPlan().toString().count("FileScan parquet") == 2
