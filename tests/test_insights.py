"""Margin, restatement, baskets, cohorts, cube, customer master and repurchase scores on worked cases."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vitrine import jobs
from vitrine.operators.asof import in_force
from vitrine.plans import baskets, cohorts, cube, gold, margin, people, repurchase, restatement
from vitrine.shop import Shop

FACT = ("id_pedido bigint, id_cliente bigint, id_produto bigint, data_pedido date, quantidade int, "
        "total_pedido decimal(18,2), canal_venda string")
CLIENTS = "id bigint, nome string, sobrenome string, email string, cpf string, change_seq bigint"


def day(text):
    return dt.date.fromisoformat(text)


def moment(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def fact_rows(spark, *rows):
    """Orders of one unit from (customer, product, date, total, channel)."""
    return spark.createDataFrame([(i, c, p, day(d), 1, Decimal(t), ch) for i, (c, p, d, t, ch) in enumerate(rows, 1)], FACT)


@pytest.mark.parametrize("job,sql", [
    (jobs.gross_margin, margin.GROSS_MARGIN_SQL),
    (jobs.revenue_restatement, restatement.REVENUE_RESTATEMENT_SQL),
    (jobs.basket_affinity, baskets.BASKET_AFFINITY_SQL),
    (jobs.gold_sales_cube, cube.SALES_CUBE_SQL),
    (jobs.cohort_retention, cohorts.COHORT_RETENTION_SQL),
])
@pytest.mark.parametrize("root_name", ["small_root", "odd_root"])
def test_jobs_match_reference(spark, oracle, request, job, sql, root_name):
    root = request.getfixturevalue(root_name)
    assert oracle(job(spark, root), sql, root)


@pytest.mark.parametrize("width", [1, 7, 1000, None])
def test_version_in_force(spark, width):
    versions = spark.createDataFrame([("a", 10, 1), ("a", 20, None), ("a", 30, 3), ("a", 30, 3), ("b", 5, 9), (None, 1, 1)],
                                     "k string, seq bigint, cost int")
    events = spark.createDataFrame([("a", s, f"a{s}") for s in (1, 10, 19, 20, 29, 30, 99)] + [
        ("b", 50, "b50"), ("c", 1, "c1"), (None, 1, "none"), ("b", None, "unknown"), ("b", 50, "b50")],
        "k string, seq bigint, name string")
    got = sorted((r.name, r.cost) for r in in_force(events, versions, "k", "seq", "cost", width).collect())
    assert got == sorted([("a1", 1), ("a10", 1), ("a19", 1), ("a20", None), ("a29", None), ("a30", 3), ("a99", 3),
                          ("b50", 9), ("b50", 9)])


def test_version_in_force_of_nothing(spark):
    none = spark.createDataFrame([], "k string, seq bigint, cost int")
    assert in_force(none.drop("cost"), none, "k", "seq", "cost").count() == 0


def test_gross_margin_uses_the_cost_when_sold(spark):
    products = spark.createDataFrame([(1, 10, 40.0), (1, 20, 50.0), (2, 15, 7.0)], "id bigint, change_seq bigint, preco_custo double")
    lines = spark.createDataFrame([
        (1, 1, 1, 1, 100.0, 12), (1, 1, 1, 1, 100.0, 12),  # sold at 40, delivered twice
        (2, 1, 1, 2, 200.0, 19), (2, 1, 1, 2, 90.0, 25),   # corrected later, still sold at 40
        (3, 1, 1, 1, 100.0, 20),                           # sold at 50
        (4, 1, 2, 1, 0.0, 3),                              # sold before the first version
        (5, 9, 1, 1, 100.0, 12), (6, 1, 8, 1, 100.0, 12),  # unknown order, unknown product
    ], "id bigint, id_pedido bigint, id_produto bigint, quantidade int, subtotal double, change_seq bigint")
    brands = spark.createDataFrame([(1, "X"), (2, None)], "id_produto bigint, marca string")
    got = margin.gross_margin(lines, products, fact_rows(spark, (1, 1, "2026-02-03", "1", "a")), brands).collect()
    assert {r.marca: tuple(r)[2:] for r in got} == {
        "X": (4, Decimal("290.00"), Decimal("170.00"), Decimal("120.00"), pytest.approx(12000 / 290)),
        None: (1, Decimal("0.00"), Decimal("7.00"), Decimal("-7.00"), None)}


def test_restated_reports(spark):
    log = spark.createDataFrame([
        (1, 1, day("2026-01-05"), 100.0, moment("2026-01-31T23:59:59")),
        (1, 5, day("2026-02-05"), 80.0, moment("2026-03-01T00:00:00")),  # moves to February
        (2, 3, day("2026-01-09"), 10.0, moment("2026-02-02T00:00:00")),
        (2, 2, day("2026-01-09"), 99.0, moment("2026-03-02T00:00:00")),  # an older version that comes late
        (3, 4, day("2026-01-09"), 7.0, moment("2026-01-02T00:00:00")),
        (3, 6, day("2026-01-09"), -1.0, moment("2026-03-02T00:00:00")),  # no longer counts
        (3, 6, day("2026-01-09"), -1.0, moment("2026-05-02T00:00:00")),  # delivered again
    ], "id bigint, change_seq bigint, data_pedido date, total double, replicated_at timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        got = {(r.relatorio.month, r.mes.month): (r.qtd_pedidos, float(r.receita_total), r.variacao and float(r.variacao))
               for r in restatement.revenue_restatement(log).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    later = {(m, 1): (1, 10.0, 0) for m in (4, 5)} | {(m, 2): (1, 80.0, 0) for m in (4, 5)}
    assert got == {(1, 1): (2, 107.0, None), (2, 1): (3, 117.0, 10.0), (3, 1): (1, 10.0, -107.0), (3, 2): (1, 80.0, None)} | later


def test_last_report_equals_monthly_revenue(spark, medium_root):
    shop = Shop(spark, medium_root)
    told = restatement.revenue_restatement(shop.raw.pedidos).collect()
    last = max(r.relatorio for r in told)
    monthly = gold.monthly_revenue(shop.current_orders.where("total >= 0")).collect()
    assert {(r.mes.month, r.mes.year): (r.qtd_pedidos, r.receita_total) for r in told if r.relatorio == last} == {
        (r.mes.month, r.mes.year): (r.qtd_pedidos, r.receita_total) for r in monthly}


@pytest.mark.parametrize("block", [1, 500])
def test_baskets(spark, block):
    held = {1: [1, 2, 2], 2: [1, 2], 3: [1], 4: [3], 99: [1, 3]}  # order 99 does not exist
    lines = spark.createDataFrame([(o, p) for o, ps in held.items() for p in ps], "id_pedido bigint, id_produto bigint")
    orders = spark.createDataFrame([(i,) for i in range(1, 6)], "id bigint")
    got = [tuple(r) for r in baskets.basket_affinity(lines, orders, block).collect()]
    assert got == [(1, 2, 2, 3, 2, pytest.approx(200 / 3), 100.0, pytest.approx(4 / 3))]
    assert baskets.basket_affinity(lines.where("false"), orders).count() == 0


def test_cohorts_have_a_row_for_every_month(spark):
    rows = fact_rows(spark, (1, 1, "2025-11-30", "5", "a"), (1, 1, "2026-01-01", "7", "a"), (1, 1, "2026-01-02", "1", "a"),
                     (2, 1, "2025-11-01", "3", "a"), (3, 1, "2026-02-01", "2", "a"))
    got = sorted(tuple(r) for r in cohorts.cohort_retention(rows).collect())
    first, last = day("2025-11-01"), day("2026-02-01")
    assert got == [(first, 0, 2, 2, 2, Decimal("8.00"), 100.0, Decimal("8.00")), (first, 1, 2, 0, 0, 0, 0.0, Decimal("8.00")),
                   (first, 2, 2, 1, 2, Decimal("8.00"), 50.0, Decimal("16.00")), (first, 3, 2, 0, 0, 0, 0.0, Decimal("16.00")),
                   (last, 0, 1, 1, 1, Decimal("2.00"), 100.0, Decimal("2.00"))]
    assert cohorts.cohort_retention(rows.where("false")).count() == 0


def test_cube_counts_customers_once_and_honours_dates(spark):
    rows = fact_rows(spark, (1, 1, "2026-01-01", "5", "a"), (1, 2, "2026-01-31", "5", "b"), (1, 1, "2026-01-09", "5", "b"),
                     (2, 1, "2026-01-09", "5", "a"), (9, 7, "2026-01-09", "5", None), (1, 1, "2026-02-01", "5", "a"))
    customers = spark.createDataFrame([(1, "SP"), (2, " sp")], "id_cliente bigint, estado string")
    products = spark.createDataFrame([(1, "X"), (2, "Y")], "id_produto bigint, categoria string")
    got = cube.sales_cube(rows, customers, products, "2026-01-01", "2026-01-31").collect()
    assert {r.mes for r in got} == {day("2026-01-01")}
    unique = {tuple(r)[1:5]: (r.total_pedidos, r.clientes_unicos) for r in got}
    assert unique[(0, None, None, None)] == (5, 3)
    assert unique[(4, "b", None, None)] == (2, 1) and unique[(4, "a", None, None)] == (2, 2)
    assert unique[(2, None, "SP", None)] == (3, 1) and unique[(2, None, None, None)] == (1, 1)
    assert unique[(1, None, None, "X")] == (3, 2) and unique[(6, "b", "SP", None)] == (2, 1)
    assert unique[(7, "b", "SP", "Y")] == (1, 1) and unique[(7, None, None, None)] == (1, 1)
    for level in range(8):
        assert sum(r.total_pedidos for r in got if r.nivel == level) == 5


def test_customer_master_follows_chains(spark):
    # Made-up people, addresses and numbers.
    accounts = [(5, "Ana", "A", " Ana@x.br", "1", 1), (4, "Ana", "B", "ana@X.br ", "22", 9), (3, "Ana", "C", "c@x.br", "2-2", 9),
                (7, "Bia", "D", " ", "-", 1), (8, "Bia", "E", "", "", 1), (9, None, None, None, None, 1)]
    customers = spark.createDataFrame(accounts, CLIENTS)
    fact = fact_rows(spark, (5, 1, "2026-01-01", "5", "a"), (3, 1, "2026-01-09", "6", "a"), (99, 1, "2026-01-09", "6", "a"))
    persons = people.person_ids(customers)
    assert {r.id_cliente: r.id_pessoa for r in persons.collect()} == {3: 3, 4: 3, 5: 3, 7: 7, 8: 8, 9: 9}
    got = {r.id_pessoa: tuple(r)[1:] for r in people.customer_master(customers, fact, persons).collect()}
    assert got[3] == ([3, 4, 5], "Ana C", "c@x.br", 2, Decimal("11.00"), day("2026-01-09"))
    assert got[7] == ([7], "Bia D", " ", 0, Decimal("0.00"), None) and set(got) == {3, 7, 8, 9}
    assert got[9][1:3] == (None, None)


def test_customer_master_keeps_every_customer(spark, odd_root):
    rows = jobs.customer_master(spark, odd_root).collect()
    customers = Shop(spark, odd_root).current_customers
    assert sorted(i for r in rows for i in r.ids) == sorted(r.id for r in customers.select("id").collect())
    upper = customers.withColumn("email", F.upper("email"))
    assert people.person_ids(upper).exceptAll(people.person_ids(customers)).count() == 0


def test_repurchase_scores_rank_calibrate_and_never_look_ahead(spark, medium_root):
    shop = Shop(spark, medium_root)
    customers, fact = shop.customers.select("id_cliente").cache(), shop.fact.select("id_cliente", "data_pedido").cache()
    scores = {r.id_cliente: r.probabilidade for r in repurchase.repurchase_scores(customers, fact).collect()}
    assert len(scores) == customers.count() and all(0 <= x <= 1 for x in scores.values())
    known = repurchase.repurchase_scores(customers, fact.where(F.col("data_pedido") <= repurchase.AS_OF))
    assert all(scores[r.id_cliente] == pytest.approx(r.probabilidade, abs=1e-6) for r in known.collect())

    came = {r.id_cliente for r in fact.where("data_pedido > '2026-03-31' and data_pedido <= '2026-06-29'").collect()}
    orders = {r[0]: r[1] for r in fact.where("data_pedido <= '2026-03-31'").groupBy("id_cliente").count().collect()}

    def ranked_right(value):
        """Share of (buyer, other) pairs in the right order: the area under the ROC curve."""
        buyers, others = ([value(c) for c in scores if (c in came) == x] for x in (True, False))
        return sum((a > b) + (a == b) / 2 for a in buyers for b in others) / (len(buyers) * len(others))

    assert ranked_right(scores.get) >= ranked_right(lambda c: orders.get(c, 0)) - 0.02
    assert sum(scores.values()) / len(scores) == pytest.approx(sum(c in came for c in scores) / len(scores), abs=0.05)


def test_repurchase_scores_without_orders(spark):
    customers = spark.createDataFrame([(1,), (2,)], "id_cliente bigint")
    none = spark.createDataFrame([], "id_cliente bigint, data_pedido date")
    assert {r.probabilidade for r in repurchase.repurchase_scores(customers, none).collect()} == {1 / 6}
    assert repurchase.repurchase_scores(customers.where("false"), none).count() == 0
