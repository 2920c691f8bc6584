"""Business rules against reference SQL and the worked examples of the pricing rule."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vitrine import jobs
from vitrine.operators import rules
from vitrine.shop import Shop

CASES = [
    (jobs.price_orders, rules.PRICE_ORDERS_SQL),
    (jobs.delivery_address, rules.DELIVERY_ADDRESS_SQL),
    (jobs.fulfilment_state, rules.FULFILMENT_STATE_SQL),
    (jobs.item_subtotals, rules.ITEM_SUBTOTALS_SQL),
    (jobs.reconcile_orders, rules.RECONCILE_ORDERS_SQL),
    (jobs.reconcile_drift, rules.RECONCILE_DRIFT_SQL),
    (jobs.product_costing, rules.PRODUCT_COSTING_SQL),
    (jobs.customer_contacts, rules.CUSTOMER_CONTACTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("root_name", ["small_root", "odd_root"])
def test_rules_match_reference(spark, oracle, request, job, sql, root_name):
    root = request.getfixturevalue(root_name)
    oracle(job(spark, root), sql, root)


def test_pricing_examples(spark):
    orders = spark.createDataFrame(
        [(1, 10, Decimal("200.00")), (2, 20, Decimal("200.05")), (3, 30, Decimal("100.00")),
         (4, 99, Decimal("300.00"))],
        "id bigint, id_cliente bigint, subtotal decimal(18,2)")
    customers = spark.createDataFrame([(10, "SP"), (20, "BA"), (30, None)],
                                      "id bigint, estado string")
    got = {r.id: (r.frete, r.valor_desconto, r.total)
           for r in rules.price_orders(orders, customers).collect()}
    assert got[1] == (Decimal("0.00"), Decimal("0.00"), Decimal("200.00"))
    assert got[2] == (Decimal("12.50"), Decimal("20.01"), Decimal("192.54"))
    assert got[3] == (Decimal("12.50"), Decimal("0.00"), Decimal("112.50"))
    assert got[4] == (Decimal("12.50"), Decimal("30.00"), Decimal("282.50"))


def _orders(spark, rows):
    return spark.createDataFrame(rows, "id bigint, id_cliente bigint, id_produto bigint, "
                                       "quantidade int, subtotal decimal(18,2), frete decimal(18,2), "
                                       "valor_desconto decimal(18,2), total decimal(18,2)")


def test_reconcile_example_and_lineless_orders(spark):
    orders = _orders(spark, [(1, 7, 5, 9, Decimal("1.00"), Decimal("0.00"), Decimal("0.00"),
                              Decimal("1.00")),
                             (2, 7, 5, 1, Decimal("50.00"), Decimal("0.00"), Decimal("0.00"),
                              Decimal("-3.00"))])
    lines = spark.createDataFrame(
        [(1, 1, 8, 2, Decimal("150.00"), Decimal("300.00")),
         (2, 1, 9, 1, Decimal("99.90"), Decimal("99.90")),
         (3, 77, 9, 1, Decimal("10.00"), Decimal("10.00"))],
        "id bigint, id_pedido bigint, id_produto bigint, quantidade int, "
        "preco_unitario decimal(18,2), subtotal decimal(18,2)")
    customers = spark.createDataFrame([(7, "BA")], "id bigint, estado string")
    out = rules.reconcile_orders(orders, lines, customers)
    got = {r.id: r for r in out.collect()}
    one = got[1]
    assert (one.id_produto, one.quantidade, one.subtotal, one.frete, one.valor_desconto,
            one.total) == (5, 3, Decimal("399.90"), Decimal("12.50"), Decimal("39.99"),
                           Decimal("372.41"))
    assert got[2].total == Decimal("-3.00") and got[2].quantidade == 1
    again = {r.id: tuple(r) for r in rules.reconcile_orders(out, lines, customers).collect()}
    assert again == {k: tuple(v) for k, v in got.items()}


def test_reconcile_is_idempotent_on_real_tables(spark, small_root):
    shop = Shop(spark, small_root)
    once = rules.reconcile_orders(shop.current_orders, shop.current_lines, shop.current_customers)
    twice = rules.reconcile_orders(once, shop.current_lines, shop.current_customers)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_email_stem_example(spark):
    df = spark.createDataFrame([(1, "João", "da Conceição", "joodaconceio1234@example.com"),
                                (2, "Ana", "Lima", "ANALIMA1234@example.com"),
                                (3, "Ana", "Lima", None)],
                               "id bigint, nome string, sobrenome string, email string")
    got = {r.id: (r.email_stem, r.email_ok) for r in rules.customer_contacts(df).collect()}
    assert got == {1: ("joodaconceio", True), 2: ("analima", False), 3: ("analima", False)}


def test_fulfilment_keeps_inverted_dates(spark, odd_root):
    out = jobs.fulfilment_state(spark, odd_root)
    bad = out.where((F.col("id_status") != 4) & F.col("data_entrega").isNotNull()).count()
    assert bad == 0


def test_email_with_a_line_break_does_not_conform(spark):
    rows = spark.createDataFrame(
        [(1, "Ana", "Lima", "analima1234@example.com"), (2, "Ana", "Lima", "analima1234@example.com\n"),
         (3, "Ana", "Lima", "Analima1234@example.com"), (4, "Ana", "Lima", None)],
        "id bigint, nome string, sobrenome string, email string")
    assert [r.email_ok for r in rules.customer_contacts(rows).orderBy("id").collect()] == [True, False, False, False]
