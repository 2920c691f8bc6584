"""Sales queries against reference SQL, and derived views against hand-worked cases."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vitrine import jobs
from vitrine.plans import sales

CASES = [
    (jobs.executive_kpis, sales.EXECUTIVE_KPIS_SQL, False),
    (jobs.daily_sales, sales.DAILY_SALES_SQL, True),
    (jobs.top_categories, sales.TOP_CATEGORIES_SQL, True),
    (jobs.sales_by_region, sales.SALES_BY_REGION_SQL, True),
    (jobs.top_products, sales.TOP_PRODUCTS_SQL, True),
    (jobs.channel_performance, sales.CHANNEL_PERFORMANCE_SQL, True),
    (jobs.revenue_moving_avg, sales.REVENUE_MOVING_AVG_SQL, True),
    (jobs.channel_revenue_index, sales.CHANNEL_REVENUE_INDEX_SQL, True),
    (jobs.top_city_state_share, sales.TOP_CITY_STATE_SHARE_SQL, True),
    (jobs.kpi_report, sales.KPI_REPORT_SQL, False),
    (jobs.brand_turnover, sales.BRAND_TURNOVER_SQL, True),
    (jobs.product_leaderboard, sales.PRODUCT_LEADERBOARD_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("root_name", ["small_root", "odd_root"])
def test_sales_match_reference(spark, oracle, request, job, sql, ordered, root_name):
    root = request.getfixturevalue(root_name)
    oracle(job(spark, root), sql, root, ordered=ordered)


def _fact(spark, rows):
    schema = ("id_pedido bigint, id_cliente bigint, id_produto bigint, data_pedido date, "
              "quantidade int, frete decimal(18,2), total_pedido decimal(18,2), "
              "canal_venda string, status_pedido string, status_entrega string, "
              "data_entrega date, dias_em_transporte int")
    return spark.createDataFrame(rows, schema)


def test_kpis_empty_range_gives_one_row(spark, small_root):
    empty = _fact(spark, [])
    row = sales.executive_kpis(empty).collect()
    assert len(row) == 1
    r = row[0]
    assert r.total_clientes == 0 and r.total_pedidos == 0 and r.pedidos_entregues == 0
    assert r.receita_total is None and r.ticket_medio is None and r.receita_30d is None
    assert r.variacao_receita == 0.0


def test_moving_average_uses_rows_not_days(spark):
    daily = spark.createDataFrame(
        [(dt.date(2026, 1, d * 2), float(d)) for d in range(1, 9)], "data date, receita_total double")
    got = [r.media_movel for r in sales.revenue_moving_avg(daily).collect()]
    assert got[:6] == [None] * 6
    assert got[6:] == [4.0, 5.0]


def test_kpi_report_texts(spark):
    kpis = spark.createDataFrame(
        [(1, 1500, 1234567.891, 10.0, 750, -5.0, 12.345)],
        "total_clientes bigint, total_pedidos bigint, receita_30d double, ticket_medio double, "
        "pedidos_entregues bigint, x double, variacao_receita double")
    r = sales.kpi_report(kpis).collect()[0]
    assert r.receita_fmt == "R$ 1.234.567,89"
    assert r.ticket_fmt == "R$ 10,00"
    assert r.variacao_fmt == "+12,3%"
    assert r.pedidos_fmt == "1.5K"
    assert r.taxa_entrega == 50.0


def test_formats_null_and_negative(spark):
    from vitrine.functions.formats import compact_count, currency_br, signed_percent
    df = spark.createDataFrame([(None, None, None), (-5.0, 0.0, 1000000.0), (0.5, -3.25, 999.0)],
                               "a double, b double, c double")
    rows = df.select(currency_br(F.col("a")).alias("a"), signed_percent(F.col("b")).alias("b"),
                     compact_count(F.col("c")).alias("c")).collect()
    assert [tuple(r) for r in rows] == [("R$ 0,00", "0,0%", "0"),
                                       ("R$ -5,00", "+0,0%", "1.0M"),
                                       ("R$ 0,50", "-3,2%", "999")]


def test_top_categories_share_taken_before_limit(spark):
    fact = _fact(spark, [
        (i, 1, i, dt.date(2026, 5, 1), 1, None, Decimal(100 * i), None, None, "Não Entregue",
         None, None)
        for i in range(1, 4)])
    products = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "id_produto bigint, categoria string")
    rows = sales.top_categories(fact, products, limit=1).collect()
    assert len(rows) == 1 and rows[0].categoria == "C"
    assert rows[0].percentual_receita == pytest.approx(50.0)


def test_sales_page_shows_what_the_single_queries_give(spark, small_root):
    import json
    about = lambda text: round(float(text), 6)
    shown = {}
    for row in jobs.sales_dashboard(spark, small_root).collect():
        shown.setdefault(row.view, []).append({k: v for k, v in json.loads(row.payload, parse_float=about).items() if v is not None})
    for view, job in (("kpis", jobs.kpi_report), ("categories", jobs.top_categories), ("regions", jobs.sales_by_region),
                      ("city_state_share", jobs.top_city_state_share), ("products", jobs.product_leaderboard),
                      ("channels", jobs.channel_performance), ("channel_index", jobs.channel_revenue_index)):
        alone = [json.loads(x, parse_float=about) for x in job(spark, small_root).toJSON().collect()]
        assert sorted(map(str, shown.pop(view))) == sorted(map(str, alone))
    average = {r["data"]: r.get("media_movel") for r in shown.pop("daily")}
    assert average == {str(r.data): r.media_movel and about(r.media_movel) for r in jobs.revenue_moving_avg(spark, small_root).collect()}
    assert not shown
