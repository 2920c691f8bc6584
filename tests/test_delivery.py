"""Delivery queries against reference SQL, and approximate measures against exact ones."""

import math

import pytest
from pyspark.sql import functions as F

from vitrine import jobs
from vitrine.plans import delivery
from vitrine.shop import Shop

CASES = [
    (jobs.delivery_time_by_channel, delivery.DELIVERY_TIME_BY_CHANNEL_SQL, True),
    (jobs.delivery_status_mix, delivery.DELIVERY_STATUS_MIX_SQL, True),
    (jobs.delivery_by_state, delivery.DELIVERY_BY_STATE_SQL, True),
    (jobs.delivery_timeline, delivery.DELIVERY_TIMELINE_SQL, True),
    (jobs.delivery_headline, delivery.DELIVERY_HEADLINE_SQL, True),
    (jobs.top_delivery_states, delivery.TOP_DELIVERY_STATES_SQL, True),
    (jobs.delivery_time_quantiles, delivery.DELIVERY_TIME_QUANTILES_SQL, True),
    (jobs.delivery_state_report, delivery.DELIVERY_STATE_REPORT_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("root_name", ["small_root", "odd_root"])
def test_delivery_match_reference(spark, oracle, request, job, sql, ordered, root_name):
    root = request.getfixturevalue(root_name)
    oracle(job(spark, root), sql, root, ordered=ordered)


def test_approx_daily_customers_within_five_percent(spark, medium_root):
    shop = Shop(spark, medium_root)
    exact = {r.data: (r.n, r.c) for r in shop.fact.groupBy(F.col("data_pedido").alias("data"))
             .agg(F.count("*").alias("n"), F.count_distinct("id_cliente").alias("c")).collect()}
    got = delivery.approx_daily_customers(shop.fact).collect()
    assert len(got) == len(exact)
    for r in got:
        n, c = exact[r.data]
        assert r.total_pedidos == n
        assert abs(r.clientes_aprox - c) <= 0.05 * c


def test_delivery_quantiles_rank_within_tolerance(spark, medium_root):
    shop = Shop(spark, medium_root)
    got = {r.estado: r for r in delivery.delivery_time_quantiles(shop.fact, shop.customers).collect()}
    rows = (shop.fact.where(F.col("dias_em_transporte").isNotNull())
            .join(shop.customers, "id_cliente").select("estado", "dias_em_transporte").collect())
    groups = {}
    for r in rows:
        groups.setdefault(r.estado, []).append(r.dias_em_transporte)
    assert set(got) == set(groups)
    for estado, values in groups.items():
        values.sort()
        n = len(values)
        assert got[estado].entregas == n
        tol = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, got[estado].mediana), (0.9, got[estado].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_delivery_dashboard_runs(spark, small_root):
    out = jobs.delivery_dashboard(spark, small_root)
    views = {r.view for r in out.select("view").distinct().collect()}
    assert {"headline", "channels", "status_mix", "top_states", "timeline"} <= views
