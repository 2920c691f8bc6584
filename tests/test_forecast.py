"""The revenue forecast against later days, and on worked cases."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from vitrine.plans.forecast import sales_forecast
from vitrine.shop import Shop

from conftest import data_dir

FACT = "canal_venda string, data_pedido date, total_pedido decimal(18,2)"


@pytest.mark.parametrize("as_of", ["2026-05-31", "2026-03-31"])
def test_forecast_of_known_months(spark, as_of):
    fact = Shop(spark, os.path.join(data_dir(), "sf0.1")).fact.select("canal_venda", "data_pedido", "total_pedido").persist()
    start = dt.date.fromisoformat(as_of)
    got = sales_forecast(fact, as_of).collect()
    assert len(got) == 150 and min(r.data for r in got) == start + dt.timedelta(days=1)
    daily = {(r[0], r[1]): float(r[2]) for r in fact.groupBy("canal_venda", "data_pedido").agg(F.sum("total_pedido")).collect()}
    actual = [daily.get((r.canal_venda, r.data), 0.0) for r in got]
    level = {c: sum(daily.get((c, start - dt.timedelta(days=i)), 0.0) for i in range(28)) / 28 for c, _ in daily}
    assert sum(r.receita_prevista for r in got) == pytest.approx(sum(actual), rel=0.1)
    error = sum(abs(r.receita_prevista - x) for r, x in zip(got, actual))
    assert error <= 1.05 * sum(abs(level[r.canal_venda] - x) for r, x in zip(got, actual))
    assert 0.7 <= sum(r.limite_inferior <= x <= r.limite_superior for r, x in zip(got, actual)) / len(got) <= 0.9
    fact.unpersist()


def test_forecast_of_few_sales(spark):
    day = dt.date(2026, 5, 31)
    rows = [(None, day - dt.timedelta(days=i), 28) for i in range(150)] + [
        ("old", dt.date(2025, 1, 1), 9), ("new", day, 28), ("later", day + dt.timedelta(days=1), 5)]
    fact = spark.createDataFrame(rows, "canal_venda string, data_pedido date, total int").select(
        "canal_venda", "data_pedido", F.col("total").cast("decimal(18,2)").alias("total_pedido"))
    got = sales_forecast(fact, day, 2).collect()
    assert {(r.canal_venda, r.data.day) for r in got} == {(c, d) for c in (None, "old", "new") for d in (1, 2)}
    for r in got:
        assert 0 <= r.limite_inferior <= r.receita_prevista <= r.limite_superior
        assert r.receita_prevista == pytest.approx({None: 28, "old": 0, "new": 1}[r.canal_venda], rel=0.1)
    assert sales_forecast(fact.limit(0)).count() == 0
