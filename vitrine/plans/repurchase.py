"""How likely each customer is to buy again soon, learned from past orders.

The model is trained the way it is used. For training the clock is turned back
by one period and by two: what was known about each customer then is set against
who bought in the period that followed. The same description taken today gives
the chance for the coming period. Two periods keep one busy season, such as a
sales day, from setting the level alone. No order after today takes part.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.plans.sales import as_date

AS_OF = "2026-03-31"
DAYS = 90
PERIODS = 2
FEATURES = ("orders", "orders_recent", "never")


def habits(customers: DataFrame, fact: DataFrame, day: Column, days: int) -> DataFrame:
    """What is known of each customer's buying at the end of ``day``, one row per customer."""
    recent = F.when(F.col("data_pedido") > F.date_sub(day, days), 1)
    known = (fact.where(F.col("data_pedido") <= day).groupBy("id_cliente")
             .agg(F.count("*").alias("n"), F.count(recent).alias("recent")))
    return (customers.select("id_cliente").join(known, "id_cliente", "left")
            .select("id_cliente", F.coalesce(F.log1p("n"), F.lit(0.0)).alias("orders"),
                    F.coalesce(F.log1p("recent"), F.lit(0.0)).alias("orders_recent"),
                    F.isnull("n").cast("double").alias("never")))


def outcomes(customers: DataFrame, fact: DataFrame, cut: Column, days: int) -> DataFrame:
    """Each customer's habits at ``cut`` and whether an order followed within ``days`` (``bought``, 0 or 1)."""
    after = (fact.where((F.col("data_pedido") > cut) & (F.col("data_pedido") <= F.date_add(cut, days)))
             .select("id_cliente").distinct().withColumn("bought", F.lit(1.0)))
    return (habits(customers, fact, cut, days).join(after, "id_cliente", "left")
            .withColumn("bought", F.coalesce("bought", F.lit(0.0))))


def learn(customers: DataFrame, fact: DataFrame, day: Column, days: int) -> Column:
    """The chance of an order in the ``days`` after a day, as an expression over ``habits`` columns.

    Learned from the last ``PERIODS`` periods up to ``day``. Where everybody or
    nobody bought then, the chance is the same for all customers.
    """
    rows = reduce(DataFrame.unionByName, [outcomes(customers, fact, F.date_sub(day, days * (i + 1)), days)
                                          for i in range(PERIODS)])
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows).select("features", "bought")
    rows = rows.persist()
    try:
        seen, buyers = rows.agg(F.count("*"), F.sum("bought")).first()
        if not buyers or buyers == seen:
            return F.lit(((buyers or 0.0) + 1) / (seen + 2))
        model = LogisticRegression(labelCol="bought", regParam=0.001, maxIter=50, tol=1e-9).fit(rows)
    finally:
        rows.unpersist()
    score = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients, strict=True):
        score = score + F.col(name) * F.lit(float(weight))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-score))


def repurchase_scores(customers: DataFrame, fact: DataFrame, as_of: str | dt.date = AS_OF,
                      days: int = DAYS) -> DataFrame:
    """``(id_cliente, probabilidade)`` of an order within ``days`` after ``as_of``, for every customer.

    Customers who never bought are scored too. The fit has no random part, so a
    repeated run gives the same scores.
    """
    day = as_date(as_of)
    chance = learn(customers, fact, day, days)
    return habits(customers, fact, day, days).select("id_cliente", chance.alias("probabilidade"))
