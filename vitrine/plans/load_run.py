"""One loader run of the shop: seed, add data, reconcile, check and publish.

The source application ran this as a single-threaded script against its
database. Here each step is a Spark job over whole tables held in a
``Lakehouse`` layer: code tables are seeded only when empty, new customers,
orders and lines get serial keys after the current maxima, products are
generated only for an empty catalogue, orders are reconciled from their lines
into a new snapshot, and the result is checked against the source model.
Every table step writes a new version, so a failed run leaves the previous
state current.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import quality, rules
from vitrine.plans import generate
from vitrine.sources.codes import seed_lookups
from vitrine.sources.tables import Lakehouse

LAYER = "shop"


def _max_id(lake: Lakehouse, name: str) -> int:
    if not lake.exists(LAYER, name):
        return 0
    return lake.read(LAYER, name).agg(F.max("id")).first()[0] or 0


def _add(lake: Lakehouse, name: str, rows: DataFrame) -> DataFrame:
    if lake.exists(LAYER, name):
        return lake.append(rows, LAYER, name)
    return lake.replace(rows, LAYER, name)


def shop_load_run(spark: SparkSession, lake: Lakehouse, lookups: DataFrame,
                  new_customers: int, new_products: int, new_orders: int, new_lines: int,
                  seed: int = 42, as_of: str | dt.date = "2026-06-30") -> DataFrame:
    """Run one load into ``lake`` and return ``(table_name, rows, violations)``."""
    codes = seed_lookups(lookups, lake, LAYER)

    customers = _add(lake, "clientes", generate.generate_customers(
        spark, new_customers, lookups, seed, as_of, first_id=_max_id(lake, "clientes") + 1,
        stored=lake.read(LAYER, "clientes") if lake.exists(LAYER, "clientes") else None))
    if not lake.exists(LAYER, "produtos") or lake.read(LAYER, "produtos").isEmpty():
        lake.replace(generate.generate_products(spark, new_products, lookups, seed), LAYER,
                     "produtos")
    products = lake.read(LAYER, "produtos")
    orders = _add(lake, "pedidos", generate.generate_orders(
        spark, new_orders, customers, products, lookups, lake, seed, as_of,
        first_id=_max_id(lake, "pedidos") + 1))
    lines = _add(lake, "itenspedido", generate.generate_order_items(
        spark, new_lines, orders, products, lake, seed, first_id=_max_id(lake, "itenspedido") + 1))

    reconciled = lake.replace(rules.reconcile_orders(orders, lines, customers), LAYER, "pedidos")
    report = quality.check_constraints(customers, products, reconciled, lines, codes)
    report = lake.replace(report, LAYER, "constraint_report")
    violations = report.groupBy("table_name").agg(F.sum("violations").alias("violations"))
    sizes = None
    for name, df in (("clientes", customers), ("produtos", products), ("pedidos", reconciled),
                     ("itenspedido", lines), ("lookups", codes)):
        one = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"),
                                                             "rows")
        sizes = one if sizes is None else sizes.unionByName(one)
    return (sizes.join(violations, "table_name", "left")
            .select("table_name", "rows",
                    F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"))
            .orderBy("table_name"))
