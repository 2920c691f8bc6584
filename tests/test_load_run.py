"""A full loader run: seeds, generated additions, reconciliation and checks."""

from pyspark.sql import functions as F

from vitrine.operators.cdc import current_customers, current_order_lines, current_orders
from vitrine.plans import load_run
from vitrine.sources.raw import read_raw
from vitrine.sources.tables import Lakehouse


def test_load_run_adds_rows_and_keeps_the_model(spark, small_root, tmp_path):
    lake = Lakehouse(spark, str(tmp_path))
    base = {"clientes": current_customers(read_raw(spark, small_root, "clientes")),
            "pedidos": current_orders(read_raw(spark, small_root, "pedidos")),
            "itenspedido": current_order_lines(read_raw(spark, small_root, "itenspedido"))}
    for name, df in base.items():
        lake.replace(df.drop("change_seq"), load_run.LAYER, name)
    before = {name: df.count() for name, df in base.items()}
    lookups = read_raw(spark, small_root, "lookups")
    summary = {r.table_name: r for r in load_run.shop_load_run(
        spark, lake, lookups, new_customers=7, new_products=50, new_orders=30,
        new_lines=40).collect()}
    assert summary["clientes"].rows == before["clientes"] + 7
    assert summary["pedidos"].rows == before["pedidos"] + 30
    assert summary["itenspedido"].rows == before["itenspedido"] + 40
    # The catalogue was empty, so products were generated.
    assert summary["produtos"].rows == 50
    customers = lake.read(load_run.LAYER, "clientes")
    assert customers.select("id").distinct().count() == customers.count()
    # New orders are reconciled from their lines: freight follows the customer's state.
    report = {(r.table_name, r.column_name, r.rule): r.violations
              for r in lake.read(load_run.LAYER, "constraint_report").collect()}
    assert report[("clientes", "email", "unique")] == 0
    assert report[("pedidos", "id", "primary_key")] == 0
    new_orders = lake.read(load_run.LAYER, "pedidos").where(
        F.col("id") > base["pedidos"].agg(F.max("id")).first()[0])
    assert new_orders.count() == 30
