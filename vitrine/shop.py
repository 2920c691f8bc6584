"""The shop's tables as one object: raw layer, current state and silver frames.

``Shop`` wires the building blocks together for one raw-layer root. Every
property is a lazy DataFrame built once per object, so a job that needs the
fact and the customer dimension plans each only once; nothing is computed
until an action runs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import cdc
from vitrine.plans import silver
from vitrine.sources.raw import RawLayer


class Shop:
    """Raw tables under ``root`` and the frames derived from them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.raw = RawLayer(spark, root)

    @cached_property
    def lookups(self) -> DataFrame:
        return self.raw.lookups

    @cached_property
    def codes(self) -> cdc.CodeTables:
        """The code tables, size-checked once for all the joins of this shop."""
        return cdc.CodeTables(self.lookups)

    @cached_property
    def current_orders(self) -> DataFrame:
        return cdc.current_orders(self.raw.pedidos)

    @cached_property
    def current_customers(self) -> DataFrame:
        return cdc.current_customers(self.raw.clientes)

    @cached_property
    def current_products(self) -> DataFrame:
        return cdc.current_products(self.raw.produtos)

    @cached_property
    def current_lines(self) -> DataFrame:
        return cdc.current_order_lines(self.raw.itenspedido)

    @cached_property
    def fact(self) -> DataFrame:
        return silver.fact_order(self.current_orders, self.codes)

    @cached_property
    def customers(self) -> DataFrame:
        return silver.dim_customer(self.current_customers, self.codes)

    @cached_property
    def products(self) -> DataFrame:
        return silver.dim_product(self.current_products, self.codes)


class SilverShop:
    """The star schema as already published by a layer refresh.

    Offers the same ``fact``, ``customers`` and ``products`` frames as ``Shop``
    but reads the written silver tables, so date-range queries prune the
    fact's order-date folders instead of folding the change log again.
    """

    def __init__(self, spark: SparkSession, lake_root: str):
        from vitrine.sources.tables import Lakehouse
        self.spark = spark
        self.lake = Lakehouse(spark, lake_root)

    @cached_property
    def fact(self) -> DataFrame:
        return self.lake.read("silver", "fact_pedido")

    @cached_property
    def customers(self) -> DataFrame:
        return self.lake.read("silver", "dim_cliente")

    @cached_property
    def products(self) -> DataFrame:
        return self.lake.read("silver", "dim_produto")


def open_shop(spark: SparkSession, root: str) -> Shop | SilverShop:
    """The shop under ``root``: the published star schema where a layer refresh left one, else the raw tables."""
    published = SilverShop(spark, root)
    return published if published.lake.exists("silver", "fact_pedido") else Shop(spark, root)
