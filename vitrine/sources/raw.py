"""Read the replicated raw layer with its declared schema.

Each raw table is stored as Parquet under one root folder, ``<root>/<table>.parquet``
(a file or a folder of files). Every later job reads it through
``read_raw``, which checks the stored schema against the declared one and fails
fast on a missing column or a different type, instead of letting Spark fill
NULLs or widen types silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vitrine.model import RAW_SCHEMAS


class SchemaMismatch(ValueError):
    """The stored table does not have the declared columns and types."""


def raw_path(root: str, table: str) -> str:
    """Where a raw table lives under a raw-layer root."""
    return f"{root.rstrip('/')}/{table}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, table: str) -> None:
    """Raise ``SchemaMismatch`` listing every missing or retyped column."""
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(f"column {field.name} is {stored[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one raw table from ``path``, checked against its declared schema.

    Returns every stored row (re-deliveries included) with the declared
    columns in declared order.
    """
    declared = RAW_SCHEMAS[table]
    df = spark.read.parquet(path)
    check_schema(df.schema, declared, table)
    return df.select(*declared.fieldNames())


def read_raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read raw table ``table`` under the raw-layer ``root``."""
    return read_table(spark, raw_path(root, table), table)


class RawLayer:
    """The five raw tables under one root, read lazily and checked once each."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._cache:
            self._cache[table] = read_raw(self.spark, self.root, table)
        return self._cache[table]

    @property
    def lookups(self) -> DataFrame:
        return self["lookups"]

    @property
    def clientes(self) -> DataFrame:
        return self["clientes"]

    @property
    def produtos(self) -> DataFrame:
        return self["produtos"]

    @property
    def pedidos(self) -> DataFrame:
        return self["pedidos"]

    @property
    def itenspedido(self) -> DataFrame:
        return self["itenspedido"]
