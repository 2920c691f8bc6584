"""Code tables: load the ten lookups into their own tables, only when empty."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.model import CODE_TABLES
from vitrine.operators.cdc import distinct_lookups
from vitrine.sources.tables import Lakehouse


def seed_lookups(lookups: DataFrame, lake: Lakehouse, layer: str = "raw",
                 tables=CODE_TABLES) -> DataFrame:
    """Write each code table as ``(id, nome)`` unless it already holds rows.

    Ids are the 1-based list positions carried by the ``lookups`` rows;
    re-delivered rows count once. Returns the ten tables read back as
    ``(lookup, id, nome)``.
    """
    codes = distinct_lookups(lookups)
    missing = [t for t in tables
               if not lake.exists(layer, t) or lake.read(layer, t).isEmpty()]
    lake.replace_many({(layer, t): codes.where(F.col("lookup") == t).select("id", "nome")
                       for t in missing})
    result = None
    for table in tables:
        back = lake.read(layer, table).select(F.lit(table).alias("lookup"), "id", "nome")
        result = back if result is None else result.unionByName(back)
    return result
