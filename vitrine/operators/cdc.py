"""Fold a change log into current state: the latest version of each key wins.

The raw tables are change logs: every insert or update of a source row lands
as one row with the full row image and a ``change_seq`` (source commit order).
Files arrive out of order and some rows are re-delivered, so the current state
of a key is its version with the largest ``change_seq``; arrival time and the
operation type play no part.

The fold is one aggregation keyed on the row key. Each column is picked with
``max_by(column, change_seq)``, which keeps map-side partial aggregation: a key
with millions of versions (or re-deliveries) collapses to one row per map task
before the shuffle, so a hot key never lands whole in one task. When every
picked column is fixed-width Spark runs it as a hash aggregate; column pruning
drops the picks a caller does not use.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.model import CHANGE_COLUMNS, MONEY, MONEY_COLUMNS


def latest_versions(changes: DataFrame, key: str = "id", seq: str = "change_seq",
                    columns: Iterable[str] | None = None) -> DataFrame:
    """One row per ``key``: the values of its version with the largest ``seq``.

    ``columns`` limits the picked columns (default: every column but the key,
    the sequence and the other change columns). The sequence itself is kept.
    Versions that share a key and sequence must be copies of one another.
    """
    skip = {key, seq, *CHANGE_COLUMNS}
    picked = [c for c in (columns if columns is not None else changes.columns)
              if c not in skip]
    return (changes
            .groupBy(key)
            .agg(*[F.max_by(c, seq).alias(c) for c in picked],
                 F.max(seq).alias(seq)))


def to_money(column: str) -> F.Column:
    """A stored float amount as ``decimal(18,2)``, to the nearest cent."""
    return F.col(column).cast(MONEY)


def latest_rows(changes: DataFrame, key: str = "id", seq: str = "change_seq") -> DataFrame:
    """As ``latest_versions``, for callers that want whole rows with their texts.

    Spark keeps each task's best version of a key before the shuffle, and
    carries the row once instead of once a column.
    """
    newest = Window.partitionBy(key).orderBy(F.desc(seq))
    return (changes.withColumn("_version", F.row_number().over(newest)).where("_version = 1").drop("_version"))


def current_rows(changes: DataFrame, table: str, whole: bool = False) -> DataFrame:
    """Current state of a raw table, money as ``decimal(18,2)``.

    ``whole`` says that the caller wants all columns, texts included.

    Keeps the stored column order without ``change_op`` and ``replicated_at``,
    and the ``change_seq`` of the winning version last.
    """
    data_columns = [c for c in changes.columns if c not in CHANGE_COLUMNS]
    folded = latest_rows(changes) if whole else latest_versions(changes, "id", "change_seq", data_columns)
    money = set(MONEY_COLUMNS.get(table, ()))
    return folded.select(
        *[to_money(c).alias(c) if c in money else F.col(c) for c in data_columns],
        "change_seq")


def current_customers(clientes: DataFrame) -> DataFrame:
    """Current customers: latest version of each customer id, text as stored."""
    return current_rows(clientes, "clientes")


def current_products(produtos: DataFrame) -> DataFrame:
    """Current products: latest version of each product id, prices in cents."""
    return current_rows(produtos, "produtos")


def current_orders(pedidos: DataFrame) -> DataFrame:
    """Current orders: latest version of each order id, amounts in cents."""
    return current_rows(pedidos, "pedidos")


def current_order_lines(itenspedido: DataFrame) -> DataFrame:
    """Current order lines, re-deliveries removed; stale subtotals kept."""
    return current_rows(itenspedido, "itenspedido").drop("change_seq")


def distinct_lookups(lookups: DataFrame) -> DataFrame:
    """Code-table rows without re-deliveries: one row per (lookup, id).

    Re-delivered rows are identical, so a distinct over the three columns
    leaves one row per code. The code tables are a fixed few dozen rows, so
    the distinct runs in a single task instead of a shuffle.
    """
    return lookups.select("lookup", "id", "nome").coalesce(1).distinct()


# Largest code-table row count still treated as a broadcast-sized lookup.
MAX_CODE_ROWS = 10_000


class CodeTables:
    """The shop's code tables (distinct ``lookups`` rows) with a proven size bound.

    Code labels are joined onto the largest tables (every order gets a
    channel, status and delivered label). Left to a shuffled join, a code
    column with five values would hash all orders into five partitions, so the
    labels are broadcast explicitly, whatever the session's broadcast
    threshold, once their row count has been checked against
    ``MAX_CODE_ROWS``; beyond that bound they are joined like any table.
    """

    def __init__(self, lookups: DataFrame, max_rows: int = MAX_CODE_ROWS):
        self.rows = distinct_lookups(lookups)
        self.bounded = self.rows.limit(max_rows + 1).count() <= max_rows

    @classmethod
    def of(cls, lookups) -> "CodeTables":
        """``lookups`` itself when already checked, else a checked wrapper of it."""
        return lookups if isinstance(lookups, CodeTables) else cls(lookups)

    def labels(self, table: str, label: str, key: str) -> DataFrame:
        """The ``(key, label)`` pairs of one code table."""
        pairs = (self.rows.where(F.col("lookup") == table)
                 .select(F.col("id").alias(key), F.col("nome").alias(label)))
        return F.broadcast(pairs) if self.bounded else pairs
