"""Check the current state against the source model's constraints.

The source database rejected bad rows at insert time; the replicated data is
not checked, so this job reports ``(table_name, column_name, rule,
violations)`` for every rule, zero counts included. Per table, all not-null
and length rules share one aggregation pass, each key is counted on its own
column (partial aggregation absorbs hot values), and all code-table references share one anti join; each reference to another entity
table is one anti join of its distinct values against the parent keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.model import (CODE_TABLES, FOREIGN_KEYS, MAX_LENGTH, NULLABLE, RAW_SCHEMAS, UNIQUE)

RESULT_COLUMNS = ("table_name", "column_name", "rule", "violations")


def checked_columns(table: str) -> list[str]:
    """The columns that current rows of a table have: the source model's and what dates the row.

    Rows of change logs keep their ``change_seq``, code rows their ``replicated_at``.
    """
    left_out = ("change_op",) if table == "lookups" else ("change_op", "replicated_at")
    return [c for c in RAW_SCHEMAS[table].fieldNames() if c not in left_out]


def required_columns(table: str, present: list[str]) -> list[str]:
    """The columns among ``present`` that may not be NULL."""
    return [c for c in checked_columns(table) if c in present and c not in NULLABLE.get(table, frozenset())]


def _rows(df: DataFrame, table: str, column: str, rule: str, violations) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                     F.lit(rule).alias("rule"),
                     F.coalesce(violations, F.lit(0)).cast("bigint").alias("violations"))


def column_rules(df: DataFrame, table: str) -> DataFrame:
    """Not-null and maximum-length violations of one table, in one pass."""
    checks = []
    for column in required_columns(table, df.columns):
        checks.append((column, "not_null", F.count_if(F.col(column).isNull())))
    for column, limit in MAX_LENGTH.get(table, {}).items():
        checks.append((column, "max_length", F.count_if(F.char_length(column) > limit)))
    counted = df.agg(*[expr.alias(f"c{i}") for i, (_, _, expr) in enumerate(checks)])
    stack = ", ".join(f"'{col}', '{rule}', c{i}" for i, (col, rule, _) in enumerate(checks))
    return counted.selectExpr(
        f"stack({len(checks)}, {stack}) AS (column_name, rule, violations)") \
        .select(F.lit(table).alias("table_name"), "column_name", "rule",
                F.col("violations").cast("bigint").alias("violations"))


def _stacked(df: DataFrame, items: list[tuple[str, str, F.Column]]) -> DataFrame:
    """One row per input row and item: ``(rule, column_name, value)``, NULL values dropped."""
    entries = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(name).alias("column_name"),
                                 value.alias("value"))
                        for rule, name, value in items])
    return (df.select(F.explode(entries).alias("e")).select("e.*")
            .where(F.col("value").isNotNull()))


def key_rules(df: DataFrame, table: str) -> DataFrame:
    """Primary-key and unique-value violations of one table: rows whose value occurs more than once.

    Each key is counted on its own column, so the scan reads nothing else and
    keys keep their type. A key with a NULL part takes part in no rule. Partial
    aggregation absorbs a value that many rows share.
    """
    keys = [("primary_key", ("lookup", "id") if table == "lookups" else ("id",))]
    keys += [("unique", columns) for columns in UNIQUE.get(table, ())]
    counted = [_rows(df.select(*columns).dropna().groupBy(*columns).agg(F.count("*").alias("n")).where("n > 1")
                     .agg(F.sum("n").alias("n")), table, ", ".join(columns), rule, F.col("n"))
               for rule, columns in keys]
    return reduce(DataFrame.unionByName, counted)


def foreign_key_rules(tables: dict[str, DataFrame], codes: DataFrame) -> list[DataFrame]:
    """Rows whose non-NULL reference names no row of the referenced table.

    References are counted per distinct value first, so each anti join sees
    one row per value however many rows share a hot one. All code-table
    references of a table are stacked and checked with a single anti join
    against the (broadcast-sized) code rows.
    """
    out = []
    for table in dict.fromkeys(t for t, _ in FOREIGN_KEYS):
        code_refs = [(target, column) for (t, column), target in FOREIGN_KEYS.items()
                     if t == table and target in CODE_TABLES]
        if code_refs:
            refs = (_stacked(tables[table], [(target, column, F.col(column).cast("int"))
                                             for target, column in code_refs])
                    .groupBy("rule", "column_name", "value").agg(F.count(F.lit(1)).alias("n")))
            keys = codes.select(F.col("lookup").alias("_lookup"), F.col("id").alias("_id"))
            missing = refs.join(keys, (refs["rule"] == keys["_lookup"])
                                & (refs["value"] == keys["_id"]), "left_anti")
            out.append(missing.groupBy("column_name").agg(F.sum("n").alias("violations"))
                       .select(F.lit(table).alias("table_name"), "column_name",
                               F.lit("foreign_key").alias("rule"), "violations"))
        for (t, column), target in FOREIGN_KEYS.items():
            if t != table or target in CODE_TABLES:
                continue
            keys = tables[target].select(F.col("id").alias("_k"))
            refs = (tables[table].where(F.col(column).isNotNull())
                    .groupBy(column).agg(F.count(F.lit(1)).alias("_n")))
            missing = refs.join(keys, refs[column] == keys["_k"], "left_anti")
            out.append(_rows(missing.agg(F.sum("_n").alias("v")), table, column,
                             "foreign_key", F.col("v")))
    return out


def expected_rules(tables: dict[str, DataFrame]) -> list[tuple[str, str, str]]:
    """Every (table_name, column_name, rule) the check reports, violations or not."""
    rules = []
    for table, df in tables.items():
        rules += [(table, c, "not_null") for c in required_columns(table, df.columns)]
        rules += [(table, c, "max_length") for c in MAX_LENGTH.get(table, {})]
        rules.append((table, "lookup, id" if table == "lookups" else "id", "primary_key"))
        rules += [(table, ", ".join(cols), "unique") for cols in UNIQUE.get(table, ())]
    rules += [(table, column, "foreign_key") for (table, column) in FOREIGN_KEYS]
    return rules


def check_constraints(customers: DataFrame, products: DataFrame, orders: DataFrame,
                      lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Every constraint of the source model with its violation count.

    ``customers``, ``products``, ``orders`` and ``lines`` are current state and
    ``codes`` the distinct rows of the code tables. What dates a row
    (``change_seq``, for codes ``replicated_at``) is checked where it is present.
    Rules without violations are reported with 0.
    """
    tables = {"clientes": customers, "produtos": products, "pedidos": orders,
              "itenspedido": lines, "lookups": codes}
    parts: list[DataFrame] = []
    for table, df in tables.items():
        parts.append(column_rules(df, table))
        parts.append(key_rules(df, table))
    parts.extend(foreign_key_rules(tables, codes))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    spark = customers.sparkSession
    every = spark.createDataFrame(expected_rules(tables), "table_name string, column_name string, "
                                                    "rule string")
    return (every.join(found, ["table_name", "column_name", "rule"], "left")
            .select("table_name", "column_name", "rule",
                    F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"))
            .orderBy(*RESULT_COLUMNS[:3]))


def _check_constraints_sql() -> str:
    """Reference SQL (DuckDB) for ``check_constraints`` over the raw tables."""
    from vitrine.plans.silver import CURRENT_CUSTOMERS_CTE, CURRENT_ORDERS_CTE, CURRENT_PRODUCTS_CTE, with_ctes
    lines = """current_lines AS (
  SELECT * FROM itenspedido QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_seq DESC) = 1)"""
    source = {"clientes": "current_customers", "produtos": "current_products",
              "pedidos": "current_orders", "itenspedido": "current_lines", "lookups": "codes"}
    parts = []
    for table, view in source.items():
        for column in checked_columns(table):
            if column not in NULLABLE[table]:
                parts.append(f"SELECT '{table}', '{column}', 'not_null', count(*) FILTER "
                             f"(WHERE {column} IS NULL) FROM {view}")
        for column, limit in MAX_LENGTH.get(table, {}).items():
            parts.append(f"SELECT '{table}', '{column}', 'max_length', count(*) FILTER "
                         f"(WHERE length({column}) > {limit}) FROM {view}")
        keys = [["lookup", "id"] if table == "lookups" else ["id"]]
        rules_ = ["primary_key"]
        for cols in UNIQUE.get(table, ()):
            keys.append(list(cols))
            rules_.append("unique")
        for cols, rule in zip(keys, rules_):
            cl = ", ".join(cols)
            nn = " AND ".join(f"{c} IS NOT NULL" for c in cols)
            parts.append(f"SELECT '{table}', '{cl}', '{rule}', coalesce(sum(n) FILTER (WHERE n > 1), 0) "
                         f"FROM (SELECT count(*) AS n FROM {view} WHERE {nn} GROUP BY {cl})")
    for (table, column), target in FOREIGN_KEYS.items():
        if target in CODE_TABLES:
            keys = f"SELECT id FROM codes WHERE lookup = '{target}'"
        else:
            keys = f"SELECT id FROM {source[target]}"
        parts.append(f"SELECT '{table}', '{column}', 'foreign_key', count(*) FROM {source[table]} "
                     f"WHERE {column} IS NOT NULL AND {column} NOT IN ({keys})")
    union = "\nUNION ALL ".join(parts)
    return with_ctes(CURRENT_CUSTOMERS_CTE, CURRENT_PRODUCTS_CTE, CURRENT_ORDERS_CTE,
                     lines, "codes AS (SELECT DISTINCT * FROM lookups)",
                     select=f"SELECT col0 AS table_name, col1 AS column_name, col2 AS rule, "
                            f"CAST(col3 AS BIGINT) AS violations FROM (\n{union}) "
                            f"AS t(col0, col1, col2, col3) ORDER BY 1, 2, 3")


CHECK_CONSTRAINTS_SQL = _check_constraints_sql()
