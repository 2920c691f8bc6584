"""Compare two copies of a table and name the rows and columns that differ.

A replica should hold the same current rows as its source. Both sides are change
logs. Each is read once and folded to the current version of every id, with
64-bit hashes in place of texts, so the columns that differ are known without
shuffling the texts or reading any row again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.model import CHANGE_COLUMNS, RAW_SCHEMAS
from vitrine.operators.cdc import latest_rows

AUDITED = ("clientes", "produtos", "pedidos", "itenspedido")
MISSING, SURPLUS, OUTDATED = "ausente", "excedente", "desatualizado"


def fingerprints(changes: DataFrame, columns: list[str]) -> DataFrame:
    """``(id, change_seq, *columns)``: the current version of each id, texts as their hashes; NULL stays NULL."""
    texts = {name for name, kind in changes.dtypes if kind == "string"}
    prints = [F.when(F.col(c).isNotNull(), F.xxhash64(c)).alias(c) if c in texts else F.col(c) for c in columns]
    return latest_rows(changes.select("id", "change_seq", *prints))


def differences(source: DataFrame, replica: DataFrame) -> DataFrame:
    """``(id, situacao, colunas)`` for each id whose current rows in two change logs differ.

    ``colunas`` names the columns that differ, ascending, and is empty if one
    side lacks the id. Change columns are not compared, NULL equals NULL and
    texts must agree exactly. Re-delivered rows change nothing; equal sides, or
    two empty ones, give no row. Nor do rows without an id, or ids that have no
    ``change_seq`` on either side.
    """
    columns = sorted(c for c in source.columns if c != "id" and c not in CHANGE_COLUMNS)

    def rows(changes: DataFrame, name: str) -> DataFrame:
        return (fingerprints(changes.where("id is not null"), columns)
                .select("id", F.struct(*columns).alias(name), F.col("change_seq").alias(f"{name}_seq")))

    suspects = (rows(source, "source").join(rows(replica, "replica"), "id", "full")
                .where("not (source <=> replica) and coalesce(source_seq, replica_seq) is not null"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"source.{c}").eqNullSafe(F.col(f"replica.{c}")), F.lit(c)) for c in columns]))
    both = F.col("source").isNotNull() & F.col("replica").isNotNull()
    situation = F.when(both, OUTDATED).when(F.col("replica").isNull(), MISSING).otherwise(SURPLUS)
    return suspects.select("id", situation.alias("situacao"),
                           F.when(both, differing).otherwise(F.array().cast("array<string>")).alias("colunas"))


def replica_as_of(changes: DataFrame, as_of: str) -> tuple[DataFrame, DataFrame]:
    """Source and replica of one table at the moment ``as_of``, both from its change log.

    The replica holds what had arrived by then. The source holds all changes up to
    the last that the replica has, also those that arrived later.
    """
    replica = changes.where(F.col("replicated_at") < F.lit(as_of).cast("timestamp"))
    last = replica.agg(F.max("change_seq")).first()[0]
    return changes.where(F.col("change_seq") <= F.lit(last).cast("bigint")), replica


_AUDIT_SQL = """
SELECT '{table}' AS tabela, coalesce(s.id, r.id) AS id,
       CASE WHEN r.id IS NULL THEN 'ausente' WHEN s.id IS NULL THEN 'excedente' ELSE 'desatualizado' END AS situacao,
       CASE WHEN r.id IS NULL OR s.id IS NULL THEN []::VARCHAR[] ELSE [x FOR x IN [{columns}] IF x IS NOT NULL] END AS colunas
FROM (SELECT * FROM {table} WHERE change_seq <= (
        SELECT max(change_seq) FROM {table} WHERE replicated_at < TIMESTAMPTZ '2026-06-30 00:00:00+00')
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_seq DESC) = 1) s
FULL JOIN (SELECT * FROM {table} WHERE replicated_at < TIMESTAMPTZ '2026-06-30 00:00:00+00'
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_seq DESC) = 1) r ON s.id = r.id
WHERE s.id IS NULL OR r.id IS NULL OR {differ}
"""


def _audit_sql(table: str) -> str:
    columns = sorted(f.name for f in RAW_SCHEMAS[table] if f.name != "id" and f.name not in CHANGE_COLUMNS)
    changed = [f"s.{c} IS DISTINCT FROM r.{c}" for c in columns]
    return _AUDIT_SQL.format(table=table, differ=" OR ".join(changed), columns=", ".join(
        f"CASE WHEN {test} THEN '{c}' END" for c, test in zip(columns, changed, strict=True)))


REPLICATION_AUDIT_SQL = " UNION ALL ".join(_audit_sql(table) for table in AUDITED)
