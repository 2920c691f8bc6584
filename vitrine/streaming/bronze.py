"""Bronze ingestion: copy new raw rows incrementally, stamped with ingestion time.

Each raw table gets its own Structured Streaming query and checkpoint. The
query is a bare projection (every raw column plus ``ingestion_ts_utc``, the
processing time of the micro-batch): no filter and no deduplication, so
re-delivered change rows stay for the current-state fold to resolve. The file
sink's commit log makes the copy exactly-once: a restart resumes from the last
committed batch, and a rerun with no new raw files adds nothing.

Queries run with ``availableNow`` so a scheduled refresh consumes what has
arrived and stops; the same code runs continuously with a processing-time
trigger.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.model import RAW_SCHEMAS, RAW_TABLES
from vitrine.sources.raw import check_schema, raw_path

BRONZE_PROPERTIES = {"quality": "bronze"}


def stream_source_path(path: str) -> str:
    """A path the file stream source accepts for a Parquet file or folder.

    The stream source lists a folder; a one-character class turns the path
    into a glob that matches the single file (or folder) itself.
    """
    return path[:-1] + "[" + path[-1] + "]"


def raw_stream(spark: SparkSession, raw_root: str, table: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw table as a stream of newly arrived rows, checked against its schema.

    ``max_files_per_trigger`` bounds the files each micro-batch takes, so a
    large backlog is consumed in several batches of bounded size.
    """
    path = raw_path(raw_root, table)
    check_schema(spark.read.parquet(path).schema, RAW_SCHEMAS[table], table)
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(path))


def with_ingestion_time(rows: DataFrame) -> DataFrame:
    """Add ``ingestion_ts_utc``: one processing-time value per micro-batch."""
    return rows.withColumn("ingestion_ts_utc", F.current_timestamp())


def start_bronze_ingest(spark: SparkSession, raw_root: str, table: str, bronze_root: str,
                        checkpoint_root: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the incremental copy of one raw table into ``<bronze_root>/<table>``."""
    writer = (with_ingestion_time(raw_stream(spark, raw_root, table, max_files_per_trigger))
              .writeStream.format("parquet")
              .outputMode("append")
              .option("path", f"{bronze_root}/{table}")
              .option("checkpointLocation", f"{checkpoint_root}/{table}"))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="1 minute")
    return writer.start()


def bronze_database(bronze_root: str) -> str:
    """The catalog database of a bronze folder: one of its own, the same on every refresh."""
    return "bronze_" + hashlib.sha256(bronze_root.rstrip("/").encode()).hexdigest()[:12]


def register_bronze_table(spark: SparkSession, database: str, table: str, location: str) -> None:
    """Expose a bronze folder as a catalog table tagged ``quality = bronze``.

    The database is created next to the bronze folders when it does not exist
    yet, so registering writes nothing into a default warehouse. A table that is
    there already stays as it is; if it lies elsewhere, that is an error.
    """
    if spark.catalog.tableExists(f"`{database}`.`{table}`"):
        rows = spark.sql(f"DESCRIBE TABLE EXTENDED `{database}`.`{table}`").collect()
        there = next((r.data_type for r in rows if r.col_name == "Location"), "")
        if _plain_path(there) != _plain_path(location):
            raise ValueError(f"{database}.{table} is another table, at {there}; choose another database")
        return
    parent = location.rstrip("/").rsplit("/", 1)[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{parent}'")
    props = ", ".join(f"'{k}' = '{v}'" for k, v in BRONZE_PROPERTIES.items())
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` USING parquet "
              f"LOCATION '{location}' "
              f"TBLPROPERTIES ({props})")


def _plain_path(location: str) -> str:
    """A location without a local scheme and final slash, to compare it with another."""
    return re.sub(r"^file:/+", "/", location).rstrip("/")


def bronze_ingest(spark: SparkSession, raw_root: str, table: str, bronze_root: str,
                  checkpoint_root: str, database: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Run one incremental ingest to completion and return the bronze table."""
    query = start_bronze_ingest(spark, raw_root, table, bronze_root, checkpoint_root,
                                max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    location = f"{bronze_root}/{table}"
    register_bronze_table(spark, database or bronze_database(bronze_root), table, location)
    return spark.read.parquet(location)


def bronze_refresh(spark: SparkSession, raw_root: str, bronze_root: str, checkpoint_root: str,
                   tables=RAW_TABLES, database: str | None = None) -> DataFrame:
    """Refresh the whole bronze layer: one ingest per raw table, run together.

    Returns ``(table_name, rows)``: each bronze table's row count after the
    refresh, counted by Spark over the table.
    """
    queries = []
    try:
        for t in tables:
            queries.append(start_bronze_ingest(spark, raw_root, t, bronze_root, checkpoint_root))
        for query in queries:
            query.awaitTermination()
    finally:
        # A failed table stops the refresh; its siblings are stopped too and
        # resume from their checkpoints on the next run.
        for query in queries:
            if query.isActive:
                query.stop()
    counts = None
    for t in tables:
        location = f"{bronze_root}/{t}"
        register_bronze_table(spark, database or bronze_database(bronze_root), t, location)
        one = spark.read.parquet(location).agg(F.count(F.lit(1)).alias("rows")) \
            .select(F.lit(t).alias("table_name"), "rows")
        counts = one if counts is None else counts.unionByName(one)
    return counts


# Reference SQL (DuckDB) for ``bronze_refresh`` over the raw tables: after a
# refresh each bronze table holds every raw row once.
BRONZE_REFRESH_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in RAW_TABLES)
