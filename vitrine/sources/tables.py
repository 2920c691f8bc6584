"""Layered Parquet tables with versioned snapshots.

Tables live under one root as ``<root>/<layer>/<name>/``. Plain Parquet has no
transactions, and overwriting a folder that the same plan is reading fails, so
a *replace* writes a new version folder (``v000000001-<tag>``, ...) and then
appends one row to the table's small version log (``_versions``) naming the
folders that make up that version. An *append* writes only the new rows to a
fresh folder and logs a version made of the previous folders plus the new one.
Readers open the latest logged version, so a reader never sees a half-written
write, a crashed write leaves the previous version current, and no folder is
ever overwritten while someone may be reading it (a rewritten version gets a
fresh folder and a newer log entry).
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType(), False),
    T.StructField("paths", T.ArrayType(T.StringType(), False), False),
    T.StructField("columns", T.ArrayType(T.StringType(), False), False),
    T.StructField("written_at", T.TimestampType(), False),
])

# Rows per file when a table is written partitioned, so one hot partition
# value still lands in bounded files.
MAX_RECORDS_PER_FILE = 5_000_000

# Folder name of a write whose parts (for example months) are replaced one by one.
# As a partition column it lets Spark read parts of several writes as one table.
WRITTEN = "written"


class Lakehouse:
    """Versioned Parquet tables grouped in layers under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def location(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _log(self, layer: str, name: str) -> str:
        return f"{self.location(layer, name)}/_versions"

    def _latest(self, layer: str, name: str, below: int | None = None):
        try:
            entries = self.spark.read.schema(LOG_SCHEMA).parquet(self._log(layer, name))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        if below is not None:
            entries = entries.where(F.col("version") < below)
        row = (entries.orderBy(F.desc("version"), F.desc("written_at"))
               .select("version", "paths", "columns").first())
        return (row["version"], list(row["paths"]), list(row["columns"])) if row else None

    def current_version(self, layer: str, name: str) -> tuple[int, list[str]] | None:
        """(version, folders) of the latest committed snapshot, or None."""
        return self._latest(layer, name)

    def version_before(self, layer: str, name: str,
                       version: int) -> tuple[int, list[str]] | None:
        """(version, folders) of the latest snapshot older than ``version``, or None."""
        return self._latest(layer, name, below=version)

    def read_version(self, entry) -> DataFrame:
        """The rows of one logged version, columns in their written order."""
        reader = self.spark.read
        parts = [path for path in entry[1] if f"/{WRITTEN}=" in path]
        if parts:
            reader = reader.option("basePath", parts[0].split(f"/{WRITTEN}=")[0])
        return reader.parquet(*entry[1]).select(*[F.col(f"`{c}`") for c in entry[2]])

    def exists(self, layer: str, name: str) -> bool:
        return self.current_version(layer, name) is not None

    def read(self, layer: str, name: str) -> DataFrame:
        """The latest snapshot of a table."""
        current = self.current_version(layer, name)
        if current is None:
            raise FileNotFoundError(f"table {layer}.{name} has no snapshot")
        return self.read_version(current)

    def write_version(self, df: DataFrame, layer: str, name: str,
                      version: int | None = None,
                      partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new snapshot and log it; returns its folder.

        ``version`` names the snapshot explicitly (for example a streaming batch
        id); writing the same version again logs a newer folder for it, which
        makes a replayed batch idempotent without touching the earlier files.
        ``partition_by`` lays the snapshot out in folders per value (for
        example per order date) so filters on those columns prune folders;
        rows are range-partitioned on those columns plus a row hash first, so a
        busy value is split over several tasks and files stay bounded.
        """
        if version is None:
            current = self.current_version(layer, name)
            version = (current[0] if current else 0) + 1
        path = self.new_folder(layer, name, version)
        if partition_by:
            self._write_partitioned(df, path, partition_by)
        else:
            df.write.mode("overwrite").parquet(path)
        self.commit(layer, name, version, [path], df.columns)
        return path

    def _write_partitioned(self, df: DataFrame, path: str, partition_by: list[str]) -> None:
        # A row hash after the partition columns lets the range bounds split
        # one very busy value over several tasks.
        spread = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
        (df.repartitionByRange(self._write_tasks(), *partition_by, spread)
         .write.mode("overwrite").partitionBy(*partition_by)
         .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(path))

    def replace_parts(self, df: DataFrame, layer: str, name: str, version: int, part: str,
                      values: list) -> None:
        """Log ``version``: that before it, with ``df`` in place of the rows whose ``part`` is in ``values``.

        Only the folders of those values are written; the others stay part of
        the table. ``df`` must hold no other value. Meant for columns with few
        values, such as months.
        """
        before = self.version_before(layer, name, version)
        folder = f"{self.location(layer, name)}/{WRITTEN}=v{version:09d}-{uuid.uuid4().hex[:8]}"
        self._write_partitioned(df, folder, [part])
        held = self.spark.read.schema(df.schema).parquet(folder).select(part).distinct().collect()
        replaced = {f"{part}={value}" for value in values}
        kept = [path for path in (before[1] if before else []) if path.rsplit("/", 1)[1] not in replaced]
        paths = kept + sorted(f"{folder}/{part}={row[0]}" for row in held)
        if not paths:
            paths = [self.new_folder(layer, name, version)]
            df.limit(0).write.parquet(paths[0])
        self.commit(layer, name, version, paths, df.columns)

    def _write_tasks(self) -> int:
        """Tasks for a partitioned write: the session's shuffle partition count."""
        setting = self.spark.conf.get("spark.sql.shuffle.partitions", "200")
        try:
            return max(1, int(setting))
        except ValueError:
            return self.spark.sparkContext.defaultParallelism

    def new_folder(self, layer: str, name: str, version: int) -> str:
        """A fresh folder for (part of) a new version; nothing is logged yet."""
        return f"{self.location(layer, name)}/v{version:09d}-{uuid.uuid4().hex[:8]}"

    def commit(self, layer: str, name: str, version: int, paths: list[str],
               columns: list[str]) -> None:
        """Log ``version`` as made of the folders ``paths`` (written beforehand)."""
        entry = self.spark.createDataFrame(
            [(version, paths, list(columns), dt.datetime.now(dt.timezone.utc))], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self._log(layer, name))

    def replace(self, df: DataFrame, layer: str, name: str,
                partition_by: list[str] | None = None) -> DataFrame:
        """Publish ``df`` as the table's new content and return it read back."""
        path = self.write_version(df, layer, name, partition_by=partition_by)
        # The schema is known, so reading back needs no footer inference.
        return (self.spark.read.schema(df.schema).parquet(path)
                .select(*[F.col(f"`{c}`") for c in df.columns]))

    def replace_many(self, frames: dict[tuple[str, str], DataFrame],
                     partition_by: dict[tuple[str, str], list[str]] | None = None
                     ) -> dict[tuple[str, str], DataFrame]:
        """Publish several independent tables at once; returns each read back.

        The writes are separate Spark jobs submitted from a thread each, so
        the scheduler runs them side by side instead of one after another.
        """
        layouts = partition_by or {}
        with ThreadPoolExecutor(max_workers=max(1, len(frames))) as pool:
            futures = {key: pool.submit(self.replace, df, *key, layouts.get(key))
                       for key, df in frames.items()}
            return {key: future.result() for key, future in futures.items()}

    def create_if_absent(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Publish ``df`` only when the table has no snapshot yet."""
        if not self.exists(layer, name):
            return self.replace(df, layer, name)
        return self.read(layer, name)

    def append(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Add ``df``'s rows to the table (creating it if needed).

        Only the new rows are written; the new version lists the previous
        version's folders plus the new one.
        """
        current = self.current_version(layer, name)
        if current is None:
            return self.replace(df, layer, name)
        version = current[0] + 1
        path = self.new_folder(layer, name, version)
        df.select(*current[2]).write.mode("overwrite").parquet(path)
        paths = current[1] + [path]
        self.commit(layer, name, version, paths, current[2])
        return self.read_version((version, paths, current[2]))

    def publish(self, df: DataFrame, layer: str, name: str, mode: str = "replace") -> DataFrame:
        """Materialise a result in a layer: ``create`` if absent, ``append`` or ``replace``."""
        if mode == "replace":
            return self.replace(df, layer, name)
        if mode == "append":
            return self.append(df, layer, name)
        if mode == "create":
            return self.create_if_absent(df, layer, name)
        raise ValueError(f"unknown publish mode {mode!r}")
