"""Keep the full history of every customer from the change stream.

A period is a run of a customer's versions, by ``change_seq``, that agree in all
source columns. A late version can split a period, extend it or start one before
it. So each stored period keeps the sequence numbers of its versions, which is
enough to rebuild them all: a batch takes the periods of the id ranges that it
touches apart, adds its own versions and forms the periods anew.

Snapshots are written as those of the other change streams: named by batch and
built from the one before, so a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.model import CHANGE_COLUMNS, RAW_SCHEMAS
from vitrine.sources.tables import Lakehouse
from vitrine.streaming.bronze import raw_stream
from vitrine.streaming.changes import (BUCKET_WIDTH, FILES_A_BATCH, read_buckets, touched_buckets,
                                       write_buckets)

LAYER, TABLE = "silver", "clientes_historico"
SOURCE_COLUMNS = [f.name for f in RAW_SCHEMAS["clientes"] if f.name not in ("id", *CHANGE_COLUMNS)]


def periods(versions: DataFrame) -> DataFrame:
    """One row per id and period, with ``seqs``, the sequence numbers of its versions.

    ``versions`` has ``id``, the source columns and ``change_seq``, in any order
    and with copies. NULL equals NULL, texts must agree exactly.
    """
    in_order = Window.partitionBy("id").orderBy("change_seq")
    values = F.struct(*SOURCE_COLUMNS)
    begins = (~values.eqNullSafe(F.lag(values).over(in_order))).cast("int")
    numbered = versions.withColumn("_begins", begins).withColumn("versao", F.sum("_begins").over(in_order).cast("int"))
    by_period = Window.partitionBy("id").orderBy("versao")
    return (numbered.groupBy("id", "versao")
            .agg(F.first(values).alias("_values"), F.min("change_seq").alias("seq_inicio"),
                 F.collect_set("change_seq").alias("seqs"))
            .withColumn("seq_fim", F.lead("seq_inicio").over(by_period))
            .select("id", "versao", "_values.*", "seq_inicio", "seq_fim", F.col("seq_fim").isNull().alias("atual"), "seqs"))


def apply_customer_batch(lake: Lakehouse, batch: DataFrame, batch_id: int, width: int = BUCKET_WIDTH) -> None:
    """Fold one micro-batch of customer changes into the history table."""
    changes = batch.select("id", *SOURCE_COLUMNS, "change_seq").persist()
    try:
        buckets = touched_buckets(changes, width)
        if not buckets:
            return
        old, folders = read_buckets(lake, LAYER, TABLE, batch_id, buckets)
        if old is not None:
            old = old.select("id", *SOURCE_COLUMNS, F.explode("seqs").alias("change_seq"))
        versions = changes if old is None else old.unionByName(changes)
        write_buckets(lake, LAYER, TABLE, batch_id, periods(versions), buckets, folders, width)
    finally:
        changes.unpersist()


def customer_history(spark: SparkSession, raw_root: str, lake_root: str, checkpoint: str,
                     max_files_per_trigger: int | None = FILES_A_BATCH) -> DataFrame:
    """Take in all customer changes that have arrived and return the history table.

    One row per customer and period: ``versao`` counts a customer's periods from
    1, ``seq_inicio`` and ``seq_fim`` say from and up to which change it held, and
    ``atual`` marks the last one. A log without rows gives an empty table.
    """
    lake = Lakehouse(spark, lake_root)
    (raw_stream(spark, raw_root, "clientes", max_files_per_trigger).writeStream
     .foreachBatch(lambda df, batch_id: apply_customer_batch(lake, df, batch_id))
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    if lake.exists(LAYER, TABLE):
        return lake.read(LAYER, TABLE).drop("seqs")
    return periods(spark.createDataFrame([], RAW_SCHEMAS["clientes"])).drop("seqs")


CUSTOMER_HISTORY_SQL = """
WITH versions AS (SELECT DISTINCT * EXCLUDE (change_op, replicated_at) FROM clientes),
marked AS (
  SELECT *, lag(change_seq) OVER w IS NULL OR row_text IS DISTINCT FROM lag(row_text) OVER w AS begins
  FROM (SELECT v.*, CAST(struct_pack(nome, sobrenome, id_genero, id_estadocivil, email, cpf, telefone, endereco, bairro,
                         cidade, estado, cep, data_cadastro, id_emailmarketing) AS VARCHAR) AS row_text FROM versions v)
  WINDOW w AS (PARTITION BY id ORDER BY change_seq)),
starts AS (SELECT * FROM marked WHERE begins)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS versao, nome, sobrenome, id_genero, id_estadocivil, email, cpf, telefone,
       endereco, bairro, cidade, estado, cep, data_cadastro, id_emailmarketing, change_seq AS seq_inicio,
       lead(change_seq) OVER w AS seq_fim, lead(change_seq) OVER w IS NULL AS atual
FROM starts WINDOW w AS (PARTITION BY id ORDER BY change_seq)
"""
