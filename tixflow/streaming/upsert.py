"""Streaming keyed upsert of extracts into the current-ticket table (latest extract wins).

Batch k keeps the latest extract of each of its tickets, drops those that are no newer than the table's, and
writes the rest into ``batch=<k>``. A ticket's current row is its latest one over all batches, so no batch
rewrites tickets that it does not carry. Batch k compares with earlier batches only, so a replayed batch writes
the same rows, and an older extract arriving late never overwrites a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tixflow.sources.tables import INCIDENTES_SCHEMA
from tixflow.streaming.source import batch_path, read_batches, read_extract_stream


def latest_by_key(df: DataFrame, key: str = "numero", order: str = "extraido_em") -> DataFrame:
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Merge ``batch`` into the table: only tickets with a newer extract than before are written."""
    known = read_batches(spark, table_dir, INCIDENTES_SCHEMA, batch_id).select(
        F.col("numero").alias("_numero"), F.col("extraido_em").alias("_extraido_em"))
    newer = latest_by_key(batch).join(
        known, (F.col("numero") == F.col("_numero")) & (F.col("extraido_em") <= F.col("_extraido_em")), "left_anti")
    newer.write.mode("overwrite").parquet(batch_path(table_dir, batch_id))


def start_upsert_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                        available_now: bool = True):
    stream = read_extract_stream(spark, source_dir)
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda df, bid: process_batch(spark, df, bid, table_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest extract of every ticket."""
    return latest_by_key(read_batches(spark, table_dir, INCIDENTES_SCHEMA))
