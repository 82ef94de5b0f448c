"""Streaming daily ticket volume by opening date with a lateness cut on the extract time.

A ticket counts once, at its first extract, in the daily window of its opening date, when that
extract was taken no later than the window end plus the allowed lateness; otherwise it is counted as
late for that window. Batches arrive in extraction order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tixflow.streaming.source import batch_path, read_batches, read_extract_stream

SEEN_SCHEMA = "numero string, aberto timestamp_ntz, extraido_em timestamp_ntz"
COUNT_SCHEMA = "ds date, n long, atrasados long"


def first_extracts(batch: DataFrame) -> DataFrame:
    """Per ticket, its earliest extract inside the batch (repeated rows collapse)."""
    return batch.groupBy("numero").agg(F.min_by(F.struct("aberto", "extraido_em"), "extraido_em").alias("_f")).select(
        "numero", "_f.aberto", "_f.extraido_em")


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state_dir: str, lateness_days: int) -> None:
    """Remember the first extracts of tickets never seen before, and count them."""
    seen_root = os.path.join(state_dir, "seen")
    seen = read_batches(spark, seen_root, SEEN_SCHEMA, batch_id).select("numero")
    first_extracts(batch).join(seen, "numero", "left_anti").write.mode("overwrite").parquet(batch_path(seen_root, batch_id))
    new = spark.read.schema(SEEN_SCHEMA).parquet(batch_path(seen_root, batch_id)).withColumn("ds", F.to_date("aberto"))
    deadline = F.date_add("ds", 1 + lateness_days).cast("timestamp_ntz")
    on_time = F.col("extraido_em") <= deadline
    (new.groupBy("ds").agg(F.count(F.when(on_time, 1)).alias("n"), F.count(F.when(~on_time, 1)).alias("atrasados"))
        .write.mode("overwrite").parquet(batch_path(os.path.join(state_dir, "counts"), batch_id)))


def start_volume_stream(spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str,
                        lateness_days: int = 7, available_now: bool = True):
    stream = read_extract_stream(spark, source_dir)
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda df, bid: process_batch(spark, df, bid, state_dir, lateness_days))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def volume_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """Windows with counted tickets: the per-batch increments summed per opening date."""
    counts = read_batches(spark, os.path.join(state_dir, "counts"), COUNT_SCHEMA)
    g = counts.groupBy("ds").agg(F.sum("n").cast("long").alias("n"), F.sum("atrasados").cast("long").alias("atrasados"))
    return g.filter(F.col("n") > 0)


def finished_windows(spark: SparkSession, state_dir: str, source_dir: str, lateness_days: int = 7) -> DataFrame:
    """Windows whose end plus the lateness is already behind the latest extract time seen."""
    latest = spark.read.schema("extraido_em timestamp_ntz").parquet(source_dir).select(F.max("extraido_em")).scalar()
    res = volume_result(spark, state_dir)
    return res.filter(F.date_add("ds", 1 + lateness_days).cast("timestamp_ntz") < latest)
