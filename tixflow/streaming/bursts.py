"""Streaming detection of child-ticket bursts under one parent per team in sliding windows.

Each batch upserts the current-ticket table (latest extract wins) and recomputes the sliding windows
only for the (team, parent) pairs touched by the batch; bursts are kept in a table keyed by
(team, parent, window start), replaced per touched pair. A window is emitted as closed once the
latest opening time seen has passed its end.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tixflow.sources.tables import INCIDENTES_SCHEMA
from tixflow.streaming import upsert
from tixflow.streaming.source import batch_path, complete_batches, read_batches, read_extract_stream

BURST_SCHEMA = ("grupo_designado string, incidente_pai string, inicio_janela timestamp_ntz, filhos long, "
                "fechada boolean")


def bursts(current: DataFrame, size: str = "6 hours", slide: str = "1 hour", min_children: int = 20) -> DataFrame:
    """Children per (team, parent, sliding window) with at least ``min_children``; ``current`` holds a ticket once."""
    kids = current.filter(F.col("incidente_pai").isNotNull())
    g = kids.groupBy("grupo_designado", "incidente_pai", F.window("aberto", size, slide).alias("_w")).agg(
        F.count("numero").alias("filhos"))
    return g.filter(F.col("filhos") >= min_children).select(
        "grupo_designado", "incidente_pai", F.col("_w.start").alias("inicio_janela"), "filhos",
        F.col("_w.end").alias("_fim"))


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state_dir: str, min_children: int) -> None:
    table_dir, root = os.path.join(state_dir, "current"), os.path.join(state_dir, "bursts")
    upsert.process_batch(spark, batch, batch_id, table_dir)
    rows = read_batches(spark, table_dir, INCIDENTES_SCHEMA, batch_id + 1)
    changed = spark.read.schema(INCIDENTES_SCHEMA).parquet(batch_path(table_dir, batch_id)).select("numero")
    # pairs whose children may have changed: those that the changed tickets are in or ever were in
    touched = (rows.filter(F.col("incidente_pai").isNotNull()).join(changed, "numero", "left_semi")
               .select("grupo_designado", "incidente_pai").distinct())
    latest_open = rows.select(F.max("aberto")).scalar()
    current = upsert.latest_by_key(rows).join(touched, ["grupo_designado", "incidente_pai"], "left_semi")
    fresh = bursts(current, min_children=min_children).withColumn("fechada", F.col("_fim") <= F.lit(latest_open)).drop("_fim")
    before = complete_batches(spark, root, batch_id)
    if before:
        kept = spark.read.schema(BURST_SCHEMA).parquet(before[-1])
        fresh = kept.join(touched, ["grupo_designado", "incidente_pai"], "left_anti").unionByName(fresh)
    fresh.write.mode("overwrite").parquet(batch_path(root, batch_id))


def start_burst_stream(spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str,
                       min_children: int = 20, available_now: bool = True):
    stream = read_extract_stream(spark, source_dir)
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda df, bid: process_batch(spark, df, bid, state_dir, min_children))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def burst_result(spark: SparkSession, state_dir: str) -> DataFrame:
    done = complete_batches(spark, os.path.join(state_dir, "bursts"))
    return spark.read.schema(BURST_SCHEMA).parquet(done[-1]) if done else spark.createDataFrame([], BURST_SCHEMA)
