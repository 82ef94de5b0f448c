"""Extract folder as a stream, and helpers for batch-addressed outputs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tixflow.sources.tables import INCIDENTES_SCHEMA


def read_extract_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Parquet files of ``folder`` as a stream, oldest file first, with the explicit extract schema."""
    return (spark.readStream.schema(INCIDENTES_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
            .option("latestFirst", "false").parquet(folder))


def batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id:012d}")


def complete_batches(spark: SparkSession, root: str, before: int | None = None) -> list[str]:
    """Folders of the completely written batches below ``before`` (all when None), oldest first."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path(root)):
        return []
    names = sorted(s.getPath().getName() for s in fs.listStatus(path(root)) if s.getPath().getName().startswith("batch="))
    folders = [os.path.join(root, n) for n in names if before is None or int(n.removeprefix("batch=")) < before]
    return [f for f in folders if fs.exists(path(os.path.join(f, "_SUCCESS")))]


def read_batches(spark: SparkSession, root: str, schema: str | StructType, before: int | None = None) -> DataFrame:
    """Union of the outputs of all complete batches, or of those with an id below ``before`` (empty when none)."""
    folders = complete_batches(spark, root, before)
    if folders:
        return spark.read.schema(schema).parquet(*folders)
    # nulls of the right types: an empty list of Python rows would start Python workers for nothing
    fields = spark.createDataFrame([], schema).schema
    return spark.range(0).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in fields))


def run_to_end(query) -> None:
    """Block until an available-now query has processed every file, then surface any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
