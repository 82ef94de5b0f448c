"""Readers and writers: CSV round trip, series loader, latest-origin read and versioned upserts."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tixflow.operators import sinks
from tixflow.plans import jobs
from tixflow.sources.tables import load_daily_series, read_csv_table


def test_csv_export_round_trip(spark):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("d", T.DateType()),
                           T.StructField("v", T.DoubleType())])
    df = spark.createDataFrame([(" a ", dt.date(2025, 1, 2), 1.5), ("b", None, None)], schema)
    path = os.path.join(tempfile.mkdtemp(prefix="tixflow-csv-"), "out")
    sinks.export_csv(df, path)
    back = {(r.k, r.d, r.v) for r in read_csv_table(spark, path, schema).collect()}
    assert back == {("a", dt.date(2025, 1, 2), 1.5), ("b", None, None)}


def test_series_loader_reaggregates_ticket_grain(spark):
    base = tempfile.mkdtemp(prefix="tixflow-series-")
    path = os.path.join(base, "tickets")
    spark.createDataFrame([(dt.datetime(2025, 1, 1, 8),), (dt.datetime(2025, 1, 1, 9),), (dt.datetime(2025, 1, 2, 9),)],
                          "ds timestamp_ntz").write.parquet(path)
    got = {r.ds: r.y for r in load_daily_series(spark, [os.path.join(base, "missing"), path]).collect()}
    assert got == {dt.date(2025, 1, 1): 2.0, dt.date(2025, 1, 2): 1.0}
    with pytest.raises(FileNotFoundError):
        load_daily_series(spark, [os.path.join(base, "missing")])


def test_origin_replacement_keeps_other_origins(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="tixflow-origin-"), "fc")
    def mk(o, y):
        return spark.createDataFrame([(o, 1, y)], "origem date, h int, yhat double")
    sinks.replace_origin(mk(dt.date(2025, 1, 1), 1.0), path)
    sinks.replace_origin(mk(dt.date(2025, 1, 2), 2.0), path)
    sinks.replace_origin(mk(dt.date(2025, 1, 2), 3.0), path)
    rows = sorted((r.origem, r.yhat) for r in spark.read.parquet(path).collect())
    assert rows == [(dt.date(2025, 1, 1), 1.0), (dt.date(2025, 1, 2), 3.0)]
    latest = jobs.read_latest_origin(spark, path).collect()
    assert [(r.origem, r.yhat) for r in latest] == [(dt.date(2025, 1, 2), 3.0)]


def test_upsert_never_deletes_absent_keys(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="tixflow-ups-"), "t")
    sinks.upsert_table(spark, spark.createDataFrame([("a", 1), ("b", 1)], "k string, v int"), path, ["k"])
    out = sinks.upsert_table(spark, spark.createDataFrame([("b", 2), ("c", 2)], "k string, v int"), path, ["k"])
    assert sorted((r.k, r.v) for r in out.collect()) == [("a", 1), ("b", 2), ("c", 2)]
    again = sinks.upsert_table(spark, spark.createDataFrame([("b", 2), ("c", 2)], "k string, v int"), path, ["k"])
    assert sorted((r.k, r.v) for r in again.collect()) == [("a", 1), ("b", 2), ("c", 2)]
    assert again.filter(F.col("k") == "a").count() == 1


def test_upsert_matches_null_key_parts(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="tixflow-nullkey-"), "t")
    rows = spark.createDataFrame([(None, "x", 1), ("s", "x", 1)], "status string, code string, v int")
    sinks.upsert_table(spark, rows, path, ["status", "code"])
    again = sinks.upsert_table(spark, rows, path, ["status", "code"])
    assert again.count() == 2
