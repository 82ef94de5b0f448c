"""Whole jobs: writes, read-backs, idempotent reruns and upstream guards."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tixflow.operators import sinks
from tixflow.plans import jobs
from tixflow.plans import queries as Q
from tixflow.sources import read_incidentes, read_table

from tests.compare import assert_same


def _fresh(name):
    return tempfile.mkdtemp(prefix=f"tixflow-{name}-")


def test_fact_upsert_keeps_absent_keys(spark, sf_dir, duck):
    raw = read_incidentes(spark, sf_dir)
    path = _fresh("upsert")
    out = jobs.incident_fact_upsert(spark, raw, path)
    cols = ["incident_sk", "incident_id", "kpi_status_int", "target_risco_sla", "duracao_horas", "encerrado_at"]
    assert_same(out.select(*cols), duck, Q.INCIDENT_FACT_UPSERT_SQL)
    again = jobs.incident_fact_upsert(spark, raw, path)
    assert again.count() == out.count()


def test_upsert_rejects_repeated_source_keys(spark):
    df = spark.createDataFrame([("k1", 1), ("k1", 2)], "k string, v int")
    with pytest.raises(sinks.DuplicateKeyError):
        sinks.upsert_table(spark, df, _fresh("dup"), ["k"])


def test_band_seed_twice_changes_nothing(spark, sf_dir, duck):
    bands = read_table(spark, sf_dir, "metas_sla_anual")
    path = _fresh("bands")
    first = jobs.seed_band_table(spark, bands, path)
    second = jobs.seed_band_table(spark, bands, path)
    assert_same(second, duck, Q.BAND_TABLE_SEED_SQL)
    assert first.count() == second.count() == 24


def test_silver_job_replaces_and_reads_back(spark, sf_dir):
    raw = read_incidentes(spark, sf_dir)
    path = os.path.join(_fresh("silver"), "silver")
    first_rows = jobs.load_silver_table(spark, raw, path).count()
    assert jobs.load_silver_table(spark, raw, path).count() == first_rows


def test_product_forecast_fails_clearly_without_upstream(spark, sf_dir):
    raw = read_incidentes(spark, sf_dir)
    with pytest.raises(jobs.MissingUpstreamError):
        jobs.run_product_forecast(spark, raw, os.path.join(_fresh("none"), "missing"), os.path.join(_fresh("p"), "out"))


def test_product_forecast_matches_sql(spark, sf_dir, duck):
    assert_same(Q.product_forecast(spark, sf_dir), duck, Q.PRODUCT_FORECAST_SQL)


def test_total_forecast_job_laws(spark, sf_dir):
    out = jobs.run_total_volume_forecast(spark, read_incidentes(spark, sf_dir), _fresh("fc"))
    rows = out["forecast"].orderBy("h").collect()
    assert [r.h for r in rows] == list(range(1, 8))
    last = Q.load_series(spark, sf_dir).filter("serie = 'total'").agg(F.max("ds")).first()[0]
    assert all(r.origem == last for r in rows)
    assert all(0 <= r.lo <= r.yhat <= r.hi for r in rows)
    assert {r.corte for r in out["accuracy"].select("corte").distinct().collect()} == {"geral", "h", "dow"}
    assert out["verdict"].count() == 1


def test_team_forecast_covers_every_team(spark, sf_dir):
    out = Q.team_forecast(spark, sf_dir)
    teams = Q.team_viability(spark, sf_dir).select("grupo_designado").distinct().count()
    assert out.select("grupo_designado").distinct().count() == teams
    assert out.count() == teams * 7
    assert out.filter(F.col("yhat") < 0).count() == 0
