"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB connection."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from tixflow.session import build_session

TABLES = ["incidentes", "metas_sla_anual", "perfis_cluster", "perfis_cluster_revisoes", "feriados",
          "conceitos_feature"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "tixflow-tests", shuffle_partitions=8,
                            extra_conf={"spark.driver.memory": "6g"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tixflow-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


def duck_for(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    con = duck_for(sf_dir)
    yield con
    con.close()


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    con = duck_for(odd_dir)
    yield con
    con.close()
