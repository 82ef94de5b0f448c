"""Backlog, failures, incident families, service report and daily refresh, by SQL, brute force and their laws."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tixflow.functions.graph import connected_components
from tixflow.operators import clustering, failures, report, sinks
from tixflow.operators.silver import silver_full
from tixflow.plans import jobs
from tixflow.plans import operations as O
from tixflow.sources.tables import read_incidentes

CASES = [
    ("incident_families", O.incident_families, O.INCIDENT_FAMILIES_SQL),
    ("open_backlog", O.open_backlog, O.OPEN_BACKLOG_SQL),
    ("config_item_failures", O.config_item_failures, O.CONFIG_ITEM_FAILURES_SQL),
    ("warehouse_service_report", O.warehouse_service_report, O.WAREHOUSE_SERVICE_REPORT_SQL),
    ("daily_refresh", O.daily_refresh, O.DAILY_REFRESH_SQL),
    ("ticket_feature_mart", O.ticket_feature_mart, O.TICKET_FEATURE_MART_SQL),
    ("risk_model_registry", O.risk_model_registry, O.RISK_MODEL_REGISTRY_SQL),
]


def test_recommendations_match_sql_and_name_their_target(spark, sf_dir, duck):
    found = O.alert_recommendations(spark, sf_dir)
    assert_same(found.drop("texto"), duck, O.ALERT_RECOMMENDATIONS_SQL)
    assert found.filter(~F.contains("texto", "alvo")).isEmpty()


def test_clusters_do_not_depend_on_the_order_of_rows(spark, small_dir):
    silver = silver_full(read_incidentes(spark, small_dir))
    layouts = (silver.repartition(3, "aberto"), silver.orderBy(F.desc("duracao_min")))
    a, b = ({r.numero: r.cluster_id for r in clustering.fit_clusters(rows)[0].select("numero", "cluster_id").collect()} for rows in layouts)
    assert a == b and len(a) == silver.count()


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, sf_dir, duck, name, fn, sql):
    assert_same(fn(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name, fn, sql):
    assert_same(fn(spark, odd_dir), duck_odd, sql)


def test_components_match_union_find(spark):
    rng = random.Random(8)
    edges = [(f"chain{i:03}", f"chain{i + 1:03}") for i in range(150)] + [(f"ring{i}", f"ring{(i + 1) % 9}") for i in range(9)]
    edges += [(f"r{rng.randrange(300)}", f"r{rng.randrange(300)}") for _ in range(200)] + [("self", "self"), ("ring1", "ring2")]
    edges += [(f"child{i}", "hub") for i in range(100_000)]
    root: dict[str, str] = {}

    def find(node: str) -> str:
        while root.setdefault(node, node) != node:
            root[node] = root[root[node]]
            node = root[node]
        return node

    for a, b in edges:
        if a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    found = connected_components(spark.createDataFrame(edges, "a string, b string")).collect()
    assert len(found) == len(root) and {r.node: r.component for r in found} == {node: find(node) for node in root}


def test_teams_add_up_to_the_total_backlog(spark, sf_dir):
    rows = O.open_backlog(spark, sf_dir).groupBy("ds", (F.col("serie") == "total").alias("total")).agg(
        *(F.sum(c).alias(c) for c in ("abertos", "em_aberto", "vencidos")))
    assert rows.groupBy("ds", "abertos", "em_aberto", "vencidos").count().filter("count <> 2").isEmpty()
    assert rows.filter("vencidos > em_aberto").isEmpty()


def test_bursts_change_neither_gap_nor_due_date(spark):
    days = [dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 5), dt.datetime(2025, 3, 20)]
    once = spark.createDataFrame([("disk", d) for d in days] + [("fan", days[0])], "item_configuracao string, aberto timestamp_ntz")
    burst = once.union(spark.createDataFrame([("disk", days[1] + dt.timedelta(minutes=i)) for i in range(500)], once.schema))
    for tickets, n in ((once, 3), (burst, 503)):
        found = {r.item_configuracao: r for r in failures.config_item_failures(tickets).collect()}
        disk = found["disk"]
        assert (disk.chamados, disk.dias_com_falha, disk.intervalo_mediano, disk.proxima_falha) == (n, 3, 9.5, dt.date(2025, 3, 30))
        assert found["fan"].intervalo_mediano is None and found["fan"].proxima_falha is None


def test_changes_between_two_states(spark):
    shape = "k string, v int, w string"
    before = spark.createDataFrame([("same", None, "x"), ("gone", 1, "x"), ("new value", 1, "x"), ("moved null", None, "1"), (None, 1, None)], shape)
    after = spark.createDataFrame([("same", None, "y"), ("new", 1, "x"), ("new value", 2, "x"), ("moved null", 1, None), (None, 1, None)], shape)
    assert tuple(sinks.table_changes(before, after, ["k"], ("w",)).first()) == (5, 1, 2, 2, 1)
    assert tuple(sinks.table_changes(before, after, ["k"]).first()) == (5, 1, 3, 1, 1)


def test_repeated_refresh_changes_nothing(spark, small_dir, tmp_path):
    raw = read_incidentes(spark, small_dir)
    first, second = (jobs.refresh(spark, raw, str(tmp_path)) for _ in range(2))
    assert jobs.refresh_changes(first, second).filter("novas + alteradas + removidas > 0 or linhas = 0").isEmpty()
