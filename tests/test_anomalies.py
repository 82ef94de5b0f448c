"""Anomaly scores and candidate reasons on made-up rows."""

from __future__ import annotations

import time

import numpy as np
from pyspark.sql import functions as F

from tixflow.operators import clustering, isolation, risk, riskmodel


def test_joint_outliers_are_found_that_no_column_shows(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=4000)
    rows = [(i, float(a), float(a + rng.normal() / 10), 1.0) for i, a in enumerate(x)] + [(4000 + i, 1.8 - i / 50, i / 50 - 1.8, 1.0) for i in range(8)]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double")
    found = isolation.score_anomalies(df, ["a", "b", "c"], "id").select("id", "a", "score_anomalia").toPandas().set_index("id")
    cut = found.score_anomalia.quantile(0.95)
    assert (found.loc[4000:, "a"].abs() < found.loc[:3999, "a"].abs().quantile(0.95)).all()
    assert (found.loc[4000:, "score_anomalia"] > cut).all() and found.score_anomalia.between(0, 1).all()
    again = isolation.score_anomalies(df.repartition(5), ["a", "b", "c"], "id").select("id", "score_anomalia").toPandas().set_index("id")
    assert np.allclose(found.score_anomalia.sort_index(), again.score_anomalia.sort_index())


def test_tables_without_any_split(spark):
    df = spark.createDataFrame([(1, 2.0), (2, 2.0), (3, None)], "id long, a double")
    assert {r.score_anomalia > 0 for r in isolation.score_anomalies(df.filter("id < 3"), ["a"], "id").collect()} == {True}
    assert isolation.score_anomalies(df, ["a"], "id").count() == 3
    assert isolation.score_anomalies(df.filter("id > 3"), ["a"], "id").count() == 0


def test_rows_walk_all_trees_together():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(20_000, 5))
    x[::7, 2] = np.nan
    trees = [isolation.grow_tree(rng.normal(size=(256, 5)), rng) for _ in range(50)]
    start = time.process_time()
    found = isolation.separating_splits(trees, x)
    assert time.process_time() - start < 5

    def walk(tree, row, at=0):
        while tree["column"][at] >= 0:
            at = tree["below"][at] + (not row[tree["column"][at]] < tree["split"][at])
        return tree["depth"][at]

    assert np.allclose(found[:100], [sum(walk(tree, row) for tree in trees) for row in x[:100]])


def test_reasons_are_counted_alike_by_lift_and_accumulation(spark):
    rng = np.random.default_rng(2)
    names = ["fora_horario_comercial", "abriu_fim_de_semana", "cat_ausente", "possui_pai", "flag_carga", "flag_taxa"]
    bits = rng.integers(0, 2, (400, 6))
    y = (rng.random(400) < 0.1 + 0.5 * bits[:, 2]).astype(int)
    rows = [(str(i), 2 + 2 * (i % 2), *map(int, b[:4]), *map(bool, b[4:]), int(v)) for i, (b, v) in enumerate(zip(bits, y))]
    frame = spark.createDataFrame(rows, "numero string, prioridade_num int, " + ", ".join(f"{n} int" for n in names[:4]) + ", flag_carga boolean, flag_taxa boolean, y int")
    prio = np.array([r[1] for r in rows])
    for r in riskmodel.reason_accumulation(frame).collect():
        mine = (bits.sum(axis=1) == r.n_motivos) & (prio == r.prioridade_num)
        assert r.n_incidentes == mine.sum() and abs(r.taxa_violacao - y[mine].mean()) < 1e-12
    lifts = riskmodel.reason_lift(frame)
    for r in lifts.filter("motivo = 'sem_categoria'").collect():
        mine = prio == r.prioridade_num
        assert abs(r.taxa_com - y[mine & (bits[:, 2] == 1)].mean()) < 1e-12 and r.lift > 1
    dominant = riskmodel.dominant_reason(frame, lifts)
    assert {(r.numero, r.n_motivos) for r in dominant.collect()} == {(str(i), n) for i, n in enumerate(bits.sum(axis=1))}
    assert dominant.filter(F.col("motivo_dominante") == "sem_categoria").count() == bits[:, 2].sum()
    assert "hashpartitioning(numero" not in dominant._jdf.queryExecution().toString()  # no ticket has to move


def test_running_rates_store_only_what_they_need(spark, monkeypatch):
    features = spark.range(40).selectExpr(
        "concat('INC', id) AS numero", "id AS t", "'treino' AS particao", "int(id % 3 = 0) AS y", "2 AS prioridade_num", "'Grupo01' AS grupo_designado",
        "id % 5 AS vol_dia_grupo", "repeat('x', 1000) AS texto")
    stored = []
    monkeypatch.setattr(risk, "cut_lineage", lambda df: stored.append(df.columns) or df)
    rates = risk.smoothed_team_rate(features).orderBy("t").collect()
    assert len(stored) == 1 and "texto" not in stored[0]
    assert np.allclose([r.taxa_time for r in rates], [(-(-t // 3) + 50 * 14 / 40) / (t + 50) for t in range(40)])


def test_clusters_are_read_from_a_stored_projection(spark):
    silver = spark.range(300).selectExpr(
        "concat('INC', id) AS numero", "int(1 + id % 4) AS prioridade_num", "concat('Grupo', id % 3) AS grupo_designado", "concat('c', id % 5) AS categoria_f",
        "concat('s', id % 7) AS subcategoria_f", "concat('p', id % 2) AS produto_f", "timestamp_ntz '2025-01-01 00:00:00' + make_interval(0, 0, 0, 0, id * 29) AS aberto",
        "id % 6 = 0 AS possui_pai", "id % 7 = 0 AS triagem_incompleta", "double(id % 50) AS duracao_horas", "double(id % 40) AS horas_ate_resolucao",
        "int(id % 10) AS score_risco_operacional", "true AS foi_resolvido", "id % 2 = 0 AS excedeu_tempo_esperado")
    named, _, train = clustering.fit_clusters(silver)
    assert named.count() == 300 and {r.cluster_id for r in named.select("cluster_id").distinct().collect()} == set("ABCD")
    assert all("UDF" not in rows._jdf.queryExecution().toString() for rows in (named, train))
