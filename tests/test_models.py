"""Fitted and closed-form models against brute force, and their laws."""

import numpy as np
from pyspark.sql import functions as F

from tixflow.operators import backtest as bt_ops
from tixflow.operators import evaluation as eval_ops
from tixflow.operators import risk as risk_ops
from tixflow.operators import riskmodel as rm_ops
from tixflow.operators import series as series_ops
from tixflow.operators import trend
from tixflow.plans import queries as Q


def test_trend_follows_a_bend_and_never_looks_ahead():
    # made-up series: level, then a steep rise, with a weekly pattern
    days = np.arange(240)
    y = 50 + np.maximum(days - 120, 0) * 1.5 + 8 * (days % 7 == 2)
    used = np.ones(240, dtype=bool)
    found, deviation = trend.rolling_forecasts(y, used, days % 7)
    ahead = y[-1] + 1.5 * np.arange(1, 8)
    pattern = 8 * ((239 + np.arange(1, 8)) % 7 == 2) - 8 * (239 % 7 == 2)
    assert np.abs(found[-1] - ahead - pattern).max() < 3
    slope, level = np.polyfit(days, y, 1)
    assert np.abs(level + slope * (239 + np.arange(1, 8)) - ahead).min() > 20  # one straight line misses it
    changed = y.copy()
    changed[150:] = 0
    again, _ = trend.rolling_forecasts(changed, used, days % 7)
    assert np.array_equal(again[:150], found[:150]) and (deviation >= 0).all()
    used[60:63] = False
    changed = np.where(used, y, 9000)
    assert np.abs(trend.rolling_forecasts(changed, used, days % 7)[0][-1] - found[-1]).max() < 1


def test_model_is_reported_on_the_rows_of_the_baselines(spark, sf_dir):
    total = Q.total_series(spark, sf_dir)
    regime = series_ops.regime_start(total)
    model, naive = bt_ops.model_backtest(total, regime), bt_ops.baseline_backtest(total, regime).filter("modelo = 'naive'")
    keys = ["origem", "h", "ds", "y", "mase_den"]
    assert model.select(keys).exceptAll(naive.select(keys)).isEmpty() and model.count() == naive.count() > 0
    assert model.filter("lo > yhat or yhat > hi or lo < 0").isEmpty()


def test_isotonic_calibration_is_monotone_and_bounded(spark, sf_dir):
    out = Q.isotonic_calibration(spark, sf_dir)
    pdf = out.toPandas()
    assert pdf.s_calibrado.between(0, 1).all()
    for _, g in pdf.groupby("calibrador"):
        g = g.sort_values("s")
        assert (np.diff(g.s_calibrado.to_numpy()) >= -1e-12).all()


def test_isotonic_matches_pool_adjacent_violators(spark):
    # made-up validation scores and labels
    rng = np.random.default_rng(3)
    s = np.round(rng.random(400), 2)
    y = (rng.random(400) < s).astype(int)
    valid = spark.createDataFrame([(f"v{i}", 2, float(a), int(b)) for i, (a, b) in enumerate(zip(s, y))],
                                  "numero string, prioridade_num int, s double, y int")
    test = spark.createDataFrame([(f"t{i}", 2, float(v)) for i, v in enumerate(np.linspace(0, 1, 21))],
                                 "numero string, prioridade_num int, s double")
    got = {r.numero: r.s_calibrado for r in eval_ops.isotonic_calibration(valid, test).collect()}
    xs = np.unique(s)
    ys = np.array([y[s == x].mean() for x in xs])
    ws = np.array([(s == x).sum() for x in xs], dtype=float)
    blocks = [[ys[i], ws[i], xs[i], xs[i]] for i in range(len(xs))]
    merged = []
    for blk in blocks:
        merged.append(blk)
        while len(merged) > 1 and merged[-2][0] > merged[-1][0]:
            b2, b1 = merged.pop(), merged.pop()
            w = b1[1] + b2[1]
            merged.append([(b1[0] * b1[1] + b2[0] * b2[1]) / w, w, b1[2], b2[3]])
    px, py = [], []
    for val, _, lo, hi in merged:
        px += [lo, hi] if hi > lo else [lo]
        py += [val, val] if hi > lo else [val]
    for i, v in enumerate(np.linspace(0, 1, 21)):
        assert abs(got[f"t{i}"] - np.interp(v, px, py)) < 1e-9


def test_contributions_add_up_to_the_score_that_is_used(spark, small_dir):
    ctx = Q.risk_context(spark, small_dir)
    contrib, base = rm_ops.attributions(ctx.model, ctx.frame)
    sums = contrib.groupBy("numero").agg(F.sum("contribuicao").alias("c"), F.countDistinct("feature").alias("n"))
    found = sums.join(ctx.scored, "numero").select("c", "n", "margem", "s").toPandas()
    assert len(found) == ctx.frame.count() and (found.n == len(rm_ops.FEATURES)).all()
    assert np.allclose(found.c + base, found.margem) and np.allclose(np.log(found.s / (1 - found.s)), found.margem)


def test_causal_features_ignore_later_tickets(spark, sf_dir):
    pop = risk_ops.modelling_population(Q.load_silver(spark, sf_dir))
    full = risk_ops.causal_load_features(pop).select(*risk_ops.CAUSAL_COLUMNS, "t")
    cut = pop.select(F.max("t")).first()[0] // 2
    early = risk_ops.causal_load_features(pop.filter(F.col("t") <= cut)).select(*risk_ops.CAUSAL_COLUMNS)
    a = full.filter(F.col("t") <= cut).drop("t")
    assert a.exceptAll(early).count() == 0 and early.exceptAll(a).count() == 0


def test_clustering_laws(spark, sf_dir):
    silver = Q.load_silver(spark, sf_dir)
    from tixflow.operators import clustering as clu
    named, _, _ = clu.fit_clusters(silver)
    again, _, _ = clu.fit_clusters(silver)
    a = {r.numero: r.cluster_id for r in named.select("numero", "cluster_id").collect()}
    assert len(a) == silver.count() and set(a.values()) == {"A", "B", "C", "D"}
    assert a == {r.numero: r.cluster_id for r in again.select("numero", "cluster_id").collect()}
    means = silver.join(named.select("numero", "cluster_id"), "numero").groupBy("cluster_id").agg(
        F.avg("duracao_horas").alias("m")).orderBy("cluster_id").collect()
    assert [r.m for r in means] == sorted([r.m for r in means], reverse=True)


def test_approximate_queries_stay_within_tolerance(spark, sf_dir):
    s = Q.load_silver(spark, sf_dir)
    exact = {r.grupo_designado: r.n for r in s.groupBy("grupo_designado").agg(
        F.countDistinct("item_configuracao").alias("n")).collect()}
    for r in Q.approx_ci_cardinality(spark, sf_dir).collect():
        assert abs(r.n_itens - exact[r.grupo_designado]) <= 0.05 * max(exact[r.grupo_designado], 1)
    groups = {}
    for r in s.select("grupo_designado", "duracao_horas").collect():
        groups.setdefault(r.grupo_designado, []).append(r.duracao_horas)
    for r in Q.approx_duration_quantiles(spark, sf_dir).collect():
        vals = sorted(groups[r.grupo_designado])
        n = len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i for i, x in enumerate(vals) if x == v]
            assert any(abs(i - q * n) <= 0.01 * n + 1 for i in ranks)


def test_metric_table_helpers(spark):
    m = spark.createDataFrame([("gbt", "teste", "roc_auc", 0.9), ("gbt", "teste", "brier", 0.1)],
                              "modelo string, particao string, metrica string, valor double")
    t = {r.metrica: (r.meta, r.atingiu_meta) for r in rm_ops.with_targets(m).collect()}
    assert t == {"roc_auc": (0.85, True), "brier": (None, None)}
    wide = rm_ops.metrics_wide(m).first()
    assert wide.roc_auc == 0.9 and wide.brier == 0.1
    thr = spark.createDataFrame([("global", 0.47), ("2", 0.45)], "estrato string, threshold double")
    assert rm_ops.thresholds_json(thr).first()[0] == '{"2":0.45,"global":0.47}'


def test_window_backtest_tests_a_fifth_each_up_to_the_newest_ticket(spark, small_dir):
    frame = Q.risk_context(spark, small_dir).frame
    n = frame.count()
    found = {r.janela: r for r in Q.temporal_window_backtest(spark, small_dir).collect()}
    ends = [(0.4, 0.5, 0.7), (0.5, 0.6, 0.8), (0.6, 0.7, 0.9), (0.7, 0.8, 1.0)]
    for i, (a, b, c) in enumerate(ends, start=1):
        row = found[f"janela_{i}"]
        assert (row.n_treino, row.n_teste) == (int(a * n), int(c * n) - int(b * n))
        assert 0 <= row.f1 <= 1
    last = rm_ops.window_spans(frame, n, rm_ops.WINDOWS[-1])[2]
    assert last.agg(F.max("t")).first()[0] == frame.agg(F.max("t")).first()[0]


def test_importance_and_dominant_factor_come_from_one_row_per_ticket(spark):
    # made-up contributions: zero but for two features of one concept and, in the second ticket, one of another
    def row(**parts):
        return [float(parts.get(name, 0)) for name in rm_ops.EXPLAINED]

    tickets = [("a", row(vol_dia=3, gap_grupo=-1)), ("b", row(vol_dia=-2, gap_grupo=-2, categoria=5))]
    explained = spark.createDataFrame([(numero, ["x"] * len(c), c) for numero, c in tickets],
                                      "numero string, valores array<string>, contribuicoes array<double>")
    names = {"vol_dia": "carga", "gap_grupo": "carga", "categoria": "classe"}
    concepts = spark.createDataFrame([(name, names.get(name, "resto")) for name in rm_ops.EXPLAINED], "feature string, conceito string")
    found = {r.conceito: (r.importancia, r["rank"]) for r in rm_ops.concept_importance(explained, concepts).collect()}
    assert found == {"carga": (3.0, 1), "classe": (2.5, 2), "resto": (0.0, 3)}
    scored = spark.createDataFrame([("a", 0.5, 1), ("b", 0.5, 0)], "numero string, s double, y int")
    assert {r.fator: (r.n, r.taxa_real) for r in rm_ops.high_risk_dominant_factor(scored, explained).collect()} == {"vol_dia": (1, 1.0), "categoria": (1, 0.0)}


def test_encoding_causes_does_not_move_tickets(spark, small_dir):
    from tixflow.operators import clustering as clu

    causes = clu.cause_columns(Q.load_silver(spark, small_dir, reused=True))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = clu.encode_causes(causes, causes)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("BroadcastHashJoin") == len(clu.FREQUENCY_COLUMNS) and "SortMergeJoin" not in plan
