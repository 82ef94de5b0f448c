"""Evaluation tables of a risk score: ranking, calibration, thresholds and curves.

Ranking metrics are computed over distinct scores: one grouped aggregation per (stratum, score), then
running sums in score order with the distributed ``prefix_sums``. Threshold searches bucket every
score onto the fixed grid first (193 points), so the search is a suffix sum over grid points, never a
grid x tickets product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tixflow.functions.ordered import global_index, prefix_sums

GRID_START, GRID_STEP, GRID_POINTS = 0.02, 0.005, 193
COST_WEIGHTS = (1, 2, 3, 5, 10)
FIXED_BANDS = [(0.0, 0.1), (0.1, 0.2), (0.2, 0.3), (0.3, 0.5), (0.5, 0.7), (0.7, 0.9), (0.9, 1.0)]


def _strata(df: DataFrame, all_label: str) -> DataFrame:
    """Each row twice: in its priority stratum and in the all-rows stratum."""
    return df.withColumn("estrato", F.explode(F.array(F.col("prioridade_num").cast("string"), F.lit(all_label))))


def _score_groups(df: DataFrame) -> DataFrame:
    """(estrato, s, c, p): tickets and positives per distinct score and stratum."""
    return df.groupBy("estrato", "s").agg(F.count(F.lit(1)).alias("c"), F.sum("y").cast("long").alias("p"))


def ranking_metrics(df: DataFrame) -> DataFrame:
    """Per stratum: ROC-AUC by average ranks and average precision over distinct scores."""
    g = _score_groups(df)
    asc = prefix_sums(g, ["s"], ["c"], group_cols=["estrato"], suffix="_asc")
    # average rank of a tie group = rows below + (c + 1) / 2
    asc = asc.withColumn("_rank_sum", F.col("p") * (F.col("c_asc") - F.col("c") + (F.col("c") + 1) / 2.0))
    desc = prefix_sums(g.withColumn("_neg_s", -F.col("s")), ["_neg_s"], ["c", "p"], group_cols=["estrato"], suffix="_desc")
    ap_terms = desc.select("estrato", (F.col("p") * F.col("p_desc") / F.col("c_desc")).alias("_ap"))
    r = asc.groupBy("estrato").agg(F.sum("_rank_sum").alias("_rs"), F.sum("p").alias("n1"), F.sum("c").alias("n"))
    ap = ap_terms.groupBy("estrato").agg(F.sum("_ap").alias("_ap_sum"))
    x = r.join(ap, "estrato").withColumn("n0", F.col("n") - F.col("n1"))
    auc = F.when((F.col("n1") > 0) & (F.col("n0") > 0),
                 (F.col("_rs") - F.col("n1") * (F.col("n1") + 1) / 2.0) / (F.col("n0") * F.col("n1")))
    return x.select("estrato", auc.alias("roc_auc"),
                    F.when(F.col("n1") > 0, F.col("_ap_sum") / F.col("n1")).alias("average_precision"))


def _confusion(df: DataFrame, threshold: float, by: list[str]) -> DataFrame:
    pred = F.col("s") >= F.lit(threshold)
    pos = F.col("y") == 1
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg("y").alias("base_rate"),
        F.count(F.when(pred & pos, 1)).alias("tp"), F.count(F.when(pred & ~pos, 1)).alias("fp"),
        F.count(F.when(~pred & ~pos, 1)).alias("tn"), F.count(F.when(~pred & pos, 1)).alias("fn"),
        F.avg((F.col("s") - F.col("y")) ** 2).alias("brier"),
        (-F.avg(F.col("y") * F.log(F.least(F.greatest("s", F.lit(1e-6)), F.lit(1 - 1e-6)))
                + (1 - F.col("y")) * F.log(1 - F.least(F.greatest("s", F.lit(1e-6)), F.lit(1 - 1e-6))))).alias("log_loss"))


def _threshold_metrics() -> dict[str, Column]:
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    precision = F.when(tp + fp > 0, tp / (tp + fp))
    recall = F.when(tp + fn > 0, tp / (tp + fn))
    f1 = F.when(2 * tp + fp + fn > 0, 2 * tp / (2 * tp + fp + fn)).otherwise(F.lit(0.0))
    den = F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    mcc = F.when(den > 0, (tp * tn - fp * fn) / den).otherwise(F.lit(0.0))
    return {"precision": precision, "recall": recall, "f1": f1, "mcc": mcc}


METRIC_ORDER = ["roc_auc", "average_precision", "brier", "log_loss", "precision", "recall", "f1", "mcc",
                "base_rate", "tp", "fp", "tn", "fn"]


def classifier_evaluation(test: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row per metric of the score on the given rows."""
    d = test.withColumn("estrato", F.lit("todas"))
    conf = _confusion(d, threshold, ["estrato"]).withColumns(_threshold_metrics())
    x = conf.join(ranking_metrics(d), "estrato")
    pairs = ", ".join(f"'{m}', CAST({m} AS DOUBLE)" for m in METRIC_ORDER)
    return x.select(F.expr(f"stack({len(METRIC_ORDER)}, {pairs}) AS (metrica, valor)"))


def metrics_by_priority(test: DataFrame, threshold: float = 0.5) -> DataFrame:
    d = _strata(test, "todas")
    conf = _confusion(d, threshold, ["estrato"]).withColumns(_threshold_metrics())
    x = conf.join(ranking_metrics(d), "estrato")
    lift = F.when((F.col("base_rate") > 0) & (F.col("precision") > 0), F.col("precision") / F.col("base_rate"))
    return x.select("estrato", "n", "base_rate", "roc_auc", "average_precision", "precision", "recall", "f1",
                    lift.alias("lift"))


def reliability_tables(test: DataFrame) -> DataFrame:
    s = F.col("s")
    band = None
    for i, (lo, hi) in enumerate(FIXED_BANDS):
        cond = (s >= lo) & (s <= hi) if i == 0 else (s > lo) & (s <= hi)
        band = F.when(cond, F.lit(i)) if band is None else band.when(cond, F.lit(i))
    bands = F.array(*[F.struct(F.lit(lo).alias("lo"), F.lit(hi).alias("hi")) for lo, hi in FIXED_BANDS])
    fixed = (test.withColumn("_b", band).filter(F.col("_b").isNotNull()).groupBy("_b")
             .agg(F.count(F.lit(1)).alias("n"), F.avg("s").alias("media_prevista"), F.avg("y").alias("taxa_observada"))
             .select(F.lit("faixas").alias("tipo"), F.get(bands, F.col("_b"))["lo"].alias("limite_inferior"),
                     F.get(bands, F.col("_b"))["hi"].alias("limite_superior"), "n", "media_prevista", "taxa_observada"))
    dec = F.floor(s * 10)
    deciles = (test.filter((s >= 0) & (s < 1)).groupBy(dec.alias("_d"))
               .agg(F.count(F.lit(1)).alias("n"), F.avg("s").alias("media_prevista"), F.avg("y").alias("taxa_observada"))
               .select(F.lit("decis").alias("tipo"), (F.col("_d") / 10.0).alias("limite_inferior"),
                       ((F.col("_d") + 1) / 10.0).alias("limite_superior"), "n", "media_prevista", "taxa_observada"))
    return fixed.unionByName(deciles)


def grid_point(i: Column) -> Column:
    return F.lit(GRID_START) + F.lit(GRID_STEP) * i


def grid_counts(valid: DataFrame, all_label: str = "global") -> DataFrame:
    """Per (stratum, grid index i): TP and FP when predicting 1 for s >= grid point i, plus P and N."""
    d = _strata(valid, all_label)
    k0 = F.floor((F.col("s") - GRID_START) / GRID_STEP).cast("int")
    d = d.withColumn("_k0", k0)
    # highest grid index whose point is <= s (exact, re-checked against the grid value itself)
    k = (F.col("_k0") + F.when(F.col("s") >= grid_point(F.col("_k0") + 1), 1).otherwise(0)
         - F.when(F.col("s") < grid_point(F.col("_k0")), 1).otherwise(0))
    d = d.withColumn("_k", F.least(F.greatest(k, F.lit(-1)), F.lit(GRID_POINTS - 1)))
    per_k = d.groupBy("estrato", "_k").agg(F.sum("y").cast("long").alias("_pos"),
                                          F.sum(1 - F.col("y")).cast("long").alias("_neg"))
    totals = per_k.groupBy("estrato").agg(F.sum("_pos").alias("P"), F.sum("_neg").alias("N"))
    grid = totals.select("estrato", "P", "N", F.explode(F.sequence(F.lit(0), F.lit(GRID_POINTS - 1))).alias("i"))
    # suffix sums over at most 194 buckets per stratum (bounded by the grid, not by tickets)
    w = Window.partitionBy("estrato").orderBy(F.col("_k").desc()).rowsBetween(Window.unboundedPreceding, 0)
    suf = per_k.select("estrato", "_k", F.sum("_pos").over(w).alias("tp"), F.sum("_neg").over(w).alias("fp"))
    x = grid.join(suf.withColumnRenamed("_k", "i"), ["estrato", "i"], "left")
    wi = Window.partitionBy("estrato").orderBy(F.col("i").desc()).rowsBetween(Window.unboundedPreceding, 0)
    x = x.withColumn("tp", F.last("tp", ignorenulls=True).over(wi)).withColumn("fp", F.last("fp", ignorenulls=True).over(wi))
    x = x.fillna(0, ["tp", "fp"])
    return x.select("estrato", "i", F.round(grid_point(F.col("i")), 6).alias("threshold"), "tp", "fp",
                    (F.col("P") - F.col("tp")).alias("fn"), (F.col("N") - F.col("fp")).alias("tn"),
                    (F.col("P") + F.col("N")).alias("n"))


def f1_threshold_search(valid: DataFrame) -> DataFrame:
    g = grid_counts(valid)
    tp, fp, fn = (F.col(c).cast("double") for c in ("tp", "fp", "fn"))
    g = g.withColumn("f1", F.when(2 * tp + fp + fn > 0, 2 * tp / (2 * tp + fp + fn)).otherwise(F.lit(0.0)))
    best = g.groupBy("estrato").agg(F.min(F.struct((-F.col("f1")).alias("nf1"), "threshold", "n")).alias("_b"))
    return best.select("estrato", F.col("_b.threshold").alias("threshold"), (-F.col("_b.nf1")).alias("f1"),
                       F.col("_b.n").alias("n"))


def cost_policy_thresholds(valid: DataFrame, weights=COST_WEIGHTS) -> DataFrame:
    g = grid_counts(valid).withColumn("k", F.explode(F.array(*[F.lit(k) for k in weights])))
    g = g.withColumn("custo", (F.col("fp") + F.col("k") * F.col("fn")).cast("double"))
    best = g.groupBy("k", "estrato").agg(F.min(F.struct("custo", "threshold", "fp", "fn")).alias("_b"))
    return best.select("k", "estrato", F.col("_b.threshold").alias("threshold"), F.col("_b.custo").alias("custo"),
                       F.col("_b.fp").alias("fp"), F.col("_b.fn").alias("fn"))


def roc_pr_curves(test: DataFrame) -> DataFrame:
    g = _score_groups(_strata(test, "global")).withColumn("_neg_s", -F.col("s"))
    acc = prefix_sums(g, ["_neg_s"], ["c", "p"], group_cols=["estrato"], suffix="_acc")
    tot = g.groupBy("estrato").agg(F.sum("p").alias("_pt"), (F.sum("c") - F.sum("p")).alias("_nt"))
    x = acc.join(tot, "estrato").filter((F.col("_pt") > 0) & (F.col("_nt") > 0))
    tp = F.col("p_acc").cast("double")
    fp = (F.col("c_acc") - F.col("p_acc")).cast("double")
    return x.select("estrato", F.col("s").alias("corte"), (tp / F.col("_pt")).alias("tpr"), (fp / F.col("_nt")).alias("fpr"),
                    (tp / (tp + fp)).alias("precision"), (tp / F.col("_pt")).alias("recall"))


def gains_curve(test: DataFrame) -> DataFrame:
    d = test.select("numero", "s", F.col("y").cast("long").alias("y")).withColumn("_neg_s", -F.col("s"))
    idx = global_index(d, ["_neg_s", "numero"], name="_r0")
    acc = prefix_sums(idx, ["_r0"], ["y"], suffix="_acc")
    n = d.select(F.count(F.lit(1))).scalar()
    pos = d.select(F.sum("y")).scalar()
    return acc.select("numero", (F.col("_r0") + 1).alias("r"), (F.lit(100.0) * (F.col("_r0") + 1) / n).alias("pct_revisados"),
                      F.when(pos > 0, F.lit(100.0) * F.col("y_acc") / pos).alias("pct_capturados"))


def isotonic_calibration(valid: DataFrame, test: DataFrame) -> DataFrame:
    """Isotonic fit of y on s per priority (global fallback) on validation rows, applied to test rows.

    Spark ML's isotonic regression pools equal scores, fits by pool-adjacent-violators in parallel
    and predicts by linear interpolation clamped at the ends.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import IsotonicRegression

    asm = VectorAssembler(inputCols=["s"], outputCol="_f")
    fitter = IsotonicRegression(featuresCol="_f", labelCol="_yd", predictionCol="_pred", isotonic=True)
    v = asm.transform(valid.withColumn("_yd", F.col("y").cast("double")))
    t = asm.transform(test)
    prios = [r[0] for r in v.select("prioridade_num").distinct().collect()]  # a handful of priority values
    parts = []
    for p in prios:
        model = fitter.fit(v.filter(F.col("prioridade_num") == p))
        parts.append(model.transform(t.filter(F.col("prioridade_num") == p)).withColumn("calibrador", F.lit(str(p))))
    glob = fitter.fit(v)
    rest = t.filter(~F.col("prioridade_num").isin(*prios)) if prios else t
    parts.append(glob.transform(rest).withColumn("calibrador", F.lit("global")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("numero", "s", F.least(F.greatest("_pred", F.lit(0.0)), F.lit(1.0)).alias("s_calibrado"), "calibrador")
