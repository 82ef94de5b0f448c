"""Rolling-origin backtests of daily forecasts and their accuracy tables.

Every origin T of a series is one row of the series itself: the baselines are framed windows ending at
T, the actuals are ``lead`` values and the seven horizons come from exploding a fixed 7-element array.
No history is copied per origin, so the cost is O(series x days x 7) whatever the ticket volume.

The trend-plus-weekday model (``trend.py``) is fitted at every origin over the expanding history that starts
at the regime start, and is measured on the same rows as the baselines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tixflow.operators.trend import HORIZON, trend_forecasts

Z80 = 1.2815515655  # two-sided 80 % normal quantile
BASELINE_MODELS = ["naive", "sazonal7", "ma7", "ma28", "mediana_dow", "ensemble"]
MODEL_NAME = "modelo"


def _w(partition="serie") -> Window:
    return Window.partitionBy(partition).orderBy("ds")


def _median_of(values: list[Column]) -> Column:
    arr = F.array_sort(F.filter(F.array(*values), lambda x: x.isNotNull()))
    n = F.size(arr)
    odd = F.get(arr, ((n - 1) / 2).cast("int"))
    even = (F.get(arr, (n / 2 - 1).cast("int")) + F.get(arr, (n / 2).cast("int"))) / 2
    return F.when(n == 0, F.lit(None)).when(n % 2 == 1, odd).otherwise(even)


def first_origins(series: DataFrame, regime: DataFrame, after_regime: int = 45, after_start: int = 90) -> DataFrame:
    """(serie, primeira_origem, ultima_origem): regime start + 45 days, or first day + 90, to last day - 7."""
    span = series.groupBy("serie").agg(F.min("ds").alias("_first"), F.max("ds").alias("_last"))
    x = span.join(regime.select("serie", "inicio_regime"), "serie", "left")
    first = F.coalesce(F.date_add("inicio_regime", after_regime), F.date_add("_first", after_start))
    return x.select("serie", first.alias("primeira_origem"), F.date_sub("_last", HORIZON).alias("ultima_origem"),
                    "inicio_regime", F.col("_first").alias("inicio_serie"))


def baseline_backtest(series: DataFrame, regime: DataFrame) -> DataFrame:
    """One row per (serie, origem, modelo, h) for the six baselines."""
    w = _w()
    s = series.select("serie", "ds", F.col("y").cast("double").alias("y"))
    s = s.withColumns({
        "_hist": F.collect_list("y").over(w.rowsBetween(-27, 0)),
        "ma7": F.avg("y").over(w.rowsBetween(-6, 0)),
        "ma28": F.avg("y").over(w.rowsBetween(-27, 0)),
        "_d7": F.abs(F.col("y") - F.lag("y", 7).over(w)),
        "_fut": F.array(*[F.lead("y", h).over(w) for h in range(1, HORIZON + 1)]),
    })
    s = s.withColumn("mase_den", F.avg("_d7").over(w.rowsBetween(-82, 0)))
    o = s.join(first_origins(series, regime), "serie")
    o = o.filter((F.col("ds") >= F.col("primeira_origem")) & (F.col("ds") <= F.col("ultima_origem")))
    o = o.select("serie", F.col("ds").alias("origem"), "y", "ma7", "ma28", "mase_den", "_hist",
                 F.posexplode("_fut").alias("_pos", "_actual"))
    h = F.col("_pos") + 1
    size = F.size("_hist")

    def back(j: Column) -> Column:
        """y(T - j) from the frame of the last 28 values (null outside the series)."""
        return F.get(F.col("_hist"), size - 1 - j)

    preds = F.array(
        F.struct(F.lit("naive").alias("modelo"), F.col("y").alias("yhat")),
        F.struct(F.lit("sazonal7").alias("modelo"), back(F.lit(7) - h).alias("yhat")),
        F.struct(F.lit("ma7").alias("modelo"), F.col("ma7").alias("yhat")),
        F.struct(F.lit("ma28").alias("modelo"), F.col("ma28").alias("yhat")),
        F.struct(F.lit("mediana_dow").alias("modelo"),
                 _median_of([back(F.lit(7 * k) - h) for k in range(1, 5)]).alias("yhat")),
        F.struct(F.lit("ensemble").alias("modelo"), ((F.col("ma7") + F.col("ma28")) / 2).alias("yhat")),
    )
    o = o.select("serie", "origem", h.alias("h"), F.date_add("origem", h).alias("ds"),
                 F.col("_actual").alias("y"), "mase_den", F.explode(preds).alias("_p"))
    return o.select("serie", "origem", F.col("_p.modelo").alias("modelo"), "h", "ds",
                    F.weekday("ds").alias("dow"), "y", F.col("_p.yhat").alias("yhat"),
                    (F.col("_p.yhat") - F.col("y")).alias("erro"), "mase_den")


def model_forecasts(series: DataFrame, regime: DataFrame, excluded_days: DataFrame | None = None, min_rows: int = 30) -> DataFrame:
    """Forecasts of the trend + weekday model from every day of every series, fitted from its regime start."""
    starts = first_origins(series, regime).select("serie", F.coalesce("inicio_regime", "inicio_serie").alias("inicio"))
    return trend_forecasts(series, starts, min_rows, Z80, excluded_days)


def model_backtest(series: DataFrame, regime: DataFrame, excluded_days: DataFrame | None = None) -> DataFrame:
    """Backtest rows of the trend + weekday model at the same origins as the baselines."""
    fc = model_forecasts(series, regime, excluded_days)
    orig = first_origins(series, regime)
    fc = fc.join(orig, "serie").filter((F.col("origem") >= F.col("primeira_origem")) &
                                       (F.col("origem") <= F.col("ultima_origem")))
    actual = series.select("serie", "ds", F.col("y").cast("double").alias("y"))
    w = _w()
    den = (series.select("serie", "ds", F.col("y").cast("double").alias("y"))
           .withColumn("_d7", F.abs(F.col("y") - F.lag("y", 7).over(w)))
           .select("serie", F.col("ds").alias("origem"), F.avg("_d7").over(w.rowsBetween(-82, 0)).alias("mase_den")))
    x = fc.join(actual, ["serie", "ds"]).join(den, ["serie", "origem"])
    return x.select("serie", "origem", F.lit(MODEL_NAME).alias("modelo"), "h", "ds", F.weekday("ds").alias("dow"),
                    "y", "yhat", (F.col("yhat") - F.col("y")).alias("erro"), "mase_den", "lo", "hi")


def _metric_block() -> list[Column]:
    mae = F.avg(F.abs("erro"))
    return [
        F.count(F.lit(1)).alias("n"), mae.alias("mae"), F.sqrt(F.avg(F.col("erro") ** 2)).alias("rmse"),
        F.when(F.sum("y") != 0, F.lit(100.0) * F.sum(F.abs("erro")) / F.sum("y")).alias("wape"),
        F.avg("erro").alias("bias"),
        F.when(F.avg("mase_den") != 0, mae / F.avg("mase_den")).alias("mase"),
    ]


def backtest_accuracy(bt: DataFrame) -> DataFrame:
    """Accuracy overall, by horizon and by weekday per model in one grouping-sets aggregation."""
    g = bt.groupingSets([["modelo"], ["modelo", "h"], ["modelo", "dow"]], "modelo", "h", "dow").agg(
        *_metric_block(), F.grouping_id().alias("_gid"))
    corte = F.when(F.col("_gid") == 3, "geral").when(F.col("_gid") == 1, "h").otherwise("dow")
    valor = F.when(F.col("_gid") == 1, F.col("h")).when(F.col("_gid") == 2, F.col("dow"))
    return g.select("modelo", corte.alias("corte"), valor.cast("int").alias("valor"), "n", "mae", "rmse", "wape",
                    "bias", "mase")


def weekly_total_error(bt: DataFrame) -> DataFrame:
    per = bt.groupBy("modelo", "origem").agg(F.count(F.lit(1)).alias("_k"), F.sum("y").alias("Y"),
                                             F.sum("yhat").alias("Yhat")).filter(F.col("_k") == HORIZON)
    e = F.col("Yhat") - F.col("Y")
    return per.groupBy("modelo").agg(
        F.count(F.lit(1)).alias("n_origens"), F.avg(F.abs(e)).alias("mae_semana"),
        F.when(F.sum("Y") != 0, F.lit(100.0) * F.sum(F.abs(e)) / F.sum("Y")).alias("wape_semana"),
        F.avg(e).alias("bias_semana"))


def with_partition(bt: DataFrame, tuning_share: float = 0.55) -> DataFrame:
    """Tag rows 'tuning' when origem <= first + floor(share·(last - first)) days, else 'avaliacao'."""
    span = bt.groupBy("serie").agg(F.min("origem").alias("_o0"), F.max("origem").alias("_o1"))
    cut = F.date_add("_o0", F.floor(F.lit(tuning_share) * F.datediff("_o1", "_o0")).cast("int"))
    x = bt.join(span.select("serie", cut.alias("_cut")), "serie")
    return x.withColumn("periodo", F.when(F.col("origem") <= F.col("_cut"), "tuning").otherwise("avaliacao")).drop("_cut")


def interval_calibration(bt: DataFrame, model: str = "mediana_dow") -> DataFrame:
    """Empirical 80 % intervals per horizon from tuning errors, scored on evaluation origins."""
    x = with_partition(bt.filter(F.col("modelo") == model))
    q = (x.filter(F.col("periodo") == "tuning").groupBy("serie", "h")
         .agg(F.percentile("erro", 0.1).alias("q10"), F.percentile("erro", 0.9).alias("q90")))
    e = x.filter(F.col("periodo") == "avaliacao").join(q, ["serie", "h"])
    e = e.withColumn("lo", F.greatest(F.lit(0.0), F.col("yhat") - F.col("q90"))).withColumn(
        "hi", F.col("yhat") - F.col("q10"))
    d_lo = F.col("y") - F.col("lo")
    d_hi = F.col("y") - F.col("hi")
    return e.groupBy("serie", "h", "q10", "q90").agg(
        F.count(F.lit(1)).alias("n_aval"),
        (F.lit(100.0) * F.avg(((F.col("y") >= F.col("lo")) & (F.col("y") <= F.col("hi"))).cast("double"))).alias("cobertura"),
        F.avg(F.col("hi") - F.col("lo")).alias("largura"),
        F.avg(F.greatest(F.lit(0.1) * d_lo, F.lit(-0.9) * d_lo)).alias("pinball_10"),
        F.avg(F.greatest(F.lit(0.9) * d_hi, F.lit(-0.1) * d_hi)).alias("pinball_90"))


def forecast_verdict(baselines: DataFrame, model_bt: DataFrame, margin_pct: float = 5.0) -> DataFrame:
    """Model against the best baseline on evaluation origins: SUPERA / EMPATA / PERDE PARA."""
    allbt = with_partition(baselines).filter(F.col("periodo") == "avaliacao")
    cut = with_partition(baselines).groupBy("serie").agg(F.max(F.when(F.col("periodo") == "tuning", F.col("origem"))).alias("_cut"))
    mb = model_bt.join(cut, "serie").filter(F.col("origem") > F.col("_cut"))
    base = allbt.groupBy("serie", "modelo").agg(F.avg(F.abs("erro")).alias("mae"))
    best = base.groupBy("serie").agg(F.min(F.struct("mae", "modelo")).alias("_b"))
    mm = mb.groupBy("serie").agg(F.avg(F.abs("erro")).alias("mae_modelo"))
    x = best.join(mm, "serie", "left")
    delta = F.lit(100.0) * (F.col("mae_modelo") - F.col("_b.mae")) / F.col("_b.mae")
    x = x.select("serie", F.col("_b.modelo").alias("melhor_baseline"), F.col("_b.mae").alias("mae_baseline"),
                 "mae_modelo", F.when(F.col("_b.mae") != 0, delta).alias("delta_pct"))
    verdict = (F.when(F.col("delta_pct") < -margin_pct, "SUPERA").when(F.col("delta_pct") > margin_pct, "PERDE PARA")
               .otherwise("EMPATA"))
    return x.withColumn("veredito", verdict)


def residual_diagnostics(model_bt: DataFrame, max_lag: int = 7) -> DataFrame:
    """Per horizon: error summary, interval coverage and residual autocorrelation at lags 1..max_lag."""
    w = Window.partitionBy("serie", "h").orderBy("origem")
    x = model_bt.withColumns({f"_l{k}": F.lag("erro", k).over(w) for k in range(1, max_lag + 1)})
    return x.groupBy("serie", "h").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs("erro")).alias("mae"), F.sqrt(F.avg(F.col("erro") ** 2)).alias("rmse"),
        F.avg("erro").alias("bias"), F.percentile("erro", 0.05).alias("p05"), F.percentile("erro", 0.5).alias("mediana"),
        F.percentile("erro", 0.95).alias("p95"),
        (F.lit(100.0) * F.avg(((F.col("y") >= F.col("lo")) & (F.col("y") <= F.col("hi"))).cast("double"))).alias("cobertura"),
        *[F.corr("erro", f"_l{k}").alias(f"acf_{k}") for k in range(1, max_lag + 1)])
