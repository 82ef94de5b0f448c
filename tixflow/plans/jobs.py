"""Whole jobs: they read the raw tables, write their outputs and verify what they wrote.

Output folders are passed in by the caller. Replace-mode tables are overwritten, forecast tables are
replaced one origin at a time (dynamic partition overwrite), and warehouse tables are keyed upserts
into versioned folders (see ``tixflow.operators.sinks``).
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tixflow.functions import rules as R
from tixflow.operators import backtest as bt_ops
from tixflow.operators import forecast as fc_ops
from tixflow.operators import kpi as kpi_ops
from tixflow.operators import marts, quality, recurrence, riskmodel, series as series_ops, sinks, silver as silver_ops, warehouse
from tixflow.session import cut_lineage
from tixflow.sources.tables import read_incidentes, read_table


class MissingUpstreamError(RuntimeError):
    """An upstream table has no rows for the origin a job needs."""


# ---------------------------------------------------------------- silver and warehouse

def load_silver_table(spark: SparkSession, raw: DataFrame, out_path: str, min_date: str = silver_ops.DEFAULT_MIN_DATE) -> DataFrame:
    """Replace the silver table and check the written copy (row count and columns)."""
    s = silver_ops.silver_tickets(raw, min_date)
    sinks.replace_table(s, out_path)
    written = spark.read.parquet(out_path)
    sinks.verify_written(written, s.count(), silver_ops.SILVER_COLUMNS)
    return written


def load_notebook_silver(spark: SparkSession, raw: DataFrame, out_path: str) -> DataFrame:
    s = silver_ops.silver_notebook_rules(raw)
    sinks.replace_table(s, out_path)
    written = spark.read.parquet(out_path)
    missing = [c for c in silver_ops.NOTEBOOK_COLUMNS if c not in written.columns]
    if missing:
        raise AssertionError(f"notebook silver lacks columns {missing}")
    return written


def load_warehouse(spark: SparkSession, raw: DataFrame, warehouse_dir: str) -> DataFrame:
    """Silver tickets, stored once, -> six dimensions -> fact, which is returned as read back."""
    silver = sinks.store_version(spark, silver_ops.silver_full(raw), os.path.join(warehouse_dir, "silver"))
    return upsert_star(spark, silver, warehouse_dir)["fct_incidentes"]


def upsert_star(spark: SparkSession, silver: DataFrame, warehouse_dir: str) -> dict[str, DataFrame]:
    """Upsert the dimensions and then the fact by their keys, and return the stored tables by name.

    Fails when a fact key has no row in its dimension.
    """
    stored = {}
    for name, build, keys, _ in warehouse.DIMENSIONS:
        stored[name] = sinks.upsert_table(spark, build(silver), os.path.join(warehouse_dir, name), keys)
    fact = sinks.upsert_table(spark, warehouse.fct_incidentes(silver), os.path.join(warehouse_dir, "fct_incidentes"), ["incident_sk"])
    orphans = warehouse.orphan_counts(fact, stored).filter(F.col("valor") > 0).collect()  # at most six rows
    if orphans:
        raise AssertionError(f"fact keys without dimension rows: {[(r.checagem, r.valor) for r in orphans]}")
    return {**stored, "fct_incidentes": fact}


def refresh(spark: SparkSession, raw: DataFrame, folder: str) -> dict[str, DataFrame]:
    """The daily run: replace silver, upsert the star schema, replace the daily mart, and check the stored keys.

    Every state stays readable as a version of its own. Returns the stored tables by name; a repeated run on the same
    extracts stores the same rows again.
    """
    silver = sinks.store_version(spark, silver_ops.silver_full(raw), os.path.join(folder, "silver"))
    stored = upsert_star(spark, silver, folder)
    stored["silver"] = silver.select(*silver_ops.SILVER_COLUMNS)
    stored["daily_ticket_mart"] = sinks.store_version(spark, marts.daily_ticket_mart(silver), os.path.join(folder, "daily_ticket_mart"))
    for name, keys, *_ in REFRESHED:
        sinks.assert_unique_keys(stored[name], keys, name)
    return stored


#: Tables of the daily run: name, key, name in reports, columns that reports do not compare.
REFRESHED = [
    ("silver", ["numero"], "silver_tickets", ()),
    ("fct_incidentes", ["incident_sk"], "warehouse_star_load", ()),
    *((name, keys, name, ("entrou_kpi",) if name == "dim_status" else ()) for name, _, keys, _ in warehouse.DIMENSIONS),
    ("daily_ticket_mart", ["data_abertura"], "daily_ticket_mart", ("media_horas_resolucao",)),
]


def refresh_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """What a daily run added, changed, kept and removed, one row per table."""
    parts = [sinks.table_changes(before[name], after[name], keys, ignored).select(F.lit(label).alias("tabela"), "*")
             for name, keys, label, ignored in REFRESHED]
    return reduce(DataFrame.unionByName, parts)


def incident_fact_upsert(spark: SparkSession, raw: DataFrame, table_path: str,
                         cutoff: str = "2026-01-01") -> DataFrame:
    """Load the fact from extracts before ``cutoff``, then upsert the fact of all extracts over it."""
    early = raw.filter(F.col("extraido_em") < F.lit(cutoff).cast("timestamp_ntz"))
    sinks.upsert_table(spark, warehouse.fct_incidentes(silver_ops.silver_full(early)), table_path, ["incident_sk"])
    return sinks.upsert_table(spark, warehouse.fct_incidentes(silver_ops.silver_full(raw)), table_path, ["incident_sk"])


def seed_band_table(spark: SparkSession, bands: DataFrame, table_path: str) -> DataFrame:
    """Insert-if-absent of the annual target bands into the band table (reruns change nothing)."""
    existing = sinks.read_current(spark, table_path)
    merged = kpi_ops.seed_band_table(existing, bands)
    return sinks.upsert_table(spark, merged, table_path, ["ref_meta_sla_anual_sk"])


# ---------------------------------------------------------------- marts

def run_feature_marts(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Replace the four marts and check them: orphan tickets and reconciliation of the daily mart."""
    silver = sinks.store_version(spark, silver_ops.silver_full(raw), os.path.join(out_dir, "silver"))
    feats = marts.ticket_feature_mart(silver)
    tables = {
        "ml_base_features": feats,
        "ml_cluster_dataset": marts.cluster_dataset(feats),
        "ml_sla_classification_dataset": marts.classification_dataset(feats),
        "ml_forecast_dataset": marts.daily_ticket_mart(silver),
    }
    written = {}
    for name, df in tables.items():
        sinks.replace_table(df, os.path.join(out_dir, name))
        written[name] = spark.read.parquet(os.path.join(out_dir, name))
    base = written["ml_base_features"]
    checks = []
    for name in ("ml_cluster_dataset", "ml_sla_classification_dataset"):
        orphans = written[name].join(base, "incident_id", "left_anti").count()
        checks.append((f"orfao_{name}", orphans))
    diff = abs(written["ml_forecast_dataset"].agg(F.sum("total_chamados")).first()[0] - base.count())
    checks.append(("reconcilia_diario", diff))
    bad = [c for c in checks if c[1]]
    if bad:
        raise AssertionError(f"mart checks failed: {bad}")
    rows = [(name, written[name].count()) for name in tables]
    return spark.createDataFrame([(n, c, 0) for n, c in rows] + [(n, None, v) for n, v in checks],
                                 "tabela string, linhas long, violacoes long")


# ---------------------------------------------------------------- forecasts

FORECAST_COLUMNS = ["origem", "h", "ds", "horizonte", "yhat", "lo", "hi"]


def run_total_volume_forecast(spark: SparkSession, raw: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Validate the total series, cut the regime, backtest against the baselines, forecast D+1..D+7 from
    the last day with tickets, split by priority and category, and write every table by origin."""
    silver = silver_ops.silver_full(raw)
    series_h = series_ops.daily_series_with_hours(silver)
    total = series_h.filter(F.col("serie") == series_ops.TOTAL).drop("ultima_hora")
    report = series_ops.series_validation(series_h.filter(F.col("serie") == series_ops.TOTAL))
    regime = series_ops.regime_start(total)
    baselines = bt_ops.baseline_backtest(total, regime)
    model_bt = bt_ops.model_backtest(total, regime)
    accuracy = bt_ops.backtest_accuracy(baselines.unionByName(model_bt.drop("lo", "hi")))
    verdict = bt_ops.forecast_verdict(baselines, model_bt)
    forecast = fc_ops.production_forecast(total, regime).select(*FORECAST_COLUMNS)
    start = regime.select("inicio_regime").scalar()
    shares = fc_ops.historical_shares(silver, start, dimensions=fc_ops.SPLIT_DIMENSIONS[:2])
    split = fc_ops.share_split(forecast, shares)
    by_dim = {
        "fct_previsao_diaria_total": forecast.withColumn("forecast_sk", R.md5_key(
            F.date_format("origem", "yyyy-MM-dd"), F.date_format("ds", "yyyy-MM-dd"), sep="|")),
        "fct_previsao_prioridade": split.filter(F.col("dimensao") == "prioridade").withColumnRenamed("valor", "prioridade_num"),
        "fct_previsao_categoria": split.filter(F.col("dimensao") == "categoria").withColumnRenamed("valor", "categoria"),
    }
    for name, df in by_dim.items():
        sinks.replace_origin(df, os.path.join(out_dir, name))
    for name, df in {"validacao_serie": report, "backtest_metricas": accuracy, "veredito": verdict}.items():
        sinks.replace_table(df, os.path.join(out_dir, name))
    return {"forecast": forecast, "report": report, "accuracy": accuracy, "verdict": verdict, "split": split}


def read_latest_origin(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the latest origin of a by-origin table; only that partition is scanned.

    Raises ``MissingUpstreamError`` when the table has no origin at all.
    """
    try:
        table = spark.read.parquet(path)
    except Exception as exc:  # the folder does not exist yet
        raise MissingUpstreamError(f"no forecast table at {path}") from exc
    latest = table.select(F.max("origem")).first()[0]
    if latest is None:
        raise MissingUpstreamError(f"forecast table {path} has no origin")
    return table.filter(F.col("origem") == F.lit(latest))


def run_product_forecast(spark: SparkSession, raw: DataFrame, total_forecast_path: str, out_path: str,
                         top_n: int = 10) -> DataFrame:
    """Split the latest total forecast by product regime shares, keep the leading products, write by origin."""
    total = read_latest_origin(spark, total_forecast_path).select("origem", "h", "ds", "yhat")
    silver = silver_ops.silver_full(raw)
    series = series_ops.daily_volume_series(silver).filter(F.col("serie") == series_ops.TOTAL)
    start = series_ops.regime_start(series).select("inicio_regime").scalar()
    shares = fc_ops.historical_shares(silver, start, dimensions=[fc_ops.SPLIT_DIMENSIONS[2]])
    out = fc_ops.product_forecast(fc_ops.share_split(total, shares), top_n)
    sinks.replace_origin(out, out_path)
    return out


def run_team_pressure(spark: SparkSession, raw: DataFrame, team_forecast_path: str, out_path: str) -> DataFrame:
    """Pressure of each team's latest forecast against its own historical daily mean, written by origin."""
    fc = read_latest_origin(spark, team_forecast_path)
    series = series_ops.daily_volume_series(silver_ops.silver_full(raw))
    out = fc_ops.team_pressure(series, fc.select(F.col("grupo_designado").alias("serie"), "origem", "h", "ds", "yhat"))
    sinks.replace_origin(out, out_path)
    return out


def team_forecasts(spark: SparkSession, silver: DataFrame) -> DataFrame:
    """Tiered per-team forecast D+1..D+7 from the last day with tickets.

    Tier A: daily trend + weekday model with storm days left out of the fit. Tier B: the same unless
    it loses to its best baseline on the evaluation origins, then a weekly trend distributed over days
    by the team's weekday shares. Tier C: the team's all-history share of the total forecast.
    """
    series = cut_lineage(series_ops.daily_volume_series(silver))
    teams = series.filter(F.col("serie") != series_ops.TOTAL)
    total = series.filter(F.col("serie") == series_ops.TOTAL)
    viability = cut_lineage(series_ops.team_viability(series))
    storms = cut_lineage(series_ops.storm_days(silver, series, viability).select(F.col("grupo_designado").alias("serie"), "ds"))
    regime = cut_lineage(series_ops.regime_start(series))
    tiers = viability.select(F.col("grupo_designado").alias("serie"), "tier")

    last = teams.groupBy("serie").agg(F.max("ds").alias("origem"))
    daily_fc = bt_ops.model_forecasts(teams, regime, storms).join(last, ["serie", "origem"])

    ab = teams.join(tiers.filter(F.col("tier").isin("A", "B")), "serie", "left_semi")
    verdict = bt_ops.forecast_verdict(bt_ops.baseline_backtest(ab, regime), bt_ops.model_backtest(ab, regime, storms))
    method = (tiers.join(verdict.select("serie", "veredito"), "serie", "left")
              .withColumn("metodo", F.when(F.col("tier") == "A", "diario")
                          .when((F.col("tier") == "B") & (F.col("veredito") == "PERDE PARA"), "semanal_distribuido")
                          .when(F.col("tier") == "B", "diario").otherwise("proporcional")))

    weekly = weekly_distributed_forecast(teams, series_ops.weekday_share_profile(series))
    total_fc = fc_ops.production_forecast(total, series_ops.regime_start(total))
    shares = fc_ops.historical_shares(silver, F.lit(None), dimensions=[fc_ops.SPLIT_DIMENSIONS[3]])
    prop = fc_ops.share_split(total_fc.select("origem", "h", "ds", "yhat", "lo", "hi"), shares).select(
        F.col("valor").alias("serie"), "origem", "h", "ds", "yhat", F.lit(None).cast("double").alias("lo"),
        F.lit(None).cast("double").alias("hi"))

    parts = [
        daily_fc.select("serie", "origem", "h", "ds", "yhat", "lo", "hi").withColumn("metodo", F.lit("diario")),
        weekly.withColumn("metodo", F.lit("semanal_distribuido")),
        prop.withColumn("metodo", F.lit("proporcional")),
    ]
    allfc = parts[0].unionByName(parts[1]).unionByName(parts[2])
    chosen = allfc.join(method.select("serie", "metodo", "tier"), ["serie", "metodo"])
    return chosen.select("origem", F.col("serie").alias("grupo_designado"), "h", "ds", "yhat", "lo", "hi", "metodo", "tier")


def weekly_distributed_forecast(teams: DataFrame, shares: DataFrame, z: float = bt_ops.Z80) -> DataFrame:
    """Linear trend over complete Monday-week totals, distributed to days by weekday share."""
    wk = teams.withColumn("semana", F.date_trunc("week", "ds").cast("date"))
    weeks = wk.groupBy("serie", "semana").agg(F.count(F.lit(1)).alias("_d"), F.sum("y").cast("double").alias("yw"))
    weeks = weeks.filter(F.col("_d") == 7)
    first = weeks.groupBy("serie").agg(F.min("semana").alias("_w0"))
    w = weeks.join(first, "serie").withColumn("_t", (F.datediff("semana", "_w0") / 7).cast("double"))
    fit = w.groupBy("serie", "_w0").agg(
        F.regr_slope("yw", "_t").alias("_b"), F.regr_intercept("yw", "_t").alias("_a"), F.count(F.lit(1)).alias("_n"),
        F.collect_list(F.struct("_t", "yw")).alias("_pts"))
    resid = F.aggregate(F.col("_pts"), F.lit(0.0),
                        lambda acc, p: acc + F.pow(p["yw"] - F.col("_a") - F.col("_b") * p["_t"], 2))
    fit = fit.withColumn("_sigma", F.when(F.col("_n") > 2, F.sqrt(resid / (F.col("_n") - 2)))).drop("_pts")
    last = teams.groupBy("serie").agg(F.max("ds").alias("origem"))
    days = last.select("serie", "origem", F.explode(F.sequence(F.lit(1), F.lit(bt_ops.HORIZON))).alias("h"))
    days = days.withColumn("ds", F.date_add("origem", F.col("h"))).withColumn("dow", F.weekday("ds"))
    x = days.join(fit, "serie").join(shares.withColumnRenamed("grupo_designado", "serie"), ["serie", "dow"], "left")
    t = F.datediff(F.date_trunc("week", "ds").cast("date"), "_w0") / 7
    week_hat = F.greatest(F.col("_a") + F.col("_b") * t, F.lit(0.0))
    share = F.coalesce("share", F.lit(1.0 / 7))
    half = F.lit(z) * F.coalesce("_sigma", F.lit(0.0)) * share
    return x.select("serie", "origem", "h", "ds", (week_hat * share).alias("yhat"),
                    F.greatest(week_hat * share - half, F.lit(0.0)).alias("lo"), (week_hat * share + half).alias("hi"))


def run_team_forecast(spark: SparkSession, raw: DataFrame, out_path: str) -> DataFrame:
    out = team_forecasts(spark, cut_lineage(silver_ops.silver_full(raw)))
    sinks.replace_origin(out, out_path)
    return out


# ---------------------------------------------------------------- recurrence, risk fact and manifest

def run_recurrence(spark: SparkSession, raw: DataFrame, out_path: str) -> DataFrame:
    """Replace the recurrence table with the latest run, stamping the load time."""
    out = recurrence.operational_recurrence(silver_ops.silver_full(raw)).withColumn(
        "carregado_em", F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz"))
    sinks.replace_table(out, out_path)
    return spark.read.parquet(out_path)


def run_risk_fact(spark: SparkSession, fact: DataFrame, out_path: str) -> DataFrame:
    """Check one row per ticket, then replace the risk fact with the latest run."""
    sinks.assert_unique_keys(fact, ["numero"], "risk fact")
    sinks.replace_table(fact, out_path)
    return spark.read.parquet(out_path)


def register_risk_model(spark: SparkSession, version: str, population: DataFrame, thresholds: DataFrame, metrics: DataFrame, out_dir: str) -> DataFrame:
    """Put a released risk model on record: one row about it, and its metrics in long form and as one wide row.

    Returns the long metrics as stored.
    """
    rows = {r.particao: r["count"] for r in population.groupBy("particao").count().collect()}  # three partitions
    limits = riskmodel.thresholds_json(thresholds).first()[0]
    entry = [(version, "cronologica 70/10/20", "P2 e P4 ate 8760 h", *(rows.get(p, 0) for p in ("treino", "validacao", "teste")), limits)]
    entry = spark.createDataFrame(entry, "versao string, divisao string, escopo string, n_treino long, n_validacao long, n_teste long, thresholds string")
    wide = metrics.withColumn("coluna", F.concat_ws("_", "particao", "metrica")).groupBy(F.lit(version).alias("versao")).pivot("coluna").agg(F.first("valor"))
    for name, table in (("registro", entry), ("metricas", metrics.withColumn("versao", F.lit(version))), ("metricas_largas", wide)):
        sinks.replace_table(table, os.path.join(out_dir, name))
    return spark.read.parquet(os.path.join(out_dir, "metricas")).drop("versao")


def export_manifest(tables: list[tuple[str, str, str, DataFrame]]) -> DataFrame:
    return quality.export_manifest(tables)


def read_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metas_sla_anual")


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_incidentes(spark, data_dir)


def run_clustering(spark: SparkSession, silver: DataFrame, out_dir: str, model_version: str = "kmeans_k4") -> DataFrame:
    """Cluster every silver ticket, replace the profile fact, write the comparison without anomalies."""
    from tixflow.operators import clustering as clu

    anomalies = clu.multivariate_anomaly_flag(silver).select("numero", "anomalo")
    sinks.replace_table(anomalies.filter(F.col("anomalo")), os.path.join(out_dir, "anomalias"))
    named, comparison = clu.comparative_clustering(silver, anomalies)
    assignment = named.select("numero", "cluster_id")
    sinks.replace_table(assignment, os.path.join(out_dir, "atribuicao"))
    written = spark.read.parquet(os.path.join(out_dir, "atribuicao"))
    run_ts = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    profile = clu.cluster_profile_fact(silver.join(written, "numero"), model_version, run_ts)
    sinks.replace_table(profile, os.path.join(out_dir, "fct_perfil_cluster"))
    sinks.replace_table(comparison, os.path.join(out_dir, "comparacao_sem_anomalias"))
    return written
