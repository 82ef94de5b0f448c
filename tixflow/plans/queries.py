"""Named queries over a folder of parquet tables.

Each function takes ``(spark, data_dir)``, reads the tables it needs from ``data_dir`` and returns a
lazy DataFrame. Where the result can be stated in SQL, a DuckDB statement over the same tables
(registered as views under their names) follows the function as ``<NAME>_SQL``; the tests compare both.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tixflow.operators import backtest as bt_ops
from tixflow.operators import clustering as clu_ops
from tixflow.operators import eda, kpi
from tixflow.operators import evaluation as eval_ops
from tixflow.operators import risk as risk_ops
from tixflow.operators import riskmodel as rm_ops
from tixflow.operators import forecast as fc_ops
from tixflow.operators import profiling as prof_ops
from tixflow.operators import series as series_ops
from tixflow.operators import silver as silver_ops
from tixflow.operators import sinks
from tixflow.operators.silver import SILVER_CTES
from tixflow.plans import jobs
from tixflow.functions.ordered import global_index
from tixflow.session import cut_lineage, store_columns, work_dir
from tixflow.sources.tables import (
    EXPECTED_SOURCE_COLUMNS,
    INCIDENTES_SCHEMA,
    current_tickets,
    read_incidentes,
    read_table,
)


def with_silver(tail: str) -> str:
    """Prefix a DuckDB statement with the current-ticket and silver CTEs."""
    return "WITH " + SILVER_CTES + tail


def load_silver(spark: SparkSession, data_dir: str, reused: bool = False) -> DataFrame:
    """Silver tickets from the raw extracts. With ``reused`` the result is stored once, so a
    query that reads silver several times scans and deduplicates the raw extracts only once."""
    s = silver_ops.silver_full(read_incidentes(spark, data_dir))
    return store_columns(s) if reused else s


def load_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_tickets(read_incidentes(spark, data_dir))


# ---------------------------------------------------------------- silver and warehouse

def silver_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned silver row per current ticket with flags, KPI state and SLA-risk target."""
    return silver_ops.silver_tickets(read_incidentes(spark, data_dir))


SILVER_TICKETS_SQL = silver_ops.SILVER_TICKETS_SQL


def silver_tickets_notebook_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploratory silver variant (other fills, KPI from the breach flag, target may stay -1)."""
    return silver_ops.silver_notebook_rules(read_incidentes(spark, data_dir))


SILVER_TICKETS_NOTEBOOK_RULES_SQL = silver_ops.SILVER_NOTEBOOK_RULES_SQL


# ---------------------------------------------------------------- KPI screen

def kpi_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.kpi_bands(load_silver(spark, data_dir), read_table(spark, data_dir, "metas_sla_anual"))


KPI_BANDS_SQL = with_silver(kpi.KPI_BANDS_SQL)


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load_silver(spark, data_dir, reused=True)
    return kpi.kpi_rollup(kpi.kpi_bands(s, read_table(spark, data_dir, "metas_sla_anual")), s)


KPI_ROLLUP_SQL = with_silver(kpi.KPI_ROLLUP_SQL)


# ---------------------------------------------------------------- exploratory aggregates

def category_weekday_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.category_weekday_heatmap(load_silver(spark, data_dir, reused=True))


CATEGORY_WEEKDAY_HEATMAP_SQL = with_silver(eda.CATEGORY_WEEKDAY_HEATMAP_SQL)


def monthly_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.monthly_rate_trend(load_silver(spark, data_dir))


MONTHLY_RATE_TREND_SQL = with_silver(eda.MONTHLY_RATE_TREND_SQL)


def hour_weekday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.hour_weekday_counts(load_silver(spark, data_dir))


HOUR_WEEKDAY_COUNTS_SQL = with_silver(eda.HOUR_WEEKDAY_COUNTS_SQL)


def daily_effort_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.daily_effort_volume(load_current(spark, data_dir))


DAILY_EFFORT_VOLUME_SQL = with_silver(eda.DAILY_EFFORT_VOLUME_SQL)


def group_rate_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.group_rate_top10(load_silver(spark, data_dir))


GROUP_RATE_TOP10_SQL = with_silver(eda.GROUP_RATE_TOP10_SQL)


def business_hours_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.business_hours_elapsed(load_silver(spark, data_dir))


BUSINESS_HOURS_ELAPSED_SQL = with_silver(eda.BUSINESS_HOURS_ELAPSED_SQL)


def sla_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.sla_audit(load_silver(spark, data_dir, reused=True))


SLA_AUDIT_SQL = with_silver(eda.SLA_AUDIT_SQL)


def unrecorded_p3_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.unrecorded_p3_evidence(load_silver(spark, data_dir))


UNRECORDED_P3_EVIDENCE_SQL = with_silver(eda.UNRECORDED_P3_EVIDENCE_SQL)


def volume_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.volume_by_day_type(load_silver(spark, data_dir), read_table(spark, data_dir, "feriados"))


VOLUME_BY_DAY_TYPE_SQL = with_silver(eda.VOLUME_BY_DAY_TYPE_SQL)


def target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.target_distribution(load_silver(spark, data_dir))


TARGET_DISTRIBUTION_SQL = with_silver(eda.TARGET_DISTRIBUTION_SQL)


def priority_rate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.priority_rate_profile(load_silver(spark, data_dir))


PRIORITY_RATE_PROFILE_SQL = with_silver(eda.PRIORITY_RATE_PROFILE_SQL)


def parent_diagnostic(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.parent_diagnostic(load_silver(spark, data_dir))


PARENT_DIAGNOSTIC_SQL = with_silver(eda.PARENT_DIAGNOSTIC_SQL)


def top_config_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.top_config_items(load_silver(spark, data_dir, reused=True))


TOP_CONFIG_ITEMS_SQL = with_silver(eda.TOP_CONFIG_ITEMS_SQL)


def approx_ci_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.approx_ci_cardinality(load_silver(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.approx_duration_quantiles(load_silver(spark, data_dir))


def orphan_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_incidentes(spark, data_dir)
    return eda.orphan_parents(current_tickets(raw), raw)


ORPHAN_PARENTS_SQL = with_silver(eda.ORPHAN_PARENTS_SQL)


PRIORITY_MIX_SQL = with_silver(eda.PRIORITY_MIX_SQL)


# ---------------------------------------------------------------- daily series and forecasts


def load_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily series, materialised: they are small (series x days) and feed several branches."""
    return cut_lineage(series_ops.daily_volume_series(load_silver(spark, data_dir)))


def total_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_series(spark, data_dir).filter("serie = 'total'")


def daily_volume_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_series(spark, data_dir)


DAILY_VOLUME_SERIES_SQL = with_silver(series_ops.DAILY_VOLUME_SERIES_SQL)


def series_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_ops.series_validation(series_ops.daily_series_with_hours(load_silver(spark, data_dir)))


SERIES_VALIDATION_SQL = with_silver(series_ops.SERIES_VALIDATION_SQL)


def regime_start(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_ops.regime_start(load_series(spark, data_dir))


REGIME_START_SQL = with_silver(series_ops.REGIME_START_SQL)


def level_break_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_ops.level_break_ratios(load_series(spark, data_dir))


LEVEL_BREAK_RATIOS_SQL = with_silver(series_ops.LEVEL_BREAK_RATIOS_SQL)


def team_viability(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_ops.team_viability(load_series(spark, data_dir))


TEAM_VIABILITY_SQL = with_silver(series_ops.TEAM_VIABILITY_SQL)


def storm_days(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load_silver(spark, data_dir, reused=True)
    series = series_ops.daily_volume_series(s)
    return series_ops.storm_days(s, series, series_ops.team_viability(series))


STORM_DAYS_SQL = with_silver(series_ops.STORM_DAYS_SQL)


def weekday_share_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_ops.weekday_share_profile(load_series(spark, data_dir))


WEEKDAY_SHARE_PROFILE_SQL = with_silver(series_ops.WEEKDAY_SHARE_PROFILE_SQL)


def _total_backtest(spark: SparkSession, data_dir: str):
    tot = total_series(spark, data_dir)
    regime = cut_lineage(series_ops.regime_start(tot))
    return tot, regime, bt_ops.baseline_backtest(tot, regime)


BACKTEST_COLUMNS = ["origem", "modelo", "h", "ds", "dow", "y", "yhat", "erro", "mase_den"]


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six baselines at every rolling origin of the total series, h = 1..7."""
    return _total_backtest(spark, data_dir)[2].select(*BACKTEST_COLUMNS)


BACKTEST_CTES = series_ops.SERIES_CTES + series_ops.REGIME_CTE + """,
tot AS (SELECT ds, CAST(y AS DOUBLE) AS y, row_number() OVER (ORDER BY ds) - 1 AS i FROM series WHERE serie = 'total'),
d7 AS (SELECT i, abs(y - lag(y, 7) OVER (ORDER BY i)) AS d FROM tot),
org AS (
  SELECT t.i, t.ds AS origem, t.y,
    avg(t.y) OVER (ORDER BY t.i ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma7,
    avg(t.y) OVER (ORDER BY t.i ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS ma28,
    (SELECT avg(d) FROM d7 WHERE d7.i BETWEEN t.i - 82 AND t.i) AS mase_den
  FROM tot t
),
lim AS (
  SELECT coalesce(CAST((SELECT inicio_regime FROM reg WHERE serie = 'total') + INTERVAL 45 DAY AS DATE),
                  CAST((SELECT min(ds) FROM tot) + INTERVAL 90 DAY AS DATE)) AS o0,
         CAST((SELECT max(ds) FROM tot) - INTERVAL 7 DAY AS DATE) AS o1
),
hz AS (SELECT * FROM range(1, 8) r(h)),
bt AS (
  SELECT o.origem, m.modelo, hz.h, a.ds, isodow(a.ds) - 1 AS dow, a.y,
    CASE m.modelo
      WHEN 'naive' THEN o.y
      WHEN 'sazonal7' THEN (SELECT y FROM tot WHERE tot.i = o.i + hz.h - 7)
      WHEN 'ma7' THEN o.ma7
      WHEN 'ma28' THEN o.ma28
      WHEN 'mediana_dow' THEN (SELECT quantile_cont(y, 0.5) FROM tot
                               WHERE tot.i IN (o.i + hz.h - 7, o.i + hz.h - 14, o.i + hz.h - 21, o.i + hz.h - 28))
      ELSE (o.ma7 + o.ma28) / 2 END AS yhat,
    o.mase_den
  FROM org o CROSS JOIN hz
  CROSS JOIN (VALUES ('naive'), ('sazonal7'), ('ma7'), ('ma28'), ('mediana_dow'), ('ensemble')) m(modelo)
  JOIN tot a ON a.i = o.i + hz.h
  WHERE o.origem BETWEEN (SELECT o0 FROM lim) AND (SELECT o1 FROM lim)
),
btx AS (SELECT *, yhat - y AS erro FROM bt)"""

BASELINE_BACKTEST_SQL = with_silver(BACKTEST_CTES + "\nSELECT origem, modelo, h, ds, dow, y, yhat, erro, mase_den FROM btx")


def backtest_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the baseline backtest overall, by horizon and by weekday."""
    return bt_ops.backtest_accuracy(_total_backtest(spark, data_dir)[2])


_ACC = """count(*) AS n, avg(abs(erro)) AS mae, sqrt(avg(erro * erro)) AS rmse,
  CASE WHEN sum(y) <> 0 THEN 100.0 * sum(abs(erro)) / sum(y) END AS wape, avg(erro) AS bias,
  CASE WHEN avg(mase_den) <> 0 THEN avg(abs(erro)) / avg(mase_den) END AS mase"""

BACKTEST_ACCURACY_SQL = with_silver(BACKTEST_CTES + f"""
SELECT modelo, 'geral' AS corte, CAST(NULL AS INTEGER) AS valor, {_ACC} FROM btx GROUP BY modelo
UNION ALL SELECT modelo, 'h', h, {_ACC} FROM btx GROUP BY modelo, h
UNION ALL SELECT modelo, 'dow', dow, {_ACC} FROM btx GROUP BY modelo, dow""")


def weekly_total_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return bt_ops.weekly_total_error(_total_backtest(spark, data_dir)[2])


WEEKLY_TOTAL_ERROR_SQL = with_silver(BACKTEST_CTES + """,
wk AS (SELECT modelo, origem, sum(y) AS Y, sum(yhat) AS Yhat FROM btx GROUP BY 1, 2 HAVING count(*) = 7)
SELECT modelo, count(*) AS n_origens, avg(abs(Yhat - Y)) AS mae_semana,
  CASE WHEN sum(Y) <> 0 THEN 100.0 * sum(abs(Yhat - Y)) / sum(Y) END AS wape_semana, avg(Yhat - Y) AS bias_semana
FROM wk GROUP BY modelo""")


def interval_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empirical 80 % intervals of the same-weekday median baseline."""
    return bt_ops.interval_calibration(_total_backtest(spark, data_dir)[2]).drop("serie")


INTERVAL_CALIBRATION_SQL = with_silver(BACKTEST_CTES + """,
md AS (SELECT * FROM btx WHERE modelo = 'mediana_dow'),
cut AS (SELECT min(origem) + CAST(floor(0.55 * (max(origem) - min(origem))) AS INTEGER) AS c FROM md),
q AS (SELECT h, quantile_cont(erro, 0.1) AS q10, quantile_cont(erro, 0.9) AS q90 FROM md
      WHERE origem <= (SELECT c FROM cut) GROUP BY h),
ev AS (SELECT md.h, md.y, q.q10, q.q90, greatest(0, md.yhat - q.q90) AS lo, md.yhat - q.q10 AS hi
       FROM md JOIN q USING (h) WHERE md.origem > (SELECT c FROM cut))
SELECT h, q10, q90, count(*) AS n_aval, 100.0 * avg((y >= lo AND y <= hi)::INT) AS cobertura, avg(hi - lo) AS largura,
  avg(greatest(0.1 * (y - lo), -0.9 * (y - lo))) AS pinball_10, avg(greatest(0.9 * (y - hi), -0.1 * (y - hi))) AS pinball_90
FROM ev GROUP BY h, q10, q90""")


def _model_backtest(spark: SparkSession, data_dir: str):
    tot, regime, bt = _total_backtest(spark, data_dir)
    return bt, bt_ops.model_backtest(tot, regime)


def forecast_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend + weekday model against the best baseline on evaluation origins."""
    bt, mb = _model_backtest(spark, data_dir)
    return bt_ops.forecast_verdict(bt, mb).drop("serie")


def residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residuals of the trend + weekday model per horizon, with autocorrelation at lags 1..7."""
    _, mb = _model_backtest(spark, data_dir)
    return bt_ops.residual_diagnostics(mb).drop("serie")


def forecast_share_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split of the seven-day total forecast by priority, category, product and team."""
    s = load_silver(spark, data_dir, reused=True)
    series = series_ops.daily_volume_series(s)
    tot = series.filter("serie = 'total'")
    regime = series_ops.regime_start(tot)
    start = regime.select("inicio_regime").scalar()
    shares = fc_ops.historical_shares(s, start)
    return fc_ops.share_split(fc_ops.last_days_mean_forecast(tot), shares)


FORECAST_SPLIT_CTES = series_ops.SERIES_CTES + series_ops.REGIME_CTE + """,
ft AS (SELECT max(ds) AS origem, avg(y) AS yt FROM (SELECT * FROM series WHERE serie = 'total' ORDER BY ds DESC LIMIT 7)),
rs AS (SELECT inicio_regime AS r FROM reg WHERE serie = 'total'),
sh AS (
  SELECT dimensao, valor, n / sum(n) OVER (PARTITION BY dimensao) AS share FROM (
    SELECT 'prioridade' AS dimensao, CAST(prioridade_num AS VARCHAR) AS valor, count(*) AS n FROM silver
      WHERE (SELECT r FROM rs) IS NULL OR CAST(aberto AS DATE) >= (SELECT r FROM rs) GROUP BY 2
    UNION ALL SELECT 'categoria', categoria_f, count(*) FROM silver
      WHERE (SELECT r FROM rs) IS NULL OR CAST(aberto AS DATE) >= (SELECT r FROM rs) GROUP BY 2
    UNION ALL SELECT 'produto', produto_f, count(*) FROM silver
      WHERE (SELECT r FROM rs) IS NULL OR CAST(aberto AS DATE) >= (SELECT r FROM rs) GROUP BY 2
    UNION ALL SELECT 'grupo', grupo_designado, count(*) FROM silver GROUP BY 2)
),
split AS (
  SELECT ft.origem, sh.dimensao, sh.valor, r.h, CAST(ft.origem + r.h * INTERVAL 1 DAY AS DATE) AS ds, sh.share,
         ft.yt * sh.share AS yhat
  FROM sh CROSS JOIN ft CROSS JOIN range(1, 8) r(h)
)"""

FORECAST_SHARE_SPLIT_SQL = with_silver(FORECAST_SPLIT_CTES + "\nSELECT * FROM split")


def team_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and horizon: last-week mean forecast against the team's historical daily mean."""
    series = load_series(spark, data_dir)
    return fc_ops.team_pressure(series, fc_ops.last_days_mean_forecast(series.filter("serie <> 'total'")))


TEAM_PRESSURE_SQL = with_silver(series_ops.SERIES_CTES + """,
tf AS (SELECT serie, max(ds) AS origem, avg(y) AS yhat FROM (
         SELECT *, row_number() OVER (PARTITION BY serie ORDER BY ds DESC) AS rk FROM series WHERE serie <> 'total')
       WHERE rk <= 7 GROUP BY serie),
hm AS (SELECT serie, avg(y) AS mh FROM series WHERE serie <> 'total' GROUP BY serie),
x AS (SELECT tf.origem, tf.serie AS grupo_designado, r.h, CAST(tf.origem + r.h * INTERVAL 1 DAY AS DATE) AS ds, tf.yhat,
             hm.mh AS media_historica, CASE WHEN hm.mh <> 0 THEN 100.0 * (tf.yhat - hm.mh) / hm.mh END AS pressao_pct
      FROM tf JOIN hm USING (serie) CROSS JOIN range(1, 8) r(h))
SELECT *, CASE WHEN pressao_pct > 30 THEN 'critico' WHEN pressao_pct > 10 THEN 'atencao' ELSE 'normal' END AS nivel FROM x""")


# ---------------------------------------------------------------- SLA-risk population and evaluation

def load_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk_ops.modelling_population(load_silver(spark, data_dir))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelling population with position t and the 70/10/20 split by position."""
    return risk_ops.chronological_split(load_population(spark, data_dir))


POPULATION_CTES = """,
pop0 AS (SELECT *, row_number() OVER (ORDER BY numero) - 1 AS t, count(*) OVER () AS n_pop
         FROM silver WHERE prioridade_num IN (2, 4) AND duracao_horas <= 8760),
pop AS (
  SELECT *, CASE WHEN t < floor(0.7 * n_pop) THEN 'treino' WHEN t < floor(0.8 * n_pop) THEN 'validacao' ELSE 'teste' END AS particao,
    excedeu_tempo_esperado::INT AS y, CAST((weekofyear(aberto) - 1) * 7 + dayofweek(aberto) AS INTEGER) AS dia_idx,
    1.0 / (1.0 + exp(-(-1.0 + CASE WHEN prioridade_num = 2 THEN 1.2 ELSE 0 END
        + CASE WHEN hour(aberto) < 8 OR hour(aberto) >= 18 THEN 0.8 ELSE 0 END
        - CASE WHEN categoria IS NULL THEN 0.6 ELSE 0 END
        + ((hour(aberto) * 3600 + minute(aberto) * 60 + second(aberto)) % 997) / 997.0))) AS s
  FROM pop0
),
causal AS (
  SELECT *,
    count(*) OVER (PARTITION BY dia_idx ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS vol_dia,
    count(*) OVER (PARTITION BY dia_idx, grupo_designado ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS vol_dia_grupo,
    count(*) OVER (PARTITION BY dia_idx, hour(aberto), grupo_designado ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS vol_hora_grupo,
    coalesce(t - lag(t) OVER (PARTITION BY grupo_designado ORDER BY t), -1) AS gap_grupo,
    coalesce(sum(y) OVER (PARTITION BY grupo_designado ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS y_antes,
    count(*) OVER (PARTITION BY grupo_designado ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS n_antes
  FROM pop
)"""

CHRONOLOGICAL_SPLIT_SQL = with_silver(POPULATION_CTES + "\nSELECT numero, t, particao, y, dia_idx FROM pop")


def causal_load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load features at opening time that look only at earlier tickets, plus cyclic encodings."""
    return risk_ops.causal_load_features(load_population(spark, data_dir)).select(*risk_ops.CAUSAL_COLUMNS)


CAUSAL_LOAD_FEATURES_SQL = with_silver(POPULATION_CTES + """
SELECT numero, vol_dia, vol_dia_grupo, vol_hora_grupo, vol_dia_grupo / (vol_dia + 1) AS share_grupo_dia, gap_grupo,
  sin(2 * pi() * hour(aberto) / 24) AS hora_sin, cos(2 * pi() * hour(aberto) / 24) AS hora_cos,
  sin(2 * pi() * dayofweek(aberto) / 7) AS dow_sin, cos(2 * pi() * dayofweek(aberto) / 7) AS dow_cos,
  (categoria IS NULL)::INT AS cat_ausente
FROM causal""")


def smoothed_team_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past-only smoothed team violation rate with load and rate flags."""
    feats = risk_ops.causal_load_features(load_population(spark, data_dir))
    return risk_ops.smoothed_team_rate(feats).select("numero", "taxa_time", "flag_carga", "flag_taxa")


SMOOTHED_TEAM_RATE_SQL = with_silver(POPULATION_CTES + """,
pr AS (SELECT avg(y) AS prior FROM pop WHERE particao = 'treino'),
tx AS (SELECT numero, vol_dia_grupo, (y_antes + 50 * (SELECT prior FROM pr)) / (n_antes + 50) AS taxa_time FROM causal)
SELECT numero, taxa_time, vol_dia_grupo > (SELECT quantile_cont(vol_dia_grupo, 0.8) FROM tx) AS flag_carga,
       taxa_time > (SELECT quantile_cont(taxa_time, 0.75) FROM tx) AS flag_taxa
FROM tx""")


def temporal_decile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk_ops.temporal_decile_profile(load_population(spark, data_dir))


TEMPORAL_DECILE_PROFILE_SQL = with_silver(POPULATION_CTES + """
SELECT CAST(floor(10 * t / n_pop) + 1 AS INTEGER) AS decil, count(*) AS n, min(aberto) AS inicio, max(aberto) AS fim,
  avg(y) AS taxa_y, 100.0 * avg((prioridade_num = 2)::INT) AS pct_p2, 100.0 * avg(possui_pai::INT) AS pct_pai,
  quantile_cont(duracao_horas, 0.5) AS mediana_duracao
FROM pop GROUP BY 1""")


def _scored(spark: SparkSession, data_dir: str, partition: str) -> DataFrame:
    pop = risk_ops.scored_population(load_population(spark, data_dir))
    return pop.filter(pop.particao == partition)


def classifier_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the stand-in risk score on the test partition (threshold 0.5)."""
    return eval_ops.classifier_evaluation(_scored(spark, data_dir, "teste"))


_RANK_CTES = """,
te AS (SELECT * FROM pop WHERE particao = 'teste'),
st AS (SELECT prioridade_num::VARCHAR AS estrato, * FROM te UNION ALL SELECT 'todas', * FROM te),
rk AS (SELECT *, (rank() OVER (PARTITION BY estrato ORDER BY s) + count(*) OVER (PARTITION BY estrato, s) - 1
                  + rank() OVER (PARTITION BY estrato ORDER BY s)) / 2.0 AS ar FROM st),
auc AS (SELECT estrato, CASE WHEN sum(y) > 0 AND sum(1 - y) > 0
           THEN (sum(ar) FILTER (WHERE y = 1) - sum(y) * (sum(y) + 1) / 2.0) / (sum(1 - y) * sum(y)) END AS roc_auc
        FROM rk GROUP BY estrato),
sg AS (SELECT estrato, s, count(*) AS c, sum(y) AS p FROM st GROUP BY 1, 2),
sgc AS (SELECT *, sum(p) OVER (PARTITION BY estrato ORDER BY s DESC) AS cp, sum(c) OVER (PARTITION BY estrato ORDER BY s DESC) AS cc FROM sg),
ap AS (SELECT estrato, CASE WHEN sum(p) > 0 THEN sum(p * cp / cc) / sum(p) END AS average_precision FROM sgc GROUP BY 1),
cf AS (SELECT estrato, count(*) AS n, avg(y) AS base_rate,
         count(*) FILTER (WHERE s >= 0.5 AND y = 1) AS tp, count(*) FILTER (WHERE s >= 0.5 AND y = 0) AS fp,
         count(*) FILTER (WHERE s < 0.5 AND y = 0) AS tn, count(*) FILTER (WHERE s < 0.5 AND y = 1) AS fn,
         avg((s - y) ^ 2) AS brier,
         -avg(y * ln(least(greatest(s, 1e-6), 1 - 1e-6)) + (1 - y) * ln(1 - least(greatest(s, 1e-6), 1 - 1e-6))) AS log_loss
       FROM st GROUP BY 1),
mt AS (SELECT cf.*, auc.roc_auc, ap.average_precision,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
         CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1,
         CASE WHEN (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn) > 0
              THEN (tp * tn - fp * fn) / sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)) ELSE 0 END AS mcc
       FROM cf JOIN auc USING (estrato) JOIN ap USING (estrato))"""

CLASSIFIER_EVALUATION_SQL = with_silver(POPULATION_CTES + _RANK_CTES + """
SELECT metrica, valor FROM (SELECT * FROM mt WHERE estrato = 'todas')
UNPIVOT (valor FOR metrica IN (roc_auc, average_precision, brier, log_loss, precision, recall, f1, mcc, base_rate, tp, fp, tn, fn))""")


def metrics_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    return eval_ops.metrics_by_priority(_scored(spark, data_dir, "teste"))


METRICS_BY_PRIORITY_SQL = with_silver(POPULATION_CTES + _RANK_CTES + """
SELECT estrato, n, base_rate, roc_auc, average_precision, precision, recall, f1,
  CASE WHEN base_rate > 0 AND precision > 0 THEN precision / base_rate END AS lift
FROM mt""")


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isotonic calibration per priority fitted on validation, applied to test tickets."""
    pop = risk_ops.scored_population(load_population(spark, data_dir))
    return eval_ops.isotonic_calibration(pop.filter(pop.particao == "validacao"), pop.filter(pop.particao == "teste"))


def reliability_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return eval_ops.reliability_tables(_scored(spark, data_dir, "teste"))


RELIABILITY_TABLES_SQL = with_silver(POPULATION_CTES + """,
te AS (SELECT * FROM pop WHERE particao = 'teste'),
b AS (SELECT * FROM (VALUES (0, 0.0, 0.1), (1, 0.1, 0.2), (2, 0.2, 0.3), (3, 0.3, 0.5), (4, 0.5, 0.7), (5, 0.7, 0.9), (6, 0.9, 1.0)) v(i, lo, hi))
SELECT 'faixas' AS tipo, b.lo AS limite_inferior, b.hi AS limite_superior, count(*) AS n, avg(s) AS media_prevista, avg(y) AS taxa_observada
FROM te JOIN b ON (te.s > b.lo OR (b.i = 0 AND te.s >= 0)) AND te.s <= b.hi GROUP BY 1, 2, 3
UNION ALL
SELECT 'decis', floor(s * 10) / 10, (floor(s * 10) + 1) / 10, count(*), avg(s), avg(y) FROM te WHERE s >= 0 AND s < 1 GROUP BY 1, 2, 3""")


def f1_threshold_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best F1 threshold on validation tickets over the fixed 193-point grid."""
    return eval_ops.f1_threshold_search(_scored(spark, data_dir, "validacao"))


GRID_CTES = """,
va AS (SELECT * FROM pop WHERE particao = 'validacao'),
sv AS (SELECT prioridade_num::VARCHAR AS estrato, s, y FROM va UNION ALL SELECT 'global', s, y FROM va),
grid AS (SELECT i, 0.02 + 0.005 * i AS thr FROM range(0, 193) r(i)),
gc AS (SELECT estrato, i, round(thr, 6) AS threshold, count(*) AS n,
         count(*) FILTER (WHERE s >= thr AND y = 1) AS tp, count(*) FILTER (WHERE s >= thr AND y = 0) AS fp,
         count(*) FILTER (WHERE s < thr AND y = 1) AS fn
       FROM sv CROSS JOIN grid GROUP BY estrato, i, thr)"""

F1_THRESHOLD_SEARCH_SQL = with_silver(POPULATION_CTES + GRID_CTES + """,
f AS (SELECT *, CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1 FROM gc)
SELECT estrato, threshold, f1, n FROM f QUALIFY row_number() OVER (PARTITION BY estrato ORDER BY f1 DESC, threshold ASC) = 1""")


def cost_policy_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return eval_ops.cost_policy_thresholds(_scored(spark, data_dir, "validacao"))


COST_POLICY_THRESHOLDS_SQL = with_silver(POPULATION_CTES + GRID_CTES + """,
c AS (SELECT k, estrato, threshold, CAST(fp + k * fn AS DOUBLE) AS custo, fp, fn FROM gc CROSS JOIN (VALUES (1), (2), (3), (5), (10)) w(k))
SELECT k, estrato, threshold, custo, fp, fn FROM c QUALIFY row_number() OVER (PARTITION BY k, estrato ORDER BY custo ASC, threshold ASC) = 1""")


def roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return eval_ops.roc_pr_curves(_scored(spark, data_dir, "teste"))


ROC_PR_CURVES_SQL = with_silver(POPULATION_CTES + """,
te AS (SELECT * FROM pop WHERE particao = 'teste'),
st AS (SELECT prioridade_num::VARCHAR AS estrato, s, y FROM te UNION ALL SELECT 'global', s, y FROM te),
tot AS (SELECT estrato, sum(y) AS pt, sum(1 - y) AS nt FROM st GROUP BY 1 HAVING sum(y) > 0 AND sum(1 - y) > 0),
sg AS (SELECT estrato, s, count(*) AS c, sum(y) AS p FROM st GROUP BY 1, 2),
acc AS (SELECT *, sum(p) OVER (PARTITION BY estrato ORDER BY s DESC) AS tp, sum(c - p) OVER (PARTITION BY estrato ORDER BY s DESC) AS fp FROM sg)
SELECT estrato, s AS corte, tp / pt AS tpr, fp / nt AS fpr, tp / (tp + fp) AS precision, tp / pt AS recall
FROM acc JOIN tot USING (estrato)""")


def gains_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return eval_ops.gains_curve(_scored(spark, data_dir, "teste"))


GAINS_CURVE_SQL = with_silver(POPULATION_CTES + """,
te AS (SELECT numero, s, y, row_number() OVER (ORDER BY s DESC, numero ASC) AS r FROM pop WHERE particao = 'teste')
SELECT numero, r, 100.0 * r / count(*) OVER () AS pct_revisados,
  CASE WHEN sum(y) OVER () > 0 THEN 100.0 * sum(y) OVER (ORDER BY r) / sum(y) OVER () END AS pct_capturados
FROM te""")


def risk_scoring_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every silver ticket scored with scope, threshold, prediction, band, partition and label."""
    s = load_silver(spark, data_dir, reused=True)
    pop = risk_ops.modelling_population(s)
    thr = eval_ops.f1_threshold_search(risk_ops.scored_population(pop).filter("particao = 'validacao'"))
    return risk_ops.risk_scoring_fact(s, pop, thr)


RISK_SCORING_FACT_SQL = with_silver(POPULATION_CTES + GRID_CTES + """,
f AS (SELECT *, CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1 FROM gc),
thr AS (SELECT estrato, threshold FROM f QUALIFY row_number() OVER (PARTITION BY estrato ORDER BY f1 DESC, threshold ASC) = 1),
sc AS (SELECT s0.*, 1.0 / (1.0 + exp(-(-1.0 + CASE WHEN prioridade_num = 2 THEN 1.2 ELSE 0 END
        + CASE WHEN hour(aberto) < 8 OR hour(aberto) >= 18 THEN 0.8 ELSE 0 END
        - CASE WHEN categoria IS NULL THEN 0.6 ELSE 0 END
        + ((hour(aberto) * 3600 + minute(aberto) * 60 + second(aberto)) % 997) / 997.0))) AS score,
        prioridade_num IN (2, 4) AND duracao_horas <= 8760 AS validado
       FROM silver s0),
j AS (SELECT sc.*, coalesce(tp.threshold, (SELECT threshold FROM thr WHERE estrato = 'global')) AS th, pop.particao
      FROM sc LEFT JOIN thr tp ON tp.estrato = sc.prioridade_num::VARCHAR LEFT JOIN pop USING (numero))
SELECT numero, score, CASE WHEN validado THEN 'validado' ELSE 'extrapolado' END AS escopo_modelo, th AS threshold,
  (score >= th)::INT AS predicao,
  CASE WHEN score <= 0.2 THEN 'Baixo' WHEN score <= 0.5 THEN 'Moderado' WHEN score <= 0.8 THEN 'Alto' ELSE 'Critico' END AS faixa_risco,
  coalesce(particao, 'fora_do_escopo') AS particao, CASE WHEN validado THEN excedeu_tempo_esperado::INT END AS y_real
FROM j""")


# ---------------------------------------------------------------- profiling and data quality

INCIDENT_COLUMNS = [f.name for f in INCIDENTES_SCHEMA.fields]
SUMMARY_COLUMNS = ["duracao_horas", "horas_ate_resolucao", "prioridade_num", "score_risco_operacional", "kpi_status_int"]
CORRELATION_COLUMNS = SUMMARY_COLUMNS + ["possui_pai", "excedeu_tempo_esperado"]
FREQUENCY_COLUMNS = ["grupo_designado", "prioridade_num", "categoria_f", "produto_f", "codigo_fechamento_f", "status",
                     "aberto_por"]
# Types of the silver output columns plus the three flags compared by the identical-pairs check.
PAIR_COLUMN_TYPES = {
    "numero": "string", "aberto": "timestamp", "grupo_designado": "string", "prioridade_num": "int",
    "produto_f": "string", "categoria_f": "string", "subcategoria_f": "string", "codigo_fechamento_f": "string",
    "kpi_status_int": "int", "possui_pai": "boolean", "duracao_horas": "double", "horas_ate_resolucao": "double",
    "triagem_incompleta": "boolean", "fechado_sem_tecnico": "boolean", "excedeu_tempo_esperado": "boolean",
    "target_risco_sla": "int", "score_risco_operacional": "int", "is_filho_de_problema": "boolean",
    "foi_resolvido": "boolean", "exige_intervencao": "boolean",
}


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and percentages of every raw column over current tickets."""
    return prof_ops.null_profile(load_current(spark, data_dir))


NULL_PROFILE_SQL = with_silver("\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS coluna, count(*) FILTER (WHERE {c} IS NULL) AS n_nulos, "
    f"100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS pct_nulo, "
    f"100.0 - 100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS pct_preenchido FROM cur" for c in INCIDENT_COLUMNS))


def nullity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of missingness between raw columns over current tickets."""
    return prof_ops.nullity_correlation(load_current(spark, data_dir))


NULLITY_CORRELATION_SQL = with_silver(""",
nc AS (SELECT count(*) AS n, """ + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in INCIDENT_COLUMNS) + """ FROM cur),
mixed AS (SELECT c FROM (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS c FROM nc WHERE {c} > 0 AND {c} < n" for c in INCIDENT_COLUMNS) + """)),
pairs AS (""" + " UNION ALL ".join(
    f"SELECT '{a}' AS coluna_a, '{b}' AS coluna_b, corr(({a} IS NULL)::INT, ({b} IS NULL)::INT) AS correlacao FROM cur"
    for a in INCIDENT_COLUMNS for b in INCIDENT_COLUMNS if a != b) + """)
SELECT * FROM pairs WHERE coluna_a IN (SELECT c FROM mixed) AND coluna_b IN (SELECT c FROM mixed)""")


def column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values, nulls and top value of every silver column."""
    s = cut_lineage(silver_ops.silver_tickets(read_incidentes(spark, data_dir)))
    return prof_ops.column_audit(s, silver_ops.SILVER_COLUMNS)


def _text_sql(c: str) -> str:
    t = PAIR_COLUMN_TYPES[c]
    if t == "double":
        return f"regexp_replace(regexp_replace(CAST(CAST({c} AS DECIMAL(38, 15)) AS VARCHAR), '0+$', ''), '\\.$', '')"
    if t == "timestamp":
        return f"strftime({c}, '%Y-%m-%d %H:%M:%S')"
    if t == "boolean":
        return f"CASE WHEN {c} THEN 'true' WHEN NOT {c} THEN 'false' END"
    return f"CAST({c} AS VARCHAR)"


COLUMN_AUDIT_SQL = with_silver(""",
lv AS (""" + " UNION ALL ".join(f"SELECT '{c}' AS coluna, {_text_sql(c)} AS valor FROM silver" for c in silver_ops.SILVER_COLUMNS) + """),
vc AS (SELECT coluna, valor, count(*) AS c FROM lv GROUP BY 1, 2),
tp AS (SELECT coluna, valor, c FROM vc WHERE valor IS NOT NULL QUALIFY row_number() OVER (PARTITION BY coluna ORDER BY c DESC, valor ASC) = 1),
rows_ AS (SELECT count(*) AS n FROM silver)
SELECT vc.coluna, count(*) AS n_distintos, 100.0 * coalesce(sum(vc.c) FILTER (WHERE vc.valor IS NULL), 0) / (SELECT n FROM rows_) AS pct_nulo,
  any_value(tp.valor) AS valor_top, 100.0 * any_value(tp.c) / (SELECT n FROM rows_) AS pct_top, count(*) = 1 AS constante
FROM vc LEFT JOIN tp USING (coluna) GROUP BY vc.coluna""")


def identical_column_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of silver columns of one type that are equal on every row (null equals null)."""
    s = load_silver(spark, data_dir)
    d = s.select(*silver_ops.SILVER_COLUMNS, s.possui_pai.alias("is_filho_de_problema"), "foi_resolvido",
                 F.lit(True).alias("exige_intervencao"))
    return prof_ops.identical_column_pairs(d)


IDENTICAL_COLUMN_PAIRS_SQL = with_silver(""",
d AS (SELECT *, possui_pai AS is_filho_de_problema, true AS exige_intervencao FROM silver)
""" + " UNION ALL ".join(
    f"SELECT '{a}' AS coluna_a, '{b}' AS coluna_b FROM d HAVING bool_and({a} IS NOT DISTINCT FROM {b})"
    for a in sorted(PAIR_COLUMN_TYPES) for b in sorted(PAIR_COLUMN_TYPES)
    if a < b and PAIR_COLUMN_TYPES[a] == PAIR_COLUMN_TYPES[b]))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles, p90, p99 and max of numeric silver columns."""
    return prof_ops.numeric_summary(load_silver(spark, data_dir, reused=True), SUMMARY_COLUMNS)


NUMERIC_SUMMARY_SQL = with_silver("\n" + " UNION ALL ".join(
    f"SELECT '{c}' AS coluna, count({c}) AS n, avg({c}) AS media, stddev_samp({c}) AS desvio, min({c}) AS minimo, "
    f"quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75, "
    f"quantile_cont({c}, 0.9) AS p90, quantile_cont({c}, 0.99) AS p99, max({c}) AS maximo FROM silver"
    for c in SUMMARY_COLUMNS))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson and Spearman correlations between numeric silver columns in long form."""
    return prof_ops.correlation_matrix(load_silver(spark, data_dir), CORRELATION_COLUMNS)


def _corr_pair_sql(a: str, b: str) -> str:
    return (f"SELECT '{a}' AS coluna_a, '{b}' AS coluna_b, "
            f"CASE WHEN stddev_pop(x) > 0 AND stddev_pop(y) > 0 THEN corr(x, y) END AS pearson, "
            f"CASE WHEN stddev_pop(rx) > 0 AND stddev_pop(ry) > 0 THEN corr(rx, ry) END AS spearman FROM ("
            f"SELECT x, y, (rank() OVER (ORDER BY x) * 2 + count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx, "
            f"(rank() OVER (ORDER BY y) * 2 + count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM ("
            f"SELECT CAST({a} AS DOUBLE) AS x, CAST({b} AS DOUBLE) AS y FROM silver WHERE {a} IS NOT NULL AND {b} IS NOT NULL))")


CORRELATION_MATRIX_SQL = with_silver("\n" + " UNION ALL ".join(
    _corr_pair_sql(a, b) for a in CORRELATION_COLUMNS for b in CORRELATION_COLUMNS if a != b))


def frequency_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value counts and shares of categorical silver columns, for all tickets and uncategorised ones."""
    return prof_ops.frequency_tables(load_silver(spark, data_dir), FREQUENCY_COLUMNS)


FREQUENCY_TABLES_SQL = with_silver(""",
sub AS (SELECT 'todos' AS subconjunto, * FROM silver UNION ALL SELECT 'sem_categoria', * FROM silver WHERE categoria IS NULL),
sz AS (SELECT subconjunto, count(*) AS rows_ FROM sub GROUP BY 1),
lv AS (""" + " UNION ALL ".join(
    f"SELECT subconjunto, '{c}' AS coluna, CAST({c} AS VARCHAR) AS valor FROM sub" for c in FREQUENCY_COLUMNS) + """)
SELECT subconjunto, coluna, valor, count(*) AS n, 100.0 * count(*) / any_value(rows_) AS pct
FROM lv JOIN sz USING (subconjunto) GROUP BY 1, 2, 3""")


def raw_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and unexpected columns of the raw extract against the expected source schema."""
    return prof_ops.raw_schema_check(spark, data_dir)


RAW_SCHEMA_CHECK_SQL = """
WITH exp AS (SELECT unnest([""" + ", ".join(f"'{c}'" for c in EXPECTED_SOURCE_COLUMNS) + """]) AS c),
act AS (SELECT column_name AS c FROM (DESCRIBE incidentes))
SELECT c AS coluna, 'faltando' AS situacao FROM exp WHERE c NOT IN (SELECT c FROM act)
UNION ALL SELECT c, 'extra' FROM act WHERE c NOT IN (SELECT c FROM exp)"""


SILVER_QUALITY_CHECKS_SQL = with_silver("""
SELECT checagem, violacoes, violacoes = 0 AS ok FROM (
  SELECT count(*) FILTER (WHERE numero IS NULL) AS nulos_numero, count(*) FILTER (WHERE aberto IS NULL) AS nulos_aberto,
    count(*) FILTER (WHERE grupo_designado IS NULL) AS nulos_grupo_designado,
    count(*) FILTER (WHERE prioridade_num IS NULL) AS nulos_prioridade_num,
    count(*) FILTER (WHERE kpi_status_int IS NULL) AS nulos_kpi_status_int,
    count(*) FILTER (WHERE target_risco_sla IS NULL) AS nulos_target_risco_sla,
    count(*) FILTER (WHERE NOT prioridade_num BETWEEN 1 AND 5) AS dominio_prioridade,
    count(*) FILTER (WHERE kpi_status_int NOT IN (-1, 0, 1)) AS dominio_kpi,
    count(*) FILTER (WHERE target_risco_sla NOT IN (0, 1)) AS dominio_alvo,
    count(*) FILTER (WHERE duracao_horas < 0) AS dominio_duracao,
    count(*) FILTER (WHERE NOT score_risco_operacional BETWEEN 0 AND 8) AS dominio_score
  FROM silver) UNPIVOT (violacoes FOR checagem IN (nulos_numero, nulos_aberto, nulos_grupo_designado, nulos_prioridade_num,
    nulos_kpi_status_int, nulos_target_risco_sla, dominio_prioridade, dominio_kpi, dominio_alvo, dominio_duracao, dominio_score))""")


RECURRENCE_CTES = """,
ref AS (SELECT max(CAST(aberto AS DATE)) AS r FROM silver),
w AS (SELECT produto_f, categoria_f, subcategoria_f, CAST(aberto AS DATE) AS ds,
             CAST(aberto AS DATE) >= (SELECT r FROM ref) - 29 AS now_
      FROM silver WHERE CAST(aberto AS DATE) >= (SELECT r FROM ref) - 59),
g AS (
  SELECT 'produto' AS granularidade, produto_f AS produto, NULL AS categoria, NULL AS subcategoria,
    count(*) FILTER (WHERE now_) AS volume_atual, count(*) FILTER (WHERE NOT now_) AS volume_baseline,
    count(DISTINCT ds) FILTER (WHERE now_) AS dias_atual FROM w GROUP BY produto_f
  UNION ALL SELECT 'categoria', NULL, categoria_f, NULL, count(*) FILTER (WHERE now_), count(*) FILTER (WHERE NOT now_),
    count(DISTINCT ds) FILTER (WHERE now_) FROM w GROUP BY categoria_f
  UNION ALL SELECT 'produto_categoria', produto_f, categoria_f, NULL, count(*) FILTER (WHERE now_), count(*) FILTER (WHERE NOT now_),
    count(DISTINCT ds) FILTER (WHERE now_) FROM w GROUP BY produto_f, categoria_f
  UNION ALL SELECT 'categoria_subcategoria', NULL, categoria_f, subcategoria_f, count(*) FILTER (WHERE now_),
    count(*) FILTER (WHERE NOT now_), count(DISTINCT ds) FILTER (WHERE now_) FROM w GROUP BY categoria_f, subcategoria_f
),
rec AS (
  SELECT (SELECT r FROM ref) AS janela_referencia, granularidade, concat_ws(' | ', produto, categoria, subcategoria) AS entidade,
    produto, categoria, subcategoria, volume_atual, volume_baseline, dias_atual,
    CASE WHEN volume_baseline <> 0 THEN 100.0 * (volume_atual - volume_baseline) / volume_baseline END AS delta_pct,
    100.0 * dias_atual / 30 AS cobertura_pct
  FROM g
),
rec_out AS (
  SELECT *, CASE WHEN volume_atual < 5 THEN 'volume_insuficiente' WHEN delta_pct IS NULL THEN 'novo_padrao'
    WHEN cobertura_pct < 30 AND delta_pct > 50 THEN 'pico_pontual'
    WHEN cobertura_pct >= 50 AND delta_pct > 20 THEN 'recorrente_crescente'
    WHEN cobertura_pct >= 50 AND delta_pct < -20 THEN 'recorrente_em_queda'
    WHEN cobertura_pct >= 50 THEN 'recorrente_estavel' ELSE 'sem_padrao_claro' END AS status_recorrencia
  FROM rec
)"""

OPERATIONAL_RECURRENCE_SQL = with_silver(RECURRENCE_CTES + "\nSELECT * FROM rec_out")


# ---------------------------------------------------------------- clustering

def _standin_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_silver(spark, data_dir, reused=True).withColumn("cluster_id", clu_ops.standin_cluster())


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster profile over the deterministic stand-in labels (priority-based)."""
    return clu_ops.cluster_profile(_standin_labelled(spark, data_dir))


CLUSTER_STANDIN_CTE = """,
lab AS (SELECT *, CASE WHEN prioridade_num IN (1, 2) THEN 'A' WHEN prioridade_num = 3 THEN 'B'
                       WHEN prioridade_num = 4 THEN 'C' ELSE 'D' END AS cluster_id FROM silver),
prof AS (
  SELECT cluster_id, count(*) AS n, 100.0 * count(*) / (SELECT count(*) FROM silver) AS pct_volume,
    100.0 * avg(foi_resolvido::INT) AS taxa_resolucao, avg(horas_ate_resolucao) AS duracao_media_horas,
    100.0 * avg(excedeu_tempo_esperado::INT) AS taxa_excedeu, quantile_cont(duracao_horas, 0.5) AS mediana_duracao,
    quantile_cont(duracao_horas, 0.25) AS p25_duracao, quantile_cont(duracao_horas, 0.75) AS p75_duracao
  FROM lab GROUP BY cluster_id
)"""

CLUSTER_PROFILE_SQL = with_silver(CLUSTER_STANDIN_CTE + "\nSELECT * FROM prof")


def cluster_normalised_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return clu_ops.cluster_normalised_profile(_standin_labelled(spark, data_dir))


CLUSTER_NORMALISED_PROFILE_SQL = with_silver(CLUSTER_STANDIN_CTE + """,
m AS (SELECT cluster_id, avg(duracao_horas) AS duracao, avg(horas_ate_resolucao) AS resolucao, avg(possui_pai::INT) AS pai,
        avg(excedeu_tempo_esperado::INT) AS excedeu, avg(score_risco_operacional) AS score, avg(ln(1 + duracao_horas)) AS log_duracao
      FROM lab GROUP BY cluster_id),
l AS (SELECT * FROM m UNPIVOT (valor FOR metrica IN (duracao, resolucao, pai, excedeu, score, log_duracao)))
SELECT cluster_id, metrica, valor,
  (valor - min(valor) OVER (PARTITION BY metrica)) / (max(valor) OVER (PARTITION BY metrica) - min(valor) OVER (PARTITION BY metrica) + 1e-9) AS valor_norm
FROM l""")


def iqr_row_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets flagged for removal when most clustering features fall outside the IQR fences."""
    return clu_ops.iqr_row_filter(clu_ops.cause_columns(load_silver(spark, data_dir))).select("numero", "n_fora", "removido")


IQR_ROW_FILTER_SQL = with_silver(""",
f AS (SELECT numero, duracao_horas AS f1, horas_ate_resolucao AS f2, CAST(prioridade_num AS DOUBLE) AS f3,
             CAST(score_risco_operacional AS DOUBLE) AS f4, CAST(hour(aberto) AS DOUBLE) AS f5 FROM silver),
q AS (SELECT """ + ", ".join(f"quantile_cont(f{i}, 0.25) AS a{i}, quantile_cont(f{i}, 0.75) AS b{i}" for i in range(1, 6)) + """ FROM f),
o AS (SELECT numero, """ + " + ".join(
    f"CASE WHEN f{i} IS NOT NULL AND f{i} >= a{i} - 1.5 * (b{i} - a{i}) AND f{i} <= b{i} + 1.5 * (b{i} - a{i}) THEN 0 ELSE 1 END"
    for i in range(1, 6)) + """ AS n_fora FROM f, q)
SELECT numero, CAST(n_fora AS INTEGER) AS n_fora, n_fora > 2.5 AS removido FROM o""")


def tail_anomaly_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular versus tail-anomaly tickets by the 95th percentiles of duration and hours to resolution."""
    return clu_ops.tail_anomaly_split(load_silver(spark, data_dir, reused=True)).select("numero", "anomalo")


TAIL_ANOMALY_SPLIT_SQL = with_silver(""",
q AS (SELECT quantile_cont(duracao_horas, 0.95) AS pd, quantile_cont(horas_ate_resolucao, 0.95) AS pr FROM silver)
SELECT numero, coalesce(duracao_horas > pd, false) OR coalesce(horas_ate_resolucao > pr, false) AS anomalo FROM silver, q""")


def cluster_taxonomy_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated cluster taxonomy with the manual revisions applied field by field."""
    return clu_ops.cluster_taxonomy_update(read_table(spark, data_dir, "perfis_cluster"),
                                           read_table(spark, data_dir, "perfis_cluster_revisoes"))


TAXONOMY_CTE = """,
tax AS (
  SELECT p.cluster_id,
    coalesce((SELECT r.nome_perfil FROM perfis_cluster_revisoes r WHERE r.cluster_id = p.cluster_id AND r.nome_perfil IS NOT NULL
              ORDER BY r.revisado_em DESC, r.revisao_id DESC LIMIT 1), p.nome_perfil) AS nome_perfil,
    coalesce((SELECT r.descricao_curta FROM perfis_cluster_revisoes r WHERE r.cluster_id = p.cluster_id AND r.descricao_curta IS NOT NULL
              ORDER BY r.revisado_em DESC, r.revisao_id DESC LIMIT 1), p.descricao_curta) AS descricao_curta,
    coalesce((SELECT r.tags FROM perfis_cluster_revisoes r WHERE r.cluster_id = p.cluster_id AND r.tags IS NOT NULL
              ORDER BY r.revisado_em DESC, r.revisao_id DESC LIMIT 1), p.tags) AS tags,
    p.cor_hex, p.modelo_versao_referencia
  FROM perfis_cluster p
)"""

CLUSTER_TAXONOMY_UPDATE_SQL = "WITH " + TAXONOMY_CTE.lstrip(",\n") + "\nSELECT * FROM tax"


def cluster_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revised taxonomy joined with the stand-in cluster profile; tags as a trimmed list."""
    tax = cluster_taxonomy_update(spark, data_dir)
    return clu_ops.cluster_cards(tax, cluster_profile(spark, data_dir))


CLUSTER_CARDS_SQL = with_silver(CLUSTER_STANDIN_CTE + TAXONOMY_CTE + """
SELECT t.cluster_id, t.nome_perfil, t.descricao_curta, list_transform(string_split(t.tags, ','), lambda x: trim(x)) AS tags_lista,
  t.cor_hex, coalesce(p.n, 0) AS n, p.pct_volume, p.taxa_resolucao, p.duracao_media_horas, p.taxa_excedeu
FROM tax t LEFT JOIN prof p USING (cluster_id)""")


def incident_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole clustering job; every silver ticket gets a cluster A..D (k-means, k = 4).

    Writes the assignment, the cluster profile fact (replaced each run) and the comparison with a run
    that leaves out the tail and multivariate anomalies into a fresh folder; returns the assignment.
    """
    return jobs.run_clustering(spark, load_silver(spark, data_dir, reused=True), work_dir(spark, "clustering"))


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three principal components of the scaled cause features with their explained variance ratios."""
    return clu_ops.pca_projection(load_silver(spark, data_dir, reused=True))


def cluster_k_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette, Davies-Bouldin and inertia for k = 2..8 with the best k per metric."""
    return clu_ops.k_diagnosis(load_silver(spark, data_dir, reused=True))


def multivariate_anomaly_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """About five percent of tickets flagged by a robust multivariate score, united with tail anomalies."""
    return clu_ops.multivariate_anomaly_flag(load_silver(spark, data_dir, reused=True))


# ---------------------------------------------------------------- whole jobs (write, then return the result)

def warehouse_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole warehouse load into a fresh folder of the shared checkpoint area; returns the fact."""
    return jobs.load_warehouse(spark, read_incidentes(spark, data_dir), work_dir(spark, "warehouse"))


def incident_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact loaded from extracts before 2026, then upserted with the fact of all extracts."""
    out = jobs.incident_fact_upsert(spark, read_incidentes(spark, data_dir), work_dir(spark, "fact-upsert"))
    return out.select("incident_sk", "incident_id", "kpi_status_int", "target_risco_sla", "duracao_horas", "encerrado_at")


INCIDENT_FACT_UPSERT_SQL = """
WITH """ + silver_ops.SILVER_CTES.replace("FROM incidentes", "FROM src") .replace("cur AS (", "src AS (SELECT * FROM incidentes),\ncur AS (", 1) + """,
late AS (SELECT md5(numero) AS incident_sk, numero AS incident_id, kpi_status_int, target_risco_sla, duracao_horas,
                encerrado AS encerrado_at FROM silver)
SELECT * FROM late
UNION ALL
SELECT * FROM (
  WITH """ + silver_ops.SILVER_CTES.replace("FROM incidentes", "FROM src").replace(
    "cur AS (", "src AS (SELECT * FROM incidentes WHERE extraido_em < TIMESTAMP '2026-01-01'),\ncur AS (", 1) + """
  SELECT md5(numero) AS incident_sk, numero AS incident_id, kpi_status_int, target_risco_sla, duracao_horas,
         encerrado AS encerrado_at FROM silver)
WHERE incident_sk NOT IN (SELECT incident_sk FROM late)"""


def band_table_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual target bands seeded (insert-if-absent by hashed key) into a fresh band table."""
    return jobs.seed_band_table(spark, read_table(spark, data_dir, "metas_sla_anual"), work_dir(spark, "bands"))


BAND_TABLE_SEED_SQL = kpi.BAND_TABLE_SEED_SQL


def feature_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the four feature marts and report their row counts and check results."""
    return jobs.run_feature_marts(spark, read_incidentes(spark, data_dir), work_dir(spark, "marts"))


def total_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole total-volume forecast job; returns the seven forecast rows of the last origin."""
    out = jobs.run_total_volume_forecast(spark, read_incidentes(spark, data_dir), work_dir(spark, "forecast"))
    return out["forecast"]


def team_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tiered per-team forecast written by origin; returns the rows of the last origin."""
    return jobs.run_team_forecast(spark, read_incidentes(spark, data_dir), work_dir(spark, "team-forecast"))


def product_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product split of the latest total forecast, top ten products, written by origin.

    The total forecast read here is the stand-in of the share split (mean of the last seven days),
    written by origin first so that the job reads it back like a production run would.
    """
    raw = read_incidentes(spark, data_dir)
    base = work_dir(spark, "product-forecast")
    total = fc_ops.last_days_mean_forecast(load_series(spark, data_dir).filter("serie = 'total'"))
    total_path = os.path.join(base, "fct_previsao_diaria_total")
    sinks.replace_origin(total.select("origem", "h", "ds", "yhat"), total_path)
    return jobs.run_product_forecast(spark, raw, total_path, os.path.join(base, "fct_previsao_produto"))


PRODUCT_FORECAST_SQL = with_silver(FORECAST_SPLIT_CTES + """,
p AS (SELECT * FROM split WHERE dimensao = 'produto'),
r AS (SELECT valor, row_number() OVER (ORDER BY share DESC, valor ASC) AS rank_produto FROM (SELECT DISTINCT valor, share FROM p))
SELECT md5(strftime(origem, '%Y-%m-%d') || '|' || p.valor || '|' || strftime(ds, '%Y-%m-%d')) AS forecast_sk, origem,
       p.valor AS produto, rank_produto, h, ds, share, yhat
FROM p JOIN r USING (valor) WHERE rank_produto <= 10""")


EXPORT_MANIFEST_SQL = with_silver(RECURRENCE_CTES + """
SELECT 'silver_tickets' AS tabela, 'numero' AS chave, 'substitui' AS modo_carga, (SELECT count(*) FROM silver) AS linhas
UNION ALL SELECT 'fct_incidentes', 'incident_sk', 'upsert', (SELECT count(*) FROM silver)
UNION ALL SELECT 'dim_grupo', 'grupo_designado', 'upsert', (SELECT count(DISTINCT grupo_designado) FROM silver)
UNION ALL SELECT 'dim_tempo', 'data_abertura', 'upsert', (SELECT count(DISTINCT CAST(aberto AS DATE)) FROM silver)
UNION ALL SELECT 'ml_forecast_dataset', 'data_abertura', 'truncate_insert', (SELECT count(DISTINCT CAST(aberto AS DATE)) FROM silver)
UNION ALL SELECT 'fct_recorrencia_operacional', 'granularidade+entidade', 'truncate_insert', (SELECT count(*) FROM rec_out)
UNION ALL SELECT 'fct_risco_incidente', 'numero', 'truncate_insert', (SELECT count(*) FROM silver)""")


# ---------------------------------------------------------------- panel and dashboards


PANEL_CTES = series_ops.SERIES_CTES + """,
mart AS (SELECT CAST(aberto AS DATE) AS d, count(*) AS total, 100.0 * count(*) FILTER (WHERE target_risco_sla = 1) / count(*) AS pv
         FROM silver GROUP BY 1),
ft AS (SELECT max(ds) AS origem, avg(y) AS yt FROM (SELECT * FROM series WHERE serie = 'total' ORDER BY ds DESC LIMIT 7))"""

PANEL_SERIES_SQL = with_silver(PANEL_CTES + """
SELECT * FROM (SELECT 'historico' AS tipo, d AS ds, CAST(total AS DOUBLE) AS y FROM mart ORDER BY d DESC LIMIT 30)
UNION ALL
SELECT 'previsao', CAST(origem + r.h * INTERVAL 1 DAY AS DATE), yt FROM ft, range(1, 8) r(h)""")


PANEL_HEADLINE_SQL = with_silver(PANEL_CTES + """,
h AS (SELECT (SELECT yt FROM ft) AS d1, (SELECT yt FROM ft) AS media_7, (SELECT avg(total) FROM mart) AS media_historica,
        (SELECT avg(pv) FROM (SELECT pv FROM mart ORDER BY d DESC LIMIT 14)) AS pct_violacao_14)
SELECT d1, media_7, media_historica,
  CASE WHEN media_historica <> 0 THEN 100.0 * (media_7 - media_historica) / media_historica END AS variacao_pct, pct_violacao_14,
  CASE WHEN pct_violacao_14 <= 1.0 THEN 'baixo' WHEN pct_violacao_14 <= 2.5 THEN 'medio' ELSE 'alto' END AS risco_ola
FROM h""")


def _production_inputs(spark: SparkSession, data_dir: str):
    s = load_silver(spark, data_dir, reused=True)
    series = series_ops.daily_volume_series(s)
    total = series.filter("serie = 'total'")
    regime = series_ops.regime_start(total)
    fc = fc_ops.production_forecast(total, regime)
    return s, series, regime, fc


def _production_split(s: DataFrame, regime: DataFrame, fc: DataFrame) -> DataFrame:
    start = regime.select("inicio_regime").scalar()
    return fc_ops.share_split(fc.select("origem", "h", "ds", "yhat"), fc_ops.historical_shares(s, start))


def _clustered_profile(spark: SparkSession, data_dir: str, s: DataFrame):
    named, _, _ = clu_ops.fit_clusters(s)
    labelled = s.join(named.select("numero", "cluster_id"), "numero")
    return clu_ops.cluster_profile(labelled), labelled


# ---------------------------------------------------------------- SLA-risk model

_RISK_CONTEXTS: dict = {}


def _input_stamp(spark: SparkSession, data_dir: str) -> tuple:
    """(path, modification time, length) of the raw extracts, to key materialised intermediates."""
    path = os.path.join(data_dir, "incidentes.parquet")
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    st = fs.getContentSummary(p)
    return path, fs.getFileStatus(p).getModificationTime(), st.getLength(), st.getFileCount()


def risk_context(spark: SparkSession, data_dir: str) -> "RiskContext":
    """The risk context of these inputs, built once per session and reused while the input is unchanged."""
    key = (spark.sparkContext.applicationId, _input_stamp(spark, data_dir))
    ctx = _RISK_CONTEXTS.get(key)
    if ctx is None:
        ctx = RiskContext(spark, data_dir)
        _RISK_CONTEXTS.clear()
        _RISK_CONTEXTS[key] = ctx
    return ctx


#: What the SLA-risk queries read of each silver ticket; anything else would be stored, sorted and joined for nothing.
RISK_COLUMNS = ["numero", "aberto", "prioridade_num", "grupo_designado", "categoria", "categoria_f", "subcategoria_f", "possui_pai",
                "duracao_horas", "excedeu_tempo_esperado"]


class RiskContext:
    """Shared inputs of the SLA-risk queries: silver, population frame with features and flags."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.silver = cut_lineage(load_silver(spark, data_dir).select(*RISK_COLUMNS))
        pop = risk_ops.modelling_population(self.silver.drop("categoria_f", "subcategoria_f"))
        causal = risk_ops.causal_load_features(pop)
        smoothed = risk_ops.smoothed_team_rate(causal).select("numero", "taxa_time", "flag_carga", "flag_taxa")
        # reused by every fit and table below: materialise once and cut the lineage
        self.frame = cut_lineage(rm_ops.model_frame(causal, self.silver).join(smoothed, "numero"))
        self.train = self.frame.filter("particao = 'treino'")
        self.valid = self.frame.filter("particao = 'validacao'")
        self.test = self.frame.filter("particao = 'teste'")
        self.data_dir = data_dir

    @property
    def concepts(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "conceitos_feature")

    @cached_property
    def model(self) -> rm_ops.RiskModel:
        return rm_ops.fit_risk_model(self.train, self.valid)

    @cached_property
    def scored(self) -> DataFrame:
        return store_columns(rm_ops.score_risk(self.model, self.frame))

    @cached_property
    def explained(self) -> DataFrame:
        """Contributions to every ticket's score, one row per ticket."""
        return store_columns(rm_ops.ticket_attributions(self.model, self.frame)[0])


def sla_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole risk job: seed-averaged boosted trees, isotonic calibration, F1 thresholds, metrics per
    partition (raw and calibrated), in long form."""
    ctx = risk_context(spark, data_dir)
    valid, test = ctx.scored.filter("particao = 'validacao'"), ctx.scored.filter("particao = 'teste'")
    thr = eval_ops.f1_threshold_search(valid).filter("estrato = 'global'").select("threshold").scalar()
    calibrated = eval_ops.isotonic_calibration(valid, test).select("numero", F.col("s_calibrado").alias("s"))
    test_cal = test.drop("s").join(calibrated, "numero")
    parts = []
    for modelo, part, df in (("gbt_media_sementes", "validacao", valid), ("gbt_media_sementes", "teste", test),
                             ("gbt_calibrado", "teste", test_cal)):
        m = eval_ops.classifier_evaluation(df, threshold=0.5)
        parts.append(m.select(F.lit(modelo).alias("modelo"), F.lit(part).alias("particao"), "metrica", "valor"))
    parts.append(spark.createDataFrame([("gbt_media_sementes", "validacao", "threshold_f1", None)],
                                       "modelo string, particao string, metrica string, valor double")
                 .withColumn("valor", F.lit(thr).cast("double")))
    out = parts[0]
    for p_ in parts[1:]:
        out = out.unionByName(p_)
    return rm_ops.with_targets(out)


def feature_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-ticket additive log-odds contribution of each business feature, with importance and rank."""
    ctx = risk_context(spark, data_dir)
    imp = rm_ops.feature_importance(ctx.explained).select("feature", "importancia", "rank")
    return rm_ops.by_feature(ctx.explained).join(F.broadcast(imp), "feature")  # one row per feature


def concept_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute contribution per business concept (contributions summed inside the concept)."""
    ctx = risk_context(spark, data_dir)
    return rm_ops.concept_importance(ctx.explained, ctx.concepts)


def top_risk_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirty highest-risk tickets with every feature contribution, direction and rank."""
    ctx = risk_context(spark, data_dir)
    return rm_ops.top_risk_waterfall(ctx.scored, ctx.explained)


def ticket_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score, priority peer median, excess and three leading factors per ticket, with a message."""
    ctx = risk_context(spark, data_dir)
    return rm_ops.ticket_explanations(ctx.scored, ctx.explained)


def reason_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate violation reasons per priority: base rate, rate with and without, lift, coverage."""
    return rm_ops.reason_lift(risk_context(spark, data_dir).frame)


def temporal_window_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk model refitted on four sliding chronological windows; metrics per window, mean and deviation."""
    ctx = risk_context(spark, data_dir)
    return rm_ops.window_backtest(ctx.frame)


def split_protocol_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random against chronological splits, on the whole silver population and on the model scope."""
    ctx = risk_context(spark, data_dir)
    everyone = risk_ops.causal_load_features(risk_ops.modelling_population(ctx.silver.drop("categoria_f", "subcategoria_f"), scope_only=False))
    return rm_ops.split_protocols(ctx.frame, cut_lineage(rm_ops.model_frame(everyone, ctx.silver)))


# ---------------------------------------------------------------- further analyses of the same domain

def rate_pivots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exceeded-time rate by ticket-order decile × priority and by parent flag × priority (wide)."""
    s = load_silver(spark, data_dir, reused=True)
    idx = global_index(s, ["numero"], name="t")
    return eda.rate_pivots(idx.withColumn("n_pop", s.select(F.count(F.lit(1))).scalar()))


RATE_PIVOTS_SQL = with_silver(""",
ix AS (SELECT *, row_number() OVER (ORDER BY numero) - 1 AS t, count(*) OVER () AS n_pop FROM silver),
l AS (SELECT 'decil' AS tabela, CAST(CAST(floor(10 * t / n_pop) + 1 AS INTEGER) AS VARCHAR) AS linha, prioridade_num, excedeu_tempo_esperado::INT AS e FROM ix
      UNION ALL SELECT 'pai', CASE WHEN possui_pai THEN 'true' ELSE 'false' END, prioridade_num, excedeu_tempo_esperado::INT FROM ix)
SELECT tabela, linha, """ + ", ".join(f"avg(e) FILTER (WHERE prioridade_num = {p}) AS taxa_p{p}" for p in range(1, 6)) + """
FROM l GROUP BY 1, 2""")


def factor_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed rate of exceeded time per value of each opening attribute, against the other tickets of the priority."""
    return rm_ops.factor_evidence(risk_context(spark, data_dir).frame)


FACTOR_EVIDENCE_SQL = with_silver(POPULATION_CTES + """,
v AS (
  UNPIVOT (SELECT numero, prioridade_num, y, categoria_f AS categoria, CAST(dayofweek(aberto) AS VARCHAR) AS dia_semana_num, grupo_designado,
             ['Madrugada', 'Manha', 'Tarde', 'Noite'][hour(aberto) // 6 + 1] AS turno_abertura FROM pop)
  ON categoria, dia_semana_num, grupo_designado, turno_abertura INTO NAME atributo VALUE valor
)
SELECT prioridade_num, atributo, valor, count(*) AS n, avg(y) AS taxa,
  (SELECT avg(y) FROM v o WHERE o.prioridade_num = v.prioridade_num AND o.atributo = v.atributo AND o.valor <> v.valor) AS taxa_demais
FROM v GROUP BY 1, 2, 3""")


def reason_accumulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation rate by number of accumulated reasons per priority, with lift over its base rate."""
    return rm_ops.reason_accumulation(risk_context(spark, data_dir).frame)


def dominant_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticket the flagged reason of highest lift in its priority and the number of reasons."""
    frame = risk_context(spark, data_dir).frame
    return rm_ops.dominant_reason(frame, rm_ops.reason_lift(frame))


BAND_BUSINESS_METRICS_SQL = RISK_SCORING_FACT_SQL.replace("\nSELECT numero, score, CASE WHEN validado", ",\nrf AS (SELECT numero, score, CASE WHEN validado", 1) + """)
SELECT escopo_modelo, faixa_risco, count(*) AS n, avg(y_real) AS taxa_real, avg(predicao) AS taxa_prevista,
       avg(score) AS score_medio, 100.0 * count(*) / (SELECT count(*) FROM rf) AS pct_tickets
FROM rf GROUP BY 1, 2"""


PANEL_PRIORITY_SQL = with_silver(FORECAST_SPLIT_CTES + """,
hist AS (SELECT CAST(prioridade_num AS VARCHAR) AS valor, count(*) / (SELECT count(DISTINCT CAST(aberto AS DATE)) FROM silver) AS media_historica
         FROM silver GROUP BY 1),
fc AS (SELECT valor, max(yhat) FILTER (WHERE h = 1) AS d1, avg(yhat) AS media_7 FROM split WHERE dimensao = 'prioridade' GROUP BY 1)
SELECT CAST(valor AS INTEGER) AS prioridade_num, d1, media_7, media_historica,
  CASE WHEN media_historica <> 0 THEN 100.0 * (media_7 - media_historica) / media_historica END AS variacao_pct
FROM fc LEFT JOIN hist USING (valor)""")


HASH_CONVENTION_CHECK_SQL = with_silver(""",
c AS (SELECT
  count(*) FILTER (WHERE md5(CASE WHEN CAST(prioridade_num AS DOUBLE) = floor(CAST(prioridade_num AS DOUBLE))
                                  THEN CAST(CAST(prioridade_num AS DOUBLE) AS BIGINT)::VARCHAR ELSE CAST(prioridade_num AS DOUBLE)::VARCHAR END)
                   <> md5(coalesce(CAST(prioridade_num AS VARCHAR), ''))) AS a,
  count(*) FILTER (WHERE md5(CASE WHEN status IS NULL THEN '' ELSE status END || codigo_fechamento_f)
                   <> md5(coalesce(status, '') || coalesce(codigo_fechamento_f, ''))) AS b
  FROM silver)
SELECT 'float_inteiro_igual_inteiro' AS checagem, a AS violacoes, a = 0 AS ok FROM c
UNION ALL SELECT 'nulo_igual_vazio', b, b = 0 FROM c""")


def reason_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets, violation rate and share per dominant candidate reason."""
    frame = risk_context(spark, data_dir).frame
    return rm_ops.reason_distribution(rm_ops.dominant_reason(frame, rm_ops.reason_lift(frame)), frame)


def high_risk_dominant_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dominant contribution among the 20 % highest-risk tickets: tickets, rate, mean score, lift."""
    ctx = risk_context(spark, data_dir)
    return rm_ops.high_risk_dominant_factor(ctx.scored, ctx.explained)


def clustering_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clustering quality with and without the tail and multivariate anomalies, with label agreement."""
    s = load_silver(spark, data_dir, reused=True)
    anomalies = clu_ops.multivariate_anomaly_flag(s).select("numero", "anomalo")
    return clu_ops.comparative_clustering(s, anomalies)[1]
