"""Each query against its DuckDB statement over the same sf0.01 tables."""

import pytest

from tixflow.plans import queries as Q

from tests.compare import assert_same


SERIES_CASES = [
    ("daily_volume_series", Q.daily_volume_series, Q.DAILY_VOLUME_SERIES_SQL),
    ("series_validation", Q.series_validation, Q.SERIES_VALIDATION_SQL),
    ("regime_start", Q.regime_start, Q.REGIME_START_SQL),
    ("level_break_ratios", Q.level_break_ratios, Q.LEVEL_BREAK_RATIOS_SQL),
    ("team_viability", Q.team_viability, Q.TEAM_VIABILITY_SQL),
    ("storm_days", Q.storm_days, Q.STORM_DAYS_SQL),
    ("weekday_share_profile", Q.weekday_share_profile, Q.WEEKDAY_SHARE_PROFILE_SQL),
    ("baseline_backtest", Q.baseline_backtest, Q.BASELINE_BACKTEST_SQL),
    ("backtest_accuracy", Q.backtest_accuracy, Q.BACKTEST_ACCURACY_SQL),
    ("weekly_total_error", Q.weekly_total_error, Q.WEEKLY_TOTAL_ERROR_SQL),
    ("interval_calibration", Q.interval_calibration, Q.INTERVAL_CALIBRATION_SQL),
    ("forecast_share_split", Q.forecast_share_split, Q.FORECAST_SHARE_SPLIT_SQL),
    ("team_pressure", Q.team_pressure, Q.TEAM_PRESSURE_SQL),
]


@pytest.mark.parametrize("name,fn,sql", SERIES_CASES, ids=[c[0] for c in SERIES_CASES])
def test_series_query_matches_sql(spark, sf_dir, duck, name, fn, sql):
    assert_same(fn(spark, sf_dir), duck, sql)


RISK_CASES = [
    ("chronological_split", Q.chronological_split, Q.CHRONOLOGICAL_SPLIT_SQL),
    ("causal_load_features", Q.causal_load_features, Q.CAUSAL_LOAD_FEATURES_SQL),
    ("smoothed_team_rate", Q.smoothed_team_rate, Q.SMOOTHED_TEAM_RATE_SQL),
    ("temporal_decile_profile", Q.temporal_decile_profile, Q.TEMPORAL_DECILE_PROFILE_SQL),
    ("classifier_evaluation", Q.classifier_evaluation, Q.CLASSIFIER_EVALUATION_SQL),
    ("metrics_by_priority", Q.metrics_by_priority, Q.METRICS_BY_PRIORITY_SQL),
    ("reliability_tables", Q.reliability_tables, Q.RELIABILITY_TABLES_SQL),
    ("f1_threshold_search", Q.f1_threshold_search, Q.F1_THRESHOLD_SEARCH_SQL),
    ("cost_policy_thresholds", Q.cost_policy_thresholds, Q.COST_POLICY_THRESHOLDS_SQL),
    ("roc_pr_curves", Q.roc_pr_curves, Q.ROC_PR_CURVES_SQL),
    ("gains_curve", Q.gains_curve, Q.GAINS_CURVE_SQL),
    ("risk_scoring_fact", Q.risk_scoring_fact, Q.RISK_SCORING_FACT_SQL),
]


@pytest.mark.parametrize("name,fn,sql", RISK_CASES, ids=[c[0] for c in RISK_CASES])
def test_risk_query_matches_sql(spark, sf_dir, duck, name, fn, sql):
    assert_same(fn(spark, sf_dir), duck, sql)


CLUSTER_CASES = [
    ("cluster_profile", Q.cluster_profile, Q.CLUSTER_PROFILE_SQL),
    ("cluster_normalised_profile", Q.cluster_normalised_profile, Q.CLUSTER_NORMALISED_PROFILE_SQL),
    ("iqr_row_filter", Q.iqr_row_filter, Q.IQR_ROW_FILTER_SQL),
    ("tail_anomaly_split", Q.tail_anomaly_split, Q.TAIL_ANOMALY_SPLIT_SQL),
    ("cluster_taxonomy_update", Q.cluster_taxonomy_update, Q.CLUSTER_TAXONOMY_UPDATE_SQL),
    ("cluster_cards", Q.cluster_cards, Q.CLUSTER_CARDS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CLUSTER_CASES, ids=[c[0] for c in CLUSTER_CASES])
def test_cluster_query_matches_sql(spark, sf_dir, duck, name, fn, sql):
    assert_same(fn(spark, sf_dir), duck, sql)
