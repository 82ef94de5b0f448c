"""Named queries for running the service desk: backlog, failures, incident families, reports and the daily refresh.

Like the other named queries, each takes ``(spark, data_dir)``; ``<NAME>_SQL`` states the same result for DuckDB.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tixflow.operators import backlog, evaluation, failures, families, marts, recommendations, report, risk, riskmodel, warehouse
from tixflow.operators.silver import SILVER_CTES, SILVER_TICKETS_SQL
from tixflow.plans import jobs
from tixflow.plans import queries as Q
from tixflow.plans.queries import load_current, load_silver, with_silver
from tixflow.session import cut_lineage, work_dir
from tixflow.sources.tables import read_incidentes


def incident_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets connected through parent references, one row per family."""
    return families.incident_families(load_current(spark, data_dir))


INCIDENT_FAMILIES_SQL = families.INCIDENT_FAMILIES_SQL


def open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open and overdue tickets per team at the end of each day."""
    return backlog.open_backlog(load_silver(spark, data_dir))


OPEN_BACKLOG_SQL = with_silver(backlog.OPEN_BACKLOG_SQL)


def config_item_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure dates, usual gap and next due date of every configuration item."""
    return failures.config_item_failures(load_silver(spark, data_dir))


CONFIG_ITEM_FAILURES_SQL = with_silver(failures.CONFIG_ITEM_FAILURES_SQL)


def warehouse_service_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse, then report from its stored tables by month, team and priority."""
    folder = work_dir(spark, "warehouse")
    jobs.load_warehouse(spark, read_incidentes(spark, data_dir), folder)
    return report.stored_service_report(spark, folder)


WAREHOUSE_SERVICE_REPORT_SQL = with_silver(report.SERVICE_REPORT_SQL)


def alert_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the alerts screen recommends, one row per rule that fires."""
    return recommendations.alert_recommendations(*(query(spark, data_dir) for query in (
        Q.panel_headline, Q.team_pressure, Q.cluster_profile, Q.forecast_share_split, Q.operational_recurrence)))


ALERT_RECOMMENDATIONS_SQL = f"""
WITH ph AS ({Q.PANEL_HEADLINE_SQL}), tp AS (SELECT * FROM ({Q.TEAM_PRESSURE_SQL}) WHERE h = 1), cp AS ({Q.CLUSTER_PROFILE_SQL}),
fs AS ({Q.FORECAST_SHARE_SPLIT_SQL}), rr AS ({Q.OPERATIONAL_RECURRENCE_SQL}),
r AS (
  SELECT 0 AS i, 'pico_volume_d1' AS regra_origem, 'D+1' AS alvo, 100.0 * (d1 - media_historica) / media_historica AS valor, NULL AS prioridade FROM ph
  UNION ALL (SELECT 1, 'pressao_operacional_equipe', grupo_designado, pressao_pct, CASE WHEN (SELECT bool_or(nivel = 'critico') FROM tp) THEN 'alta' ELSE 'media' END
             FROM tp WHERE (SELECT bool_or(nivel <> 'normal') FROM tp) ORDER BY pressao_pct DESC NULLS LAST, grupo_designado LIMIT 1)
  UNION ALL (SELECT 2, 'cluster_alta_violacao', cluster_id, taxa_excedeu, 'alta' FROM cp WHERE taxa_excedeu > 95 ORDER BY taxa_excedeu DESC, cluster_id LIMIT 1)
  UNION ALL (SELECT 3, 'concentracao_categoria', valor, 100 * share, CASE WHEN 100 * share > 15 THEN 'media' ELSE 'baixa' END
             FROM fs WHERE dimensao = 'categoria' AND h = 1 ORDER BY share DESC, valor LIMIT 1)
  UNION ALL (SELECT 4, 'recorrencia_operacional', entidade, delta_pct, 'alta' FROM rr
             WHERE status_recorrencia = 'recorrente_crescente' AND granularidade IN ('categoria', 'produto') ORDER BY delta_pct DESC, entidade LIMIT 1)
)
SELECT row_number() OVER (ORDER BY i) AS ordem, regra_origem, alvo, valor,
  coalesce(prioridade, CASE WHEN valor > 20 THEN 'alta' WHEN valor > 10 THEN 'media' ELSE 'baixa' END) AS prioridade FROM r"""


def ticket_feature_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the wide feature table and the data sets cut from it, and return the wide table as stored."""
    folder = work_dir(spark, "marts")
    jobs.run_feature_marts(spark, read_incidentes(spark, data_dir), folder)
    return spark.read.parquet(os.path.join(folder, "ml_base_features"))


TICKET_FEATURE_MART_SQL = with_silver(marts.TICKET_FEATURE_MART_SQL)


def risk_model_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put the released risk score on record with its thresholds, and return its metrics as stored."""
    scored = cut_lineage(risk.scored_population(Q.load_population(spark, data_dir)))
    thresholds = evaluation.f1_threshold_search(scored.filter("particao = 'validacao'"))
    metrics = riskmodel.registry_metrics(scored, thresholds)
    return jobs.register_risk_model(spark, "risco_sla_1", scored, thresholds, metrics, work_dir(spark, "registry"))


def _registry_sql(partition: str) -> str:
    ranking = Q.CLASSIFIER_EVALUATION_SQL.replace("particao = 'teste'", f"particao = '{partition}'")
    decided = with_silver(Q.POPULATION_CTES + f""",
t AS ({Q.F1_THRESHOLD_SEARCH_SQL}),
p AS (SELECT y, s >= coalesce(t.threshold, (SELECT threshold FROM t WHERE estrato = 'global')) AS a
      FROM pop LEFT JOIN t ON t.estrato = CAST(prioridade_num AS VARCHAR) WHERE particao = '{partition}'),
c AS (SELECT CAST(count(*) FILTER (WHERE a AND y = 1) AS DOUBLE) AS tp, count(*) FILTER (WHERE a) AS a, sum(y) AS y, CAST(count(*) AS DOUBLE) AS n FROM p)
SELECT coalesce(2 * tp / nullif(a + y, 0), 0) AS f1, coalesce(tp / nullif(a, 0), 0) AS precision, coalesce(tp / nullif(y, 0), 0) AS recall, n AS n_amostras FROM c""")
    return f"""SELECT '{partition}' AS particao, metrica, valor FROM (
  SELECT CASE metrica WHEN 'roc_auc' THEN 'auc_roc' WHEN 'average_precision' THEN 'pr_auc' ELSE metrica END AS metrica, valor FROM ({ranking})
  WHERE metrica IN ('roc_auc', 'average_precision', 'brier', 'base_rate')
  UNION ALL SELECT metrica, valor FROM (UNPIVOT ({decided}) ON f1, precision, recall, n_amostras INTO NAME metrica VALUE valor))"""


RISK_MODEL_REGISTRY_SQL = f"""SELECT *, CASE WHEN metrica = 'auc_roc' THEN 0.85 END AS meta, CASE WHEN metrica = 'auc_roc' THEN valor >= 0.85 END AS atingiu_meta
FROM ({_registry_sql('validacao')} UNION ALL {_registry_sql('teste')})"""

#: Extracts from this moment on reach only the second of the two compared daily runs.
SECOND_RUN = "2026-01-01"


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two daily runs, before and after new extracts, and what the second one changed in every table."""
    folder, raw = work_dir(spark, "refresh"), read_incidentes(spark, data_dir)
    before = jobs.refresh(spark, raw.filter(F.col("extraido_em") < F.lit(SECOND_RUN).cast("timestamp_ntz")), folder)
    return jobs.refresh_changes(before, jobs.refresh(spark, raw, folder))


def _changes_sql() -> str:
    """Both states of every table as CTEs, joined by key."""
    tables = {"silver": "\n" + SILVER_TICKETS_SQL.removeprefix("WITH " + SILVER_CTES), "fct_incidentes": warehouse.FACT_SQL,
              "dim_produto_categoria": warehouse.DIM_PRODUTO_CATEGORIA_SQL, "dim_grupo": warehouse.DIM_GRUPO_SQL, "dim_tempo": warehouse.DIM_TEMPO_SQL,
              "dim_status": warehouse.DIM_STATUS_SQL, "dim_prioridade": warehouse.DIM_PRIORIDADE_SQL, "dim_abertura": warehouse.DIM_ABERTURA_SQL,
              "daily_ticket_mart": marts.DAILY_TICKET_MART_SQL}

    def early(sql: str) -> str:
        return re.sub(r"\b(cur|s0|s1|silver)\b", r"\1_antes", sql)

    ctes = [SILVER_CTES, early(SILVER_CTES).replace("FROM incidentes", f"FROM incidentes WHERE extraido_em < TIMESTAMP '{SECOND_RUN}'")]
    parts = []
    for name, keys, label, ignored in jobs.REFRESHED:
        same = " AND ".join(f"a.{k} IS NOT DISTINCT FROM b.{k}" for k in keys)
        compared = f"* EXCLUDE ({ignored[0]})" if ignored else "*"
        ctes += [f"t_{name}_a AS ({early(tables[name])})", f"t_{name}_n AS ({tables[name]})"]
        kept = "" if name in ("silver", "daily_ticket_mart") else f" UNION ALL SELECT * FROM t_{name}_a a WHERE NOT EXISTS (FROM t_{name}_n b WHERE {same})"
        ctes.append(f"t_{name}_b AS (SELECT * FROM t_{name}_n{kept})")
        a, b = (f"(SELECT {', '.join(keys)}, CAST(r AS VARCHAR) AS r FROM (SELECT {compared} FROM t_{name}_{x}) r)" for x in "ab")
        parts.append(f"""SELECT '{label}' AS tabela, count(b.r) AS linhas, count(*) FILTER (WHERE a.r IS NULL) AS novas, count(*) FILTER (WHERE a.r <> b.r) AS alteradas,
  count(*) FILTER (WHERE a.r = b.r) AS iguais, count(*) FILTER (WHERE b.r IS NULL) AS removidas FROM {a} a FULL JOIN {b} b ON {same}""")
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(parts)


DAILY_REFRESH_SQL = _changes_sql()
