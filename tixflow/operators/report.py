"""Service report from the stored star schema, by month, team and priority, with subtotals."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tixflow.functions.ordered import grouped_exact_percentiles
from tixflow.operators.sinks import read_current
from tixflow.operators.warehouse import FACT_SQL
from tixflow.session import cut_lineage

#: Attributes that the fact takes from its dimensions: dimension, its key, column.
ATTRIBUTES = [
    ("dim_tempo", "dim_tempo_sk", "ano_mes"),
    ("dim_grupo", "dim_grupo_sk", "grupo_designado"),
    ("dim_prioridade", "dim_prioridade_sk", "bucket_prioridade"),
]
GROUPS = [column for *_, column in ATTRIBUTES]
LEVELS = ["total", "mes", "mes_equipe", "mes_equipe_prioridade"]


def service_report(fact: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Tickets, resolution, KPI breaches and median duration at four levels.

    The fact is read once, down to counts per group and duration. Such counts can be added up, so the medians of all
    levels are exact without a second look at the tickets. A dimension row that is stored twice changes nothing.
    """
    rows = fact.select(*(key for _, key, _ in ATTRIBUTES), "duracao_horas", "foi_resolvido", "kpi_status_int", "excedeu_tempo_esperado")
    for name, key, column in ATTRIBUTES:
        rows = rows.join(dimensions[name].groupBy(key).agg(F.min(column).alias(column)), key, "left")
    sums = ["chamados", "resolvidos", "medidos_kpi", "violacoes_kpi", "excederam"]
    flags = [F.lit(True), F.col("foi_resolvido"), F.col("kpi_status_int") >= 0, F.col("kpi_status_int") == 1, F.col("excedeu_tempo_esperado")]
    counts = rows.groupBy(*GROUPS, "duracao_horas").agg(*(F.count_if(flag).alias(name) for flag, name in zip(flags, sums)))
    sets = [[*GROUPS[:n], "duracao_horas"] for n in range(len(LEVELS))]
    counts = counts.groupingSets(sets, *GROUPS, "duracao_horas").agg(
        *(F.sum(name).alias(name) for name in sums), F.element_at(F.array(*map(F.lit, LEVELS)), 1 + sum(
            1 - F.grouping(c).cast("int") for c in GROUPS)).alias("nivel"))
    counts = cut_lineage(counts)
    keys = ["nivel", *GROUPS]
    medians = grouped_exact_percentiles(counts, keys, "duracao_horas", [0.5], ["mediana_horas"], weight="chamados")
    found = counts.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in sums)).alias("f").join(
        medians.alias("m"), [F.col(f"f.{k}").eqNullSafe(F.col(f"m.{k}")) for k in keys], "left")
    return found.select(*(f"f.{k}" for k in keys), *sums[:-1], F.try_divide(100.0 * F.col("violacoes_kpi"), "medidos_kpi").alias("pct_violacao"),
                        (100.0 * F.col("excederam") / F.col("chamados")).alias("pct_excedeu"), "mediana_horas")


def stored_service_report(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """``service_report`` of the current versions of the tables in ``warehouse_dir``."""
    tables = {name: read_current(spark, os.path.join(warehouse_dir, name)) for name in ("fct_incidentes", *(name for name, *_ in ATTRIBUTES))}
    return service_report(tables["fct_incidentes"], tables)


SERVICE_REPORT_SQL = ",\nfato AS (" + FACT_SQL + """),
linhas AS (
  SELECT strftime(aberto_at, '%Y-%m') AS ano_mes, grupo_designado,
    CASE prioridade_num WHEN 1 THEN 'P1 - Critica' WHEN 2 THEN 'P2 - Alta' WHEN 3 THEN 'P3 - Moderada'
                        WHEN 4 THEN 'P4 - Baixa' ELSE 'Nao Classificada' END AS bucket_prioridade, fato.*
  FROM fato JOIN silver ON numero = incident_id
)
SELECT ['total', 'mes', 'mes_equipe', 'mes_equipe_prioridade'][4 - grouping(ano_mes) - grouping(grupo_designado) - grouping(bucket_prioridade)] AS nivel,
  ano_mes, grupo_designado, bucket_prioridade, count(*) AS chamados, count(*) FILTER (WHERE foi_resolvido) AS resolvidos,
  count(*) FILTER (WHERE kpi_status_int >= 0) AS medidos_kpi, count(*) FILTER (WHERE kpi_status_int = 1) AS violacoes_kpi,
  100.0 * count(*) FILTER (WHERE kpi_status_int = 1) / nullif(count(*) FILTER (WHERE kpi_status_int >= 0), 0) AS pct_violacao,
  100.0 * avg(excedeu_tempo_esperado::INT) AS pct_excedeu, quantile_cont(duracao_horas, 0.5) AS mediana_horas
FROM linhas
GROUP BY GROUPING SETS ((), (ano_mes), (ano_mes, grupo_designado), (ano_mes, grupo_designado, bucket_prioridade))"""
