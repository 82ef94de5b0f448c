"""Silver layer: raw ticket extracts -> one cleaned row per ticket with business flags.

Two rule sets exist. ``silver_full`` follows the warehouse rules (used by everything downstream);
``silver_notebook_rules`` is the exploratory variant with other fills and a target that may stay -1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tixflow.functions import rules as R
from tixflow.sources.tables import current_tickets

DEFAULT_MIN_DATE = "2025-01-01"

SILVER_COLUMNS = [
    "numero", "aberto", "grupo_designado", "prioridade_num", "produto_f", "categoria_f",
    "subcategoria_f", "codigo_fechamento_f", "kpi_status_int", "possui_pai", "duracao_horas",
    "horas_ate_resolucao", "triagem_incompleta", "fechado_sem_tecnico", "excedeu_tempo_esperado",
    "target_risco_sla", "score_risco_operacional",
]


def effort_filter(min_date: str = DEFAULT_MIN_DATE):
    """Real-effort tickets (null status kept) opened on or after ``min_date``."""
    return (~F.col("status").eqNullSafe(R.NOISE_STATUS)) & (
        F.col("aberto") >= F.lit(min_date).cast("timestamp_ntz"))


def silver_full(raw: DataFrame, min_date: str = DEFAULT_MIN_DATE) -> DataFrame:
    """Silver tickets with every derived column the downstream jobs use.

    The raw columns kept next to the derived ones (status, raw category, parent, item...) feed the
    warehouse dimensions and the profiling jobs; Catalyst prunes whatever a caller does not select,
    down to the parquet scan.
    """
    cur = current_tickets(raw).filter(effort_filter(min_date))
    s = cur.select(
        "numero", "aberto", "resolvido", "encerrado", "grupo_designado", "prioridade",
        R.priority_number("prioridade").alias("prioridade_num"),
        "produto", "categoria", "subcategoria", "item_configuracao", "codigo_fechamento", "status",
        "aberto_por", "incidente_pai", "entrou_kpi", "kpi_violado", "duracao_min",
        F.coalesce("produto", F.lit(R.FILL_NOT_CLASSIFIED)).alias("produto_f"),
        F.coalesce("categoria", F.lit(R.FILL_NOT_CLASSIFIED)).alias("categoria_f"),
        F.coalesce("subcategoria", F.lit(R.FILL_NOT_INFORMED_F)).alias("subcategoria_f"),
        F.coalesce("codigo_fechamento", F.lit(R.FILL_NOT_INFORMED_M)).alias("codigo_fechamento_f"),
        R.kpi_state().alias("kpi_status_int"),
        F.col("incidente_pai").isNotNull().alias("possui_pai"),
        (F.col("duracao_min") / F.lit(60.0)).alias("duracao_horas"),
        R.hours_between("aberto", "resolvido").alias("horas_ate_resolucao"),
        F.col("resolvido").isNotNull().alias("foi_resolvido"),
        F.col("subcategoria").isNull().alias("triagem_incompleta"),
        F.coalesce(F.col("codigo_fechamento").isin(*R.CLOSED_WITHOUT_TECH), F.lit(False)).alias("fechado_sem_tecnico"),
    )
    s = s.withColumn("excedeu_tempo_esperado", R.exceeded_expected_time())
    s = s.withColumn("target_risco_sla", R.sla_target().cast("int"))
    return s.withColumn("score_risco_operacional", R.operational_score())


def silver_tickets(raw: DataFrame, min_date: str = DEFAULT_MIN_DATE) -> DataFrame:
    """Silver table as published: one row per ticket, the columns of ``SILVER_COLUMNS``."""
    return silver_full(raw, min_date).select(*SILVER_COLUMNS)


NOTEBOOK_COLUMNS = ["numero", "codigo_fechamento_f", "incidente_pai_f", "solucao_f", "kpi_status_int",
                    "possui_pai", "target_risco_sla"]


def silver_notebook_rules(raw: DataFrame, min_date: str = DEFAULT_MIN_DATE) -> DataFrame:
    """Exploratory silver variant: closing code 'Não Encerrado', parent 'Independente', solution
    'Sem Descrição', KPI state from the breach flag only, and no final clamp of the target."""
    cur = current_tickets(raw).filter(effort_filter(min_date))
    s = cur.select(
        "numero",
        F.coalesce("codigo_fechamento", F.lit("Não Encerrado")).alias("codigo_fechamento_f"),
        F.coalesce("incidente_pai", F.lit("Independente")).alias("incidente_pai_f"),
        F.coalesce("solucao", F.lit("Sem Descrição")).alias("solucao_f"),
        F.coalesce("produto", F.lit(R.FILL_NOT_CLASSIFIED)).alias("produto_f"),
        F.coalesce("categoria", F.lit(R.FILL_NOT_CLASSIFIED)).alias("categoria_f"),
        F.coalesce("subcategoria", F.lit(R.FILL_NOT_INFORMED_F)).alias("subcategoria_f"),
        R.kpi_state_from_breach().alias("kpi_status_int"),
        F.col("incidente_pai").isNotNull().alias("possui_pai"),
        R.priority_number("prioridade").alias("prioridade_num"),
        (F.col("duracao_min") / F.lit(60.0)).alias("duracao_horas"),
    )
    s = s.withColumn("target_risco_sla", R.sla_target_unclamped().cast("int"))
    return s.select(*NOTEBOOK_COLUMNS)


# DuckDB statements of the same results. ``SILVER_CTES`` defines the views ``cur`` (current tickets) and ``silver``;
# queries append their own CTEs and final SELECT.
CURRENT_CTE = """cur AS (
  SELECT * FROM incidentes
  QUALIFY row_number() OVER (PARTITION BY numero ORDER BY extraido_em DESC) = 1
)"""

SILVER_CTES = CURRENT_CTE + """,
s0 AS (
  SELECT numero, aberto, resolvido, encerrado, grupo_designado, prioridade,
         CAST(substr(prioridade, 1, 1) AS INTEGER) AS prioridade_num,
         produto, categoria, subcategoria, item_configuracao, codigo_fechamento, status, aberto_por,
         incidente_pai, entrou_kpi, kpi_violado, duracao_min,
         coalesce(produto, 'Não Classificado') AS produto_f,
         coalesce(categoria, 'Não Classificado') AS categoria_f,
         coalesce(subcategoria, 'Não Informada') AS subcategoria_f,
         coalesce(codigo_fechamento, 'Não Informado') AS codigo_fechamento_f,
         CASE WHEN NOT entrou_kpi THEN -1 WHEN kpi_violado THEN 1 ELSE 0 END AS kpi_status_int,
         incidente_pai IS NOT NULL AS possui_pai,
         CAST(duracao_min AS DOUBLE) / 60 AS duracao_horas,
         date_diff('microsecond', aberto, resolvido) / 3.6e9 AS horas_ate_resolucao,
         resolvido IS NOT NULL AS foi_resolvido,
         subcategoria IS NULL AS triagem_incompleta,
         coalesce(codigo_fechamento IN ('Resolvido pelo Usuário', 'Sem Descrição'), false) AS fechado_sem_tecnico
  FROM cur
  WHERE status IS DISTINCT FROM 'Sem Intervenção' AND aberto >= TIMESTAMP '2025-01-01'
),
s1 AS (
  SELECT *,
    coalesce(duracao_horas > CASE prioridade_num WHEN 1 THEN 4 WHEN 2 THEN 4 WHEN 3 THEN 12
                                                 WHEN 4 THEN 24 WHEN 5 THEN 96 END, false) AS excedeu_tempo_esperado,
    CASE WHEN possui_pai THEN 0
         WHEN kpi_status_int = -1 AND prioridade_num = 2 AND duracao_horas > 4 THEN 1
         WHEN kpi_status_int = -1 THEN 0 ELSE kpi_status_int END AS target_risco_sla
  FROM s0
),
silver AS (
  SELECT *,
    (CASE WHEN target_risco_sla = 1 THEN 3 ELSE 0 END + CASE WHEN prioridade_num <= 2 THEN 2 ELSE 0 END + 1
     + CASE WHEN possui_pai THEN 1 ELSE 0 END
     + CASE WHEN hour(aberto) < 8 OR hour(aberto) >= 18 THEN 1 ELSE 0 END) AS score_risco_operacional
  FROM s1
)"""

SILVER_TICKETS_SQL = "WITH " + SILVER_CTES + """
SELECT numero, aberto, grupo_designado, prioridade_num, produto_f, categoria_f, subcategoria_f,
       codigo_fechamento_f, kpi_status_int, possui_pai, duracao_horas, horas_ate_resolucao,
       triagem_incompleta, fechado_sem_tecnico, excedeu_tempo_esperado, target_risco_sla,
       score_risco_operacional
FROM silver"""

SILVER_NOTEBOOK_RULES_SQL = "WITH " + CURRENT_CTE + """,
n0 AS (
  SELECT numero,
         coalesce(codigo_fechamento, 'Não Encerrado') AS codigo_fechamento_f,
         coalesce(incidente_pai, 'Independente') AS incidente_pai_f,
         coalesce(solucao, 'Sem Descrição') AS solucao_f,
         CASE WHEN kpi_violado IS NULL THEN -1 WHEN kpi_violado THEN 1 ELSE 0 END AS kpi_status_int,
         incidente_pai IS NOT NULL AS possui_pai,
         CAST(substr(prioridade, 1, 1) AS INTEGER) AS prioridade_num,
         CAST(duracao_min AS DOUBLE) / 60 AS duracao_horas
  FROM cur
  WHERE status IS DISTINCT FROM 'Sem Intervenção' AND aberto >= TIMESTAMP '2025-01-01'
)
SELECT numero, codigo_fechamento_f, incidente_pai_f, solucao_f, kpi_status_int, possui_pai,
       CASE WHEN possui_pai THEN 0
            WHEN kpi_status_int = -1 AND prioridade_num = 2 AND duracao_horas > 4 THEN 1
            ELSE kpi_status_int END AS target_risco_sla
FROM n0"""
