"""Exploratory and operational aggregates of silver tickets (rates, calendars, audits, top lists).

Every function is one or two grouped aggregations with map-side partial aggregation; ranks are taken on
the already-aggregated (small) tables, so no unbounded group is ever sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tixflow.functions import rules as R
from tixflow.functions.ordered import grouped_exact_percentiles



def _rate():
    """Share of tickets that exceeded the expected handling time."""
    return F.avg(F.col("excedeu_tempo_esperado").cast("double"))


def category_weekday_heatmap(silver: DataFrame, top_n: int = 10) -> DataFrame:
    """Mean daily volume per (leading category, weekday Sunday=0), over dates the category occurred."""
    counts = silver.groupBy("categoria_f").count()
    top = counts.orderBy(F.col("count").desc(), F.col("categoria_f").asc()).limit(top_n).select("categoria_f")
    d = silver.join(top, "categoria_f", "left_semi").select(
        F.col("categoria_f").alias("categoria"), R.weekday_sun0(F.to_date("aberto")).alias("dow"),
        F.to_date("aberto").alias("ds"))
    # Per (category, weekday, date) first, so the distinct-date count is a plain count of a small table.
    per_day = d.groupBy("categoria", "dow", "ds").count()
    out = per_day.groupBy("categoria", "dow").agg(F.sum("count").cast("long").alias("total"),
                                                  F.count(F.lit(1)).alias("dias"))
    return out.withColumn("media", F.col("total") / F.col("dias"))


def monthly_rate_trend(silver: DataFrame) -> DataFrame:
    return silver.groupBy(F.date_format("aberto", "yyyy-MM").alias("ano_mes")).agg(
        F.count(F.lit(1)).alias("n"), _rate().alias("taxa_excedeu"),
        F.count(F.when(F.col("kpi_status_int") == 1, 1)).alias("violacoes_kpi"),
        F.avg((F.col("target_risco_sla") == 1).cast("double")).alias("taxa_alvo"))


def hour_weekday_counts(silver: DataFrame) -> DataFrame:
    by_hour = silver.groupBy(F.hour("aberto").alias("valor")).agg(F.count(F.lit(1)).alias("n"), _rate().alias("taxa"))
    by_dow = silver.groupBy(R.weekday_mon0(F.to_date("aberto")).alias("valor")).agg(
        F.count(F.lit(1)).alias("n"), _rate().alias("taxa"))
    return (by_hour.select(F.lit("hora").alias("eixo"), "valor", "n", "taxa")
            .unionByName(by_dow.select(F.lit("dia_semana").alias("eixo"), "valor", "n", "taxa")))


def daily_effort_volume(current: DataFrame) -> DataFrame:
    """Total against real-effort tickets per opening date, over current tickets with no cut-off."""
    out = current.groupBy(F.to_date("aberto").alias("ds")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(~F.col("status").eqNullSafe(R.NOISE_STATUS), 1)).alias("esforco_real"))
    return out.withColumn("pct_esforco", F.lit(100.0) * F.col("esforco_real") / F.col("total"))


def group_rate_top10(silver: DataFrame, min_n: int = 50, top_n: int = 10) -> DataFrame:
    parts = []
    for dim, c in (("grupo", "grupo_designado"), ("categoria", "categoria_f")):
        g = silver.groupBy(F.col(c).alias("valor")).agg(F.count(F.lit(1)).alias("n"), _rate().alias("taxa"))
        parts.append(g.filter(F.col("n") > min_n).withColumn("dimensao", F.lit(dim)))
    allg = parts[0].unionByName(parts[1])
    w = Window.partitionBy("dimensao").orderBy(F.col("taxa").desc(), F.col("n").desc(), F.col("valor").asc())
    return (allg.withColumn("posicao", F.row_number().over(w)).filter(F.col("posicao") <= top_n)
            .select("dimensao", "valor", "n", "taxa", "posicao"))


def weekdays_before(d) -> "F.Column":
    """Number of Monday-Friday dates from a fixed Monday up to (excluding) date ``d``; closed form."""
    x = F.datediff(d, F.lit("1970-01-05").cast("date"))
    return F.floor(x / 7) * 5 + F.least(F.pmod(x, F.lit(7)), F.lit(5))


def business_hours_elapsed(silver: DataFrame) -> DataFrame:
    """Elapsed 24x7 hours and 8x5 business hours per closed ticket, with the crossed-weekend flag."""
    s = silver.filter(F.col("encerrado").isNotNull())
    start = F.to_date("aberto")
    end = F.greatest(F.to_date("encerrado"), start)
    h24 = R.hours_between("aberto", "encerrado")
    return s.select(
        "numero",
        h24.alias("horas_24x7"),
        (F.lit(8.0) * (weekdays_before(end) - weekdays_before(start))).alias("horas_8x5"),
        (F.dayofweek("aberto").isin(6, 7, 1) | F.dayofweek("encerrado").isin(7, 1) | (h24 >= 48)).alias("cruzou_fds"),
    )


def sla_audit_label(silver: DataFrame) -> DataFrame:
    """One audit label per ticket comparing the recorded KPI state with the duration limit."""
    limit = R.expected_hours("prioridade_num")
    over = F.col("duracao_horas") > limit
    kpi = F.col("kpi_status_int")
    pn = F.concat(F.lit("(P"), F.col("prioridade_num").cast("string"), F.lit(")"))
    label = (F.when(F.col("possui_pai") & (kpi == 1), F.lit("Elegibilidade: Erro (KPI em Incidente Pai/Sem Interv)"))
             .when(F.col("possui_pai"), F.lit("Fora do KPI (Isento por regra)"))
             .when(over & (kpi == 0), F.concat(F.lit("SLA: Falso Negativo "), pn))
             .when(~over & (kpi == 1), F.concat(F.lit("SLA: Falso Positivo "), pn))
             .when((kpi == -1) & (F.col("prioridade_num") <= 3), F.concat(F.lit("SLA: Sem Registro "), pn))
             .when(kpi == -1, F.lit("Fora do KPI (P4/P5 sem medição estrita)"))
             .otherwise(F.lit("OK (Conforme)")))
    return silver.withColumn("resultado_auditoria", label)


def sla_audit(silver: DataFrame) -> DataFrame:
    g = sla_audit_label(silver).groupBy("resultado_auditoria").agg(F.count(F.lit(1)).alias("n"))
    return g.withColumn("pct", F.lit(100.0) * F.col("n") / F.sum("n").over(Window.partitionBy()))


def unrecorded_p3_evidence(silver: DataFrame) -> DataFrame:
    """P3 tickets without SLA record: weekend crossing and whether they fit 12 business hours."""
    p3 = sla_audit_label(silver).filter(F.col("resultado_auditoria") == "SLA: Sem Registro (P3)").select("numero")
    bh = business_hours_elapsed(silver).join(p3, "numero", "left_semi")
    return bh.groupBy("cruzou_fds").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("horas_24x7") <= 12, 1)).alias("dentro_12h_24x7"),
        F.count(F.when(F.col("horas_8x5") <= 12, 1)).alias("dentro_12h_8x5"),
        F.percentile("horas_8x5", 0.5).alias("mediana_8x5"))


def volume_by_day_type(silver: DataFrame, holidays: DataFrame) -> DataFrame:
    daily = silver.groupBy(F.to_date("aberto").alias("ds")).agg(F.count(F.lit(1)).alias("volume"))
    hol = holidays.select(F.col("data").alias("ds")).distinct().withColumn("feriado", F.lit(True))
    d = daily.join(hol, "ds", "left")
    tipo = (F.when(F.col("feriado").isNotNull(), "feriado").when(R.is_weekend("ds"), "fim_de_semana")
            .otherwise("dia_util"))
    out = d.groupBy(tipo.alias("tipo_dia")).agg(F.count(F.lit(1)).alias("dias"),
                                               F.sum("volume").cast("long").alias("total"))
    return out.withColumn("media_dia", F.col("total") / F.col("dias"))


def target_distribution(silver: DataFrame) -> DataFrame:
    g = silver.groupBy(R.priority_bucket("prioridade_num").alias("bucket_prioridade"), "target_risco_sla",
                       "kpi_status_int").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("excedeu_tempo_esperado"), 1)).alias("excedeu"))
    return g.withColumn("pct_bucket", F.lit(100.0) * F.col("n") /
                        F.sum("n").over(Window.partitionBy("bucket_prioridade")))


def priority_rate_profile(silver: DataFrame) -> DataFrame:
    g = silver.groupBy("prioridade_num").agg(
        F.count(F.lit(1)).alias("n"), _rate().alias("taxa"),
        *[F.count(F.when(F.col("duracao_horas") > h, 1)).alias(f"acima_{h}h") for h in (4, 12, 24, 96)],
        F.avg(F.when(F.col("kpi_status_int") >= 0, (F.col("kpi_status_int") == 1).cast("double"))).alias("taxa_kpi"))
    q = grouped_exact_percentiles(silver, "prioridade_num", "duracao_horas", [0.5, 0.9], ["mediana", "p90"])
    q = q.withColumnRenamed("prioridade_num", "_qp")
    g = g.join(q, F.col("prioridade_num").eqNullSafe(F.col("_qp")), "left").drop("_qp")
    g = g.withColumn("pct_total", F.lit(100.0) * F.col("n") / F.sum("n").over(Window.partitionBy()))
    return g.select("prioridade_num", "n", "taxa", "mediana", "p90", "pct_total", "acima_4h", "acima_12h",
                    "acima_24h", "acima_96h", "taxa_kpi")


def parent_diagnostic(silver: DataFrame) -> DataFrame:
    keys = ["prioridade_num", "possui_pai"]
    g = silver.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), _rate().alias("taxa"))
    q = grouped_exact_percentiles(silver, keys, "duracao_horas", [0.25, 0.5, 0.75], ["p25", "mediana", "p75"])
    q = q.select(*[F.col(k).alias(f"_q_{k}") for k in keys], "p25", "mediana", "p75")
    g = g.join(q, [F.col(k).eqNullSafe(F.col(f"_q_{k}")) for k in keys], "left").select(
        *keys, "n", "p25", "mediana", "p75", "taxa")
    w = Window.partitionBy("prioridade_num")
    child = F.max(F.when(F.col("possui_pai"), F.col("mediana"))).over(w)
    indep = F.max(F.when(~F.col("possui_pai"), F.col("mediana"))).over(w)
    ratio = F.when((child == 0) | (indep == 0), F.lit(None)).otherwise(child / indep)
    return g.withColumn("razao_medianas", ratio)


def top_config_items(silver: DataFrame, top_n: int = 10) -> DataFrame:
    total = silver.select(F.count(F.lit(1))).scalar()
    g = (silver.filter(F.col("item_configuracao").isNotNull())
         .groupBy("item_configuracao").agg(F.count(F.lit(1)).alias("n"), _rate().alias("taxa"),
                                           F.countDistinct("grupo_designado").alias("equipes")))
    w = Window.orderBy(F.col("n").desc(), F.col("item_configuracao").asc())
    # The ranking window runs on the per-item aggregate after a top-k limit, never on ticket rows.
    top = g.orderBy(F.col("n").desc(), F.col("item_configuracao").asc()).limit(top_n)
    top = top.withColumn("posicao", F.row_number().over(w))
    return top.select("item_configuracao", "n", (F.lit(100.0) * F.col("n") / total).alias("pct"),
                      "taxa", "equipes", "posicao")


def approx_ci_cardinality(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct count of configuration items per team (fixed-size sketch per group)."""
    return silver.groupBy("grupo_designado").agg(
        F.count(F.lit(1)).alias("n_chamados"),
        F.approx_count_distinct("item_configuracao", rsd).alias("n_itens"))


def approx_duration_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna percentiles per team: rank error at most n/accuracy, bounded memory."""
    s = silver.filter(F.col("duracao_horas").isNotNull())
    q = F.percentile_approx("duracao_horas", [0.5, 0.9, 0.99], accuracy)
    g = s.groupBy("grupo_designado").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select("grupo_designado", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def orphan_parents(current: DataFrame, raw: DataFrame) -> DataFrame:
    """Parent references that match no ticket number, with their children counts and span."""
    children = (current.filter(F.col("incidente_pai").isNotNull()).groupBy("incidente_pai")
                .agg(F.count(F.lit(1)).alias("filhos"), F.min("aberto").alias("primeiro"),
                     F.max("aberto").alias("ultimo")))
    ids = raw.select(F.col("numero").alias("incidente_pai")).distinct()
    return children.join(ids, "incidente_pai", "left_anti")


def priority_mix(mart: DataFrame, silver: DataFrame, last_days: int = 30) -> DataFrame:
    recent = mart.orderBy(F.col("data_abertura").desc()).limit(last_days).select(
        F.col("data_abertura").alias("d"))
    s = silver.withColumn("d", F.to_date("aberto")).join(recent, "d", "left_semi")
    g = s.groupBy("prioridade_num").agg(F.count(F.lit(1)).alias("n"))
    return g.select("prioridade_num", "n", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"),
                    F.col("prioridade_num").isin(2, 3).alias("foco"))


# DuckDB statements of the same results (appended to the silver CTEs).
CATEGORY_WEEKDAY_HEATMAP_SQL = """,
top AS (SELECT categoria_f FROM silver GROUP BY 1 ORDER BY count(*) DESC, categoria_f ASC LIMIT 10)
SELECT categoria_f AS categoria, dayofweek(CAST(aberto AS DATE)) AS dow, count(*) AS total,
       count(DISTINCT CAST(aberto AS DATE)) AS dias, count(*) / count(DISTINCT CAST(aberto AS DATE)) AS media
FROM silver WHERE categoria_f IN (SELECT categoria_f FROM top) GROUP BY 1, 2"""

MONTHLY_RATE_TREND_SQL = """
SELECT strftime(aberto, '%Y-%m') AS ano_mes, count(*) AS n, avg(excedeu_tempo_esperado::INT) AS taxa_excedeu,
       count(*) FILTER (WHERE kpi_status_int = 1) AS violacoes_kpi, avg((target_risco_sla = 1)::INT) AS taxa_alvo
FROM silver GROUP BY 1"""

HOUR_WEEKDAY_COUNTS_SQL = """
SELECT 'hora' AS eixo, hour(aberto) AS valor, count(*) AS n, avg(excedeu_tempo_esperado::INT) AS taxa FROM silver GROUP BY 2
UNION ALL
SELECT 'dia_semana', isodow(aberto) - 1, count(*), avg(excedeu_tempo_esperado::INT) FROM silver GROUP BY 2"""

DAILY_EFFORT_VOLUME_SQL = """
SELECT CAST(aberto AS DATE) AS ds, count(*) AS total,
       count(*) FILTER (WHERE status IS DISTINCT FROM 'Sem Intervenção') AS esforco_real,
       100.0 * count(*) FILTER (WHERE status IS DISTINCT FROM 'Sem Intervenção') / count(*) AS pct_esforco
FROM cur GROUP BY 1"""

GROUP_RATE_TOP10_SQL = """,
g AS (
  SELECT 'grupo' AS dimensao, grupo_designado AS valor, count(*) AS n, avg(excedeu_tempo_esperado::INT) AS taxa FROM silver GROUP BY 2
  UNION ALL
  SELECT 'categoria', categoria_f, count(*), avg(excedeu_tempo_esperado::INT) FROM silver GROUP BY 2
)
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY dimensao ORDER BY taxa DESC, n DESC, valor ASC) AS posicao
  FROM g WHERE n > 50) WHERE posicao <= 10"""

BUSINESS_HOURS_ELAPSED_SQL = """,
b AS (
  SELECT numero, aberto, encerrado, CAST(aberto AS DATE) AS d0,
         greatest(CAST(encerrado AS DATE), CAST(aberto AS DATE)) AS d1
  FROM silver WHERE encerrado IS NOT NULL
)
SELECT numero, date_diff('microsecond', aberto, encerrado) / 3.6e9 AS horas_24x7,
  8.0 * ((SELECT count(*) FROM generate_series(d0, d1 - INTERVAL 1 DAY, INTERVAL 1 DAY) t(d) WHERE isodow(d) <= 5)) AS horas_8x5,
  (dayofweek(aberto) IN (5, 6, 0) OR dayofweek(encerrado) IN (6, 0)
   OR date_diff('microsecond', aberto, encerrado) >= 48 * 3.6e9) AS cruzou_fds
FROM b"""

SLA_AUDIT_LABEL_CTE = """,
audit AS (
  SELECT *, CASE
    WHEN possui_pai AND kpi_status_int = 1 THEN 'Elegibilidade: Erro (KPI em Incidente Pai/Sem Interv)'
    WHEN possui_pai THEN 'Fora do KPI (Isento por regra)'
    WHEN duracao_horas > lim AND kpi_status_int = 0 THEN 'SLA: Falso Negativo (P' || prioridade_num || ')'
    WHEN NOT (duracao_horas > lim) AND kpi_status_int = 1 THEN 'SLA: Falso Positivo (P' || prioridade_num || ')'
    WHEN kpi_status_int = -1 AND prioridade_num <= 3 THEN 'SLA: Sem Registro (P' || prioridade_num || ')'
    WHEN kpi_status_int = -1 THEN 'Fora do KPI (P4/P5 sem medição estrita)'
    ELSE 'OK (Conforme)' END AS resultado_auditoria
  FROM (SELECT *, CASE prioridade_num WHEN 1 THEN 4 WHEN 2 THEN 4 WHEN 3 THEN 12 WHEN 4 THEN 24 WHEN 5 THEN 96 END AS lim FROM silver)
)"""

SLA_AUDIT_SQL = SLA_AUDIT_LABEL_CTE + """
SELECT resultado_auditoria, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct FROM audit GROUP BY 1"""

UNRECORDED_P3_EVIDENCE_SQL = SLA_AUDIT_LABEL_CTE + """,
b AS (
  SELECT numero, date_diff('microsecond', aberto, encerrado) / 3.6e9 AS h24,
    8.0 * ((SELECT count(*) FROM generate_series(CAST(aberto AS DATE), greatest(CAST(encerrado AS DATE), CAST(aberto AS DATE)) - INTERVAL 1 DAY, INTERVAL 1 DAY) t(d) WHERE isodow(d) <= 5)) AS h85,
    (dayofweek(aberto) IN (5, 6, 0) OR dayofweek(encerrado) IN (6, 0) OR date_diff('microsecond', aberto, encerrado) >= 48 * 3.6e9) AS cruzou_fds
  FROM audit WHERE encerrado IS NOT NULL AND resultado_auditoria = 'SLA: Sem Registro (P3)'
)
SELECT cruzou_fds, count(*) AS n, count(*) FILTER (WHERE h24 <= 12) AS dentro_12h_24x7,
       count(*) FILTER (WHERE h85 <= 12) AS dentro_12h_8x5, quantile_cont(h85, 0.5) AS mediana_8x5
FROM b GROUP BY 1"""

VOLUME_BY_DAY_TYPE_SQL = """,
daily AS (SELECT CAST(aberto AS DATE) AS ds, count(*) AS volume FROM silver GROUP BY 1),
t AS (SELECT CASE WHEN ds IN (SELECT data FROM feriados) THEN 'feriado'
                  WHEN dayofweek(ds) IN (0, 6) THEN 'fim_de_semana' ELSE 'dia_util' END AS tipo_dia, volume FROM daily)
SELECT tipo_dia, count(*) AS dias, sum(volume) AS total, sum(volume) / count(*) AS media_dia FROM t GROUP BY 1"""

TARGET_DISTRIBUTION_SQL = """,
b AS (SELECT CASE prioridade_num WHEN 1 THEN 'P1 - Critica' WHEN 2 THEN 'P2 - Alta' WHEN 3 THEN 'P3 - Moderada'
                  WHEN 4 THEN 'P4 - Baixa' ELSE 'Nao Classificada' END AS bucket_prioridade, * FROM silver)
SELECT bucket_prioridade, target_risco_sla, kpi_status_int, count(*) AS n,
       count(*) FILTER (WHERE excedeu_tempo_esperado) AS excedeu,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY bucket_prioridade) AS pct_bucket
FROM b GROUP BY 1, 2, 3"""

PRIORITY_RATE_PROFILE_SQL = """
SELECT prioridade_num, count(*) AS n, avg(excedeu_tempo_esperado::INT) AS taxa,
  quantile_cont(duracao_horas, 0.5) AS mediana, quantile_cont(duracao_horas, 0.9) AS p90,
  100.0 * count(*) / sum(count(*)) OVER () AS pct_total,
  count(*) FILTER (WHERE duracao_horas > 4) AS acima_4h, count(*) FILTER (WHERE duracao_horas > 12) AS acima_12h,
  count(*) FILTER (WHERE duracao_horas > 24) AS acima_24h, count(*) FILTER (WHERE duracao_horas > 96) AS acima_96h,
  avg(CASE WHEN kpi_status_int >= 0 THEN (kpi_status_int = 1)::INT END) AS taxa_kpi
FROM silver GROUP BY 1"""

PARENT_DIAGNOSTIC_SQL = """,
g AS (
  SELECT prioridade_num, possui_pai, count(*) AS n, quantile_cont(duracao_horas, 0.25) AS p25,
         quantile_cont(duracao_horas, 0.5) AS mediana, quantile_cont(duracao_horas, 0.75) AS p75,
         avg(excedeu_tempo_esperado::INT) AS taxa
  FROM silver GROUP BY 1, 2
)
SELECT g.*, CASE WHEN c.mediana = 0 OR i.mediana = 0 THEN NULL ELSE c.mediana / i.mediana END AS razao_medianas
FROM g LEFT JOIN g c ON c.prioridade_num = g.prioridade_num AND c.possui_pai
       LEFT JOIN g i ON i.prioridade_num = g.prioridade_num AND NOT i.possui_pai"""

TOP_CONFIG_ITEMS_SQL = """
SELECT * FROM (
  SELECT item_configuracao, count(*) AS n, 100.0 * count(*) / (SELECT count(*) FROM silver) AS pct,
         avg(excedeu_tempo_esperado::INT) AS taxa, count(DISTINCT grupo_designado) AS equipes,
         row_number() OVER (ORDER BY count(*) DESC, item_configuracao ASC) AS posicao
  FROM silver WHERE item_configuracao IS NOT NULL GROUP BY 1) WHERE posicao <= 10"""

ORPHAN_PARENTS_SQL = """
SELECT incidente_pai, count(*) AS filhos, min(aberto) AS primeiro, max(aberto) AS ultimo
FROM cur WHERE incidente_pai IS NOT NULL AND incidente_pai NOT IN (SELECT numero FROM incidentes)
GROUP BY 1"""

PRIORITY_MIX_SQL = """,
recent AS (SELECT DISTINCT CAST(aberto AS DATE) AS d FROM silver ORDER BY d DESC LIMIT 30),
g AS (SELECT prioridade_num, count(*) AS n FROM silver WHERE CAST(aberto AS DATE) IN (SELECT d FROM recent) GROUP BY 1)
SELECT prioridade_num, n, n / sum(n) OVER () AS share, prioridade_num IN (2, 3) AS foco FROM g"""


def rate_pivots(silver_indexed: DataFrame, priorities=(1, 2, 3, 4, 5)) -> DataFrame:
    """Exceeded-time rate pivoted to one column per priority, by ticket-order decile and by parent flag.

    ``silver_indexed`` carries ``t`` (position in ticket-number order) and ``n_pop`` (row count).
    """
    decil = (F.floor(F.lit(10) * F.col("t") / F.col("n_pop")) + 1).cast("string")
    rate = F.avg(F.col("excedeu_tempo_esperado").cast("double"))
    by_dec = (silver_indexed.groupBy(F.lit("decil").alias("tabela"), decil.alias("linha"))
              .pivot("prioridade_num", list(priorities)).agg(rate))
    by_pai = (silver_indexed.groupBy(F.lit("pai").alias("tabela"), F.col("possui_pai").cast("string").alias("linha"))
              .pivot("prioridade_num", list(priorities)).agg(rate))
    out = by_dec.unionByName(by_pai)
    return out.select("tabela", "linha", *[F.col(str(p)).alias(f"taxa_p{p}") for p in priorities])
