"""Annual KPI screen: yearly counts by priority, the target band each count falls in, and roll-ups.

The yearly counts are one conditional aggregation (one scan for all indicators); the band lookup is a
non-equi range join against the annual band table (a few rows per priority and indicator).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tixflow.functions import rules as R

INDICATORS = ("ola_quebrado", "volume_tratado")
KPI_PRIORITIES = (2, 3)


def band_key(df: DataFrame) -> DataFrame:
    """Hashed key of a band: md5(prioridade_num|indicador|faixa_min|faixa_max), null bounds as ''."""
    return df.withColumn("ref_meta_sla_anual_sk",
                         R.md5_key("prioridade_num", "indicador", "faixa_min", "faixa_max", sep="|"))


BAND_COLUMNS = ["ref_meta_sla_anual_sk", "prioridade_num", "indicador", "faixa_min", "faixa_max",
                "pct_atingimento", "ordem_faixa"]


def seed_band_table(existing: DataFrame | None, bands: DataFrame) -> DataFrame:
    """Insert-if-absent: the existing table plus the bands whose hashed key it lacks."""
    incoming = band_key(bands).select(*BAND_COLUMNS).dropDuplicates(["ref_meta_sla_anual_sk"])
    if existing is None:
        return incoming
    new = incoming.join(existing.select("ref_meta_sla_anual_sk"), "ref_meta_sla_anual_sk", "left_anti")
    return existing.select(*BAND_COLUMNS).unionByName(new)


def find_band(counts: DataFrame, bands: DataFrame) -> DataFrame:
    """Range join of (prioridade_num, indicador, contagem) to its band; no match keeps null band columns."""
    b = bands.select(F.col("prioridade_num").alias("b_prio"), F.col("indicador").alias("b_ind"),
                     "faixa_min", "faixa_max", "pct_atingimento", "ordem_faixa")
    cond = ((counts["prioridade_num"] == b["b_prio"]) & (counts["indicador"] == b["b_ind"])
            & (b["faixa_min"].isNull() | (counts["contagem"] >= b["faixa_min"]))
            & (b["faixa_max"].isNull() | (counts["contagem"] <= b["faixa_max"])))
    return counts.join(b, cond, "left").drop("b_prio", "b_ind")


def kpi_bands(silver: DataFrame, bands: DataFrame) -> DataFrame:
    """Yearly KPI counts of P2/P3 with band, status and year-end projection, from one pass over silver.

    One aggregation per year yields every (priority, indicator) count and the year's latest opening;
    the anchor is the maximum of those few rows, so silver is scanned once and no grid is built.
    """
    prio, breach = F.col("prioridade_num"), F.col("kpi_status_int") == 1
    per_year = silver.groupBy(F.year("aberto").alias("ano")).agg(
        *[F.count(F.when((prio == p) & breach, 1)).alias(f"q{p}") for p in KPI_PRIORITIES],
        *[F.count(F.when(prio == p, 1)).alias(f"v{p}") for p in KPI_PRIORITIES],
        F.max("aberto").alias("_max_aberto"))
    per_year = per_year.withColumn("anchor", F.max("_max_aberto").over(Window.partitionBy()))
    entries = ", ".join(f"{p}, 'ola_quebrado', q{p}, {p}, 'volume_tratado', v{p}" for p in KPI_PRIORITIES)
    counts = per_year.select("ano", "anchor", F.expr(
        f"stack({2 * len(KPI_PRIORITIES)}, {entries}) AS (prioridade_num, indicador, contagem)"))
    counts = counts.withColumn("prioridade_num", F.col("prioridade_num").cast("int")).withColumn(
        "contagem", F.col("contagem").cast("long"))
    banded = find_band(counts, bands)
    meta = bands.filter(F.col("ordem_faixa") == 3).select(
        "prioridade_num", "indicador", F.col("faixa_max").alias("meta"))
    x = banded.join(meta, ["prioridade_num", "indicador"], "left")
    dias_ano = F.when(F.dayofmonth(F.last_day(F.make_date("ano", F.lit(2), F.lit(1)))) == 29, 366).otherwise(365)
    x = x.withColumn("dias_ano", dias_ano)
    x = x.withColumn("dias_decorridos", F.when(F.col("ano") == F.year("anchor"), F.dayofyear("anchor"))
                     .otherwise(F.col("dias_ano")).cast("int"))
    x = x.withColumn("projecao", F.col("contagem") / F.col("dias_decorridos") * F.col("dias_ano"))
    prob = (F.when(F.col("projecao") <= 0, F.lit(100.0))
            .otherwise(F.least(F.lit(100.0), F.lit(100.0) * F.col("meta") / F.col("projecao"))))
    x = x.withColumn("probabilidade", prob)
    return x.select("ano", "prioridade_num", "indicador", "contagem", "ordem_faixa", "faixa_min", "faixa_max",
                    "pct_atingimento", R.attainment_status("pct_atingimento").alias("status"),
                    "dias_decorridos", "projecao", "probabilidade")


def kpi_rollup(kpi: DataFrame, silver: DataFrame) -> DataFrame:
    anchor_year = silver.agg(F.year(F.max("aberto")).alias("ano"))
    rows = kpi.join(anchor_year, "ano", "left_semi")
    severity = F.when(F.col("status") == "critico", 3).when(F.col("status") == "atencao", 2).when(
        F.col("status") == "dentro_da_meta", 1)
    g = rows.groupBy("ano").agg(
        F.sum(F.when(F.col("indicador") == "ola_quebrado", F.col("contagem"))).cast("long").alias("total_quebras"),
        F.max(severity).alias("sev"), F.avg("probabilidade").alias("probabilidade_media"))
    worst = F.when(F.col("sev") == 3, "critico").when(F.col("sev") == 2, "atencao").when(
        F.col("sev") == 1, "dentro_da_meta")
    return g.select("ano", "total_quebras", worst.alias("pior_status"), "probabilidade_media")


# DuckDB statements of the same results (appended to the silver CTEs).
KPI_BANDS_CTES = """,
anchor AS (SELECT max(aberto) AS a FROM silver),
grid AS (SELECT y.ano, p.prioridade_num, i.indicador
         FROM (SELECT DISTINCT year(aberto) AS ano FROM silver) y,
              (VALUES (2), (3)) p(prioridade_num), (VALUES ('ola_quebrado'), ('volume_tratado')) i(indicador)),
cnt AS (
  SELECT g.ano, g.prioridade_num, g.indicador,
         (SELECT count(*) FROM silver s WHERE year(s.aberto) = g.ano AND s.prioridade_num = g.prioridade_num
            AND (g.indicador = 'volume_tratado' OR s.kpi_status_int = 1)) AS contagem
  FROM grid g
),
kpi AS (
  SELECT c.ano, c.prioridade_num, c.indicador, c.contagem, b.ordem_faixa, b.faixa_min, b.faixa_max, b.pct_atingimento,
    CASE WHEN b.pct_atingimento IS NULL THEN NULL WHEN b.pct_atingimento >= 100 THEN 'dentro_da_meta'
         WHEN b.pct_atingimento >= 50 THEN 'atencao' ELSE 'critico' END AS status,
    CASE WHEN c.ano = year((SELECT a FROM anchor)) THEN dayofyear((SELECT a FROM anchor))
         ELSE CASE WHEN (c.ano % 4 = 0 AND c.ano % 100 <> 0) OR c.ano % 400 = 0 THEN 366 ELSE 365 END END AS dias_decorridos,
    CASE WHEN (c.ano % 4 = 0 AND c.ano % 100 <> 0) OR c.ano % 400 = 0 THEN 366 ELSE 365 END AS dias_ano,
    (SELECT m.faixa_max FROM metas_sla_anual m WHERE m.prioridade_num = c.prioridade_num
       AND m.indicador = c.indicador AND m.ordem_faixa = 3) AS meta
  FROM cnt c LEFT JOIN metas_sla_anual b ON b.prioridade_num = c.prioridade_num AND b.indicador = c.indicador
    AND (b.faixa_min IS NULL OR c.contagem >= b.faixa_min) AND (b.faixa_max IS NULL OR c.contagem <= b.faixa_max)
),
kpi_out AS (
  SELECT ano, prioridade_num, indicador, contagem, ordem_faixa, faixa_min, faixa_max, pct_atingimento, status,
         dias_decorridos, contagem / dias_decorridos * dias_ano AS projecao,
         CASE WHEN contagem / dias_decorridos * dias_ano <= 0 THEN 100.0
              ELSE least(100.0, 100.0 * meta / (contagem / dias_decorridos * dias_ano)) END AS probabilidade
  FROM kpi
)"""

KPI_BANDS_SQL = KPI_BANDS_CTES + "\nSELECT * FROM kpi_out"

KPI_ROLLUP_SQL = KPI_BANDS_CTES + """
SELECT ano, sum(contagem) FILTER (WHERE indicador = 'ola_quebrado') AS total_quebras,
  CASE max(CASE status WHEN 'critico' THEN 3 WHEN 'atencao' THEN 2 WHEN 'dentro_da_meta' THEN 1 END)
    WHEN 3 THEN 'critico' WHEN 2 THEN 'atencao' WHEN 1 THEN 'dentro_da_meta' END AS pior_status,
  avg(probabilidade) AS probabilidade_media
FROM kpi_out WHERE ano = year((SELECT a FROM anchor)) GROUP BY ano"""

BAND_TABLE_SEED_SQL = """
SELECT DISTINCT ON (ref_meta_sla_anual_sk) * FROM (
  SELECT md5(prioridade_num || '|' || indicador || '|' || coalesce(CAST(faixa_min AS VARCHAR), '') || '|'
             || coalesce(CAST(faixa_max AS VARCHAR), '')) AS ref_meta_sla_anual_sk,
         prioridade_num, indicador, faixa_min, faixa_max, pct_atingimento, ordem_faixa
  FROM metas_sla_anual)"""


class BandLookupError(LookupError):
    """A count has no band for its (priority, indicator)."""


def find_band_strict(counts: DataFrame, bands: DataFrame) -> DataFrame:
    """Band lookup that rejects unknown indicators and negative counts (ValueError) and counts without
    a band (BandLookupError). Only a handful of offending rows ever reach the driver."""
    known = [r[0] for r in bands.select("indicador").distinct().collect()]  # a few indicator names
    bad = counts.filter(~F.col("indicador").isin(*known) | (F.col("contagem") < 0)).limit(5).collect()
    if bad:
        raise ValueError(f"invalid indicator or negative count: {[tuple(r) for r in bad]}")
    banded = find_band(counts, bands)
    missing = banded.filter(F.col("ordem_faixa").isNull()).limit(5).collect()
    if missing:
        raise BandLookupError(f"no band for: {[(r.prioridade_num, r.indicador, r.contagem) for r in missing]}")
    return banded
