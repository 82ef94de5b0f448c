"""Daily ticket series: calendar-complete counts per series and their diagnostics.

A series is 'total' or one resolver team. Counts come from one grouped aggregation over silver
tickets (grouping sets on (team, date) and (date)), then every series is laid over the global date
range with ``explode(sequence(first, last))`` and a left join; the work grows with series x days, not
with tickets. All rolling statistics are framed window functions partitioned by series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tixflow.functions import rules as R
from tixflow.session import cut_lineage

TOTAL = "total"


def series_counts(silver: DataFrame) -> DataFrame:
    """(serie, ds, y, ultima_hora) for dates with tickets; 'total' plus one series per team."""
    d = silver.select("grupo_designado", F.to_date("aberto").alias("ds"), F.hour("aberto").alias("hora"))
    g = d.groupingSets([["grupo_designado", "ds"], ["ds"]], "grupo_designado", "ds").agg(
        F.count(F.lit(1)).alias("y"), F.max("hora").alias("ultima_hora"), F.grouping_id().alias("_gid"))
    serie = F.when(F.col("_gid") == 0, F.col("grupo_designado")).otherwise(F.lit(TOTAL))
    return g.select(serie.alias("serie"), "ds", "y", "ultima_hora")


def daily_series_with_hours(silver: DataFrame) -> DataFrame:
    # The per-(series, day) counts are small (series x days) and feed the date range and the join:
    # materialise them once so the ticket scan is not repeated for each use.
    counts = cut_lineage(series_counts(silver))
    first = counts.select(F.min("ds")).scalar()
    last = counts.select(F.max("ds")).scalar()
    grid = counts.select("serie").distinct().select("serie", F.explode(F.sequence(first, last)).alias("ds"))
    s = grid.join(counts, ["serie", "ds"], "left")
    return s.select("serie", "ds", F.coalesce("y", F.lit(0)).cast("long").alias("y"),
                    R.weekday_mon0("ds").alias("dow"), "ultima_hora")


def daily_volume_series(silver: DataFrame) -> DataFrame:
    """Zero-filled daily counts for 'total' and every team over the same global date range."""
    return daily_series_with_hours(silver).drop("ultima_hora")


def _ordered(partition: str = "serie") -> Window:
    return Window.partitionBy(partition).orderBy("ds")


def with_level_ratios(series: DataFrame) -> DataFrame:
    """Add m28 (28-row rolling median, full frame only), ratio to m28 28 rows earlier and the
    centred 28-row level (rows t-14..t+13, at least 10 rows)."""
    w = _ordered()
    frame28 = w.rowsBetween(-27, 0)
    s = series.withColumn("_n28", F.count("y").over(frame28))
    s = s.withColumn("m28", F.when(F.col("_n28") == 28, F.percentile(F.col("y").cast("double"), 0.5).over(frame28)))
    prev = F.lag("m28", 28).over(w)
    s = s.withColumn("ratio", F.when(prev > 0, F.col("m28") / prev))
    centred = w.rowsBetween(-14, 13)
    s = s.withColumn("level", F.when(F.count("y").over(centred) >= 10, F.avg("y").over(centred)))
    return s.drop("_n28")


def is_break(ratio="ratio", upper: float = 2.0, lower: float = 0.5):
    r = F.col(ratio)
    return (r > upper) | (r < lower)


def series_validation(series_hours: DataFrame, upper: float = 2.0, lower: float = 0.5,
                      partial_hour: int = 22) -> DataFrame:
    s = with_level_ratios(series_hours)
    last_hour = F.max_by("ultima_hora", "ds")
    g = s.groupBy("serie").agg(
        F.count(F.lit(1)).alias("n_dias"), F.min("ds").alias("inicio"), F.max("ds").alias("fim"),
        F.count(F.when(F.col("y") == 0, 1)).alias("dias_zero"),
        last_hour.alias("_ultima_hora"),
        F.count(F.when(is_break("ratio", upper, lower), 1)).alias("n_quebras"),
        F.avg(F.when(F.col("level").isNotNull(), (F.col("y") - F.col("level")) ** 2)).alias("_disp_num"),
        F.avg(F.when(F.col("level").isNotNull(), F.col("y"))).alias("_mean_y"),
    )
    return g.select(
        "serie", "n_dias", "inicio", "fim", "dias_zero",
        F.coalesce(F.col("_ultima_hora") < partial_hour, F.lit(True)).alias("ultimo_dia_parcial"),
        "n_quebras",
        F.when(F.col("_mean_y") != 0, F.col("_disp_num") / F.col("_mean_y")).alias("sobredispersao"))


def regime_start(series: DataFrame, upper: float = 2.0, lower: float = 0.5, min_rows_after: int = 52) -> DataFrame:
    s = with_level_ratios(series)
    first_break = s.groupBy("serie").agg(F.min(F.when(is_break("ratio", upper, lower), F.col("ds"))).alias("primeira_quebra"))
    x = s.select("serie", "ds").join(first_break, "serie")
    g = x.groupBy("serie", "primeira_quebra").agg(
        F.count(F.when(F.col("ds") >= F.col("primeira_quebra"), 1)).alias("_after"))
    dias_apos = F.when(F.col("primeira_quebra").isNotNull(), F.col("_after"))
    return g.select("serie", "primeira_quebra",
                    F.when(dias_apos >= min_rows_after, F.col("primeira_quebra")).alias("inicio_regime"),
                    dias_apos.cast("long").alias("dias_apos"))


def level_break_ratios(series: DataFrame) -> DataFrame:
    s = with_level_ratios(series).filter(F.col("ratio").isNotNull())
    g = s.groupBy("serie").agg(
        F.count(F.lit(1)).alias("n"), F.min("ratio").alias("ratio_min"), F.max("ratio").alias("ratio_max"),
        (F.lit(100.0) * F.avg((F.col("ratio") > 1.5).cast("double"))).alias("pct_acima_15"),
        (F.lit(100.0) * F.avg((F.col("ratio") < 0.67).cast("double"))).alias("pct_abaixo_067"))
    return g.withColumn("dist_limite", F.least(F.lit(2.0) - F.col("ratio_max"), F.col("ratio_min") - F.lit(0.5)))


def team_viability(series: DataFrame, tier_a: float = 5.0, tier_b: float = 1.0) -> DataFrame:
    teams = series.filter(F.col("serie") != TOTAL)
    last7 = F.row_number().over(Window.partitionBy("serie").orderBy(F.col("ds").desc())) <= 7
    t = teams.withColumn("_last7", last7)
    g = t.groupBy(F.col("serie").alias("grupo_designado")).agg(
        F.sum("y").cast("long").alias("total"), F.avg("y").alias("media_dia"), F.stddev_samp("y").alias("desvio"),
        (F.lit(100.0) * F.avg((F.col("y") == 0).cast("double"))).alias("pct_dias_zero"),
        F.avg(F.when(F.col("_last7"), F.col("y"))).alias("media_movel_7_fim"))
    tier = F.when(F.col("media_dia") >= tier_a, "A").when(F.col("media_dia") >= tier_b, "B").otherwise("C")
    return g.select("grupo_designado", "total", "media_dia", "desvio", "pct_dias_zero",
                    F.when(F.col("media_dia") != 0, F.col("desvio") / F.col("media_dia")).alias("cv"),
                    tier.alias("tier"), "media_movel_7_fim")


def storm_days(silver: DataFrame, series: DataFrame, viability: DataFrame, share: float = 0.4,
               volume_factor: float = 2.0, floor_a: int = 1, floor_b: int = 10) -> DataFrame:
    """Team days dominated by one parent ticket and at least twice the team's median daily volume."""
    d = silver.select("grupo_designado", F.to_date("aberto").alias("ds"), "incidente_pai")
    per_day = d.groupBy("grupo_designado", "ds").agg(F.count(F.lit(1)).alias("n_dia"))
    per_parent = (d.filter(F.col("incidente_pai").isNotNull())
                  .groupBy("grupo_designado", "ds", "incidente_pai").agg(F.count(F.lit(1)).alias("n_pai")))
    w = Window.partitionBy("grupo_designado", "ds").orderBy(F.col("n_pai").desc(), F.col("incidente_pai").asc())
    top = per_parent.withColumn("_rk", F.row_number().over(w)).filter("_rk = 1").drop("_rk")
    med = (series.filter(F.col("serie") != TOTAL).groupBy(F.col("serie").alias("grupo_designado"))
           .agg(F.percentile(F.col("y").cast("double"), 0.5).alias("mediana")))
    floor = (F.when(F.col("tier") == "A", F.lit(floor_a)).when(F.col("tier") == "B", F.lit(floor_b)))
    tiers = viability.select("grupo_designado", floor.alias("_floor"))
    x = top.join(per_day, ["grupo_designado", "ds"]).join(med, "grupo_designado").join(tiers, "grupo_designado")
    storm = ((F.col("n_pai") / F.col("n_dia") >= share) & (F.col("n_dia") >= volume_factor * F.col("mediana"))
             & F.col("_floor").isNotNull() & (F.col("n_pai") >= F.col("_floor")))
    return x.filter(storm).select("grupo_designado", "ds", "incidente_pai", "n_pai", "n_dia", "mediana")


def weekday_share_profile(series: DataFrame) -> DataFrame:
    """Mean weekday share inside complete Monday weeks with tickets, renormalised to sum 1 per team."""
    teams = series.filter(F.col("serie") != TOTAL).withColumn("semana", F.date_trunc("week", "ds").cast("date"))
    wk = Window.partitionBy("serie", "semana")
    t = teams.withColumn("_days", F.count(F.lit(1)).over(wk)).withColumn("_tot", F.sum("y").over(wk))
    t = t.filter((F.col("_days") == 7) & (F.col("_tot") > 0)).withColumn("_share", F.col("y") / F.col("_tot"))
    g = t.groupBy(F.col("serie").alias("grupo_designado"), "dow").agg(F.avg("_share").alias("_m"))
    return g.select("grupo_designado", "dow",
                    (F.col("_m") / F.sum("_m").over(Window.partitionBy("grupo_designado"))).alias("share"))


# DuckDB statements of the same results (appended to the silver CTEs).
SERIES_CTES = """,
cnt AS (
  SELECT grupo_designado AS serie, CAST(aberto AS DATE) AS ds, count(*) AS y, max(hour(aberto)) AS uh FROM silver GROUP BY 1, 2
  UNION ALL
  SELECT 'total', CAST(aberto AS DATE), count(*), max(hour(aberto)) FROM silver GROUP BY 2
),
rng AS (SELECT min(ds) AS a, max(ds) AS b FROM cnt),
cal AS (SELECT CAST(d AS DATE) AS ds FROM rng, generate_series(rng.a, rng.b, INTERVAL 1 DAY) t(d)),
series AS (
  SELECT s.serie, c.ds, coalesce(n.y, 0) AS y, isodow(c.ds) - 1 AS dow, n.uh
  FROM (SELECT DISTINCT serie FROM cnt) s CROSS JOIN cal c LEFT JOIN cnt n ON n.serie = s.serie AND n.ds = c.ds
),
rat AS (
  SELECT *, CASE WHEN lag(m28, 28) OVER (PARTITION BY serie ORDER BY ds) > 0
                 THEN m28 / lag(m28, 28) OVER (PARTITION BY serie ORDER BY ds) END AS ratio
  FROM (SELECT *,
    CASE WHEN count(*) OVER (PARTITION BY serie ORDER BY ds ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) = 28
         THEN quantile_cont(y, 0.5) OVER (PARTITION BY serie ORDER BY ds ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) END AS m28,
    CASE WHEN count(*) OVER (PARTITION BY serie ORDER BY ds ROWS BETWEEN 14 PRECEDING AND 13 FOLLOWING) >= 10
         THEN avg(y) OVER (PARTITION BY serie ORDER BY ds ROWS BETWEEN 14 PRECEDING AND 13 FOLLOWING) END AS lvl
  FROM series)
)"""

DAILY_VOLUME_SERIES_SQL = SERIES_CTES + "\nSELECT serie, ds, y, dow FROM series"

SERIES_VALIDATION_SQL = SERIES_CTES + """
SELECT serie, count(*) AS n_dias, min(ds) AS inicio, max(ds) AS fim, count(*) FILTER (WHERE y = 0) AS dias_zero,
  coalesce(arg_max(uh, ds) < 22, true) AS ultimo_dia_parcial,
  count(*) FILTER (WHERE ratio > 2 OR ratio < 0.5) AS n_quebras,
  CASE WHEN avg(y) FILTER (WHERE lvl IS NOT NULL) <> 0
       THEN avg((y - lvl) ^ 2) FILTER (WHERE lvl IS NOT NULL) / avg(y) FILTER (WHERE lvl IS NOT NULL) END AS sobredispersao
FROM rat GROUP BY serie"""

REGIME_CTE = """,
fb AS (SELECT serie, min(ds) FILTER (WHERE ratio > 2 OR ratio < 0.5) AS pq FROM rat GROUP BY serie),
ap AS (SELECT f.serie, f.pq, CASE WHEN f.pq IS NOT NULL THEN (SELECT count(*) FROM series s WHERE s.serie = f.serie AND s.ds >= f.pq) END AS dias_apos FROM fb f),
reg AS (SELECT serie, pq AS primeira_quebra, CASE WHEN dias_apos >= 52 THEN pq END AS inicio_regime, dias_apos FROM ap)"""

REGIME_START_SQL = SERIES_CTES + REGIME_CTE + "\nSELECT * FROM reg"

LEVEL_BREAK_RATIOS_SQL = SERIES_CTES + """
SELECT serie, count(*) AS n, min(ratio) AS ratio_min, max(ratio) AS ratio_max,
  100.0 * avg((ratio > 1.5)::INT) AS pct_acima_15, 100.0 * avg((ratio < 0.67)::INT) AS pct_abaixo_067,
  least(2 - max(ratio), min(ratio) - 0.5) AS dist_limite
FROM rat WHERE ratio IS NOT NULL GROUP BY serie"""

TEAM_VIABILITY_CTE = """,
via AS (
  SELECT serie AS grupo_designado, sum(y) AS total, avg(y) AS media_dia, stddev_samp(y) AS desvio,
    100.0 * avg((y = 0)::INT) AS pct_dias_zero,
    CASE WHEN avg(y) <> 0 THEN stddev_samp(y) / avg(y) END AS cv,
    CASE WHEN avg(y) >= 5 THEN 'A' WHEN avg(y) >= 1 THEN 'B' ELSE 'C' END AS tier,
    avg(y) FILTER (WHERE rk <= 7) AS media_movel_7_fim
  FROM (SELECT *, row_number() OVER (PARTITION BY serie ORDER BY ds DESC) AS rk FROM series WHERE serie <> 'total')
  GROUP BY serie
)"""

TEAM_VIABILITY_SQL = SERIES_CTES + TEAM_VIABILITY_CTE + "\nSELECT * FROM via"

STORM_DAYS_SQL = SERIES_CTES + TEAM_VIABILITY_CTE + """,
pd AS (SELECT grupo_designado, CAST(aberto AS DATE) AS ds, count(*) AS n_dia FROM silver GROUP BY 1, 2),
pp AS (SELECT grupo_designado, CAST(aberto AS DATE) AS ds, incidente_pai, count(*) AS n_pai FROM silver
       WHERE incidente_pai IS NOT NULL GROUP BY 1, 2, 3),
top AS (SELECT * FROM pp QUALIFY row_number() OVER (PARTITION BY grupo_designado, ds ORDER BY n_pai DESC, incidente_pai ASC) = 1),
med AS (SELECT serie AS grupo_designado, quantile_cont(y, 0.5) AS mediana FROM series WHERE serie <> 'total' GROUP BY 1)
SELECT t.grupo_designado, t.ds, t.incidente_pai, t.n_pai, d.n_dia, m.mediana
FROM top t JOIN pd d USING (grupo_designado, ds) JOIN med m USING (grupo_designado) JOIN via v USING (grupo_designado)
WHERE t.n_pai / d.n_dia >= 0.4 AND d.n_dia >= 2 * m.mediana AND v.tier IN ('A', 'B')
  AND t.n_pai >= CASE v.tier WHEN 'A' THEN 1 ELSE 10 END"""

WEEKDAY_SHARE_PROFILE_SQL = SERIES_CTES + """,
wk AS (SELECT *, date_trunc('week', ds) AS semana FROM series WHERE serie <> 'total'),
full_weeks AS (
  SELECT *, y / sum(y) OVER (PARTITION BY serie, semana) AS sh FROM wk
  QUALIFY count(*) OVER (PARTITION BY serie, semana) = 7 AND sum(y) OVER (PARTITION BY serie, semana) > 0
),
m AS (SELECT serie, dow, avg(sh) AS m FROM full_weeks GROUP BY 1, 2)
SELECT serie AS grupo_designado, dow, m / sum(m) OVER (PARTITION BY serie) AS share FROM m"""
