"""Recurrence by configuration item: gaps between failure dates and the next due date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tixflow.operators.recurrence import recurrence_status


def config_item_failures(silver: DataFrame, window_days: int = 30) -> DataFrame:
    """One row per configuration item with its failure dates, usual gap, next due date and recurrence status.

    Tickets are first counted per item and date, so a burst is one failure, and what follows is bounded by the
    calendar even for an item that holds a large share of all tickets.
    """
    day = F.to_date("aberto")
    ref = silver.select(F.max(day)).scalar()
    dates = (silver.filter("item_configuracao is not null").groupBy("item_configuracao", day.alias("ds")).agg(F.count("*").alias("n"))
             .withColumn("gap", F.datediff("ds", F.lag("ds").over(Window.partitionBy("item_configuracao").orderBy("ds")))))
    now = F.col("ds") > F.date_sub(ref, window_days)
    before = ~now & (F.col("ds") > F.date_sub(ref, 2 * window_days))
    items = dates.groupBy("item_configuracao").agg(
        F.sum("n").alias("chamados"), F.count("*").alias("dias_com_falha"), F.max("ds").alias("ultima_falha"),
        F.percentile("gap", 0.5).alias("intervalo_mediano"), F.coalesce(F.sum(F.when(now, F.col("n"))), F.lit(0)).alias("volume_atual"),
        F.sum(F.when(before, F.col("n"))).alias("volume_anterior"), (100 * F.count(F.when(now, 1)) / window_days).alias("cobertura_pct"))
    items = items.withColumn("delta_pct", 100 * (F.col("volume_atual") - F.col("volume_anterior")) / F.col("volume_anterior"))
    return items.select("item_configuracao", "chamados", "dias_com_falha", "ultima_falha", "intervalo_mediano",
                        F.date_add("ultima_falha", F.ceil("intervalo_mediano").cast("int")).alias("proxima_falha"),
                        recurrence_status().alias("status_recorrencia"))


CONFIG_ITEM_FAILURES_SQL = """,
ref AS (SELECT max(CAST(aberto AS DATE)) AS r FROM silver),
t AS (SELECT item_configuracao, CAST(aberto AS DATE) AS d FROM silver WHERE item_configuracao IS NOT NULL),
g AS (SELECT item_configuracao, d, d - lag(d) OVER (PARTITION BY item_configuracao ORDER BY d) AS gap FROM (SELECT DISTINCT * FROM t)),
gaps AS (SELECT item_configuracao, count(*) AS dias_com_falha, max(d) AS ultima_falha, quantile_cont(gap, 0.5) AS intervalo_mediano FROM g GROUP BY 1),
v AS (SELECT item_configuracao, count(*) AS chamados, count(*) FILTER (WHERE d BETWEEN r - 29 AND r) AS a,
        count(*) FILTER (WHERE d BETWEEN r - 59 AND r - 30) AS b, 100.0 * count(DISTINCT d) FILTER (WHERE d BETWEEN r - 29 AND r) / 30 AS c
      FROM t, ref GROUP BY 1),
w AS (SELECT *, CASE WHEN b > 0 THEN 100.0 * (a - b) / b END AS delta FROM v)
SELECT item_configuracao, chamados, dias_com_falha, ultima_falha, intervalo_mediano,
  ultima_falha + CAST(ceil(intervalo_mediano) AS INTEGER) AS proxima_falha,
  CASE WHEN a < 5 THEN 'volume_insuficiente' WHEN delta IS NULL THEN 'novo_padrao' WHEN c < 30 AND delta > 50 THEN 'pico_pontual'
       WHEN c >= 50 AND delta > 20 THEN 'recorrente_crescente' WHEN c >= 50 AND delta < -20 THEN 'recorrente_em_queda'
       WHEN c >= 50 THEN 'recorrente_estavel' ELSE 'sem_padrao_claro' END AS status_recorrencia
FROM w JOIN gaps USING (item_configuracao)"""
