"""Recommendations of the alerts screen: what to do next, for whom, and the measured value behind it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def alert_recommendations(headline: DataFrame, pressure: DataFrame, profile: DataFrame, split: DataFrame, recurrence: DataFrame) -> DataFrame:
    """One row per rule that fires, in a fixed order.

    The forecast peak and the leading category are always reported, so that the screen is never empty. The others appear
    only when a team is under pressure, a cluster exceeds its time in over 95 % of tickets, or a problem keeps growing.
    """
    value = 100.0 * (F.col("d1") - F.col("media_historica")) / F.col("media_historica")
    tomorrow = pressure.filter("h = 1")
    worst = tomorrow.agg(F.max(F.when(F.col("nivel") == "critico", 2).when(F.col("nivel") != "normal", 1).otherwise(0)).alias("worst"))
    growing = recurrence.filter("status_recorrencia = 'recorrente_crescente' and granularidade in ('categoria', 'produto')")

    def first(rows: DataFrame, target: str, measured: Column) -> DataFrame:
        """The row with the greatest value, among equals that with the smallest target."""
        return rows.select(F.col(target).alias("alvo"), measured.alias("valor")).orderBy(F.desc_nulls_last("valor"), "alvo").limit(1)

    rules = [
        ("pico_volume_d1", headline.select(F.lit("D+1").alias("alvo"), value.alias("valor")),
         F.when(F.col("valor") > 20, "alta").when(F.col("valor") > 10, "media").otherwise("baixa"), "Planeje a escala de %s pelo volume previsto"),
        ("pressao_operacional_equipe", first(tomorrow, "grupo_designado", F.col("pressao_pct")).crossJoin(worst).filter("worst > 0"),
         F.when(F.col("worst") == 2, "alta").otherwise("media"), "Reforce a equipe %s ou redistribua a fila dela"),
        ("cluster_alta_violacao", first(profile.filter("taxa_excedeu > 95"), "cluster_id", F.col("taxa_excedeu")),
         F.lit("alta"), "Revise o atendimento dos chamados do cluster %s"),
        ("concentracao_categoria", first(split.filter("dimensao = 'categoria' and h = 1"), "valor", 100.0 * F.col("share")),
         F.when(F.col("valor") > 15, "media").otherwise("baixa"), "Prepare especialistas para a categoria %s"),
        ("recorrencia_operacional", first(growing, "entidade", F.col("delta_pct")), F.lit("alta"), "Abra um problema para a causa de %s"),
    ]
    rows = reduce(DataFrame.unionByName, [
        found.select(F.lit(place).alias("place"), F.lit(rule).alias("regra_origem"), priority.alias("prioridade"), "alvo", F.col("valor").cast("double").alias("valor"),
                     F.format_string(text, F.col("alvo")).alias("texto")) for place, (rule, found, priority, text) in enumerate(rules)])
    # at most one row per rule
    return rows.select(F.row_number().over(Window.orderBy("place")).alias("ordem"), "regra_origem", "prioridade", "alvo", "valor", "texto")
