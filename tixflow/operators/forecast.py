"""Operational forecasts: the seven-day total, its proportional splits, team pressure and products.

Splits multiply each forecast horizon by a historical share; shares are one grouped count divided by a
window total over the (small) per-value table, and the seven horizons come from exploding a fixed
sequence on the share rows, so no pair table is ever built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tixflow.functions import rules as R
from tixflow.operators.backtest import HORIZON, model_forecasts
from tixflow.operators.series import TOTAL


def last_days_mean_forecast(series: DataFrame, days: int = 7) -> DataFrame:
    """Stand-in forecast: mean of the last ``days`` rows of each series for h = 1..7 from its last day."""
    w = Window.partitionBy("serie").orderBy(F.col("ds").desc())
    last = series.withColumn("_rk", F.row_number().over(w)).filter(F.col("_rk") <= days)
    g = last.groupBy("serie").agg(F.max("ds").alias("origem"), F.avg("y").alias("yhat"))
    return g.select("serie", "origem", F.explode(F.sequence(F.lit(1), F.lit(HORIZON))).alias("h"), "yhat").withColumn(
        "ds", F.date_add("origem", F.col("h")))


def production_forecast(series: DataFrame, regime: DataFrame, serie: str = TOTAL,
                        excluded_days: DataFrame | None = None) -> DataFrame:
    """Trend + weekday forecast D+1..D+7 from the last day with data of one series."""
    s = series.filter(F.col("serie") == serie)
    fc = model_forecasts(s, regime, excluded_days).join(s.agg(F.max("ds").alias("origem")), "origem")
    return fc.select("serie", "origem", "h", "ds", F.concat(F.lit("D+"), F.col("h").cast("string")).alias("horizonte"),
                     "yhat", "lo", "hi", "negativo_bruto")


SPLIT_DIMENSIONS = (("prioridade", "prioridade_num", True), ("categoria", "categoria_f", True),
                    ("produto", "produto_f", True), ("grupo", "grupo_designado", False))


def historical_shares(silver: DataFrame, regime_start_col, dimensions=SPLIT_DIMENSIONS) -> DataFrame:
    """(dimensao, valor, share): per-value ticket share; regime dimensions count from the regime start."""
    parts = []
    for dim, c, from_regime in dimensions:
        s = silver
        if from_regime:
            s = s.filter(regime_start_col.isNull() | (F.to_date("aberto") >= regime_start_col))
        g = s.groupBy(F.col(c).cast("string").alias("valor")).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(g.withColumn("dimensao", F.lit(dim)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("share", F.col("_n") / F.sum("_n").over(Window.partitionBy("dimensao"))).drop("_n")


def share_split(total_forecast: DataFrame, shares: DataFrame) -> DataFrame:
    """Distribute each horizon of the total forecast over the values of every dimension.

    Share rows are exploded over h = 1..7 and equi-joined on h with the seven forecast rows.
    """
    tot = total_forecast.select("h", "origem", "ds", F.col("yhat").alias("_total"))
    x = shares.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(HORIZON)))).join(tot, "h")
    return x.select("origem", "dimensao", "valor", "h", "ds", "share", (F.col("_total") * F.col("share")).alias("yhat"))


def team_pressure(series: DataFrame, team_forecast: DataFrame) -> DataFrame:
    """Forecast against the team's own historical daily mean, with a pressure level."""
    hist = (series.filter(F.col("serie") != TOTAL).groupBy("serie").agg(F.avg("y").alias("media_historica")))
    x = team_forecast.filter(F.col("serie") != TOTAL).join(hist, "serie")
    pct = F.when(F.col("media_historica") != 0,
                 F.lit(100.0) * (F.col("yhat") - F.col("media_historica")) / F.col("media_historica"))
    x = x.withColumn("pressao_pct", pct)
    return x.select("origem", F.col("serie").alias("grupo_designado"), "h", "ds", "yhat", "media_historica",
                    "pressao_pct", R.pressure_level(F.coalesce("pressao_pct", F.lit(0.0))).alias("nivel"))


def product_forecast(split: DataFrame, top_n: int = 10) -> DataFrame:
    """Top products by share with their forecast rows and a load key."""
    p = split.filter(F.col("dimensao") == "produto").withColumnRenamed("valor", "produto")
    # Rank only the ``top_n`` leading products (a sorted limit), never the whole product list.
    top = (p.select("produto", "share").distinct().orderBy(F.col("share").desc(), F.col("produto").asc())
           .limit(top_n))
    top = top.withColumn("rank_produto", F.row_number().over(Window.orderBy(F.col("share").desc(), F.col("produto").asc())))
    top = top.select("produto", "rank_produto")
    x = p.join(top, "produto")
    sk = R.md5_key(F.date_format("origem", "yyyy-MM-dd"), "produto", F.date_format("ds", "yyyy-MM-dd"), sep="|")
    return x.select(sk.alias("forecast_sk"), "origem", "produto", "rank_produto", "h", "ds", "share", "yhat")
