"""SLA-risk modelling population and its opening-time features.

The population is ordered by ticket number; positions come from a distributed global index. Load
features count only tickets opened earlier in that order (no look-ahead), computed with chunked
prefix aggregates so a team holding most of the tickets does not land in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tixflow.functions import rules as R
from tixflow.functions.ordered import (
    DEFAULT_CHUNK,
    causal_prefix,
    exact_percentiles,
    global_index,
    grouped_exact_percentiles,
)
from tixflow.session import cut_lineage

MODEL_PRIORITIES = (2, 4)
MAX_HOURS = 8760
TRAIN_SHARE = 0.7
VALID_SHARE = 0.8
PRIOR_WEIGHT = 50


def day_index(ts="aberto") -> Column:
    """(ISO week - 1)·7 + weekday with Sunday = 0 (repeats across years)."""
    return ((F.weekofyear(R.col(ts)) - 1) * 7 + R.weekday_sun0(R.col(ts))).cast("int")


def in_model_scope() -> Column:
    return F.col("prioridade_num").isin(*MODEL_PRIORITIES) & (F.col("duracao_horas") <= MAX_HOURS)


def modelling_population(silver: DataFrame, scope_only: bool = True) -> DataFrame:
    """Tickets in scope (or every silver ticket) with position t in ticket-number order, partition,
    label y and day index."""
    pop = silver.filter(in_model_scope()) if scope_only else silver
    idx = global_index(pop, ["numero"], name="t")
    n = idx.select(F.count(F.lit(1))).scalar()
    part = (F.when(F.col("t") < F.floor(F.lit(TRAIN_SHARE) * n), "treino")
            .when(F.col("t") < F.floor(F.lit(VALID_SHARE) * n), "validacao").otherwise("teste"))
    return idx.withColumns({
        "particao": part,
        "y": F.col("excedeu_tempo_esperado").cast("int"),
        "dia_idx": day_index("aberto"),
        "n_pop": n,
    })


def chronological_split(population: DataFrame) -> DataFrame:
    return population.select("numero", "t", "particao", "y", "dia_idx")


def causal_load_features(population: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Counts of earlier tickets per day index / team / hour, the team's gap and cyclic encodings."""
    p = rows = population.select("numero", "t", "particao", "y", "prioridade_num", "grupo_designado", "aberto", "dia_idx", "categoria",
                                 F.hour("aberto").alias("hora"))
    for keys, count, previous in ((["dia_idx"], "vol_dia", "_p1"), (["dia_idx", "grupo_designado"], "vol_dia_grupo", "_p2"),
                                  (["dia_idx", "hora", "grupo_designado"], "vol_hora_grupo", "_p3"), (["grupo_designado"], "_n_team", "_t_prev")):
        p = causal_prefix(p, keys, "t", chunk=chunk, count_name=count, prev_name=previous, source=rows)
    w = R.weekday_sun0(F.to_date("aberto"))
    two_pi = 2 * math.pi
    # materialised: the features feed the smoothed rates, their percentiles and every model fit
    return cut_lineage(p.select(
        "numero", "t", "particao", "y", "prioridade_num", "grupo_designado", "aberto", "dia_idx", "hora",
        "vol_dia", "vol_dia_grupo", "vol_hora_grupo",
        (F.col("vol_dia_grupo") / (F.col("vol_dia") + 1)).alias("share_grupo_dia"),
        F.coalesce(F.col("t") - F.col("_t_prev"), F.lit(-1)).cast("long").alias("gap_grupo"),
        F.sin(F.lit(two_pi) * F.col("hora") / 24).alias("hora_sin"),
        F.cos(F.lit(two_pi) * F.col("hora") / 24).alias("hora_cos"),
        F.sin(F.lit(two_pi) * w / 7).alias("dow_sin"),
        F.cos(F.lit(two_pi) * w / 7).alias("dow_cos"),
        F.col("categoria").isNull().cast("int").alias("cat_ausente"),
    ))


CAUSAL_COLUMNS = ["numero", "vol_dia", "vol_dia_grupo", "vol_hora_grupo", "share_grupo_dia", "gap_grupo",
                  "hora_sin", "hora_cos", "dow_sin", "dow_cos", "cat_ausente"]


def smoothed_team_rate(features: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Past-only team violation rate shrunk toward the training prior, with load/rate flags."""
    prior = features.filter(F.col("particao") == "treino").select(F.avg("y")).scalar()
    needed = features.select("numero", "t", "particao", "y", "prioridade_num", "grupo_designado", "vol_dia_grupo", F.col("y").cast("double").alias("_yd"))
    x = causal_prefix(needed, ["grupo_designado"], "t", ["_yd"],
                      chunk=chunk, count_name="_n_prev", prev_name="_tp")
    x = cut_lineage(x.withColumn("taxa_time", (F.col("_yd_antes") + F.lit(PRIOR_WEIGHT) * prior) /
                                 (F.col("_n_prev") + F.lit(PRIOR_WEIGHT))))
    p80 = exact_percentiles(x, "vol_dia_grupo", [0.8]).select(F.col("p0").alias("_p80")).scalar()
    p75 = exact_percentiles(x, "taxa_time", [0.75]).select(F.col("p0").alias("_p75")).scalar()
    return x.select("numero", "taxa_time", (F.col("vol_dia_grupo") > p80).alias("flag_carga"),
                    (F.col("taxa_time") > p75).alias("flag_taxa"), "t", "particao", "y", "prioridade_num",
                    "grupo_designado")


def standin_score(prio="prioridade_num", ts="aberto", categoria="categoria") -> Column:
    """Fixed logistic score of opening-time facts, used to exercise the evaluation tables."""
    sec = F.hour(R.col(ts)) * 3600 + F.minute(R.col(ts)) * 60 + F.second(R.col(ts))
    z = (F.lit(-1.0) + F.when(R.col(prio) == 2, 1.2).otherwise(0.0)
         + F.when(R.off_hours_strict(ts), 0.8).otherwise(0.0)
         - F.when(R.col(categoria).isNull(), 0.6).otherwise(0.0)
         + (sec % 997) / F.lit(997.0))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def scored_population(population: DataFrame) -> DataFrame:
    return population.withColumn("s", standin_score())


def temporal_decile_profile(population: DataFrame) -> DataFrame:
    decil = (F.floor(F.lit(10) * F.col("t") / F.col("n_pop")) + 1).cast("int")
    d = population.withColumn("decil", decil)
    g = d.groupBy("decil").agg(
        F.count(F.lit(1)).alias("n"), F.min("aberto").alias("inicio"), F.max("aberto").alias("fim"),
        F.avg("y").alias("taxa_y"), (F.lit(100.0) * F.avg((F.col("prioridade_num") == 2).cast("double"))).alias("pct_p2"),
        (F.lit(100.0) * F.avg(F.col("possui_pai").cast("double"))).alias("pct_pai"))
    med = grouped_exact_percentiles(d, "decil", "duracao_horas", [0.5], ["mediana_duracao"])
    return g.join(med, "decil", "left")


def risk_scoring_fact(silver: DataFrame, population: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Every silver ticket scored, with scope, applied threshold, prediction, band, partition, label."""
    s = silver.withColumn("score", standin_score())
    escopo = F.when(in_model_scope(), "validado").otherwise("extrapolado")
    per_prio = thresholds.filter(F.col("estrato") != "global").select(
        F.col("estrato").cast("int").alias("prioridade_num"), F.col("threshold").alias("_thr_p"))
    glob = thresholds.filter(F.col("estrato") == "global").select(F.max("threshold")).scalar()
    x = s.join(per_prio, "prioridade_num", "left").join(population.select("numero", "particao"), "numero", "left")
    thr = F.coalesce(F.col("_thr_p"), glob)
    return x.select(
        "numero", "score", escopo.alias("escopo_modelo"), thr.alias("threshold"),
        (F.col("score") >= thr).cast("int").alias("predicao"), R.risk_band("score").alias("faixa_risco"),
        F.coalesce("particao", F.lit("fora_do_escopo")).alias("particao"),
        F.when(in_model_scope(), F.col("excedeu_tempo_esperado").cast("int")).alias("y_real"))
