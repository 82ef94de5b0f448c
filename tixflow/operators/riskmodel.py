"""SLA-risk classifier, its additive attributions and the tables built on them.

* Classifier: Spark ML gradient-boosted trees, one fit per seed, log-odds averaged; categorical
  columns are indexed with a vocabulary fixed on training rows (unseen levels share one index).
* Attributions: exact Shapley values of the same trees (``explain.py``), so contributions + base = log-odds.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tixflow.functions import rules as R
from tixflow.functions.ordered import grouped_exact_percentiles
from tixflow.operators.explain import base_value, explain, read_leaves
from tixflow.session import cut_lineage

CATEGORICAL = ["categoria", "subcategoria", "turno_abertura", "grupo_designado"]
NUMERIC = ["prioridade_num", "possui_pai", "cat_ausente", "hora_abertura", "hora_sin", "hora_cos",
           "fora_horario_comercial", "dia_semana_num", "dow_sin", "dow_cos", "abriu_fim_de_semana", "vol_dia",
           "vol_dia_grupo", "vol_hora_grupo", "share_grupo_dia", "gap_grupo"]
FEATURES = NUMERIC[:2] + CATEGORICAL[:2] + NUMERIC[2:] + CATEGORICAL[2:]
SEEDS = (11, 23, 37, 41, 53)


def model_frame(causal: DataFrame, silver: DataFrame) -> DataFrame:
    """Opening-time features of the modelling population (causal load features + ticket attributes)."""
    extra = silver.select("numero", F.col("categoria_f").alias("categoria"), F.col("subcategoria_f").alias("subcategoria"),
                          F.col("possui_pai").cast("int").alias("possui_pai"), "duracao_horas",
                          R.off_hours_dimension("aberto").cast("int").alias("fora_horario_comercial"),
                          R.is_weekend(F.to_date("aberto")).cast("int").alias("abriu_fim_de_semana"),
                          R.weekday_sun0(F.to_date("aberto")).alias("dia_semana_num"),
                          R.shift(F.hour("aberto")).alias("turno_abertura"))
    x = causal.join(extra, "numero").withColumn("hora_abertura", F.col("hora"))
    return x.withColumn("label", F.col("y").cast("double"))


@dataclass
class RiskModel:
    """Boosted trees of several seeds over one encoding of the opening-time features."""

    encoder: PipelineModel
    trees: list[GBTClassificationModel]


def fit_risk_model(train: DataFrame, valid: DataFrame, seeds=SEEDS, max_iter: int = 60) -> RiskModel:
    """One boosted-tree model per seed; early stopping on the validation rows.

    The category vocabularies are fitted on training rows only; levels first seen later share the
    'unseen' index.
    """
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=NUMERIC + [f"{c}_idx" for c in CATEGORICAL], outputCol="_x", handleInvalid="keep")
    encoder = Pipeline(stages=[indexer, assembler]).fit(train)
    data = encoder.transform(train.withColumn("_is_val", F.lit(False)).unionByName(valid.withColumn("_is_val", F.lit(True))))
    data = cut_lineage(data.select("_x", "label", "_is_val"))  # every seed reads the encoded rows several times
    vocab = max(map(len, encoder.stages[0].labelsArray)) + 1
    trees = []
    for seed in seeds:
        gbt = GBTClassifier(featuresCol="_x", labelCol="label", maxDepth=6, stepSize=0.1, subsamplingRate=0.7,
                            minInstancesPerNode=20, maxIter=max_iter, maxBins=max(32, vocab + 1), seed=seed,
                            validationIndicatorCol="_is_val", predictionCol=f"_y{seed}")
        trees.append(gbt.setProbabilityCol(f"_p{seed}").setRawPredictionCol(f"_r{seed}").fit(data))
    return RiskModel(encoder, trees)


def score_risk(model: RiskModel, df: DataFrame) -> DataFrame:
    """``df`` with the mean log-odds of all seeds as ``margem`` and the probability ``s`` that follows from it."""
    x = model.encoder.transform(df)
    for trees in model.trees:
        x = trees.transform(x)
    # Spark's raw prediction of boosted trees is half the log-odds
    margin = reduce(lambda a, b: a + b, (vector_to_array(t.getRawPredictionCol())[1] for t in model.trees)) * (2 / len(model.trees))
    return x.select(*df.columns, margin.alias("margem")).withColumn("s", 1 / (1 + F.exp(-F.col("margem"))))


#: The order of the features in the model's input and in the arrays of ``ticket_attributions``.
EXPLAINED = NUMERIC + CATEGORICAL


def ticket_attributions(model: RiskModel, df: DataFrame) -> tuple[DataFrame, float]:
    """One row per ticket: ``numero``, the features' ``valores`` and their ``contribuicoes`` to its log-odds.

    Together with the base, which is returned too, the contributions give ``margem``.
    """
    leaves = read_leaves(df.sparkSession, model.trees)
    values = F.array(*(F.col(c).cast("string") for c in EXPLAINED)).alias("valores")
    return explain(model.encoder.transform(df).select("numero", values, vector_to_array("_x").alias("x")), leaves), base_value(leaves)


def by_feature(explained: DataFrame) -> DataFrame:
    """``numero``, ``feature``, ``valor`` and ``contribuicao``: one row per ticket and feature."""
    parts = F.arrays_zip(F.array(*map(F.lit, EXPLAINED)).alias("feature"), F.col("valores").alias("valor"), F.col("contribuicoes").alias("contribuicao"))
    return explained.select("numero", F.inline(parts))


def attributions(model: RiskModel, df: DataFrame) -> tuple[DataFrame, float]:
    """Contribution of every feature to every ticket's log-odds, and the base: together they give ``margem``."""
    explained, base = ticket_attributions(model, df)
    return by_feature(explained), base


def feature_importance(explained: DataFrame) -> DataFrame:
    sizes = F.arrays_zip(F.array(*map(F.lit, EXPLAINED)).alias("feature"), F.col("contribuicoes").alias("contribuicao"))
    g = explained.select(F.inline(sizes)).groupBy("feature").agg(F.avg(F.abs("contribuicao")).alias("importancia"))
    g = g.withColumn("pct", F.lit(100.0) * F.col("importancia") / F.sum("importancia").over(Window.partitionBy()))
    return g.withColumn("rank", F.row_number().over(Window.orderBy(F.col("importancia").desc(), "feature")))


def concept_importance(explained: DataFrame, concepts: DataFrame) -> DataFrame:
    """Contributions summed within each concept per ticket, then mean absolute value, share and rank.

    Every feature must belong to a concept; a feature without one is an error.
    """
    known = concepts.filter(F.col("feature").isin(EXPLAINED))
    named = {r.feature for r in known.select("feature").distinct().collect()}  # feature names
    if missing := [name for name in EXPLAINED if name not in named]:
        raise ValueError(f"features without a business concept: {missing}")
    place = F.array_position(F.array(*map(F.lit, EXPLAINED)), F.col("feature")).cast("int") - 1
    places = known.groupBy("conceito").agg(F.collect_list(place).alias("_places"))
    total = F.aggregate("_places", F.lit(0.0), lambda acc, i: acc + F.get("contribuicoes", i))
    per = explained.select("contribuicoes").crossJoin(F.broadcast(places)).select("conceito", total.alias("_c"))  # a few concepts
    g = per.groupBy("conceito").agg(F.avg(F.abs("_c")).alias("importancia"))
    g = g.withColumn("pct", F.lit(100.0) * F.col("importancia") / F.sum("importancia").over(Window.partitionBy()))
    return g.withColumn("rank", F.row_number().over(Window.orderBy(F.col("importancia").desc(), "conceito")))


def top_risk_waterfall(scored: DataFrame, explained: DataFrame, top_n: int = 30) -> DataFrame:
    top = scored.orderBy(F.col("s").desc(), F.col("numero")).limit(top_n).select("numero", F.col("s").alias("score"))
    x = by_feature(explained.join(F.broadcast(top.select("numero")), "numero", "left_semi")).join(top, "numero")
    w = Window.partitionBy("numero").orderBy(F.abs("contribuicao").desc(), "feature")
    return x.select("numero", "score", "feature", "valor", "contribuicao",
                    F.when(F.col("contribuicao") >= 0, "aumenta").otherwise("reduz").alias("direcao"),
                    F.row_number().over(w).alias("rank_abs"))


def ticket_explanations(scored: DataFrame, explained: DataFrame, top_k: int = 3) -> DataFrame:
    """Score, peer median of the ticket's priority, excess over peers, three leading factors and a message."""
    med = grouped_exact_percentiles(scored, "prioridade_num", "s", [0.5], ["mediana_pares"])
    minus = F.transform("contribuicoes", lambda c: -c)
    parts = F.arrays_zip(minus.alias("menos"), F.array(*map(F.lit, EXPLAINED)).alias("feature"), F.col("valores").alias("valor"))
    lead = F.slice(F.array_sort(F.filter(parts, lambda e: e["menos"] < 0)), 1, top_k)
    labels = explained.select("numero", F.transform(lead, lambda e: F.concat_ws("=", e["feature"], e["valor"])).alias("_ls")).filter(F.size("_ls") > 0)
    x = scored.join(med, "prioridade_num").join(labels, "numero", "left")
    fator = [F.get(F.col("_ls"), i).alias(f"fator_{i + 1}") for i in range(top_k)]
    excesso = F.col("s") - F.col("mediana_pares")
    msg = F.format_string("Risco %s%% (pares P%s: %s%%); principais fatores: %s",
                          F.regexp_replace(F.format_number(F.col("s") * 100, 1), "[.]", ","), F.col("prioridade_num"),
                          F.regexp_replace(F.format_number(F.col("mediana_pares") * 100, 1), "[.]", ","),
                          F.coalesce(F.array_join("_ls", ", "), F.lit("nenhum")))
    return x.select("numero", F.col("s").alias("score"), "mediana_pares", excesso.alias("excesso"), *fator, msg.alias("mensagem"))


def reason_flags(frame: DataFrame) -> dict[str, F.Column]:
    """Candidate violation reasons: off-hours, weekend, missing category, child ticket, heavy team load."""
    return {
        "fora_horario": F.col("fora_horario_comercial") == 1,
        "fim_de_semana": F.col("abriu_fim_de_semana") == 1,
        "sem_categoria": F.col("cat_ausente") == 1,
        "filho": F.col("possui_pai") == 1,
        "carga_alta": F.col("flag_carga"),
        "taxa_equipe_alta": F.col("flag_taxa"),
    }


def reason_lift(frame: DataFrame) -> DataFrame:
    flags = reason_flags(frame)
    arr = F.array(*[F.struct(F.lit(k).alias("motivo"), v.alias("tem")) for k, v in flags.items()])
    long = frame.select("prioridade_num", "y", F.explode(arr).alias("_f")).select("prioridade_num", "y", "_f.motivo", "_f.tem")
    g = long.groupBy("prioridade_num", "motivo").agg(
        F.count(F.lit(1)).alias("n"), F.avg("y").alias("taxa_base"),
        F.avg(F.when(F.col("tem"), F.col("y"))).alias("taxa_com"), F.avg(F.when(~F.col("tem"), F.col("y"))).alias("taxa_sem"),
        F.avg(F.col("tem").cast("double")).alias("cobertura"))
    return g.withColumn("lift", F.when(F.col("taxa_base") > 0, F.col("taxa_com") / F.col("taxa_base")))


def dominant_reason(frame: DataFrame, lifts: DataFrame) -> DataFrame:
    """Per ticket: the flagged reason of highest lift in its priority (P2 fallback, else none) and the count."""
    by_reason = lifts.groupBy("prioridade_num").agg(F.map_from_entries(F.collect_list(F.struct("motivo", "lift"))).alias("_lifts"))
    x = frame.join(F.broadcast(by_reason), "prioridade_num", "left")  # a few reasons for each priority
    has = F.array_compact(F.array(*[F.when(tem, F.struct(F.coalesce(F.col("_lifts")[k], F.lit(-1.0)).alias("lift"), F.lit(k).alias("motivo")))
                                    for k, tem in reason_flags(frame).items()]))
    x = x.select("numero", "prioridade_num", F.array_max(has).alias("_m"), F.size(has).cast("long").alias("n_motivos"))
    motivo = F.when(F.col("_m.lift") > 1, F.col("_m.motivo")).when(F.col("prioridade_num") == 2, "prioridade_p2").otherwise("sem_motivo")
    return x.select("numero", motivo.alias("motivo_dominante"), "n_motivos")


def _auc_block(df: DataFrame) -> dict:
    from tixflow.operators import evaluation as ev
    rows = ev.classifier_evaluation(df, 0.5).collect()  # thirteen metric rows
    return {r.metrica: r.valor for r in rows}


# Ends of the training, validation and test spans. Each test span holds a fifth of the tickets, the last one the newest.
WINDOWS = [(0.40, 0.50, 0.70), (0.50, 0.60, 0.80), (0.60, 0.70, 0.90), (0.70, 0.80, 1.00)]


def window_spans(frame: DataFrame, n: int, ends: tuple[float, float, float]) -> list[DataFrame]:
    """Training, validation and test rows of one window over ``n`` tickets in time order."""
    a, b, c = (F.floor(F.lit(end) * n) for end in ends)
    t = F.col("t")
    return [frame.filter(t < a), frame.filter((t >= a) & (t < b)), frame.filter((t >= b) & (t < c))]


def _calibrated_f1(valid: DataFrame, test: DataFrame) -> float:
    """F1 on the test rows, with calibration and threshold both chosen on the validation rows."""
    from tixflow.operators import evaluation as ev

    one = F.lit(0)  # one calibration for all priorities
    fitted = ev.isotonic_calibration(valid.withColumn("prioridade_num", one), valid.unionByName(test).withColumn("prioridade_num", one))
    fitted = fitted.select("numero", F.col("s_calibrado").alias("s"))
    valid, test = (x.drop("s").join(fitted, "numero") for x in (valid, test))
    threshold = ev.f1_threshold_search(valid).filter("estrato = 'global'").first().threshold
    return ev.classifier_evaluation(test, threshold).filter("metrica = 'f1'").first().valor


def window_backtest(frame: DataFrame, windows=WINDOWS) -> DataFrame:
    """Per window (train < a, validation [a, b), test [b, c) as shares of the time order): boosted trees
    refitted with one seed and their test metrics, then the mean and sample deviation across windows."""
    n = frame.count()
    rows = []
    for i, ends in enumerate(windows, start=1):
        train, valid, test = window_spans(frame, n, ends)
        scored = score_risk(fit_risk_model(train, valid, SEEDS[:1]), valid.unionByName(test))
        _, valid, test = window_spans(scored, n, ends)
        m = _auc_block(test)
        rows.append((f"janela_{i}", float(train.count()), float(test.count()), m["roc_auc"], m["average_precision"], m["brier"],
                     _calibrated_f1(valid, test)))
    columns = ["n_treino", "n_teste", "roc_auc", "average_precision", "brier", "f1"]
    df = frame.sparkSession.createDataFrame(rows, "janela string, " + ", ".join(f"{c} double" for c in columns))
    stats = df.agg(*[F.avg(c).alias(c) for c in columns])
    dev = df.agg(*[F.stddev_samp(c).alias(c) for c in columns])
    return df.unionByName(stats.withColumn("janela", F.lit("media"))).unionByName(dev.withColumn("janela", F.lit("desvio")))


def split_protocols(scope: DataFrame, everyone: DataFrame) -> DataFrame:
    """AUC of the same model under a random (hash) and a chronological 80/20 split, on every silver
    ticket and on the model scope only; the random split shows how optimistic it is."""
    rows = []
    for pop_name, pop in (("escopo", scope), ("todos", everyone)):
        n = pop.select(F.count(F.lit(1))).scalar()
        cut = F.floor(F.lit(0.8) * n)
        rnd = F.pmod(F.xxhash64("numero"), F.lit(100)) < 80
        for proto, is_train in (("aleatorio", rnd), ("temporal", F.col("t") < cut)):
            train, test = pop.filter(is_train), pop.filter(~is_train)
            stop = F.pmod(F.xxhash64("numero", F.lit("stop")), F.lit(10)) == 0  # a tenth decides when to stop boosting
            m = _auc_block(score_risk(fit_risk_model(train.filter(~stop), train.filter(stop), SEEDS[:1]), test))
            rows.append((proto, pop_name, float(test.count()), m["roc_auc"], m["average_precision"], m["base_rate"]))
    return scope.sparkSession.createDataFrame(
        rows, "protocolo string, populacao string, n_teste double, roc_auc double, average_precision double, base_rate double")


#: Attributes known when a ticket is opened whose values are compared.
OPENING_ATTRIBUTES = ["categoria", "dia_semana_num", "grupo_designado", "turno_abertura"]


def factor_evidence(frame: DataFrame) -> DataFrame:
    """How often tickets with each value of an opening attribute exceed their time, against all others of the same priority."""
    values = F.array(*[F.struct(F.lit(c).alias("atributo"), F.col(c).cast("string").alias("valor")) for c in OPENING_ATTRIBUTES])
    counts = (frame.select("prioridade_num", "y", F.inline(values)).groupBy("prioridade_num", "atributo", "valor")
              .agg(F.count("*").alias("n"), F.sum("y").alias("excedidos")))
    totals = frame.groupBy("prioridade_num").agg(F.count("*").alias("n_todos"), F.sum("y").alias("excedidos_todos"))
    others = F.try_divide(F.col("excedidos_todos") - F.col("excedidos"), F.col("n_todos") - F.col("n"))
    return counts.join(totals, "prioridade_num").select("prioridade_num", "atributo", "valor", "n", (F.col("excedidos") / F.col("n")).alias("taxa"),
                                                        others.alias("taxa_demais"))


def reason_accumulation(frame: DataFrame) -> DataFrame:
    """Violation rate by the number of candidate reasons (``reason_flags``) that a ticket has at once."""
    reasons = reduce(lambda a, b: a + b, (flag.cast("int") for flag in reason_flags(frame).values()))
    g = frame.groupBy("prioridade_num", reasons.alias("n_motivos")).agg(
        F.count(F.lit(1)).alias("n_incidentes"), F.avg("y").alias("taxa_violacao"))
    base = frame.groupBy("prioridade_num").agg(F.avg("y").alias("_base"))
    return g.join(base, "prioridade_num").select(
        "prioridade_num", "n_motivos", "n_incidentes", "taxa_violacao",
        F.when(F.col("_base") > 0, F.col("taxa_violacao") / F.col("_base")).alias("lift"))


# Targets of the model metrics (only the ranking metric has one).
METRIC_TARGETS = {"roc_auc": 0.85}
METRIC_ORDER = ["roc_auc", "average_precision", "brier", "log_loss", "f1", "precision", "recall", "mcc", "base_rate",
                "tp", "fp", "tn", "fn", "threshold_f1"]


def with_targets(metrics: DataFrame) -> DataFrame:
    """Add the metric target, whether it was reached, and the display order of the metric."""
    targets = F.create_map(*[F.lit(x) for kv in METRIC_TARGETS.items() for x in kv])
    order = F.create_map(*[F.lit(x) for i, m in enumerate(METRIC_ORDER) for x in (m, i)])
    meta = targets[F.col("metrica")]
    return metrics.select("*", meta.alias("meta"),
                          F.when(meta.isNotNull(), F.col("valor") >= meta).alias("atingiu_meta"),
                          F.coalesce(order[F.col("metrica")], F.lit(99)).alias("ordem"))


def registry_metrics(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Validation and test metrics of a released score ``s`` with its thresholds per priority, against their goals."""
    from tixflow.operators import evaluation as ev

    limits = {r.estrato: r.threshold for r in thresholds.collect()}  # one per priority
    own = F.create_map(*(x for name, limit in limits.items() for x in (F.lit(name), F.lit(limit))))
    predicted = F.col("s") >= F.coalesce(own[F.col("prioridade_num").cast("string")], F.lit(limits.get("global")))
    hits, alarms, positives = (F.count_if(c) for c in (predicted & (F.col("y") == 1), predicted, F.col("y") == 1))
    parts = []
    for name in ("validacao", "teste"):
        rows = scored.filter(F.col("particao") == name)
        ranking = ev.classifier_evaluation(rows).filter("metrica in ('roc_auc', 'average_precision', 'brier', 'base_rate')").select(
            F.when(F.col("metrica") == "roc_auc", "auc_roc").when(F.col("metrica") == "average_precision", "pr_auc").otherwise(F.col("metrica")).alias("metrica"), "valor")
        decided = rows.agg((2 * F.try_divide(hits, alarms + positives)).alias("f1"), F.try_divide(hits, alarms).alias("precision"),
                           F.try_divide(hits, positives).alias("recall"), F.count("*").cast("double").alias("n_amostras"))
        decided = decided.fillna(0.0).unpivot([], ["f1", "precision", "recall", "n_amostras"], "metrica", "valor")
        parts.append(ranking.unionByName(decided).select(F.lit(name).alias("particao"), "metrica", "valor"))
    goal = F.when(F.col("metrica") == "auc_roc", F.lit(METRIC_TARGETS["roc_auc"]))
    return parts[0].unionByName(parts[1]).select("*", goal.alias("meta"), (F.col("valor") >= goal).alias("atingiu_meta"))


def metrics_wide(metrics: DataFrame) -> DataFrame:
    """One row per (model, partition) with one column per metric."""
    return metrics.groupBy("modelo", "particao").pivot("metrica", METRIC_ORDER).agg(F.first("valor"))


def thresholds_json(thresholds: DataFrame) -> DataFrame:
    """The per-stratum thresholds as one JSON text, e.g. {"2":0.45,"4":0.5,"global":0.47}."""
    entries = F.array_sort(F.collect_list(F.struct("estrato", F.round("threshold", 4).alias("threshold"))))
    return thresholds.agg(F.to_json(F.map_from_entries(entries)).alias("thresholds_por_prioridade"))


def reason_distribution(reasons: DataFrame, frame: DataFrame) -> DataFrame:
    """Tickets per dominant reason with their violation rate and share of all tickets."""
    x = reasons.join(frame.select("numero", "y"), "numero")
    g = x.groupBy("motivo_dominante").agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("taxa_violacao"))
    return g.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))


def high_risk_dominant_factor(scored: DataFrame, explained: DataFrame, share: float = 0.2) -> DataFrame:
    """Among the top ``share`` of tickets by score, the feature with the largest contribution of each
    ticket; per such factor: tickets, observed rate, mean score and lift over the population rate."""
    from tixflow.functions.ordered import exact_percentiles

    cut = exact_percentiles(scored, "s", [1 - share]).select("p0").scalar()
    base = scored.select(F.avg("y")).scalar()
    top = scored.filter(F.col("s") >= cut).select("numero", "s", "y")
    parts = F.arrays_zip(F.col("contribuicoes").alias("contribuicao"), F.array(*map(F.lit, EXPLAINED)).alias("feature"))
    arg = explained.select("numero", F.array_max(parts)["feature"].alias("fator"))
    g = arg.join(top, "numero").groupBy("fator").agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("taxa_real"),
                                                      F.avg("s").alias("score_medio"))
    return g.withColumn("lift", F.when(base > 0, F.col("taxa_real") / base))
