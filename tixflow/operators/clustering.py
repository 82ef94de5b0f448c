"""Ticket clustering: cause-feature encoding, outlier filters, scaling, projection and k-means.

Encoding, scaling, projection and clustering are Spark ML stages (``VectorAssembler``,
``StandardScaler``, ``PCA``, ``KMeans``), fitted on the rows kept by the IQR filter and applied to
every ticket, so excluded tickets land in the nearest centre of the same feature space. Percentile
fences use the distributed exact percentiles; frequency encodings are grouped counts joined back.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tixflow.functions import rules as R
from tixflow.functions.ordered import exact_percentiles, grouped_exact_percentiles
from tixflow.operators.isolation import score_anomalies
from tixflow.session import cut_lineage, store_columns

IQR_FEATURES = ["duracao_horas", "horas_ate_resolucao", "prioridade_num", "score_risco_operacional", "hora_abertura"]
FREQUENCY_COLUMNS = ["grupo_designado", "subcategoria", "produto", "categoria", "turno_abertura"]
CYCLIC = {"hora_abertura": 24, "dia_semana_num": 7, "mes_abertura": 12}
FLAG_COLUMNS = ["prioridade_num", "fora_horario_comercial", "abriu_fim_de_semana", "trimestre", "possui_pai",
                "triagem_incompleta"]
LABELS = ["A", "B", "C", "D"]


def standin_cluster() -> F.Column:
    """Deterministic stand-in label used by the profile tables: P1/P2 'A', P3 'B', P4 'C', else 'D'."""
    p = F.col("prioridade_num")
    return F.when(p.isin(1, 2), "A").when(p == 3, "B").when(p == 4, "C").otherwise("D")


def cause_columns(silver: DataFrame) -> DataFrame:
    """Cause attributes of each ticket at opening, plus the effect columns used by the profiles."""
    h = F.hour("aberto")
    d = F.to_date("aberto")
    return silver.select(
        "numero", "prioridade_num", "grupo_designado", F.col("categoria_f").alias("categoria"),
        F.col("subcategoria_f").alias("subcategoria"), F.col("produto_f").alias("produto"),
        h.alias("hora_abertura"), R.shift(h).alias("turno_abertura"), R.weekday_sun0(d).alias("dia_semana_num"),
        R.off_hours_dimension("aberto").cast("int").alias("fora_horario_comercial"),
        R.is_weekend(d).cast("int").alias("abriu_fim_de_semana"), F.month(d).alias("mes_abertura"),
        F.quarter(d).alias("trimestre"), F.col("possui_pai").cast("int").alias("possui_pai"),
        F.col("triagem_incompleta").cast("int").alias("triagem_incompleta"),
        "duracao_horas", "horas_ate_resolucao", "score_risco_operacional", "foi_resolvido", "excedeu_tempo_esperado")


def iqr_row_filter(df: DataFrame, features: list[str] = IQR_FEATURES) -> DataFrame:
    """n_fora = features outside [Q1 - 1.5 IQR, Q3 + 1.5 IQR] (null counts as outside); removed when
    more than half are outside."""
    arr = F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).cast("double").alias("v")) for c in features])
    long = df.select(F.explode(arr).alias("_kv")).select("_kv.k", "_kv.v")
    q = grouped_exact_percentiles(long, "k", "v", [0.25, 0.75], ["q1", "q3"])
    fences = {r["k"]: (r["q1"], r["q3"]) for r in q.collect()}  # two numbers per feature
    outs = []
    for c in features:
        q1, q3 = fences.get(c, (None, None))
        if q1 is None:
            outs.append(F.lit(1))
            continue
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        inside = F.col(c).isNotNull() & (F.col(c) >= lo) & (F.col(c) <= hi)
        outs.append(F.when(inside, 0).otherwise(1))
    n_fora = reduce(lambda a, b: a + b, outs).cast("int")
    return df.withColumn("n_fora", n_fora).withColumn("removido", F.col("n_fora") > len(features) / 2.0)


def tail_anomaly_split(silver: DataFrame, q: float = 0.95) -> DataFrame:
    p_dur = exact_percentiles(silver, "duracao_horas", [q]).select("p0").scalar()
    p_res = exact_percentiles(silver, "horas_ate_resolucao", [q]).select("p0").scalar()
    anom = F.coalesce(F.col("duracao_horas") > p_dur, F.lit(False)) | F.coalesce(F.col("horas_ate_resolucao") > p_res, F.lit(False))
    return silver.withColumn("anomalo", anom)


def encode_causes(causes: DataFrame, reference: DataFrame) -> DataFrame:
    """Cyclic sin/cos of hour, weekday and month; frequency encoding of categoricals (shares observed
    in ``reference``, 0 for values never seen there).

    The shares have one row per team, product or category, so they are sent to the tickets and no ticket is moved.
    """
    x = causes
    for c in FREQUENCY_COLUMNS:
        freq = reference.groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
        freq = freq.select(c, (F.col("_n") / F.sum("_n").over(Window.partitionBy())).alias(f"{c}_freq"))
        x = x.join(F.broadcast(freq), c, "left").withColumn(f"{c}_freq", F.coalesce(f"{c}_freq", F.lit(0.0)))
    for c, period in CYCLIC.items():
        x = x.withColumn(f"{c}_sin", F.sin(F.lit(2 * math.pi) * F.col(c) / period))
        x = x.withColumn(f"{c}_cos", F.cos(F.lit(2 * math.pi) * F.col(c) / period))
    return x


ENCODED_COLUMNS = (FLAG_COLUMNS + [f"{c}_freq" for c in FREQUENCY_COLUMNS]
                   + [f"{c}_{f}" for c in CYCLIC for f in ("sin", "cos")])


def feature_pipeline(k: int = 4, seed: int = 42, with_kmeans: bool = True) -> Pipeline:
    stages = [
        VectorAssembler(inputCols=ENCODED_COLUMNS, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True, withStd=True),
        PCA(k=3, inputCol="_scaled", outputCol="pca"),
    ]
    if with_kmeans:
        stages.append(KMeans(k=k, seed=seed, featuresCol="pca", predictionCol="_cluster", maxIter=300))
    return Pipeline(stages=stages)


def name_clusters(assigned: DataFrame) -> DataFrame:
    """Map internal ids to A..D by descending mean duration, ties by larger size (never by id)."""
    stats = assigned.groupBy("_cluster").agg(F.avg("duracao_horas").alias("_dur"), F.count(F.lit(1)).alias("_n"))
    order = Window.orderBy(F.col("_dur").desc_nulls_last(), F.col("_n").desc(), F.col("_cluster"))
    names = stats.withColumn("_rk", F.row_number().over(order)).select(
        "_cluster", F.element_at(F.array(*[F.lit(x) for x in LABELS]), F.col("_rk")).alias("cluster_id"))
    return assigned.join(names, "_cluster")


def in_fixed_order(rows: DataFrame) -> DataFrame:
    """Stored rows whose partitions and order depend only on the tickets, as k-means draws its first centres by both."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cut_lineage(rows.repartition(partitions, "numero").sortWithinPartitions("numero"))


def fit_clusters(silver: DataFrame, k: int = 4, seed: int = 42, exclude: DataFrame | None = None):
    """Fit on IQR-kept rows (minus ``exclude`` numeros) and assign every ticket.

    Returns (assignment DataFrame with numero, cluster_id, pca; fitted PipelineModel; training rows).
    """
    return fit_flagged(store_columns(iqr_row_filter(cause_columns(silver))), k, seed, exclude)


def fit_flagged(flagged: DataFrame, k: int = 4, seed: int = 42, exclude: DataFrame | None = None):
    """``fit_clusters`` on stored causes that already carry the flags of the IQR filter."""
    train = flagged.filter(~F.col("removido"))
    if exclude is not None:
        train = train.join(exclude.select("numero"), "numero", "left_anti")
    # the encoded rows feed several passes (scaler, projection, k-means iterations): materialise once
    enc_train = in_fixed_order(encode_causes(train, train).select("numero", *ENCODED_COLUMNS))
    model = feature_pipeline(k, seed).fit(enc_train)
    # projected once per row: names, profiles and metrics read the stored projection several times
    everyone = store_columns(model.transform(encode_causes(flagged, train)).select("numero", "duracao_horas", "pca", "_cluster"))
    return name_clusters(everyone), model, store_columns(model.transform(enc_train).select("numero", "pca", "_cluster"))


def davies_bouldin(assigned: DataFrame, centers: list, features: str = "pca", pred: str = "_cluster") -> float | None:
    """Mean over clusters of the worst (S_i + S_j) / |c_i - c_j|, S = mean distance to own centre."""
    k = len(centers)
    cen = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centers])
    x = assigned.select(vector_to_array(features).alias("_x"), F.col(pred).alias("_p"))
    own = F.element_at(cen, F.col("_p") + 1)
    dist = F.sqrt(F.aggregate(F.zip_with("_x", own, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v))
    s = {r["_p"]: r["_s"] for r in x.groupBy("_p").agg(F.avg(dist).alias("_s")).collect()}  # k numbers
    worst = []
    for i in range(k):
        ratios = []
        for j in range(k):
            if i == j or i not in s or j not in s:
                continue
            m = math.sqrt(sum((a - b) ** 2 for a, b in zip(centers[i], centers[j])))
            if m > 0:
                ratios.append((s[i] + s[j]) / m)
        if ratios:
            worst.append(max(ratios))
    return sum(worst) / len(worst) if worst else None


def k_diagnosis(silver: DataFrame, ks=range(2, 9), seed: int = 42) -> DataFrame:
    """Silhouette (squared Euclidean), Davies-Bouldin and inertia for each k, with the best k per metric."""
    causes = iqr_row_filter(cause_columns(silver)).filter(~F.col("removido"))
    enc = in_fixed_order(encode_causes(causes, causes).select("numero", *ENCODED_COLUMNS))
    proj = feature_pipeline(with_kmeans=False).fit(enc).transform(enc).select("pca").cache()
    rows = []
    evaluator = ClusteringEvaluator(featuresCol="pca", predictionCol="_cluster")
    for k in ks:
        m = KMeans(k=k, seed=seed, featuresCol="pca", predictionCol="_cluster", maxIter=300).fit(proj)
        pred = m.transform(proj)
        centers = [list(c) for c in m.clusterCenters()]
        rows.append((k, float(evaluator.evaluate(pred)), davies_bouldin(pred, centers), float(m.summary.trainingCost)))
    proj.unpersist()
    spark = silver.sparkSession
    df = spark.createDataFrame(rows, "k int, silhueta double, davies_bouldin double, inercia double")
    best_s = max(rows, key=lambda r: (r[1], -r[0]))[0]
    best_db = min(rows, key=lambda r: (r[2] if r[2] is not None else float("inf"), r[0]))[0]
    # elbow: the k after which the inertia drop shrinks the most
    drops = {rows[i][0]: (rows[i - 1][3] - rows[i][3]) - (rows[i][3] - rows[i + 1][3]) for i in range(1, len(rows) - 1)}
    best_i = max(drops, key=lambda k: drops[k]) if drops else rows[0][0]
    return df.select("k", "silhueta", "davies_bouldin", "inercia",
                     (F.col("k") == best_s).alias("melhor_silhueta"), (F.col("k") == best_db).alias("melhor_davies_bouldin"),
                     (F.col("k") == best_i).alias("cotovelo_inercia"))


def pca_projection(silver: DataFrame) -> DataFrame:
    causes = iqr_row_filter(cause_columns(silver))
    train = causes.filter(~F.col("removido"))
    model = feature_pipeline(with_kmeans=False).fit(encode_causes(train, train))
    ratios = [float(v) for v in model.stages[-1].explainedVariance]
    out = model.transform(encode_causes(causes, train)).withColumn("_a", vector_to_array("pca"))
    return out.select("numero", *[F.col("_a")[i].alias(f"pc{i + 1}") for i in range(3)],
                      *[F.lit(ratios[i]).alias(f"variancia_explicada_{i + 1}") for i in range(3)])


def multivariate_anomaly_flag(silver: DataFrame, share: float = 0.95) -> DataFrame:
    """Isolation-forest score over the encoded cause features, cut at its exact p95, united with the tail
    anomalies of duration and hours to resolution."""
    causes = cause_columns(silver)
    enc = store_columns(encode_causes(causes, causes).select("numero", *ENCODED_COLUMNS))
    scored = store_columns(score_anomalies(enc, ENCODED_COLUMNS, "numero").select("numero", "score_anomalia"))
    cut = exact_percentiles(scored, "score_anomalia", [share]).select("p0").scalar()
    tails = tail_anomaly_split(silver).select("numero", F.col("anomalo").alias("anomalo_cauda"))
    x = scored.join(tails, "numero").withColumn("anomalo_multivariado", F.col("score_anomalia") > cut)
    return store_columns(x.select("numero", "score_anomalia", "anomalo_multivariado", "anomalo_cauda",
                                (F.col("anomalo_multivariado") | F.col("anomalo_cauda")).alias("anomalo")))


def cluster_profile(labelled: DataFrame) -> DataFrame:
    """Per cluster: size, share, resolution rate, mean hours to resolution, exceeded rate and duration
    quartiles (exact, distributed)."""
    total = labelled.select(F.count(F.lit(1))).scalar()
    g = labelled.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n"),
        (F.lit(100.0) * F.avg(F.col("foi_resolvido").cast("double"))).alias("taxa_resolucao"),
        F.avg("horas_ate_resolucao").alias("duracao_media_horas"),
        (F.lit(100.0) * F.avg(F.col("excedeu_tempo_esperado").cast("double"))).alias("taxa_excedeu"))
    q = grouped_exact_percentiles(labelled, "cluster_id", "duracao_horas", [0.5, 0.25, 0.75],
                                  ["mediana_duracao", "p25_duracao", "p75_duracao"])
    return g.join(q, "cluster_id", "left").select(
        "cluster_id", "n", (F.lit(100.0) * F.col("n") / total).alias("pct_volume"), "taxa_resolucao",
        "duracao_media_horas", "taxa_excedeu", "mediana_duracao", "p25_duracao", "p75_duracao")


def normalised_metrics() -> list[tuple[str, F.Column]]:
    """(metric name, per-ticket expression) averaged by the normalised profile."""
    return [("duracao", F.col("duracao_horas")), ("resolucao", F.col("horas_ate_resolucao")),
            ("pai", F.col("possui_pai").cast("double")), ("excedeu", F.col("excedeu_tempo_esperado").cast("double")),
            ("score", F.col("score_risco_operacional").cast("double")), ("log_duracao", F.log1p("duracao_horas"))]


def cluster_normalised_profile(labelled: DataFrame) -> DataFrame:
    metrics = normalised_metrics()
    g = labelled.groupBy("cluster_id").agg(*[F.avg(expr).alias(name) for name, expr in metrics])
    entries = ", ".join(f"'{name}', {name}" for name, _ in metrics)
    long = g.select("cluster_id", F.expr(f"stack({len(metrics)}, {entries}) AS (metrica, valor)"))
    w = Window.partitionBy("metrica")
    norm = (F.col("valor") - F.min("valor").over(w)) / (F.max("valor").over(w) - F.min("valor").over(w) + F.lit(1e-9))
    return long.withColumn("valor_norm", norm)


TAXONOMY_FIELDS = ["nome_perfil", "descricao_curta", "tags"]


def cluster_taxonomy_update(taxonomy: DataFrame, revisions: DataFrame) -> DataFrame:
    """Apply revisions field by field in (revisado_em, revisao_id) order; unknown cluster ids ignored."""
    latest = revisions.groupBy("cluster_id").agg(*[
        F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.struct("revisado_em", "revisao_id"))).alias(f"_new_{f}")
        for f in TAXONOMY_FIELDS])
    x = taxonomy.join(latest, "cluster_id", "left")
    return x.select("cluster_id", *[F.coalesce(f"_new_{f}", f).alias(f) for f in TAXONOMY_FIELDS], "cor_hex",
                    "modelo_versao_referencia")


def cluster_cards(taxonomy: DataFrame, profile: DataFrame) -> DataFrame:
    x = taxonomy.join(profile, "cluster_id", "left")
    tags = F.transform(F.split("tags", ","), lambda t: F.trim(t))
    return x.select("cluster_id", "nome_perfil", "descricao_curta", tags.alias("tags_lista"), "cor_hex",
                    F.coalesce("n", F.lit(0)).cast("long").alias("n"), "pct_volume", "taxa_resolucao",
                    "duracao_media_horas", "taxa_excedeu")


def clustering_metrics(assigned_train: DataFrame, model) -> dict:
    """Silhouette (squared Euclidean), Davies-Bouldin and inertia of a fitted pipeline on its training rows."""
    km = model.stages[-1]
    centers = [list(c) for c in km.clusterCenters()]
    sil = ClusteringEvaluator(featuresCol="pca", predictionCol="_cluster").evaluate(assigned_train)
    return {"silhueta": float(sil), "davies_bouldin": davies_bouldin(assigned_train, centers),
            "inercia": float(km.summary.trainingCost), "n_treino": float(assigned_train.count())}


def comparative_clustering(silver: DataFrame, anomalies: DataFrame, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Fit on all IQR-kept tickets and again without the tail and multivariate anomalies.

    Returns (assignment of the main run, comparison table with one row per run).
    """
    flagged = store_columns(iqr_row_filter(cause_columns(silver)))
    named, model, train = fit_flagged(flagged, seed=seed)
    clean_named, clean_model, clean_train = fit_flagged(flagged, seed=seed, exclude=anomalies.filter(F.col("anomalo")))
    rows = []
    for run, m, tr in (("completo", model, train), ("sem_anomalias", clean_model, clean_train)):
        met = clustering_metrics(tr, m)
        rows.append((run, met["n_treino"], met["silhueta"], met["davies_bouldin"], met["inercia"]))
    comp = silver.sparkSession.createDataFrame(
        rows, "execucao string, n_treino double, silhueta double, davies_bouldin double, inercia double")
    agree = named.select("numero", "cluster_id").join(
        clean_named.select("numero", F.col("cluster_id").alias("_c2")), "numero").agg(
        F.avg((F.col("cluster_id") == F.col("_c2")).cast("double")).alias("concordancia"))
    return named, comp.withColumn("concordancia_rotulos", F.lit(agree.select("concordancia").scalar()))


def cluster_profile_fact(labelled: DataFrame, model_version: str, run_ts: str) -> DataFrame:
    """Cluster profile with its load key md5(cluster | model version | run timestamp)."""
    prof = cluster_profile(labelled)
    return prof.select(R.md5_key("cluster_id", F.lit(model_version), F.lit(run_ts), sep="|").alias("perfil_sk"), "*",
                       F.lit(model_version).alias("modelo_versao"), F.lit(run_ts).alias("data_execucao"))
