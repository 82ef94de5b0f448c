"""Document quality from preference pairs (Bradley-Terry model).

A document's strength is linear in measures of its text. In a pair of a good and a poor document, the good
one wins with the logistic probability of the difference in strength, so the weights come from a
logistic fit on feature differences. A quantile of the strengths, at the share of poor documents, is the
threshold; scores are the logistic distance from it, with the threshold itself at ``CUT``.

Null and empty texts are scored like any other, with all measures zero. Without both labels in the training
rows no preference exists and every score is ``CUT``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tixflow.functions.ordered import exact_percentiles
from tixflow.llm.linear import fit_logistic, fold
from tixflow.session import work_dir
from tixflow.sources.tables import read_table

CUT = 0.7
PAIRS = 100_000
#: Labelled rows that one task fits at a time.
PART_ROWS = 20_000
#: Rows of the rarer label that each part holds at least, if there are as many.
RARE_ROWS = 1_000
MEASURES = 15

_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,")


def measures(text: str | None) -> list[float]:
    """Length, case, marks and repetition of one text."""
    text = text or ""
    data, words, lines = text.encode(), text.split(), [x for x in text.split("\n") if x]
    if not words:
        return [0.0] * MEASURES
    size, n = len(data), len(words)
    counts = Counter(words)
    share = [1 - len(data.translate(None, kind)) / size for kind in (_UPPER, _DIGITS, _MARKS)]
    repeats = sum(a == b for a, b in zip(words, words[1:])) / n
    return [1.0 if n < 10 else 0.0, 1.0 if n < 30 else 0.0, np.log1p(n), *share, *np.sqrt(share), repeats,
            len(counts) / n, len(counts) / n ** 0.8, max(counts.values()) / n, len(text) / n / 10,
            1 - len(set(lines)) / max(len(lines), 1)]


def measure_texts(rows: DataFrame, keep: str) -> DataFrame:
    """``measures`` of each row's text beside the column ``keep``."""
    kind = rows.schema[keep].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([measures(t.as_py()) for t in batch.column(1)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), values], [keep, "x"])

    return rows.select(keep, "text").mapInArrow(run, f"`{keep}` {kind}, x array<double>")


def fit_preferences(x: np.ndarray, y: np.ndarray, pairs: int = PAIRS) -> dict[str, list[float] | float]:
    """Weights and threshold from measures ``x`` and labels ``y`` (1 good, 0 poor).

    Every row is in at least one pair, and there are at least ``pairs`` of them.
    """
    good, poor = np.flatnonzero(y == 1), np.flatnonzero(y == 0)
    if not len(good) or not len(poor):
        return {"weights": [0.0] * MEASURES, "threshold": 0.0}
    rng = np.random.default_rng(7)
    pairs = max(pairs, len(good), len(poor))
    better, worse = (np.concatenate([rng.permutation(side) for _ in range(-(-pairs // len(side)))])[:pairs] for side in (good, poor))
    scale = x.std(axis=0) + 1e-6
    sign = np.where(rng.random(pairs) < 0.5, 1.0, -1.0)
    gap = (x[better] - x[worse]) / scale * sign[:, None]
    weights = fit_logistic(gap, (sign > 0).astype(float), ridge=10.0) / scale
    return {"weights": weights.tolist(), "threshold": float(np.quantile(x @ weights, len(poor) / len(y)))}


def train(docs: DataFrame, labels: DataFrame) -> dict[str, list[float] | float]:
    """Fit on all labelled rows, in parts of about ``PART_ROWS`` whose weights are averaged.

    The threshold is the exact quantile of the strengths of all labelled rows. Only measures are joined with labels,
    never texts. A key labelled twice keeps its larger label, a repeated key its larger measures.
    """
    y = (labels.filter(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
         .groupBy("doc_id").agg(F.max("quality").cast("int").alias("y")))
    folder = work_dir(docs.sparkSession, "quality")
    (measure_texts(docs, "doc_id").join(y, "doc_id").groupBy("doc_id").agg(F.max("x").alias("x"), F.max("y").alias("y"))
     .write.parquet(folder))
    rows = docs.sparkSession.read.parquet(folder)
    n, good = rows.agg(F.count("y"), F.sum("y")).first()
    if not good or good == n:
        return {"weights": [0.0] * MEASURES, "threshold": 0.0}

    parts, rarer = -(-n // PART_ROWS), min(good, n - good)
    copies = min(parts, -(-RARE_ROWS * parts // rarer))

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        found = fit_preferences(np.array(part.x.tolist(), dtype=float), part.y.to_numpy())
        return pd.DataFrame({"weights": [found["weights"]], "n": [len(part)]})

    # rows of a rare label go to several parts, so that each part can compare good with poor
    more = F.explode(F.sequence(F.lit(0), F.when(F.col("y") == int(good == rarer), copies - 1).otherwise(0)))
    fits = (rows.select("x", "y", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("part"), more.alias("more"))
            .groupBy((F.col("part") + F.col("more")) % parts).applyInPandas(fit, "weights array<double>, n bigint").collect())
    weights = np.average([f.weights for f in fits], axis=0, weights=[f.n for f in fits]).tolist()
    strength = sum((F.col("x")[i] * w for i, w in enumerate(weights)), F.lit(0.0))
    threshold = exact_percentiles(rows.select(strength.alias("strength")), "strength", [1 - good / n]).first()[0]
    # the margin keeps rows whose strength is the threshold itself, however its terms are rounded when added up
    return {"weights": weights, "threshold": threshold - 1e-9}


def score(docs: DataFrame, model: dict[str, list[float] | float], key: str = "doc_id") -> DataFrame:
    """``key`` and quality ``score`` of every row."""
    weights, threshold = np.array(model["weights"]), model["threshold"]
    shift = float(np.log(CUT / (1 - CUT)))
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([measures(t.as_py()) for t in batch.column(1)]).reshape(-1, MEASURES)
            values = 1 / (1 + np.exp(-np.clip(x @ weights - threshold + shift, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], [key, "score"])

    return docs.select(key, "text").mapInArrow(run, f"`{key}` {kind}, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled documents outside the held-out fold."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = train(docs, labels.filter(fold("doc_id", 4) != 2))
    return score(docs, model).select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
                                     (F.col("score") >= CUT).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, model: dict[str, list[float] | float]) -> DataFrame:
    """The rows of ``docs`` that reach the threshold, with all their columns."""
    weights, threshold, place = np.array(model["weights"]), model["threshold"], docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([measures(t.as_py()) for t in batch.column(place)]).reshape(-1, MEASURES)
            yield batch.filter(pa.array(x @ weights >= threshold))

    return docs.mapInArrow(run, docs.schema)
