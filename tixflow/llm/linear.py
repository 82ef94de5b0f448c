"""Small logistic fits on bounded training samples, and the sample itself."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled rows that a fit uses at most, chosen by a hash of the key.
SAMPLE_ROWS = 20_000


def fold(key: str, folds: int) -> Column:
    """Fold number of a row: the CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def training_rows(docs: DataFrame, labels: DataFrame, label: str, size: int = SAMPLE_ROWS, key: str = "doc_id") -> DataFrame:
    """``key``, ``text`` and label ``y`` of the documents behind at most ``size`` non-null labels.

    The labels are chosen before any text is read, so only the chosen documents move. A key labelled twice keeps
    its larger label, a repeated key its last text in order.
    """
    y = (labels.filter(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(key).agg(F.max(label).cast("int").alias("y"))
         .orderBy(F.xxhash64(key), key).limit(size))
    return docs.select(key, "text").join(F.broadcast(y), key).groupBy(key).agg(F.max("text").alias("text"), F.max("y").alias("y"))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights that minimise the logistic loss plus a ridge penalty, by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + ridge * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
        w -= step
        if np.abs(step).max() < 1e-7:
            break
    return w
