"""Isolation forest: rows that few random splits separate from all others are anomalies.

The trees are grown on a bounded sample, ``TREES`` times ``TREE_ROWS`` rows chosen by a hash of their key. Every row is
then scored where it lies, so scoring needs no shuffle.
"""

from __future__ import annotations

from math import ceil, log, log2

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TREES = 50
TREE_ROWS = 256


def usual_depth(rows: int) -> float:
    """Mean number of splits that separate one of ``rows`` rows in a random tree."""
    return 0.0 if rows < 2 else 1.0 if rows == 2 else 2 * (log(rows - 1) + np.euler_gamma) - 2 * (rows - 1) / rows


def grow_tree(rows: np.ndarray, rng: np.random.Generator) -> dict[str, list]:
    """A tree as lists by node: column (-1 for a leaf), split value, first of both children, and a leaf's depth."""
    tree: dict[str, list] = {"column": [], "split": [], "below": [], "depth": []}
    waiting, limit = [(rows, 0)], ceil(log2(max(len(rows), 2)))
    for rows, depth in waiting:  # grows while it is read
        low, high = (rows.min(axis=0), rows.max(axis=0)) if len(rows) else (np.zeros(1), np.zeros(1))
        usable = np.flatnonzero(low < high)
        if depth == limit or not len(usable):
            node = (-1, 0.0, 0, depth + usual_depth(len(rows)))
        else:
            column = int(rng.choice(usable))
            split = float(rng.uniform(low[column], high[column]))
            node = (column, split, len(waiting), 0.0)
            left = rows[:, column] < split
            waiting += [(rows[left], depth + 1), (rows[~left], depth + 1)]
        for name, value in zip(tree, node):
            tree[name].append(value)
    return tree


def separating_splits(trees: list[dict[str, list]], x: np.ndarray) -> np.ndarray:
    """Number of splits that separate each row of ``x``, summed over ``trees``. A missing value counts as not below a split."""
    total, row = np.zeros(len(x)), np.arange(len(x))
    for tree in trees:
        column, split, below, depth = (np.array(tree[name]) for name in ("column", "split", "below", "depth"))
        inner = column >= 0
        below = np.where(inner, below, np.arange(len(column)))  # a leaf leads to itself
        at = np.zeros(len(x), dtype=np.int64)
        while inner[at].any():
            at = below[at] + (inner[at] & ~(x[row, column[at]] < split[at]))
        total += depth[at]
    return total


def anomaly_score(columns: list[str], trees: list[dict[str, list]], rows: int) -> Column:
    """Score between 0 and 1 of a row; about 0.5 is usual and more is rarer. Rows walk each tree together, batch by batch."""

    @F.pandas_udf("double")
    def splits(*values: pd.Series) -> pd.Series:
        return pd.Series(separating_splits(trees, np.column_stack([v.to_numpy(dtype=float) for v in values])))

    return F.pow(F.lit(2.0), -splits(*(F.col(c).cast("double") for c in columns)) / (len(trees) * (usual_depth(rows) or 1.0)))


def score_anomalies(df: DataFrame, columns: list[str], key: str, name: str = "score_anomalia", seed: int = 7) -> DataFrame:
    """``df`` with the anomaly score of each row over the numeric ``columns``; the order of rows does not matter."""
    chosen = df.orderBy(F.xxhash64(key), key).limit(TREES * TREE_ROWS).select(*(F.col(c).cast("double") for c in columns)).toPandas()
    rows, rng = np.nan_to_num(chosen.to_numpy(dtype=float)), np.random.default_rng(seed)
    size = min(TREE_ROWS, len(rows))
    trees = [grow_tree(rows[rng.choice(len(rows), size, replace=False)] if size else rows, rng) for _ in range(TREES)]
    return df.withColumn(name, anomaly_score(columns, trees, size))
