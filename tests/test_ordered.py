"""Distributed ordering helpers against plain windows and sorted lists (small made-up rows)."""

import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from tixflow.functions.ordered import causal_prefix, exact_percentiles, global_index, grouped_exact_percentiles, prefix_sums


def _skewed(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    # one hot key holds about a third of the rows, plus a long tail of small keys
    rows = [(f"k{0 if rnd.random() < 0.35 else rnd.randint(1, 40)}", rnd.randint(0, 5), float(rnd.random() * 100), i)
            for i in range(n)]
    rnd.shuffle(rows)
    return spark.createDataFrame(rows, "key string, y int, v double, id long").repartition(7)


def test_global_index_is_dense_and_ordered(spark):
    df = _skewed(spark)
    out = global_index(df, ["id"], name="t").select("id", "t").collect()
    assert sorted((r.t, r.id) for r in out) == [(i, i) for i in range(3000)]


def test_causal_prefix_chunks_match_plain_window(spark):
    df = global_index(_skewed(spark), ["id"], name="t")
    got = causal_prefix(df, ["key"], "t", ["y"], chunk=97, count_name="n_before", prev_name="t_prev")
    w = Window.partitionBy("key").orderBy("t")
    want = df.select("id", (F.row_number().over(w) - 1).alias("n_before"),
                     F.coalesce(F.sum("y").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("y_antes"),
                     F.lag("t").over(w).alias("t_prev"))
    a = {r.id: (r.n_before, r.y_antes, r.t_prev) for r in got.collect()}
    b = {r.id: (r.n_before, r.y_antes, r.t_prev) for r in want.collect()}
    assert a == b


def test_prefix_sums_restart_per_group(spark):
    df = _skewed(spark).select("key", "id", "y")
    got = {r.id: r.y_acc for r in prefix_sums(df, ["id"], ["y"], group_cols=["key"]).collect()}
    rows = sorted(df.collect(), key=lambda r: (r.key, r.id))
    acc, want, last = 0, {}, None
    for r in rows:
        acc = r.y if r.key != last else acc + r.y
        last = r.key
        want[r.id] = acc
    assert got == want


def test_exact_percentiles_match_numpy_linear(spark):
    df = _skewed(spark)
    vals = np.array([r.v for r in df.collect()])
    row = exact_percentiles(df, "v", [0.0, 0.25, 0.5, 0.95, 1.0]).first()
    for i, q in enumerate([0.0, 0.25, 0.5, 0.95, 1.0]):
        assert abs(row[f"p{i}"] - np.percentile(vals, q * 100)) < 1e-9


def test_grouped_percentiles_match_numpy(spark):
    df = _skewed(spark)
    got = {r.key: (r.q1, r.q3) for r in grouped_exact_percentiles(df, "key", "v", [0.25, 0.75], ["q1", "q3"]).collect()}
    groups = {}
    for r in df.collect():
        groups.setdefault(r.key, []).append(r.v)
    for k, vs in groups.items():
        assert abs(got[k][0] - np.percentile(vs, 25)) < 1e-9 and abs(got[k][1] - np.percentile(vs, 75)) < 1e-9


def test_chained_prefix_counts_read_the_rows_once_per_call(spark):
    rows = spark.range(60).select(F.col("id").alias("t"), (F.col("id") % 2).alias("a"), (F.col("id") % 3).alias("b"))
    found = rows
    for keys, name in ((["a"], "n_a"), (["b"], "n_b"), (["a", "b"], "n_ab")):
        found = causal_prefix(found, keys, "t", chunk=7, count_name=name, prev_name=f"before_{name}", source=rows)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Range (") == 4  # the rows, and the totals of three calls
    for r in found.collect():
        assert (r.n_a, r.n_b, r.n_ab) == (r.t // 2, r.t // 3, r.t // 6)
