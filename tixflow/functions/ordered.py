"""Order-dependent computations that stay distributed.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one task. These helpers give the
same results with a range-partitioned global sort instead:

* ``global_index`` — dense 0-based position in a total order. After ``orderBy`` every range partition
  is sorted, ``monotonically_increasing_id`` encodes (partition, row-in-partition), and the offset of
  each partition is the running count of the earlier ones (a table with one row per partition).
* ``prefix_sums`` — running sums in a total order, optionally restarting per group.
* ``causal_prefix`` — per-key "rows before me" counts, sums and previous index in a global order,
  computed in fixed-size chunks of the order so that a key holding a third of all rows is spread over
  many tasks instead of one.
* ``exact_percentiles`` — exact linear-interpolation percentiles through ``global_index`` over counted distinct
  values, for columns that have too many of them for the in-memory ``percentile`` aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tixflow.session import cut_lineage

_LOW_BITS = (1 << 33) - 1
DEFAULT_CHUNK = 1 << 20


def global_index(df: DataFrame, order_cols: list, name: str = "t", weight: str | None = None) -> DataFrame:
    """Add ``name`` = 0-based dense position of each row in the order of ``order_cols``.

    With ``weight`` a row stands for that many equal rows, and ``name`` is the number of rows before them.
    The order must be total (ties broken by the columns themselves) for the result to be unique.
    The sorted rows are checkpointed so that both the partition counts and the rows see the same
    layout even if a stage is recomputed after an executor loss.
    """
    s = df.orderBy(*order_cols).withColumn("_mid", F.monotonically_increasing_id())
    s = cut_lineage(s)
    s = s.withColumn("_pid", F.shiftrightunsigned("_mid", 33)).withColumn("_loc", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
    counts = s.groupBy("_pid").agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("_c"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the sort: bounded by the partition count, safe to broadcast.
    offsets = counts.select("_pid", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    if weight:
        inside = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
        s = s.withColumn("_loc", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
    out = s.join(F.broadcast(offsets), "_pid").withColumn(name, (F.col("_off") + F.col("_loc")).cast("long"))
    return out.drop("_mid", "_pid", "_loc", "_off")


def prefix_sums(df: DataFrame, order_cols: list, sum_cols: list[str], group_cols: list[str] | None = None,
                suffix: str = "_acc") -> DataFrame:
    """Inclusive running sums of ``sum_cols`` in the order (group_cols..., order_cols...).

    With ``group_cols`` the sums restart in every group. Rows are first given a global index; running
    sums are computed inside chunks of the index and shifted by the totals of the earlier chunks.
    """
    group_cols = group_cols or []
    idx = global_index(df, [*group_cols, *order_cols], name="_gi")
    return causal_prefix(idx, group_cols, "_gi", sum_cols, inclusive=True, suffix=suffix).drop("_gi")


def causal_prefix(df: DataFrame, keys: list[str], index_col: str, sum_cols: list[str] = (),
                  chunk: int = DEFAULT_CHUNK, inclusive: bool = False, suffix: str = "_antes",
                  count_name: str | None = None, prev_name: str | None = None, source: DataFrame | None = None) -> DataFrame:
    """For each row, over the rows of the same ``keys`` with a smaller ``index_col`` (or equal too
    when ``inclusive``): their count, the sums of ``sum_cols`` and the largest index.

    Windows are partitioned by (keys, chunk of the index), so no task holds more than ``chunk``
    rows; the per-chunk totals (one row per key and chunk) supply the offsets of earlier chunks.
    The totals are taken from ``source`` if given: the same rows before other work was done on them, so that a chain
    of calls doesn't repeat all earlier calls for the totals of each later one.
    """
    keys = list(keys)
    of_index = F.floor(F.col(index_col) / F.lit(chunk)).cast("long")
    d = df.withColumn("_chunk", of_index)
    counted = d if source is None else source.withColumn("_chunk", of_index)
    w = Window.partitionBy(*keys, "_chunk").orderBy(index_col)
    frame = w.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    d = d.withColumn("_cnt_in", F.count(F.lit(1)).over(frame))
    d = d.withColumn("_prev_in", F.max(index_col).over(w.rowsBetween(Window.unboundedPreceding, -1)))
    for c in sum_cols:
        d = d.withColumn(f"_sum_in_{c}", F.sum(c).over(frame))
    totals = counted.groupBy(*keys, "_chunk").agg(
        F.count(F.lit(1)).alias("_cnt_b"), F.max(index_col).alias("_max_b"),
        *[F.sum(c).alias(f"_sum_b_{c}") for c in sum_cols])
    wb = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_chunk", F.sum("_cnt_b").over(wb).alias("_cnt_off"),
                            F.max("_max_b").over(wb).alias("_prev_off"),
                            *[F.sum(f"_sum_b_{c}").over(wb).alias(f"_sum_off_{c}") for c in sum_cols])
    d = d.join(offsets, [*keys, "_chunk"])
    count_name = count_name or f"n{suffix}"
    prev_name = prev_name or f"{index_col}_anterior"
    out = d.withColumn(count_name, (F.coalesce("_cnt_in", F.lit(0)) + F.coalesce("_cnt_off", F.lit(0))).cast("long"))
    out = out.withColumn(prev_name, F.coalesce("_prev_in", "_prev_off"))
    for c in sum_cols:
        out = out.withColumn(f"{c}{suffix}", F.coalesce(F.col(f"_sum_in_{c}"), F.lit(0)) + F.coalesce(F.col(f"_sum_off_{c}"), F.lit(0)))
    drop = ["_chunk", "_cnt_in", "_prev_in", "_cnt_off", "_prev_off"]
    drop += [f"_sum_in_{c}" for c in sum_cols] + [f"_sum_off_{c}" for c in sum_cols]
    return out.drop(*drop)


def exact_percentiles(df: DataFrame, value_col: str, probs: list[float], prefix: str = "p") -> DataFrame:
    """One-row DataFrame of exact percentiles (linear interpolation, nulls ignored) of ``value_col``.

    Column ``{prefix}{i}`` holds the percentile of ``probs[i]``; null when there are no values.
    """
    names = [f"{prefix}{i}" for i in range(len(probs))]
    found = grouped_exact_percentiles(df.select(F.lit(0).alias("_all"), value_col), "_all", value_col, probs, names)
    return found.agg(*[F.max(name).alias(name) for name in names])


def grouped_exact_percentiles(df: DataFrame, group_col, value_col: str, probs: list[float],
                              names: list[str], weight: str | None = None) -> DataFrame:
    """Exact linear-interpolation percentiles of ``value_col`` per group (nulls ignored).

    ``group_col`` is one column name or a list of them. With ``weight`` a row counts that many times.
    Rows are first counted per distinct value, which happens mostly before the shuffle, so a value that
    very many rows share is one row from then on. One global sort of the distinct values gives each the
    ranks it covers inside its group; only the values at the wanted ranks are kept and aggregated.
    """
    groups = [group_col] if isinstance(group_col, str) else list(group_col)
    v = df.select(*groups, F.col(value_col).cast("double").alias("_v"), (F.col(weight) if weight else F.lit(1)).cast("long").alias("_w"))
    v = v.filter(F.col("_v").isNotNull() & (F.col("_w") > 0)).groupBy(*groups, "_v").agg(F.sum("_w").alias("_w"))
    idx = global_index(v, [*groups, "_v"], name="_i", weight="_w")
    bounds = idx.groupBy(*groups).agg(F.min("_i").alias("_i0"), F.sum("_w").alias("_n"))
    bounds = bounds.select(*[F.col(g).alias(f"_b{i}") for i, g in enumerate(groups)], "_i0", "_n")
    cond = [F.col(g).eqNullSafe(F.col(f"_b{i}")) for i, g in enumerate(groups)]
    x = idx.join(bounds, cond).drop(*[f"_b{i}" for i in range(len(groups))]).withColumn("_r", F.col("_i") - F.col("_i0"))
    aggs, wanted = [], F.lit(False)
    for q, name in zip(probs, names):
        pos = F.lit(q) * (F.col("_n") - 1)
        lo = F.floor(pos)
        hi = F.least(lo + 1, F.col("_n") - 1)
        at_lo, at_hi = ((F.col("_r") <= rank) & (rank < F.col("_r") + F.col("_w")) for rank in (lo, hi))
        wanted = wanted | at_lo | at_hi
        v_lo, v_hi = F.max(F.when(at_lo, F.col("_v"))), F.max(F.when(at_hi, F.col("_v")))
        aggs.append((v_lo + F.max(pos - lo) * (v_hi - v_lo)).alias(name))
    return x.filter(wanted).groupBy(*groups).agg(*aggs)
