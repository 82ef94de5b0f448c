"""Column profiling of raw and silver tickets: completeness, audits, summaries and correlations.

Per-column statistics are computed in one pass: columns are either aggregated side by side in a single
``agg`` or stacked into (coluna, valor) rows and grouped, so the number of scans does not grow with the
number of columns.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tixflow.functions.ordered import grouped_exact_percentiles, prefix_sums
from tixflow.sources.tables import EXPECTED_SOURCE_COLUMNS, table_path


def _stack(df: DataFrame, columns: list[str], value_type: str = "string") -> DataFrame:
    """(coluna, valor) long rows, one per input row and column."""
    arr = F.array(*[F.struct(F.lit(c).alias("coluna"), F.col(c).cast(value_type).alias("valor")) for c in columns])
    return df.select(F.explode(arr).alias("_kv")).select("_kv.coluna", "_kv.valor")


def null_profile(current: DataFrame) -> DataFrame:
    cols = current.columns
    row = current.agg(F.count(F.lit(1)).alias("_rows"),
                      *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"_n_{i}") for i, c in enumerate(cols)])
    pairs = ", ".join(f"'{c}', _n_{i}" for i, c in enumerate(cols))
    x = row.select("_rows", F.expr(f"stack({len(cols)}, {pairs}) AS (coluna, n_nulos)"))
    pct = F.lit(100.0) * F.col("n_nulos") / F.col("_rows")
    return x.select("coluna", F.col("n_nulos").cast("long").alias("n_nulos"), pct.alias("pct_nulo"),
                    (F.lit(100.0) - pct).alias("pct_preenchido"))


def nullity_correlation(current: DataFrame) -> DataFrame:
    """Pearson correlation of is-null indicators for every ordered pair of partly-null columns."""
    cols = current.columns
    counts = current.agg(F.count(F.lit(1)).alias("_rows"),
                         *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols]).first()
    rows = counts["_rows"]
    mixed = [c for c in cols if 0 < counts[c] < rows]  # a handful of column names, decided on 20 counts
    if len(mixed) < 2:
        return current.sparkSession.createDataFrame([], "coluna_a string, coluna_b string, correlacao double")
    ind = {c: F.col(c).isNull().cast("double") for c in mixed}
    pairs = list(combinations(mixed, 2))
    agg = current.agg(*[F.corr(ind[a], ind[b]).alias(f"_c{i}") for i, (a, b) in enumerate(pairs)])
    entries = []
    for i, (a, b) in enumerate(pairs):
        entries += [f"'{a}', '{b}', _c{i}", f"'{b}', '{a}', _c{i}"]
    return agg.select(F.expr(f"stack({len(entries)}, {', '.join(entries)}) AS (coluna_a, coluna_b, correlacao)"))


def _as_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """Values as text: booleans true/false, numbers in plain decimal, timestamps yyyy-MM-dd HH:mm:ss."""
    types = dict(df.dtypes)
    out = []
    for c in columns:
        t = types[c]
        if t == "double":
            plain = F.col(c).cast("decimal(38,15)").cast("string")
            out.append(F.regexp_replace(F.regexp_replace(plain, "0+$", ""), "\\.$", "").alias(c))
        elif t.startswith("timestamp"):
            out.append(F.date_format(c, "yyyy-MM-dd HH:mm:ss").alias(c))
        else:
            out.append(F.col(c).cast("string").alias(c))
    return df.select(*out)


def column_audit(silver: DataFrame, columns: list[str]) -> DataFrame:
    rows = silver.select(F.count(F.lit(1))).scalar()
    long = _stack(_as_text(silver, columns), columns)
    vc = long.groupBy("coluna", "valor").agg(F.count(F.lit(1)).alias("_c"))
    g = vc.groupBy("coluna").agg(
        F.count(F.lit(1)).alias("n_distintos"),
        F.sum(F.when(F.col("valor").isNull(), F.col("_c")).otherwise(0)).alias("_nulls"),
        F.min(F.when(F.col("valor").isNotNull(), F.struct((-F.col("_c")).alias("nc"), F.col("valor").alias("v")))).alias("_top"))
    return g.select("coluna", "n_distintos", (F.lit(100.0) * F.col("_nulls") / rows).alias("pct_nulo"),
                    F.col("_top.v").alias("valor_top"), (F.lit(100.0) * -F.col("_top.nc") / rows).alias("pct_top"),
                    (F.col("n_distintos") == 1).alias("constante"))


def identical_column_pairs(df: DataFrame) -> DataFrame:
    types = dict(df.dtypes)
    names = sorted(df.columns)
    pairs = [(a, b) for a, b in combinations(names, 2) if types[a] == types[b]]
    spark: SparkSession = df.sparkSession
    if not pairs:
        return spark.createDataFrame([], "coluna_a string, coluna_b string")
    agg = df.agg(*[F.min(F.col(a).eqNullSafe(F.col(b)).cast("int")).alias(f"_p{i}") for i, (a, b) in enumerate(pairs)])
    entries = ", ".join(f"'{a}', '{b}', _p{i}" for i, (a, b) in enumerate(pairs))
    long = agg.select(F.expr(f"stack({len(pairs)}, {entries}) AS (coluna_a, coluna_b, _same)"))
    return long.filter(F.col("_same") == 1).select("coluna_a", "coluna_b")


SUMMARY_PROBS = [0.25, 0.5, 0.75, 0.9, 0.99]
SUMMARY_NAMES = ["p25", "p50", "p75", "p90", "p99"]


def numeric_summary(silver: DataFrame, columns: list[str]) -> DataFrame:
    long = _stack(silver, columns, "double").filter(F.col("valor").isNotNull())
    basic = long.groupBy("coluna").agg(
        F.count(F.lit(1)).alias("n"), F.avg("valor").alias("media"), F.stddev_samp("valor").alias("desvio"),
        F.min("valor").alias("minimo"), F.max("valor").alias("maximo"))
    q = grouped_exact_percentiles(long, "coluna", "valor", SUMMARY_PROBS, SUMMARY_NAMES)
    return basic.join(q, "coluna").select("coluna", "n", "media", "desvio", "minimo", *SUMMARY_NAMES, "maximo")


def _average_ranks(df: DataFrame, columns: list[str]) -> DataFrame:
    """Average rank (ties share the mean rank) of each value of each column, as (coluna, valor, rank)."""
    long = _stack(df, columns, "double")
    vc = long.groupBy("coluna", "valor").agg(F.count(F.lit(1)).alias("c"))
    acc = prefix_sums(vc, ["valor"], ["c"], group_cols=["coluna"], suffix="_acc")
    return acc.select("coluna", "valor", (F.col("c_acc") - F.col("c") + (F.col("c") + 1) / 2.0).alias("_rank"))


def correlation_matrix(silver: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson and Spearman correlation of every ordered pair over rows where both are non-null.

    Pairs are grouped by which of their columns can be null; each group shares one row subset and one
    rank table (average ranks of every column over that subset), so the number of global sorts is the
    number of distinct null patterns, not the number of pairs.
    """
    spark = silver.sparkSession
    d = silver.select(*[F.col(c).cast("double").alias(c) for c in columns])
    null_counts = d.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns]).first()
    nullable = {c for c in columns if null_counts[c] > 0}
    groups: dict[frozenset, list[tuple[str, str]]] = {}
    for a, b in combinations(columns, 2):
        groups.setdefault(frozenset({a, b} & nullable), []).append((a, b))
    results = []
    for key, pairs in groups.items():
        subset = d
        for c in key:
            subset = subset.filter(F.col(c).isNotNull())
        used = sorted({c for pair in pairs for c in pair})
        subset = subset.select(*used).withColumn("_rid", F.monotonically_increasing_id())
        ranks = _average_ranks(subset, used)
        x = subset
        for c in used:
            rc = ranks.filter(F.col("coluna") == c).select(F.col("valor").alias(c), F.col("_rank").alias(f"_r_{c}"))
            x = x.join(rc, c)
        aggs = []
        for i, (a, b) in enumerate(pairs):
            ra, rb = f"_r_{a}", f"_r_{b}"
            aggs.append(F.when((F.stddev_pop(a) > 0) & (F.stddev_pop(b) > 0), F.corr(a, b)).alias(f"_p{i}"))
            aggs.append(F.when((F.stddev_pop(ra) > 0) & (F.stddev_pop(rb) > 0), F.corr(ra, rb)).alias(f"_s{i}"))
        stat = x.agg(*aggs)
        entries = []
        for i, (a, b) in enumerate(pairs):
            entries += [f"'{a}', '{b}', _p{i}, _s{i}", f"'{b}', '{a}', _p{i}, _s{i}"]
        results.append(stat.select(F.expr(f"stack({len(entries)}, {', '.join(entries)}) AS (coluna_a, coluna_b, pearson, spearman)")))
    if not results:
        return spark.createDataFrame([], "coluna_a string, coluna_b string, pearson double, spearman double")
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def frequency_tables(silver: DataFrame, columns: list[str]) -> DataFrame:
    subsets = F.array(F.lit("todos"), F.when(F.col("categoria").isNull(), F.lit("sem_categoria")))
    d = silver.select(*[F.col(c).cast("string").alias(c) for c in columns],
                      F.explode(F.filter(subsets, lambda x: x.isNotNull())).alias("subconjunto"))
    arr = F.array(*[F.struct(F.lit(c).alias("coluna"), F.col(c).alias("valor")) for c in columns])
    long = d.select("subconjunto", F.explode(arr).alias("_kv")).select("subconjunto", "_kv.coluna", "_kv.valor")
    g = long.groupBy("subconjunto", "coluna", "valor").agg(F.count(F.lit(1)).alias("n"))
    sizes = (d.groupBy("subconjunto").agg(F.count(F.lit(1)).alias("_rows")))
    return g.join(sizes, "subconjunto").select("subconjunto", "coluna", "valor", "n",
                                               (F.lit(100.0) * F.col("n") / F.col("_rows")).alias("pct"))


def raw_schema_check(spark: SparkSession, data_dir: str, expected: list[str] = EXPECTED_SOURCE_COLUMNS) -> DataFrame:
    """Columns in exactly one of the expected source schema and the extract file's own schema."""
    actual = spark.read.parquet(table_path(data_dir, "incidentes")).columns
    rows = [(c, "faltando") for c in expected if c not in actual] + [(c, "extra") for c in actual if c not in expected]
    return spark.createDataFrame(rows, "coluna string, situacao string")
