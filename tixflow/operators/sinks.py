"""Writers: replace, replace-by-origin, keyed upsert, and read-back verification.

Tables live in a folder per table. Keyed upserts write each new state to a fresh version folder
(``<table>/_v=<n>``) and readers take the highest complete version, so a reader never sees a table
that is being rewritten and a failed run leaves the previous version intact.
"""

from __future__ import annotations

import os
import re
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION = re.compile(r"^_v=(\d+)$")


class DuplicateKeyError(ValueError):
    """Raised when a source has repeated keys or a required key is missing."""


def replace_table(df: DataFrame, path: str) -> None:
    """Full replacement of a table (truncate + insert semantics)."""
    df.write.mode("overwrite").parquet(path)


def replace_origin(df: DataFrame, path: str, origin_col: str = "origem") -> None:
    """Replace only the partitions of the origins present in ``df`` (idempotent per origin).

    Dynamic partition overwrite commits each origin's folder atomically, so a crash never leaves an
    origin deleted but not rewritten.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(origin_col).parquet(path))


def _list_versions(spark: SparkSession, path: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    versions = []
    for status in fs.listStatus(p):
        m = _VERSION.match(status.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            versions.append(int(m.group(1)))
    return sorted(versions)


def read_current(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """Latest complete version of a versioned table, or None when the table does not exist yet."""
    versions = _list_versions(spark, path)
    if not versions:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(os.path.join(path, f"_v={versions[-1]}"))


def assert_unique_keys(df: DataFrame, keys: list[str], what: str = "source") -> None:
    """Fail when any key appears twice (one aggregation; only a count reaches the driver)."""
    dup = df.groupBy(*keys).count().filter("count > 1").limit(1).count()
    if dup:
        raise DuplicateKeyError(f"{what} has repeated keys {keys}")


def merge_by_key(target: DataFrame | None, source: DataFrame, keys: list[str]) -> DataFrame:
    """New state of a keyed table: target rows whose key is absent from the source, plus the source.

    Keys missing from the source are never deleted; for keys in both, the source row wins entirely.
    """
    if target is None:
        return source
    # null-safe key match: a key part that is null (e.g. a ticket without status) still matches itself
    src_keys = source.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)]).distinct()
    cond = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)]
    kept = target.join(src_keys, cond, how="left_anti")
    return kept.unionByName(source, allowMissingColumns=True)


def store_version(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the new version of the versioned table at ``path`` and return it as read back."""
    versions = _list_versions(spark, path)
    new_version = max(versions[-1] + 1 if versions else 0, int(time.time() * 1000))
    out = os.path.join(path, f"_v={new_version}")
    df.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def upsert_table(spark: SparkSession, source: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Upsert ``source`` into the versioned table at ``path`` and return the new version as read back."""
    assert_unique_keys(source, keys)
    return store_version(spark, merge_by_key(read_current(spark, path), source, keys), path)


def table_changes(before: DataFrame, after: DataFrame, keys: list[str], ignored: tuple[str, ...] = ()) -> DataFrame:
    """One row that compares two stored states of a table by key; nulls equal nulls.

    ``linhas`` rows after, of them ``novas`` with a new key, ``alteradas`` with another value outside ``ignored`` and
    ``iguais`` without, and ``removidas`` rows whose key is gone. Only keys and a hash per row are shuffled.
    """
    rest = sorted(set(after.columns) - set(keys) - set(ignored))
    # a hash skips nulls, so each value goes with a flag
    content = F.xxhash64(F.lit(0), *(x for c in rest for x in (F.col(c).isNull(), F.col(c))))
    rows = before.select(*keys, content.alias("was"), F.lit(None).cast("long").alias("is")).union(
        after.select(*keys, F.lit(None).cast("long"), content))
    pairs = rows.groupBy(*keys).agg(F.max("was").alias("was"), F.max("is").alias("is"))
    return pairs.agg(F.count("is").alias("linhas"), F.count_if(F.col("was").isNull()).alias("novas"), F.count_if(F.col("was") != F.col("is")).alias("alteradas"),
                     F.count_if(F.col("was") == F.col("is")).alias("iguais"), F.count_if(F.col("is").isNull()).alias("removidas"))


def verify_written(written: DataFrame, expected_rows: int, expected_columns: list[str]) -> dict:
    """Read-back check of a written table: row count and column list."""
    rows = written.count()
    missing = [c for c in expected_columns if c not in written.columns]
    extra = [c for c in written.columns if c not in expected_columns]
    if rows != expected_rows or missing or extra:
        raise AssertionError(f"read-back mismatch: rows {rows} vs {expected_rows}, missing {missing}, extra {extra}")
    return {"rows": rows, "columns": len(written.columns)}


def export_csv(df: DataFrame, path: str) -> None:
    """CSV export of a result table: header, text trimmed of surrounding blanks, nulls kept as empty."""
    out = df.select(*[F.trim(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes])
    out.write.mode("overwrite").option("header", True).option("timestampFormat", "yyyy-MM-dd HH:mm:ss").csv(path)


class MissingKeyError(ValueError):
    """Raised when a join that must match finds keys without a partner."""


def join_must_match(left: DataFrame, right: DataFrame, keys: list[str], show: int = 20) -> DataFrame:
    """Left join that fails, listing up to ``show`` missing keys, when a left key has no right row."""
    missing = left.select(*keys).distinct().join(right.select(*keys).distinct(), keys, "left_anti")
    sample = missing.limit(show).collect()  # at most ``show`` keys, for the error message
    if sample:
        raise MissingKeyError(f"keys without a match: {[tuple(r) for r in sample]}")
    return left.join(right, keys, "left")
