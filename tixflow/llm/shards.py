"""Balanced shards by vector bin packing.

Groups of equal texts are packed into shards with bytes, tokens and rows as three dimensions. A group with more
than one part in ``CELLS`` of any dimension is packed as one item, so it stays in one shard; only a group larger
than a shard is cut, into as few pieces as fit. Smaller groups are first added up in cells by the hash of their text.
The packing thus has a bounded size for any corpus. Items go, largest first, to the shard where the dot product of
their size with the direction of the shard's residual capacity is highest. Bytes weigh most, as they are to be equal.
Then every item is taken out and placed again a few times, by the plain dot product.

Rows of a large group are numbered in parts by ``doc_id``, which spreads the work and does not affect the packing.

Null and empty texts count eight bytes and form one group. An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tixflow.session import work_dir
from tixflow.sources.tables import read_table

SHARDS = 24
CELLS = 1 << 14
MEASURES = ["size", "tokens", "rows"]
WEIGHTS = np.array([10.0, 1.0, 1.0])
ROUNDS = 4


def pack(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of every item, given one row of sizes per item."""
    share = sizes / np.maximum(sizes.sum(axis=0), 1)
    left = np.full((shards, share.shape[1]), 1 / shards)
    out = np.zeros(len(sizes), dtype=int)
    order = np.argsort(-share.max(axis=1), kind="stable")
    for item in order:
        lengths = np.sqrt(left ** 2 @ WEIGHTS)
        out[item] = int((left @ (WEIGHTS * share[item]) / np.maximum(lengths, 1e-15)).argmax())
        left[out[item]] -= share[item]
    for item in np.tile(order, ROUNDS - 1):
        left[out[item]] += share[item]
        out[item] = int((left @ (WEIGHTS * share[item])).argmax())
        left[out[item]] -= share[item]
    return out


def place(items: pd.DataFrame, shards: int) -> pd.DataFrame:
    """``item``, ``piece``, ``shard`` and ``first`` of every piece; a row's number in its item plus ``first`` is its slot.

    ``items`` has the column ``cuts``, the number of pieces of an item.
    """
    pieces = items.loc[items.index.repeat(items["cuts"])].reset_index(drop=True)
    pieces["piece"] = pieces.groupby("item").cumcount()
    start = pieces["piece"] * pieces["rows"] // pieces["cuts"]
    rows = (pieces["piece"] + 1) * pieces["rows"] // pieces["cuts"] - start
    sizes = pieces[MEASURES].to_numpy(dtype=float) * (rows / pieces["rows"]).to_numpy(dtype=float)[:, None]
    pieces["shard"] = pack(sizes, shards)
    pieces["first"] = rows.groupby(pieces["shard"]).cumsum() - rows - start
    return pieces[["item", "piece", "shard", "first"]]


def shard(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and gapless ``slot`` of every row."""
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "shards")
    text = F.coalesce(F.col("text"), F.lit(""))
    docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                F.xxhash64(text).alias("body"),
                (F.octet_length(text) - F.octet_length(F.translate(text, " \n\t", "")) + 1).cast("long").alias("tokens")
                ).write.parquet(f"{folder}/sizes")
    rows = spark.read.parquet(f"{folder}/sizes")
    sums = [F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")]
    total = rows.agg(*sums).first()
    parts = F.ceil(F.greatest(*(F.col(m) * (CELLS / (total[m] or 1)) for m in MEASURES)))
    large = rows.groupBy("body").agg(*sums).filter(parts > 1).select("body", F.least(parts, "rows").alias("parts"))
    rows.join(F.broadcast(large), "body", "left").select(
        "doc_id", "size", "text_crc32", "tokens", F.when(F.col("parts").isNull(), F.pmod("body", F.lit(CELLS))).otherwise(F.col("body")).alias("item"),
        F.coalesce(F.pmod(F.xxhash64("doc_id"), "parts"), F.lit(-1)).alias("part")).write.parquet(f"{folder}/parts")
    rows = spark.read.parquet(f"{folder}/parts")
    found = rows.groupBy("item", "part").agg(*sums).toPandas().sort_values(["item", "part"], ignore_index=True)
    found["before"] = found.groupby("item")["rows"].cumsum() - found["rows"]
    items = found.groupby("item", as_index=False)[MEASURES].sum()
    items["cuts"] = np.ceil(items[MEASURES] * shards / items[MEASURES].sum()).max(axis=1).clip(upper=items["rows"]).astype(int)
    found = found[["item", "part", "before"]].merge(items[["item", "cuts", "rows"]], on="item")

    def table(frame: pd.DataFrame, shape: str) -> DataFrame:
        return F.broadcast(spark.createDataFrame(list(zip(*(frame[c].tolist() for c in frame))), shape))

    order = F.row_number().over(Window.partitionBy("item", "part").orderBy("doc_id", "text_crc32")) - 1
    return (rows.withColumn("n", order)
            .join(table(found, "item bigint, part bigint, before bigint, cuts bigint, rows bigint"), ["item", "part"])
            .withColumn("n", F.col("before") + F.col("n")).withColumn("piece", F.expr("((n + 1) * cuts - 1) div rows"))
            .join(table(place(items, shards), "item bigint, piece bigint, shard int, first bigint"), ["item", "piece"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("n")).alias("slot")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shards of near-equal bytes for all documents."""
    return shard(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
