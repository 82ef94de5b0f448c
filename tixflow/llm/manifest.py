"""Merkle manifest of a document table: one digest for the whole table, and a proof for every row.

A row's leaf is the SHA-256 of its fields, each written as its size in UTF-8 bytes, a colon and its value, or as
``-`` if null. The leaves of one language, in order of ``doc_id``, are hashed in pairs, level by level, to the
language's root; a last leaf without a partner is hashed alone. The roots of the languages, null first, are hashed
to the table's root in the same way. A change to any row changes the root, and the proof shows which rows still fit.

The tree is built in aligned blocks of ``2 ** LEVELS`` nodes. A block keeps each of its levels as one string of
hexadecimal digests, so parents are hashes of fixed-width substrings and a node's partner is the substring beside
it. The tops of the blocks are the nodes of the next, much smaller tree. A language of any size is thus spread over
many blocks, and only blocks of a fixed size are held together.

Rows with equal ids are leaves of their own, in order of their digests; a missing id comes first. An empty table
has no rows in its manifest. Columns other than ``FIELDS`` are not covered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tixflow.functions.ordered import global_index
from tixflow.session import work_dir

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
LEVELS = 8
_WIDTH = 64


def row_digest(**changed: Column) -> Column:
    """Leaf digest of a row; ``changed`` gives other values for some of its fields."""

    def part(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, FIELDS)), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that a row's digest leads to along its proof; it equals the stored root if the row is unchanged."""
    return F.aggregate(proof, digest, lambda d, s: F.sha2(F.concat(s["left"], d, s["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """One digest of all partners in a proof, from the leaf upwards."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def _parents(level: Column) -> Column:
    pairs = F.sequence(F.lit(0), F.ceil(F.length(level) / (2 * _WIDTH)).cast("int") - 1)
    return F.array_join(F.transform(pairs, lambda i: F.sha2(level.substr(i * 2 * _WIDTH + 1, F.lit(2 * _WIDTH)), 256)), "")


def _grow(nodes: DataFrame, largest: int, folder: str) -> DataFrame:
    """Blocks of the trees in ``nodes`` (tree, size, at, digest, row) with the tree's root and the proof above the block.

    ``size`` is the number of nodes of a tree, ``largest`` the greatest of them.
    """
    done = F.when((F.col("size") <= 1 << LEVELS) & (F.length(F.element_at("levels", -1)) == _WIDTH), F.col("levels"))
    blocks = (nodes.groupBy("tree", "size", F.shiftright("at", LEVELS).alias("block"))
              .agg(F.array_sort(F.collect_list(F.struct("at", "digest", "row"))).alias("nodes"))
              .select("tree", "size", "block", F.transform("nodes", lambda n: n["row"]).alias("rows"),
                      F.array(F.array_join(F.transform("nodes", lambda n: n["digest"]), "")).alias("levels")))
    for _ in range(LEVELS):
        blocks = blocks.withColumn("levels", done.otherwise(F.concat("levels", F.array(_parents(F.element_at("levels", -1))))))
    blocks.write.parquet(f"{folder}/{largest}")
    blocks = nodes.sparkSession.read.parquet(f"{folder}/{largest}")
    top = F.element_at("levels", -1)
    if largest <= 1 << LEVELS:
        return blocks.select("tree", "block", "rows", "levels", top.alias("root"),
                             F.array().cast("array<struct<left:string,right:string>>").alias("above"))
    tops = blocks.select("tree", F.ceil(F.col("size") / (1 << LEVELS)).alias("size"), F.col("block").alias("at"), top.alias("digest"),
                         F.col("block").alias("row"))
    upper = _open(_grow(tops, -(-largest >> LEVELS), folder))
    return blocks.drop("size").join(upper.select("tree", F.col("row").alias("block"), "root", F.col("proof").alias("above")), ["tree", "block"])


def _open(blocks: DataFrame) -> DataFrame:
    """``tree``, ``row``, ``digest``, ``root`` and ``proof`` of every node in ``blocks``."""

    def partner(level: Column, height: Column, place: Column) -> Column:
        at = F.call_function("shiftright", place, height)
        odd = at % 2 == 1
        return F.struct(F.when(odd, level.substr((at - 1) * _WIDTH + 1, F.lit(_WIDTH))).otherwise("").alias("left"),
                        F.when(odd, "").otherwise(level.substr((at + 1) * _WIDTH + 1, F.lit(_WIDTH))).alias("right"))

    def node(row: Column, place: Column) -> Column:
        own = F.transform(F.slice("levels", F.lit(1), F.size("levels") - 1), lambda level, height: partner(level, height, place))
        return F.struct(row.alias("row"), F.get("levels", F.lit(0)).substr(place * _WIDTH + 1, F.lit(_WIDTH)).alias("digest"),
                        F.concat(own, "above").alias("proof"))

    return blocks.select("tree", "root", F.explode(F.transform("rows", node)).alias("node")).select("tree", "root", "node.*")


def manifest(docs: DataFrame, seen: Column | None = None) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` of every row.

    ``proof`` lists the partners on the way to the root, each to the left or to the right. ``seen`` is a column to
    carry along, for example the digest of the row as it was found later, to compare by ``fold``.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "manifest")
    docs.select("lang", "doc_id", row_digest().alias("digest"), (F.lit("") if seen is None else seen).alias("seen")).write.parquet(f"{folder}/leaves")
    leaves = global_index(spark.read.parquet(f"{folder}/leaves"), [F.asc_nulls_first("lang"), F.asc_nulls_first("doc_id"), "digest"], "place")
    trees = leaves.groupBy(F.col("lang").alias("of")).agg(F.min("place").alias("tree"), F.count("*").alias("size"))
    nodes = leaves.join(trees, F.col("lang").eqNullSafe(F.col("of"))).select(
        "tree", "size", (F.col("place") - F.col("tree")).alias("at"), "digest", F.struct("doc_id", "seen").alias("row"))
    largest, langs = trees.agg(F.coalesce(F.max("size"), F.lit(0)), F.count("*")).first()
    blocks = _grow(nodes, largest, f"{folder}/rows")
    roots = global_index(blocks.filter("block = 0").select("tree", "root"), ["tree"], "at")
    whole = _open(_grow(roots.select(F.lit(0).alias("tree"), F.lit(langs).alias("size"), "at", F.col("root").alias("digest"), F.col("tree").alias("row")),
                        langs, f"{folder}/langs"))
    whole = whole.select(F.col("row").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("proof").alias("last"))
    blocks = blocks.drop("root").join(whole, "tree").withColumn("above", F.concat("above", "last"))
    return (_open(blocks.withColumn("root", F.struct("subroot", "root")))
            .select("row.doc_id", F.col("digest").alias("leaf"), "root.subroot", "root.root", "proof", "row.seen"))
