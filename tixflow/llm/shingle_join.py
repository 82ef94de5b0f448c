"""Groups of documents whose word-shingle sets have a Jaccard similarity of 0.8 or more.

A document's set holds its distinct runs of five words (ASCII case folded), or its only run if it is
shorter. Two sets of sizes m and n qualify if they share at least T = ceil(80 (m + n) / 180) shingles.

The search treats short and long inverted lists differently. Shingles are ordered from rare to common. For
a set of n, the first n - ceil(0.8 n) + 1 shingles are the short lists: any partner shares one of them, and
sorting by shingle merges these lists. The other, long lists are never read; a candidate's sorted set is
probed for them by binary search, and pairs that reach T are links.

Equal sets, told apart by 64-bit hashes as shingles are, are searched once. Candidates are first paired with one member of
each list, which joins groups of near copies in linear time; after that only members of different groups are paired. Sizes,
places in the order and the number of shared short lists rule out most pairs, so whole sets are built only for the documents
of the others. Texts are never shuffled, and short lists once; very common shingles have their lists cut into pieces.

Null texts and texts without words have an empty set and no links. Rows with equal ids count as one node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tixflow.functions.graph import connected_components
from tixflow.llm.words import grams, mix, pieces
from tixflow.session import work_dir
from tixflow.sources.tables import read_table

WORDS = 5
PERCENT = 80
#: Cells of the table that tells common shingles from rare ones; its size does not grow with the data.
CELLS = 1 << 18
_BLOCK = 1 << 10
#: Places of the table that marks documents whose whole sets are needed; others may share a place, which costs only time.
MARKS = 1 << 22
_LIST_ROWS = 1 << 17


def shingle_sets(column: pa.Array, n: int = WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    for piece in pieces(column, fold_case=True):
        words = piece.hashes()
        runs = grams(words, n)
        for start, end in zip(piece.row_words[:-1], piece.row_words[1:]):
            if end - start >= n:
                yield np.unique(runs[start:end - n + 1])
            else:
                yield mix(grams(words[start:end], end - start) + np.uint64(end - start)) if end > start else runs[:0]


def _set_id(found: np.ndarray) -> int:
    return int(mix(found).sum(dtype=np.uint64).view(np.int64))


def _cells(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(46)).astype(np.int64)


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and hash of every document's set; at the end, how many shingles of this task fall into each cell."""
    names = ["doc_id", "n", "id", "block", "cells"]
    cells = np.zeros(CELLS, dtype=np.int64)
    for batch in batches:
        size, ids, waiting, count = [], [], [], 0
        for found in shingle_sets(batch.column(1)):
            size.append(len(found))
            ids.append(_set_id(found))
            waiting.append(_cells(found))
            count += len(found)
            if count > CELLS:
                cells += np.bincount(np.concatenate(waiting), minlength=CELLS)
                waiting, count = [], 0
        if waiting:
            cells += np.bincount(np.concatenate(waiting), minlength=CELLS)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(size, pa.int64()), pa.array(ids, pa.int64()),
                                          pa.nulls(len(size), pa.int64()), pa.nulls(len(size), pa.list_(pa.int64()))], names)
    blocks = cells.reshape(-1, _BLOCK)
    empty = pa.nulls(len(blocks), pa.int64())
    yield pa.RecordBatch.from_arrays([empty, empty, empty, pa.array(np.arange(len(blocks))),
                                      pa.array(list(blocks), pa.list_(pa.int64()))], names)


def _common(survey: DataFrame) -> np.ndarray:
    """How many shingles of all documents fall into each cell."""
    rows = (survey.filter("block is not null").select("block", F.posexplode("cells").alias("at", "n")).filter("n > 0")
            .groupBy((F.col("block") * _BLOCK + F.col("at")).alias("cell")).agg(F.sum("n").alias("n")).toPandas())
    out = np.zeros(CELLS, dtype=np.int64)
    out[rows.cell.to_numpy(dtype=np.int64)] = rows.n.to_numpy(dtype=np.int64)
    return out


def _short_lists(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """Every set's entries in the short lists: ``shingle``, ``piece``, set ``id``, its size ``n`` and the shingle's place ``at``.

    A list that may be far longer than others is cut into pieces from 1 on by set; the other lists are piece 0.
    """
    table = docs.sparkSession.sparkContext.broadcast((common, common // (4 * max(1, int(common.mean())))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, cuts = table.value
        seen: set[int] = set()  # copies within a task are listed once
        parts: list[np.ndarray] = []
        rows = 0

        def flush() -> pa.RecordBatch:
            out = np.concatenate(parts, axis=1) if parts else np.empty((5, 0), dtype=np.int64)
            return pa.RecordBatch.from_arrays([pa.array(c) for c in out], ["shingle", "piece", "id", "n", "at"])

        for batch in batches:
            for found in shingle_sets(batch.column(0)):
                name, n = _set_id(found), len(found)
                if not n or name in seen:
                    continue
                seen.add(name)
                cells = _cells(found)
                first = np.argsort(counts[cells], kind="stable")[:n - -(-PERCENT * n // 100) + 1]
                pieces_of = cuts[cells[first]]
                piece = np.where(pieces_of > 0, 1 + (name & 0xFFFFFFFF) % (pieces_of + 1), 0)
                parts.append(np.stack([found[first].view(np.int64), piece, np.full(len(first), name),
                                       np.full(len(first), n), np.arange(len(first))]))
                rows += len(first)
                if rows > _LIST_ROWS:
                    yield flush()
                    parts, rows = [], 0
        yield flush()

    return docs.select("text").mapInArrow(run, "shingle bigint, piece bigint, id bigint, n bigint, at bigint")


def _may_reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that share enough short lists to be similar.

    All sets have the same order, so beyond the last common short list they share at most the shorter rest.
    """
    for batch in batches:
        keep = []
        for left, right in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            at = dict(zip(right["shingles"], right["places"]))
            both = [(i, at[s]) for s, i in zip(left["shingles"], left["places"]) if s in at]
            m, n = left["n"], right["n"]
            rest = min(m - max((i for i, _ in both), default=m) - 1, n - max((j for _, j in both), default=n) - 1)
            keep.append((100 + PERCENT) * (len(both) + rest) >= PERCENT * (m + n))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _packed(found: np.ndarray) -> bytes:
    """A sorted set in six bytes per shingle; within one pair of documents the first 48 bits tell shingles apart."""
    return np.ascontiguousarray(found.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


def _unpacked(value: pa.BinaryScalar) -> np.ndarray:
    data = np.frombuffer(value.as_buffer(), dtype=np.uint8).reshape(-1, 6)
    return np.pad(data, ((0, 0), (2, 0))).view(">u8").ravel().astype(np.uint64)


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose sets share enough shingles, by binary search of the smaller set in the larger one."""
    for batch in batches:
        keep = []
        for left, right in zip(batch.column(2), batch.column(3)):
            x, y = sorted((_unpacked(left), _unpacked(right)), key=len)
            shared = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
            keep.append(100 * shared >= PERCENT * (len(x) + len(y) - shared))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _with_both(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the value of a and that of b, from ``values`` (id, value)."""
    return (pairs.join(values.toDF("a", "x"), "a").join(values.toDF("b", "y"), "b")).select("a", "b", "x", "y")


def _whole_sets(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """``id`` and all shingles of the sets in ``pairs``, and of few others; documents are filtered where they are read."""
    places = pairs.select(F.explode(F.array("a", "b")).alias("id")).select(F.col("id").bitwiseAND(MARKS - 1).alias("place")).distinct().toPandas()
    marks = np.zeros(MARKS, dtype=bool)
    marks[places.place.to_numpy(dtype=np.int64)] = True
    wanted = docs.sparkSession.sparkContext.broadcast(np.packbits(marks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked, seen = np.unpackbits(wanted.value), set()
        for batch in batches:
            ids, sets = [], []
            for found in shingle_sets(batch.column(0)):
                name = _set_id(found)
                if len(found) and marked[name & (MARKS - 1)] and name not in seen:
                    seen.add(name)
                    ids.append(name)
                    sets.append(_packed(found))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sets, pa.binary())], ["id", "shingles"])

    return docs.select("text").mapInArrow(run, "id bigint, shingles binary")


def similar_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, set size ``n_shingles`` and smallest linked id ``component_id`` of every row."""
    spark = docs.sparkSession
    folder = work_dir(spark, "shingle-join")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select("doc_id", "text")
    survey = stored(docs.mapInArrow(_survey, "doc_id bigint, n bigint, id bigint, block bigint, cells array<bigint>"), "survey")
    everyone = survey.filter("block is null").select("doc_id", "n", "id")

    # lists take one of four orders of sets, so that a group of near copies is compared with up to four of its members
    turn = F.col("id").bitwiseXOR(F.shiftleft(F.col("shingle"), 62))
    one_list = Window.partitionBy("shingle", "piece")
    lists = stored(_short_lists(docs, _common(survey))
                   .withColumn("head", F.min(F.struct(turn.alias("turn"), "id", "n", "at")).over(one_list)).withColumn("shared", F.max("id").over(one_list) != F.min("id").over(one_list))
                   .filter("piece > 0 or shared").drop("shared").distinct(), "lists")
    shorts = stored(lists.groupBy("id").agg(F.struct(F.max("n").alias("n"), F.collect_list("shingle").alias("shingles"),
                                                     F.collect_list("at").alias("places")).alias("short")), "shorts")

    def pairs_of(rows: DataFrame, x: str, y: str) -> DataFrame:
        """Distinct pairs of the entries ``x`` and ``y`` that can be the first common shingle of similar sets."""
        fits = f"{x}.id <> {y}.id and {100 + PERCENT} * least({x}.n - {x}.at, {y}.n - {y}.at) >= {PERCENT} * ({x}.n + {y}.n)"
        return rows.filter(fits).select(F.least(f"{x}.id", f"{y}.id").alias("a"), F.greatest(f"{x}.id", f"{y}.id").alias("b")).distinct()

    def links(pairs: DataFrame, name: str) -> DataFrame:
        """The similar ones among ``pairs``."""
        likely = stored(_with_both(pairs, shorts).mapInArrow(_may_reach, "a bigint, b bigint"), f"{name}-pairs")
        sets = stored(_whole_sets(docs, likely), f"{name}-sets")
        return stored(_with_both(likely, sets).mapInArrow(_similar, "a bigint, b bigint"), name)

    entry = F.struct(turn.alias("turn"), "id", "n", "at")
    cut = lists.filter("piece > 0 and id = head.id").select("shingle", entry.alias("x"))
    tops = cut.groupBy("shingle").agg(F.min("x").alias("y"))
    near = links(pairs_of(lists.select(entry.alias("x"), F.col("head").alias("y")), "x", "y")
                 .union(pairs_of(cut.join(tops, "shingle"), "x", "y")).distinct(), "near")

    grouped = (lists.select("shingle", "id", "n", "at").join(connected_components(near).withColumnRenamed("node", "id"), "id", "left")
               .select("shingle", "id", "n", "at", F.coalesce("component", "id").alias("g")))
    mixed = grouped.groupBy("shingle").agg(F.min("g").alias("g0"), F.max("g").alias("g1")).filter("g0 <> g1").select("shingle")
    grouped = grouped.join(mixed, "shingle")
    apart = pairs_of(grouped.alias("x").join(grouped.alias("y"), "shingle").filter("x.g < y.g"), "x", "y")
    more = links(apart.join(spark.read.parquet(f"{folder}/near-pairs"), ["a", "b"], "left_anti"), "more")

    first = everyone.filter("n > 0 and doc_id is not null").groupBy("id").agg(F.min("doc_id").alias("first"))
    groups = connected_components(_with_both(near.union(more), first).select(F.col("x").alias("a"), F.col("y").alias("b")))
    names = first.join(groups.withColumnRenamed("node", "first"), "first", "left").select("id", F.coalesce("component", "first").alias("component_id"))
    return everyone.join(names, "id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_groups(read_table(spark, data_dir, "documents"))
