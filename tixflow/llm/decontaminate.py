"""Benchmark passages inside documents, with small edits.

Texts are compared with ASCII case folded and white space runs as one blank. A region of a document within e edits
of a passage of m bytes shares at least m - q + 1 - q e of its q-grams with it, all within e diagonals of each
other. Shared q-grams are therefore counted in overlapping bands of diagonals, bands that reach the bound are kept,
and a banded alignment gives the true number of edits.

Passages too short for the bound at q = 12 have an index of their own with a smaller q. Passages under 20 bytes allow
no edit, so they match exactly, also inside words. Null and empty texts match nothing. Repeated passages are reported
under each of their ids.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tixflow.llm.words import mix
from tixflow.sources.tables import read_table

#: Length of the q-grams; short passages have shorter ones.
Q = 12
#: Edits allowed per byte of a passage.
EDITS = 0.05
#: Passage bytes that one pass over the documents holds in memory; larger benchmarks take more passes.
BLOCK_BYTES = 16 << 20


def _plain(text: str | None) -> np.ndarray:
    return np.frombuffer(b" ".join((text or "").encode().lower().split()), dtype=np.uint8)


def _grams(data: np.ndarray, q: int) -> np.ndarray:
    if len(data) < q:
        return np.empty(0, dtype=np.uint64)
    out = np.zeros(len(data) - q + 1, dtype=np.uint64)
    for k in range(q):
        out = out * np.uint64(0x100000001B3) + data[k:len(out) + k]
    return mix(out)


def align(passage: np.ndarray, region: np.ndarray, width: int) -> tuple[int, int]:
    """Fewest edits between ``passage`` and any stretch of ``region``, and where that stretch ends.

    The passage's start lies within the first ``width`` places of the region; only that band is computed.
    """
    steps = np.arange(width)
    padded = np.concatenate([region.astype(np.int64), np.full(len(passage) + width, -1)])
    costs = np.zeros(width, dtype=np.int64)
    for row, symbol in enumerate(passage):
        change = costs + (padded[row:row + width] != symbol)
        change[:-1] = np.minimum(change[:-1], costs[1:] + 1)
        costs = np.minimum.accumulate(change - steps) + steps
    best = int(costs.argmin())
    return int(costs[best]), len(passage) + best


class PassageIndex:
    """q-grams of passages with the same q, sorted for binary search."""

    def __init__(self, items: list[tuple[int, np.ndarray]], q: int):
        self.items, self.q = items, q
        found = [_grams(data, q) for _, data in self.items]
        codes = np.concatenate([*found, np.empty(0, dtype=np.uint64)])
        order = np.argsort(codes, kind="stable")
        self.codes = codes[order]
        self.item = np.concatenate([*(np.full(len(f), i) for i, f in enumerate(found)), np.empty(0, int)]).astype(np.int64)[order]
        self.at = np.concatenate([*(np.arange(len(f)) for f in found), np.empty(0, int)]).astype(np.int64)[order]
        self.seen = np.zeros(1 << 22, dtype=bool)
        self.seen[(codes >> np.uint64(42)).astype(np.int64)] = True

    def bound(self, size: int) -> int:
        return size - self.q + 1 - self.q * int(size * EDITS)

    def search(self, text: str | None) -> Iterator[tuple[int, int, int, int]]:
        """Item, start, end and edits of the best region of every band; places are bytes of the plain text."""
        data = _plain(text)
        codes = _grams(data, self.q)
        where = np.flatnonzero(self.seen[(codes >> np.uint64(42)).astype(np.int64)])
        low, high = (np.searchsorted(self.codes, codes[where], side=s) for s in ("left", "right"))
        counts = high - low
        if not counts.sum():
            return
        hit = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        item, diagonal = self.item[hit], np.repeat(where, counts) - self.at[hit]
        for i in np.unique(item):
            key, passage = self.items[i]
            edits, mine = int(len(passage) * EDITS), diagonal[item == i]
            half = 2 * edits + 1
            bands, shared = np.unique(np.concatenate([mine // half, mine // half - 1]), return_counts=True)
            last = None
            for band in bands[shared >= self.bound(len(passage))]:
                begin, width = int(band) * half - edits, 2 * half + 2 * edits
                before = np.full(max(-begin, 0), -1)  # a passage at the text's start may also drift to the left
                region = np.concatenate([before, data[max(begin, 0):max(begin + len(passage) + width, 0)]])
                cost, end = align(passage, region, width)
                if cost <= edits and begin + end != last:
                    last = begin + end
                    yield key, max(last - len(passage), 0), last, cost


def build_indexes(items: list[tuple[int, str]]) -> list[PassageIndex]:
    """One index per q, the largest up to ``Q`` that keeps the bound of a passage above zero."""
    groups: dict[int, list[tuple[int, np.ndarray]]] = defaultdict(list)
    for key, text in items:
        data = _plain(text)
        if len(data):
            groups[min(Q, len(data) // (int(len(data) * EDITS) + 1))].append((key, data))
    return [PassageIndex(group, q) for q, group in groups.items()]


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in benchmark.select("item_id", "text").dropna(subset=["text"]).toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def drop_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without a passage; each row is judged by its own text, so ids do not matter."""

    def clean(rows: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            indexes = build_indexes(shared.value)
            for batch in batches:
                texts = (text.as_py() for text in batch.column("text"))
                yield batch.filter(pa.array([not any(True for i in indexes for _ in i.search(t)) for t in texts], pa.bool_()))

        return rows.mapInArrow(run, docs.schema)

    for items in _blocks(benchmark):
        docs = clean(docs, items)
    return docs


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and passage found in it: ``doc_id, item_id, start, end, edits``."""
    spark, shape = docs.sparkSession, "doc_id bigint, item_id bigint, start bigint, end bigint, edits bigint"
    out = spark.createDataFrame([], shape)

    def search(items: list[tuple[int, str]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            indexes = build_indexes(shared.value)
            for batch in batches:
                rows = [(key.as_py(), *hit) for key, text in zip(batch.column(0), batch.column(1))
                        for index in indexes for hit in index.search(text.as_py())]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                     ["doc_id", "item_id", "start", "end", "edits"])

        return docs.select("doc_id", "text").mapInArrow(run, shape)

    for items in _blocks(benchmark):
        out = out.union(search(items))
    return out


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
