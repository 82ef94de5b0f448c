"""Compact document fingerprints by one-permutation MinHash.

Every word shingle is hashed once; its high bits choose a bin, which keeps its lowest hash. An empty bin takes
the value of a full one that a fixed random sequence, the same for all documents, reaches first (optimal
densification). Each bin's low ``BITS`` bits are packed into the fingerprint. Chance agreement of the low bits is
taken out of the likeness of two fingerprints.

Texts without words, empty and null texts share one fingerprint and are alike only to each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tixflow.llm.shingle_join import shingle_sets
from tixflow.llm.words import mix
from tixflow.session import cut_lineage
from tixflow.sources.tables import read_table

BINS = 256
BITS = 4
EMPTY = ""


@cache
def _sources(attempt: int) -> np.ndarray:
    """The bin that every bin looks at in one attempt to fill it."""
    return (mix(np.arange(BINS, dtype=np.uint64) + np.uint64(attempt * BINS)) % np.uint64(BINS)).astype(int)


def fingerprint(shingles: np.ndarray) -> str:
    """Packed low bits of all bins, as hexadecimal digits."""
    if not len(shingles):
        return EMPTY
    bins = np.full(BINS, np.iinfo(np.uint64).max, dtype=np.uint64)
    values = mix(shingles)
    np.minimum.at(bins, (values >> np.uint64(56)).astype(int), values & np.uint64((1 << 56) - 1))
    full = bins != np.iinfo(np.uint64).max
    out, empty, attempt = bins.copy(), np.flatnonzero(~full), 1
    while len(empty):
        source = _sources(attempt)[empty]
        found = full[source]
        out[empty[found]] = bins[source[found]]
        empty, attempt = empty[~found], attempt + 1
    low = (out & np.uint64(15)).astype(np.uint8)
    return (low[::2] << 4 | low[1::2]).tobytes().hex()


def likeness(one: str, other: str) -> float:
    """Estimated Jaccard similarity of two documents, 0 to 1."""
    if one == other:
        return 1.0
    if EMPTY in (one, other):
        return 0.0
    same, chance = sum(map(str.__eq__, one, other)) / BINS, 2.0 ** -BITS
    return max(0.0, (same - chance) / (1 - chance))


def fingerprints(texts: list[str]) -> list[str]:
    return [fingerprint(s) for s in shingle_sets(pa.array(texts, pa.string()))]


def _compare(key: int | None, text: str, own: str, following: str, after: str) -> tuple:
    half = len(text) // 2
    edited = text[:len(text) - half] + following[:half]
    changed = fingerprints([edited])[0]
    return (key, len(text), hashlib.sha256(edited.encode()).hexdigest(), own, changed, likeness(own, changed), likeness(own, after))


_RESULT = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of the text with its second half taken from the next document.

    Documents are sorted once. Each task compares its own neighbours and passes on its first and last text, so
    that only one pair per task is left to be joined.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text")).repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions(
        "doc_id", F.xxhash64("text"))
    names = [part.split()[0] for part in _RESULT.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def pack(found: list[tuple], part: int | None = None, first: str | None = None, last: str | None = None) -> pa.RecordBatch:
        columns = [pa.array(c, k) for c, k in zip(zip(*found), kinds)]
        edge = [pa.array([v] * len(found), k) for v, k in ((part, pa.int64()), (first, pa.string()), (last, pa.string()))]
        return pa.RecordBatch.from_arrays([*columns, *edge], [*names, "part", "first", "last"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = before = None
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                texts, found = part.column(1).to_pylist(), []
                for now in zip(part.column(0).to_pylist(), texts, fingerprints(texts)):
                    if before is None:
                        first = now[1]
                    else:
                        found.append(_compare(*before, now[1], now[2]))
                    before = now
                if found:
                    yield pack(found)
        if before is not None:
            yield pack([(before[0], None, None, None, None, None, None)], TaskContext.get().partitionId(), first, before[1])

    done = cut_lineage(rows.mapInArrow(run, f"{_RESULT}, part bigint, first string, last string"))
    edges = done.filter("part is not null").select("doc_id", "part", "first", "last")
    order = [r.part for r in edges.select("part").orderBy("part").collect()]
    after = docs.sparkSession.createDataFrame(list(zip(order, order[1:] + order[:1])), "part bigint, following bigint")
    pairs = edges.join(after, "part").join(edges.select(F.col("part").alias("following"), F.col("first").alias("text")), "following")

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, last, following in zip(*(c.to_pylist() for c in batch.columns)):
                own, next_one = fingerprints([last, following])
                yield pack([_compare(key, last, own, following, next_one)]).select(names)

    return done.filter("part is null").select(*names).union(pairs.select("doc_id", "last", "text").mapInArrow(close, _RESULT))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare_neighbours(read_table(spark, data_dir, "documents"))
