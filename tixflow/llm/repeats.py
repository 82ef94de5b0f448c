"""Removal of long word passages that occur more than once in the whole corpus.

A window is a run of 35 words of one document. Words inside a window that also starts elsewhere are removed.
Each window has an anchor, its run of eight words with the lowest hash (the first of equals). Equal
windows have equal anchors, so only windows whose anchor repeats are compared. That keeps the comparison
close to the size of the repeated passages. All steps are one plan, in which anchors, windows and texts are each
shuffled once: both joins with the texts read the same shuffle.

Null, empty and short texts have no window and stay whole. Windows are judged on the input.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tixflow.llm.words import grams, pieces
from tixflow.sources.tables import read_table

WINDOW = 35
ANCHOR = 8

_BLANK = bytes.maketrans(bytes([9, 10, 11, 12, 13]), b" " * 5)


def _anchors(words: np.ndarray) -> np.ndarray:
    """Place of the anchor of every window."""
    views = np.lib.stride_tricks.sliding_window_view(grams(words, ANCHOR), WINDOW - ANCHOR + 1)
    return np.concatenate([views[i:i + 65536].argmin(axis=1) + np.arange(i, min(i + 65536, len(views)))
                           for i in range(0, len(views), 65536)])


def _rows(column: pa.Array) -> Iterator[np.ndarray]:
    """Word hashes of every text."""
    for piece in pieces(column):
        words = piece.hashes()
        for start, end in zip(piece.row_words[:-1], piece.row_words[1:]):
            yield words[start:end]


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and place of the distinct anchors of every text; a row's columns are key and text."""
    for batch in batches:
        for row, words in enumerate(_rows(batch.column(1))):
            if len(words) >= WINDOW:
                at = np.unique(_anchors(words))
                yield _out(batch, row, grams(words, ANCHOR)[at], at)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and place of the windows whose anchor is among the places in the third column."""
    for batch in batches:
        for row, words in enumerate(_rows(batch.column(1))):
            at = np.flatnonzero(np.isin(_anchors(words), batch.column(2)[row].values.to_numpy()))
            yield _out(batch, row, grams(words, WINDOW)[at], at)


def _out(batch: pa.RecordBatch, row: int, hashes: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    key = pa.array([batch.column(0)[row].as_py()] * len(at), pa.int64())
    return pa.RecordBatch.from_arrays([key, pa.array(hashes.view(np.int64)), pa.array(at, pa.int64())], ["key", "hash", "at"])


def _repeated(rows: DataFrame) -> DataFrame:
    """Places per text of the hashes that occur more than once."""
    return (rows.withColumn("n", F.count("*").over(Window.partitionBy("hash"))).filter("n > 1")
            .groupBy("key").agg(F.collect_set("at").alias("at")))


def remove_repeats(docs: DataFrame, digest: bool = False) -> DataFrame:
    """``doc_id``, word counts and the kept words of every row, or with ``digest`` their SHA-256."""
    shape = "key bigint, hash bigint, at bigint"
    # rows with equal ids and texts share a key, and have the same places
    docs = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text")
    anchors = _repeated(docs.select("key", "text").mapInArrow(_places, shape))
    # the id is not needed here, but with it both joins read the same columns and so the same shuffle
    windows = _repeated(docs.join(anchors, "key").select("key", "text", "at", "doc_id").mapInArrow(_windows, shape))
    column = "kept_sha256" if digest else "kept"

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, places in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or "").encode().translate(_BLANK).split()
                cover = np.zeros(len(words) + 1, dtype=np.int64)
                if places.is_valid:
                    at = places.values.to_numpy()
                    np.add.at(cover, at, 1)
                    np.add.at(cover, at + WINDOW, -1)
                gone = np.cumsum(cover)[:-1] > 0
                rest = b" ".join(w for w, g in zip(words, gone) if not g) if gone.any() else b" ".join(words)
                total.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(hashlib.sha256(rest).hexdigest() if digest else rest.decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", column])

    return (docs.join(windows, "key", "left").select("doc_id", "text", "at")
            .mapInArrow(keep, f"doc_id bigint, n_words bigint, n_removed bigint, {column} string"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return remove_repeats(read_table(spark, data_dir, "documents"), digest=True)
