"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1. A run of three letters is the product of their vectors,
each shifted by its place; a document is the sum of its runs, a language the sum of its training
documents. The language with the highest cosine wins, ties go to the first name in order.

Texts without a letter, empty and null texts are ``und`` with score 0, as is every text if no language
was learned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tixflow.llm.linear import fold
from tixflow.sources.tables import read_table

DIMENSIONS = 1024
_CHUNK = 64
_GAP = regex.compile(r"[^\p{L}]+")


class Profiler:
    """Turns texts into unit vectors; vectors of letters come from their code points alone."""

    def __init__(self) -> None:
        self._letters: dict[int, np.ndarray] = {}

    def letter(self, code: int) -> np.ndarray:
        if code not in self._letters:
            self._letters[code] = np.random.default_rng(code).integers(0, 2, DIMENSIONS).astype(np.float32) * 2 - 1
        return self._letters[code]

    def vectors(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """One unit vector per text, and which texts have a letter."""
        runs, rows, has = [], [], np.zeros(len(texts), dtype=bool)
        for row, text in enumerate(texts):
            letters = _GAP.sub(" ", text or "").strip().lower()
            has[row] = bool(letters)
            if letters:
                codes = np.frombuffer(f" {letters} ".encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
                found, counts = np.unique((codes[:-2] << 42) | (codes[1:-1] << 21) | codes[2:], return_counts=True)
                runs.append(found)
                rows.append((np.full(len(found), row), counts))
        out = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
        if not runs:
            return out, has
        kinds, place = np.unique(np.concatenate(runs), return_inverse=True)
        counts = np.zeros((len(texts), len(kinds)), dtype=np.float32)
        counts[np.concatenate([r for r, _ in rows]), place] = np.concatenate([c for _, c in rows])
        for start in range(0, len(kinds), 8192):
            part = kinds[start:start + 8192]
            bound = np.ones((len(part), DIMENSIONS), dtype=np.float32)
            for shift, bits in ((2, 42), (1, 21), (0, 0)):
                codes, which = np.unique((part >> bits) & 0x1FFFFF, return_inverse=True)
                bound *= np.stack([np.roll(self.letter(int(c)), shift) for c in codes])[which]
            out += counts[:, start:start + 8192] @ bound
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9), has


def learn(docs: DataFrame) -> dict[str, list[float]]:
    """One prototype vector per non-null ``lang``; each task sends one sum per language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler, sums = Profiler(), {}
        for batch in batches:
            for start in range(0, len(batch), _CHUNK):
                part = batch.slice(start, _CHUNK)
                vectors, _ = profiler.vectors(part.column(1).to_pylist())
                for lang, vector in zip(part.column(0).to_pylist(), vectors):
                    sums[lang] = sums.get(lang, 0) + vector.astype(np.float64)
        for lang, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * DIMENSIONS), pa.array(np.arange(DIMENSIONS)),
                                              pa.array(total)], ["lang", "place", "value"])

    rows = (docs.filter(F.col("lang").isNotNull()).select("lang", "text")
            .mapInArrow(run, "lang string, place bigint, value double")
            .groupBy("lang", "place").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("v"))
            .select("lang", F.col("v.value").alias("v")))
    return {r.lang: r.v for r in sorted(rows.collect()) if any(r.v)}


def identify(docs: DataFrame, prototypes: dict[str, list[float]], key: str = "doc_id") -> DataFrame:
    """``key``, predicted ``lang_pred`` and cosine ``score`` of every row."""
    names = sorted(prototypes)
    matrix = np.array([prototypes[n] for n in names], dtype=np.float32).reshape(-1, DIMENSIONS)
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler = Profiler()
        for batch in batches:
            for start in range(0, len(batch), _CHUNK):
                part = batch.slice(start, _CHUNK)
                vectors, has = profiler.vectors(part.column(1).to_pylist())
                has &= bool(names)
                likeness = vectors @ matrix.T if names else np.zeros((len(part), 1))
                best = likeness.argmax(axis=1)
                langs = [names[b] if h else "und" for b, h in zip(best, has)]
                scores = np.where(has, np.clip(likeness.max(axis=1), 0, 1), 0.0).astype(float)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(langs, pa.string()), pa.array(scores)],
                                                 [key, "lang_pred", "score"])

    return docs.select(key, "text").mapInArrow(run, f"`{key}` {kind}, lang_pred string, score double")


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    prototypes = learn(docs.filter(fold("doc_id", 3) != 1))
    return identify(docs, prototypes).select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")
