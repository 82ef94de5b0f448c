"""Toxicity from a learned lexicon with tolerance for misspellings and context.

The lexicon holds words that training documents marked toxic use far more often than others. Words of a text
are matched by running a Levenshtein automaton (one edit) over the lexicon's trie. Words around a match
tell quotation from abuse: quotation marks and reporting verbs lower a match, further matches raise it.
A logistic fit turns the sums into a score.

Null and empty texts have no match and get the score of such documents. Without toxic training rows
every score is near zero.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tixflow.llm.linear import fit_logistic, fold, training_rows
from tixflow.session import work_dir
from tixflow.sources.tables import read_table

CUT = 0.3
#: Evidence a lexicon word needs: toxic documents with it, and how much likelier it is in them.
LEAST_DOCS, LEAST_RATIO = 4, 8.0
#: Shorter words must match exactly; one edit would turn them into too many ordinary words.
FUZZY_LENGTH = 5
WINDOW = 6
FEATURES = 7

_WORD = re.compile(r"[^\W_]+")
_QUOTES = re.compile("[\"“”«»]")
_REPORTING = {"said", "says", "called", "quoted", "wrote", "word", "term"}
_MEMORY = 400_000
_END = ""


class Lexicon:
    """A trie of weighted words that finds the nearest word within one edit."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights
        self.trie: dict = {}
        self.heads: dict[int, set[str]] = defaultdict(set)
        self.tails: dict[int, set[str]] = defaultdict(set)
        self._known: dict[str, tuple[float, int]] = {}
        self._clean: set[str] = set()
        for word in weights:
            node = self.trie
            for letter in word:
                node = node.setdefault(letter, {})
            node[_END] = word
            if len(word) >= FUZZY_LENGTH:
                half = len(word) // 2
                for size in range(len(word) - 1, len(word) + 2):
                    self.heads[size].add(word[:half])
                    self.tails[size].add(word[half:])
        self._sizes = {size: sorted({len(part) for part in self.heads[size] | self.tails[size]}) for size in self.heads}

    def _intersect(self, word: str) -> float:
        """Highest weight among trie words that the word's automaton accepts.

        Bit i of ``exact`` or ``edited`` says that i letters of ``word`` are read with no or one edit.
        """
        places: dict[str, int] = defaultdict(int)
        for i, letter in enumerate(word):
            places[letter] |= 1 << i
        final, best, stack = 1 << len(word), 0.0, [(self.trie, 1, 2)]
        while stack:
            node, exact, edited = stack.pop()
            for letter, below in node.items():
                if letter == _END:
                    if (exact | edited) & final and len(below) >= FUZZY_LENGTH:
                        best = max(best, self.weights[below])
                    continue
                hit = places.get(letter, 0)
                now = (exact & hit) << 1
                near = (edited & hit) << 1 | exact | exact << 1 | now << 1
                if (now | near) & (2 * final - 1):
                    stack.append((below, now, near))
        return best

    def match(self, word: str) -> tuple[float, int]:
        """Weight of the nearest lexicon word and the number of edits; weight 0 if there is none."""
        if word in self.weights:
            return self.weights[word], 0
        known = self._known.get(word)
        if known is None:
            # one edit leaves the first or the second half of the lexicon word as it is
            size = len(word)
            close = any(word[:n] in self.heads[size] or word[-n:] in self.tails[size] for n in self._sizes.get(size, ()))
            known = (self._intersect(word) if close else 0.0, 1)
            if not known[0]:
                return known
            if len(self._known) >= _MEMORY:
                self._known.clear()
            self._known[word] = known
        return known

    def features(self, text: str | None) -> list[float]:
        """Sums over all matches of one text: weights of exact, misspelled, quoted and clustered matches."""
        text = text or ""
        lower = text.lower()
        new = set(_WORD.findall(lower)) - self._clean
        hits = {w: m for w in new if (m := self.match(w))[0] > 0}
        if len(self._clean) >= _MEMORY:
            self._clean.clear()
        self._clean |= new - hits.keys()
        out = [1.0] + [0.0] * (FEATURES - 1)
        if not hits:
            return out
        words = list(_WORD.finditer(lower))
        places = [i for i, w in enumerate(words) if w.group() in hits]
        for i, before in zip(places, [-WINDOW - 1, *places]):
            weight, edits = hits[words[i].group()]
            first, last = words[max(i - WINDOW, 0)].start(), words[min(i + WINDOW, len(words) - 1)].end()
            told = any(w.group() in _REPORTING for w in words[max(i - WINDOW, 0):i])
            left, right = lower[first:words[i].start()], lower[words[i].end():last]
            quoted = told or bool(_QUOTES.search(left) and _QUOTES.search(right))
            out[3 if quoted else 1 + edits] += weight
            out[4] += weight * (i - before <= WINDOW)
            out[5] = max(out[5], 0.0 if quoted else weight)
        return [1.0, *np.log1p(out[1:5]), out[5], float(len(places) > 1)]


def learn_lexicon(rows: DataFrame) -> dict[str, float]:
    """Log ratios of the words that mark toxic documents, counted over all labelled rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, list[int]] = {}

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array([c[0] for c in counts.values()], pa.int64()),
                                                pa.array([c[1] for c in counts.values()], pa.int64())], ["word", "plain", "toxic"])
            counts.clear()
            return batch

        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                for word in set(_WORD.findall((text.as_py() or "").lower())):
                    counts.setdefault(word, [0, 0])[label] += 1
                if len(counts) >= _MEMORY:
                    yield flush()
        yield flush()

    sizes = {r.y: r["count"] for r in rows.groupBy("y").count().collect()}
    plain, toxic = sizes.get(0, 0) + 1, sizes.get(1, 0) + 1
    ratio = (F.col("toxic") / toxic) / ((F.col("plain") + 0.5) / plain)
    words = (rows.select("text", "y").mapInArrow(run, "word string, plain bigint, toxic bigint").groupBy("word")
             .agg(F.sum("plain").alias("plain"), F.sum("toxic").alias("toxic"))
             .filter((F.col("toxic") >= F.greatest(F.lit(LEAST_DOCS), F.lit(toxic / 100))) & (ratio >= LEAST_RATIO)))
    return {r.word: r.weight for r in words.select("word", F.log(ratio).alias("weight")).collect()}


def _features(rows: DataFrame, lexicon: dict[str, float], keep: str) -> DataFrame:
    kind = rows.schema[keep].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Lexicon(lexicon)
        for batch in batches:
            values = pa.array([words.features(t.as_py()) for t in batch.column(1)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), values], [keep, "x"])

    return rows.select(keep, "text").mapInArrow(run, f"`{keep}` {kind}, x array<double>")


def score(docs: DataFrame, training: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key`` and toxicity ``score`` of every row of ``docs``, learned from ``training`` (text, y).

    Lexicon and weights come from all rows of ``training``, a bounded sample as ``linear.training_rows`` gives it.
    A word enters the lexicon only if it is in one of 100 toxic documents, so the lexicon stays small.
    """
    folder = work_dir(docs.sparkSession, "toxicity")
    training.select("text", "y").write.parquet(f"{folder}/training")
    training = docs.sparkSession.read.parquet(f"{folder}/training")
    lexicon = learn_lexicon(training)
    rows = _features(training, lexicon, "y").toPandas()
    x = np.array(rows.x.tolist(), dtype=float).reshape(-1, FEATURES)
    weights = fit_logistic(x, rows.y.to_numpy(dtype=float), ridge=0.1)
    line = F.aggregate(F.zip_with("x", F.array(*map(F.lit, weights.tolist())), lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)
    return _features(docs, lexicon, key).select(key, (1 / (1 + F.exp(-line))).alias("score"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents outside the held-out fold."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    training = training_rows(docs, labels.filter(fold("doc_id", 4) != 2), "toxic")
    return score(docs, training).select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
                                        (F.col("score") >= CUT).cast("int").alias("predicted"))
