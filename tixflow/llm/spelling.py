"""Spelling variants: words of a corpus that differ by one inserted, deleted or replaced character.

Every word is a path in two tries, one of the words and one of the reversed words. The nodes of both are numbered, so
a word cut at any place is a pair of integers, the node of its start and the node of its end. Leaving out one character
also gives such a pair. Two words that share a pair with one character left out in each differ by a replacement; if one
of them leaves out nothing, they differ by an insertion. Joins on these pairs find exactly the neighbours. At most one
word per letter of the alphabet shares a pair, so no pair is crowded, however common the words are.

The tries are never held as a whole. Words are sorted, and one pass over each sorted part numbers the nodes that the
word before does not have. Only starts of the first word of a part can occur in two parts, so those are numbered ahead.

A word's form is its neighbour with most occurrences, if it has at least ``RATIO`` times as many; the root is the end
of the chain of forms. Texts that are null or empty have no words. Repeated rows count again. Words may be of any length.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tixflow.functions.ordered import global_index
from tixflow.session import cut_lineage, work_dir

SHORTEST = 5
RAREST = 3
RATIO = 2
#: Distinct words that a task counts before it hands them on.
HELD = 1 << 17
#: Numbers reserved for the nodes of one sorted part.
PART = 1 << 40

_WORD = re.compile("[a-zÀ-ÿ]+")


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and number of occurrences ``n`` of the words that are long and frequent enough; only A-Z is lower-cased."""

    def rows(counts: Counter) -> pa.RecordBatch:
        words = [w for w in counts if len(w) >= SHORTEST]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([counts[w] for w in words], pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(_WORD.findall((text.as_py() or "").encode().lower().decode()))
                if len(counts) > HELD:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    return docs.select("text").mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= RAREST)


def shared_start(a: str, b: str) -> int:
    """Number of characters that two words have in common at their start."""
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return i
    return min(len(a), len(b))


def number_nodes(words: DataFrame) -> DataFrame:
    """``id`` and ``nodes`` of every distinct ``word``: the numbers of its trie nodes from the root to its end."""
    ordered = cut_lineage(words.select("id", "word").orderBy("word"))
    # one word per sorted part
    firsts = sorted(r.first for r in ordered.groupBy(F.spark_partition_id()).agg(F.min("word").alias("first")).collect())
    ahead, last, used = [[0]], "", 0
    for word in firsts:
        common = shared_start(last, word)
        ahead.append(ahead[-1][:common + 1] + [*range(used + 1, used + 1 + len(word) - common)])
        last, used = word, used + len(word) - common

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = 0
        for batch in batches:
            found = []
            for word in batch.column(1).to_pylist():
                if not part:
                    part = bisect_right(firsts, word)
                    last, nodes, used = word, ahead[part], part * PART
                    following = firsts[part] if part < len(firsts) else ""
                common, later = shared_start(last, word), shared_start(following, word)
                if later > common:
                    common, nodes = later, ahead[part + 1]
                nodes = nodes[:common + 1] + [*range(used + 1, used + 1 + len(word) - common)]
                last, used = word, used + len(word) - common
                found.append(nodes)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["id", "nodes"])

    return ordered.mapInArrow(run, "id bigint, nodes array<bigint>")


def neighbours(words: DataFrame) -> DataFrame:
    """``id`` and ``near``, in both directions, of all pairs of ``words`` (id, word) that differ by one character."""
    folder = work_dir(words.sparkSession, "spelling")
    ends = number_nodes(words.select("id", F.reverse("word").alias("word"))).select("id", F.reverse("nodes").alias("ends"))
    cut = number_nodes(words).join(ends, "id")
    # starts[i] is the node of the first i characters, ends[i] that of the characters from i on
    whole = F.arrays_zip(F.col("nodes").alias("start"), F.col("ends").alias("end"))
    size = F.size("nodes") - 1
    without = F.arrays_zip(F.slice("nodes", F.lit(1), size).alias("start"), F.slice("ends", F.lit(2), size).alias("end"))
    pairs = cut.select("id", F.explode(F.array(F.struct(F.lit(True).alias("whole"), whole.alias("at")),
                                               F.struct(F.lit(False).alias("whole"), without.alias("at")))).alias("cut"))
    pairs.select("id", "cut.whole", F.inline("cut.at").alias("start", "end")).write.parquet(f"{folder}/pairs")
    pairs = words.sparkSession.read.parquet(f"{folder}/pairs")
    other = pairs.select("start", "end", "whole", F.col("id").alias("near"))
    found = pairs.filter("not whole").drop("whole").join(other, ["start", "end"]).filter("id <> near")
    both = F.when(F.col("whole"), F.array(F.struct("id", "near"), F.struct(F.col("near").alias("id"), F.col("id").alias("near"))))
    return found.select(F.inline(both.otherwise(F.array(F.struct("id", "near"))))).distinct()


def variant_forms(counts: DataFrame) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, number of neighbours ``n_near`` and the form's ``form_n`` of every counted word."""
    # numbered from frequent to rare, so the least number among neighbours is the one to choose
    words = cut_lineage(global_index(counts.select("word", "n"), [F.desc("n"), "word"], "id"))
    best = neighbours(words.select("id", "word")).groupBy("id").agg(F.count("*").alias("n_near"), F.min("near").alias("near"))
    named = words.select(F.col("id").alias("near"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    known = words.join(best, "id", "left").join(named, "near", "left")
    chosen = F.col("form_n") >= RATIO * F.col("n")
    known = cut_lineage(known.select("id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                     *(F.when(chosen, F.col(c)).alias(c) for c in ("near", "form", "form_n"))))
    links, moved = known.select("id", F.coalesce("near", "id").alias("root")), True
    while moved:  # each round doubles the distance, and counts double with every link
        further = links.select(F.col("id").alias("root"), F.col("root").alias("further"))
        links = cut_lineage(links.join(further, "root").select("id", F.col("further").alias("root"), (F.col("root") != F.col("further")).alias("moved")))
        moved = not links.filter("moved").isEmpty()
    roots = links.join(words.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root").select("id", "root_word")
    return known.join(roots, "id").select("word", "form", F.col("root_word").alias("root"), "n", "n_near", "form_n")
