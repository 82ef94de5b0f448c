"""Spelling variants of made-up words against comparing all pairs."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tixflow.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_up_words() -> list[str]:
    rng = random.Random(4)
    return sorted({"".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(500)} | {"x" * 3000, "x" * 3001, "", "ÿþ"})


@pytest.fixture()
def many_parts(spark):
    """Keep small sorted tables in several parts."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_nodes_are_equal_only_for_equal_starts(spark, many_parts):
    words = made_up_words()
    rows = spelling.number_nodes(spark.createDataFrame(list(enumerate(words)), "id bigint, word string")).collect()
    pairs = {(words[r.id][:i], node) for r in rows for i, node in enumerate(r.nodes) if i < 20}
    assert len(rows) == len(words) and all(len(r.nodes) == len(words[r.id]) + 1 for r in rows)
    assert len(pairs) == len({start for start, _ in pairs}) == len({node for _, node in pairs})


def test_neighbours_match_all_pairs(spark, many_parts):
    words = made_up_words()
    found = spelling.neighbours(spark.createDataFrame(list(enumerate(words)), "id bigint, word string")).collect()
    expected = {(a, b) for a in range(len(words)) for b in range(len(words)) if one_apart(words[a], words[b])}
    assert len(found) == len(expected) and {(r.id, r.near) for r in found} == expected


def test_forms_lead_to_the_most_frequent_spelling(spark):
    counts = {"colour": 100, "color": 40, "colou": 9, "colr": 4, "colar": 4, "colon": 40, "tower": 7}
    rows = spelling.variant_forms(spark.createDataFrame(list(counts.items()), "word string, n bigint")).collect()
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}
    assert found == {"colour": (None, "colour", 100, 2, None), "color": ("colour", "colour", 40, 5, 100), "colou": ("colour", "colour", 9, 3, 100),
                     "colr": ("color", "colour", 4, 2, 40), "colar": ("color", "colour", 4, 2, 40), "colon": (None, "colon", 40, 2, None),
                     "tower": (None, "tower", 7, 0, None)}


def test_words_of_whole_texts_are_counted(spark):
    texts = ["Lambs lambs, LAMBS-été", None, "", "Éclair Éclair éclair", "4 lambs2", "Éclair", "lambs " * 40_000]
    docs = spark.createDataFrame([(t, "n") for t in [*texts, texts[0]]], "text string, word string")
    counts = Counter({r.word: r.n for r in spelling.count_words(docs).collect()})
    assert counts == {"lambs": 40_007, "Éclair": 3}
    none = docs.filter("text = 'nothing'")
    assert spelling.variant_forms(spelling.count_words(none)).count() == 0
