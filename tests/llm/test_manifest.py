"""The manifest of small made-up tables against hashing the same trees in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from tixflow.llm import manifest

SHAPE = "doc_id bigint, source string, lang string, n_chars int, text string, root string, tree string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest("".join(out[-1][i:i + 2])) for i in range(0, len(out[-1]), 2)])
    return out


def expected(rows: list[tuple]) -> list[tuple]:
    """(doc_id, leaf, subroot, root, partners) of every row, sorted."""
    groups = defaultdict(list)
    for row in rows:
        leaf = digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))
        groups[row[2]].append((row[0] is not None, row[0] or 0, leaf))
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [levels([leaf for *_, leaf in sorted(groups[lang])]) for lang in langs]
    top, out = levels([tree[-1][0] for tree in trees]), []
    for k, (lang, tree) in enumerate(zip(langs, trees)):
        for i, (known, key, leaf) in enumerate(sorted(groups[lang])):
            partners = [level[at ^ 1] if at ^ 1 < len(level) else ""
                        for start, steps in ((i, tree), (k, top)) for height, level in enumerate(steps[:-1]) for at in [start >> height]]
            out.append((key if known else None, leaf, tree[-1][0], top[-1][0], "".join(partners)))
    return sorted(out, key=str)


def test_manifest_matches_plain_hashing(spark):
    rows = [(i, "web", "en", i, f"text é {i}", "x", "y") for i in range(600)] + [(i, None, "fr", None, "t", None, None) for i in range(700, 703)]
    rows += [(900, "a", None, 5, None, "", ""), (901, "a", "é", 0, "", "", ""), (5, "web", "en", 5, "text é 5", "x", "y"),
             (None, None, "en", None, None, None, None), (902, "a", "de", 1, "long " * 50_000, "", "")]
    docs = spark.createDataFrame(rows, SHAPE)
    found = manifest.manifest(docs, manifest.row_digest())
    found = found.withColumns({"partners": F.array_join(F.transform("proof", lambda s: F.concat(s["left"], s["right"])), ""),
                               "own": manifest.fold(F.col("leaf"), F.col("proof")), "digest": manifest.proof_digest(F.col("proof"))}).collect()
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.partners) for r in found), key=str) == expected(rows)
    assert all(r.own == r.root and r.seen == r.leaf and r.digest == digest(r.partners) for r in found)


def test_only_changed_rows_miss_the_root(spark):
    docs = spark.createDataFrame([(i, "web", "en" if i % 3 else "fr", i, "same", "", "") for i in range(40)], SHAPE)
    seen = manifest.row_digest(text=F.when(F.col("doc_id") == 7, "other").otherwise(F.col("text")))
    rows = manifest.manifest(docs, seen)
    assert [r.doc_id for r in rows.filter(manifest.fold(F.col("seen"), F.col("proof")) != F.col("root")).collect()] == [7]


def test_tables_of_no_and_one_row(spark):
    none, one = spark.createDataFrame([], SHAPE), spark.createDataFrame([(1, "a", "en", 1, "t", "", "")], SHAPE)
    assert manifest.manifest(none).count() == 0
    row = manifest.manifest(one).first()
    assert row.leaf == row.subroot == row.root and row.proof == []
