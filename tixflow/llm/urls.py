"""URL filter: rules for known sites, and boosted trees on the form of a URL for all others.

A rule names a host and the start of a path. It fits that host and its subdomains, and the longest rule that fits
decides. URLs with a rule are the labelled examples for the trees, which judge by length, depth, digits, entropy and
parameters of a URL and by how many pages and hosts there are under the same host suffix. The suffix counts cover all
pages; the trees are fitted on at most ``SAMPLE_ROWS`` labelled URLs, chosen by a hash.

Null URLs and URLs without ``://`` have an empty host and path, fit no rule and are judged by the trees. Equal URLs
get equal verdicts. Without labelled URLs everything is allowed, and with one kind of label that one is the verdict.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import log, log1p

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tixflow.session import cut_lineage
from tixflow.sources.tables import read_table

#: Host, start of the path, verdict.
PAGE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
SAMPLE_ROWS = 10_000
TREES = 20
DEPTH = 4

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a URL."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


def find_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, or nulls."""
    text = verdict = F.lit(None).cast("string")
    for site, start, judged in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(start)
        text, verdict = F.when(fits, site + start).otherwise(text), F.when(fits, judged).otherwise(verdict)
    return text, verdict


def measures(url: str | None, path: str, pages: int, hosts: int) -> list[float]:
    """Length, depth, digit ratio, entropy, parameters and suffix counts of one URL."""
    url = url or ""
    size, query = max(len(url), 1), url.partition("?")[2].partition("#")[0]
    entropy = -sum(n / size * log(n / size) for n in Counter(url).values())
    depth = sum(1 for part in path.split("/") if part)
    return [float(len(url)), float(depth), sum(map(str.isdigit, url)) / size, entropy, float(len([p for p in query.split("&") if p])),
            log1p(pages), log1p(hosts)]


def measure_urls(rows: DataFrame) -> DataFrame:
    """``rows`` (url, host, path and others) with the vector ``x`` of ``measures``."""
    rows = rows.withColumn("suffix", F.substring_index("host", ".", -2))
    suffixes = rows.groupBy("suffix").agg(F.count("*").alias("pages"), F.countDistinct("host").alias("hosts"))
    rows = rows.join(suffixes, "suffix").drop("suffix")
    at = [rows.columns.index(c) for c in ("url", "path", "pages", "hosts")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pa.array([measures(*row) for row in zip(*(batch.column(i).to_pylist() for i in at))], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, x], [*batch.schema.names, "x"])

    shape = ", ".join(f"`{c}` {kind}" for c, kind in rows.dtypes)
    return rows.mapInArrow(run, f"{shape}, x array<double>").drop("pages", "hosts").withColumn("x", array_to_vector("x"))


def judge(pages: DataFrame, rules: list[tuple[str, str, str]], key: str = "page_id") -> DataFrame:
    """``key``, ``host``, ``path``, ``rule``, ``verdict`` and the trees' probability ``score`` of a block for every row."""
    host, path = split_url(F.col("url"))
    rows = pages.select(key, "url", host.alias("host"), path.alias("path"))
    text, known = find_rule(F.col("host"), F.col("path"), rules)
    rows = measure_urls(rows.withColumns({"rule": text, "known": known}))
    labelled = rows.filter("known is not null").select("url", "x", (F.col("known") == "block").cast("double").alias("label"))
    sample = cut_lineage(labelled.orderBy(F.xxhash64("url"), "url").limit(SAMPLE_ROWS))
    labels = {r.label for r in sample.select("label").distinct().collect()}
    if len(labels) == 2:
        model = GBTClassifier(featuresCol="x", maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=7).fit(sample)
        score = vector_to_array("probability")[1]
        rows = model.transform(rows)
    else:
        score = F.lit(max(labels, default=0.0))
    rows = rows.withColumn("score", score)
    guess = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return rows.select(key, "host", "path", "rule", F.coalesce("known", guess).alias("verdict"), "score")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge(read_table(spark, data_dir, "pages"), PAGE_RULES)
