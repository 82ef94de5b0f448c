"""Secrets in texts: fixed patterns, and random strings told from identifiers by Markov models.

Three patterns find assigned secrets, access keys and long hexadecimal strings. Further runs of 12 or more
key characters are judged by two character models, one of random strings and one of ordinary identifiers. Each
gives the probability of a character after the one before it. A run is a secret of kind ``random`` if its mean
log-likelihood ratio is above zero and above that of nearly all ordinary identifiers of the same texts. Both models are
trained on labelled samples from the texts: the values that the patterns find, and words, names and paths. Everything
runs as DataFrame expressions.

Null texts count as empty and have no spans. Places are code points, ends exclusive. Spans of the patterns may overlap
each other; a random string that overlaps one of them is left out. Repeated rows have equal spans.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tixflow.session import cut_lineage
from tixflow.sources.tables import read_table

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
ASSIGN_HEAD = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{12,}"
#: Words, and words and short numbers joined by marks, as in names and paths.
IDENTIFIER = r"(?<![A-Za-z0-9+/_=-])[/_-]?[A-Za-z]{2,}(?:[/_-]?[A-Za-z]{2,}|[/_-][0-9]{1,6})*(?![A-Za-z0-9+/_=-])"
#: Share of the identifiers that occur more than once, as secrets rarely do, which must stay below the limit.
ORDINARY = 0.999
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-."
KINDS = ["assign", "access", "hex", "random"]


def spans(text: Column, pattern: str, kind: str) -> Column:
    """Array of (start, rank, kind, end, value) of the pattern's matches from left to right.

    The pieces between matches and the matches themselves alternate, so their lengths add up to the places.
    """
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,value:string>>").alias("found"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["hit"])
        one = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"),
                       end.alias("end"), pair["hit"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(one)).alias("found"))

    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits))
    pairs = F.zip_with(gaps, hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
    return F.when(F.size(hits) > 0, F.aggregate(pairs, start, step, lambda state: state["found"])).otherwise(start["found"])


def secret_value(span: Column) -> Column:
    return F.regexp_replace(span["value"], ASSIGN_HEAD, "")


def find_patterns(docs: DataFrame) -> DataFrame:
    """``docs`` with the array ``base`` of pattern spans and ``other`` of further candidates."""
    text = F.coalesce("text", F.lit(""))
    assign = F.filter(spans(text, ASSIGN, "assign"), lambda s: F.length(secret_value(s)) >= 12)
    base = F.concat(assign, spans(text, ACCESS, "access"), spans(text, HEX, "hex"))
    return docs.withColumn("base", F.array_sort(base)).withColumn("other", spans(text, CANDIDATE, "random"))


def mean_ratio(value: Column, table: list[float]) -> Column:
    """Mean log-likelihood ratio of the pairs of characters in ``value``."""
    ratios, size = F.lit(table), len(ALPHABET)
    places = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    total = F.aggregate(places, F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum")), lambda state, at: F.struct(
        at.alias("last"), (state["sum"] + F.when(state["last"] < 0, 0.0).otherwise(F.get(ratios, state["last"] * size + at))).alias("sum")), lambda state: state["sum"])
    return total / (F.length(value) - 1)


def train(found: DataFrame) -> tuple[list[float], float]:
    """Log-likelihood ratio of every pair of characters, random strings against identifiers, and the limit for a secret.

    Character pairs are counted over all documents; the table has one entry per pair of ``ALPHABET``.
    """
    secret = F.transform("base", secret_value)
    words = F.filter(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(IDENTIFIER), F.lit(0)), lambda w: F.length(w) >= 8)
    samples = found.select(F.explode(F.array(F.struct(F.lit(1).alias("y"), secret.alias("v")),
                                             F.struct(F.lit(0).alias("y"), words.alias("v")))).alias("s"))
    values = cut_lineage(samples.select("s.y", F.explode("s.v").alias("value")).groupBy("y", "value").agg(F.count("*").alias("n")))
    pairs = (values.select("y", "n", F.explode(F.transform(F.sequence(F.lit(1), F.length("value") - 1),
                                                           lambda i: F.substring("value", i, 2))).alias("pair"))
             .groupBy("pair").agg(F.sum(F.when(F.col("y") == 1, F.col("n")).otherwise(0)).alias("secret"),
                                  F.sum(F.when(F.col("y") == 0, F.col("n")).otherwise(0)).alias("plain")).collect())
    counts = {r.pair: (r.secret, r.plain) for r in pairs}
    size, table = len(ALPHABET), []
    for a in ALPHABET:
        rows = [counts.get(a + b, (0, 0)) for b in ALPHABET]
        total = [sum(r[k] for r in rows) + size for k in (0, 1)]
        table += [log((s + 1) / total[0]) - log((p + 1) / total[1]) for s, p in rows]
    ordinary = values.filter((F.col("y") == 0) & (F.col("n") > 1) & (F.length("value") >= 12)).select(mean_ratio(F.col("value"), table).alias("ratio"))
    return table, max(0.0, ordinary.agg(F.percentile_approx("ratio", ORDINARY, 100_000)).first()[0] or 0.0)


def judged(model: tuple[list[float], float]) -> Column:
    """All spans in order of place: those of ``base``, and candidates of ``other`` that look random."""
    table, limit = model

    def free(span: Column) -> Column:
        return ~F.exists("base", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))

    return F.array_sort(F.concat("base", F.filter("other", lambda s: free(s) & (mean_ratio(s["value"], table) > limit))))


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id``, pattern spans ``base`` and all spans ``found`` of every row, in order of place."""
    rows = find_patterns(docs.select("doc_id", "text"))
    return rows.select("doc_id", "base", judged(train(rows)).alias("found"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in every document."""

    def joined(column: str) -> Column:
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return scan(read_table(spark, data_dir, "documents")).select(
        "doc_id", *map(count, KINDS[:3]), F.sha2(joined("base").cast("binary"), 256).alias("base_sha256"), joined("found").alias("spans"))


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; texts without secrets stay as they are."""
    rows = find_patterns(docs.select(F.struct("*").alias("row"), "text"))
    rows = rows.withColumn("found", judged(train(rows)))
    text = F.col("text")

    def step(state: Column, span: Column) -> Column:
        clean = F.concat(state["out"], text.substr(state["at"] + 1, span["start"] - state["at"]), F.lit(mark))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= state["at"], clean).otherwise(state["out"]).alias("out"))

    changed = F.aggregate("found", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                          lambda s: F.concat(s["out"], text.substr(s["at"] + 1, F.length(text))))
    return rows.select(F.col("row").withField("text", F.when(F.size("found") > 0, changed).otherwise(text)).alias("row")).select("row.*")
