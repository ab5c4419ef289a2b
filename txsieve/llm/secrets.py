"""Secrets in texts: patterns of known kinds, and strings that look random to a pair of Markov models.

One model holds how often a character follows another in random strings, the other in the ordinary
words, names, numbers and paths of all documents. A long run of key-like characters is a secret when the
first explains it better. Only DataFrame functions are used: a text is split at its matches, and the
pieces' lengths give their places.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txsieve.sources.tables import table_path

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_CHARS = 6
#: Kinds in the order in which spans with the same start are listed.
KINDS = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "random": r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}",
}
BASE_KINDS = ("assign", "access", "hex")

SPANS = "array<struct<start:long,rank:int,end:long,value:string>>"
MARK = "[SECRET]"

#: Characters of key-like strings lie between these codes.
FIRST_CODE, CODES = ord("+"), ord("z") - ord("+") + 1
#: Share of its probability that a model gives to pairs of characters that it has not met.
UNSEEN = 0.01
#: A string is random when its log-likelihood ratio exceeds this for each pair of characters.
LEAST_RATIO = 1.5
#: Numbers are added up in blocks of so many.
BLOCK = 256


def running_sums(numbers: Column) -> Column:
    """Sums of an array of whole numbers up to each place. Long arrays go block by block: adding to an array copies it."""
    total = lambda block: F.aggregate(block, F.lit(0).cast("long"), lambda done, x: done + x)

    def sums(block: Column, before: Column) -> Column:
        start = F.struct(before.alias("at"), F.array().cast("array<long>").alias("all"))
        add = lambda done, x: F.struct((done["at"] + x).alias("at"), F.array_append(done["all"], done["at"] + x).alias("all"))
        return F.aggregate(block, start, add, lambda done: done["all"])

    def in_blocks(whole: Column) -> Column:
        count = F.floor(F.size(whole) / BLOCK)
        return F.transform(F.sequence(F.lit(0).cast("long"), count), lambda i: F.slice(whole, (i * BLOCK + 1).cast("int"), F.lit(BLOCK)))

    def joined(blocks: Column) -> Column:
        upto = sums(F.transform(blocks, total), F.lit(0).cast("long"))
        return F.flatten(F.zip_with(blocks, upto, lambda block, end: sums(block, end - total(block))))

    return bound(bound(numbers, in_blocks), joined)


def bound(value: Column, use) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def places(text: Column, kind: str) -> Column:
    """Where the leftmost non-overlapping matches of ``kind`` lie in ``text``, in characters."""
    pattern = KINDS[kind]
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value")
    )
    length = lambda piece: (F.length(piece["before"]) + F.coalesce(F.length(piece["value"]), F.lit(0))).cast("long")

    def span(piece: Column, end: Column) -> Column:
        start, rank = end - F.length(piece["value"]), F.lit(list(KINDS).index(kind))
        return F.struct(start.alias("start"), rank.alias("rank"), end.alias("end"), piece["value"].alias("value"))

    found = bound(pieces, lambda own: F.zip_with(own, running_sums(F.transform(own, length)), span))
    found = F.filter(found, lambda x: x["value"].isNotNull()).cast(SPANS)  # no match follows the last piece
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPANS))


def codes(value: Column) -> Column:
    return F.transform(F.split(value, ""), lambda c: F.ascii(c) - FIRST_CODE)


def pairs(value: Column) -> Column:
    """Each two neighbouring characters of ``value``, as one number."""
    following = lambda chars: F.zip_with(
        F.slice(chars, 1, F.size(chars) - 1), F.slice(chars, 2, F.size(chars)), lambda a, b: a * CODES + b
    )
    return bound(codes(value), following)


def training_samples(docs: DataFrame) -> DataFrame:
    """``value``, ``random`` and ``times``: ordinary strings of all documents, and digests of these as random ones.

    Secrets of known kinds are left out of the ordinary strings. Digests are written in base 64, whose alphabet
    keys have.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    plain = F.col("text")
    for kind in BASE_KINDS:
        plain = F.regexp_replace(plain, KINDS[kind], " ")
    strings = texts.select(F.explode(F.regexp_extract_all(plain, F.lit("[A-Za-z0-9+/_=-]{6,}"), F.lit(0))).alias("value"))
    strings = strings.groupBy("value").agg(F.count("*").alias("times"))
    keys = texts.select(F.base64(F.unhex(F.sha2("text", 256))).alias("value"))
    return strings.select("value", F.lit(False).alias("random"), "times").union(
        keys.select("value", F.lit(True), F.lit(1).cast("long"))
    )


def train(samples: DataFrame) -> list[float]:
    """Log ratio of the two models for each pair of characters, from labelled strings (value, random, times).

    The share for unseen pairs is fixed, so that a string is judged alike however many samples there are.
    """
    each = samples.where("length(value) > 1").select("random", "times", F.explode(pairs(F.col("value"))).alias("pair"))
    counted = each.groupBy("random", "pair").agg(F.sum("times").alias("times"))
    counts = {True: [0] * CODES**2, False: [0] * CODES**2}
    for random, pair, times in counted.where(F.col("pair").between(0, CODES**2 - 1)).collect():  # two small tables
        counts[random][pair] += times
    ratio = []
    for first in range(0, CODES**2, CODES):
        logs = []
        for random in (True, False):
            row = counts[random][first : first + CODES]
            seen = sum(row)
            logs.append([math.log((1 - UNSEEN) * x / seen + UNSEEN / CODES if seen else 1 / CODES) for x in row])
        ratio += [a - b for a, b in zip(*logs)]
    return ratio


def randomness(value: Column, model: list[float]) -> Column:
    """Log-likelihood ratio of ``value`` for each pair of characters; a pair that comes again adds nothing."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in model)), ",").cast("array<double>")
    ratio = F.aggregate(F.array_distinct(pairs(value)), F.lit(0.0), lambda done, pair: done + F.get(table, pair))
    return ratio / (F.length(value) - 1)


def with_spans(docs: DataFrame, model: list[float], text: Column) -> DataFrame:
    """``docs`` with the columns ``base`` and ``added``: spans of known kinds, and those that only the models find."""
    value = lambda x: F.regexp_extract(x["value"], ASSIGN, 2)
    assign = F.filter(places(text, "assign"), lambda x: F.length(value(x)) >= ASSIGN_CHARS)
    base = F.array_sort(F.concat(assign, places(text, "access"), places(text, "hex")))
    found = docs.withColumns({"base": base, "long_runs": places(text, "random")})
    apart = lambda x: ~F.exists("base", lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"]))
    added = F.filter("long_runs", lambda x: (randomness(x["value"], model) > LEAST_RATIO) & apart(x))
    return found.withColumn("added", added).drop("long_runs")


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(kinds, x["rank"]), x["start"], x["end"])), ",")


def find_secrets(docs: DataFrame, model: list[float]) -> DataFrame:
    """``doc_id``, ``base`` and ``added`` for each row of ``docs`` (doc_id, text): the secrets' spans and strings.

    Places count characters from 0, ends are exclusive. NULL and empty texts have no spans. Repeated rows
    are searched one by one. Other columns are ignored.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return with_spans(rows, model, F.col("text")).drop("text")


def redact(docs: DataFrame, model: list[float]) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by a mark; ``n_chars``, where there is one, is adjusted."""
    rows = docs.select(F.struct("*").alias("document"), F.coalesce("text", F.lit("")).alias("text"))
    text = F.col("text")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text"))

    def cut(done: Column, span: Column) -> Column:
        between = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        fresh = F.struct(span["end"].alias("at"), F.concat(done["text"], between, F.lit(MARK)).alias("text"))
        overlapping = F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["text"].alias("text"))
        return F.when(span["start"] >= done["at"], fresh).otherwise(overlapping)

    rest = lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))
    spans = F.array_sort(F.concat("base", "added"))
    found = with_spans(rows, model, text).withColumn("spans", spans)
    clean = F.when(F.size("spans") > 0, F.aggregate("spans", start, cut, rest)).otherwise(F.col("document.text"))
    found = found.withColumn("clean", clean)
    changed = {"text": F.col("clean")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.size("spans") > 0, F.length("clean")).otherwise(F.col("document.n_chars")).cast("long")
    return found.select(*(changed.get(name, F.col("document")[name]).alias(name) for name in docs.columns))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, and all spans."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = find_secrets(docs, train(training_samples(docs)))
    ranks = F.transform("base", lambda x: x["rank"])
    counts = [
        (F.size("base") - F.size(F.array_remove(ranks, i))).cast("long").alias(f"n_{kind}")
        for i, kind in enumerate(BASE_KINDS)
    ]
    spans = listed(F.array_sort(F.concat("base", "added"))).alias("spans")
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), spans)
