"""URL filter: listed rules first, then a tree of path templates for each host.

Segments that vary too much under their parent become wildcards. A branch of the tree stands on its own
only where its share of bad pages differs from its parent's; other branches are merged into the parent.
Templates whose smoothed share of bad pages is too high are blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txsieve.sources.tables import table_path

#: Rule (host, then path) and what it says.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: More different segments than this under one parent make a wildcard.
MOST_BRANCHES = 50
#: Standard errors by which a branch must differ from its parent to stand on its own.
APART = 3.0
#: Pages at the overall rate that are added to each template's labelled pages.
PRIOR_PAGES = 10.0
MOST_BAD = 0.8

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*).*$"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Segments that name one page rather than a place: with a digit, or very long.
VARIABLE = r"[0-9]|.{40}"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both are empty where ``url`` is NULL or has no ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, ADDRESS, i), F.lit(""))
    return F.translate(part(1), CAPITALS, CAPITALS.lower()), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or NULL. A rule fits its host and all subdomains, and paths that begin with its own."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _segments(path: Column) -> Column:
    return F.transform(F.split(F.regexp_replace(path, "^/|/$", ""), "/"), lambda s: F.when(s.rlike(VARIABLE), "*").otherwise(s))


def template_verdicts(pages: DataFrame) -> DataFrame:
    """``host, shape, template, blocked`` for pages given as ``host, shape`` (segments) and ``bad`` (NULL: not labelled)."""
    labelled = F.count("bad").alias("seen"), F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("bad")
    shapes = pages.groupBy("host", "shape").agg(*labelled)

    # Under a parent with too many branches, the next segment is a wildcard.
    steps = shapes.select("host", "shape", F.posexplode("shape").alias("at", "segment"))
    steps = steps.withColumn("parent", F.array_join(F.slice("shape", 1, F.col("at")), "/"))
    crowded = steps.groupBy("host", "at", "parent").agg(F.approx_count_distinct("segment").alias("n")).where(F.col("n") > MOST_BRANCHES)
    wild = steps.join(crowded, ["host", "at", "parent"], "left_semi").groupBy("host", "shape").agg(F.collect_set("at").alias("wild"))
    general = F.transform("shape", lambda s, i: F.when(F.array_contains(F.coalesce("wild", F.array().cast("array<int>")), i), "*").otherwise(s))
    templates = shapes.join(wild, ["host", "shape"], "left").withColumn("template", general)

    # A node of the tree is a template of which only the first segments are kept.
    node = F.transform(
        F.sequence(F.lit(0), F.size("template")),
        lambda n: F.array_join(F.transform("template", lambda s, i: F.when(i < n, s).otherwise("*")), "/"),
    )
    paths = templates.select("host", "shape", "template", "seen", "bad", F.posexplode(node).alias("level", "node"))
    # Levels under which nothing is kept are the same node.
    counted = paths.dropDuplicates(["host", "shape", "node"]).groupBy("host", "node").agg(F.sum("seen").alias("seen"), F.sum("bad").alias("bad"))
    above = (
        paths.drop("seen", "bad")
        .join(counted, ["host", "node"])
        .groupBy("host", "shape", "template")
        .agg(F.array_sort(F.collect_list(F.struct("level", "seen", "bad"))).alias("nodes"))
    )

    def own_or_parent(parent: Column, child: Column) -> Column:
        rate = (parent["bad"] + 1) / (parent["seen"] + 2)
        error = F.sqrt(rate * (1 - rate) * child["seen"])
        return F.when(F.abs(child["bad"] - rate * child["seen"]) > error * APART, child).otherwise(parent)

    merged = F.aggregate(F.slice("nodes", 2, F.size("nodes")), F.get("nodes", F.lit(0)), own_or_parent)
    overall = shapes.agg((F.sum("bad") / F.greatest(F.sum("seen"), F.lit(1))).alias("overall"))
    share = (F.col("node.bad") + F.col("overall") * PRIOR_PAGES) / (F.col("node.seen") + PRIOR_PAGES)
    return (
        above.withColumn("node", merged)
        .join(F.broadcast(overall))  # one row
        .select("host", "shape", F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), (share > MOST_BAD).alias("blocked"))
    )


def filter_urls(pages: DataFrame, bad: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, template`` for each row of ``pages`` (page_id, url).

    ``bad`` labels pages (page_id, bad), once each; NULL and missing labels count as none. The longest rule
    that fits gives the verdict, else the page's template does. A page without a host has its own template,
    and is allowed unless such pages are mostly bad. Repeated rows are judged one by one. Other columns are
    ignored.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("shape", _segments(F.col("path")))
    verdicts = template_verdicts(rows.join(bad.select("page_id", "bad"), "page_id", "left"))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    said = F.coalesce(*(F.when(F.col("rule") == r, v) for r, v in rules.items()), F.when(F.col("blocked"), "block"), F.lit("allow"))
    return (
        rows.join(verdicts, ["host", "shape"], "left")
        .withColumn("rule", rule)
        .select("page_id", "host", "path", "rule", said.alias("verdict"), "template")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed. A page is bad when the document that its path names is labelled poor."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url")
    number = F.regexp_extract(host_and_path(F.col("url"))[1], r"([0-9]{1,18})[^0-9/]*/?$", 1)
    named = pages.select("page_id", number.try_cast("long").alias("doc_id")).where("doc_id is not null")
    labels = spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", (F.col("quality") == 0).alias("poor"))
    bad = named.join(labels, "doc_id").groupBy("page_id").agg(F.max("poor").alias("bad"))
    return filter_urls(pages, bad)
