"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txsieve.session import new_run_dir


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is linked with, for the pairs (a, b) of ``links``.

    Alternates two steps until the links stay the same, about log(n) times: each node's larger
    neighbours move to its least neighbour, then its smaller ones do. A node's neighbours are never
    gathered; only their minimum is, which tasks pre-aggregate. Each step's links are stored in the
    shared folder, so that a lost executor costs no earlier step. Loops (a, a) are dropped.
    """
    spark, folder = links.sparkSession, new_run_dir(links.sparkSession, "components")
    step, before = 0, None
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    while True:
        links.write.parquet(f"{folder}/{step}")
        links = spark.read.parquet(f"{folder}/{step}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before, step = now, step + 1
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = moved.union(least).distinct()
