"""An archive of raw broker records by topic and hour, which outlasts the broker's own retention.

A record is known by its topic, partition and offset. A load adds only those that the archive lacks, so it can
be repeated, split up or resumed after a failure; the order of loads doesn't matter. Run one load at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txsieve.functions.payload import utc_text

PLACE = ["topic", "partition", "offset"]
#: Folders of the archive: the topic, and the UTC hour of a record's own time, such as 2026-03-02T09.
FOLDERS = ["of_topic", "of_hour"]
SCHEMA = (
    "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int, "
    "append_time timestamp, of_topic string, of_hour string"
)


def archive_records(records: DataFrame, path: str) -> None:
    """Add broker records to the archive at ``path``, each to its own hour, unless they are there already."""
    spark = records.sparkSession
    hour = F.translate(F.substring(utc_text("timestamp"), 1, 13), " ", "T")
    records = records.withColumns({"of_topic": F.col("topic"), "of_hour": hour})
    # Creates the archive's folder, so that it can be read.
    records.where("false").write.mode("append").partitionBy(*FOLDERS).parquet(path)
    first, last = records.agg(F.min("of_hour"), F.max("of_hour")).first()
    if first is None:
        return
    known = spark.read.schema(SCHEMA).parquet(path).where(F.col("of_hour").between(first, last)).select(*PLACE)
    new = records.join(known, PLACE, "left_anti").dropDuplicates(PLACE)
    # Files of a good size: small hours share a task, large ones are split.
    new.hint("rebalance", *FOLDERS).write.mode("append").partitionBy(*FOLDERS).parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All archived records as they were; ``append_time`` is NULL for topics without it."""
    return spark.read.schema(SCHEMA).parquet(path).drop(*FOLDERS)


def archive_summary(archived: DataFrame) -> DataFrame:
    """What the archive holds per topic, partition and hour."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600)
    return archived.groupBy("topic", "partition", hour.alias("hour_start")).agg(
        F.count("*").alias("records"),
        F.count_if(F.col("value").isNull()).alias("tombstones"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("value_bytes"),
    )
