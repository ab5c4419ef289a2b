"""Checks on the broker log itself: offsets, ordering, key skew, retries, schema drift, lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txsieve.constants import BATCH_SECONDS, PAYLOAD_FIELDS
from txsieve.functions.payload import batch_of, utf8_text
from txsieve.operators.running import numeric_block, previous_max

# Offsets per block in the ordered per-partition scans.
OFFSET_BLOCK = 1 << 16


def log_counts(log: DataFrame) -> DataFrame:
    """Message count and first and end offset per topic and partition (tombstones included)."""
    return log.groupBy("topic", "partition").agg(
        F.count("*").alias("message_count"),
        F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("end_offset"),
    )


def offset_gaps(log: DataFrame) -> DataFrame:
    """Holes in each partition's offset sequence, as inclusive ranges.

    The previous offset of every record comes from a blocked scan, so one busy
    partition is spread over many tasks.
    """
    prev = previous_max(
        log.select("partition", "offset"), ["partition"], numeric_block("offset", OFFSET_BLOCK), ["offset"], "offset", "_prev"
    )
    gaps = prev.filter(F.col("offset") - F.col("_prev") > 1)
    return gaps.select(
        "partition",
        (F.col("_prev") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("_prev") - 1).alias("missing"),
    )


def out_of_order_timestamps(log: DataFrame) -> DataFrame:
    """Records whose broker time is earlier than the greatest broker time of lower offsets in their partition."""
    prev = previous_max(
        log.select("partition", "offset", "timestamp"),
        ["partition"],
        numeric_block("offset", OFFSET_BLOCK),
        ["offset"],
        "timestamp",
        "_prev_max",
    )
    behind = prev.filter(F.col("timestamp") < F.col("_prev_max"))
    return behind.select(
        "partition",
        "offset",
        "timestamp",
        ((F.unix_micros("_prev_max") - F.unix_micros("timestamp")) / 1000).cast("long").alias("behind_ms"),
    )


def partition_skew(log: DataFrame) -> DataFrame:
    """Per partition: records, NULL keys, distinct keys, the heaviest key and its share."""
    per_key = log.groupBy("partition", "key").agg(F.count("*").alias("n"))
    heaviest = F.min(F.when(F.col("key").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("key").alias("k"))))
    agg = per_key.groupBy("partition").agg(
        F.sum("n").alias("records"),
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
        F.count("key").alias("distinct_keys"),
        heaviest.alias("_top"),
    )
    return agg.select(
        "partition",
        "records",
        "null_keys",
        "distinct_keys",
        utf8_text(F.col("_top.k")).alias("top_key"),
        (-F.col("_top.neg") / F.col("records")).alias("top_share"),
    )


def heavy_hitters(log: DataFrame, share: float = 0.0075, k: int = 200, tracked: int = 10000) -> DataFrame:
    """Message keys carrying at least ``share`` of keyed records, with estimated counts.

    A frequent-items sketch of ``tracked`` counters per task is merged into one
    (memory stays bounded whatever the number of keys); its count error is a
    small fraction of the keyed record count. ``k`` must be at least 1/``share``.
    """
    keyed = log.filter(F.col("key").isNotNull()).select(utf8_text("key").alias("key_text"))
    agg = keyed.agg(F.count("*").alias("n"), F.expr(f"approx_top_k(key_text, {k}, {tracked})").alias("top"))
    items = agg.select("n", F.explode("top").alias("t"))
    return items.filter(F.col("t.count") >= F.col("n") * share).select(
        F.col("t.item").alias("key_text"), F.col("t.count").cast("double").alias("est_count")
    )


def retry_duplicates(log: DataFrame) -> DataFrame:
    """Payloads delivered more than once byte for byte under the same key (NULL key is a group)."""
    first = F.min(F.struct("timestamp", "partition", "offset"))
    g = (
        log.filter(F.col("value").isNotNull())
        .groupBy("key", "value")
        .agg(F.count("*").alias("copies"), first.alias("_first"), F.max("timestamp").alias("_last"))
        .filter(F.col("copies") >= 2)
    )
    return g.select(
        "key",
        "value",
        "copies",
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
        ((F.unix_micros("_last") - F.unix_micros("_first.timestamp")) / 1000).cast("long").alias("spread_ms"),
    )


def duplicate_clusters(parsed: DataFrame) -> DataFrame:
    """Groups of records sharing user and time text, with the spread of amounts and arrivals.

    Most records are alone in their group, so a task's groups take memory for each record it reads. Records are
    dealt out evenly first, however many of them the log's files give to one task.
    """
    amount = F.when(F.isnan("amount"), F.lit(float("nan"))).otherwise(F.col("amount"))
    parts = int(parsed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        parsed.filter(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
        .select("user_id", "timestamp", "amount", "kafka_timestamp", "kafka_partition", "kafka_offset")
        .repartition(parts, "kafka_partition", "kafka_offset")
        .withColumn("_batch", batch_of("kafka_timestamp", BATCH_SECONDS))
        .groupBy("user_id", "timestamp")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct(amount).alias("distinct_amounts"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            F.min("kafka_timestamp").alias("first_arrival"),
            F.max("kafka_timestamp").alias("last_arrival"),
            F.count_distinct("_batch").alias("batches"),
        )
        .filter(F.col("records") >= 2)
    )


def unknown_field_counts(decoded: DataFrame, objects_only: F.Column) -> DataFrame:
    """Top-level payload field names outside the schema, with how many payloads hold them."""
    keys = F.map_keys(F.from_json("raw_json", "map<string,string>"))
    fields = decoded.filter(objects_only).select(
        "kafka_timestamp", F.explode(F.array_distinct(keys)).alias("field_name")
    )
    return (
        fields.filter(~F.col("field_name").isin(PAYLOAD_FIELDS))
        .groupBy("field_name")
        .agg(F.count("*").alias("records"), F.min("kafka_timestamp").alias("first_seen"))
    )


def timestamp_shape(c: str) -> F.Column:
    """Digits become 9 and ASCII letters other than T and Z (either case) become a."""
    return F.regexp_replace(F.regexp_replace(F.col(c), "[0-9]", "9"), "[A-SU-Ya-su-y]", "a")


def dlq_timestamp_shapes(classified: DataFrame) -> DataFrame:
    """Unparseable time texts grouped by shape, with the smallest example of each."""
    bad = classified.filter(F.col("error_reason") == "INVALID_TIMESTAMP_FORMAT")
    return bad.groupBy(timestamp_shape("timestamp").alias("shape")).agg(
        F.count("*").alias("records"), F.min("timestamp").alias("example")
    )


def latest_commits(commits: DataFrame) -> DataFrame:
    """Latest commit per (group, topic, partition): greatest commit time, ties by greatest offset."""
    latest = F.max(F.struct("commit_time", "committed_offset"))
    return commits.groupBy("group_id", "topic", "partition").agg(latest.alias("_c")).select(
        "group_id", "topic", "partition", F.col("_c.committed_offset").alias("committed_offset"),
        F.col("_c.commit_time").alias("commit_time"),
    )


def consumer_lag(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Per group and partition: latest commit, log end, records not yet consumed and a status."""
    latest = latest_commits(commits)
    bounds = log_counts(log).select("topic", "partition", "first_offset", "end_offset")
    behind = (
        log.select("topic", "partition", "offset")
        .join(latest.select("group_id", "topic", "partition", "committed_offset"), ["topic", "partition"])
        .filter(F.col("offset") >= F.col("committed_offset"))
        .groupBy("group_id", "topic", "partition")
        .agg(F.count("*").alias("lag_records"))
    )
    out = latest.join(bounds, ["topic", "partition"], "left").join(behind, ["group_id", "topic", "partition"], "left")
    status = (
        F.when(F.col("committed_offset") > F.col("end_offset"), "ahead")
        .when(F.col("committed_offset") < F.col("first_offset"), "behind_start")
        .otherwise("ok")
    )
    return out.select(
        "group_id",
        "topic",
        "partition",
        "committed_offset",
        "commit_time",
        F.col("end_offset").alias("log_end"),
        F.coalesce("lag_records", F.lit(0)).cast("long").alias("lag_records"),
        status.alias("status"),
    )


def arrival_lag_stats(timed: DataFrame) -> DataFrame:
    """Per broker minute, how far parsed event times trail arrival (negative for future events)."""
    lag = (F.unix_micros("kafka_timestamp") - F.unix_micros("event_time")) / F.lit(1e6)
    return (
        timed.filter(F.col("event_time").isNotNull())
        .withColumn("_lag", lag)
        .groupBy(F.timestamp_seconds(F.floor(F.unix_seconds("kafka_timestamp") / 60) * 60).alias("minute_start"))
        .agg(
            F.count("*").alias("n"),
            F.min("_lag").alias("min_lag_s"),
            F.max("_lag").alias("max_lag_s"),
            F.avg("_lag").alias("avg_lag_s"),
            F.count_if(F.col("_lag") < 0).alias("future_count"),
        )
    )


def log_reconcile(log: DataFrame, routed: DataFrame) -> DataFrame:
    """Per partition: input records against records routed to the valid and dead-letter outputs."""
    inputs = log.groupBy(F.col("partition").cast("int").alias("partition")).agg(
        F.count("*").alias("input_count"),
        F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("end_offset"),
    )
    outs = routed.groupBy(F.col("kafka_partition").alias("partition")).agg(
        F.count_if(F.col("output") == "valid").alias("valid_count"),
        F.count_if(F.col("output") == "dlq").alias("dlq_count"),
    )
    j = inputs.join(outs, "partition", "left").fillna(0, ["valid_count", "dlq_count"])
    return j.select(
        "partition",
        "input_count",
        "valid_count",
        "dlq_count",
        "first_offset",
        "end_offset",
        (F.col("input_count") == F.col("valid_count") + F.col("dlq_count")).alias("balanced"),
    )


def log_scan(log: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` records by broker time, partition and offset, with key and value as text."""
    first = log.orderBy("timestamp", "partition", "offset").limit(n)
    return first.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        utf8_text("key").alias("key_text"),
        utf8_text("value").alias("value_text"),
    )


def latest_position(commits: DataFrame, group: str, topic: str) -> DataFrame:
    """The group's resume position per partition of ``topic``."""
    return latest_commits(commits.filter((F.col("group_id") == group) & (F.col("topic") == topic))).select(
        "partition", F.col("committed_offset").alias("start_offset")
    )


def select_from_positions(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or after each partition's resume position; partitions without one start at the beginning.

    A position before the first retained offset starts at the first record and
    one past the end selects nothing, so lost offsets never fail the read.
    """
    joined = log.join(positions, "partition", "left")
    keep = F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset"))
    return joined.filter(keep).drop("start_offset")

