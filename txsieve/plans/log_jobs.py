"""Jobs over the transaction log, each a function of (spark, data_dir) returning a DataFrame.

``data_dir`` is the folder holding the log tables as Parquet. Jobs that write
(replay outputs, partials, commits) put them in a fresh folder under the
session's work root.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txsieve.constants import BATCH_SECONDS, CLASSIFIED_COLUMNS
from txsieve.functions.payload import batch_of, parse_event_time, to_json_value
from txsieve.operators import backlog, duplicates, lateness, log_health, lookalikes, metrics, rule_change, schema_versions, users
from txsieve.operators.report import audit_lines
from txsieve.operators.rules import transaction_rules, validate
from txsieve.plans.classify import (
    ClassifyOptions,
    classify,
    decode_envelope,
    parse_payload,
    route_dlq,
    route_valid,
    with_event_time,
)
from txsieve.plans.replay import read_classified, read_messages, read_partials, replay_log, replay_run, reprocess_rejected
from txsieve.session import new_run_dir
from txsieve.sources.archive import archive_records, archive_summary, read_archive
from txsieve.sources.tables import read_commits, read_log, read_relay_log


def _classified(spark: SparkSession, data_dir: str, opts: ClassifyOptions = ClassifyOptions()) -> DataFrame:
    return classify(read_log(spark, data_dir), opts)


# --- replay and routing -------------------------------------------------------


def classify_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log as 10-second micro-batches: classify, write both outputs and the
    per-batch window partials, and return every record as read back from the outputs."""
    paths = replay_run(spark, read_log(spark, data_dir), "classify_log")
    return read_classified(spark, paths).select(*CLASSIFIED_COLUMNS)


def batch_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written valid and dead-letter messages of a replay: side, batch, lineage and JSON value."""
    paths = replay_run(spark, read_log(spark, data_dir), "batch_sink")
    return read_messages(spark, paths)


def route_valid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted records of the classified log."""
    return route_valid(_classified(spark, data_dir)).select(*CLASSIFIED_COLUMNS)


def route_dlq_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records of the classified log, with reason and raw payload."""
    return route_dlq(_classified(spark, data_dir)).select(*CLASSIFIED_COLUMNS)


def log_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition, the input log against what a replay wrote to the valid and dead-letter outputs."""
    log = read_log(spark, data_dir)
    paths = replay_run(spark, log, "log_reconcile")
    return log_health.log_reconcile(log, read_messages(spark, paths))


def resume_from_commits(spark: SparkSession, data_dir: str, group: str = "tx-validator") -> DataFrame:
    """Resume from a consumer group's last committed offsets: classify the records from there on,
    write the outputs, then commit the new positions."""
    log = read_log(spark, data_dir)
    topic = "transactions"
    positions = log_health.latest_position(read_commits(spark, data_dir), group, topic)
    selected = log_health.select_from_positions(log.filter(F.col("topic") == topic), positions)
    root = new_run_dir(spark, "resume_from_commits")
    paths = replay_log(selected, root)
    out = read_classified(spark, paths)
    committed = out.groupBy("kafka_partition").agg((F.max("kafka_offset") + 1).alias("committed_offset"))
    committed.select(
        F.lit(group).alias("group_id"),
        F.lit(topic).alias("topic"),
        F.col("kafka_partition").alias("partition"),
        "committed_offset",
        F.current_timestamp().alias("commit_time"),
    ).write.mode("append").parquet(f"{root}/commits")
    return out.select(*CLASSIFIED_COLUMNS)


def dlq_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log, then repair its rejected records and move those that now pass to the valid output."""
    judged = reprocess_rejected(spark, replay_run(spark, read_log(spark, data_dir), "dlq_reprocess"))
    return judged.select(
        "kafka_partition", "kafka_offset", "user_id", "amount", "timestamp", "source", "event_time", "first_reason", "error_reason", "is_valid"
    )


def restart_backlog(
    spark: SparkSession,
    data_dir: str,
    stop_time: dt.datetime = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc),
    restart_time: dt.datetime = dt.datetime(2026, 3, 2, 13, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """How the live job would work off its backlog after a stop, and the good transactions it would find too late."""
    path = f"{new_run_dir(spark, 'restart_backlog')}/records"
    _classified(spark, data_dir).drop("raw_json").write.parquet(path)
    return backlog.restart_backlog(spark.read.parquet(path), backlog.Triggers(stop_time, restart_time))


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts under today's rules against those under the rules as documented.

    Every record is stored with both reasons; those whose verdict changes lie in a folder of their own.
    """
    path = f"{new_run_dir(spark, 'rule_change_impact')}/verdicts"
    parsed = with_event_time(parse_payload(decode_envelope(read_log(spark, data_dir))))
    changed = ~F.col("current_reason").eqNullSafe(F.col("documented_reason"))
    rule_change.both_verdicts(parsed).withColumn("changed", changed).write.partitionBy("changed").parquet(path)
    return rule_change.rule_change_impact(spark.read.parquet(path))


# --- classification variants -------------------------------------------------


def mark_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record: its batch, whether an earlier record of the batch shares user and time text, and the verdict."""
    c = classify(read_log(spark, data_dir), extra=("is_duplicate",))
    return c.select("kafka_partition", "kafka_offset", "batch_id", "is_duplicate", "error_reason", "is_valid")


def mark_duplicates_across_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification with the uniqueness rule applied over the whole log."""
    return _classified(spark, data_dir, ClassifyOptions(dedup_scope="log")).select(*CLASSIFIED_COLUMNS)


def mark_duplicates_valid_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification where only still-valid records take part in duplicate ranking."""
    return _classified(spark, data_dir, ClassifyOptions(rank_valid_only=True)).select(*CLASSIFIED_COLUMNS)


def mark_late_batch_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification with lateness judged against the end of each micro-batch."""
    return _classified(spark, data_dir, ClassifyOptions(clock="batch_end")).select(*CLASSIFIED_COLUMNS)


def mark_late_by_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification with lateness judged against the greatest event time of earlier batches.

    The log is parsed once; its judged fields and each batch's greatest event time are stored.
    """
    parsed = with_event_time(parse_payload(decode_envelope(read_log(spark, data_dir))))
    rows = validate(parsed.withColumn("batch_id", batch_of("kafka_timestamp", BATCH_SECONDS)), transaction_rules())
    path = f"{new_run_dir(spark, 'mark_late_by_watermark')}/rows"
    rows.drop("raw_json", "amount", "source").write.parquet(path)
    judged = duplicates.mark_duplicates(lateness.mark_late_by_watermark(spark.read.parquet(path)))
    return judged.select("kafka_partition", "kafka_offset", "batch_id", "watermark", "error_reason", "is_valid")


def rule_malformed_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification with a first rule naming payloads that are not JSON objects."""
    return _classified(spark, data_dir, ClassifyOptions(malformed_rule=True)).select(*CLASSIFIED_COLUMNS)


# --- projections -------------------------------------------------------------


def decode_envelope_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker records as text payloads with broker time, offset and partition."""
    return decode_envelope(read_log(spark, data_dir))


def parse_payload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payload parsed against the fixed schema, with lineage and raw text; no row dropped."""
    p = parse_payload(decode_envelope(read_log(spark, data_dir)))
    return p.select("user_id", "amount", "timestamp", "source", "kafka_timestamp", "kafka_offset", "kafka_partition", "raw_json")


def parse_event_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payload time text and its strictly parsed UTC instant."""
    p = parse_payload(decode_envelope(read_log(spark, data_dir)))
    return p.select("kafka_partition", "kafka_offset", "timestamp", parse_event_time("timestamp").alias("event_time"))


def encode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classified records serialised into one JSON value each."""
    c = _classified(spark, data_dir)
    return c.select("kafka_partition", "kafka_offset", to_json_value(CLASSIFIED_COLUMNS).alias("value"))


def audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-record audit line of each micro-batch, as shown to operators."""
    return audit_lines(_classified(spark, data_dir))


def log_scan(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` records of the log with key and value as text."""
    return log_health.log_scan(read_log(spark, data_dir), n)


# --- totals ------------------------------------------------------------------


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.batch_counts(_classified(spark, data_dir))


def tumbling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.tumbling_totals(_classified(spark, data_dir))


def minute_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.minute_totals(_classified(spark, data_dir))


def window_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each window's totals accumulated over batches, derived from the stored per-batch partials."""
    paths = replay_run(spark, read_log(spark, data_dir), "window_running_totals")
    return metrics.window_running_totals(read_partials(spark, paths))


def grand_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted amount per batch and over all batches so far."""
    return metrics.grand_running_total(metrics.tumbling_totals(_classified(spark, data_dir)))


def window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.window_report(metrics.minute_totals(_classified(spark, data_dir)))


def sliding_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.sliding_window_totals(_classified(spark, data_dir))


def source_hour_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.source_hour_rollup(_classified(spark, data_dir))


def reject_reason_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.reject_reason_hourly(_classified(spark, data_dir))


def user_accepted_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.user_accepted_totals(_classified(spark, data_dir))


def top_users_by_amount(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return metrics.top_users_by_amount(metrics.user_accepted_totals(_classified(spark, data_dir)), k)


def window_totals_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.window_totals_by_source(_classified(spark, data_dir))


def daily_verdict_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_verdict_summary(_classified(spark, data_dir))


def late_backlog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.late_backlog_report(_classified(spark, data_dir))


def distinct_users_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.distinct_users_per_hour(_classified(spark, data_dir))


def approx_distinct_users_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.approx_distinct_users_per_window(_classified(spark, data_dir))


def approx_amount_quantiles_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.approx_amount_quantiles_hourly(_classified(spark, data_dir))


# --- users -------------------------------------------------------------------


def user_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.user_running_totals(_classified(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 10) -> DataFrame:
    return users.user_sessions(_classified(spark, data_dir), gap_minutes)


def user_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.user_amount_outliers(_classified(spark, data_dir))


def user_channel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usual amounts per user and channel, stored as a table that scoring can read."""
    path = f"{new_run_dir(spark, 'user_channel_profile')}/profile"
    users.user_channel_profile(_classified(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def lookalike_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookalikes.lookalike_user_ids(_classified(spark, data_dir))


def amount_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.amount_anomaly_model(_classified(spark, data_dir))


def dlq_sample_by_reason(spark: SparkSession, data_dir: str, k: int = 20, seed: int = 0) -> DataFrame:
    return users.dlq_sample_by_reason(_classified(spark, data_dir), k, seed).select(*CLASSIFIED_COLUMNS)


# --- the log itself ----------------------------------------------------------


def topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw records of both topics by hour, and report what the archive holds."""
    path = f"{new_run_dir(spark, 'topic_archive')}/records"
    for records in (read_log(spark, data_dir), read_relay_log(spark, data_dir)):
        archive_records(records, path)
    return archive_summary(read_archive(spark, path))


def payload_schema_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stored registry of the payload schemas in the log, numbered by first appearance."""
    root = new_run_dir(spark, "payload_schema_versions")
    schema_versions.payload_schemas(decode_envelope(read_log(spark, data_dir))).write.parquet(f"{root}/schemas")
    schema_versions.schema_versions(spark.read.parquet(f"{root}/schemas")).write.parquet(f"{root}/registry")
    return spark.read.parquet(f"{root}/registry")


def log_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_health.log_counts(read_log(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_health.offset_gaps(read_log(spark, data_dir))


def out_of_order_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_health.out_of_order_timestamps(read_log(spark, data_dir))


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_health.partition_skew(read_log(spark, data_dir))


def heavy_hitter_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_health.heavy_hitters(read_log(spark, data_dir))


def retry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_health.retry_duplicates(read_log(spark, data_dir))


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_health.duplicate_clusters(parse_payload(decode_envelope(read_log(spark, data_dir))))


def unknown_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    p = parse_payload(decode_envelope(read_log(spark, data_dir)), with_malformed=True)
    return log_health.unknown_field_counts(p, ~F.col("malformed"))


def dlq_timestamp_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_health.dlq_timestamp_shapes(_classified(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_health.consumer_lag(read_log(spark, data_dir), read_commits(spark, data_dir))


def arrival_lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    p = parse_payload(decode_envelope(read_log(spark, data_dir)))
    return log_health.arrival_lag_stats(p.withColumn("event_time", parse_event_time("timestamp")))


# --- checking SQL (DuckDB dialect) over the same tables ----------------------

LOG_COUNTS_SQL = """
SELECT topic, partition, count(*) AS message_count,
       min("offset") AS first_offset, max("offset") + 1 AS end_offset
FROM tx_log GROUP BY topic, partition
"""

OFFSET_GAPS_SQL = """
SELECT partition, prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM (SELECT partition, "offset", lag("offset") OVER (PARTITION BY partition ORDER BY "offset") AS prev
      FROM tx_log)
WHERE "offset" - prev > 1
"""

OUT_OF_ORDER_TIMESTAMPS_SQL = """
SELECT partition, "offset", "timestamp",
       CAST((epoch_us(prev_max) - epoch_us("timestamp")) // 1000 AS BIGINT) AS behind_ms
FROM (SELECT partition, "offset", "timestamp",
             max("timestamp") OVER (PARTITION BY partition ORDER BY "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
      FROM tx_log)
WHERE "timestamp" < prev_max
"""

PARTITION_SKEW_SQL = """
WITH k AS (SELECT partition, key, count(*) AS n FROM tx_log GROUP BY partition, key),
p AS (SELECT partition, sum(n) AS records, coalesce(sum(n) FILTER (WHERE key IS NULL), 0) AS null_keys,
             count(key) AS distinct_keys
      FROM k GROUP BY partition),
t AS (SELECT partition, key, n, row_number() OVER (PARTITION BY partition ORDER BY n DESC, key ASC) AS rn
      FROM k WHERE key IS NOT NULL)
SELECT p.partition, CAST(p.records AS BIGINT) AS records, CAST(p.null_keys AS BIGINT) AS null_keys,
       p.distinct_keys, decode(t.key) AS top_key, t.n / p.records AS top_share
FROM p LEFT JOIN t ON p.partition = t.partition AND t.rn = 1
"""

RETRY_DUPLICATES_SQL = """
SELECT key, value, count(*) AS copies,
       arg_min(partition, ("timestamp", partition, "offset")) AS first_partition,
       arg_min("offset", ("timestamp", partition, "offset")) AS first_offset,
       CAST((epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) // 1000 AS BIGINT) AS spread_ms
FROM tx_log WHERE value IS NOT NULL
GROUP BY key, value HAVING count(*) >= 2
"""

CONSUMER_LAG_SQL = """
WITH c AS (SELECT *, row_number() OVER (PARTITION BY group_id, topic, partition
                                        ORDER BY commit_time DESC, committed_offset DESC) AS rn
           FROM offset_commits),
l AS (SELECT group_id, topic, partition, committed_offset, commit_time FROM c WHERE rn = 1),
b AS (SELECT topic, partition, min("offset") AS first_offset, max("offset") + 1 AS log_end
      FROM tx_log GROUP BY topic, partition)
SELECT l.group_id, l.topic, l.partition, l.committed_offset, l.commit_time, b.log_end,
       (SELECT count(*) FROM tx_log t
        WHERE t.topic = l.topic AND t.partition = l.partition AND t."offset" >= l.committed_offset) AS lag_records,
       CASE WHEN l.committed_offset > b.log_end THEN 'ahead'
            WHEN l.committed_offset < b.first_offset THEN 'behind_start' ELSE 'ok' END AS status
FROM l LEFT JOIN b ON l.topic = b.topic AND l.partition = b.partition
"""
