"""The live job: judge every record of the input topic, publish it, and keep running totals.

Each micro-batch is classified row by row, duplicates are judged in Spark's keyed state (``copies``), and the
messages are published: accepted records to one topic, rejected ones to another. Where there is no broker,
stored tables stand in for the topics. What a batch writes lies under its own ``batch_id``, so a batch that
Spark repeats after a failure, also between two of its writes, replaces its own output.

Topics only grow. A record whose acceptance was taken back has a second message, its correction, which stands
in place of the first. Totals are derived from what each batch accepted and took back, and can be read while
the job runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txsieve.constants import CLASSIFIED_COLUMNS, CLASSIFIED_SCHEMA, TRIGGER_INTERVAL
from txsieve.functions.payload import to_json_value
from txsieve.operators.lateness import mark_late
from txsieve.operators.metrics import minute_of, window_running_totals
from txsieve.operators.report import audit_lines
from txsieve.operators.rules import transaction_rules, validate
from txsieve.plans.classify import decode_envelope, parse_payload, with_event_time
from txsieve.session import session_settings
from txsieve.sources.publish import kafka_writer_options
from txsieve.sources.sinks import JSON_OPTIONS
from txsieve.streaming.copies import with_stream_duplicates

VALID_TOPIC = "transactions_valid"
DLQ_TOPIC = "transactions_dlq"
LINEAGE = ["kafka_partition", "kafka_offset"]
MESSAGES = "kafka_partition int, kafka_offset long, correction boolean, value string, batch_id long, topic string"
PARTIALS = (
    "window_start timestamp, window_end timestamp, trx_count long, total_amount double, "
    "retracted_count long, retracted_amount double, batch_id long"
)

# State stays on local disk and is copied to the checkpoint, so it may outgrow the executors' memory.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # A micro-batch then saves what it changed, not the files of the whole store.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Looks up the few files of a micro-batch without a Spark job of its own.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
}
#: Least number of parts of the state. It can't be changed later, so a job started on few cores can still grow.
LEAST_STATE_PARTS = 8


@contextmanager
def state_settings(spark: SparkSession, streams: int = 1) -> Iterator[None]:
    """Settings for a stream with state that is started inside; the session's own are restored.

    Every part of the state is opened and saved in each micro-batch, however few records that has, so there
    is one part per core rather than as many as a shuffle of a whole table needs. ``streams`` that run side by
    side share the cores.
    """
    name = "spark.sql.shuffle.partitions"
    parts = min(int(spark.conf.get(name)), max(LEAST_STATE_PARTS, spark.sparkContext.defaultParallelism))
    with session_settings(spark, STATE_STORE | {name: str(-(-parts // streams))}):
        yield


@dataclass(frozen=True)
class StreamLayout:
    """Folders of one streaming job; the outputs belong to this checkpoint.

    A job that works in lanes has a checkpoint for each. What the lanes write lies side by side and is read as one.
    """

    root: str
    lane: int | None = None

    @property
    def part(self) -> str:
        """Where the lane's own files lie in each of the job's folders."""
        return "" if self.lane is None else f"/lane={self.lane}"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint{self.part}"

    @property
    def topics(self) -> str:
        return f"{self.root}/topics"

    @property
    def partials(self) -> str:
        return f"{self.root}/partials"


def classify_rows(log_batch: DataFrame) -> DataFrame:
    """Row-local part of the classification: parse, validate and lateness by broker time.

    ``append_time`` is kept where the log has it.
    """
    df = with_event_time(parse_payload(decode_envelope(log_batch, [c for c in log_batch.columns if c == "append_time"])))
    df = validate(df, transaction_rules())
    return mark_late(df, F.col("kafka_timestamp")).drop("is_late")


class MessageWriter:
    """``foreachBatch`` handler that publishes judged records and stores the batch's totals.

    With ``kafka_servers``, messages also go to the broker's topics, at least once each.
    """

    def __init__(self, layout: StreamLayout, kafka_servers: str | None = None):
        self.layout, self.kafka_servers = layout, kafka_servers

    def __call__(self, judged: DataFrame, batch_id: int) -> None:
        self.publish(judged, batch_id)
        self.store_totals(judged.sparkSession, batch_id)

    def publish(self, judged: DataFrame, batch_id: int) -> None:
        topic = F.when(F.col("is_valid"), F.lit(VALID_TOPIC)).otherwise(F.lit(DLQ_TOPIC))
        messages = judged.select(*LINEAGE, "correction", to_json_value(CLASSIFIED_COLUMNS).alias("value"), topic.alias("topic"))
        path = f"{self.layout.topics}{self.layout.part}/batch_id={batch_id}"
        messages.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("topic").parquet(path)
        if self.kafka_servers:
            options = kafka_writer_options(self.kafka_servers, VALID_TOPIC)
            del options["topic"]  # each message names its own
            self._written(judged.sparkSession, batch_id).select("topic", "value").write.format("kafka").options(**options).save()

    def store_totals(self, spark: SparkSession, batch_id: int) -> None:
        """Count and amount per event minute of what this batch accepted, less what it took back."""
        records = decode(self._written(spark, batch_id))
        totals = batch_totals(records.where("is_valid or correction"))
        totals.write.mode("overwrite").parquet(f"{self.layout.partials}{self.layout.part}/batch_id={batch_id}")

    def _written(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return read_topics(spark, self.layout, f"{self.layout.part}/batch_id={batch_id}")


def batch_totals(records: DataFrame) -> DataFrame:
    """Per event minute: records accepted less those taken back by a correction, and the latter on their own."""

    def total(value: Column, name: str) -> list[Column]:
        back = F.when(F.col("correction"), value).otherwise(F.lit(0))
        return [F.sum(value - 2 * back).alias(name), F.sum(back).alias(f"retracted_{name.split('_')[1]}")]

    start = minute_of("event_time")
    counts, amounts = total(F.lit(1).cast("long"), "trx_count"), total(F.col("amount"), "total_amount")
    totals = records.groupBy(start.alias("window_start")).agg(counts[0], amounts[0], counts[1], amounts[1])
    return totals.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 MINUTE")).alias("window_end"), *totals.columns[1:])


def read_topics(spark: SparkSession, layout: StreamLayout, part: str = "") -> DataFrame:
    """All messages published so far, with the ``batch_id`` and ``topic`` of each."""
    return spark.read.schema(MESSAGES).option("basePath", layout.topics).parquet(layout.topics + part)


def decode(messages: DataFrame) -> DataFrame:
    """The classified record in each message, with ``topic``, ``batch_id`` and ``correction``."""
    parsed = messages.select("topic", "batch_id", "correction", F.from_json("value", CLASSIFIED_SCHEMA, JSON_OPTIONS).alias("record"))
    return parsed.select("topic", *[f"record.{c}" for c in CLASSIFIED_COLUMNS], "batch_id", "correction")


def standing_records(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """``topic`` and the classified record of the message that stands for each record: its correction, if it has one."""
    messages = read_topics(spark, layout)
    corrected = messages.where("correction").select(*LINEAGE)
    standing = messages.where("not correction").join(corrected, LINEAGE, "left_anti").unionByName(messages.where("correction"))
    return decode(standing).drop("batch_id", "correction")


def final_records(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """The job's result: every record once, with the verdict that stands."""
    return standing_records(spark, layout).select(*CLASSIFIED_COLUMNS)


def audit_trail(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """An audit line for each message published so far."""
    return audit_lines(decode(read_topics(spark, layout)))


def read_partials(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    return spark.read.schema(PARTIALS).option("basePath", layout.partials).parquet(layout.partials)


def running_totals(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """Each minute's count and amount accumulated over micro-batches; what later batches took back is taken off then."""
    sums = [F.sum(c).alias(c) for c in ("trx_count", "total_amount")]
    return window_running_totals(read_partials(spark, layout).groupBy("window_start", "batch_id").agg(*sums))


def standing_totals(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """Per minute, totals of the records accepted so far, and of those whose acceptance was taken back."""
    sums = [F.sum(c).alias(c) for c in ("trx_count", "total_amount", "retracted_count", "retracted_amount")]
    return read_partials(spark, layout).groupBy("window_start", "window_end").agg(*sums)


def start_validation_stream(
    log_stream: DataFrame, layout: StreamLayout, trigger: dict | None = None, writer: MessageWriter | None = None, streams: int = 1
) -> StreamingQuery:
    """Start the job over a stream of log records, such as that of the input topic.

    Records arrive by ``append_time`` where the log has it, else by broker time. ``streams`` is the number of
    such jobs that run side by side.
    """
    arrival = "append_time" if "append_time" in log_stream.columns else "kafka_timestamp"
    judged = with_stream_duplicates(classify_rows(log_stream), arrival)
    with state_settings(log_stream.sparkSession, streams):
        query = judged.writeStream.outputMode("append").foreachBatch(writer or MessageWriter(layout))
        query = query.option("checkpointLocation", layout.checkpoint)
        return query.trigger(**(trigger or {"processingTime": TRIGGER_INTERVAL})).start()
