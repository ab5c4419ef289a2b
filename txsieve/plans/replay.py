"""Bulk replay of the log as 10-second micro-batches, with durable outputs.

The replay classifies every record with its batch id as a column, writes the valid and dead-letter outputs as
JSON messages, then derives each batch's one-minute partial totals from what was written. Running totals are
always recomputed from those stored partials, never incremented. A batch that is replayed replaces its own
messages and partials, and no others, so totals stay right after any number of replays.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txsieve.constants import BATCH_SECONDS
from txsieve.operators.metrics import tumbling_totals
from txsieve.operators.repair import judge_repaired
from txsieve.plans.classify import ClassifyOptions, classify
from txsieve.session import new_run_dir
from txsieve.sources.sinks import (
    DLQ,
    MESSAGES,
    PARTIALS,
    VALID,
    BatchTable,
    commit_batches,
    decode_messages,
    latest_runs,
    new_run,
    routed_messages,
)


@dataclass(frozen=True)
class ReplayPaths:
    root: str

    @property
    def messages(self) -> BatchTable:
        return BatchTable(f"{self.root}/messages", MESSAGES)

    @property
    def partials(self) -> BatchTable:
        return BatchTable(f"{self.root}/window_partials", PARTIALS)

    @property
    def commits(self) -> str:
        return f"{self.root}/batches"


def batch_range_filter(first_batch: int, last_batch: int, seconds: int = BATCH_SECONDS) -> Column:
    """Broker-time filter for the batches ``first_batch``..``last_batch``.

    The bounds are literals on the raw timestamp column, so Parquet row groups
    outside the range are skipped.
    """
    start, end = (F.timestamp_seconds(F.lit(batch * seconds)) for batch in (first_batch, last_batch + 1))
    return (F.col("timestamp") >= start) & (F.col("timestamp") < end)


def replay_log(
    log: DataFrame,
    out_root: str,
    opts: ClassifyOptions = ClassifyOptions(),
    batches: tuple[int, int] | None = None,
) -> ReplayPaths:
    """Classify the log and write routed outputs and window partials, which replace those of the same batches.

    With ``batches`` (first, last), only these are replayed, and one that has no records any more is emptied.
    """
    paths = ReplayPaths(out_root)
    if batches is None:
        store_batches(classify(log, opts), paths)
    else:
        log = log.filter(batch_range_filter(*batches, seconds=opts.batch_seconds))
        store_batches(classify(log, opts), paths, log.sparkSession.range(batches[0], batches[1] + 1).toDF("batch_id"))
    return paths


def store_batches(classified: DataFrame, paths: ReplayPaths, batches: DataFrame | None = None) -> None:
    """Write classified records and their partial totals in place of all that ``batches``, or their own, held."""
    spark, run = classified.sparkSession, new_run()
    paths.messages.write(routed_messages(classified), run)
    written = paths.messages.written(spark, run)
    paths.partials.write(tumbling_totals(written.withColumn("is_valid", F.col("output") == VALID)), run)
    commit_batches(written.select("batch_id").distinct() if batches is None else batches, paths.commits, run)


def read_messages(spark: SparkSession, paths: ReplayPaths) -> DataFrame:
    """The messages that stand: output, batch_id, kafka_partition, kafka_offset, value."""
    messages = paths.messages.read(latest_runs(spark, paths.commits))
    return messages.select("output", "batch_id", "kafka_partition", "kafka_offset", "value")


def read_classified(spark: SparkSession, paths: ReplayPaths) -> DataFrame:
    """The union of both outputs, parsed back into classified records (with ``batch_id``)."""
    return decode_messages(read_messages(spark, paths))


def reprocess_rejected(spark: SparkSession, paths: ReplayPaths) -> DataFrame:
    """Repair what the dead-letter output holds, judge it again, and move recovered records to the valid output.

    The others stay, under their new reason. Only batches in which a verdict changed are written again, and
    each as a whole, so a record is never in both outputs, and a second run adds nothing.
    """
    # Told apart by their output, as a verdict inside the message would first have to be parsed.
    messages = read_messages(spark, paths)
    accepted, rejected = (decode_messages(messages.where(F.col("output") == side)) for side in (VALID, DLQ))
    judged = judge_repaired(rejected, accepted)
    stored = f"{paths.root}/reprocessed/{new_run()}"
    judged.write.parquet(stored)
    judged = spark.read.parquet(stored)
    changed = judged.where("not (error_reason <=> first_reason)").select("batch_id").distinct()
    whole = accepted.unionByName(judged.drop("first_reason"))
    store_batches(whole.join(changed, "batch_id", "left_semi"), paths)
    return judged


def read_partials(spark: SparkSession, paths: ReplayPaths) -> DataFrame:
    return paths.partials.read(latest_runs(spark, paths.commits))


def replay_run(spark: SparkSession, log: DataFrame, job: str, opts: ClassifyOptions = ClassifyOptions()) -> ReplayPaths:
    """Replay the whole log into a fresh folder under the work root."""
    return replay_log(log, new_run_dir(spark, job), opts)
