"""A stored ledger that holds each accepted transaction once, whichever way and however often it came in.

Accepted records become postings, each known by where it was read: a place in the log or a line of an upload.
Postings and the ledger rows made from them are kept by day of event time. A load touches only the days that
it has postings for, and replaces them in both tables at once. Since a posting that is loaded again is the
same posting, loads can be repeated, split up or put in any order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txsieve.operators.landed import classify_lines
from txsieve.operators.metrics import accepted
from txsieve.plans.classify import classify
from txsieve.session import new_run_dir
from txsieve.sources.sinks import BatchTable, commit_batches, latest_runs, new_run
from txsieve.sources.tables import read_landed, read_log

KEY = ["user_id", "timestamp"]
# In the order in which postings of one transaction are preferred: the earliest arrival, the log before
# uploads, then the smaller place.
PLACE = ["arrived_at", "uploaded", "partition", "offset", "file_path", "line_no"]
POSTINGS = (
    "user_id string, timestamp string, event_time timestamp, amount double, source string, arrived_at timestamp, "
    "uploaded boolean, partition int, offset long, file_path string, line_no int, batch_id long, run long"
)
LEDGER = (
    "user_id string, timestamp string, event_time timestamp, amount double, source string, origin string, "
    "arrived_at timestamp, log_records long, upload_records long, batch_id long, run long"
)


@dataclass(frozen=True)
class Ledger:
    """The tables under ``root``; a batch is a day of event time."""

    root: str

    @property
    def postings(self) -> BatchTable:
        return BatchTable(f"{self.root}/postings", POSTINGS)

    @property
    def transactions(self) -> BatchTable:
        return BatchTable(f"{self.root}/transactions", LEDGER)

    @property
    def commits(self) -> str:
        return f"{self.root}/days"


def log_postings(classified: DataFrame) -> DataFrame:
    """Postings of the accepted records of a classified log."""
    places = {"arrived_at": "kafka_timestamp", "partition": "kafka_partition", "offset": "kafka_offset"}
    return _postings(accepted(classified).withColumnsRenamed({old: new for new, old in places.items()}), uploaded=False)


def upload_postings(lines: DataFrame) -> DataFrame:
    """Postings of the accepted lines of classified uploads."""
    return _postings(accepted(lines).withColumnRenamed("file_mtime", "arrived_at"), uploaded=True)


def _postings(records: DataFrame, uploaded: bool) -> DataFrame:
    nothing = {"partition": "int", "offset": "long"} if uploaded else {"file_path": "string", "line_no": "int"}
    rows = records.withColumns({name: F.lit(None).cast(kind) for name, kind in nothing.items()})
    day = F.floor(F.unix_seconds("event_time") / 86400).alias("batch_id")
    return rows.select(*KEY, "event_time", "amount", "source", F.lit(uploaded).alias("uploaded"), *[c for c in PLACE if c != "uploaded"], day)


def transactions(postings: DataFrame) -> DataFrame:
    """One row for each user and time text: what the first posting says, and how many each input has."""
    first = F.min(F.struct(*PLACE, "event_time", "amount", "source")).alias("first")
    counts = [F.count_if(~F.col("uploaded")).alias("log_records"), F.count_if(F.col("uploaded")).alias("upload_records")]
    origin = F.when(F.col("first.uploaded"), "upload").otherwise("log").alias("origin")
    found = postings.groupBy(*KEY, "batch_id").agg(first, *counts)
    return found.select(
        *KEY, "first.event_time", "first.amount", "first.source", origin, "first.arrived_at", "log_records", "upload_records", "batch_id"
    )


def load(postings: DataFrame, ledger: Ledger) -> None:
    """Merge ``postings`` into the stored ledger; those that it has already change nothing."""
    spark, run = postings.sparkSession, new_run()
    loaded = f"{ledger.root}/loads/{run}"
    postings.write.parquet(loaded)  # read twice below
    postings = spark.read.parquet(loaded)
    days = postings.select("batch_id").distinct()
    spark.createDataFrame([], "batch_id long, run long").write.mode("append").parquet(ledger.commits)
    empty = spark.createDataFrame([], POSTINGS)
    empty.drop("run").write.mode("append").parquet(f"{ledger.postings.root}/rows/run=0")
    stored = ledger.postings.read(latest_runs(spark, ledger.commits).join(days, "batch_id"))
    ledger.postings.write(stored.unionByName(postings).dropDuplicates(PLACE), run)
    ledger.transactions.write(transactions(ledger.postings.written(spark, run)), run)
    commit_batches(days, ledger.commits, run)


def read_ledger(spark: SparkSession, ledger: Ledger) -> DataFrame:
    """The ledger as of the last load."""
    return ledger.transactions.read(latest_runs(spark, ledger.commits)).drop("batch_id")


def transaction_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accepted transactions of the log and of uploaded files, merged into one stored ledger."""
    ledger = Ledger(new_run_dir(spark, "transaction_ledger"))
    load(log_postings(classify(read_log(spark, data_dir))), ledger)
    load(upload_postings(classify_lines(read_landed(spark, data_dir))), ledger)
    return read_ledger(spark, ledger)
