"""Readers for the bounded tables the jobs consume.

Each table is one Parquet dataset under a data folder; readers only name the
columns they need later, so Catalyst prunes the scan to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_TABLE = "tx_log"
RELAY_TABLE = "relay_log"
LANDED_TABLE = "landed_lines"
DRAFTS_TABLE = "tx_drafts"
COMMITS_TABLE = "offset_commits"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker records of the input topic: key, value, topic, partition, offset, timestamp, timestampType."""
    return read_table(spark, data_dir, LOG_TABLE)


def read_relay_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker records of the relayed topic: as the input topic's, with the ``append_time`` of each."""
    return read_table(spark, data_dir, RELAY_TABLE)


def read_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of uploaded JSON-lines files: file_path, file_mtime, line_no, line."""
    return read_table(spark, data_dir, LANDED_TABLE)


def read_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structured drafts built by producers: draft_id, user_id, amount, timestamp, source, created_at."""
    return read_table(spark, data_dir, DRAFTS_TABLE)


def read_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumer-group offset commits: group_id, topic, partition, committed_offset, commit_time, ..."""
    return read_table(spark, data_dir, COMMITS_TABLE)
