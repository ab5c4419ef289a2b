"""Exact duplicates by a streaming aggregation whose state stays on disk and never expires.

Arriving rows are reduced to a digest, their document id and a content locator (file and row number).
A stream folds them into keyed state held by RocksDB, one entry for each different text ever seen.
Entries met by more than one row are hits: the full bytes of their texts are compared before the rows
count as copies. Only DataFrame functions run on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txsieve.session import new_run_dir
from txsieve.sources.tables import table_path

#: State lives in RocksDB, whose files take no more room than what is in them.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

ARRIVAL = "digest string, size long, doc_id long, file string, row long"
KEY = ["digest", "size"]
LOCATOR = ["file", "row"]


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def located(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as ``document``, with the ``file`` and ``row`` number that each was read from.

    A frame whose rows aren't rows of files is stored in the shared folder first.
    """
    try:
        origin = docs.metadataColumn("_metadata")
        return docs.select(F.struct("*").alias("document"), origin.file_path.alias("file"), origin.row_index.alias("row"))
    except AnalysisException:
        path = f"{new_run_dir(docs.sparkSession, 'texts')}/table"
        docs.write.parquet(path)
        return located(docs.sparkSession.read.schema(docs.schema).parquet(path))


def fold(spark: SparkSession, arrivals: str, state: str) -> DataFrame:
    """Fold the files of ``arrivals`` that are new to ``state`` into it, and return all its entries.

    An entry has ``digest``, ``size``, ``keeper`` (doc_id, file, row of the largest ``doc_id``) and
    ``group_size``.
    """
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        (
            spark.readStream.schema(ARRIVAL)
            .parquet(arrivals)
            .groupBy(*KEY)
            .agg(F.max(F.struct("doc_id", *LOCATOR)).alias("keeper"), F.count("*").alias("group_size"))
            .writeStream.format("noop")
            .outputMode("update")
            .option("checkpointLocation", state)
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )
    finally:
        for name, value in before.items():
            spark.conf.set(name, value) if value is not None else spark.conf.unset(name)
    entries = spark.read.format("statestore").load(state)
    keeper, count = (F.col("value")[name] for name in entries.schema["value"].dataType.names)
    return entries.select(
        "key.*", F.struct(*(keeper[i].alias(i) for i in ("doc_id", *LOCATOR))).alias("keeper"), count.alias("group_size")
    )


def _marked(rows: DataFrame, digest: Callable[[Column], Column], state: str | None) -> DataFrame:
    """The columns of ``ARRIVAL`` with ``keeper`` and ``group_size``, for each of the located ``rows``."""
    spark = rows.sparkSession
    text = F.coalesce("document.text", F.lit(""))
    rows = rows.select(text.alias("text"), F.col("document.doc_id").cast("long").alias("doc_id"), *LOCATOR)
    new = rows
    if state:
        spark.createDataFrame([], ARRIVAL).write.mode("append").parquet(f"{state}/arrivals")
        seen = spark.read.schema(ARRIVAL).parquet(f"{state}/arrivals").select("file").distinct()
        new = rows.join(seen, "file", "left_anti")
    state = state or new_run_dir(spark, "copies")
    new.select(
        digest(F.col("text")).alias("digest"), F.octet_length("text").cast("long").alias("size"), "doc_id", *LOCATOR
    ).write.mode("append").parquet(f"{state}/arrivals")
    entries = fold(spark, f"{state}/arrivals", f"{state}/entries")
    marked = spark.read.schema(ARRIVAL).parquet(f"{state}/arrivals").join(entries, KEY)

    hits = marked.where("group_size > 1").select(*KEY, *LOCATOR)
    copies = rows.join(hits, LOCATOR)
    unequal = copies.groupBy(*KEY).agg(F.min("text").alias("least"), F.max("text").alias("most")).where("least <> most")
    if unequal.isEmpty():
        return marked
    # Different texts share a digest and a size: their rows are grouped by the texts themselves.
    apart = copies.join(unequal.select(*KEY), KEY)
    groups = apart.groupBy(*KEY, "text").agg(
        F.max(F.struct("doc_id", *LOCATOR)).alias("keeper"), F.count("*").alias("group_size")
    )
    regrouped = apart.join(groups, [*KEY, "text"]).drop("text")
    return marked.join(regrouped.select(*LOCATOR), LOCATOR, "left_anti").unionByName(regrouped)


def _stays() -> Column:
    return (F.col("file") == F.col("keeper.file")) & (F.col("row") == F.col("keeper.row"))


def mark_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256, state: str | None = None) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): ``doc_id, keep_id, group_size, kept, digest``.

    Texts are equal when their bytes are; NULL counts as empty. Of equal texts the row with the largest
    ``doc_id`` stays, and of rows that repeat this id, the last by file and row number. A row without
    ``doc_id`` stays only where no equal text has one. Other columns are ignored. ``state`` names a shared
    folder from which to go on when ``docs``, a table read from files, has gained files since the last
    call; only these are then folded in. Without it the state begins anew.
    """
    marked = _marked(located(docs), digest, state)
    return marked.select("doc_id", F.col("keeper.doc_id").alias("keep_id"), "group_size", _stays().alias("kept"), "digest")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`mark_copies` keeps, with all their columns."""
    rows = located(docs)
    dropped = _marked(rows, sha256, None).where(~_stays()).select(*LOCATOR)
    return rows.join(dropped, LOCATOR, "left_anti").select("document.*")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which row stays of the equal texts that each document belongs to."""
    return mark_copies(spark.read.parquet(table_path(data_dir, "documents"))).withColumnRenamed("digest", "text_sha256")
