"""Importance resampling of documents towards a target distribution, by hashed n-grams.

The n-grams of a corpus and of a target are counted in a fixed number of buckets. A bucket's gain tells how
much more often the target has its n-grams, and a document's weight is the mean gain of its own. Noise from
a digest of the id makes the draw random but repeatable: the highest sums of weight and noise are a draw
without replacement.

In each batch of texts, every different n-gram is entered once in an open-addressed table of NumPy arrays.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txsieve.llm.words import texts, together, utf8
from txsieve.session import new_run_dir
from txsieve.sources.tables import table_path

BUCKETS = 10_000
#: Texts whose n-grams share a table have up to about so many bytes; each takes about forty times its size.
TABLE_BYTES = 2 << 20
#: Gains and scores are whole thousandths.
SCALE = 1000
SHARE_PERCENT = 25
LEAST_WORDS = 20
SEED = 7

#: Letters and digits, A-Z in lower case; all other ASCII characters part words.
WORD_BYTES = bytes(ord(chr(i).lower()) if chr(i).isalnum() or i > 127 else 32 for i in range(128)) + bytes(range(128, 256))
WEIGHTS = "doc_id long, n_words long, n_features long, weight long"


class Grams:
    """All runs of one and two words in ``texts``, repeats counted, and the table of the different ones.

    ``slot`` is each occurrence's place in the table, and ``text`` the number of its text. For each place,
    ``bucket`` and ``count`` hold the n-gram's bucket and how often it occurs.
    """

    def __init__(self, texts: list[bytes], buckets: int = BUCKETS):
        spaced = [b" ".join(x.translate(WORD_BYTES).split()) for x in texts]
        self.data = b"\n".join([*spaced, b"\0" * 8])
        data = np.frombuffer(self.data, np.uint8)[:-8]
        ends = np.flatnonzero(data <= 32)
        starts = np.concatenate(([0], ends[:-1] + 1)) if len(ends) else ends
        text = np.cumsum(np.concatenate(([0], data[ends[:-1]] == 10))) if len(ends) else ends
        word = ends > starts
        starts, ends, text = starts[word], ends[word], text[word]
        self.words = np.bincount(text, minlength=len(texts))
        pair = np.flatnonzero(text[1:] == text[:-1])
        self.start = np.concatenate((starts, starts[pair]))
        self.size = np.concatenate((ends, ends[pair + 1])) - self.start
        self.text = np.concatenate((text, text[pair]))
        pieces = [self.data[i:j] for i, j in zip(self.start.tolist(), (self.start + self.size).tolist())]
        self.hash = np.fromiter(map(xxhash.xxh64_intdigest, pieces), np.uint64, len(self.start))
        self._intern()
        used = np.flatnonzero(self.count)
        self.bucket = np.zeros(len(self.count), np.int64)
        self.bucket[used] = [zlib.crc32(pieces[i]) % buckets for i in self.holder[used].tolist()]

    def _intern(self) -> None:
        """Give each occurrence the slot of its n-gram: from the hash's own place on, the first one free or the same."""
        slots = 1 << max(2 * len(self.start), 1).bit_length()
        self.holder = np.full(slots, -1)
        self.slot = (self.hash & np.uint64(slots - 1)).astype(np.int64)
        looking = np.arange(len(self.start))
        while len(looking):
            at = self.slot[looking]
            free = self.holder[at] < 0
            self.holder[at[free]] = looking[free]  # one of those that want a slot gets it
            looking = looking[~self._same(looking, self.holder[at])]
            self.slot[looking] = (self.slot[looking] + 1) % slots
        self.count = np.bincount(self.slot, minlength=slots)

    def _same(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Whether pairs of occurrences have the same bytes, compared eight at a time."""
        same = (self.hash[one] == self.hash[two]) & (self.size[one] == self.size[two])
        eight = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        left, done = np.flatnonzero(same & (one != two)), 0
        while len(left):
            rest = self.size[one[left]] - done
            apart = eight[self.start[one[left]] + done] ^ eight[self.start[two[left]] + done]
            apart <<= (8 * np.maximum(8 - rest, 0)).astype(np.uint64)  # what lies behind the end doesn't count
            same[left[apart != 0]] = False
            left, done = left[(apart == 0) & (rest > 8)], done + 8
        return same


def _count(buckets: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(buckets, np.int64)
    for batch in together(batches, most=TABLE_BYTES):
        grams = Grams(batch.column("text").to_pylist(), buckets)
        np.add.at(total, grams.bucket, grams.count)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """How many n-grams of all ``docs`` (text) fall into each bucket."""
    parts = docs.select(utf8("text").alias("text")).mapInArrow(partial(_count, buckets), "bucket long, n long")
    counts = [0] * buckets
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():  # one row a bucket
        counts[bucket] = n
    return counts


def bucket_gains(source: list[int], target: list[int]) -> list[int]:
    """Log ratio of each bucket's share in the target and in the source, smoothed by one n-gram a bucket."""
    all_source, all_target = sum(source) + len(source), sum(target) + len(target)
    return [math.floor(SCALE * math.log((t + 1) * all_source / ((s + 1) * all_target))) for s, t in zip(source, target)]


def _weigh(gains: list[int], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    gain = np.array(gains, np.int64)
    for batch in together(batches, most=TABLE_BYTES):
        grams = Grams(batch.column("text").to_pylist(), len(gains))
        features, total = np.bincount(grams.text, minlength=batch.num_rows), np.zeros(batch.num_rows, np.int64)
        np.add.at(total, grams.text, gain[grams.bucket][grams.slot])
        columns = [batch.column("doc_id"), *map(pa.array, (grams.words, features, total // np.maximum(features, 1)))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])


def resample(
    docs: DataFrame, target: DataFrame, percent: int = SHARE_PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for each row of ``docs`` (doc_id, text).

    Of the documents with ``least_words`` or more, ``percent`` in a hundred are drawn, most likely those that
    are like the texts of ``target`` (text). ``rank`` numbers them from the highest score on, ties by smaller
    ``doc_id``; it is NULL for all others. Texts that are NULL or have no words have no n-grams and weigh 0.
    Repeated rows are drawn one by one; rows without ``doc_id`` share one noise. Other columns are ignored.
    """
    folder = new_run_dir(docs.sparkSession, "resampled")
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    weighed = texts(docs).mapInArrow(partial(_weigh, gains), WEIGHTS)
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("doc_id").cast("string")), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(2**32)
    noise = F.floor(-float(SCALE) * F.log(-F.log(share))).cast("long")
    weighed.write.parquet(f"{folder}/weighed")  # sorting reads its input twice
    weighed = docs.sparkSession.read.parquet(f"{folder}/weighed")
    scored = weighed.withColumn("score", F.col("weight") + noise).withColumn("enters", F.col("n_words") >= least_words)

    # Stored in order over all tasks, so that a row's rank is its place in its own part and the size of those before.
    order = [F.col("enters").desc(), F.col("score").desc(), F.col("doc_id").asc()]
    scored.orderBy(*order).withColumn("place", F.monotonically_increasing_id()).write.parquet(f"{folder}/ranked")
    ranked = docs.sparkSession.read.parquet(f"{folder}/ranked").withColumn("part", F.shiftright("place", 33))
    sizes = sorted(tuple(r) for r in ranked.groupBy("part").agg(F.count("*"), F.count_if("enters")).collect())  # one row a task
    before = {part: sum(n for _, n, _ in sizes[:i]) for i, (part, *_) in enumerate(sizes)}
    drawn = percent * sum(n for *_, n in sizes) // 100
    starts = docs.sparkSession.createDataFrame([*before.items()], "part long, before long")
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    ranked = ranked.join(F.broadcast(starts), "part").withColumn("rank", rank)
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("enters") & (F.col("rank") <= drawn), F.col("rank")).alias("rank"))


def benchmark_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of all documents, drawn towards the texts of the benchmark."""
    return resample(*(spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "benchmark")))
