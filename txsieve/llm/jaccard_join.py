"""Jaccard join of documents on word shingles, filtered under several global token orders.

Two sets whose Jaccard similarity reaches a threshold must share a token among the first few of each,
whatever order all tokens are put in. Here rare tokens come first under every order, so that passages which
many documents quote seldom bring them together. Only sets that pass under every order are compared in full.

1. Each set's tokens of one part of all hashes are stored; equal sets become one node.
2. A node with more tokens of its own, that no other has, than the threshold allows for has no links.
3. The other nodes' full sets are stored, and from the number of sets that hold each token, their first
   tokens under each order.
4. For each first token, one node is the hub, with which all others that have it are compared. Most links
   are found so, and copies of one text are joined up without comparing each with each.
5. Only first tokens of nodes that are still apart can hide more links. Such nodes fall into groups that
   share first tokens; large groups are split into blocks, and blocks are compared pairwise.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txsieve.llm.components import components
from txsieve.llm.words import texts, together
from txsieve.session import new_run_dir
from txsieve.sources.tables import table_path

SHINGLE_WORDS = 3
PERCENT = 90

#: Whether a document can have links is told from its tokens in a part of all hashes. The part's percentage is so
#: much above the share of own tokens that links allow for, so that few documents without links pass.
PART_MARGIN = 10
#: Odd multipliers, one for each order of tokens.
ORDERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
#: Bytes of sets that one side of a comparison may hold in a task.
GROUP_BYTES = 8 << 20
#: Nodes that one task compares with a hub, before the hub is copied for another.
HUB_NODES = 2000

FIRSTS = [f"first{i}" for i in range(len(ORDERS))]
SETS = "doc_id long, n_shingles long, node binary, part array<long>"
FULL_SETS = "key long, node binary, size long, tokens array<long>"
FIRST_TOKENS = "key long, " + ", ".join(f"{first} array<long>" for first in FIRSTS)


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted 64-bit tokens of the distinct shingles of ``text``, A-Z in lower case."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    n = len(words) - size + 1
    mixed = np.full(n, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ codes[i : i + n]) * np.uint64(0x9FB21C651E98DF25)
        mixed ^= mixed >> np.uint64(32)
    mixed.sort()
    return mixed[np.r_[True, mixed[1:] != mixed[:-1]]]


def _arrays(values: list[np.ndarray]) -> pa.Array:
    return pa.array([x.view(np.int64) for x in values], pa.list_(pa.int64()))


def _nodes(sets: list[np.ndarray]) -> pa.Array:
    return pa.array([xxhash.xxh3_128_digest(x) if len(x) else None for x in sets], pa.binary())


def _sets(size: int, percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    end = np.uint64(2**64 * min(100 - percent + PART_MARGIN, 100) // 100 - 1)
    for batch in together(batches):
        sets = [shingle_set(x.as_py(), size) for x in batch.column("text")]
        part = _arrays([x[: np.searchsorted(x, end)] for x in sets])
        columns = [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()), _nodes(sets), part]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "node", "part"])


def _full_sets(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys = count(TaskContext.get().partitionId() << 40)
    for batch in together(batches):
        sets = [x for x in (shingle_set(x.as_py(), size) for x in batch.column("text")) if len(x)]
        columns = [pa.array([next(keys) for _ in sets], pa.int64()), _nodes(sets), pa.array(map(len, sets), pa.int64()), _arrays(sets)]
        yield pa.RecordBatch.from_arrays(columns, ["key", "node", "size", "tokens"])


def first_tokens(tokens: np.ndarray, rarity: np.ndarray, size: int, percent: int) -> list[np.ndarray]:
    """For each order, those ``tokens`` of a set one of which any set as similar must share.

    ``tokens`` are those of the set's ``size`` that other sets have as well; ``rarity`` is smaller for rarer ones.
    """
    keep = max(len(tokens) - -(-percent * size // 100) + 1, 0)
    return [tokens[np.lexsort((tokens * np.uint64(order), rarity))[:keep]] for order in ORDERS]


def _first_tokens(percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shared, ends = batch.column("shared"), batch.column("shared").offsets.to_numpy()
        ends = ends - ends[0]
        token, rarity = (shared.flatten().field(i).to_numpy() for i in (0, 1))
        firsts = []
        for start, end, size in zip(ends, ends[1:], batch.column("size").to_pylist()):
            firsts.append(first_tokens(token[start:end].view(np.uint64), rarity[start:end], size, percent))
        columns = map(_arrays, zip(*firsts)) if firsts else [_arrays([])] * len(ORDERS)
        yield pa.RecordBatch.from_arrays([batch.column("key"), *columns], ["key", *FIRSTS])


def _similar(shared: int | Column, n: int | Column, m: int | Column, percent: int) -> bool | Column:
    return 100 * shared >= percent * (n + m - shared)


def linked(sets: list[np.ndarray], firsts: list[list[np.ndarray]], parts: np.ndarray, sides: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of similar sets that join up all that are linked, between the two sides or within the only one.

    ``firsts`` holds the first tokens of all sets for each order. Sets of the same one of ``parts`` are
    joined up already.
    """
    within, found, parts = len(set(sides.tolist())) == 1, [], parts.copy()
    held = []
    for own in firsts:
        tokens, holders = np.concatenate(own), np.repeat(np.arange(len(sets)), list(map(len, own)))
        ranks = np.argsort(tokens, kind="stable")
        held.append((tokens[ranks], holders[ranks]))
    for i, own in enumerate(sets):
        near = None
        for (tokens, holders), first in zip(held, firsts):
            ranges = zip(np.searchsorted(tokens, first[i]), np.searchsorted(tokens, first[i], "right"))
            sharing = np.unique(np.concatenate([holders[start:end] for start, end in ranges] or [holders[:0]]))
            near = sharing if near is None else np.intersect1d(near, sharing, assume_unique=True)
        near = near[near < i] if within else near[(near < i) & (sides[near] != sides[i])]
        near = near[parts[near] != parts[i]]
        while len(near):
            j, near = near[-1], near[:-1]
            shared = len(np.intersect1d(own, sets[j], assume_unique=True)) if 100 * min(len(own), len(sets[j])) >= percent * max(len(own), len(sets[j])) else 0
            if shared and _similar(shared, len(own), len(sets[j]), percent):
                found.append((i, int(j)))
                parts[parts == parts[j]] = parts[i]
                near = near[parts[near] != parts[i]]
    return found


def _linker(percent: int) -> Callable[[pa.Table], pa.Table]:
    def arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
        return [x.values.to_numpy().view(np.uint64) for x in column]

    def link(table: pa.Table) -> pa.Table:
        keys, parts, sides = (table.column(name).to_numpy() for name in ("key", "part", "side"))
        pairs = linked(arrays(table.column("tokens")), [arrays(table.column(x)) for x in FIRSTS], parts, sides, percent)
        ends = np.array(pairs, np.int64).reshape(-1, 2)
        pa.default_memory_pool().release_unused()
        return pa.table([pa.array(keys[ends[:, i]]) for i in (0, 1)], ["a", "b"])

    return link


def _stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.parquet(f"{folder}/{name}")


def _hub_links(full: DataFrame, holders: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between nodes and the hubs of their first tokens; ``holders`` has ``key, size, token``."""
    hubs = holders.groupBy("token").agg(F.min(F.struct("key", "size")).alias("hub"), F.count("*").alias("n")).where("n > 1")
    pairs = holders.join(hubs, "token").where("key <> hub.key").where(
        100 * F.least("size", "hub.size") >= percent * F.greatest("size", "hub.size")
    )
    pairs = pairs.select("key", F.col("hub.key").alias("hub")).distinct()
    copies = pairs.groupBy("hub").agg(F.ceil(F.count("*") / HUB_NODES).alias("copies"))
    pairs = pairs.join(copies, "hub").withColumn("copy", F.pmod(F.xxhash64("key"), "copies"))
    hubs = copies.join(full.withColumnRenamed("key", "hub"), "hub")
    hubs = hubs.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
    one, two = pairs.join(full, "key").alias("one"), hubs.alias("two")
    both = one.join(two, (F.col("one.hub") == F.col("two.hub")) & (F.col("one.copy") == F.col("two.copy")))
    for first in FIRSTS[1:]:
        both = both.where(F.arrays_overlap(f"one.{first}", f"two.{first}"))
    shared = F.size(F.array_intersect("one.tokens", "two.tokens"))
    return both.where(_similar(shared, F.col("one.size"), F.col("two.size"), percent)).select("one.key", "one.hub").toDF("a", "b")


def _other_links(full: DataFrame, holders: DataFrame, joined: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join up more of the nodes that share a first token but are apart in ``joined``."""
    parts = holders.join(joined.withColumnRenamed("node", "key"), "key", "left")
    parts = parts.select("key", "token", F.coalesce("component", "key").alias("part"))
    apart = parts.groupBy("token").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.min("key").alias("hub")).where("low <> high")
    apart = _stored(parts.join(apart, "token").select("key", "hub", "part"), new_run_dir(full.sparkSession, "jaccard"), "apart")
    groups = components(apart.select(F.col("key").alias("a"), F.col("hub").alias("b"))).withColumnRenamed("node", "key")
    full = full.join(groups, "key").join(apart.select("key", "part").distinct(), "key")
    blocks = full.groupBy("component").agg(F.ceil(8 * F.sum("size") / GROUP_BYTES).alias("blocks"))
    dealt = full.join(blocks, "component").withColumn("side", F.pmod(F.xxhash64("key"), "blocks"))
    # With one block, it meets itself; with more, each meets every other one, and itself.
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.select("component", F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"), "side", "part", "key", "tokens", *FIRSTS)
    return dealt.groupBy("component", "i", "j").applyInArrow(_linker(percent), "a long, b long")


def similar_documents(docs: DataFrame, percent: int = PERCENT, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs`` (doc_id, text).

    A document's set holds its distinct shingles of ``shingle_words`` words, or all its words as one
    shingle when there are fewer. Two documents are linked when their sets have a Jaccard similarity of
    ``percent`` or more; ``component_id`` is the smallest ``doc_id`` within reach of links. NULL and
    wordless texts have an empty set and are linked with nothing, nor are rows without a ``doc_id``, whose
    ``component_id`` is NULL. Repeated rows count one by one. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "jaccard")
    rows = texts(docs).where("doc_id is not null")
    sets = _stored(texts(docs).mapInArrow(partial(_sets, shingle_words, percent), SETS), folder, "sets")

    nodes = sets.where("node is not null and doc_id is not null").withColumn("code", F.xxhash64("node"))
    owners = nodes.select("code", F.explode("part").alias("token")).groupBy("token").agg(F.min("code").alias("code"), F.max("code").alias("other"))
    own = owners.where("code = other").groupBy("code").agg(F.count("*").alias("own"))
    chosen = nodes.groupBy("node", "code", "n_shingles").agg(F.min("doc_id").alias("doc_id")).join(own, "code", "left")
    chosen = chosen.where(100 * F.coalesce("own", F.lit(0)) <= (100 - percent) * F.col("n_shingles")).select("doc_id").distinct()
    # Once stored, the chosen ids have a known size, and Spark sends them to the texts if they are few.
    chosen = rows.join(_stored(chosen, folder, "chosen"), "doc_id", "left_semi").select("text")
    full = _stored(chosen.mapInArrow(partial(_full_sets, shingle_words), FULL_SETS), folder, "full")

    tokens = full.select("key", "size", F.explode("tokens").alias("token"))
    held = tokens.groupBy("token").agg(F.count("*").alias("n")).where("n > 1").select("token", F.log2("n").cast("int").alias("rarity"))
    shared = tokens.join(held, "token").groupBy("key", "size").agg(F.collect_list(F.struct("token", "rarity")).alias("shared"))
    shared = shared.where(100 * F.size("shared") >= percent * F.col("size"))
    firsts = _stored(shared.mapInArrow(partial(_first_tokens, percent), FIRST_TOKENS), folder, "firsts")
    compared = full.join(firsts, "key")
    holders = compared.select("key", "size", F.explode(FIRSTS[0]).alias("token"))
    links = _stored(_hub_links(compared.drop("node"), holders, percent), folder, "hub_links")
    more = _other_links(compared.drop("node"), holders, components(links), percent)
    joined = components(links.union(more)).withColumnRenamed("node", "key").join(full.select("key", "node"), "key").select("node", "component")

    label = F.coalesce(F.col("component").cast("string"), F.hex("node"))
    labelled = sets.join(joined.distinct(), "node", "left").select("doc_id", "n_shingles", label.alias("label"))
    least = labelled.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    first = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return labelled.join(least, "label", "left").select("doc_id", "n_shingles", first.alias("component_id"))


def jaccard_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(spark.read.parquet(table_path(data_dir, "documents")))


def drop_similar(docs: DataFrame, percent: int = PERCENT, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The rows of ``docs`` without those that are linked with a smaller ``doc_id``; one of each group stays.

    Documents are linked as in :func:`similar_documents`.
    Rows that share a ``doc_id`` stay or go together: they stay if one of them does.
    """
    found = similar_documents(docs, percent, shingle_words)
    ids = found.groupBy("doc_id").agg(F.max(F.col("component_id") == F.col("doc_id")).alias("stays"))
    return docs.join(ids.where("not stays").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
