"""Hard negatives for contrastive training: rows of other labels that score just below an anchor's positives.

Scores are inner products. Candidates get one more component that gives all of them the same norm, so that
they lie on a sphere, and a larger product with an anchor means a smaller angle to it. A cover tree over them
holds, for each node, a centre and the angle within which all of its rows lie; with the anchor's angle to the
centre, this bounds the scores of the whole node. Nodes are visited best first. Those outside all score
windows of an anchor are skipped, and rows of the leaves reached are scored exactly.

Candidates are dealt over blocks with a tree each, and anchors over blocks that meet each of these.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txsieve.session import new_run_dir

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: A negative's score lies between these percentages of the positive's.
WINDOW_PERCENT = (30, 90)

#: Candidates in one tree, and anchors that are looked up in it by one task.
BLOCK_ROWS = 16_384
BLOCK_ANCHORS = 8192
LEAF_ROWS = 128
#: Each level's covering radius is this much smaller than the one above; a node with more children stays a leaf.
SHRINK = 1.3
MOST_CHILDREN = 64

FOUND = "anchor_id long, positive_id long, positive_score long, found_id long, score long"


class Node(NamedTuple):
    centre: np.ndarray
    angle: float
    rows: np.ndarray
    children: list[Node]


class CoverTree:
    """Rows of whole numbers, by their angles once all have the same norm."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows.astype(np.float64)
        squares = (self.rows**2).sum(axis=1)
        self.norm = max(np.sqrt(squares.max(initial=0)), 1.0)
        extra = np.sqrt(np.maximum(self.norm**2 - squares, 0))
        self.points = np.column_stack((self.rows, extra)) / self.norm
        self.root = self._cover(np.arange(len(rows)))

    def _cover(self, members: np.ndarray) -> Node:
        """A node whose centre is its first member; each child covers members within a smaller radius of its own."""
        centre = self.points[members[0]]
        away = np.sqrt(((self.points[members] - centre) ** 2).sum(axis=1))
        radius = away.max()
        node = Node(centre, 2 * np.arcsin(min(radius / 2, 1)), members, [])
        if len(members) <= LEAF_ROWS or radius < 1e-6:
            return node
        parts, rest = [], members
        while len(rest):
            if len(parts) == MOST_CHILDREN:
                return node
            away = np.sqrt(((self.points[rest] - self.points[rest[0]]) ** 2).sum(axis=1))
            parts.append(rest[away <= radius / SHRINK])
            rest = rest[away > radius / SHRINK]
        return node._replace(children=[self._cover(part) for part in parts])

    def bounds(self, anchor: np.ndarray, nodes: list[Node]) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score that a row of each node can have."""
        length = np.sqrt(anchor @ anchor)
        cosine = np.array([node.centre[:-1] @ anchor for node in nodes]) / max(length, 1e-9)
        angle, around = np.arccos(np.clip(cosine, -1, 1)), np.array([node.angle for node in nodes])
        size, slack = length * self.norm, 1 + 1e-6 * length * self.norm
        return size * np.cos(np.minimum(angle + around, np.pi)) - slack, size * np.cos(np.maximum(angle - around, 0)) + slack

    def best(self, anchor: np.ndarray, windows: list[tuple[float, float]], ids: np.ndarray, allowed: np.ndarray, most: int) -> list[list[tuple[int, int]]]:
        """For each window of scores, the first ``most`` (score, id) of ``allowed`` rows in it: highest first, then by id."""
        anchor = anchor.astype(np.float64)
        found = [(np.empty(0), np.empty(0, np.int64)) for _ in windows]
        least = [low for low, _ in windows]  # rises to the last score that is still among the best
        waiting = [(-np.inf, 0, -np.inf, self.root)] if len(self.rows) else []
        number = 0
        while waiting and -waiting[0][0] >= min(least, default=np.inf):
            top, _, bottom, node = heapq.heappop(waiting)
            if not any(-top >= low and bottom <= high for low, (_, high) in zip(least, windows)):
                continue
            if node.children:
                for child, low, high in zip(node.children, *self.bounds(anchor, node.children)):
                    number += 1
                    heapq.heappush(waiting, (-high, number, low, child))
                continue
            rows = node.rows[allowed[node.rows]]
            scores = self.rows[rows] @ anchor
            for i, (_, high) in enumerate(windows):
                inside = (scores >= least[i]) & (scores <= high)
                if inside.any():
                    all_scores, all_ids = np.append(found[i][0], scores[inside]), np.append(found[i][1], ids[rows[inside]])
                    first = np.lexsort((all_ids, -all_scores))[:most]
                    found[i] = all_scores[first], all_ids[first]
                    if len(first) == most:
                        least[i] = all_scores[first[-1]]
        return [[(int(s), int(i)) for s, i in zip(*x)] for x in found]


def _searcher(same_label: bool, most: int):
    def vectors(table: pa.Table) -> np.ndarray:
        return np.array(table.column("vector").to_pylist(), np.int64).reshape(table.num_rows, -1)

    def search(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        rows = []
        if anchors.num_rows and candidates.num_rows:
            tree, ids, labels = CoverTree(vectors(candidates)), *(candidates.column(x).to_numpy() for x in ("vec_id", "label"))
            columns = (anchors.column(x).to_pylist() for x in ("vec_id", "label", "windows"))
            for anchor, label, windows, vector in zip(*columns, vectors(anchors)):
                allowed = ((labels == label) == same_label) & (ids != anchor)
                # Without windows, all scores are looked at.
                bounds = [(w["low"], w["high"]) for w in windows] if windows else [(-np.inf, np.inf)]
                for w, found in zip(windows or [{"id": None, "score": None}], tree.best(vector, bounds, ids, allowed, most)):
                    rows += [(anchor, w["id"], w["score"], i, score) for score, i in found]
        names = ["anchor_id", "positive_id", "positive_score", "found_id", "score"]
        return pa.table([pa.array(x, pa.int64()) for x in (zip(*rows) if rows else [[]] * 5)], names)

    return search


def _search(anchors: DataFrame, candidates: DataFrame, same_label: bool, most: int) -> DataFrame:
    """The best ``most`` candidates of each anchor and window, with their ``rank``."""
    blocks = [max(-(-df.count() // size), 1) for df, size in ((anchors, BLOCK_ANCHORS), (candidates, BLOCK_ROWS))]
    own = [F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int") for n in blocks]
    all_of = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in blocks]
    anchors = anchors.select("*", own[0].alias("i"), all_of[1].alias("j")).groupBy("i", "j")
    candidates = candidates.select("*", all_of[0].alias("i"), own[1].alias("j")).groupBy("i", "j")
    found = anchors.cogroup(candidates).applyInArrow(_searcher(same_label, most), FOUND)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.col("score").desc(), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def whole_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, label, vector`` of the usable ``rows`` (vec_id, label, embedding), components as floor(scale * x)."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    each = F.min(F.struct(F.col("label").cast("long").alias("label"), vector.alias("vector"))).alias("row")
    return usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(each).select("vec_id", "row.*")


def mine_negatives(
    rows: DataFrame,
    every: int,
    scale: int = SCALE,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW_PERCENT,
) -> DataFrame:
    """Hard negatives of those ``rows`` (vec_id, label, embedding) whose ``vec_id`` is divisible by ``every``.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``: for each anchor and
    each of its best ``positives`` of the same label, the best ``negatives`` rows of other labels that score
    within ``window`` percent of the positive. Ties go to the smaller id. Rows with a NULL or non-finite value
    take no part, and of rows that share an id, only the least. Vectors need the same length, and products
    must stay below 2**53. Other columns are ignored.
    """
    path = f"{new_run_dir(rows.sparkSession, 'negatives')}/vectors"
    whole_vectors(rows, scale).write.parquet(path)
    candidates, anchors = (rows.sparkSession.read.parquet(path) for _ in range(2))
    anchors = anchors.where(F.col("vec_id") % every == 0)
    windows = "array<struct<id:long,score:long,low:long,high:long>>"
    best = _search(anchors.withColumn("windows", F.lit(None).cast(windows)), candidates, True, positives)
    low, high = (F.col("score") * percent for percent in window)
    bounds = F.struct(F.col("found_id").alias("id"), "score", F.ceil(low / 100).alias("low"), F.floor(high / 100).alias("high"))
    best = best.where(low <= high).groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(bounds).alias("windows"))
    found = _search(anchors.join(best, "vec_id"), candidates, False, negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
