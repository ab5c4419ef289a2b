"""Resampling towards a target and hard negatives, against plain Python over small tables made up for the tests."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from corpora import ODD_TEXTS, corpus
from txsieve.llm.hard_negatives import CoverTree, mine_negatives
from txsieve.llm.resampling import Grams, resample


def grams(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def drawn(texts, target, percent, least_words, seed):
    """(n_features, weight, score, rank) of each text."""
    bucket = lambda x: zlib.crc32(x.encode()) % 10_000
    source, wanted = (Counter(bucket(x) for t in all_texts for x in grams(t)[1]) for all_texts in (texts, target))
    ends = sum(source.values()) + 10_000, sum(wanted.values()) + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * ends[0] / ((source[b] + 1) * ends[1])))
    rows = []
    for i, text in enumerate(texts):
        n, own = grams(text)
        weight = sum(gain(bucket(x)) for x in own) // max(len(own), 1)
        share = (int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        rows.append([i, n, len(own), weight, weight + math.floor(-1000 * math.log(-math.log(share)))])
    entered = sorted((r for r in rows if r[1] >= least_words), key=lambda r: (-r[4], r[0]))
    ranks = {r[0]: k for k, r in enumerate(entered[: percent * len(entered) // 100], 1)}
    return {i: (n, weight, score, ranks.get(i)) for i, _, n, weight, score in rows}


def test_draw_equals_one_by_one(spark):
    draw = np.random.default_rng(4)
    texts = [*ODD_TEXTS, *(" ".join(draw.choice(["Mill", "river", "é", "7", "past-the", "漢字"], k)) for k in draw.integers(1, 40, 200))]
    target = ["The river, past the mill!", None, "river mill"]
    rows = resample(corpus(spark, texts).repartition(5), corpus(spark, target), 40, 3, seed=11).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == drawn(texts, target, 40, 3, 11) and len(rows) == len(texts)


def test_nothing_to_draw_from(spark):
    none = corpus(spark, ["x"]).where("false")
    assert resample(none, none).count() == 0
    assert [tuple(r) for r in resample(corpus(spark, [None]), none).select("n_features", "weight", "rank").collect()] == [(0, 0, None)]


def test_colliding_grams_have_slots_of_their_own(monkeypatch):
    monkeypatch.setattr("txsieve.llm.resampling.xxhash.xxh64_intdigest", lambda x: 5)
    texts = [b"abcdefgh1 abcdefgh2 abcdefgh1", b"", b"abcdefgh2 b abcdefgh"]
    found = Grams(texts)
    spelt = [found.data[s : s + n] for s, n in zip(found.start.tolist(), found.size.tolist())]
    assert Counter(spelt) == Counter(x.encode() for t in texts for x in grams(t.decode())[1])
    assert len(set(zip(spelt, found.slot.tolist()))) == len(set(spelt)) == len(set(found.slot.tolist()))


def negatives(rows, every, window=(30, 90)):
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows if label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for a, (label, vector) in whole.items():
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i) for i, (_, v) in whole.items())
        for score, p in [(-s, i) for s, i in scores if whole[i][0] == label and i != a][:5]:
            near = [(i, -s) for s, i in scores if whole[i][0] != label and window[0] * score <= -100 * s <= window[1] * score][:10]
            found += [(a, p, k, i, score, s) for k, (i, s) in enumerate(near, 1)]
    return sorted(found)


def test_negatives_equal_those_of_all_pairs(spark):
    draw = np.random.default_rng(6)
    centres = draw.normal(size=(6, 8))
    rows = [(i, int(k % 3), (centres[k] * draw.uniform(0.2, 3) + draw.normal(size=8) / 4).tolist()) for i, k in enumerate(draw.integers(0, 6, 900))]
    rows += [(900 + i, i % 3, [0.5] * 8) for i in range(300)] + [(2000 + i, 1, [0.0] * 8) for i in range(30)]
    odd = [(3000, None, [1.0] * 8), (3010, 1, None), (3020, 1, [math.nan] * 8), (3030, 1, [None] * 8), (3040, 2, [math.inf] * 8)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, embedding array<double>, vector string")
    got = mine_negatives(table.union(table.where("vec_id < 50")), 10)
    assert sorted(map(tuple, got.collect())) == negatives(rows + odd, 10)
    assert mine_negatives(table.where("false"), 10).count() == 0


def test_bounds_hold_and_leave_nodes_out():
    draw = np.random.default_rng(7)
    rows = np.floor(256 * np.repeat(draw.normal(size=(40, 6)), 50, axis=0) + draw.normal(size=(2000, 6)) * 9).astype(np.int64)
    tree, anchor = CoverTree(rows), rows[0].astype(float)
    nodes, skipped, scores = [tree.root], 0, rows @ rows[0]
    while nodes:
        children = [child for node in nodes for child in node.children]
        for node, low, high in zip(nodes, *tree.bounds(anchor, nodes)):
            assert low <= scores[node.rows].min() and scores[node.rows].max() <= high
            skipped += high < np.sort(scores)[-10]
        nodes = children
    assert skipped > 10
