"""Exact copies and similar documents, against brute force over small corpora."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from corpora import ODD_TEXTS, corpus
from corpus_pipeline import near_dedup
from txsieve.llm.components import components
from txsieve.llm.exact_copies import drop_copies, mark_copies, sha256
from txsieve.llm.jaccard_join import drop_similar, similar_documents
from txsieve.session import new_run_dir


def keepers(texts):
    last = {text or "": i for i, text in enumerate(texts)}
    return {i: last[text or ""] for i, text in enumerate(texts)}


@pytest.mark.parametrize("digest", [sha256, lambda text: F.lit("same")], ids=["sha256", "colliding"])
def test_largest_id_of_equal_texts_stays(spark, digest):
    texts = [*ODD_TEXTS, "two", "owt", "two", "One", None]
    rows = mark_copies(corpus(spark, texts), digest).collect()
    want = keepers(texts)
    assert {r.doc_id: r.keep_id for r in rows} == want and len(rows) == len(texts)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in rows)
    assert all(r.group_size == list(want.values()).count(r.keep_id) for r in rows)


def test_one_of_repeated_rows_stays(spark):
    docs = corpus(spark, ["x", "y"])
    docs = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None).cast("long")))
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1]


def test_state_goes_on_with_new_files(spark):
    folder, state = new_run_dir(spark, "grown"), new_run_dir(spark, "grown_state")
    corpus(spark, ["x", "y"]).write.parquet(f"{folder}/t")
    read = lambda: spark.read.parquet(f"{folder}/t")
    assert {r.keep_id for r in mark_copies(read(), state=state).collect()} == {0, 1}
    corpus(spark, ["q", "q", "x"]).where("doc_id = 2").write.mode("append").parquet(f"{folder}/t")
    rows = mark_copies(read(), state=state).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in rows} == {0: (2, 2), 1: (1, 1), 2: (2, 2)}


def shingles(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(size, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def brute_groups(texts, percent=90, size=3):
    sets, group = [shingles(t, size) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def varied_texts(seed):
    """Originals of 1 to 120 words and chains of versions, each with one or two words changed."""
    draw = random.Random(seed)
    texts = []
    for _ in range(14):
        words = [draw.choice("abcdefghijklmnop") * draw.randint(1, 4) for _ in range(draw.choice([1, 2, 3, 25, 60, 120]))]
        for _ in range(draw.randint(1, 8)):
            texts.append(" ".join(words))
            for _ in range(draw.randint(0, 2)):
                words[draw.choice([0, -1, draw.randrange(len(words))])] = draw.choice(["Z", "yy"])
    draw.shuffle(texts)
    return texts


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_are_those_of_all_pairs(spark, seed):
    texts = [*ODD_TEXTS, *varied_texts(seed)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(corpus(spark, texts)).collect()}
    want = brute_groups(texts)
    assert len({g for _, g in want.values()}) < len(texts)
    assert got == want


def test_rows_without_an_id_link_nothing(spark):
    words = " ".join(f"w{i}" for i in range(60))
    docs = corpus(spark, [words + " x", words + " y", words + " x"])
    docs = docs.withColumn("doc_id", F.when(F.col("doc_id") > 0, F.col("doc_id")))
    rows = similar_documents(docs.union(docs.where("doc_id = 2"))).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in rows if r.doc_id) == [(1, 1), (2, 1), (2, 1)]
    assert [r.component_id for r in rows if r.doc_id is None] == [None]
    assert sorted(r.doc_id or 0 for r in drop_similar(docs).collect()) == [0, 1]


def test_first_of_a_group_stays(spark):
    texts = varied_texts(3)
    kept = drop_similar(corpus(spark, texts))
    assert {r.doc_id for r in kept.collect()} == {g for _, g in brute_groups(texts).values()}


@pytest.mark.parametrize("seed", [3, 4])
def test_corpus_keeps_one_of_texts_that_share_four_fifths(spark, seed):
    texts = [*ODD_TEXTS, *varied_texts(seed)]
    first = {g for _, g in brute_groups(texts, 80, 5).values()}
    assert first != {g for _, g in brute_groups(texts).values()}
    assert {r.doc_id for r in near_dedup(spark, corpus(spark, texts), "").collect()} == first


def test_no_documents(spark):
    none = corpus(spark, ["x"]).where("false")
    assert mark_copies(none).count() == drop_copies(none).count() == 0
    assert similar_documents(none).count() == drop_similar(none).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    rows = components(chain.union(spark.createDataFrame([(90, 80), (7, 7)], "a long, b long"))).collect()
    assert {r.node: r.component for r in rows} == {**dict.fromkeys(range(41), 0), 80: 80, 90: 80}
