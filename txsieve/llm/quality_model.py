"""Quality classifier: a generalised additive model with pairwise interactions.

Measures of a text are cut into bins. Cyclic boosting fits one shallow tree after another, each on a
single measure or a pair, to what the others leave unexplained, and adds it to a lookup table. A text's
score is then a sum of table entries, one for each measure and pair, which shows what it rests on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txsieve.llm.words import Words, texts, together
from txsieve.sources.tables import table_path

#: Characters whose share in a text is measured.
SHARES = {"capitals": r"\p{Lu}", "digits": r"[0-9]", "stops": r"[.,;:!?]", "symbols": r"[^\p{L}\p{M}\p{N}\s.,;:!?'\"()-]"}
MEASURES = ["words", "word_length", *SHARES, "plain_words", "distinct", "most_common", "repeated_pairs", "repeated_lines", "line_words"]
SCORED = "doc_id long, score double"

#: Labelled documents from which the model is fitted, at most: those with the smallest hashes of their ids.
TRAINING_DOCUMENTS = 20_000
BINS = 32
ROUNDS = 150
PAIR_ROUNDS = 40
PAIRS = 6
RATE = 0.2
#: Documents that each leaf of a tree is taken to have seen besides its own, without any error.
STEADY = 10.0


def measure(texts: pa.Array) -> np.ndarray:
    """A row of ``MEASURES`` for each of the UTF-8 ``texts``; all 0 for one without words."""
    words = Words.of(texts)
    distinct = words.distinct.view(pa.string())

    def totals(values: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(values[words.numbers], dtype=np.int64)))[words.ends])

    n = np.diff(words.ends)
    chars = totals(pc.utf8_length(distinct).to_numpy(zero_copy_only=False))
    counts = [totals(pc.count_substring_regex(distinct, x).to_numpy(zero_copy_only=False)) for x in SHARES.values()]
    plain = totals(pc.match_substring_regex(distinct, r"^\p{L}+[.,]?$").to_numpy(zero_copy_only=False))
    some, more = np.maximum(n, 1), np.maximum(chars, 1)
    repeats = np.zeros((len(n), 5))
    for i, text in enumerate(texts):
        own = words.numbers[words.ends[i] : words.ends[i + 1]].astype(np.int64)
        if len(own):
            lines = [x for x in text.as_py().split(b"\n") if x.strip()]
            ordered = np.sort(own)
            runs = np.diff(np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1], True]))
            pairs = np.sort(own[1:] << 32 | own[:-1])
            same = np.count_nonzero(pairs[1:] == pairs[:-1])
            repeats[i] = len(runs), runs.max(), same, 1 - len(set(lines)) / len(lines), len(own) / len(lines)
    columns = [np.log1p(n), chars / some, *(x / more for x in counts), plain / some, *(repeats[:, :3] / some[:, None]).T, *repeats[:, 3:].T]
    return np.column_stack(columns)


@dataclass
class Model:
    """Lookup tables by bins of measures; ``tables`` has them by one or two places in ``MEASURES``."""

    start: float
    edges: list[np.ndarray]
    tables: dict[tuple[int, ...], np.ndarray]

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x, side="right") for e, x in zip(self.edges, rows.T)])

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of measures."""
        bins, total = self.bins(rows), np.full(len(rows), self.start)
        for measures, table in self.tables.items():
            total += table[tuple(bins[:, m] for m in measures)]
        return 1 / (1 + np.exp(-total))


def _step(errors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The values of a tree with up to three leaves over the bins of one measure, or four over those of two."""

    def leaf(*cells: slice) -> float:
        return errors[cells].sum() / (weights[cells].sum() + STEADY)

    def gain(error: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """For each cut between bins, by how much it lowers the loss."""
        e, w = np.cumsum(error)[:-1], np.cumsum(weight)[:-1]
        return e**2 / (w + STEADY) + (error.sum() - e) ** 2 / (weight.sum() - w + STEADY) - error.sum() ** 2 / (weight.sum() + STEADY)

    value = np.zeros_like(errors)
    if errors.ndim == 1:
        first = int(np.argmax(gain(errors, weights))) + 1
        parts = [(0, first), (first, len(errors))]
        best = [(g.max(), int(np.argmax(g)) + a + 1, i) for i, (a, b) in enumerate(parts) if b - a > 1 for g in [gain(errors[a:b], weights[a:b])]]
        if best:
            _, cut, i = max(best)
            parts[i : i + 1] = [(parts[i][0], cut), (cut, parts[i][1])]
        for a, b in parts:
            value[a:b] = leaf(slice(a, b))
        return value
    row = int(np.argmax(gain(errors.sum(1), weights.sum(1)))) + 1
    for part in (slice(0, row), slice(row, None)):
        cut = int(np.argmax(gain(errors[part].sum(0), weights[part].sum(0)))) + 1
        for cells in ((part, slice(0, cut)), (part, slice(cut, None))):
            value[cells] = leaf(*cells)
    return value


def fit(rows: np.ndarray, good: np.ndarray) -> Model:
    """Fit a model to rows of measures and labels. With labels of one kind only, every row scores alike."""
    share = (good.sum() + 1) / (len(good) + 2)
    edges = [np.unique(np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1])) if len(x) else np.empty(0) for x in rows.T]
    model = Model(float(np.log(share / (1 - share))), edges, {})
    bins = model.bins(rows)
    total = np.full(len(rows), model.start)

    def error_tables(measures: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        shape = [len(edges[m]) + 1 for m in measures]
        cell = np.ravel_multi_index([bins[:, m] for m in measures], shape)
        p = 1 / (1 + np.exp(-total))
        sums = (np.bincount(cell, x, np.prod(shape)).reshape(shape) for x in (good - p, p * (1 - p)))
        return tuple(sums)

    def boost(groups: list[tuple[int, ...]], rounds: int) -> None:
        for _ in range(rounds):
            for measures in groups:
                step = RATE * _step(*error_tables(measures))
                model.tables[measures] = model.tables.get(measures, 0) + step
                total[:] += step[tuple(bins[:, m] for m in measures)]

    useful = [i for i, e in enumerate(edges) if len(e)]
    boost([(i,) for i in useful], ROUNDS)

    def explained(pair: tuple[int, ...]) -> float:
        errors, weights = error_tables(pair)
        return float((_step(errors, weights) * errors).sum())

    boost(sorted(combinations(useful, 2), key=explained, reverse=True)[:PAIRS], PAIR_ROUNDS)
    return model


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in together(batches):
        rows = pa.array(list(measure(batch.column("text"))), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([rows, batch.column("good")], ["measures", "good"])


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Model:
    """Fit a model on at most ``most`` labelled rows of ``docs`` (doc_id, text); ``labels`` has doc_id and good.

    Only their measures reach the driver.
    """
    known = labels.where("doc_id is not null and good is not null").groupBy("doc_id").agg(F.max("good").alias("good"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = texts(docs).join(F.broadcast(known), "doc_id").select("text", F.col("good").cast("double").alias("good"))
    found = rows.mapInArrow(_measured, "measures array<double>, good double").limit(2 * most).toArrow()
    measures = np.array(found.column("measures").to_pylist()).reshape(-1, len(MEASURES))
    return fit(measures, found.column("good").to_numpy())


def _score(model: Model, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in together(batches):
        scores = model.scores(measure(batch.column("text")))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1 for each row of ``docs`` (doc_id, text); higher is better.

    NULL, empty and wordless texts score as a text whose measures are all 0. Repeated rows are scored one
    by one. Other columns are ignored.
    """
    return texts(docs).mapInArrow(partial(_score, model), SCORED)


#: One in so many documents, by a checksum of the id, is kept from training.
FOLDS = 5
LEAST_SCORE = 0.3


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a model fitted on the labelled ones that aren't held out."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out)
    model = train(docs, labels.select("doc_id", (F.col("quality") == 1).alias("good")))
    scored = score_quality(docs, model).withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))
