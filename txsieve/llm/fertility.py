"""Quality rules from how a public vocabulary breaks up a text's words.

Junk is broken up unlike prose: symbols and capitals take many tokens for few characters, one word
said over and over leaves the tokens little entropy, and foreign scripts fall back to bytes. Each
language has a band for these measures. Numbers, keys and the like break up in their own way, so
characters per token are those of words without digits. Simple counts of words and repetition come first.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from txsieve.llm.words import WordCodes, Words, texts, together
from txsieve.sources.tables import table_path

#: By language: least and most characters per token. Prose has 3 to 5, texts of rare words somewhat over the least.
FERTILITY_BANDS = {"en": (2.15, 8.0), "de": (2.18, 8.0), "fr": (1.92, 8.0), "es": (1.88, 8.0)}
OTHER_BAND = (1.2, 8.0)
#: A text of n tokens may miss its band by this over the square root of n: short texts vary more.
SLACK = 1.5
#: Most tokens that stand for single bytes, as a share.
MOST_BYTES = 0.5
#: Least entropy of the tokens over that of as many different ones. It is judged from LEAST_TOKENS on.
LEAST_ENTROPY = 0.48
LEAST_TOKENS = 50
#: Entropy is the mean over windows of so many tokens: that of a whole text falls behind as the text grows.
ENTROPY_WINDOW = 512

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

RESULT = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, chars_per_token double, byte_share double, token_entropy double"
)


def repeated_words(words: np.ndarray, size: int = REPEAT_WINDOW) -> int:
    """Words, given as numbers, in windows of ``size`` that occur twice or more, the first occurrence included."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    codes = words.astype(np.uint64)
    windows = np.zeros(n, np.uint64)
    for i in range(size):
        windows = (windows ^ codes[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        windows ^= windows >> np.uint64(32)
    ordered = np.sort(windows)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return 0
    found = np.isin(windows, repeated)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += found
    edges[size : size + n] -= found
    return int(np.count_nonzero(np.cumsum(edges)[:-1]))


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def token_entropy(ids: np.ndarray) -> float:
    """Entropy over that of as many different tokens, on average over equal windows that cover ``ids``."""
    size = min(len(ids), ENTROPY_WINDOW)
    if size < 2:
        return 1.0
    starts = np.append(np.arange(0, len(ids) - size, size), len(ids) - size)
    ordered = np.sort(ids[starts[:, None] + np.arange(size)], axis=1)
    first = np.ones(ordered.shape, bool)
    first[:, 1:] = ordered[:, 1:] != ordered[:, :-1]
    counts = np.diff(np.append(np.flatnonzero(first), first.size))
    return 1 - float((counts * np.log2(counts)).sum() / (first.size * np.log2(size)))


class Judge:
    """Measures texts with the SentencePiece vocabulary in ``model_file``; one for each worker."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.pieces = SentencePieceProcessor(model_file=model_file)
        self.is_byte = np.array([self.pieces.is_byte(i) for i in range(len(self.pieces))])
        self.codes = WordCodes(self.encode)

    def encode(self, words: list[bytes]) -> list[bytes]:
        ids = self.pieces.encode([w.decode("utf-8", "replace") for w in words], num_threads=1)
        return [array("I", x).tobytes() for x in ids]

    def measure(self, texts: pa.Array, langs: list[str | None]) -> Iterator[tuple]:
        """For each of the UTF-8 ``texts``, the result's columns after ``doc_id``."""
        words = Words.of(texts)
        ids, starts = self.codes.of(replace(words, ends=np.arange(len(words.numbers) + 1)))
        spelt = words.distinct.view(pa.string())
        chars = pc.utf8_length(spelt).to_numpy(zero_copy_only=False)[words.numbers]
        plain = ~pc.match_substring_regex(spelt, "[0-9]").to_numpy(zero_copy_only=False)[words.numbers]
        upto = lambda each: np.concatenate(([0], np.cumsum(each, dtype=np.int64)))[words.ends]
        total, counts = upto(chars), np.diff([upto(plain), upto(chars * plain), upto(np.diff(starts) * plain)]).T.tolist()
        ends = starts[words.ends]
        for i, (text, lang) in enumerate(zip(texts, langs)):
            own = words.numbers[words.ends[i] : words.ends[i + 1]]
            yield self._measure(text.as_py(), own, int(total[i + 1] - total[i]), ids[ends[i] : ends[i + 1]], counts[i], lang)

    def _measure(
        self, text: bytes, words: np.ndarray, chars: int, ids: np.ndarray, plain: list[int], lang: str | None
    ) -> tuple:
        n = len(words)
        repeats = repeated_words(words)
        failed = n < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * n
        base = (n, chars, sum(map(text.count, map(bytes, zip(SYMBOLS)))), repeated_lines(text), repeats, failed)
        if not n:
            return *base, False, None, None, None
        total = len(ids)
        byte_share = float(self.is_byte[ids].mean())
        entropy = token_entropy(ids)
        low, high = FERTILITY_BANDS.get(lang, OTHER_BAND)
        plain_words, plain_chars, plain_tokens = plain
        if 2 * plain_words < n:  # hardly any prose: all words count
            plain_chars, plain_tokens = chars, total
        fertility, slack = plain_chars / plain_tokens, SLACK / plain_tokens**0.5
        good = (
            low - slack <= fertility <= high + slack
            and byte_share <= MOST_BYTES
            and (entropy >= LEAST_ENTROPY or total < LEAST_TOKENS)
        )
        return *base, good and not failed, fertility, byte_share, entropy


def _measure_all(model_file: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    judge = Judge(model_file)
    for batch in together(batches):
        ids, data, langs = (batch.column(i) for i in range(3))
        columns = zip(*judge.measure(data, langs.to_pylist()))
        yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns, schema.types[1:])], schema=schema)


def _keep_good(model_file: str, text_at: int, lang_at: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    judge = Judge(model_file)
    for batch in together(batches, text_at):
        data = batch.column(text_at).fill_null("").view(pa.binary())
        kept = [x[6] for x in judge.measure(data, batch.column(lang_at).to_pylist())]
        yield batch.filter(pa.array(kept, pa.bool_()))


def measure_quality(docs: DataFrame, model_file: str) -> DataFrame:
    """Counts, token measures and the verdict ``kept`` for each row of ``docs`` (doc_id, text, lang).

    A NULL or empty text has no words: its counts are 0, its token measures NULL, and it fails. An
    unknown or NULL language gets the widest band. Repeated rows are judged one by one. Other columns
    are neither read nor returned.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = to_arrow_schema(StructType.fromDDL(RESULT))
    return texts(docs, "lang").mapInArrow(partial(_measure_all, model_file, schema), RESULT)


def keep_quality(docs: DataFrame, model_file: str) -> DataFrame:
    """The rows of ``docs`` that :func:`measure_quality` keeps, with all their columns."""
    at = docs.columns.index
    return docs.mapInArrow(partial(_keep_good, model_file, at("text"), at("lang")), docs.schema)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return measure_quality(spark.read.parquet(table_path(data_dir, "documents")), model_file)
