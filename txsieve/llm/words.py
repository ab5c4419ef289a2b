"""Words of many texts at once, and a bounded memo of what a vocabulary makes of them.

Words are runs of characters other than space and \\x09-\\x0D. Arrow splits and numbers them, so that
Python only meets each different word once in some megabytes of text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Distinct words that a worker remembers; about 200 bytes each.
REMEMBERED_WORDS = 400_000
#: Texts are taken together up to about so many bytes.
TOGETHER_BYTES = 6 << 20


def utf8(column: str) -> Column:
    """The column's text as UTF-8 bytes, NULL as no bytes."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def texts(docs: DataFrame, *columns: str) -> DataFrame:
    """``doc_id``, ``text`` as UTF-8 bytes and further named columns; all others are dropped."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text"), *columns)


def together(
    batches: Iterator[pa.RecordBatch], column: str | int = "text", most: int = TOGETHER_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of at most about ``most`` bytes of text."""
    for batch in batches:
        size = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for start, stop in zip(cuts, cuts[1:]):
            if stop > start:
                yield batch.slice(start, stop - start)
        # Workers live on for later tasks; Arrow would keep what a batch took, over 100 MB in each.
        pa.default_memory_pool().release_unused()


@dataclass
class Words:
    """The words of several texts, one after another: ``numbers`` into ``distinct``; text i has ends[i]:ends[i+1]."""

    numbers: np.ndarray
    ends: np.ndarray
    distinct: pa.Array

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> Words:
        """The words of UTF-8 ``texts``, A-Z in lower case on demand."""
        trimmed = pc.ascii_trim_whitespace(texts.view(pa.string()))
        split = pc.ascii_split_whitespace(pc.ascii_lower(trimmed) if lower else trimmed)
        words = split.flatten().dictionary_encode()
        numbers, counts = words.indices.to_numpy(), split.value_lengths().to_numpy(zero_copy_only=False)
        empty = pc.binary_length(trimmed).to_numpy(zero_copy_only=False) == 0  # one empty word each
        if empty.any():
            numbers = numbers[~np.repeat(empty, counts)]
            counts = np.where(empty, 0, counts)
        return cls(numbers, np.concatenate(([0], np.cumsum(counts))), words.dictionary.view(pa.binary()))


class WordCodes:
    """Remembers the codes that ``encode`` returns for each word: from a list of words to bytes of 32-bit numbers.

    The memo starts anew when it is full.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[bytes]], limit: int = REMEMBERED_WORDS):
        self.encode, self.limit, self.known = encode, limit, {}

    def of(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """All words' codes, one after another; text i has ends[i]:ends[i+1] of them."""
        distinct = words.distinct.to_pylist()
        new = [w for w in distinct if w not in self.known]
        if len(self.known) + len(new) > self.limit:
            self.known.clear()
            new = distinct
        self.known.update(zip(new, self.encode(new), strict=True))
        found = [self.known[w] for w in distinct]
        length = np.fromiter(map(len, found), np.int64, len(found)) // 4
        start = np.cumsum(length) - length
        codes = np.frombuffer(b"".join(found), np.uint32)
        # Word by word, the positions of its codes: counted on from its first one.
        each = length[words.numbers]
        end = np.concatenate(([0], np.cumsum(each)))
        at = np.arange(end[-1]) + np.repeat(start[words.numbers] - end[:-1], each)
        return codes[at], end[words.ends]
