"""Packing of tokenised documents into training sequences of a fixed length.

Each task packs the documents it reads, so nothing is shuffled. What exceeds whole sequences of long
documents is gathered into groups. Karmarkar-Karp differencing deals a group over windows: partial
partitions are merged, the fullest window of one with the emptiest of the other, until one is left with
near-equal windows. Their number rises while any exceeds the sequence length. The emptiest windows are
then cut up to fill the others, and what is left over goes into the next group.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txsieve.llm.words import WordCodes, Words, texts, together
from txsieve.sources.tables import table_path

SEQUENCE_TOKENS = 2048
#: Sequences that a group of documents' ends is to fill.
GROUP_WINDOWS = 32
END_ID = 1

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

#: Words of these characters are taken apart here; all others by the tokenizer's own rules.
PLAIN = re.compile(r"[!-&(-~ß-öø-ÿ]+")
PLAIN_PARTS = re.compile(r"[a-z\x80-\U0010FFFF]+|[0-9]|[!-/:-`{-~]+")
#: How the vocabulary's special tokens start.
SPECIAL = "<|"
#: Where these are, case matters: special tokens, and first bytes of marks that compose with a letter in one case only.
CASED = (SPECIAL.encode(), b"\xcc", b"\xcd")


class WordTokenizer:
    """Token ids of single words, in the vocabulary of a lower-casing word-end BPE tokenizer file.

    The tokenizer drops white space and never joins what stands on both sides of it, so a text's ids
    are those of its words. A special token's string in a text stands for that token.
    """

    def __init__(self, file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, models, pre_tokenizers

        self.whole = Tokenizer.from_file(file)
        with open(file, encoding="utf-8") as f:
            model = json.load(f)["model"]
        # The same model without its own cache, which costs more than it saves on words that are new.
        self.merges = models.BPE(
            vocab=model["vocab"],
            merges=[tuple(pair) for pair in model["merges"]],
            end_of_word_suffix=model["end_of_word_suffix"],
            cache_capacity=0,
        )
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {i: as_bytes.pre_tokenize_str(chr(i))[0][0] for i in range(0xDF, 0x100)}

    def encode(self, words: list[bytes]) -> list[bytes]:
        return [array("I", self.ids(w.decode("utf-8", "replace"))).tobytes() for w in words]

    def ids(self, word: str) -> list[int]:
        if SPECIAL in word:
            return self.whole.encode(word, add_special_tokens=False).ids
        if word.isascii():
            if "'" not in word and word.isprintable():
                return [t.id for x in PLAIN_PARTS.findall(word.lower()) for t in self.merges.tokenize(x)]
        elif PLAIN.fullmatch(lower := word.lower()):
            parts = PLAIN_PARTS.findall(lower.translate(self.letters))
            return [t.id for x in parts for t in self.merges.tokenize(x)]
        return self.whole.encode(word, add_special_tokens=False).ids


def near_equal(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal items of ``sizes`` over ``windows`` by largest differencing; returns the items of each, fullest first."""
    order = count()
    parts = []
    for item, size in enumerate(sizes):
        sums = np.zeros(windows, np.int64)
        sums[0] = size
        parts.append((-size, next(order), sums, [[item], *([] for _ in range(windows - 1))]))
    heapq.heapify(parts)
    while len(parts) > 1:
        _, _, sums, items = heapq.heappop(parts)
        _, _, others, more = heapq.heappop(parts)
        sums = sums + others[::-1]
        ranks = np.argsort(-sums, kind="stable")
        sums = sums[ranks]
        merged = [items[i] + more[-1 - i] for i in ranks.tolist()]
        heapq.heappush(parts, (int(sums[-1] - sums[0]), next(order), sums, merged))
    return parts[0][3]


def windows_within(sizes: list[int], most: int) -> list[list[int]]:
    """Near-equal windows of at most ``most`` each, as few as differencing finds. No item may exceed ``most``."""
    windows = -(-sum(sizes) // most)
    while True:
        dealt = near_equal(sizes, windows)
        if max(sum(sizes[i] for i in window) for window in dealt) <= most:
            return dealt
        windows += 1


#: (document, start in it, length)
Piece = tuple[int, int, int]


def fill_up(windows: list[list[Piece]], most: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Full windows, made by cutting up the last ones to fill the first; and the pieces left over."""
    full = sum(size for window in windows for *_, size in window) // most
    spare = [piece for window in windows[full:] for piece in window]
    for window in windows[:full]:
        room = most - sum(size for *_, size in window)
        while room:
            document, start, size = spare.pop()
            took = min(size, room)
            window.append((document, start, took))
            room -= took
            if size > took:
                spare.append((document, start + took, size - took))
    return windows[:full], spare


def _pack(make: Callable[[], WordTokenizer], length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokens = WordCodes(make().encode)
    numbers = count(TaskContext.get().partitionId() << 32)
    documents: dict[int, tuple[int, np.ndarray]] = {}
    waiting: list[Piece] = []
    keys = count()

    def written(sequences: list[list[Piece]]) -> pa.RecordBatch:
        rows = []
        for sequence in sequences:
            number, offset = next(numbers), 0
            for key, start, size in sequence:
                doc_id, ids = documents[key]
                rows.append((doc_id, start, size, len(ids), number, offset, ids[start : start + size].tobytes()))
                offset += size
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        types = [pa.int64()] * 6 + [pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    def packed(last: bool) -> Iterator[list[list[Piece]]]:
        nonlocal waiting
        dealt = windows_within([size for *_, size in waiting], length)
        full, waiting = fill_up([[waiting[i] for i in window] for window in dealt], length)
        yield full
        if last and waiting:
            yield [waiting]

    size = 0
    for batch in together(batches):
        data = batch.column("text")
        ids, ends = tokens.of(Words.of(data, lower=not any(x in data.buffers()[2].to_pybytes() for x in CASED)))
        whole = []
        for doc_id, start, end in zip(batch.column("doc_id").to_pylist(), ends[:-1].tolist(), ends[1:].tolist()):
            key, own = next(keys), np.append(ids[start:end], np.uint32(END_ID))
            documents[key] = doc_id, own
            rest = len(own) % length
            whole += [[(key, at, length)] for at in range(0, len(own) - rest, length)]
            if rest:
                waiting.append((key, len(own) - rest, rest))
                size += rest
            if size >= GROUP_WINDOWS * length:
                for sequences in packed(last=False):
                    whole += sequences
                size = sum(n for *_, n in waiting)
        if whole:
            yield written(whole)
        documents = {key: documents[key] for key, *_ in waiting}
    if waiting:
        for sequences in packed(last=True):
            if sequences:
                yield written(sequences)


def pack(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of the documents of ``docs`` (doc_id, text), each with its place in a sequence of ``length`` tokens.

    A document is its tokens and an end token; a NULL or empty text is the end token alone. Each token
    lies in exactly one piece. All sequences are full but the last of each task. ``start`` is the piece's
    place in its document of ``doc_tokens``, ``offset`` that in its sequence, and ``ids`` holds the tokens
    as little-endian 32-bit numbers. Repeated rows are packed one by one. Other columns are ignored.
    ``sequence_id`` depends on the task, and stays the same when a lost task is run again.
    """
    return texts(docs).mapInArrow(partial(_pack, partial(WordTokenizer, tokenizer_file), length), PIECES)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack(spark.read.parquet(table_path(data_dir, "documents")), file)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
