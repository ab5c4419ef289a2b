"""Encoding and decoding with a word-end BPE vocabulary: speculate, then verify.

For each word, the longest token at each place is proposed. The proposal is what repeated merging gives if
no two neighbours would have merged across their border before either was complete; this is checked for all
pairs of neighbours in a batch at once. Only words with a pair that fails are merged step by step.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txsieve.llm.words import WordCodes, Words, texts, together
from txsieve.sources.tables import table_path

#: Ends each word in place of the vocabulary's own suffix, which ordinary characters could spell as well.
WORD_END = "\n"
#: Stands between words that are normalised together.
BETWEEN = "\x01"
#: From so many characters on, the next merge of a word is kept in a heap.
LONG_WORD = 100
#: Later than any merge.
NEVER = np.int64(1) << 40

ENCODED = "doc_id long, ids array<int>, decoded string"


class WordBpe:
    """The vocabulary, merges and normalisation in a tokenizer ``file``.

    The file must drop white space, mark word ends with a suffix, and make each token by one merge.
    """

    def __init__(self, file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(file)
        self.normalize, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        with open(file, encoding="utf-8") as f:
            content = json.load(f)
        model = content["model"]
        suffix, vocabulary = model["end_of_word_suffix"], model["vocab"]
        self.special = {x["content"]: x["id"] for x in content["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.written = [b""] * (max([*vocabulary.values(), *self.special.values()]) + 1)
        for token, i in [*vocabulary.items(), *self.special.items()]:
            self.written[i] = token.encode()
        self.written = pa.array(self.written, pa.binary())

        made = {a + b for a, b in model["merges"]}
        self.ids = {t.removesuffix(suffix) + WORD_END * t.endswith(suffix): i for t, i in vocabulary.items() if t not in made}
        spelt = {i: t for t, i in self.ids.items()}
        # By token: when it is merged, and from which two. Single characters are there from the start.
        self.time = np.full(len(self.written), -1, np.int64)
        self.left, self.right = np.zeros_like(self.time), np.zeros_like(self.time)
        self.merges = {}
        for time, (a, b) in enumerate(model["merges"]):
            token, a, b = vocabulary[a + b], vocabulary[a], vocabulary[b]
            self.time[token], self.left[token], self.right[token] = time, a, b
            self.merges[a, b] = time, token
            spelt[token] = spelt[a] + spelt[b]
            self.ids[spelt[token]] = token
        pairs = np.array([(a << 32 | b, time) for (a, b), (time, _) in self.merges.items()], np.int64)
        self.pairs, self.pair_times = pairs[np.argsort(pairs[:, 0])].T
        self.longest = {}
        for token in self.ids:
            self.longest[token[:3]] = max(self.longest.get(token[:3], 0), len(token))
        split = content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.ascii_parts = re.compile(split.replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9"))

    def proposed(self, word: str) -> list[int]:
        """The longest token at each place of ``word``, one after another."""
        found, at = [], 0
        while at < len(word):
            end = min(len(word), at + self.longest.get(word[at : at + 3], 2))
            while end == len(word) - 1 or (token := self.ids.get(word[at:end])) is None:  # the end goes with the last character
                end -= 1
            found.append(token)
            at = end
        return found

    def compatible(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """For pairs of neighbours, whether merging would leave both as they are.

        Their merges are taken back, the latest first. Whenever the two tokens at the border could merge
        before the step just taken back, merging would have joined them instead.
        """
        good = np.ones(len(first), bool)
        open_, a, b, limit = np.arange(len(first)), first, second, np.full(len(first), NEVER)
        while len(open_):
            code = a << 32 | b
            at = np.minimum(np.searchsorted(self.pairs, code), len(self.pairs) - 1)
            across = np.where(self.pairs[at] == code, 2 * self.pair_times[at], NEVER) < limit
            good[open_[across]] = False
            left, right = self.time[a], self.time[b]
            more = ~across & (np.maximum(left, right) >= 0)
            open_, a, b, left, right = (x[more] for x in (open_, a, b, left, right))
            # Of equal merges, the one further left comes first.
            undo = left > right
            limit = np.where(undo, 2 * left, 2 * right + 1)
            a, b = np.where(undo, self.right[a], a), np.where(undo, b, self.left[b])
        return good

    def merged(self, word: str) -> list[int]:
        """The tokens of ``word`` by merging, the earliest merge first and further left before right."""
        tokens = [self.ids[x] for x in word[:-2]] + [self.ids[word[-2:]]]
        if len(tokens) > LONG_WORD:
            return self._merged_long(tokens)
        never, merge = (NEVER, -1), self.merges.get
        found = [merge(pair, never) for pair in zip(tokens, tokens[1:])]
        while found and (best := min(found)) is not never:
            i = found.index(best)
            tokens[i : i + 2] = [best[1]]
            del found[i]
            if i:
                found[i - 1] = merge((tokens[i - 1], tokens[i]), never)
            if i < len(found):
                found[i] = merge((tokens[i], tokens[i + 1]), never)
        return tokens

    def _merged_long(self, tokens: list[int]) -> list[int]:
        """As :meth:`merged`, in time that grows little faster than the word."""
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        waiting = []

        def look(i: int) -> None:
            if i >= 0 and after[i] < len(tokens) and (merge := self.merges.get((tokens[i], tokens[after[i]]))):
                heapq.heappush(waiting, (merge[0], i, merge[1], tokens[i], after[i], tokens[after[i]]))

        for i in range(len(tokens)):
            look(i)
        while waiting:
            _, i, token, first, j, second = heapq.heappop(waiting)
            if tokens[i] != first or after[i] != j or tokens[j] != second:
                continue
            tokens[i], tokens[j], after[i] = token, -1, after[j]
            if after[i] < len(tokens):
                before[after[i]] = i
            look(before[i])
            look(i)
        return [x for x in tokens if x >= 0]

    def parts(self, words: list[str]) -> Iterator[list[str | int]]:
        """For each of ``words``, the normalised pieces that are encoded one by one; special tokens as their ids."""
        alone = [BETWEEN in w or self.specials.search(w) is not None for w in words]
        plain = [w for w, single in zip(words, alone) if not single and not (w.isascii() and w.isprintable())]
        pieces, own = [], []
        between = self.split(BETWEEN)[0][0]
        for piece, _ in self.split(self.normalize(f" {BETWEEN} ".join([*plain, ""]))) if plain else ():
            if piece == between:
                pieces.append(own)
                own = []
            else:
                own.append(piece)
        together = iter(pieces)
        for word, single in zip(words, alone):
            if not single:
                yield self.ascii_parts.findall(word.lower()) if word.isascii() and word.isprintable() else next(together)
            else:
                yield [x for part in self.specials.split(word) for x in self._single(part)]

    def _single(self, part: str) -> list[str | int]:
        return [self.special[part]] if part in self.special else [piece for piece, _ in self.split(self.normalize(part))]

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word as 32-bit numbers."""
        rows = list(self.parts([w.decode("utf-8", "replace") for w in words]))
        distinct = list(dict.fromkeys(x for row in rows for x in row if isinstance(x, str)))
        found = [self.proposed(x + WORD_END) for x in distinct]
        tokens = np.fromiter((t for own in found for t in own), np.int64)
        owner = np.repeat(np.arange(len(found)), list(map(len, found)))
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        failed = inside[~self.compatible(tokens[inside], tokens[inside + 1])]
        for i in np.unique(owner[failed]).tolist():
            found[i] = self.merged(distinct[i] + WORD_END)
        ids = {x: np.array(own, np.uint32).tobytes() for x, own in zip(distinct, found)}
        return [b"".join(ids[x] if isinstance(x, str) else np.uint32(x).tobytes() for x in row) for row in rows]


def _encode(file: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    vocabulary = WordBpe(file)
    codes = WordCodes(vocabulary.encode)
    for batch in together(batches):
        ids, ends = codes.of(Words.of(batch.column("text")))
        ends = pa.array(ends, pa.int32())
        decoded = pc.binary_join(pa.ListArray.from_arrays(ends, vocabulary.written.take(pa.array(ids))), b" ")
        rows = pa.ListArray.from_arrays(ends, pa.array(ids.astype(np.int32)))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), rows, decoded.view(pa.string())], ["doc_id", "ids", "decoded"])


def encode_words(docs: DataFrame, file: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` for each row of ``docs`` (doc_id, text).

    ``decoded`` holds the ids' tokens, joined by spaces. A special token's string in a text stands for that
    token. NULL, empty and white texts have no ids and decode to an empty text. Repeated rows are encoded
    one by one. Other columns are ignored.
    """
    return texts(docs).mapInArrow(partial(_encode, file), ENCODED)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's word-end BPE ids and of the text decoded from them."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_words(spark.read.parquet(table_path(data_dir, "documents")), file)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
