"""Encoding and decoding with a merge-type SentencePiece vocabulary, by backtracking over longest matches.

A text's pieces are what repeated merging of the best pair leaves, but need not be found that way. Any
row of pieces in which each two neighbours would be left as they are by merging is that result. So the
longest piece at a place is taken if it goes with the one before, else the next shorter one; where none
does, the piece before gives way, and the place is never tried again.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txsieve.llm.words import WordCodes, Words, texts, together
from txsieve.sources.tables import table_path

SPACE = "▁"
#: Never part of UTF-8 text.
CUT = b"\xff"
#: Pairs of pieces whose compatibility a worker remembers.
REMEMBERED_PAIRS = 1 << 19

ENCODED = "doc_id long, ids binary, decoded string"


class PieceModel:
    """The vocabulary in ``model_file``, with begin and end ids and bytes for unknown characters.

    It must put a space before a text, keep all white space, and have no piece with a space after
    another character.
    """

    def __init__(self, model_file: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        vocabulary = SentencePieceProcessor(model_file=model_file)
        self.begin, self.end = vocabulary.bos_id(), vocabulary.eos_id()
        self.ids, self.scores, self.written = {}, {}, []
        self.bytes = [vocabulary.piece_to_id(f"<0x{i:02X}>") for i in range(256)]
        value = {piece: bytes([i]) for i, piece in enumerate(self.bytes)}
        self.longest = ahocorasick.Automaton()
        for i in range(len(vocabulary)):
            piece = vocabulary.id_to_piece(i)
            special = vocabulary.is_control(i) or vocabulary.is_unknown(i)
            self.written.append(value.get(i, b"" if special else piece.replace(SPACE, " ").encode()))
            if i not in value and not special:
                self.ids[piece], self.scores[piece] = i, vocabulary.get_score(i)
                self.longest.add_word(piece, len(piece))
        self.longest.make_automaton()
        self.characters = {piece for piece in self.ids if len(piece) == 1}
        self.compatible = lru_cache(REMEMBERED_PAIRS)(self._compatible)
        self.written = pa.array(self.written, pa.binary())

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by repeated merging of the best pair, leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _compatible(self, first: str, second: str) -> bool:
        return self.merged(first + second) == [first, second]

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text of known characters."""
        if text in self.ids and len(text) < 3:
            return [text]
        starting = [[] for _ in text]
        for last, length in self.longest.iter(text):
            starting[last - length + 1].append(length)  # shorter ones first
        found, at, failed = [], 0, bytearray(len(text) + 1)
        while at < len(text):
            lengths = starting[at]
            while lengths:
                end = at + lengths.pop()
                piece = text[at:end]
                if not failed[end] and (not found or self.compatible(found[-1], piece)):
                    found.append(piece)
                    at = end
                    break
            else:
                failed[at] = 1
                at -= len(found.pop())
        return found

    def encode(self, text: str) -> list[int]:
        """Ids of a part of a text in which spaces are written as ``SPACE``."""
        if self.characters.issuperset(text):
            return [self.ids[x] for x in self.pieces(text)]
        ids = []
        for known, run in groupby(text, self.characters.__contains__):
            run = "".join(run)
            ids += [self.ids[x] for x in self.pieces(run)] if known else [self.bytes[x] for x in run.encode()]
        return ids

    def encode_all(self, words: list[bytes]) -> list[bytes]:
        return [array("I", self.encode(x.decode("utf-8", "replace"))).tobytes() for x in words]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The texts of rows of ids, given one after another; row i has ends[i]:ends[i+1]."""
        rows = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), self.written.take(pa.array(ids)))
        return pc.replace_substring_regex(pc.binary_join(rows, b""), r"\A ", "", max_replacements=1)


def parts(texts: pa.Array) -> Words:
    """Parts of UTF-8 ``texts`` that no piece crosses: runs of spaces with what follows, and line ends."""
    space = SPACE.encode()
    marked = pc.replace_substring(pc.replace_substring(texts, b" ", CUT + space), b"\n", CUT + b"\n" + CUT)
    marked = pc.binary_join_element_wise(pa.scalar(space), marked, pa.scalar(b""))
    # A space that follows a space stays with it.
    split = pc.split_pattern(pc.replace_substring(marked, space + CUT, space), CUT)
    words = split.flatten().dictionary_encode()
    numbers, counts = words.indices.to_numpy(), split.value_lengths().to_numpy(zero_copy_only=False)
    return Words(numbers, np.concatenate(([0], np.cumsum(counts))), words.dictionary)


def _encode(model_file: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    model = PieceModel(model_file)
    codes = WordCodes(model.encode_all)
    for batch in together(batches):
        data = batch.column("text")
        ids, ends = codes.of(parts(data))
        rows = [
            np.concatenate(([model.begin], ids[start:end] if size else [], [model.end])).astype(np.uint32)
            for start, end, size in zip(ends, ends[1:], pc.binary_length(data).to_pylist())
        ]
        ends = np.concatenate(([0], np.cumsum([len(x) for x in rows])))
        decoded = model.decode(np.concatenate(rows), ends).view(pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([x.tobytes() for x in rows], pa.binary()), decoded], ["doc_id", "ids", "decoded"]
        )


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` for each row of ``docs`` (doc_id, text).

    ``ids`` holds the text's ids between the begin and the end id, as little-endian 32-bit numbers, and
    ``decoded`` the text that they stand for. NULL and empty texts have these two ids only. Repeated rows
    are encoded one by one. Other columns are ignored.
    """
    return texts(docs).mapInArrow(partial(_encode, model_file), ENCODED)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(spark.read.parquet(table_path(data_dir, "documents")), model_file)
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
