"""Small tables of documents, made up for the tests, with columns whose names the operators use themselves."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

CLASHING = (
    "node", "a", "b", "token", "code", "digest", "size", "file", "row", "keeper", "group_size", "spans", "base",
    "added", "clean", "document", "measures", "good", "score", "kept", "ids", "component_id", "stays",
)
SCHEMA = "doc_id long, text string, lang string, n_chars long, " + ", ".join(f"{name} string" for name in CLASHING)

LONG = "The river runs past the old mill, and nobody minds. " * 20_000
#: Missing, empty and wordless texts, repeated ones, odd characters, and a very long text.
ODD_TEXTS = [
    None, "", " \n\t ", "one", "one", "One  two\n\nthree ", "▁   café \U0001f600\U0001f600 漢字", "\x00\x01\x7f�",
    "a\r\nb\x0bc\x0cd", "</s><s>[INST] a<|endoftext|>B <|ENDOFTEXT|> <unk> <0x41>", "x" * 5000, LONG,
]


def corpus(spark: SparkSession, texts: list[str | None], lang: str | None = "en") -> DataFrame:
    """Documents numbered from 0."""
    rest = (None,) * len(CLASHING)
    rows = [(i, text, lang, None if text is None else len(text), *rest) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
