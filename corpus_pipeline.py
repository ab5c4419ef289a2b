"""Prepare a corpus for training: from raw documents to packed token sequences.

Each stage reads what the one before has written, and works on all that it kept: documents of poor
quality go, then exact and near copies; secrets are masked; the rest is packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from txsieve.llm import exact_copies, fertility, jaccard_join, packing, secrets
from txsieve.session import new_run_dir
from txsieve.sources.tables import table_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return fertility.keep_quality(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each different text."""
    return exact_copies.drop_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return jaccard_join.drop_similar(docs, percent=80, shingle_words=5)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    return secrets.redact(docs, secrets.train(secrets.training_samples(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("n-gram Jaccard join", near_dedup),
    ("secret scans", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents of ``sf_dir`` through all stages; each one's result is kept in the shared folder.

    Missing, empty and wordless texts go in the first stage, so no pieces come of them; an empty table gives
    an empty result. Columns besides ``doc_id``, ``text``, ``lang`` and ``n_chars`` may have any names.
    """
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
