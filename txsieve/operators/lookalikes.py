"""Accounts whose user ids look alike but aren't the same text."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txsieve.operators.metrics import accepted

# Executors get these functions by value, so the library need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def plain_id(user_id: str) -> str:
    """``user_id`` without differences of character width, invisible characters, outer white space or case."""
    text = unicodedata.normalize("NFKC", user_id)
    return "".join(c for c in text if unicodedata.category(c) != "Cf").strip(WHITE_SPACE).lower()


def plain_ids(user_ids: pd.Series) -> pd.Series:
    return user_ids.map(plain_id)


def lookalike_user_ids(classified: DataFrame) -> DataFrame:
    """Accounts with more than one spelling among the accepted records, each totalled once.

    Records are summed up by spelling first, so that each different text is taken to its plain form once.
    ``main_user_id`` is the spelling with most records, of equals the smallest.
    """
    spellings = accepted(classified).groupBy("user_id").agg(F.count("*").alias("records"), F.sum("amount").alias("amount"))
    account = F.pandas_udf(plain_ids, "string")
    accounts = spellings.withColumn("account_id", account("user_id")).groupBy("account_id").agg(
        F.min(F.struct(-F.col("records"), "user_id")).getField("user_id").alias("main_user_id"),
        F.count("*").alias("spellings"),
        F.sum("records").alias("trx_count"),
        F.sum("amount").alias("total_amount"),
        (F.sum("records") - F.max("records")).alias("stray_count"),
    )
    return accounts.where("spellings > 1")
