"""Strict reading of payloads, times in UTC under other session zones, and replays of written outputs."""

import datetime as dt
import math

import pytest
from txsieve.functions.payload import parse_once, parse_transaction
from txsieve.operators import metrics
from txsieve.plans.replay import read_classified, read_partials


@pytest.fixture
def jakarta(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Jakarta")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def read(spark, text):
    rows = spark.createDataFrame([(text,)], "raw string").select(parse_once(parse_transaction("raw")).alias("p"))
    return rows.first().p


# Deliberately broken payloads, made up for the test.
@pytest.mark.parametrize(
    "text", [ "{'user_id':'U1'}", "null", "", "7", None]
)
def test_only_one_whole_object_is_read(spark, text):
    assert read(spark, text) is None


def test_quoted_numbers_are_no_amounts(spark):
    assert read(spark, '{"amount": "NaN", "source": "web"}').asDict() == {
        "user_id": None, "amount": None, "timestamp": None, "source": "web",
    }
    assert read(spark, '{"amount":"Infinity"}').amount is None
    assert math.isnan(read(spark, '{"amount":NaN}').amount)


def test_window_report_is_in_utc(spark, jakarta):
    start = dt.datetime(2026, 3, 2, 23, 59, tzinfo=dt.timezone.utc)
    totals = spark.createDataFrame(
        [(start, start + dt.timedelta(minutes=1), 1200, 2.5)], "window_start timestamp, window_end timestamp, trx_count long, total_amount double"
    )
    assert tuple(metrics.window_report(totals).first()) == ("2026-03-02 23:59:00", "2026-03-03 00:00:00", "1,200", "2")


def standing(spark, paths):
    """Offsets by batch and side, and the partial totals."""
    records = sorted((r.batch_id % 10, r.is_valid, r.kafka_offset) for r in read_classified(spark, paths).collect())
    return records, sorted((r.batch_id % 10, r.trx_count, r.total_amount) for r in read_partials(spark, paths).collect())
