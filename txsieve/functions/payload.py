"""Column functions for the message envelope, the JSON payload and event time.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txsieve.constants import (
    EVENT_TIME_LENGTH,
    EVENT_TIME_PATTERN,
    EVENT_TIME_REGEX,
    TRANSACTION_SCHEMA,
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(c: str | Column) -> Column:
    """Bytes decoded as UTF-8, each invalid sequence replaced by U+FFFD; NULL stays NULL."""
    return F.make_valid_utf8(_col(c).cast("string"))


def parse_event_time(c: str | Column) -> Column:
    """Instant of a ``yyyy-MM-ddTHH:mm:ssZ`` text ('T'/'Z' either case) read as UTC.

    The layout is checked exactly first (no spaces, fractions, offsets or
    one-digit fields), then the pattern letter ``X`` reads the trailing Z as UTC
    whatever the session zone. Impossible dates give NULL; nothing throws.
    """
    text = _col(c)
    shaped = (F.length(text) == EVENT_TIME_LENGTH) & text.rlike(EVENT_TIME_REGEX)
    return F.when(shaped, F.try_to_timestamp(F.upper(text), F.lit(EVENT_TIME_PATTERN)))


# A mark put behind the text: it is only read as the second of two elements if the text is one whole value.
_END = "_end_of_text"
_PARSE_SCHEMA = T.ArrayType(T.StructType([*TRANSACTION_SCHEMA.fields, T.StructField(_END, T.IntegerType(), True)]))
# Names that some JSON readers take for numbers although they are quoted.
_QUOTED_NUMBER = r'"amount"\s*:\s*"'


def parse_transaction(raw: str | Column) -> Column:
    """Struct of the payload fields read from JSON text; NULL unless the text is one whole JSON object.

    Names are case-sensitive; a JSON number in a text field keeps its text, and an
    amount that is not a JSON number is NULL (a bare NaN is a number, a quoted one is not).
    """
    text = _col(raw)
    marked = F.concat(F.lit("["), text, F.lit(f',{{"{_END}":1}}]'))
    parsed = F.from_json(marked, _PARSE_SCHEMA, {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})

    def fields(values: Column) -> Column:
        first = F.get(values, F.lit(0))
        whole = (F.size(values) == 2) & (F.get(values, F.lit(1)).getField(_END) == 1) & first.isNotNull()
        amount = first.getField("amount")
        quoted = (F.isnan(amount) | (F.abs(amount) == float("inf"))) & text.rlike(_QUOTED_NUMBER)
        return F.when(whole, first.dropFields(_END).withField("amount", F.when(~F.coalesce(quoted, F.lit(False)), amount)))

    # The lambda lets the parsed array be named without parsing again for each use.
    return F.get(F.transform(F.array(parsed), fields), F.lit(0))


def parse_once(parsed: Column) -> Column:
    """The parsed struct as a generated column, so the JSON is parsed once per row.

    Filters on fields of a plain projected struct are pushed below the
    projection with the parse copied into them, re-parsing the text for every
    reference. Spark keeps filters on a generator's output above the generator,
    so the one-element explode pins the parse in place; it yields exactly one
    row per input row, a NULL struct included.
    """
    return F.explode(F.array(parsed))


def utc_text(ts: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of an instant in UTC, whatever the session zone."""
    since = F.make_dt_interval(secs=F.unix_seconds(_col(ts)).cast("decimal(18,6)"))
    return F.substring((F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since).cast("string"), 1, 19)


def batch_of(ts: str | Column, seconds: int) -> Column:
    """Replay micro-batch id of a broker time: floor(epoch seconds / ``seconds``)."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(seconds * 1_000_000)).cast("long")


def to_json_value(columns: list[str]) -> Column:
    """One JSON object text of ``columns``; NULL fields are omitted, times are ISO-8601 with zone."""
    return F.to_json(
        F.struct(*[F.col(c) for c in columns]),
        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "true"},
    )
