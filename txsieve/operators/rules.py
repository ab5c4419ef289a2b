"""Validation rules and first-match validation.

A rule is an error code with a predicate ``Column`` that is true when a row
fails. ``validate`` folds an ordered rule list into one CASE expression, so a
row gets the code of the first rule it fails and the whole check is a single
projection that Catalyst keeps in one codegen stage.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txsieve.constants import (
    ALLOWED_SOURCES,
    AMOUNT_MAX,
    AMOUNT_MIN,
    INVALID_AMOUNT_RANGE,
    INVALID_SOURCE,
    INVALID_TIMESTAMP_FORMAT,
    MALFORMED_PAYLOAD,
    MISSING_AMOUNT,
    MISSING_TIMESTAMP,
    MISSING_USER_ID,
)


@dataclass(frozen=True)
class Rule:
    """An error code and the predicate that marks a failing row (never NULL)."""

    code: str
    failed: Column


def _never_null(predicate: Column) -> Column:
    return F.coalesce(predicate, F.lit(False))


def missing_text(column: str, code: str) -> Rule:
    """Fails when the text is NULL, empty or only U+0020 spaces (a tab passes)."""
    c = F.col(column)
    return Rule(code, _never_null(c.isNull() | (F.trim(c) == "")))


def missing_value(column: str, code: str) -> Rule:
    """Fails when the value is NULL (NaN, zero and negatives pass)."""
    return Rule(code, F.col(column).isNull())


def unparsed(parsed_column: str, code: str) -> Rule:
    """Fails when a parsed column is NULL, e.g. an event time that did not parse."""
    return Rule(code, F.col(parsed_column).isNull())


def out_of_range(column: str, low: float, high: float, code: str) -> Rule:
    """Fails when a non-NULL number is below ``low``, above ``high`` or NaN; both ends pass."""
    c = F.col(column)
    return Rule(code, _never_null(c.isNotNull() & (F.isnan(c) | (c < low) | (c > high))))


def not_allowed(column: str, allowed: Sequence[str], code: str, reject_null: bool = False) -> Rule:
    """Fails when the text is not exactly one of ``allowed``.

    A NULL value passes unless ``reject_null`` is set.
    """
    c = F.col(column)
    outside = c.isNotNull() & ~c.isin(list(allowed))
    if reject_null:
        outside = outside | c.isNull()
    return Rule(code, _never_null(outside))


def flagged(column: str, code: str) -> Rule:
    """Fails when a boolean column is true, e.g. a malformed-payload flag."""
    return Rule(code, _never_null(F.col(column)))


def rule_missing_user_id(column: str = "user_id") -> Rule:
    return missing_text(column, MISSING_USER_ID)


def rule_missing_amount(column: str = "amount") -> Rule:
    return missing_value(column, MISSING_AMOUNT)


def rule_missing_timestamp(column: str = "timestamp") -> Rule:
    return missing_text(column, MISSING_TIMESTAMP)


def rule_timestamp_format(parsed_column: str = "event_time", text_column: str = "timestamp") -> Rule:
    """Fails when the time text does not parse in the strict layout (NULL and blank text included)."""
    return Rule(INVALID_TIMESTAMP_FORMAT, F.col(parsed_column).isNull())


def rule_amount_range(column: str = "amount", low: float = AMOUNT_MIN, high: float = AMOUNT_MAX) -> Rule:
    return out_of_range(column, low, high, INVALID_AMOUNT_RANGE)


def rule_allowed_source(
    column: str = "source", allowed: Sequence[str] = ALLOWED_SOURCES, reject_null: bool = False
) -> Rule:
    return not_allowed(column, allowed, INVALID_SOURCE, reject_null)


def rule_malformed_payload(flag_column: str = "malformed") -> Rule:
    return flagged(flag_column, MALFORMED_PAYLOAD)


def transaction_rules(reject_null_source: bool = False, malformed_first: bool = False) -> list[Rule]:
    """The transaction rule list in priority order.

    ``reject_null_source`` also rejects a missing source; ``malformed_first``
    puts a malformed-payload rule (reading a ``malformed`` column) before all others.
    """
    rules = [
        rule_missing_user_id(),
        rule_missing_amount(),
        rule_missing_timestamp(),
        rule_timestamp_format(),
        rule_amount_range(),
        rule_allowed_source(reject_null=reject_null_source),
    ]
    if malformed_first:
        rules.insert(0, rule_malformed_payload())
    return rules


def first_failure(rules: Sequence[Rule]) -> Column:
    """Code of the first failing rule, else NULL."""
    expr = None
    for rule in rules:
        expr = F.when(rule.failed, F.lit(rule.code)) if expr is None else expr.when(rule.failed, F.lit(rule.code))
    return expr.otherwise(F.lit(None).cast("string"))


def validate(df: DataFrame, rules: Sequence[Rule], reason: str = "error_reason", valid: str = "is_valid") -> DataFrame:
    """Add ``error_reason`` (first failing rule's code, NULL when none) and ``is_valid``."""
    return df.withColumn(reason, first_failure(rules)).withColumn(valid, F.col(reason).isNull())


def apply_rule(df: DataFrame, rule: Rule, keys: Sequence[str], out: str = "failed") -> DataFrame:
    """Evaluate one rule on its own: ``keys`` plus a never-NULL ``failed`` flag."""
    return df.select(*keys, rule.failed.alias(out))
