"""Validation checks and predicates for feed records and their measures.

Spark orders NaN above every number, so each comparison here excludes it explicitly.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from heliofeed.functions.text import sql_text
from heliofeed.functions.times import event_time_sql
from heliofeed.schemas import (
    FEED_FIELDS,
    MEASURES,
    REQUIRED_FIELDS,
    TEXT_FIELDS,
    MAX_TEXT_LENGTH,
)


class ValidationCheck(NamedTuple):
    """A validation rule, with a SQL condition that is true when a record violates it."""

    reason: str
    field: str | None
    condition: str


def build_value_checks(prefix: str = "") -> list[ValidationCheck]:
    """Build the validation checks for a typed record, in reporting order.

    ``prefix`` qualifies the field names, as in ``"record."``. The note has no length check
    because it is truncated on load.
    """
    length_limited_fields = [
        name for name in TEXT_FIELDS if name not in ("time21_5", "note")
    ]
    return [
        *(
            ValidationCheck("missing_required", name, f"{prefix}{name} IS NULL")
            for name in REQUIRED_FIELDS
        ),
        ValidationCheck(
            "bad_time", "time21_5", f"{event_time_sql(prefix + 'time21_5')} IS NULL"
        ),
        *(
            ValidationCheck("too_long", name, too_long_sql(prefix + name))
            for name in length_limited_fields
        ),
    ]


def too_long_sql(column: str) -> str:
    """Return SQL that checks whether text exceeds the warehouse's length limit.

    The byte length is checked first to avoid counting characters for most values.
    """
    return (
        f"{column} IS NOT NULL AND octet_length({column}) > {MAX_TEXT_LENGTH} "
        f"AND length({column}) > {MAX_TEXT_LENGTH}"
    )


def first_failed_check_sql(checks: Sequence[ValidationCheck]) -> str:
    """Return SQL for the first failed check's ``reason`` and ``field_name`` struct, or null."""
    when_clauses = (
        f"WHEN {condition} THEN struct('{reason}' AS reason, "
        f"{sql_text(field) if field else 'string(NULL)'} AS field_name)"
        for reason, field, condition in checks
    )
    return f"CASE {' '.join(when_clauses)} END"


def is_valid_sql(prefix: str = "") -> str:
    """Return :func:`is_valid` as a SQL string, for use inside a larger expression."""
    return " AND ".join(
        f"NOT ({check.condition})" for check in build_value_checks(prefix)
    )


def is_valid() -> Column:
    """Check that a record has its required fields, a well-formed time and no oversized text."""
    return F.expr(is_valid_sql())


def is_missing_sql(field: str) -> str:
    """Return SQL that checks whether a feed field is null or, for a measure, NaN."""
    return (
        f"({field} IS NULL OR isnan({field}))"
        if field in MEASURES
        else f"({field} IS NULL)"
    )


def is_complete() -> Column:
    """Check that no feed field, required or optional, is null or NaN. Empty strings are allowed."""
    return F.expr(" AND ".join(f"NOT {is_missing_sql(field)}" for field in FEED_FIELDS))


def has_ejection_id() -> Column:
    """Check that a record has a non-empty ejection id."""
    return F.expr("associatedCMEID != ''")


def is_finite(*columns: str) -> Column:
    """Check that none of the columns is null, NaN or infinite."""
    return F.expr(" AND ".join(f"abs({column}) < double('inf')" for column in columns))


def finite_or_null(column: str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return F.expr(f"IF(abs({column}) < double('inf'), {column}, NULL)")


def is_at_least(column: str, min_value: float) -> Column:
    """Check that a 32-bit measure is at least ``min_value``. Null and NaN never match."""
    return F.expr(f"{column} >= float('{float(min_value)}') AND NOT isnan({column})")


def exceeds(column: str, threshold: str | float, precision: str = "float") -> Column:
    """Check that a value exceeds ``threshold`` cast to ``precision``. Null and NaN never match."""
    return F.expr(
        f"{column} > CAST('{float(threshold)}' AS {precision}) AND NOT isnan({column})"
    )
