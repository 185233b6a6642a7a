"""Helpers for truncating text to warehouse limits and quoting it for SQL."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_text(column: str, max_chars: int, max_bytes: int) -> Column:
    """Truncate text to the longest prefix within both limits, without splitting a code point.

    Truncating by bytes may leave a partial code point. It still counts as a character,
    so the prefix with that many characters either fits or is exactly one character too long.
    """
    byte_prefix = (
        f"substring(CAST(left({column}, {max_chars}) AS binary), 1, {max_bytes})"
    )
    char_count = f"length(CAST({byte_prefix} AS string))"
    splits_code_point = f"octet_length(left({column}, {char_count})) > {max_bytes}"
    return F.expr(f"left({column}, {char_count} - IF({splits_code_point}, 1, 0))")


def sql_text(value: str) -> str:
    """Quote and escape a Python string as a Spark SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_safe_in_sql(column: str, values: Iterable[str | None]) -> str:
    """Build an ``IN`` predicate that never evaluates to null. ``values`` may include ``None``."""
    values = set(values)
    literals = ", ".join(map(sql_text, sorted(values - {None})))
    in_clause = f"{column} IN ({literals})" if literals else "false"
    null_guard = "IS NULL OR" if None in values else "IS NOT NULL AND"
    return f"({column} {null_guard} {in_clause})"
