"""Date and time helpers for the feed.

Feed timestamps look like ``2024-01-09T02:03Z``, sometimes without zero padding. The ``Z`` is a
literal, so values are stored as TIMESTAMP_NTZ and never passed to functions such as
``date_format``, ``date_trunc`` or ``timestampdiff``, which convert through the session time zone
and shift values that fall in daylight-saving gaps.
"""

import re
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast validates dates but accepts many other formats; these patterns enforce the format.
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + "T[0-9]{1,2}:[0-9]{1,2}Z"


def event_time_sql(column: str) -> str:
    """Return :func:`event_time` as a SQL string, for use inside a larger expression."""
    return (
        rf"IF({column} RLIKE r'\A{_TIMESTAMP_PATTERN}\z', "
        f"try_cast(replace({column}, 'Z', '') AS timestamp_ntz), NULL)"
    )


def event_time(column: str) -> Column:
    """Parse a feed time string to a minute-precision timestamp, or null if malformed."""
    return F.expr(event_time_sql(column))


def event_day(column: str) -> Column:
    """Parse a feed time string to a date, or null if malformed."""
    return F.expr(f"CAST({event_time_sql(column)} AS date)")


def parse_date_column(column: str) -> Column:
    """Parse a date string such as ``2024-2-4`` to a date, or null if malformed."""
    return F.expr(
        rf"IF({column} RLIKE r'\A{_DATE_PATTERN}\z', try_cast({column} AS date), NULL)"
    )


def format_date(column: str) -> Column:
    """Format a date or timestamp as ``yyyy-MM-dd``."""
    return F.expr(f"CAST(CAST({column} AS date) AS string)")


def format_month(column: str) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return F.expr(f"left(CAST(CAST({column} AS date) AS string), 7)")


def format_time(column: str) -> Column:
    """Format a timestamp's time of day as ``HH:mm:ss``."""
    return F.expr(f"substring(CAST({column} AS string), 12, 8)")


def seconds_between(start: str, end: str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return F.expr(f"CAST({end} - {start} AS bigint)")


def week_start(column: str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.expr(f"date_sub(CAST({column} AS date), weekday(CAST({column} AS date)))")


def sunday_on_or_after(column: str) -> Column:
    """Return the first Sunday on or after a date."""
    return F.expr(f"date_add({column}, 6 - weekday({column}))")


def parse_date(text: str) -> date:
    """Parse a job's date parameter using the same format as :func:`parse_date_column`."""
    if not re.fullmatch(_DATE_PATTERN, text):
        raise ValueError(f"{text!r} is not a date of the form yyyy-MM-dd")
    return date(*map(int, text.split("-")))


def is_valid_date(text: str) -> bool:
    """Return whether :func:`parse_date` accepts the string."""
    try:
        parse_date(text)
    except ValueError:
        return False
    return True


def today() -> date:
    """Return the current UTC date, which is the default run date."""
    return datetime.now(timezone.utc).date()


def list_sundays(start_date: date, end_date: date) -> list[date]:
    """List the weekly run dates (Sundays) from ``start_date`` to ``end_date``, inclusive."""
    first_sunday = start_date + timedelta(days=6 - start_date.weekday())
    return [
        first_sunday + timedelta(days=days)
        for days in range(0, (end_date - first_sunday).days + 1, 7)
    ]
