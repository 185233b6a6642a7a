"""Filters that apply a run's selection criteria to analyses."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliofeed.functions.records import is_at_least
from heliofeed.functions.times import event_day
from heliofeed.settings import ALL_CATALOGS, Selection

_MAX_PREFIX_MONTHS = 3


def most_accurate(analyses: DataFrame) -> DataFrame:
    """Keep analyses flagged as most accurate."""
    return analyses.filter("isMostAccurate = true")


def filter_by_minimum(analyses: DataFrame, measure: str, min_value: float) -> DataFrame:
    """Keep analyses whose ``measure`` is at least ``min_value``."""
    return analyses.filter(is_at_least(measure, min_value))


def in_catalog(analyses: DataFrame, catalog: str) -> DataFrame:
    """Filter by exact catalog match. ``ALL`` keeps every row, including null catalogs."""
    return (
        analyses
        if catalog == ALL_CATALOGS
        else analyses.filter(F.col("catalog") == catalog)
    )


def filter_by_selection(analyses: DataFrame, selection: Selection) -> DataFrame:
    """Apply the selection's accuracy flag, minimum value and catalog filters, regardless of date."""
    if selection.most_accurate_only:
        analyses = most_accurate(analyses)
    analyses = filter_by_minimum(analyses, "speed", selection.min_speed)
    analyses = filter_by_minimum(analyses, "halfAngle", selection.min_half_angle)
    return in_catalog(analyses, selection.catalog)


def build_selection_conditions(selection: Selection) -> dict[str, Column]:
    """Return the predicates of :func:`filter_by_selection` by name, for per-filter row counts."""
    any_flag = not selection.most_accurate_only
    any_catalog = selection.catalog == ALL_CATALOGS
    return {
        "most_accurate": F.lit(any_flag) | F.col("isMostAccurate"),
        "fast_enough": is_at_least("speed", selection.min_speed),
        "wide_enough": is_at_least("halfAngle", selection.min_half_angle),
        "in_catalog": F.lit(any_catalog)
        | F.col("catalog").eqNullSafe(selection.catalog),
    }


def with_event_day(analyses: DataFrame) -> DataFrame:
    """Add ``event_day``, parsed from the event time, and drop rows whose time is malformed."""
    return analyses.withColumn("event_day", event_day("time21_5")).filter(
        "event_day IS NOT NULL"
    )


def prefilter_by_time_prefix(
    analyses: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Drop analyses whose event time prefix places them outside the date range.

    Unlike a predicate on the parsed time, this one can be pushed down to skip Parquet row groups.
    """
    start_month, end_month = (
        day.year * 12 + day.month - 1 for day in (start_date, end_date)
    )
    if end_month - start_month >= _MAX_PREFIX_MONTHS:
        return analyses.filter(
            f"time21_5 BETWEEN '{start_date.year:04}-' AND '{end_date.year:04}.'"
        )
    months = [
        (month // 12, month % 12 + 1) for month in range(start_month, end_month + 1)
    ]
    prefixes = {
        f"{year:04}-{text}-"
        for year, month in months
        for text in (month, f"{month:02}")
    }
    return analyses.filter(
        " OR ".join(f"startswith(time21_5, '{p}')" for p in sorted(prefixes))
    )


def filter_by_event_day(
    analyses: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Keep analyses whose event day is between ``start_date`` and ``end_date``, inclusive."""
    return prefilter_by_time_prefix(analyses, start_date, end_date).filter(
        event_day("time21_5").between(start_date, end_date)
    )
