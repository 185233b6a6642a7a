"""Resolve run dates and lookback windows, and assign rows to batches."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliofeed.functions.times import (
    parse_date_column,
    format_date,
    event_day,
    parse_date,
    sunday_on_or_after,
)
from heliofeed.operators.curation import (
    deduplicate_and_conform,
    loadable,
    cast_measures_to_double,
)
from heliofeed.operators.grouping import join_lookup
from heliofeed.operators.selection import (
    prefilter_by_time_prefix,
    filter_by_selection,
    with_event_day,
)
from heliofeed.schemas import FEED_FIELDS
from heliofeed.session import create_local_df
from heliofeed.settings import WEEKLY_SELECTION, Selection

EVENT_TIME_COLUMN = "time21_5"


def resolve_run_dates(requests: DataFrame) -> DataFrame:
    """Add each run's date as ``run_day`` (date) and ``process_date`` (string).

    Runs without a requested date default to their trigger date. A malformed date yields null.
    """
    run_day = F.when(
        F.isnull("requested_date"), F.expr("CAST(triggered_at AS date)")
    ).otherwise(parse_date_column("requested_date"))
    return requests.withColumn("run_day", run_day).withColumn(
        "process_date", format_date("run_day")
    )


def create_dates_df(spark: SparkSession, dates: Sequence[str]) -> DataFrame:
    """Create a DataFrame with one ``process_date`` row per date string."""
    return create_local_df(
        spark, [(date_str,) for date_str in dates], {"process_date": "string"}
    )


def explode_window_days(runs: DataFrame, lookback_days: int) -> DataFrame:
    """Explode each run into a row per ``window_day`` in ``[run_day - lookback_days, run_day]``."""
    return (
        runs.filter("run_day IS NOT NULL")
        .withColumn("window_day", F.expr(f"explode(sequence(0, {lookback_days}))"))
        .withColumn("window_day", F.expr("date_sub(run_day, window_day)"))
    )


def assign_to_dates(
    df: DataFrame, dates: Sequence[str], lookback_days: int, spread_by: str
) -> DataFrame:
    """Return each row once per ``process_date`` whose window contains its ``window_day``."""
    runs = create_dates_df(df.sparkSession, dates).withColumn(
        "run_day", parse_date_column("process_date")
    )
    window_days = explode_window_days(runs, lookback_days).drop("run_day")
    row_count = len(dates) * (lookback_days + 1)
    return join_lookup(df, window_days, "window_day", spread_by, lookup_rows=row_count)


def assign_to_sundays(df: DataFrame, lookback_days: int) -> DataFrame:
    """Like :func:`assign_to_dates` for all Sundays, using date arithmetic instead of a join."""
    return (
        df.withColumn("weeks_on", F.expr(f"explode(sequence(0, {lookback_days // 7}))"))
        .withColumn(
            "sunday",
            F.date_add(sunday_on_or_after("window_day"), F.expr("7 * weeks_on")),
        )
        .filter(f"datediff(sunday, window_day) <= {lookback_days}")
        .withColumn("process_date", format_date("sunday"))
        .drop("weeks_on", "sunday")
    )


def extract_analyses(
    analyses: DataFrame,
    dates: Sequence[str] | None,
    selection: Selection = WEEKLY_SELECTION,
    window_column: str = EVENT_TIME_COLUMN,
) -> DataFrame:
    """Extract the archived analyses for the runs on ``dates``, labelled with ``process_date``.

    If ``dates`` is ``None``, every Sunday is a run date. The lookback window applies to the event
    time, or to the timestamp column named by ``window_column``.
    """
    use_event_time = window_column == EVENT_TIME_COLUMN
    window_day = (
        event_day(EVENT_TIME_COLUMN)
        if use_event_time
        else F.expr(f"CAST({window_column} AS date)")
    )
    df = filter_by_selection(analyses, selection).withColumn("window_day", window_day)
    if dates is None:
        return assign_to_sundays(df, selection.lookback_days)
    if dates:
        run_dates = [parse_date(date_str) for date_str in dates]
        start_date = _subtract_days(min(run_dates), selection.lookback_days)
        end_date = max(run_dates)
        df = (
            prefilter_by_time_prefix(df, start_date, end_date)
            if use_event_time
            else df.filter(f"{window_column} >= TIMESTAMP_NTZ '{start_date}'").filter(
                f"{window_column} < TIMESTAMP_NTZ '{end_date}' + INTERVAL 1 DAY"
            )
        )
    return assign_to_dates(df, dates, selection.lookback_days, spread_by="analysis_id")


def clean_batches(records: DataFrame) -> DataFrame:
    """Run the transform stage on records labelled with their ``process_date``."""
    return deduplicate_batches(loadable(records))


def deduplicate_batches(records: DataFrame) -> DataFrame:
    """Deduplicate valid, complete records by batch and time string, and apply the stored schema."""
    return cast_measures_to_double(
        deduplicate_and_conform(records, within=["process_date"])
    )


def join_analyses_to_runs(
    analyses: DataFrame, requests: DataFrame, lookback_days: int
) -> DataFrame:
    """Join each analysis to the runs whose window contains it and that started at or after its
    upload, adding the run's ``run_id``, ``start_date`` and ``end_date``.
    """
    window_days = explode_window_days(
        resolve_run_dates(requests), lookback_days
    ).selectExpr(
        "window_day AS event_day",
        "run_id",
        "triggered_at",
        f"date_sub(run_day, {lookback_days}) AS start_date",
        "run_day AS end_date",
    )
    joined_df = join_lookup(
        with_event_day(analyses), window_days, "event_day", spread_by="analysis_id"
    )
    return joined_df.filter("uploaded_at <= triggered_at")


def get_expected_analyses(
    analyses: DataFrame, requests: DataFrame, selection: Selection = WEEKLY_SELECTION
) -> DataFrame:
    """Return the analyses each run should have received from the feed: those that match the
    selection, fall in its window and were uploaded by the time it started.
    """
    candidates = filter_by_selection(analyses, selection).dropDuplicates(
        ["analysis_id"]
    )
    return join_analyses_to_runs(candidates, requests, selection.lookback_days).select(
        "run_id", "start_date", "end_date", "analysis_id", *FEED_FIELDS
    )


def _subtract_days(day: date, days: int) -> date:
    return day - timedelta(days=min(days, (day - date.min).days))
