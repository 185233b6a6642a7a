"""Weekly load of a user activity feed, which also serves as an example of adding a new feed."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliofeed.functions.times import format_time, format_date
from heliofeed.operators.batching import assign_to_dates, assign_to_sundays
from heliofeed.operators.constraints import Constraints
from heliofeed.operators.grouping import top_row_per_key
from heliofeed.plans.stages import run_stages
from heliofeed.schemas import MAX_NOTE_LENGTH, Schema
from heliofeed.settings import WEEKLY_SELECTION, Monitoring, AlertRule
from heliofeed.warehouse.batches import BatchTable
from heliofeed.warehouse.catalog import Warehouse
from heliofeed.warehouse.journal import Journal

KEY_COLUMNS = ("user_id", "datetime_event")
ACTIVITY_SCHEMA: Schema = {
    "process_date": "string",
    "user_id": "bigint",
    "datetime_event": "string",
    "event_id": "bigint",
    "type_event": "string",
    "value": "double",
    "props": "string",
    "date_event": "string",
    "time_event": "string",
}


def build_value_rule(max_value: str) -> AlertRule:
    """Build the feed's only alert rule, an upper threshold on ``value``."""
    return AlertRule(
        "value", "value", max_value, "Max value", "ETL MAX VALUE EXCEEDED", "double"
    )


def extract(events: DataFrame, dates: Sequence[str] | None) -> DataFrame:
    """Drop events with nulls and emit the rest once per weekly window that contains them."""
    complete_df = events.dropna().withColumn("window_day", F.expr("CAST(ts AS date)"))
    if dates is None:
        return assign_to_sundays(complete_df, WEEKLY_SELECTION.lookback_days)
    return assign_to_dates(
        complete_df, dates, WEEKLY_SELECTION.lookback_days, spread_by="event_id"
    )


def transform(events: DataFrame) -> DataFrame:
    """Keep the highest-value event per batch, user and minute, and map it to the table schema."""
    truncated_df = events.selectExpr(
        "process_date",
        "user_id",
        "make_timestamp_ntz(year(ts), month(ts), day(ts), hour(ts), minute(ts), 0) AS moment",
        "event_id",
        "event_type AS type_event",
        "value",
        f"left(props, {MAX_NOTE_LENGTH}) AS props",
    )
    return (
        top_row_per_key(truncated_df, ["process_date", "user_id", "moment"], ["value"])
        .withColumns(
            {"date_event": format_date("moment"), "time_event": format_time("moment")}
        )
        .withColumn(
            "datetime_event", F.expr("date_event || 'T' || left(time_event, 5) || 'Z'")
        )
    )


def load_activity(
    events: DataFrame,
    warehouse: Warehouse,
    monitoring: Monitoring,
    dates: Sequence[str] | None = None,
) -> BatchTable:
    """Load the weekly batches for ``dates`` (all by default) and return the table."""
    table = BatchTable(
        warehouse,
        "activity",
        ACTIVITY_SCHEMA,
        KEY_COLUMNS,
        Constraints(not_null=KEY_COLUMNS),
    )
    journal = Journal(warehouse, monitoring, table.name)
    run_stages(partial(extract, events), transform, table, journal, dates)
    return table
