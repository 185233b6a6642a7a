"""The transform stage: validate, deduplicate and conform raw records to the warehouse schema."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliofeed.functions.records import (
    first_failed_check_sql,
    is_complete,
    is_valid,
    build_value_checks,
)
from heliofeed.functions.times import format_time, format_date, event_time
from heliofeed.operators.grouping import top_row_per_key
from heliofeed.schemas import FEED_FIELDS, MEASURES, MAX_NOTE_LENGTH, COLUMN_RENAMES

# Among records with the same time string, keep the highest speed, then the largest half-angle.
DEDUP_ORDER_COLUMNS = ("speed", "halfAngle")


def with_validation_error(records: DataFrame) -> DataFrame:
    """Add the ``reason`` and ``field_name`` of the first failed check; null for valid records."""
    validated_df = records.withColumn(
        "fault", F.expr(first_failed_check_sql(build_value_checks()))
    )
    return validated_df.select(*records.columns, "fault.*")


def drop_incomplete(records: DataFrame) -> DataFrame:
    """Drop records with a null or NaN in any feed field."""
    return records.filter(is_complete())


def loadable(records: DataFrame) -> DataFrame:
    """Return the records that are both valid and complete."""
    return drop_incomplete(records).filter(is_valid())


def deduplicate_by_time(records: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Keep one record per exact time string and combination of the ``within`` columns, if any.

    Drop incomplete records first. Otherwise one could be selected here and filtered out later,
    leaving no record for its key.
    """
    return top_row_per_key(records, [*within, "time21_5"], DEDUP_ORDER_COLUMNS)


def rename_fields(records: DataFrame) -> DataFrame:
    """Rename the feed fields to their warehouse column names."""
    return records.withColumnsRenamed(COLUMN_RENAMES)


def truncate_note(records: DataFrame) -> DataFrame:
    """Truncate the note to the maximum length that the warehouse stores."""
    return records.withColumn("note", F.expr(f"left(note, {MAX_NOTE_LENGTH})"))


def split_event_time(records: DataFrame) -> DataFrame:
    """Set ``date_event`` and ``time_event`` from ``datetime_event``; null if it is malformed."""
    return (
        records.withColumn("moment", event_time("datetime_event"))
        .withColumns(
            {"date_event": format_date("moment"), "time_event": format_time("moment")}
        )
        .drop("moment")
    )


def cast_measures_to_double(records: DataFrame) -> DataFrame:
    """Cast the 32-bit float measures to the doubles that the warehouse stores."""
    return records.withColumns({name: F.expr(f"double({name})") for name in MEASURES})


def with_process_date(records: DataFrame, run_date: date) -> DataFrame:
    """Add the run date to every record as ``process_date``."""
    return records.withColumn("process_date", F.lit(run_date.isoformat()))


def reshape(records: DataFrame) -> DataFrame:
    """Rename the fields, truncate the note and split the event time."""
    return split_event_time(truncate_note(rename_fields(records)))


def to_stored_schema(records: DataFrame) -> DataFrame:
    """Convert records to the warehouse schema, except for ``id``. Other columns pass through."""
    return cast_measures_to_double(reshape(records))


def curate(records: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Run the full transform: validate, drop incomplete records, deduplicate and reshape."""
    return deduplicate_and_conform(loadable(records), within)


def deduplicate_and_conform(
    records: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate and reshape records that are valid and complete.

    Notes are truncated before deduplication to avoid sorting and shuffling the discarded text.
    """
    candidates = truncate_note(records.select(*within, *FEED_FIELDS))
    return split_event_time(rename_fields(deduplicate_by_time(candidates, within)))
