"""Queries that apply each load step in isolation to a full table, to inspect its effect."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from heliofeed.operators import alerts, curation, selection
from heliofeed.operators.batching import clean_batches, extract_analyses
from heliofeed.operators.numbering import highest_id, with_sequential_ids
from heliofeed.queries.standard import PREVIEW_ROWS, RULES, RUN_DATE
from heliofeed.reports import quality
from heliofeed.schemas import STORED_SCHEMA, drop_fields
from heliofeed.settings import WEEKLY_SELECTION
from heliofeed.sources import tables

CATALOG = "MAIN_DESK"


def run_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's date, its window and the number of archive rows in that window."""
    analyses = tables.analyses(spark, data_dir)
    requests = tables.run_requests(spark, data_dir)
    return quality.count_rows_per_run_window(analyses, requests)


def filter_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analyses whose event day is within the run date's lookback window."""
    start_date = RUN_DATE - timedelta(days=WEEKLY_SELECTION.lookback_days)
    return selection.filter_by_event_day(
        tables.analyses(spark, data_dir), start_date, RUN_DATE
    )


def filter_most_accurate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analyses that are flagged most accurate."""
    return selection.most_accurate(tables.analyses(spark, data_dir))


def filter_min_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analyses that meet the load's minimum speed."""
    return selection.filter_by_minimum(
        tables.analyses(spark, data_dir), "speed", WEEKLY_SELECTION.min_speed
    )


def filter_min_half_angle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analyses that meet the load's minimum half-angle."""
    analyses = tables.analyses(spark, data_dir)
    return selection.filter_by_minimum(
        analyses, "halfAngle", WEEKLY_SELECTION.min_half_angle
    )


def filter_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analyses from a single catalog."""
    return selection.in_catalog(tables.analyses(spark, data_dir), CATALOG)


def schema_enforce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every archive row with its first feed schema validation error, if any."""
    return curation.with_validation_error(tables.analyses(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the analyses that have a missing value in any feed field."""
    return curation.drop_incomplete(tables.analyses(spark, data_dir))


def dedupe_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate complete analyses by event time string, with the row count of each group."""
    return quality.deduplicate_with_counts(tables.analyses(spark, data_dir))


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the analysis columns to match the warehouse schema."""
    return curation.rename_fields(tables.analyses(spark, data_dir))


def event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event time string with its date as ``yyyy-MM-dd``."""
    return _read_with_split_event_time(spark, data_dir).select(
        "analysis_id", "datetime_event", "date_event"
    )


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event time string with its time of day as ``HH:mm:ss``."""
    return _read_with_split_event_time(spark, data_dir).select(
        "analysis_id", "datetime_event", "time_event"
    )


def truncate_note(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each note to fit the warehouse column."""
    return curation.truncate_note(tables.analyses(spark, data_dir)).select(
        "analysis_id", "note"
    )


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the measure columns to double to match the warehouse schema."""
    return curation.cast_measures_to_double(tables.analyses(spark, data_dir))


def stamp_process_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the run date to each analysis as ``process_date``."""
    return curation.with_process_date(tables.analyses(spark, data_dir), RUN_DATE)


def conform_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the archive to the warehouse schema without dropping any rows."""
    conformed = curation.with_process_date(
        curation.to_stored_schema(tables.analyses(spark, data_dir)), RUN_DATE
    )
    return conformed.select("analysis_id", *drop_fields(STORED_SCHEMA, "id"))


def curate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load for the run date, and return the batch it would write."""
    extracted = extract_analyses(
        tables.analyses(spark, data_dir), [RUN_DATE.isoformat()]
    )
    return clean_batches(extracted).select(*drop_fields(STORED_SCHEMA, "id"))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first twenty rows of the ``curate`` dry run, ordered by event time string."""
    return curate(spark, data_dir).orderBy("datetime_event").limit(PREVIEW_ROWS)


def curate_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full transform to the archive, keeping one clean record per event time string."""
    return curation.curate(tables.analyses(spark, data_dir))


def filter_exceeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analyses that are strictly above the speed threshold."""
    return tables.analyses(spark, data_dir).filter(alerts.breaks(RULES[0]))


def threshold_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts for both thresholds across all stored batches."""
    return alerts.evaluate_batch_alerts(
        tables.read_warehouse_export(spark, data_dir), RULES
    )


def alert_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each stored batch that exceeds the speed threshold."""
    return alerts.evaluate_batch_alerts(
        tables.read_warehouse_export(spark, data_dir), RULES[:1]
    )


def alert_half_angle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each stored batch that exceeds the half-angle threshold."""
    return alerts.evaluate_batch_alerts(
        tables.read_warehouse_export(spark, data_dir), RULES[1:]
    )


def surrogate_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each analysis a consecutive surrogate key, starting after the highest stored id."""
    new_rows = tables.analyses(spark, data_dir).select("analysis_id").distinct()
    return with_sequential_ids(
        new_rows, "id", after=highest_id(tables.read_warehouse_export(spark, data_dir))
    )


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archive rows that would violate each constraint of the warehouse table."""
    return quality.count_constraint_violations(tables.analyses(spark, data_dir))


def _read_with_split_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.split_event_time(
        curation.rename_fields(tables.analyses(spark, data_dir))
    )
