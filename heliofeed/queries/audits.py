"""Data quality audits for rows that the loads drop, duplicate or miss."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from heliofeed.queries.standard import FIRST_SUNDAY, LAST_SUNDAY, SUNDAYS
from heliofeed.reports import batches, quality
from heliofeed.settings import WEEKLY_SELECTION
from heliofeed.sources import tables

LOOKBACKS = (7, 14, 28, 56)


def incomplete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analyses that cleaning drops for missing values, with the fields they lack."""
    return quality.incomplete(tables.analyses(spark, data_dir))


def byte_safe_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate notes to a byte limit and report what is lost."""
    return quality.truncate_notes_by_bytes(tables.analyses(spark, data_dir))


def load_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that pass each filter and cleaning step in each weekly run."""
    return quality.compute_load_funnel(tables.analyses(spark, data_dir), SUNDAYS)


def field_completeness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing, blank and long values per catalog and field, and the rows dropped solely
    because of that field.
    """
    return quality.profile_completeness(tables.analyses(spark, data_dir))


def dedupe_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minutes where deduplicating by time string merges ejections or leaves duplicates."""
    return quality.find_time_collisions(tables.analyses(spark, data_dir))


def accuracy_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ejections with zero or multiple analyses flagged as most accurate."""
    return quality.find_accuracy_flag_issues(tables.analyses(spark, data_dir))


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find analyses that match the selection criteria but that no run could have fetched."""
    analyses = tables.analyses(spark, data_dir)
    requests = tables.run_requests(spark, data_dir)
    return quality.find_missed_analyses(analyses, requests)


def lookback_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lookback windows by late-arriving analyses captured and refetch overhead."""
    return quality.compare_lookback_windows(tables.analyses(spark, data_dir), LOOKBACKS)


def window_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event time strings duplicated by overlapping windows or repeated loads."""
    return batches.repeated_times(tables.read_warehouse_export(spark, data_dir))


def source_target_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the weekly batches with the archive, returning missing, extra and changed rows."""
    analyses = tables.analyses(spark, data_dir)
    stored_df = tables.read_warehouse_export(spark, data_dir)
    return batches.reconcile(analyses, stored_df, SUNDAYS)


def stored_row_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stored row as current, corrected since loading, or stale when loaded."""
    return batches.freshness(
        tables.analyses(spark, data_dir), tables.read_warehouse_export(spark, data_dir)
    )


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges that no stored batch covers, and the unloaded analyses within them."""
    analyses = tables.analyses(spark, data_dir)
    stored_df = tables.read_warehouse_export(spark, data_dir)
    start_date = FIRST_SUNDAY - timedelta(days=WEEKLY_SELECTION.lookback_days)
    return batches.coverage_gaps(analyses, stored_df, start_date, LAST_SUNDAY)
