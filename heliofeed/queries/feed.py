"""Queries on feed requests and responses."""

from pyspark.sql import DataFrame, SparkSession

from heliofeed.operators import decoding
from heliofeed.operators.batching import get_expected_analyses
from heliofeed.plans.maintenance import quarantine_rejects
from heliofeed.queries.standard import create_warehouse
from heliofeed.reports import runs
from heliofeed.reports.requests import (
    check_request_compliance,
    reconcile_feed_with_archive,
)
from heliofeed.sources import tables


def feed_window_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived analyses that match each run's request, as of the run's start time."""
    return get_expected_analyses(
        tables.analyses(spark, data_dir), tables.run_requests(spark, data_dir)
    )


def response_status_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses of runs in which every response was HTTP 200."""
    return decoding.filter_ok_run_responses(tables.responses(spark, data_dir))


def json_records_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse HTTP 200 response bodies into one typed row per valid record."""
    responses = decoding.deduplicate_responses(
        decoding.filter_ok_responses(tables.responses(spark, data_dir))
    )
    return decoding.filter_valid_records(decoding.decode(responses))


def schema_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every body and array element that violates the feed schema, with the reason."""
    return quarantine_rejects(
        tables.responses(spark, data_dir), create_warehouse(spark)
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON keys the feed sends each month, including those not in the schema."""
    return runs.detect_schema_drift(tables.responses(spark, data_dir))


def feed_availability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize feed responses by month: errors, malformed bodies, empty pages and volume."""
    return runs.summarize_availability(tables.responses(spark, data_dir))


def request_compliance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's delivered records that satisfy the requested window, flag and minimums."""
    return check_request_compliance(
        tables.run_requests(spark, data_dir), tables.responses(spark, data_dir)
    )


def feed_shortfall_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's responses with the archive to find missing, changed or extra records."""
    requests = tables.run_requests(spark, data_dir)
    responses = tables.responses(spark, data_dir)
    return reconcile_feed_with_archive(
        tables.analyses(spark, data_dir), requests, responses
    )
