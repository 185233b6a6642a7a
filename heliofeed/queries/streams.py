"""Streaming queries that run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from heliofeed.queries.standard import MAX_SPEED, MONITORING, create_warehouse
from heliofeed.sources.tables import stream_table
from heliofeed.streaming import analyses, responses

LATE_AFTER_HOURS = 168
BURST_GAP_HOURS = 6
TIMELY_HOURS = 1


def stream_exactly_once_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write incoming analyses to a table exactly once, despite redelivery and restarts."""
    stream = stream_table(spark, data_dir, "ejection_analyses")
    return analyses.archive_distinct_analyses(stream, create_warehouse(spark))


def stream_latest_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each ejection's best known analysis up to date."""
    stream = stream_table(spark, data_dir, "ejection_analyses")
    return analyses.track_best_analyses(stream, create_warehouse(spark))


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert as soon as an ejection exceeds a threshold, once per ejection and rule."""
    stream = stream_table(spark, data_dir, "ejection_analyses")
    return analyses.alert_on_arrival(stream, create_warehouse(spark), MONITORING)


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain counts per event day and speed class, updating them as late data arrives."""
    stream = stream_table(spark, data_dir, "ejection_analyses")
    return analyses.track_daily_activity(
        stream, create_warehouse(spark), MAX_SPEED, LATE_AFTER_HOURS
    )


def stream_revision_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each ejection's analyses into bursts of revisions."""
    stream = stream_table(spark, data_dir, "ejection_analyses")
    return analyses.track_revision_bursts(
        stream, create_warehouse(spark), BURST_GAP_HOURS
    )


def stream_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route valid records to a clean table and errors to quarantine, and count both per run."""
    stream = stream_table(spark, data_dir, "feed_responses")
    return responses.route_records(stream, create_warehouse(spark))


def stream_run_watchdog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match run requests with incoming responses to detect slow or missing responses."""
    request_stream = stream_table(spark, data_dir, "run_requests")
    response_stream = stream_table(spark, data_dir, "feed_responses")
    return responses.monitor_run_latency(
        request_stream, response_stream, create_warehouse(spark), TIMELY_HOURS
    )
