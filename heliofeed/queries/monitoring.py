"""Alerts, run statuses and other monitoring queries for the on-call operator."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from heliofeed.operators.alerts import find_breaching_rows
from heliofeed.plans.maintenance import check_rules
from heliofeed.queries.standard import MONITORING, PREVIEW_ROWS, RULES, create_warehouse
from heliofeed.reports import alerts, batches, runs
from heliofeed.session import pin
from heliofeed.sources import tables
from heliofeed.warehouse.journal import Journal

CANDIDATE_LIMITS = {"speed": range(200, 3001, 100), "halfAngle": range(30, 91, 5)}
# Per dispatch round: filters for the runs to process and the notifications sent successfully.
DISPATCH_ROUNDS = (
    ("triggered_at < TIMESTAMP_NTZ '2025-01-01 00:00:00'", "notice IN ('ok', 'error')"),
    ("true", "true"),
    ("true", "true"),
)
LEASE = timedelta(minutes=10)
MESSAGES_PER_LEASE = 100
# Per mailer: the minute at which it polls and a filter for the notifications sent successfully.
MAILERS = ((0, "notice IN ('ok', 'error')"), (5, "true"), (10, "true"))


def run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's status, failure reason and loaded row count."""
    return runs.statuses(
        tables.run_requests(spark, data_dir), tables.responses(spark, data_dir)
    )


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per successful run and threshold that its cleaned batch exceeds."""
    requests = tables.run_requests(spark, data_dir)
    responses = tables.responses(spark, data_dir)
    return runs.build_run_alerts(requests, responses, RULES)


def notification_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's alerts and success or failure notification to the outbox as messages."""
    requests = tables.run_requests(spark, data_dir)
    responses = tables.responses(spark, data_dir)
    journal = Journal(create_warehouse(spark), MONITORING)
    journal.record(pin(runs.get_run_outcomes(requests, responses, journal.rules)))
    return journal.outbox.read().drop("process_date", "notice")


def notice_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all delivery attempts over three dispatch rounds; the first fails to send alerts."""
    requests = tables.run_requests(spark, data_dir)
    responses = tables.responses(spark, data_dir)
    warehouse, attempts = create_warehouse(spark), []
    for round_number, (run_filter, sent_filter) in enumerate(DISPATCH_ROUNDS, start=1):
        journal = Journal(warehouse, MONITORING)
        journal.record(
            pin(
                runs.get_run_outcomes(
                    requests.filter(run_filter), responses, journal.rules
                )
            )
        )
        messages = journal.outbox.offer()
        journal.outbox.acknowledge(messages.filter(sent_filter))
        round_attempts = journal.outbox.with_handovers(messages).selectExpr(
            f"{round_number} AS handover_round",
            "run_id",
            "notice",
            "attempt",
            "acknowledged",
        )
        attempts.append(pin(round_attempts))
    return reduce(DataFrame.union, attempts)


def notice_leases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages leased to three mailers when the first fails to send its alerts."""
    requests = tables.run_requests(spark, data_dir)
    responses = tables.responses(spark, data_dir)
    journal = Journal(create_warehouse(spark), MONITORING)
    start = datetime(2024, 1, 14)
    attempts = []
    journal.record(pin(runs.get_run_outcomes(requests, responses, journal.rules)))
    for minute, sent_filter in MAILERS:
        messages = journal.outbox.offer(
            LEASE, MESSAGES_PER_LEASE, start + timedelta(minutes=minute)
        )
        journal.outbox.acknowledge(messages.filter(sent_filter))
        attempts.append(
            messages.selectExpr(f"{minute} AS minute", "run_id", "notice", "attempt")
        )
    return reduce(DataFrame.union, attempts)


def failed_date_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates to retry because their latest run failed, each with its affected batch."""
    return runs.build_retry_queue(
        tables.run_requests(spark, data_dir), tables.responses(spark, data_dir)
    )


def rerun_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that each rerun of a date added, removed or changed."""
    requests = tables.run_requests(spark, data_dir)
    responses = tables.responses(spark, data_dir)
    return runs.diff_reruns(requests, responses)


def rule_driven_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every stored batch against all alert rules that operators have configured."""
    rules = tables.read_table(spark, data_dir, "alert_rules")
    return check_rules(
        tables.read_warehouse_export(spark, data_dir), rules, create_warehouse(spark)
    )


def threshold_breach_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows that trigger alerts, once per threshold exceeded."""
    return find_breaching_rows(
        tables.read_warehouse_export(spark, data_dir), RULES
    ).select(
        "id",
        "rule",
        "process_date",
        "datetime_event",
        "associatedCMEID",
        "observed",
        "excess",
    )


def missed_alert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ejections whose breach appears in no stored row, and the step that dropped it."""
    return alerts.find_missed_alerts(
        tables.analyses(spark, data_dir),
        tables.read_warehouse_export(spark, data_dir),
        RULES,
    )


def alert_corroboration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each stored breach is confirmed or disputed by its ejection's analyses."""
    analyses = tables.analyses(spark, data_dir)
    stored = tables.read_warehouse_export(spark, data_dir)
    return alerts.corroborate_alerts(analyses, stored, RULES)


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each candidate threshold would have raised an alert on the stored batches."""
    return batches.backtest_limits(
        tables.read_warehouse_export(spark, data_dir), CANDIDATE_LIMITS
    )


def batch_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches whose row count is far above or below that of the preceding batches."""
    return batches.volume_anomalies(tables.read_warehouse_export(spark, data_dir))


def batch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to twenty rows per stored batch, for a spot check after a load."""
    return batches.preview(tables.read_warehouse_export(spark, data_dir), PREVIEW_ROWS)
