"""Job reporting: per-run statuses and the outbox of notifications for a mailer."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliofeed.operators.alerts import (
    BREACHES_TYPE,
    with_alert_notice,
    render_messages,
    with_status_notice,
)
from heliofeed.schemas import Schema
from heliofeed.session import create_local_df
from heliofeed.settings import Monitoring
from heliofeed.warehouse.catalog import Warehouse
from heliofeed.warehouse.deliveries import UpsertTable
from heliofeed.warehouse.outbox import RUN_LAYOUT, Outbox

LOAD_FAILED = "load_failed"

_RESULT_SCHEMA: Schema = {"cause": "string", "rows_loaded": "bigint"}
# Output row count of each load stage. Only populated by loads that run in stages.
_STAGE_ROWS_SCHEMA: Schema = {"stage_rows": "map<string, bigint>"}
OUTCOME_SCHEMA: Schema = {
    **RUN_LAYOUT,
    **_RESULT_SCHEMA,
    "breaches": BREACHES_TYPE,
    **_STAGE_ROWS_SCHEMA,
}
_STATUS_SCHEMA: Schema = {
    **RUN_LAYOUT,
    "status": "string",
    **_RESULT_SCHEMA,
    **_STAGE_ROWS_SCHEMA,
}


class Journal:
    """Maintains the ``<target>_status`` and ``<target>_outbox`` tables for one target table.

    Both are keyed by run: reprocessing a run replaces its status and all of its messages.
    ``outcomes_df`` has one row per run and follows ``OUTCOME_SCHEMA``; ``stage_rows`` is optional.
    """

    def __init__(
        self, warehouse: Warehouse, monitoring: Monitoring, target: str = "ejections"
    ):
        self.spark = warehouse.spark
        self.rules = monitoring.rules
        self._monitoring = monitoring
        self.statuses = UpsertTable(
            warehouse,
            f"{target}_status",
            _STATUS_SCHEMA,
            RUN_LAYOUT,
            keep_history=False,
            added=[*_STAGE_ROWS_SCHEMA],
        )
        self.outbox = Outbox(warehouse, f"{target}_outbox")

    def record(self, outcomes_df: DataFrame) -> None:
        """Enqueue the runs' alerts and status notifications, then upsert their statuses."""
        self._send(
            self._alerts(outcomes_df).union(_build_status_notifications(outcomes_df))
        )
        self._record_statuses(outcomes_df)

    @contextmanager
    def attempting(self, stage: str, runs: Sequence[tuple]) -> Iterator[None]:
        """If the block raises, record each ``(run_id, process_date)`` as failed in ``stage``."""
        try:
            yield
        except Exception:
            failures = [(*run, f"{stage}_failed", 0, None, None) for run in runs]
            self.record(create_local_df(self.spark, failures, OUTCOME_SCHEMA))
            raise

    @contextmanager
    def loading(
        self, outcomes_df: DataFrame, at_stake: str = "cause IS NULL"
    ) -> Iterator[None]:
        """Enqueue alerts before the block and record the final statuses after it.

        If the block raises, no run is reported as successful, and runs matching the ``at_stake``
        predicate get ``LOAD_FAILED`` as their cause.
        """
        self._send(self._alerts(outcomes_df))
        try:
            yield
        except Exception:
            cause = F.expr(f"IF({at_stake}, '{LOAD_FAILED}', cause)")
            self.conclude(
                outcomes_df.withColumns({"cause": cause, "rows_loaded": F.lit(0)})
            )
            raise
        self.conclude(outcomes_df)

    def conclude(self, outcomes_df: DataFrame) -> None:
        """Enqueue status notifications, keeping existing alerts, then upsert the run statuses."""
        self._send(_build_status_notifications(outcomes_df))
        self._record_statuses(outcomes_df)

    def _record_statuses(self, outcomes_df: DataFrame) -> None:
        missing_cols = {
            name: F.lit(None)
            for name in _STAGE_ROWS_SCHEMA
            if name not in outcomes_df.columns
        }
        self.statuses.upsert(with_status_notice(outcomes_df.withColumns(missing_cols)))

    def _alerts(self, outcomes_df: DataFrame) -> DataFrame:
        """Build the alert rows. A run with no alerts gets a tombstone that deletes earlier ones."""
        violations_expr = (
            "explode_outer(map_filter(breaches, (rule, n) -> n > 0)) AS (rule, n)"
        )
        alerts_df = with_alert_notice(
            outcomes_df.selectExpr(*RUN_LAYOUT, violations_expr), self.rules
        )
        return alerts_df.selectExpr(
            *RUN_LAYOUT, "rule AS notice", "subject", "body", "true AS is_alert"
        )

    def _send(self, notifications_df: DataFrame) -> None:
        self.outbox.put(
            render_messages(
                notifications_df, self._monitoring.sender, self._monitoring.recipient
            )
        )


def _build_status_notifications(outcomes_df: DataFrame) -> DataFrame:
    return with_status_notice(outcomes_df).selectExpr(
        *RUN_LAYOUT, "lower(status) AS notice", "subject", "body", "false AS is_alert"
    )
