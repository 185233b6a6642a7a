"""Outbox of messages queued for a mailer, with their send attempts and acknowledgements."""

import random
import time
import uuid
from datetime import datetime, timedelta, timezone
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliofeed.schemas import Schema
from heliofeed.session import pin
from heliofeed.warehouse.catalog import Warehouse
from heliofeed.warehouse.deliveries import AppendLog, UpsertTable

# A run is identified by its run_id, or by its date alone if it was not triggered by a request.
RUN_LAYOUT: Schema = {"run_id": "bigint", "process_date": "string"}
# ``notice`` is the notification type: ``ok``, ``error`` or the name of the rule that alerted.
NOTICE_LAYOUT: Schema = {**RUN_LAYOUT, "notice": "string"}
MESSAGE_LAYOUT: Schema = {
    **NOTICE_LAYOUT,
    **dict.fromkeys(("sender", "recipient", "subject", "message"), "string"),
}

_PAUSE_SECONDS = 2


class Outbox:
    """Message queue backed by the ``<name>`` table and the ``<name>_handovers`` dispatch log.

    Reprocessing a run replaces its messages but not their dispatch history, so an acknowledged
    notification is never dispatched again. Delivery is at-least-once: if a mailer stops before
    acknowledging, its messages are dispatched again. Concurrent mailers request a lease, which
    gives them exclusive access to a message until it expires. All timestamps are naive UTC.
    """

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self._warehouse = warehouse
        self._name = name
        schema = {**MESSAGE_LAYOUT, "is_alert": "boolean"}
        key_cols = [*RUN_LAYOUT, "is_alert"]
        self._messages = UpsertTable(
            warehouse,
            name,
            schema,
            key_cols,
            visible="notice IS NOT NULL",
            keep_history=False,
        )

    def put(self, messages_df: DataFrame) -> None:
        """Upsert the runs' alerts or status notifications, depending on ``is_alert``.

        A row with a null ``notice`` is a tombstone and produces no message.
        """
        self._messages.upsert(messages_df)

    def read(self) -> DataFrame:
        """Read all messages, whether or not they have been dispatched."""
        return self._messages.read().select(*MESSAGE_LAYOUT)

    def handovers(self) -> DataFrame:
        """Return ``offers``, ``acknowledged`` and ``leased_until`` for each logged notification."""
        self._log.refresh()
        withdrawn_ids = map(int, self._warehouse.entries(f"{self._name}_withdrawn"))
        return (
            self._log.read()
            .filter(~F.col("delivery").isin(*withdrawn_ids))
            .groupBy(*NOTICE_LAYOUT)
            .agg(
                F.expr("count_if(NOT is_acknowledgement) AS offers"),
                F.expr("bool_or(is_acknowledgement) AS acknowledged"),
                F.expr("max(leased_until) AS leased_until"),
            )
        )

    def with_handovers(self, notifications_df: DataFrame) -> DataFrame:
        """Left-join ``offers``, ``acknowledged`` and ``leased_until`` on the notification key."""
        join_key = F.struct(*NOTICE_LAYOUT).alias("key")
        dispatch_state_df = self.handovers().select(
            join_key, "offers", "acknowledged", "leased_until"
        )
        joined_df = (
            notifications_df.select("*", join_key)
            .join(dispatch_state_df, "key", "left")
            .drop("key")
        )
        return joined_df.fillna({"offers": 0, "acknowledged": False})

    def pending(self, free_at: datetime | None = None) -> DataFrame:
        """Return the unacknowledged messages, each with its next ``attempt`` number.

        If ``free_at`` is given, exclude messages whose lease expires after that time.
        """
        pending_df = self.with_handovers(self.read()).filter("NOT acknowledged")
        if free_at:
            pending_df = pending_df.filter(
                f"leased_until IS NULL OR leased_until <= {_to_timestamp_literal(free_at)}"
            )
        return pending_df.selectExpr(
            *MESSAGE_LAYOUT, "CAST(offers + 1 AS int) AS attempt"
        )

    def offer(
        self,
        lease_duration: timedelta | None = None,
        limit: int | None = None,
        now: datetime | None = None,
    ) -> DataFrame:
        """Return the pending messages that have no active lease, and log the attempt.

        With ``limit``, messages with the fewest attempts take priority. With ``lease_duration``,
        they are not dispatched again until the lease expires. Leasing is optimistic: a mailer
        writes its lease and then checks for conflicts, so when two claim the same message, at
        least one withdraws its lease and retries after a random backoff.
        """
        while True:
            attempt_time = now or datetime.now(timezone.utc).replace(tzinfo=None)
            available_df = self.pending(free_at=attempt_time)
            claimed_df = pin(
                available_df
                if limit is None
                else available_df.orderBy("attempt", *NOTICE_LAYOUT).limit(limit)
            )
            entry_id = self._enter(
                claimed_df,
                False,
                None if lease_duration is None else attempt_time + lease_duration,
            )
            conflict_filter = "offers != attempt OR acknowledged"
            if (
                lease_duration is None
                or self.with_handovers(claimed_df).filter(conflict_filter).isEmpty()
            ):
                return claimed_df
            self._warehouse.mark(f"{self._name}_withdrawn", str(entry_id))
            time.sleep(random.uniform(0, _PAUSE_SECONDS))

    def acknowledge(self, notifications_df: DataFrame) -> None:
        """Mark notifications as sent, keyed by ``run_id``, ``process_date`` and ``notice``."""
        self._enter(pin(notifications_df.select(*NOTICE_LAYOUT)), True)

    def _enter(
        self,
        notifications_df: DataFrame,
        is_ack: bool,
        leased_until: datetime | None = None,
    ) -> int:
        """Write a dispatch log entry and return its id, which is random to avoid write conflicts."""
        entry_id = uuid.uuid4().int >> 65
        state_exprs = (
            f"{is_ack} AS is_acknowledgement",
            f"{_to_timestamp_literal(leased_until)} AS leased_until",
        )
        self._log.write(
            notifications_df.selectExpr(*NOTICE_LAYOUT, *state_exprs), entry_id
        )
        return entry_id

    @cached_property
    def _log(self) -> AppendLog:
        schema = {
            **NOTICE_LAYOUT,
            "is_acknowledgement": "boolean",
            "leased_until": "timestamp_ntz",
        }
        table_name = f"{self._name}_handovers"
        return AppendLog(self._warehouse, table_name, schema, added=["leased_until"])


def _to_timestamp_literal(timestamp: datetime | None) -> str:
    return f"TIMESTAMP_NTZ '{timestamp.isoformat()}'" if timestamp else "NULL"
