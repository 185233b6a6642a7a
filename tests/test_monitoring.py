"""Test run monitoring: response status checks, row count metrics and outbox message leases."""

import uuid
from datetime import date, datetime, timedelta

import pytest

from heliofeed.operators import metering
from heliofeed.queries.feed import response_status_gate
from heliofeed.session import create_local_df
from heliofeed.warehouse.journal import OUTCOME_SCHEMA
from heliofeed.warehouse.outbox import Outbox
from tests import rows
from tests.test_tables import B, reopen_warehouse

START = datetime(2024, 3, 10, 2)
LEASE = timedelta(minutes=30)


def test_status_gate_passes_only_runs_where_every_response_is_200(spark, tmp_path):
    statuses = {
        1: [200, 200],
        2: [200, 500],
        3: [None, 200],
        4: [204],
        5: [200, 206],
        6: [None],
    }
    responses = [
        rows.response(10 * run_id + n, run_id, [], status_code=status)
        for run_id, codes in statuses.items()
        for n, status in enumerate(codes)
    ]
    responses += [rows.response(70, 7, None), *[rows.response(71, 7, "<html>")] * 2]
    passed_df = response_status_gate(
        spark, rows.write_tables(tmp_path, feed_responses=responses)
    )
    landed_at = datetime(2024, 1, 21, 0, 5)
    assert rows.values(passed_df, *passed_df.columns) == [
        (10, 1, landed_at, 200, "[]"),
        (11, 1, landed_at, 200, "[]"),
        (70, 7, landed_at, 200, None),
        (71, 7, landed_at, 200, "<html>"),
        (71, 7, landed_at, 200, "<html>"),
    ]


def stage_rows(journal) -> dict[str, tuple]:
    count_columns = (
        f"stage_rows.{name}" for name in ("extracted", "cleaned", "deduplicated")
    )
    return {
        row[0]: row[1:]
        for row in rows.values(journal.statuses.read(), "process_date", *count_columns)
    }


def test_unavailable_row_counts_time_out_instead_of_blocking(spark, monkeypatch):
    monkeypatch.setattr(metering, "PATIENCE_SECONDS", 0.1)
    counter = metering.StageRowCounter()
    observed_df = counter.count(
        rows.make_stored_df(spark, rows.make_stored_row(1, B)), "read"
    )
    assert counter.readings() == {}
    monkeypatch.undo()
    observed_df.collect()
    assert counter.readings() == {"read": {B: 1}}


@pytest.fixture
def outbox(spark, journal) -> Outbox:
    journal.record(
        create_local_df(
            spark, [(n, B, None, 0, None, None) for n in (1, 2, 3)], OUTCOME_SCHEMA
        )
    )
    return journal.outbox


def collect_run_attempts(messages) -> list[tuple]:
    return rows.values(messages, "run_id", "attempt")


def test_message_is_redelivered_only_after_lease_expires(warehouse, outbox):
    other_outbox = Outbox(reopen_warehouse(warehouse), "ejections_outbox")
    first_batch = outbox.offer(LEASE, limit=2, now=START)
    assert collect_run_attempts(first_batch) == [(1, 1), (2, 1)]
    assert collect_run_attempts(other_outbox.offer(2 * LEASE, now=START)) == [(3, 1)]
    assert other_outbox.offer(now=START + LEASE - timedelta(microseconds=1)).isEmpty()
    outbox.acknowledge(first_batch.filter("run_id = 1"))
    assert collect_run_attempts(other_outbox.pending()) == [(2, 2), (3, 2)]
    assert collect_run_attempts(other_outbox.offer(LEASE, now=START + LEASE)) == [
        (2, 2)
    ]


def test_concurrent_consumers_do_not_lease_same_message(warehouse, outbox, monkeypatch):
    other_outbox = Outbox(reopen_warehouse(warehouse), "ejections_outbox")
    original_enter = outbox._enter
    other_attempts = []

    def enter_after_concurrent_offer(*args):
        monkeypatch.undo()
        other_attempts.extend(
            collect_run_attempts(other_outbox.offer(LEASE, limit=1, now=START))
        )
        return original_enter(*args)

    monkeypatch.setattr(outbox, "_enter", enter_after_concurrent_offer)
    assert collect_run_attempts(outbox.offer(LEASE, limit=2, now=START)) == [
        (2, 1),
        (3, 1),
    ]
    assert other_attempts == [(1, 1)] and rows.values(outbox.handovers(), "offers") == [
        1,
        1,
        1,
    ]
