"""Tests for maintenance tasks: notification delivery, rollback, retention and column backfill."""

import json
import uuid
from datetime import date, datetime

import pytest

from heliofeed.plans import maintenance
from heliofeed.warehouse.batches import BatchTable
from heliofeed.warehouse.recorded import RecordedTable
from tests import rows
from tests.test_loads import stop
from tests.test_tables import A, B, C, make_batch, files, reopen_warehouse


def test_rollback_restores_ids_rewrites_one_partition_and_is_idempotent(
    spark, warehouse
):
    table = RecordedTable(warehouse)
    table.restore(
        rows.make_stored_df(
            spark, rows.make_stored_row(5, A), rows.make_stored_row(9, B)
        )
    )
    files_before = files(warehouse, f"ejections/process_date={A}")
    table.replace(make_batch(spark, B, C))
    with pytest.raises(LookupError):
        table.roll_back(A)
    for process_date in (B, C, B, C):
        RecordedTable(reopen_warehouse(warehouse)).roll_back(process_date)
    reopened_table = RecordedTable(reopen_warehouse(warehouse))
    assert rows.values(reopened_table.read(), "id", "process_date") == [(5, A), (9, B)]
    assert files(warehouse, f"ejections/process_date={A}") == files_before

    reopened_table.replace(make_batch(spark, C), [A])
    reopened_table.roll_back(A)
    assert rows.values(reopened_table.read(), "id") == [5, 9, 12]


def test_backfill_column_uses_latest_string_value_from_valid_records(
    spark, warehouse, table
):
    def make_record(event_id: str, fit_method: object, **overrides) -> dict:
        return rows.record(associatedCMEID=event_id, fitMethod=fit_method, **overrides)

    dates_by_event = {
        "late": A,
        "place": A,
        "number": B,
        "invalid": B,
        "empty": None,
        "twice": A,
        "": B,
    }
    table.restore(
        rows.make_stored_df(
            spark,
            *(
                rows.make_stored_row(n, dates_by_event[e], associatedCMEID=e)
                for n, e in enumerate(dates_by_event)
            ),
        )
    )
    duplicate_key_json = (
        json.dumps([make_record("twice", "first")])[:-2]
        + ', "fitMethod": "\\u00e9\\"x"}]'
    )
    ignored_records = [
        make_record("number", 17),
        make_record("invalid", "no", speed=None),
        make_record("", "no"),
        17,
    ]
    responses_df = rows.responses(
        spark,
        rows.response(
            1, 1, [make_record("late", "new")], fetched_at=datetime(2024, 2, 1)
        ),
        rows.response(
            2,
            1,
            [
                make_record("late", "old"),
                make_record("place", "a"),
                make_record("place", "b"),
            ],
        ),
        rows.response(
            3,
            1,
            [*ignored_records, make_record("empty", ""), make_record("place", None)],
        ),
        rows.response(4, 1, duplicate_key_json),
        rows.response(5, 1, [make_record("place", "refused")], status_code=500),
    )
    files_before = files(warehouse, f"ejections/process_date={B}")
    maintenance.backfill_column(responses_df, table, "fitMethod", "fit_method")
    files_after = files(warehouse, "ejections")
    reopened_table = BatchTable(reopen_warehouse(warehouse))
    maintenance.backfill_column(responses_df, reopened_table, "fitMethod", "fit_method")
    assert (
        files(warehouse, "ejections") == files_after
        and files_before.items() <= files_after.items()
    )

    reopened_table.append(make_batch(spark, C))
    backfilled_values = [
        value for _, value in rows.values(reopened_table.read(), "id", "fit_method")
    ]
    assert backfilled_values == ["new", "b", None, None, "", 'é"x', None, None]
    with pytest.raises(ValueError, match="cannot name"):
        reopened_table.add_text_column("NOTE")
    reopened_table.add_text_column("one_more")
    assert BatchTable(warehouse).read().columns[-2:] == ["fit_method", "one_more"]
