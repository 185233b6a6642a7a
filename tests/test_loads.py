"""Tests for load job reporting and for table state after reruns, failures and crashes."""

from datetime import date

import pytest

from heliofeed.plans import activity_feed, maintenance, response_loads
from heliofeed.settings import Monitoring
from heliofeed.sources import landing, tables
from heliofeed.warehouse.journal import Journal
from tests import rows
from tests.compare import assert_same_rows

OK = "[OK] ETL finished successfully"
ERROR = "[ERROR] ETL"
SPEED_ALERT = "ETL MAX SPEED EXCEEDED"
ANGLE_ALERT = "ETL MAX HALF ANGLE EXCEEDED"
RUN_DATE = date(2024, 1, 14)
NEXT_DATE = date(2024, 1, 21)


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


def stop(*args, **kwargs):
    raise SimulatedCrash


@pytest.fixture
def week(spark):
    """Return analyses on and just outside both boundaries of the run date's window."""
    return rows.analyses(
        spark,
        rows.make_analysis(1, time21_5="2024-01-06T23:59Z"),
        rows.make_analysis(
            2, time21_5="2024-01-07T00:00Z", speed=1500.0, halfAngle=50.0
        ),
        rows.make_analysis(
            3, time21_5="2024-01-14T23:59Z", speed=1500.5, halfAngle=50.5
        ),
        rows.make_analysis(4, time21_5="2024-01-15T00:00Z"),
    )


@pytest.mark.parametrize(
    "job, speeds",
    [
        (response_loads.load_responses, [600.0, 700.0]),
        (response_loads.replay_schedule, []),
    ],
)
def test_failed_run_deletes_batch_only_during_replay(
    spark, table, journal, job, speeds
):
    table.restore(
        rows.make_stored_df(
            spark,
            rows.make_stored_row(1, "2024-01-07"),
            rows.make_stored_row(2, "2024-01-21"),
        )
    )
    requested_dates = [
        "2024-01-07",
        "2024-01-14",
        "2024-1-14",
        "2024-01-21",
        "soon",
        "2024-01-28",
        "2024-02-04",
    ]
    responses_df = rows.responses(
        spark,
        rows.response(1, 0, "[]", status_code=500),
        rows.response(2, 1, [rows.record(speed=700.0)]),
        rows.response(3, 2, [rows.record(speed=9000.0)]),
        rows.response(4, 2, [rows.record(speed="fast")]),
        rows.response(5, 3, []),
        rows.response(6, 4, [rows.DEFAULT_RECORD]),
        rows.response(7, 6, "[{"),
    )
    job(
        rows.make_requests_df(
            spark, *(rows.make_request(*run) for run in enumerate(requested_dates))
        ),
        responses_df,
        table,
        journal,
    )
    assert rows.values(table.read(), "speed") == speeds
    causes = [
        cause for _, cause in rows.values(journal.statuses.read(), "run_id", "cause")
    ]
    assert causes == [
        "bad_status",
        None,
        "bad_record",
        None,
        "bad_date",
        "no_response",
        "bad_body",
    ]
    assert rows.values(journal.outbox.read(), "subject") == [ERROR] * 5 + [OK] * 2


def test_responses_round_trip_through_landing_zone(spark, awkward_dir, tmp_path):
    responses_df = tables.responses(spark, awkward_dir)
    landing.write_to_landing(responses_df, str(tmp_path))
    assert_same_rows(
        landing.read_landing(spark, str(tmp_path)).collect(), responses_df.collect()
    )


def test_corrupt_landing_file_fails_load(spark, table, journal, tmp_path):
    # The truncated JSON line is synthetic.
    (tmp_path / "cut.json").write_text(
        '{"response_id": 1, "run_id": 1, "status_code": 200, "bo'
    )
    landing_df = landing.read_landing(spark, str(tmp_path / "cut.json"))
    with pytest.raises(Exception, match="(?i)malformed|FAILED_READ_FILE"):
        response_loads.load_responses(
            rows.make_requests_df(spark, rows.make_request(1)),
            landing_df,
            table,
            journal,
        )


def test_activity_feed_alerts_on_its_own_threshold(spark, awkward_dir, warehouse):
    monitoring = Monitoring(
        (activity_feed.build_value_rule("150"),), "a@example.org", "b@example.org"
    )
    events_df = tables.read_table(spark, awkward_dir, "events")
    loaded_df = activity_feed.load_activity(
        events_df, warehouse, monitoring, ["2024-01-14"]
    ).read()
    assert set(rows.values(loaded_df, "process_date")) == {"2024-01-14"}
    breach_count = loaded_df.filter("value > 150").count()
    messages = rows.values(
        Journal(warehouse, monitoring, "activity").outbox.read(), "message"
    )
    assert messages[0].endswith(
        f"Max value of 150 exceeded for {breach_count} record(s)"
    )


def test_merge_is_idempotent(spark, awkward_dir, warehouse):
    stored_df = tables.read_warehouse_export(spark, awkward_dir)
    analyses_df = tables.analyses(spark, awkward_dir)
    snapshots = []
    for _ in range(2):
        current_table = maintenance.open_current_table(warehouse, stored_df)
        maintenance.merge_analyses(analyses_df, current_table)
        snapshots.append(current_table.read().collect())
    assert_same_rows(*snapshots)


def test_merge_updates_only_changed_rows(spark, warehouse):
    existing_rows = (
        rows.make_stored_row(n, "2024-01-14", associatedCMEID=cme_id)
        for n, cme_id in enumerate("abc")
    )
    current_table = maintenance.open_current_table(
        warehouse, rows.make_stored_df(spark, *existing_rows)
    )
    incoming_speeds = [("a", 600.0), ("b", 650.0), ("d", 700.0)]
    analyses = (
        rows.make_analysis(n, associatedCMEID=cme_id, speed=speed)
        for n, (cme_id, speed) in enumerate(incoming_speeds)
    )
    maintenance.merge_analyses(rows.analyses(spark, *analyses), current_table)
    assert rows.values(current_table.read(), "associatedCMEID", "speed", "action") == [
        ("a", 600.0, "unchanged"),
        ("b", 650.0, "updated"),
        ("c", 600.0, "unchanged"),
        ("d", 700.0, "inserted"),
    ]


def test_repair_quarantines_invalid_rows_with_reason(spark, warehouse):
    stored_df = rows.make_stored_df(
        spark,
        rows.make_stored_row(1, "2024-01-14"),
        rows.make_stored_row(2, "2024-01-14", time_event=None),
        rows.make_stored_row(3, None),
        rows.make_stored_row(4, "2024-01-14", datetime_event="pending"),
    )
    repaired_df = maintenance.repair(stored_df, warehouse)
    assert rows.values(repaired_df, "id", "time_event", "was_fixed") == [
        (2, "12:05:00", True)
    ]
    quarantined_df = spark.table(f"{warehouse.database}.ejections_set_aside")
    assert rows.values(quarantined_df, "id", "reason") == [
        (3, "no_batch"),
        (4, "bad_time"),
    ]


def test_repair_rerun_fully_overwrites_previous_result(spark, warehouse):
    maintenance.repair(
        rows.make_stored_df(spark, rows.make_stored_row(1, "2024-01-07")), warehouse
    )
    repaired_df = maintenance.repair(
        rows.make_stored_df(spark, rows.make_stored_row(2, "2024-01-14")), warehouse
    )
    assert rows.values(repaired_df, "id") == [2]


def test_invalid_rules_are_reported(spark, awkward_dir, warehouse):
    rules_df = tables.read_table(spark, awkward_dir, "alert_rules")
    maintenance.check_rules(rows.make_stored_df(spark), rules_df, warehouse)
    problems_by_rule = dict(
        rows.values(
            spark.table(f"{warehouse.database}.unusable_rules"), "rule_name", "problem"
        )
    )
    assert problems_by_rule == {
        **dict.fromkeys([f"rule{n}" for n in range(4, 10)], "limit_is_no_number"),
        **{"rule10": "no_limit", "case": "unknown_field", "nameless": "unknown_field"},
    }
