"""Tests for the feed, stored-row and alert audits, with rows built to trigger each finding."""

from datetime import datetime

from heliofeed.queries.standard import RULES
from heliofeed.reports.alerts import corroborate_alerts, find_missed_alerts
from heliofeed.reports.requests import (
    check_request_compliance,
    reconcile_feed_with_archive,
)
from heliofeed.settings import Selection
from tests import rows

A, B, C, D = (f"2024-01-1{day}T00:00Z" for day in range(4))


def test_request_compliance_counts_records_per_criterion(spark):
    records = [
        rows.record(time21_5="2024-01-07T00:00Z", speed=500.0, halfAngle=30.0),
        rows.record(time21_5="2024-01-15T00:00Z"),
        rows.record(isMostAccurate=False, speed=float("nan")),
        rows.record(halfAngle=29.5, catalog=None),
        rows.record(type=None),
    ]
    response = rows.response(1, 1, records)
    responses_df = rows.responses(
        spark, response, response, rows.response(2, 2, records, status_code=500)
    )
    requests_df = rows.make_requests_df(
        spark, rows.make_request(1), rows.make_request(2), rows.make_request(3, "soon")
    )
    result_df = check_request_compliance(
        requests_df, responses_df, Selection(catalog="CAT_A")
    ).drop("process_date")
    assert [row.asDict() for row in result_df.orderBy("run_id").collect()] == [
        {
            **{"run_id": 1, "delivered": 4, "in_window": 3, "most_accurate": 3},
            **{"fast_enough": 3, "wide_enough": 3, "in_catalog": 3, "unwanted": 3},
        },
        {**dict.fromkeys(result_df.columns, 0), "run_id": 2},
    ]


def test_reconciliation_expects_only_analyses_uploaded_before_run_start(spark):
    analyses_df = rows.analyses(
        spark,
        *(
            rows.make_analysis(n, time21_5=event_time)
            for n, event_time in enumerate([A, B, C])
        ),
        rows.make_analysis(3, time21_5=D, uploaded_at=datetime(2024, 1, 21, 0, 0, 1)),
        rows.make_analysis(4, time21_5=A, speed=900.0, note=None),
    )
    delivered_records = [
        rows.record(time21_5=A),
        rows.record(time21_5=B, speed=601.0),
        rows.record(time21_5=D),
    ]
    responses_df = rows.responses(spark, rows.response(1, 1, delivered_records))
    result_df = reconcile_feed_with_archive(
        analyses_df,
        rows.make_requests_df(spark, rows.make_request(1), rows.make_request(2)),
        responses_df,
    )
    columns = ["run_id", "owed", "matching", "differing", "undelivered", "unexpected"]
    assert rows.values(result_df, *columns) == [(1, 3, 1, 1, 1, 1), (2, 3, 0, 0, 3, 0)]


def test_missed_alert_reports_furthest_pipeline_stage_reached(spark):
    cases = [
        ("narrow", {"halfAngle": 29.0}),
        ("no width", {"halfAngle": None}),
        ("untyped", {"type": None}),
        ("no note", {"type": None}),
        ("no note", {"note": None}),
        ("loadable", {}),
        ("reported", {}),
        ("unflagged", {"isMostAccurate": False}),
    ]
    analyses = (
        rows.make_analysis(n, associatedCMEID=cme_id, speed=1600.0, **overrides)
        for n, (cme_id, overrides) in enumerate(cases)
    )
    stored_df = rows.make_stored_df(
        spark,
        rows.make_stored_row(1, "2024-01-14", associatedCMEID="reported", speed=1501.0),
        rows.make_stored_row(
            2, "2024-01-14", associatedCMEID="loadable", halfAngle=60.0
        ),
    )
    result_df = find_missed_alerts(rows.analyses(spark, *analyses), stored_df, RULES)
    assert rows.values(result_df, "associatedCMEID", "reason") == [
        ("loadable", "not_stored"),
        ("narrow", "not_requested"),
        ("no note", "incomplete"),
        ("no width", "not_requested"),
        ("untyped", "invalid"),
    ]


def test_alert_confirmation_requires_majority_of_analyses(spark):
    speeds_by_cme = {
        "storm": [1600.0, 1700.0, 1500.0],
        "typo": [9000.0, 900.0],
        "lone": [1600.0, None, float("nan")],
    }
    pairs = [
        (cme_id, speed) for cme_id, speeds in speeds_by_cme.items() for speed in speeds
    ]
    analyses = [
        rows.make_analysis(n, associatedCMEID=cme_id, speed=speed)
        for n, (cme_id, speed) in enumerate(pairs)
    ]
    stored_rows = (
        rows.make_stored_row(n, "2024-01-14", associatedCMEID=cme_id, speed=1600.0)
        for n, cme_id in enumerate([*speeds_by_cme, None])
    )
    result_df = corroborate_alerts(
        rows.analyses(spark, *analyses * 2),
        rows.make_stored_df(spark, *stored_rows),
        RULES,
    )
    assert rows.values(result_df, "id", "analyses", "agreeing", "verdict") == [
        (0, 3, 2, "confirmed"),
        (1, 2, 1, "disputed"),
        (2, 1, 1, "unchecked"),
        (3, 0, 0, "unchecked"),
    ]
