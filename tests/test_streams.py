"""Test that streaming jobs match batch results regardless of arrival order and restarts."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from heliofeed.queries import get_expected_sql
from heliofeed.queries.standard import MONITORING
from heliofeed.sources.tables import stream_table
from heliofeed.streaming import analyses, responses
from heliofeed.streaming.ingest import read_run_history, ingest
from heliofeed.streaming.runner import deduplicate_stream
from heliofeed.warehouse.batches import BatchTable
from heliofeed.warehouse.catalog import Table
from heliofeed.warehouse.digests import DigestLog
from heliofeed.warehouse.journal import Journal
from tests import awkward, rows
from tests.compare import assert_same_table, run_sql
from tests.test_loads import SimulatedCrash, stop

STREAMING_TABLES = ("ejection_analyses", "feed_responses", "run_requests")


def ingested(stream, warehouse):
    table = BatchTable(warehouse)
    requests_df = rows.make_requests_df(
        warehouse.spark, *awkward.generate_tables()["run_requests"]
    )
    ingest(
        stream("feed_responses"),
        requests_df,
        warehouse,
        table,
        Journal(warehouse, MONITORING),
    )
    return table.read()


JOBS = {
    "stream_exactly_once_archive": lambda s, w: analyses.archive_distinct_analyses(
        s("ejection_analyses"), w
    ),
    "stream_latest_analysis": lambda s, w: analyses.track_best_analyses(
        s("ejection_analyses"), w
    ),
    "stream_threshold_alerts": lambda s, w: analyses.alert_on_arrival(
        s("ejection_analyses"), w, MONITORING
    ),
    "stream_daily_activity": lambda s, w: analyses.track_daily_activity(
        s("ejection_analyses"), w, 1500, 168
    ),
    "stream_revision_bursts": lambda s, w: analyses.track_revision_bursts(
        s("ejection_analyses"), w, 6
    ),
    "stream_record_quarantine": lambda s, w: responses.route_records(
        s("feed_responses"), w
    ),
    "stream_run_watchdog": lambda s, w: responses.monitor_run_latency(
        s("run_requests"), s("feed_responses"), w, 1
    ),
    "incremental_ingest": ingested,
}


@pytest.fixture
def inbox(tmp_path: Path) -> Path:
    return tmp_path / "inbox"


@pytest.fixture
def stream(spark, inbox, settings):
    settings({"spark.sql.shuffle.partitions": "2"})
    return lambda name: stream_table(spark, str(inbox), name)


def deliver(inbox: Path, part: int, of: int) -> None:
    for name, records in awkward.generate_tables().items():
        if name in STREAMING_TABLES:
            rows.append_input_file(inbox, name, records[part::of])


def crash_after_first_write(patch: pytest.MonkeyPatch) -> None:
    """Fail a micro-batch after its first table write, before it is committed to the checkpoint."""
    original_insert = Table.insert

    def insert_then_fail(*args, **kwargs):
        original_insert(*args, **kwargs)
        raise RuntimeError("stopped")

    patch.setattr(Table, "insert", insert_then_fail)


def list_parquet_files(warehouse) -> set[Path]:
    return set(Path(warehouse.folder.removeprefix("file:")).rglob("*.parquet"))


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_result_after_crash_and_restart(
    name, stream, inbox, warehouse, awkward_dir, monkeypatch
):
    deliver(inbox, 0, of=2)
    JOBS[name](stream, warehouse)
    deliver(inbox, 1, of=2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        crash_after_first_write(patch)
        JOBS[name](stream, warehouse)
    JOBS[name](stream, warehouse)

    files_before = list_parquet_files(warehouse)
    result = JOBS[name](stream, warehouse)
    assert list_parquet_files(warehouse) == files_before
    expected = run_sql(get_expected_sql(name), awkward_dir)
    if name == "incremental_ingest":
        assert result.select("id").distinct().count() == expected.num_rows
        result = result.drop("id")
        expected = expected.drop_columns("id")
    assert_same_table(result, expected)


def test_alerts_once_per_ejection_and_rule(stream, inbox, warehouse):
    for analysis_id, (speed, half_angle) in enumerate([(1600.0, 40.0), (1700.0, 60.0)]):
        rows.append_input_file(
            inbox,
            "ejection_analyses",
            [rows.make_analysis(analysis_id, speed=speed, halfAngle=half_angle)],
        )
        analyses.alert_on_arrival(stream("ejection_analyses"), warehouse, MONITORING)
    outbox_df = warehouse.spark.table(f"{warehouse.database}.ejection_outbox")
    assert rows.values(outbox_df, "delivery", "message") == [
        (0, "Subject: ETL MAX SPEED EXCEEDED\n\nMax speed of 1500 exceeded by EV-1"),
        (
            1,
            "Subject: ETL MAX HALF ANGLE EXCEEDED\n\nMax half angle of 50 exceeded by EV-1",
        ),
    ]


def test_interrupted_alert_is_sent_once_after_restart(
    stream, inbox, warehouse, monkeypatch
):
    def run_alert_job() -> None:
        analyses.alert_on_arrival(stream("ejection_analyses"), warehouse, MONITORING)

    breach = rows.make_analysis(1, speed=1600.0)
    rows.append_input_file(inbox, "ejection_analyses", [breach])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        crash_after_first_write(patch)
        run_alert_job()
    rows.append_input_file(inbox, "ejection_analyses", [breach])
    run_alert_job()
    outbox_df = warehouse.spark.table(warehouse.qualified("ejection_outbox"))
    assert rows.values(outbox_df, "delivery", "rule") == [(0, "speed")]


def test_duplicates_are_dropped_before_shuffle(stream, inbox):
    for unique_id in (2, 3):
        rows.append_input_file(
            inbox,
            "ejection_analyses",
            [rows.make_analysis(1)] * 500 + [rows.make_analysis(unique_id)],
        )
    emitted_ids = []
    query = (
        deduplicate_stream(stream("ejection_analyses"), "analysis_id")
        .writeStream.foreachBatch(
            lambda batch_df, _: emitted_ids.extend(rows.values(batch_df, "analysis_id"))
        )
        .option("checkpointLocation", str(inbox / "progress"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    (state_operator,) = query.recentProgress[0].stateOperators
    assert (
        emitted_ids == [1, 2, 3]
        and state_operator.customMetrics["numDroppedDuplicateRows"] <= 1
    )


def test_late_invalid_page_reverts_to_previous_run(
    spark, stream, inbox, warehouse, table, journal
):
    table.restore(
        rows.make_stored_df(spark, rows.make_stored_row(1, "2024-01-21", speed=1.0))
    )
    requests_df = rows.make_requests_df(
        spark,
        rows.make_request(1),
        rows.make_request(2),
        rows.make_request(3, "2024-01-21"),
    )

    def ingest_and_get_speeds(*pages: dict) -> list[float]:
        rows.append_input_file(inbox, "feed_responses", pages)
        ingest(stream("feed_responses"), requests_df, warehouse, table, journal)
        return rows.values(table.read(), "speed")

    older_page, newer_page = (
        rows.response(n, n, [rows.record(speed=n * 1000.0)]) for n in (1, 2)
    )
    assert ingest_and_get_speeds(newer_page, rows.response(3, 3, None)) == [1.0, 2000.0]
    assert ingest_and_get_speeds(older_page) == [1.0, 2000.0]
    assert ingest_and_get_speeds(rows.response(4, 2, "[]", status_code=503)) == [
        1.0,
        1000.0,
    ]
    assert ingest_and_get_speeds(rows.response(5, 1, [17])) == [1.0]
    assert rows.values(journal.statuses.read(), "cause") == [
        "bad_body",
        "bad_record",
        "bad_status",
    ]


def test_late_page_prunes_unrelated_history_partitions(
    spark, stream, inbox, warehouse, table, journal
):
    requests_df = rows.make_requests_df(
        spark, rows.make_request(1), rows.make_request(2, "2024-03-10")
    )
    rows.append_input_file(
        inbox,
        "feed_responses",
        [rows.response(n, n, [rows.DEFAULT_RECORD]) for n in (1, 2)],
    )
    ingest(stream("feed_responses"), requests_df, warehouse, table, journal)
    digest_log = DigestLog(warehouse, "ejections_digests", requests_df)
    digests_df, statuses_df = read_run_history(["2024-01-14"], digest_log, journal)
    assert (
        rows.values(digests_df, "run_id") == rows.values(statuses_df, "run_id") == [1]
    )

    # Corrupt the other month's digest file so that any read of that partition fails.
    (other_month_file,) = (
        file for file in list_parquet_files(warehouse) if "month=2024-03" in str(file)
    )
    other_month_file.write_bytes(b"damaged on purpose")
    rows.append_input_file(
        inbox, "feed_responses", [rows.response(3, 1, [rows.record(speed=900.0)])]
    )
    ingest(stream("feed_responses"), requests_df, warehouse, table, journal)
    assert rows.values(table.read(), "speed") == [600.0, 900.0]


def test_failed_write_is_reported_and_retried(
    spark, stream, inbox, warehouse, table, journal, monkeypatch
):
    def fail_then_retry_ingest(page: dict) -> None:
        rows.append_input_file(inbox, "feed_responses", [page])
        requests_df = rows.make_requests_df(spark, rows.make_request(1))
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(table, "publish", stop)
            ingest(stream("feed_responses"), requests_df, warehouse, table, journal)
        assert rows.values(journal.statuses.read(), "cause") == ["load_failed"]
        assert rows.values(journal.outbox.read(), "notice") == ["error"]
        ingest(stream("feed_responses"), requests_df, warehouse, table, journal)

    fail_then_retry_ingest(rows.response(1, 1, [rows.DEFAULT_RECORD]))
    assert table.read().count() == 1 and rows.values(
        journal.outbox.read(), "notice"
    ) == ["ok"]
    fail_then_retry_ingest(rows.response(2, 1, None))
    assert table.read().isEmpty() and rows.values(journal.statuses.read(), "cause") == [
        "bad_body"
    ]


def test_pages_are_deferred_until_request_arrives(
    spark, stream, inbox, warehouse, table, journal
):
    rows.append_input_file(
        inbox, "feed_responses", [rows.response(1, 1, [rows.DEFAULT_RECORD])]
    )
    ingest(
        stream("feed_responses"),
        rows.make_requests_df(spark),
        warehouse,
        table,
        journal,
    )
    assert table.read().isEmpty()
    ingest(
        stream("feed_responses"),
        rows.make_requests_df(spark, rows.make_request(1)),
        warehouse,
        table,
        journal,
    )
    assert rows.values(table.read(), "process_date") == ["2024-01-14"]


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, stream, inbox, warehouse
):
    rows.append_input_file(inbox, "ejection_analyses", [rows.make_analysis(1)])
    analyses.archive_distinct_analyses(stream("ejection_analyses"), warehouse)
    checkpoint_dir = Path(
        warehouse.path("progress/analysis_archive").removeprefix("file:")
    )
    assert "RocksDBStateStoreProvider" in (checkpoint_dir / "offsets" / "0").read_text()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
