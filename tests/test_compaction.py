"""Tests for small-file compaction of batch tables, the daily archive and the ingest logs."""

import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from heliofeed.operators.runs import DIGEST_SCHEMA, digest_responses, merge_digests
from heliofeed.streaming.ingest import process_pending_runs
from heliofeed.warehouse.batches import BatchTable
from heliofeed.warehouse.catalog import Table
from heliofeed.warehouse.compaction import PartitionStats
from heliofeed.warehouse.day_archive import DayArchive
from heliofeed.warehouse.deliveries import UpsertTable
from heliofeed.warehouse.digests import DigestLog
from tests import rows
from tests.compare import assert_same_rows
from tests.stops import stopped_before
from tests.test_tables import A, B, make_batch, files, reopen_warehouse


def minute(n: int) -> str:
    return f"2024-01-10T{n // 60:02}:{n % 60:02}Z"


def page(spark, run_id: int, n: int):
    """Return the digest of a response containing one record at minute ``n``."""
    response = rows.response(n, run_id, [rows.record(time21_5=minute(n))])
    return digest_responses(rows.responses(spark, response))


def test_compaction_sorts_and_rewrites_only_fragmented_partitions(
    spark, warehouse, table
):
    fragmented_rows = [
        rows.make_stored_row(n, B, datetime_event=minute(n * 37 % 90 * (n % 3)))
        for n in range(250)
    ]
    edge_case_rows = [
        rows.make_stored_row(300 + n, [None, "", "_x"][n % 3], note=None)
        for n in range(6)
    ]
    table.take_in(
        rows.make_stored_df(spark, *fragmented_rows).repartitionById(
            50, F.expr("int(id)")
        )
    )
    table.take_in(
        rows.make_stored_df(spark, *edge_case_rows).repartitionById(
            2, F.expr("int(id)")
        )
    )
    table.append(make_batch(spark, A))
    expected_rows = table.read().collect()
    untouched_files = files(warehouse, f"ejections/process_date={A}")

    rewritten_partitions = table.compact(100)
    assert rewritten_partitions == {
        B: PartitionStats(250, 50),
        **dict.fromkeys([None, "", "_x"], PartitionStats(2, 2)),
    }
    assert_same_rows(
        BatchTable(reopen_warehouse(warehouse)).read().collect(), expected_rows
    )
    data_files = files(warehouse, f"ejections/process_date={B}")
    times_per_file = sorted(
        pq.ParquetFile(file).read()["datetime_event"].to_pylist() for file in data_files
    )
    assert list(map(len, times_per_file)) == [100, 100, 50]
    assert sum(times_per_file, []) == sorted(
        row["datetime_event"] for row in fragmented_rows
    )

    data_files = files(warehouse, "")
    assert len(data_files) == 7 and untouched_files.items() <= data_files.items()
    assert table.compact(100) == {} and files(warehouse, "") == data_files
    with pytest.raises(ValueError, match="a file holds"):
        table.compact(0)


@pytest.mark.parametrize(
    "write, loses_folder",
    [
        (("insert", "ejections_compacting"), False),
        (("insert", "ejections"), True),
        (("clear", "ejections_compacting"), False),
    ],
)
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, warehouse, table, write, loses_folder
):
    for _ in range(2):
        table.append(make_batch(spark, A, B))
    with stopped_before(*write):
        table.compact(10)
    if loses_folder:
        # Simulate an overwrite crashing between deleting the old directory and renaming the new one.
        table_name = warehouse.qualified("ejections")
        spark.sql(f"ALTER TABLE {table_name} DROP PARTITION (process_date = '{A}')")
    reopened_table = BatchTable(reopen_warehouse(warehouse))
    reopened_table.append(make_batch(spark, B))
    reopened_table.compact(10)
    actual = rows.values(reopened_table.read(), "id", "process_date")
    assert actual == [(1, A), (2, B), (3, A), (4, B), (5, B)]
    assert reopened_table.extents() == {
        A: PartitionStats(2, 1),
        B: PartitionStats(3, 1),
    }


def test_delivery_appends_only_new_rows_without_rewriting_files(spark, warehouse):
    initial_rows = [
        rows.make_analysis(1),
        rows.make_analysis(2, time21_5=None),
        rows.make_analysis(3, time21_5="x"),
    ]
    initial_rows.append(rows.make_analysis(4, time21_5="2023-07-01T00:00Z"))
    archive = DayArchive(warehouse)
    archive.deliver(rows.analyses(spark, *initial_rows, *initial_rows))
    files_before = files(warehouse, "analyses_by_day")
    for _ in range(2):
        archive.deliver(
            rows.analyses(
                spark, *initial_rows, rows.make_analysis(5), rows.make_analysis(5)
            )
        )
    (added_file,) = files(warehouse, "analyses_by_day").items() - files_before.items()
    assert added_file[0].parent.name == "event_day=2024-01-10"
    assert (
        "2024-01-10" in archive.compact(10)
        and len(files(warehouse, "analyses_by_day")) == 3
    )
    assert rows.values(archive.read(), "analysis_id") == [1, 2, 3, 4, 5]


def test_uncommitted_task_files_from_crashed_delivery_are_ignored(spark, warehouse):
    analyses = [
        rows.make_analysis(1),
        rows.make_analysis(2, time21_5="2024-01-11T00:00Z"),
    ]
    DayArchive(warehouse, "elsewhere").deliver(rows.analyses(spark, analyses[0]))
    DayArchive(warehouse).deliver(rows.analyses(spark, analyses[1]))
    # Simulate a partial job commit: one task's file is in place, another's is still in _temporary.
    (uncommitted_file,) = files(warehouse, "elsewhere")
    task_dir = (
        uncommitted_file.parents[2]
        / "analyses_by_day/_temporary/0/task_202401140000_0001_m_000000"
    )
    shutil.copytree(uncommitted_file.parent, task_dir / uncommitted_file.parent.name)

    reopened_archive = DayArchive(reopen_warehouse(warehouse))
    reopened_archive.deliver(rows.analyses(spark, *analyses))
    assert rows.values(reopened_archive.read(), "analysis_id") == [1, 2]


def test_late_response_reads_two_files_after_200_deliveries(
    spark, warehouse, table, journal
):
    responses = (
        rows.response(n, 1, [rows.record(time21_5=minute(n))]) for n in range(200)
    )
    delivery_expr = (
        "60 * int(substring(time21_5, 12, 2)) + int(substring(time21_5, 15, 2))"
    )
    partition_schema = {"month": "string", "delivery": "bigint"}
    Table(
        warehouse,
        "digests",
        {**DIGEST_SCHEMA, **partition_schema},
        list(partition_schema),
    ).insert(
        digest_responses(rows.responses(spark, *responses)).selectExpr(
            "*", f"{delivery_expr} AS delivery", "'2024-01' AS month"
        ),
        overwrite=True,
    )
    requests_df = rows.make_requests_df(spark, rows.make_request(1))
    log = DigestLog(warehouse, "digests", requests_df)
    assert len(log.unsettled()) == 200 and log.compact() == []
    process_pending_runs(requests_df, log, table, journal)

    log.write(page(spark, 1, 200), 200)
    assert len(log.read([B]).inputFiles()) == len(files(warehouse, "digests")) == 2
    assert warehouse.entries("digests/month=2024-01") == {"delivery=-1", "delivery=200"}
    process_pending_runs(requests_df, log, table, journal)
    assert rows.values(table.read(), "datetime_event") == list(map(minute, range(201)))


@pytest.mark.parametrize("method", ["insert", "clear"])
def test_interrupted_log_compaction_does_not_lose_rows(spark, warehouse, method):
    requests_df = rows.make_requests_df(
        spark, rows.make_request(1), rows.make_request(2, "2024-03-10")
    )
    log = DigestLog(warehouse, "digests", requests_df, max_parts=2)
    for n, run_id in enumerate([1, 1, 2, 1]):
        log.write(page(spark, run_id, n), n)
    log.mark_settled(range(4))
    expected_rows = merge_digests(log.read()).collect()
    with stopped_before(method, "digests"):
        log.compact()

    reopened_log = DigestLog(
        reopen_warehouse(warehouse), "digests", requests_df, max_parts=2
    )
    assert_same_rows(merge_digests(reopened_log.read()).collect(), expected_rows)
    assert (
        reopened_log.compact() == ["2024-01"]
        and reopened_log.compact() == reopened_log.unsettled() == []
    )
    assert reopened_log.parts()[1:] == [(2, "2024-03")]
    assert_same_rows(
        reopened_log.read().select(*DIGEST_SCHEMA).collect(), expected_rows
    )


def test_compaction_moves_early_responses_to_their_month_partition(spark, warehouse):
    log = DigestLog(warehouse, "digests", rows.make_requests_df(spark))
    for run_id in (1, 2):
        log.write(page(spark, run_id, 0), run_id)
    log.mark_settled([1, 2])
    log = DigestLog(
        warehouse,
        "digests",
        rows.make_requests_df(spark, rows.make_request(1)),
        max_parts=1,
    )
    assert log.compact() == ["undated"]
    assert rows.values(log.read(), "run_id", "month") == [
        (1, "2024-01"),
        (2, "undated"),
    ]


def test_upsert_table_without_history_retains_two_generations(spark, warehouse):
    schema = {"id": "bigint"}
    upsert_table = UpsertTable(
        warehouse, "keyed", schema, ["id"], compact_after=2, keep_history=False
    )
    for n in range(9):
        upsert_table.upsert(spark.range(n, n + 1))
    assert rows.values(upsert_table.read(), "id") == list(range(9))
    deliveries_df = spark.table(warehouse.qualified("keyed_deliveries"))
    assert set(rows.values(deliveries_df, "delivery")) == {6, 7, 8}
