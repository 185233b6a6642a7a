"""Tests for warehouse tables: write semantics, partition isolation and cross-session persistence."""

import uuid
from dataclasses import replace
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.sql import DataFrame

from heliofeed.operators.constraints import ConstraintError
from heliofeed.schemas import STORED_SCHEMA, to_ddl
from heliofeed.warehouse.batches import BatchTable
from heliofeed.warehouse.catalog import Table, Warehouse
from heliofeed.warehouse.database import (
    JDBC_CONF_PREFIX,
    Database,
    DatabaseTable,
    chunk_dates_by_size,
)
from heliofeed.warehouse.deliveries import AppendLog, UpsertTable
from tests import rows
from tests.awkward import INVALID_DATES
from tests.compare import assert_same_rows

A, B, C = "2024-01-07", "2024-01-14", "2024-01-21"


def make_batch(spark, *labels: str, **overrides):
    """Build a DataFrame without ids that has one row per process date in `labels`."""
    records = (
        rows.make_stored_row(0, label, link=f"new {n}", **overrides)
        for n, label in enumerate(labels)
    )
    return rows.make_stored_df(spark, *records).drop("id")


def fail_first_task_attempts(df: DataFrame, marker_dir: Path) -> DataFrame:
    """Pass rows through, failing each task at the end of its first attempt with a marker file."""
    marker_dir.mkdir(exist_ok=True)

    def yield_then_fail_once(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.attemptNumber() == 0:
            (marker_dir / str(task_context.taskAttemptId())).touch()
            raise RuntimeError("lost")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse directory with no catalog entries to simulate a new session."""
    return Warehouse(
        warehouse.spark, warehouse.folder, database=f"again_{uuid.uuid4().hex}"
    )


def files(warehouse: Warehouse, subdir: str) -> dict[Path, int]:
    directory = Path(warehouse.path(subdir).removeprefix("file:"))
    return {file: file.stat().st_mtime_ns for file in directory.rglob("*.parquet")}


@pytest.fixture
def filled(spark, table) -> BatchTable:
    table.restore(
        rows.make_stored_df(
            spark,
            rows.make_stored_row(5, A),
            rows.make_stored_row(9, B),
            rows.make_stored_row(7, None),
        )
    )
    return table


@pytest.fixture
def database_table(spark) -> DatabaseTable:
    return DatabaseTable(
        spark, Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
    )


def test_replace_overwrites_only_target_partition(spark, warehouse, filled):
    files_before = files(warehouse, f"ejections/process_date={A}")
    filled.replace(make_batch(spark, B, B), [B])
    assert rows.values(filled.read(), "id", "process_date") == [
        (5, A),
        (7, None),
        (10, B),
        (11, B),
    ]
    assert files(warehouse, f"ejections/process_date={A}") == files_before


def test_empty_rerun_permanently_deletes_partition(spark, warehouse, filled):
    filled.replace(make_batch(spark), [B, C])
    assert rows.values(filled.read(), "id") == [5, 7]
    assert rows.values(BatchTable(reopen_warehouse(warehouse)).read(), "id") == [5, 7]


def test_append_preserves_existing_rows(spark, filled):
    filled.append(make_batch(spark, B, C))
    latest_df = filled.read().filter("id > 7")
    assert rows.values(latest_df, "id", "process_date") == [(9, B), (10, B), (11, C)]


def test_new_session_recovers_table_from_storage(spark, warehouse, filled):
    reopened_table = BatchTable(reopen_warehouse(warehouse))
    reopened_table.replace(make_batch(spark, C))
    assert rows.values(reopened_table.read(), "id") == [5, 7, 9, 10]
    assert BatchTable(warehouse).dates() == [A, B, C]


def test_bulk_delete_runs_no_spark_job_and_ids_are_not_reused(spark, warehouse, table):
    process_dates = [f"2024-01-{day:02}" for day in range(1, 21)]
    table.append(make_batch(spark, *process_dates))
    job_group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(job_group, "clearing")
    table.delete(process_dates[1:])
    assert table.highest_id() == 20
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert spark.sparkContext.statusTracker().getJobIdsForGroup(job_group) == []

    reopened_table = BatchTable(reopen_warehouse(warehouse))
    reopened_table.append(make_batch(spark, C))
    assert rows.values(reopened_table.read(), "id") == [1, 21]


def test_arbitrary_partition_values_can_be_stored_and_deleted_independently(
    spark, table
):
    table.restore(
        rows.make_stored_df(
            spark,
            *(rows.make_stored_row(n, d) for n, d in enumerate([*INVALID_DATES, None])),
        )
    )
    assert table.dates() == sorted(INVALID_DATES)
    table.delete(["", "__HIVE_DEFAULT_PARTITION__", "a/b=%", "' OR 1=1", "absent"])
    assert rows.values(table.read(), "process_date") == [
        "2024-01-14 ",
        "2024-02-30",
        "_x",
        "today",
        None,
    ]


@pytest.mark.parametrize(
    "changes, message",
    [
        ({"speed": None}, r"not_null\(speed\)"),
        ({"note": "x" * 257}, r"max_chars\(note\)"),
    ],
)
def test_constraint_violation_aborts_write(spark, filled, changes, message):
    with pytest.raises(ConstraintError, match=message):
        filled.replace(make_batch(spark, B, **changes), [B])
    assert rows.values(filled.read(), "id") == [5, 7, 9]


def test_restore_rejects_duplicate_ids(spark, table):
    with pytest.raises(ConstraintError, match=r"primary_key\(id\)"):
        table.restore(
            rows.make_stored_df(
                spark, rows.make_stored_row(1, A), rows.make_stored_row(1, B)
            )
        )


def test_failed_write_publishes_no_partial_data(
    spark, warehouse, filled, many_partitions
):
    staged = filled.stage(make_batch(spark, A, B, C))
    failing_df = staged.rows.selectExpr(
        "* EXCEPT (note)",
        f"IF(process_date = '{C}', raise_error('lost'), note) AS note",
    )
    with pytest.raises(Exception, match="lost"):
        filled.publish(replace(staged, rows=failing_df))
    assert rows.values(BatchTable(reopen_warehouse(warehouse)).read(), "id") == [
        5,
        7,
        9,
    ]


def test_task_retries_do_not_drop_or_duplicate_rows_or_ids(
    spark, filled, many_partitions, tmp_path
):
    event_times = [f"2024-01-10T00:{minute:02}Z" for minute in range(60)]
    new_df = rows.make_stored_df(
        spark,
        *(rows.make_stored_row(0, C, datetime_event=time) for time in event_times),
    )
    staged = filled.stage(fail_first_task_attempts(new_df, tmp_path / "reading"))
    filled.publish(
        replace(
            staged, rows=fail_first_task_attempts(staged.rows, tmp_path / "writing")
        )
    )
    assert (
        len(list((tmp_path / "writing").iterdir())) == len(staged.partition_sizes) > 1
    )
    actual = rows.values(filled.read_batch(C), "id", "datetime_event")
    assert actual == list(enumerate(event_times, start=10))


def test_rejects_incompatible_existing_table(spark, warehouse, tmp_path):
    spark.sql(
        f"""CREATE TABLE {warehouse.qualified("ejections")} ({to_ddl(STORED_SCHEMA)}) USING parquet
        PARTITIONED BY (process_date) LOCATION '{warehouse.path("ejections")}'"""
    )
    with pytest.raises(ValueError, match="partitionOverwriteMode"):
        BatchTable(warehouse)
    with pytest.raises(ValueError, match="other columns"):
        BatchTable(warehouse, layout={"id": "bigint", "process_date": "string"})
    with pytest.raises(ValueError, match="another folder"):
        BatchTable(Warehouse(spark, str(tmp_path / "elsewhere"), warehouse.database))


def test_warehouse_path_supports_special_characters(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "the team's 100% [new] place"))
    for process_date in (A, B):
        BatchTable(warehouse).replace(make_batch(spark, process_date))
    assert rows.values(BatchTable(reopen_warehouse(warehouse)).read(), "id") == [1, 2]


def test_append_log_overwrites_replayed_batch(spark, warehouse):
    log = AppendLog(warehouse, "log", {"id": "bigint"})
    for batch_id, row_count in [(0, 2), (1, 3), (1, 1)]:
        log.write(spark.range(row_count), batch_id)
    assert rows.values(log.read(), "delivery", "id") == [(0, 0), (0, 1), (1, 0)]


def test_table_preserves_existing_partition_column_order(spark, warehouse):
    schema = {"id": "bigint", "a": "int", "b": "int"}
    for target_warehouse, partition_cols, a in [
        (warehouse, ["b", "a"], 1),
        (reopen_warehouse(warehouse), ["a", "b"], 2),
    ]:
        nested_table = Table(target_warehouse, "nested", schema, partition_cols)
        nested_table.insert(
            spark.range(1).selectExpr("id", f"{a} AS a", "7 AS b"), overwrite=True
        )
    assert nested_table.partitions() == [("1", "7"), ("2", "7")] and files(
        warehouse, "nested/b=7/a=2"
    )
    assert Table(warehouse, "nested", schema, ["a", "b"]).read().count() == 2


def test_upserts_survive_compaction_and_replays(spark, warehouse):
    schema = {"key": "bigint", "value": "int"}
    expected = {}
    upsert_table = UpsertTable(warehouse, "keyed", schema, ["key"], compact_after=3)
    for batch_id in [0, 1, 2, 3, 3, 4, 5]:
        updates = {batch_id % 4: batch_id, None: batch_id}
        upsert_table.upsert(
            rows.make_df(
                spark, schema, [{"key": k, "value": v} for k, v in updates.items()]
            ),
            batch_id,
        )
        expected.update(updates)
        assert dict(upsert_table.read().collect()) == expected
        assert_same_rows(
            spark.table(warehouse.qualified("keyed")).collect(), expected.items()
        )
    reopened_table = UpsertTable(reopen_warehouse(warehouse), "keyed", schema, ["key"])
    assert reopened_table.read().count() == len(expected)
    assert len(files(warehouse, "keyed_deliveries/snapshot=true/delivery=3")) > 0


def test_database_assigns_ids_and_replaces_by_date(spark, database_table):
    assert (database_table.dates(), database_table.highest_id()) == ([], 0)
    database_table.append(make_batch(spark, A, B, C, note="😀" * 255))
    database_table.publish(database_table.stage(make_batch(spark, B, B)), [B, C])
    actual = rows.values(database_table.read(), "process_date", "id", "note")
    assert [(process_date, note) for process_date, _, note in actual] == [
        (A, "😀" * 255),
        (B, "ok"),
        (B, "ok"),
    ]
    assert [row_id for _, row_id, _ in actual][1:] == [4, 5]
    assert (database_table.dates(), database_table.highest_id()) == ([A, B], 5)
    database_table.delete([B, "' OR '1'='1"])
    assert rows.values(database_table.read(), "process_date") == [A]


def test_database_load_deduplicates_repeated_task_commits(
    spark, database_table, tmp_path
):
    staged = database_table.stage(make_batch(spark, A, B, C))
    duplicated_df = fail_first_task_attempts(
        staged.rows.union(staged.rows), tmp_path / "writing"
    )
    database_table.publish(replace(staged, rows=duplicated_df))
    assert rows.values(database_table.read(), "process_date") == [A, B, C]


def test_database_append_preserves_identical_rows(spark, database_table):
    database_table.append(make_batch(spark, A).union(make_batch(spark, A)))
    assert rows.values(database_table.read(), "id") == [1, 2]


def test_database_table_is_indexed_by_date_and_can_be_reopened(spark):
    database = Database(
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", table="a_b"
    )
    DatabaseTable(spark, replace(database, table="axb"))
    DatabaseTable(spark, database).append(make_batch(spark, A))
    assert DatabaseTable(spark, database).dates() == [A]
    connection = spark._jvm.java.sql.DriverManager.getConnection(database.url)
    indexes = connection.getMetaData().getIndexInfo(None, None, "A_B", False, True)
    indexed_columns = set()
    while indexes.next():
        indexed_columns.add(indexes.getString("COLUMN_NAME"))
    connection.rollback()
    connection.close()
    assert indexed_columns == {"id", "process_date"}


def test_connection_error_is_not_treated_as_missing_table(spark):
    with pytest.raises(Py4JJavaError, match="not found"):
        DatabaseTable(spark, Database("jdbc:derby:memory:absent"))


def test_backfill_is_published_in_chunks_of_whole_dates(spark):
    assert chunk_dates_by_size({None: 1, C: 1, B: 5, A: 2}, 2) == [[A], [B], [C, None]]
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    table = DatabaseTable(spark, Database(url, rows_per_transaction=2))
    table.append(make_batch(spark, A, B, C))
    table.publish(table.stage(make_batch(spark, A, A, A, C, None)), [B])
    assert rows.values(table.read(), "process_date") == [A, A, A, C, None]


def test_failed_database_load_preserves_previous_batch(spark, database_table):
    database_table.append(make_batch(spark, A))
    with pytest.raises(Py4JJavaError):
        database_table.publish(
            database_table.stage(make_batch(spark, A, speed=float("inf"))), [A]
        )
    assert rows.values(database_table.read(), "process_date", "speed") == [(A, 600.0)]


def test_database_config_is_read_from_session(spark, settings):
    with pytest.raises(ValueError, match="url"):
        Database.from_session(spark)
    # These are dummy credentials used only by this test.
    jdbc_options = {
        "url": "jdbc:derby:memory:x",
        "password": "not-a-secret",
        "connections": "3",
    }
    settings({JDBC_CONF_PREFIX + key: value for key, value in jdbc_options.items()})
    database = Database.from_session(spark)
    assert (database.connections, database.credentials) == (
        3,
        {"password": "not-a-secret"},
    )
    assert "not-a-secret" not in repr(database)
