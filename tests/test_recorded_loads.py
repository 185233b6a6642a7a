"""Test prepare, commit, retry and rollback of versioned loads, and their ID allocation."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from heliofeed.warehouse.batches import BatchTable
from heliofeed.warehouse.counters import RangeAllocator
from heliofeed.warehouse.recorded import RecordedTable
from tests import rows
from tests.stops import stopped_before
from tests.test_tables import A, B, C, make_batch, files, reopen_warehouse

INITIAL_ROWS = [(5, A), (7, None), (9, B)]


@pytest.fixture
def recorded(spark, warehouse) -> RecordedTable:
    table = RecordedTable(warehouse)
    table.restore(
        rows.make_stored_df(
            spark, *(rows.make_stored_row(*row) for row in INITIAL_ROWS)
        )
    )
    return table


def read_ids_and_dates(table: BatchTable) -> list[tuple]:
    return rows.values(table.read(), "id", "process_date")


def test_concurrent_reservations_get_disjoint_ranges(warehouse):
    def reserve(size: int) -> range:
        return RangeAllocator(warehouse, "numbers").reserve(size)

    with ThreadPoolExecutor(6) as pool:
        id_ranges = list(pool.map(reserve, range(1, 13)))
    assert list(map(len, id_ranges)) == list(range(1, 13))
    assert len({n for id_range in id_ranges for n in id_range}) == sum(range(1, 13))


def test_allocator_detects_conflict_between_read_and_marker_write(
    warehouse, monkeypatch
):
    original_mark, other_ids = warehouse.mark, []

    def mark_after_concurrent_reserve(*args: str) -> None:
        monkeypatch.undo()
        other_ids.extend(RangeAllocator(warehouse, "numbers").reserve(2))
        original_mark(*args)

    monkeypatch.setattr(warehouse, "mark", mark_after_concurrent_reserve)
    assert (list(RangeAllocator(warehouse, "numbers").reserve(3)), other_ids) == (
        [4, 5, 6],
        [1, 2],
    )


def test_concurrently_staged_loads_get_disjoint_ids(spark, warehouse, table):
    other_writer = BatchTable(reopen_warehouse(warehouse))
    first = table.stage(make_batch(spark, A, A))
    second = other_writer.stage(make_batch(spark, B))
    other_writer.publish(second)
    table.publish(first)
    assert read_ids_and_dates(BatchTable(reopen_warehouse(warehouse))) == [
        (1, A),
        (2, A),
        (3, B),
    ]


def test_earlier_load_does_not_overwrite_later_load(spark, warehouse, recorded):
    other_writer = RecordedTable(reopen_warehouse(warehouse))
    early_load = recorded.prepare("early", make_batch(spark, A, B, C))
    other_writer.prepare("late", make_batch(spark, B), [A])
    assert other_writer.prepare("early", make_batch(spark, A)) == early_load
    assert rows.values(
        recorded.ledger.read(), "name", "state", "first_id", "last_id"
    ) == [
        ("early", "pending", 10, 12),
        ("late", "pending", 13, 13),
    ]
    assert read_ids_and_dates(recorded) == INITIAL_ROWS

    other_writer.commit("late")
    assert other_writer.expire(keep=0) == 0
    assert recorded.commit("early").taken == {C}
    files_before_retry = files(warehouse, "")
    other_writer.commit("early")
    assert files(warehouse, "") == files_before_retry and not files(
        warehouse, "ejections_prepared"
    )
    assert read_ids_and_dates(other_writer) == [(7, None), (12, C), (13, B)]


@pytest.mark.parametrize(
    "write, is_visible",
    [
        (("insert", "ejections_loads"), False),
        (("insert", "ejections"), True),
        (("clear", "ejections"), True),
        (("insert", "ejections_loads", 2), True),
    ],
)
def test_interrupted_commit_is_atomic_and_completes_on_retry(
    spark, warehouse, recorded, write, is_visible
):
    committed_rows = [(7, None), (10, B), (11, C)]
    recorded.prepare("load", make_batch(spark, B, C), [A])
    with stopped_before(*write):
        recorded.commit("load")
    reopened = RecordedTable(reopen_warehouse(warehouse))
    assert read_ids_and_dates(reopened) == (
        committed_rows if is_visible else INITIAL_ROWS
    )
    reopened.commit("load")
    assert read_ids_and_dates(BatchTable(reopen_warehouse(warehouse))) == committed_rows
    assert (
        reopened.undo("load").state == "undone"
        and read_ids_and_dates(reopened) == INITIAL_ROWS
    )


def test_interrupted_rollback_is_atomic_and_completed_by_next_writer(
    spark, warehouse, recorded
):
    recorded.prepare("load", make_batch(spark, B, C, None), [A])
    recorded.commit("load")
    with stopped_before("clear", "ejections"):
        recorded.undo("load")
    assert read_ids_and_dates(recorded) == INITIAL_ROWS
    recorded.append(make_batch(spark, C))
    assert read_ids_and_dates(BatchTable(reopen_warehouse(warehouse))) == [
        *INITIAL_ROWS,
        (13, C),
    ]
    with pytest.raises(ValueError, match="undone"):
        recorded.commit("load")


def test_committed_loads_can_be_rolled_back_until_expired(spark, warehouse, recorded):
    for _ in range(3):
        recorded.replace(make_batch(spark, B))
    first, second, third = (load.name for load in recorded.ledger.loads())
    for name, expected_id in [(second, 12), (third, 11), (second, 10)]:
        recorded.undo(name)
        assert rows.values(recorded.read_batch(B), "id") == [expected_id]
    assert recorded.expire(keep=0) == 3 and not files(warehouse, "ejections_replaced")
    with pytest.raises(LookupError):
        recorded.undo(first)


def test_aborted_load_leaves_no_rows_and_its_ids_are_not_reused(
    spark, warehouse, recorded
):
    recorded.prepare("mistake", make_batch(spark, A))
    recorded.undo("mistake")
    assert read_ids_and_dates(recorded) == INITIAL_ROWS and not files(
        warehouse, "ejections_prepared"
    )
    assert recorded.prepare("next", make_batch(spark, A)).first_id == 11
