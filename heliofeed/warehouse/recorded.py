"""A batch table whose loads are prepared, committed and rolled back atomically.

The prepare phase reserves ids and writes the batches to ``<name>_prepared``, hidden from readers.
The commit phase backs up the batches to be overwritten to ``<name>_replaced``, records the commit
in the ledger ``<name>_loads``, and only then modifies the table's files. The ledger entry is the
commit point: until the files match it, :meth:`RecordedTable.read` serves the affected dates from
the prepared rows, and the next writer finishes the write. Rollback works the same way, using the
backup.

Any number of jobs may prepare concurrently. Commits and other writes must run serially.
"""

import hashlib
import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliofeed.functions.text import null_safe_in_sql
from heliofeed.schemas import drop_fields
from heliofeed.warehouse.batches import BatchTable, Staged
from heliofeed.warehouse.catalog import Warehouse
from heliofeed.warehouse.deliveries import AppendLog
from heliofeed.warehouse.ledger import (
    COMMITTED,
    PENDING,
    UNDONE,
    PartitionValues,
    Ledger,
    Load,
)

_CHECKSUM_COLUMN = "_checksum"


class RecordedTable(BatchTable):
    """A :class:`BatchTable` with a ledger of its loads and backups of the batches they replaced."""

    def __init__(self, warehouse: Warehouse, name: str = "ejections") -> None:
        super().__init__(warehouse, name)
        self.ledger = Ledger(warehouse, name)
        self._published: str | None = None

    def read(self) -> DataFrame:
        """Return all rows. Loads become visible atomically, even if a commit was interrupted."""
        loads = self.ledger.loads()
        self._table.refresh()
        df = super().read()
        for load in loads:
            if load.unwritten:
                unaffected_df = df.filter(
                    f"NOT {null_safe_in_sql('process_date', load.unwritten)}"
                )
                df = unaffected_df.unionByName(self._due(load))
        return df

    def stage(
        self, batches: DataFrame, counts: Mapping[str, Column] | None = None
    ) -> Staged:
        """Compute and validate the batches. Ids are assigned later, in the prepare phase."""
        row_json = F.to_json(F.struct(*drop_fields(self._table.layout, "id")))
        checksum = F.sum(F.xxhash64(row_json).cast("decimal(28)"))
        return self._checked(batches, {**(counts or {}), _CHECKSUM_COLUMN: checksum})

    def find(self, name: str) -> Load | None:
        """Return the load with the given name, or None if it does not exist."""
        return _find_load(self.ledger.loads(), name)

    def prepare(self, name: str, batches: DataFrame, dates: Iterable[str] = ()) -> Load:
        """Record a pending load of the batches. On commit, it also clears any other ``dates``.

        Idempotent: if a load with this name exists, it is returned and nothing is computed.
        """
        return self.find(name) or self._prepare(name, self.stage(batches), dates)

    def commit(self, name: str) -> Load:
        """Commit a prepared load, overwriting its dates except those committed by a later load.

        Reads only from the warehouse. Committing again only finishes any interrupted write.
        """
        loads = self._recovered()
        load = _require_load(loads, name)
        if load.state == UNDONE:
            raise ValueError(f"the load {name!r} has been undone")
        if load.state == COMMITTED:
            return load
        target_dates = load.dates.difference(
            *(later.taken for later in _get_later_loads(loads, load))
        )
        backup_table = self._side("replaced")
        backup_table.drop(load.number)
        backup_table.write(
            super().read().filter(null_safe_in_sql("process_date", target_dates)),
            load.number,
        )
        return self._apply(
            self.ledger.record(
                load, state=COMMITTED, taken=target_dates, unwritten=target_dates
            )
        )

    def undo(self, name: str) -> Load:
        """Restore the batches a load replaced, with their original ids, or discard a pending load.

        Dates since overwritten by a later load are left unchanged.
        """
        loads = self._recovered()
        load = _require_load(loads, name)
        if load.state == PENDING:
            return self._apply(self.ledger.record(load, state=UNDONE))
        return self._return(
            load, load.held.difference(*(x.held for x in _get_later_loads(loads, load)))
        )

    def roll_back(self, process_date: str) -> Load:
        """Roll back the latest load of a date, for that date only. Idempotent."""
        loads = [load for load in self._recovered() if process_date in load.taken]
        if not loads:
            raise LookupError(f"no load of {process_date} has been kept")
        return self._return(loads[-1], loads[-1].held & {process_date})

    def publish(self, staged: Staged, dates: Iterable[str] = ()) -> None:
        """Prepare and commit a job's load, or resume the load from an interrupted attempt.

        Until :meth:`confirm` is called, a load of the same dates counts as a retry. If its rows
        differ, the interrupted attempt is undone first, so that a rollback still restores the
        batches that preceded both attempts.
        """
        load_dates = frozenset({*dates, *staged.batch_sizes})
        loads = self.ledger.loads()
        interrupted = [x for x in loads if x.dates == load_dates and x.state != UNDONE][
            -1:
        ]
        interrupted = [load for load in interrupted if not load.is_reported]
        if interrupted and _can_resume(interrupted[0], loads, _checksum(staged)):
            self._published = self.commit(interrupted[0].name).name
            return
        load = self._prepare(
            f"job-{uuid.uuid4().hex[:12]}", staged, load_dates, is_reported=False
        )
        for attempt in interrupted:
            self.ledger.record(self.undo(attempt.name), is_reported=True)
        self._published = self.commit(load.name).name

    def confirm(self) -> None:
        """Mark the last published load as reported, so a rerun is a new load and not a retry."""
        if self._published:
            self.ledger.record(self.find(self._published), is_reported=True)
            self._published = None

    def expire(self, keep: int) -> int:
        """Expire all but the latest ``keep`` loads and their backups. Return the number expired.

        A pending load and all later loads are retained, because they determine which dates it may
        still overwrite.
        """
        loads = self._recovered()
        pending_indices = [i for i, load in enumerate(loads) if load.state == PENDING]
        expired = [
            load.number
            for load in loads[: min([max(len(loads) - keep, 0), *pending_indices])]
        ]
        if expired:
            self.ledger.forget(before=expired[-1] + 1)
            for side_table in map(self._side, ("prepared", "replaced")):
                side_table.drop(*expired)
        return len(expired)

    def _prepare(
        self, name: str, staged: Staged, dates: Iterable[str], is_reported: bool = True
    ) -> Load:
        load_number = self.ledger.next_number()
        ids = self._reserve(staged)
        self._side("prepared").write(
            staged.numbered("id", after=ids.start - 1).rows, load_number
        )
        nonempty_dates = frozenset(staged.batch_sizes)
        load = Load(
            load_number,
            name,
            ids.start,
            ids.stop - 1,
            _checksum(staged),
            nonempty_dates.union(dates),
            nonempty_dates,
        )
        return self.ledger.record(load, is_reported=is_reported)

    def _return(self, load: Load, dates: PartitionValues) -> Load:
        if not dates:
            return load
        state = UNDONE if dates == load.held else load.state
        changes = {
            "state": state,
            "returned": load.returned | dates,
            "unwritten": dates,
        }
        return self._apply(self.ledger.record(load, **changes))

    def _apply(self, load: Load) -> Load:
        """Update the table's files to match the ledger. Every step is idempotent."""
        if load.unwritten:
            df = self._due(load)
            nonempty_dates = load.filled
            if load.returned:
                nonempty_dates = {
                    date for (date,) in df.select("process_date").distinct().collect()
                }
            self._insert(df, overwrite=True)
            self._clear(load.unwritten - nonempty_dates)
            load = self.ledger.record(load, unwritten=frozenset())
        self._side("prepared").drop(load.number)
        return load

    def _due(self, load: Load) -> DataFrame:
        """Return the rows to be written for the load's unwritten dates."""
        side_table = self._side("replaced" if load.returned else "prepared")
        df = side_table.read().filter(f"delivery = {load.number}").drop("delivery")
        return df.filter(null_safe_in_sql("process_date", load.unwritten))

    def _recover(self) -> None:
        self._recovered()

    def _recovered(self) -> list[Load]:
        """Finish any interrupted writes and return all loads."""
        loads = self.ledger.loads()
        self._table.refresh()
        super()._recover()
        return [self._apply(load) if load.unwritten else load for load in loads]

    def _side(self, suffix: str) -> AppendLog:
        name = f"{self.name}_{suffix}"
        schema = self._table.layout
        return AppendLog(self._warehouse, name, schema, added=self._added)


def _find_load(loads: Sequence[Load], name: str) -> Load | None:
    return next((load for load in loads if load.name == name), None)


def _require_load(loads: Sequence[Load], name: str) -> Load:
    if (load := _find_load(loads, name)) is None:
        raise LookupError(f"no load is named {name!r}")
    return load


def _get_later_loads(loads: Sequence[Load], load: Load) -> list[Load]:
    return [other for other in loads if other.number > load.number]


def _can_resume(load: Load, loads: Sequence[Load], checksum: str) -> bool:
    is_superseded = any(
        later.taken & load.dates for later in _get_later_loads(loads, load)
    )
    return load.checksum == checksum and not load.returned and not is_superseded


def _checksum(staged: Staged) -> str:
    batch_checksums = sorted(
        repr((date, row_count, staged.counts[date][_CHECKSUM_COLUMN]))
        for date, row_count in staged.batch_sizes.items()
    )
    return hashlib.sha256("".join(batch_checksums).encode()).hexdigest()
