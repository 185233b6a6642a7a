"""Transaction log that tracks the partitions, id range and state of each load into a table."""

from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliofeed.schemas import Schema
from heliofeed.session import create_local_df
from heliofeed.warehouse.catalog import Warehouse
from heliofeed.warehouse.counters import RangeAllocator
from heliofeed.warehouse.deliveries import AppendLog

PENDING = "pending"
COMMITTED = "committed"
UNDONE = "undone"

PartitionValues = frozenset[str | None]

_PARTITION_SET_FIELDS = ("dates", "filled", "taken", "returned", "unwritten")
_LEDGER_SCHEMA: Schema = {
    "number": "bigint",
    "name": "string",
    "first_id": "bigint",
    "last_id": "bigint",
    "checksum": "string",
    **dict.fromkeys(_PARTITION_SET_FIELDS, "array<string>"),
    "state": "string",
    "is_reported": "boolean",
}


@dataclass(frozen=True)
class Load:
    """Metadata for one load. ``number`` increases in the order loads are prepared.

    ``dates`` are the partitions the load covers, and ``filled`` are those it has rows for, with ids
    ``first_id`` to ``last_id``. ``taken`` are the dates it overwrote on commit, excluding any owned
    by a later load, and ``returned`` are those since rolled back to the batches it replaced.
    ``unwritten`` are the dates whose latest commit or rollback has not yet been applied to the
    table's files. ``is_reported`` is false until the job that created the load finishes.
    """

    number: int
    name: str
    first_id: int
    last_id: int
    checksum: str
    dates: PartitionValues
    filled: PartitionValues
    taken: PartitionValues = frozenset()
    returned: PartitionValues = frozenset()
    unwritten: PartitionValues = frozenset()
    state: str = PENDING
    is_reported: bool = True

    @property
    def held(self) -> PartitionValues:
        """The dates this load has overwritten and not rolled back."""
        return self.taken - self.returned


class Ledger:
    """Append log in which each entry holds a load's full state and the latest entry per load wins.

    Entries are written atomically under unique sequence numbers, so concurrent writers do not
    conflict.
    """

    def __init__(self, warehouse: Warehouse, table: str) -> None:
        self._spark = warehouse.spark
        self._log = AppendLog(warehouse, f"{table}_loads", _LEDGER_SCHEMA)
        self._numbers = RangeAllocator(warehouse, f"{table}_marks/loads")

    def next_number(self) -> int:
        """Allocate a sequence number greater than that of any existing load or entry."""
        return self._numbers.reserve().start

    def record(self, load: Load, **changes: object) -> Load:
        """Append an entry for the load with ``changes`` applied and return the updated load."""
        load = replace(load, **changes)
        row = [
            sorted(v, key=str) if isinstance(v, frozenset) else v for v in astuple(load)
        ]
        self._log.write(
            create_local_df(self._spark, [tuple(row)], _LEDGER_SCHEMA),
            self.next_number(),
        )
        return load

    def read(self) -> DataFrame:
        """Return the latest entry for each load, refreshing first to see other jobs' writes."""
        self._log.refresh()
        latest_entry = F.max_by(F.struct(*_LEDGER_SCHEMA), "delivery").alias("latest")
        return self._log.read().groupBy("number").agg(latest_entry).select("latest.*")

    def loads(self) -> list[Load]:
        """Return all loads in the order they were prepared."""
        rows = sorted(self.read().collect(), key=lambda row: row.number)
        return [
            Load(
                **row.asDict()
                | {name: frozenset(row[name]) for name in _PARTITION_SET_FIELDS}
            )
            for row in rows
        ]

    def forget(self, before: int) -> None:
        """Purge loads numbered below ``before``, oldest entry first so none reverts to a stale state."""
        expired_entries = (
            self._log.read().filter(f"number < {before}").select("delivery").collect()
        )
        self._log.drop(*(delivery_id for (delivery_id,) in expired_entries))
