"""Tables written incrementally in numbered deliveries, such as streaming micro-batches.

Each delivery is stored in its own partition. Rewriting a delivery overwrites that partition, so
retries are idempotent and a write never affects the rows of earlier deliveries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliofeed.schemas import Schema
from heliofeed.warehouse.catalog import Table, Warehouse

COMPACTION_THRESHOLD = 32


class AppendLog:
    """Append log partitioned by delivery. ``partitioned_by`` columns allow partition pruning."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        layout: Schema,
        partitioned_by: Sequence[str] = (),
        added: Sequence[str] = (),
    ) -> None:
        partition_cols = [*partitioned_by, "delivery"]
        self._table = Table(
            warehouse, name, {**layout, "delivery": "bigint"}, partition_cols, added
        )

    def write(self, df: DataFrame, delivery_id: int) -> None:
        """Write the rows of one delivery."""
        self._table.insert(
            df.withColumn("delivery", F.lit(delivery_id)), overwrite=True
        )

    def read(self) -> DataFrame:
        """Read all rows, including the ``delivery`` column."""
        return self._table.read()

    def refresh(self) -> None:
        """Refresh table metadata to pick up deliveries written or dropped by other sessions."""
        self._table.refresh()

    def partitions(self) -> list[tuple[str, ...]]:
        """Return each partition's ``partitioned_by`` values and delivery id, as strings."""
        return self._table.partitions()

    def clear(self, partitions: Sequence[tuple[str, ...]]) -> None:
        """Drop these :meth:`partitions` in the given order."""
        self._table.clear(partitions)

    def drop(self, *delivery_ids: int) -> None:
        """Drop these deliveries in ascending order, ignoring any that do not exist."""
        to_drop = [
            partition
            for partition in self.partitions()
            if int(partition[-1]) in delivery_ids
        ]
        self.clear(sorted(to_drop, key=lambda partition: int(partition[-1])))


class UpsertTable:
    """Merge-on-read table whose upsert cost is proportional to the size of the change.

    Each upsert is stored as a delivery. For each key, readers see the rows of the latest delivery
    that contains it. After ``compact_after`` deliveries, the current rows are compacted into a
    snapshot that subsequent reads start from. Older partitions are retained as history; without
    ``keep_history`` they are retained only until the next snapshot, for in-flight readers.

    A row that fails the ``visible`` predicate is a tombstone: it replaces its key's rows like any
    other row but is hidden from readers, which deletes the key.

    In the catalog, ``<name>`` is a view of the current rows over the table ``<name>_deliveries``.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        layout: Schema,
        key: Sequence[str],
        compact_after: int = COMPACTION_THRESHOLD,
        visible: str = "true",
        keep_history: bool = True,
        added: Sequence[str] = (),
    ) -> None:
        partition_schema = {"snapshot": "boolean", "delivery": "bigint"}
        stored_schema = {**layout, **partition_schema}
        self._table = Table(
            warehouse,
            f"{name}_deliveries",
            stored_schema,
            list(partition_schema),
            added,
        )
        self._keep_history = keep_history
        self._columns = ", ".join(layout)
        self._key = ", ".join(key)
        self._compact_after = compact_after
        self._visible = visible
        table_name = self._table.qualified_name
        active_filter = f"delivery >= (SELECT coalesce(max(delivery), 0) FROM {table_name} WHERE snapshot)"
        view_name = warehouse.qualified(name)
        warehouse.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {view_name} AS {self._newest_rows(active_filter)}"
        )

    def upsert(self, df: DataFrame, delivery_id: int | None = None) -> None:
        """Upsert ``df``, replacing all existing rows with matching keys.

        Streaming jobs pass their micro-batch id as ``delivery_id``; it defaults to the next id.
        """
        active_partitions = self._live_partitions()
        if delivery_id is None:
            delivery_id = active_partitions[-1][0] + 1 if active_partitions else 0
        self._write(df, delivery_id, snapshot=False)
        if len(active_partitions) >= self._compact_after:
            self._write(self.read(), delivery_id, snapshot=True)
            if not self._keep_history:
                self._table.clear(
                    [
                        p
                        for p in self._table.partitions()
                        if int(p[1]) < active_partitions[0][0]
                    ]
                )

    def read(self) -> DataFrame:
        """Read the current rows. Unlike the view, this avoids a shuffle right after a snapshot."""
        active_partitions = self._live_partitions()
        predicate = " OR ".join(
            f"(delivery = {n} AND snapshot = {is_snapshot})"
            for n, is_snapshot in active_partitions
        )
        return self._table.spark.sql(
            self._newest_rows(predicate)
            if len(active_partitions) > 1
            else self._all_rows(predicate or "false")
        )

    def _all_rows(self, partition_filter: str) -> str:
        predicate = f"({partition_filter}) AND {self._visible}"
        return f"SELECT {self._columns} FROM {self._table.qualified_name} WHERE {predicate}"

    def _newest_rows(self, partition_filter: str) -> str:
        rank_expr = f"rank() OVER (PARTITION BY {self._key} ORDER BY delivery DESC, snapshot DESC)"
        ranked_sql = f"SELECT *, {rank_expr} AS age FROM {self._table.qualified_name} WHERE {partition_filter}"
        return f"SELECT {self._columns} FROM ({ranked_sql}) WHERE age = 1 AND {self._visible}"

    def _write(self, df: DataFrame, delivery_id: int, snapshot: bool) -> None:
        partition_values = {"delivery": F.lit(delivery_id), "snapshot": F.lit(snapshot)}
        self._table.insert(df.withColumns(partition_values), overwrite=True)

    def _live_partitions(self) -> list[tuple[int, bool]]:
        """Return ``(delivery_id, is_snapshot)`` for the latest snapshot, if any, and later deliveries."""
        partitions = sorted(
            (int(n), snapshot == "true") for snapshot, n in self._table.partitions()
        )
        start = max(
            (i for i, (_, is_snapshot) in enumerate(partitions) if is_snapshot),
            default=0,
        )
        return partitions[start:]
