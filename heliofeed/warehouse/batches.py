"""A table of batches that can be read, overwritten or deleted independently."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliofeed.operators.constraints import (
    STORED_CONSTRAINTS,
    Constraints,
    enforce_constraints,
)
from heliofeed.operators.numbering import build_sequential_ids
from heliofeed.schemas import STORED_SCHEMA, Schema, to_cast_exprs, drop_fields
from heliofeed.session import pin, get_shuffle_partitions
from heliofeed.warehouse.catalog import NULL_PARTITION, Table, Warehouse
from heliofeed.warehouse.compaction import Compactor, PartitionStats
from heliofeed.warehouse.counters import RangeAllocator

# Spark reads empty partition values and its default partition name back as null. To preserve them,
# values that are empty or start with an underscore are escaped with an extra leading underscore.
_ESCAPED_DATE_SQL = (
    "IF(left(process_date, 1) IN ('', '_'), '_' || process_date, process_date)"
)
_UNESCAPED_DATE_SQL = (
    "IF(startswith(process_date, '_'), substring(process_date, 2), process_date)"
)


@dataclass(frozen=True)
class Staged:
    """Batches that have been materialized and validated but not yet written to a table."""

    rows: DataFrame
    batch_sizes: Mapping[str, int]
    partition_sizes: Mapping[int, int]
    counts: Mapping[str, Mapping[str, int]]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        constraints: Constraints,
        counts: Mapping[str, Column] | None = None,
    ) -> "Staged":
        """Sort and materialize rows that have no IDs yet, then validate and count them in one scan.

        The same scan computes the named ``counts``, which must be additive aggregates, per batch.
        Range partitioning spreads a large batch over many partitions and keeps small ones together.
        """
        sort_columns = ["process_date", *key]
        counts = counts or {}
        partitioned_df = df.repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *sort_columns
        )
        pinned_df = pin(partitioned_df.sortWithinPartitions(*sort_columns))
        group_columns = (F.spark_partition_id(), F.col("process_date"))
        aggregates = F.struct(F.count("*"), *counts.values())
        group_stats = enforce_constraints(
            pinned_df,
            replace(constraints, primary_key=()),
            *group_columns,
            total=aggregates,
        )
        batch_sizes = Counter()
        partition_sizes = Counter()
        batch_counts = defaultdict(Counter)
        for partition_id, process_date, (row_count, *values) in group_stats:
            batch_sizes[process_date] += row_count
            partition_sizes[partition_id] += row_count
            batch_counts[process_date].update(dict(zip(counts, map(int, values))))
        return cls(
            pinned_df, dict(batch_sizes), dict(partition_sizes), dict(batch_counts)
        )

    def numbered(self, column: str, after: int) -> "Staged":
        """Return a copy with sequential IDs in ``column`` that are stable across task retries."""
        ids = build_sequential_ids(self.partition_sizes, after)
        return replace(self, rows=self.rows.withColumn(column, ids))


class Target(Protocol):
    """The target of a job's load stage. A failure before ``publish`` leaves the table unchanged."""

    name: str

    def read(self) -> DataFrame:
        """Return all rows."""

    def dates(self) -> list[str]:
        """Return the process dates of the non-empty batches."""

    def highest_id(self) -> int:
        """Return the ID high-water mark: at least every stored ID, below all future IDs; 0 if new."""

    def stage(
        self, df: DataFrame, counts: Mapping[str, Column] | None = None
    ) -> Staged:
        """Materialize the batches, validate the table's constraints, and compute ``counts``."""

    def publish(self, staged: Staged, dates: Iterable[str] = ()) -> None:
        """Overwrite the batches in ``staged`` and delete those of any other ``dates``."""

    def confirm(self) -> None:
        """Record that the job has reported its load, so a rerun is not treated as a retry."""

    def append(self, df: DataFrame) -> None:
        """Append rows to their batches without modifying existing rows."""

    def delete(self, dates: Iterable[str]) -> None:
        """Delete the batches whose process date exactly matches one of ``dates``."""


class BatchTable:
    """A Parquet table partitioned by ``process_date`` and sorted by ``key`` within partitions.

    If the schema has an ``id`` column, new IDs continue from the highest one ever stored or
    reserved. ID reservations and added columns are recorded as markers under ``<name>_marks``.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str = "ejections",
        layout: Schema = STORED_SCHEMA,
        key: Sequence[str] = ("datetime_event",),
        constraints: Constraints = STORED_CONSTRAINTS,
    ) -> None:
        self.spark = warehouse.spark
        self.name = name
        self._warehouse = warehouse
        self._key = tuple(key)
        self._constraints = constraints
        self._ids = RangeAllocator(warehouse, f"{name}_marks/ids")
        self._open(layout)

    def read(self) -> DataFrame:
        """Return all rows. Filters on ``process_date`` benefit from partition pruning."""
        return self._table.read().withColumn(
            "process_date", F.expr(_UNESCAPED_DATE_SQL)
        )

    def read_batch(self, process_date: str) -> DataFrame:
        """Return the rows of one batch."""
        return self.read().filter(F.col("process_date") == process_date)

    def dates(self) -> list[str]:
        """Return the process dates of the non-empty batches."""
        dates_df = (
            self.read()
            .select("process_date")
            .filter("process_date IS NOT NULL")
            .distinct()
        )
        return sorted(row.process_date for row in dates_df.collect())

    def highest_id(self) -> int:
        """Return the highest ID ever stored or reserved, or 0.

        Falls back to Parquet footers only when there are no markers, as with externally added files.
        """
        max_id = self._ids.highest()
        return (self._table.maximum("id") or 0) if max_id is None else max_id

    def add_text_column(self, column: str) -> None:
        """Add a nullable string column unless it was already added. Loads leave it null."""
        if column in self._added:
            return
        existing_columns = map(str.lower, self._table.layout)
        if (
            not re.fullmatch("[A-Za-z][A-Za-z0-9_]*", column)
            or column.lower() in existing_columns
        ):
            raise ValueError(f"{column!r} cannot name a new column")
        self._recover()
        self._warehouse.mark(
            f"{self.name}_marks/columns", f"{len(self._added)}_{column}"
        )
        self._open(self._table.layout)

    def restore(self, df: DataFrame) -> None:
        """Import exported rows unchanged, overwriting the batches with the same dates.

        The rows keep their IDs, so the primary key is validated. String length limits are skipped.
        """
        self._admit(df)
        sort_columns = ["process_date", *self._key, *({"id"} & set(df.columns))]
        self._insert(
            df.repartitionByRange(get_shuffle_partitions(self.spark), *sort_columns),
            overwrite=True,
        )

    def take_in(self, df: DataFrame) -> None:
        """Append part of an export to its batches. Its IDs must not already be in the table.

        The write does not shuffle: each partition of ``df`` adds a file to every batch it contains.
        """
        self._admit(df)
        self._insert(df, overwrite=False)

    def stage(
        self, df: DataFrame, counts: Mapping[str, Column] | None = None
    ) -> Staged:
        """Materialize the batches, validate the table's constraints, and assign IDs.

        The IDs are sequential and are reserved here, so concurrently staged loads never overlap,
        and a load that is never published only leaves a gap in the sequence.
        """
        staged = self._checked(df, counts)
        if "id" not in self._table.layout:
            return staged
        return staged.numbered("id", after=self._reserve(staged).start - 1)

    def publish(self, staged: Staged, dates: Iterable[str] = ()) -> None:
        """Overwrite the batches in ``staged`` and delete those of any other ``dates``."""
        self._recover()
        if staged.batch_sizes:
            self._insert(staged.rows, overwrite=True)
        self._clear(set(dates) - set(staged.batch_sizes))

    def confirm(self) -> None:
        """Do nothing: this table keeps no load history, so a retry is the same as a rerun."""

    def replace(self, df: DataFrame, dates: Iterable[str] = ()) -> None:
        """Stage and publish. A rerun overwrites only its own batches, even when it has no rows."""
        self.publish(self.stage(df), dates)
        self.confirm()

    def append(self, df: DataFrame) -> None:
        """Append rows to their batches without modifying existing rows."""
        staged = BatchTable.stage(self, df)
        if staged.batch_sizes:
            self._recover()
            self._insert(staged.rows, overwrite=False)

    def delete(self, dates: Iterable[str | None]) -> None:
        """Delete the batches that exactly match ``dates``, ignoring any that do not exist."""
        self._recover()
        self._clear(dates)

    def extents(self) -> dict[str | None, PartitionStats]:
        """Return the row count and data file count of each batch."""
        return {
            _unescape_partition_value(value): stats
            for value, stats in self._compactor.extents().items()
        }

    def compact(self, rows_per_file: int) -> dict[str | None, PartitionStats]:
        """Compact small files and return the pre-compaction stats of the rewritten batches.

        A batch with more files than its rows require is rewritten into the minimum number of files,
        sorted by key, with all rows and IDs preserved. Other batches are left untouched.
        """
        self._recover()
        rewritten = self._compactor.compact(rows_per_file)
        return {
            _unescape_partition_value(value): stats
            for value, stats in rewritten.items()
        }

    def _open(self, layout: Schema) -> None:
        markers = [
            marker.split("_", 1)
            for marker in self._warehouse.entries(f"{self.name}_marks/columns")
        ]
        self._added = [
            column for _, column in sorted(markers, key=lambda marker: int(marker[0]))
        ]
        layout = {**layout, **dict.fromkeys(self._added, "string")}
        self._table = Table(
            self._warehouse, self.name, layout, ["process_date"], self._added
        )
        sort_columns = [*self._key, *({"id"} & set(layout))]
        self._compactor = Compactor(
            self._warehouse, self._table, "process_date", sort_columns
        )

    def _recover(self) -> None:
        """Finish any interrupted compaction. Must run before anything else modifies the files."""
        self._compactor.finish()

    def _admit(self, df: DataFrame) -> None:
        """Validate exported rows, advance the ID allocator past their IDs, and run recovery."""
        constraints = replace(self._constraints, max_chars=(), max_bytes=())
        if "id" in df.columns:
            ((max_id,),) = enforce_constraints(df, constraints, total=F.max("id"))
            self._ids.advance(max(max_id or 0, self.highest_id()))
        elif constraints.counters():
            enforce_constraints(df, constraints)
        self._recover()

    def _checked(self, df: DataFrame, counts: Mapping[str, Column] | None) -> Staged:
        conformed_df = self._completed(df).selectExpr(
            *to_cast_exprs(drop_fields(self._table.layout, "id"))
        )
        return Staged.of(conformed_df, self._key, self._constraints, counts)

    def _reserve(self, staged: Staged) -> range:
        return self._ids.reserve(
            sum(staged.batch_sizes.values()), above=self.highest_id()
        )

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        escaped_df = self._completed(df).withColumn(
            "process_date", F.expr(_ESCAPED_DATE_SQL)
        )
        self._table.insert(
            escaped_df.sortWithinPartitions("process_date", *self._key), overwrite
        )

    def _clear(self, dates: Iterable[str | None]) -> None:
        partitions = {
            (NULL_PARTITION if date is None else _escape_partition_value(date),)
            for date in dates
        }
        if partitions:
            self._table.clear(sorted(partitions.intersection(self._table.partitions())))

    def _completed(self, df: DataFrame) -> DataFrame:
        missing_columns = [column for column in self._added if column not in df.columns]
        return df.withColumns(
            {column: F.lit(None).cast("string") for column in missing_columns}
        )


def _escape_partition_value(value: str) -> str:
    return "_" + value if value[:1] in ("", "_") else value


def _unescape_partition_value(value: str | None) -> str | None:
    return value and value.removeprefix("_")
