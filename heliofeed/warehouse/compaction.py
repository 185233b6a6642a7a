"""Compaction of the small files that appends leave in a table's partitions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliofeed.functions.text import null_safe_in_sql
from heliofeed.operators.grouping import join_lookup
from heliofeed.operators.numbering import POSITION_BITS
from heliofeed.session import pin, get_shuffle_partitions
from heliofeed.warehouse.catalog import ROWS_PER_FILE, Table, Warehouse


@dataclass(frozen=True)
class PartitionStats:
    """The row count and file count of a partition."""

    rows: int
    files: int

    def files_needed(self, rows_per_file: int) -> int:
        return -(-self.rows // rows_per_file)


class Compactor:
    """Rewrites ``table``, partitioned by ``column``, into full files sorted by ``sort_columns``.

    An overwrite deletes a partition's directory before renaming the new one into place, so a crash
    in between would lose data. The sorted rows are therefore first copied to the staging table
    ``<name>_compacting`` and kept until the overwrite completes. Writers must call :meth:`finish`
    before modifying the table.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: Table,
        column: str,
        sort_columns: Sequence[str],
    ) -> None:
        self._warehouse = warehouse
        self._table = table
        self._column = column
        self._order = [column, *sort_columns]
        self._copy_name = f"{table.name}_compacting"

    def extents(self) -> dict[str | None, PartitionStats]:
        """Return stats keyed by partition value as a string, without reading any data column."""
        partition_value = F.col(self._column).cast("string").alias("label")
        file_counts_df = (
            self._table.read().groupBy(partition_value, "_metadata.file_path").count()
        )
        partition_counts = (
            file_counts_df.groupBy("label").agg(F.sum("count"), F.count("*")).collect()
        )
        return {value: PartitionStats(*counts) for value, *counts in partition_counts}

    def compact(self, rows_per_file: int) -> Mapping[str | None, PartitionStats]:
        """Rewrite partitions with more files than needed and return their pre-compaction stats."""
        if not 0 < rows_per_file <= ROWS_PER_FILE:
            raise ValueError(f"a file holds from 1 to {ROWS_PER_FILE} rows")
        self.finish()
        fragmented_partitions = {
            value: stats
            for value, stats in self.extents().items()
            if stats.files > stats.files_needed(rows_per_file)
        }
        if fragmented_partitions:
            sorted_df = (
                self._table.read()
                .filter(
                    null_safe_in_sql(
                        f"CAST({self._column} AS string)", fragmented_partitions
                    )
                )
                .repartitionByRange(
                    get_shuffle_partitions(self._table.spark), *self._order
                )
                .sortWithinPartitions(*self._order)
            )
            staging_columns = {
                "_place": F.monotonically_increasing_id(),
                "file_rows": F.lit(rows_per_file),
            }
            self._copy().insert(sorted_df.withColumns(staging_columns), overwrite=True)
            self.finish()
        return fragmented_partitions

    def finish(self) -> None:
        """Complete a compaction whose rows are staged. Runs no SQL if none is pending."""
        if not any("=" in entry for entry in self._warehouse.entries(self._copy_name)):
            return
        staging_table = self._copy()
        ((rows_per_file,),) = staged_partitions = staging_table.partitions()
        self._table.refresh()
        self._table.insert(
            self._in_files(staging_table.read(), int(rows_per_file)), overwrite=True
        )
        staging_table.clear(staged_partitions)

    def _copy(self) -> Table:
        schema = {"_place": "bigint", **self._table.layout, "file_rows": "bigint"}
        return Table(
            self._warehouse, self._copy_name, schema, ["file_rows"], self._table.added
        )

    def _in_files(self, staged_df: DataFrame, rows_per_file: int) -> DataFrame:
        """Repartition the rows so that each task writes at most one file per table partition.

        A row's rank is its position within its sorted range plus the row count of the preceding
        ranges, so a large partition is ranked and written in parallel.
        """
        range_key = F.struct(
            self._column, F.shiftright("_place", POSITION_BITS).alias("range")
        )
        keyed_df = staged_df.withColumn("_part", range_key)
        running_total = F.sum("n").over(
            Window.partitionBy(f"_part.{self._column}").orderBy("start")
        )
        offsets_df = pin(
            keyed_df.groupBy("_part")
            .agg(F.expr("min(_place) AS start"), F.expr("count(*) AS n"))
            .select(
                "_part", (running_total - F.col("n") - F.col("start")).alias("_shift")
            )
        )
        num_tasks = max(
            -(-staged_df.count() // rows_per_file),
            get_shuffle_partitions(staged_df.sparkSession),
        )
        file_id_sql = f"hash({self._column}) + (_place + _shift) DIV {rows_per_file}"
        return (
            join_lookup(keyed_df, offsets_df, "_part", spread_by="_place")
            .repartitionById(
                num_tasks, F.expr(f"CAST(pmod({file_id_sql}, {num_tasks}) AS int)")
            )
            .sortWithinPartitions(*self._order)
        )
