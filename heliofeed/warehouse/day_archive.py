"""Archive of raw analyses, partitioned by event day so a run reads only its lookback window."""

from collections.abc import Iterable, Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame

from heliofeed.functions.text import null_safe_in_sql
from heliofeed.functions.times import event_day
from heliofeed.schemas import ANALYSES_SCHEMA
from heliofeed.session import get_shuffle_partitions
from heliofeed.settings import WEEKLY_SELECTION
from heliofeed.warehouse.catalog import Table, Warehouse
from heliofeed.warehouse.compaction import Compactor, PartitionStats

_EVENT_DAY_STRING_SQL = "CAST(event_day AS string)"


class DayArchive:
    """Deduplicated, otherwise unmodified analyses, partitioned by ``event_day``.

    The day is parsed from the timestamp string, so zero-padded and unpadded timestamps share a
    partition regardless of upload time. Analyses without a valid timestamp have a null day.
    """

    def __init__(self, warehouse: Warehouse, name: str = "analyses_by_day") -> None:
        self._table = Table(
            warehouse, name, {**ANALYSES_SCHEMA, "event_day": "date"}, ["event_day"]
        )
        self._compactor = Compactor(
            warehouse, self._table, "event_day", ["analysis_id"]
        )

    def deliver(self, analyses_df: DataFrame) -> None:
        """Append analyses that are not yet archived. Rows that share an id must be identical.

        Duplicates share an event day, so existing ids are read only from the incoming days'
        partitions. Writes are append-only and deduplicated against the stored files, so retrying
        an interrupted write adds only the missing rows. Range partitioning spreads a skewed day
        across multiple tasks.
        """
        self._compactor.finish()
        self._table.refresh()
        incoming_df = analyses_df.select(
            *ANALYSES_SCHEMA, event_day("time21_5").alias("event_day")
        )
        new_df = incoming_df.dropDuplicates(["analysis_id"])
        if self._table.partitions():
            days = [
                day
                for (day,) in incoming_df.selectExpr(_EVENT_DAY_STRING_SQL)
                .distinct()
                .collect()
            ]
            existing_ids_df = (
                self.read()
                .filter(null_safe_in_sql(_EVENT_DAY_STRING_SQL, days))
                .select("analysis_id")
            )
            new_df = new_df.join(existing_ids_df, "analysis_id", "left_anti")
        sort_cols = ("event_day", "analysis_id")
        partitioned_df = new_df.repartitionByRange(
            get_shuffle_partitions(new_df.sparkSession), *sort_cols
        )
        self._table.insert(
            partitioned_df.sortWithinPartitions(*sort_cols), overwrite=False
        )

    def read(self) -> DataFrame:
        """Read all analyses, including the ``event_day`` column."""
        return self._table.read()

    def windows(
        self,
        run_dates: Iterable[date],
        lookback_days: int = WEEKLY_SELECTION.lookback_days,
    ) -> DataFrame:
        """Read the analyses in the run dates' lookback windows, pruning all other partitions."""
        days = {
            (run_date - timedelta(days=offset)).isoformat()
            for run_date in run_dates
            for offset in range(min(lookback_days + 1, run_date.toordinal()))
        }
        return self.read().filter(null_safe_in_sql(_EVENT_DAY_STRING_SQL, days))

    def compact(self, rows_per_file: int) -> Mapping[str | None, PartitionStats]:
        """Compact small files from late uploads and return each rewritten day's previous stats."""
        return self._compactor.compact(rows_per_file)
