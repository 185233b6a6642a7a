"""Streaming state: response digests, stored in a bounded number of files per month."""

from collections import Counter
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame

from heliofeed.functions.text import null_safe_in_sql
from heliofeed.operators.batching import resolve_run_dates
from heliofeed.operators.grouping import join_lookup
from heliofeed.operators.runs import DIGEST_SCHEMA, merge_digests
from heliofeed.warehouse.catalog import Warehouse
from heliofeed.warehouse.deliveries import AppendLog

# Month partition for pages whose request was unknown on arrival or has no date.
UNDATED_PARTITION = "undated"
MAX_PARTS = 8


class DigestLog:
    """Log of digests, partitioned by run month and delivery.

    A month with more than ``max_parts`` partitions is compacted into one, under a negative id that
    cannot collide with a real delivery. The old partitions are dropped only afterwards. Merging
    digests is idempotent, so readers get the same result if compaction is interrupted at any point.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        requests_df: DataFrame,
        max_parts: int = MAX_PARTS,
    ) -> None:
        if max_parts < 1:
            raise ValueError("a month needs at least one part")
        self._warehouse = warehouse
        self._settled = f"{name}_settled"
        self._log = AppendLog(
            warehouse, name, {**DIGEST_SCHEMA, "month": "string"}, ["month"]
        )
        self._months = resolve_run_dates(requests_df).selectExpr(
            "run_id", "left(process_date, 7) AS month"
        )
        self._max_parts = max_parts

    def write(self, digest_df: DataFrame, delivery_id: int) -> None:
        """Write a delivery as one file per month, or several of the advisory partition size."""
        with_month_df = join_lookup(
            digest_df, self._months, "run_id", "time21_5", "left"
        )
        self._log.write(
            with_month_df.fillna({"month": UNDATED_PARTITION}).hint(
                "rebalance", "month"
            ),
            delivery_id,
        )

    def parts(self) -> list[tuple[int, str]]:
        """Return ``(delivery_id, month)`` for every partition, sorted."""
        return sorted(
            (int(delivery_id), month) for month, delivery_id in self._log.partitions()
        )

    def read(self, dates: Iterable[str] | None = None) -> DataFrame:
        """Read the partitions that may contain pages for these run dates, or all by default."""
        if dates is None:
            return self._log.read()
        return self._log.read().filter(
            null_safe_in_sql("month", _get_month_partitions(dates))
        )

    def is_merged(self, dates: Iterable[str]) -> bool:
        """Return whether :meth:`read` covers at most one write for ``dates``, so needs no merge."""
        months = _get_month_partitions(dates)
        return (
            len({delivery_id for delivery_id, month in self.parts() if month in months})
            <= 1
        )

    def unsettled(self) -> list[int]:
        """Return the ids of deliveries whose runs have not yet been evaluated and loaded."""
        delivery_ids = sorted(
            {delivery_id for delivery_id, _ in self.parts() if delivery_id >= 0}
        )
        return [
            n for n in delivery_ids if not self._warehouse.holds(f"{self._settled}/{n}")
        ]

    def runs_in(self, delivery_ids: Collection[int]) -> DataFrame:
        """Return the distinct ``run_id`` values that have pages in these deliveries."""
        log_df = self._log.read()
        return (
            log_df.filter(log_df.delivery.isin(*delivery_ids))
            .select("run_id")
            .distinct()
        )

    def mark_settled(self, delivery_ids: Iterable[int]) -> None:
        """Mark these deliveries as applied to the target table and the run statuses."""
        for delivery_id in delivery_ids:
            self._warehouse.mark(self._settled, str(delivery_id))

    def compact(self) -> list[str]:
        """Compact months with more than ``max_parts`` settled partitions and return those months.

        Only settled partitions are merged. Any undated pages among them whose request is now known
        move to the correct month.
        """
        unsettled_ids = set(self.unsettled())
        settled_partitions = [
            partition for partition in self.parts() if partition[0] not in unsettled_ids
        ]
        partition_counts = Counter(month for _, month in settled_partitions)
        months = sorted(
            month
            for month, count in partition_counts.items()
            if count > self._max_parts
        )
        if months:
            log_df = self._log.read().filter(null_safe_in_sql("month", months))
            merged_df = merge_digests(
                log_df.filter(~log_df.delivery.isin(*unsettled_ids))
            )
            self.write(merged_df, min(settled_partitions[0][0], 0) - 1)
            self._log.clear(
                [(month, str(n)) for n, month in settled_partitions if month in months]
            )
        return months


def _get_month_partitions(dates: Iterable[str]) -> set[str]:
    return {UNDATED_PARTITION, *(day[:7] for day in dates)}
