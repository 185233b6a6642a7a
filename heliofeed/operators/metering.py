"""Per-batch row count metrics, collected while a job runs without an extra scan."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Thread

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from heliofeed.session import session_defaults

# Observations do not support GROUP BY, so use a top-k sketch, which is exact up to this many items.
MAX_BATCHES = 100_000
PATIENCE_SECONDS = 60

# AQE would otherwise prune the plan upstream of an empty relation, including its observations.
_PRESERVE_OBSERVATIONS_CONF = {
    "spark.sql.adaptive.optimizer.excludedRules": (
        "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
    )
}


class StageRowCounter:
    """Count rows per ``process_date`` at named observation points in a single query.

    Recomputed rows are counted twice. This happens after executor loss, or when there is no shuffle
    between a point and a sort's sampling pass. Use the counts for monitoring, not control flow.
    """

    def __init__(self) -> None:
        self._points: dict[str, Observation] = {}

    def count(self, rows: DataFrame, point: str) -> DataFrame:
        """Return ``rows`` with an observation named ``point``, populated by the next action."""
        self._points[point] = Observation()
        counts_sql = (
            f"approx_top_k(process_date, {MAX_BATCHES}, {MAX_BATCHES}) AS tally"
        )
        return rows.observe(self._points[point], F.expr(counts_sql))

    def readings(self) -> dict[str, dict[str, int]]:
        """Return row counts per non-empty batch for each point that reported.

        Call this after the action has completed.
        """
        metrics_by_point = {point: observed(obs) for point, obs in self._points.items()}
        return {
            point: dict(metrics["tally"] or ())
            for point, metrics in metrics_by_point.items()
            if metrics
        }


def observed(observation: Observation) -> dict | None:
    """Return an observation's metrics after its action has completed, or None on timeout.

    Metrics are delivered as a listener event, which a busy driver may drop. Without a timeout,
    ``Observation.get`` would then block forever.
    """
    metrics = {}
    thread = Thread(target=lambda: metrics.update(observation.get), daemon=True)
    thread.start()
    thread.join(PATIENCE_SECONDS)
    return metrics or None


@contextmanager
def metering(spark: SparkSession) -> Iterator[StageRowCounter]:
    """Yield a row counter for a single action run inside the ``with`` block."""
    with session_defaults(spark, _PRESERVE_OBSERVATIONS_CONF):
        yield StageRowCounter()
