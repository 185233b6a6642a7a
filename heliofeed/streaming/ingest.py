"""Streaming warehouse load that updates batches as responses arrive.

A run's pages can arrive out of order and across many micro-batches. A late page can also fail a
previously successful run, which restores the batch of the preceding run. Each micro-batch therefore
stores its digest in the ``<target>_digests`` table, and dates with new data are re-evaluated.

Evaluation happens after all available input is digested, so a backlog of many micro-batches writes
each batch once, and no run is reported while more of its pages are waiting in the input directory.
The cost of an invocation scales with its new input rather than the full history: it reads only the
digests of the affected months, which are kept compacted, and the statuses of the affected dates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from heliofeed.functions.text import null_safe_in_sql
from heliofeed.operators.batching import resolve_run_dates
from heliofeed.operators.grouping import join_lookup
from heliofeed.operators.metering import observed
from heliofeed.operators.runs import (
    digest_responses,
    merge_digests,
    compute_run_outcomes,
)
from heliofeed.plans.response_loads import publish_runs
from heliofeed.session import pin
from heliofeed.streaming.runner import run_micro_batches
from heliofeed.warehouse.batches import Target
from heliofeed.warehouse.catalog import Warehouse
from heliofeed.warehouse.digests import MAX_PARTS, DigestLog
from heliofeed.warehouse.journal import LOAD_FAILED, Journal


def ingest(
    stream: DataFrame,
    requests_df: DataFrame,
    warehouse: Warehouse,
    target: Target,
    journal: Journal,
    max_parts: int = MAX_PARTS,
) -> DigestLog:
    """Process all available responses and load each date from its latest successful run.

    Returns the digest log, in which months with more than ``max_parts`` parts are compacted.
    """
    digest_log = DigestLog(warehouse, f"{target.name}_digests", requests_df, max_parts)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        digest_log.write(digest_responses(batch_df), batch_id)

    run_micro_batches(stream, warehouse, f"{target.name}_ingest", write_batch)
    process_pending_runs(requests_df, digest_log, target, journal)
    return digest_log


def process_pending_runs(
    requests_df: DataFrame, digest_log: DigestLog, target: Target, journal: Journal
) -> None:
    """Evaluate and load the runs that have new pages in the digest log, then compact the log.

    Requests without a status are evaluated too: those whose pages arrived before the request, and
    those with no pages, which count as failed until one arrives. A failed write is recorded as a
    failure of its runs. Micro-batches are marked as processed only after the load, so the next
    invocation recovers from any interruption.
    """
    pending_batch_ids = digest_log.unsettled()
    evaluated_df = journal.statuses.read().filter(f"NOT cause <=> '{LOAD_FAILED}'")
    known_runs_df = evaluated_df.selectExpr("run_id", "false AS has_news").union(
        digest_log.runs_in(pending_batch_ids).selectExpr("run_id", "true")
    )
    run_flags_df = known_runs_df.groupBy("run_id").agg(
        F.bool_or("has_news").alias("has_news")
    )
    pending_df = resolve_run_dates(
        requests_df.join(run_flags_df.filter("NOT has_news"), "run_id", "left_anti")
    )
    observation = Observation()
    metric_exprs = ("count(*) AS n", "collect_set(process_date) AS dates")
    runs_df = pin(pending_df.observe(observation, *map(F.expr, metric_exprs)))
    metrics = observed(observation) or runs_df.selectExpr(*metric_exprs).first()
    if metrics["n"]:
        _reprocess_runs(runs_df, metrics["dates"], digest_log, target, journal)
    digest_log.mark_settled(pending_batch_ids)
    digest_log.compact()


def read_run_history(
    dates: Sequence[str], digest_log: DigestLog, journal: Journal
) -> tuple[DataFrame, DataFrame]:
    """Return the digests that may contain pages for ``dates``, and those dates' run statuses."""
    return digest_log.read(dates), journal.statuses.read().filter(
        null_safe_in_sql("process_date", dates)
    )


def _reprocess_runs(
    runs_df: DataFrame,
    dates: Sequence[str],
    digest_log: DigestLog,
    target: Target,
    journal: Journal,
) -> None:
    """Re-evaluate runs against all pages received so far, and reload the affected dates.

    Statuses are recorded last, so a retry after an interruption detects the same pending changes.
    """
    digest_df, statuses_df = read_run_history(dates, digest_log, journal)
    if not digest_log.is_merged(dates):
        candidate_runs_df = (
            runs_df.select("run_id").union(statuses_df.select("run_id")).distinct()
        )
        digest_df = pin(
            merge_digests(
                join_lookup(digest_df, candidate_runs_df, "run_id", "time21_5")
            )
        )
    previous_df = statuses_df.filter("run_id IS NOT NULL").selectExpr(
        "run_id",
        "process_date",
        "cause IS NULL AS was_sound",
        f"cause <=> '{LOAD_FAILED}' AS was_cut_short",
    )
    current_df = compute_run_outcomes(runs_df, digest_df, journal.rules).withColumn(
        "is_sound", F.isnull("cause")
    )
    comparison_df = pin(
        current_df.join(previous_df, ["run_id", "process_date"], "full")
    )
    dates_to_reload_df = (
        comparison_df.filter("process_date IS NOT NULL")
        .groupBy("process_date")
        .agg(
            F.expr("max(IF(coalesce(is_sound, was_sound), run_id, NULL)) AS run_id"),
            F.expr("max(IF(was_sound, run_id, NULL)) AS run_before"),
            F.expr("max(IF(is_sound, run_id, NULL)) AS run_with_news"),
            F.expr("bool_or(was_cut_short) AS is_unfinished"),
        )
        .filter("run_id = run_with_news OR NOT run_id <=> run_before OR is_unfinished")
    )
    outcomes_df = comparison_df.filter("is_sound IS NOT NULL")
    with journal.loading(
        outcomes_df, at_stake="is_sound OR was_sound OR was_cut_short"
    ):
        publish_runs(digest_df, dates_to_reload_df, target)
    target.confirm()
