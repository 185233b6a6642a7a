"""Jobs that load batches from the feed's responses to a table of run requests.

Each response is decoded once. All runs are validated before anything is written, and only the last
run to affect each date is loaded, since it would overwrite the earlier ones anyway.
"""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame

from heliofeed.operators.runs import (
    digest_responses,
    get_latest_run_per_date,
    build_run_batches,
    compute_run_outcomes,
)
from heliofeed.schemas import RUN_REQUESTS_SCHEMA, Schema
from heliofeed.session import create_local_df, pin
from heliofeed.settings import WEEKLY_SELECTION, Selection
from heliofeed.sources.landing import write_to_landing
from heliofeed.sources.remote import Feed, fetch
from heliofeed.warehouse.batches import Target
from heliofeed.warehouse.journal import Journal

_LATEST_RUN_SCHEMA: Schema = {"run_id": "bigint", "process_date": "string"}


class RunFailedError(RuntimeError):
    """The feed's response failed the run. The failure is logged and the existing batch is intact."""


def load_responses(
    requests: DataFrame, responses: DataFrame, target: Target, journal: Journal
) -> DataFrame:
    """Load each date's batch from its latest successful run and return the run outcomes.

    Failed runs leave the target unchanged.
    """
    return _load(requests, responses, target, journal, failure_clears=False)


def replay_schedule(
    requests: DataFrame, responses: DataFrame, target: Target, journal: Journal
) -> DataFrame:
    """Load the table as if each run, in order, had deleted its batch and reloaded it on success.

    A date whose last run failed ends up empty, so :func:`load_responses` is the safer option.
    """
    return _load(requests, responses, target, journal, failure_clears=True)


def load_from_feed(
    client: Feed,
    landing_dir: str,
    target: Target,
    journal: Journal,
    run_date: date | None = None,
    selection: Selection = WEEKLY_SELECTION,
) -> int:
    """Run the weekly job on the remote feed: fetch, land and load one date (today by default).

    The run ID is the UTC start time, e.g. ``20240114000005``. Returns the number of rows loaded.
    """
    started_at = datetime.now(timezone.utc).replace(tzinfo=None)
    run_id = int(f"{started_at:%Y%m%d%H%M%S}")
    process_date = (run_date or started_at.date()).isoformat()
    run_type = "manual" if run_date else "scheduled"
    request_df = create_local_df(
        journal.spark,
        [(run_id, started_at, run_type, process_date)],
        RUN_REQUESTS_SCHEMA,
    )
    with journal.attempting("extract", [(run_id, process_date)]):
        responses = fetch(request_df, client, selection)
        write_to_landing(responses, landing_dir)
    outcome = load_responses(request_df, responses, target, journal).collect()[0]
    if outcome.cause:
        raise RunFailedError(f"the run for {process_date} failed: {outcome.cause}")
    return outcome.rows_loaded


def publish_runs(digest: DataFrame, latest_runs_df: DataFrame, target: Target) -> None:
    """Overwrite each date's batch with that of its ``run_id``, or clear it if the ID is null.

    ``latest_runs_df`` has one row per date, so it is small enough to collect to the driver.
    """
    runs = latest_runs_df.select(*_LATEST_RUN_SCHEMA).collect()
    if runs:
        run_ids_sql = ", ".join(
            "NULL" if run.run_id is None else str(run.run_id) for run in runs
        )
        run_dates_df = create_local_df(digest.sparkSession, runs, _LATEST_RUN_SCHEMA)
        staged = target.stage(
            build_run_batches(
                digest.filter(f"run_id IN ({run_ids_sql})"), run_dates_df, len(runs)
            )
        )
        target.publish(staged, [run.process_date for run in runs])


def _load(
    requests: DataFrame,
    responses: DataFrame,
    target: Target,
    journal: Journal,
    failure_clears: bool,
) -> DataFrame:
    digest = pin(digest_responses(responses))
    outcomes = pin(compute_run_outcomes(requests, digest, journal.rules))
    eligible_runs_df = outcomes if failure_clears else outcomes.filter("cause IS NULL")
    with journal.loading(outcomes):
        publish_runs(digest, get_latest_run_per_date(eligible_runs_df), target)
    target.confirm()
    return outcomes
