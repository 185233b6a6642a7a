"""Validate feed responses to determine each run's outcome and batch.

A run is all or nothing: it succeeds only if its date is well-formed, it has responses, and each
one is an HTTP 200 array of valid records. Its batch contains the top-ranked complete record per
event time string.

Everything is derived from a *digest*, an aggregate of the responses. It has one row per run and
event time string with the top-ranked ``record``, plus rows with a null time that represent errors
and empty pages. Duplicate responses do not change it, so bodies are never shuffled for
deduplication, and the digests of separate deliveries can be merged incrementally.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliofeed.functions.records import is_complete
from heliofeed.operators.alerts import count_breaches
from heliofeed.operators.batching import resolve_run_dates
from heliofeed.operators.curation import (
    DEDUP_ORDER_COLUMNS,
    to_stored_schema,
    truncate_note,
)
from heliofeed.operators.decoding import BAD_BODY, BAD_STATUS, decode
from heliofeed.operators.grouping import join_lookup
from heliofeed.schemas import FEED_SCHEMA, FEED_FIELDS, Schema, to_ddl
from heliofeed.settings import AlertRule

# Page errors that fail a run, most severe first. The digest stores the index in ``fault``.
_PAGE_ERRORS = (BAD_STATUS, BAD_BODY, "bad_record")

FULL_RECORD_FIELDS = (
    *DEDUP_ORDER_COLUMNS,
    *(f for f in FEED_FIELDS if f not in (*DEDUP_ORDER_COLUMNS, "time21_5")),
)

DIGEST_SCHEMA: Schema = {
    "run_id": "bigint",
    "time21_5": "string",
    "fault": "int",
    "record": f"struct<{to_ddl({name: FEED_SCHEMA[name] for name in FULL_RECORD_FIELDS})}>",
}


def digest_responses(
    responses: DataFrame, fields: Sequence[str] = FULL_RECORD_FIELDS
) -> DataFrame:
    """Decode the responses and aggregate them into a digest whose records contain ``fields``.

    ``fields`` must start with the measures used to rank duplicate records.
    """
    decoded_df = truncate_note(decode(responses)).withColumn(
        "usable", F.isnull("reason") & is_complete()
    )
    return merge_digests(
        decoded_df.selectExpr(
            "run_id",
            "IF(usable, time21_5, NULL) AS time21_5",
            f"""CASE WHEN reason = '{BAD_STATUS}' THEN 0 WHEN reason = '{BAD_BODY}' THEN 1
                WHEN reason IS NOT NULL THEN 2 END AS fault""",
            f"IF(usable, struct({', '.join(fields)}), NULL) AS record",
        )
    )


def merge_digests(digests: DataFrame) -> DataFrame:
    """Merge digest rows that share a run ID and event time string."""
    return digests.groupBy("run_id", "time21_5").agg(
        F.expr("min(fault) AS fault"), F.expr("max(record) AS record")
    )


def compute_run_outcomes(
    requests: DataFrame, digest: DataFrame, rules: Sequence[AlertRule] = ()
) -> DataFrame:
    """Return one row per request with ``run_id``, ``process_date``, the failure ``cause`` (null on
    success), ``rows_loaded``, and the alert rule ``breaches`` in a successful run's batch.
    """
    run_stats_df = (
        digest.select("run_id", "time21_5", "fault", "record.*")
        .groupBy("run_id")
        .agg(
            F.expr("min(fault) AS fault"),
            F.expr("count(time21_5) AS records"),
            count_breaches(rules),
        )
    )
    cause_sql = f"""CASE
        WHEN process_date IS NULL THEN 'bad_date'
        WHEN records IS NULL THEN 'no_response'
        ELSE get(array{_PAGE_ERRORS}, fault) END"""
    return (
        resolve_run_dates(requests)
        .join(run_stats_df, "run_id", "left")
        .withColumn("cause", F.expr(cause_sql))
        .selectExpr(
            "run_id",
            "process_date",
            "cause",
            "IF(cause IS NULL, records, 0) AS rows_loaded",
            "IF(cause IS NULL, breaches, NULL) AS breaches",
        )
    )


def get_latest_run_per_date(outcomes: DataFrame) -> DataFrame:
    """Return the highest ``run_id`` per ``process_date``, or null if that run failed."""
    return (
        outcomes.filter("process_date IS NOT NULL")
        .groupBy("process_date")
        .agg(F.expr("max_by(IF(cause IS NULL, run_id, NULL), run_id) AS run_id"))
    )


def build_run_batches(
    digest: DataFrame, runs: DataFrame, run_count: int | None = None
) -> DataFrame:
    """Build the batches for ``runs`` (``run_id``, ``process_date``) in the stored schema."""
    records_df = digest.filter("time21_5 IS NOT NULL").select(
        "run_id", "time21_5", "record.*"
    )
    run_dates_df = runs.select("run_id", "process_date")
    joined_df = join_lookup(
        records_df, run_dates_df, "run_id", "time21_5", lookup_rows=run_count
    )
    return to_stored_schema(joined_df.drop("run_id"))
