"""Reports on run outcomes, derived from run requests and feed responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliofeed.functions.times import format_month
from heliofeed.operators.alerts import build_alerts, with_status_notice
from heliofeed.operators.curation import DEDUP_ORDER_COLUMNS
from heliofeed.operators.decoding import (
    STATUS_OK_CONDITION,
    filter_ok_responses,
    deduplicate_responses,
    explode_element_maps,
    with_element_count,
)
from heliofeed.operators.grouping import join_lookup
from heliofeed.operators.runs import digest_responses, compute_run_outcomes
from heliofeed.schemas import FEED_FIELDS
from heliofeed.session import pin
from heliofeed.settings import AlertRule


def get_run_outcomes(
    requests: DataFrame, responses: DataFrame, rules: Sequence[AlertRule] = ()
) -> DataFrame:
    """Return each run's outcome, keeping only the fields needed for deduplication and the rules."""
    fields = dict.fromkeys([*DEDUP_ORDER_COLUMNS, *(rule.column for rule in rules)])
    return compute_run_outcomes(
        requests, digest_responses(responses, list(fields)), rules
    )


def statuses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each run's status, failure cause, loaded row count and notification."""
    return with_status_notice(get_run_outcomes(requests, responses)).select(
        "run_id", "process_date", "status", "cause", "rows_loaded", "subject", "body"
    )


def build_run_alerts(
    requests: DataFrame, responses: DataFrame, rules: Sequence[AlertRule]
) -> DataFrame:
    """Build one alert for each rule violated by a successful run's cleaned batch."""
    return build_alerts(
        get_run_outcomes(requests, responses, rules), ["run_id", "process_date"], rules
    )


def build_retry_queue(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the dates whose latest run failed, with the last successful run and its row count."""
    successful_run_id = F.expr("IF(cause IS NULL, run_id, NULL)")
    return (
        get_run_outcomes(requests, responses)
        .filter("process_date IS NOT NULL")
        .withColumn(
            "last_good_run_id",
            F.max(successful_run_id).over(Window.partitionBy("process_date")),
        )
        .filter("last_good_run_id IS NULL OR run_id >= last_good_run_id")
        .groupBy("process_date")
        .agg(
            F.expr("max(run_id) AS last_run_id"),
            F.expr("max(last_good_run_id) AS last_good_run_id"),
            F.expr("count(cause) AS failures"),
            F.expr("sum(rows_loaded) AS rows_at_stake"),
        )
        .filter("failures > 0")
    )


def diff_reruns(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the records each successful rerun added, removed or changed since the date's last success.

    A batch is the new side of its own diff and the old side of the next. Its rows are tagged for
    both diffs, so a single aggregation can compare the two sides.
    """
    digest_df = pin(digest_responses(responses, DEDUP_ORDER_COLUMNS))
    date_window = Window.partitionBy("process_date").orderBy("run_id")
    run_pairs_df = pin(
        compute_run_outcomes(requests, digest_df)
        .filter("cause IS NULL")
        .withColumn("previous_run_id", F.lag("run_id").over(date_window))
        .filter("previous_run_id IS NOT NULL")
        .selectExpr(
            "run_id AS rerun_id",
            "previous_run_id",
            "process_date",
            "explode(array(run_id, previous_run_id)) AS run_id",
        )
    )
    return (
        join_lookup(
            digest_df.filter("time21_5 IS NOT NULL"),
            run_pairs_df,
            "run_id",
            spread_by="time21_5",
        )
        .groupBy("rerun_id", "previous_run_id", "process_date", "time21_5")
        .agg(
            F.expr("max(IF(run_id = previous_run_id, record, NULL)) AS old"),
            F.expr("max(IF(run_id = rerun_id, record, NULL)) AS new"),
        )
        .filter("NOT old <=> new")
        .selectExpr(
            "rerun_id AS run_id",
            "previous_run_id",
            "process_date",
            "time21_5 AS datetime_event",
            """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
               ELSE 'changed' END AS change_kind""",
            "old.speed AS old_speed",
            "new.speed AS new_speed",
        )
    )


def summarize_availability(responses: DataFrame) -> DataFrame:
    """Summarize responses, runs, elements, bytes and monthly share by month and response outcome.

    Each body is reduced to a few metrics before duplicate responses are removed.
    """
    outcome_sql = f"""CASE
        WHEN status_code IS NULL THEN 'no_answer'
        WHEN NOT ({STATUS_OK_CONDITION}) THEN 'http_' || status_code
        WHEN elements IS NULL THEN 'bad_body'
        WHEN elements = 0 THEN 'empty'
        ELSE 'records' END"""
    pages_df = with_element_count(responses).select(
        "response_id",
        "run_id",
        format_month("fetched_at").alias("month"),
        F.expr(f"{outcome_sql} AS outcome"),
        F.expr("coalesce(elements, 0) AS elements"),
        F.expr("coalesce(octet_length(body), 0) AS body_bytes"),
    )
    return (
        pages_df.distinct()
        .groupBy("month", "outcome")
        .agg(
            F.expr("count(*) AS responses"),
            F.expr("count(DISTINCT run_id) AS runs"),
            F.expr("sum(elements) AS elements"),
            F.expr("sum(body_bytes) AS body_bytes"),
        )
        .selectExpr(
            "*", "responses / sum(responses) OVER (PARTITION BY month) AS share"
        )
    )


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Count the JSON objects in which each top-level key is present, null or absent, per month.

    Objects are pre-aggregated by shape (their keys and null flags), which has low cardinality.
    """
    shapes_df = (
        explode_element_maps(deduplicate_responses(filter_ok_responses(responses)))
        .groupBy(
            format_month("fetched_at").alias("month"),
            F.expr("map_keys(entries) AS keys"),
            F.expr("transform(map_values(entries), value -> value IS NULL) AS nulls"),
        )
        .count()
    )
    # The null sentinel key occurs once per shape, so its count is the month's total object count.
    keys_df = shapes_df.selectExpr(
        "*", "explode(array_append(array_distinct(keys), NULL)) AS key_name"
    )
    last_is_null_sql = (
        "get(reverse(nulls), int(array_position(reverse(keys), key_name)) - 1)"
    )
    return (
        keys_df.groupBy("month", "key_name")
        .agg(
            F.expr("sum(count) AS present"),
            F.expr(f"sum(IF({last_is_null_sql}, count, 0)) AS null_values"),
        )
        .selectExpr(
            "month",
            "key_name",
            f"key_name IN {FEED_FIELDS} AS is_known",
            "present",
            "null_values",
            "max(present) OVER (PARTITION BY month) - present AS absent",
        )
        .filter("key_name IS NOT NULL")
    )
