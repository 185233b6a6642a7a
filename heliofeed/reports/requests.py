"""Reports that check feed responses against what each run requested.

The load relies on the feed to apply the date window, accuracy flag and minimum thresholds and does
not reapply them. It cannot detect ignored parameters or omitted records; these reports do.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliofeed.functions.times import event_day
from heliofeed.operators.batching import join_analyses_to_runs, resolve_run_dates
from heliofeed.operators.curation import DEDUP_ORDER_COLUMNS, loadable
from heliofeed.operators.decoding import (
    filter_ok_responses,
    decode,
    filter_valid_records,
)
from heliofeed.operators.runs import digest_responses
from heliofeed.operators.selection import (
    build_selection_conditions,
    filter_by_selection,
)
from heliofeed.settings import WEEKLY_SELECTION, Selection


def check_request_compliance(
    requests: DataFrame, responses: DataFrame, selection: Selection = WEEKLY_SELECTION
) -> DataFrame:
    """For each run with a valid date, count the valid records ``delivered``, those passing each
    request filter, and those failing any filter (``unwanted``).

    Each record is projected to a date and a few flags before duplicate responses are removed.
    """
    conditions = build_selection_conditions(selection)
    daily_counts_df = (
        filter_valid_records(decode(filter_ok_responses(responses)))
        .withColumns({"event_day": event_day("time21_5"), **conditions})
        .select("response_id", "position", "run_id", "event_day", *conditions)
        .distinct()
        .groupBy("run_id", "event_day", *conditions)
        .count()
    )
    in_window = F.expr(
        f"datediff(run_day, event_day) BETWEEN 0 AND {selection.lookback_days}"
    )
    flag_cols = ["in_window", *conditions]
    count_predicates = {
        "delivered": "count > 0",
        **{flag_col: flag_col for flag_col in flag_cols},
        "unwanted": f"NOT ({' AND '.join(flag_cols)})",
    }
    return (
        _get_dated_runs(requests)
        .join(daily_counts_df, "run_id", "left")
        .withColumn("in_window", in_window)
        .groupBy("run_id", "process_date")
        .agg(
            *(
                F.expr(f"sum(IF({predicate}, count, 0)) AS {name}")
                for name, predicate in count_predicates.items()
            )
        )
    )


def reconcile_feed_with_archive(
    analyses: DataFrame,
    requests: DataFrame,
    responses: DataFrame,
    selection: Selection = WEEKLY_SELECTION,
) -> DataFrame:
    """Compare expected and received batches for each run with a valid date.

    The expected batch (``owed``) comes from the archive as of the run's start. Counts are of time
    strings: ``matching``, ``differing`` in speed or half-angle, ``undelivered`` and ``unexpected``.
    Valid pages from failed runs are included.
    """
    eligible_df = join_analyses_to_runs(
        loadable(filter_by_selection(analyses, selection)),
        requests,
        selection.lookback_days,
    )
    expected_df = eligible_df.select(
        "run_id", "time21_5", F.struct(*DEDUP_ORDER_COLUMNS).alias("owed")
    )
    received_df = (
        digest_responses(responses, DEDUP_ORDER_COLUMNS)
        .filter("time21_5 IS NOT NULL")
        .selectExpr("run_id", "time21_5", "record AS sent")
    )
    counts_df = (
        expected_df.unionByName(received_df, allowMissingColumns=True)
        .groupBy("run_id", "time21_5")
        .agg(F.expr("max(owed) AS owed"), F.expr("max(sent) AS sent"))
        .groupBy("run_id")
        .agg(
            F.expr("count(owed) AS owed"),
            F.expr("count_if(owed = sent) AS matching"),
            F.expr("count_if(owed != sent) AS differing"),
            F.expr("count_if(sent IS NULL) AS undelivered"),
            F.expr("count_if(owed IS NULL) AS unexpected"),
        )
    )
    return (
        _get_dated_runs(requests)
        .drop("run_day")
        .join(counts_df, "run_id", "left")
        .fillna(0)
    )


def _get_dated_runs(requests: DataFrame) -> DataFrame:
    runs_df = resolve_run_dates(requests).filter("run_day IS NOT NULL")
    return runs_df.select("run_id", "process_date", "run_day")
