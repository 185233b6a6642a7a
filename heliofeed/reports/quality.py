"""Data quality reports: how the load's filters, cleaning steps and limits affect archive data."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliofeed.functions.records import (
    finite_or_null,
    has_ejection_id,
    is_complete,
    is_missing_sql,
    is_valid,
)
from heliofeed.functions.text import truncate_text
from heliofeed.functions.times import (
    event_day,
    event_time,
    seconds_between,
    sunday_on_or_after,
)
from heliofeed.operators.batching import (
    assign_to_dates,
    create_dates_df,
    resolve_run_dates,
    explode_window_days,
)
from heliofeed.operators.constraints import (
    STORED_CONSTRAINTS,
    STORED_TEXT_COLUMNS,
    count_violations,
)
from heliofeed.operators.curation import (
    drop_incomplete,
    loadable,
    rename_fields,
    truncate_note,
)
from heliofeed.operators.ejections import EJECTION_KEY, deduplicate_analyses
from heliofeed.operators.grouping import (
    join_lookup,
    split_hot_keys,
    top_row_per_key,
    aggregate_by_key,
)
from heliofeed.operators.selection import (
    build_selection_conditions,
    filter_by_selection,
    with_event_day,
)
from heliofeed.schemas import (
    FEED_FIELDS,
    MEASURES,
    MAX_NOTE_LENGTH,
    REQUIRED_FIELDS,
    TEXT_FIELDS,
    MAX_TEXT_LENGTH,
)
from heliofeed.session import disable_partition_coalescing, pin
from heliofeed.settings import WEEKLY_SELECTION, Selection


def incomplete(analyses: DataFrame) -> DataFrame:
    """Return the analyses dropped as incomplete, with their missing fields."""
    missing_fields_sql = ", ".join(
        f"IF({is_missing_sql(field)}, '{field}', NULL)" for field in FEED_FIELDS
    )
    missing_required_sql = " OR ".join(map(is_missing_sql, REQUIRED_FIELDS))
    return deduplicate_analyses(
        analyses.filter(~is_complete()),
        "time21_5",
        EJECTION_KEY,
        f"concat_ws(',', {missing_fields_sql}) AS missing_fields",
        f"NOT ({missing_required_sql}) AS only_optional",
    )


def deduplicate_with_counts(analyses: DataFrame) -> DataFrame:
    """Return the top-ranked complete analysis per time string, with the group size as ``merged_rows``."""
    complete_df = drop_incomplete(analyses).select("analysis_id", *FEED_FIELDS)
    order_cols = ["speed", "halfAngle", "analysis_id"]
    return top_row_per_key(
        complete_df, ["time21_5"], order_cols, F.expr("count(*) AS merged_rows")
    )


def truncate_notes_by_bytes(analyses: DataFrame) -> DataFrame:
    """Truncate notes for a warehouse with a byte limit and report the characters lost from each."""
    truncated_df = analyses.filter("note IS NOT NULL").withColumn(
        "note_cut", truncate_text("note", MAX_NOTE_LENGTH, MAX_TEXT_LENGTH)
    )
    return deduplicate_analyses(
        truncated_df,
        "note_cut",
        "octet_length(note_cut) AS note_bytes",
        "length(note) - length(note_cut) AS chars_lost",
        f"octet_length(left(note, {MAX_NOTE_LENGTH})) > {MAX_TEXT_LENGTH} AS byte_limited",
    )


def count_constraint_violations(analyses: DataFrame) -> DataFrame:
    """Count the rows that would violate each constraint if all were loaded with analysis_id as id."""
    candidates_df = truncate_note(rename_fields(analyses)).withColumnRenamed(
        "analysis_id", "id"
    )
    return count_violations(
        candidates_df, replace(STORED_CONSTRAINTS, max_bytes=STORED_TEXT_COLUMNS)
    )


def count_rows_per_run_window(
    analyses: DataFrame, requests: DataFrame, selection: Selection = WEEKLY_SELECTION
) -> DataFrame:
    """Return each run's date, window start and end, and the number of archive rows in the window."""
    runs_df = resolve_run_dates(requests)
    daily_counts_df = analyses.groupBy(
        event_day("time21_5").alias("window_day")
    ).count()
    window_counts_df = (
        explode_window_days(runs_df, selection.lookback_days)
        .join(daily_counts_df, "window_day")
        .groupBy("run_id")
        .agg(F.expr("sum(count) AS archive_rows"))
    )
    return runs_df.join(window_counts_df, "run_id", "left").selectExpr(
        "run_id",
        "process_date",
        f"date_sub(run_day, {selection.lookback_days}) AS start_date",
        "run_day AS end_date",
        "coalesce(archive_rows, 0) AS archive_rows",
    )


def compute_load_funnel(
    analyses: DataFrame, dates: Sequence[str], selection: Selection = WEEKLY_SELECTION
) -> DataFrame:
    """Count the rows remaining after each filter and cleaning step, per run date."""
    steps = {
        **build_selection_conditions(selection),
        "valid_rows": is_valid(),
        "complete_rows": is_complete(),
    }
    in_catalog_df = analyses.filter(steps.pop("in_catalog"))
    steps_passed = F.coalesce(
        *(
            F.when(condition, None).otherwise(index)
            for index, condition in enumerate(steps.values())
        ),
        F.lit(len(steps)),
    )
    time_counts_df = (
        in_catalog_df.groupBy("time21_5", steps_passed.alias("passed"))
        .count()
        .withColumn("window_day", event_day("time21_5"))
    )
    totals_df = (
        assign_to_dates(
            time_counts_df, dates, selection.lookback_days, spread_by="time21_5"
        )
        .groupBy("process_date")
        .agg(
            *(
                F.expr(f"sum(IF(passed >= {index}, count, 0)) AS {name}")
                for index, name in enumerate(["in_window", *steps])
            ),
            F.expr(f"count_if(passed = {len(steps)}) AS loaded"),
        )
    )
    return (
        create_dates_df(analyses.sparkSession, dates)
        .join(totals_df, "process_date", "left")
        .fillna(0)
    )


def profile_completeness(analyses: DataFrame) -> DataFrame:
    """Profile each feed field per catalog.

    Reports null, NaN and blank counts, the rows missing only that field, and the maximum length.
    """

    def build_profile_sql(field: str) -> str:
        is_text = field in TEXT_FIELDS
        return f"""struct(
            '{field}' AS field_name,
            count(*) AS row_count,
            count(*) - count({field}) AS null_count,
            {f"count_if(isnan({field}))" if field in MEASURES else "0L"} AS nan_count,
            {f"count_if(trim({field}) = '')" if is_text else "0L"} AS blank_count,
            count_if(missing = 1 AND {is_missing_sql(field)}) AS sole_cause,
            {f"max(length({field}))" if is_text else "int(NULL)"} AS max_chars)"""

    missing_count_sql = " + ".join(
        f"int({is_missing_sql(field)})" for field in FEED_FIELDS
    )
    return (
        analyses.withColumn("missing", F.expr(missing_count_sql))
        .groupBy("catalog")
        .agg(
            F.expr(
                f"array({', '.join(map(build_profile_sql, FEED_FIELDS))}) AS profiles"
            )
        )
        .selectExpr("catalog", "inline(profiles)")
    )


def find_time_collisions(
    analyses: DataFrame, selection: Selection = WEEKLY_SELECTION
) -> DataFrame:
    """Find minutes where deduplicating by time string merges ejections or keeps multiple formats."""
    deduplicated_df = deduplicate_analyses(
        loadable(filter_by_selection(analyses, selection)),
        "time21_5",
        f"nullif({EJECTION_KEY}, '') AS ejection",
        "speed",
    )
    # A minute has at most 16 string representations, so the collected set stays small.
    return (
        deduplicated_df.groupBy(event_time("time21_5").alias("event_time"))
        .agg(
            F.expr("count(*) AS analyses"),
            F.expr("count(DISTINCT ejection) AS ejections"),
            F.expr("bigint(size(collect_set(time21_5))) AS spellings"),
            F.expr("min(speed) AS min_speed"),
            F.expr("max(speed) AS max_speed"),
        )
        .filter("ejections > 1 OR spellings > 1")
    )


def find_accuracy_flag_issues(analyses: DataFrame) -> DataFrame:
    """Find ejections with zero or multiple analyses flagged as most accurate.

    The most-accurate filter drops or duplicates these ejections. Each ejection's analyses are
    shuffled once, except for hot keys, which must be spread across tasks.
    """
    columns = (
        EJECTION_KEY,
        "IF(isMostAccurate, time21_5, NULL) AS flagged_time",
        "isMostAccurate",
        "IF(isMostAccurate, speed, NULL) AS flagged_speed",
    )
    aggregates = {
        "analyses": F.count("*"),
        "flagged": F.count_if("isMostAccurate"),
        "flagged_times": F.count_distinct("flagged_time"),
        "min_speed": F.min("flagged_speed"),
        "max_speed": F.max("flagged_speed"),
    }
    keyed_df = analyses.filter(has_ejection_id()).withColumn(
        "speed", finite_or_null("speed")
    )
    regular_df, hot_df = split_hot_keys(keyed_df, EJECTION_KEY)
    with disable_partition_coalescing(analyses.sparkSession):
        hot_stats_df = pin(
            aggregate_by_key(
                deduplicate_analyses(hot_df, *columns), [EJECTION_KEY], aggregates
            )
        )

    # Each ejection's rows are sorted by time, nulls first, so counting changes counts distinct times.
    previous_time = F.lag("flagged_time").over(
        Window.partitionBy(EJECTION_KEY).orderBy("flagged_time")
    )
    is_new_time = ~previous_time.eqNullSafe(F.col("flagged_time"))
    regular_stats_df = aggregate_by_key(
        deduplicate_analyses(regular_df, *columns, gather=True).withColumn(
            "is_new_time", is_new_time
        ),
        [EJECTION_KEY],
        aggregates | {"flagged_times": F.count_if("is_new_time")},
        sorted_by="flagged_time",
    )
    problem = F.expr("IF(flagged = 0, 'none_flagged', 'many_flagged') AS problem")
    return (
        regular_stats_df.union(hot_stats_df)
        .filter("flagged != 1")
        .select(
            EJECTION_KEY,
            "analyses",
            "flagged",
            problem,
            "flagged_times",
            "min_speed",
            "max_speed",
        )
    )


def find_missed_analyses(
    analyses: DataFrame, requests: DataFrame, selection: Selection = WEEKLY_SELECTION
) -> DataFrame:
    """Find selected analyses that no run could fetch: uploaded too late or outside every run window."""
    last_runs_df = (
        explode_window_days(resolve_run_dates(requests), selection.lookback_days)
        .groupBy(F.col("window_day").alias("event_day"))
        .agg(F.expr("max(triggered_at) AS last_run_at"))
    )
    candidates_df = with_event_day(filter_by_selection(analyses, selection))
    missed_df = (
        join_lookup(
            candidates_df,
            last_runs_df,
            "event_day",
            spread_by="analysis_id",
            how="left",
        )
        .filter("last_run_at IS NULL OR last_run_at < uploaded_at")
        .withColumn("late_seconds", seconds_between("last_run_at", "uploaded_at"))
    )
    reason_sql = "IF(last_run_at IS NULL, 'never_covered', 'late') AS reason"
    return deduplicate_analyses(
        missed_df, "event_day", reason_sql, "last_run_at", "late_seconds"
    )


def compare_lookback_windows(
    analyses: DataFrame,
    lookbacks: Sequence[int],
    selection: Selection = WEEKLY_SELECTION,
) -> DataFrame:
    """Count the analyses that Sunday-midnight runs would capture, and the total number of fetches,
    per lookback and event year.

    An analysis is fetched every Sunday from the first on which it is both in the window and
    uploaded until it leaves the window, so only the delay until that first Sunday matters.
    """
    first_midnight_sql = (
        "date_add(CAST(uploaded_at - INTERVAL 1 MICROSECOND AS date), 1)"
    )
    delays_df = (
        with_event_day(filter_by_selection(analyses, selection))
        .withColumn("ready", F.expr(f"greatest(event_day, {first_midnight_sql})"))
        .withColumn("wait", F.datediff(sunday_on_or_after("ready"), "event_day"))
        .groupBy(F.expr("year(event_day) AS event_year"), "wait")
        .agg(F.expr("count(DISTINCT analysis_id) AS n"))
        .selectExpr(
            "*", f"explode(array({', '.join(map(str, lookbacks))})) AS lookback_days"
        )
    )
    captured_count_sql = "sum(IF(wait <= lookback_days, n, 0))"
    fetch_count_sql = "IF(wait <= lookback_days, (lookback_days - wait) div 7 + 1, 0)"
    return delays_df.groupBy("lookback_days", "event_year").agg(
        F.expr("sum(n) AS analyses"),
        F.expr(f"{captured_count_sql} AS caught"),
        F.expr(f"{captured_count_sql} / sum(n) AS caught_share"),
        F.expr(f"sum(n * {fetch_count_sql}) AS fetches"),
    )
