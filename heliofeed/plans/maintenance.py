"""Jobs that repair the warehouse table or derive tables from it and from the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliofeed.functions.records import has_ejection_id
from heliofeed.functions.times import event_time
from heliofeed.operators.alerts import evaluate_configured_alerts, validate_rules
from heliofeed.operators.batching import create_dates_df
from heliofeed.operators.constraints import Constraints
from heliofeed.operators.curation import (
    loadable,
    split_event_time,
    cast_measures_to_double,
)
from heliofeed.operators.decoding import (
    filter_ok_responses,
    decode,
    faults,
    extract_string_field,
)
from heliofeed.operators.ejections import EJECTION_KEY, current_ejections
from heliofeed.operators.grouping import join_lookup, top_row_per_key
from heliofeed.operators.selection import most_accurate
from heliofeed.operators.versions import build_version_history
from heliofeed.schemas import MEASURES, STORED_SCHEMA, Schema
from heliofeed.session import pin
from heliofeed.warehouse.batches import BatchTable
from heliofeed.warehouse.catalog import Warehouse
from heliofeed.warehouse.deliveries import UpsertTable

_MERGE_COLUMNS = ("datetime_event", *MEASURES)
CURRENT_SCHEMA: Schema = {
    **{name: STORED_SCHEMA[name] for name in (EJECTION_KEY, *_MERGE_COLUMNS)},
    "action": "string",
}


def repair(stored_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the latest row per batch and event time string to ``ejections_repaired``, recomputing
    ``date_event`` and ``time_event`` and setting ``was_fixed`` where they changed.

    Rows with a null ``process_date`` or a malformed time are quarantined in
    ``ejections_set_aside`` with the reason.
    """
    validated_df = stored_df.withColumn(
        "reason",
        F.when(F.isnull("process_date"), "no_batch").when(
            F.isnull(event_time("datetime_event")), "bad_time"
        ),
    )
    warehouse.save("ejections_set_aside", validated_df.filter("reason IS NOT NULL"))
    valid_df = validated_df.filter("reason IS NULL").drop("reason")
    latest_df = top_row_per_key(valid_df, ["process_date", "datetime_event"], ["id"])
    derived_cols = F.struct("date_event", "time_event")
    repaired_df = split_event_time(
        latest_df.withColumn("found", derived_cols)
    ).withColumn("was_fixed", ~derived_cols.eqNullSafe(F.col("found")))
    schema = {**STORED_SCHEMA, "was_fixed": "boolean"}
    table = BatchTable(
        warehouse, "ejections_repaired", schema, constraints=Constraints()
    )
    existing_dates = table.dates()
    table.restore(repaired_df.drop("found"))
    if existing_dates:
        stale_dates_df = create_dates_df(table.spark, existing_dates).subtract(
            valid_df.select("process_date")
        )
        table.delete(row.process_date for row in stale_dates_df.collect())
    return table.read()


def open_current_table(warehouse: Warehouse, stored_df: DataFrame) -> UpsertTable:
    """Open the ``current_ejections`` table, seeding it from the latest stored rows if empty."""
    table = UpsertTable(
        warehouse, "current_ejections", CURRENT_SCHEMA, key=[EJECTION_KEY]
    )
    if table.read().isEmpty():
        table.upsert(
            current_ejections(stored_df).withColumn("action", F.lit("unchanged"))
        )
    return table


def merge_analyses(analyses: DataFrame, table: UpsertTable) -> None:
    """Upsert each ejection's latest most-accurate analysis into the current ejections table.

    Only new and changed ejections are written, in a single upsert; ``action`` records the last
    operation on each row. The merge is idempotent: rerunning it on the same input writes no rows.
    """
    candidates_df = loadable(most_accurate(analyses)).filter(has_ejection_id())
    candidates_df = candidates_df.selectExpr(
        EJECTION_KEY,
        "uploaded_at",
        "analysis_id",
        "time21_5 AS datetime_event",
        *MEASURES,
    )
    latest_df = top_row_per_key(
        candidates_df, [EJECTION_KEY], ["uploaded_at", "analysis_id"]
    )
    source_df = cast_measures_to_double(latest_df)
    merge_values = F.struct(*_MERGE_COLUMNS)
    table.upsert(
        source_df.join(
            table.read().select(EJECTION_KEY, merge_values.alias("held")),
            EJECTION_KEY,
            "left",
        )
        .filter(~merge_values.eqNullSafe(F.col("held")))
        .withColumn("action", F.expr("IF(held IS NULL, 'inserted', 'updated')"))
    )


def rebuild_history(analyses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write ``ejection_history``, the SCD Type 2 history of each ejection's most-accurate analysis.

    A new version starts whenever a flagged analysis changes the event time string or a measure. It
    is valid from that analysis's upload time until the next version's.
    """
    tracked_cols = ("time21_5", *MEASURES)
    most_accurate_df = (
        most_accurate(analyses)
        .filter(has_ejection_id())
        .select(EJECTION_KEY, "uploaded_at", "analysis_id", *tracked_cols)
        .dropDuplicates(["analysis_id"])
    )
    history_df = build_version_history(
        most_accurate_df, EJECTION_KEY, "uploaded_at", "analysis_id", tracked_cols
    ).selectExpr(
        EJECTION_KEY,
        "version",
        "analysis_id",
        *tracked_cols,
        "uploaded_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )
    return warehouse.save("ejection_history", history_df)


def backfill_column(
    responses: DataFrame, table: BatchTable, feed_key: str, column: str
) -> None:
    """Add a string column to the table and backfill it from ``feed_key`` in the landed records.

    Each row takes the latest value received for its ejection and event time string, or keeps its
    existing value if there is none. Only batches with changes are rewritten, so a rerun resumes an
    interrupted backfill.
    """
    table.add_text_column(column)
    latest_value = F.expr(
        "max(struct(fetched_at, response_id, position, value)).value AS offer"
    )
    updates_df = pin(
        extract_string_field(responses, feed_key)
        .filter(has_ejection_id())
        .groupBy(F.expr(f"struct({EJECTION_KEY}, time21_5 AS datetime_event) AS event"))
        .agg(latest_value)
    )
    target_df = table.read().withColumn(
        "event", F.struct(EJECTION_KEY, "datetime_event")
    )
    joined_df = pin(
        join_lookup(target_df, updates_df, "event", spread_by="id", how="left")
    )
    is_changed = F.isnotnull("offer") & ~F.col("offer").eqNullSafe(F.col(column))
    changed_dates = [
        day
        for (day,) in joined_df.filter(is_changed)
        .select("process_date")
        .distinct()
        .collect()
    ]
    in_changed_batch = F.coalesce(
        F.col("process_date").isin([day for day in changed_dates if day is not None]),
        F.lit(None in changed_dates),
    )
    if changed_dates:
        backfilled_df = joined_df.filter(in_changed_batch).withColumn(
            column, F.coalesce("offer", column)
        )
        table.restore(backfilled_df.drop("event", "offer"))


def quarantine_rejects(responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write HTTP 200 bodies and array elements that violate the feed schema to ``schema_rejects``.

    Deduplication runs on the rejects because they are far fewer than the response bodies.
    """
    rejects_df = faults(decode(filter_ok_responses(responses))).dropDuplicates(
        ["response_id", "position"]
    )
    return warehouse.save("schema_rejects", rejects_df)


def check_rules(
    stored_df: DataFrame, rules: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Return alerts for user-configured rules, and write invalid rules to ``unusable_rules``."""
    warehouse.save(
        "unusable_rules", validate_rules(rules).filter("problem IS NOT NULL")
    )
    return evaluate_configured_alerts(stored_df, rules)
