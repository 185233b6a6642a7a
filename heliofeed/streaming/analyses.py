"""Streaming jobs that maintain tables from incoming analyses.

Each job processes all available input and returns the resulting table. Aggregations run in update
mode, so a micro-batch writes only the keys it changed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliofeed.functions.records import (
    exceeds,
    finite_or_null,
    has_ejection_id,
    is_valid,
)
from heliofeed.functions.times import event_time
from heliofeed.operators.alerts import (
    render_messages,
    find_breaching_rows,
    rule_attribute_sql,
)
from heliofeed.operators.ejections import EJECTION_KEY
from heliofeed.operators.grouping import top_row_per_key
from heliofeed.operators.selection import most_accurate
from heliofeed.operators.sessions import merge_partial_sessions, build_partial_sessions
from heliofeed.schemas import ANALYSES_SCHEMA
from heliofeed.session import pin
from heliofeed.settings import Monitoring
from heliofeed.streaming.runner import run_micro_batches, deduplicate_stream
from heliofeed.warehouse.catalog import Warehouse
from heliofeed.warehouse.deliveries import AppendLog, UpsertTable


def archive_distinct_analyses(stream: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append each analysis to ``analysis_archive`` once, however late its duplicates arrive."""
    archive = AppendLog(warehouse, "analysis_archive", ANALYSES_SCHEMA)
    run_micro_batches(
        _deduplicate_analysis_stream(stream),
        warehouse,
        "analysis_archive",
        archive.write,
    )
    return archive.read().drop("delivery")


def track_best_analyses(stream: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert each ejection's best valid analysis into ``best_analyses``.

    Analyses flagged ``isMostAccurate`` rank first, followed by the latest upload.
    """
    best_df = top_row_per_key(
        stream.filter(has_ejection_id() & is_valid()),
        [EJECTION_KEY],
        ["isMostAccurate", "uploaded_at", "analysis_id"],
    )
    return _upsert_stream(best_df, warehouse, "best_analyses", [EJECTION_KEY])


def track_daily_activity(
    stream: DataFrame,
    warehouse: Warehouse,
    fast_threshold: float,
    late_after_hours: int,
) -> DataFrame:
    """Maintain counts per event day and speed class in ``daily_activity``."""
    events_df = stream.select(
        "analysis_id",
        "uploaded_at",
        "type",
        "speed",
        event_time("time21_5").alias("event_time"),
    ).filter("event_time IS NOT NULL")
    late_interval = f"INTERVAL {late_after_hours} HOURS"
    counts_df = (
        _deduplicate_analysis_stream(events_df)
        .groupBy(F.expr("CAST(event_time AS date) AS event_day"), "type")
        .agg(
            F.expr("count(*) AS analyses"),
            F.count_if(exceeds("speed", fast_threshold)).alias("fast"),
            F.max(finite_or_null("speed")).alias("top_speed"),
            F.expr(f"count_if(uploaded_at > event_time + {late_interval}) AS late"),
        )
    )
    return _upsert_stream(counts_df, warehouse, "daily_activity", ["event_day", "type"])


def track_revision_bursts(
    stream: DataFrame, warehouse: Warehouse, gap_hours: int
) -> DataFrame:
    """Sessionize each ejection's analyses by ``gap_hours`` and return sessions of two or more.

    The stream maintains partial sessions in ``revision_cells``. They are merged at read time, so a
    late analysis can bridge two bursts that were already reported.
    """
    uploads_df = stream.filter(has_ejection_id()).select(
        "analysis_id",
        EJECTION_KEY,
        "uploaded_at",
        finite_or_null("speed").alias("speed"),
    )
    partial_sessions_df = build_partial_sessions(
        _deduplicate_analysis_stream(uploads_df),
        EJECTION_KEY,
        "uploaded_at",
        "speed",
        gap_hours,
    )
    stored_df = _upsert_stream(
        partial_sessions_df, warehouse, "revision_cells", [EJECTION_KEY, "slot"]
    )
    return (
        merge_partial_sessions(stored_df, EJECTION_KEY, gap_hours)
        .filter("members >= 2")
        .withColumnsRenamed(
            {"members": "analyses", "lowest": "min_speed", "highest": "max_speed"}
        )
    )


def alert_on_arrival(
    stream: DataFrame, warehouse: Warehouse, monitoring: Monitoring
) -> DataFrame:
    """Upsert each ejection's first and peak breach per rule into ``ejection_breaches``, and append
    one message per ejection and rule to ``ejection_outbox`` on the first breach.

    In a stream, ``current_timestamp`` is the micro-batch start time and is stable across replays.
    A breach seen at only one timestamp is therefore new, with no need to look up earlier messages.
    """
    key = [EJECTION_KEY, "rule"]
    rules = monitoring.rules
    breaches_df = (
        find_breaching_rows(most_accurate(stream).filter(has_ejection_id()), rules)
        .withColumn("seen_at", F.current_timestamp())
        .groupBy(*key)
        .agg(
            F.expr("min(struct(uploaded_at, analysis_id)).uploaded_at AS first_at"),
            F.expr(
                "min(struct(uploaded_at, analysis_id)).analysis_id AS first_analysis_id"
            ),
            F.expr("max(observed) AS peak"),
            F.expr("min(seen_at) = max(seen_at) AS is_new"),
        )
    )

    def build_messages(df: DataFrame) -> DataFrame:
        label, limit, subject = (
            rule_attribute_sql(rules, name) for name in ("label", "limit", "subject")
        )
        body = f"format_string('%s of %s exceeded by %s', {label}, {limit}, {EJECTION_KEY})"
        alerts_df = df.selectExpr(*key, f"{subject} AS subject", f"{body} AS body")
        return render_messages(alerts_df, monitoring.sender, monitoring.recipient)

    table = UpsertTable(
        warehouse, "ejection_breaches", dict(breaches_df.drop("is_new").dtypes), key
    )
    outbox = AppendLog(
        warehouse, "ejection_outbox", dict(build_messages(breaches_df).dtypes)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = pin(batch_df)
        table.upsert(batch_df, batch_id)
        outbox.write(build_messages(batch_df.filter("is_new")), batch_id)

    run_micro_batches(
        breaches_df, warehouse, "ejection_breaches", write_batch, "update"
    )
    return table.read()


def _deduplicate_analysis_stream(stream: DataFrame) -> DataFrame:
    return deduplicate_stream(stream, "analysis_id")


def _upsert_stream(
    updates_df: DataFrame, warehouse: Warehouse, name: str, key: Sequence[str]
) -> DataFrame:
    table = UpsertTable(warehouse, name, dict(updates_df.dtypes), key)
    run_micro_batches(updates_df, warehouse, name, table.upsert, "update")
    return table.read()
