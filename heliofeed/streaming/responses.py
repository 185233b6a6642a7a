"""Streaming jobs that maintain tables from incoming responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliofeed.operators.decoding import (
    NO_POSITION,
    decode,
    faults,
    filter_valid_records,
)
from heliofeed.operators.grouping import join_lookup
from heliofeed.session import cached
from heliofeed.streaming.runner import run_micro_batches, deduplicate_stream
from heliofeed.warehouse.catalog import Warehouse
from heliofeed.warehouse.deliveries import AppendLog


def route_records(stream: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Deduplicate responses and route valid records to ``clean_records``, errors to ``quarantine``.

    Returns per-run counts for both tables. A failure between the two writes is safe: the
    micro-batch is replayed and overwrites its own output in each table.
    """
    decoded_df = decode(deduplicate_stream(stream, "response_id"))
    clean_log = AppendLog(
        warehouse, "clean_records", dict(filter_valid_records(decoded_df).dtypes)
    )
    quarantine_log = AppendLog(warehouse, "quarantine", dict(faults(decoded_df).dtypes))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            clean_log.write(filter_valid_records(batch_df), batch_id)
            quarantine_log.write(faults(batch_df), batch_id)

    run_micro_batches(decoded_df, warehouse, "record_routing", write_batch)
    clean_df = clean_log.read().selectExpr("run_id", "position", "true AS is_clean")
    return (
        clean_df.union(quarantine_log.read().selectExpr("run_id", "position", "false"))
        .groupBy("run_id")
        .agg(
            F.expr("count_if(is_clean) AS clean_records"),
            F.expr(
                f"count_if(NOT is_clean AND position != {NO_POSITION}) AS rejected_records"
            ),
            F.expr(f"count_if(position = {NO_POSITION}) AS bad_responses"),
        )
    )


def monitor_run_latency(
    requests_df: DataFrame,
    responses_df: DataFrame,
    warehouse: Warehouse,
    max_latency_hours: int,
) -> DataFrame:
    """Match the request and response streams by run and classify runs as on time, slow or silent.

    Each micro-batch appends to ``run_watch`` its deduplicated new runs and its page counts per run
    and fetch time. The two are joined at read time, so either can arrive first and no stream-stream
    join state is needed.
    """
    runs_df = requests_df.select("run_id", "triggered_at").dropDuplicates(["run_id"])
    pages_df = deduplicate_stream(
        responses_df.select("response_id", "run_id", "fetched_at"), "response_id"
    )
    events_df = runs_df.withColumn("is_run", F.lit(True)).unionByName(
        pages_df.selectExpr("run_id", "fetched_at", "false AS is_run"),
        allowMissingColumns=True,
    )

    def count_events(df: DataFrame) -> DataFrame:
        return df.groupBy(*events_df.columns).agg(F.count("*").alias("n"))

    event_log = AppendLog(warehouse, "run_watch", dict(count_events(events_df).dtypes))
    run_micro_batches(
        events_df,
        warehouse,
        "run_watch",
        lambda batch_df, batch_id: event_log.write(count_events(batch_df), batch_id),
    )
    run_starts_df = event_log.read().filter("is_run").select("run_id", "triggered_at")
    is_overdue = f"fetched_at > triggered_at + INTERVAL {max_latency_hours} HOURS"
    state_sql = "CASE WHEN overdue > 0 THEN 'slow' WHEN timely > 0 THEN 'on_time' ELSE 'silent' END"
    return (
        join_lookup(
            event_log.read().drop("triggered_at"),
            run_starts_df,
            "run_id",
            spread_by="fetched_at",
        )
        .groupBy("run_id")
        .agg(
            F.expr(f"sum(IF(NOT {is_overdue}, n, 0)) AS timely"),
            F.expr(f"sum(IF({is_overdue}, n, 0)) AS overdue"),
            F.expr("max(fetched_at) AS last_fetched_at"),
        )
        .withColumn("state", F.expr(state_sql))
    )
