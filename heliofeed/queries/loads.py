"""Queries that load data into the warehouse table."""

from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliofeed.functions.text import sql_text
from heliofeed.functions.times import list_sundays
from heliofeed.plans import activity_feed, archive_loads, response_loads
from heliofeed.plans.stages import EXTRACTED
from heliofeed.queries.standard import (
    FIRST_SUNDAY,
    LAST_SUNDAY,
    MONITORING,
    RUN_DATE,
    SUNDAYS,
    create_database_table,
    create_warehouse,
    restore_table,
)
from heliofeed.reports import batches
from heliofeed.session import pin
from heliofeed.sources import landing, tables
from heliofeed.streaming.ingest import ingest
from heliofeed.warehouse.batches import BatchTable
from heliofeed.warehouse.day_archive import DayArchive
from heliofeed.warehouse.journal import Journal
from heliofeed.warehouse.recorded import RecordedTable

MAX_VALUE = "150"
LATER_RUN_DATE = date(2026, 6, 21)


def weekly_load_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly job for one date on the exported table, and return that date's new batch."""
    warehouse = create_warehouse(spark)
    table = restore_table(warehouse, data_dir)
    analyses = tables.analyses(spark, data_dir)
    archive_loads.weekly_load(analyses, table, Journal(warehouse, MONITORING), RUN_DATE)
    return table.read_batch(RUN_DATE.isoformat())


def weekly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full history into a new table, with one batch per Sunday."""
    warehouse = create_warehouse(spark)
    table = BatchTable(warehouse)
    journal = Journal(warehouse, MONITORING)
    analyses = tables.analyses(spark, data_dir)
    archive_loads.backfill(analyses, table, journal, FIRST_SUNDAY, LAST_SUNDAY)
    return table.read()


def backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the Sundays missing from the exported table, and report progress for every Sunday."""
    warehouse = create_warehouse(spark)
    table = restore_table(warehouse, data_dir)
    journal = Journal(warehouse, MONITORING)
    analyses = tables.analyses(spark, data_dir)
    loaded = archive_loads.resume_backfill(
        analyses, table, journal, FIRST_SUNDAY, LAST_SUNDAY
    )
    return batches.backfill_progress(table.read(), SUNDAYS, loaded)


def batch_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload every date that operators requested, and compare each batch before and after."""
    warehouse = create_warehouse(spark)
    table = RecordedTable(warehouse)
    journal = Journal(warehouse, MONITORING)
    table.restore(tables.read_warehouse_export(spark, data_dir))
    analyses = tables.analyses(spark, data_dir)
    requests = tables.run_requests(spark, data_dir)
    replaced = archive_loads.reload_requested(analyses, requests, table, journal)
    return batches.replacement_effect(
        tables.read_warehouse_export(spark, data_dir), table.read(), replaced
    )


def load_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload a date, roll it back, load a later date, and summarise all batches after each step."""
    warehouse = create_warehouse(spark)
    table = RecordedTable(warehouse)
    journal = Journal(warehouse, MONITORING)
    table.restore(tables.read_warehouse_export(spark, data_dir))
    analyses = tables.analyses(spark, data_dir)

    def snapshot_batch_stats(stage: str) -> DataFrame:
        return pin(batches.id_ranges(table.read())).select(
            F.lit(stage).alias("stage"), "*"
        )

    archive_loads.weekly_load(analyses, table, journal, RUN_DATE)
    reloaded = snapshot_batch_stats("reloaded")
    table.roll_back(RUN_DATE.isoformat())
    rolled_back = snapshot_batch_stats("rolled_back")
    archive_loads.weekly_load(
        analyses, RecordedTable(warehouse), journal, LATER_RUN_DATE
    )
    return reloaded.union(rolled_back).union(snapshot_batch_stats("continued"))


def overlapping_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare a backfill and then the reruns, commit them in reverse order, and report after each
    step which load wrote each visible batch.
    """
    warehouse = create_warehouse(spark)
    table = RecordedTable(warehouse)
    analyses = tables.analyses(spark, data_dir)
    table.restore(tables.read_warehouse_export(spark, data_dir))
    dates_by_load = {
        "backfill": list_sundays(FIRST_SUNDAY, LAST_SUNDAY),
        "rerun": archive_loads.requested_dates(tables.run_requests(spark, data_dir)),
    }
    loads = [
        archive_loads.prepare_load(analyses, table, *load)
        for load in dates_by_load.items()
    ]
    origin_cases = " ".join(
        f"WHEN min(id) BETWEEN {load.first_id} AND {load.last_id} THEN {sql_text(load.name)}"
        for load in loads
    )

    def snapshot_batch_stats(stage: str) -> DataFrame:
        grouped = table.read().groupBy("process_date")
        batch_stats = grouped.agg(
            F.expr(f"CASE {origin_cases} ELSE 'stored' END AS origin"),
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT id) AS distinct_ids"),
            F.expr("min(id) AS min_id"),
            F.expr("max(id) AS max_id"),
        )
        return pin(batch_stats).select(F.lit(stage).alias("stage"), "*")

    snapshots = [snapshot_batch_stats("prepared")]
    for name in reversed(dates_by_load):
        RecordedTable(warehouse).commit(name)
        snapshots.append(snapshot_batch_stats(f"{name}_committed"))
    return reduce(DataFrame.union, snapshots)


def load_undo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit a backfill and a one-date rerun, undo the backfill, and return the batch id ranges."""
    table = RecordedTable(create_warehouse(spark))
    analyses = tables.analyses(spark, data_dir)
    table.restore(tables.read_warehouse_export(spark, data_dir))
    for name, dates in (
        ("backfill", list_sundays(FIRST_SUNDAY, LAST_SUNDAY)),
        ("rerun", [RUN_DATE]),
    ):
        archive_loads.prepare_load(analyses, table, name, dates)
        table.commit(name)
    table.undo("backfill")
    return batches.id_ranges(table.read())


def load_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new table, and return each date's status and row count after every stage."""
    warehouse = create_warehouse(spark)
    table = BatchTable(warehouse)
    journal = Journal(warehouse, MONITORING)
    analyses = tables.analyses(spark, data_dir)
    archive_loads.backfill(analyses, table, journal, FIRST_SUNDAY, LAST_SUNDAY)
    count_columns = (f"stage_rows.{name}" for name in (EXTRACTED, *archive_loads.STEPS))
    return journal.statuses.read().select(
        "process_date", "status", *count_columns, "rows_loaded"
    )


def event_day_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the analyses by event day in two loads, then read one week and the full archive."""
    archive = DayArchive(create_warehouse(spark))
    analyses = tables.analyses(spark, data_dir)
    archive.deliver(analyses.filter(f"uploaded_at < TIMESTAMP_NTZ '{RUN_DATE}'"))
    archive.deliver(analyses)
    week_rows = archive.windows([RUN_DATE]).select(F.lit("week").alias("scope"), "*")
    return week_rows.union(archive.read().select(F.lit("all"), "*"))


def late_record_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the records missing from the exported batches, and return the added rows."""
    table = restore_table(create_warehouse(spark), data_dir)
    return archive_loads.catch_up(tables.analyses(spark, data_dir), table)


def upload_window_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load weekly batches by upload time instead of event time, to include late-arriving data."""
    warehouse = create_warehouse(spark)
    table = BatchTable(warehouse)
    journal = Journal(warehouse, MONITORING)
    analyses = tables.analyses(spark, data_dir)
    archive_loads.load_dates(
        analyses, table, journal, dates=None, window_column="uploaded_at"
    )
    return table.read()


def warehouse_database_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new table in a relational database, reload one date, and summarise the table."""
    table = create_database_table(spark)
    journal = Journal(create_warehouse(spark), MONITORING)
    analyses = tables.analyses(spark, data_dir)
    archive_loads.backfill(analyses, table, journal, FIRST_SUNDAY, LAST_SUNDAY)
    archive_loads.weekly_load(analyses, table, journal, RUN_DATE)
    return batches.summary(table.read())


def custom_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the activity feed through the same stages, with its own key, columns and threshold."""
    monitoring = replace(MONITORING, rules=(activity_feed.build_value_rule(MAX_VALUE),))
    events = tables.read_table(spark, data_dir, "events")
    return activity_feed.load_activity(
        events, create_warehouse(spark), monitoring
    ).read()


def scheduled_load_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all run requests on the exported table; each deletes its batch before loading."""
    warehouse = create_warehouse(spark)
    table = restore_table(warehouse, data_dir)
    journal = Journal(warehouse, MONITORING)
    requests = tables.run_requests(spark, data_dir)
    responses = tables.responses(spark, data_dir)
    response_loads.replay_schedule(requests, responses, table, journal)
    return table.read()


def landed_responses_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load responses into a new table via the landing zone; failed runs never delete a batch."""
    warehouse = create_warehouse(spark)
    table = BatchTable(warehouse)
    journal = Journal(warehouse, MONITORING)
    landing_dir = warehouse.path("landing")
    landing.write_to_landing(tables.responses(spark, data_dir), landing_dir)
    requests = tables.run_requests(spark, data_dir)
    response_loads.load_responses(
        requests, landing.read_landing(spark, landing_dir), table, journal
    )
    return table.read()


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the response stream into a new table, overwriting dates that are redelivered."""
    warehouse = create_warehouse(spark)
    table = BatchTable(warehouse)
    journal = Journal(warehouse, MONITORING)
    stream = tables.stream_table(spark, data_dir, "feed_responses")
    ingest(stream, tables.run_requests(spark, data_dir), warehouse, table, journal)
    return table.read()
