"""Default settings and temporary warehouse helpers for the built-in queries."""

import uuid
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from heliofeed.functions.times import list_sundays
from heliofeed.session import new_scratch_dir
from heliofeed.settings import Monitoring, build_threshold_rules
from heliofeed.sources import tables
from heliofeed.warehouse.batches import BatchTable
from heliofeed.warehouse.catalog import Warehouse
from heliofeed.warehouse.database import Database, DatabaseTable

RUN_DATE = date(2024, 1, 14)
FIRST_SUNDAY = date(2023, 7, 16)
LAST_SUNDAY = date(2026, 7, 5)
SUNDAYS = tuple(day.isoformat() for day in list_sundays(FIRST_SUNDAY, LAST_SUNDAY))
PREVIEW_ROWS = 20

MAX_SPEED = 1500
MAX_HALF_ANGLE = 50
RULES = build_threshold_rules(str(MAX_SPEED), str(MAX_HALF_ANGLE))
MONITORING = Monitoring(
    RULES, sender="loader@example.org", recipient="duty@example.org"
)


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse under the shared scratch directory."""
    return Warehouse(spark, new_scratch_dir(spark))


def create_database_table(spark: SparkSession) -> DatabaseTable:
    """Create an empty table in the database configured by ``spark.heliofeed.jdbc.url``.

    Defaults to an in-memory Derby database, which is only accessible when Spark runs in a
    single process.
    """
    table_name = f"ejections_{uuid.uuid4().hex[:12]}"
    database = Database.from_session(
        spark, default_url=f"jdbc:derby:memory:{table_name};create=true"
    )
    return DatabaseTable(spark, replace(database, table=table_name))


def restore_table(warehouse: Warehouse, data_dir: str) -> BatchTable:
    """Restore the warehouse table from the export in ``data_dir``."""
    table = BatchTable(warehouse)
    table.restore(tables.read_warehouse_export(warehouse.spark, data_dir))
    return table
