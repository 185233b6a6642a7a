"""Readers for the job's input tables, each stored as ``<table name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from heliofeed import schemas

TABLE_SCHEMAS = {
    "ejection_analyses": schemas.ANALYSES_SCHEMA,
    "run_requests": schemas.RUN_REQUESTS_SCHEMA,
    "feed_responses": schemas.RESPONSES_SCHEMA,
    "stored_ejections": schemas.STORED_SCHEMA,
    "alert_rules": schemas.ALERT_RULES_SCHEMA,
    "events": schemas.EVENTS_SCHEMA,
}

# Caps the input size of each micro-batch, regardless of the backlog since the last run.
MAX_BYTES_PER_TRIGGER = 256 * 2**30


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(schemas.to_ddl(TABLE_SCHEMAS[table_name])).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a stream of arriving files.

    The path is a glob pattern because the streaming file source rejects a plain path to a
    single-file table.
    """
    return (
        spark.readStream.schema(schemas.to_ddl(TABLE_SCHEMAS[table_name]))
        .option("maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER)
        .parquet(f"{data_dir}/{{{table_name}.parquet}}")
    )


def analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed's source archive of analyses."""
    return read_table(spark, data_dir, "ejection_analyses")


def run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the load job's run requests."""
    return read_table(spark, data_dir, "run_requests")


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the response pages received from the feed."""
    return read_table(spark, data_dir, "feed_responses")


def read_warehouse_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an export of the warehouse table."""
    return read_table(spark, data_dir, "stored_ejections")
