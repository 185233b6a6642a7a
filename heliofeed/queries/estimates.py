"""Approximate aggregations over full tables, and a sample for manual review."""

from pyspark.sql import DataFrame, SparkSession

from heliofeed.queries.standard import create_warehouse
from heliofeed.reports import estimates
from heliofeed.sources import tables

PERCENTILES = (50, 90, 99)
SAMPLE_SIZE = 50
SAMPLE_SEED = 7


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate speed and half-angle percentiles per catalog over the raw archive."""
    return estimates.estimate_measure_quantiles(
        tables.analyses(spark, data_dir), PERCENTILES
    )


def approx_distinct_ejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save weekly sketches and use them to estimate distinct ejections by week, year and overall."""
    sketches = estimates.weekly_sketches(tables.analyses(spark, data_dir))
    return estimates.estimate_distinct_ejections(
        create_warehouse(spark).save("weekly_sketches", sketches)
    )


def approx_hot_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: event time strings that account for a large share of the archive."""
    return estimates.find_hot_event_times(tables.analyses(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of stored rows, stratified by speed class."""
    stored_df = tables.read_warehouse_export(spark, data_dir).select(
        "id", "type_event", "process_date", "datetime_event", "speed", "halfAngle"
    )
    return estimates.stratified_sample(
        stored_df, "type_event", SAMPLE_SIZE, SAMPLE_SEED
    )
