"""Analytical queries on solar activity and the catalogs that analyse it."""

from pyspark.sql import DataFrame, SparkSession

from heliofeed.queries.standard import MAX_HALF_ANGLE, MAX_SPEED
from heliofeed.reports import activity, catalogs, links
from heliofeed.sources import tables

TOP_N_PER_MONTH = 10
STORM_SPEED = 1000
STORM_GAP_HOURS = 24


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up ejection counts and speeds by year, month and speed class, with subtotals."""
    return activity.rollup(
        tables.read_warehouse_export(spark, data_dir), fast_above=MAX_SPEED
    )


def daily_activity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily ejection counts with a moving average over one solar rotation."""
    return activity.compute_daily_trend(tables.read_warehouse_export(spark, data_dir))


def fastest_ejections_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fastest ejections of each month."""
    return activity.get_fastest_per_month(
        tables.read_warehouse_export(spark, data_dir), TOP_N_PER_MONTH
    )


def measure_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quarterly percentiles of speed and half-angle, for setting alert thresholds."""
    return activity.compute_quarterly_percentiles(
        tables.read_warehouse_export(spark, data_dir)
    )


def earth_directed_ejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ejections whose cone contains Earth, with their arrival times."""
    return activity.find_earth_directed(tables.read_warehouse_export(spark, data_dir))


def source_direction_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin ejections by direction on a ten-degree grid."""
    return activity.build_direction_grid(
        tables.read_warehouse_export(spark, data_dir), fast_above=MAX_SPEED
    )


def storm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize fast ejections by direction into episodes, with a maximum gap of one day."""
    return activity.find_storm_episodes(
        tables.read_warehouse_export(spark, data_dir), STORM_SPEED, STORM_GAP_HOURS
    )


def overtaking_ejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ejections that would overtake the preceding one before reaching Earth's distance."""
    return activity.find_overtaking_ejections(
        tables.read_warehouse_export(spark, data_dir)
    )


def speed_width_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress half-angle on speed per catalog, to show how much the two alerts overlap."""
    return catalogs.fit_speed_width_regression(
        tables.analyses(spark, data_dir), MAX_SPEED, MAX_HALF_ANGLE
    )


def catalog_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each pair of catalogs agrees on the speeds of their shared ejections."""
    return catalogs.compute_catalog_agreement(tables.analyses(spark, data_dir))


def linked_ejection_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of ejections linked by references in their notes."""
    return links.find_linked_groups(tables.analyses(spark, data_dir))
