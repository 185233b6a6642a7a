"""Queries that fit statistical and machine learning models to the archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from heliofeed.models import anomalies, baseline, bias, families, forecast, supervised
from heliofeed.queries.standard import RULES
from heliofeed.sources import tables

TRAINING_CUTOFF = date(2026, 1, 1)
ANCHOR_CATALOG = "MAIN_DESK"
NUM_CLUSTERS = 4
SERIES_START = date(2023, 7, 3)
FIRST_FORECAST = date(2025, 7, 7)
LAST_FORECAST = date(2026, 6, 29)


def clipped_speed_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly speed threshold robust to outliers such as typos and major storms."""
    return baseline.compute_clipped_baseline(tables.analyses(spark, data_dir))


def catalog_bias_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each catalog's systematic speed bias, so one threshold can apply to all catalogs."""
    return bias.estimate_speed_factors(tables.analyses(spark, data_dir), ANCHOR_CATALOG)


def type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the speed class of new analyses from their measures, alongside the reported class."""
    return supervised.classify_speed(tables.analyses(spark, data_dir), TRAINING_CUTOFF)


def half_angle_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing half-angles, and predict the known ones of new analyses for validation."""
    return supervised.impute_half_angles(
        tables.analyses(spark, data_dir), TRAINING_CUTOFF
    )


def accuracy_flag_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each new analysis is flagged most accurate."""
    return supervised.score_accuracy_flags(
        tables.analyses(spark, data_dir), TRAINING_CUTOFF
    )


def ejection_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the preferred analyses to four clusters by speed and width."""
    return families.assign_families(tables.analyses(spark, data_dir), NUM_CLUSTERS)


def weekly_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a year of weekly ejection counts, each with its forecast from the preceding weeks."""
    series = forecast.count_weekly_ejections(
        tables.analyses(spark, data_dir), SERIES_START, LAST_FORECAST
    )
    return forecast.forecast_weeks(series).filter(
        f"week_start >= DATE '{FIRST_FORECAST}'"
    )


def anomalous_analysis_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the analyses that pass both threshold checks by multivariate anomaly score."""
    return anomalies.rank_anomalies(tables.analyses(spark, data_dir), RULES)
