"""Forecast weekly ejection counts from the preceding weeks.

The forecast is an ensemble of simple predictors: the previous week, the week one solar rotation
ago, and trailing means of different lengths, each weighted by the inverse of its past squared
error. The windows operate on one row per week and exclude the week being predicted.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliofeed.functions.records import has_ejection_id
from heliofeed.functions.times import event_time, week_start
from heliofeed.operators.ejections import EJECTION_KEY

# Each predictor is the mean over a (max_lag, min_lag) range of weeks before the target week.
PREDICTORS = ((1, 1), (4, 4), (4, 1), (8, 1), (13, 1))
ERROR_WINDOW_WEEKS = 52


def count_weekly_ejections(
    analyses: DataFrame, first_monday: date, last_monday: date
) -> DataFrame:
    """Count ejections by the ``week_start`` of their first observation, including empty weeks."""
    counts = (
        analyses.filter(has_ejection_id())
        .groupBy(EJECTION_KEY)
        .agg(F.min(event_time("time21_5")).alias("first_seen"))
        .groupBy(week_start("first_seen").alias("week_start"))
        .agg(F.expr("count(*) AS actual"))
    )
    weeks = analyses.sparkSession.range(
        0, (last_monday - first_monday).days + 1, 7, numPartitions=1
    ).selectExpr(f"date_add(DATE '{first_monday}', int(id)) AS week_start")
    return weeks.join(counts, "week_start", "left").fillna(0, "actual")


def forecast_weeks(weekly_counts: DataFrame) -> DataFrame:
    """Add the ensemble ``forecast`` and, as a ``baseline``, the mean of all earlier weeks."""
    week_window = Window.orderBy("week_start")
    error_window = week_window.rowsBetween(-ERROR_WINDOW_WEEKS, -1)
    predictor_indices = range(len(PREDICTORS))
    predictions = {
        f"guess{i}": F.avg("actual").over(week_window.rowsBetween(-max_lag, -min_lag))
        for i, (max_lag, min_lag) in enumerate(PREDICTORS)
    }
    weights = {
        f"weight{i}": 1
        / (1 + F.avg(F.expr(f"pow(guess{i} - actual, 2)")).over(error_window))
        for i in predictor_indices
    }
    weighted_sum = " + ".join(
        f"coalesce(weight{i} * guess{i}, 0)" for i in predictor_indices
    )
    total_weight = " + ".join(f"coalesce(weight{i}, 0)" for i in predictor_indices)
    baseline = F.avg("actual").over(
        week_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        weekly_counts.withColumns({"baseline": baseline, **predictions})
        .withColumns(weights)
        .selectExpr(
            "week_start",
            "actual",
            "baseline",
            f"coalesce(try_divide({weighted_sum}, {total_weight}), baseline, 0) AS forecast",
        )
    )
