"""Solar activity reports on the warehouse table, deduplicated to each ejection's latest row."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliofeed.functions.records import exceeds, finite_or_null, is_finite
from heliofeed.functions.times import format_month, seconds_between
from heliofeed.operators.ejections import EJECTION_KEY, current_ejections
from heliofeed.operators.grouping import with_salt
from heliofeed.operators.ranking import exact_percentiles, top_n_per_group
from heliofeed.operators.sessions import merge_partial_sessions, build_partial_sessions
from heliofeed.schemas import MEASURES

# Distance from 21.5 solar radii, where event times are measured, to Earth's orbit.
DISTANCE_TO_EARTH_KM = 134_640_321
SOLAR_ROTATION_DAYS = 27
GRID_DEGREES = 10
SECTOR_DEGREES = 30
# Prevents rounding error from excluding an ejection whose cone just touches Earth.
EDGE_TOLERANCE_DEGREES = 1e-6


def rollup(stored: DataFrame, fast_above: float) -> DataFrame:
    """Roll up ejection counts and speeds by year, month and speed class, with a grand total."""
    ejections = (
        _get_ejections_with_event_time(stored)
        .filter(is_finite("speed"))
        .selectExpr(
            "year(event_time) AS event_year",
            "month(event_time) AS event_month",
            "type_event",
            "speed",
        )
    )
    # An all-null row affects no aggregate, but ensures a grand total row for an empty table.
    null_row = stored.sparkSession.range(1, numPartitions=1).selectExpr(
        *["NULL"] * len(ejections.columns)
    )
    level_sql = "array('type', 'month', 'year', 'all')[bit_count(grouping_id())]"
    return (
        ejections.union(null_row)
        .rollup("event_year", "event_month", "type_event")
        .agg(
            F.expr(f"{level_sql} AS level"),
            F.expr("count(speed) AS ejections"),
            F.count_if(exceeds("speed", fast_above)).alias("fast"),
            F.expr("avg(speed) AS mean_speed"),
            F.expr("max(speed) AS top_speed"),
        )
        .filter("ejections > 0 OR level = 'all'")
        .selectExpr("level", "* EXCEPT (level)")
    )


def compute_daily_trend(stored: DataFrame) -> DataFrame:
    """Return zero-filled daily ejection counts with a moving average over one solar rotation.

    The unpartitioned windows process only one row per day.
    """
    day_window = Window.orderBy("event_day")
    return (
        _get_ejections_with_event_time(stored)
        .groupBy(F.expr("CAST(event_time AS date) AS busy_day"))
        .agg(
            F.expr("count(*) AS ejections"),
            F.max(finite_or_null("speed")).alias("top_speed"),
        )
        .selectExpr(
            "*", "datediff(lead(busy_day) OVER (ORDER BY busy_day), busy_day) AS span"
        )
        .selectExpr("*", "explode(sequence(0, coalesce(span, 1) - 1)) AS days_on")
        .selectExpr(
            "date_add(busy_day, days_on) AS event_day",
            "IF(days_on = 0, ejections, 0) AS ejections",
            "IF(days_on = 0, top_speed, NULL) AS top_speed",
        )
        .withColumns(
            {
                "mean_27d": F.avg("ejections").over(
                    day_window.rowsBetween(1 - SOLAR_ROTATION_DAYS, 0)
                ),
                "running_total": F.sum("ejections").over(day_window),
            }
        )
    )


def get_fastest_per_month(stored: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` fastest ejections of each month, breaking ties by lowest id."""
    ejections = (
        _get_ejections_with_event_time(stored)
        .filter(is_finite("speed"))
        .withColumn("month", format_month("event_time"))
    )
    return top_n_per_group(
        ejections, "month", [F.desc("speed"), F.asc("id")], count
    ).select("month", "place", EJECTION_KEY, "datetime_event", "speed", "halfAngle")


def compute_quarterly_percentiles(stored: DataFrame) -> DataFrame:
    """Compute the exact p50, p90 and p99 of speed and half-angle per quarter."""
    quarter_sql = (
        "format_string('%04d-Q%d', year(event_time), quarter(event_time)) AS quarter"
    )
    measure_values = (
        _get_ejections_with_event_time(stored)
        .selectExpr(quarter_sql, "speed", "halfAngle")
        .unpivot("quarter", ["speed", "halfAngle"], "measure", "value")
        .filter(is_finite("value"))
    )
    return exact_percentiles(
        measure_values, ["quarter", "measure"], {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def find_earth_directed(stored: DataFrame) -> DataFrame:
    """Find ejections whose cone contains Earth's direction, with arrival times at constant speed.

    The angular offset uses ``atan2`` of its sine and cosine for numerical stability near zero.
    """
    lat = "radians(latitude)"
    lon = "radians(longitude)"
    offset_sql = f"degrees(atan2(hypot(sin({lat}), cos({lat}) * sin({lon})), cos({lat}) * cos({lon})))"
    transit_minutes_sql = f"floor({DISTANCE_TO_EARTH_KM} / speed / 60)"
    return (
        _get_ejections_with_event_time(stored)
        .filter(is_finite(*MEASURES))
        .filter("latitude BETWEEN -90 AND 90 AND speed >= 1")
        .selectExpr(
            EJECTION_KEY,
            "speed",
            "halfAngle",
            f"{offset_sql} AS offset_deg",
            f"{DISTANCE_TO_EARTH_KM} / speed / 3600 AS transit_hours",
            f"event_time + {transit_minutes_sql} * INTERVAL 1 MINUTE AS arrival_at",
        )
        .filter(f"offset_deg <= halfAngle + {EDGE_TOLERANCE_DEGREES}")
    )


def build_direction_grid(stored: DataFrame, fast_above: float) -> DataFrame:
    """Aggregate counts and speeds per latitude/longitude cell, with its share of all ejections."""
    return (
        current_ejections(stored)
        .filter(is_finite("speed"))
        .filter("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
        .groupBy(
            F.expr(
                f"least({_cell('latitude', GRID_DEGREES)}, {90 - GRID_DEGREES}) AS lat_cell"
            ),
            F.expr(f"{_longitude_cell_sql(GRID_DEGREES)} AS lon_cell"),
        )
        .agg(
            F.expr("count(*) AS ejections"),
            F.count_if(exceeds("speed", fast_above)).alias("fast"),
            F.expr("avg(speed) AS mean_speed"),
        )
        .selectExpr("*", "ejections / sum(ejections) OVER () AS share")
    )


def find_storm_episodes(
    stored: DataFrame, min_speed: float, gap_hours: int
) -> DataFrame:
    """Sessionize fast ejections by sector, and return the episodes with at least two ejections."""
    partial_sessions = build_partial_sessions(
        _get_ejections_with_sector(stored, min_speed),
        "sector",
        "event_time",
        "speed",
        gap_hours,
    )
    return (
        merge_partial_sessions(partial_sessions, "sector", gap_hours)
        .filter("members >= 2")
        .selectExpr(
            "sector",
            "started_at",
            "ended_at",
            "members AS ejections",
            "highest AS top_speed",
        )
    )


def find_overtaking_ejections(stored: DataFrame) -> DataFrame:
    """Find ejections that would overtake the previous one in their sector before Earth's orbit.

    The lag window runs over one row per sector and minute, and each leader is replicated to every
    salt value of the next minute with data, so a skewed sector or minute cannot overload one task.
    """
    salted = with_salt(
        _get_ejections_with_sector(stored, min_speed=1), spread_by=EJECTION_KEY
    )
    last_per_minute = salted.groupBy("sector", "event_time").agg(
        F.expr(
            f"max_by(struct({EJECTION_KEY} AS id, speed, event_time AS left_at), id) AS last"
        ),
        F.expr("collect_set(shard) AS shards"),
    )
    leaders = last_per_minute.withColumn(
        "leader", F.lag("last").over(Window.partitionBy("sector").orderBy("event_time"))
    ).selectExpr("sector", "event_time", "leader", "explode(shards) AS shard")
    return (
        salted.join(leaders, ["sector", "event_time", "shard"])
        .filter("speed > leader.speed")
        .withColumn("wait", seconds_between("leader.left_at", "event_time"))
        .selectExpr(
            EJECTION_KEY,
            "leader.id AS leader_id",
            "wait div 60 AS wait_minutes",
            "speed",
            "leader.speed AS leader_speed",
            "try_divide(wait * speed * leader.speed, speed - leader.speed) AS meeting_km",
        )
        .filter(f"meeting_km < {DISTANCE_TO_EARTH_KM}")
    )


def _get_ejections_with_event_time(stored: DataFrame) -> DataFrame:
    return current_ejections(stored).filter("event_time IS NOT NULL")


def _get_ejections_with_sector(stored: DataFrame, min_speed: float) -> DataFrame:
    return (
        _get_ejections_with_event_time(stored)
        .filter(is_finite("speed"))
        .filter(f"speed >= {min_speed} AND longitude BETWEEN -180 AND 180")
        .withColumn("sector", F.expr(_longitude_cell_sql(SECTOR_DEGREES)))
    )


def _cell(angle: str, degrees: int) -> str:
    """Return SQL that rounds the angle down to a multiple of ``degrees``."""
    return f"int(floor({angle}) - pmod(floor({angle}), {degrees}))"


def _longitude_cell_sql(degrees: int) -> str:
    return f"IF(longitude = 180, -180, {_cell('longitude', degrees)})"
