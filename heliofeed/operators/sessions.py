"""Gap-based sessionization: group consecutive rows that are at most a given gap apart.

Time is divided into buckets (``slot``) as wide as the gap. Rows in one bucket always belong to the
same session, so they are pre-aggregated into a *partial session*, and only partial sessions are
sorted. A key has at most one partial session per bucket, regardless of its row count. Partial
sessions can also be maintained by a streaming query, even when rows arrive out of order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def build_partial_sessions(
    df: DataFrame, key: str, time_col: str, value_col: str, gap_hours: int
) -> DataFrame:
    """Aggregate the start and end time, row count and min/max value per key and ``slot``."""
    seconds_sql = f"CAST({time_col} - TIMESTAMP_NTZ '0001-01-01' AS bigint)"
    return df.groupBy(key, F.expr(f"{seconds_sql} div {gap_hours * 3600} AS slot")).agg(
        F.expr(f"min({time_col}) AS started_at"),
        F.expr(f"max({time_col}) AS ended_at"),
        F.expr("count(*) AS members"),
        F.expr(f"min({value_col}) AS lowest"),
        F.expr(f"max({value_col}) AS highest"),
    )


def merge_partial_sessions(
    partial_sessions: DataFrame, key: str, gap_hours: int
) -> DataFrame:
    """Merge partial sessions into sessions. A gap of exactly ``gap_hours`` continues a session."""
    key_window = Window.partitionBy(key).orderBy("slot")
    is_new_session = F.expr(f"started_at > previous_end + INTERVAL {gap_hours} HOURS")
    return (
        partial_sessions.withColumn("previous_end", F.lag("ended_at").over(key_window))
        .withColumn("session", F.count_if(is_new_session).over(key_window))
        .groupBy(key, "session")
        .agg(
            F.expr("min(started_at) AS started_at"),
            F.expr("max(ended_at) AS ended_at"),
            F.expr("sum(members) AS members"),
            F.expr("min(lowest) AS lowest"),
            F.expr("max(highest) AS highest"),
        )
        .drop("session")
    )
