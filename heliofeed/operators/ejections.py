"""Deduplicate ejections. Overlapping windows and reruns store most ejections more than once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliofeed.functions.records import has_ejection_id
from heliofeed.functions.times import event_time
from heliofeed.operators.grouping import top_row_per_key
from heliofeed.session import get_shuffle_partitions

EJECTION_KEY = "associatedCMEID"


def current_ejections(stored_df: DataFrame) -> DataFrame:
    """Return each ejection's most recently loaded row (highest id) with its parsed ``event_time``.

    Each column is aggregated separately, so Spark can prune unused columns and use hash aggregation
    when the remaining ones are numeric. Ids are unique, so all values come from the same row.
    """
    df = stored_df.filter(has_ejection_id()).withColumn(
        "event_time", event_time("datetime_event")
    )
    latest_values = [
        F.expr(f"max_by({name}, id) AS {name}")
        for name in df.columns
        if name != EJECTION_KEY
    ]
    return df.groupBy(EJECTION_KEY).agg(*latest_values)


def get_latest_ejection_rows(stored_df: DataFrame) -> DataFrame:
    """Return each ejection's latest row, with its ``stored_rows`` and ``batches`` counts.

    The set of batches collected per ejection is bounded by the number of table partitions.
    """
    return top_row_per_key(
        stored_df.filter(has_ejection_id()),
        [EJECTION_KEY],
        ["id"],
        F.expr("count(*) AS stored_rows"),
        F.expr("bigint(size(collect_set(process_date))) AS batches"),
    )


def deduplicate_analyses(
    analyses: DataFrame, *columns: str, gather: bool = False
) -> DataFrame:
    """Select ``analysis_id`` and the given columns, dropping duplicates from repeated deliveries.

    With ``gather``, rows are repartitioned by the first of the columns and sorted by all of them,
    so downstream steps on that key need no further shuffle. Split off any hot keys first.
    """
    df = analyses.selectExpr("analysis_id", *columns)
    if not gather:
        return df.distinct()
    # Adding zero normalises -0.0 to 0.0, matching distinct().
    float_cols = [
        (name, dtype) for name, dtype in df.dtypes if dtype in ("float", "double")
    ]
    df = df.withColumns(
        {name: F.expr(f"{name} + {dtype}(0)") for name, dtype in float_cols}
    )
    key, *value_cols = *df.columns[1:], "analysis_id"
    previous_row = F.lag(F.struct(*value_cols)).over(
        Window.partitionBy(key).orderBy(*value_cols)
    )
    partitioned_df = df.repartition(get_shuffle_partitions(df.sparkSession), key)
    flagged_df = partitioned_df.withColumn(
        "is_copy", previous_row.eqNullSafe(F.struct(*value_cols))
    )
    return flagged_df.filter("NOT is_copy").drop("is_copy")
