"""Sequential ID generation without shuffling all rows into a single partition."""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliofeed.session import pin

# monotonically_increasing_id stores the row's position within its partition in the lower 33 bits.
POSITION_BITS = 33
_POSITION_MASK = (1 << POSITION_BITS) - 1


def range_partition_and_sort(df: DataFrame, *sort_cols: str | Column) -> DataFrame:
    """Range-partition the rows into roughly equal partitions and sort within each one."""
    return df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)


def build_sequential_ids(partition_sizes: Mapping[int, int], after: int) -> Column:
    """Build an ID column of ``after + 1``, ``after + 2``, ... from the given partition sizes.

    Each ID is offset by the row's position in its partition plus the sizes of all preceding
    partitions, so IDs are unique. The DataFrame must be materialized with ``pin``, which fixes row
    positions so that a retried task produces the same IDs.
    """
    preceding_sizes = (
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))
    )
    offsets_sql = ", ".join(
        f"{offset}L" for offset in accumulate(preceding_sizes, initial=after + 1)
    )
    position_sql = f"(monotonically_increasing_id() & {_POSITION_MASK})"
    return F.expr(f"array({offsets_sql})[spark_partition_id()] + {position_sql}")


def with_sequential_ids(df: DataFrame, id_col: str, after: int = 0) -> DataFrame:
    """Materialize the DataFrame and add sequential IDs as ``id_col``, in partition order."""
    materialized_df = pin(df)
    partition_sizes = dict(
        materialized_df.groupBy(F.spark_partition_id()).count().collect()
    )
    return materialized_df.withColumn(
        id_col, build_sequential_ids(partition_sizes, after)
    )


def highest_id(df: DataFrame) -> int:
    """Return the maximum ``id``, or 0 if the DataFrame is empty."""
    return df.selectExpr("coalesce(max(id), 0)").collect()[0][0]
