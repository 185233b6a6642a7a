"""Helpers for adding columns to document DataFrames with SQL expressions or Arrow UDFs."""

import gc
import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from heliofeed.operators.grouping import fits_broadcast
from heliofeed.session import new_scratch_dir

SLICE_BYTES = 1 << 20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def private_name(stem: str) -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"{stem}_{uuid.uuid4().hex[:12]}"


def unpack_struct(
    rows: DataFrame, struct_col: Column, names: Sequence[str]
) -> DataFrame:
    """Add the fields of a struct as columns ``names``, replacing existing columns of those names.

    The struct is unpacked by a generator, so it is evaluated once however often its fields are used.
    """
    temp_to_final = {private_name(name): name for name in names}
    unpacked_df = rows.select("*", F.inline(F.array(struct_col)).alias(*temp_to_final))
    return unpacked_df.drop(*names).withColumnsRenamed(temp_to_final)


def with_computed_columns(
    rows: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to the bytes of one column.

    ``compute`` receives slices of about ``slice_bytes``, with nulls replaced by empty values, and
    returns one array per new column. Only ``input_col`` is sent to Python, and there is no shuffle.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            results = [
                compute(batch[chunk]) for chunk in slice_by_bytes(batch, slice_bytes)
            ]
            columns = [
                pa.concat_arrays(
                    [pa.array(result[i], field.type) for result in results]
                )
                for i, field in enumerate(fields)
            ]
            yield pa.StructArray.from_arrays(columns, fields=fields)
        release_memory()

    return unpack_struct(
        rows,
        F.arrow_udf(compute_batches, return_type)(to_utf8_bytes(input_col)),
        return_type.names,
    )


def to_utf8_bytes(column: Column) -> Column:
    """Cast text to UTF-8 bytes, replacing null with empty. Invalid UTF-8 passes through unchanged."""
    return F.coalesce(column.cast("binary"), F.lit(b""))


def slice_by_bytes(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of at most ``limit`` bytes. A larger value gets its own slice."""
    return slice_by_weight(pc.binary_length(values).to_numpy() + np.int64(64), limit)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total weight at most ``limit``. A heavier element gets its own."""
    cumulative = np.cumsum(weights)
    start = 0
    while start < len(cumulative):
        stop = int(
            np.searchsorted(
                cumulative, cumulative[start] - weights[start] + limit, side="right"
            )
        )
        yield slice(start, max(stop, start + 1))
        start = max(stop, start + 1)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start .. start + length - 1`` into one array."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def store(rows: DataFrame) -> DataFrame:
    """Materialise the rows as Parquet in the shared scratch directory and read them back.

    Unlike a checkpoint, this allows column pruning downstream and gives Spark size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_dir(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def release_unused(spark: SparkSession) -> None:
    """Trigger garbage collection so Spark can clean up unreferenced shuffles and checkpoints.

    Spark only detects them after a GC, which may not run for half an hour on an idle driver.
    """
    gc.collect()
    spark._jvm.java.lang.System.gc()


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy in this process to the operating system.

    Python workers are reused across tasks, and each allocator would otherwise retain its peak usage.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batches at about two slices, unless a size is already configured.

    Several copies of a batch are held outside the executor's heap, and the default limit is 64 MB.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, 2 * SLICE_BYTES)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialised DataFrame if its measured row count and size are small.

    Larger inputs use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return F.broadcast(df) if fits_broadcast(df) else df


def transform_isolated(
    rows: DataFrame,
    exposed_columns: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a transform that may modify ``exposed_columns``, and return only the columns of ``rows``.

    The other columns are temporarily renamed, so columns added by the transform cannot overwrite them.
    """
    aliases = [
        name if name in exposed_columns else private_name("passing")
        for name in rows.columns
    ]
    return transform(rows.toDF(*aliases)).select(*aliases).toDF(*rows.columns)
