"""Spark session helpers and the shared directory for checkpoints and intermediate results."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heliofeed.schemas import Schema, to_ddl

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_SESSION_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column operation dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession for the CLI. Every job can also run in a caller-provided session."""
    options = {**_SESSION_CONF, **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
    if spark.conf.get(LISTING_PARALLELISM_KEY, None) is None:
        # By default Spark lists each batch directory in a separate task, and the scheduling
        # overhead far exceeds the listing time.
        spark.conf.set(LISTING_PARALLELISM_KEY, get_shuffle_partitions(spark))
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave the setting out; it gets a temporary folder
    that goes away with the process.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not _is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="heliofeed-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique, unused path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/heliofeed-{uuid.uuid4().hex}"


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory.

    Downstream steps see the same rows in the same partitions, even after executor loss.
    """
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Persist the DataFrame for reuse within the block and unpersist it on exit."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from driver-side parameters or results.

    Using Arrow produces a relation of known size that can be read without a Python worker.
    """
    spark_schema = StructType.fromDDL(to_ddl(schema))
    records = [dict(zip(schema, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a full-size shuffle that AQE will not coalesce.

    Uses the session setting. If it is unset in local mode, uses the core count instead of Spark's
    default of 200.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None and _is_local_mode(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply settings for the duration of the block, skipping any already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def disable_partition_coalescing(spark: SparkSession) -> AbstractContextManager[None]:
    """Disable AQE shuffle partition coalescing within the block, unless explicitly configured.

    AQE coalesces by compressed size, which gives a task too many rows if they all share a key.
    """
    return session_defaults(spark, {COALESCE_PARTITIONS_KEY: "false"})


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
