"""Helpers for running a streaming query until it has processed all available input.

No job sets a watermark. Analyses can arrive months late and duplicates at any time, and neither may
affect the results, so state is retained indefinitely. It is stored in RocksDB, off the JVM heap.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliofeed.session import (
    SHUFFLE_PARTITIONS_KEY,
    session_defaults,
    get_shuffle_partitions,
)
from heliofeed.warehouse.catalog import Warehouse

_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The state row count is only used in progress reports and costs a lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row to arrive for each ``key``. Rows that share a key must be identical.

    Unlike an aggregation, streaming deduplication shuffles every row, so a hot key would send all
    its duplicates to one task. To limit this skew, duplicates within an Arrow batch are dropped
    before the shuffle. Only the key column leaves the JVM for that step.
    """

    @F.arrow_udf("boolean")
    def is_first(keys: pa.Array) -> pa.Array:
        return pa.array(
            pc.index_in(keys, value_set=keys).to_numpy() == np.arange(len(keys))
        )

    return stream.filter(is_first.asNondeterministic()(key)).dropDuplicates([key])


def run_micro_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call ``write_batch`` with each micro-batch and its ID, resuming from checkpoint ``name``.

    After an interruption the last micro-batch may be replayed with the same ID. The checkpoint is
    stored alongside the tables because their writes are keyed by its batch IDs.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", warehouse.path(f"progress/{name}"))
        .trigger(availableNow=True)
    )
    spark = stream.sparkSession
    with session_defaults(
        spark,
        {
            **_STATE_STORE_CONF,
            SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partitions(spark)),
        },
    ):
        query = writer.start()
    query.awaitTermination()
