"""The landing zone: raw, unmodified feed responses stored as JSON Lines."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from heliofeed.schemas import RESPONSES_SCHEMA, to_cast_exprs, to_ddl
from heliofeed.sources.tables import MAX_BYTES_PER_TRIGGER

_JSON_OPTIONS = {
    # Fail on corrupt records: skipping one would make its run appear to succeed with fewer rows.
    "mode": "FAILFAST",
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "maxStringLen": 2**31 - 1,
    "recursiveFileLookup": True,
}


def write_to_landing(responses: DataFrame, landing_dir: str) -> None:
    """Atomically add responses to the landing directory.

    Each write creates a new partition. Dynamic partition overwrite commits it with a single rename
    and leaves other partitions untouched, whereas an append would expose files one at a time.
    """
    (
        responses.selectExpr(
            *to_cast_exprs(RESPONSES_SCHEMA), f"'{uuid.uuid4().hex}' AS landing"
        )
        .write.partitionBy("landing")
        .options(**_JSON_OPTIONS, partitionOverwriteMode="dynamic")
        .json(landing_dir, mode="overwrite")
    )


def read_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read all responses in the landing directory."""
    return (
        spark.read.schema(to_ddl(RESPONSES_SCHEMA))
        .options(**_JSON_OPTIONS)
        .json(landing_dir)
    )


def read_landing_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream responses from files as they arrive in the landing directory."""
    return (
        spark.readStream.schema(to_ddl(RESPONSES_SCHEMA))
        .options(**_JSON_OPTIONS, maxBytesPerTrigger=MAX_BYTES_PER_TRIGGER)
        .json(landing_dir)
    )
