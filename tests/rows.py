"""Builders for small test tables. All records, addresses and notes in the tests are synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from heliofeed.schemas import (
    ANALYSES_SCHEMA,
    RESPONSES_SCHEMA,
    RUN_REQUESTS_SCHEMA,
    STORED_SCHEMA,
    Schema,
)
from heliofeed.sources.tables import TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}

DEFAULT_RECORD = {
    "time21_5": "2024-01-10T12:05Z",
    "type": "C",
    "catalog": "CAT_A",
    "note": "ok",
    "link": "https://example.org/e/1",
    "isMostAccurate": True,
    "associatedCMEID": "EV-1",
    "latitude": 10.0,
    "longitude": -20.0,
    "halfAngle": 40.0,
    "speed": 600.0,
}


def record(**overrides) -> dict:
    """Build a feed record whose defaults are valid, complete and meet the selection criteria."""
    return {**DEFAULT_RECORD, **overrides}


def make_analysis(analysis_id: int, **overrides) -> dict:
    return {
        "analysis_id": analysis_id,
        "uploaded_at": datetime(2024, 1, 11),
        **record(**overrides),
    }


def make_stored_row(row_id: int, process_date: str | None, **overrides) -> dict:
    shared_fields = {
        name: value for name, value in DEFAULT_RECORD.items() if name in STORED_SCHEMA
    }
    renamed_fields = {
        "datetime_event": DEFAULT_RECORD["time21_5"],
        "type_event": "C",
        "catalog_event": "CAT_A",
    }
    derived_fields = {"date_event": "2024-01-10", "time_event": "12:05:00"}
    return {
        "id": row_id,
        "process_date": process_date,
        **shared_fields,
        **renamed_fields,
        **derived_fields,
        **overrides,
    }


def make_request(
    run_id: int, requested_date: str | None = "2024-01-14", **overrides
) -> dict:
    defaults = {"triggered_at": datetime(2024, 1, 21), "trigger_kind": "manual"}
    return {"run_id": run_id, "requested_date": requested_date, **defaults, **overrides}


def response(
    response_id: int, run_id: int, body: list | str | None, **overrides
) -> dict:
    """Build an HTTP 200 response. A list body is serialized to JSON; a string is used as is."""
    body_text = json.dumps(body) if isinstance(body, list) else body
    defaults = {"fetched_at": datetime(2024, 1, 21, 0, 5), "status_code": 200}
    return {
        "response_id": response_id,
        "run_id": run_id,
        "body": body_text,
        **defaults,
        **overrides,
    }


def make_arrow_table(schema: Schema, rows: Iterable[dict]) -> pa.Table:
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in schema.items()]
    )
    return pa.Table.from_pylist(list(rows), arrow_schema)


def make_df(spark: SparkSession, schema: Schema, rows: Iterable[dict]) -> DataFrame:
    ddl = ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
    return spark.createDataFrame(make_arrow_table(schema, rows), ddl)


def analyses(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, ANALYSES_SCHEMA, rows)


def make_stored_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, STORED_SCHEMA, rows)


def make_requests_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, RUN_REQUESTS_SCHEMA, rows)


def responses(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, RESPONSES_SCHEMA, rows)


def append_input_file(data_dir: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Append the rows to an input table as a new Parquet file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_path = table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    pq.write_table(make_arrow_table(TABLE_SCHEMAS[table_name], rows), file_path)


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables, leaving unspecified ones empty."""
    for table_name in TABLE_SCHEMAS:
        append_input_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def values(rows: DataFrame, *columns: str) -> list:
    """Collect the columns as tuples, or as scalars for a single column, sorted with nulls last."""
    collected = [
        tuple(row) if len(columns) != 1 else row[0]
        for row in rows.select(*columns).collect()
    ]
    return sorted(
        collected,
        key=lambda row: [
            (v is None, v) for v in (row if type(row) is tuple else [row])
        ],
    )
