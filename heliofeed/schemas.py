"""Schemas for the feed, the job's input tables and the warehouse table.

A schema maps column names to Spark SQL types, in column order.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]

# The fields of one analysis as the feed delivers it, in feed order.
FEED_SCHEMA: Schema = {
    "time21_5": "string",
    "type": "string",
    "catalog": "string",
    "note": "string",
    "link": "string",
    "isMostAccurate": "boolean",
    "associatedCMEID": "string",
    "latitude": "float",
    "longitude": "float",
    "halfAngle": "float",
    "speed": "float",
}
FEED_FIELDS = tuple(FEED_SCHEMA)
MEASURES = tuple(name for name, dtype in FEED_SCHEMA.items() if dtype == "float")
TEXT_FIELDS = tuple(name for name, dtype in FEED_SCHEMA.items() if dtype == "string")
OPTIONAL_FIELDS = ("catalog", "note", "link", "associatedCMEID")
REQUIRED_FIELDS = tuple(name for name in FEED_SCHEMA if name not in OPTIONAL_FIELDS)
SPEED_CLASSES = ("S", "C", "O", "R", "ER")

# Feed fields that the warehouse stores under another name.
COLUMN_RENAMES = {
    "time21_5": "datetime_event",
    "type": "type_event",
    "catalog": "catalog_event",
}

# The warehouse's length limit for all text columns, and the length notes are truncated to.
MAX_TEXT_LENGTH = 256
MAX_NOTE_LENGTH = 255

# The warehouse table. Rows that share a process_date form one batch.
STORED_SCHEMA: Schema = {
    "id": "bigint",
    "datetime_event": "string",
    "type_event": "string",
    "catalog_event": "string",
    "date_event": "string",
    "time_event": "string",
    "note": "string",
    "link": "string",
    "isMostAccurate": "boolean",
    "associatedCMEID": "string",
    "latitude": "double",
    "longitude": "double",
    "halfAngle": "double",
    "speed": "double",
    "process_date": "string",
}

# The feed's source archive. Rows with the same analysis_id are exact duplicates.
ANALYSES_SCHEMA: Schema = {
    "analysis_id": "bigint",
    "uploaded_at": "timestamp_ntz",
    **FEED_SCHEMA,
}

# One row per run of the load job. A null requested_date defaults to the date of triggered_at.
RUN_REQUESTS_SCHEMA: Schema = {
    "run_id": "bigint",
    "triggered_at": "timestamp_ntz",
    "trigger_kind": "string",
    "requested_date": "string",
}

# One row per response page from the feed. Rows with the same response_id are exact duplicates.
RESPONSES_SCHEMA: Schema = {
    "response_id": "bigint",
    "run_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "status_code": "int",
    "body": "string",
}

# Alert rules, with thresholds stored as the raw text that operators entered.
ALERT_RULES_SCHEMA: Schema = {
    "rule_name": "string",
    "field_name": "string",
    "limit_text": "string",
    "label": "string",
    "subject": "string",
}

# User activity events, a second feed that is loaded through the same stages.
EVENTS_SCHEMA: Schema = {
    "event_id": "bigint",
    "ts": "timestamp_ntz",
    "user_id": "bigint",
    "event_type": "string",
    "value": "double",
    "props": "string",
}


def to_ddl(schema: Schema) -> str:
    """Return the schema as a DDL string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def to_cast_exprs(schema: Schema) -> list[str]:
    """Return ``selectExpr`` expressions that order and cast columns to match the schema."""
    return [f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in schema.items()]


def drop_fields(schema: Schema, *names: str) -> Schema:
    """Return a copy of the schema without the named columns."""
    return {name: dtype for name, dtype in schema.items() if name not in names}
