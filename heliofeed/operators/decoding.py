"""Parse response bodies into typed records, with error reasons for invalid elements.

A fully valid page, the common case, is parsed once, directly into the feed schema. Any other page
falls back to per-element parsing, so that one bad element does not invalidate the rest.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from heliofeed.functions import json_pages
from heliofeed.functions.json_pages import MARKER
from heliofeed.functions.records import (
    ValidationCheck,
    first_failed_check_sql,
    is_valid_sql,
    build_value_checks,
)
from heliofeed.operators.grouping import join_lookup
from heliofeed.schemas import FEED_SCHEMA, FEED_FIELDS, TEXT_FIELDS, to_ddl

BAD_STATUS = "bad_status"
BAD_BODY = "bad_body"
NO_POSITION = -1

STATUS_OK_CONDITION = "status_code <=> 200"


def filter_ok_responses(responses: DataFrame) -> DataFrame:
    """Keep responses with status 200, the only status whose body may be used."""
    return responses.filter(STATUS_OK_CONDITION)


def filter_ok_run_responses(responses: DataFrame) -> DataFrame:
    """Keep responses from runs where every page has status 200. Any other status fails the run."""
    failed_runs = responses.filter(f"NOT ({STATUS_OK_CONDITION})").selectExpr(
        "run_id", "true AS refused"
    )
    flagged_df = join_lookup(
        responses, failed_runs.distinct(), "run_id", "response_id", how="left"
    )
    return flagged_df.filter("refused IS NULL").select(*responses.columns)


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses that were ingested more than once, by ``response_id``."""
    return responses.dropDuplicates(["response_id"])


def decode(responses: DataFrame) -> DataFrame:
    """Decode responses into one row per array element, or one row at position -1 if there are none.

    Rows contain ``response_id``, ``position``, ``run_id`` and the feed fields. Unless a row is a
    valid record or represents an empty array, it also has an error ``reason``, the failing
    ``field_name`` and the offending ``raw_text``.
    """
    page_checks = [
        ValidationCheck(BAD_STATUS, None, f"NOT ({STATUS_OK_CONDITION})"),
        ValidationCheck(BAD_BODY, None, "items IS NULL AND texts IS NULL"),
    ]
    pages = _parse_body(
        responses,
        f"struct<{to_ddl(FEED_SCHEMA)}>",
        allow_nan=False,
        sound=is_valid_sql("item."),
    )
    pages = _cast_elements(
        pages.withColumn("page_fault", F.expr(first_failed_check_sql(page_checks)))
    )
    return (
        pages.selectExpr(
            "response_id",
            "run_id",
            "page_fault",
            "IF(page_fault IS NULL, NULL, body) AS faulty_body",
            "coalesce(items, typed) AS item",
            "coalesce(faults, array()) AS fault",
            "coalesce(texts, array()) AS text",
        )
        .selectExpr(
            "* EXCEPT (item, fault, text)",
            "posexplode_outer(arrays_zip(item, fault, text)) AS (position, element)",
        )
        .selectExpr(
            "response_id",
            f"coalesce(position, {NO_POSITION}) AS position",
            "run_id",
            "element.item.*",
            "coalesce(element.fault.reason, page_fault.reason) AS reason",
            "element.fault.field_name",
            f"""IF(element.fault IS NULL, faulty_body,
                {json_pages.element_json_sql("element.text")}) AS raw_text""",
        )
    )


def filter_valid_records(decoded_df: DataFrame) -> DataFrame:
    """Return the valid typed records from the output of :func:`decode`."""
    return decoded_df.filter(f"reason IS NULL AND position != {NO_POSITION}").select(
        "response_id", "position", "run_id", *FEED_FIELDS
    )


def faults(decoded_df: DataFrame) -> DataFrame:
    """Return the invalid responses and elements from the output of :func:`decode`."""
    return decoded_df.filter("reason IS NOT NULL").select(
        "response_id", "position", "run_id", "reason", "field_name", "raw_text"
    )


def extract_string_field(responses: DataFrame, key: str) -> DataFrame:
    """Return the valid records of status 200 responses that have a JSON string at top-level ``key``.

    Rows contain ``response_id``, ``fetched_at``, ``position``, the feed fields and that ``value``.
    """
    page_sql = json_pages.parse_marked_page_sql("body")
    pages = filter_ok_responses(responses).selectExpr(
        "response_id", "fetched_at", f"{page_sql} AS page"
    )
    pages = pages.selectExpr(
        "* EXCEPT (page)", f"{json_pages.elements_sql('page')} AS texts"
    )
    elements = _cast_elements(pages).selectExpr(
        "response_id",
        "fetched_at",
        "posexplode(arrays_zip(typed, faults, texts)) AS (position, element)",
    )
    marked_value = F.from_json(
        "element.texts", StructType().add(MARKER + key, "string")
    )[MARKER + key]
    return (
        elements.filter("element.faults IS NULL")
        .select(
            "response_id",
            "fetched_at",
            "position",
            "element.typed.*",
            marked_value.alias("value"),
        )
        .filter(F.col("value").startswith(MARKER))
        .withColumn("value", F.expr("substring(value, 2)"))
    )


def explode_element_maps(responses: DataFrame) -> DataFrame:
    """Return one row per JSON object element, with its keys and values in the map ``entries``."""
    map_type = "map<string, string>"
    objects_sql = "filter(texts, text -> startswith(text, '{'))"
    parse_sql = f"from_json({json_pages.strip_markers_sql('text')}, '{map_type}')"
    maps_sql = f"coalesce(items, transform({objects_sql}, text -> {parse_sql}))"
    return (
        _parse_body(responses, map_type, allow_nan=True)
        .selectExpr("response_id", "fetched_at", f"explode({maps_sql}) AS entries")
        .filter("entries IS NOT NULL")
    )


def with_element_count(responses: DataFrame) -> DataFrame:
    """Add ``elements``, the array length of a status 200 body; null for any other response."""
    pages = _parse_body(responses, "struct<unused: string>", allow_nan=True)
    return pages.selectExpr(
        *responses.columns, "coalesce(array_size(items), array_size(texts)) AS elements"
    )


def _parse_body(
    responses: DataFrame, item_type: str, allow_nan: bool, sound: str | None = None
) -> DataFrame:
    """Add ``items`` if the body is an array of ``item_type`` whose items all satisfy the optional
    SQL predicate ``sound``. For any other array, add the elements' marked JSON as ``texts``.
    """
    page_sql = json_pages.parse_page_sql(
        f"IF({STATUS_OK_CONDITION}, body, NULL)", item_type, allow_nan
    )
    marked_page_sql = json_pages.parse_marked_page_sql(
        f"IF({STATUS_OK_CONDITION} AND items IS NULL, body, NULL)"
    )
    elements_sql = json_pages.elements_sql("page")
    items_sql = (
        f"IF(forall({elements_sql}, item -> {sound}), {elements_sql}, NULL)"
        if sound
        else elements_sql
    )
    return (
        responses.selectExpr("*", f"{page_sql} AS page")
        .selectExpr("* EXCEPT (page)", f"{items_sql} AS items")
        .selectExpr("*", f"{marked_page_sql} AS page")
        .selectExpr("* EXCEPT (page)", f"{elements_sql} AS texts")
    )


def _cast_elements(pages: DataFrame) -> DataFrame:
    """Cast each of a page's marked ``texts`` to a ``typed`` record, with its first validation error
    in ``faults``. A value has the wrong type if it is non-null but fails to cast.
    """
    marked_schema = to_ddl({MARKER + name: "string" for name in FEED_SCHEMA})
    parse_sql = f"from_json(IF(startswith(text, '{{'), text, NULL), '{marked_schema}')"
    casts_sql = ", ".join(
        f"{_cast_value_sql(f'marked.{MARKER}{name}', FEED_SCHEMA[name])} AS {name}"
        for name in FEED_SCHEMA
    )
    checks = [
        ValidationCheck("not_object", None, "marked IS NULL"),
        *(
            ValidationCheck(
                "wrong_type",
                name,
                f"marked.{MARKER}{name} IS NOT NULL AND item.{name} IS NULL",
            )
            for name in FEED_SCHEMA
            if name not in TEXT_FIELDS
        ),
        *build_value_checks("item."),
    ]
    return (
        pages.selectExpr("*", f"transform(texts, text -> {parse_sql}) AS objects")
        .selectExpr("*", f"transform(objects, marked -> struct({casts_sql})) AS typed")
        .selectExpr(
            "*",
            f"zip_with(objects, typed, (marked, item) -> {first_failed_check_sql(checks)}) AS faults",
        )
    )


def _cast_value_sql(value: str, data_type: str) -> str:
    """Return SQL that casts a marked value to a feed data type, or to null on a type mismatch."""
    if data_type == "string":
        return json_pages.text_value_sql(value)
    if data_type == "boolean":
        return f"CASE {value} WHEN 'true' THEN true WHEN 'false' THEN false END"
    return f"try_cast({value} AS {data_type})"
