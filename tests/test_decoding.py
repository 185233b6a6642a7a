"""Tests for decoding, using Python's JSON parser as the reference. Corrupt bodies are synthetic."""

import json
import random
import re
from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from heliofeed.operators.decoding import decode, faults, filter_valid_records
from heliofeed.queries.feed import schema_rejects
from heliofeed.reports.runs import summarize_availability, detect_schema_drift
from heliofeed.schemas import FEED_FIELDS, MEASURES, REQUIRED_FIELDS, TEXT_FIELDS
from heliofeed.sources import tables
from tests import rows
from tests.compare import assert_same_rows

VALID_RECORD_JSON = json.dumps(rows.DEFAULT_RECORD)


def extend_record_json(pairs: str) -> str:
    """Append key-value pairs to the valid record's JSON. Duplicate keys override earlier ones."""
    return f"{VALID_RECORD_JSON[:-1]}, {pairs}}}"


JSON_ELEMENTS = [
    VALID_RECORD_JSON,
    json.dumps(VALID_RECORD_JSON),
    *(
        "null",
        "17",
        "NaN",
        "true",
        '"no data"',
        '""',
        '"_"',
        '"a\\"NaN"',
        "[]",
        f"[{VALID_RECORD_JSON}]",
        "{}",
    ),
    *(
        extend_record_json(f'"speed": {value}')
        for value in ("600", "6e2", "NaN", "-0.0", "null", "0.1")
    ),
    *(
        extend_record_json(f'"speed": {value}')
        for value in ('"NaN"', '"600"', '""', "true", "[1]", "{}")
    ),
    *(
        extend_record_json(f'"isMostAccurate": {value}')
        for value in ("false", '"true"', "1", "null")
    ),
    *(
        extend_record_json(f'"type": {value}')
        for value in ("17", "1.5", "false", '{"a":["_b",NaN]}', '"_C"')
    ),
    *(extend_record_json(f'"link": "{"é" * length}"') for length in (256, 257)),
    extend_record_json('"speed": "fast", "speed": 7'),
    extend_record_json('"speed": "fast", "latitude": "north", "type": null'),
    extend_record_json('"Speed": "fast", "review": {"speed": null, "a": 1, "a": 2}'),
    extend_record_json(
        '"time21_5": "2024-01-10T12:05:00Z", "link": "' + "x" * 300 + '"'
    ),
    extend_record_json(
        '"time21_5": "2024-1-9T2:3Z", "note": "{\\"a\\": NaN} \\\\ \\ud83d\\ude00\\n"'
    ),
    extend_record_json('"sp\\u0065ed": NaN, "note": "NaN", "catalog": null'),
    extend_record_json('"deep": ' + "[" * 200 + "]" * 200),
    json.dumps(
        {
            name: value
            for name, value in rows.DEFAULT_RECORD.items()
            if name != "longitude"
        }
    ),
]
RESPONSE_BODIES = [
    *(f"[{element}]" for element in JSON_ELEMENTS),
    *(
        f" [\n{VALID_RECORD_JSON} ,\t{element},{VALID_RECORD_JSON}]\r\n"
        for element in JSON_ELEMENTS
    ),
    *(
        None,
        "",
        " ",
        "null",
        "[]",
        "[ ]",
        "{}",
        VALID_RECORD_JSON,
        '"[]"',
        "<html>",
        "[,]",
        "[1,]",
        "[01]",
    ),
    *(
        f"[{VALID_RECORD_JSON}]{suffix}"
        for suffix in ("x", "]", "[]", ",[]", ",", "}", ', "more": true}')
    ),
    *(
        f"[{VALID_RECORD_JSON}",
        f"[{VALID_RECORD_JSON[:40]}",
        "[{'speed': 1}]",
        '["a\tb"]',
        '["\\x"]',
        '[{"a": tru}]',
        "[nan]",
    ),
]


def parse_json_array(body: str | None) -> list | None:
    try:
        value = json.loads(body or "")
    except ValueError:
        return None
    return value if isinstance(value, list) else None


def to_compact_json(value: object) -> str:
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def typed(element: dict, name: str):
    value = element.get(name)
    if value is not None and name in MEASURES:
        return float(np.float32(value))
    if value is not None and name in TEXT_FIELDS and not isinstance(value, str):
        return to_compact_json(value)
    return value


def fault(element: object) -> tuple[str, str | None] | None:
    if not isinstance(element, dict):
        return "not_object", None
    types_by_field = {
        "isMostAccurate": (bool,),
        **dict.fromkeys(MEASURES, (int, float)),
    }
    for name, allowed_types in types_by_field.items():
        if element.get(name) is not None and type(element[name]) not in allowed_types:
            return "wrong_type", name
    for name in REQUIRED_FIELDS:
        if element.get(name) is None:
            return "missing_required", name
    try:
        timestamp_str = typed(element, "time21_5")
        datetime.strptime(
            re.fullmatch(r"\d{4}-[-\d]+T[\d:]+Z", timestamp_str, re.ASCII)[0],
            "%Y-%m-%dT%H:%MZ",
        )
    except (TypeError, ValueError):
        return "bad_time", "time21_5"
    oversized_fields = [
        name
        for name in TEXT_FIELDS
        if name != "note" and len(typed(element, name) or "") > 256
    ]
    return ("too_long", oversized_fields[0]) if oversized_fields else None


def decode_pages_in_python(
    bodies_by_id: dict[int, str | None],
) -> tuple[list[tuple], list[tuple]]:
    """Decode the bodies of successful responses into valid records and rejects."""
    valid_records, rejects = [], []
    for response_id, body in bodies_by_id.items():
        if (elements := parse_json_array(body)) is None:
            rejects.append((response_id, -1, "bad_body", None, body))
            continue
        for position, element in enumerate(elements):
            if error := fault(element):
                rejects.append(
                    (response_id, position, *error, to_compact_json(element))
                )
            else:
                valid_records.append(
                    (
                        response_id,
                        position,
                        *(typed(element, name) for name in FEED_FIELDS),
                    )
                )
    return valid_records, rejects


def reported(rejects_df) -> list[tuple]:
    return [
        (r.response_id, r.position, r.reason, r.field_name)
        + (r.raw_text if r.position < 0 else to_compact_json(json.loads(r.raw_text)),)
        for r in rejects_df.collect()
    ]


def generate_mutated_bodies(count: int) -> list[str]:
    """Generate well-formed bodies, then randomly delete, replace or insert one character in each."""
    rng = random.Random(5)
    bodies = []
    for _ in range(count):
        body = f"[{VALID_RECORD_JSON},{rng.choice(JSON_ELEMENTS[:12])}]"
        offset = rng.randrange(len(body))
        bodies.append(
            body[:offset]
            + rng.choice(["", *'"[]{},:\\ _1'])
            + body[offset + rng.randrange(2) :]
        )
    return bodies


def make_responses_df(spark, bodies: list):
    return rows.responses(
        spark, *(rows.response(n, 1, body) for n, body in enumerate(bodies))
    )


@pytest.mark.parametrize(
    "bodies",
    [RESPONSE_BODIES, generate_mutated_bodies(3000)],
    ids=["chosen", "mutated"],
)
def test_records_and_rejects_match_python_json_parser(spark, bodies):
    decoded_df = decode(make_responses_df(spark, bodies))
    expected_records, expected_rejects = decode_pages_in_python(dict(enumerate(bodies)))
    assert_same_rows(
        filter_valid_records(decoded_df).drop("run_id").collect(), expected_records
    )
    assert_same_rows(reported(faults(decoded_df)), expected_rejects)


def test_negative_zero_is_preserved(spark):
    record_json = extend_record_json('"latitude": -0.0')
    valid_df = filter_valid_records(
        decode(make_responses_df(spark, [f"[{record_json}]", f"[{record_json}, 17]"]))
    )
    assert [str(row.latitude) for row in valid_df.collect()] == ["-0.0", "-0.0"]


def test_non_200_status_is_rejected_regardless_of_body(spark):
    responses = [
        rows.response(n, 1, [rows.DEFAULT_RECORD], status_code=status)
        for n, status in enumerate([206, None])
    ]
    decoded_df = decode(rows.responses(spark, *responses))
    assert filter_valid_records(decoded_df).isEmpty()
    assert (
        rows.values(faults(decoded_df), "position", "reason")
        == [(-1, "bad_status")] * 2
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_quarantine_contains_each_reject_once(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    successful_responses = (
        tables.responses(spark, data_dir).filter("status_code = 200").collect()
    )
    _, expected_rejects = decode_pages_in_python(
        {row.response_id: row.body for row in successful_responses}
    )
    assert expected_rejects
    assert_same_rows(reported(schema_rejects(spark, data_dir)), expected_rejects)


def test_schema_drift_counts_duplicate_key_once_using_last_value(spark):
    objects = [
        e
        for body in RESPONSE_BODIES
        for e in parse_json_array(body) or []
        if isinstance(e, dict)
    ]
    key_counts = Counter(key for element in objects for key in element)
    null_counts = Counter(
        key for element in objects for key in element if element[key] is None
    )
    expected = [
        ("2024-01", key, key in FEED_FIELDS, n, null_counts[key], len(objects) - n)
        for key, n in key_counts.items()
    ]
    assert_same_rows(
        detect_schema_drift(make_responses_df(spark, RESPONSE_BODIES)).collect(),
        expected,
    )


def test_availability_counts_elements_of_any_type(spark):
    arrays = [parse_json_array(body) for body in RESPONSE_BODIES]
    report_df = summarize_availability(make_responses_df(spark, RESPONSE_BODIES))
    assert rows.values(report_df, "outcome", "responses", "elements") == [
        ("bad_body", arrays.count(None), 0),
        ("empty", arrays.count([]), 0),
        ("records", sum(map(bool, arrays)), sum(len(array or []) for array in arrays)),
    ]
