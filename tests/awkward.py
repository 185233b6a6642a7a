"""Synthetic input tables that satisfy the data contracts but are full of edge cases.

Values are sampled from short lists to produce key collisions, ties and exact boundary values.
"""

import json
import random
from datetime import datetime, timedelta

from tests.rows import make_request, response

NAN, INF = float("nan"), float("inf")

VALID_TIMESTAMPS = [
    *(
        "2024-01-07T00:00Z",
        "2024-01-14T23:59Z",
        "2024-01-06T23:59Z",
        "2024-01-15T00:00Z",
    ),
    *("2024-01-09T02:03Z", "2024-1-9T2:3Z", "2024-01-9T02:3Z", "2024-01-10T02:03Z"),
    *(
        "2024-01-11T02:04Z",
        "2024-02-29T12:00Z",
        "2023-12-31T23:59Z",
        "2024-03-10T02:30Z",
    ),
    *(
        "2024-11-03T01:30Z",
        "2023-07-09T00:00Z",
        "2026-07-05T23:59Z",
        "1999-12-31T00:00Z",
    ),
]
INVALID_TIMESTAMPS = [
    *(
        "2024-02-30T00:00Z",
        "2024-01-10T24:00Z",
        "2024-01-10T12:60Z",
        "2024-01-10T12:05:00Z",
    ),
    *(
        " 2024-01-10T12:05Z",
        "2024-01-10T12:05Z\n",
        "2024-01-10t12:05z",
        "２０２４-01-10T12:05Z",
    ),
    *("24-01-10T12:05Z", "0000-01-10T12:05Z", "2024-01-10", "pending", ""),
]
EJECTION_IDS = [f"EJ-20240110-{number:08}" for number in range(40)] + [
    "ej-1",
    "Ä",
    "😀",
    "ｚ",
]
DATES = [
    "2024-01-14",
    "2024-01-21",
    "2024-1-14",
    "2024-03-10",
    "2024-01-10",
    "2023-07-16",
]
INVALID_DATES = [
    "",
    "2024-02-30",
    "today",
    "2024-01-14 ",
    "_x",
    "__HIVE_DEFAULT_PARTITION__",
    "a/b=%",
]


def generate_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "ejection_analyses": _add_duplicates(
            rng, [_random_analysis(rng, n) for n in range(900)]
        ),
        "stored_ejections": [
            _random_stored_row(rng, n) for n in rng.sample(range(1, 5000), 400)
        ],
        "run_requests": [_random_request(rng, run_id) for run_id in range(1, 41)],
        "feed_responses": _add_duplicates(
            rng, [_random_response(rng, n) for n in range(90)]
        ),
        "alert_rules": _make_rules(),
        "events": _add_duplicates(rng, [_random_event(rng, n) for n in range(300)]),
    }


def _choose_with_edge_cases(
    rng: random.Random, common_values: list, edge_cases: list, odd_share: float = 0.06
):
    return rng.choice(edge_cases if rng.random() < odd_share else common_values)


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _random_timestamp(rng: random.Random) -> datetime:
    day = rng.choice(
        [(2024, 1, 7), (2024, 1, 14), (2024, 1, 16), (2024, 3, 10), (2026, 1, 1)]
    )
    hours = rng.choice([0, 0, 2.5, 6, 12, 18, 24, 168])
    return datetime(*day) + timedelta(
        hours=hours, microseconds=rng.choice([0, 0, 0, 1, -1])
    )


def _random_record(rng: random.Random, odd_share: float = 0.06) -> dict:
    def choose(common_values: list, edge_cases: list):
        return _choose_with_edge_cases(rng, common_values, edge_cases, odd_share)

    note_with_ids = f"x{rng.choice(EJECTION_IDS)}9 and EJ-20240110-99999999"
    notes = [
        "ok",
        "",
        " ",
        "é" * 300,
        "a" * 254 + "😀😀",
        "😀" * 70,
        'a "b"\n\\ _c',
        "NaN",
        "{}",
    ]
    return {
        "time21_5": choose(VALID_TIMESTAMPS, [*INVALID_TIMESTAMPS, None]),
        "type": choose(["S", "C", "O", "R", "ER", "", "c "], [None, "x" * 257]),
        "catalog": _choose_with_edge_cases(
            rng, ["MAIN_DESK", "QUICK_LOOK", "main_desk", "", "Ü"], [None]
        ),
        "note": _choose_with_edge_cases(
            rng, notes, [None, note_with_ids, "b" * 3000 + note_with_ids]
        ),
        "link": choose(["https://example.org/e", "é" * 256], [None, "l" * 257]),
        "isMostAccurate": choose([True, True, True, False], [None]),
        "associatedCMEID": _choose_with_edge_cases(
            rng, EJECTION_IDS[:1] * 20 + EJECTION_IDS, [None, ""]
        ),
        "latitude": choose(
            [0.0, -0.0, -0.5, 10.0, 45.5, 90.0, -90.0, 999.0], [None, NAN]
        ),
        "longitude": choose(
            [0.0, -0.5, 29.9, 30.0, 180.0, -180.0, -179.0, 181.0], [None, NAN]
        ),
        "halfAngle": choose(
            [29.5, 30.0, 30.1, 50.0, 50.5, 90.0], [None, NAN, 0.0, -INF]
        ),
        "speed": choose(
            [499.5, 500.0, 700.1, 1000.0, 1500.0, 1500.5, 3e4], [None, NAN, -999.0, 0.0]
        ),
    }


def _random_analysis(rng: random.Random, analysis_id: int) -> dict:
    return {
        "analysis_id": analysis_id - 5,
        "uploaded_at": _random_timestamp(rng),
        **_random_record(rng),
    }


def _random_stored_row(rng: random.Random, row_id: int) -> dict:
    fields = _random_record(rng, odd_share=0)
    sundays = [str(datetime(2024, 1, 28).date() + timedelta(weeks=n)) for n in range(5)]
    return {
        **fields,
        "id": row_id,
        "datetime_event": _choose_with_edge_cases(
            rng, VALID_TIMESTAMPS, INVALID_TIMESTAMPS
        ),
        "type_event": fields["type"],
        "catalog_event": fields["catalog"],
        "date_event": rng.choice(["2024-01-09", "2024-01-10", "", None]),
        "time_event": rng.choice(["02:03:00", "02:03:00", "2:3", None]),
        "associatedCMEID": _choose_with_edge_cases(
            rng, [f"EV-{n}" for n in range(150)] + ["EV-0"] * 70, [None, ""]
        ),
        "latitude": _choose_with_edge_cases(rng, [fields["latitude"]], [NAN]),
        "halfAngle": _choose_with_edge_cases(
            rng, [29.5, 30.100000381469727, 50.0, 50.5, 90.0], [NAN, INF]
        ),
        "speed": _choose_with_edge_cases(
            rng, [500.0, 1000.0, 1200.0, 1500.0, 1500.5, 3e4], [NAN, INF, 0.5, -9.0]
        ),
        "process_date": _choose_with_edge_cases(
            rng, DATES + sundays, [*INVALID_DATES, None], 0.15
        ),
    }


def _random_request(rng: random.Random, run_id: int) -> dict:
    requested_date = _choose_with_edge_cases(
        rng, [*DATES, None, None], INVALID_DATES, 0.1
    )
    return make_request(run_id, requested_date, triggered_at=_random_timestamp(rng))


def _random_response(rng: random.Random, response_id: int) -> dict:
    def random_element():
        fields = {
            **_random_record(rng, odd_share=0.003),
            **rng.choice([{}, {"Speed": None}, {"x": [1]}]),
        }
        malformed_elements = [
            None,
            17,
            "{}",
            [],
            {},
            {**fields, "speed": "NaN"},
            {**fields, "isMostAccurate": 1},
        ]
        return _choose_with_edge_cases(
            rng, [fields, {**fields, "latitude": NAN}, fields], malformed_elements, 0.01
        )

    elements = [random_element() for _ in range(rng.choice([0, 1, 5, 12]))]
    payload = json.dumps(
        elements, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    body = _choose_with_edge_cases(
        rng, [payload], [None, "", payload[:-1], payload + "x", "{}", "<html>", "null"]
    )
    status = _choose_with_edge_cases(rng, [200], [None, 204, 206, 500], 0.05)
    return response(
        response_id,
        rng.randrange(4, 44),
        body,
        status_code=status,
        fetched_at=_random_timestamp(rng),
    )


def _make_rules() -> list[dict]:
    limits = [
        "1500",
        " +500 ",
        "30.1",
        "-0.5",
        "1e3",
        "1.",
        ".5",
        "\t5",
        "5\n",
        "",
        None,
        "9" * 50,
    ]
    fields = ["speed", "speed", "halfAngle", "latitude", "speed", "speed"] * 2
    return [
        {
            "rule_name": f"rule{n}",
            "field_name": field,
            "limit_text": limit,
            "label": label,
        }
        for n, (field, limit, label) in enumerate(
            zip(fields, limits, ["100% max", None] * 6)
        )
    ] + [
        {"rule_name": "case", "field_name": "Speed", "limit_text": "1", "subject": "S"},
        {
            "rule_name": "nameless",
            "field_name": None,
            "limit_text": "1",
            "subject": "S",
        },
        {
            "rule_name": "west",
            "field_name": "longitude",
            "limit_text": "-180",
            "subject": "S",
        },
    ]


def _random_event(rng: random.Random, event_id: int) -> dict:
    return {
        "event_id": event_id,
        "ts": _choose_with_edge_cases(
            rng,
            [_random_timestamp(rng) + timedelta(seconds=rng.choice([0, 59]))],
            [None],
        ),
        "user_id": _choose_with_edge_cases(rng, [1, 1, 2], [None]),
        "event_type": _choose_with_edge_cases(rng, ["view", ""], [None]),
        "value": _choose_with_edge_cases(rng, [1.5, 150.0, 150.000001], [None, NAN]),
        "props": _choose_with_edge_cases(rng, ["{}", "", "é" * 300], [None]),
    }
