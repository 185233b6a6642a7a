"""Edge-case tests for the column functions, using plain Python as the reference."""

import random
from datetime import date, datetime

import pytest

from heliofeed.functions import records, times
from heliofeed.functions.text import truncate_text, sql_text
from heliofeed.settings import AlertRule, Selection
from tests.awkward import INVALID_TIMESTAMPS, VALID_TIMESTAMPS
from tests.rows import make_df


def evaluate_columns(spark, data_type: str, inputs: list, *columns) -> list:
    """Evaluate the column expressions with each input as column ``x``, preserving input order."""
    df = make_df(
        spark,
        {"at": "int", "x": data_type},
        [{"at": index, "x": x} for index, x in enumerate(inputs)],
    )
    results = sorted(df.select("at", *columns).collect(), key=lambda row: row[0])
    return [tuple(row[1:]) if len(columns) > 1 else row[1] for row in results]


def test_valid_timestamps_parse_with_or_without_zero_padding(spark):
    expected = [datetime.strptime(text, "%Y-%m-%dT%H:%MZ") for text in VALID_TIMESTAMPS]
    assert (
        evaluate_columns(spark, "string", VALID_TIMESTAMPS, times.event_time("x"))
        == expected
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_malformed_timestamps_parse_to_null(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    assert set(
        evaluate_columns(
            spark, "string", [*INVALID_TIMESTAMPS, None], times.event_time("x")
        )
    ) == {None}


@pytest.mark.parametrize(
    "zone, moment",
    [
        ("America/New_York", datetime(2024, 3, 10, 2, 30)),
        ("Pacific/Apia", datetime(2011, 12, 30, 12, 0)),
    ],
)
def test_timestamp_in_session_timezone_gap_is_not_shifted(
    spark, settings, zone, moment
):
    settings({"spark.sql.session.timeZone": zone})
    columns = times.format_date("x"), times.format_time("x"), times.format_month("x")
    expected = (f"{moment:%Y-%m-%d}", f"{moment:%H:%M:%S}", f"{moment:%Y-%m}")
    assert evaluate_columns(spark, "timestamp_ntz", [moment], *columns) == [expected]


def test_column_and_parameter_parsers_accept_same_dates(spark):
    date_strings = [
        "2024-2-4",
        "2024-02-29",
        "2023-02-29",
        "2024-01-14 ",
        "0000-01-01",
        "14/01/2024",
        "",
    ]
    expected = [
        times.parse_date(text) if times.is_valid_date(text) else None
        for text in date_strings
    ]
    assert expected == [
        date(2024, 2, 4),
        date(2024, 2, 29),
        None,
        None,
        None,
        None,
        None,
    ]
    assert (
        evaluate_columns(spark, "string", date_strings, times.parse_date_column("x"))
        == expected
    )


def test_list_sundays_includes_both_endpoints():
    assert times.list_sundays(date(2024, 1, 7), date(2024, 1, 14)) == [
        date(2024, 1, 7),
        date(2024, 1, 14),
    ]
    assert times.list_sundays(date(2024, 1, 8), date(2024, 1, 13)) == []


def test_truncate_text_keeps_longest_prefix_within_byte_limit(spark):
    rng = random.Random(3)
    alphabets = ["a", "aé", "é€", "a€😀", "😀", "é "]
    texts = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(14)))
        for _ in range(400)
    ]
    expected = [text[:9].encode()[:10].decode(errors="ignore") for text in texts]
    assert (
        evaluate_columns(spark, "string", texts, truncate_text("x", 9, 10)) == expected
    )


def test_threshold_is_compared_at_column_precision(spark):
    inputs = [30.1, 30.100002, float("nan"), None, float("inf")]
    actual = evaluate_columns(spark, "float", inputs, records.exceeds("x", "30.1"))
    assert list(map(bool, actual)) == [False, True, False, False, True]


def test_lower_bound_is_inclusive_and_rejects_nan(spark):
    actual = evaluate_columns(
        spark,
        "float",
        [499.5, 500.0, float("nan"), None],
        records.is_at_least("x", 500),
    )
    assert list(map(bool, actual)) == [False, True, False, False]


def test_sql_string_literal_round_trips(spark):
    text = "it's a \\ 'test' \\' %s \n"
    assert spark.sql(f"SELECT {sql_text(text)}").first()[0] == text


def test_invalid_settings_raise_value_error():
    with pytest.raises(ValueError, match="no plain decimal"):
        AlertRule("speed", "speed", "very high", "Max speed", "SUBJECT")
    with pytest.raises(ValueError, match="negative"):
        Selection(lookback_days=-1)
