"""Test whitespace handling, timestamp parsing and business dates. All text is synthetic."""

import unicodedata
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from tallymart.functions import text, times
from tests.support import at, to_row_multiset, make_df


def evaluate_column_function(spark, column_func, values, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(list(to_row_multiset(df.select("value", column_func("value")))))


def test_whitespace_matches_unicode_property():
    separators = {
        chr(code) for code in range(0x110000) if unicodedata.category(chr(code)) >= "Z"
    }
    assert set(text.WHITESPACE) == separators | set("\t\n\v\f\r\x85")


def test_trimmed_and_is_empty_match_python_strip(spark):
    affixes = ["", *text.WHITESPACE, "\u200b", "\ufeff", "\x1f", "!", "~", "à", "😀"]
    values = {
        prefix + core + suffix
        for prefix in affixes
        for core in ("", "A b")
        for suffix in affixes
    }
    expected_trimmed = {value: value.strip(text.WHITESPACE) for value in values}
    assert evaluate_column_function(
        spark, text.trimmed, [*values, None]
    ) == expected_trimmed | {None: None}
    expected_empty = {value: not trimmed for value, trimmed in expected_trimmed.items()}
    assert evaluate_column_function(
        spark, text.is_empty, [*values, None]
    ) == expected_empty | {None: True}


def test_lowercasing_is_unicode_aware(spark):
    values = [" ÉÖ@Example.COM\u3000", "İ", "ΟΔΟΣ"]
    assert evaluate_column_function(spark, text.normalized, values) == {
        v: v.strip().lower() for v in values
    }


def test_parses_valid_timestamps(spark):
    expected = {
        "2024-3-9 7:5:0": at("2024-03-09 07:05:00"),
        "\u3000\t2024-02-29 23:59:59\u00a0\n": at("2024-02-29 23:59:59"),
        "2024-03-10 02:30:00": at("2024-03-10 02:30:00"),
        "0001-01-01 00:00:00": datetime.min,
        "1582-10-10 12:00:00": at("1582-10-10 12:00:00"),
        "9999-12-31 23:59:59": at("9999-12-31 23:59:59"),
    }
    assert evaluate_column_function(spark, times.parse_time, expected) == expected


def test_invalid_timestamps_parse_to_null(spark):
    values = [
        None,
        "now",
        "2024-03-09",
        "24-03-09 07:05:00",
        "02024-03-09 07:05:00",
        "+2024-03-09 07:05:00",
        "2023-02-29 00:00:00",
        "2024-00-09 00:00:00",
        "2024-03-09 07:60:00",
        "2016-12-31 23:59:60",
        "2024-03-09 007:05:00",
        "2024-03-09 07:05:00Z",
        "2024-03-09\t07:05:00",
        "\x002024-03-09 07:05:00",
    ]
    assert evaluate_column_function(spark, times.parse_time, values) == dict.fromkeys(
        values
    )


def test_business_date_rolls_over_at_15_utc(spark):
    day_end = times.business_day_end(date(2024, 1, 31))
    expected = {
        day_end - timedelta(microseconds=1): date(2024, 1, 31),
        day_end: date(2024, 2, 1),
    }
    assert day_end == at("2024-01-31 15:00:00")
    assert (
        evaluate_column_function(spark, times.business_date, expected, "timestamp_ntz")
        == expected
    )


def test_business_today_uses_tokyo_timezone(monkeypatch):
    monkeypatch.setattr(times, "utc_now", lambda: at("2024-12-31 15:00:00"))
    assert times.business_today() == date(2025, 1, 1)


def test_seconds_between_ignores_session_timezone_dst(spark):
    start = times.timestamp_literal(
        datetime(2024, 3, 10, 9, tzinfo=timezone(timedelta(hours=9)))
    )
    expected = {at("2024-03-10 04:00:00.9"): 4 * 3600, at("2024-03-09 23:59:59.9"): -1}
    seconds = evaluate_column_function(
        spark,
        lambda end: times.seconds_between(start, F.col(end)),
        expected,
        "timestamp_ntz",
    )
    assert seconds == expected


def test_alternate_timestamp_formats_are_normalized_to_utc(spark):
    utc_by_input = {
        "2024/3/9 7:05:00": "2024-03-09 07:05:00",
        "\u30002024-03-09T07:05:00.999999999Z ": "2024-03-09 07:05:00",
        "2024-03-10T02:30:00-00:30": "2024-03-10 03:00:00",
        "2024/01/01T00:00:00+14:00": "2023-12-31 10:00:00",
        "0001-01-01T01:00:00+01:00": "0001-01-01 00:00:00",
    }
    invalid_inputs = [
        "2024/03-09 07:05:00",
        "2024-03-09t07:05:00",
        "2024-03-09T07:05:00.",
        "2024-03-09T07:05:00 Z",
        "2024-03-09T07:05:00+14:01",
        "2024-03-09T07:05:00+09:60",
        "2024-03-09T07:05:00+0900",
        "2024-02-30T07:05:00Z",
        "2024-03-09T24:00:00Z",
        "0001-01-01T00:00:00+00:01",
        "9999-12-31T23:59:59-00:01",
        None,
    ]
    expected = {value: at(utc) for value, utc in utc_by_input.items()} | dict.fromkeys(
        invalid_inputs
    )
    assert evaluate_column_function(spark, times.repair_time, expected) == expected
