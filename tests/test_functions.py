"""Test column expressions against Python's date, CSV and JSON handling. Malformed inputs are synthetic."""

import itertools
import json
from datetime import date, datetime, time, timedelta

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, size, transform, when
from pyspark.sql.types import StructType

from flagfall.functions import calendar, csv_text, geo
from flagfall.functions.calendar import Month
from flagfall.functions.numeric import round_half_even
from flagfall.runtime.literal import create_literal_df
from tests.samples import make_geocoder_response


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(values, data_type, expression):
        df = create_literal_df(spark, [(value,) for value in values], f"v {data_type}")
        return [result for (result,) in df.select(expression(col("v"))).collect()]

    return evaluate_expression


def test_month_parses_and_rolls_over_the_year():
    assert str(Month.parse("2018-12").next()) == "2019-01"
    assert Month(2018, 11).next() == Month(2018, 12)
    with pytest.raises(ValueError, match="yyyy-MM"):
        Month.parse("2018-13")


def test_calendar_features_match_python_over_several_years(evaluate):
    timestamps = [
        datetime(2015, 12, 20, 0, 30) + timedelta(days=day) for day in range(1900)
    ]
    mondays = [ts.date() - timedelta(days=ts.weekday()) for ts in timestamps]
    week_ranges = [
        json.dumps([str(day), str(day + timedelta(days=6))], separators=(",", ":"))
        for day in mondays
    ]
    expected = {
        calendar.iso_week: [ts.isocalendar().week for ts in timestamps],
        calendar.week_range: week_ranges,
        calendar.hour_start: [ts.replace(minute=0) for ts in timestamps],
        calendar.month_text: [f"{ts:%Y-%m}" for ts in timestamps],
        calendar.is_weekend: [ts.isoweekday() > 5 for ts in timestamps],
        lambda ts: calendar.day_name(calendar.weekday(ts)): [
            f"{ts:%A}" for ts in timestamps
        ],
    }
    for feature, values in expected.items():
        assert evaluate([*timestamps, None], "timestamp_ntz", feature) == [
            *values,
            None,
        ]


def test_week_of_month_starts_at_zero(evaluate):
    days = [datetime(2018, 11, day) for day in (1, 2, 8, 9, 29, 30)]
    assert evaluate(days, "timestamp_ntz", calendar.week_of_month) == [0, 1, 1, 2, 4, 5]


def test_day_type_treats_null_timestamp_as_weekday(evaluate):
    assert evaluate(
        [None, datetime(2018, 11, 3)], "timestamp_ntz", calendar.day_type
    ) == ["Weekday", "Weekend"]


def test_minutes_between_uses_wall_clock_time_and_whole_seconds(evaluate):
    start = calendar.timestamp_ntz_literal("2018-11-03 23:00:00.9")
    ends = [
        datetime(2018, 11, 4, 2),
        datetime(2018, 11, 3, 23, 0, 30, 100),
        datetime(2018, 11, 3, 22),
        None,
    ]
    assert evaluate(
        ends, "timestamp_ntz", lambda end: calendar.minutes_between(start, end)
    ) == [180, 0.5, -60, None]


def test_daily_window_includes_start_and_excludes_end(evaluate):
    times = [time(15, 59, 59, 999_999), time(16), time(18, 0, 59, 999_999), time(18, 1)]
    timestamps = [
        datetime.combine(date(2018, 11, 2), time_of_day) for time_of_day in times
    ]
    in_window = evaluate(
        timestamps,
        "timestamp_ntz",
        lambda v: calendar.in_daily_window(v, time(16), time(18, 1)),
    )
    assert in_window == [False, True, True, False]


def test_month_in_extracts_first_valid_month(evaluate):
    file_names = ["green_2018-11_7.csv", "2018-13_then_2019-01_2019-02", "undated.csv"]
    assert evaluate(file_names, "string", calendar.month_in) == [
        "2018-11",
        "2019-01",
        None,
    ]


@pytest.mark.parametrize(
    "text", ["2018-11-31 10:00:00", "2018-11-05", "05/11/2018 10:00:00"]
)
def test_parse_time_raises_on_invalid_or_incomplete_timestamp(evaluate, text):
    parsed = evaluate(["2018-11-04 00:30:00", None], "string", calendar.parse_time)
    assert parsed == [datetime(2018, 11, 4, 0, 30), None]
    with pytest.raises(PySparkException, match="Not a time"):
        evaluate([text], "string", calendar.parse_time)


def test_rounding_matches_numpy(evaluate):
    values = [thousandths / 1000 for thousandths in range(-3000, 3000)]
    assert (
        evaluate(values, "double", lambda v: round_half_even(v, 2))
        == np.round(values, 2).tolist()
    )


def test_only_valid_timestamps_are_parseable(evaluate):
    days = [
        f"{year}-{month:02d}-{day:02d}"
        for year in (2019, 2020)
        for month in range(14)
        for day in range(33)
    ]
    texts = [
        f"{day} 00:00:00"
        for day in days + [f"{year:04d}-02-29" for year in range(1, 2500)]
    ]
    texts += [
        f"2018-11-05 {time_of_day}"
        for time_of_day in ("23:59:59", "24:00:00", "10:60:00", "10:00:60")
    ]

    def is_valid(text):
        try:
            return bool(datetime.strptime(text, "%Y-%m-%d %H:%M:%S"))
        except ValueError:
            return False

    schema = StructType.fromDDL("moment timestamp_ntz")
    assert evaluate(
        texts, "string", lambda line: csv_text.is_parseable(line, schema)
    ) == list(map(is_valid, texts))


def split_by_hand(line):
    """Parse a CSV record into fields one character at a time. Return None if a quote is unclosed or misplaced."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted" and character == '"':
            state = "closed"
        elif state != "quoted" and character == ",":
            fields, state = [*fields, ""], "start"
        elif state == "start" and character == '"':
            state = "quoted"
        elif (state == "closed") != (character == '"'):
            return None
        else:
            fields[-1] += character
            state = "plain" if state in ("start", "plain") else "quoted"
    return None if state == "quoted" else fields


@pytest.mark.parametrize("blank_missing", [False, True])
def test_split_fields_matches_reference_parser_on_short_lines(evaluate, blank_missing):
    tokens = ['"', ",", "NA", "N", "\\#\n"]
    lines = [
        "".join(parts)
        for length in range(7)
        for parts in itertools.product(tokens, repeat=length)
    ]

    def split(line):
        fields = transform(
            csv_text.split_fields(line, blank_missing), csv_text.undouble_quotes
        )
        return when(csv_text.is_well_quoted(line), fields)

    null_tokens = csv_text.NULL_TOKENS if blank_missing else ()
    expected = [
        fields and ["" if f in null_tokens else f for f in fields]
        for fields in map(split_by_hand, lines)
    ]
    assert evaluate(lines, "string", split) == expected


def test_long_lines_do_not_cause_stack_overflow(evaluate):
    lines = ['"' + 'a""' * 200_000 + '",b', "," * 200_000]
    assert evaluate(lines, "string", csv_text.is_well_quoted) == [True, True]
    assert evaluate(
        lines, "string", lambda line: size(csv_text.split_fields(line))
    ) == [2, 200_001]


def test_parse_error_reason_reports_first_failed_check(evaluate):
    schema = StructType.fromDDL("name string, amount double, moment timestamp_ntz")
    lines = [None, "a,$1", 'a"b,$1,never', "a,$1,never", 'a,1e3,"NA"']
    reasons = evaluate(
        lines, "string", lambda line: csv_text.parse_error_reason(line, schema)
    )
    assert reasons == ["shape", "shape", "shape", "time", "number"]


def test_coordinate_parsing_requires_valid_json_with_two_numbers(evaluate):
    good = make_geocoder_response(33.5, -41)
    bad = [
        None,
        "",
        "<html>",
        good[:-1],
        good + "]",
        good + "}",
        good + ",1",
        good.replace('"', "'"),
        "[]",
    ]
    bad += [
        make_geocoder_response("33.5", -41),
        make_geocoder_response(True, 1),
        make_geocoder_response(1, None),
        make_geocoder_response(float("nan"), 1),
    ]
    bad += [
        good + ',"parsed":true}',
        good + '],"parsed":true}',
        make_geocoder_response("NaN", 1),
        '{"a":"\n",' + good[1:],
    ]
    duplicate_key_body = '{"status": "OK", "status": "OK", ' + good[1:]
    actual = evaluate(
        [good, duplicate_key_body, *bad],
        "string",
        lambda body: geo.parse_response_coordinates(lit(200), body),
    )
    assert actual == [(33.5, -41.0)] * 2 + [None] * len(bad)
    by_status = evaluate(
        [199, 200, 298, 299, None],
        "int",
        lambda status: geo.parse_response_coordinates(status, lit(good)),
    )
    assert [point is not None for point in by_status] == [
        False,
        True,
        True,
        False,
        False,
    ]


def test_haversine_along_the_equator(evaluate):
    zero = lit(0.0)
    miles = evaluate(
        [0.0, 90.0, 180.0],
        "double",
        lambda lon: geo.haversine_miles(zero, zero, zero, lon),
    )
    assert miles == pytest.approx(
        [0, np.pi / 2 * geo.EARTH_RADIUS_MILES, np.pi * geo.EARTH_RADIUS_MILES]
    )
