"""Boundary-value tests for column expressions."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col, expr, lit

from starmart.functions import geo, hours, text, times
from tests.rows import ts, business, make_df


def evaluate(spark, function, data_type, values):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(function(col("value"))).collect()]


def assert_maps(spark, function, expected, data_type="string"):
    assert (
        dict(zip(expected, evaluate(spark, function, data_type, expected))) == expected
    )


def test_cut_truncates_by_code_points(spark):
    assert_maps(
        spark,
        lambda value: text.cut(value, 3),
        {"abcdef": "abc", "😀é雨x": "😀é雨", "": "", None: None},
    )


def test_comma_separated_count_includes_empty_fields(spark):
    assert_maps(
        spark,
        text.count_comma_pieces,
        {"a, b": 2, "": 1, ",,": 3, "雨,😀,": 3, None: None},
    )


def test_words_are_lower_cased_runs_of_letters(spark):
    expected = {
        "It's 2 GOOD_days": ["it", "s", "good", "days"],
        "Größe, 雨😀café": ["größe", "雨", "café"],
        "cafés": ["cafe", "s"],
        "İyi": ["i̇yi"],
        "": [],
        "😀": [],
        None: None,
    }
    assert_maps(spark, text.words, expected)


def test_fingerprints_are_short_and_distinguish_long_texts(spark):
    prefix = "x" * 5000
    actual = evaluate(
        spark,
        text.fingerprint,
        "string",
        ["short", prefix + "a", prefix + "b", prefix + "a"],
    )
    assert (
        actual[0] == "short"
        and actual[1] == actual[3] != actual[2]
        and len(actual[1]) == 64
    )


def test_parse_time_requires_valid_timestamp_in_exact_format(spark):
    invalid = [
        "2019-02-30 00:00:00",
        "2019-03-04",
        "2019-3-4 1:02:03",
        " 2019-03-04 12:00:00",
        "",
        None,
    ]
    invalid += [
        "2019-03-04 24:00:00",
        "2019-03-04 12:00:60",
        "0000-01-01 00:00:00",
        "2019-03-04 12:00:00\n",
    ]
    valid = {
        value: ts(value) for value in ("2020-02-29 23:59:59", "2019-03-10 02:30:00")
    }
    assert_maps(spark, times.parse_time, valid | dict.fromkeys(invalid))


def test_parse_named_day_is_case_insensitive_and_rejects_invalid_dates(spark):
    valid = dict.fromkeys(("04-Mar-2019", "04-mAR-2019"), date(2019, 3, 4))
    invalid = dict.fromkeys(
        ("31-Apr-2019", "4-Mar-2019", "04-March-2019", "04-Xyz-2019")
    )
    assert_maps(spark, times.parse_named_day, valid | invalid)


def test_epoch_seconds_ignores_session_time_zone_and_rounds_down(spark):
    expected = {ts("1970-01-02"): 86_400, ts("1969-12-31 23:59:59.5"): -1, None: None}
    assert_maps(spark, times.epoch_seconds, expected, "timestamp_ntz")


def test_ceil_to_second_preserves_whole_seconds(spark):
    expected = {
        ts("2019-01-01"): ts("2019-01-01"),
        ts("2018-12-31 23:59:59.000001"): ts("2019-01-01"),
    }
    assert_maps(spark, times.ceil_to_second, expected, "timestamp_ntz")


@pytest.mark.parametrize(
    ("listed", "time", "expected"),
    [
        ({"monday": "9:0-17:0"}, "2024-01-01 09:00:00", True),
        ({"monday": "9:0-17:0"}, "2024-01-01 17:00:00", False),
        ({"monday": "0:0-0:0"}, "2024-01-01 23:59:59", True),
        ({"sunday": "17:0-2:0"}, "2024-01-01 01:59:59", True),
        ({"sunday": "18:0-26:0"}, "2024-01-01 01:00:00", False),
        ({"monday": "closed"}, "2024-01-01 12:00:00", False),
    ],
)
def test_is_open_on_monday(spark, listed, time, expected):
    minute = hours.minute_of_week(lit(time).cast("timestamp_ntz"))
    is_open = hours.is_open(hours.parse_opening_periods(col("hours")), minute)
    assert (
        make_df(spark, "businesses", [business("b", hours=listed)])
        .select(is_open)
        .first()[0]
        is expected
    )


@pytest.mark.parametrize(
    ("one", "other", "degrees"),
    [((0, 179.5), (0, -179.5), 1), ((89, 0), (89, 180), 2), ((0, 0), (0, 180), 180)],
)
def test_haversine_handles_antimeridian_and_poles(spark, one, other, degrees):
    points = [
        expr(f"struct({lat}d AS latitude, {lon}d AS longitude)")
        for lat, lon in (one, other)
    ]
    metres = spark.range(1).select(geo.haversine_metres(*points)).first()[0]
    assert metres == pytest.approx(math.radians(degrees) * geo.EARTH_RADIUS_METRES)
