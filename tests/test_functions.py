"""Edge-case tests for column expressions."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from barolake.functions import casts, keys, measures, times
from barolake.functions.geo import distance_km
from tests.samples import frame


def assert_expression_results(spark, schema, expression, cases):
    """Assert that ``expression`` returns the expected value for each ``(*inputs, expected)`` case."""
    input_df = frame(spark, schema, [case[:-1] for case in cases])
    assert [tuple(row) for row in input_df.select("*", expression).collect()] == cases


def test_rain_class_upper_bounds_are_inclusive(spark):
    cases = [
        (0.5, 0.5, "dry"),
        (0.6, 0.3, "light"),
        (3, 2.5, "light"),
        (9, 7.5, "moderate"),
        (9, 7.6, "intense"),
        (None, None, "dry"),
        (1, None, None),
        (1, -1, None),
    ]
    assert_expression_results(
        spark, "total double, peak double", measures.rain_class("total", "peak"), cases
    )


def test_freezing_point_is_exactly_zero_celsius(spark):
    assert_expression_results(
        spark,
        "kelvin double",
        measures.celsius("kelvin"),
        [(273.15, 0.0), (None, None)],
    )


def test_wind_sectors_wrap_around_north(spark):
    cases = [
        (22, 1, "N"),
        (23, 1, "NE"),
        (337, 1, "NW"),
        (338, 1, "N"),
        (90, 0, "calm"),
    ]
    assert_expression_results(
        spark, "deg int, speed double", measures.wind_sector("deg", "speed"), cases
    )


def test_int_cast_rounds_half_away_from_zero_and_returns_null_on_overflow(spark):
    cases = [("2.5", 3), ("-2.5", -3), (" +7 ", 7), ("1e2", 100), (".4", 0), ("5.", 5)]
    cases += [
        ("2147483647.4", 2147483647),
        ("2147483647.5", None),
        ("\t1", None),
        (None, None),
    ]
    assert_expression_results(spark, "text string", casts.text_to_int("text"), cases)


def test_float_cast_accepts_only_finite_decimal_numbers(spark):
    invalid = [
        "",
        "n/a",
        "12,4",
        "NaN",
        "Infinity",
        "1f",
        "0x1p3",
        "1e39",
        "-",
        "1 2",
        "٣",
    ]
    cases = [("0.25", 0.25), ("-5E-1", -0.5), *((text, None) for text in invalid)]
    assert_expression_results(spark, "text string", casts.text_to_float("text"), cases)


def test_strict_cast_allows_nulls_and_reports_invalid_value(spark):
    strict_cast = casts.fail_on_invalid_cast(
        casts.text_to_int("text"), "text", "no integer"
    )
    assert_expression_results(
        spark, "text string", strict_cast, [("1", 1), (None, None)]
    )
    with pytest.raises(PySparkException, match="no integer: 'abc'"):
        frame(spark, "text string", [("abc",)]).select(strict_cast).collect()


def test_extract_location_returns_full_file_stem(spark):
    cases = [
        ("raw/weather/2025-12-01/port-north.json", "port-north"),
        ("a.json/st._él.json.json", "st._él.json"),
        ("a/b.JSON", "b.JSON"),
        ("bare", "bare"),
    ]
    assert_expression_results(
        spark, "path string", keys.extract_location("path"), cases
    )


def test_extract_location_accepts_custom_pattern(spark):
    cases = [("a/port.json", "port"), ("a/port-north.json", "")]
    assert_expression_results(
        spark, "path string", keys.extract_location("path", r"/(\w*)\.json"), cases
    )


def test_slug_changes_only_case_and_spaces(spark):
    cases = [("Él Port-North ", "él_port-north_"), ("ДОЛИНА", "долина")]
    assert_expression_results(spark, "name string", keys.slug("name"), cases)


def test_observation_key_is_null_if_any_component_is_null(spark):
    cases = [("a", 1, "a-1"), (None, 1, None), ("a", None, None)]
    assert_expression_results(
        spark,
        "location string, dt bigint",
        keys.observation_key("location", "dt"),
        cases,
    )


def test_split_record_id_handles_hyphens_and_negative_timestamps(spark):
    cases = [
        ("raw/w/2025-12-01/a-1.json-17", ["a-1.json", "17"]),
        ("raw/w/1969-12-31/a.json--17", ["a.json", "-17"]),
        ("raw/w/d/a.json--1.json-1", ["a.json--1.json", "1"]),
    ]
    assert_expression_results(
        spark, "id string", array(*keys.split_record_id("id")), cases
    )


def test_raw_dates_use_given_time_zone_and_report_dates_use_utc(spark):
    days = array(times.zoned_day("dt", "Europe/Madrid"), times.utc_day("dt"))
    cases = [
        (1704150000, [date(2024, 1, 2), date(2024, 1, 1)]),
        (-1, [date(1970, 1, 1), date(1969, 12, 31)]),
    ]
    assert_expression_results(spark, "dt bigint", days, cases)


def test_timestamp_in_session_time_zone_dst_gap_round_trips(spark):
    timestamp = times.utc_time(times.epoch_seconds(times.parse_bound("text")))
    cases = [("2025-03-09 02:30:00", "09.03.2025 02:30")]
    assert_expression_results(
        spark, "text string", times.format_time(timestamp, "dd.MM.yyyy HH:mm"), cases
    )


def test_parse_bound_requires_valid_timestamp_in_exact_format(spark):
    invalid = [
        "",
        "2025-11-31",
        "2025-12-01 24:00:00",
        "2025-12-01 23:59:60",
        "2025-1-1",
        "-1",
        "1\n",
    ]
    cases = [("2024-02-29", datetime(2024, 2, 29)), ("60", datetime(1970, 1, 1, 0, 1))]
    assert_expression_results(
        spark,
        "text string",
        times.parse_bound("text"),
        cases + [(text, None) for text in invalid],
    )


def test_all_input_types_normalise_to_same_timestamp(spark):
    input_df = spark.sql(
        "SELECT '01/12/2025 00:00' a, 1764547200L b, DATE '2025-12-01' c,"
        " TIMESTAMP '2025-12-01 00:00:00Z' d, TIMESTAMP_NTZ '2025-12-01 00:00:00' e"
    )
    normalised = [
        times.to_time(f.name, f.dataType, "dd/MM/yyyy HH:mm") for f in input_df.schema
    ]
    assert set(input_df.select(*normalised).first()) == {datetime(2025, 12, 1)}


def test_distance_handles_antimeridian_and_pole_crossings(spark):
    cases = [
        (0, 179.5, 0, -179.5, 111.195),
        (89.5, 0, 89.5, 180, 111.195),
        (5, 5, 5, 5, 0),
    ]
    distance = F.round(distance_km("a", "b", "c", "d"), 3)
    assert_expression_results(
        spark, "a double, b double, c double, d double", distance, cases
    )
