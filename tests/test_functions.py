"""Tests for the scalar functions against hand-written expected values. Invalid inputs are synthetic."""

from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import array, unix_micros, unix_seconds

from tests.support import at, great_circle_metres
from wayfeed.functions.labels import (
    extract_boroughs,
    corridor_name,
    distinct_words,
    severity_score,
)
from wayfeed.functions.positions import distance_m, position
from wayfeed.functions.times import (
    audit_timestamp,
    parse_local_time,
    parse_file_time,
    hours_between,
    parse_instant,
    snapshot_name,
    parse_utc_time,
)


def assert_column_values(spark, column, expected):
    """Assert that ``column`` maps each input ``text`` in ``expected`` to its expected value."""
    input_df = spark.createDataFrame([(text,) for text in expected], "text STRING")
    assert dict(input_df.select("text", column).collect()) == expected


def test_parse_local_time_ignores_offset_and_truncates_to_microseconds(spark):
    expected = {
        "2026-02-09T23:30:00-05:00": at("2026-02-09T23:30"),
        "  2026-02-09T23:30:00Z ": at("2026-02-09T23:30"),
        "2026-02-09T23:30:00.9999999": at("2026-02-09T23:30:00.999999"),
        "2024-02-29": at("2024-02-29"),
        None: None,
    }
    assert_column_values(spark, parse_local_time("text"), expected)


def test_parse_utc_time_accepts_only_feed_timestamp_format(spark):
    out_of_range = [
        "2026-02-29",
        "2026-13-01",
        "2026-03-02T24:00:00",
        "2026-03-02T23:59:60",
        "0000-01-01",
    ]
    invalid_formats = [
        "",
        "2026",
        "2026-03-02Z",
        "2026-03-02 08:00:00",
        "2026-03-02T08:00",
        "2026-03-02T08:00:00+0100",
    ]
    invalid_chars = [
        "2026-03-02\n",
        "\t2026-03-02",
        "2026-03-02T08:00:00.",
        "２０２６-03-02",
    ]
    assert_column_values(
        spark,
        parse_utc_time("text"),
        dict.fromkeys(out_of_range + invalid_formats + invalid_chars),
    )


def test_parse_utc_time_applies_offset(spark):
    expected = {
        "2026-02-09T23:30:00-05:00": at("2026-02-10T04:30"),
        "2026-02-09T00:10:00+00:30 ": at("2026-02-08T23:40"),
        "2026-02-09T00:10:00-00:30": at("2026-02-09T00:40"),
        "2026-02-09T00:10:00": at("2026-02-09T00:10"),
        "2026-02-09": at("2026-02-09"),
    }
    assert_column_values(spark, parse_utc_time("text"), expected)


def test_time_functions_ignore_session_timezone_dst_gap(spark):
    dst_gap_time = "2026-03-29T01:30:00"
    row = (
        spark.range(1)
        .select(
            parse_local_time("'2026-03-29'").alias("a"),
            parse_local_time(f"'{dst_gap_time}'").alias("b"),
        )
        .select(
            hours_between("a", "b"),
            snapshot_name("b"),
            unix_seconds(parse_instant(f"'{dst_gap_time}'")),
        )
        .first()
    )
    assert tuple(row) == (
        1.5,
        "20260329_013000",
        at(dst_gap_time).replace(tzinfo=UTC).timestamp(),
    )


def test_strict_parsing_raises_on_invalid_time_but_allows_null(spark):
    assert_column_values(spark, parse_local_time("text", strict=True), {None: None})
    with pytest.raises(SparkRuntimeException, match="Unreadable time: soon"):
        assert_column_values(
            spark, parse_local_time("text", strict=True), {"soon": None}
        )


def test_parse_file_time_extracts_timestamp_before_extension(spark):
    expected = {
        "json/a_20200101_000000/road_data_20260304_061500.jsonl": at(
            "2026-03-04T06:15"
        ),
        "data_20260230_061500.csv": None,
        "data_20260304_061500_copy.csv": None,
        "data20260304_061500.csv": None,
    }
    assert_column_values(spark, parse_file_time("text"), expected)


def test_audit_timestamp_is_stable_across_actions(spark):
    audit_df = spark.range(1).select(
        unix_micros(audit_timestamp()),
        unix_seconds(audit_timestamp(datetime(1970, 1, 2))),
    )
    assert audit_df.first() == audit_df.first()
    assert audit_df.first()[1] == 86400


def test_position_requires_two_plain_decimals_within_coordinate_bounds(spark):
    expected = {
        " [ -0.1 , 51.5 ] ": [-0.1, 51.5],
        "[-180,90.000]": [-180.0, 90.0],
        "[007,08]": [7.0, 8.0],
    }
    invalid = [
        "[1]",
        "[[1,2]]",
        "[+1,2]",
        "[1e1,2]",
        "[.5,2]",
        "[1,90.00000000000000000001]",
        "[181,0]",
        "1,2",
        None,
    ]
    assert_column_values(
        spark,
        array(*position("text").values()),
        expected | dict.fromkeys(invalid, [None, None]),
    )


def test_decimal_positions_round_half_away_from_zero(spark):
    expected = {
        "[-0.0000005,51.4999994999]": [Decimal("-0.000001"), Decimal("51.499999")]
    }
    assert_column_values(
        spark, array(*position("text", "DECIMAL(9, 6)").values()), expected
    )


def test_distance_handles_antimeridian_and_antipodes(spark):
    pairs = [
        (0.0, 51.5, 0.01, 51.6),
        (179.9, 0.0, -179.9, 0.0),
        (0.0, 0.0, 180.0, 0.0),
        (5.0, 5.0, 5.0, 5.0),
    ]
    actual = (
        spark.createDataFrame(pairs, ["a", "b", "c", "d"])
        .select(distance_m("a", "b", "c", "d"))
        .collect()
    )
    assert [row[0] for row in actual] == pytest.approx(
        [great_circle_metres(pair[:2], pair[2:]) for pair in pairs]
    )


def test_severity_score_requires_exact_match(spark):
    assert_column_values(
        spark,
        severity_score("text"),
        {"Minimal": 1, "Moderate": 2, "Serious": 3, "serious": None, None: None},
    )
    assert_column_values(
        spark, severity_score("text", unrated=0), {"Severe": 0, None: 0}
    )


def test_corridor_name_extracts_leading_road_code(spark):
    assert_column_values(
        spark,
        corridor_name("text"),
        {"[A12] X [B1]": "A12", "[] X": None, " [A12] X": None, "[A12 X": None},
    )


def test_extract_boroughs_returns_distinct_names_in_trailing_parentheses(spark):
    assert_column_values(
        spark,
        extract_boroughs("text"),
        {"X (N1) ( B ,A,,B) ": ["B", "A"], "X (A) Y": [], "X (a(b))": [], None: None},
    )


def test_distinct_words_extracts_alphanumeric_tokens(spark):
    assert_column_values(
        spark,
        distinct_words("text"),
        {"École, école: A12_b!": ["a12", "b", "école"], "?!": []},
    )
