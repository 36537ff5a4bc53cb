"""Tests for primary key and column length constraints."""

import pytest

from tests.support import collect_sorted_rows
from wayfeed.operators.constraints import (
    ConstraintError,
    truncate_padding,
    find_key_violations,
    validate_primary_key,
    split_loads,
)


def test_key_violations_distinguish_null_and_duplicate_keys(spark):
    df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (1, "A"), (1, None), (2, "a")], ["n", "s"]
    )
    assert collect_sorted_rows(find_key_violations(df, ["n", "s"])) == [
        (1, None, "missing", 1),
        (1, "a", "repeated", 2),
    ]
    validate_primary_key(df.filter("n = 2"), ["n", "s"])
    with pytest.raises(ConstraintError, match="not a key"):
        validate_primary_key(df, ["n", "s"])


def test_truncates_only_trailing_spaces_beyond_length_limit(spark):
    expected = {
        "ab    ": "ab ",
        "abc\t": "abc\t",
        "abcd ": "abcd ",
        "😀😀😀 ": "😀😀😀",
        "a ": "a ",
        None: None,
    }
    df = spark.createDataFrame(
        [(value, value) for value in expected], "was STRING, now STRING"
    )
    assert dict(truncate_padding(df, {"now": 3}).collect()) == expected


def test_any_violation_rejects_entire_load_and_reports_all_reasons(spark):
    rows = [
        (1, "a"),
        (1, "b    "),
        (2, "a"),
        (2, None),
        (2, "long"),
        (3, "abc"),
        (3, "abc "),
        (3, "d"),
    ]
    accepted_df, rejected_df = split_loads(
        spark.createDataFrame(rows, ["load", "id"]), ["load"], "id", {"id": 3}
    )
    assert collect_sorted_rows(accepted_df) == [(1, "a"), (1, "b  ")]
    assert collect_sorted_rows(rejected_df) == [
        (2, ["missing_id", "id_too_long"]),
        (3, ["repeated_id"]),
    ]
