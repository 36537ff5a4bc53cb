"""Tests for upserts and surrogate keys."""

import random

import pytest

from tests.support import (
    NO_BROADCAST_CONF,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)
from wayfeed.operators.merge import (
    assign_surrogate_keys,
    drop_exact_duplicates,
    get_latest_records,
    upsert_full,
    upsert_partial,
)

SCHEMA = "id INT, text STRING, start STRING"


@pytest.fixture
def sides(spark):
    target_df = spark.createDataFrame(
        [(1, "old", "old"), (2, "old", None), (3, "old", "old")], SCHEMA
    )
    return target_df, spark.createDataFrame(
        [(1, None, None), (2, "new", "new"), (4, "new", "new")], SCHEMA
    )


def test_full_upsert_overwrites_with_nulls_and_keeps_unmatched_rows(sides):
    expected = [
        (1, None, None),
        (2, "new", "new"),
        (3, "old", "old"),
        (4, "new", "new"),
    ]
    assert collect_sorted_rows(upsert_full(*sides, ["id"])) == expected
    assert (
        collect_sorted_rows(upsert_partial(*sides, ["id"], ["text", "start"]))
        == expected
    )


def test_partial_upsert_preserves_insert_only_values_including_nulls_and_is_idempotent(
    sides,
):
    merged_df = upsert_partial(*sides, ["id"], ["text"])
    assert collect_sorted_rows(merged_df) == [
        (1, None, "old"),
        (2, "new", None),
        (3, "old", "old"),
        (4, "new", "new"),
    ]
    assert collect_sorted_rows(
        upsert_partial(merged_df, sides[1], ["id"], ["text"])
    ) == collect_sorted_rows(merged_df)


def test_upsert_avoids_target_shuffle_when_source_keys_fit_broadcast_threshold(spark):
    target_df, source_df = (
        spark.range(size).selectExpr("id", "repeat('x', 500) AS text")
        for size in (5000, 100)
    )
    with settings(spark, NO_BROADCAST_CONF | {"spark.wayfeed.broadcastBytes": "5000"}):
        assert "hashpartitioning" not in get_physical_plan(
            upsert_full(target_df, source_df, ["id"])
        )


def test_get_latest_records_matches_sequential_upserts(spark):
    choice = random.Random(0).choice
    rows = [
        (
            choice([1, 1, 2, 3, 4]),
            choice(["a", "b", None]),
            choice(["c", "d", None]),
            seq,
        )
        for seq in range(60)
    ]
    expected = {}
    for key, text, start, seq in rows:
        expected[key] = (key, text, expected[key][2] if key in expected else start, seq)
    updates_df = spark.createDataFrame(rows[::-1], f"{SCHEMA}, turn INT")
    assert collect_sorted_rows(
        get_latest_records(updates_df, ["id"], ["turn"], first_seen=["start"])
    ) == sorted(expected.values())


def test_drops_exact_duplicates(spark):
    df = spark.createDataFrame(
        [("a", 1)] * 50 + [("a", 2), (None, 3), (None, 3)], ["text", "id"]
    )
    assert collect_sorted_rows(drop_exact_duplicates(df, "id")) == [
        (None, 3),
        ("a", 1),
        ("a", 2),
    ]


def test_surrogate_keys_are_unique_above_previous_max_and_independent_of_partitioning(
    spark,
):
    ids_df = spark.range(100_000)
    keyed_df = assign_surrogate_keys(ids_df, "id", after=41)
    distinct_count, min_key = keyed_df.selectExpr(
        "count(DISTINCT surrogate_key)", "min(surrogate_key)"
    ).first()
    assert distinct_count == 100_000
    assert min_key > 41
    assert keyed_df.exceptAll(
        assign_surrogate_keys(ids_df.repartition(3), "id", after=41)
    ).isEmpty()
