"""Tests for size-based broadcast joins and salted joins."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import get_physical_plan, collect_sorted_rows, settings
from wayfeed.operators.joins import (
    SALT_COLUMN,
    grouped_lookup_join,
    lookup_join,
    materialize,
)


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which a third of the rows are identical and some join keys are null."""
    return spark.range(0, 3000, numPartitions=12).selectExpr(
        "IF(id % 3 = 0, 7, nullif(id % 500, 1)) AS key"
    )


@pytest.fixture
def table(spark):
    return spark.range(300).selectExpr("id AS key", "repeat('x', 1000) AS text")


def test_materialize_reports_row_count_size_and_custom_metrics(table):
    materialized = materialize(table, top="max(key)")
    assert (materialized.rows, materialized.metrics) == (300, {"top": 299})
    assert 300_000 < materialized.size < 330_000


def test_lookup_table_is_broadcast_only_within_size_threshold(
    spark, rows, table, nothing_is_small
):
    for threshold, is_broadcast in (("400000", True), ("200000", False)):
        with settings(spark, {"spark.wayfeed.broadcastBytes": threshold}):
            assert (
                "SortMergeJoin"
                not in get_physical_plan(lookup_join(rows, table, ["key"]))
            ) is is_broadcast


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, table, how, nothing_is_small):
    assert collect_sorted_rows(
        lookup_join(rows, table, ["key"], how)
    ) == collect_sorted_rows(rows.join(table, "key", how))


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_salting_distributes_identical_rows_across_tasks(
    spark, rows, table, hot_side, nothing_is_small
):
    join_inputs = (rows, table) if hot_side == "left" else (table, rows)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(*join_inputs, ["key"]).select(
            "key", spark_partition_id().alias("task")
        )
        task_counts = [
            row["count"]
            for row in joined_df.filter("key = 7").groupBy("task").count().collect()
        ]
    assert max(task_counts) < sum(task_counts) / 2


def test_hot_key_on_both_sides_produces_each_pair_once(rows, nothing_is_small):
    assert lookup_join(rows, rows, ["key"]).count() == rows.join(rows, "key").count()


def test_hot_key_in_single_partition_is_split(spark, table, nothing_is_small):
    skewed_df = spark.range(0, 3000, numPartitions=1).selectExpr(
        "7L AS key", "id", "map(id, id) AS unhashable"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        task_counts_df = (
            lookup_join(skewed_df, table, ["key"]).groupBy(spark_partition_id()).count()
        )
        assert max(row["count"] for row in task_counts_df.collect()) < 1000


def test_preserves_input_columns_that_collide_with_salt_column_names(
    rows, table, nothing_is_small
):
    rows = rows.selectExpr("key", "1 AS _key", "2 AS _row_salt")
    table = table.selectExpr("key", "3 AS _SALTS", "4 AS _table_salt")
    assert collect_sorted_rows(
        lookup_join(rows, table, ["key"])
    ) == collect_sorted_rows(rows.join(table, "key"))


def test_grouped_lookup_join_salts_hot_group_and_keeps_visits_colocated(
    spark, nothing_is_small
):
    visits_df = spark.range(900).selectExpr(
        "IF(id < 600, 0, id % 40) AS line", "id % 7 AS stop", "id DIV 10 AS visit"
    )
    lookup_df = spark.range(400).selectExpr(
        "id % 31 AS line", "id % 5 AS stop", "id AS entry"
    )
    joined_df = grouped_lookup_join(
        visits_df,
        materialize(lookup_df),
        ["line", "stop"],
        group=["line"],
        together=["visit"],
    )
    assert collect_sorted_rows(joined_df.drop(SALT_COLUMN)) == collect_sorted_rows(
        visits_df.join(lookup_df, ["line", "stop"])
    )
    salt_assignments = set(collect_sorted_rows(joined_df, "line", "visit", SALT_COLUMN))
    assert len(salt_assignments) == len(
        {(line, visit) for line, visit, _ in salt_assignments}
    )
    assert len({salt for line, _, salt in salt_assignments if line == 0}) > 10
