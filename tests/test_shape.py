"""Tests for flattening records, conforming them to a schema and unioning batches."""

from pyspark.sql.functions import lit

from tests.support import get_physical_plan, collect_sorted_rows
from wayfeed.operators.shape import (
    union_batches,
    conform_columns,
    with_computed_columns,
    flatten_records,
    select_existing,
    with_defaults,
)


def test_flatten_names_leaf_columns_by_path_and_preserves_arrays(spark):
    schema = "id STRING, place STRUCT<crs: STRUCT<name: STRING>, axes: ARRAY<INT>>"
    flat_df = flatten_records(
        spark.createDataFrame([("a", (("WGS",), [1, 2])), ("b", None)], schema)
    )
    assert flat_df.columns == ["id", "place.crs.name", "place.axes"]
    assert collect_sorted_rows(flat_df) == [("a", "WGS", [1, 2]), ("b", None, None)]


def test_flatten_resolves_case_insensitive_name_collisions(spark):
    flat_df = flatten_records(
        spark.sql("SELECT named_struct('id', 1, 'ID', 2) AS a, 3 AS a_id"), sep="_"
    )
    assert flat_df.first().asDict() == {"a_id": 1, "a_ID_": 2, "a_id__": 3}


def test_conform_adds_drops_reorders_and_serialises_columns(spark):
    df = spark.createDataFrame(
        [([0.5, 51.5], "extra", "a")], "point ARRAY<DOUBLE>, other STRING, id STRING"
    )
    assert collect_sorted_rows(
        conform_columns(df, "id STRING, severity STRING, point STRING")
    ) == [("a", None, "[0.5,51.5]")]


def test_select_existing_preserves_source_order_and_skips_missing_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["b", "other", "a"])
    assert select_existing(df, ["a", "b", "missing"]).columns == ["b", "a"]


def test_union_batches_matches_columns_by_name_and_keeps_duplicates(spark):
    first_df = spark.createDataFrame([(1, "x")], ["a", "b"])
    second_df = spark.createDataFrame([("y",)], ["b"])
    assert collect_sorted_rows(union_batches(first_df, second_df, first_df)) == [
        (None, "y"),
        (1, "x"),
        (1, "x"),
    ]


def test_with_defaults_adds_missing_columns_and_preserves_nulls(spark):
    df = spark.createDataFrame([(None,)], "given BOOLEAN")
    assert collect_sorted_rows(
        with_defaults(df, {"given": lit(True), "omitted": lit(True)})
    ) == [(None, True)]


def test_computed_column_is_not_inlined_into_filter(spark):
    digits_df = with_computed_columns(
        spark.range(5), digit="regexp_extract(string(id), '[0-3]', 0)"
    ).filter("digit != ''")
    assert get_physical_plan(digits_df).count("regexp_extract") == 1
