"""Tests for fact table surrogate keys and search queries."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import unix_seconds

from tests.support import (
    at,
    disruption,
    frame,
    get_physical_plan,
    collect_sorted_rows,
    write_tables,
)
from wayfeed.operators.constraints import ConstraintError
from wayfeed.plans import fact, search
from wayfeed.sources.table import Table


def silver(spark, *rows):
    return frame(spark, "road_disruptions", rows)


def test_update_preserves_surrogate_key_and_inserted_at(spark, out_dir):
    initial_df = fact.load_facts(
        silver(spark, disruption("A"), disruption("B")), out_dir, at("1970-01-02")
    )
    changes_df = silver(
        spark,
        disruption("B", severity="Serious"),
        disruption("C"),
        disruption("D", category="x" * 51),
    )
    updated_df = fact.load_facts(changes_df, out_dir, at("1970-01-03"))

    inserted_day = (unix_seconds("inserted_at") / 86400).alias("day")
    assert collect_sorted_rows(
        updated_df.select("disruption_id", "severity_score", inserted_day)
    ) == [("A", 1, 1), ("B", 3, 1), ("C", 1, 2)]
    old_keys, new_keys = (
        dict(collect_sorted_rows(df, "disruption_id", "surrogate_key"))
        for df in (initial_df, updated_df)
    )
    assert new_keys.pop("C") > max(old_keys.values())
    assert new_keys == old_keys
    rejected_df = Table(spark, f"{out_dir}/rejected_rows/fact").read()
    assert collect_sorted_rows(rejected_df, "id", "reasons") == [
        ("D", ["category_too_long"])
    ]


def test_duplicate_id_fails_without_publishing(spark, out_dir):
    with pytest.raises(ConstraintError):
        fact.load_facts(silver(spark, disruption("A"), disruption("A")), out_dir)
    assert not Table(spark, f"{out_dir}/fact").exists()


def test_merge_keys_are_unique_and_stable_across_reruns(spark, awkward_data, out_dir):
    keys = collect_sorted_rows(
        fact.fact_incremental_merge(spark, awkward_data, out_dir),
        "surrogate_key",
        "previous_key",
    )
    max_previous_key = max(previous or 0 for _, previous in keys)
    assert len({key for key, _ in keys}) == len(keys)
    assert all(
        key == previous > 0 if previous else key > max_previous_key
        for key, previous in keys
    )
    rerun_keys = collect_sorted_rows(
        fact.fact_incremental_merge(spark, awkward_data, out_dir),
        "surrogate_key",
        "previous_key",
    )
    assert rerun_keys == [(key, key) for key, _ in keys]
    assert len(Table(spark, f"{out_dir}/fact").read().columns) == 16


@pytest.mark.parametrize(
    ("job", "folder", "column"),
    [
        (search.fact_start_range, "start_month", "start_at"),
        (search.fact_category_lookup, "category_bucket", "category"),
        (search.fact_radius_search, "map_cell", "longitude"),
    ],
)
def test_search_prunes_partitions_and_pushes_down_filters(
    spark, sample_data, job, folder, column
):
    plan = get_physical_plan(job(spark, str(sample_data / "sf0.001")))
    assert re.search(rf"PartitionFilters: .*{folder}#\d+L? (>=|IN)", plan)
    assert re.search(rf"PushedFilters: .*(GreaterThanOrEqual|In)\({column}", plan)


def test_radius_filter_handles_antimeridian_and_pole(spark):
    points = {
        "east": "[-179.99,0]",
        "west": "[179.99,0]",
        "far": "[179,0]",
        "beyond_pole": "[180,89.99]",
    }
    facts_df = fact.build_fact_columns(
        silver(
            spark, *(disruption(name, point=point) for name, point in points.items())
        )
    )
    assert collect_sorted_rows(
        search.filter_radius(facts_df, 180, 0, 5000), "disruption_id"
    ) == [("east",), ("west",)]
    assert collect_sorted_rows(
        search.filter_radius(facts_df, 0, 89.99, 5000), "disruption_id"
    ) == [("beyond_pole",)]


def test_keeps_shortest_id_when_truncated_padding_causes_collision(spark, out_dir):
    rows = [
        disruption("A".ljust(length), comments=str(length)) for length in (99, 101, 102)
    ]
    assert collect_sorted_rows(
        fact.load_facts(silver(spark, *rows), out_dir), "comments"
    ) == [("101",), ("99",)]
    rejected_df = Table(spark, f"{out_dir}/rejected_rows/fact").read()
    assert collect_sorted_rows(rejected_df, "comments", "reasons") == [
        ("102", ["id_collides"])
    ]


def test_box_search_prunes_cells_and_rebuilds_only_when_source_changes(
    spark, tmp_path, out_dir
):
    rows = [
        disruption(f"{x}/{y}", point=f"[0.{x}5,51.{y}5]")
        for x in range(10)
        for y in range(10)
    ]
    data_dir = write_tables(tmp_path / "data", road_disruptions=rows)
    bbox = (0, 51, 0.1, 51.1)
    table = Table(spark, f"{out_dir}/facts_by_place")
    assert search.fact_box_search(spark, data_dir, out_dir, bbox).count() == 1

    cell = table.read().filter("disruption_id = '0/0'").first()["map_cell"]
    assert table.read().filter(f"map_cell = {cell}").count() == 4
    for file in Path(out_dir).rglob("*.parquet"):
        if file.parent.name != f"map_cell={cell}":
            file.write_text(
                "made-up damage, which a search of another cell must not notice"
            )
    assert (
        search.fact_box_search(spark, data_dir, out_dir, bbox).count(),
        table.version().number,
    ) == (1, 1)

    write_tables(tmp_path / "data", road_disruptions=rows[1:])
    assert (
        search.fact_box_search(spark, data_dir, out_dir, bbox).count(),
        table.version().number,
    ) == (0, 2)
