"""Tests for the typed views."""

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import disruption, frame, response, collect_sorted_rows, write_tables
from wayfeed.plans.ingest import road_ingest_full
from wayfeed.plans.publishing import publish_catalog
from wayfeed.plans.views import (
    DISRUPTION_ANALYSIS,
    TRAFFIC_ANALYSIS,
    traffic_analysis_view,
)
from wayfeed.sources.view_store import register_views, save_view


def test_published_view_reflects_table_updates(spark, tmp_path):
    traffic_analysis_view(
        spark, write_tables(tmp_path, road_disruptions=[disruption("A")])
    )
    write_tables(tmp_path, road_disruptions=[disruption("A"), disruption("B")])
    assert collect_sorted_rows(
        spark.sql("SELECT id, duration_minutes FROM v_traffic_analysis")
    ) == [("A", 120.0), ("B", 120.0)]


def test_views_differ_on_inner_brackets_and_respect_point_order(spark):
    df = frame(spark, "road_disruptions", [disruption("A", point="[1],[2]")])
    assert collect_sorted_rows(TRAFFIC_ANALYSIS.of(df), "latitude", "longitude") == [
        (None, None)
    ]
    assert collect_sorted_rows(DISRUPTION_ANALYSIS.of(df), "latitude", "longitude") == [
        (1.0, 2.0)
    ]
    assert collect_sorted_rows(
        DISRUPTION_ANALYSIS.of(df, point_order="lon_lat"), "latitude", "longitude"
    ) == [(2.0, 1.0)]


def test_strict_view_raises_on_missing_coordinate(spark):
    with pytest.raises(SparkRuntimeException, match="Unreadable coordinate"):
        TRAFFIC_ANALYSIS.of(
            frame(spark, "road_disruptions", [disruption("A", point="[1]")]),
            strict=True,
        ).collect()


def test_lake_views_reflect_later_loads_in_all_sessions(spark, tmp_path, out_dir):
    def ingest(batch_id):
        responses = [
            response(batch_id, f"2026-04-0{batch_id}", [{"id": f"D{batch_id}"}])
        ]
        road_ingest_full(
            spark,
            write_tables(tmp_path / str(batch_id), road_responses=responses),
            out_dir,
        )

    ingest(1)
    spark.sql(f"CREATE SCHEMA lake LOCATION '{tmp_path}/schema'")
    traffic_analysis_view(spark, out_dir, out_dir=out_dir, schema="lake")
    other_session = spark.newSession()
    assert register_views(other_session, out_dir) == ["v_traffic_analysis"]
    ingest(2)
    frame(spark, "road_disruptions", [disruption("unpublished")]).write.parquet(
        f"{out_dir}/road_disruptions/write=x"
    )
    for session, schema_prefix in (
        (spark, ""),
        (other_session, ""),
        (other_session, "lake."),
    ):
        assert collect_sorted_rows(
            session.table(f"{schema_prefix}v_traffic_analysis"), "id"
        ) == [("D1",), ("D2",)]


def test_republishing_replaces_only_views_owned_by_the_job(spark, out_dir):
    save_view(spark, out_dir, "theirs", "SELECT 1")
    for disruption_id in "AB":
        publish_catalog(
            frame(spark, "road_disruptions", [disruption(disruption_id)]), out_dir
        )
    other_session = spark.newSession()
    assert len(register_views(other_session, out_dir)) == 4
    assert (
        collect_sorted_rows(other_session.table("v_road_disruptions"), "id"),
        collect_sorted_rows(other_session.table("theirs")),
    ) == ([("A",)], [(1,)])
