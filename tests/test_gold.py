"""Tests for the gold daily statistics and the jobs that maintain them."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import at, disruption, frame, get_physical_plan, collect_sorted_rows
from wayfeed.operators.constraints import ConstraintError
from wayfeed.plans import gold
from wayfeed.plans.gold_upkeep import prune_gold
from wayfeed.sources.run_log import RunLog
from wayfeed.sources.table import Table

RUN_AT = at("2026-03-05")


def silver(spark, *rows):
    return frame(spark, "road_disruptions", rows)


def test_disruption_counts_once_on_local_start_date_with_signed_duration(spark):
    silver_df = silver(
        spark,
        disruption(
            "long",
            startdatetime="2026-02-09T23:30:00-05:00",
            enddatetime="2026-02-12T23:30:00Z",
        ),
        disruption(
            "backwards",
            startdatetime="2026-02-09T10:00:00Z",
            enddatetime="2026-02-09T09:00:00Z",
        ),
        disruption("open", enddatetime=None),
    )
    assert collect_sorted_rows(gold.compute_daily_stats(silver_df)) == [
        (date(2026, 2, 9), "Roadworks", "Minimal", 2, 35.5)
    ]


def test_daily_stats_reads_four_columns_and_shuffles_once(spark, sample_data):
    plan = get_physical_plan(gold.daily_road_stats(spark, str(sample_data / "sf0.001")))
    assert (
        "ReadSchema: struct<category:string,severity:string,startdatetime:string,enddatetime:string>"
        in plan
    )
    assert plan.count("hashpartitioning") == 1


def test_strict_variants_handle_empty_start_time_differently(spark):
    empty_start_df, empty_end_df = (
        silver(spark, disruption("A", **{name: ""}))
        for name in ("startdatetime", "enddatetime")
    )
    assert (
        gold.compute_daily_stats(empty_start_df, strict=True).collect()
        == gold.compute_daily_stats(empty_end_df).collect()
        == []
    )
    for failing_df in (
        gold.compute_daily_stats_strict(empty_start_df),
        gold.compute_daily_stats(empty_end_df, strict=True),
    ):
        with pytest.raises(SparkRuntimeException, match="Unreadable time"):
            failing_df.collect()


def test_refresh_quarantines_invalid_rows_and_keeps_stale_groups_unless_pruned(
    spark, out_dir
):
    table = Table(spark, f"{out_dir}/gold")
    changed_df = silver(spark, disruption("A", severity="Serious"))
    gold.refresh_gold(
        silver(spark, disruption("A"), disruption("B", category=None)),
        out_dir,
        at("2026-03-04"),
    )
    assert collect_sorted_rows(
        Table(spark, f"{out_dir}/unfit_rows").read(), "id", "reasons"
    ) == [("B", ["null_category"])]

    gold.refresh_gold(changed_df, out_dir, RUN_AT)
    assert collect_sorted_rows(table.read(), "severity", "last_updated") == [
        ("Minimal", at("2026-03-04")),
        ("Serious", RUN_AT),
    ]
    gold.refresh_gold(changed_df, out_dir, RUN_AT, prune=True)
    assert collect_sorted_rows(table.read(), "severity") == [("Serious",)]


def test_upsert_rejects_null_key(spark, out_dir):
    stats_df = gold.compute_daily_stats(
        silver(spark, disruption("A", category=None))
    ).selectExpr("*", "NULL AS last_updated")
    with pytest.raises(ConstraintError):
        gold.upsert_daily_stats(stats_df, out_dir)


def test_publishes_gold_only_when_all_rows_pass_validation(spark, out_dir):
    assert gold.publish_if_valid(
        silver(spark, disruption("A")), out_dir, RUN_AT
    ).isEmpty()
    invalid_df = silver(
        spark, disruption("A"), disruption("B"), disruption("C", enddatetime="soon")
    )
    assert collect_sorted_rows(gold.publish_if_valid(invalid_df, out_dir, RUN_AT)) == [
        ("C", "bad_end", "soon")
    ]
    assert collect_sorted_rows(
        Table(spark, f"{out_dir}/gold").read(), "total_disruptions"
    ) == [(1,)]
    assert [entry["status"] for entry in RunLog(spark, out_dir).entries()] == [
        "succeeded",
        "failed",
    ]


def test_prune_gold_detects_microsecond_change_and_deletes_stale_groups(spark, out_dir):
    old_df = silver(
        spark,
        disruption("A", enddatetime="2100-01-01T00:00:00"),
        disruption("B", severity="Moderate"),
    )
    new_df = silver(
        spark,
        disruption("A", enddatetime="2100-01-01T00:00:00.000001"),
        disruption("B", severity="Serious"),
    )
    changes = collect_sorted_rows(
        prune_gold(old_df, new_df, out_dir, RUN_AT), "severity", "action"
    )
    assert changes == [
        ("Minimal", "update"),
        ("Moderate", "delete"),
        ("Serious", "insert"),
    ]
    assert collect_sorted_rows(
        Table(spark, f"{out_dir}/gold").read().drop("last_updated")
    ) == collect_sorted_rows(gold.compute_daily_stats(new_df))
