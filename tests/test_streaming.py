"""Tests for the streaming jobs under failures, restarts and late-arriving files."""

import threading
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_tables import write_edge_case_tables
from tests.support import (
    assert_matches_sql,
    at,
    disruption,
    frame,
    make_snapshot_record,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    write_tables,
)
from wayfeed.catalog import JOBS
from wayfeed.plans.views import DISRUPTION_ANALYSIS
from wayfeed.sources.merging import KeySet, MergeTable
from wayfeed.sources.table import Table
from wayfeed.streaming.alerts import SeverityAlerts
from wayfeed.streaming.arrivals import ArrivalWindows
from wayfeed.streaming.silver import StreamingGold

# Maps each job to its source and the last table it writes in a micro-batch.
STREAMS = {
    "stream_upsert_full": ("disruption_snapshots", "road_disruptions"),
    "stream_upsert_partial": ("disruption_snapshots", "rejected_rows"),
    "stream_daily_stats": ("disruption_snapshots", "road_disruptions"),
    "stream_severity_alerts": ("disruption_snapshots", "alerts"),
    "stream_stop_warnings": ("disruption_snapshots", "warnings"),
    "stream_arrivals_landing": ("arrival_responses", "unusable_responses"),
    "stream_arrival_windows": ("arrival_snapshots", "windows"),
    "stream_vehicle_positions": ("arrival_snapshots", "positions"),
}


@pytest.mark.parametrize("job", STREAMS)
def test_stream_is_exactly_once_after_mid_batch_failure(
    spark, tmp_path, out_dir, monkeypatch, job
):
    source, failing_table = STREAMS[job]
    full_data_dir = Path(write_edge_case_tables(tmp_path / "whole", seed=2))
    landing_dir = tmp_path / "landing" / f"{source}.parquet"
    landing_dir.mkdir(parents=True)
    for static_file in ("road_disruptions.parquet", "bus_stops.parquet"):
        (landing_dir.parent / static_file).symlink_to(full_data_dir / static_file)
    rows = pq.read_table(full_data_dir / landing_dir.name)

    def write_part_file(part):
        pq.write_table(
            rows.take(list(range(part, len(rows), 3))), landing_dir / f"{part}.parquet"
        )

    original_publish = Table._publish
    failure_injected = threading.Event()

    def fail_publish_once(table, version, batch_id=None):
        if (
            batch_id == 1
            and table.path.endswith(failing_table)
            and not failure_injected.is_set()
        ):
            failure_injected.set()
            raise OSError("made-up outage")
        original_publish(table, version, batch_id)

    monkeypatch.setattr(Table, "_publish", fail_publish_once)
    write_part_file(0)
    write_part_file(1)
    with pytest.raises(StreamingQueryException, match="outage"):
        JOBS[job](spark, str(landing_dir.parent), out_dir)
    write_part_file(2)
    assert_matches_sql(
        JOBS[job](spark, str(landing_dir.parent), out_dir), job, full_data_dir
    )


def test_single_file_streams_in_multiple_batches_and_quarantines_invalid_rows(
    spark, awkward_data, out_dir
):
    JOBS["stream_upsert_full"](spark, awkward_data, out_dir)
    rejected_table = Table(spark, f"{out_dir}/rejected_rows")
    assert rejected_table.version().batch_id == 2
    assert (["missing_id"],) in collect_sorted_rows(rejected_table.read(), "reasons")


def test_windows_deduplicate_across_batches_and_quarantine_late_rows(spark, out_dir):
    def make_batch(*landing_times):
        row = {
            "snapshot_ts": at("2026-03-29T01:44:59"),
            "lineid": "7",
            "timetostation": 120,
        }
        return frame(
            spark,
            "arrival_snapshots",
            [{**row, "landed_at": at(landed_at)} for landed_at in landing_times],
        )

    windows = ArrivalWindows(spark, out_dir)
    windows.handle(make_batch("2026-03-29T02:44:59"), 0)
    windows.handle(make_batch("2026-03-29T01:45", "2026-03-29T02:45"), 1)
    assert collect_sorted_rows(windows.read()) == [
        ("7", at("2026-03-29T01:30"), 1, 1, 120.0)
    ]
    assert collect_sorted_rows(
        Table(spark, f"{out_dir}/late_rows").read(), "landed_at"
    ) == [(at("2026-03-29T02:45"),)]


def test_late_record_can_update_or_retract_alert(spark, out_dir):
    alerts = SeverityAlerts(spark, out_dir)

    def process_and_get_alert_days(batch_id, *records):
        alerts.handle(frame(spark, "disruption_snapshots", records), batch_id)
        return [
            time.day for (time,) in collect_sorted_rows(alerts.read(), "snapshot_ts")
        ]

    assert process_and_get_alert_days(
        0,
        make_snapshot_record(1, "A", "2026-03-01"),
        make_snapshot_record(2, "A", "2026-03-03", severity="Serious"),
    ) == [3]
    assert process_and_get_alert_days(
        1, make_snapshot_record(3, "A", "2026-03-02", severity="Serious")
    ) == [2]
    assert (
        process_and_get_alert_days(
            2, make_snapshot_record(4, "A", "2026-03-01", severity=None)
        )
        == []
    )


def add_up(rows):
    return rows.groupBy("id").sum("n").toDF("id", "n")


def test_merge_table_compacts_only_after_deltas_reach_base_size(spark, out_dir):
    def make_batch(num_rows):
        return spark.range(num_rows).selectExpr("id", "1L AS n")

    merge_table = MergeTable(spark, out_dir, "id", add_up).start_with(make_batch(4))
    writes = []
    for batch_id in (0, 1, 1, 2, 3):
        merge_table.merge(make_batch(2), batch_id)
        writes.append(merge_table.table.version().writes)
    assert writes == [[4, 2], [4, 2, 2], [4, 2, 2], [4], [4, 2]]
    merge_table.compact()
    assert (
        collect_sorted_rows(merge_table.table.read())
        == collect_sorted_rows(merge_table.read())
        == [(0, 5), (1, 5), (2, 1), (3, 1)]
    )
    assert merge_table.table.has_batch(3)


def test_small_deltas_are_compacted_without_rewriting_base(spark, out_dir, monkeypatch):
    monkeypatch.setattr("wayfeed.sources.merging.MAX_PENDING_WRITES", 2)
    merge_table = MergeTable(spark, out_dir, "id", add_up).start_with(
        spark.range(50).selectExpr("id", "1L AS n")
    )
    (base_dir,) = merge_table.table.version().folders
    for batch_id in range(4):
        merge_table.merge(spark.range(1).selectExpr("id", "1L AS n"), batch_id)
    assert (
        merge_table.table.version().folders[0],
        merge_table.table.version().writes,
    ) == (base_dir, [50, 1, 1])
    assert collect_sorted_rows(merge_table.read())[:2] == [(0, 5), (1, 1)]


def test_small_batch_reads_and_writes_only_affected_keys(spark, tmp_path):
    ids = [f"RD-{i:06}" for i in range(0, 90_000, 100)]
    gold = StreamingGold(
        frame(spark, "road_disruptions", map(disruption, ids)), f"{tmp_path}/gold"
    )
    alerts = SeverityAlerts(spark, f"{tmp_path}/alerts")
    alerts.handle(
        frame(
            spark,
            "disruption_snapshots",
            [
                make_snapshot_record(1, disruption_id, "2026-03-01")
                for disruption_id in ids
            ],
        ),
        0,
    )
    updates = [
        make_snapshot_record(2, disruption_id, "2026-03-02", severity="Serious")
        for disruption_id in (ids[0], ids[-1])
    ]
    batch_df = frame(spark, "disruption_snapshots", updates)
    for job in (gold, alerts):
        job.handle(batch_df, 1)
    for table in ("gold/road_disruptions", "alerts/listings", "alerts/alerts"):
        assert Table(spark, f"{tmp_path}/{table}").version().writes == [900, 2]
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "LessThanOrEqual(id,RD-000000)" in get_physical_plan(
            gold.silver.rows.read_keys(KeySet(batch_df, "id"))
        )


@pytest.mark.parametrize("job", ["stream_daily_stats", "stream_upsert_partial"])
def test_reports_and_views_read_stream_output_without_duplicate_ids(
    spark, awkward_data, out_dir, job
):
    result_df = JOBS[job](spark, awkward_data, out_dir)
    view_df = JOBS["disruption_analysis_view"](spark, out_dir)
    assert view_df.count() == view_df.select("id").distinct().count()
    if job == "stream_daily_stats":
        stored_df = Table(spark, f"{out_dir}/gold").read().select(*result_df.columns)
        assert (
            collect_sorted_rows(JOBS["daily_road_stats"](spark, out_dir).dropna())
            == collect_sorted_rows(result_df)
            == collect_sorted_rows(stored_df)
        )
    else:
        assert collect_sorted_rows(view_df) == collect_sorted_rows(
            DISRUPTION_ANALYSIS.of(result_df)
        )


def test_modified_single_file_source_raises(spark, tmp_path, out_dir):
    records = [
        make_snapshot_record(1, "A", "2026-03-01"),
        make_snapshot_record(2, "B", "2026-03-02"),
    ]
    data_dir = write_tables(tmp_path / "data", disruption_snapshots=records[:1])
    assert [
        JOBS["stream_upsert_full"](spark, data_dir, out_dir).count() for _ in range(2)
    ] == [1, 1]
    with pytest.raises(ValueError, match="has changed"):
        JOBS["stream_upsert_full"](
            spark,
            write_tables(tmp_path / "data", disruption_snapshots=records),
            out_dir,
        )
