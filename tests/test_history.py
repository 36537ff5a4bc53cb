"""Tests for snapshot history storage and the change feed."""

from tests.support import (
    at,
    frame,
    make_snapshot_record,
    get_physical_plan,
    collect_sorted_rows,
)
from wayfeed.plans.history import SnapshotHistory, build_change_feed


def make_snapshots_df(spark, *rows):
    return frame(spark, "disruption_snapshots", rows)


def test_late_rows_append_to_their_snapshot_and_rewrite_preserves_other_snapshots(
    spark, out_dir
):
    history = SnapshotHistory(spark, out_dir)
    first_row = make_snapshot_record(1, "A", "2026-03-01")
    second_row = make_snapshot_record(2, "A", "2026-03-01T00:00:00.5")
    late_row = make_snapshot_record(3, "B", "2026-03-01", landed_at=at("2026-03-04"))
    assert (
        history.store(make_snapshots_df(spark, first_row, first_row, second_row)) == 2
    )
    assert history.store(make_snapshots_df(spark, first_row, late_row)) == 1
    assert collect_sorted_rows(history.read(at("2026-03-01")), "id") == [("A",), ("B",)]
    assert "= 20260301_000000" in get_physical_plan(history.read(at("2026-03-01")))

    second_snapshot_files = {
        file for file in history.read().inputFiles() if "20260301_000000_5" in file
    }
    history.rewrite(make_snapshots_df(spark, late_row))
    assert collect_sorted_rows(history.read(), "record_id") == [(2,), (3,)]
    assert second_snapshot_files
    assert second_snapshot_files < set(history.read().inputFiles())


def test_change_feed_tracks_disruption_removal_and_reappearance(spark):
    snapshots_df = make_snapshots_df(
        spark,
        make_snapshot_record(1, "A", "2026-03-01"),
        make_snapshot_record(2, "A", "2026-03-02"),
        make_snapshot_record(3, "A", "2026-03-03", comments=None, severity="Serious"),
        make_snapshot_record(4, None, "2026-03-04"),
        make_snapshot_record(5, "A", "2026-03-05"),
    )
    assert collect_sorted_rows(
        build_change_feed(snapshots_df).selectExpr(
            "day(snapshot_ts)", "change_type", "changed_fields"
        )
    ) == [
        (1, "new", None),
        (3, "changed", "severity,comments"),
        (4, "gone", None),
        (5, "returned", None),
    ]
