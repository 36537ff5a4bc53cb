"""Tests for sketch-based estimates against exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import collect_sorted_rows, run_sql
from wayfeed.plans.sketches import (
    QUANTILES,
    approx_arrival_quantiles,
    approx_fleet_counts,
    estimate_fleet_counts,
    fleet_sketches,
)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, sample_data, awkward_data):
    return str(sample_data / "sf0.01") if request.param == "sample" else awkward_data


def test_approx_fleet_counts_are_within_tolerance_at_every_cube_level(spark, data_dir):
    exact_sql = """SELECT lineid, snapshot_ts::DATE, count(*), count(DISTINCT vehicleid) FROM arrival_snapshots
        WHERE lineid != '' AND vehicleid != '' GROUP BY CUBE (1, 2)"""
    rows = (tuple(row.values()) for row in run_sql(exact_sql, data_dir).to_pylist())
    expected = {
        (line, day): (count, pytest.approx(fleet_size, rel=0.05, abs=2))
        for line, day, count, fleet_size in rows
    }
    assert {
        row[:2]: row[2:]
        for row in collect_sorted_rows(approx_fleet_counts(spark, data_dir))
    } == expected


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    columns = (
        "'x1' AS lineid",
        "string(id) AS vehicleid",
        "TIMESTAMP_NTZ'2026-03-01' AS snapshot_ts",
    )
    sketches_df = fleet_sketches(spark.range(300_000).selectExpr(*columns))
    assert len(sketches_df.first().sketch) < 20_000
    assert estimate_fleet_counts(sketches_df).first().vehicles == pytest.approx(
        300_000, rel=0.03
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact_sql = """SELECT lineid, list(timetostation ORDER BY timetostation) AS seconds FROM arrival_snapshots
        WHERE lineid != '' AND timetostation >= 0 GROUP BY ROLLUP (lineid)"""
    seconds_by_line = {
        row["lineid"]: row["seconds"]
        for row in run_sql(exact_sql, data_dir).to_pylist()
    }
    result = collect_sorted_rows(approx_arrival_quantiles(spark, data_dir))
    assert {line: count for line, count, *_ in result} == {
        line: len(seconds) for line, seconds in seconds_by_line.items()
    }
    for line, count, *estimates in result:
        for quantile, estimate in zip(QUANTILES.values(), estimates, strict=True):
            lower_rank = bisect_left(seconds_by_line[line], estimate)
            upper_rank = bisect_right(seconds_by_line[line], estimate)
            assert lower_rank < upper_rank
            assert lower_rank <= (quantile + 0.005) * count
            assert upper_rank >= (quantile - 0.005) * count
