"""Tests for the spatial jobs on spatially skewed data, checked against brute-force results."""

import random
from datetime import timedelta

import pytest

from tests.support import (
    METRES_PER_DEGREE,
    assert_matches_sql,
    at,
    disruption,
    great_circle_metres,
    point_at,
    collect_sorted_rows,
    stop_at,
    write_tables,
)
from wayfeed.operators import density, overlap
from wayfeed.operators.spatial import distance_join
from wayfeed.plans import duplicates, stops
from wayfeed.plans.duplicates import duplicate_report_groups
from wayfeed.plans.places import clashing_disruptions, hotspot_clusters


@pytest.mark.parametrize("metres", [1.0, 300.0])
def test_distance_join_finds_all_pairs_including_poles_and_antimeridian(spark, metres):
    rng = random.Random(4)
    spread = 3 * metres / METRES_PER_DEGREE
    points = [
        (rng.uniform(-180, 180), pole * (90 - rng.uniform(0, spread)))
        for pole in (1, -1)
        for _ in range(40)
    ]
    for longitude, latitude in ((180, 0), (0, 0), (0, 51.5)) * 40:
        lon_offset = rng.uniform(-spread, spread)
        lat_offset = rng.uniform(-spread, spread)
        points.append(
            ((longitude + lon_offset + 180) % 360 - 180, latitude + lat_offset)
        )
    df = spark.createDataFrame(
        [(n, *point) for n, point in enumerate(points)], ["id", "longitude", "latitude"]
    )
    expected = [
        (a, b)
        for a, x in enumerate(points)
        for b, y in enumerate(points)
        if great_circle_metres(x, y) <= metres
    ]
    assert (
        collect_sorted_rows(distance_join(df, df, metres), "id", "near_id") == expected
    )


def test_time_bucketing_finds_overlaps_in_dense_cells(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(overlap, "CROWDED_CELL_ROWS", 30)
    rng, rows = random.Random(5), []
    for i in range(400):
        start = rng.choice([at("1969-12-31"), at("2026-03-01")]) + timedelta(
            minutes=10 * rng.randint(0, 300)
        )
        end = start + timedelta(
            seconds=rng.choice([0.5, 600, 4800, 4801, 10**5, 10**7, 10**11])
        )
        point = (
            point_at(0, 0)
            if i % 2
            else point_at(rng.uniform(-900, 900), rng.uniform(-900, 900))
        )
        rows.append(
            disruption(
                f"D{i}",
                point=point,
                startdatetime=start.isoformat(),
                enddatetime=end.isoformat(),
            )
        )
    data_dir = write_tables(tmp_path, road_disruptions=rows)
    assert_matches_sql(
        clashing_disruptions(spark, data_dir), "clashing_disruptions", data_dir
    )


@pytest.mark.parametrize("finest_box_m", [1e-7, 100])
def test_dense_clusters_merge_exactly_when_closest_points_are_within_radius(
    spark, tmp_path, monkeypatch, finest_box_m
):
    monkeypatch.setattr(density, "_FINEST_BOX_M", finest_box_m)
    monkeypatch.setattr(density, "SPARSE_PATCH_SITES", 5)
    rng, points, east_m = random.Random(6), [], 0.0
    # Dense clusters two metres wide, whose closest points are just inside or just outside the clustering radius.
    for gap in (99.99, 100.01, 99.9, 60, 100.5, 99.999, 0):
        points += [
            (east_m + rng.uniform(0.2, 1.8), rng.uniform(-1, 1)) for _ in range(40)
        ] + [(east_m, 0), (east_m + 2, 0)]
        east_m += 2 + gap
    points += [(1, 95), (1, 190), (1, 290), *[(2000, 0)] * 30]
    rng.shuffle(points)
    rows = [
        disruption(f"D{i}", point=point_at(*point)) for i, point in enumerate(points)
    ]
    data_dir = write_tables(tmp_path, road_disruptions=rows)

    clusters_df = hotspot_clusters(spark, data_dir)
    assert collect_sorted_rows(clusters_df.select("cluster_size").distinct()) == [
        (None,),
        (30,),
        (84,),
        (86,),
        (126,),
    ]
    assert_matches_sql(clusters_df, "hotspot_clusters", data_dir)


def test_finds_all_duplicates_in_skewed_block(spark, tmp_path):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(22)]
    # Synthetic comments: exact duplicates, near-duplicates with a serial number, and many that overlap by chance.
    comments = ["burst main floods road"] * 60 + [
        f"one two three four five six ref{i}" for i in range(60)
    ]
    comments += [
        " ".join(rng.sample(vocabulary, rng.randint(1, 10))) for _ in range(300)
    ]
    rows = [
        disruption(
            f"D{i}",
            comments=text,
            point=point_at(rng.choice([0, 0, 60, 120]), 0),
            startdatetime=rng.choice(
                [
                    "2026-03-02T08:00:00",
                    "2026-03-02T09:00:00",
                    "2026-03-02T09:00:00.001",
                ]
            ),
        )
        for i, text in enumerate(comments)
    ]
    data_dir = write_tables(tmp_path, road_disruptions=rows)

    groups_df = duplicate_report_groups(spark, data_dir)
    assert groups_df.select("group_id").distinct().count() > 5
    assert_matches_sql(groups_df, "duplicate_report_groups", data_dir)


def test_large_non_matching_groups_generate_no_candidate_pairs(
    spark, tmp_path, monkeypatch
):
    original_join = duplicates._meet_other_families
    pair_dfs = []
    monkeypatch.setattr(
        duplicates,
        "_meet_other_families",
        lambda *args: pair_dfs.append(original_join(*args)) or pair_dfs[-1],
    )
    rows = [
        disruption(
            f"{start_time}/{n}",
            point=point_at(n / 100),
            startdatetime=f"2026-03-02T{start_time}:00",
        )
        for start_time in ("08:00", "09:01")
        for n in range(300)
    ]
    groups_df = duplicate_report_groups(
        spark, write_tables(tmp_path, road_disruptions=rows)
    )
    assert collect_sorted_rows(groups_df.drop("id").distinct()) == [
        ("08:00/0", 300),
        ("09:01/0", 300),
    ]
    assert pair_dfs[0].isEmpty()


def test_nearest_stops_searches_small_radius_first_in_dense_areas(
    spark, tmp_path, monkeypatch
):
    rng, pair_dfs = random.Random(8), []
    monkeypatch.setattr(
        stops,
        "distance_join",
        lambda *args: pair_dfs.append(distance_join(*args)) or pair_dfs[-1],
    )
    points = [(rng.uniform(0, 300), rng.uniform(0, 300)) for _ in range(4000)]
    rows = [
        disruption(str(n), point=point_at(*point))
        for n, point in enumerate([*points[:2000], (700, 0), (900, 0)])
    ]
    dense_stops = [
        stop_at(stop_id, *point) for stop_id, point in enumerate(points[2000:])
    ]
    data_dir = write_tables(tmp_path, road_disruptions=rows, bus_stops=dense_stops)
    assert_matches_sql(stops.nearest_stops(spark, data_dir), "nearest_stops", data_dir)
    assert sum(df.count() for df in pair_dfs) < 50 * len(rows)
