"""Tests for the road and geospatial reports, using small synthetic inputs and hand-computed expected results."""

from datetime import date

from pytest import approx

from tests.support import at, disruption, point_at, stop_at


def make_timed_disruption(disruption_id, start, end, **fields):
    return disruption(
        disruption_id,
        startdatetime=f"2026-{start}",
        enddatetime=f"2026-{end}",
        **fields,
    )


def test_adjacent_intervals_form_one_episode_and_are_not_concurrent(run_job):
    rows = [
        make_timed_disruption("A", "03-01T08:00:00", "03-01T10:00:00"),
        make_timed_disruption("B", "03-01T11:00:00+01:00", "03-01T12:00:00"),
        make_timed_disruption("C", "03-01T11:00:00", "03-01T11:30:00"),
        make_timed_disruption("D", "03-01T23:00:00", "03-02T01:00:00"),
        make_timed_disruption("never in force", "03-01", "03-01"),
        disruption("no road", location="[] LANE"),
    ]
    assert run_job("corridor_occupancy", road_disruptions=rows) == [
        ("A1", 4, 6.0, 2, 2, at("2026-03-01T11:00"))
    ]


def test_roads_rank_by_score_then_count_and_retain_previous_rank_outside_top_n(run_job):
    starts = [("B", "Serious", "02-01"), ("A", None, "03-01T00:30:00+01:00")]
    starts += [
        ("B", "Moderate", "03-02"),
        ("A", "Minimal", "03-02"),
        ("A", "Minimal", "03-03"),
        ("B", "x", "05-01"),
    ]
    rows = [
        make_timed_disruption(
            str(i), start, "12-01", location=f"[{road}]", severity=severity
        )
        for i, (road, severity, start) in enumerate(starts)
    ]
    assert run_job(
        "corridor_monthly_ranking", {"places": 1}, road_disruptions=rows
    ) == [
        (date(2026, 2, 1), 1, "B", 1, 3, None),
        (date(2026, 3, 1), 1, "A", 2, 2, 2),
        (date(2026, 5, 1), 1, "B", 1, 0, None),
    ]


def test_disruption_is_counted_once_per_borough(run_job):
    rows = [
        make_timed_disruption(
            "A",
            "03-01",
            "03-01T10:00:00",
            location="X (N1) ( East, West,East, ) ",
            severity="Serious",
        ),
        make_timed_disruption("B", "03-01", "03-01T20:00:00", location="Y (East)"),
        make_timed_disruption("C", "03-02", "03-01", location="Z (East) road"),
    ]
    assert run_job("borough_stats", road_disruptions=rows) == [
        (None, 1, 0, None, None),
        ("East", 2, 1, 15.0, approx(19.0)),
        ("West", 1, 1, 10.0, 10.0),
    ]


def test_repeat_works_matches_latest_predecessor_and_breaks_ties_by_lowest_id(run_job):
    periods = {
        "B": ("01-01", "01-02"),
        "A": ("01-01", "01-02"),
        "C": ("01-02", "01-03"),
        "D": ("01-05", "01-06"),
    }
    periods["too late"] = ("01-08T00:00:01", "01-09")
    rows = [
        make_timed_disruption(
            name, *period, category="Digs", location=" " * len(name) + "X"
        )
        for name, period in periods.items()
    ]
    assert run_job(
        "repeat_works", {"category": "Digs", "within_days": 2}, road_disruptions=rows
    ) == [
        ("C", "X", at("2026-01-02"), "A", at("2026-01-02"), 0.0),
        ("D", "X", at("2026-01-05"), "C", at("2026-01-03"), 48.0),
    ]


def test_active_days_exclude_midnight_end_and_stop_at_last_load(run_job):
    rows = [
        make_timed_disruption("A", "02-27T18:00:00", "02-28"),
        make_timed_disruption("B", "02-28T23:00:00", "12-31"),
    ]
    assert run_job("daily_active_disruptions", road_disruptions=rows) == [
        (date(2026, 2, 27), "Roadworks", 1, 1, 6.0),
        (date(2026, 2, 28), "Roadworks", 1, 1, 1.0),
        (date(2026, 3, 1), "Roadworks", 1, 0, 24.0),
    ]


def test_start_hour_profile_ignores_utc_offset(run_job):
    rows = [
        make_timed_disruption(
            name, "03-01T23:30:00-05:00", "03-01T23:00:00", category=None
        )
        for name in "ABC"
    ]
    rows.append(make_timed_disruption("D", "03-02", "soon", category=None))
    result = run_job("start_hour_profile", road_disruptions=rows)
    assert result == [(None, 1, 0, 1, 0.25, None), (None, 7, 23, 3, 0.75, -30)]


def test_spike_requires_five_disruptions_and_uses_four_week_baseline(run_job):
    counts = {"01-01": 14, "01-29": 8, "02-27": 4}
    rows = [
        make_timed_disruption(f"{day}/{i}", day, day)
        for day, count in counts.items()
        for i in range(count)
    ]
    assert [
        row[2:] for row in run_job("daily_count_spikes", road_disruptions=rows)
    ] == [
        (14, 0, 0, True),
        (8, 0.5, approx(6.75**0.5), False),
        (4, 0, 0, False),
    ]


def test_rollup_averages_source_rows_and_distinguishes_null_groups_from_totals(run_job):
    rows = [
        disruption("A"),
        disruption("B"),
        make_timed_disruption(
            "C", "03-31T23:00:00-02:00", "04-01T07:00:00", severity=None
        ),
    ]
    march = date(2026, 3, 1)
    assert run_job("monthly_stats_rollup", road_disruptions=rows) == [
        (0, None, None, None, 3, 4.0),
        (1, march, None, None, 3, 4.0),
        (2, march, "Roadworks", None, 3, 4.0),
        (3, march, "Roadworks", None, 1, 8.0),
        (3, march, "Roadworks", "Minimal", 2, 2.0),
    ]


def test_grid_cells_are_floored_without_floating_point_error(run_job):
    categories = {"A": "b", "B": "a", "C": None, "D": None}
    rows = [
        disruption(name, point="[-0.001,0.29]", category=category)
        for name, category in categories.items()
    ]
    expected = [
        (level, -1, cell, 4, 4, "a")
        for level, cell in ((10, 2), (100, 29), (1000, 290))
    ]
    assert (
        run_job(
            "grid_heatmap", road_disruptions=[*rows, disruption("E", point="[0,91]")]
        )
        == expected
    )


def test_only_unambiguous_coordinate_corrections_are_proposed(run_job):
    points = {
        "fine": "[10,0]",
        "brackets": "[[10,0]]",
        "swapped": "[0,10]",
        "far": "[50,50]",
        "words": "here",
    }
    rows = [disruption(name, point=point) for name, point in points.items()]
    result = run_job(
        "misplaced_disruptions", road_disruptions=rows, bus_stops=[stop_at(1, 0)]
    )
    assert [(row[0], *row[2:]) for row in result] == [
        ("brackets", "stray_brackets", 10, 0),
        ("far", "outside_area", None, None),
        ("swapped", "swapped_axes", 10, 0),
        ("words", "unreadable", None, None),
    ]


def test_nearest_stops_breaks_ties_by_id_and_keeps_unmatched_disruptions(run_job):
    stops = [stop_at(9, 10), stop_at(3, 99), stop_at(2, 99), stop_at(4, 5101)]
    rows = [
        disruption("A", point=point_at(0)),
        disruption("B", point=point_at(5000)),
        disruption("C", point=""),
    ]
    assert run_job(
        "nearest_stops",
        {"count": 2, "metres": 100.0},
        road_disruptions=rows,
        bus_stops=stops,
    ) == [
        ("A", 1, 9, "Stop 9", approx(10, abs=0.01)),
        ("A", 2, 2, "Stop 2", approx(99, abs=0.01)),
        ("B", 0, None, None, None),
    ]


def test_disruption_near_multiple_stops_is_counted_once_per_line(run_job):
    stops = [stop_at(1, 0), stop_at(2, 49), stop_at(3, 51)]
    routes = [
        {"lineid": "7", "direction": direction, "stop_seq": n, "stop_id": n}
        for direction in "ab"
        for n in (1, 2, 3, 99)
    ]
    rows = [
        disruption(name, point=point_at(0), severity=name)
        for name in ("Serious", "other")
    ]
    result = run_job(
        "lines_affected",
        {"metres": 50.0},
        road_disruptions=rows,
        bus_stops=stops,
        route_stops=routes,
    )
    assert result == [("7", date(2026, 3, 1), 2, 2, 3)]
