"""Tests for the bus reports, using a few synthetic predictions and hand-computed expected results."""

from datetime import date, timedelta

from pytest import approx

from tests.support import (
    at,
    disruption,
    frame,
    get_physical_plan,
    point_at,
    collect_sorted_rows,
    settings,
    stop_at,
)
from wayfeed.operators import sessions
from wayfeed.plans import journeys, stops
from wayfeed.plans.journeys import stop_visits
from wayfeed.plans.waits import line_wait_stats

MIDNIGHT = at("2026-03-02")
ROUTE_STOPS = [
    {
        "lineid": "7",
        "direction": "in",
        "stop_seq": 5 * n,
        "stop_id": n,
        "stationname": f"S{n}",
    }
    for n in (1, 2)
]


def after_midnight(seconds):
    return MIDNIGHT + timedelta(seconds=seconds)


def make_prediction(poll_offset, vehicle_id, eta_seconds, stop="S1", **fields):
    """Build an arrival prediction polled ``poll_offset`` seconds after midnight."""
    key_fields = {
        "lineid": "7",
        "direction": "in",
        "stationname": stop,
        "vehicleid": vehicle_id,
    }
    return {
        **key_fields,
        "snapshot_ts": after_midnight(poll_offset),
        "timetostation": eta_seconds,
        **fields,
    }


def test_arrivals_board_uses_latest_poll_and_deduplicates_vehicles(run_job):
    rows = [
        make_prediction(0, "old", 1),
        make_prediction(60, "B", 30),
        make_prediction(60, "A", 30),
        make_prediction(60, "A", 40),
        make_prediction(60, "C", 90),
    ]
    rows += [make_prediction(120, "implausible", 3601), make_prediction(120, "", 5)]
    assert [
        row[3:]
        for row in run_job("next_arrivals_board", {"buses": 2}, arrival_snapshots=rows)
    ] == [
        (1, "A", after_midnight(60), 30, after_midnight(90)),
        (2, "B", after_midnight(60), 30, after_midnight(90)),
    ]


def test_wait_stats_use_earliest_arrival_per_poll_but_count_all_vehicles(run_job):
    rows = [
        make_prediction(0, "A", 0),
        make_prediction(0, "S1", 500),
        make_prediction(3599, "A", 100),
        make_prediction(86_400, "A", 500),
        make_prediction(9, "C", -1),
    ]
    assert run_job("line_wait_stats", arrival_snapshots=rows) == [
        ("7", "in", 0, 3, 200, 100, approx(420), 2)
    ]


def test_tied_arrivals_have_zero_headway_and_one_minute_is_not_bunching(run_job):
    rows = [
        make_prediction(0, vehicle_id, seconds)
        for vehicle_id, seconds in (("A", 10), ("B", 10), ("C", 70), ("D", 190))
    ]
    assert run_job(
        "headways_and_bunching",
        arrival_snapshots=[
            *rows,
            make_prediction(-1, "A", 5),
            make_prediction(-1, "B", 5),
        ],
    ) == [
        ("7", "in", date(2026, 3, 1), 1, 0, 0, 1, None),
        ("7", "in", date(2026, 3, 2), 3, 60, 120, 1, 50),
    ]


# Three visits: one spanning midnight with a gap of exactly ten minutes, one after an ETA jump, one after a longer gap.
APPROACH_PREDICTIONS = [
    make_prediction(-500, "A", 600),
    make_prediction(100, "A", 140),
    make_prediction(160, "A", 20),
    make_prediction(170, "A", 611),
    make_prediction(771, "A", 181),
]


def test_visit_spans_midnight_and_ends_at_gap_or_eta_jump(run_job):
    assert [
        row[4:]
        for row in run_job("stop_visits", arrival_snapshots=2 * APPROACH_PREDICTIONS)
    ] == [
        (after_midnight(-500), after_midnight(160), 3, after_midnight(180), True),
        (after_midnight(170), after_midnight(170), 1, after_midnight(781), False),
        (after_midnight(771), after_midnight(771), 1, after_midnight(952), False),
    ]


def test_errors_are_measured_against_last_prediction_of_confirmed_visit(run_job):
    actual = run_job(
        "prediction_error_by_horizon", arrival_snapshots=APPROACH_PREDICTIONS
    )
    assert actual == [("7", 0, 1, -60, 60, 1), ("7", 10, 1, 80, 80, 0)]


def test_travel_time_requires_same_vehicle_at_both_stops_in_order(run_job):
    etas_by_bus = {"A": (10, 40), "B": (10, 110), "C": (50, 50), "D": (10, None)}
    rows = [
        make_prediction(0, bus, seconds, f"S{n}")
        for bus, etas in etas_by_bus.items()
        for n, seconds in enumerate(etas, 1)
    ]
    actual = run_job(
        "segment_travel_times", arrival_snapshots=rows, route_stops=2 * ROUTE_STOPS
    )
    assert actual == [("7", "in", 5, 1, 2, 2, 65, 65)]


def test_trip_ends_on_direction_change(run_job):
    rows = [
        make_prediction(-300, "A", 5),
        make_prediction(-300, "A", 99, "S2"),
        make_prediction(300, "A", 5, "S2"),
        make_prediction(301, "A", 9, direction="out"),
    ]
    assert run_job("vehicle_trips", arrival_snapshots=rows) == [
        ("A", after_midnight(-300), after_midnight(300), "7", "in", "S1", "S2", 2),
        ("A", after_midnight(301), after_midnight(301), "7", "out", "S1", "S1", 1),
    ]


def test_disrupted_waits_include_start_time_and_exclude_end_time(run_job):
    wait_by_hour = {7: 1, 8: 20, 9: 40, 10: 3}
    tables = {
        "arrival_snapshots": [
            *(
                make_prediction(3600 * h, None, wait)
                for h, wait in wait_by_hour.items()
            ),
            make_prediction(30_000, "A", 5, "S2"),
        ],
        "road_disruptions": [
            disruption(disruption_id, point=point_at(149)) for disruption_id in "AB"
        ],
        "bus_stops": [stop_at(1, 0), stop_at(2, 300)],
    }
    actual = run_job("bus_waits_near_disruptions", route_stops=ROUTE_STOPS, **tables)
    assert actual == [("7", False, 3, 3), ("7", True, 2, 30)]


def test_predictions_are_scanned_and_shuffled_once(spark, awkward_data, monkeypatch):
    plans = []
    monkeypatch.setattr(
        sessions, "checkpoint", lambda df: plans.append(get_physical_plan(df)) or df
    )
    stop_visits(spark, awkward_data)
    assert [plan.count(") Exchange") for plan in plans] == [1]
    assert (
        get_physical_plan(line_wait_stats(spark, awkward_data)).count(") Scan parquet")
        == 1
    )


def test_long_disruptions_are_merged_as_single_rows_and_cover_every_polled_day(
    run_job, monkeypatch
):
    original_merge = stops._merge_periods
    input_row_counts = []
    monkeypatch.setattr(
        stops,
        "_merge_periods",
        lambda df, keys: input_row_counts.append(df.count())
        or original_merge(df, keys),
    )
    day_seconds = 86_400
    spans = [
        [after_midnight(day_seconds * n).isoformat() for n in span]
        for span in ((0, 100), (10, 20), (100, 200), (250, 400))
    ]
    tables = {
        "arrival_snapshots": [
            make_prediction(day_seconds * n, "A", n)
            for n in (0, 50, 100, 200, 220, 350)
        ],
        "road_disruptions": [
            disruption(start, startdatetime=start, enddatetime=end, point=point_at(0))
            for start, end in spans
        ],
        "bus_stops": [stop_at(1, 0), stop_at(2, 300)],
    }
    actual = run_job("bus_waits_near_disruptions", route_stops=ROUTE_STOPS, **tables)
    assert actual == [("7", False, 2, 210), ("7", True, 4, 125)]
    assert input_row_counts == [len(spans)]


def test_travel_times_shuffle_once_when_network_is_too_large_to_broadcast(
    spark, nothing_is_small
):
    stop_etas = [("S1", 10), ("S1", 25), ("S2", 40), ("S2", 90), ("S3", 99)]
    rows = [
        make_prediction(poll, bus, seconds, stop)
        for poll in range(20)
        for bus in "AB"
        for stop, seconds in stop_etas
    ]
    segments_df = journeys.assign_segment_ids(
        journeys.route_segments(frame(spark, "route_stops", ROUTE_STOPS))
    )
    travel_times_df = journeys.compute_travel_times(
        frame(spark, "arrival_snapshots", rows), segments_df
    )
    assert get_physical_plan(travel_times_df).count(") Exchange") == 1
    assert collect_sorted_rows(travel_times_df, "seconds") == 40 * [(30,)]


def test_unpolled_lines_are_filtered_before_segmentation(run_job, monkeypatch):
    original_route_segments = journeys.route_segments
    segmented_lines = set()
    monkeypatch.setattr(
        journeys,
        "route_segments",
        lambda df: segmented_lines.update(collect_sorted_rows(df, "lineid"))
        or original_route_segments(df),
    )
    rows = [make_prediction(0, "A", 10), make_prediction(0, "A", 40, "S2")]
    routes = [*ROUTE_STOPS, *({**stop, "lineid": "8"} for stop in ROUTE_STOPS)]
    actual = run_job("segment_travel_times", arrival_snapshots=rows, route_stops=routes)
    assert actual == [("7", "in", 5, 1, 2, 1, 30, 30)]
    assert segmented_lines == {("7",)}


def test_sessionize_trips_repartitions_to_bound_task_size_before_sorting(
    spark, monkeypatch
):
    plans = []
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        sessions, "checkpoint", lambda df: plans.append(get_physical_plan(df)) or df
    )
    rows = [
        make_prediction(poll, "A", 5, f"S{n}")
        for poll in range(num_tasks)
        for n in range(10)
    ]
    with settings(spark, {"spark.wayfeed.rowsPerTask": "10"}):
        actual = collect_sorted_rows(
            journeys.sessionize_trips(
                frame(spark, "arrival_snapshots", rows).coalesce(1)
            )
        )
    assert actual == [
        (
            "A",
            after_midnight(0),
            after_midnight(num_tasks - 1),
            "7",
            "in",
            "S0",
            "S0",
            num_tasks,
        )
    ]
    assert f"{num_tasks}), REPARTITION_BY_NUM" in plans[0].partition(") Sort")[0]
