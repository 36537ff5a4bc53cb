"""Tests that job options affect the output, using synthetic rows."""

from datetime import date

import pytest

from tests.support import at, disruption, make_snapshot_record, point_at, response

ROWS = [
    disruption(name, point=point_at(east))
    for name, east in (("A", 0), ("B", 300), ("C", 600))
]
TABLES = {
    "road_disruptions": ROWS,
    "disruption_snapshots": [
        make_snapshot_record(1, "A", "2026-03-02"),
        make_snapshot_record(2, "A", "2026-03-04", severity="Serious"),
    ],
    "arrival_responses": [response(1, "2026-04-02", [{"a": 1, "b": 2}])],
}


@pytest.mark.parametrize(
    ("job", "options", "default_rows", "rows"),
    [
        (
            "fact_start_range",
            {"start": at("2026-03-02T08:00"), "end": at("2026-03-02T08:01")},
            0,
            3,
        ),
        ("fact_box_search", {"box": (10, 0, 10.003, 0)}, 0, 2),
        ("fact_radius_search", {"longitude": 10, "latitude": 0, "metres": 299}, 0, 1),
        ("clashing_disruptions", {"metres": 301.0}, 0, 2),
        ("gold_daily_refresh", {"run_at": at("2026-03-04")}, 2, 1),
        ("duration_model", {"cutoff": at("2027-01-01")}, 3, 0),
        ("severity_classifier", {"cutoff": at("2027-01-01")}, 3, 0),
    ],
)
def test_options_change_row_count(run_job, job, options, default_rows, rows):
    assert [
        len(run_job(job, job_options, **TABLES)) for job_options in ({}, options)
    ] == [default_rows, rows]


def test_spatial_clustering_options(run_job):
    clusters = run_job(
        "hotspot_clusters",
        {"metres": 301.0, "min_disruptions": 3},
        road_disruptions=ROWS,
    )
    assert clusters == [
        ("A", "border", "B", 3),
        ("B", "core", "B", 3),
        ("C", "border", "B", 3),
    ]
    assert (
        len(
            {
                row[-2:]
                for row in run_job(
                    "response_zones", {"zones": 2}, road_disruptions=ROWS
                )
            }
        )
        == 2
    )


def test_forecast_covers_requested_horizon(run_job):
    rows = [
        disruption(str(i), startdatetime=f"2026-01-{1 + i % 28:02}") for i in range(280)
    ]
    result = run_job(
        "daily_count_forecast",
        {"first_day": date(2026, 1, 29), "days": 2},
        road_disruptions=rows,
    )
    assert [row[1] for row in result] == [date(2026, 1, 29), date(2026, 1, 30)]


def test_column_selection_point_order_and_run_time_options(run_job):
    assert run_job("flatten_arrival_records", {"wanted": ["b"]}, **TABLES) == [
        (1, at("2026-04-02"), 2)
    ]
    assert run_job("traffic_analysis_view", {"point_order": "lon_lat"}, **TABLES)[0][
        3:5
    ] == (0, 10)
    assert run_job(
        "gold_single_run", {"run_at": at("2027-01-01"), "prune": True}, **TABLES
    )[0][-1] == at("2027-01-01")
