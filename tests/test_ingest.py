"""Tests for response ingestion: outputs, quarantined data, failure recovery and idempotency."""

import json
from pathlib import Path

import pytest

from tests.support import (
    assert_matches_sql,
    at,
    disruption,
    frame,
    response,
    collect_sorted_rows,
    write_tables,
)
from wayfeed.plans import bronze, gold, ingest
from wayfeed.sources.run_log import RunLog
from wayfeed.sources.table import Table

DEFAULT_FIELDS = {
    "startDateTime": "2026-04-01",
    "endDateTime": "2026-04-02",
    "category": "Crashes",
    "severity": "Serious",
}


@pytest.fixture
def data_dir(tmp_path):
    """Write synthetic responses: valid loads, an empty snapshot, a rejected load, a truncated body and an HTTP error."""
    responses = [
        response(1, "2026-04-02", [{"id": "A", **DEFAULT_FIELDS}, {"id": "B"}]),
        response(2, "2026-04-03", []),
        response(3, "2026-04-04", [{"id": "C"}, {"id": "C"}]),
        response(4, "2026-04-04", '[{"id":"D"'),
        response(5, "2026-04-04", [{"id": "E"}], http_status=503),
        response(6, "2026-04-04", {"id": "B"}),
    ]
    return write_tables(
        tmp_path / "data", road_responses=responses, road_disruptions=[disruption("Z")]
    )


def test_extract_preserves_json_text_of_values(spark, tmp_path):
    body = '[{"id":7.0,"severity":true,"location":{"a":1},"comments":"\\"point\\":[1.0]","point":[0.000510,51.0,1e2]}]'
    records_df = bronze.road_feed_extract(
        spark, write_tables(tmp_path, road_responses=[response(1, "2026-04-02", body)])
    )
    expected = ("7.0", "true", None, '"point":[1.0]', "[0.000510, 51.0, 1e2]")
    assert collect_sorted_rows(
        records_df, "id", "severity", "location", "comments", "point"
    ) == [expected]


def test_ingestion_writes_json_and_csv_and_quarantines_invalid_responses(
    spark, data_dir, out_dir
):
    result_df = ingest.road_ingest_full(spark, data_dir, out_dir)
    assert collect_sorted_rows(result_df, "table_name", "id") == [
        *(("accumulated", name) for name in "ABZ"),
        ("current", "B"),
    ]

    for file_format in ("json", "csv"):
        partitions = {
            file.parent.name
            for file in Path(out_dir, file_format).rglob(f"part-*.{file_format}")
        }
        assert partitions == {
            "snapshot_name=20260402_000000",
            "snapshot_name=20260404_000000",
        }
    first_line = next(Path(out_dir, "json").rglob("part-*")).read_text().splitlines()[0]
    assert json.loads(first_line)["lastModDateTime"] is None

    unusable_df = Table(spark, f"{out_dir}/unusable_responses/road_disruption").read()
    assert collect_sorted_rows(unusable_df, "http_status", "problem") == [
        (200, "malformed_body"),
        (503, "error_status"),
    ]
    rejected_df = Table(spark, f"{out_dir}/rejected_loads/by_response_id").read()
    assert collect_sorted_rows(rejected_df, "response_id", "reasons") == [
        (3, ["repeated_id"])
    ]


def test_later_empty_snapshot_clears_only_current_table(
    spark, data_dir, tmp_path, out_dir
):
    ingest.road_ingest_full(spark, data_dir, out_dir)
    later_data_dir = write_tables(
        tmp_path / "later", road_responses=[response(7, "2026-04-05", [])]
    )
    result_df = ingest.road_ingest_full(spark, later_data_dir, out_dir)
    assert collect_sorted_rows(result_df, "table_name", "id") == [
        ("accumulated", name) for name in "ABZ"
    ]
    assert collect_sorted_rows(gold.daily_road_stats(spark, out_dir), "category") == [
        ("Crashes",),
        ("Roadworks",),
    ]


def test_interrupted_run_resumes_from_failed_stage(
    spark, data_dir, out_dir, monkeypatch
):
    def simulate_outage(*_):
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(ingest, "refresh_gold", simulate_outage)
        ingest.feed_to_gold_run(spark, data_dir, out_dir)
    assert_matches_sql(
        ingest.feed_to_gold_run(spark, data_dir, out_dir), "feed_to_gold_run", data_dir
    )
    assert [
        (entry["stage"], entry["status"], entry.get("rows"))
        for entry in RunLog(spark, out_dir).entries()
    ] == [
        ("bronze", "succeeded", 5),
        ("silver", "succeeded", 3),
        ("gold", "failed", None),
        ("gold", "succeeded", 2),
    ]


@pytest.mark.parametrize(
    "job",
    [bronze.road_feed_extract, bronze.bus_arrivals_ingest],
)
def test_bronze_job_is_idempotent(spark, awkward_data, out_dir, job):
    job(spark, awkward_data, out_dir)
    assert_matches_sql(job(spark, awkward_data, out_dir), job.__name__, awkward_data)


def test_inferred_schema_includes_keys_from_all_records(spark):
    records = [
        {
            "lineId": "007",
            "seconds": 5,
            "timing": {"read": "now", "lag": 0.5},
            "VOID": None,
        },
        {"seconds": "due", "odd key: OBJECT": [1, 2]},
    ]
    responses_df = frame(
        spark,
        "arrival_responses",
        [response(1, "2026-04-02", records), response(2, "2026-04-02", [1])],
    )
    flattened_df = bronze.flatten_with_inferred_schema(responses_df).drop(
        "response_id", "snapshot_ts"
    )
    null_row = dict.fromkeys(flattened_df.columns)
    assert [row.asDict() for row in flattened_df.orderBy("seconds").collect()] == [
        null_row
        | {
            "lineId": "007",
            "seconds": "5",
            "timing_read": "now",
            "timing_lag": 0.5,
            "VOID": None,
        },
        null_row | {"seconds": "due", "odd key: OBJECT": [1, 2]},
    ]
    assert bronze.flatten_with_inferred_schema(
        responses_df, ["towards", "lineId"]
    ).columns == ["response_id", "snapshot_ts", "lineId"]


def test_flattened_arrivals_match_records_parsed_with_explicit_schema(
    spark, sample_data
):
    data_dir = str(sample_data / "sf0.001")
    columns = ("response_id", "vehicleid", "stationname", "lineid")
    flattened_df = bronze.flatten_arrival_records(spark, data_dir)
    assert {"platform", "timing_read"} <= set(flattened_df.columns)
    assert collect_sorted_rows(flattened_df, *columns) == collect_sorted_rows(
        bronze.bus_arrivals_ingest(spark, data_dir), *columns
    )


def test_preserves_numeric_literals_in_any_field_and_layout(run_job):
    body = '{"id":1.50,"category":1e2,"severity":0.00051,"location":[-0.10],"point":[\n0.00051,\n51.50,\n1.0,\n2.0\n]}'
    (row,) = run_job(
        "road_feed_extract", road_responses=[response(1, "2026-04-02", body)]
    )
    assert (*row[2:6], row[-1]) == (
        "1.50",
        "1e2",
        "0.00051",
        "[-0.10]",
        "[0.00051, 51.50, 1.0, 2.0]",
    )


def test_malformed_body_cannot_bypass_validation_via_json_injection(run_job):
    # Synthetic malformed bodies.
    bodies = [
        '[{"id":"X"}]],"x":[1',
        '[{}],"x":null',
        '[{}],"value":[{}]',
        "[{}]}}",
        "[{1:2}]",
        '[{"id":01}]',
        "[1]",
    ]
    responses = [
        response(response_id, "2026-04-02", body)
        for response_id, body in enumerate(bodies)
    ]
    assert run_job("road_feed_extract", road_responses=responses) == []


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (bronze.road_feed_extract, "road_responses"),
        (bronze.bus_arrivals_ingest, "arrival_responses"),
    ],
)
def test_bronze_job_returns_only_records_from_current_batch(
    spark, tmp_path, out_dir, job, table
):
    for response_id in (1, 2):
        data_dir = write_tables(
            tmp_path / str(response_id),
            **{table: [response(response_id, "2026-04-02", [{}])]},
        )
        assert collect_sorted_rows(job(spark, data_dir, out_dir), "response_id") == [
            (response_id,)
        ]
