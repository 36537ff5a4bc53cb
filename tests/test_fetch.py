"""Tests for fetching from a live or recorded service. The API key and URL are fake."""

import io
import urllib.error
import uuid
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    disruption,
    frame,
    get_physical_plan,
    response,
    collect_sorted_rows,
    write_tables,
)
from wayfeed.plans import live_ingest
from wayfeed.plans.bronze import ARRIVAL_FEED, BronzeWriter
from wayfeed.plans.fetch import fetch_requests
from wayfeed.schemas import SILVER_COLUMNS
from wayfeed.sources.service import HttpService, RecordedService
from wayfeed.sources.table import Table

API_KEY = "made-up key"


def make_road_responses_df(spark, rows):
    return frame(spark, "road_responses", rows).withColumn("feed", lit("road"))


def make_fake_urlopen(calls_dir: Path):
    """Return a fake ``urlopen`` that logs each call to a file, since it runs in worker processes."""

    def fake_urlopen(url, timeout):
        is_retry = any(
            call_file.read_text() == url for call_file in calls_dir.iterdir()
        )
        (calls_dir / uuid.uuid4().hex).write_text(url)
        if "/down?" in url or ("/flaky?" in url and not is_retry):
            raise TimeoutError
        if "/gone?" in url:
            raise urllib.error.HTTPError(url, 404, "Not Found", None, io.BytesIO(b"{}"))
        body = b'[{"id":"A"},{"id":"B"}]' if "/full?" in url else b"[]"
        http_response = io.BytesIO(b'[{"id":' if "/cut?" in url else body)
        http_response.status = 200
        return http_response

    return fake_urlopen


def test_retries_failures_once_and_fetches_only_new_requests_on_rerun(
    spark, tmp_path, out_dir
):
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()
    service = HttpService(
        "https://feed.invalid/", connections=2, open_url=make_fake_urlopen(calls_dir)
    )
    endpoints = ("cut", "down", "fine", "fine", "flaky", "gone", "new")
    requests_df = make_road_responses_df(
        spark, [response(1, "2026-04-02", None, endpoint=name) for name in endpoints]
    )

    responses_df = fetch_requests(
        requests_df.filter("endpoint != 'new'"), service, out_dir, API_KEY
    )
    assert collect_sorted_rows(
        responses_df, "endpoint", "calls", "succeeded", "http_status"
    ) == [
        ("cut", 2, False, 200),
        ("down", 2, False, None),
        ("fine", 1, True, 200),
        ("flaky", 2, True, 200),
        ("gone", 2, False, 404),
    ]
    urls = [call_file.read_text() for call_file in calls_dir.iterdir()]
    assert len(urls) == 9
    assert "https://feed.invalid/fine?area=1&app_key=made-up+key" in urls
    assert "made-up" not in str(Table(spark, f"{out_dir}/answers").read().collect())

    assert fetch_requests(requests_df, service, out_dir, API_KEY).count() == 6
    assert len(list(calls_dir.iterdir())) == 10


def test_recorded_service_rejects_invalid_api_key(spark, tmp_path):
    recorded_df = make_road_responses_df(spark, [response(1, "2026-04-02", [])])
    service = RecordedService(recorded_df, required_key=API_KEY)
    for api_key, status in ((API_KEY, 200), (None, 401)):
        assert collect_sorted_rows(
            fetch_requests(recorded_df, service, f"{tmp_path}/{status}", api_key),
            "http_status",
        ) == [(status,)]


def test_request_list_is_loaded_exactly_once_after_interrupted_run(
    spark, tmp_path, out_dir, monkeypatch
):
    calls_dir = tmp_path / "calls"
    original_append = Table.append
    calls_dir.mkdir()
    road_requests_df = make_road_responses_df(
        spark,
        [
            response(1, "2026-04-02", None, endpoint=name)
            for name in ("full", "down", "none")
        ],
    )
    arrival_requests_df = road_requests_df.filter("endpoint = 'full'").withColumn(
        "feed", lit("arrival")
    )
    road_requests_df.union(arrival_requests_df).write.parquet(f"{tmp_path}/list")
    data_dir = write_tables(tmp_path / "data", road_disruptions=[disruption("A")])

    def run_pipeline():
        service = HttpService(
            "https://feed.invalid", open_url=make_fake_urlopen(calls_dir), connections=2
        )
        return live_ingest.fetch_to_tables_run(
            spark, data_dir, out_dir, f"{tmp_path}/list", service
        )

    def fail_on_requests_append(table, df):
        if table.path.endswith("/requests"):
            raise OSError("made-up outage")
        return original_append(table, df)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(Table, "append", fail_on_requests_append)
        run_pipeline()
    for _ in range(2):
        assert collect_sorted_rows(run_pipeline().drop("snapshot_ts", "params")) == [
            ("arrival", "full", 1, "loaded", 2, 2, 2),
            ("road", "down", 2, "failed", 0, 0, 0),
            ("road", "full", 1, "loaded", 2, 1, 2),
            ("road", "none", 1, "empty", 0, 0, 0),
        ]
    silver_table = Table(spark, f"{out_dir}/road_disruptions")
    assert (
        len(list(calls_dir.iterdir())),
        silver_table.version().number,
        silver_table.read().count(),
    ) == (5, 1, 2)


def test_run_parses_responses_once_and_deduplicates_road_records_once(
    spark, tmp_path, out_dir, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    materialized_dfs = []
    original_write = Table._write
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        Table,
        "_write",
        lambda table, df, *args: materialized_dfs.append(df)
        or original_write(table, df, *args),
    )
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: materialized_dfs.append(df) or original_checkpoint(df),
    )
    responses = [response(1, "2026-04-02", [{"id": "A", "lineId": "7"}])]
    data_dir = write_tables(
        tmp_path / "data", road_responses=responses, arrival_responses=responses
    )
    result_df = live_ingest.fetch_to_tables_run(spark, data_dir, out_dir)

    assert collect_sorted_rows(result_df, "feed", "outcome") == [
        ("arrival", "loaded"),
        ("road", "loaded"),
    ]
    plans = [get_physical_plan(df) for df in materialized_dfs]
    assert sum("no_answer" in plan for plan in plans) == 2, "one parse per feed"
    assert sum("max_by" in plan for plan in plans) == 1
    assert not any("Scan json" in plan for plan in plans)
    assert not any("_responses" in file for file in result_df.inputFiles())


def test_malformed_and_duplicate_responses_are_logged_and_routed_correctly(
    spark, tmp_path, out_dir
):
    # The null ids, non-object array elements and malformed bodies are synthetic.
    bodies = [
        [{"id": "A"}, {"id": "B"}, {"id": "C"}],
        {"id": "B"},
        [{"id": "D"}, {"id": "D"}],
        [{"id": None}],
        [{"id": "E"}, 5, None],
        [],
        '[{"id":',
        None,
        f'[{{"rank": {"1" * 1200}}}]',
    ]
    responses = [
        response(n, "2026-04-03" if n else "2026-04-02", body)
        for n, body in enumerate(bodies)
    ]
    tables = {
        "road_responses": responses,
        "arrival_responses": [*responses[:6], responses[1]],
    }
    data_dir = write_tables(
        tmp_path / "data", road_disruptions=[disruption("A")], **tables
    )
    live_ingest.fetch_to_tables_run(spark, data_dir, out_dir)

    def read_table(table_name):
        return Table(spark, f"{out_dir}/{table_name}").read()

    assert collect_sorted_rows(
        read_table("requests").drop("snapshot_ts", "endpoint", "calls")
    ) == [
        ("arrival", "area=0", "loaded", 3, 3, 3, []),
        *2 * [("arrival", "area=1", "loaded", 1, 1, 1, [])],
        ("arrival", "area=2", "loaded", 2, 2, 2, []),
        ("arrival", "area=3", "loaded", 1, 1, 1, []),
        ("arrival", "area=4", "rejected", 3, 0, 0, ["malformed_body"]),
        ("arrival", "area=5", "empty", 0, 0, 0, []),
        ("road", "area=0", "loaded", 3, 2, 2, []),
        ("road", "area=1", "loaded", 1, 0, 1, []),
        ("road", "area=2", "rejected", 2, 0, 0, ["repeated_id"]),
        ("road", "area=3", "rejected", 1, 0, 0, ["missing_id"]),
        ("road", "area=4", "rejected", 3, 0, 0, ["malformed_body"]),
        ("road", "area=5", "empty", 0, 0, 0, []),
        ("road", "area=6", "failed", 0, 0, 0, ["malformed_body"]),
        ("road", "area=7", "failed", 0, 0, 0, ["no_body"]),
        ("road", "area=8", "failed", 0, 0, 0, ["missing_id"]),
    ]
    assert collect_sorted_rows(read_table("road_disruptions"), "id") == [
        ("A",),
        ("B",),
        ("C",),
    ]
    assert collect_sorted_rows(read_table("current"), "id") == [("B",)]
    assert (
        read_table("current").columns
        == read_table("road_disruptions").columns
        == list(SILVER_COLUMNS)
    )
    assert (
        read_table("csv/bus_arrival").count()
        == read_table("json/bus_arrival").count()
        == 8
    )


def test_parsed_responses_produce_same_csv_as_json_lines(spark, tmp_path):
    # The edge-case strings are synthetic.
    records = [
        {
            "lineId": "007",
            "towards": ' "North",\r\nthen \\ ',
            "direction": "",
            "timeToStation": "due",
        },
        {},
    ]
    valid_row = response(1, "2026-04-02T23:59:59.999999", records)
    rows = [
        valid_row,
        valid_row,
        {**valid_row, "response_id": None},
        {**valid_row, "response_id": 2, "snapshot_ts": None},
    ]
    responses_df = frame(spark, "arrival_responses", rows)
    raw_writer = BronzeWriter(responses_df, ARRIVAL_FEED, f"{tmp_path}/raw")
    parsed_writer = BronzeWriter(
        ARRIVAL_FEED.parse(responses_df),
        ARRIVAL_FEED,
        f"{tmp_path}/parsed",
        parsed=True,
    )
    for writer in (raw_writer, parsed_writer):
        writer.extract()
        assert [writer.convert(), writer.convert()] == [4, 0]
    assert collect_sorted_rows(parsed_writer.csv.read()) == collect_sorted_rows(
        raw_writer.csv.read()
    )
