"""Tests for connected components and shortest paths in the bus network."""

import pytest

from tests.support import (
    assert_matches_sql,
    disruption,
    collect_sorted_rows,
    settings,
    write_tables,
)
from wayfeed.operators import graph
from wayfeed.plans import network


def test_connected_components_handles_chain_and_star_split_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(graph, "EDGES_PER_CHUNK", 50)
    chain = [(f"c{n:04}", f"c{n + 1:04}") for n in range(999)]
    star = [(f"s{n:03}", "s999") for n in range(500)]
    edges_df = spark.createDataFrame(
        [*chain, *star, *star[:9], ("y", "x"), ("z", "z")], ["a", "b"]
    ).repartition(8)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        components_df = graph.connected_components(edges_df)
    sizes = collect_sorted_rows(components_df.groupBy("component", "nodes").count())
    assert sizes == [
        ("c0000", 1000, 1000),
        ("s000", 501, 501),
        ("x", 2, 2),
        ("z", 1, 1),
    ]


@pytest.mark.parametrize("hops_per_stretch", [7, 4096])
def test_hop_counts_on_long_route_with_closure_and_detour(
    spark, tmp_path, monkeypatch, hops_per_stretch
):
    monkeypatch.setattr(network, "HOPS_PER_STRETCH", hops_per_stretch)
    station_names = {30: "End Station"}
    stops = [
        {
            "stop_id": n,
            "stationname": station_names.get(n),
            "longitude": n / 100,
            "latitude": 51.0,
        }
        for n in range(31)
    ]
    stops_by_line = {
        "main": list(range(31)),
        "detour": [8, 101, 102, 103, 104, 105, 12],
    }
    route_stops = [
        {"lineid": line, "direction": "out", "stop_seq": stop_seq, "stop_id": stop_id}
        for line in stops_by_line
        for stop_seq, stop_id in enumerate(stops_by_line[line])
    ]
    closure = disruption(
        "A", severity="Serious", point="[0.1,51]", startdatetime="2026-01-01"
    )
    data_dir = write_tables(
        tmp_path, bus_stops=stops, route_stops=route_stops, road_disruptions=[closure]
    )

    reachability_df = network.station_reach_under_closures(spark, data_dir)
    actual = collect_sorted_rows(reachability_df.filter("stop_id IN (0, 9, 10)"))
    assert actual == [(0, False, 30, 32), (9, False, 21, None), (10, True, 20, None)]
    assert_matches_sql(reachability_df, "station_reach_under_closures", data_dir)
