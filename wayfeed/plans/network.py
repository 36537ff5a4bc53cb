"""Shortest bus paths from each stop to a rail interchange, with and without stop closures from disruptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wayfeed.functions import alias_columns
from wayfeed.operators.joins import MaterializedFrame, lookup_join, materialize
from wayfeed.operators.ordered import over
from wayfeed.operators.shape import union_batches
from wayfeed.operators.spatial import distance_join
from wayfeed.plans.prepared import (
    POSITION,
    ROUTE_KEY,
    max_subquery,
    filter_located_stops,
    route_segments,
    with_periods,
    with_positions,
)
from wayfeed.plans.stops import AFFECTED_WITHIN_M
from wayfeed.session import checkpoint, run_concurrently
from wayfeed.sources.inputs import read_inputs

INTERCHANGE_SUFFIX = " Station"
# Longer routes are split into chunks of this many hops to bound the window partition size per ride.
HOPS_PER_STRETCH = 4096
_BOTH_SCENARIOS = "explode(array(false, true)) AS with_closures"


def compute_station_reachability(
    stops: DataFrame, routes: DataFrame, silver: DataFrame
) -> DataFrame:
    """Compute each stop's minimum hops to an interchange, with and without closures (null if unreachable).

    A stop is closed if a serious disruption is active nearby as of the table's latest load.
    """
    closed, segments = run_concurrently(
        stops.sparkSession,
        lambda: materialize(_find_closed_stops(stops, silver)),
        lambda: route_segments(routes),
    )
    stops = stops.join(closed.broadcast_if_small(), "stop_id", "left").fillna(
        False, ["is_closed"]
    )
    targets = (
        stops.filter(col("stationname").endswith(INTERCHANGE_SUFFIX))
        .selectExpr("*", _BOTH_SCENARIOS)
        .filter("NOT (with_closures AND is_closed)")
        .selectExpr("with_closures", "stop_id", "0L AS hops")
    )
    distances = _compute_min_hops(checkpoint(_build_rides(segments, closed)), targets)
    hops_per_stop = distances.groupBy("stop_id").agg(
        *alias_columns(
            normal_hops="int(min(IF(with_closures, NULL, hops)))",
            disrupted_hops="int(min(IF(with_closures, hops, NULL)))",
        )
    )
    return stops.select("stop_id", "is_closed").join(hops_per_stop, "stop_id", "left")


def _find_closed_stops(stops: DataFrame, silver: DataFrame) -> DataFrame:
    serious_disruptions = with_periods(
        silver.filter("severity = 'Serious'")
    ).withColumn("now", max_subquery(silver, "extracted_at"))
    active_positions = (
        with_positions(serious_disruptions.filter("start_at <= now AND now < end_at"))
        .select(*POSITION)
        .distinct()
    )
    nearby_stops = distance_join(
        filter_located_stops(stops), active_positions, AFFECTED_WITHIN_M
    )
    return nearby_stops.selectExpr("stop_id", "true AS is_closed").distinct()


def _build_rides(segments: DataFrame, closed: MaterializedFrame) -> DataFrame:
    """Return the unblocked segments for both scenarios. Consecutive segments in a route chunk share a ``ride`` key."""
    for endpoint in ("from", "to"):
        segments = lookup_join(
            segments,
            closed.renamed(f"{endpoint}_stop_id", f"{endpoint}_closed"),
            [f"{endpoint}_stop_id"],
            "left",
        )
    partition_keys = ["with_closures", *ROUTE_KEY, "stretch"]
    return (
        segments.selectExpr(
            "*", f"stops_to_go DIV {HOPS_PER_STRETCH} AS stretch", _BOTH_SCENARIOS
        )
        .select(
            "*",
            *alias_columns(
                blocked="with_closures AND coalesce(from_closed, to_closed, false)"
            ),
        )
        .select(
            "*",
            *alias_columns(
                blocks_ahead=f"count_if(blocked) {over(partition_keys, 'stops_to_go', 'so_far')}"
            ),
        )
        .filter("NOT blocked")
        .selectExpr(
            "with_closures",
            "struct(lineid, direction, stretch, blocks_ahead) AS ride",
            "stops_to_go",
            "from_stop_id",
            "to_stop_id AS stop_id",
        )
    )


def _compute_min_hops(rides: DataFrame, targets: DataFrame) -> DataFrame:
    """Propagate ``hops`` backwards from the targets along the rides until the distances converge.

    Each iteration relaxes whole rides, so the iteration count depends on transfers, not hops (Delling, Pajor
    and Werneck, 2012). Only rides serving a stop that improved in the previous iteration are processed.
    """
    stop_keys = ["with_closures", "stop_id"]
    min_exit_cost = f"min(hops - stops_to_go) {over(['with_closures', 'ride'], 'stops_to_go', 'so_far')}"
    distances = materialize(targets.withColumn("gained", lit(True)), gains="count(*)")
    while distances.metrics["gains"]:
        frontier = distances.derived(distances.df.filter("gained"))
        ride_keys = ["with_closures", "ride"]
        frontier_rides = lookup_join(
            rides,
            lookup_join(rides, frontier, stop_keys, "left_semi")
            .select(*ride_keys)
            .distinct(),
            ride_keys,
            "left_semi",
        )
        candidates = lookup_join(
            frontier_rides, frontier, stop_keys, "left"
        ).selectExpr(
            "with_closures",
            "from_stop_id AS stop_id",
            f"{min_exit_cost} + stops_to_go + 1 AS offer",
        )
        updated_distances = (
            union_batches(
                distances.df.select(*stop_keys, "hops"),
                candidates.filter("offer IS NOT NULL"),
            )
            .groupBy(*stop_keys)
            .agg(
                *alias_columns(
                    hops="least(min(hops), min(offer))",
                    gained="min(hops) IS NULL OR min(offer) < min(hops)",
                )
            )
        )
        distances = materialize(updated_distances, gains="count_if(gained)")
    return distances.df


def station_reach_under_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how serious disruptions lengthen or block each stop's bus connection to a rail interchange."""
    return compute_station_reachability(
        *read_inputs(spark, data_dir, "bus_stops", "route_stops", "road_disruptions")
    )
