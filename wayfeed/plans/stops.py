"""Spatial joins between the road and bus feeds to find stops and lines near disruptions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, inline_outer

from wayfeed.functions import alias_columns
from wayfeed.functions.labels import severity_score
from wayfeed.functions.times import truncate_to_month
from wayfeed.operators.joins import lookup_join, materialize
from wayfeed.operators.ordered import (
    RunningAggregate,
    with_running_aggregates,
    top_n_per_key,
)
from wayfeed.operators.shape import union_batches
from wayfeed.operators.spatial import (
    MIN_SIDE_M,
    distance_join,
    choose_cell_side_m,
    with_cell,
)
from wayfeed.plans.prepared import (
    NAMED_STOP_KEY,
    PLAUSIBLE_SECONDS,
    POSITION,
    filter_located_stops,
    with_periods,
    with_positions,
    with_starts,
)
from wayfeed.session import checkpoint, run_concurrently
from wayfeed.sources.inputs import read_inputs

AFFECTED_WITHIN_M = 150.0
CROWDED_STOPS = 256


def find_nearest_stops(
    silver: DataFrame, stops: DataFrame, count: int = 3, metres: float = 500.0
) -> DataFrame:
    """Return the ``count`` nearest stops within ``metres`` of each disruption that has coordinates.

    A disruption with no stop in range gets one row with ``nearness`` 0. Positions are deduplicated before the
    search, and the radius is expanded only for those with fewer than ``count`` matches.
    """
    # Ties are broken by lowest stop id, so only the first ``count`` stops at a position can be among the nearest.
    top_stops_per_position = top_n_per_key(
        filter_located_stops(stops), POSITION, "stop_id", count, "turn"
    ).drop("turn")
    disruptions, candidate_stops, radii = run_concurrently(
        silver.sparkSession,
        lambda: checkpoint(with_positions(silver).select("id", *POSITION)),
        lambda: materialize(top_stops_per_position),
        lambda: _choose_search_radii(filter_located_stops(stops), metres),
    )

    def find_nearest_within(positions: DataFrame, radius: float) -> DataFrame:
        pairs = distance_join(positions, candidate_stops, radius)
        stop_struct = "struct(nearness, near_stop_id AS stop_id, near_stationname AS stationname, distance_m)"
        ranked = top_n_per_key(
            pairs, POSITION, "distance_m, near_stop_id", count, "nearness"
        )
        return ranked.groupBy(*POSITION).agg(
            *alias_columns(stops=f"collect_list({stop_struct})")
        )

    pending = disruptions.select(*POSITION).distinct()
    matches = []
    for radius in radii:
        matches.append(
            checkpoint(
                find_nearest_within(pending, radius).filter(f"size(stops) = {count}")
            )
        )
        pending = pending.join(matches[-1], list(POSITION), "left_anti")
    return (
        lookup_join(
            disruptions,
            union_batches(*matches, find_nearest_within(pending, metres)),
            POSITION,
            "left",
        )
        .select("id", inline_outer("stops"))
        .fillna(0, ["nearness"])
    )


def _choose_search_radii(stops: DataFrame, metres: float) -> list[float]:
    """Return the search radii to try before ``metres``, in ascending order.

    The radius shrinks until no grid cell has more than ``CROWDED_STOPS`` stops or the minimum cell size is
    reached. The list is empty if ``metres`` already meets either condition.
    """
    radii = []
    while choose_cell_side_m(metres) > MIN_SIDE_M:
        if (
            with_cell(stops, choose_cell_side_m(metres))
            .groupBy("cell")
            .count()
            .filter(f"count > {CROWDED_STOPS}")
            .isEmpty()
        ):
            break
        metres /= 3
        radii.insert(0, metres)
    return radii


def _join_stop_positions(routes: DataFrame, stops: DataFrame) -> DataFrame:
    return lookup_join(
        routes, filter_located_stops(stops).drop("stationname"), ["stop_id"]
    )


def compute_line_exposure(
    silver: DataFrame,
    stops: DataFrame,
    routes: DataFrame,
    metres: float = AFFECTED_WITHIN_M,
) -> DataFrame:
    """Compute the nearby disruption count, total severity score and affected stop count per line and start month.

    Disruptions and stops are pre-aggregated by position so that co-located rows do not fan out the join.
    """
    disruption_totals, line_stops = run_concurrently(
        silver.sparkSession,
        lambda: checkpoint(
            with_starts(with_positions(silver))
            .groupBy(
                *POSITION, *alias_columns(start_month=truncate_to_month("start_at"))
            )
            .agg(
                *alias_columns(
                    disruptions="count(*)", score=F.sum(severity_score(unrated=0))
                )
            )
        ),
        lambda: materialize(
            _join_stop_positions(routes, stops)
            .groupBy("lineid", *POSITION)
            .agg(*alias_columns(stops="count(DISTINCT stop_id)"))
        ),
    )
    unpivot_sql = (
        "stack(2, longitude, latitude, disruptions, 0L, score, near_longitude, near_latitude, 0L, near_stops, 0L) "
        "AS (longitude, latitude, disruptions, stops, score)"
    )
    return (
        distance_join(disruption_totals, line_stops, metres)
        .selectExpr("near_lineid AS lineid", "start_month", unpivot_sql)
        .distinct()
        .groupBy("lineid", "start_month")
        .agg(
            *alias_columns(
                disruptions="sum(disruptions)",
                affected_stops="sum(stops)",
                total_score="sum(score)",
            )
        )
    )


def find_disrupted_periods(
    silver: DataFrame,
    stops: DataFrame,
    routes: DataFrame,
    arrivals: DataFrame,
    metres: float = AFFECTED_WITHIN_M,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the periods when each named route stop has an active disruption nearby, on days its line was polled.

    There is one row per stop, ``day``, disruption group (``by``) and period from ``start_at`` to ``end_at``.
    Overlapping periods at a position are merged before the join to its lines to limit fan-out. Each period
    remains a single row, regardless of duration, until it is exploded over its line's polled days.
    """
    polled_days, named_stops, stop_positions = run_concurrently(
        silver.sparkSession,
        lambda: materialize(
            arrivals.selectExpr("lineid", "unix_date(date(snapshot_ts)) AS day_no")
            .distinct()
            .groupBy("lineid")
            .agg(*alias_columns(days="collect_list(day_no)")),
            first="coalesce(min(array_min(days)), 0)",
            last="coalesce(max(array_max(days)), 0)",
        ),
        lambda: checkpoint(
            _join_stop_positions(routes, stops)
            .select(*NAMED_STOP_KEY, *POSITION)
            .distinct()
        ),
        lambda: materialize(filter_located_stops(stops).select(*POSITION).distinct()),
    )
    first_day = "unix_date(date(start_at))"
    last_day = "unix_date(date(end_at))"
    overlaps_polled_range = f"{first_day} <= {polled_days.metrics['last']} AND {last_day} >= {polled_days.metrics['first']}"
    nearby_periods = distance_join(
        with_positions(with_periods(silver).filter(overlaps_polled_range)),
        stop_positions,
        metres,
    ).select(
        *alias_columns(longitude="near_longitude", latitude="near_latitude"),
        *by,
        "start_at",
        "end_at",
    )
    stop_periods = lookup_join(
        named_stops, _merge_periods(nearby_periods, [*POSITION, *by]), POSITION
    )
    return (
        lookup_join(stop_periods, polled_days, ["lineid"])
        .selectExpr(
            "*",
            f"explode(filter(days, day_no -> day_no BETWEEN {first_day} AND {last_day})) AS day_no",
        )
        .select(
            *NAMED_STOP_KEY,
            *alias_columns(day="date_from_unix_date(day_no)"),
            *by,
            *alias_columns(start_at="greatest(start_at, CAST(day AS TIMESTAMP_NTZ))"),
            "end_at",
        )
    )


def _merge_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent periods per key. Windows are partitioned by key and start date."""
    intervals = periods.groupBy(*keys, "start_at").agg(
        *alias_columns(end_at="max(end_at)")
    )
    window_args = (keys, "start_at", "date(start_at)")
    intervals = with_running_aggregates(
        intervals, *window_args, reached=RunningAggregate("max", "end_at", "before")
    )
    intervals = with_running_aggregates(
        intervals,
        *window_args,
        opened_at=RunningAggregate("max", "IF(start_at <= reached, NULL, start_at)"),
    )
    return intervals.groupBy(*keys, *alias_columns(start_at="opened_at")).agg(
        *alias_columns(end_at="max(end_at)")
    )


def compute_waits_by_disruption(
    arrivals: DataFrame, routes: DataFrame, stops: DataFrame, silver: DataFrame
) -> DataFrame:
    """Compute each line's mean wait for the next bus at stops with and without an active disruption nearby."""
    keys = [*NAMED_STOP_KEY, "day"]
    waits = (
        arrivals.filter(
            " AND ".join(
                [*(f"{name} != ''" for name in NAMED_STOP_KEY), PLAUSIBLE_SECONDS]
            )
        )
        .groupBy(*NAMED_STOP_KEY, "snapshot_ts")
        .agg(*alias_columns(wait="min(timetostation)"))
        .withColumn("day", expr("date(snapshot_ts)"))
    )
    return (
        waits.join(
            materialize(
                find_disrupted_periods(silver, stops, routes, arrivals)
            ).broadcast_if_small(),
            keys,
            "left",
        )
        .groupBy(*keys, "snapshot_ts", "wait")
        .agg(
            *alias_columns(
                disrupted="bool_or((start_at <= snapshot_ts AND snapshot_ts < end_at) IS TRUE)"
            )
        )
        .groupBy("lineid", "disrupted")
        .agg(*alias_columns(waits="count(*)", avg_wait_seconds="avg(wait)"))
    )


def nearest_stops(
    spark: SparkSession, data_dir: str, count: int = 3, metres: float = 500.0
) -> DataFrame:
    """Find the nearest bus stops within walking distance of each disruption."""
    return find_nearest_stops(
        *read_inputs(spark, data_dir, "road_disruptions", "bus_stops"), count, metres
    )


def lines_affected(
    spark: SparkSession, data_dir: str, metres: float = AFFECTED_WITHIN_M
) -> DataFrame:
    """Measure each bus line's monthly exposure to road disruptions near its stops."""
    return compute_line_exposure(
        *read_inputs(spark, data_dir, "road_disruptions", "bus_stops", "route_stops"),
        metres,
    )


def bus_waits_near_disruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each line's wait times at disrupted and undisrupted stops."""
    tables = read_inputs(
        spark,
        data_dir,
        "arrival_snapshots",
        "route_stops",
        "bus_stops",
        "road_disruptions",
    )
    return compute_waits_by_disruption(*tables)
