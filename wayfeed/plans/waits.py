"""Reports on bus arrival predictions: the arrivals board, wait times and headways."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfeed.functions import alias_columns
from wayfeed.operators.joins import lookup_join
from wayfeed.operators.ordered import exact_quantiles, top_n_per_key
from wayfeed.plans.prepared import (
    DUE_AT,
    NAMED_STOP_KEY,
    ROUTE_KEY,
    filter_complete_arrivals,
    predictions,
)
from wayfeed.sources.inputs import read_input

BUNCHING_THRESHOLD_SECONDS = 60


def build_arrivals_board(arrivals: DataFrame, buses: int = 3) -> DataFrame:
    """Return the next ``buses`` arrivals per line, direction and stop, from each line's latest snapshot."""
    complete_arrivals = filter_complete_arrivals(arrivals)
    latest_snapshots = complete_arrivals.groupBy("lineid").agg(
        *alias_columns(snapshot_ts="max(snapshot_ts)")
    )
    latest_predictions = predictions(
        lookup_join(
            complete_arrivals, latest_snapshots, ["lineid", "snapshot_ts"], "left_semi"
        )
    )
    return top_n_per_key(
        latest_predictions, NAMED_STOP_KEY, "timetostation, vehicleid", buses, "place"
    ).select(
        *NAMED_STOP_KEY,
        "place",
        "vehicleid",
        "snapshot_ts",
        "timetostation",
        *alias_columns(expected_at=DUE_AT),
    )


def compute_wait_stats(arrivals: DataFrame) -> DataFrame:
    """Compute the mean and exact quantiles of the next-bus wait, and distinct vehicles, per route and hour of day.

    Waits are whole seconds up to one hour, so at most 3,601 rows are ranked per group. Distinct vehicles are
    counted in the same scan and shuffle by encoding them as rows with a null wait.
    """
    group_keys = [*ROUTE_KEY, "hour_of_day"]
    unpivot_sql = "stack(2, stationname, snapshot_ts, timetostation, vehicleid, NULL, NULL) AS (name, poll, seconds)"
    unpivoted_df = filter_complete_arrivals(arrivals).selectExpr(
        *ROUTE_KEY, "hour(snapshot_ts) AS hour_of_day", unpivot_sql
    )
    waits = unpivoted_df.groupBy(*group_keys, "name", "poll").agg(
        *alias_columns(wait="min(seconds)")
    )
    quantiles = {"median_wait_seconds": 0.5, "p90_wait_seconds": 0.9}
    return exact_quantiles(waits, group_keys, "wait", quantiles).selectExpr(
        *group_keys,
        "samples AS waits",
        "mean AS avg_wait_seconds",
        *quantiles,
        "nulls AS vehicles",
    )


def headways(arrivals: DataFrame) -> DataFrame:
    """Aggregate headways (gaps between consecutive predicted arrivals at a stop) per route and day.

    ``expected_wait_seconds`` is the mean wait for a passenger arriving at random; uneven headways increase it.
    Only distinct arrival times are collected per stop and snapshot, which bounds each array at 3,601 elements.
    Duplicate arrival times count as zero-second headways.
    """
    gaps_sql = (
        "transform(slice(due, 2, size(due)), (seconds, index) -> seconds - due[index])"
    )
    snapshot_headways = (
        predictions(arrivals)
        .groupBy(*NAMED_STOP_KEY, "snapshot_ts")
        .agg(
            *alias_columns(
                headways="count(*) - 1", due="sort_array(collect_set(timetostation))"
            )
        )
        .filter("headways > 0")
        .select(
            *ROUTE_KEY,
            "headways",
            *alias_columns(service_date="date(snapshot_ts)", gaps=gaps_sql),
        )
    )
    return snapshot_headways.groupBy(*ROUTE_KEY, "service_date").agg(
        *alias_columns(
            headways="sum(headways)",
            avg_headway_seconds="sum(aggregate(gaps, 0L, (total, gap) -> total + gap)) / sum(headways)",
            max_headway_seconds="coalesce(max(array_max(gaps)), 0)",
            bunched=f"sum(headways - size(filter(gaps, gap -> gap >= {BUNCHING_THRESHOLD_SECONDS})))",
            expected_wait_seconds="try_divide(sum(aggregate(gaps, 0L, (total, gap) -> total + gap * gap)), "
            "2 * sum(aggregate(gaps, 0L, (total, gap) -> total + gap)))",
        )
    )


def next_arrivals_board(
    spark: SparkSession, data_dir: str, buses: int = 3
) -> DataFrame:
    """Build the arrivals board listing the next buses for each line and stop."""
    return build_arrivals_board(read_input(spark, data_dir, "arrival_snapshots"), buses)


def line_wait_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the predicted wait for the next bus per line, direction and hour of day."""
    return compute_wait_stats(read_input(spark, data_dir, "arrival_snapshots"))


def headways_and_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report headway regularity and bus bunching per line, direction and day."""
    return headways(read_input(spark, data_dir, "arrival_snapshots"))
