"""Infer bus stop visits, segment travel times and trips from successive arrival predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id

from wayfeed.functions import alias_columns
from wayfeed.functions.times import seconds_between
from wayfeed.operators.joins import (
    SALT_COLUMN,
    MaterializedFrame,
    grouped_lookup_join,
    lookup_join,
    materialize,
    estimate_num_partitions,
)
from wayfeed.operators.ordered import exact_quantiles
from wayfeed.operators.sessions import DAY, SessionRule, sessionize, with_session_end
from wayfeed.plans.prepared import (
    APPROACH_KEY,
    DUE_AT,
    NAMED_STOP_KEY,
    ROUTE_KEY,
    filter_complete_arrivals,
    predictions,
    route_segments,
)
from wayfeed.session import checkpoint
from wayfeed.sources.inputs import read_input

MAX_GAP_SECONDS = 600
# A bus last seen within this many seconds of a stop is assumed to have arrived at its predicted time.
CONFIRMED_WITHIN_SECONDS = 180
HORIZON_STEP_MINUTES = 5

SEGMENT = (*ROUTE_KEY, "from_station", "to_station")
SIGHTING = ("vehicleid", "snapshot_ts")
NEXT_STOP = "struct(timetostation, lineid, direction, stationname)"

# A session is one bus approaching one stop; a jump in the due time means the feed is predicting its next visit.
VISIT = SessionRule(
    keys=APPROACH_KEY,
    time="snapshot_ts",
    fields=("timetostation", "due_at"),
    max_gap_seconds=MAX_GAP_SECONDS,
    breaks=f"abs({{later}}.due_at - {{earlier}}.due_at) > INTERVAL {MAX_GAP_SECONDS} SECONDS",
)
TRIP = SessionRule(
    keys=("vehicleid",),
    time="snapshot_ts",
    fields=NAMED_STOP_KEY,
    max_gap_seconds=MAX_GAP_SECONDS,
    breaks="{later}.lineid != {earlier}.lineid OR {later}.direction != {earlier}.direction",
)


def _get_predictions_with_due_time(arrivals: DataFrame) -> DataFrame:
    return predictions(VISIT.by_day(arrivals), keep=[DAY]).select(
        "*", *alias_columns(due_at=DUE_AT)
    )


def visits(arrivals: DataFrame) -> DataFrame:
    """Return one row per bus visit to a stop, using the last prediction as the arrival time."""
    return sessionize(_get_predictions_with_due_time(arrivals), VISIT).select(
        *APPROACH_KEY,
        *alias_columns(
            first_seen="opening.snapshot_ts",
            last_seen="closing.snapshot_ts",
            predictions="events",
            arrival_at="closing.due_at",
            confirmed=f"closing.timetostation <= {CONFIRMED_WITHIN_SECONDS}",
        ),
    )


def match_predictions_to_arrivals(arrivals: DataFrame) -> DataFrame:
    """Return all but the last prediction of each confirmed visit, with the visit's ``arrival_at`` and ``last_seen``."""
    return (
        with_session_end(_get_predictions_with_due_time(arrivals), VISIT)
        .filter(
            f"closing.timetostation <= {CONFIRMED_WITHIN_SECONDS} AND snapshot_ts < closing.snapshot_ts"
        )
        .selectExpr(
            "* EXCEPT (closing)",
            "closing.due_at AS arrival_at",
            "closing.snapshot_ts AS last_seen",
        )
    )


def compute_errors_by_horizon(arrivals: DataFrame) -> DataFrame:
    """Aggregate prediction errors by line and prediction horizon. A positive error means the bus arrived late."""
    horizon_sql = (
        f"int(timetostation DIV {60 * HORIZON_STEP_MINUTES}) * {HORIZON_STEP_MINUTES}"
    )
    return (
        match_predictions_to_arrivals(arrivals)
        .select(
            "lineid",
            *alias_columns(
                horizon_minutes=horizon_sql,
                error=seconds_between("due_at", "arrival_at"),
            ),
        )
        .groupBy("lineid", "horizon_minutes")
        .agg(
            *alias_columns(
                predictions="count(*)",
                mean_error_seconds="double(sum(error)) / count(*)",
                mean_abs_error_seconds="double(sum(abs(error))) / count(*)",
                within_minute="count_if(abs(error) <= 60)",
            )
        )
    )


def filter_polled_routes(routes: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Keep routes whose line was polled at least once, since no other route can have travel times."""
    return lookup_join(
        routes, arrivals.select("lineid").distinct(), ["lineid"], "left_semi"
    )


def assign_segment_ids(segments: DataFrame) -> MaterializedFrame:
    """Give each distinct ``SEGMENT`` a surrogate key, ``stretch_no``, which is cheaper to shuffle than four strings."""
    return materialize(
        segments.select(*SEGMENT)
        .distinct()
        .withColumn("stretch_no", monotonically_increasing_id())
    )


def compute_travel_times(
    arrivals: DataFrame, stretches: MaterializedFrame
) -> DataFrame:
    """Return positive travel times in ``seconds`` per segment, snapshot and vehicle with predictions at both stops.

    Each prediction is joined to the segments that start or end at its stop. A single aggregation then
    deduplicates the predictions and pairs the two endpoints, avoiding a self-join. Predictions are shuffled
    once regardless of network size, and a downstream aggregation by ``SALT_COLUMN`` can reuse that shuffle.
    """
    endpoints_sql = (
        "stack(2, from_station, false, to_station, true) AS (stationname, is_end)"
    )
    endpoints = stretches.derived(
        stretches.df.selectExpr(*ROUTE_KEY, "stretch_no", endpoints_sql), growth=2
    )
    predictions_df = filter_complete_arrivals(arrivals).select(
        *ROUTE_KEY, *SIGHTING, "timetostation", "stationname"
    )
    return (
        grouped_lookup_join(
            predictions_df,
            endpoints,
            NAMED_STOP_KEY,
            group=ROUTE_KEY,
            together=SIGHTING,
        )
        .groupBy(SALT_COLUMN, "stretch_no", *SIGHTING)
        .agg(
            *alias_columns(
                seconds="min(IF(is_end, timetostation, NULL)) - min(IF(is_end, NULL, timetostation))"
            )
        )
        .filter("seconds > 0")
    )


def aggregate_segment_times(arrivals: DataFrame, routes: DataFrame) -> DataFrame:
    """Compute the mean and exact median travel time between consecutive stops on each route."""
    segments = checkpoint(route_segments(filter_polled_routes(routes, arrivals)))
    segment_ids = assign_segment_ids(segments)
    stats_df = exact_quantiles(
        compute_travel_times(arrivals, segment_ids),
        ["stretch_no"],
        "seconds",
        {"median_seconds": 0.5},
    )
    return lookup_join(
        segments, stats_df.join(segment_ids.broadcast_if_small(), "stretch_no"), SEGMENT
    ).selectExpr(
        *ROUTE_KEY,
        "stop_seq",
        "from_stop_id",
        "to_stop_id",
        "samples",
        "mean AS avg_seconds",
        "median_seconds",
    )


def sessionize_trips(arrivals: DataFrame) -> DataFrame:
    """Group a vehicle's successive snapshots on one route into a trip, using its next stop as its position."""
    # Spark uses a sort-based aggregation for min(struct), so repartition first to bound the size of each task.
    # Including the input partition ID in the key spreads even duplicate rows across tasks.
    positions_df = (
        filter_complete_arrivals(arrivals)
        .select(*ROUTE_KEY, *SIGHTING, "timetostation", "stationname")
        .repartition(estimate_num_partitions(arrivals), spark_partition_id(), *SIGHTING)
        .groupBy(*SIGHTING)
        .agg(*alias_columns(next_stop=f"min({NEXT_STOP})"))
        .select("vehicleid", "snapshot_ts", "next_stop.*")
    )
    return sessionize(positions_df, TRIP).select(
        "vehicleid",
        *alias_columns(
            started_at="opening.snapshot_ts",
            ended_at="closing.snapshot_ts",
            lineid="opening.lineid",
            direction="opening.direction",
            first_station="opening.stationname",
            last_station="closing.stationname",
            sightings="events",
        ),
    )


def stop_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize repeated predictions into one record per bus visit to a stop."""
    return visits(read_input(spark, data_dir, "arrival_snapshots"))


def prediction_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the feed's prediction error by line and prediction horizon."""
    return compute_errors_by_horizon(read_input(spark, data_dir, "arrival_snapshots"))


def segment_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate travel times between consecutive stops to identify slow segments."""
    return aggregate_segment_times(
        read_input(spark, data_dir, "arrival_snapshots"),
        read_input(spark, data_dir, "route_stops"),
    )


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each vehicle's observed trips."""
    return sessionize_trips(read_input(spark, data_dir, "arrival_snapshots"))
