"""Estimate the extra bus travel time, in seconds, caused by each disruption type.

A segment between two stops (a "stretch" in column names) is disrupted while a disruption is active near its
destination stop. Its travel time is compared with a counterfactual baseline for the same disruption state (the set
of active types) minus the type being measured. The baseline is estimated from:

1. the segment's own travel times in that state, adjusted by the route's mean difference between times of day;
2. if it was never observed in that state, the route's other segments at that time of day, adjusted for length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit, struct

from wayfeed.functions import alias_columns
from wayfeed.functions.labels import normalise_label
from wayfeed.functions.positions import distance_m
from wayfeed.operators.joins import (
    SALT_COLUMN,
    MaterializedFrame,
    lookup_join,
    materialize,
)
from wayfeed.plans.journeys import (
    SEGMENT,
    assign_segment_ids,
    filter_polled_routes,
    compute_travel_times,
)
from wayfeed.plans.prepared import (
    NAMED_STOP_KEY,
    POSITION,
    ROUTE_KEY,
    filter_located_stops,
    route_segments,
)
from wayfeed.plans.stops import AFFECTED_WITHIN_M, find_disrupted_periods
from wayfeed.session import checkpoint, run_concurrently
from wayfeed.sources.inputs import has_input, read_input, read_inputs

# Start hours of the morning peak, midday off-peak, evening peak and night.
DAY_PART_BOUNDARIES = (7, 10, 16, 19)
# With fewer segments than this, the standard error is too unreliable for a significance test.
MIN_SEGMENTS = 10
_Z_95 = 1.96
# Predictions have one-second resolution, so smaller effects are rounding noise.
_MIN_EFFECT_SECONDS = 1


def estimate_delay_effects(
    arrivals: DataFrame,
    routes: DataFrame,
    stops: DataFrame,
    silver: DataFrame,
    metres: float = AFFECTED_WITHIN_M,
) -> DataFrame:
    """Return one row per category and severity that buses encountered, ignoring case and surrounding whitespace.

    ``delay_seconds`` is the mean extra travel time and ``usual_seconds`` the mean baseline. ``stretches`` counts the
    segments with a baseline, and ``own_stretches`` those whose baseline comes from their own history. Segments are
    weighted equally regardless of sample count, because samples from the same segment are not independent.
    """
    disruptions = silver.withColumn(
        "kind",
        struct(
            *alias_columns(
                category=normalise_label("category"),
                severity=normalise_label("severity"),
            )
        ),
    )
    routes = filter_polled_routes(routes, arrivals)
    segments, periods = run_concurrently(
        silver.sparkSession,
        lambda: checkpoint(route_segments(routes)),
        lambda: materialize(
            find_disrupted_periods(
                disruptions, stops, routes, arrivals, metres, by=["kind"]
            )
        ),
    )
    indexed_segments = assign_segment_ids(segments)
    destination_stops = indexed_segments.df.selectExpr(
        *ROUTE_KEY, "to_station AS stationname", "stretch_no"
    )
    segment_periods = materialize(
        lookup_join(destination_stops, periods, NAMED_STOP_KEY).drop(*NAMED_STOP_KEY)
    )
    lengths = indexed_segments.df.join(
        _segment_lengths(segments, stops), list(SEGMENT)
    ).select("stretch_no", *ROUTE_KEY, "metres")
    segment_stats = checkpoint(
        _aggregate_by_conditions(
            compute_travel_times(arrivals, indexed_segments), segment_periods
        ).join(lengths, "stretch_no")
    )

    counterfactuals = segment_stats.withColumn("kind", explode("kinds")).withColumn(
        "kinds", expr("array_remove(kinds, kind)")
    )
    counterfactuals = counterfactuals.join(
        _estimate_segment_times(segment_stats),
        ["stretch_no", "day_part", "kinds"],
        "left",
    )
    baseline = (
        "coalesce(own, route_seconds + coalesce(pace * (metres - route_metres), 0))"
    )
    baseline_variance = "nvl2(own, shift_variance, route_variance + coalesce(pace_variance * pow(metres - route_metres, 2), 0))"
    segment_effects = (
        lookup_join(
            counterfactuals,
            _estimate_route_times(segment_stats),
            [*ROUTE_KEY, "day_part", "kinds"],
            "left",
        )
        .groupBy("kind.category", "kind.severity", *ROUTE_KEY, "stretch_no")
        .agg(
            *alias_columns(
                samples="sum(samples)",
                own="avg(own)",
                usual=f"avg({baseline})",
                delay=f"avg(seconds - {baseline})",
            ),
            *alias_columns(shared_variance=f"avg(coalesce({baseline_variance}, 0))"),
        )
    )
    # Segments on the same route share the baseline's estimation error, so it only averages out across routes.
    shared_variance = "avg(shared_variance) / count(DISTINCT lineid, direction)"
    standard_error = (
        f"sqrt(var_samp(delay) / nullif(count(delay), 0) + {shared_variance})"
    )
    exceeds_threshold = (
        f"abs(avg(delay)) > greatest({_Z_95} * {standard_error}, {_MIN_EFFECT_SECONDS})"
    )
    return segment_effects.groupBy("category", "severity").agg(
        *alias_columns(
            samples="sum(samples)",
            stretches="count(delay)",
            own_stretches="count(own)",
            usual_seconds="avg(usual)",
            delay_seconds="avg(delay)",
            standard_error=standard_error,
            is_significant=f"count(delay) >= {MIN_SEGMENTS} AND {exceeds_threshold}",
        )
    )


def _segment_lengths(segments: DataFrame, stops: DataFrame) -> DataFrame:
    """Return the distance in ``metres`` between each segment's stops, or null if either has no coordinates."""
    stop_positions = materialize(
        filter_located_stops(stops).select("stop_id", *POSITION)
    )
    for endpoint in ("from", "to"):
        join_key = f"{endpoint}_stop_id"
        segments = lookup_join(
            segments,
            stop_positions.renamed(join_key, f"{endpoint}_x", f"{endpoint}_y"),
            [join_key],
            "left",
        )
    distances = segments.select(
        *SEGMENT, *alias_columns(metres=distance_m("from_x", "from_y", "to_x", "to_y"))
    )
    return distances.groupBy(*SEGMENT).agg(*alias_columns(metres="avg(metres)"))


def _estimate_segment_times(segment_stats: DataFrame) -> DataFrame:
    """Estimate each segment's travel time (``own``) per day part and disruption state from its own history.

    The offset between two day parts is computed from segments observed in the same state in both, so it is not
    confounded by which segments are disrupted at which times.
    """
    target_times = segment_stats.selectExpr(
        "stretch_no", "kinds", "day_part AS wanted_part", "seconds AS wanted_seconds"
    )
    day_part_offsets = (
        segment_stats.join(target_times, ["stretch_no", "kinds"])
        .withColumn("change", expr("wanted_seconds - seconds"))
        .groupBy(*ROUTE_KEY, "day_part", "wanted_part")
        .agg(
            *alias_columns(
                shift="avg(change)", shift_variance="var_samp(change) / count(*)"
            )
        )
    )
    baseline = (
        "coalesce(max(IF(day_part = wanted_part, seconds, NULL)), avg(seconds + shift))"
    )
    grouped = lookup_join(
        segment_stats, day_part_offsets, [*ROUTE_KEY, "day_part"]
    ).groupBy("stretch_no", "wanted_part", "kinds")
    return grouped.agg(
        *alias_columns(own=baseline, shift_variance="min(shift_variance)")
    ).withColumnRenamed("wanted_part", "day_part")


def _estimate_route_times(segment_stats: DataFrame) -> DataFrame:
    """Return mean segment time and length per route, day part and state, plus a pooled slope in seconds per metre."""
    route_stats = checkpoint(
        segment_stats.groupBy(*ROUTE_KEY, "day_part", "kinds").agg(
            *alias_columns(
                route_seconds="avg(seconds)",
                route_metres="avg(metres)",
                route_variance="var_samp(seconds) * (1 - coalesce(regr_r2(seconds, metres), 0)) / count(*)",
                covariation="regr_sxy(seconds, metres)",
                variation="regr_sxx(seconds, metres)",
                scatter="regr_syy(seconds, metres)",
                freedom="greatest(regr_count(seconds, metres) - 1, 0)",
            )
        )
    )
    # Adding 1 square metre to the denominator keeps the slope at zero when all segments have the same length.
    slope = "sum(covariation) / (sum(variation) + 1)"
    residual_variance = f"try_divide(greatest(sum(scatter) - {slope} * sum(covariation), 0), sum(freedom))"
    slope_stats = (
        route_stats.agg(
            *alias_columns(
                pace=slope, pace_variance=f"{residual_variance} / (sum(variation) + 1)"
            )
        )
        .first()
        .asDict()
    )
    route_baselines = route_stats.drop("covariation", "variation", "scatter", "freedom")
    return route_baselines.withColumns(
        {name: lit(value).cast("double") for name, value in slope_stats.items()}
    )


def _aggregate_by_conditions(
    travel_times: DataFrame, periods: MaterializedFrame
) -> DataFrame:
    """Average travel time by segment, day part and set of disruption ``kinds`` active near the destination stop."""
    day_part = " + ".join(
        f"int(hour(snapshot_ts) >= {start_hour})" for start_hour in DAY_PART_BOUNDARIES
    )
    poll_totals = travel_times.groupBy(SALT_COLUMN, "stretch_no", "snapshot_ts").agg(
        *alias_columns(samples="count(*)", seconds="sum(seconds)")
    )
    # Collapse the periods to one row per segment so the join does not fan out each poll across that day's periods.
    calendars = checkpoint(
        periods.df.repartition("stretch_no")
        .groupBy("stretch_no", "day")
        .agg(*alias_columns(periods="collect_list(struct(start_at, end_at, kind))"))
        .groupBy("stretch_no")
        .agg(
            *alias_columns(
                calendar="map_from_entries(collect_list(struct(day, periods)))"
            )
        )
    )
    active_periods = "filter(periods, period -> period.start_at <= snapshot_ts AND snapshot_ts < period.end_at)"
    return (
        poll_totals.join(
            periods.derived(calendars).broadcast_if_small(), "stretch_no", "left"
        )
        # Use explode rather than a plain projection to stop Spark from copying the whole calendar map into each row.
        .selectExpr(
            *poll_totals.columns,
            "explode(array(calendar[date(snapshot_ts)])) AS periods",
        )
        .withColumn(
            "kinds",
            expr(
                f"coalesce(sort_array(array_distinct({active_periods}.kind)), array())"
            ),
        )
        .groupBy(
            "stretch_no",
            *alias_columns(day_part=f"({day_part}) % {len(DAY_PART_BOUNDARIES)}"),
            "kinds",
        )
        .agg(
            *alias_columns(
                samples="sum(samples)", seconds="sum(seconds) / sum(samples)"
            )
        )
    )


def disruption_delay_effect(
    spark: SparkSession, data_dir: str, metres: float = AFFECTED_WITHIN_M
) -> DataFrame:
    """Estimate the bus delay caused by each disruption type, controlling for route and time of day."""
    arrivals, *tables = read_inputs(
        spark,
        data_dir,
        "arrival_snapshots",
        "route_stops",
        "bus_stops",
        "road_disruptions",
    )
    if has_input(spark, data_dir, "arrival_history"):
        arrivals = arrivals.union(read_input(spark, data_dir, "arrival_history"))
    return estimate_delay_effects(arrivals, *tables, metres)
