"""Disruption reports by road, street and borough, as parsed from the location field."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, expr, trim, when

from wayfeed.functions import alias_columns
from wayfeed.functions.labels import extract_boroughs, corridor_name, severity_score
from wayfeed.functions.times import (
    EPOCH,
    hours_between,
    truncate_to_month,
    seconds_between_sql,
    parse_utc_time,
)
from wayfeed.operators.joins import lookup_join, materialize
from wayfeed.operators.ordered import (
    RunningAggregate,
    exact_quantiles,
    with_running_aggregates,
    top_n_per_key,
)
from wayfeed.operators.shape import with_computed_columns
from wayfeed.plans.prepared import with_periods, with_starts
from wayfeed.session import checkpoint
from wayfeed.sources.inputs import read_input


def _filter_on_corridors(disruptions: DataFrame) -> DataFrame:
    return with_computed_columns(disruptions, corridor_name=corridor_name()).filter(
        "corridor_name IS NOT NULL"
    )


def compute_corridor_occupancy(silver: DataFrame) -> DataFrame:
    """Compute total disrupted time, number of continuous episodes and peak concurrent disruptions per road.

    Uses a sweep line: starts and ends are netted per timestamp and accumulated into an active count, in windows
    partitioned by road and day. Covered time is the sum of the timestamps at which the count drops to 0, minus
    the sum of those at which it rises from 0.
    """
    changes = (
        with_periods(_filter_on_corridors(silver))
        .selectExpr(
            "corridor_name", "stack(2, start_at, 1, end_at, -1) AS (at, change)"
        )
        .groupBy("corridor_name", "at")
        .agg(*alias_columns(change="sum(change)", starts="count_if(change = 1)"))
    )
    active_counts = with_running_aggregates(
        changes,
        ["corridor_name"],
        "at",
        "date(at)",
        level=RunningAggregate("sum", "change"),
    )
    boundary_sign = "int(level = 0) - int(level = change)"
    return active_counts.groupBy("corridor_name").agg(
        *alias_columns(
            disruptions="sum(starts)",
            covered_hours=f"double(sum(({boundary_sign}) * {seconds_between_sql(EPOCH, 'at')})) / 3600",
            episodes="count_if(level = 0)",
            peak_concurrent="max(level)",
            peak_at="min_by(at, struct(-level, at))",
        )
    )


def rank_corridors_by_month(silver: DataFrame, places: int = 10) -> DataFrame:
    """Return each month's top ``places`` roads by total severity score, with their previous month's rank.

    To avoid sorting a whole month, the previous rank is computed by counting the roads that ranked at or above
    the road in that month.
    """
    totals = checkpoint(
        with_starts(_filter_on_corridors(silver))
        .groupBy(
            *alias_columns(start_month=truncate_to_month("start_at")), "corridor_name"
        )
        .agg(
            *alias_columns(
                disruptions="count(*)", total_score=F.sum(severity_score(unrated=0))
            )
        )
    ).withColumn(
        "standing",
        expr(
            "struct(-total_score AS score, -disruptions AS size, corridor_name AS name)"
        ),
    )
    top_corridors = materialize(
        top_n_per_key(totals, ["start_month"], "standing", places, "place")
    )

    keys = ["start_month", "corridor_name"]
    previous_month = totals.selectExpr(
        "add_months(start_month, 1) AS start_month", "corridor_name", "standing"
    )
    top_corridor_history = previous_month.join(
        top_corridors.broadcast_if_small(), keys, "left_semi"
    )
    previous_ranks = (
        lookup_join(
            previous_month.selectExpr("start_month", "standing AS rival"),
            top_corridor_history,
            ["start_month"],
        )
        .groupBy(*keys)
        .agg(*alias_columns(previous_place="int(count_if(rival <= standing))"))
    )
    return top_corridors.df.join(previous_ranks, keys, "left").select(
        "start_month",
        "place",
        "corridor_name",
        "disruptions",
        "total_score",
        "previous_place",
    )


def compute_borough_stats(silver: DataFrame) -> DataFrame:
    """Compute total and serious disruption counts and the exact median and p90 duration in hours per borough.

    A row is counted in every borough it lists, or under a null borough if it lists none.
    """
    with_times = with_computed_columns(
        silver,
        start_at=parse_utc_time("startdatetime"),
        end_at=parse_utc_time("enddatetime"),
    )
    hours = when(expr("end_at > start_at"), hours_between("start_at", "end_at"))
    exploded = with_times.select(
        "severity",
        *alias_columns(hours=hours, borough=explode_outer(extract_boroughs())),
    )
    counts = (
        silver.select(
            "severity", *alias_columns(borough=explode_outer(extract_boroughs()))
        )
        .groupBy("borough")
        .agg(
            *alias_columns(
                disruptions="count(*)", serious="count_if(severity = 'Serious')"
            )
        )
    )
    quantiles = {"median_hours": 0.5, "p90_hours": 0.9}
    durations = exact_quantiles(
        exploded.filter("hours > 0"),
        ["borough"],
        "hours",
        quantiles,
        slab="floor(64 * ln(hours))",
    )
    return counts.join(
        durations.withColumnRenamed("borough", "timed"),
        expr("borough <=> timed"),
        "left",
    ).select(*counts.columns, *quantiles)


def find_repeated_works(
    silver: DataFrame, category: str = "Roadworks", within_days: int = 30
) -> DataFrame:
    """Return works that start at most ``within_days`` after the most recent works on the same street ended.

    This is an as-of join: the latest end time is forward-filled over each street's distinct timestamps, then
    joined to the works on street and start time.
    """
    works = with_periods(
        silver.filter(col("category") == category).withColumn(
            "street", trim("location")
        )
    )
    works = checkpoint(
        works.filter("street != ''").select("id", "street", "start_at", "end_at")
    )
    events = (
        works.selectExpr(
            "street", "stack(2, start_at, string(NULL), end_at, id) AS (at, ended)"
        )
        .groupBy("street", "at")
        .agg(
            *alias_columns(previous_id="min(ended)", is_start="bool_or(ended IS NULL)")
        )
    )
    last_end = RunningAggregate(
        "max",
        "IF(previous_id IS NULL, NULL, struct(at AS previous_end_at, previous_id))",
    )
    repeat_starts = (
        with_running_aggregates(events, ["street"], "at", "date(at)", last_end=last_end)
        .filter(
            f"is_start AND at - last_end.previous_end_at <= INTERVAL {within_days} DAYS"
        )
        .selectExpr("street", "at AS start_at", "last_end.*")
    )
    return lookup_join(works, repeat_starts, ["street", "start_at"]).select(
        "id",
        "street",
        "start_at",
        "previous_id",
        "previous_end_at",
        *alias_columns(gap_hours=hours_between("previous_end_at", "start_at")),
    )


def corridor_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each road's total disrupted time and peak number of concurrent disruptions."""
    return compute_corridor_occupancy(read_input(spark, data_dir, "road_disruptions"))


def corridor_monthly_ranking(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Rank each month's worst roads by total severity score, including their previous month's rank."""
    return rank_corridors_by_month(
        read_input(spark, data_dir, "road_disruptions"), places
    )


def borough_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare boroughs by disruption count, severity and typical duration."""
    return compute_borough_stats(read_input(spark, data_dir, "road_disruptions"))


def repeat_works(
    spark: SparkSession,
    data_dir: str,
    category: str = "Roadworks",
    within_days: int = 30,
) -> DataFrame:
    """Find works that start soon after earlier works on the same street ended."""
    return find_repeated_works(
        read_input(spark, data_dir, "road_disruptions"), category, within_days
    )
