"""Disruption trends: daily active counts, start time distribution and daily count spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wayfeed.functions import alias_columns
from wayfeed.functions.times import parse_local_time, seconds_between_sql
from wayfeed.operators.ordered import over
from wayfeed.operators.shape import with_computed_columns
from wayfeed.plans.prepared import max_subquery, with_clock_times, with_periods
from wayfeed.sources.inputs import read_input

BASELINE_DAYS = 28
SPIKE_MIN_COUNT = 5
SPIKE_DEVIATIONS = 3


def count_active_by_day(silver: DataFrame) -> DataFrame:
    """Count active disruptions and disrupted hours per UTC date and category, up to the table's latest load.

    To avoid exploding each disruption into one row per day, emit +1 on its first day, -1 after its last day,
    and the inactive seconds of its first and last days. Only the running totals are expanded to daily rows.
    """
    first_day_idle_sql = seconds_between_sql(
        "CAST(first_day AS TIMESTAMP_NTZ)", "start_at"
    )
    last_day_idle_sql = seconds_between_sql(
        "end_at", "CAST(last_day + 1 AS TIMESTAMP_NTZ)"
    )
    events_sql = f"stack(3, first_day, 1, {first_day_idle_sql}, last_day, 0, {last_day_idle_sql}, last_day + 1, -1, NULL)"
    daily_deltas = (
        with_periods(silver)
        .select(
            "*",
            *alias_columns(
                first_day="date(start_at)",
                last_day="date(end_at - INTERVAL 1 MICROSECOND)",
            ),
        )
        .selectExpr("category", f"{events_sql} AS (day, change, idle)")
        .groupBy("category", "day")
        .agg(
            *alias_columns(
                change="sum(change)",
                starts="count_if(change = 1)",
                idle="coalesce(sum(idle), 0)",
            )
        )
        .withColumn("last_known_day", max_subquery(silver, "extracted_at").cast("date"))
        .filter("day <= last_known_day")
    )
    running_totals = daily_deltas.select(
        "*",
        *alias_columns(
            level=f"sum(change) {over(['category'], 'day', 'so_far')}",
            until=f"coalesce(lead(day) {over(['category'], 'day')} - 1, last_known_day)",
        ),
    )
    return (
        running_totals.filter("level > 0")
        .selectExpr("*", "explode(sequence(0, date_diff(until, day))) AS later")
        .selectExpr(
            "day + later AS active_date",
            "category",
            "level AS active_disruptions",
            "IF(later = 0, starts, 0) AS started",
            "double(level * 86400 - IF(later = 0, idle, 0)) / 3600 AS disrupted_hours",
        )
    )


def profile_start_times(silver: DataFrame) -> DataFrame:
    """Count starts per category, weekday (Monday is 1) and wall-clock hour, with their share of the category."""
    duration_sql = seconds_between_sql("start_time", "end_time")
    hourly_stats = (
        with_clock_times(silver)
        .filter("start_time IS NOT NULL")
        .groupBy(
            "category",
            *alias_columns(
                start_weekday="weekday(date(start_time)) + 1",
                start_hour="hour(start_time)",
            ),
        )
        .agg(
            *alias_columns(
                disruptions="count(*)",
                minutes=f"try_divide(double(sum({duration_sql})), count(end_time)) / 60",
            )
        )
    )
    return hourly_stats.selectExpr(
        "* EXCEPT (minutes)",
        "disruptions / sum(disruptions) OVER (PARTITION BY category) AS share",
        "minutes AS avg_duration_minutes",
    )


def compute_daily_counts(silver: DataFrame) -> DataFrame:
    """Count disruption starts per non-null ``category`` and ``report_date``. Days without starts are omitted."""
    return (
        with_computed_columns(
            silver.filter("category IS NOT NULL"),
            report_date=parse_local_time("startdatetime").cast("date"),
        )
        .filter("report_date IS NOT NULL")
        .groupBy("category", "report_date")
        .agg(*alias_columns(disruptions="count(*)"))
    )


def detect_count_spikes(silver: DataFrame) -> DataFrame:
    """Flag spikes in daily starts against the mean and standard deviation of the preceding four weeks.

    Days without starts count as 0 in the baseline. The spike test uses exact integer arithmetic, so rounding
    errors cannot flag a count that equals the threshold.
    """
    baseline_window = f"OVER (PARTITION BY category ORDER BY day_no RANGE BETWEEN {BASELINE_DAYS} PRECEDING AND 1 PRECEDING)"
    return (
        compute_daily_counts(silver)
        .select(
            "*",
            *alias_columns(
                day_no="unix_date(report_date)",
                exact="CAST(disruptions AS DECIMAL(14, 0))",
            ),
        )
        .withColumn("total", expr(f"coalesce(sum(exact) {baseline_window}, 0)"))
        .withColumn(
            "squares", expr(f"coalesce(sum(exact * exact) {baseline_window}, 0)")
        )
        .withColumn("excess", expr(f"{BASELINE_DAYS} * exact - total"))
        .withColumn("spread", expr(f"{BASELINE_DAYS} * squares - total * total"))
        .select(
            "category",
            "report_date",
            "disruptions",
            *alias_columns(
                baseline_mean=f"double(total) / {BASELINE_DAYS}",
                baseline_stddev=f"sqrt(spread) / {BASELINE_DAYS}",
                is_spike=f"disruptions >= {SPIKE_MIN_COUNT} AND excess > 0 "
                f"AND excess * excess > {SPIKE_DEVIATIONS**2} * spread",
            ),
        )
    )


def daily_active_disruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily active disruptions and disrupted hours, counting each disruption on every day it spans."""
    return count_active_by_day(read_input(spark, data_dir, "road_disruptions"))


def start_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of disruption starts by weekday and hour for each category."""
    return profile_start_times(read_input(spark, data_dir, "road_disruptions"))


def daily_count_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's new disruptions with the preceding four weeks and flag spikes."""
    return detect_count_spikes(read_input(spark, data_dir, "road_disruptions"))
