"""Forecast the daily count of new disruptions per category."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from wayfeed.functions import alias_columns
from wayfeed.operators.joins import materialize
from wayfeed.plans.trends import BASELINE_DAYS, compute_daily_counts
from wayfeed.session import checkpoint, resolve_output_dir
from wayfeed.sources.inputs import read_input
from wayfeed.sources.run_log import RunLog

# Exponential decay factors per week: the level adapts quickly and the weekly seasonality slowly.
LEVEL_DECAY = 0.7
SEASONAL_DECAY = 0.97
# Pseudocount added to each day of the week, which shrinks a rare category's seasonality towards uniform.
SEASONAL_PRIOR = 5


def forecast_counts(daily_counts: DataFrame, first_day: date, days: int) -> DataFrame:
    """Return a ``forecast`` per category and ``report_date``, using only the daily counts before ``first_day``.

    The forecast is the category's smoothed weekly level multiplied by its day-of-week share. ``baseline`` is the
    daily mean over the last four weeks. Both are weighted sums, so days with no new disruptions count as 0.
    """
    history = daily_counts.filter(col("report_date") < first_day).select(
        "category",
        "disruptions",
        *alias_columns(
            weeks_ago=f"(date_diff(DATE'{first_day}', report_date) - 1) DIV 7",
            weekday="weekday(report_date)",
            is_recent=f"date_diff(DATE'{first_day}', report_date) <= {BASELINE_DAYS}",
        ),
    )
    weekday_weight_template = f"{SEASONAL_PRIOR} + sum(IF(weekday = {{}}, disruptions * pow({SEASONAL_DECAY}, weeks_ago), 0))"
    category_stats = history.groupBy("category").agg(
        *alias_columns(
            # Normalise the weights, which sum to less than 1 for a short history.
            weekly_level=f"sum(disruptions * pow({LEVEL_DECAY}, weeks_ago)) * (1 - {LEVEL_DECAY}) "
            f"/ (1 - pow({LEVEL_DECAY}, max(weeks_ago) + 1))",
            rhythm=f"array({', '.join(weekday_weight_template.format(weekday) for weekday in range(7))})",
            baseline=f"sum(IF(is_recent, disruptions, 0)) / {BASELINE_DAYS}",
        )
    )
    weekday_share = "rhythm[weekday(report_date)] / aggregate(rhythm, 0D, (total, starts) -> total + starts)"
    return (
        category_stats.selectExpr("*", f"explode(sequence(0, {days - 1})) AS day_no")
        .withColumn("report_date", expr(f"DATE'{first_day}' + day_no"))
        .select(
            "category",
            "report_date",
            "baseline",
            *alias_columns(forecast=f"weekly_level * {weekday_share}"),
        )
    )


def forecast_and_compare(
    silver: DataFrame, out_dir: str, first_day: date, days: int
) -> DataFrame:
    """Return the forecast joined to the ``actual`` counts, and log the forecast and baseline squared errors."""
    daily_counts = checkpoint(compute_daily_counts(silver))
    scored = materialize(
        forecast_counts(daily_counts, first_day, days)
        .join(daily_counts, ["category", "report_date"], "left")
        .selectExpr(
            "category",
            "report_date",
            "coalesce(disruptions, 0) AS actual",
            "forecast",
            "baseline",
        ),
        squared_error="sum(pow(forecast - actual, 2))",
        baseline_squared_error="sum(pow(baseline - actual, 2))",
    )
    RunLog(silver.sparkSession, out_dir).record(
        "evaluate", "succeeded", rows=scored.rows, **scored.metrics
    )
    return scored.df.drop("baseline")


def daily_count_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_day: date = date(2026, 3, 2),
    days: int = 14,
) -> DataFrame:
    """Forecast daily new disruptions per category and compare with the actual counts."""
    silver = read_input(spark, data_dir, "road_disruptions")
    return forecast_and_compare(
        silver,
        resolve_output_dir(spark, "daily_count_forecast", out_dir),
        first_day,
        days,
    )
