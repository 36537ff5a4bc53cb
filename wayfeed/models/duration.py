"""Predict a disruption's duration from the features available when it is announced."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wayfeed.functions import alias_columns
from wayfeed.functions.times import hours_between, timestamp_literal
from wayfeed.models.descriptions import fit_on_terms, save_model, with_terms
from wayfeed.operators.joins import materialize
from wayfeed.plans.prepared import with_periods
from wayfeed.session import resolve_output_dir, run_concurrently
from wayfeed.sources.inputs import read_input
from wayfeed.sources.run_log import RunLog

DEFAULT_DURATION_HOURS = 24.0
# Upper bound on |ln(hours)| for any duration the feed's format can represent.
_MAX_LOG_HOURS = 23
_PRIOR_ROWS = 5


def predict_hours(disruptions: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add a positive, finite ``predicted_hours`` column. Requires a ``start_at`` column."""
    if model is None:
        return disruptions.withColumn("predicted_hours", lit(DEFAULT_DURATION_HOURS))
    hours_expr = (
        f"exp(greatest(least(prediction, {_MAX_LOG_HOURS}), -{_MAX_LOG_HOURS}))"
    )
    return model.transform(with_terms(disruptions)).select(
        *disruptions.columns, *alias_columns(predicted_hours=hours_expr)
    )


def train_and_predict_durations(
    silver: DataFrame, out_dir: str, cutoff: datetime
) -> DataFrame:
    """Train on disruptions that start before ``cutoff`` and predict durations for the rest.

    Durations range from minutes to years, so a ridge regression is fitted to log duration. The model is
    saved, and its error is logged alongside that of a baseline that always predicts the training median.
    """
    spark = silver.sparkSession
    examples = with_periods(silver).withColumn(
        "actual_hours", hours_between("start_at", "end_at")
    )
    history = with_terms(examples.filter(f"start_at < {timestamp_literal(cutoff)}"))
    training_data = materialize(
        history.selectExpr("words", "traits", "ln(actual_hours) AS label"),
        median=f"coalesce(percentile_approx(label, 0.5), {math.log(DEFAULT_DURATION_HOURS)}D)",
        spread="coalesce(stddev(label), 0)",
    )
    # Spark averages the loss and scales the label, so scale regParam to give the prior a fixed weight in rows.
    reg_param = (
        _PRIOR_ROWS * training_data.metrics["spread"] / max(training_data.rows, 1)
    )
    regression = LinearRegression(
        solver="l-bfgs", regParam=reg_param, standardization=False, maxIter=30, tol=1e-4
    )
    model = fit_on_terms(training_data.df, regression) if training_data.rows else None

    predictions = predict_hours(
        examples.filter(f"start_at >= {timestamp_literal(cutoff)}"), model
    )
    error_metrics = {
        "mean_abs_log_error": "avg(abs(ln(predicted_hours) - ln(actual_hours)))",
        "baseline_mean_abs_log_error": f"avg(abs(ln(actual_hours) - ({training_data.metrics['median']}D)))",
    }
    scored, _ = run_concurrently(
        spark,
        lambda: materialize(
            predictions.select("id", "actual_hours", "predicted_hours"), **error_metrics
        ),
        lambda: save_model(spark, model, out_dir),
    )
    RunLog(spark, out_dir).record(
        "evaluate", "succeeded", rows=scored.rows, **scored.metrics
    )
    return scored.df


def duration_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = datetime(2026, 2, 16),
) -> DataFrame:
    """Train on historical disruptions and predict the duration of later ones in hours."""
    silver = read_input(spark, data_dir, "road_disruptions")
    return train_and_predict_durations(
        silver, resolve_output_dir(spark, "duration_model", out_dir), cutoff
    )
