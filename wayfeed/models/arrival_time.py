"""Correct the optimistic bias in the feed's arrival predictions.

Delay is modelled as proportional to the predicted time to arrival. The delay rate is a network-wide rate plus
additive effects for hour, prediction horizon and line. The model is a table with one row per effect, fitted from
aggregates, so neither training nor scoring is limited by the number of lines.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wayfeed.functions import alias_columns
from wayfeed.functions.times import timestamp_literal
from wayfeed.operators.joins import lookup_join, materialize
from wayfeed.operators.shape import union_batches
from wayfeed.plans.journeys import match_predictions_to_arrivals
from wayfeed.plans.prepared import APPROACH_KEY
from wayfeed.session import checkpoint, resolve_output_dir
from wayfeed.sources.inputs import read_input
from wayfeed.sources.run_log import RunLog
from wayfeed.sources.table import Table

# Maps each factor, in fitting order, to the SQL expression for a prediction's level.
FACTORS = {
    "hour": "string(hour(snapshot_ts))",
    "horizon": "string(timetostation DIV 120)",
    "line": "lineid",
}
# Additive smoothing: predicted seconds added to each level's denominator to shrink rare levels' effects towards zero.
SMOOTHING_SECONDS = 10_000


def build_arrival_examples(arrivals: DataFrame) -> DataFrame:
    """Return the predictions with a known outcome, labelled with the ``actual_seconds`` to arrival."""
    return match_predictions_to_arrivals(arrivals).select(
        *APPROACH_KEY,
        "snapshot_ts",
        "timetostation",
        *alias_columns(actual_seconds="bigint(arrival_at - snapshot_ts)"),
        "last_seen",
    )


def fit_delay_rates(examples: DataFrame) -> DataFrame:
    """Fit a delay ``rate`` per ``factor`` and ``level``. Each factor is fitted to the previous factors' residuals."""
    rate_expr = f"coalesce(sum(lost) / (sum(predicted) + {SMOOTHING_SECONDS}), 0)"
    aggregations = alias_columns(
        predicted="sum(timetostation)",
        lost="double(sum(actual_seconds - timetostation))",
    )
    totals = materialize(
        examples.groupBy(*alias_columns(**FACTORS)).agg(*aggregations), rate=rate_expr
    )
    group_stats = totals.df.withColumn("rate", lit(totals.metrics["rate"]))
    effects = [
        totals.df.selectExpr(
            "'network' AS factor", "'all' AS level", f"{rate_expr} AS rate"
        )
    ]
    for factor in FACTORS:
        residuals = group_stats.selectExpr(
            *FACTORS, "predicted", "lost - rate * predicted AS lost"
        )
        rates = materialize(
            residuals.groupBy(factor).agg(*alias_columns(rate=rate_expr))
        )
        group_stats = lookup_join(residuals, rates, [factor])
        effects.append(
            rates.df.selectExpr(f"'{factor}' AS factor", f"{factor} AS level", "rate")
        )
    return union_batches(*effects)


def correct_predictions(predictions: DataFrame, model: DataFrame) -> DataFrame:
    """Add bias-corrected ``predicted_seconds``. Requires ``lineid``, ``snapshot_ts`` and ``timetostation``."""
    effects = materialize(model, network_rate="sum(IF(factor = 'network', rate, 0))")
    scored = predictions.select(
        "*",
        *alias_columns(**FACTORS, network_rate=lit(effects.metrics["network_rate"])),
    )
    for factor in FACTORS:
        rates = effects.df.filter(f"factor = '{factor}'").selectExpr(
            f"level AS {factor}", f"rate AS {factor}_rate"
        )
        scored = lookup_join(scored, effects.derived(rates), [factor], "left")
    rate_expr = " + ".join(
        f"coalesce({factor}_rate, 0)" for factor in ("network", *FACTORS)
    )
    return scored.select(
        *predictions.columns,
        *alias_columns(
            predicted_seconds=f"greatest(timetostation * (1 + {rate_expr}), 0)"
        ),
    )


def train_and_predict_arrivals(
    arrivals: DataFrame, out_dir: str, cutoff: datetime
) -> DataFrame:
    """Train on stop visits last polled before ``cutoff`` and score the rest. Save the model and log its MAE."""
    spark = arrivals.sparkSession
    examples = checkpoint(build_arrival_examples(arrivals))
    model_table = Table(spark, f"{out_dir}/delay_rates")
    model_table.replace(
        fit_delay_rates(examples.filter(f"last_seen < {timestamp_literal(cutoff)}"))
    )
    scored = materialize(
        correct_predictions(
            examples.filter(f"last_seen >= {timestamp_literal(cutoff)}").drop(
                "last_seen"
            ),
            model_table.read(),
        ),
        mean_abs_error="avg(abs(predicted_seconds - actual_seconds))",
        feed_mean_abs_error="avg(abs(timetostation - actual_seconds))",
    )
    RunLog(spark, out_dir).record(
        "evaluate", "succeeded", rows=scored.rows, **scored.metrics
    )
    return scored.df


def arrival_time_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = datetime(2026, 3, 30),
) -> DataFrame:
    """Estimate the bias in the feed's arrival predictions before ``cutoff`` and correct later predictions."""
    arrivals = read_input(spark, data_dir, "arrival_snapshots")
    return train_and_predict_arrivals(
        arrivals, resolve_output_dir(spark, "arrival_time_model", out_dir), cutoff
    )
