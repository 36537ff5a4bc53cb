"""Classify a disruption's severity from its description."""

from __future__ import annotations

import math
from datetime import datetime
from statistics import fmean

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wayfeed.functions import alias_columns
from wayfeed.functions.labels import severity_score
from wayfeed.functions.times import timestamp_literal, parse_utc_time
from wayfeed.models.descriptions import fit_on_terms, save_model, with_terms
from wayfeed.operators.joins import materialize
from wayfeed.operators.shape import with_computed_columns
from wayfeed.schemas import SEVERITIES
from wayfeed.session import resolve_output_dir, run_concurrently
from wayfeed.sources.inputs import read_input
from wayfeed.sources.run_log import RunLog

_IS_LABELLED = f"severity IN {SEVERITIES}"


def train_severity(labelled_df: DataFrame) -> PipelineModel | None:
    """Fit a multinomial logistic regression on labelled rows with a ``start_at`` column. Return None for empty input.

    Serious disruptions are rare but matter most, so minority classes get higher weights.
    """
    training = materialize(
        with_terms(labelled_df, withheld=["severity"]).select(
            "words", "traits", *alias_columns(label=severity_score() - 1)
        ),
        **{
            severity: f"count_if(label = {label})"
            for label, severity in enumerate(SEVERITIES)
        },
    )
    if not training.rows:
        return None
    class_weights = lit(
        [
            math.sqrt(training.rows / max(training.metrics[severity], 1))
            for severity in SEVERITIES
        ]
    )
    classifier = LogisticRegression(
        family="multinomial",
        weightCol="weight",
        regParam=0.01,
        standardization=False,
        maxIter=15,
        tol=1e-4,
    )
    # Declare all classes so the model stays multinomial if one is absent; Spark cannot serialize a binary model here.
    training_df = training.df.withMetadata(
        "label", {"ml_attr": {"type": "nominal", "num_vals": len(SEVERITIES)}}
    )
    return fit_on_terms(
        training_df.withColumn("weight", class_weights[col("label")]), classifier
    )


def predict_severity(disruptions: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``predicted_severity`` to rows with a ``start_at`` column, using the lowest severity if ``model`` is None."""
    if model is None:
        return disruptions.withColumn("predicted_severity", lit(SEVERITIES[0]))
    predictions = model.transform(with_terms(disruptions, withheld=["severity"]))
    return predictions.select(
        *disruptions.columns,
        *alias_columns(predicted_severity=f"array{SEVERITIES}[int(prediction)]"),
    )


def classify_severity(
    silver_df: DataFrame, out_dir: str, cutoff: datetime
) -> DataFrame:
    """Train on labelled rows that start before ``cutoff``, predict the rest, save the model and log its F1 scores."""
    spark = silver_df.sparkSession
    disruptions = with_computed_columns(
        silver_df, start_at=parse_utc_time("startdatetime")
    )
    training_filter = f"{_IS_LABELLED} AND start_at < {timestamp_literal(cutoff)}"
    model = train_severity(disruptions.filter(training_filter))
    predictions = predict_severity(
        disruptions.filter(f"({training_filter}) IS NOT TRUE"), model
    ).select("id", "severity", "predicted_severity")
    f1_exprs = {
        label: f"coalesce(try_divide(2 * count_if(severity = '{label}' AND predicted_severity = severity), "
        f"count_if(severity = '{label}') + count_if({_IS_LABELLED} AND predicted_severity = '{label}')), 0)"
        for label in SEVERITIES
    }
    evaluated, _ = run_concurrently(
        spark,
        lambda: materialize(predictions, **f1_exprs),
        lambda: save_model(spark, model, out_dir),
    )
    RunLog(spark, out_dir).record(
        "evaluate",
        "succeeded",
        rows=evaluated.rows,
        macro_f1=fmean(evaluated.metrics.values()),
        f1=evaluated.metrics,
    )
    return evaluated.df


def severity_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = datetime(2026, 2, 16),
) -> DataFrame:
    """Train a severity classifier on historical descriptions and score new and unlabelled disruptions."""
    silver_df = read_input(spark, data_dir, "road_disruptions")
    return classify_severity(
        silver_df, resolve_output_dir(spark, "severity_classifier", out_dir), cutoff
    )
