"""Shared feature extraction, training and persistence for models based on disruption descriptions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfeed.functions.labels import distinct_words
from wayfeed.session import generate_unique_name
from wayfeed.sources.run_log import RunLog

# Words and categorical attributes are hashed into separate feature spaces, with no minimum frequency.
WORD_SLOTS, TRAIT_SLOTS = 1 << 13, 1 << 11
# Attributes are few and reliable, so they are repeated to reduce their regularisation penalty relative to words.
ATTRIBUTE_REPEATS = 2

_ATTRIBUTE_EXPRESSIONS = {
    "category": "lower(trim(category))",
    "severity": "lower(trim(severity))",
    "road_class": r"regexp_extract(location, r'^ *\[(\p{L}+)', 1)",
    "weekday": "weekday(date(start_at))",
    "time_of_day": "hour(start_at) DIV 3",
}


def with_terms(disruptions: DataFrame, withheld: Sequence[str] = ()) -> DataFrame:
    """Add ``words`` (distinct tokens in the full comments) and ``traits`` (attributes not listed in ``withheld``)."""
    attributes_sql = ", ".join(
        f"concat_ws('=', '{name}', {expr})"
        for name, expr in _ATTRIBUTE_EXPRESSIONS.items()
        if name not in withheld
    )
    repeated_attributes = F.expr(
        f"flatten(array_repeat(array({attributes_sql}), {ATTRIBUTE_REPEATS}))"
    )
    return disruptions.withColumns(
        {
            "words": distinct_words("coalesce(comments, '')"),
            "traits": repeated_attributes,
        }
    )


def fit_on_terms(training_data: DataFrame, estimator: Estimator) -> PipelineModel:
    """Fit ``estimator`` to predict ``label`` from the hashed ``words`` and ``traits`` features."""
    word_hasher = HashingTF(
        inputCol="words", outputCol="word_features", numFeatures=WORD_SLOTS, binary=True
    )
    attribute_hasher = HashingTF(
        inputCol="traits", outputCol="trait_features", numFeatures=TRAIT_SLOTS
    )
    assembler = VectorAssembler(
        inputCols=["word_features", "trait_features"], outputCol="features"
    )
    return Pipeline(stages=[word_hasher, attribute_hasher, assembler, estimator]).fit(
        training_data
    )


def save_model(spark: SparkSession, model: PipelineModel | None, out_dir: str) -> None:
    """Save the model to a new directory and log it as the current version. ``None`` logs training as skipped."""
    path = f"{out_dir}/models/{generate_unique_name()}" if model else None
    if model:
        model.save(path)
    RunLog(spark, out_dir).record(
        "train", "succeeded" if model else "skipped", model=path
    )


def load_model(spark: SparkSession, out_dir: str) -> PipelineModel | None:
    """Load the model from the latest training run in ``out_dir``, or return ``None`` if that run was skipped."""
    entry = RunLog(spark, out_dir).last_entry("train")
    if entry is None:
        raise FileNotFoundError(f"No model has been trained in {out_dir}")
    return PipelineModel.load(entry["model"]) if entry["model"] else None
