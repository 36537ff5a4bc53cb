"""Pipeline that filters, deduplicates, redacts and packs raw documents into training sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfeed.llm import stages
from wayfeed.llm.jobs import read_table
from wayfeed.session import resolve_output_dir
from wayfeed.sources.table import Table

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("minhash_dedup", stages.drop_near_duplicates),
    ("substring_dedup", stages.cut_repeated_passages),
    ("pii", stages.redact_personal_data),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage's output is written as Parquet and read back by the next stage. Passing the ``out_dir`` of an
    interrupted run resumes after its last completed stage, so new input requires a new output directory.
    """
    output_root = resolve_output_dir(spark, "corpus_pipeline", out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_table = Table(spark, f"{output_root}/{name}")
        if not stage_table.exists():
            stage_table.replace(stage(spark, docs, sf_dir))
        docs = stage_table.read()
    return docs
