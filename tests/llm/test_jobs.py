"""Tests for the corpus jobs on the sample tables: parity with reference SQL and held-out evaluation."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import run_corpus_sql
from tests.support import assert_same_rows
from wayfeed import cli
from wayfeed.llm import jobs, jobs_sql


@pytest.mark.parametrize(
    "job",
    ["web_archive_round_trip", "embedding_dedup", "substring_dedup", "minhash_dedup"],
)
def test_job_matches_reference_sql(spark, sample_data, job):
    data_dir = sample_data / "sf0.01"
    expected = run_corpus_sql(getattr(jobs_sql, f"{job.upper()}_SQL"), data_dir)
    assert_same_rows(getattr(jobs, job)(spark, str(data_dir)).toArrow(), expected)


def test_language_accuracy_on_held_out_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    predictions_df = jobs.identify_languages(spark, data_dir).join(
        jobs.read_table(spark, data_dir, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang_pred = lang))")
        .first()[0]
        >= 0.98
    )


def test_toxicity_f1_on_held_out_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    predictions_df = jobs.score_toxicity(spark, data_dir).join(
        jobs.read_table(spark, data_dir, "labels"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("2 * sum(predicted * toxic) / sum(predicted + toxic)")
        .first()[0]
        >= 0.9
    )


@pytest.mark.parametrize(
    ("job", "table", "column", "wrong"),
    [
        (jobs.identify_languages, "documents", "lang", "xx"),
        (jobs.score_toxicity, "labels", "toxic", 1),
    ],
)
def test_held_out_labels_do_not_leak(
    spark, sample_data, tmp_path, job, table, column, wrong
):
    for name in ("documents", "labels"):
        source_table = pq.read_table(sample_data / "sf0.001" / f"{name}.parquet")
        relabelled_rows = [
            (
                {**row, column: wrong}
                if name == table and zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0
                else row
            )
            for row in source_table.to_pylist()
        ]
        pq.write_table(
            pa.Table.from_pylist(relabelled_rows, source_table.schema),
            tmp_path / f"{name}.parquet",
        )
    assert_same_rows(
        job(spark, str(tmp_path)).toArrow(),
        job(spark, str(sample_data / "sf0.001")).toArrow(),
    )


def test_job_runs_from_cli(spark, sample_data, out_dir, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    cli.main(
        ["fingerprint_documents", str(sample_data / "sf0.001"), "--result", out_dir],
        jobs.JOBS,
    )
    assert spark.read.parquet(out_dir).filter("fingerprint = tree.hash").count() == 200
