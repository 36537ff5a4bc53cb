"""End-to-end tests for the corpus pipeline, using synthetic documents with one injected case per stage."""

from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import documents, random_text
from tests.support import collect_sorted_rows
from wayfeed.sources.table import Table


def write_corpus(spark, data_dir, rows, toxic_ids=()):
    docs = documents(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars", "string(NULL) AS lang"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
    labels = pa.array([doc_id in toxic_ids for doc_id, _ in rows], pa.bool_()).cast(
        pa.int32()
    )
    pq.write_table(
        pa.table({"doc_id": ids, "toxic": labels}), data_dir / "labels.parquet"
    )
    return docs.columns


def test_each_stage_processes_previous_stage_output(
    spark, tmp_path, out_dir, tokenizer, monkeypatch
):
    rng = Random(1)
    clean = {doc_id: random_text(rng, 120) for doc_id in range(60)} | {
        60: None,
        61: "",
        62: random_text(rng, 30_000),
    }
    toxic = {
        doc_id: f"{random_text(rng, 50)} stupid loser {random_text(rng, 9)}"
        for doc_id in range(100, 115)
    }
    unique_text = random_text(rng, 100)
    passage = " ".join(clean[2].split()[:60])
    injected = {
        200: clean[0],
        201: clean[1] + " more",
        202: f"{unique_text}\n{passage}",
        203: passage,
        204: "to a@b.org now",
    }
    columns = write_corpus(
        spark,
        tmp_path,
        [*(clean | toxic | injected).items(), (3, clean[3]), (None, "no id")],
        toxic,
    )

    pieces_df = corpus_pipeline.run(spark, str(tmp_path), out_dir)
    dropped_ids = []
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = Table(spark, f"{out_dir}/{name}").read()
        assert stage_df.columns == columns
        assert stage_df.filter(
            "NOT n_chars <=> length(text) OR score != 'extra' OR kept_text != 'extra'"
        ).isEmpty()
        dropped_ids.append(
            {*clean, *toxic, *injected}
            - {doc_id for (doc_id,) in collect_sorted_rows(stage_df, "doc_id")}
        )
    assert dropped_ids == [
        {*toxic},
        {*toxic, 200, 201},
        {*toxic, 200, 201, 203},
        {*toxic, 200, 201, 203},
    ]

    tokens_by_doc = {}
    for doc_id, _, ids in collect_sorted_rows(pieces_df, "doc_id", "start", "ids"):
        tokens_by_doc.setdefault(doc_id, []).extend(np.frombuffer(ids, "<u4").tolist())
    expected = clean | {60: "", None: "no id", 202: unique_text, 204: "to [EMAIL] now"}
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()
    } == expected

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES],
    )
    assert (
        corpus_pipeline.run(spark, str(tmp_path), out_dir).count() == pieces_df.count()
    )


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
