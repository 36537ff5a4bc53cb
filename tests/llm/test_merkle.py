"""Tests for Merkle fingerprints, tree similarity and edit detection."""

import hashlib
import re

from pyspark.sql.functions import col, upper, when

from tests.llm.corpus import (
    collect_by_id,
    documents,
    edge_case_texts,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows
from wayfeed.llm import merkle

OLD_TEXT = "One. Two.\nThree.\n\nFour. Five.\nSix.\n\nSeven."


def root_hash(text, separators=merkle.SEPARATORS):
    content = (
        "".join(root_hash(part, separators[1:]) for part in text.split(separators[0]))
        if separators
        else text
    )
    return hashlib.sha256(f"{len(separators)}:{content}".encode()).hexdigest()[:32]


def make_versions_df(spark, rows):
    texts_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id INT, before STRING, after STRING")
    )
    trees = {
        name: when(col(name).isNotNull(), merkle.tree(col(name)))
        for name in ("before", "after")
    }
    return texts_df.withColumns(trees)


def test_root_hashes_match_iff_texts_are_equal(spark):
    texts = [
        *edge_case_texts(),
        OLD_TEXT,
        OLD_TEXT + "\n",
        "a\nb",
        "b\na",
        "a. b",
        "a\n\nb",
        "a\n\n\nb",
        "ab",
        "\n" * 30_000,
    ]
    actual = collect_by_id(
        merkle.fingerprint(documents(spark, enumerate(texts))),
        "fingerprint",
        "tree.chars",
    )
    assert actual == {
        doc_id: (root_hash(text or ""), len(text or ""))
        for doc_id, text in enumerate(texts)
    }
    assert len(set(actual.values())) == len({text or "" for text in texts})
    assert merkle.fingerprint(documents(spark, [])).collect() == []


def test_similarity_decreases_as_more_text_is_edited(spark):
    new_texts = [OLD_TEXT, OLD_TEXT.replace("Seven", "7"), OLD_TEXT[:16], "Other."]
    versions_df = make_versions_df(
        spark, [(doc_id, OLD_TEXT, text) for doc_id, text in enumerate(new_texts)]
    )
    similarities = dict(
        versions_df.select(
            "doc_id", merkle.tree_similarity(col("before"), col("after"))
        ).collect()
    )
    assert (
        1 == similarities[0] > similarities[1] > similarities[2] > similarities[3] == 0
    )


def test_tree_diff_locates_edited_sentences(spark):
    new_text = "Seven.\n\nOne. Two.\nThree.\n\nFour. 5 é😀. Five.\nNew\nSix."
    rows = [
        (1, OLD_TEXT, new_text),
        (1, OLD_TEXT, new_text),
        (2, OLD_TEXT, OLD_TEXT),
        (None, None, "Only"),
        (4, OLD_TEXT, None),
    ]
    edits = collect_sorted_rows(
        merkle.locate_edits(make_versions_df(spark, rows), "before", "after")
    )
    assert edits[0] == (None, [0, 0, 0], 0, 4)
    assert [(path, new_text[start:end]) for _, path, start, end in edits[1:]] == [
        ([2, 0, 1], "5 é😀"),
        ([2, 1, 0], "New"),
    ]
    assert (
        merkle.locate_edits(make_versions_df(spark, []), "before", "after").collect()
        == []
    )


def test_physical_plans_have_no_python_udfs(spark):
    docs = merkle.fingerprint(
        spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    )
    edits_df = merkle.locate_edits(
        docs.withColumn("other", merkle.tree(upper("text"))), "tree", "other"
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(docs))
    assert not re.search("Python|Arrow|Pandas|NestedLoop", get_physical_plan(edits_df))
