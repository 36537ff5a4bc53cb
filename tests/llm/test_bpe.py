"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import os
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import collect_by_id, documents, edge_case_texts
from tests.support import get_physical_plan
from wayfeed.llm import bpe
from wayfeed.llm.arrays import to_list_array
from wayfeed.llm.text import Texts

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "'",
    "'s",
    "ll",
    "re",
    "d",
    "a",
    "é",
    " ",
    " ",
    "\x85",
    "\x1c",
    "12",
    "²",
    "!",
]
EDGE_CASE_FRAGMENTS += [
    "<|endoftext|>",
    "<|endof",
    "text|>",
    "日本",
    "😀",
    "\x00",
    "the",
    "=",
]


def encode_texts(vocabulary, texts):
    return to_list_array(
        *bpe.Encoder(vocabulary)(Texts.of(pa.array(texts, pa.string())))
    ).to_pylist()


def reference_encode(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
        ).map("".join),
        max_size=20,
    )
)
def test_encoding_matches_reference_for_any_batch(vocabulary, tokenizer, texts):
    assert encode_texts(vocabulary, texts) == reference_encode(tokenizer, texts)


def test_pretokenization_matches_reference_across_unicode(vocabulary, tokenizer):
    texts = [
        f"a{chr(code_point)}'s 1{chr(code_point)}'s"
        for code_point in np.r_[:0xD800:3, 0xE000:0x34000:7]
    ]
    assert encode_texts(vocabulary, texts) == reference_encode(tokenizer, texts)


def test_batched_merges_in_long_words_match_reference(vocabulary, tokenizer):
    rng = Random(1)
    fragments = ["the", "ing", "a" * 301, "tion", "e", "aa"]
    texts = [
        "".join(rng.choices("aaabethn", k=50_000)),
        "".join(rng.choices(fragments, k=900)),
        "=" * 7001 + "-",
    ]
    assert encode_texts(vocabulary, texts) == reference_encode(tokenizer, texts)


def test_word_cache_eviction_does_not_change_encoding(
    vocabulary, tokenizer, monkeypatch
):
    monkeypatch.setattr(bpe, "_REMEMBERED_BYTES", 100)
    encoder = bpe.Encoder(vocabulary)
    for text in [
        "one two",
        "two three<|endoftext|>",
        "four five six seven eight nine",
        "one<|endoftext|> nine",
    ]:
        assert [encoder(Texts.of(pa.array([text])))[0].tolist()] == reference_encode(
            tokenizer, [text]
        )


def test_edge_case_rows_round_trip_without_shuffle(spark, vocabulary, tokenizer):
    texts = edge_case_texts()
    docs = documents(spark, enumerate(texts))
    result = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    expected = [
        (ids, text or "", "extra")
        for ids, text in zip(reference_encode(tokenizer, texts), texts, strict=True)
    ]
    assert collect_by_id(result, "ids", "decoded", "_found") == dict(
        enumerate(expected)
    )
    assert collect_by_id(
        bpe.encode_and_decode(docs, vocabulary), "ids", "decoded", "_found"
    ) == dict(enumerate(expected))
    assert result.columns == docs.columns
    assert "Exchange" not in get_physical_plan(
        bpe.encode(spark.range(1).selectExpr("'a' AS text"), vocabulary)
    )
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_decode_handles_invalid_ids_and_bytes(spark, vocabulary, tokenizer):
    partial_emoji_ids = reference_encode(tokenizer, ["😀"])[0][:1]
    ids_df = spark.createDataFrame(
        [(1, None), (2, [64, None, -1, 99_999, 65]), (3, partial_emoji_ids)],
        "n INT, ids ARRAY<INT>",
    )
    assert collect_by_id(bpe.decode(ids_df, vocabulary), "decoded") == {
        1: "",
        2: "ab",
        3: tokenizer.decode(partial_emoji_ids),
    }
    # Synthetic bytes that are not valid UTF-8.
    invalid_utf8_df = bpe.encode(
        spark.sql("SELECT CAST(X'61FF' AS STRING) AS text"), vocabulary
    )
    assert bpe.decode(invalid_utf8_df, vocabulary).select("decoded").collect() == [
        ("a�",)
    ]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
