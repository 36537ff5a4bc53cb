"""Pipeline stages that wrap the operators. Each takes the Spark session, the current documents and the data directory.

Every stage except ``pack_sequences`` preserves the input columns and keeps ``n_chars`` in sync with the text.
Rows with a null id, null text or empty text pass every filter, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length

from wayfeed.functions import quoted
from wayfeed.llm import bpe, minhash, packing, substrings
from wayfeed.llm.jobs import TOXIC_FROM, with_piece_checksums, read_table, with_toxicity
from wayfeed.llm.pii import PiiModel

_OPERATOR_COLUMNS = ("doc_id", "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a classifier on the documents and their labels, and drop those that are more likely toxic than not."""
    scored_df = with_toxicity(
        _alias_passthrough_columns(docs), read_table(spark, data_dir, "labels")
    )
    return _restore_columns(scored_df.filter(col("score") < TOXIC_FROM), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, and deduplicate identical rows."""
    return minhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages that occur earlier in the corpus, and drop documents that lose all their words."""
    cleaned_df = substrings.remove_repeats(_alias_passthrough_columns(docs))
    return _restore_columns(
        cleaned_df.filter("n_removed = 0 OR n_removed < n_words"),
        docs,
        col("kept_text"),
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``. No documents are dropped."""
    return _restore_columns(
        PiiModel.fit(docs).redact(_alias_passthrough_columns(docs)),
        docs,
        col("redacted"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and return their pieces, with ids, packed into sequences of 1,024 tokens."""
    return with_piece_checksums(packing.pack(docs, bpe.Vocabulary.load()))


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias all columns except ``doc_id`` and ``text`` by position, so operator output cannot overwrite them."""
    return docs.toDF(*_passthrough_aliases(docs))


def _restore_columns(
    result_df: DataFrame, docs: DataFrame, new_text: Column | None = None
) -> DataFrame:
    columns = {
        name: col(quoted(alias))
        for name, alias in zip(docs.columns, _passthrough_aliases(docs), strict=True)
    }
    if new_text is not None:
        columns |= {"text": new_text, "n_chars": length(new_text).cast("long")}
    return result_df.select(*(columns[name].alias(name) for name in docs.columns))


def _passthrough_aliases(docs: DataFrame) -> list[str]:
    return [
        name if name in _OPERATOR_COLUMNS else f"column_{index}"
        for index, name in enumerate(docs.columns)
    ]
