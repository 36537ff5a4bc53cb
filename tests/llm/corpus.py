"""Synthetic corpora and edge-case rows that every operator must handle."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "nu", "ta", "ro", "si", "pa", "ve", "du"),
    "bb": ("sch", "ung", "ach", "keit", "ßen", "tz", "pf", "öl", "ein", "berg"),
    "cc": ("на", "ко", "ли", "ст", "ор", "ве", "ду", "мы", "ша", "пр"),
}
# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "ids decoded score lang_pred tree fingerprint pii_spans redacted kept_text n_words kept component_id size key "
    "label a b start length rank content payload vector digest node mark _found _doc_id _text_key _intervals _kept"
).split()


def words(rng: Random, count: int, language: str = "aa") -> list[str]:
    """Generate ``count`` random words in a synthetic language."""
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def random_text(rng: Random, word_count: int, language: str = "aa") -> str:
    """Generate a text of ``word_count`` random words."""
    return " ".join(words(rng, word_count, language))


def edge_case_texts() -> list[str | None]:
    """Return null, empty, whitespace-only, special-character, duplicate and very long texts."""
    long_text = random_text(Random(0), 120_000)
    return [
        None,
        "",
        " \t\r\n",
        "?!",
        "😀 \x00 é 日本語",
        "twice",
        "twice",
        long_text,
        "x" * 300_000,
        "1" * 9_000,
    ]


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    num_partitions: int = 3,
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, plus extra columns with conflicting and dotted names."""
    ids, texts = list(zip(*rows, strict=True)) or ([], [])
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return with_conflicting_columns(
        spark.createDataFrame(table).repartition(num_partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and a column with a dotted name, all set to the literal "extra"."""
    return df.select(
        "*",
        *(lit("extra").alias(name) for name in [*CONFLICTING_COLUMNS, "dotted.name"]),
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect ``columns`` into a dict keyed by the first column of ``df``, using tuples for multiple columns."""
    rows = df.select(df.columns[0], *columns).collect()
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, computed by merging sets."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def run_corpus_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run DuckDB SQL over the Parquet files in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()
