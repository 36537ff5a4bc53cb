"""Merkle tree document fingerprints, implemented with built-in Spark SQL functions only.

Text is split into sections at blank lines, sections into paragraphs at newlines, and paragraphs into sentences.
Leaves hash their text and internal nodes hash their children's hashes. Equal roots mean equal texts, and traversing
the subtrees that differ locates the edits. A node is ``STRUCT<hash, chars, children>``; leaves have no children.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    length,
    lit,
    posexplode,
    sha2,
    size,
    split,
    struct,
    transform,
)

from wayfeed.functions import quoted
from wayfeed.llm.frames import text_column

SEPARATORS = ("\n\n", "\n", ". ")
_HASH_DIGITS = 32


def fingerprint(
    docs: DataFrame, text_col: str = "text", separators: Sequence[str] = SEPARATORS
) -> DataFrame:
    """Add ``tree``, the Merkle tree of each full text, and ``fingerprint``, its 128-bit root hash.

    Null text is treated as empty. Rows are processed independently, so duplicates are retained. Existing columns
    are preserved unless an output column has the same name. No shuffle is required.
    """
    return docs.withColumn("tree", tree(text_column(text_col), separators)).withColumn(
        "fingerprint", col("tree.hash")
    )


def tree(text: Column, separators: Sequence[str] = SEPARATORS) -> Column:
    """Build the Merkle tree of a non-null text column, with one level per separator."""
    if not separators:
        return struct(_hash_node(0, text), length(text).alias("chars"))

    def build_parent(children: Column) -> Column:
        separator_chars = (size(children) - 1) * len(separators[0])
        chars = aggregate(children["chars"], separator_chars, lambda acc, x: acc + x)
        node_hash = _hash_node(len(separators), array_join(children["hash"], ""))
        return struct(node_hash, chars.alias("chars"), children.alias("children"))

    parts = split(text, rf"\Q{separators[0]}\E")
    # Wrap the children in a single-element array so they are evaluated once despite being referenced repeatedly.
    return transform(
        array(transform(parts, lambda part: tree(part, separators[1:]))), build_parent
    )[0]


def tree_similarity(
    a: Column, b: Column, separators: Sequence[str] = SEPARATORS
) -> Column:
    """Return the Dice coefficient of two trees' distinct nodes: 1 for equal texts, 0 if they share no sentence."""
    hashes_a, hashes_b = (
        array_distinct(concat(*_hashes_by_level(root, len(separators))))
        for root in (a, b)
    )
    return (
        2
        * size(array_intersect(hashes_a, hashes_b))
        / (size(hashes_a) + size(hashes_b))
    )


def locate_edits(
    versions: DataFrame,
    old_col: str,
    new_col: str,
    id_col: str = "doc_id",
    separators: Sequence[str] = SEPARATORS,
) -> DataFrame:
    """Find the sentences in the ``new_col`` tree that are missing from ``old_col``. Swap the two to find deletions.

    Returns ``doc_id``, the ``path`` of child indices from the root, and ``start`` and ``end`` as code point offsets.
    Only subtrees missing from the old tree are traversed, so moved content is not an edit. A null old tree is treated
    as having no nodes, a null new tree yields no rows, and input rows are deduplicated. Other columns are ignored.
    """
    pairs = versions.select(
        *(col(quoted(name)) for name in (id_col, old_col, new_col))
    ).toDF("doc_id", "old", "node")
    pair_key = struct(
        "doc_id", col("old.hash").alias("old"), col("node.hash").alias("new")
    ).alias("pair")
    pairs = (
        pairs.filter("NOT old.hash <=> node.hash")
        .select(pair_key, "old", "node")
        .dropDuplicates(["pair"])
    )
    changed_nodes = pairs.selectExpr(
        "pair", "node", "CAST(array() AS ARRAY<INT>) AS path", "0L AS start"
    )
    preceding_siblings = (
        Window.partitionBy("pair", "path")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    for separator, old_hashes in zip(
        separators, _hashes_by_level(col("old"), len(separators))[1:], strict=True
    ):
        offset = coalesce(
            F.sum(col("node.chars") + len(separator)).over(preceding_siblings), lit(0)
        )
        changed_nodes = (
            changed_nodes.select(
                "pair",
                "path",
                "start",
                posexplode("node.children").alias("place", "node"),
            )
            .withColumns({"start": col("start") + offset, "hash": col("node.hash")})
            .join(
                pairs.select("pair", explode(old_hashes).alias("hash")),
                ["pair", "hash"],
                "anti",
            )
            .withColumn("path", array_append("path", col("place")))
        )
    return changed_nodes.selectExpr(
        "pair.doc_id", "path", "start", "start + node.chars AS end"
    )


def _hash_node(height: int, content: Column) -> Column:
    """Hash a node, prefixing its height for domain separation so leaf text cannot collide with an internal node."""
    return (
        sha2(concat(lit(f"{height}:"), content), 256)
        .substr(1, _HASH_DIGITS)
        .alias("hash")
    )


def _hashes_by_level(root: Column, depth: int) -> list[Column]:
    levels = [array(root)]
    for _ in range(depth):
        levels.append(flatten(levels[-1]["children"]))
    return [nodes["hash"] for nodes in levels]
