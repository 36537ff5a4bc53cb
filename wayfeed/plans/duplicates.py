"""Detect duplicate reports: incidents that were reported under multiple ids.

Two reports match if they have the same category and meet the distance, start time and word similarity
thresholds. Each connected component of the match graph is a duplicate group.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from wayfeed.functions import alias_columns
from wayfeed.functions.labels import distinct_words
from wayfeed.functions.times import EPOCH
from wayfeed.operators.graph import connected_components
from wayfeed.operators.joins import MaterializedFrame, lookup_join, materialize
from wayfeed.operators.merge import get_latest_records
from wayfeed.operators.ordered import over
from wayfeed.operators.shape import union_batches, with_computed_columns, with_prefix
from wayfeed.operators.spatial import (
    AXES,
    MIN_SIDE_M,
    choose_cell_side_m,
    with_cell,
    explode_neighbour_cells,
    within,
)
from wayfeed.plans.prepared import POSITION, with_positions, with_starts
from wayfeed.session import checkpoint
from wayfeed.sources.inputs import read_input

SMALL_BLOCK_REPORTS = 32
_CONTENT = (*POSITION, "start_at", "words")


@dataclass(frozen=True)
class MatchRule:
    """Match thresholds: maximum distance, maximum start time difference and minimum Jaccard similarity of words."""

    metres: float = 100.0
    seconds: int = 3600
    shared_percent: int = 70

    def matching(self, pairs: DataFrame) -> DataFrame:
        """Filter candidate pairs to those that match. The second report's columns are prefixed with ``near_``."""
        overlap_sql = "size(array_intersect(words, near_words))"
        min_percent = self.shared_percent
        pairs_in_window = pairs.filter(
            f"abs(start_at - near_start_at) <= INTERVAL {self.seconds} SECONDS"
        )
        return within(pairs_in_window, self.metres).filter(
            f"{100 + min_percent}L * {overlap_sql} >= {min_percent}L * (size(words) + size(near_words))"
        )


def find_duplicate_groups(
    silver: DataFrame, rule: MatchRule | None = None
) -> DataFrame:
    """Return every id that has a match, with its group's minimum id and size. Blocking never drops a match."""
    rule = rule or MatchRule()
    blocks = _build_candidate_blocks(silver, rule)
    small_blocks = blocks.df.filter(f"reports <= {SMALL_BLOCK_REPORTS}").drop("reports")
    edges = [
        _matches_to_edges(
            rule.matching(
                _join_candidates(small_blocks, blocks.derived(small_blocks)).filter(
                    "id < near_id"
                )
            )
        )
    ]
    if blocks.metrics["crowded"]:
        edges += _link_large_blocks(
            blocks.df.filter(f"reports > {SMALL_BLOCK_REPORTS}").drop("reports"), rule
        )
    return connected_components(union_batches(*edges)).selectExpr(
        "node AS id", "component AS group_id", "nodes AS group_size"
    )


def _build_candidate_blocks(silver: DataFrame, rule: MatchRule) -> MaterializedFrame:
    """Assign reports to blocks by category, grid cell and time bucket, dropping single-report blocks.

    A report is assigned to every ``block`` within half the distance and time thresholds, so a matching pair
    always shares the block containing its midpoint. Most reports share no block and are dropped before
    their comments are tokenised.
    """
    located_reports = with_starts(
        with_positions(silver.filter("category IS NOT NULL AND comments != ''"))
    )
    reports = checkpoint(
        located_reports.select("id", "category", *POSITION, "start_at", "comments")
    )
    epoch_sql = f"bigint(start_at - {EPOCH})"
    radius_s = rule.seconds // 2 + 2
    time_buckets_sql = f"sequence(floor(({epoch_sql} - {radius_s}) / {8 * radius_s}), floor(({epoch_sql} + {radius_s}) / {8 * radius_s}))"
    members = (
        explode_neighbour_cells(
            reports, choose_cell_side_m(rule.metres), rule.metres / 2
        )
        .selectExpr("*", f"explode({time_buckets_sql}) AS slot")
        .selectExpr(
            "xxhash64(category, cell, slot) AS block",
            "id",
            *POSITION,
            "start_at",
            "comments",
        )
    )
    shared_blocks = (
        members.groupBy("block")
        .agg(*alias_columns(reports="count(*)"))
        .filter("reports > 1")
    )
    tokenised = with_computed_columns(
        lookup_join(members, shared_blocks, ["block"]), words=distinct_words("comments")
    ).drop("comments")
    return materialize(
        tokenised.filter("size(words) > 0"),
        crowded=f"count_if(reports > {SMALL_BLOCK_REPORTS})",
    )


def _join_candidates(
    reports: DataFrame, candidates: MaterializedFrame, keys: Sequence[str] = ("block",)
) -> DataFrame:
    return lookup_join(
        reports, candidates.derived(with_prefix(candidates.df, "near_", keys)), keys
    )


def _matches_to_edges(matches: DataFrame, column: str = "id") -> DataFrame:
    return matches.selectExpr(f"{column} AS a", f"near_{column} AS b").filter("a != b")


def _link_large_blocks(members: DataFrame, rule: MatchRule) -> list[DataFrame]:
    """Return enough edges to connect all matches in large blocks without an all-pairs comparison.

    Exact duplicates are linked to one representative, and only that report is compared further. Blocks are
    then split by rare words, and a cheap pass pre-clusters near duplicates. Reports in the same cluster
    (``family``) are already connected, so they do not need to be compared with each other.
    """
    dedup_keys = ["block", *_CONTENT]
    variants = materialize(
        members.groupBy(*dedup_keys).agg(*alias_columns(id="min(id)"))
    )
    exact_matches = lookup_join(
        members, variants.renamed(*dedup_keys, "near_id"), dedup_keys
    )

    sub_blocks = checkpoint(_split_by_rare_words(variants.df, rule))
    clusters = materialize(_precluster_reports(sub_blocks, rule))
    sub_blocks = checkpoint(
        lookup_join(sub_blocks, clusters, ["id"], "left").withColumn(
            "family", coalesce("family", "id")
        )
    )
    cross_cluster_matches = rule.matching(_meet_other_families(sub_blocks, rule))
    return [
        _matches_to_edges(exact_matches),
        clusters.df.toDF("a", "b"),
        _matches_to_edges(cross_cluster_matches, "family").distinct(),
    ]


def _meet_other_families(parts: DataFrame, rule: MatchRule) -> DataFrame:
    """Pair each report with the members of larger clusters in its block, pruning clusters by their min/max bounds."""
    features = {
        **AXES,
        "second": f"double(bigint(start_at - {EPOCH}))",
        "length": "size(words)",
    }
    parts = parts.select("*", *alias_columns(**features))
    bound_exprs = {
        f"{bound}_{name}": f"{agg}({name})"
        for name in features
        for bound, agg in (("low", "min"), ("high", "max"))
    }
    bounds = materialize(
        parts.groupBy("block", "family").agg(
            *alias_columns(reports="count(*)", **bound_exprs)
        )
    )
    with_cluster_size = checkpoint(
        lookup_join(
            parts, bounds.select("block", "family", "reports"), ["block", "family"]
        )
    )

    gap_exprs = {
        name: f"greatest(near_low_{name} - {name}, {name} - near_high_{name}, 0)"
        for name in features
    }
    min_percent = rule.shared_percent
    candidates = (
        _join_candidates(with_cluster_size, bounds)
        .filter(
            "reports < near_reports OR reports = near_reports AND family < near_family"
        )
        .filter(
            f"sqrt({' + '.join(f'pow({gap_exprs[axis]}, 2)' for axis in AXES)}) <= {rule.metres + 0.001}D"
        )
        .filter(f"{gap_exprs['second']} <= {rule.seconds + 2}")
        .filter(
            f"100L * length >= {min_percent}L * near_low_length AND 100L * near_high_length >= {min_percent}L * length"
        )
        .select("block", "family", "near_family", *_CONTENT)
    )
    members = with_prefix(
        parts.select("block", "family", *_CONTENT), "near_", ["block"]
    )
    return lookup_join(checkpoint(candidates), members, ["block", "near_family"])


def _precluster_reports(parts: DataFrame, rule: MatchRule) -> DataFrame:
    """Map each ``id`` to a cluster (``family``) of confirmed matches, using a linear number of comparisons.

    Each block is divided into a bounded number of small spatiotemporal buckets. Every report is compared
    with its bucket's pivot, and the pivots within a block are compared with each other.
    """
    time_bucket_sql = f"floor(bigint(start_at - {EPOCH}) / {rule.seconds // 2 + 1})"
    bucketed = with_cell(parts, max(rule.metres / 2, MIN_SIDE_M)).withColumn(
        "slot", expr(time_bucket_sql)
    )
    bucket_keys = ["block", "cell", "slot"]
    pivots = materialize(get_latest_records(bucketed, bucket_keys, ["id"]))
    candidate_pairs = (
        _join_candidates(bucketed, pivots, bucket_keys),
        _join_candidates(pivots.df, pivots).filter("id < near_id"),
    )
    edges = union_batches(
        *(_matches_to_edges(rule.matching(pairs)) for pairs in candidate_pairs)
    )
    return connected_components(edges.distinct()).selectExpr(
        "node AS id", "component AS family"
    )


def _split_by_rare_words(variants: DataFrame, rule: MatchRule) -> DataFrame:
    """Assign each report to one sub-block per rare word (prefix filtering).

    A match can lack at most a fixed fraction of a report's words. With a prefix one word longer than that,
    ordered rarest first, two matching reports always share a prefix word (Chaudhuri, Ganti and Kaushik,
    "A Primitive Operator for Similarity Joins in Data Cleaning", 2006). Candidates are then compared on
    their full word sets.
    """
    words = variants.selectExpr(
        "block", "id", "size(words) AS length", "explode(words) AS word"
    )
    word_counts = words.groupBy("block", "word").agg(*alias_columns(uses="count(*)"))
    prefix_words = (
        lookup_join(words, word_counts, ["block", "word"])
        .select(
            "*",
            *alias_columns(
                rarity=f"row_number() {over(['block', 'id'], 'uses, word')}"
            ),
        )
        .filter(
            f"uses > 1 AND rarity <= length * {100 - rule.shared_percent}L DIV 100 + 1"
        )
    )
    return variants.join(prefix_words, ["block", "id"]).selectExpr(
        "xxhash64(block, word) AS block", "id", *_CONTENT
    )


def duplicate_report_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ids that refer to the same incident, so that statistics can count it once."""
    return find_duplicate_groups(read_input(spark, data_dir, "road_disruptions"))
