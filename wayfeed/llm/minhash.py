"""Cluster near-duplicate documents using MinHash LSH with tensored banding.

Each document gets a small set of *half keys*, each built from a few minhashes. Every pair of half keys forms the
bucket key of one hash table (Andoni and Indyk, 2006; Christiani, 2017), so 72 minhashes cover 276 tables that would
need 1,656 with standard banding. Documents that share a bucket are candidates, verified on their full shingle sets.

Only connected components are needed, so documents that are already connected are never compared. Each document is
first compared with its most representative candidate, which resolves large clusters of near duplicates in linear time.
All candidate pairs that still span different components are then verified. For buckets with many such pairs,
prefix filtering (Xiao et al., 2008) first prunes those that cannot meet the threshold, without generating them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, posexplode

from wayfeed.functions import alias_columns
from wayfeed.llm.arrays import combine_hashes, to_list_array
from wayfeed.llm.frames import (
    Columns,
    join_lookup_column,
    components,
    id_column,
    map_slices,
    store,
    text_column,
)
from wayfeed.llm.shingles import ShingleSets, intersection_size
from wayfeed.operators.joins import MaterializedFrame, lookup_join, materialize
from wayfeed.session import checkpoint
from wayfeed.sources.filesystem import HadoopDirectory

# Up to these thresholds, verifying unresolved pairs is cheaper than pruning them. Neither affects recall.
_PAIRS_PER_KEY = 16
_PAIRS_PER_ENTRY = 8
_ENTRY = ("key", "doc_id", "label", "size", "reach", "typicality")


@dataclass(frozen=True)
class Banding:
    """LSH settings. Texts match at ``min_percent`` Jaccard similarity or above on ``shingle_words``-word shingles."""

    shingle_words: int = 5
    min_percent: int = 75
    half_keys: int = 24
    hashes_per_half: int = 3

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets of this similarity share no bucket (4e-5 at 0.75 with the defaults)."""
        match_prob = similarity**self.hashes_per_half
        return (1 - match_prob) ** (self.half_keys - 1) * (
            1 + (self.half_keys - 1) * match_prob
        )


DEFAULT_BANDING = Banding()


def near_duplicate_groups(
    docs: DataFrame,
    config: Banding = DEFAULT_BANDING,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept`` for each row.

    Matches are transitive. A text that is null or has no words matches nothing. Rows that share an id are treated as
    one document with the matches of all their texts. A row with a null id belongs to no component and is kept.
    Empty input returns no rows. Other columns are ignored.
    """
    rows = docs.select(
        id_column(doc_id).alias("doc_id"), text_column(text).alias("text")
    )
    with HadoopDirectory.scratch(docs.sparkSession) as scratch_dir:
        sketches = store(_compute_sketches(rows, config), scratch_dir)
        valid_sketches = sketches.filter("doc_id IS NOT NULL AND size > 0")
        duplicate_digests = (
            valid_sketches.groupBy("digest")
            .agg(*alias_columns(a="min(doc_id)", last="max(doc_id)"))
            .filter("a < last")
        )
        joined = lookup_join(
            valid_sketches, duplicate_digests.drop("last"), ["digest"], "left"
        )
        exact_links = joined.filter("a < doc_id").select(
            "a", *alias_columns(b="doc_id")
        )
        unique_sketches = (
            joined.filter("a IS NULL OR a = doc_id")
            .select("doc_id", "size", "halves")
            .distinct()
        )
        links = _LinkSearch(rows, config, scratch_dir).run(unique_sketches)
        groups = components(exact_links.unionByName(links)).withColumnRenamed(
            "node", "doc_id"
        )
        labelled = lookup_join(
            sketches.select("doc_id", "size"), groups, ["doc_id"], "left"
        )
        columns = alias_columns(
            n_shingles="size",
            component_id="coalesce(component, doc_id)",
            kept="coalesce(component = doc_id, true)",
        )
        return checkpoint(labelled.select("doc_id", *columns))


def drop_near_duplicates(
    docs: DataFrame,
    config: Banding = DEFAULT_BANDING,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` keeps, with all their columns. Repeated rows are deduplicated."""
    groups = near_duplicate_groups(docs, config, doc_id, text).filter(
        "doc_id IS NOT NULL"
    )
    duplicates = (
        groups.groupBy("doc_id")
        .agg(*alias_columns(kept="every(kept)", rows="count(*)"))
        .filter("rows > 1 OR NOT kept")
    )
    duplicates = materialize(duplicates.drop("rows"), repeated="count_if(kept)")
    flagged, kept_col = join_lookup_column(docs, duplicates, doc_id=id_column(doc_id))
    deduplicated = flagged.filter(col(kept_col).isNull())
    if duplicates.metrics["repeated"]:
        deduplicated = deduplicated.union(
            flagged.filter(col(kept_col)).dropDuplicates([doc_id, text])
        )
    return deduplicated.drop(kept_col)


def _compute_sketches(rows: DataFrame, config: Banding) -> DataFrame:
    """Compute each row's shingle set ``size``, a ``digest`` for detecting identical sets, and its half keys."""

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        sets = ShingleSets.of(batch["text"], config.shingle_words)
        half_bands = np.split(
            sets.minhashes(config.half_keys * config.hashes_per_half), config.half_keys
        )
        half_keys = np.column_stack(
            [
                combine_hashes(*minhashes, seed=i)
                for i, minhashes in enumerate(half_bands)
            ]
        )
        return {
            "doc_id": batch["doc_id"],
            "size": sets.sizes,
            "digest": [
                xxhash.xxh3_128_digest(sets[i].tobytes()) for i in range(len(sets))
            ],
            "halves": to_list_array(
                half_keys.ravel().view(np.int64),
                config.half_keys * np.arange(len(sets) + 1),
            ),
        }

    return map_slices(
        rows, sketch_batch, "doc_id LONG, size LONG, digest BINARY, halves ARRAY<LONG>"
    )


class _LinkSearch:
    """Finds verified links that yield the same connected components as verifying every candidate pair.

    An *entry* is a document in the bucket identified by ``key``. Its ``label`` is its current component, and ``reach``
    bounds its shingle overlap with a match found in that bucket. A bucket is *open* while it spans multiple components.
    """

    def __init__(self, rows: DataFrame, config: Banding, scratch_dir: str) -> None:
        self._texts = rows
        self._banding = config
        self._folder = scratch_dir

    def run(self, sketches: DataFrame) -> DataFrame:
        """Return the verified links ``(a, b)`` between documents with distinct shingle sets."""
        candidates = store(_filter_shared_half_keys(sketches), self._folder)
        candidate_texts = lookup_join(
            self._texts, candidates.select("doc_id"), ["doc_id"], "semi"
        )
        self._texts = store(candidate_texts.distinct(), self._folder)
        leader_pairs = _with_leaders(_build_lsh_entries(candidates))
        links = self._verified(
            leader_pairs.groupBy("b").agg(*alias_columns(a="max(leader).doc_id"))
        )

        entries, buckets = self._open(
            _build_lsh_entries(_update_labels(candidates, links))
        )
        if buckets.metrics["crowded"]:
            hot_key_docs = (
                entries.filter("crowded").select("doc_id", "label").distinct()
            )
            entries, buckets = self._open(
                entries.filter("NOT crowded")
                .drop("crowded")
                .unionByName(self._prefixes(hot_key_docs))
            )
        prev_pair_count = float("inf")
        while (
            _PAIRS_PER_ENTRY * buckets.metrics["entries"]
            < buckets.metrics["pairs"]
            <= 0.75 * prev_pair_count
        ):
            prev_pair_count = buckets.metrics["pairs"]
            leader_pairs = _with_leaders(entries.drop("crowded"))
            unresolved_pairs = leader_pairs.filter("label != leader.label").select(
                *alias_columns(a="leader.doc_id"), "b"
            )
            links = links.unionByName(self._verified(unresolved_pairs.distinct()))
            entries, buckets = self._open(
                _update_labels(leader_pairs.drop("leader", "b"), links)
            )
        return (
            links.unionByName(self._verified(self._pairs_across_groups(entries)))
            if buckets.rows
            else links
        )

    def _open(self, entries: DataFrame) -> tuple[DataFrame, MaterializedFrame]:
        """Return the entries of open buckets that could match their bucket's smallest set, plus bucket statistics."""
        component_stats = entries.groupBy("key", "label").agg(
            *alias_columns(n="double(count(*))", smallest="min(size)")
        )
        buckets = component_stats.groupBy("key").agg(
            *alias_columns(
                smallest="min(smallest)",
                entries="sum(n)",
                pairs="(sum(n) * sum(n) - sum(n * n)) / 2",
            )
        )
        buckets = materialize(
            buckets.filter("pairs > 0").withColumn(
                "crowded", col("pairs") > _PAIRS_PER_KEY
            ),
            entries="coalesce(sum(entries), 0)",
            pairs="coalesce(sum(pairs), 0)",
            crowded="count_if(crowded)",
        )
        entries = lookup_join(
            entries, buckets.select("key", "smallest", "crowded"), ["key"]
        )
        return (
            store(
                entries.filter(self._could_link("reach", "size + smallest")).drop(
                    "smallest"
                ),
                self._folder,
            ),
            buckets,
        )

    def _prefixes(self, crowd: DataFrame) -> DataFrame:
        """Build prefix-filter entries keyed by each document's rarest shingles.

        Two similar sets collide on their rarest shared shingle, and their overlap is bounded by the shingles from that
        one onward. Documents that share only a passage, or that differ in too many places, therefore never collide.
        """
        shingle_words = self._banding.shingle_words

        def extract_shingles(batch: pa.RecordBatch) -> Columns:
            sets = ShingleSets.of(batch["text"], shingle_words)
            shingles = to_list_array(sets.hashes.view(np.int64), sets.bounds)
            return {
                "doc_id": batch["doc_id"],
                "label": batch["label"],
                "size": sets.sizes,
                "shingles": shingles,
            }

        schema = "doc_id LONG, label LONG, size LONG, shingles ARRAY<LONG>"
        sets = map_slices(self._texts.join(crowd, "doc_id"), extract_shingles, schema)
        shingles = store(sets, self._folder).select(
            "doc_id", "label", "size", *alias_columns(key="explode(shingles)")
        )
        shared = (
            shingles.groupBy("key")
            .agg(*alias_columns(holders="count(*)", smallest="min(size)"))
            .filter("holders > 1")
        )
        max_overlap_expr = "bigint(row_number() OVER (PARTITION BY doc_id, size ORDER BY holders DESC, key))"
        ranked = lookup_join(shingles, shared, ["key"]).select(
            "*", *alias_columns(reach=max_overlap_expr)
        )
        prefixes = ranked.filter(
            self._could_link("reach", "size + greatest(smallest, reach)")
        )
        return store(
            prefixes.select(*_ENTRY[:-1], *alias_columns(typicality="reach - size")),
            self._folder,
        )

    def _pairs_across_groups(self, entries: DataFrame) -> DataFrame:
        """Return each bucket's cross-component pairs that could match. Pairs within a component are never generated."""
        right = entries.select(
            "key",
            *alias_columns(other="label", size_b="size", b="doc_id", reach_b="reach"),
        )
        blocks = right.groupBy("key", "other", "size_b").agg(
            *alias_columns(most="max(reach_b)")
        )
        probes = lookup_join(entries, blocks, ["key"]).filter("label < other")
        probes = probes.filter(self._could_link("least(reach, most)", "size + size_b"))
        pairs = lookup_join(probes, right, ["key", "other", "size_b"])
        candidate_pairs = pairs.filter(
            self._could_link("least(reach, reach_b)", "size + size_b")
        )
        return candidate_pairs.select(*alias_columns(a="doc_id"), "b").distinct()

    def _could_link(self, overlap_expr: str, total_size_expr: str) -> str:
        return f"100 * {overlap_expr} >= {self._banding.min_percent} * ({total_size_expr} - {overlap_expr})"

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Filter pairs by exact Jaccard similarity. Texts are shuffled because they are smaller than shingle sets."""
        config = self._banding

        def verify_batch(batch: pa.RecordBatch) -> Columns:
            texts = pa.concat_arrays(
                [batch["text_a"], batch["text_b"]]
            ).dictionary_encode()
            sets = ShingleSets.of(texts.dictionary, config.shingle_words)
            set_indices = texts.indices.to_numpy()
            a, b = np.split(set_indices, 2)
            overlap = np.array(
                [intersection_size(sets[i], sets[j]) for i, j in zip(a, b, strict=True)]
            )
            is_similar = 100 * overlap >= config.min_percent * (
                sets.sizes[a] + sets.sizes[b] - overlap
            )
            return {side: batch[side].filter(is_similar) for side in "ab"}

        for side in "ba":
            pairs = pairs.join(
                self._texts.toDF(side, f"text_{side}").hint("merge"), side
            )
        return store(map_slices(pairs, verify_batch, "a LONG, b LONG"), self._folder)


def _filter_shared_half_keys(sketches: DataFrame) -> DataFrame:
    """Drop half keys unique to one document before building bucket keys, since they cannot produce a collision."""
    half_keys = sketches.select(
        "doc_id", "size", *alias_columns(half="explode(halves)")
    )
    shared = (
        half_keys.groupBy("half")
        .agg(*alias_columns(holders="count(*)"))
        .filter("holders > 1")
    )
    return (
        lookup_join(half_keys, shared, ["half"])
        .groupBy("doc_id", "size")
        .agg(
            *alias_columns(
                halves="sort_array(collect_set(half))", typicality="sum(holders)"
            )
        )
        .filter("size(halves) > 1")
        .withColumn("label", col("doc_id"))
    )


def _build_lsh_entries(candidates: DataFrame) -> DataFrame:
    """Build one entry per document and hash table. The bucket key combines two half keys, each seeded by its index."""
    first_halves = candidates.select("*", posexplode("halves").alias("place", "first"))
    half_key_pairs = first_halves.select(
        "*", *alias_columns(second="explode(slice(halves, place + 2, size(halves)))")
    )
    return half_key_pairs.select(
        "*", *alias_columns(key="xxhash64(first, second)", reach="size")
    ).select(*_ENTRY)


def _with_leaders(entries: DataFrame) -> DataFrame:
    """Pair each bucket's ``leader`` (highest ``typicality``) with its other entries, whose ids are copied to ``b``."""
    leaders = entries.groupBy("key").agg(
        *alias_columns(
            leader="max(struct(typicality, doc_id, label))", entries="count(*)"
        )
    )
    leader_pairs = lookup_join(
        entries, leaders.filter("entries > 1").drop("entries"), ["key"]
    )
    return leader_pairs.filter("doc_id != leader.doc_id").withColumn("b", col("doc_id"))


def _update_labels(df: DataFrame, links: DataFrame) -> DataFrame:
    labelled = lookup_join(
        df.drop("label"), components(links).toDF("doc_id", "label"), ["doc_id"], "left"
    )
    return labelled.withColumn("label", coalesce("label", "doc_id"))
