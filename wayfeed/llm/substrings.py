"""Deduplicate repeated word sequences across a corpus, using one FM-index per shard.

Querying every shard with every document would take quadratic time, so the corpus is partitioned by content:

1. Each sliding window of words gets an *anchor* (minimizer): the minimum hash of its n-grams. Identical windows have
   the same anchor, and adjacent windows usually share one; such consecutive windows form a *passage*.
2. Anchors are counted across the corpus. A passage with a unique anchor cannot have a duplicate and is skipped.
3. The remaining passages are partitioned by anchor. To avoid skew from common phrases, passages with a hot anchor
   are split into single windows and partitioned by window hash instead.
4. Each shard builds an FM-index of its passages and queries it with the same passages. A window is a duplicate if
   its matching statistic reaches the window length; all occurrences but the first are reported as intervals.

Hashes are only used for partitioning. The index compares the actual words, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from wayfeed.functions import alias_columns
from wayfeed.llm.arrays import (
    sizes_to_bounds,
    run_start_mask,
    ngram_hashes,
    to_list_array,
    bounds_to_group_ids,
    concat_ranges,
)
from wayfeed.llm.fm_index import MAX_DEPTH, FMIndex
from wayfeed.llm.frames import (
    Columns,
    with_computed_columns,
    join_lookup_column,
    id_column,
    map_slices,
    map_stream,
    store,
    text_column,
)
from wayfeed.llm.text import Spans, Texts
from wayfeed.operators.joins import MaterializedFrame, lookup_join, materialize
from wayfeed.sources.filesystem import HadoopDirectory

_ROW_KEY = ["doc_id", "text_key"]


def remove_repeats(
    docs: DataFrame,
    min_words: int = 20,
    shard_passages: int = 20_000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Occurrences are ordered by document id,
    then by position in the document. Duplicates are detected on the original input, before any removal.
    Adds ``n_words``, ``n_removed``, ``removed`` (intervals of word indices) and ``kept_text``, which preserves the
    original whitespace. ``shard_passages`` controls the memory used per index and does not affect the result.

    A null text has no words and stays null. Texts shorter than a window are unchanged, as are rows with a null id,
    which cannot be ordered. Duplicate rows count as one document and get the same result; different texts with the
    same id are ordered by hash. Other columns pass through, unless an output column has the same name.
    """
    if not 1 <= min_words <= MAX_DEPTH:
        raise ValueError(f"min_words must lie between 1 and {MAX_DEPTH}")
    row_key = {"doc_id": id_column(doc_id), "text_key": xxhash64(text_column(text))}
    keyed_df = docs.select(*alias_columns(**row_key, text=text_column(text))).where(
        "doc_id IS NOT NULL"
    )
    joined_df, intervals_col = join_lookup_column(
        docs, find_repeated_intervals(keyed_df, min_words, shard_passages), **row_key
    )
    input_col = struct(
        text_column(text, keep_null=True).alias("text"),
        col(intervals_col).alias("intervals"),
    )
    schema = "n_words LONG, n_removed LONG, removed ARRAY<STRUCT<start: LONG, end: LONG>>, kept_text STRING"
    return with_computed_columns(joined_df, input_col, _remove_intervals, schema).drop(
        intervals_col
    )


def find_repeated_intervals(
    rows: DataFrame, min_words: int, shard_passages: int
) -> MaterializedFrame:
    """Return the ``intervals`` of duplicated words for each row that has any. Intervals may overlap."""
    with HadoopDirectory.scratch(rows.sparkSession) as scratch_dir:
        anchors_df = _find_shared_anchors(
            rows, min_words, max(shard_passages // 10, 1), scratch_dir
        )
        passages_df = map_stream(
            _sort_deterministically(rows.join(anchors_df, _ROW_KEY)),
            lambda batches: (
                chunk
                for batch in batches
                for chunk in _route_passages(batch, min_words)
            ),
            "route LONG, doc_id LONG, text_key LONG, start INT, end INT, passage BINARY",
        )
        duplicates_df = map_stream(
            passages_df.repartition("route").sortWithinPartitions("route"),
            lambda batches: (
                _search_shard(shard, min_words)
                for shard in _split_into_shards(batches, shard_passages)
            ),
            "doc_id LONG, text_key LONG, start INT, end INT",
        )
        merged_df = map_slices(
            duplicates_df.repartition(*_ROW_KEY).sortWithinPartitions(
                *_ROW_KEY, "start"
            ),
            _merge_intervals,
            "doc_id LONG, text_key LONG, start INT, end INT",
        )
        intervals_df = merged_df.groupBy(*_ROW_KEY).agg(
            *alias_columns(intervals="collect_list(struct(start, end))")
        )
        return materialize(store(intervals_df, scratch_dir))


@dataclass(frozen=True)
class _Passages:
    """Passage ``i`` spans ``windows[i]`` windows of text ``docs[i]``, starting at word ``firsts[i]`` of the batch."""

    words: Spans
    word_hashes: np.ndarray
    docs: np.ndarray
    firsts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    @classmethod
    def of(cls, texts: Texts, min_words: int) -> _Passages:
        words = texts.words()
        hashes = texts.hashes(words.starts, words.ends)
        # Shorter anchors give fewer and longer passages, but recur more often by chance.
        ngram_size = max(1, 2 * min_words // 5)
        ngrams = ngram_hashes(hashes, ngram_size).view(np.int64)
        rolling_min = ngrams
        width = 1
        ngrams_per_window = min_words - ngram_size + 1
        while width < ngrams_per_window:
            shift = min(width, ngrams_per_window - width)
            rolling_min = np.minimum(rolling_min[:-shift], rolling_min[shift:])
            width = width + shift

        window_counts = np.maximum(np.diff(words.bounds) - min_words + 1, 0)
        starts = concat_ranges(words.bounds[:-1], window_counts)
        doc_idx = bounds_to_group_ids(sizes_to_bounds(window_counts))
        anchors = rolling_min[starts]
        # Also split where the anchor is replaced by an equal hash, so a passage never contains two identical windows.
        first_idx = np.flatnonzero(
            run_start_mask(doc_idx, anchors) | (ngrams[starts - 1] == anchors)
        )
        return cls(
            words,
            hashes,
            doc_idx[first_idx],
            starts[first_idx],
            np.diff(first_idx, append=len(starts)),
            anchors[first_idx],
        )


def _sort_deterministically(rows: DataFrame) -> DataFrame:
    """Sort within partitions so a retried task produces the same slices, which map-side combiner routing depends on."""
    return rows.sortWithinPartitions(*_ROW_KEY)


def _find_shared_anchors(
    rows: DataFrame, min_words: int, hot_threshold: int, scratch_dir: str
) -> DataFrame:
    """Return each row's ``shared`` anchors (those occurring more than once in the corpus) and their ``hot`` subset.

    Each slice pre-aggregates an anchor's count onto one row. Its other rows with that anchor are already known to be
    shared and are salted by document id to avoid skew, so no task gets more than one row per slice for any anchor.
    """

    def count_anchors(batch: pa.RecordBatch) -> Columns:
        passages = _Passages.of(Texts.of(batch["text"]), min_words)
        order = np.argsort(passages.anchors, kind="stable")
        anchors = passages.anchors[order]
        doc_idx = passages.docs[order]
        counts = np.zeros(len(order), np.int32)
        run_starts = np.flatnonzero(run_start_mask(anchors))
        counts[run_starts] = np.diff(run_starts, append=len(order))
        distinct_idx = np.flatnonzero(run_start_mask(anchors, doc_idx))
        distinct_idx = distinct_idx[np.argsort(order[distinct_idx])]
        return {
            "anchor": anchors[distinct_idx],
            "uses": counts[distinct_idx],
            **_row_keys(batch, doc_idx[distinct_idx]),
        }

    counts_df = map_slices(
        _sort_deterministically(rows),
        count_anchors,
        "anchor LONG, uses INT, doc_id LONG, text_key LONG",
    )
    totals_df = counts_df.select(
        "*",
        *alias_columns(
            total="sum(uses) OVER (PARTITION BY anchor, IF(uses > 0, NULL, doc_id))"
        ),
    )
    shared_df = store(totals_df.where("total != 1").drop("uses"), scratch_dir)
    hot_df = (
        shared_df.where(f"total > {hot_threshold}")
        .select("anchor", *alias_columns(hot="anchor"))
        .distinct()
    )
    flagged_df = lookup_join(shared_df.drop("total"), hot_df, ["anchor"], "left")
    return flagged_df.groupBy(*_ROW_KEY).agg(
        *alias_columns(shared="collect_set(anchor)", hot="collect_set(hot)")
    )


def _route_passages(batch: pa.RecordBatch, min_words: int) -> Iterator[Columns]:
    """Yield the passages that have a shared anchor, each with its shard key in ``route``.

    Acts as a map-side combiner for heavily duplicated text: a slice emits the text of at most two identical passages.
    Later copies are already known to be duplicates and are shuffled without their text.
    """
    texts = Texts.of(batch["text"])
    passages = _Passages.of(texts, min_words)
    anchors = pd.Index(passages.anchors)
    is_hot, is_shared = (
        anchors.isin(batch[name].flatten().to_numpy()) for name in ("hot", "shared")
    )
    fanout = np.where(is_hot, passages.windows, is_shared)
    passage_idx = bounds_to_group_ids(sizes_to_bounds(fanout))
    first_words = passages.firsts[passage_idx] + concat_ranges(0, fanout)
    doc_idx = passages.docs[passage_idx]
    routes = passages.anchors[passage_idx]
    ends = (
        first_words
        + np.where(is_hot[passage_idx], 1, passages.windows[passage_idx])
        + min_words
        - 1
    )
    if is_hot.any():
        routes = np.where(
            is_hot[passage_idx],
            ngram_hashes(passages.word_hashes, min_words).view(np.int64)[first_words],
            routes,
        )

    byte_ranges = zip(
        passages.words.starts[first_words].tolist(),
        passages.words.ends[ends - 1].tolist(),
        strict=True,
    )
    encoded = pa.array(
        [texts.raw[start:end] for start, end in byte_ranges], pa.binary()
    ).dictionary_encode()
    doc_starts = passages.words.bounds[doc_idx]
    keys = _row_keys(batch, doc_idx)
    codes = encoded.indices.to_numpy()
    starts = first_words - doc_starts
    ends = ends - doc_starts
    is_redundant = _dense_rank_by_kind(codes, *keys.values(), starts) >= 2
    yield {
        "route": routes[~is_redundant],
        **_row_keys(batch, doc_idx[~is_redundant]),
        "start": starts[~is_redundant],
        "end": ends[~is_redundant],
        "passage": encoded.dictionary.take(codes[~is_redundant]),
    }
    doc_idx, starts, ends = _union_intervals(
        doc_idx[is_redundant], starts[is_redundant], ends[is_redundant]
    )
    keys = _row_keys(batch, doc_idx)
    yield {
        "route": keys["doc_id"],
        **keys,
        "start": starts,
        "end": ends,
        "passage": pa.nulls(len(doc_idx), pa.binary()),
    }


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by route into shards of about ``shard_size`` passages, without splitting a route."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        routes = batch["route"].to_numpy()
        last_route_start = int(np.searchsorted(routes, routes[-1]))
        if last_route_start and sum(map(len, buffer)) + last_route_start >= shard_size:
            yield pa.concat_batches([*buffer, batch.slice(0, last_route_start)])
            buffer, batch = [], batch.slice(last_route_start)
        buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def _search_shard(shard: pa.RecordBatch, min_words: int) -> Columns:
    """Return the word intervals covered by windows that have an earlier occurrence in the shard."""
    known_duplicates = shard.filter(shard["passage"].is_null())
    shard = shard.filter(shard["passage"].is_valid())
    encoded = shard["passage"].dictionary_encode()
    codes = encoded.indices.to_numpy()
    texts = Texts.of(encoded.dictionary)
    words = texts.words()
    symbols = texts.take(words).dictionary_encode().indices.to_numpy() + 1
    # Identical passages are indexed once. A unique passage needs two matches, because it always matches itself.
    min_matches = np.where(np.bincount(codes) > 1, 1, 2)
    matches = FMIndex(symbols, words.bounds, min_words).matching_statistics(
        symbols, words.bounds, min_matches
    )

    window_counts = np.diff(words.bounds)[codes] - min_words + 1
    passage_idx = bounds_to_group_ids(sizes_to_bounds(window_counts))
    offsets = concat_ranges(0, window_counts)
    positions = words.bounds[codes[passage_idx]] + offsets
    match_idx = np.flatnonzero(matches.lengths[positions] >= min_words)
    passage_idx, starts = (
        passage_idx[match_idx],
        shard["start"].to_numpy()[passage_idx[match_idx]] + offsets[match_idx],
    )
    is_duplicate = (
        _dense_rank_by_kind(
            matches.rows[positions[match_idx]],
            *_row_keys(shard, passage_idx).values(),
            starts,
        )
        > 0
    )
    passage_idx, starts, ends = _union_intervals(
        passage_idx[is_duplicate],
        starts[is_duplicate],
        starts[is_duplicate] + min_words,
    )
    duplicates = {**_row_keys(shard, passage_idx), "start": starts, "end": ends}
    return {
        name: np.concatenate([values, known_duplicates[name].to_numpy()])
        for name, values in duplicates.items()
    }


def _merge_intervals(batch: pa.RecordBatch) -> Columns:
    is_doc_start = run_start_mask(*(batch[name].to_numpy() for name in _ROW_KEY))
    doc_idx, starts, ends = _union_intervals(
        np.cumsum(is_doc_start) - 1, batch["start"].to_numpy(), batch["end"].to_numpy()
    )
    return {
        **_row_keys(batch, np.flatnonzero(is_doc_start)[doc_idx]),
        "start": starts,
        "end": ends,
    }


def _remove_intervals(rows: pa.StructArray) -> Columns:
    """Remove each interval along with its trailing whitespace, or its leading whitespace at the end of a text."""
    texts = Texts.of(rows.field("text"))
    intervals = rows.field("intervals")
    words = texts.words()
    doc_idx = bounds_to_group_ids(
        sizes_to_bounds(intervals.value_lengths().fill_null(0).to_numpy())
    )
    starts, ends = (
        intervals.flatten().field(name).to_numpy() for name in ("start", "end")
    )
    order = np.lexsort([starts, doc_idx])
    doc_idx, starts, ends = _union_intervals(doc_idx[order], starts[order], ends[order])

    start_words = words.bounds[doc_idx] + starts
    end_words = words.bounds[doc_idx] + ends
    at_end = end_words == words.bounds[doc_idx + 1]
    byte_starts = np.where(
        at_end & (starts > 0), words.ends[start_words - 1], words.starts[start_words]
    )
    byte_ends = np.where(
        at_end, texts.bounds[doc_idx + 1], words.starts[end_words - at_end]
    )
    byte_ranges = np.column_stack([byte_starts, byte_ends])
    doc_bounds = np.searchsorted(doc_idx, np.arange(len(texts) + 1))
    kept_texts = []
    for (start, end), (low, high) in zip(
        pairwise(texts.bounds), pairwise(doc_bounds), strict=True
    ):
        offsets = [start, *byte_ranges[low:high].ravel(), end]
        kept_texts.append(
            b"".join(
                texts.raw[a:b] for a, b in zip(offsets[::2], offsets[1::2], strict=True)
            )
        )
    return {
        "n_words": np.diff(words.bounds),
        "n_removed": np.diff(sizes_to_bounds(ends - starts)[doc_bounds]),
        "removed": to_list_array(
            pa.StructArray.from_arrays([starts, ends], ["start", "end"]), doc_bounds
        ),
        "kept_text": pa.array(
            kept_texts,
            pa.string(),
            mask=rows.field("text").is_null().to_numpy(zero_copy_only=False),
        ),
    }


def _row_keys(batch: pa.RecordBatch, rows: np.ndarray) -> dict[str, np.ndarray]:
    return {name: batch[name].to_numpy()[rows] for name in _ROW_KEY}


def _dense_rank_by_kind(group_ids: np.ndarray, *sort_keys: np.ndarray) -> np.ndarray:
    """Return each item's zero-based dense rank within its group, ordered by ``sort_keys``."""
    order = np.lexsort([*reversed(sort_keys), group_ids])
    global_ranks = np.cumsum(
        run_start_mask(*(column[order] for column in (group_ids, *sort_keys)))
    )
    ranks = np.empty_like(global_ranks)
    ranks[order] = global_ranks - np.maximum.accumulate(
        global_ranks * run_start_mask(group_ids[order])
    )
    return ranks


def _union_intervals(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals within each group. The input must be sorted by group and start."""
    group_offsets = group_ids.astype(np.int64) << 32
    running_max_end = np.maximum.accumulate(ends + group_offsets)
    first_idx = np.flatnonzero(
        starts + group_offsets > np.append(-1, running_max_end[:-1])
    )
    return (
        group_ids[first_idx],
        starts[first_idx].astype(np.int64),
        np.maximum.reduceat(ends, first_idx).astype(np.int64),
    )
