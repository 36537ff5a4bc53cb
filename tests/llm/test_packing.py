"""Tests for sequence packing: the least-squares plan and that every token is packed exactly once."""

from collections import Counter, defaultdict
from itertools import combinations_with_replacement
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import documents, edge_case_texts, random_text
from tests.support import collect_sorted_rows
from wayfeed.llm.packing import assemble_sequences, pack
from wayfeed.llm.packing_plan import (
    plan_exact_combinations,
    enumerate_exact_fits,
    plan_slots,
    solve_repeat_counts,
)


def test_enumerates_all_exact_fits_of_up_to_three_lengths():
    expected = {
        lengths[::-1]
        for lengths in combinations_with_replacement(range(13), 3)
        if sum(lengths) == 12
    }
    assert sorted(
        map(tuple, enumerate_exact_fits(np.ones(13, bool)).tolist())
    ) == sorted(expected)


@pytest.mark.parametrize("seed", range(5))
def test_repeat_counts_satisfy_kkt_conditions(seed):
    histogram = np.random.default_rng(seed).integers(0, 50, 65) ** 2 * (
        np.arange(65) > 0
    )
    combinations = enumerate_exact_fits(histogram > 0)
    matrix = np.stack(
        [np.bincount(lengths, minlength=65)[1:] for lengths in combinations], axis=1
    )
    repeat_counts = solve_repeat_counts(combinations, histogram, tolerance=1e-7)
    gradient = matrix.T @ (histogram[1:] - matrix @ repeat_counts)
    assert repeat_counts.min() >= 0
    assert gradient.max() < 1e-3
    assert np.abs(gradient[repeat_counts > 0]).max() < 1e-3


def test_exactly_packable_histogram_leaves_small_remainder():
    rng = np.random.default_rng(1)
    combinations = enumerate_exact_fits(np.ones(129, bool))
    remaining = (
        np.bincount(rng.choice(combinations, 300).ravel(), minlength=129)
        * 10**9
        * (np.arange(129) > 0)
    )
    assert all(sum(lengths) == 128 for lengths, _ in plan_exact_combinations(remaining))
    assert 0 <= remaining.min() <= remaining.sum() < 1000


@pytest.mark.parametrize("max_padding", [0.0, 0.1, 1.0])
def test_plan_assigns_one_slot_per_piece_without_overlap(max_padding):
    histogram = np.random.default_rng(2).integers(0, 9, 33) * (np.arange(33) > 10)
    piece_counts, occupancy = Counter(), Counter()
    for slot in plan_slots(histogram, max_padding):
        for i in range(slot.count):
            start = slot.first_place + i * slot.stride
            piece_counts[slot.length, slot.first_rank + i] += 1
            occupancy.update(range(start, start + slot.length))
            assert max_padding < 1 or start // 32 == (start + slot.length - 1) // 32
    assert piece_counts == Counter(
        (length, rank)
        for length, count in enumerate(histogram)
        for rank in range(count)
    )
    assert set(occupancy.values()) == {1}
    assert all(
        position % 32 == 0 or position - 1 in occupancy for position in occupancy
    )


def test_packs_every_token_once_with_skewed_document_lengths(
    spark, vocabulary, tokenizer
):
    rng = Random(3)
    texts = [
        *edge_case_texts(),
        *(random_text(rng, rng.randrange(200)) for _ in range(200)),
        *[" the" * 150] * 400,
    ]
    pieces_df = pack(documents(spark, enumerate(texts)), vocabulary, window=256)
    pieces_by_doc = defaultdict(list)
    sequence_lengths = Counter()
    for piece in sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    ):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
        pieces_by_doc[piece.doc_id].append(piece)
    for doc_id, text in enumerate(texts):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        ids = []
        for piece in sorted(pieces_by_doc[doc_id], key=lambda piece: piece.start):
            assert (piece.start, piece.doc_tokens, 4 * piece.length) == (
                len(ids),
                len(expected),
                len(piece.ids),
            )
            ids += np.frombuffer(piece.ids, "<u4").tolist()
        assert ids == expected
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert max(sequence_lengths.values()) == 256
    assert sequence_lengths.total() > 0.99 * 256 * len(sequence_lengths)
    assert (
        dict(
            collect_sorted_rows(
                assemble_sequences(pieces_df).selectExpr(
                    "sequence_id", "length(ids) DIV 4"
                )
            )
        )
        == sequence_lengths
    )


def test_packing_null_and_duplicate_rows_is_independent_of_partitioning(
    spark, vocabulary, nothing_is_small
):
    rows = [(None, "a b"), (None, "c d"), (1, "e f"), (1, "e f"), (2, None)]
    first, second = (
        collect_sorted_rows(
            pack(documents(spark, rows, num_partitions), vocabulary, window=4)
        )
        for num_partitions in (1, 4)
    )
    assert first == second
    assert sum(length for _, _, length, *_ in first) == 13


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert pack(documents(spark, []), vocabulary).collect() == []
