"""Tests for the exact range join against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from tests.llm.corpus import (
    collect_by_id,
    reference_components,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from wayfeed.llm.range_join import (
    _PivotPartitioner,
    _replicate_to_tiles,
    near_duplicate_vectors,
)


def make_vectors_df(spark, rows, element_type="DOUBLE"):
    return with_conflicting_columns(
        spark.createDataFrame(
            list(rows), f"vec_id LONG, embedding ARRAY<{element_type}>"
        )
    )


@pytest.mark.parametrize(
    ("dimensions", "min_cosine"), [(2, 0.9), (3, 0.995), (6, 0.95), (48, 0.95)]
)
def test_links_and_components_match_brute_force(spark, dimensions, min_cosine):
    rng = np.random.default_rng(dimensions)
    points = rng.normal(size=(600, dimensions))
    points[:200] = points[0] + 0.2 * rng.normal(size=(200, dimensions))
    points[200:240] = points[240]
    points = (
        rng.permutation(points * rng.choice([1, 1, 1, 64], (600, 1)))
        .astype(np.float32)
        .astype(float)
    )
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & ~np.eye(600, dtype=bool)
    component_ids = reference_components(range(600), np.argwhere(adjacency).tolist())

    result = near_duplicate_vectors(
        make_vectors_df(spark, enumerate(points.tolist()), "FLOAT"),
        min_cosine,
        block_rows=25,
    )
    expected = {
        vec_id: (
            adjacency[vec_id].sum(),
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id in range(600)
    }
    assert collect_by_id(result, "n_links", "component_id", "kept") == expected


def test_only_vectors_near_a_boundary_are_replicated():
    angles = np.linspace(0, 2 * math.pi, 1000, endpoint=False)
    circle = np.column_stack([np.cos(angles), np.sin(angles)])
    primary_cells, replica_mask = _PivotPartitioner(circle[::100], radius=0.05)._reach(
        circle
    )
    assert 70 <= replica_mask[:, :10].sum() <= 90
    assert np.bincount(primary_cells)[10:].tolist() == [7] * 10
    assert replica_mask[:, 10:].sum(axis=0).tolist() == [16] * 10


def test_dense_cluster_is_counted_without_pairwise_comparison(spark):
    rng = np.random.default_rng(0)
    cluster_df = make_vectors_df(
        spark,
        enumerate((rng.normal(size=64) + 0.1 * rng.normal(size=(1000, 64))).tolist()),
    )
    distinct_df = cluster_df.selectExpr(
        "string(vec_id) AS digest",
        "embedding AS vector",
        "vec_id AS node",
        "1L AS copies",
    )
    partitioner = _PivotPartitioner.around_sample(distinct_df, 0.95, block_rows=25)
    assert _replicate_to_tiles(
        partitioner.assign(distinct_df), partitioner.first_core, block_rows=25
    ).isEmpty()
    result = near_duplicate_vectors(cluster_df, block_rows=25)
    assert collect_sorted_rows(result, "n_links", "component_id") == [(999, 0)] * 1000


def test_invalid_vectors_have_no_links(spark, nothing_is_small):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [
        *enumerate(2 * invalid_vectors, 10),
        (None, [1.0, 0.0]),
        (1, [1e300, 0.0]),
        (2, [1e-300, 0.0]),
        (2, [1e-300, 0.0]),
    ]
    rows += [(3, [1.0, 0.0, 0.0]), (4, [2.0, 0.1, 0.0]), (5, [-1.0, 0.0])]
    assert collect_sorted_rows(
        near_duplicate_vectors(make_vectors_df(spark, rows), block_rows=2)
    ) == [
        (None, 0, None, True),
        (1, 2, 1, True),
        *[(2, 2, 1, False)] * 2,
        (3, 1, 3, True),
        (4, 1, 3, False),
        *((vec_id, 0, vec_id, True) for vec_id in [5, *range(10, 22)]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(make_vectors_df(spark, [])).collect() == []
