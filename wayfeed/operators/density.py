"""Exact density-based clustering (DBSCAN) that avoids enumerating point pairs in dense regions.

Rows with the same coordinates form one *site*. Sites are bucketed into grid cells (``patch``) small enough that
all sites in a cell are neighbours (Gan and Tao, "DBSCAN Revisited", 2015). A cell's core sites form one graph
node. Every site in a dense cell is core by construction, so neighbour searches only target sites in
sparse cells, and any site has a bounded number of those nearby.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from wayfeed.functions import alias_columns
from wayfeed.functions.positions import EARTH_RADIUS_M
from wayfeed.operators.graph import connected_components
from wayfeed.operators.joins import lookup_join, materialize
from wayfeed.operators.shape import union_batches, with_prefix
from wayfeed.operators.spatial import AXES, distance_join, with_cell, within
from wayfeed.session import checkpoint

SPARSE_PATCH_SITES = 32
_SITE = ("longitude", "latitude")
_FINEST_BOX_M = 1e-7
_ROUNDING_M = 1e-7


def find_density_clusters(
    points: DataFrame, metres: float, min_points: int
) -> DataFrame:
    """Return the ``role``, ``cluster_id`` and ``cluster_size`` of each point ``(id, longitude, latitude)``.

    A core point has at least ``min_points`` points within ``metres``, including itself. Connected core
    points form a cluster, identified by its smallest core id. A non-core neighbour of a core point is a
    border point and joins the adjacent cluster with the lowest id. All other points are noise.
    """
    points = checkpoint(points)
    sites = points.groupBy(*_SITE).agg(
        *alias_columns(weight="count(*)", first_id="min(id)")
    )
    sites = materialize(with_cell(sites, _cell_side_m(metres), "patch"))
    cells = sites.df.groupBy("patch").agg(
        *alias_columns(sites="count(*)", node="min(first_id)")
    )
    dense_cells = materialize(
        cells.filter(f"sites > {max(SPARSE_PATCH_SITES, min_points)}").drop("sites")
    )
    sparse_sites = (
        lookup_join(sites.df, dense_cells, ["patch"], "left_anti")
        if dense_cells.rows
        else sites.df
    )

    classified_sparse = materialize(
        _classify_core_sites(
            distance_join(sites.df, sites.derived(sparse_sites), metres), min_points
        )
    )
    classified_sites, edges = classified_sparse.df, []
    if dense_cells.rows:
        dense_sites = checkpoint(
            lookup_join(sites.df, dense_cells, ["patch"]).select(
                *classified_sparse.df.columns
            )
        )
        classified_sites = classified_sites.union(dense_sites)
        edges = [_find_adjacent_dense_cells(dense_sites, metres)]

    adjacency = checkpoint(
        _build_adjacency(distance_join(classified_sites, classified_sparse, metres))
    )
    edges.append(
        adjacency.filter("other_node IS NOT NULL").selectExpr(
            "node AS a", "other_node AS b"
        )
    )
    candidate_members = union_batches(
        classified_sites.filter("node IS NOT NULL").selectExpr("*", "'core' AS role"),
        adjacency.filter("other_node IS NULL").selectExpr(
            "border.*", "node", "'border' AS role"
        ),
    )
    members = materialize(
        lookup_join(
            candidate_members,
            connected_components(union_batches(*edges)),
            ["node"],
            "left",
        )
        .groupBy(*_SITE, "weight", "role")
        .agg(*alias_columns(cluster_id="min(coalesce(component, node))"))
    )
    cluster_sizes = members.df.groupBy("cluster_id").agg(
        *alias_columns(cluster_size="sum(weight)")
    )
    members_with_size = members.derived(
        lookup_join(members.df, cluster_sizes, ["cluster_id"]).drop("weight")
    )
    return lookup_join(points, members_with_size, _SITE, "left").selectExpr(
        "id", "coalesce(role, 'noise') AS role", "cluster_id", "cluster_size"
    )


def _chord_m(metres: float) -> float:
    return 2 * EARTH_RADIUS_M * math.sin(metres / (2 * EARTH_RADIUS_M))


def _cell_side_m(metres: float) -> float:
    return 0.999 * _chord_m(metres) / math.sqrt(3)


def _classify_core_sites(pairs: DataFrame, min_points: int) -> DataFrame:
    """Return each ``near_`` site in ``pairs`` with its cell's ``node``, which is null for non-core sites."""
    site_cols = alias_columns(
        **{name: f"near_{name}" for name in (*_SITE, "weight", "first_id", "patch")}
    )
    classified_sites = pairs.groupBy(*site_cols).agg(
        *alias_columns(is_core=f"sum(weight) >= {min_points}")
    )
    node_sql = (
        "IF(is_core, min(IF(is_core, first_id, NULL)) OVER (PARTITION BY patch), NULL)"
    )
    return classified_sites.select(*_SITE, "weight", *alias_columns(node=node_sql))


def _build_adjacency(pairs: DataFrame) -> DataFrame:
    """Return one row per ``node`` and neighbour, which is either an ``other_node`` or a ``border`` site."""
    near_site_sql = "struct(near_longitude AS longitude, near_latitude AS latitude, near_weight AS weight)"
    edge_cols = alias_columns(
        node="least(node, near_node)",
        other_node="IF(node != near_node, greatest(node, near_node), NULL)",
        border="CASE WHEN node IS NULL THEN struct(longitude, latitude, weight) "
        f"WHEN near_node IS NULL THEN {near_site_sql} END",
    )
    return pairs.filter("node IS DISTINCT FROM near_node").select(*edge_cols).distinct()


def _find_adjacent_dense_cells(sites: DataFrame, metres: float) -> DataFrame:
    """Return edges ``(a, b)`` between dense cells that have a pair of sites within ``metres``.

    Sites are summarized as bounding boxes. Two boxes are adjacent if their sample sites are in range, and are
    pruned if their bounds are too far apart. Only unresolved pairs are subdivided into smaller boxes. Pairs
    still unresolved at the minimum box size are compared site by site.
    """
    squared_gap_sql = " + ".join(
        f"pow(greatest(low_{axis} - near_high_{axis}, near_low_{axis} - high_{axis}, 0), 2)"
        for axis in AXES
    )
    sites = sites.select("node", *_SITE, *alias_columns(**AXES))
    side_m = _cell_side_m(metres)
    boxes = materialize(_aggregate_boxes(sites, side_m))
    pairs = distance_join(boxes.df, boxes, 3 * metres).filter("node < near_node")
    edges = []
    while True:
        pairs = checkpoint(
            pairs.filter(
                f"sqrt({squared_gap_sql}) <= {_chord_m(metres) + _ROUNDING_M}D"
            )
        )
        edges.append(within(pairs, metres).select("node", "near_node").distinct())
        unresolved = materialize(
            lookup_join(pairs, edges[-1], ["node", "near_node"], "left_anti")
            .filter("sites > 1 OR near_sites > 1")
            .selectExpr("box AS parent", "near_box AS near_parent")
        )
        if unresolved.rows and side_m < _FINEST_BOX_M:
            members = materialize(
                sites.select("node", *_SITE, *alias_columns(parent=_box_sql(side_m)))
            )
            near_members = members.derived(with_prefix(members.df, "near_"))
            pairs = lookup_join(
                lookup_join(unresolved.df, members, ["parent"]),
                near_members,
                ["near_parent"],
            )
            edges.append(within(pairs, metres).select("node", "near_node").distinct())
        if not unresolved.rows or side_m < _FINEST_BOX_M:
            return union_batches(*edges).toDF("a", "b")
        side_m /= 4
        boxes = materialize(_aggregate_boxes(sites, side_m))
        left_boxes = lookup_join(unresolved.df, boxes, ["parent"])
        pairs = lookup_join(
            left_boxes, boxes.derived(with_prefix(boxes.df, "near_")), ["near_parent"]
        )


def _box_sql(side_m: float) -> str:
    return f"array({', '.join(f'floor({axis} / {side_m}D)' for axis in AXES)})"


def _aggregate_boxes(sites: DataFrame, side_m: float) -> DataFrame:
    bounds = {
        f"{bound}_{axis}": f"{agg_func}({axis})"
        for axis in AXES
        for bound, agg_func in (("low", "min"), ("high", "max"))
    }
    return (
        sites.groupBy(
            "node", *alias_columns(parent=_box_sql(side_m * 4), box=_box_sql(side_m))
        )
        .agg(
            *alias_columns(
                sites="count(*)", sample="min(struct(longitude, latitude))", **bounds
            )
        )
        .select("*", "sample.*")
        .drop("sample")
    )
