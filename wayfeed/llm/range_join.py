"""Near-duplicate detection for embeddings using an exact metric range join.

For unit vectors, a minimum cosine similarity is equivalent to a maximum Euclidean distance, the *radius*. Pivots
partition the vectors into Voronoi cells. Each vector is assigned to the *home* cell of its nearest pivot and
replicated to the other cells that the triangle inequality cannot prune. Replication between two cells goes in one
direction only, so each candidate pair is compared once and the cells are joined independently (Das Sarma, He and
Chaudhuri, "ClusterJoin", 2014).

The triangle inequality also guarantees some links. The vectors within half a radius of a pivot, its *core*, form a
clique, so their links are counted without comparisons. Each core is a separate cell, and a cluster of near duplicates
that fits in one core is processed in linear time.

Large cells are joined in tiles of bounded size. Each tile emits link counts and a spanning forest instead of pairs.
Pruning depends on the data: uniformly distributed high-dimensional vectors need nearly all pairwise comparisons.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from wayfeed.functions import alias_columns, quoted
from wayfeed.llm.arrays import (
    sizes_to_bounds,
    to_list_array,
    local_connected_components,
)
from wayfeed.llm.frames import Columns, components, id_column, map_stream, store
from wayfeed.operators.joins import lookup_join
from wayfeed.session import checkpoint
from wayfeed.sources.filesystem import HadoopDirectory

MAX_PIVOTS = 4_096
# Margin on distance bounds, so that rounding errors can add a replica but never drop one.
_TOLERANCE = 1e-6
_ROWS_PER_BATCH = 256


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    block_rows: int = 2_048,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicate vectors and return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Two rows are linked if their cosine similarity, in double precision, is at least ``min_cosine``. ``component_id``
    is the smallest id in the row's connected component. ``block_rows`` sets the size of cells and tiles and does not
    affect the result.

    A vector that is null, empty or zero, or has a null or non-finite element, has no links. Vectors of different
    dimensions are never linked. A row with a null id has no links and is kept. Duplicate rows are linked to each
    other, and rows that share an id share a component. Empty input returns no rows. Other columns are ignored.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must lie between -1 and 1")
    df = vectors.select(
        id_column(vec_id).alias("vec_id"), col(quoted(embedding)).alias("vector")
    )
    if dict(df.dtypes)["vector"] != "array<float>":
        df = df.withColumn("vector", col("vector").cast("array<double>"))
    is_valid_expr = "vec_id IS NOT NULL AND exists(vector, x -> x != 0) AND forall(vector, x -> abs(x) < double('inf'))"
    digest_expr = "concat_ws('.', hex(xxhash64(0, vector)), hex(xxhash64(1, vector)))"
    df = df.select(
        "*", *alias_columns(digest=f"IF({is_valid_expr}, {digest_expr}, NULL)")
    )

    with HadoopDirectory.scratch(vectors.sparkSession) as scratch_dir:
        by_vector = df.filter("digest IS NOT NULL").groupBy("digest", "vector")
        distinct_df = store(
            by_vector.agg(*alias_columns(node="min(vec_id)", copies="count(*)")),
            scratch_dir,
        )
        partitioner = _PivotPartitioner.around_sample(
            distinct_df, min_cosine, block_rows
        )
        assigned_df = store(partitioner.assign(distinct_df), scratch_dir)
        tile_links_df = _join_tiles(
            _replicate_to_tiles(assigned_df, partitioner.first_core, block_rows),
            min_cosine,
        )
        links_df = store(
            tile_links_df.unionByName(
                _link_core_members(
                    assigned_df.filter(f"home >= {partitioner.first_core}")
                )
            ),
            scratch_dir,
        )

        duplicate_links_df = distinct_df.select(
            "digest", "node", *alias_columns(links="copies - 1")
        )
        link_totals_df = (
            links_df.drop("root")
            .unionByName(duplicate_links_df)
            .groupBy("digest", "node")
            .agg(*alias_columns(links="sum(links)"))
        )
        row_links_df = store(
            lookup_join(df.drop("vector"), link_totals_df, ["digest"], "left").drop(
                "digest"
            ),
            scratch_dir,
        )
        edges_df = (
            links_df.select("node", "root")
            .union(row_links_df.select("node", "vec_id"))
            .toDF("a", "b")
            .filter("a != b")
        )
        clustered_df = lookup_join(
            row_links_df,
            components(edges_df).toDF("vec_id", "component"),
            ["vec_id"],
            "left",
        )
        columns = alias_columns(
            n_links="coalesce(links, 0)",
            component_id="coalesce(component, vec_id)",
            kept="coalesce(component = vec_id, true)",
        )
        return checkpoint(clustered_df.select("vec_id", *columns))


@dataclass(frozen=True)
class _PivotPartitioner:
    """Partitions vectors into cells by nearest pivot.

    Any points are valid ``pivots``, so they are zero-padded or truncated to match each vector's dimension.
    Pivot ``i`` defines cell ``i`` and core cell ``first_core + i``.
    """

    pivots: np.ndarray
    radius: float

    @classmethod
    def around_sample(
        cls, distinct_df: DataFrame, min_cosine: float, block_rows: int
    ) -> _PivotPartitioner:
        """Build a partitioner from randomly sampled pivots, so that cells are small where vectors are dense.

        Pivots within a radius of each other would prune nothing and split a core, so they are replaced by their mean.
        """
        sample_size = min(1 + distinct_df.count() // block_rows, MAX_PIVOTS)
        sample = (
            distinct_df.orderBy("digest")
            .limit(sample_size)
            .toArrow()["vector"]
            .combine_chunks()
        )
        pivots = np.zeros(
            (len(sample), sample.value_lengths().to_numpy().max(initial=0))
        )
        for row, pivot in enumerate(pivots):
            pivot[: len(sample[row])] = _l2_normalise(sample.slice(row, 1))
        radius = math.sqrt(2 - 2 * min_cosine)
        centroids = []
        while len(pivots):
            within_radius = np.linalg.norm(pivots - pivots[0], axis=1) <= radius
            centroids.append(pivots[within_radius].mean(axis=0))
            pivots = pivots[~within_radius]
        return cls(np.array(centroids), radius)

    @property
    def first_core(self) -> int:
        return len(self.pivots)

    def assign(self, distinct_df: DataFrame) -> DataFrame:
        """Add columns for each vector's home cell (``home``) and the cells it is replicated to (``visits``)."""

        def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in (
                chunk
                for input_batch in batches
                for chunk in pa.table(input_batch).to_batches(_ROWS_PER_BATCH)
            ):
                dims = batch["vector"].value_lengths().to_numpy()
                for dim in np.unique(dims):
                    dim_batch = batch.filter(dims == dim)
                    home_cells, replica_mask = self._reach(
                        _l2_normalise(dim_batch["vector"])
                    )
                    replica_cells = to_list_array(
                        np.nonzero(replica_mask)[1].astype(np.int32),
                        sizes_to_bounds(replica_mask.sum(axis=1)),
                    )
                    yield {
                        **dict(
                            zip(dim_batch.column_names, dim_batch.columns, strict=True)
                        ),
                        "home": home_cells,
                        "visits": replica_cells,
                    }

        schema = ", ".join(f"{name} {dtype}" for name, dtype in distinct_df.dtypes)
        return map_stream(
            distinct_df, assign_batches, f"{schema}, home INT, visits ARRAY<INT>"
        )

    def _reach(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's home cell and a mask of the cells it must be replicated to.

        A match in another cell is no farther from that cell's pivot than from the home pivot. By the triangle
        inequality, the point is then at most two radii farther from that pivot than from its own. In Euclidean
        space it must also lie within one radius of the hyperplane bisecting the two pivots. A match in a core
        is possible only within 1.5 radii of its pivot. Points are replicated from regular cells to cores, never the
        other way round.
        """
        pivots = self.pivots[:, : points.shape[1]]
        pivots = np.pad(pivots, [(0, 0), (0, points.shape[1] - pivots.shape[1])])
        rows = np.arange(len(points))
        cells = np.arange(len(pivots))
        sq_dists = _squared_distances(points, pivots)
        home_cells = sq_dists.argmin(axis=1)
        home_sq_dists = sq_dists[rows, home_cells, None]
        pivot_dists = np.sqrt(_squared_distances(pivots[home_cells], pivots))
        is_candidate = (
            np.sqrt(sq_dists) <= np.sqrt(home_sq_dists) + 2 * self.radius + _TOLERANCE
        )
        is_candidate &= (
            sq_dists - home_sq_dists <= 2 * pivot_dists * self.radius + _TOLERANCE
        )
        # Alternate the direction by the parity of the two cell ids, so each cell gets replicas from half its neighbours.
        accepts_replica = (cells != home_cells[:, None]) & (
            (cells > home_cells[:, None]) == ((cells + home_cells[:, None]) % 2 == 0)
        )
        in_core = np.sqrt(home_sq_dists) <= self.radius / 2 - _TOLERANCE
        is_core_candidate = is_candidate & (
            np.sqrt(sq_dists) <= 1.5 * self.radius + _TOLERANCE
        )
        replica_mask = np.hstack(
            [
                is_candidate & accepts_replica & ~in_core,
                is_core_candidate & (accepts_replica | ~in_core),
            ]
        )
        return home_cells + self.first_core * in_core[:, 0], replica_mask


def _link_core_members(members_df: DataFrame) -> DataFrame:
    """Return each member's number of ``links`` within its core, with the core's smallest node id as ``root``."""
    members_df = members_df.select(
        "digest", "node", "copies", "home", *alias_columns(length="size(vector)")
    )
    cores_df = members_df.groupBy("length", "home").agg(
        *alias_columns(root="min(node)", total="sum(copies)")
    )
    return lookup_join(members_df, cores_df, ["length", "home"]).select(
        "digest", "node", "root", *alias_columns(links="total - copies")
    )


def _replicate_to_tiles(
    assigned_df: DataFrame, first_core: int, block_rows: int
) -> DataFrame:
    """Replicate each vector to its tiles ``(cell, low, high)``, each pairing blocks ``low`` and ``high`` of a cell.

    A cell's first ``home_blocks`` blocks hold its home vectors and the rest hold replicas from other cells. Replicas
    are never compared with each other, and neither are a core's home vectors.
    """
    exploded_df = assigned_df.select(
        "*", *alias_columns(cell="explode(array_append(visits, home))")
    ).drop("visits")
    home_blocks_expr = f"ceil(count_if(cell = home) / {block_rows})"
    block_counts_df = exploded_df.groupBy("cell").agg(
        *alias_columns(
            home_blocks=home_blocks_expr,
            blocks=f"{home_blocks_expr} + ceil(count_if(cell != home) / {4 * block_rows})",
        )
    )
    hash_expr = "xxhash64(digest)"
    block_expr = f"IF(cell = home, pmod({hash_expr}, home_blocks), home_blocks + pmod({hash_expr}, blocks - home_blocks))"
    start_block_expr = f"IF(cell = home AND cell >= {first_core}, home_blocks, 0)"
    end_block_expr = "IF(cell = home, blocks, home_blocks)"
    return (
        exploded_df.join(broadcast(block_counts_df), "cell")
        .filter(f"{start_block_expr} < {end_block_expr}")
        .select(
            "*",
            *alias_columns(
                block=block_expr,
                partner=f"explode(sequence({start_block_expr}, {end_block_expr} - 1))",
            ),
        )
        .select(
            "*",
            *alias_columns(
                length="size(vector)",
                low="least(block, partner)",
                high="greatest(block, partner)",
            ),
        )
        .select(
            "length",
            "cell",
            "low",
            "high",
            "block",
            "digest",
            "node",
            "copies",
            "vector",
        )
    )


def _join_tiles(tiles_df: DataFrame, min_cosine: float) -> DataFrame:
    """Join within each tile and return each linked vector's number of ``links`` and spanning tree ``root``."""

    def join_tile(tile: pa.Table) -> pa.Table:
        points = _l2_normalise(tile["vector"].combine_chunks())
        copy_counts = tile["copies"].to_numpy()
        low_rows, high_rows = (
            np.flatnonzero(tile["block"].to_numpy() == tile[side].to_numpy())
            for side in ("low", "high")
        )
        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        low_points_t = points[low_rows].T
        for start in range(0, len(high_rows) if len(low_rows) else 0, _ROWS_PER_BATCH):
            batch_rows = high_rows[start : start + _ROWS_PER_BATCH]
            a, b = np.divmod(
                np.flatnonzero(points[batch_rows] @ low_points_t >= min_cosine),
                len(low_rows),
            )
            a, b = batch_rows[a], low_rows[b]
            if len(low_rows) == len(tile):
                a, b = a[a < b], b[a < b]
            np.add.at(
                link_counts, np.concatenate([a, b]), copy_counts[np.concatenate([b, a])]
            )
            roots = local_connected_components(len(tile), roots[a], roots[b])[roots]
        columns = {
            "digest": tile["digest"],
            "node": tile["node"],
            "root": tile["node"].take(roots),
            "links": link_counts,
        }
        return pa.table(columns).filter(link_counts > 0)

    by_tile = tiles_df.groupBy("length", "cell", "low", "high")
    return by_tile.applyInArrow(
        join_tile, "digest STRING, node LONG, root LONG, links LONG"
    )


def _l2_normalise(vectors: pa.ListArray) -> np.ndarray:
    """Scale vectors of equal dimension to unit L2 norm. Dividing by the largest magnitude first avoids overflow."""
    points = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(float)
    points /= np.abs(points).max(axis=1, keepdims=True)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum(
        (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T, 0
    )
