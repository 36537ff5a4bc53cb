"""Connected components by iterative graph contraction."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wayfeed.functions import alias_columns
from wayfeed.operators.joins import MaterializedFrame, lookup_join, materialize
from wayfeed.session import checkpoint
from wayfeed.sources.filesystem import HadoopDirectory

EDGES_PER_CHUNK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in edges ``(a, b)`` with its ``component`` (smallest node id) and component size (``nodes``).

    Each iteration ranks the nodes by a reseeded hash and merges every node into the lowest-hash node it is
    known to reach. This removes a constant fraction of the nodes, so even a long chain takes a logarithmic
    number of iterations (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local
    Contractions", 2018). There is no iteration limit.
    """
    with HadoopDirectory.scratch(edges.sparkSession) as scratch_dir:
        *leader_mappings, labels = _contract_graph(
            checkpoint(edges.select("a", "b")), scratch_dir
        )
    for mapping in reversed(leader_mappings):
        joined_df = lookup_join(
            mapping.df, labels.renamed("leader", "later"), ["leader"], "left"
        )
        labels = materialize(
            joined_df.selectExpr("node", "coalesce(later, leader) AS leader")
        )
    components = labels.df.groupBy("leader").agg(
        *alias_columns(component="min(node)", nodes="count(*)")
    )
    return lookup_join(labels.df, components, ["leader"]).drop("leader")


def _contract_graph(edges: DataFrame, scratch_dir: str) -> Iterator[MaterializedFrame]:
    """Yield each iteration's ``(node, leader)`` mapping. Its leaders become the nodes of the next iteration."""
    for iteration in itertools.count():
        assignments = materialize(
            _find_leaders(edges, seed=iteration), disputed="count_if(disputed)"
        )
        leaders = assignments.select("node", "leader")
        yield leaders
        if not assignments.metrics["disputed"]:
            return
        for endpoint in "ab":
            edges = lookup_join(
                edges, leaders.renamed(endpoint, f"leader_{endpoint}"), [endpoint]
            )
        edges = edges.select(
            *alias_columns(
                a="least(leader_a, leader_b)", b="greatest(leader_a, leader_b)"
            )
        )
        # Write to Parquet for accurate size statistics; a checkpoint would inherit an estimate cubed on each iteration.
        edges.filter("a != b").distinct().write.parquet(f"{scratch_dir}/{iteration}")
        edges = edges.sparkSession.read.schema(edges.schema).parquet(
            f"{scratch_dir}/{iteration}"
        )


def _find_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's lowest-hash ``leader``, with ``disputed`` set if chunks assigned it different leaders.

    Each task runs union-find locally on bounded chunks of edges, like a combiner, so a high-degree node emits
    one row per chunk. Once no node is disputed, both endpoints of every edge have the same leader.
    """
    edges_per_chunk = EDGES_PER_CHUNK

    def find_chunk_leaders(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        chunk = pa.concat_batches(batches)
        endpoints = pa.concat_arrays([chunk["a"], chunk["b"]]).dictionary_encode()
        node_indices = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[node_indices] = np.concatenate(
            [chunk["rank_a"].to_numpy(), chunk["rank_b"].to_numpy()]
        )
        rank_order = np.argsort(ranks)
        a, b = np.split(np.argsort(rank_order)[node_indices], 2)
        root = np.arange(len(ranks))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        nodes = endpoints.dictionary.take(rank_order)
        return pa.record_batch(
            {"node": nodes, "leader": nodes.take(root), "rank": ranks[rank_order][root]}
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_chunk:
                yield find_chunk_leaders(buffer)
                buffer = []
        if buffer:
            yield find_chunk_leaders(buffer)

    node_type = edges.schema["a"].dataType.simpleString()
    return (
        edges.select(
            "a",
            "b",
            *alias_columns(
                rank_a=f"xxhash64({seed}, a)", rank_b=f"xxhash64({seed}, b)"
            ),
        )
        .mapInArrow(
            process_partition, f"node {node_type}, leader {node_type}, rank BIGINT"
        )
        .groupBy("node")
        .agg(
            *alias_columns(
                leader="min_by(leader, rank)", disputed="min(leader) != max(leader)"
            )
        )
    )
