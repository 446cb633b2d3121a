"""Connected components of a graph of any size and diameter."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from birthroll.operators.joins import lookup_join
from birthroll.operators.skew import sample_for_skew
from birthroll.scratch import materialize


def connected_components(edges: DataFrame, chunk_edges: int = 1_000_000) -> DataFrame:
    """Return ``(node, component)`` for each integer node that an edge ``(a, b)`` links to another.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Every node merges into the
    minimum-hash node that any task finds connected to it. Each iteration removes at least a
    constant fraction of the nodes, so even a long chain converges in O(log n) iterations. A
    component is identified by one of its nodes and never has to fit in a single task; each task
    holds about ``chunk_edges`` edges at a time.
    """
    remaining_edges = materialize(_drop_self_loops(edges))
    merge_history = []
    while (n_edges := remaining_edges.count()) or not merge_history:
        # Coalesce because a contracted graph spans many small files, each yielding few merges.
        coalesced_edges = remaining_edges.coalesce(
            max(1, math.ceil(n_edges / chunk_edges))
        )
        merges = materialize(
            _merge_targets(coalesced_edges, len(merge_history), chunk_edges)
        )
        merge_history.append(merges)
        contracted_edges = _drop_self_loops(
            _relabel_nodes(remaining_edges, merges, "a", "b")
        )
        remaining_edges = materialize(contracted_edges.distinct())

    resolved_df = merge_history.pop()
    while merge_history:
        resolved_df = materialize(
            _relabel_nodes(merge_history.pop(), resolved_df, "target")
        )
    return resolved_df.select("node", F.col("target").alias("component"))


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints)


def _merge_targets(edges: DataFrame, seed: int, chunk_edges: int) -> DataFrame:
    hashes = {
        f"{endpoint}_hash": F.xxhash64(F.lit(seed), endpoint) for endpoint in ("a", "b")
    }
    candidates = edges.withColumns(hashes).mapInArrow(
        lambda batches: map(_find_local_components, _iter_chunks(batches, chunk_edges)),
        "node bigint, target bigint, target_hash bigint",
    )
    return candidates.groupBy("node").agg(
        F.min_by("target", "target_hash").alias("target")
    )


def _iter_chunks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        for start in range(0, len(batch), size):
            buffer.append(batch.slice(start, size))
            if sum(map(len, buffer)) >= size:
                yield pa.Table.from_batches(buffer)
                buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_local_components(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in a chunk of edges to the minimum-hash node of its local component."""
    nodes, first_indices, endpoint_indices = np.unique(
        np.concatenate([edges["a"], edges["b"]]), return_index=True, return_inverse=True
    )
    hashes = np.concatenate([edges["a_hash"], edges["b_hash"]])[first_indices]
    hash_order = np.argsort(hashes)
    nodes = nodes[hash_order]
    hashes = hashes[hash_order]
    a, b = np.split(np.argsort(hash_order)[endpoint_indices], 2)
    # Vectorized union-find: link each larger root to a smaller one, then compress paths.
    root = np.arange(len(nodes))
    while not np.array_equal(root[a], root[b]):
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return pa.record_batch(
        {"node": nodes, "target": nodes[root], "target_hash": hashes[root]}
    )


def _relabel_nodes(df: DataFrame, merges: DataFrame, *columns: str) -> DataFrame:
    """Replace each node in ``columns`` with its merge target, if it has one."""
    sample = sample_for_skew(df)
    for column in columns:
        mapping_df = merges.select(
            F.col("node").alias(column), F.col("target").alias("moved_to")
        )
        joined_df = lookup_join(df, mapping_df, [column], sample=sample)
        df = joined_df.withColumn(column, F.coalesce("moved_to", column)).drop(
            "moved_to"
        )
    return df
