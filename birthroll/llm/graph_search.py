"""Approximate nearest neighbour search that merges results from one HNSW graph per shard.

The index is a regular DataFrame with one row per node, so it can be saved as Parquet and searched
by later jobs. ``neighbours`` holds the node's flattened adjacency lists for all its layers.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from birthroll.llm.batches import (
    lengths_to_offsets,
    from_list_array,
    concat_ranges,
    to_list_array,
)
from birthroll.llm.exact_search import exact_top_k
from birthroll.llm.search_grid import (
    QUERIES_PER_BLOCK,
    top_k_per_query,
    partition_vectors,
    compute_inner_products,
    search_shards,
    spread,
    to_matrices,
    get_valid_vectors,
)
from birthroll.llm.small_world import HnswGraph, sample_levels

_NODE_SCHEMA = (
    "shard long, links int, node int, level int, vec_ids array<long>, embedding array<double>,"
    " neighbours array<int>"
)
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_QUERY_BATCH_SIZE = 256


def build_graph_index(
    vectors: DataFrame, *, links: int = 16, beam: int = 64, shard_vectors: int = 8_192
) -> DataFrame:
    """Build a sharded HNSW index from a DataFrame with ``vec_id`` and ``embedding`` columns.

    Rows are partitioned by id into shards of about ``shard_vectors`` rows, so clustered vectors
    cannot cause skew. Each node has ``links`` neighbours per layer, selected from the ``beam``
    nearest candidates found. Identical vectors within a shard share a node.

    Rows with a null id are dropped, as are vectors that are null, all zeros, or contain a null or
    non-finite component. For duplicate ids, the greatest vector is kept. Shorter vectors are
    zero-padded, and other columns are ignored.
    """
    if links < 2:
        raise ValueError("A node needs at least two links.")

    def build(shard: pa.Table) -> pa.Table:
        return _build_shard(shard, links, beam)

    shards, n_shards = partition_vectors(
        _filter_searchable_vectors(vectors), "shard", shard_vectors
    )
    return spread(shards, "shard", n_shards).applyInArrow(build, _NODE_SCHEMA)


def search_graph_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    beam: int = 160,
    exclude_self: bool = True,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return up to ``k`` approximate neighbours per query as ``(query_id, rank, vec_id, score)``.

    The score is the double-precision inner product of the original vectors, with ties broken by the
    smaller id. A wider ``beam`` improves recall. ``exclude_self`` skips the vector with the query's
    own id. Queries are filtered, deduplicated and padded as in :func:`build_graph_index`.
    """
    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    search = partial(
        _search_tile, k=k, beam=max(beam, k + 1), exclude_self=exclude_self
    )
    return search_shards(
        _filter_searchable_vectors(queries),
        index,
        n_shards,
        search,
        k,
        "double",
        block_queries,
    )


def measure_recall(
    results: DataFrame, queries: DataFrame, vectors: DataFrame, k: int
) -> float:
    """Compute recall@k of ``results`` against exact search, excluding self-matches."""
    ground_truth = exact_top_k(
        _filter_searchable_vectors(queries), _filter_searchable_vectors(vectors), k
    )
    hits = results.select("query_id", "vec_id", F.lit(1).alias("hit"))
    joined = ground_truth.join(hits, ["query_id", "vec_id"], "left")
    n_hits, n_true = joined.agg(F.count("hit"), F.count("*")).first()
    return n_hits / n_true if n_true else 1.0


def _filter_searchable_vectors(vectors: DataFrame) -> DataFrame:
    return get_valid_vectors(vectors).filter(F.exists("embedding", lambda x: x != 0))


def _build_shard(shard: pa.Table, links: int, beam: int) -> pa.Table:
    (matrix,), shard_id = to_matrices(shard), shard["shard"][0].as_py()
    unique_vectors, inverse = np.unique(matrix, axis=0, return_inverse=True)
    n_nodes, dim = unique_vectors.shape
    order = np.random.default_rng(shard_id).permutation(n_nodes)
    unique_vectors = unique_vectors[order]
    node = np.argsort(order)[inverse]
    graph = HnswGraph(unique_vectors, sample_levels(n_nodes, links, shard_id), links)
    graph.build(beam)
    ids = shard["vec_id"].to_numpy()
    return pa.table(
        {
            "shard": np.full(n_nodes, shard_id),
            "links": np.full(n_nodes, links, np.int32),
            "node": np.arange(n_nodes, dtype=np.int32),
            "level": graph.levels.astype(np.int32),
            "vec_ids": to_list_array(
                ids[np.lexsort((ids, node))], lengths_to_offsets(np.bincount(node))
            ),
            "embedding": to_list_array(
                unique_vectors.ravel(), dim * np.arange(n_nodes + 1)
            ),
            "neighbours": to_list_array(*graph.flatten()),
        }
    )


def _search_tile(
    queries: pa.Table, nodes: pa.Table, k: int, beam: int, exclude_self: bool
) -> pa.Table:
    if not len(queries) or not len(nodes):
        return _RESULT_SCHEMA.empty_table()
    nodes = nodes.sort_by("node")
    query_ids = queries["vec_id"].to_numpy()
    query_matrix, matrix = to_matrices(queries, nodes)
    graph = HnswGraph(matrix, nodes["level"].to_numpy(), nodes["links"][0].as_py())
    graph.restore(*from_list_array(nodes["neighbours"]))
    ids, id_offsets = from_list_array(nodes["vec_ids"])
    # A node's ids are sorted, so only the first k (plus one for a self-match) can be in the top k.
    n_candidates = np.minimum(np.diff(id_offsets), k + 1)

    results = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        neighbours = graph.search(query_matrix[start : start + _QUERY_BATCH_SIZE], beam)
        row = start + np.nonzero(neighbours >= 0)[0]
        node = neighbours[neighbours >= 0]
        counts = n_candidates[node]
        score = np.repeat(
            compute_inner_products(query_matrix, row, matrix, node), counts
        )
        query_id = np.repeat(query_ids[row], counts)
        vec_id = ids[concat_ranges(id_offsets[node], counts)]
        keep_mask = (query_id != vec_id) | (not exclude_self)
        top_k = top_k_per_query(
            query_id[keep_mask], vec_id[keep_mask], score[keep_mask], k
        )
        results.append(pa.table(list(top_k), schema=_RESULT_SCHEMA))
    return pa.concat_tables(results)
