"""Exact top-k search, pruned by segment statistics (Hwang, Han and Ahn, 2012).

When two vectors are split into segments of ``d`` components, the segment means and standard
deviations give a lower bound on their distance::

    |x - y|^2  >=  sum of d * ((mean_x - mean_y)^2 + (std_x - std_y)^2)

Because ``2 x.y = |x|^2 + |y|^2 - |x - y|^2``, they also give an upper bound on the inner product.
Candidates are checked against these bounds from coarse to fine, and only those that could still
exceed a query's k-th best score are scored exactly.
"""

from __future__ import annotations

from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from birthroll.llm.batches import get_positions_in_runs
from birthroll.llm.search_grid import (
    QUERIES_PER_BLOCK,
    top_k_per_query,
    partition_vectors,
    is_finite,
    compute_inner_products,
    search_shards,
    to_matrices,
    get_valid_vectors,
)

Measure = Literal["inner_product", "euclidean"]

_QUERY_BATCH_SIZE = 512
_CANDIDATE_BATCH_SIZE = 1024
# Slack added to the bounds, relative to the squared norms. Far exceeds floating-point error.
_ROUNDING_TOLERANCE = 1e-10


def quantize(vectors: DataFrame, scale: int) -> DataFrame:
    """Quantize each component ``x`` to ``floor(scale * x)``. Non-finite vectors become null."""
    quantized = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    return vectors.withColumn("embedding", F.when(is_finite("embedding"), quantized))


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    measure: Measure = "inner_product",
    *,
    exclude_self: bool = True,
    shard_vectors: int = 16_384,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``(query_id, rank, vec_id, score)``.

    Both inputs need ``vec_id`` and ``embedding`` columns. The score is the inner product or the
    negative squared distance, with ties broken by the smaller id. ``exclude_self`` skips the
    candidate with the query's own id. Scores are integers if both inputs have integer embeddings.

    Rows with a null id are dropped, as are vectors that are null, contain a null or non-finite
    component, or are large enough to overflow a score. For duplicate ids, the greatest vector is
    kept. Shorter vectors are zero-padded, and other columns are ignored.
    """
    dtypes = [df.schema["embedding"].dataType for df in (queries, candidates)]
    is_integral = all(
        isinstance(getattr(t, "elementType", None), IntegralType) for t in dtypes
    )
    score_type, max_squared_norm = (
        ("long", 2.0**63) if is_integral else ("double", 2.0**1020)
    )
    max_squared_norm /= 4 if measure == "euclidean" else 1
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
    )
    queries, candidates = (
        get_valid_vectors(df, score_type).filter(squared_norm < max_squared_norm)
        for df in (queries, candidates)
    )
    shards, n_shards = partition_vectors(candidates, "shard", shard_vectors)
    search = partial(_search_tile, k=k, measure=measure, exclude_self=exclude_self)
    return search_shards(
        queries, shards, n_shards, search, k, score_type, block_queries
    )


def compute_segment_statistics(matrix: np.ndarray) -> list[np.ndarray]:
    """Compute each row's length-weighted segment means and standard deviations, coarse to fine.

    At each resolution, the distance between two rows of statistics is a lower bound on the
    distance between the original vectors.
    """
    dim = matrix.shape[1]
    matrix = matrix.astype(np.float64)
    resolutions = []
    for length in [2 * 4**step for step in range((dim.bit_length() + 1) // 2)][::-1]:
        starts = np.arange(0, dim, length)
        lengths = np.diff(starts, append=dim)
        means = np.add.reduceat(matrix, starts, axis=1) / lengths
        sum_sq = np.add.reduceat(
            (matrix - np.repeat(means, lengths, axis=1)) ** 2, starts, axis=1
        )
        resolutions.append(np.hstack([means * np.sqrt(lengths), np.sqrt(sum_sq)]))
    return resolutions


class _VectorsWithStats:
    """Vectors with their ids, squared norms and segment statistics."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray) -> None:
        self.ids, self.matrix = ids, matrix
        self.norms = np.einsum("ij,ij->i", matrix, matrix)
        self.resolutions = compute_segment_statistics(matrix)


def _search_tile(
    queries: pa.Table, shard: pa.Table, k: int, measure: Measure, exclude_self: bool
) -> pa.Table:
    shard = shard.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    ids = shard["vec_id"].to_numpy()
    query_matrix, matrix = to_matrices(queries, shard)
    # Start with small batches, since nothing can be pruned until a query has k candidates.
    candidate_batches, start = [], 0
    while start < len(ids):
        stop = start + min(max(start, k + 1), _CANDIDATE_BATCH_SIZE)
        candidate_batches.append(_VectorsWithStats(ids[start:stop], matrix[start:stop]))
        start = stop

    results = []
    for start in range(0, max(len(query_ids), 1), _QUERY_BATCH_SIZE):
        batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
        batch = _VectorsWithStats(query_ids[batch_slice], query_matrix[batch_slice])
        row, vec_id, score = _scan_candidates(
            batch, candidate_batches, k, measure, exclude_self
        )
        results.append(
            pa.table({"query_id": batch.ids[row], "vec_id": vec_id, "score": score})
        )
    return pa.concat_tables(results)


def _scan_candidates(
    queries: _VectorsWithStats,
    batches: list[_VectorsWithStats],
    k: int,
    measure: Measure,
    exclude_self: bool,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the top ``k`` candidates per query across ``batches``.

    Candidates are sorted by id, so one that only ties the k-th best score can be skipped.
    """
    score_type = queries.matrix.dtype
    min_score = np.iinfo(score_type).min if score_type.kind == "i" else -np.inf
    thresholds = np.full(len(queries.ids), min_score, score_type)
    top_k = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, score_type)
    for batch in batches:
        row, column = _prune_candidate_pairs(queries, batch, thresholds, measure)
        if measure == "euclidean":
            score = -_squared_distances(queries.matrix, row, batch.matrix, column)
        else:
            score = compute_inner_products(queries.matrix, row, batch.matrix, column)
        is_better = score > thresholds[row]
        if exclude_self:
            is_better &= queries.ids[row] != batch.ids[column]
        new_matches = row[is_better], batch.ids[column[is_better]], score[is_better]
        top_k = top_k_per_query(*map(np.append, top_k, new_matches), k)
        is_kth = get_positions_in_runs(top_k[0]) == k - 1
        thresholds[top_k[0][is_kth]] = top_k[2][is_kth]
    return top_k


def _prune_candidate_pairs(
    queries: _VectorsWithStats,
    batch: _VectorsWithStats,
    thresholds: np.ndarray,
    measure: Measure,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) index pairs whose bounds allow a score above the threshold."""
    norms = queries.norms.astype(np.float64)[:, None] + batch.norms
    cutoff = thresholds.astype(np.float64)[:, None]
    max_sq_dist = (
        -cutoff if measure == "euclidean" else norms - 2 * cutoff
    ) + _ROUNDING_TOLERANCE * norms
    rows = np.arange(len(queries.ids))
    columns = np.arange(len(batch.ids))
    for query_stats, candidate_stats in zip(queries.resolutions, batch.resolutions):
        in_range = (
            norms - 2 * query_stats[rows] @ candidate_stats[columns].T <= max_sq_dist
        )
        row_mask = in_range.any(axis=1)
        column_mask = in_range.any(axis=0)
        if not (row_mask.all() and column_mask.all()):
            rows = rows[row_mask]
            columns = columns[column_mask]
            active = np.ix_(row_mask, column_mask)
            norms = norms[active]
            max_sq_dist = max_sq_dist[active]
            in_range = in_range[active]
    row, column = np.nonzero(in_range)
    return rows[row], columns[column]


def _squared_distances(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    distances = np.empty(len(left_rows), left.dtype)
    for start in range(0, len(distances), _CANDIDATE_BATCH_SIZE):
        batch_slice = slice(start, start + _CANDIDATE_BATCH_SIZE)
        diffs = left[left_rows[batch_slice]] - right[right_rows[batch_slice]]
        distances[batch_slice] = np.einsum("ij,ij->i", diffs, diffs)
    return distances
