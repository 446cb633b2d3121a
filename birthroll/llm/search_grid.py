"""Search vector shards with blocks of queries and merge the per-shard results."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from birthroll.llm.batches import from_list_array, get_positions_in_runs
from birthroll.llm.corpus import deduplicate_by_key, spread
from birthroll.operators.ranking import top_n_per_group

QUERIES_PER_BLOCK = 16_384
_CELLS_PER_BATCH = 1 << 17


def is_finite(vector: Column | str) -> Column:
    """Return whether a vector is non-null and all its components are finite numbers."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.coalesce(all_finite, F.lit(False))


def get_valid_vectors(vectors: DataFrame, element_type: str = "double") -> DataFrame:
    """Return finite vectors as ``(vec_id, embedding)``, keeping the one that sorts last per id."""
    embedding = F.col("embedding").cast(f"array<{element_type}>")
    typed_vectors = vectors.select(F.col("vec_id").cast("long"), embedding)
    return deduplicate_by_key(
        typed_vectors.filter(is_finite("embedding")), "vec_id", "embedding"
    )


def partition_vectors(
    vectors: DataFrame, bucket_col: str, bucket_size: int
) -> tuple[DataFrame, int]:
    """Hash ids into buckets of about ``bucket_size`` rows; return the vectors and bucket count."""
    n_buckets = max(1, math.ceil(vectors.count() / bucket_size))
    return (
        vectors.withColumn(bucket_col, F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets))),
        n_buckets,
    )


def search_shards(
    queries: DataFrame,
    shards: DataFrame,
    n_shards: int,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    k: int,
    score_type: str,
    queries_per_block: int,
) -> DataFrame:
    """Return each query's top ``k`` across all shards as ``(query_id, rank, vec_id, score)``.

    ``search_fn`` receives one query block and the rows of one ``shard`` at a time, which bounds
    task memory. Each task keeps only ``k`` rows per query before the results are shuffled.
    """
    blocks, n_blocks = partition_vectors(queries, "block", queries_per_block)

    def replicate(
        df: DataFrame, replica_col: str, n_replicas: int, is_query: bool
    ) -> DataFrame:
        replica_id = F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1).cast("long")))
        return df.withColumn(replica_col, replica_id).withColumn(
            "is_query", F.lit(is_query)
        )

    def search_tile(tile: pa.Table) -> pa.Table:
        return search_fn(
            tile.filter(pc.field("is_query")), tile.filter(~pc.field("is_query"))
        )

    tiles = (
        replicate(blocks, "shard", n_shards, True)
        .unionByName(
            replicate(shards, "block", n_blocks, False), allowMissingColumns=True
        )
        .withColumn("tile", F.col("block") * n_shards + F.col("shard"))
    )
    candidates = spread(tiles, "tile", n_blocks * n_shards).applyInArrow(
        search_tile, f"query_id long, vec_id long, score {score_type}"
    )
    top_k = top_n_per_group(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def to_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's ``embedding`` column to a matrix, zero-padded to a common width."""
    ragged = [from_list_array(table["embedding"]) for table in tables]
    width = max(np.diff(offsets).max(initial=1) for _, offsets in ragged)
    matrices = []
    for values, offsets in ragged:
        matrix = np.zeros((len(offsets) - 1, width), values.dtype)
        matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
        matrices.append(matrix)
    return matrices


def compute_inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the inner product of each given pair of rows."""
    products = np.empty(len(left_rows), left.dtype)
    batch_size = max(1, _CELLS_PER_BATCH // left.shape[1])
    for start in range(0, len(products), batch_size):
        batch = slice(start, start + batch_size)
        pairs = left.take(left_rows[batch], axis=0), right.take(
            right_rows[batch], axis=0
        )
        products[batch] = np.einsum("ij,ij->i", *pairs)
    return products


def top_k_per_query(
    query: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's top ``k`` results by descending score, breaking ties by smallest id."""
    order = np.lexsort((vec_id, -score, query))
    top_idx = order[get_positions_in_runs(query[order]) < k]
    return query[top_idx], vec_id[top_idx], score[top_idx]
