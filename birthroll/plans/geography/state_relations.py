"""Similarity and influence between states, based on their baby names.

Each task aggregates its names into a state-by-state matrix, and only those matrices are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from birthroll.operators.facts import get_births, sum_totals
from birthroll.operators.state_index import StateIndex
from birthroll.operators.vectors import (
    cells_to_array,
    dense_matrix,
    divide_or_zero,
    sparse_vector,
    sum_arrays,
    sum_arrays_by_key,
)
from birthroll.schemas import Star
from birthroll.session import local_table


def similarity(star: Star) -> DataFrame:
    """Compute the cosine similarity of births by name and sex for each decade and state pair."""
    index = StateIndex(star.states)
    n_states = len(index)
    totals = sum_totals(
        index.number(get_births(star)), "decade", "nm_code", "sex_code", "state_no"
    )
    profiles = totals.groupBy("decade", "nm_code", "sex_code").agg(
        sparse_vector(F.col("state_no"), F.col("total")).alias("by_state")
    )

    def compute_gram_matrices(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[int, np.ndarray]]:
        decades = batch["decade"].to_numpy()
        matrix = dense_matrix(batch["by_state"], n_states)
        for decade in np.unique(decades):
            counts = matrix[decades == decade]
            present = np.sign(counts)
            yield decade, np.stack([counts.T @ counts, present.T @ present])

    def compute_cosine_similarity(cells: pa.Table) -> pa.Table:
        dot_products, shared_counts = cells_to_array(cells, (2, n_states, n_states))
        norms = np.sqrt(dot_products.diagonal())
        a, b = np.nonzero(np.triu(np.outer(norms, norms), k=1))
        codes = pa.array(index.codes)
        return pa.table(
            {
                "decade": np.full(len(a), cells["key"][0].as_py(), np.int32),
                "state_a": codes.take(a),
                "state_b": codes.take(b),
                "n_shared": shared_counts[a, b].astype(np.int64),
                "similarity": dot_products[a, b] / (norms[a] * norms[b]),
            }
        )

    per_decade = sum_arrays_by_key(
        profiles.select("decade", "by_state"), compute_gram_matrices
    ).groupBy("key")
    return per_decade.applyInArrow(
        compute_cosine_similarity,
        "decade int, state_a string, state_b string, n_shared bigint, similarity double",
    )


def rank_states_by_influence(star: Star, damping: float) -> DataFrame:
    """Compute each state's PageRank in the graph linking later name adopters to earlier ones."""
    index = StateIndex(star.states)
    n_states = len(index)
    grouped_births = index.number(get_births(star)).groupBy(
        "nm_code", "sex_code", "state_no"
    )
    adoptions = (
        grouped_births.agg(F.min("yob").alias("yob"))
        .groupBy("nm_code", "sex_code")
        .agg(sparse_vector(F.col("state_no"), F.col("yob")).alias("years"))
    )

    def build_adjacency_matrix(batch: pa.RecordBatch) -> np.ndarray:
        years = dense_matrix(batch["years"], n_states, absent=np.inf)
        counts = np.zeros((n_states, n_states))
        for follower in range(n_states):
            adopted = years[np.isfinite(years[:, follower])]
            counts[follower] = (adopted < adopted[:, [follower]]).sum(axis=0)
        return counts

    multi_state_adoptions = adoptions.select("years").filter(F.size("years") > 1)
    adjacency = sum_arrays(
        multi_state_adoptions, build_adjacency_matrix, (n_states, n_states)
    ).astype(np.int64)
    columns = (
        adjacency.sum(axis=0),
        adjacency.sum(axis=1),
        _page_rank(adjacency, damping),
    )
    return local_table(
        star.states.sparkSession,
        zip(index.codes, *columns),
        "st_abbr string, n_led bigint, n_followed bigint, score double",
    )


def _page_rank(adjacency: np.ndarray, damping: float) -> np.ndarray:
    """Solve PageRank exactly. Dangling nodes distribute their score evenly across all states."""
    n_states = len(adjacency)
    weights = np.where(adjacency.any(axis=1, keepdims=True), adjacency, 1)
    transition_matrix = divide_or_zero(weights, weights.sum(axis=1, keepdims=True))
    base_scores = np.full(n_states, 1 - damping) / max(n_states, 1)
    return np.linalg.solve(
        np.eye(n_states) - damping * transition_matrix.T, base_scores
    )
