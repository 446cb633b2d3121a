from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from birthroll.llm import exact_search, jobs
from birthroll.llm.corpus import scan
from birthroll.llm.exact_search import exact_top_k, quantize, compute_segment_statistics
from birthroll.llm.graph_search import (
    build_graph_index,
    measure_recall,
    search_graph_index,
)
from tests.llm.corpora import embeddings, with_conflicting_columns
from tests.support import assert_same_rows

INVALID_VECTORS = [
    (-1, None),
    (-2, [1.0, None]),
    (-3, [math.nan]),
    (-4, [-math.inf]),
    (None, [9.0]),
]


def brute_force_search(
    vectors: dict, query_ids, k: int, measure: str = "inner_product"
) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    top_k = []
    for query_id in query_ids:
        query = np.array(vectors[query_id])
        terms = -((matrix - query) ** 2) if measure == "euclidean" else matrix * query
        scores = terms.sum(axis=1)
        order = [i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id][
            :k
        ]
        top_k += [
            (query_id, rank, ids[i], scores[i].item())
            for rank, i in enumerate(order, 1)
        ]
    return top_k


@pytest.mark.parametrize("width", [1, 7, 64])
def test_lower_bounds_tighten_and_never_exceed_exact_distance(width):
    left, right = np.random.default_rng(0).normal(size=(2, 500, width))
    stages = [
        *zip(compute_segment_statistics(left), compute_segment_statistics(right)),
        (left, right),
    ]
    distances = np.array([((a - b) ** 2).sum(axis=1) for a, b in stages])
    assert (np.diff(distances, axis=0) > -1e-9).all()


def test_bounds_prune_most_candidate_pairs():
    matrix = np.random.default_rng(1).normal(size=(4_020, 64))
    queries, batch = (
        exact_search._VectorsWithStats(np.arange(len(m)), m)
        for m in np.split(matrix, [20])
    )
    scores = queries.matrix @ batch.matrix.T
    thresholds = np.sort(scores)[:, -5]
    candidates = set(
        zip(
            *exact_search._prune_candidate_pairs(
                queries, batch, thresholds, "inner_product"
            )
        )
    )
    assert set(zip(*np.nonzero(scores >= thresholds[:, None]))) <= candidates
    assert len(candidates) < 0.4 * scores.size


@pytest.mark.parametrize("measure", ["inner_product", "euclidean"])
@pytest.mark.parametrize("kind", ["long", "double"])
def test_exact_search_matches_brute_force_with_ties(spark, measure, kind):
    matrix = np.random.default_rng(2).integers(-2, 3, (600, 9)) * (
        1 if kind == "long" else 0.25
    )
    matrix[::3], matrix[5] = matrix[0], 0
    vectors = dict(enumerate(matrix.tolist()))
    df = embeddings(spark, vectors.items(), kind)
    queries = df.filter(F.col("vec_id") % 5 == 0)
    results = exact_top_k(queries, df, 5, measure, shard_vectors=250, block_queries=50)
    assert_same_rows(results, brute_force_search(vectors, range(0, 600, 5), 5, measure))


def test_exact_search_handles_edge_case_vectors(spark):
    finite_rows = [
        (1, [1.0, -0.001]),
        (1, [1.0, -0.001]),
        (1, [0.5]),
        (2, [0.5]),
        (3, []),
        (4, [3e38]),
    ]
    df = quantize(
        with_conflicting_columns(embeddings(spark, [*INVALID_VECTORS, *finite_rows])),
        256,
    )
    expected = brute_force_search({1: [256, -1], 2: [128, 0], 3: [0, 0]}, [1, 2, 3], 5)
    assert_same_rows(exact_top_k(df, df, 5), expected)
    assert exact_top_k(df, df.limit(0), 5).isEmpty()
    assert exact_top_k(df.limit(0), df, 5).isEmpty()


@pytest.mark.parametrize("shape", ["scattered", "uneven norms", "clusters", "copies"])
def test_graph_search_has_high_recall(spark, tmp_path, shape):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(4_000, 32))
    if shape == "uneven norms":
        matrix *= rng.lognormal(size=(len(matrix), 1))
    elif shape == "clusters":
        matrix = matrix[rng.integers(12, size=len(matrix))] + 0.05 * matrix
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    elif shape == "copies":
        matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    df = embeddings(spark, vectors.items(), "double")
    build_graph_index(df, shard_vectors=2_000).write.parquet(f"{tmp_path}/index")
    index = spark.read.parquet(f"{tmp_path}/index")
    queries = df.filter("vec_id % 40 = 0")
    assert index.agg(F.sum(F.size("vec_ids"))).first()[0] == len(matrix)

    results = search_graph_index(index, queries, 20, block_queries=60).collect()
    ground_truth = {
        (row[0], row[2])
        for row in brute_force_search(vectors, range(0, len(matrix), 40), 20)
    }
    pairs = {(row.query_id, row.vec_id) for row in results}
    assert len(results) == len(pairs) == len(ground_truth)
    assert len(ground_truth & pairs) >= 0.95 * len(ground_truth)
    assert sorted(results) == sorted(
        results, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    for row in results:
        assert row.score == pytest.approx(
            matrix[row.query_id] @ matrix[row.vec_id], rel=1e-12
        )


def test_graph_search_handles_edge_case_vectors(spark):
    vectors = {1: [3e38, 0.0], 2: [-1.0, 2.0], 3: [-1.0, 2.0], 4: [1e-40, 0.0]}
    edge_cases = [
        *INVALID_VECTORS,
        (5, [0.0, -0.0]),
        (6, []),
        (2, [-3.0]),
        (4, [1e-40]),
        *vectors.items(),
    ]
    df = with_conflicting_columns(embeddings(spark, edge_cases, "double"))
    index = build_graph_index(df)
    assert_same_rows(
        search_graph_index(index, df, 20), brute_force_search(vectors, vectors, 20)
    )
    assert search_graph_index(build_graph_index(df.limit(0)), df, 20).isEmpty()
    single_vector_df = df.filter("vec_id = 1")
    assert search_graph_index(
        build_graph_index(single_vector_df), single_vector_df, 20
    ).isEmpty()


def test_job_meets_recall_target(spark, medium_data):
    vectors = scan(spark, medium_data, "embeddings")
    queries = vectors.filter("vec_id % 20 = 0")
    results = jobs.find_approximate_neighbours(spark, medium_data)
    assert measure_recall(results, queries, vectors, 20) >= 0.95
    assert measure_recall(results.filter("rank <= 5"), queries, vectors, 20) == 0.25
