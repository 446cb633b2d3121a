"""Approximate nearest neighbour search over yearly name series, using cosine similarity.

An all-pairs comparison is too expensive, so series are sorted by their ranked list of nearest
random pivots (a permutation prefix; Esuli, 2012). This places similar series close together, and
each is compared only within its block of the sorted list. Block size is bounded regardless of
data skew.

A single ordering misses some neighbours, so the search is repeated with new pivots. Recall is
estimated against an exact search for a sample of series. If no pass reaches the target recall,
the search falls back to an exact comparison of all block pairs.

Every pass shuffles all series. To reduce that cost, vectors are packed as binary, blocks are
compared within their sorted partitions, and later passes use larger blocks, which improve recall
for the same shuffle volume.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from birthroll.operators.facts import sum_births_by_year
from birthroll.operators.ranking import add_row_numbers, top_n_per_group
from birthroll.operators.skew import get_min_partitions, compute_num_partitions
from birthroll.operators.vectors import (
    map_batches,
    pack_vectors,
    packed_entries,
    sparse_vector,
)
from birthroll.schemas import Star
from birthroll.scratch import checkpoint
from birthroll.session import local_table

log = logging.getLogger(__name__)

_RECALL_SAMPLE_SIZE = 400
_NUM_PIVOTS = 256
_PREFIX_LENGTH = 7
_ORDERINGS_PER_PASS = 4
_BATCH_ROWS = 2048
_BLOCK_SIZE_MULTIPLIERS = (1, 1, 2, 4, 8)
_MAX_SIMILARITIES_PER_CHUNK = 1 << 22

_NAME_KEY = ["nm_label", "sex_code"]
_BLOCK_KEY = ["ordering", "sex_code", "block"]
_SERIES_SCHEMA = "nm_label string, sex_code string, by_year binary"
_MATCHES_SCHEMA = (
    "nm_label string, sex_code string, other_label string, similarity double"
)

_ArrowData = pa.RecordBatch | pa.Table


@dataclass(frozen=True)
class SearchConfig:
    """Settings for finding ``n`` neighbours per series at a target ``recall``.

    Blocks start at ``block_size`` series and grow to eight times that size. If the target is not
    met after ``passes`` approximate passes, an exact search is used instead.
    """

    n: int = 5
    recall: float = 0.98
    block_size: int = 2048
    passes: int = 200


def build_trend_series(star: Star, min_years: int) -> DataFrame:
    """Build a sparse ``by_year`` vector per name with births in at least ``min_years`` years."""
    by_year = F.sort_array(sparse_vector(F.col("yob"), F.col("total"))).alias("by_year")
    series = sum_births_by_year(star).groupBy("nm_code", *_NAME_KEY).agg(by_year)
    return series.filter(F.size("by_year") >= min_years).drop("nm_code")


def find_nearest_series(series: DataFrame, config: SearchConfig) -> DataFrame:
    """Find each series' nearest neighbours of the same sex, with exact cosine similarities."""
    series = checkpoint(map_batches(series, _pack_series_batch, _SERIES_SCHEMA))
    n_series = series.count()
    top_matches = local_table(series.sparkSession, [], _MATCHES_SCHEMA)
    if n_series == 0:
        return top_matches
    thresholds = checkpoint(
        _compute_exact_thresholds(
            _sample_series(series, n_series, _RECALL_SAMPLE_SIZE, 0), series, config.n
        )
    )
    spark = series.sparkSession
    n_matches = n_series * config.n * (_ORDERINGS_PER_PASS + 1)
    n_partitions = compute_num_partitions(spark, n_matches) or get_min_partitions(spark)
    for seed in range(1, config.passes + 1):
        pivots = _sample_series(
            series, n_series, _ORDERINGS_PER_PASS * _NUM_PIVOTS, seed
        )
        block_size = (
            config.block_size
            * _BLOCK_SIZE_MULTIPLIERS[min(seed, len(_BLOCK_SIZE_MULTIPLIERS)) - 1]
        )
        keyed = _with_sort_keys(series, pivots)
        matches = top_matches.union(
            _compare_in_blocks(keyed, replace(config, block_size=block_size))
        )
        pairs = matches.repartition(n_partitions, *_NAME_KEY).groupBy(
            *_NAME_KEY, "other_label"
        )
        top_matches = checkpoint(
            _keep_top_matches(
                pairs.agg(F.max("similarity").alias("similarity")), config.n
            )
        )
        recall = _estimate_recall(top_matches, thresholds)
        log.info(
            "Pass %d has found %.1f%% of the sample's true neighbours",
            seed,
            100 * recall,
        )
        if recall >= config.recall:
            return top_matches
    log.warning("%d passes were not enough; searching exactly", config.passes)
    return _keep_top_matches(_compare_all_blocks(series, n_series, config), config.n)


def _pack_series_batch(batch: pa.RecordBatch) -> dict:
    return {
        **{name: batch[name] for name in _NAME_KEY},
        "by_year": pack_vectors(batch["by_year"]),
    }


def _compare_all_blocks(
    series: DataFrame, n_series: int, config: SearchConfig
) -> DataFrame:
    n_blocks = math.ceil(n_series / config.block_size)
    block_id = F.pmod(F.hash("nm_label"), F.lit(n_blocks))
    all_block_ids = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    queries = series.select(
        "*",
        block_id.alias("row"),
        all_block_ids.alias("column"),
        F.lit(True).alias("asks"),
    )
    candidates = series.select("*", all_block_ids, block_id, F.lit(False))

    def compare_tile(tile: pa.Table) -> pa.Table:
        sides = tile.filter(pc.field("asks")), tile.filter(~pc.field("asks"))
        if not all(map(len, sides)):
            sides = tile[:1], tile[:1]
        return pa.table(_find_best_matches(*sides, config.n))

    tiles = queries.union(candidates).groupBy("sex_code", "row", "column")
    return tiles.applyInArrow(compare_tile, _MATCHES_SCHEMA)


def _sample_series(series: DataFrame, n_series: int, size: int, seed: int) -> pa.Table:
    """Return a deterministic, hash-based sample of at most ``size`` series."""
    sample_key = F.pmod(F.xxhash64(F.lit(seed), *_NAME_KEY), F.lit(2**53)) / 2**53
    return (
        series.filter(sample_key < 2 * size / n_series)
        .orderBy(sample_key)
        .limit(size)
        .toArrow()
    )


def _compute_exact_thresholds(sample: pa.Table, series: DataFrame, n: int) -> DataFrame:
    """Compute the minimum similarity among each sampled series' exact top ``n`` neighbours."""
    matches = map_batches(
        series, lambda batch: _find_best_matches(sample, batch, n), _MATCHES_SCHEMA
    )
    return (
        _keep_top_matches(matches, n)
        .groupBy(*_NAME_KEY)
        .agg(F.min("similarity").alias("bar"))
    )


def _estimate_recall(matches: DataFrame, thresholds: DataFrame) -> float:
    is_hit = F.col("similarity") >= F.col("bar") - 1e-9
    (recall,) = (
        matches.join(F.broadcast(thresholds), _NAME_KEY)
        .agg(F.avg(is_hit.cast("double")))
        .first()
    )
    return 1.0 if recall is None else recall


def _keep_top_matches(matches: DataFrame, n: int) -> DataFrame:
    return top_n_per_group(
        matches, _NAME_KEY, [F.desc("similarity"), "other_label"], n
    ).drop("place")


def _with_sort_keys(series: DataFrame, pivots: pa.Table) -> DataFrame:
    """Emit each series once per ``ordering``, with the sort keys ``prefix`` and ``closeness``."""
    years = _get_distinct_years(pivots)
    pivot_vectors = _to_normalized_matrix(pivots, years)
    # Sort the pivots by weighted mean year so that adjacent prefixes are also similar.
    pivot_sets = [
        pivot_set[np.argsort(pivot_set**2 @ years)]
        for pivot_set in np.array_split(
            pivot_vectors, min(_ORDERINGS_PER_PASS, len(pivot_vectors))
        )
    ]

    def add_sort_keys(batch: pa.RecordBatch) -> dict:
        vectors = _to_normalized_matrix(batch, years)
        prefixes = []
        max_similarities = []
        for pivot_set in pivot_sets:
            cosines = vectors @ pivot_set.T
            nearest = np.argsort(-cosines, axis=1)[:, :_PREFIX_LENGTH]
            prefixes.append(nearest @ _NUM_PIVOTS ** np.arange(nearest.shape[1])[::-1])
            max_similarities.append(cosines.max(axis=1))
        ordering, row = np.divmod(np.arange(len(pivot_sets) * len(batch)), len(batch))
        return {
            **{name: batch[name].take(row) for name in batch.schema.names},
            "ordering": ordering,
            "prefix": np.concatenate(prefixes),
            "closeness": np.concatenate(max_similarities),
        }

    schema = f"{_SERIES_SCHEMA}, ordering int, prefix bigint, closeness double"
    return map_batches(series, add_sort_keys, schema, _BATCH_ROWS)


def _compare_in_blocks(keyed: DataFrame, config: SearchConfig) -> DataFrame:
    sort_keys = ["ordering", "sex_code", "prefix", "closeness", "nm_label"]
    numbered = add_row_numbers(keyed, sort_keys, "position", first=0)
    # Overlap blocks so that any n + 1 adjacent series share one, giving each enough candidates.
    first, last = (
        F.floor((F.col("position") + offset) / config.block_size)
        for offset in (0, config.n)
    )
    block = F.explode(F.sequence(first, last)).alias("block")
    blocks = numbered.select("ordering", block, *_NAME_KEY, "by_year")

    def compare_block(block: pa.Table) -> pa.Table:
        return pa.table(_find_best_matches(block, block, config.n))

    def compare_within_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _iter_sorted_blocks(batches):
            yield from compare_block(block).to_batches()

    # Only blocks that span a partition boundary need another shuffle.
    partition_starts = (
        numbered.groupBy(F.spark_partition_id()).agg(F.min("position")).collect()
    )
    boundary_blocks = {
        (start + offset) // config.block_size
        for _, start in partition_starts
        for offset in range(config.n + 1)
    }
    is_boundary = F.col("block").isin(boundary_blocks)
    boundary_matches = (
        blocks.filter(is_boundary)
        .groupBy(*_BLOCK_KEY)
        .applyInArrow(compare_block, _MATCHES_SCHEMA)
    )
    local_blocks = blocks.filter(~is_boundary).sortWithinPartitions(*_BLOCK_KEY)
    return boundary_matches.union(
        local_blocks.mapInArrow(compare_within_partition, _MATCHES_SCHEMA)
    )


def _iter_sorted_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table per block. The input rows must be sorted by block key."""

    def iter_slices() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys = [
                _encode_values(batch[column], batch[column]) for column in _BLOCK_KEY
            ]
            boundaries = np.flatnonzero(np.diff(keys).any(axis=0)) + 1
            yield from (
                batch[start:stop]
                for start, stop in pairwise([0, *boundaries, len(batch)])
            )

    for _, block in groupby(
        iter_slices(), lambda part: part.select(_BLOCK_KEY)[:1].to_pylist()
    ):
        yield pa.Table.from_batches(block)


def _find_best_matches(queries: _ArrowData, candidates: _ArrowData, n: int) -> dict:
    """Find the top ``n`` candidates of the same sex for each query, excluding self-matches."""
    candidates = candidates.sort_by("nm_label")
    years = _get_distinct_years(candidates)
    query_matrix = _to_normalized_matrix(queries, years)
    candidate_matrix = _to_normalized_matrix(candidates, years).T
    labels, sexes = (
        _encode_values(queries[name], candidates[name])[:, None] for name in _NAME_KEY
    )
    candidate_labels, candidate_sexes = (
        _encode_values(candidates[name], candidates[name]) for name in _NAME_KEY
    )
    top_indices = np.empty((len(queries), n), int)
    similarity = np.empty((len(queries), n))
    chunk_size = math.ceil(_MAX_SIMILARITIES_PER_CHUNK / len(candidates))
    for start in range(0, len(queries), chunk_size):
        chunk = slice(start, start + chunk_size)
        cosines = query_matrix[chunk] @ candidate_matrix
        cosines[
            (sexes[chunk] != candidate_sexes) | (labels[chunk] == candidate_labels)
        ] = -1
        chunk_rows = np.arange(len(cosines))
        for rank in range(n):
            nearest = cosines.argmax(axis=1)
            top_indices[chunk, rank], similarity[chunk, rank] = (
                nearest,
                cosines[chunk_rows, nearest],
            )
            cosines[chunk_rows, nearest] = -1
    rows, ranks = np.nonzero(similarity >= 0)
    return {
        **{name: queries[name].take(rows) for name in _NAME_KEY},
        "other_label": candidates["nm_label"].take(top_indices[rows, ranks]),
        "similarity": np.minimum(similarity[rows, ranks], 1),
    }


def _encode_values(values: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    return np.asarray(pc.index_in(values, pc.unique(vocabulary)).fill_null(-1))


def _get_distinct_years(series: _ArrowData) -> np.ndarray:
    return np.unique(packed_entries(series["by_year"])[1])


def _to_normalized_matrix(series: _ArrowData, years: np.ndarray) -> np.ndarray:
    """L2-normalize each series, then return a dense matrix with only the ``years`` columns."""
    rows, entry_years, totals = packed_entries(series["by_year"])
    norms = np.sqrt(np.bincount(rows, totals.astype(float) ** 2, len(series)))
    year_mask = np.isin(entry_years, years)
    matrix = np.zeros((len(series), len(years)))
    columns = np.searchsorted(years, entry_years[year_mask])
    matrix[rows[year_mask], columns] = totals[year_mask] / norms[rows[year_mask]]
    return matrix
