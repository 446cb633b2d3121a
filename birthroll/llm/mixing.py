"""Mix sources to target weights using systematic sampling.

Each source is assigned a target word count, so each of its documents has an expected copy count of
``target / source size``. The expected counts are cumulatively summed within the source and shifted
by one random offset. A document is emitted once for every integer its interval of the sum crosses,
so its copy count is the expected count rounded down or up. Documents are sorted by size, which
keeps a source's sampled word count within one document's size of the target.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import cycle

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from birthroll.llm.batches import lengths_to_offsets, map_texts
from birthroll.llm.corpus import (
    deduplicate_by_key,
    get_unused_column_name,
    materialize_table,
)
from birthroll.llm.words import WordSpans
from birthroll.operators.ranking import add_row_numbers
from birthroll.session import collect_summary, local_table

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

MAX_SOURCES = 1_000_000
_SOURCE_PLAN_SCHEMA = (
    "source string, source_size long, target double, first_place long, shift double"
)


def cycling_weights(*weights: float) -> Weights:
    """Return a function that assigns ``weights`` to sources in round-robin order."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def allocate_by_weight(
    budget: float, sizes: Sequence[int], weights: Sequence[float], max_repeats: float
) -> list[float]:
    """Allocate ``budget`` by weight, capping each source at ``max_repeats`` times its size.

    Any excess over a cap is redistributed to the other sources in proportion to their weights.
    """
    if not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("Weights must be finite and not negative.")
    targets = [0.0] * len(sizes)
    remaining_weight = math.fsum(weights)
    active_sources = [source for source, weight in enumerate(weights) if weight]
    for source in sorted(
        active_sources, key=lambda source: sizes[source] / weights[source]
    ):
        fair_share = budget * weights[source] / max(remaining_weight, weights[source])
        targets[source] = min(fair_share, float(max_repeats * sizes[source]))
        budget -= targets[source]
        remaining_weight -= weights[source]
    return targets


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_repeats: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Return ``(doc_id, source, size, source_size, target, copies)`` for every document.

    Sizes and targets are word counts, and ``share`` is the size of the mix relative to the corpus.
    ``weights`` is a mapping from source to weight (0 if missing), or a callable that builds one
    from the sources in code point order. Up to a million sources of any size are supported. The
    result is deterministic for a given ``seed``.

    A null source is treated as a separate source and sorts last. A null text has size 0, and a
    source with no words gets no copies. Documents of equal size are ordered by id. Rows with a null
    id are dropped, and duplicate ids keep the text that sorts last. Other columns are ignored.
    """
    return _build_mix_plan(deduplicate_by_key(docs), weights, share, max_repeats, seed)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_repeats: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Replicate each document by its :func:`plan_mix` copy count, preserving all columns."""
    docs = deduplicate_by_key(docs)
    copies_col = get_unused_column_name(docs, "copies")
    copy_index_col = get_unused_column_name(docs, "copy")
    plan = _build_mix_plan(docs, weights, share, max_repeats, seed).filter(
        F.col("copies") > 0
    )
    counts = materialize_table(plan.select("doc_id", F.col("copies").alias(copies_col)))
    # Per task, the counts are tiny relative to the texts; a hash join avoids sorting the texts.
    sampled = docs.join(counts.hint("shuffle_hash"), "doc_id")
    return sampled.withColumn(
        copy_index_col, F.explode(F.sequence(F.lit(1), copies_col))
    ).select(docs["*"])


def _build_mix_plan(
    docs: DataFrame, weights: Weights, share: float, max_repeats: float, seed: int
) -> DataFrame:
    size = _count_words(F.col("text").cast("string")).alias("size")
    doc_sizes = materialize_table(
        docs.select("doc_id", F.col("source").cast("string"), size)
    )
    sources = _plan_sources(doc_sizes, weights, share, max_repeats, seed)
    ranked = add_row_numbers(
        doc_sizes, [F.asc_nulls_last("source"), "size", "doc_id"], "place", first=0
    )
    joined = ranked.join(F.broadcast(sources), ranked.source.eqNullSafe(sources.source))

    # The expected count is constant within a source, so the prefix sum reduces to a product. The
    # integer part is excluded from it because floating-point error could add an extra copy.
    expected = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    fraction = expected - F.floor(expected)
    n_preceding = F.col("place") - F.col("first_place")
    low, high = (
        F.floor(F.col("shift") + fraction * count)
        for count in (n_preceding, n_preceding + 1)
    )
    copies = (F.floor(expected) + F.least(high - low, F.lit(1))).alias("copies")
    return joined.select(
        "doc_id", ranked.source, "size", "source_size", "target", copies
    )


def _plan_sources(
    doc_sizes: DataFrame, weights: Weights, share: float, max_repeats: float, seed: int
) -> DataFrame:
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("size"), F.count("*").alias("n")
    )
    source_stats = collect_summary(totals, MAX_SOURCES, "sources")
    source_stats.sort(key=lambda row: (row.source is None, row.source))
    names = [row.source for row in source_stats]
    sizes = [row.size for row in source_stats]
    source_weights = weights(names) if callable(weights) else weights
    targets = allocate_by_weight(
        share * sum(sizes),
        sizes,
        [source_weights.get(name, 0) for name in names],
        max_repeats,
    )
    start_rows = lengths_to_offsets(
        np.array([row.n for row in source_stats], np.int64)
    ).tolist()
    random_offsets = [
        xxhash.xxh32_intdigest(repr(name).encode(), seed) / 2**32 for name in names
    ]
    rows = zip(names, sizes, targets, start_rows, random_offsets)
    return local_table(doc_sizes.sparkSession, rows, _SOURCE_PLAN_SCHEMA)


def _count_words(text: Column) -> Column:
    @F.arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        return map_texts(texts, lambda batch: WordSpans(batch).counts)

    return count_words(text)
