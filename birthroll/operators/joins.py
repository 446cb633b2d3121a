"""Joins that keep partitions balanced when the join key is skewed.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which
rules out joins against an aggregate on the same key. :func:`lookup_join` does not rely on it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from birthroll.operators.skew import HotKeys, repartition_by_keys, sample_for_skew
from birthroll.sources.splits import estimate_size_bytes

# Maximum number of 64-bit keys that can be broadcast safely.
MAX_BROADCAST_KEYS = 1_000_000
_SALT_COLUMN = "_slice"


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    sample: DataFrame | None = None,
    usual_rows: int = 0,
) -> DataFrame:
    """Join a large ``df`` to a ``lookup_df`` that has few rows per key.

    Spark broadcasts a small lookup table. Otherwise both sides are shuffled, with the partition
    count based on the row count of ``df``. Hot keys are salted across partitions, and only their
    rows in ``lookup_df`` are replicated for each salt value.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. With ``null_safe``, null keys
    match one another. If ``df`` is expensive to compute twice, pass a cheaper ``sample`` of it.
    With ``usual_rows``, a lookup table that is not known to be small is counted, and broadcast if
    it has at most that many rows.
    """
    if fits_broadcast(lookup_df):
        return _join(df, lookup_df, keys, how, null_safe)
    if usual_rows and lookup_df.limit(usual_rows + 1).count() <= usual_rows:
        return _join(df, F.broadcast(lookup_df), keys, how, null_safe)
    hot_keys = HotKeys(sample_for_skew(df) if sample is None else sample, keys)
    if hot_keys.found:
        df = df.withColumn(_SALT_COLUMN, hot_keys.own_slice(df.columns))
        lookup_df = lookup_df.withColumn(_SALT_COLUMN, hot_keys.every_slice())
        keys = [*keys, _SALT_COLUMN]
    # Spark shuffles a null-safe join on its own derived keys, regardless of existing partitioning.
    if not null_safe:
        df = repartition_by_keys(df, keys, hot_keys.n_tasks)
        lookup_df = repartition_by_keys(lookup_df, keys, hot_keys.n_tasks)
    return _join(df, lookup_df, keys, how, null_safe).drop(_SALT_COLUMN)


def find_unmatched_rows(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``lookup_df``. Keys in ``df`` must be unique.

    If ``df`` is small, a large lookup table is only scanned for its keys, not shuffled.
    """
    if fits_broadcast(df) and not fits_broadcast(lookup_df):
        lookup_df = _join(
            lookup_df, df.select(key), [key], "left_semi", null_safe=False
        )
    return _join(df, lookup_df.select(key), [key], "left_anti", null_safe=False)


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches in ``lookup_df`` and definite non-matches.

    ``df`` is not shuffled. The broadcast Bloom filter is capped at a million words, so its false
    positive rate grows with the number of lookup keys. Key types must match on both sides.
    """
    # Each key sets three bits of one 64-bit word.
    word_index = F.pmod(F.xxhash64(*keys), F.lit(MAX_BROADCAST_KEYS))
    one = F.lit(1).cast("bigint")
    bits = [
        F.call_function("shiftleft", one, F.hash(F.lit(seed), *keys))
        for seed in range(3)
    ]
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom_filter = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    joined = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(may_match).select(*df.columns), joined.filter(
        ~may_match
    ).select(*df.columns)


def anti_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    sample: DataFrame | None = None,
) -> DataFrame:
    """Anti-join a large ``df`` against ``lookup_df`` using null-safe key equality.

    If the lookup table is too large to broadcast, only rows that pass its Bloom filter are
    shuffled. Passing a ``sample`` avoids scanning and filtering ``df`` again to detect hot keys.
    """
    lookup_df = lookup_df.select(*keys)
    if fits_broadcast(lookup_df):
        return _join(df, lookup_df, keys, "left_anti", null_safe=True)
    candidates, non_matches = split_by_bloom_filter(df, lookup_df, keys)
    false_positives = lookup_join(
        candidates, lookup_df, keys, "left_anti", null_safe=True, sample=sample
    )
    return non_matches.union(false_positives)


def _join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) if null_safe else F.col(key) == F.col(alias)
        for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
