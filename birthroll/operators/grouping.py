"""Aggregations over keys whose cardinality grows with the table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from birthroll.operators import skew
from birthroll.operators.joins import fits_broadcast

_KEYS_PER_SAMPLED_KEY = 64
# Partitioning by a subset of the key columns distributes keys less evenly, so allow extra capacity.
_HEADROOM = 1.1


class BoundedGroupBy:
    """Group ``df`` by ``keys`` with a bounded number of groups per task.

    A plain aggregation builds a hash table of all the keys a task reads from its files. If there
    are too many keys for that, the input is first repartitioned into ``n_tasks`` partitions. Hot
    keys are still pre-aggregated before the shuffle. Input that is not known to be small is scanned
    up to three extra times, so it should be cheap to compute.

    Keys that rarely repeat can be partitioned by a subset of their columns, ``deal_by``. Similar
    rows then share a shuffle block, which compresses better. Each ``deal_by`` value must cover only
    a few distinct keys.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], deal_by: Sequence[str] = ()
    ) -> None:
        self._rows = df
        self._keys = keys
        self._deal_by = deal_by or keys
        self.n_tasks = 0
        if df.isStreaming or fits_broadcast(df):
            return
        spark = df.sparkSession
        n_keys = _estimate_key_cardinality(df, keys)
        if n_keys > skew.ROWS_PER_TASK:
            self._hot = skew.HotKeys(skew.sample_for_skew(df), self._deal_by)
            if self._hot.n_tasks or deal_by:
                key_capacity = n_keys * _HEADROOM if deal_by else n_keys
                num_partitions = skew.compute_num_partitions(
                    spark, key_capacity, self._hot.most_sent
                )
                self.n_tasks = num_partitions or skew.get_min_partitions(spark)

    def combine(self, **agg_funcs: Callable[[str], Column]) -> DataFrame:
        """Return one row per key, aggregating each named column with the given function.

        Each function must be able to merge its own partial results: ``sum`` and ``bit_or`` can;
        ``count`` and ``avg`` cannot.
        """
        df = self._rows.select(*self._keys, *agg_funcs)
        agg_exprs = [
            agg_func(column).alias(column) for column, agg_func in agg_funcs.items()
        ]
        if self.n_tasks and self._hot.found:
            hot_key_aggs = (
                df.filter(self._hot.is_hot).groupBy(*self._keys).agg(*agg_exprs)
            )
            df = df.filter(~self._hot.is_hot).union(hot_key_aggs)
        return (
            skew.repartition_by_keys(df, self._deal_by, self.n_tasks)
            .groupBy(*self._keys)
            .agg(*agg_exprs)
        )

    def sums(self, *measures: str) -> DataFrame:
        """Sum each measure per key."""
        return self.combine(**dict.fromkeys(measures, F.sum))


def _estimate_key_cardinality(df: DataFrame, keys: Sequence[str]) -> int:
    hashes = df.select(F.xxhash64(*keys).alias("key_hash"))
    sampled = hashes.filter(F.col("key_hash") % _KEYS_PER_SAMPLED_KEY == 0)
    return _KEYS_PER_SAMPLED_KEY * sampled.distinct().count()
