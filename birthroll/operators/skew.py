"""Partition sizing by row count, and salting of hot keys that would overload a task.

Spark sizes its tasks by compressed bytes. A count record takes two or three bytes in a file and
about a hundred in a sort or a hash table, so stages that hold these records in memory size their
partitions by row count.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from birthroll.session import get_shuffle_partitions

ROWS_PER_TASK = 600_000

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 20
_SALT_BUCKETS_PER_TASK = 4
# A reducer may hold a row in a join, a sort and an aggregation at once; a mapper only buffers it.
_SENT_ROWS_PER_RECEIVED_ROW = 4
_WEIGHT_COLUMN = "_sampled_rows"
_ROW_NUMBER_COLUMN = "_place_in_task"
_SALT_COLUMN = "_slice"


def get_min_partitions(spark: SparkSession) -> int:
    """Return the minimum number of partitions Spark uses for a large stage."""
    return min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def compute_num_partitions(
    spark: SparkSession, n_rows: float, max_mapper_rows: float = 0
) -> int:
    """Return the partition count for ``n_rows``, or 0 if Spark's own is guaranteed to be enough.

    ``max_mapper_rows`` is the largest number of rows written by one map task. A map task streams
    its output to at most ``bypassMergeThreshold`` partitions (200 by default), but buffers it all
    in memory beyond that. The count is therefore capped at the threshold when a map task is much
    larger than the reduce tasks, such as when it reads a large row group.
    """
    required_partitions = math.ceil(n_rows / ROWS_PER_TASK)
    min_partitions = get_min_partitions(spark)
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    if (
        min_partitions <= bypass_threshold < required_partitions
        and max_mapper_rows > _SENT_ROWS_PER_RECEIVED_ROW * n_rows / bypass_threshold
    ):
        return bypass_threshold
    return required_partitions if required_partitions > min_partitions else 0


def row_number_in_partition() -> Column:
    """Return each row's 1-based position within its partition."""
    return F.monotonically_increasing_id() % (1 << 33) + 1


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Repartition by ``keys`` unless ``num_partitions`` is 0 (see :func:`compute_num_partitions`)."""
    return df.repartition(num_partitions, *keys) if num_partitions else df


def sample_for_skew(df: DataFrame) -> DataFrame:
    """Sample ``df`` to detect hot keys and estimate how many rows a task reads."""
    return df.sample(_SAMPLE_FRACTION, seed=0).withColumn(
        _ROW_NUMBER_COLUMN, row_number_in_partition()
    )


def skew_sample_from_counts(
    key_counts: DataFrame, count_column: str, max_row_column: str | None = None
) -> DataFrame:
    """Build a substitute for :func:`sample_for_skew` from per-key row counts in ``count_column``.

    ``max_row_column`` holds the maximum :func:`row_number_in_partition` of each key's rows.
    """
    weighted = key_counts.withColumn(_WEIGHT_COLUMN, F.col(count_column))
    return (
        weighted.withColumn(_ROW_NUMBER_COLUMN, F.col(max_row_column))
        if max_row_column
        else weighted
    )


class HotKeys:
    """Detect keys that would fill over a quarter of a partition, using :func:`sample_for_skew`.

    Each hot key gets salt buckets in proportion to its row count; all other keys use salt 0. The
    sample only affects partitioning, never results. ``n_tasks`` is the result of
    :func:`compute_num_partitions` for the full input, and ``most_sent`` is the estimated maximum
    number of rows read by one task.
    """

    def __init__(self, sample: DataFrame, keys: Sequence[str]) -> None:
        key_types = dict(sample.dtypes)
        key_hash = F.xxhash64(*[F.col(key).try_cast(key_types[key]) for key in keys])
        total_buckets = _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(
            sample.sparkSession
        )
        is_weighted = _WEIGHT_COLUMN in sample.columns
        weight, fraction = (
            (F.col(_WEIGHT_COLUMN), 1) if is_weighted else (F.lit(1), _SAMPLE_FRACTION)
        )
        row_number = (
            F.col(_ROW_NUMBER_COLUMN)
            if _ROW_NUMBER_COLUMN in sample.columns
            else F.lit(0)
        )
        hashes = sample.select(
            key_hash.alias("key_hash"), weight.alias("n"), row_number.alias("place")
        )
        agg_exprs = F.sum("n").alias("n"), F.max("place").alias("place")
        # The rollup adds a grand total row for the sample, which sorts first.
        counts = hashes.rollup("key_hash").agg(*agg_exprs).orderBy(F.desc("n"))
        top_counts = counts.take(total_buckets + 1)
        n_rows = top_counts[0].n / fraction if top_counts else 0
        self.most_sent = top_counts[0].place / fraction if top_counts else 0
        self.n_tasks = compute_num_partitions(
            sample.sparkSession, n_rows, self.most_sent
        )
        if _SALT_BUCKETS_PER_TASK * self.n_tasks > total_buckets:
            total_buckets = _SALT_BUCKETS_PER_TASK * self.n_tasks
            if total_buckets * top_counts[-1].n > top_counts[0].n:
                top_counts = counts.take(total_buckets + 1)

        hashes_by_bucket_count = defaultdict(list)
        for key in top_counts:
            required_buckets = total_buckets * key.n / top_counts[0].n
            if (
                key.key_hash is not None
                and key.n >= _MIN_SAMPLED_ROWS
                and required_buckets > 1
            ):
                hashes_by_bucket_count[
                    2 ** math.ceil(math.log2(required_buckets))
                ].append(key.key_hash)
        bucket_count_exprs = [
            F.when(key_hash.isin(hashes), n)
            for n, hashes in hashes_by_bucket_count.items()
        ]
        self.found = bool(bucket_count_exprs)
        self._n_slices = F.coalesce(*bucket_count_exprs, F.lit(1))
        self.is_hot = self._n_slices > 1

    def own_slice(self, columns: Sequence[str]) -> Column:
        """Return a row's salt value, hashed from ``columns`` and its partition ID.

        The partition ID spreads out exact duplicates and, unlike a random number, is stable across
        task retries.
        """
        return F.pmod(F.hash(F.spark_partition_id(), *columns), self._n_slices)

    def every_slice(self) -> Column:
        """Return a generator column that emits every salt value for a row's key."""
        return F.explode(F.sequence(F.lit(0), self._n_slices - 1))


def repartition_with_salting(
    df: DataFrame, keys: Sequence[str], sample: DataFrame
) -> DataFrame:
    """Repartition ``df`` to the partition count estimated from ``sample``, salting only hot keys."""
    hot_keys = HotKeys(sample, keys)
    if not hot_keys.n_tasks:
        return df
    salted = df.withColumn(_SALT_COLUMN, hot_keys.own_slice(df.columns))
    return repartition_by_keys(salted, [*keys, _SALT_COLUMN], hot_keys.n_tasks).drop(
        _SALT_COLUMN
    )
