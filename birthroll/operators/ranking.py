"""Row numbering, ranking and top-N queries that avoid sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from birthroll.operators.joins import lookup_join
from birthroll.scratch import checkpoint, materialize

Order = Sequence[Column | str]


def add_row_numbers(
    df: DataFrame, order_by: Order, column: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers, sorted by ``order_by`` and starting at ``first``.

    Rows are range-partitioned, sorted and numbered within each partition. The numbers are then
    offset by the row counts of the preceding partitions. The sorted rows are checkpointed, so the
    numbers are stable across reads and the result is returned in sorted order.
    """
    helper_columns = {
        "_range": F.spark_partition_id(),
        "_slot": F.monotonically_increasing_id(),
    }
    sorted_df = checkpoint(df.orderBy(*order_by).withColumns(helper_columns))
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_slot"), F.count("*")).collect()
    )
    offsets = np.zeros(
        partition_stats[-1][0] + 1 if partition_stats else 1, dtype=np.int64
    )
    for partition_id, min_row_id, row_count in partition_stats:
        offsets[partition_id] = first - min_row_id
        first += row_count
    row_number = F.col("_slot") + F.lit(offsets)[F.col("_range")]
    return sorted_df.withColumn(column, row_number).drop(*helper_columns)


def add_row_numbers_single_partition(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort a DataFrame known to be small in one partition and add its row numbers as ``place``."""
    return df.withColumn(
        "place", F.row_number().over(Window.orderBy(*order_by))
    ).orderBy("place")


def limit_sorted(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, with their row numbers as ``place``."""
    return add_row_numbers_single_partition(df.orderBy(*order_by).limit(n), order_by)


def top_n_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Order,
    n: int,
    *,
    keep_ties: bool = False,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their rank as ``place``.

    With ``keep_ties``, tied rows share a rank and all of them are kept. Spark applies the limit in
    every task before the shuffle (for ``n`` up to its ``windowGroupLimitThreshold``), so only each
    task's top rows are shuffled, regardless of group size.
    """
    rank = F.rank() if keep_ties else F.row_number()
    window = Window.partitionBy(*group_keys).orderBy(*order_by)
    return df.withColumn("place", rank.over(window)).filter(F.col("place") <= n)


def build_total_histogram(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Build a cumulative histogram with one row per group and distinct ``total``.

    ``n_rows`` counts the rows with that total, ``rows_above`` and ``sum_above`` are the count and
    sum of greater totals, and ``group_sum`` is the sum for the group. A group of N births has at
    most sqrt(2N) distinct positive totals, so the windows stay small however many names it has.
    """
    histogram = df.groupBy(*group_keys, "total").agg(F.count("*").alias("n_rows"))
    window = Window.partitionBy(*group_keys).orderBy(F.desc("total"))
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    births = F.col("total") * F.col("n_rows")
    return histogram.withColumns(
        {
            "rows_above": F.coalesce(F.sum("n_rows").over(preceding_frame), F.lit(0)),
            "sum_above": F.coalesce(F.sum(births).over(preceding_frame), F.lit(0)),
            "group_sum": F.sum(births).over(full_frame),
        }
    )


def rank_by_total(df: DataFrame, group_keys: Sequence[str], column: str) -> DataFrame:
    """Add each row's ``group_sum`` and its rank by descending ``total``. Ties share a rank."""
    df = materialize(df)
    ranks = build_total_histogram(df, group_keys).select(
        *group_keys, "total", (F.col("rows_above") + 1).alias(column), "group_sum"
    )
    # The join key is skewed because many names share the smallest totals.
    return lookup_join(df, ranks, [*group_keys, "total"], "inner")
