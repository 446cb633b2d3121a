"""Multidimensional subtotals of the fact table."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from birthroll.operators.grouping import BoundedGroupBy
from birthroll.operators.skew import repartition_by_keys

_GROUPING_FLAGS = {"st_abbr": "by_state", "sex_code": "by_sex", "yob": "by_year"}


def build_summary_cube(registries: DataFrame) -> DataFrame:
    """Compute total births and exact distinct name counts for a cube over state, sex and year.

    Grouping flags distinguish an all-states subtotal from the residuals, whose state is also null.
    Distinct names are counted with bitmaps of 64 consecutive name codes. Each task computes every
    subtotal for its own bitmaps, so even the grand total is distributed across all tasks.
    """
    encoded = registries.withColumns(
        {
            "word": F.shiftright("nm_code", 6),
            "bits": F.expr("shiftleft(1L, CAST(nm_code & 63 AS INT))"),
        }
    )
    grouped = BoundedGroupBy(encoded, ["word", *_GROUPING_FLAGS])
    # Subtotals roughly double the row count, so use twice as many partitions.
    partitioned = repartition_by_keys(
        grouped.combine(total=F.sum, bits=F.bit_or), ["word"], 2 * grouped.n_tasks
    )
    grouping_sets = [
        F.struct(
            *[
                F.lit(included).alias(flag)
                for included, flag in zip(mask, _GROUPING_FLAGS.values())
            ]
        )
        for mask in product((False, True), repeat=len(_GROUPING_FLAGS))
    ]
    # Unlike GROUPING SETS, a generator expression preserves the partitioning by bitmap word.
    expanded = partitioned.select("*", F.inline(F.array(*grouping_sets))).withColumns(
        {
            column: F.when(F.col(flag), F.col(column))
            for column, flag in _GROUPING_FLAGS.items()
        }
    )
    bitmaps = expanded.groupBy("word", *_GROUPING_FLAGS.values(), *_GROUPING_FLAGS).agg(
        F.sum("total").alias("total"), F.bit_or("bits").alias("bits")
    )
    return bitmaps.groupBy(*_GROUPING_FLAGS.values(), *_GROUPING_FLAGS).agg(
        F.sum("total").alias("total"), F.sum(F.bit_count("bits")).alias("n_names")
    )
