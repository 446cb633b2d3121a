"""Mergeable sketches whose size is bounded regardless of name cardinality."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from birthroll.functions.feed import is_valid_sex_code
from birthroll.functions.measures import decade_of
from birthroll.operators.facts import filter_positive, sum_totals
from birthroll.schemas import SEXES
from birthroll.scratch import checkpoint

# 2^14 registers take 8 KiB and give a standard error of 0.8%.
_HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_name_sketches(counts: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the labels and count the rows per state and year."""
    # Hash the labels first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("nm_label"), _HLL_PRECISION)
    valid_counts = counts.dropna(subset=["nm_label", "yob"])
    return valid_counts.groupBy("st_abbr", "yob").agg(
        F.count("*").alias("n_rows"), sketch.alias("names")
    )


def estimate_distinct_names(sketches: DataFrame) -> DataFrame:
    """Estimate distinct label counts per state and decade; a null dimension marks a subtotal."""
    with_decade = sketches.withColumn("decade", decade_of(F.col("yob")))
    return with_decade.cube("st_abbr", "decade").agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("names")).alias("n_names"),
    )


def estimate_count_quantiles(counts: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of the published totals per state and sex."""
    valid_counts = counts.filter(F.col("total").isNotNull() & is_valid_sex_code())
    quantiles = F.percentile_approx(
        "total", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return valid_counts.groupBy("st_abbr", "sex_code").agg(
        F.count("*").alias("n_rows"),
        *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
    )


def find_heavy_hitters(counts: DataFrame, counters: int) -> DataFrame:
    """Find the names that account for a significant share of each sex's births.

    Each ``estimate`` undercounts by at most ``tolerance = sex_total / counters``. Names with at
    least twice the tolerance are always included, and names below the tolerance never are. Each
    task builds a weighted Misra-Gries summary of ``counters`` names per sex; these are then summed.
    """
    valid_counts = filter_positive(counts).filter(
        F.col("nm_label").isNotNull() & is_valid_sex_code()
    )
    weighted = valid_counts.select(
        "sex_code", "nm_label", F.col("total").cast("bigint")
    )
    summaries = checkpoint(
        weighted.mapInArrow(
            lambda batches: _summarize_partition(batches, counters), weighted.schema
        )
    )
    sex_totals = summaries.groupBy("sex_code").agg(F.sum("total").alias("sex_total"))
    estimates = sum_totals(summaries.dropna(subset="nm_label"), "sex_code", "nm_label")
    return (
        estimates.join(F.broadcast(sex_totals), "sex_code")
        .filter(F.col("total") >= F.col("sex_total") / counters)
        .withColumnRenamed("total", "estimate")
    )


def _summarize_partition(
    batches: Iterable[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) > 4 * len(SEXES) * counters:
            buffer = _prune_counters(buffer, counters)
    if buffer:
        yield from _prune_counters(buffer, counters)


def _prune_counters(
    batches: list[pa.RecordBatch], counters: int
) -> list[pa.RecordBatch]:
    """Decrement each sex's name totals equally until at most ``counters`` remain positive.

    The subtracted births are added to a null-label row, which keeps each sex's total exact.
    """
    table = pa.Table.from_batches(batches)
    pruned_batches = []
    for sex in pc.unique(table["sex_code"]):
        sex_rows = table.filter(pc.equal(table["sex_code"], sex))
        grouped = sex_rows.drop_null().group_by("nm_label", use_threads=False)
        sums = grouped.aggregate([("total", "sum")])
        totals = sums["total_sum"].to_numpy()
        threshold = (
            np.partition(totals, -counters - 1)[-counters - 1]
            if len(totals) > counters
            else 0
        )
        remaining_totals = totals[totals > threshold] - threshold
        columns = [
            pa.repeat(sex, len(remaining_totals) + 1),
            [*sums["nm_label"].filter(totals > threshold).to_pylist(), None],
            np.append(
                remaining_totals,
                pc.sum(sex_rows["total"]).as_py() - remaining_totals.sum(),
            ),
        ]
        pruned_batches.append(pa.record_batch(columns, schema=table.schema))
    return pruned_batches
