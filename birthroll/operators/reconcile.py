"""Reconciliation of national counts with summed state counts.

States suppress small counts, so their sum is usually below the national count. The difference is a
residual. The functions take their key as a parameter and work on both labels and codes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from birthroll.functions.measures import residual_diff
from birthroll.operators.facts import filter_positive
from birthroll.operators.grouping import BoundedGroupBy
from birthroll.operators.joins import lookup_join
from birthroll.schemas import NATIONAL_KEY, Feeds


def sum_over_states(
    state_counts: DataFrame, key: Sequence[str] = NATIONAL_KEY
) -> DataFrame:
    """Compute ``state_total`` per national key, including rows with a null state."""
    return (
        BoundedGroupBy(state_counts, key)
        .sums("total")
        .withColumnRenamed("total", "state_total")
    )


def join_national_state(
    feeds: Feeds, key: Sequence[str] = NATIONAL_KEY, sample: DataFrame | None = None
) -> DataFrame:
    """Left-join national rows to their ``state_total``, which is null if no state reports the key.

    If given, ``sample`` is used instead of the national rows to detect hot keys.
    """
    return lookup_join(
        feeds.national, sum_over_states(feeds.state, key), key, sample=sample
    )


def residuals(joined: DataFrame) -> DataFrame:
    """Return the :func:`join_national_state` rows above their state sum, with the excess as ``diff``.

    The comparison is one-sided: a state sum above the national count produces no row. Duplicate
    national rows are each compared with the full state sum.
    """
    diff = residual_diff(F.col("total"), F.col("state_total"))
    return filter_positive(joined.withColumn("diff", diff), "diff")


def sum_residuals_by_key(feeds: Feeds) -> DataFrame:
    """Return the total ``residual`` for each label, sex and year that has one."""
    filtered_feeds = Feeds(
        feeds.national.dropna(subset=list(NATIONAL_KEY)), feeds.state
    )
    residual_rows = residuals(join_national_state(filtered_feeds))
    return residual_rows.groupBy(*NATIONAL_KEY).agg(F.sum("diff").alias("residual"))


def project_null_state(residual_rows: DataFrame) -> DataFrame:
    """Convert residuals to count records with a null state."""
    return residual_rows.withColumns(
        {"st_abbr": F.lit(None).cast("string"), "total": F.col("diff")}
    ).drop("state_total", "diff")


def sums_side_by_side(
    key: Sequence[str],
    measure: str = "total",
    *,
    deal_by: Sequence[str] = (),
    **inputs: DataFrame,
) -> DataFrame:
    """Sum ``measure`` per key into a column named after each input, null where it lacks the key.

    This is equivalent to a full outer join of aggregates, done in one shuffle. ``deal_by`` is
    passed to :class:`BoundedGroupBy`.
    """
    projections = [
        df.select(*key, F.col(measure).alias(name)) for name, df in inputs.items()
    ]
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), projections
    )
    return BoundedGroupBy(unioned, key, deal_by).sums(*inputs)
