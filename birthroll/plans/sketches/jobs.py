"""Jobs that compute approximate aggregations of the state feed in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from birthroll.operators.facts import filter_known_states
from birthroll.plans.sketches import summaries
from birthroll.sources.store import TableStore
from birthroll.sources.tables import scan_tables


def approx_distinct_names(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store a sketch per state and year, and estimate distinct name counts per state and decade.

    All estimates come from the stored sketches and are typically accurate to within 1%. A null
    state or decade marks a subtotal over that dimension.
    """
    sketches = summaries.build_name_sketches(_scan_known_state_counts(spark, data_dir))
    stored_sketches = TableStore.for_output(spark, out_dir).publish(
        "name_sketches", sketches
    )
    return summaries.estimate_distinct_names(stored_sketches)


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of published counts per state and sex.

    ``p50``, ``p90`` and ``p99`` are observed values, each close in rank to the exact quantile.
    """
    return summaries.estimate_count_quantiles(_scan_known_state_counts(spark, data_dir))


def approx_heavy_names(
    spark: SparkSession, data_dir: str, counters: int = 100_000
) -> DataFrame:
    """Find the heavy-hitter names by births for each sex, using bounded memory.

    Each ``estimate`` undercounts by at most ``sex_total / counters``. Every name with at least
    twice that many births is included.
    """
    return summaries.find_heavy_hitters(
        _scan_known_state_counts(spark, data_dir), counters
    )


def _scan_known_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_known_states(*scan_tables(spark, data_dir, "state_counts", "states"))
