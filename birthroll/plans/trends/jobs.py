"""Jobs that compute trends over time for all names in a data directory's star schema.

Unless stated otherwise, only facts with a positive total are included. State-level results exclude
residuals and unknown states; national results include them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from birthroll.plans.trends import rankings, series
from birthroll.sources.tables import scan_star


def all_name_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly births for every name, with its share and rank in that year.

    Like ``name_trend``, it starts in 1880 and sums totals of any sign. Ties share a rank.
    """
    return rankings.rank_yearly_names(scan_star(spark, data_dir))


def top_names_per_state(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """List the top ``n`` names for each state and sex, per year and across all years.

    All-time rows have a null ``yob``. Ties are broken by label.
    """
    return rankings.get_top_names_by_state(scan_star(spark, data_dir), n)


def rank_movers(
    spark: SparkSession, data_dir: str, n: int = 10, leading_rank: int = 1000
) -> DataFrame:
    """List the largest year-over-year rank gains and losses among top-ranked names.

    A name qualifies if it is ranked in both the current and previous year, and at ``leading_rank``
    or better in at least one of them. ``gain`` is the previous rank minus the current rank.
    """
    return rankings.find_rank_movers(scan_star(spark, data_dir), n, leading_rank)


def top_ten_streaks(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Find streaks of consecutive years in which a name is in a state's top ``n``.

    The result has one row per streak. Ties share a rank.
    """
    return rankings.find_top_rank_streaks(scan_star(spark, data_dir), n)


def name_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute name diversity and concentration metrics per state, sex and year.

    ``entropy`` is in bits. ``names_for_half`` is the fewest names needed to cover half the births.
    """
    return rankings.compute_diversity(scan_star(spark, data_dir))


def name_lifecycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every name: first and last year, peak, quartile birth years and longest gap.

    The quartile years are those in which cumulative births reach 25%, 50% and 75% of the total.
    """
    return series.compute_lifecycles(scan_star(spark, data_dir))


def smoothed_name_trends(
    spark: SparkSession, data_dir: str, radius: int = 2
) -> DataFrame:
    """Return gap-filled time series with a centered moving average, ready for charting.

    Each series runs from a name's first year to its last. The window extends ``radius`` years in
    each direction and is truncated at the ends of the series.
    """
    return series.smooth_trends(scan_star(spark, data_dir), radius)


def name_debuts_and_comebacks(
    spark: SparkSession, data_dir: str, absent_years: int = 10
) -> DataFrame:
    """Find the years in which names first appear, or return after a long absence."""
    return series.find_debuts_and_comebacks(scan_star(spark, data_dir), absent_years)


def name_spikes(
    spark: SparkSession,
    data_dir: str,
    span: int = 5,
    factor: int = 3,
    min_total: int = 20,
) -> DataFrame:
    """Detect years in which a name's births spike above its trailing average.

    A spike has at least ``min_total`` births and ``factor`` times the mean of the previous ``span``
    years. ``mean_after`` shows whether it was sustained. Years without births count as zero.
    """
    return series.detect_spikes(scan_star(spark, data_dir), span, factor, min_total)


def name_sex_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each name's female share per decade and flag changes in its majority sex.

    A tied decade has no majority and is skipped when detecting changes.
    """
    return series.compute_sex_balance(scan_star(spark, data_dir))
