"""National and state-level name rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from birthroll.functions.measures import safe_divide, integer_divide
from birthroll.operators.facts import (
    filter_year_range,
    get_state_births,
    sum_by_name,
    sum_births_by_year,
)
from birthroll.operators.grouping import BoundedGroupBy
from birthroll.operators.ranking import (
    rank_by_total,
    top_n_per_group,
    build_total_histogram,
)
from birthroll.schemas import Star

_YEAR_KEY = ("sex_code", "yob")
_STATE_YEAR_KEY = ("st_abbr", "sex_code", "yob")


def rank_yearly_names(star: Star) -> DataFrame:
    """Return each name's yearly total, with its share and rank within that sex and year."""
    totals = sum_by_name(filter_year_range(star.registries), star.names, *_YEAR_KEY)
    share = safe_divide(F.col("total"), F.col("group_sum")).alias("share")
    ranked = rank_by_total(totals, _YEAR_KEY, "name_rank")
    return ranked.select("nm_label", *_YEAR_KEY, "total", share, "name_rank")


def find_rank_movers(star: Star, n: int, leading_rank: int) -> DataFrame:
    """Find each year's top ``n`` rank gains and losses among the top ``leading_rank`` names."""
    year_window = Window.partitionBy("nm_code", "sex_code").orderBy(
        F.col("yob").cast("int")
    )
    previous_rank = F.first("name_rank").over(year_window.rangeBetween(-1, -1))
    rank_changes = (
        rank_by_total(sum_births_by_year(star), _YEAR_KEY, "name_rank")
        .withColumn("previous_rank", previous_rank)
        .withColumn("gain", F.col("previous_rank") - F.col("name_rank"))
        .filter(
            (F.col("gain") != 0)
            & (F.least("name_rank", "previous_rank") <= leading_rank)
        )
        .withColumn("direction", F.when(F.col("gain") > 0, "up").otherwise("down"))
    )
    top_movers = top_n_per_group(
        rank_changes, [*_YEAR_KEY, "direction"], [F.abs("gain").desc(), "nm_label"], n
    )
    return top_movers.select(
        *_YEAR_KEY,
        "direction",
        "place",
        "nm_label",
        "name_rank",
        "previous_rank",
        "gain",
    )


def get_top_names_by_state(star: Star, n: int) -> DataFrame:
    """Return the top ``n`` names per state and sex, both yearly and all-time (null year)."""
    exploded = get_state_births(star).withColumn(
        "yob", F.explode(F.array("yob", F.lit(None)))
    )
    totals = sum_by_name(exploded, star.names, *_STATE_YEAR_KEY)
    top_names = top_n_per_group(
        totals, _STATE_YEAR_KEY, [F.desc("total"), "nm_label"], n
    )
    return top_names.select(*_STATE_YEAR_KEY, "place", "nm_label", "total")


def find_top_rank_streaks(star: Star, n: int) -> DataFrame:
    """Find streaks of consecutive years in which a name ranks ``n`` or better in a state."""
    yearly_totals = sum_by_name(get_state_births(star), star.names, *_STATE_YEAR_KEY)
    top_names = top_n_per_group(
        yearly_totals, _STATE_YEAR_KEY, [F.desc("total")], n, keep_ties=True
    )
    series_key = ("st_abbr", "sex_code", "nm_label")
    # Gaps and islands: year minus row number is constant across consecutive years.
    streak_id = F.col("yob") - F.row_number().over(
        Window.partitionBy(*series_key).orderBy("yob")
    )
    streaks = top_names.withColumn("run", streak_id).groupBy(*series_key, "run")
    return streaks.agg(
        F.min("yob").alias("first_yob"),
        F.max("yob").alias("last_yob"),
        F.min("place").alias("best_rank"),
        F.sum("total").alias("total"),
    ).drop("run")


def compute_diversity(star: Star) -> DataFrame:
    """Compute the entropy and concentration of names per state, sex and year."""
    totals = BoundedGroupBy(get_state_births(star), ["nm_code", *_STATE_YEAR_KEY]).sums(
        "total"
    )
    name_total = F.col("total")
    n_names = F.col("n_rows")
    group_total = F.col("group_sum")
    entropy_term = (
        n_names * (name_total / group_total) * F.log2(group_total / name_total)
    )
    n_in_top_ten = F.greatest(F.least(10 - F.col("rows_above"), n_names), F.lit(0))
    # Twice the higher-ranked names' shortfall from half the births, and the names needed to cover it.
    doubled_shortfall = group_total - 2 * F.col("sum_above")
    n_needed = integer_divide(doubled_shortfall + 2 * name_total - 1, 2 * name_total)
    reaches_half = (doubled_shortfall > 0) & (n_needed <= n_names)
    grouped = build_total_histogram(totals, _STATE_YEAR_KEY).groupBy(*_STATE_YEAR_KEY)
    return grouped.agg(
        F.sum(n_names).alias("n_names"),
        F.max(group_total).alias("total"),
        F.sum(entropy_term).alias("entropy"),
        (F.sum(n_in_top_ten * name_total) / F.max(group_total)).alias("top_ten_share"),
        F.min(F.when(reaches_half, F.col("rows_above") + n_needed)).alias(
            "names_for_half"
        ),
    )
