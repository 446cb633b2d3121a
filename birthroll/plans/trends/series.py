"""Time series analysis of yearly births per name.

Each window partition holds one name's yearly totals, so its size is bounded by the number of years.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from birthroll.operators.facts import (
    sum_births_by_sex,
    filter_year_range,
    sum_births_by_year,
)
from birthroll.schemas import FIRST_NATIONAL_YEAR, Star


def compute_lifecycles(star: Star) -> DataFrame:
    """Compute the first and last year, peak, quartile years and longest gap per name and sex."""
    cumulative_window = _series_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = _series_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    yearly_stats = sum_births_by_year(star).withColumns(
        {
            "so_far": F.sum("total").over(cumulative_window),
            "overall": F.sum("total").over(full_window),
            "peak": F.max("total").over(full_window),
            "gap": _widened_year() - F.lag("yob").over(_series_window()) - 1,
        }
    )

    def first_year_where(condition: Column) -> Column:
        return F.min(F.when(condition, F.col("yob")))

    quartile_years = [
        first_year_where(4 * F.col("so_far") >= quartile * F.col("overall")).alias(
            column
        )
        for quartile, column in enumerate(["q1_yob", "median_yob", "q3_yob"], start=1)
    ]
    profiles = yearly_stats.groupBy("nm_code", "nm_label", "sex_code").agg(
        F.sum("total").alias("total"),
        F.min("yob").alias("first_yob"),
        F.max("yob").alias("last_yob"),
        F.count("*").cast("int").alias("n_years"),
        first_year_where(F.col("total") == F.col("peak")).alias("peak_yob"),
        F.max("total").alias("peak_total"),
        *quartile_years,
        F.coalesce(F.max("gap"), F.lit(0)).alias("longest_gap"),
    )
    return profiles.drop("nm_code")


def smooth_trends(star: Star, radius: int) -> DataFrame:
    """Zero-fill missing years, then add a moving average (+/- ``radius`` years) and growth."""
    span_end = F.coalesce(
        F.lead(_widened_year()).over(_series_window()) - 1, _widened_year()
    )
    spans = sum_births_by_year(star).withColumn(
        "span", F.sequence(_widened_year(), span_end)
    )
    filled = spans.withColumn("year", F.explode("span")).withColumns(
        {
            "total": F.when(F.col("year") == F.col("yob"), F.col("total")).otherwise(0),
            "yob": F.col("year").cast("smallint"),
        }
    )
    return filled.select(
        "nm_label",
        "sex_code",
        "yob",
        "total",
        F.avg("total")
        .over(_series_window().rowsBetween(-radius, radius))
        .alias("smoothed"),
        (F.col("total") - F.lag("total").over(_series_window())).alias("growth"),
    )


def find_debuts_and_comebacks(star: Star, absent_years: int) -> DataFrame:
    """Find each name's first year and any reappearance after a gap of at least ``absent_years``."""
    previous_year = F.col("previous_yob")
    event_type = F.when(previous_year.isNull(), "debut").when(
        _widened_year() - previous_year > absent_years, "comeback"
    )
    return (
        sum_births_by_year(star)
        .withColumn("previous_yob", F.lag("yob").over(_series_window()))
        .select(
            "nm_label",
            "sex_code",
            "yob",
            event_type.alias("kind"),
            "previous_yob",
            "total",
        )
        .dropna(subset="kind")
    )


def detect_spikes(star: Star, span: int, factor: int, min_total: int) -> DataFrame:
    """Find years in which a name reaches ``factor`` times its trailing ``span``-year average."""

    def rolling_sum(start: int, end: int) -> Column:
        return F.coalesce(
            F.sum("total").over(_series_window().rangeBetween(start, end)), F.lit(0)
        )

    yearly_stats = sum_births_by_year(star).withColumns(
        {"before": rolling_sum(-span, -1), "after": rolling_sum(1, span)}
    )
    total = F.col("total")
    spikes = yearly_stats.filter(
        (total >= min_total) & (span * total >= factor * F.col("before"))
    )
    return filter_year_range(spikes, FIRST_NATIONAL_YEAR + span).select(
        "nm_label",
        "sex_code",
        "yob",
        "total",
        (F.col("before") / span).alias("mean_before"),
        (F.col("after") / span).alias("mean_after"),
    )


def compute_sex_balance(star: Star) -> DataFrame:
    """Compute each name's female share per decade and flag changes in its majority sex."""
    female, male = F.col("female"), F.col("male")
    decade_stats = sum_births_by_sex(star, "decade").withColumns(
        {
            "female_share": female / (female + male),
            "majority": F.when(female > male, "F").when(male > female, "M"),
        }
    )
    decade_window = Window.partitionBy("nm_code").orderBy("decade")
    preceding_window = decade_window.rowsBetween(Window.unboundedPreceding, -1)
    majority_changed = F.col("majority") != F.last("majority", ignorenulls=True).over(
        preceding_window
    )
    flipped = F.coalesce(majority_changed, F.lit(False)).alias("flipped")
    return decade_stats.select(
        "nm_label", "decade", "female", "male", "female_share", "majority", flipped
    )


def _widened_year() -> Column:
    """Cast the year to int so that year arithmetic cannot overflow."""
    return F.col("yob").cast("int")


def _series_window() -> WindowSpec:
    return Window.partitionBy("nm_code", "sex_code").orderBy(_widened_year())
