"""Estimate the names suppressed for falling below the publication threshold.

The number of rare names with exactly ``k`` births follows a power law, ``k ** -exponent``. The
exponent is fitted by maximum likelihood to the counts just above the threshold, and the
distribution is extrapolated below it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from birthroll.functions.feed import is_valid_sex_code, is_valid_label_length
from birthroll.operators.facts import filter_positive
from birthroll.operators.vectors import map_batches
from birthroll.schemas import NATIONAL_KEY

# The fit uses counts up to this multiple of the threshold.
_FIT_SPAN = 5
# Prior weight, as a pseudo-count of names, that shrinks each year's fit toward the all-years fit.
_PRIOR_NAMES = 25
_EXPONENT_GRID = np.linspace(4, 0, 401)


def unlisted_births(national: DataFrame, threshold: int) -> DataFrame:
    """Return published totals and estimated suppressed totals below ``threshold`` per year and sex.

    Rows are deduplicated by key, keeping the maximum total. Published counts below the threshold
    are subtracted from the estimate to avoid double counting.
    """
    valid_rows = filter_positive(national).filter(
        is_valid_label_length(F.col("nm_label"))
        & is_valid_sex_code()
        & F.col("yob").isNotNull()
    )
    deduplicated = valid_rows.groupBy(*NATIONAL_KEY).agg(F.max("total").alias("total"))
    total = F.col("total")
    in_fit_range = total.between(threshold, _FIT_SPAN * threshold)
    below_threshold = total < threshold
    yearly_stats = deduplicated.groupBy("yob", "sex_code").agg(
        F.count("*").alias("listed_names"),
        F.sum(total).alias("listed_births"),
        F.count_if(below_threshold).alias("small_names"),
        F.sum(F.when(below_threshold, total).otherwise(0)).alias("small_births"),
        F.count_if(in_fit_range).alias("n_fitted"),
        F.sum(F.when(in_fit_range, F.log(total)).otherwise(0)).alias("log_sum"),
    )
    sex_window = Window.partitionBy("sex_code")
    pooled_mean = F.sum("log_sum").over(sex_window) / F.greatest(
        F.sum("n_fitted").over(sex_window), F.lit(1)
    )
    mean_log = (F.col("log_sum") + _PRIOR_NAMES * pooled_mean) / (
        F.col("n_fitted") + _PRIOR_NAMES
    )
    estimates = map_batches(
        yearly_stats.withColumn("mean_log", mean_log),
        lambda batch: _extrapolate(batch, threshold),
        "yob smallint, sex_code string, listed_names bigint, listed_births bigint, "
        "exponent double, unlisted_names double, unlisted_births double",
    )
    unlisted = F.col("unlisted_births")
    return estimates.withColumn(
        "unlisted_share", unlisted / (unlisted + F.col("listed_births"))
    )


def _extrapolate(batch: pa.RecordBatch, threshold: int) -> dict:
    suppressed_counts = np.arange(1.0, threshold)
    fit_counts = np.arange(threshold, _FIT_SPAN * threshold + 1.0)
    # At the maximum likelihood exponent, the expected log count equals the observed mean log count.
    power_laws = fit_counts ** -_EXPONENT_GRID[:, None]
    expected_logs = power_laws @ np.log(fit_counts) / power_laws.sum(axis=1)
    exponent = np.interp(batch["mean_log"].to_numpy(), expected_logs, _EXPONENT_GRID)
    scale = batch["n_fitted"].to_numpy() / (fit_counts ** -exponent[:, None]).sum(
        axis=1
    )
    frequencies = scale[:, None] * suppressed_counts ** -exponent[:, None]
    return {
        **{
            name: batch[name]
            for name in ("yob", "sex_code", "listed_names", "listed_births")
        },
        "exponent": exponent,
        "unlisted_names": np.maximum(
            frequencies.sum(axis=1) - batch["small_names"].to_numpy(), 0
        ),
        "unlisted_births": np.maximum(
            frequencies @ suppressed_counts - batch["small_births"].to_numpy(), 0
        ),
    }
