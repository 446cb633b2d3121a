"""Forecast each name's births one year ahead.

One linear model, pooled over all names and years, predicts the change in ``ln(1 + births)`` from a
name's last ten years. It captures mean reversion and rare names dropping out of the published data.
"""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from birthroll.functions.measures import mean_squared_log_error
from birthroll.operators.facts import sum_births_by_year
from birthroll.schemas import SMALLEST_PUBLISHED_COUNT, Star
from birthroll.scratch import checkpoint

_LAG_YEARS = 4
_LONG_WINDOW_YEARS = 10
_NEAR_THRESHOLD_LOG_COUNT = math.log(3 * SMALLEST_PUBLISHED_COUNT)
_MAX_LOG_COUNT = math.log(2**63)
_RIDGE_PENALTY = 1e-3


class Forecaster:
    """Forecasts births per name and sex from the history in a star schema."""

    def __init__(self, star: Star) -> None:
        self.history = checkpoint(_build_history_features(sum_births_by_year(star)))
        (latest,) = self.history.agg(F.max("year")).first()
        self.latest_year = F.lit(latest).cast("int")

    def backtest(self) -> DataFrame:
        """Forecast the latest year from earlier years only, and include the actual totals."""
        return self._forecast_from(self.latest_year - 1).select(
            "nm_label",
            "sex_code",
            self.latest_year.cast("smallint").alias("yob"),
            F.col("total").alias("previous_total"),
            F.col("next_total").alias("actual_total"),
            "forecast",
        )

    def outlook(self) -> DataFrame:
        """Forecast the year following the latest year in the data."""
        return self._forecast_from(self.latest_year).select(
            "nm_label",
            "sex_code",
            (self.latest_year + 1).alias("yob"),
            F.col("total").alias("previous_total"),
            "forecast",
        )

    def _forecast_from(self, cutoff_year: Column) -> DataFrame:
        training_df = self.history.filter(F.col("year") < cutoff_year)
        scoring_df = self.history.filter(F.col("year") == cutoff_year)
        if training_df.isEmpty():
            return scoring_df.withColumn("forecast", F.col("total").cast("double"))
        model = LinearRegression(
            labelCol="change", regParam=_RIDGE_PENALTY, solver="normal"
        ).fit(training_df)
        log_forecast = F.log1p("total") + F.col("prediction")
        clipped = F.least(F.greatest(log_forecast, F.lit(0.0)), F.lit(_MAX_LOG_COUNT))
        return model.transform(scoring_df).withColumn("forecast", F.expm1(clipped))


def forecast_errors(backtest: DataFrame) -> DataFrame:
    """Compute the mean squared log error of the model and of a naive previous-year baseline."""
    return backtest.agg(
        F.count("*").alias("n_names"),
        mean_squared_log_error("forecast", "actual_total").alias("error"),
        mean_squared_log_error("previous_total", "actual_total").alias(
            "baseline_error"
        ),
    )


def _build_history_features(yearly_totals: DataFrame) -> DataFrame:
    """Build trailing ``features`` and the next-year ``change`` per name, sex and year with births."""
    series_window = Window.partitionBy("nm_code", "sex_code").orderBy("year")
    long_window = series_window.rangeBetween(1 - _LONG_WINDOW_YEARS, 0)

    def value_at_offset(column: str, years: int) -> Column:
        return F.coalesce(
            F.first(column).over(series_window.rangeBetween(years, years)), F.lit(0)
        )

    log_totals = yearly_totals.withColumns(
        {"year": F.col("yob").cast("int"), "level": F.log1p("total")}
    )
    lags = {
        f"lag_{years}": value_at_offset("level", -years)
        for years in range(1, _LAG_YEARS + 1)
    }
    windowed = log_totals.withColumns(
        {
            **lags,
            "mean_level": F.sum("level").over(long_window) / _LONG_WINDOW_YEARS,
            "presence": F.count("level").over(long_window) / _LONG_WINDOW_YEARS,
            "next_total": value_at_offset("total", 1),
        }
    )
    features = F.array(
        "level",
        F.least("level", F.lit(_NEAR_THRESHOLD_LOG_COUNT)),
        *lags,
        *[F.signum(lag) for lag in lags],
        "mean_level",
        "presence",
    )
    return windowed.select(
        "nm_label",
        "sex_code",
        "year",
        "total",
        "next_total",
        array_to_vector(features).alias("features"),
        (F.log1p("next_total") - F.col("level")).alias("change"),
    )
