"""Model training jobs for a data directory's star schema. Models and metrics go to ``out_dir``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from birthroll.plans.models import (
    generations,
    sex_from_spelling,
    similar_trends,
    state_tastes,
)
from birthroll.plans.models.forecast import Forecaster, forecast_errors
from birthroll.plans.models.unlisted import unlisted_births
from birthroll.schemas import SMALLEST_PUBLISHED_COUNT
from birthroll.session import run_concurrently
from birthroll.sources.store import TableStore
from birthroll.sources.tables import scan_star, scan_table


def similar_trend_names(
    spark: SparkSession,
    data_dir: str,
    n: int = 5,
    min_years: int = 10,
    recall: float = 0.98,
) -> DataFrame:
    """For each name, find the names of the same sex with the most similar popularity trends.

    Only names with births in at least ``min_years`` years are included. Each ``similarity`` is an
    exact cosine similarity, but the neighbour search is approximate and targets ``recall``.
    """
    series = similar_trends.build_trend_series(scan_star(spark, data_dir), min_years)
    return similar_trends.find_nearest_series(
        series, similar_trends.SearchConfig(n, recall)
    )


def predict_sex_from_spelling(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, folds: int = 4
) -> DataFrame:
    """Train a spelling-based classifier of majority sex and return out-of-fold predictions.

    Writes the ``predictions`` and ``accuracy`` tables and saves a Spark ML pipeline trained on all
    names. The store's ``sex_model`` property holds the pipeline's directory.
    """
    names = sex_from_spelling.get_majority_sex(scan_star(spark, data_dir))
    model, held_out = sex_from_spelling.train(names, folds)
    store = TableStore.for_output(spark, out_dir)
    model_dir = f"sex_model/{uuid.uuid4().hex}"
    predictions, _ = run_concurrently(
        spark,
        lambda: store.stage("predictions", held_out),
        lambda: model.save(f"{store.root}/{model_dir}"),
    )
    accuracy = sex_from_spelling.accuracy(store.scan(predictions))
    store.commit(
        {"predictions": predictions, "accuracy": accuracy},
        properties={"sex_model": model_dir},
    )
    return store.read("predictions")


def forecast_name_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast births for every current name and return the backtest on the latest stored year.

    Writes the ``backtest``, its ``forecast_errors`` and the ``outlook`` for the following year.
    """
    forecaster = Forecaster(scan_star(spark, data_dir))
    store = TableStore.for_output(spark, out_dir)
    backtest, outlook = run_concurrently(
        spark,
        lambda: store.stage("backtest", forecaster.backtest()),
        lambda: store.stage("outlook", forecaster.outlook()),
    )
    errors = forecast_errors(store.scan(backtest))
    store.commit({"backtest": backtest, "forecast_errors": errors, "outlook": outlook})
    return store.read("backtest")


def cluster_name_trends(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_clusters: int = 8
) -> DataFrame:
    """Cluster names into generations by their distribution of births over time.

    Writes each cluster's size and mean profile to ``generations``.
    """
    assignments = generations.assign_generations(scan_star(spark, data_dir), n_clusters)
    store = TableStore.for_output(spark, out_dir)
    summaries = store.publish(
        "generations", generations.describe_generations(assignments)
    )
    return generations.compute_centroid_distances(assignments, summaries)


def estimate_state_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, folds: int = 5
) -> DataFrame:
    """Model each state's name preferences and return out-of-fold estimates of all known counts.

    Writes the ``estimates``, their ``estimate_errors`` and a ``taste_model`` trained on all rows.
    """
    model, held_out = state_tastes.train(scan_star(spark, data_dir), folds)
    store = TableStore.for_output(spark, out_dir)
    estimates = store.stage("estimates", held_out)
    store.commit(
        {
            "estimates": estimates,
            "estimate_errors": state_tastes.estimate_errors(store.scan(estimates)),
            "taste_model": model,
        }
    )
    return store.read("estimates")


def estimate_unlisted_births(
    spark: SparkSession, data_dir: str, threshold: int = SMALLEST_PUBLISHED_COUNT
) -> DataFrame:
    """Estimate the names and births suppressed from the national feed because of low counts.

    Per year and sex, the frequency distribution of counts is extrapolated below ``threshold``.
    """
    return unlisted_births(scan_table(spark, data_dir, "national_counts"), threshold)
