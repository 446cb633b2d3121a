"""Estimate a name's count in one state from its counts in other states.

Each state has a ridge regression on ``ln(1 + births)``. The features are the name's coverage and
volume in other states, and each other state's deviation from the name's mean. The deviation weights
capture the state's naming preferences: which other states it tends to correlate with.

The normal equations need only sums of products, so a single pass fits all states and folds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from birthroll.functions.measures import mean_squared_log_error
from birthroll.operators.facts import get_births
from birthroll.operators.state_index import StateIndex, state_profiles
from birthroll.operators.vectors import dense_matrix, map_batches, sum_arrays
from birthroll.schemas import MAX_STATES, Star
from birthroll.scratch import checkpoint
from birthroll.session import collect_summary, local_table

_NUM_SUMMARY_FEATURES = 6
_SUMMARY_RIDGE_PENALTY = 0.5
_PREFERENCE_RIDGE_PENALTY = 1.0
_MAX_LOG_COUNT = np.log(2.0**63)
_ESTIMATE_SCHEMA = "nm_label string, sex_code string, st_abbr string, actual_total bigint, estimate double"


def train(star: Star, folds: int) -> tuple[DataFrame, DataFrame]:
    """Return a ``(st_abbr, weights)`` model trained on all names, and out-of-fold count estimates.

    To avoid target leakage, each estimate comes from a model trained on the other folds and uses
    only the name's counts in other states.
    """
    index = StateIndex(star.states)
    n_states = len(index)
    n_features = _NUM_SUMMARY_FEATURES + len(index)
    profiles = state_profiles(get_births(star), star.names, index, "sex_code")
    names = checkpoint(
        profiles.withColumn("fold", F.pmod(F.hash("nm_label"), F.lit(folds)))
    )
    shape = (folds, n_states, n_features, n_features + 1)

    def sum_products(batch: pa.RecordBatch) -> np.ndarray:
        log_counts = np.log1p(dense_matrix(batch["by_state"], n_states))
        fold_ids = batch["fold"].to_numpy()
        sums = np.zeros(shape)
        for state in range(n_states):
            observed = log_counts[:, state] > 0
            examples = np.column_stack(
                [
                    _build_features(log_counts[observed], state),
                    log_counts[observed, state],
                ]
            )
            for fold in range(folds):
                fold_examples = examples[fold_ids[observed] == fold]
                sums[fold, state] = np.triu(fold_examples[:, :-1].T @ fold_examples)
        return sums

    products = sum_arrays(names.select("fold", "by_state"), sum_products, shape)
    fold_weights = [
        _solve_ridge_weights(np.delete(products, fold, axis=0).sum(axis=0))
        for fold in range(folds)
    ]
    model = local_table(
        names.sparkSession,
        zip(index.codes, _solve_ridge_weights(products.sum(axis=0)).tolist()),
        "st_abbr string, weights array<double>",
    )
    return model, _estimate_counts(
        names, np.stack(fold_weights), index, where_given=True
    )


def estimate_missing(star: Star, model: DataFrame) -> DataFrame:
    """Impute each state's missing counts for names that other states report."""
    index = StateIndex(model)
    model_rows = sorted(collect_summary(model, MAX_STATES, "states"))
    weights = np.array([[row.weights for row in model_rows]])
    names = state_profiles(get_births(star), star.names, index, "sex_code").withColumn(
        "fold", F.lit(0)
    )
    return _estimate_counts(names, weights, index, where_given=False).drop(
        "actual_total"
    )


def estimate_errors(estimates: DataFrame) -> DataFrame:
    """Compute the mean squared log error of the model and of a per-state mean baseline."""
    state_errors = estimates.groupBy("st_abbr").agg(
        F.count("*").alias("n_rows"),
        mean_squared_log_error("estimate", "actual_total").alias("error"),
        F.var_pop(F.log1p("actual_total")).alias("baseline_error"),
    )
    weighted_errors = [
        (F.sum(F.col(metric) * F.col("n_rows")) / F.sum("n_rows")).alias(metric)
        for metric in ("error", "baseline_error")
    ]
    return state_errors.agg(F.sum("n_rows").alias("n_rows"), *weighted_errors)


def _build_features(log_counts: np.ndarray, state: int) -> np.ndarray:
    """Build the feature matrix for ``state``, excluding that state's own log counts."""
    other_states = log_counts.copy()
    other_states[:, state] = 0
    observed = other_states > 0
    n_observed = observed.sum(axis=1, keepdims=True)
    mean = other_states.sum(axis=1, keepdims=True) / np.maximum(n_observed, 1)
    return np.hstack(
        [
            np.ones_like(mean),
            n_observed == 0,
            n_observed / log_counts.shape[1],
            np.log1p(n_observed),
            mean,
            other_states.max(axis=1, keepdims=True),
            observed * (other_states - mean) / np.sqrt(np.maximum(n_observed, 1)),
        ]
    )


def _solve_ridge_weights(products: np.ndarray) -> np.ndarray:
    """Solve for each state's ridge weights, given the upper triangle of its sums of products."""
    gram_upper = products[..., :-1]
    target_products = products[..., -1:]
    gram = gram_upper + np.triu(gram_upper, k=1).swapaxes(-1, -2)
    penalty = np.diag(
        [_SUMMARY_RIDGE_PENALTY] * _NUM_SUMMARY_FEATURES
        + [_PREFERENCE_RIDGE_PENALTY] * len(products)
    )
    return np.linalg.solve(gram + penalty, target_products)[..., 0]


def _estimate_counts(
    names: DataFrame, weights: np.ndarray, index: StateIndex, where_given: bool
) -> DataFrame:
    def estimate_batch(batch: pa.RecordBatch) -> dict:
        totals = dense_matrix(batch["by_state"], len(index), absent=0)
        log_counts = np.log1p(totals)
        fold_ids = batch["fold"].to_numpy()
        target_mask = (totals > 0) == where_given
        log_estimates = np.zeros(totals.shape)
        for state, rows in enumerate(target_mask.T):
            features = _build_features(log_counts[rows], state)
            log_estimates[rows, state] = (
                features * weights[fold_ids[rows], state]
            ).sum(axis=1)
        rows, states = np.nonzero(target_mask)
        return {
            "nm_label": batch["nm_label"].take(rows),
            "sex_code": batch["sex_code"].take(rows),
            "st_abbr": pa.array(index.codes).take(states),
            "actual_total": totals[rows, states],
            "estimate": np.expm1(log_estimates[rows, states].clip(0, _MAX_LOG_COUNT)),
        }

    return map_batches(names, estimate_batch, _ESTIMATE_SCHEMA)
