"""Predict a name's majority sex using logistic regression on character n-grams."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from birthroll.functions.spelling import normalize_label
from birthroll.operators.facts import sum_births_by_sex
from birthroll.schemas import SEXES, Star
from birthroll.scratch import checkpoint
from birthroll.session import map_concurrently

# Character n-grams of length 2 to 4, with markers for the start and end of the name.
CHARACTER_NGRAMS = """
    SELECT * EXCEPT (marked), flatten(transform(array(2, 3, 4), n -> transform(
        sequence(1, greatest(length(marked) - n + 1, 1)), start -> substring(marked, start, n)
    ))) AS ngrams
    FROM (SELECT *, concat('^', lower(trim(nm_label)), '$') AS marked FROM __THIS__)
"""
_NUM_HASH_FEATURES = 1 << 15
_L2_PENALTY = 3.0
# Train until the objective's relative change is below this tolerance, with no iteration limit.
_TOLERANCE = 1e-6
_MAX_ITERATIONS = 2**31 - 1
_NAMES_PER_TASK = 10_000


def get_majority_sex(star: Star) -> DataFrame:
    """Return each name's majority sex as ``(nm_label, actual_sex)``, excluding ties."""
    female, male = F.col("female"), F.col("male")
    actual_sex = F.when(female > male, "F").otherwise("M").alias("actual_sex")
    return sum_births_by_sex(star).filter(female != male).select("nm_label", actual_sex)


def train(names: DataFrame, folds: int) -> tuple[PipelineModel, DataFrame]:
    """Return a model trained on all ``names`` and an out-of-fold prediction for each name.

    Names with the same normalized spelling share a fold. If a training set is empty or has only
    one class, its model predicts the smoothed proportion of female names for every input.
    """
    feature_stages = [
        SQLTransformer(statement=CHARACTER_NGRAMS),
        HashingTF(
            inputCol="ngrams", outputCol="features", numFeatures=_NUM_HASH_FEATURES
        ),
    ]
    examples = checkpoint(_build_training_examples(names, folds))
    class_counts = examples.groupBy("fold", "actual_sex").count().collect()
    n_examples = max(sum(count for *_, count in class_counts), 1)
    # Names are small but expensive to featurize, so size partitions by row count, not bytes.
    n_cores = names.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(math.ceil(n_examples / _NAMES_PER_TASK), n_cores)
    repartitioned = examples.repartition(n_partitions, "nm_label")
    encoded = checkpoint(
        PipelineModel(feature_stages).transform(repartitioned).drop("ngrams")
    )
    # Each task sends a full gradient per iteration, regardless of its row count. The fits run
    # concurrently, so use only enough partitions to keep the cores busy.
    training = encoded.coalesce(math.ceil(2 * n_cores / (folds + 1)))

    def fit_excluding_fold(test_fold: int) -> Transformer:
        n_female, n_male = (
            sum(
                count
                for fold, sex, count in class_counts
                if fold != test_fold and sex == sex_code
            )
            for sex_code in SEXES
        )
        if not n_female or not n_male:
            prior = f"{n_female + 1} / {n_female + n_male + 2}"
            return SQLTransformer(
                statement=f"SELECT *, {prior} AS probability FROM __THIS__"
            )
        estimator = LogisticRegression(
            tol=_TOLERANCE,
            maxIter=_MAX_ITERATIONS,
            regParam=_L2_PENALTY / n_examples,
            standardization=False,
        )
        return estimator.fit(training.filter(F.col("fold") != test_fold))

    # The extra fold index matches no rows, so the last model is trained on the full dataset.
    *fold_models, final_model = map_concurrently(
        names.sparkSession, fit_excluding_fold, range(folds + 1)
    )
    held_out = [
        _format_predictions(
            model.transform(encoded.filter(F.col("fold") == fold)), names.columns
        )
        for fold, model in enumerate(fold_models)
    ]
    return PipelineModel([*feature_stages, final_model]), reduce(
        DataFrame.union, held_out
    )


def predict(model: PipelineModel, names: DataFrame) -> DataFrame:
    """Add ``p_female`` and ``predicted_sex`` to any DataFrame with an ``nm_label`` column."""
    return _format_predictions(model.transform(names), names.columns)


def accuracy(predictions: DataFrame) -> DataFrame:
    """Compute prediction accuracy and the majority-class baseline accuracy."""
    female_share = F.avg((F.col("actual_sex") == "F").cast("double"))
    return predictions.agg(
        F.count("*").alias("n_names"),
        F.avg((F.col("predicted_sex") == F.col("actual_sex")).cast("double")).alias(
            "accuracy"
        ),
        F.greatest(female_share, 1 - female_share).alias("baseline_accuracy"),
    )


def _build_training_examples(names: DataFrame, folds: int) -> DataFrame:
    fold = F.pmod(F.hash(normalize_label(F.col("nm_label"))), F.lit(folds))
    return names.withColumns(
        {"fold": fold, "label": (F.col("actual_sex") == "F").cast("double")}
    )


def _format_predictions(scored: DataFrame, columns: list[str]) -> DataFrame:
    p_female = F.col("probability")
    if dict(scored.dtypes)["probability"] == "vector":
        p_female = vector_to_array(p_female)[1]
    predicted_sex = F.when(p_female >= 0.5, "F").otherwise("M").alias("predicted_sex")
    return scored.select(*columns, p_female.alias("p_female"), predicted_sex)
