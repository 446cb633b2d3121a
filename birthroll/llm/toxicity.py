"""Toxicity scoring with a subword model trained on a bounded sample and applied to every text."""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from birthroll.llm.batches import map_texts
from birthroll.llm.corpus import CachedBroadcast, Workspace, select_id_and_text
from birthroll.llm.subword_model import SLICE_BYTES, SubwordModel, fit_subword_model

THRESHOLD = 0.7


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    rows_per_label: int = 6_000,
    bytes_per_label: int = 24 << 20,
    seed: int = 0,
) -> SubwordModel:
    """Train a model to predict ``labels(doc_id, toxic)`` using only the texts in ``docs``.

    The training set is a random sample of untruncated texts, capped at ``rows_per_label`` rows and
    ``bytes_per_label`` bytes for each of the labels 0 and 1. The same ``seed`` gives the same model.

    Other labels, null ids and null texts are ignored. Texts are deduplicated within each label.
    """
    non_null_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int")
    ).dropna()
    negatives, positives = (
        non_null_labels.filter(F.col("toxic") == label)
        .distinct()
        .orderBy(F.xxhash64("doc_id", F.lit(seed)))
        .limit(rows_per_label)
        for label in (0, 1)
    )
    sample_key = F.xxhash64("text", F.lit(seed)).alias("lot")
    with Workspace(docs.sparkSession) as workspace:
        candidates = (
            select_id_and_text(docs)
            .dropna()
            .join(F.broadcast(negatives.union(positives)), "doc_id")
        )
        candidates = workspace.table(
            candidates.select("toxic", sample_key, "text").distinct()
        )
        sample = pa.concat_tables(
            _take_bounded_sample(
                candidates.filter(F.col("toxic") == label),
                rows_per_label,
                bytes_per_label,
            )
            for label in (0, 1)
        )
    return fit_subword_model(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy(), seed=seed
    )


def score_toxicity(
    docs: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full text, and ``predicted`` (1 if ``score >= threshold``).

    Every row is kept and scored independently of its id, without a shuffle. Null texts and texts
    with no words score 0. Existing columns with these names are overwritten.
    """
    scored_df = docs.withColumn("score", _score(docs.sparkSession, model))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` predicts as toxic, keeping all columns."""
    return docs.filter(_score(docs.sparkSession, model) < threshold)


def _take_bounded_sample(
    candidates: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect texts in ascending sample key (``lot``) order, up to the row and byte limits."""
    sized_df = candidates.withColumn("size", F.octet_length("text")).filter(
        F.col("size") <= max_bytes
    )
    first_rows = sized_df.select("lot", "size").orderBy("lot").take(max_rows)
    cumulative_bytes = accumulate(row.size for row in first_rows)
    sample_keys = [
        row.lot
        for row, total in zip(first_rows, cumulative_bytes)
        if total <= max_bytes
    ]
    return (
        sized_df.filter(F.col("lot") <= max(sample_keys, default=None))
        .toArrow()
        .sort_by("lot")
    )


def _score(spark: SparkSession, model: SubwordModel) -> Column:
    broadcast_model = CachedBroadcast(spark, model)

    @F.arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        return map_texts(texts, broadcast_model.value.probabilities, SLICE_BYTES)

    return predict_toxicity(F.col("text").cast("string"))
