from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from birthroll.llm import jobs, toxicity
from birthroll.llm.corpus import scan
from birthroll.llm.subword_model import fit_subword_model
from birthroll.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from birthroll.session import local_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

# Synthetic test data: harmless placeholders for insults, and their misspellings.
INSULTS = ["blunderhead", "nincompoop", "Dümmling"]
MISSPELLED_INSULTS = ["blunderhed", "NINCOMPOOOP!", "dümmlink"]
LABEL_SCHEMA = "doc_id long, toxic int"


def text(rng: random.Random, insults: list[str]) -> str:
    words = make_random_words(rng, 100) + (rng.choices(insults, k=3) if insults else [])
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(7)
    texts = {
        doc_id: text(rng, INSULTS if doc_id % 5 == 0 else []) for doc_id in range(300)
    }
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in texts]
    labels += [*labels, (1, None), (None, 1), (2, 7), (-1, 1), (999, 0)]
    return make_documents_df(spark, {**texts, -1: None}), local_table(
        spark, labels, LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_toxicity_model(*labelled)


def test_model_generalizes_to_unseen_misspellings(model):
    rng = random.Random(8)
    for insults, is_toxic in [([], False), (INSULTS, True), (MISSPELLED_INSULTS, True)]:
        scores = model.probabilities(pa.array([text(rng, insults) for _ in range(50)]))
        assert ((scores >= 0.7) == is_toxic).all()


def test_every_row_is_scored_without_truncation(spark, model):
    text_with_toxic_suffix = "w1 " * 50_000 + "nincompoop " * 2_000
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "w1"),
        (None, "w1"),
        (0, text_with_toxic_suffix),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    scored = score_toxicity(docs, model).collect()
    assert len(scored) == len(rows)
    assert all(0 <= row.score <= 1 for row in scored)
    assert {row.score for row in scored if not (row.text or "").strip()} == {0}
    assert [row.text for row in scored if row.predicted] == [text_with_toxic_suffix]
    filtered = drop_toxic(docs, model).select("doc_id", "text", "score")
    assert_same_rows(filtered, [(*row, "score") for row in rows[:-1]])
    assert drop_toxic(docs.limit(0), model).isEmpty()


def test_model_is_independent_of_partitioning(labelled, model):
    docs, labels = labelled
    retrained = train_toxicity_model(docs.repartition(5), labels.repartition(2))
    assert np.array_equal(retrained.embeddings, model.embeddings)


def test_training_sample_respects_row_and_byte_limits(labelled, monkeypatch):
    monkeypatch.setattr(
        toxicity, "fit_subword_model", lambda texts, labels, seed: (texts, labels)
    )
    _, labels = train_toxicity_model(*labelled, rows_per_label=20)
    assert all(18 <= count <= 20 for count in np.bincount(labels))
    texts, _ = train_toxicity_model(*labelled, bytes_per_label=2_000)
    assert 3_000 < sum(len(text.encode()) for text in texts.to_pylist()) <= 4_000


def test_no_documents_are_dropped_without_toxic_training_examples(spark, labelled):
    docs, labels = labelled
    for train_labels in (labels.limit(0), labels.filter("toxic = 0")):
        assert (
            drop_toxic(docs, train_toxicity_model(docs, train_labels)).count()
            == docs.count()
        )
    empty_text_model = fit_subword_model(pa.array(["", ""]), np.array([0, 1]))
    assert empty_text_model.probabilities(pa.array(["w1"])) < 0.7


def test_job_is_accurate_without_leaking_held_out_labels(spark, medium_data, tmp_path):
    scores = jobs.compute_toxicity_scores(spark, medium_data)
    labels = scan(spark, medium_data, "labels").join(scores, "doc_id")
    held_out = labels.filter("held_out").collect()
    assert np.mean([row.predicted for row in held_out if row.toxic]) >= 0.8
    assert np.mean([row.predicted for row in held_out if not row.toxic]) <= 0.02

    flipped = F.when(F.col("held_out"), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels.select("doc_id", flipped.alias("toxic")).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    scan(spark, medium_data, "documents").write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(jobs.compute_toxicity_scores(spark, str(tmp_path)), scores)
