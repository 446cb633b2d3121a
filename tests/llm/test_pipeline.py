"""Pipeline tests on a corpus with injected test cases. All texts and the insult are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from birthroll.llm.corpus import scan, materialize_table
from birthroll.session import local_table
from tests.llm.corpora import EDGE_CASE_TEXTS, apply_random_edits, make_random_words

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TOXIC = range(30)
CLEAN = range(30, 90)
ODD = range(100, 100 + len(EDGE_CASE_TEXTS))
COPY = 90
NEAR_COPY = 91
QUOTING = 92
ONLY_A_QUOTE = 93


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(9)
    words = {doc_id: make_random_words(rng, 200, 5_000) for doc_id in (*TOXIC, *CLEAN)}
    for doc_id in TOXIC:
        words[doc_id][::50] = ["nincompoop"] * 4
    words[COPY], words[NEAR_COPY] = words[30], apply_random_edits(rng, words[31], 2)
    words[QUOTING], words[ONLY_A_QUOTE] = ["before", *words[32][:60], "after"], words[
        33
    ][:60]
    return {doc_id: " ".join(doc_words) for doc_id, doc_words in words.items()} | dict(
        zip(ODD, EDGE_CASE_TEXTS)
    )


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory, texts) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    sources = ["hot", "hot", "hot", "rare", None]
    rows = [
        (doc_id, text, None, sources[doc_id % 5], None if text is None else len(text))
        for doc_id, text in texts.items()
    ]
    rows += [rows[40], (None, "no id", None, None, None)]
    local_table(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(10, 80)]
    local_table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_empty_corpus_produces_empty_output(spark, data, tmp_path):
    for table in ("documents", "labels"):
        scan(spark, data, table).limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
