from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from birthroll.llm import jobs
from birthroll.llm.mixing import mix_sources, plan_mix, allocate_by_weight
from birthroll.session import local_table
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns, split_words
from tests.support import assert_same_rows

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def make_corpus() -> list[tuple]:
    rng = random.Random(3)
    sources = rng.choices(["hot", "Z", "￿", "🙂", "", None], [40, 9, 9, 9, 1, 9], k=600)
    texts = [*EDGE_CASE_TEXTS, *["w " * int(200 ** rng.random()) for _ in sources]]
    return [
        *zip(range(len(sources)), texts, sources),
        (-1, None, "blank"),
        (-2, " ", "blank"),
    ]


@given(st.lists(st.tuples(st.integers(0, 1000), st.integers(1, 3)), max_size=8))
def test_allocation_redistributes_excess_from_capped_sources(sources):
    sizes = [size for size, _ in sources]
    weights = [weight for _, weight in sources]
    capped = set()
    while True:
        uncapped_weight = sum(
            weight for i, weight in enumerate(weights) if i not in capped
        )
        remaining = sum(sizes) - sum(3 * sizes[i] for i in capped)
        expected = [
            3 * size if i in capped else remaining * weight / uncapped_weight
            for i, (size, weight) in enumerate(sources)
        ]
        over_cap = {i for i, target in enumerate(expected) if target > 3 * sizes[i]}
        if not over_cap:
            break
        capped |= over_cap
    assert allocate_by_weight(sum(sizes), sizes, weights, 3) == pytest.approx(expected)


def test_each_source_is_within_one_document_of_its_target(spark, many_tasks):
    rows = make_corpus()
    plan = plan_mix(
        local_table(spark, rows, DOCUMENT_SCHEMA).repartition(3), jobs.SOURCE_WEIGHTS
    ).collect()
    assert {row.doc_id: row.size for row in plan} == {
        row[0]: len(split_words(row[1])) for row in rows
    }

    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    names = ["", "Z", "blank", "hot", "￿", "🙂", None]
    sizes = [sum(row.size for row in by_source[name]) for name in names]
    targets = allocate_by_weight(sum(sizes), sizes, [1, 2, 3, 1, 2, 3, 1], 3)
    for name, size, target in zip(names, sizes, targets):
        docs, expected = by_source[name], target / max(size, 1)
        assert {(row.source_size, row.target) for row in docs} == {(size, target)}
        assert {row.copies for row in docs} <= {
            math.floor(expected),
            math.ceil(expected),
        }
        assert abs(sum(row.copies for row in docs) - expected * len(docs)) < 1
        sampled_size = sum(row.size * row.copies for row in docs)
        assert abs(sampled_size - target) <= max(row.size for row in docs)


def test_mix_is_deterministic_for_a_given_seed(spark):
    rows = make_corpus()
    docs = local_table(spark, rows, DOCUMENT_SCHEMA)
    plan = plan_mix(docs, jobs.SOURCE_WEIGHTS).collect()
    dirty_docs = local_table(
        spark, [*rows[::-1], *rows[::2], (None, "no id", "hot")], DOCUMENT_SCHEMA
    )
    assert_same_rows(plan_mix(dirty_docs.repartition(5), jobs.SOURCE_WEIGHTS), plan)
    assert set(plan_mix(docs, jobs.SOURCE_WEIGHTS, seed=1).collect()) != set(plan)


def test_document_copy_counts_match_plan(spark):
    docs = with_conflicting_columns(local_table(spark, make_corpus(), DOCUMENT_SCHEMA))
    weights = {"hot": 1, "Z": 2, None: 0.5}
    plan = plan_mix(docs, weights, share=0.5).collect()
    mixed = mix_sources(docs, weights, share=0.5)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        {row.doc_id: row.copies for row in plan}
    )
    assert {(row.source, row.copies) for row in rows} == {
        (name, "copies") for name in weights
    }


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mix_sources(
        local_table(spark, [], DOCUMENT_SCHEMA), jobs.SOURCE_WEIGHTS
    ).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        allocate_by_weight(1, [1], [-1], 3)


def test_job_preserves_total_word_count(spark, medium_data):
    rows = jobs.plan_source_mix(spark, medium_data).collect()
    assert all(row.taken <= 3 * row.size for row in rows)
    assert sum(row.taken for row in rows) == pytest.approx(
        sum(row.size for row in rows), rel=0.03
    )
