from __future__ import annotations

import random
from collections import Counter
from functools import partial
from itertools import combinations

import pytest

from birthroll.llm import jaccard_join, shared_grams
from birthroll.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    assign_doc_ids,
    make_random_words,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
    split_words,
)
from tests.support import assert_same_rows


def make_corpus() -> dict[int, str | None]:
    """Build a corpus with exact and near duplicates, sliding windows and a shared passage."""
    rng = random.Random(4)
    passage, texts = make_random_words(rng, 40), []
    for size in (1, 4, 5, 6, 30, 60, 150):
        original = make_random_words(rng, size)
        texts += [original] * 2 + [
            apply_random_edits(rng, original * 2, n % 5) for n in range(14)
        ]
    words = make_random_words(rng, 400)
    texts += [words[start : start + 100] for start in range(0, 300, 8)]
    texts += [[*make_random_words(rng, rng.randrange(12)), *passage] for _ in range(40)]
    return assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            *map(" ".join, texts),
            "\n".join(passage).upper(),
        ]
    )


def shingles(text: str | None, n: int = 5) -> frozenset:
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - n + 1, bool(words)))
    return frozenset(tuple(words[start : start + n]) for start in starts)


def links_of(shingle_sets: dict[int, frozenset], percent: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(sorted(shingle_sets), 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= percent * len(shingle_sets[a] | shingle_sets[b])
    ]


def compute_expected_groups(texts: dict, n: int = 5, percent: int = 80) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, n) for doc_id, text in texts.items()}
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in links_of(shingle_sets, percent):
        low, high = sorted([component_ids[a], component_ids[b]])
        if low != high:
            component_ids = {
                doc_id: low if label == high else label
                for doc_id, label in component_ids.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    ]


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(shared_grams, "_BLOCK_BYTES", 6_000)
    monkeypatch.setattr(shared_grams, "_FRAGMENT_GRAMS", 1_000)


def test_shared_shingles_include_document_frequency(spark, small_blocks):
    texts = make_corpus()
    doc_freq = Counter(shingle for text in texts.values() for shingle in shingles(text))
    hasher = partial(jaccard_join.shingle_hashes, n=5)
    rows = shared_grams.find_shared_ngrams(
        make_documents_df(spark, texts), hasher, 6
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        doc_shingles = shingles(texts[row.doc_id])
        assert row.n_grams == len(doc_shingles)
        assert row.holders == sorted(
            doc_freq[shingle] for shingle in doc_shingles if doc_freq[shingle] > 1
        )
    occurrences = Counter(
        entry for row in rows for entry in zip(row.grams, row.holders)
    )
    assert all(observed == reported for (_, reported), observed in occurrences.items())


@pytest.mark.parametrize(("n", "percent", "fragments"), [(5, 80, 4), (2, 55, 7)])
def test_groups_match_brute_force(spark, small_blocks, n, percent, fragments):
    texts = make_corpus()
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, texts), n, percent, fragments
    )
    assert_same_rows(groups_df, compute_expected_groups(texts, n, percent))


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, without_broadcasts):
    # Documents 1 and 2 share four of five shingles, which is exactly the threshold.
    texts = {
        **make_corpus(),
        1: "a b c d e f g h",
        2: "a b c d e f g h i",
        4: "a b c d e f g",
    }
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    canonical_ids = {
        doc_id: (
            min(
                other_id
                for other_id in shingle_sets
                if shingle_sets[other_id] == doc_shingles
            )
            if doc_shingles
            else doc_id
        )
        for doc_id, doc_shingles in shingle_sets.items()
    }
    expected_pairs = links_of(
        {doc_id: shingle_sets[doc_id] for doc_id in canonical_ids.values()}, 80
    )
    assert (1, 2) in expected_pairs and (1, 4) not in expected_pairs

    pairs_df, members_df = find_similar_pairs(make_documents_df(spark, texts))
    assert_same_rows(
        members_df,
        [
            (doc_id, len(shingle_sets[doc_id]), canonical_ids[doc_id])
            for doc_id in shingle_sets
        ],
    )
    overlaps = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in expected_pairs
    ]
    assert_same_rows(
        pairs_df,
        [(a, b, n_shared, n_shared / n_union) for a, b, n_shared, n_union in overlaps],
    )


def test_large_near_duplicate_group_needs_few_comparisons(spark, monkeypatch):
    rng = random.Random(5)
    comparison_counts = []
    original_links = jaccard_join._JaccardJoin.links

    def count_comparisons(join, pairs_df):
        comparison_counts.append(pairs_df.count())
        return original_links(join, pairs_df)

    monkeypatch.setattr(jaccard_join._JaccardJoin, "links", count_comparisons)
    original = make_random_words(rng, 150)
    texts = assign_doc_ids(
        " ".join(apply_random_edits(rng, original, 2)) for _ in range(1_500)
    )
    groups = find_near_duplicate_groups(make_documents_df(spark, texts)).collect()
    assert {row.component_id for row in groups} == {min(texts)}
    assert sum(comparison_counts) < 20 * len(texts)


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    texts = make_corpus()
    docs_df = with_conflicting_columns(
        make_documents_df(spark, with_duplicate_and_null_ids(texts))
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected_ids = {
        component_id for _, _, component_id in compute_expected_groups(texts)
    }
    assert_same_rows(
        deduped_df.select("doc_id", "text", "size"),
        [(i, texts[i], "size") for i in expected_ids],
    )


@pytest.mark.parametrize("texts", [{}, {1: None, 2: "", 3: ""}])
def test_empty_corpus_and_empty_texts_have_no_near_duplicates(spark, texts):
    assert_same_rows(
        find_near_duplicate_groups(make_documents_df(spark, texts)),
        [(i, 0, i) for i in texts],
    )
