from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from birthroll.llm import substring_dedup
from birthroll.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from birthroll.llm.fm_index import FMIndex, WaveletTree
from birthroll.llm.substring_dedup import (
    find_duplicate_substrings,
    remove_duplicate_substrings,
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
    """Build exact and near duplicates, periodic texts, and passages of varied length and context."""
    rng = random.Random(6)
    passage = make_random_words(rng, 60)
    original = make_random_words(rng, 200)
    texts = [apply_random_edits(rng, original, n % 8) for n in range(40)]
    texts += [
        [
            *make_random_words(rng, n % 9),
            *passage[: 8 + n % 30],
            *make_random_words(rng, n % 5),
        ]
        for n in range(200)
    ]
    texts += [make_random_words(rng, 80, vocabulary=3) for _ in range(20)]
    texts += [
        ["tick", "tock"] * 30,
        ["tock", "tick"] * 7,
        make_random_words(rng, 20) * 3,
    ]
    return assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            *map(" ".join, texts),
            "\t\n".join(passage),
        ]
    )


def compute_expected_removals(texts: dict, window: int) -> dict[int, set[int]]:
    seen, removed = set(), {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        windows = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        starts = [i for i, passage in enumerate(windows) if passage in seen]
        removed[doc_id] = {
            start + offset for start in starts for offset in range(window)
        }
        seen.update(windows)
    return removed


@given(st.lists(st.integers(0, 30), max_size=200))
@settings(deadline=None)
def test_wavelet_tree_ranks_match_linear_scan(values):
    sequence = np.unique([0, 31, *values], return_inverse=True)[1]
    tree = WaveletTree(sequence)
    positions = np.arange(len(sequence) + 1)
    for symbol in range(sequence.max() + 1):
        expected = np.count_nonzero(sequence < symbol) + lengths_to_offsets(
            sequence == symbol
        )
        actual = tree.sorted_places(np.full(len(positions), symbol), positions[None])
        assert actual.tolist() == [expected.tolist()]


def test_wavelet_tree_size_is_close_to_entropy():
    samples = np.random.default_rng(0).zipf(1.3, 50_000)
    _, sequence, counts = np.unique(samples, return_inverse=True, return_counts=True)
    entropy = -(counts * np.log2(counts / len(samples))).sum()
    assert (
        WaveletTree(sequence).n_bits
        < entropy + len(samples)
        < len(samples) * np.log2(len(counts))
    )


@given(
    st.lists(
        st.tuples(st.integers(-2, 5), st.text("abc", min_size=1, max_size=20)),
        min_size=1,
    )
)
@settings(deadline=None)
def test_matching_statistics_return_longest_matches_in_earlier_documents(texts):
    doc_ids = np.array([doc_id for doc_id, _ in texts])
    joined = "".join(text for _, text in texts)
    symbols = np.unique(list(joined), return_inverse=True)[1] + 1
    offsets = lengths_to_offsets(np.array([len(text) for _, text in texts]))
    row_idx = offsets_to_row_indices(offsets)
    stops = concat_ranges(offsets[:-1] + 1, np.diff(offsets))
    index = FMIndex(symbols, offsets, doc_ids)
    match_lengths = index.matching_statistics(
        symbols, offsets[row_idx], stops, doc_ids[row_idx]
    )
    for start, stop, doc_id, length in zip(
        offsets[row_idx], stops, doc_ids[row_idx], match_lengths
    ):
        earlier_text = " ".join(text for other_id, text in texts if other_id < doc_id)
        matches = [
            n
            for n in range(stop - start + 1)
            if joined[stop - n : stop] in earlier_text
        ]
        assert length == max(matches)


@pytest.mark.parametrize(
    ("window", "hot_documents"), [(13, 2_000), (13, 20), (1, 20), (30, 20)]
)
def test_removals_match_brute_force(
    spark, without_broadcasts, monkeypatch, window, hot_documents
):
    monkeypatch.setattr(substring_dedup, "_SHARD_PASSAGES", 300)
    texts = make_corpus()
    removed = compute_expected_removals(texts, window)
    rows = find_duplicate_substrings(
        make_documents_df(spark, texts), window, hot_documents=hot_documents
    ).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        words, removed_idx = split_words(texts[row.doc_id]), removed[row.doc_id]
        assert (row.n_words, row.n_removed) == (len(words), len(removed_idx))
        assert [i for span in row.spans for i in range(*span)] == sorted(removed_idx)
        assert split_words(row.text) == [
            word for i, word in enumerate(words) if i not in removed_idx
        ]
        assert removed_idx or row.text == texts[row.doc_id]


def test_passage_repeated_within_a_document_is_shuffled_once(spark, monkeypatch):
    shuffled_counts = []
    original_spread = substring_dedup.spread

    def spy_spread(passages, *args):
        shuffled_counts.append(passages.count())
        return original_spread(passages, *args)

    monkeypatch.setattr(substring_dedup, "spread", spy_spread)
    passage = make_random_words(random.Random(9), 25)
    # The earlier documents contain only part of the passage and one of the two periodic windows.
    doc_words = [
        passage[3:18],
        (["tick", "tock"] * 7)[:13],
        passage * 400,
        ["tock", "tick"] * 5_000,
    ]
    texts = dict(enumerate(map(" ".join, doc_words)))
    removed = compute_expected_removals(texts, 13)
    for row in find_duplicate_substrings(make_documents_df(spark, texts)).collect():
        assert [i for span in row.spans for i in range(*span)] == sorted(
            removed[row.doc_id]
        )
    assert (len(removed[2]), len(removed[3])) == (15 * 400, 9_999)
    assert sum(shuffled_counts) < 30


def test_later_duplicates_of_a_passage_share_one_index_search(monkeypatch):
    query_counts = []
    original_search = FMIndex.matching_statistics

    def spy_search(index, symbols, starts, *args):
        query_counts.append(len(starts))
        return original_search(index, symbols, starts, *args)

    monkeypatch.setattr(FMIndex, "matching_statistics", spy_search)
    ids = np.arange(50)[::-1].copy()
    passages = (
        substring_dedup._build_span_batch(ids, ids, ids + 3)
        .append_column("echoes", pa.array([[]] * 50, pa.list_(pa.int32())))
        .append_column("text", pa.array(["a b c"] * 50))
    )
    matches = pa.table(substring_dedup._find_long_matches(passages, 3))
    assert_same_rows(matches, [(i, i, i + 3) for i in range(1, 50)])
    assert sum(query_counts) == 2


def test_text_outside_duplicate_spans_is_preserved(spark):
    texts = {
        1: "a b c",
        2: " x\n\na  b\tc y\tz ",
        3: "a b c ",
        4: None,
        5: " ",
        6: "A b c A b c",
    }
    docs = with_conflicting_columns(
        make_documents_df(spark, with_duplicate_and_null_ids(texts))
    )
    deduplicated = remove_duplicate_substrings(docs, window=3)
    assert deduplicated.columns == docs.columns
    expected_texts = {**texts, 2: " x\n\ny\tz "}
    expected = [
        (doc_id, text, "cut") for doc_id, text in expected_texts.items() if doc_id != 3
    ]
    assert_same_rows(deduplicated.select("doc_id", "text", "cut"), expected)


def test_empty_input_produces_empty_output(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, {})).isEmpty()
