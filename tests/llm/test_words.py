from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from birthroll.llm.batches import split_text_batches
from birthroll.llm.words import WordSpans
from tests.llm.corpora import EDGE_CASE_TEXTS, split_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbÉé \t\n\r\x00\x0e\xa0", max_size=50), max_size=6
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_words_are_split_on_whitespace(texts):
    words = WordSpans(pa.array(["sliced away", *texts], pa.string())[1:])
    assert words.strings().to_pylist() == [
        word for text in texts for word in split_words(text)
    ]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]


def test_hashes_distinguish_words_that_differ_in_any_byte():
    words = ["a" * n + suffix for n in range(70) for suffix in ("b", "c", "b\x00")]
    hashes = WordSpans(pa.array([" ".join(words), "\n".join(words)])).hashes().tolist()
    assert len(set(hashes)) == len(words)
    assert hashes[: len(words)] == hashes[len(words) :]


def test_only_ascii_letters_are_lowercased():
    assert WordSpans(pa.array(["@AZ[ ÉÐ"]), lower_ascii=True).strings().to_pylist() == [
        "@az[",
        "ÉÐ",
    ]


def test_batch_splitting_keeps_texts_intact():
    batches = list(
        split_text_batches([pa.record_batch({"text": EDGE_CASE_TEXTS})], 300)
    )
    assert len(batches) > 3
    assert [
        text for batch in batches for text in batch["text"].to_pylist()
    ] == EDGE_CASE_TEXTS
