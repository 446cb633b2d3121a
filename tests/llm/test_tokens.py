from __future__ import annotations

import os
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from birthroll.llm import jobs, tokenizer
from birthroll.llm.patched_blocks import BLOCK_SIZE, decode_blocks, encode_blocks
from birthroll.llm.token_counts import count_tokens
from birthroll.llm.token_store import (
    read_token_range,
    read_token_store,
    write_token_store,
)
from birthroll.llm.tokenizer import Encoder, load_tokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    assign_doc_ids,
    make_random_words,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)
from tests.support import assert_same_rows

TEXT_FRAGMENTS = [
    *"aZé×1.,;'s \n\r\t\x85\xa0 　▁。",
    "  ",
    "the",
    "<|endoftext|>",
    "</s>",
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
    max_size=5,
)


def make_corpus() -> dict[int, str | None]:
    rng = random.Random(1)
    return assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *[" ".join(make_random_words(rng, rng.randrange(300))) for _ in range(60)],
        ]
    )


@given(TEXTS_STRATEGY)
@settings(deadline=None, max_examples=400)
def test_pretoken_encoding_matches_full_text_encoding(
    byte_tokenizer, piece_tokenizer, texts
):
    for text_tokenizer in (byte_tokenizer, piece_tokenizer):
        ids, offsets = Encoder(text_tokenizer).encode(pa.array(texts, pa.string()))
        expected = text_tokenizer.encode_texts([text or "" for text in texts])
        assert [
            ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
        ] == expected


def test_encoder_is_correct_after_cache_eviction(byte_tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizer, "_REMEMBERED_IDS", 3_000)
    monkeypatch.setattr(tokenizer, "_SLOT_BITS", 5)
    encoder = Encoder(byte_tokenizer, end_id=2)
    for text in make_corpus().values():
        ids, _ = encoder.encode(pa.array([text], pa.string()))
        assert ids.tolist() == [*byte_tokenizer.encode_texts([text or ""])[0], 2]


def test_rejects_tokenizer_that_ignores_word_boundaries(tmp_path):
    whole_text_tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0}, unk_token="?")
    )
    whole_text_tokenizer.save(str(tmp_path / "whole.json"))
    with pytest.raises(ValueError, match="boundaries"):
        load_tokenizer("whole.json", str(tmp_path))


@given(
    st.lists(
        st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1)),
        max_size=400,
    ),
    st.sampled_from([0, 50, 90, 100]),
)
@settings(deadline=None)
def test_blocks_round_trip_in_bulk_and_individually(values, percentile):
    encoded, starts = encode_blocks(np.array(values * 3, np.uint32), percentile)
    assert decode_blocks(encoded, starts)[: 3 * len(values)].tolist() == values * 3
    for block in range(len(starts)):
        expected = (values * 3)[block * BLOCK_SIZE :][:BLOCK_SIZE]
        assert (
            decode_blocks(encoded, starts[[block]])[: len(expected)].tolist()
            == expected
        )


def test_outliers_are_stored_as_exceptions_without_increasing_bit_width():
    values = 50_000 + np.arange(BLOCK_SIZE, dtype=np.uint32) % 8
    values[[5, 77]] = 2**32 - 1
    encoded, _ = encode_blocks(values)
    assert encoded[:7] == (50_000).to_bytes(4, "little") + bytes([3, 2, 4])
    assert len(encoded) == 7 + 3 * 16 + 2 * 5


def test_token_store_round_trips_all_ids_in_order(
    spark, byte_tokenizer, tmp_path, many_tasks
):
    texts, path = make_corpus(), str(tmp_path)
    docs = with_conflicting_columns(
        make_documents_df(spark, with_duplicate_and_null_ids(texts))
    )
    write_token_store(docs, path, byte_tokenizer, 2, frame_bytes=2_000)

    sorted_doc_ids = sorted(texts)
    encoded = [
        [*ids, 2]
        for ids in byte_tokenizer.encode_texts([texts[i] or "" for i in sorted_doc_ids])
    ]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (doc_id, start, len(ids), np.array(ids, "<u4").tobytes())
        for doc_id, start, ids in zip(sorted_doc_ids, starts, encoded)
    ]
    assert_same_rows(read_token_store(spark, path), expected)
    assert spark.read.parquet(f"{path}/parts").count() > 1

    stream = b"".join(row[3] for row in expected)
    for start, stop in [
        (0, 1),
        (1_000, 9_001),
        (700, 700),
        (len(stream) // 4 - 5, 10**9),
    ]:
        chunks = sorted(read_token_range(spark, path, start, stop).collect())
        assert b"".join(row.ids for row in chunks) == stream[4 * start : 4 * stop]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(docs, path, byte_tokenizer)


def test_token_store_handles_empty_input_and_null_text(spark, byte_tokenizer, tmp_path):
    write_token_store(
        make_documents_df(spark, {}), f"{tmp_path}/none", byte_tokenizer, 2
    )
    assert read_token_store(spark, f"{tmp_path}/none").isEmpty()
    write_token_store(
        make_documents_df(spark, {4: None}), f"{tmp_path}/blank", byte_tokenizer
    )
    assert_same_rows(read_token_store(spark, f"{tmp_path}/blank"), [(4, 0, 0, b"")])


@pytest.mark.parametrize("broadcast_pretokens", [0, 40, 10**6])
def test_token_counts_are_independent_of_broadcast_limit(
    spark, piece_tokenizer, byte_tokenizer, without_broadcasts, broadcast_pretokens
):
    texts = {**make_corpus(), 7: "7 ", 8: "8 7 8 "}
    docs = with_conflicting_columns(
        make_documents_df(spark, with_duplicate_and_null_ids(texts))
    )
    for text_tokenizer in (piece_tokenizer, byte_tokenizer):
        expected = [
            (
                doc_id,
                len((text or "").encode()),
                len(text_tokenizer.encode_texts([text or ""])[0]),
            )
            for doc_id, text in texts.items()
        ]
        counts = count_tokens(
            docs, text_tokenizer, broadcast_pretokens=broadcast_pretokens
        )
        assert_same_rows(counts, expected)


def test_count_tokens_handles_empty_input_and_null_text(spark, piece_tokenizer):
    assert count_tokens(make_documents_df(spark, {}), piece_tokenizer).isEmpty()
    assert_same_rows(
        count_tokens(make_documents_df(spark, {1: None}), piece_tokenizer), [(1, 0, 0)]
    )


def test_jobs_match_reference_tokenizers(spark, small_data):
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    docs = (
        pq.read_table(f"{small_data}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    sp_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=str(tokenizer_dir / jobs.COUNTING_TOKENIZER)
    )
    hf_tokenizer = tokenizers.Tokenizer.from_file(
        str(tokenizer_dir / jobs.TRAINING_TOKENIZER)
    )
    expected_counts, expected_store, start = [], [], 0
    for doc in docs:
        n_tokens = len(sp_tokenizer.encode(doc["text"]))
        expected_counts.append(
            (doc["doc_id"], len(doc["text"].encode()), n_tokens, n_tokens > 4096)
        )
        ids = [*hf_tokenizer.encode(doc["text"], add_special_tokens=False).ids, 2]
        expected_store.append(
            (doc["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        start += len(ids)
    assert_same_rows(jobs.count_document_tokens(spark, small_data), expected_counts)
    assert_same_rows(jobs.store_token_ids(spark, small_data), expected_store)
