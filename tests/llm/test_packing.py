from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from birthroll.llm import jobs
from birthroll.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    assign_doc_ids,
    make_random_words,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)
from tests.support import assert_same_rows


def group_and_check_sequences(pieces, capacity: int) -> dict[int, list]:
    """Group pieces by sequence in offset order, asserting there are no gaps or overflows."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert piece.offset + piece.length <= capacity
        sequences[piece.sequence_id].append(piece)
    return sequences


@given(
    st.integers(1, 70).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_packer_places_each_item_in_best_fit_bin(case):
    capacity, lengths = case
    packer = BestFitPacker(capacity)
    bin_loads = Counter()
    for length in lengths:
        best_load = max(
            (load for load in bin_loads.values() if load + length <= capacity),
            default=0,
        )
        bin_id, offset = packer.place(length)
        assert offset == bin_loads[bin_id] == best_load
        bin_loads[bin_id] += length


def test_packer_rejects_oversized_item():
    with pytest.raises(ValueError, match="1 to 8"):
        BestFitPacker(8).place(9)


@pytest.mark.parametrize("group_documents", [40, 10_000])
def test_packing_preserves_all_tokens_of_every_row(
    spark, byte_tokenizer, group_documents
):
    rng, capacity = random.Random(2), 64
    texts = [" ".join(make_random_words(rng, rng.randrange(70))) for _ in range(80)]
    rows = with_duplicate_and_null_ids(
        assign_doc_ids([*EDGE_CASE_TEXTS, *texts, " a" * 63, " a" * 64, " a" * 127])
    )
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    packed = pack_documents(docs, byte_tokenizer, capacity, 2, group_documents)

    expected = []
    for doc_id, text in rows:
        ids = np.array([*byte_tokenizer.encode_texts([text or ""])[0], 2], "<u4")
        stops = range(len(ids), 0, -capacity)[::-1]
        for piece, (start, stop) in enumerate(zip([0, *stops], stops)):
            expected.append(
                (doc_id, piece, start, stop - start, ids[start:stop].tobytes())
            )
    pieces = packed.collect()
    assert_same_rows([piece[:5] for piece in pieces], expected)

    sequences = group_and_check_sequences(pieces, capacity)
    assert len(sequences) <= 1.03 * sum(piece.length for piece in pieces) / capacity
    assert_same_rows(
        assemble_sequences(packed).select("sequence_id", "ids"),
        [
            (seq_id, b"".join(piece.ids for piece in seq))
            for seq_id, seq in sequences.items()
        ],
    )


def test_empty_input_produces_no_sequences(spark, byte_tokenizer):
    assert pack_documents(make_documents_df(spark, {}), byte_tokenizer, 8, 2).isEmpty()
    assert pack_documents(
        make_documents_df(spark, {1: ""}), byte_tokenizer, 8
    ).isEmpty()


def test_job_has_low_padding_overhead(spark, medium_data):
    pieces = jobs.plan_sequence_packing(spark, medium_data).collect()
    assert (
        len(group_and_check_sequences(pieces, 1024))
        <= 1.02 * sum(piece.length for piece in pieces) / 1024
    )
