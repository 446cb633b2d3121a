"""Find each document's n-grams that also occur in other documents, with their document frequencies.

Most n-grams in a corpus occur once. Identifying them requires shuffling every n-gram, so they are
shuffled as packed eight-byte records instead of rows:

1. Each block of documents sends a request for each distinct n-gram to the fragment (hash-range
   partition) that owns it. N-grams are pre-aggregated, so each is sent once per block with a count.
2. Each fragment sums the counts and responds only for n-grams that occur in multiple documents.
3. Each block groups the responses by document.

Block and fragment sizes are bounded regardless of corpus size or n-gram skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from birthroll.llm.batches import (
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    find_run_offsets,
    split_text_batches,
    to_list_array,
    to_string_array,
)
from birthroll.llm.corpus import compute_num_groups, spread

# Maps an array of texts to their n-gram hashes and the number of hashes per text.
GramHasher = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

HASH_MASK = np.uint64((1 << 48) - 1)

_BLOCK_BYTES = 6 << 20
_MAX_DOCUMENTS_PER_BLOCK = np.iinfo(np.int16).max
_FRAGMENT_GRAMS = 1_500_000

# Each message contains records of one kind: "question" for requests, "answer" for responses,
# "document" for document metadata, or "holder" for the postings of n-grams shared within a block.
# The last two pass through a fragment unchanged for use in step 3. The "owner" field is a row index
# in the block or, if negative, the negated number of the block's rows that contain the n-gram.
_MESSAGE_SCHEMA = "block long, fragment long, kind string, records binary"
_RECORD_DTYPES = {
    "document": np.dtype([("doc_id", "<i8"), ("n_grams", "<i8")]),
    "holder": np.dtype("<i2"),
    "question": np.dtype("<u8"),
    "answer": np.dtype([("gram", "<i8"), ("holders", "<i4"), ("owner", "<i2")]),
}


def find_shared_ngrams(
    docs: DataFrame, hasher: GramHasher, bytes_per_ngram: float
) -> DataFrame:
    """Return ``(doc_id, n_grams, grams, holders)`` for each document. Document ids must be unique.

    ``n_grams`` is the document's distinct n-gram count. ``grams`` contains the fingerprints of the
    n-grams shared with other documents, and ``holders`` their document frequencies. Both arrays
    follow the same global order, rarest first. A fingerprint is the fragment id followed by the
    hash bits selected by :data:`HASH_MASK`, so it widens as the corpus grows. ``bytes_per_ngram``
    estimates the amount of text per n-gram and determines the number of fragments.
    """
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_fragments = compute_num_groups(
        docs.sparkSession, n_bytes / bytes_per_ngram, _FRAGMENT_GRAMS
    )

    def emit_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _BLOCK_BYTES):
            for start in range(0, len(batch), _MAX_DOCUMENTS_PER_BLOCK):
                yield from _emit_ngram_requests(
                    batch.slice(start, _MAX_DOCUMENTS_PER_BLOCK), hasher, n_fragments
                )

    # Sort so that a retried task produces the same blocks.
    requests = docs.sortWithinPartitions("doc_id").mapInArrow(
        emit_requests, _MESSAGE_SCHEMA
    )
    responses = spread(requests, "fragment", n_fragments).applyInArrow(
        _resolve_ngram_requests, _MESSAGE_SCHEMA
    )
    return responses.groupBy("block").applyInArrow(
        _group_ngrams_by_document,
        "doc_id long, n_grams long, grams array<long>, holders array<int>",
    )


def _emit_ngram_requests(
    block: pa.RecordBatch, hasher: GramHasher, n_fragments: int
) -> Iterator[pa.RecordBatch]:
    hashes, postings, offsets = _build_inverted_index(block, hasher)
    doc_freqs = np.diff(offsets)
    owners = np.where(doc_freqs == 1, postings[offsets[:-1]], -doc_freqs).astype(
        np.uint16
    )
    fragments = ((hashes >> 32) * n_fragments >> 32).astype(np.int64)
    run_offsets = find_run_offsets(fragments)
    block_id = block["doc_id"][0].as_py()
    yield _encode_messages(
        block_id,
        fragments[run_offsets[:-1]],
        "question",
        hashes << 16 | owners,
        run_offsets,
    )

    documents = np.empty(len(block), _RECORD_DTYPES["document"])
    documents["doc_id"] = block["doc_id"].to_numpy()
    documents["n_grams"] = np.bincount(postings, minlength=len(block))
    shared_postings = postings[np.repeat(doc_freqs > 1, doc_freqs)]
    for salt, (kind, records) in enumerate(
        [("document", documents), ("holder", shared_postings)]
    ):
        message_offsets = np.array([0, len(records)])
        yield _encode_messages(
            block_id,
            hash((block_id, salt)) % n_fragments,
            kind,
            records,
            message_offsets,
        )


def _build_inverted_index(
    block: pa.RecordBatch, hasher: GramHasher
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's sorted distinct hashes and a ragged array of the rows containing each."""
    hashed_batches = [hasher(batch["text"]) for batch in split_text_batches([block])]
    hashes, counts = map(np.concatenate, zip(*hashed_batches))
    order = hashes.argsort()
    hashes = hashes[order]
    rows = np.repeat(np.arange(len(block), dtype=np.int16), counts)[order]
    run_offsets = find_run_offsets(hashes)
    postings = np.sort(offsets_to_row_indices(run_offsets) << 16 | rows)
    postings = postings[find_run_offsets(postings)[:-1]]
    return (
        hashes[run_offsets[:-1]],
        postings.astype(np.int16),
        find_run_offsets(postings >> 16),
    )


def _resolve_ngram_requests(messages: pa.Table) -> pa.Table:
    is_request = pc.field("kind") == "question"
    requests, offsets = _decode_messages(messages, "question")
    hashes = requests >> 16
    owners = requests.astype(np.int16)
    order = hashes.argsort()
    run_offsets = find_run_offsets(hashes[order])
    totals = row_sums(np.maximum(-owners[order], 1), run_offsets).clip(
        max=np.iinfo(np.int32).max
    )
    doc_freqs = np.empty(len(order), np.int32)
    doc_freqs[order] = np.repeat(totals, np.diff(run_offsets))

    shared_idx = np.flatnonzero(doc_freqs > 1)
    fragment = messages["fragment"][0].as_py()
    records = np.empty(len(shared_idx), _RECORD_DTYPES["answer"])
    records["gram"] = (np.uint64(fragment) << 48 | hashes[shared_idx]).view(np.int64)
    records["holders"], records["owner"] = doc_freqs[shared_idx], owners[shared_idx]
    block_ids = messages.drop_columns("records").filter(is_request)["block"].to_numpy()
    responses = pa.table(
        _encode_messages(
            block_ids, fragment, "answer", records, shared_idx.searchsorted(offsets)
        )
    )
    passthrough = messages.filter(~is_request).select(responses.column_names)
    return pa.concat_tables([responses, passthrough.cast(responses.schema)])


def _group_ngrams_by_document(messages: pa.Table) -> pa.Table:
    # Sorting by fragment aligns the n-grams shared within the block with their postings.
    messages = messages.sort_by("fragment")
    documents, shared_postings, responses = (
        _decode_messages(messages, kind)[0] for kind in ("document", "holder", "answer")
    )
    responses = np.repeat(responses, np.maximum(-responses["owner"], 1))
    rows, fingerprints, doc_freqs = (
        responses[field].copy() for field in ("owner", "gram", "holders")
    )
    rows[rows < 0] = shared_postings
    order = np.lexsort((fingerprints, doc_freqs, rows))
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(documents)))
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "n_grams": documents["n_grams"],
            "grams": to_list_array(fingerprints[order], offsets),
            "holders": to_list_array(doc_freqs[order], offsets),
        }
    )


def _encode_messages(
    block: np.ndarray | int,
    fragment: np.ndarray | int,
    kind: str,
    records: np.ndarray,
    offsets: np.ndarray,
) -> pa.RecordBatch:
    n_messages = len(offsets) - 1
    payloads = to_string_array(records.view(np.uint8), offsets * records.itemsize).view(
        pa.binary()
    )
    return pa.record_batch(
        {
            "block": np.full(n_messages, block, np.int64),
            "fragment": np.full(n_messages, fragment, np.int64),
            "kind": pa.repeat(kind, n_messages),
            "records": payloads,
        }
    )


def _decode_messages(messages: pa.Table, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the records of the given kind and their per-message offsets."""
    payloads = messages.filter(pc.field("kind") == kind)["records"]
    records = np.frombuffer(b"".join(payloads.to_numpy()), _RECORD_DTYPES[kind])
    return records, lengths_to_offsets(
        pc.binary_length(payloads).to_numpy() // records.itemsize
    )
