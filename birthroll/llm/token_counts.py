"""Count tokens per document without materialising each document's token ids.

Each distinct pre-token in the corpus is encoded once to get its piece count. This vocabulary is
joined to the per-document pre-token frequencies, and the products are summed. The most frequent
entries would skew the join, so they are broadcast and joined map-side. Only the rest are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from birthroll.llm.batches import (
    offsets_to_row_indices,
    row_sums,
    find_run_offsets,
    split_text_batches,
)
from birthroll.llm.corpus import (
    CachedBroadcast,
    select_id_and_text,
    deduplicate_by_key,
    materialize_table,
)
from birthroll.llm.tokenizer import Tokenizer

_SLICE_BYTES = 4 << 20
_COUNT_BUFFER_BYTES = 24 << 20
_MAX_BROADCAST_PRETOKEN_BYTES = 128


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, *, broadcast_pretokens: int = 400_000
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)``: each text's UTF-8 size and token count.

    No special tokens are added. At most ``broadcast_pretokens`` entries of up to 128 bytes each are
    broadcast; this limit does not affect the result.

    Null text is treated as empty, and long texts are not truncated. Rows with a null id are
    dropped, and the greatest text is kept for each duplicate id. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = deduplicate_by_key(select_id_and_text(docs))
    tokenizer_bc = CachedBroadcast(spark, tokenizer)
    vocabulary = materialize_table(_build_vocabulary(docs, tokenizer_bc))
    frequent_vocab_bc = CachedBroadcast(
        spark, _select_most_frequent(vocabulary, broadcast_pretokens)
    )

    def compute_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _SLICE_BYTES):
            yield from _compute_partial_counts(
                batch, tokenizer_bc.value, frequent_vocab_bc.value
            )

    frequencies = docs.mapInArrow(
        compute_frequencies, "doc_id long, pretoken string, n long, n_bytes long"
    )
    # Subtotal rows have a null pre-token. Give each its own join key that no pre-token can match.
    join_key = F.coalesce(
        "pretoken", F.concat(F.col("doc_id").cast("string"), F.lit(" "))
    )
    joined = frequencies.withColumn("pretoken", join_key).join(
        vocabulary.select("pretoken", "pieces").hint("shuffle_hash"), "pretoken", "left"
    )
    return joined.groupBy("doc_id").agg(
        F.sum("n_bytes").alias("n_bytes"),
        F.sum(F.col("n") * F.coalesce("pieces", F.lit(1))).alias("n_tokens"),
    )


def _build_vocabulary(
    docs: DataFrame, tokenizer_bc: CachedBroadcast[Tokenizer]
) -> DataFrame:
    """Return ``(pretoken, occurrences, pieces)`` for every distinct pre-token."""

    def count_pretokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in split_text_batches(batches, _SLICE_BYTES):
            counts = tokenizer_bc.value.split(batch["text"])[0].value_counts()
            buffer.append(pa.table(counts.flatten(), ["pretoken", "n"]))
            if sum(table.nbytes for table in buffer) > _COUNT_BUFFER_BYTES:
                yield from _merge_counts(buffer)
                buffer = []
        if buffer:
            yield from _merge_counts(buffer)

    @F.arrow_udf("long")
    def count_pieces(pretokens: pa.Array) -> pa.Array:
        return pa.array(np.diff(tokenizer_bc.value.encode_pretokens(pretokens)[1]))

    partial_counts = docs.select("text").mapInArrow(
        count_pretokens, "pretoken string, n long"
    )
    total_counts = partial_counts.groupBy("pretoken").agg(
        F.sum("n").alias("occurrences")
    )
    return total_counts.withColumn("pieces", count_pieces("pretoken"))


def _merge_counts(partial_counts: list[pa.Table]) -> list[pa.RecordBatch]:
    by_pretoken = pa.concat_tables(partial_counts).group_by(
        "pretoken", use_threads=False
    )
    return (
        by_pretoken.aggregate([("n", "sum")])
        .rename_columns({"n_sum": "n"})
        .to_batches()
    )


def _select_most_frequent(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` of the most frequent entries, using a histogram to avoid a sort."""
    frequency_bin = F.floor(4 * F.log2("occurrences"))
    candidates = vocabulary.filter(
        F.octet_length("pretoken") <= _MAX_BROADCAST_PRETOKEN_BYTES
    )
    selected_bins = []
    for bin_id, n_entries in sorted(
        candidates.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        limit -= n_entries
        if limit >= 0:
            selected_bins.append(bin_id)
    return (
        candidates.filter(frequency_bin.isin(selected_bins))
        .select("pretoken", "pieces")
        .toArrow()
        .combine_chunks()
    )


def _compute_partial_counts(
    batch: pa.RecordBatch, tokenizer: Tokenizer, frequent_vocab: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield per-document token subtotals for ``frequent_vocab`` and counts of other pre-tokens."""
    pretokens, offsets = tokenizer.split(batch["text"])
    encoded = pretokens.dictionary_encode()
    occurrences = np.sort(
        offsets_to_row_indices(offsets) << 32 | encoded.indices.to_numpy()
    )
    run_offsets = find_run_offsets(occurrences)
    row, pretoken_idx = np.divmod(occurrences[run_offsets[:-1]], 1 << 32)
    counts = np.diff(run_offsets)

    vocab_idx = pc.index_in(
        encoded.dictionary, frequent_vocab["pretoken"].cast(pa.string())
    )
    n_pieces = (
        frequent_vocab["pieces"].take(vocab_idx).fill_null(-1).to_numpy()[pretoken_idx]
    )
    is_rare = n_pieces < 0
    row_offsets = np.searchsorted(row, np.arange(len(batch) + 1))
    yield pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "pretoken": pa.nulls(len(batch), pa.string()),
            "n": row_sums(np.where(is_rare, 0, counts * n_pieces), row_offsets),
            "n_bytes": pc.binary_length(batch["text"]).fill_null(0).cast(pa.int64()),
        }
    )
    yield pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row[is_rare]),
            "pretoken": encoded.dictionary.take(pretoken_idx[is_rare]),
            "n": counts[is_rare],
            "n_bytes": np.zeros(np.count_nonzero(is_rare), np.int64),
        }
    )
