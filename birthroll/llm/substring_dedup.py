"""Remove substrings that occur in an earlier document, using one FM-index per shard.

Querying every shard with every document would be quadratic, so shards are partitioned by content. A
window's *anchor* is its minimizer: the smallest hash of its shorter n-grams (Roberts et al., 2004).
Equal windows have equal anchors, and consecutive windows with the same anchor form a *passage*,
which is routed to the anchor's shard. Each shard indexes its distinct passages, computes their
matching statistics against earlier documents, and emits the matches that reach the length
threshold. Words are compared exactly within a shard; hashes are only used for routing.

A passage whose anchor occurs in no other document cannot match and is not shuffled. Windows with a
hot anchor are routed individually, and only the earliest copy of a hot passage is shuffled. A
passage repeated within a document is shuffled once, with the relative offsets of its repeats in the
``echoes`` column.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from birthroll.llm.batches import (
    SLICE_BYTES,
    lengths_to_offsets,
    split_by_size,
    from_list_array,
    get_positions_in_runs,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    find_run_offsets,
    from_string_array,
    estimate_text_sizes,
    split_text_batches,
    to_list_array,
    to_string_array,
)
from birthroll.llm.corpus import (
    Workspace,
    compute_num_groups,
    select_id_and_text,
    deduplicate_by_key,
    get_unused_column_name,
    spread,
    materialize_table,
)
from birthroll.llm.fm_index import FMIndex
from birthroll.llm.shared_grams import HASH_MASK, find_shared_ngrams
from birthroll.llm.words import WordSpans, hash_ngrams, mix_bits

_NGRAMS_PER_WINDOW = 6
_BYTES_PER_ANCHOR = 20
_SHARD_PASSAGES = 40_000
_HOT_PASSAGE_THRESHOLD = 8
_PASSAGE_CACHE_BYTES = 16 << 20

_SPAN_SCHEMA = "doc_id long, start int, stop int"
_PASSAGE_SCHEMA = f"{_SPAN_SCHEMA}, echoes array<int>, text string, shard int"
_DEDUP_RESULT_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<start: int, stop: int>>"


def find_duplicate_substrings(
    docs: DataFrame, window: int = 13, *, hot_documents: int = 2_000
) -> DataFrame:
    """Return ``(doc_id, text, n_words, n_removed, spans)``: deduplicated text and removed spans.

    A word is removed if it is part of ``window`` consecutive words that also occur in a document
    with a smaller id. Matching uses the original text, without normalisation; repeats within a
    single document are kept. ``spans`` lists the removed word ranges, zero-indexed. Whitespace
    after a removed word is also removed, and the rest of the text is unchanged. An anchor is hot if
    it occurs in more than ``hot_documents`` documents; this threshold does not affect the result.

    Null text has no words and stays null, and long texts are not truncated. Rows with a null id are
    dropped, and the greatest text is kept for each duplicate id. Other columns are ignored.
    """
    return _with_dedup_result(
        select_id_and_text(docs), "cut", window, hot_documents
    ).select("doc_id", "cut.*")


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 13, *, hot_documents: int = 2_000
) -> DataFrame:
    """Deduplicate ``text`` as in :func:`find_duplicate_substrings`, preserving all other columns.

    Documents that lose all their words are dropped. Those with no words to begin with are kept.
    """
    result_col = get_unused_column_name(docs, "cut")
    result = F.col(result_col)
    retained_docs = _with_dedup_result(docs, result_col, window, hot_documents).filter(
        (result.n_removed == 0) | (result.n_removed < result.n_words)
    )
    return retained_docs.withColumn("text", result.text).drop(result_col)


def _with_dedup_result(
    docs: DataFrame, result_col: str, window: int, hot_documents: int
) -> DataFrame:
    if window < 1:
        raise ValueError("A window must have at least one word.")
    docs = deduplicate_by_key(docs)
    spans = _find_duplicate_spans(select_id_and_text(docs), window, hot_documents)
    docs_with_spans = docs.join(
        spans.withColumnRenamed("spans", result_col), "doc_id", "left"
    )
    # Mark the UDF nondeterministic so Spark evaluates it once, however many of its fields are used.
    remove_spans_udf = F.arrow_udf(
        _remove_spans_batched, _DEDUP_RESULT_SCHEMA
    ).asNondeterministic()
    return docs_with_spans.select(
        docs["*"],
        remove_spans_udf(F.col("text").cast("string"), result_col).alias(result_col),
    )


def _find_duplicate_spans(
    docs: DataFrame, window: int, hot_documents: int
) -> DataFrame:
    """Return ``(doc_id, spans)``. Spans are packed as ``start << 32 | stop`` and may overlap."""
    spark = docs.sparkSession
    with Workspace(spark) as workspace:
        anchors = find_shared_ngrams(
            docs, partial(_compute_anchor_hashes, window=window), _BYTES_PER_ANCHOR
        )
        anchors = workspace.table(anchors.filter(F.size("grams") > 0).drop("n_grams"))
        n_passages = anchors.agg(F.sum(F.size("holders"))).first()[0] or 0
        n_shards = compute_num_groups(spark, n_passages, _SHARD_PASSAGES)
        assign_shards = partial(
            _shard_passages,
            window=window,
            hot_documents=hot_documents,
            n_shards=n_shards,
        )
        passages = docs.join(anchors, "doc_id").mapInArrow(
            assign_shards, _PASSAGE_SCHEMA
        )

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from _search_shard(batches, window)

        spans = spread(passages, "shard", n_shards).applyInArrow(search, _SPAN_SCHEMA)
        packed_span = F.shiftleft(F.col("start").cast("long"), 32) + F.col("stop")
        # A document's spans are in different shards, so map-side aggregation would not help.
        spans_by_doc = spans.select("doc_id", packed_span.alias("span")).repartition(
            "doc_id"
        )
        return materialize_table(
            spans_by_doc.groupBy("doc_id").agg(F.collect_list("span").alias("spans"))
        )


class _Windows:
    """Sliding windows over texts, each with its ``row``, ``first`` word index and ``anchor``."""

    def __init__(self, texts: pa.Array, window: int) -> None:
        self.words = WordSpans(texts)
        self.word_hashes = self.words.hashes()
        self.first = self.words.gram_starts(window)
        self.row = np.repeat(
            np.arange(len(texts)), np.maximum(self.words.counts - window + 1, 0)
        )
        n_grams = min(_NGRAMS_PER_WINDOW, (window + 1) // 2)
        minimizers = hash_ngrams(self.word_hashes, window - n_grams + 1)
        for _ in range(n_grams - 1):
            minimizers = np.minimum(minimizers[:-1], minimizers[1:])
        self.anchor = mix_bits(minimizers[self.first])


def _compute_anchor_hashes(
    texts: pa.Array, window: int
) -> tuple[np.ndarray, np.ndarray]:
    windows = _Windows(texts, window)
    run_starts = find_run_offsets(windows.row, windows.anchor)[:-1]
    return windows.anchor[run_starts], np.bincount(
        windows.row[run_starts], minlength=len(texts)
    )


class _HotPassageCache:
    """Per-task cache of the smallest document id seen for each frequently occurring passage."""

    def __init__(self) -> None:
        self._earliest: dict[str, int] = {}
        self._bytes = 0

    def later_copies(self, texts: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the ``texts`` that are hot and were seen with a smaller document id."""
        if self._bytes > _PASSAGE_CACHE_BYTES:
            self._earliest, self._bytes = {}, 0
        distinct_texts, text_idx, min_doc_ids = _deduplicate_passages(texts, doc_ids)
        is_hot = (
            np.bincount(text_idx, minlength=len(distinct_texts))
            > _HOT_PASSAGE_THRESHOLD
        )
        for i, text in zip(
            np.flatnonzero(is_hot), distinct_texts.filter(is_hot).to_pylist()
        ):
            self._bytes += 0 if text in self._earliest else len(text) + 100
            min_doc_ids[i] = min(
                min_doc_ids[i], self._earliest.get(text, min_doc_ids[i])
            )
            self._earliest[text] = min_doc_ids[i]
        return is_hot[text_idx] & (doc_ids > min_doc_ids[text_idx])


def _deduplicate_passages(
    texts: pa.Array, doc_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct texts, each row's index into them, and each text's smallest doc id."""
    encoded = texts.dictionary_encode()
    text_idx = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, text_idx, doc_ids)
    return encoded.dictionary, text_idx, min_doc_ids


def _shard_passages(
    batches: Iterable[pa.RecordBatch], window: int, hot_documents: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Split documents into passages and assign shards. Null text marks a known duplicate."""
    hot_passages = _HotPassageCache()
    for batch in split_text_batches(batches):
        windows = _Windows(batch["text"], window)
        doc_ids = batch["doc_id"].to_numpy()
        row, first_word, lengths, shard_keys = _find_candidate_passages(
            windows, batch, window, hot_documents
        )
        words = windows.words.strings().take(concat_ranges(first_word, lengths))
        texts = pc.binary_join(
            to_list_array(words, lengths_to_offsets(lengths)), " "
        ).dictionary_encode()
        start = first_word - windows.words.bounds[row]
        spans = _build_span_batch(doc_ids[row], start, start + lengths)

        first_idx, repeat_offsets = _fold(row << 32 | texts.indices.to_numpy(), start)
        spans = spans.take(first_idx).append_column("echoes", repeat_offsets)
        is_duplicate = hot_passages.later_copies(texts, doc_ids[row])[first_idx]
        search_idx = first_idx[~is_duplicate]
        yield _build_passage_batch(
            spans.filter(~is_duplicate),
            texts.take(search_idx),
            shard_keys[search_idx],
            n_shards,
        )
        duplicates = _expand_spans(spans.filter(is_duplicate))
        duplicates = duplicates.append_column(
            "echoes", pa.nulls(len(duplicates), repeat_offsets.type)
        )
        doc_id_hashes = mix_bits(duplicates["doc_id"].to_numpy().astype(np.uint64))
        yield _build_passage_batch(
            duplicates, pa.nulls(len(duplicates)), doc_id_hashes, n_shards
        )


def _fold(keys: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
    """Return each key's first row index and the relative start offsets of its remaining rows."""
    order = keys.argsort(stable=True)
    run_offsets = find_run_offsets(keys[order])
    first_idx = order[run_offsets[:-1]]
    distances = (
        starts[order] - np.repeat(starts[first_idx], np.diff(run_offsets))
    ).astype(np.int32)
    return first_idx, to_list_array(
        distances[distances > 0], run_offsets - np.arange(len(run_offsets))
    )


def _expand_spans(spans: pa.RecordBatch) -> pa.RecordBatch:
    """Add a span for each repeat in ``echoes``, then merge overlapping or adjacent spans."""
    distances, offsets = from_list_array(spans["echoes"])
    row = np.append(np.arange(len(spans)), offsets_to_row_indices(offsets))
    shift = np.pad(distances, (len(spans), 0))
    doc_id, start, stop = (
        spans[name].to_numpy()[row] for name in ("doc_id", "start", "stop")
    )
    return _build_span_batch(*_merge_intervals(doc_id, start + shift, stop + shift))


def _find_candidate_passages(
    windows: _Windows, batch: pa.RecordBatch, window: int, hot_documents: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, first word, length and shard key of each passage with a shared anchor."""
    shared_anchors = from_list_array(batch["grams"])[0].view(np.uint64) & HASH_MASK
    anchor_idx = pc.index_in(windows.anchor & HASH_MASK, pa.array(shared_anchors))
    doc_freqs = (
        pc.list_flatten(batch["holders"]).take(anchor_idx).fill_null(0).to_numpy()
    )
    shard_keys = windows.anchor
    is_hot = doc_freqs > hot_documents
    if is_hot.any():
        shard_keys = np.where(
            is_hot, hash_ngrams(windows.word_hashes, window)[windows.first], shard_keys
        )
    # Periodic text keeps the same anchor, so split long runs to bound the passage length.
    starts = np.flatnonzero(
        get_positions_in_runs(windows.row, shard_keys) % _NGRAMS_PER_WINDOW == 0
    )
    lengths = np.diff(starts, append=len(shard_keys)) + window - 1
    is_shared = doc_freqs[starts] > 0
    starts = starts[is_shared]
    return (
        windows.row[starts],
        windows.first[starts],
        lengths[is_shared],
        shard_keys[starts],
    )


def _search_shard(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    hot_passages = _HotPassageCache()
    candidate_batches = []
    for batch in batches:
        batch = batch.select(["doc_id", "start", "stop", "echoes", "text"])
        yield batch.filter(batch["text"].is_null()).drop_columns(["echoes", "text"])
        batch = batch.drop_null()
        is_duplicate = hot_passages.later_copies(
            batch["text"], batch["doc_id"].to_numpy()
        )
        yield _expand_spans(batch.filter(is_duplicate))
        candidate_batches.append(batch.filter(~is_duplicate))
    passages = pa.concat_batches(candidate_batches)
    if len(passages):
        yield _find_long_matches(passages, window)


def _find_long_matches(passages: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return spans of at least ``window`` words that occur in an earlier document in the shard."""
    doc_ids = passages["doc_id"].to_numpy()
    distinct_texts, text_idx, min_doc_ids = _deduplicate_passages(
        passages["text"], doc_ids
    )
    words = WordSpans(distinct_texts)
    symbols = words.strings().dictionary_encode().indices.to_numpy() + 1
    index = FMIndex(symbols, words.bounds, min_doc_ids)

    # All later documents containing a passage get the same result, so query once for all of them.
    query_keys = 2 * text_idx + (doc_ids > min_doc_ids[text_idx])
    _, query_rows, row_to_query = np.unique(
        query_keys, return_index=True, return_inverse=True
    )
    starts = words.bounds[text_idx[query_rows]]
    stops = words.bounds[text_idx[query_rows] + 1]
    query_idx, match_starts, match_stops = _find_matched_ranges(
        index, symbols, starts, stops, doc_ids[query_rows], window
    )

    offsets = np.searchsorted(query_idx, np.arange(len(query_rows) + 1))
    counts = np.diff(offsets)[row_to_query]
    row = offsets_to_row_indices(lengths_to_offsets(counts))
    match_idx = concat_ranges(offsets[row_to_query], counts)
    start = passages["start"].to_numpy()[row]
    matches = _build_span_batch(
        doc_ids[row], start + match_starts[match_idx], start + match_stops[match_idx]
    )
    return _expand_spans(matches.append_column("echoes", passages["echoes"].take(row)))


def _find_matched_ranges(
    index: FMIndex,
    symbols: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    doc_ids: np.ndarray,
    window: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted passage indices and word ranges for matches of at least ``window`` words."""
    # A passage that matches in full does not need to be searched from other end positions.
    lengths = index.matching_statistics(symbols, starts, stops, doc_ids)
    n_prefixes = np.where(lengths < stops - starts, stops - starts - window, 0)
    prefix_rows = offsets_to_row_indices(lengths_to_offsets(n_prefixes))
    prefix_stops = concat_ranges(starts + window, n_prefixes)
    prefix_match_lengths = index.matching_statistics(
        symbols, starts[prefix_rows], prefix_stops, doc_ids[prefix_rows]
    )

    row = np.append(np.arange(len(starts)), prefix_rows)
    lengths = np.append(lengths, prefix_match_lengths)
    stop = np.append(stops, prefix_stops) - starts[row]
    is_match = lengths >= window
    return _merge_intervals(row[is_match], (stop - lengths)[is_match], stop[is_match])


def _remove_spans_batched(texts: pa.Array, spans: pa.Array) -> pa.Array:
    slices = split_by_size(estimate_text_sizes(texts), SLICE_BYTES)
    return pa.concat_arrays(
        [_remove_spans(texts[rows], spans[rows]) for rows in slices]
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    packed, offsets = from_list_array(spans)
    row, start, stop = _merge_intervals(
        offsets_to_row_indices(offsets), packed >> 32, packed & 0xFFFFFFFF
    )
    offsets = np.searchsorted(row, np.arange(len(texts) + 1))

    words, (data, text_offsets) = WordSpans(texts), from_string_array(texts)
    word_starts = np.append(words.starts, len(data))
    start_byte = word_starts[words.bounds[row] + start]
    stop_byte = np.minimum(word_starts[words.bounds[row] + stop], text_offsets[row + 1])
    boundaries = np.column_stack([start_byte, stop_byte]).ravel()
    segment_lengths = np.diff(boundaries, prepend=0, append=len(data))
    retained_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    deduped_texts = to_string_array(
        retained_bytes,
        text_offsets - lengths_to_offsets(stop_byte - start_byte)[offsets],
    )
    removed_spans = (
        _build_span_batch(row, start, stop).drop_columns("doc_id").to_struct_array()
    )
    return pa.record_batch(
        {
            "text": pc.if_else(texts.is_valid(), deduped_texts, None),
            "n_words": words.counts,
            "n_removed": row_sums(stop - start, offsets),
            "spans": to_list_array(removed_spans, offsets),
        }
    ).to_struct_array()


def _merge_intervals(
    group_ids: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort intervals and merge overlapping or adjacent ones within each group."""
    order = np.lexsort((start, group_ids))
    group_ids, start = group_ids[order], start[order]
    group_offset = offsets_to_row_indices(find_run_offsets(group_ids)) << 32
    max_stop = np.maximum.accumulate(group_offset + stop[order])
    is_boundary = np.ones(len(group_ids) + 1, bool)
    is_boundary[1:-1] = (group_offset + start)[1:] > max_stop[:-1]
    return (
        group_ids[is_boundary[:-1]],
        start[is_boundary[:-1]],
        (max_stop - group_offset)[is_boundary[1:]],
    )


def _build_span_batch(
    doc_id: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> pa.RecordBatch:
    columns = [doc_id, start.astype(np.int32), stop.astype(np.int32)]
    return pa.record_batch(columns, ["doc_id", "start", "stop"])


def _build_passage_batch(
    spans: pa.RecordBatch, texts: pa.Array, shard_keys: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    passages = spans.append_column("text", texts.cast(pa.string()))
    return passages.append_column(
        "shard", pa.array((shard_keys % n_shards).astype(np.int32))
    )
