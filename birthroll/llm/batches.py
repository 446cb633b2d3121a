"""Helpers for the Arrow batches and ragged NumPy arrays that tasks work on.

A ragged array is a flat array of values and ``bounds``: row ``i`` is ``bounds[i]:bounds[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of rows with these lengths."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """The row of every value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of every row, which is 0 for an empty one."""
    sums = np.zeros(len(bounds) - 1, np.result_type(values, np.int64))
    filled = np.diff(bounds) > 0
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=sums.dtype)
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All the ranges ``start:start + length``, one after another."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The bounds of the runs in which all ``keys`` stay the same."""
    changes = np.ones(len(keys[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(changes)


def get_positions_in_runs(*keys: np.ndarray) -> np.ndarray:
    """Every value's place, from 0, in its run of equal ``keys``."""
    lengths = np.diff(find_run_offsets(*keys))
    return concat_ranges(np.zeros_like(lengths), lengths)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """A ragged array as an Arrow column."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values and bounds of an Arrow column of lists; a null list is an empty row."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths)


def from_string_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes and bounds of an Arrow column of strings; a null is an empty row."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_string_array(data: np.ndarray, bounds: np.ndarray) -> pa.StringArray:
    """A ragged array of UTF-8 bytes as an Arrow column, without a copy of the bytes."""
    offsets = pa.py_buffer(bounds.astype(np.int32))
    return pa.StringArray.from_buffers(len(bounds) - 1, offsets, pa.py_buffer(data))


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Runs of rows whose ``sizes`` add up to at most ``limit``; a larger row stands alone."""
    bounds, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def estimate_text_sizes(texts: pa.Array) -> np.ndarray:
    """The bytes of each text, plus some for its row so that empty texts count too."""
    return pc.binary_length(texts).fill_null(0).to_numpy() + 64


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that each part has about ``limit`` bytes of ``text``."""
    for batch in batches:
        for rows in split_by_size(estimate_text_sizes(batch["text"]), limit):
            yield batch[rows]


def map_texts(
    texts: pa.Array, compute: Callable[[pa.Array], np.ndarray], limit: int = SLICE_BYTES
) -> pa.Array:
    """Compute a value per text, on about ``limit`` bytes at a time."""
    parts = [
        compute(texts[rows])
        for rows in split_by_size(estimate_text_sizes(texts), limit)
    ]
    return pa.array(np.concatenate(parts or [compute(texts)]))
