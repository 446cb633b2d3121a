"""Word splitting and 64-bit n-gram hashing for batches of texts.

A word is a run of characters other than the space and the ASCII control characters 9 to 13.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from birthroll.llm.batches import concat_ranges, from_string_array, to_string_array

_LONG_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values in place."""
    for multiplier in _HASH_MULTIPLIERS:
        values ^= values >> 30
        values *= multiplier
    values ^= values >> 31
    return values


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes that separate words."""
    return (data == 32) | (data - np.uint8(9) < 5)


def read_padded_uint64(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, offset: int
) -> np.ndarray:
    """Read bytes ``offset`` to ``offset + 8`` of each span of ``data`` as a zero-padded uint64."""
    windows = np.ndarray(
        len(data) + 1, "<u8", np.pad(data, (0, offset + 8)), offset, (1,)
    )
    return windows[starts] & _LOW_BYTE_MASKS.take(sizes - offset, mode="clip")


class WordSpans:
    """The byte spans of the words in a batch of texts. Null texts have no words.

    Word ``w`` is ``data[starts[w]:stops[w]]``, and the words of text ``i`` start at ``bounds[i]``.
    """

    def __init__(self, texts: pa.Array, lower_ascii: bool = False) -> None:
        data, text_offsets = from_string_array(texts)
        if lower_ascii:
            data = data | (data - np.uint8(ord("A")) < 26) * np.uint8(32)
        in_word = np.pad(~is_whitespace(data), 1)
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[text_offsets] = True
        self.data = data
        self.starts = np.flatnonzero(is_boundary & in_word[1:])
        self.stops = np.flatnonzero(is_boundary & in_word[:-1])
        self.bounds = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.bounds)

    def strings(self) -> pa.StringArray:
        """Return all words as a string array."""
        offsets = np.append(np.column_stack([self.starts, self.stops]), len(self.data))
        return to_string_array(self.data, offsets).take(
            np.arange(0, len(offsets) - 1, 2)
        )

    def hashes(self) -> np.ndarray:
        """Hash every word, reading eight bytes at a time."""
        lengths = self.stops - self.starts
        hashes = lengths.astype(np.uint64) * _GOLDEN_RATIO_64
        pending = slice(None)
        for offset in range(0, _LONG_WORD_BYTES, 8):
            chunk = read_padded_uint64(
                self.data, self.starts[pending], lengths[pending], offset
            )
            hashes[pending] = mix_bits(hashes[pending] ^ chunk)
            pending = np.flatnonzero(lengths > offset + 8)
        for word in pending:
            hashes[word] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word] : self.stops[word]]
            )
        return hashes

    def gram_starts(self, n: int) -> np.ndarray:
        """Return the starting word index of every n-gram that lies within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - n + 1, 0))


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each sliding window of ``n`` words along the last axis."""
    n_ngrams = max(word_hashes.shape[-1] - n + 1, 0)
    hashes = np.full((*word_hashes.shape[:-1], n_ngrams), n, np.uint64)
    for offset in range(n):
        hashes += word_hashes[..., offset : offset + n_ngrams]
        hashes *= _GOLDEN_RATIO_64
        hashes ^= hashes >> 32
    return hashes
