"""A compressed FM-index over word sequences (Ferragina and Manzini, 2000).

All operations are vectorized, so the texts in a batch are searched together.
"""

from __future__ import annotations

import numpy as np

from birthroll.llm.batches import (
    lengths_to_offsets,
    offsets_to_row_indices,
    find_run_offsets,
)


class WaveletTree:
    """A wavelet tree over symbols ``0..n``, all of which must occur in the sequence.

    Each node splits its symbol range at the frequency-weighted median, so frequent symbols have
    short paths and storage per symbol is close to the entropy. The bits of all nodes are stored in
    a single bit vector with a rank directory.
    """

    def __init__(self, sequence: np.ndarray) -> None:
        offsets = lengths_to_offsets(np.bincount(sequence, minlength=2))
        low = np.array([0])
        high = np.array([len(offsets) - 1])
        starts = np.array([0])
        n_nodes, n_bits, n_ones = 1, 0, 0
        levels = []
        while len(low):
            median = np.searchsorted(offsets, (offsets[low] + offsets[high]) // 2)
            split = median.clip(low + 1, high - 1)
            bits = sequence >= np.repeat(split, offsets[high] - offsets[low])
            ones_before = (
                n_ones + lengths_to_offsets(offsets[high] - offsets[split])[:-1]
            )
            n_bits = n_bits + len(bits)
            n_ones = n_ones + np.count_nonzero(bits)

            # The next level stores all left children, then all right children, excluding leaves.
            low = np.append(low, split)
            high = np.append(split, high)
            sizes = offsets[high] - offsets[low]
            is_internal = high - low > 1
            child_starts = np.where(
                is_internal,
                n_bits + lengths_to_offsets(sizes * is_internal)[:-1],
                offsets[low],
            )
            shift = child_starts - np.append(starts - ones_before, ones_before)
            child = np.where(
                is_internal, n_nodes + lengths_to_offsets(is_internal)[:-1], -1
            )
            levels.append((bits, split, _interleave(child), _interleave(shift)))
            sequence = np.append(sequence[~bits], sequence[bits])[
                np.repeat(is_internal, sizes)
            ]
            low = low[is_internal]
            high = high[is_internal]
            starts = child_starts[is_internal]
            n_nodes += len(low)

        bits, self._split, self._child, self._shift = map(np.concatenate, zip(*levels))
        padded_bits = np.pad(bits, (0, 64 - n_bits % 64))
        self._words = np.packbits(padded_bits, bitorder="little").view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.n_bits = n_bits

    def sorted_places(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Compute the LF-mapping, ``C[symbol] + rank(symbol, position)``.

        ``C`` counts the occurrences of all smaller symbols, and ``rank`` counts those of the symbol
        before the position. ``positions`` has one column per symbol and any number of rows.
        """
        result = np.empty_like(positions)
        active = np.arange(len(symbols))
        node = np.zeros(len(symbols), np.int64)
        while len(active):
            go_right = symbols >= self._split[node]
            edge = 2 * node + go_right
            ones = self._rank(positions)
            positions = np.where(go_right, ones, positions - ones) + self._shift[edge]
            node = self._child[edge]
            if node.min() < 0:
                done = np.flatnonzero(node < 0)
                remaining = np.flatnonzero(node >= 0)
                result[:, active[done]] = positions.take(done, axis=1)
                active = active[remaining]
                node = node[remaining]
                symbols = symbols[remaining]
                positions = positions.take(remaining, axis=1)
        return result

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        prefix_bits = self._words[word_idx] << (64 - (positions & 63)).view(np.uint64)
        return self._ones_before[word_idx] + np.bitwise_count(prefix_bits)


def _interleave(halves: np.ndarray) -> np.ndarray:
    return halves.reshape(2, -1).T.ravel()


class FMIndex:
    """An FM-index over texts tagged with document ids. Symbols must start at 1 and have no gaps.

    The texts themselves are not stored. The index holds only a wavelet tree of their
    Burrows-Wheeler transform and a segment tree for finding the minimum document id in a suffix
    range.
    """

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray
    ) -> None:
        text = np.insert(symbols, offsets[1:], 0)
        terminated_offsets = offsets + np.arange(len(offsets))
        text_idx = offsets_to_row_indices(terminated_offsets)
        suffixes = _build_suffix_array(text, terminated_offsets[text_idx + 1] - 1)
        self.transform = WaveletTree(text[suffixes - 1])
        self._doc_ids, ranks = np.unique(doc_ids, return_inverse=True)
        self._earliest = [
            ranks.astype(np.min_scalar_type(len(ranks)))[text_idx[suffixes]]
        ]
        while len(level := self._earliest[-1]) > 1:
            self._earliest.append(np.minimum(level[:-1:2], level[1::2]))

    def matching_statistics(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        doc_ids: np.ndarray,
    ) -> np.ndarray:
        """Return the length of the longest suffix of each ``symbols[start:stop]`` that occurs in a
        document with a smaller id than its own, using backward search."""
        lengths = np.zeros(len(starts), np.int64)
        limits = np.searchsorted(self._doc_ids, doc_ids)
        active = np.flatnonzero(starts < stops)
        suffix_ranges = np.tile([[0], [len(self._earliest[0])]], len(active))
        while len(active):
            positions = stops[active] - lengths[active] - 1
            suffix_ranges = self.transform.sorted_places(
                symbols[positions], suffix_ranges
            )
            matched = self._any_below(*suffix_ranges, limits[active])
            lengths[active] += matched
            remaining = np.flatnonzero(matched & (positions > starts[active]))
            active = active[remaining]
            suffix_ranges = suffix_ranges.take(remaining, axis=1)
        return lengths

    def _any_below(
        self, low: np.ndarray, high: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        found = np.zeros(len(low), bool)
        active = np.arange(len(low))
        remaining = np.flatnonzero(low < high)
        for level in self._earliest:
            if not len(remaining):
                break
            active = active[remaining]
            low = low[remaining]
            high = high[remaining]
            below_limit = np.minimum(level[low], level[high - 1]) < limits[active]
            found[active] = below_limit
            low, high = (low + 1) >> 1, high >> 1
            remaining = np.flatnonzero(~below_limit & (low < high))
        return found


def _build_suffix_array(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each suffix ends at its text's separator."""
    positions = np.arange(len(text))
    ranks = text.astype(np.int64)
    prefix_length = 1
    max_length = (ends - positions).max()
    while True:
        keys = ranks << 32 | ranks[np.minimum(positions + prefix_length, ends)]
        order = keys.argsort()
        prefix_length = 2 * prefix_length
        if prefix_length >= max_length:
            return order
        ranks[order] = offsets_to_row_indices(find_run_offsets(keys[order]))
