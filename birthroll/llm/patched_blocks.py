"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are encoded in blocks of 128; the last block is padded with its final value. Block layout::

    base        4 bytes           block minimum, subtracted from each value to give its delta
    width       1 byte            bit width of the delta at the chosen percentile
    exceptions  1 byte            number of deltas that exceed that width
    high_size   1 byte            bytes used for the high bits of each exception
    planes      16 x width        bit planes: bit 0 of every delta, then bit 1, and so on
    patches     exceptions x (1 + high_size)    each exception's position and high bits

All fields are little-endian. Given the block offsets, any block can be decoded independently.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from birthroll.llm.batches import lengths_to_offsets, get_positions_in_runs

BLOCK_SIZE = 128
_PLANE_BYTES = BLOCK_SIZE // 8
_HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_size", "u1")]
)


def encode_blocks(
    values: np.ndarray, percentile: float = 90
) -> tuple[bytes, np.ndarray]:
    """Encode ``values`` and return the encoded bytes and the byte offset of each block."""
    if not len(values):
        return b"", np.empty(0, np.int64)
    blocks = np.pad(
        values.astype("<u4", copy=False), (0, -len(values) % BLOCK_SIZE), "edge"
    )
    blocks = blocks.reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks, axis=1)
    base = sorted_blocks[:, 0]
    blocks -= base[:, None]
    width = _bit_length(
        sorted_blocks[:, round((BLOCK_SIZE - 1) * percentile / 100)] - base
    )
    overflow = blocks >> width[:, None]
    block_idx, positions = np.divmod(np.flatnonzero(overflow > 0), BLOCK_SIZE)

    headers = np.empty(len(blocks), _HEADER_DTYPE)
    headers["base"], headers["width"] = base, width
    headers["exceptions"] = np.bincount(block_idx, minlength=len(blocks))
    headers["high_size"] = (_bit_length(sorted_blocks[:, -1] - base) - width + 7) // 8
    patch_bytes = headers["exceptions"] * (1 + headers["high_size"].astype(np.int64))
    offsets = lengths_to_offsets(_planes_end(headers) + patch_bytes)
    starts = offsets[:-1]

    data = np.zeros(offsets[-1] + _PLANE_BYTES, np.uint8)
    _sliding_byte_windows(data, _HEADER_DTYPE.itemsize)[starts] = headers.view(
        np.uint8
    ).reshape(len(blocks), -1)
    for bit in range(width.max()):
        if bit % 8 == 0:
            byte = (blocks >> bit).astype(np.uint8)
        planes = np.packbits(byte & (1 << bit % 8), bitorder="little").reshape(
            -1, _PLANE_BYTES
        )
        has_plane = width > bit
        _sliding_byte_windows(data, _PLANE_BYTES)[
            _plane_starts(starts[has_plane], bit)
        ] = planes[has_plane]
    patch_offsets = _patch_starts(starts, headers, block_idx)
    high_bits = overflow[block_idx, positions]
    data[patch_offsets] = positions
    for byte_idx in range(headers["high_size"].max()):
        has_byte = headers["high_size"][block_idx] > byte_idx
        data[patch_offsets[has_byte] + 1 + byte_idx] = (
            high_bits[has_byte] >> 8 * byte_idx
        ).astype(np.uint8)
    return data[: offsets[-1]].tobytes(), starts


def decode_blocks(encoded: bytes, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at byte offsets ``starts`` into a flat array with 128 values per block."""
    data = np.pad(np.frombuffer(encoded, np.uint8), (0, _PLANE_BYTES))
    headers = (
        _sliding_byte_windows(data, _HEADER_DTYPE.itemsize)[starts]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    width = headers["width"]
    blocks = np.zeros((len(starts), BLOCK_SIZE), "<u4")
    for first_bit in range(0, width.max(initial=0), 8):
        byte = np.zeros(blocks.size, np.uint8)
        for bit in range(first_bit, first_bit + 8):
            planes = np.zeros((len(starts), _PLANE_BYTES), np.uint8)
            has_plane = width > bit
            planes[has_plane] = _sliding_byte_windows(data, _PLANE_BYTES)[
                _plane_starts(starts[has_plane], bit)
            ]
            byte += np.unpackbits(planes, bitorder="little") * np.uint8(1 << bit % 8)
        blocks |= byte.reshape(-1, BLOCK_SIZE).astype(np.uint32) << first_bit

    block_idx = np.repeat(np.arange(len(starts)), headers["exceptions"])
    patch_offsets = _patch_starts(starts, headers, block_idx)
    high_bits = np.zeros(len(block_idx), np.uint32)
    for byte_idx in range(headers["high_size"].max(initial=0)):
        has_byte = headers["high_size"][block_idx] > byte_idx
        high_bits[has_byte] |= (
            data[patch_offsets[has_byte] + 1 + byte_idx].astype(np.uint32)
            << 8 * byte_idx
        )
    blocks[block_idx, data[patch_offsets]] |= high_bits << width[block_idx]
    blocks += headers["base"][:, None]
    return blocks.ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.uint32)


def _sliding_byte_windows(data: np.ndarray, size: int) -> np.ndarray:
    """Return a writable view whose row ``i`` is ``data[i : i + size]``."""
    return sliding_window_view(data, size, writeable=True)


def _plane_starts(starts: np.ndarray, bit: int) -> np.ndarray:
    return starts + _HEADER_DTYPE.itemsize + _PLANE_BYTES * bit


def _planes_end(headers: np.ndarray) -> np.ndarray:
    return _HEADER_DTYPE.itemsize + _PLANE_BYTES * headers["width"].astype(np.int64)


def _patch_starts(
    starts: np.ndarray, headers: np.ndarray, block_idx: np.ndarray
) -> np.ndarray:
    first_patch = (starts + _planes_end(headers))[block_idx]
    return first_patch + get_positions_in_runs(block_idx) * (
        1 + headers["high_size"][block_idx]
    )
