"""Tokenizers that encode each distinct pre-token instead of every occurrence.

A pre-token is a span of text whose boundaries no token crosses, usually a word and its leading
whitespace. A text's tokens are the concatenated tokens of its pre-tokens, and a corpus has
relatively few distinct pre-tokens.
"""

from __future__ import annotations

import json
import os
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property, reduce
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from birthroll.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    from_string_array,
    to_string_array,
)
from birthroll.llm.words import read_padded_uint64, mix_bits

_SLOT_BITS = 21
_KEY_WORDS = 3
_REMEMBERED_IDS = 1 << 24
_JOINED_PRETOKENS = 32
_PROBE_TEXT = "  Two words,\nit's 1.5  été.\r\n\n \u2581 a\u00a0 \t b\u3002 \n"


class Tokenizer(ABC):
    """A picklable wrapper around a vocabulary file's content. Each task loads it once."""

    def __init__(self, content: bytes) -> None:
        self.content = content

    def __getstate__(self) -> dict:
        return {"content": self.content}

    def split(self, texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
        """Return the pre-tokens of all ``texts`` and each text's offsets into them."""
        data, offsets = from_string_array(texts)
        is_boundary = np.append(self._cuts(data), True)
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary)
        return to_string_array(data, starts), np.searchsorted(starts, offsets)

    def encode_pretokens(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode pre-tokens as they would be within a text, returning token ids and offsets."""
        return _to_ragged_array(self.encode_texts(_to_python_strings(pretokens)))

    @abstractmethod
    def encode_texts(self, texts: Sequence[str]) -> list[list[int]]:
        """Encode whole texts with the underlying library, without adding special tokens."""

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the spaces and line feeds that follow a known non-whitespace character.

        Non-ASCII whitespace and SentencePiece's space marker have UTF-8 lead byte C2 or E1 to E3.
        """
        padded = np.pad(data, (3, 0))
        may_follow_space = (padded[2:-1] <= 32) | (padded[1:-2] == 0xC2)
        may_follow_space |= padded[:-3] - np.uint8(0xE1) < 3
        return ((data == 32) | (data == 10)) & ~may_follow_space


class _JsonTokenizer(Tokenizer):
    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        backend = tokenizers.Tokenizer.from_buffer(self.content)
        backend.no_truncation()
        backend.no_padding()
        return backend

    def encode_texts(self, texts: Sequence[str]) -> list[list[int]]:
        encodings = self._library.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


class _ByteLevelTokenizer(_JsonTokenizer):
    """A tokenizer that covers every input byte and never merges letters with a trailing non-letter."""

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        sizes = {
            token_id: len(token)
            for token, token_id in self._library.get_vocab().items()
        }
        for token_id, added_token in self._library.get_added_tokens_decoder().items():
            sizes[token_id] = len(added_token.content.encode())
        return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])

    def encode_pretokens(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Concatenate adjacent pre-tokens that cannot merge to amortize the per-text overhead.
        data, offsets = from_string_array(pretokens)
        needs_break = ~np.append(self._cuts(data), False)[offsets]
        needs_break[::_JOINED_PRETOKENS] = True
        ids, _ = _to_ragged_array(
            self.encode_texts(
                _to_python_strings(to_string_array(data, offsets[needs_break]))
            )
        )
        token_offsets = lengths_to_offsets(self._token_bytes[ids])
        if token_offsets[-1] != len(data):
            raise ValueError(
                "A byte-level vocabulary must have a token for every byte."
            )
        return ids, np.searchsorted(token_offsets, offsets)

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Also split Latin letters from a following comma or period, or a preceding lone line feed."""
        is_boundary = super()._cuts(data)
        is_letter = (data | 32) - np.uint8(ord("a")) < 26
        # All characters with lead byte C3 are letters, except the multiplication and division signs.
        is_accented = (data[:-1] == 0xC3) & (data[1:] | 32 != 0xB7)
        is_letter[:-1] |= is_accented
        is_letter[1:] |= is_accented
        after_line_feed = is_boundary[:-1] & (data[:-1] == 10) & is_letter[1:]
        is_boundary[1:] |= after_line_feed | is_letter[:-1] & (
            (data[1:] == 44) | (data[1:] == 46)
        )
        return is_boundary


class _SentencePieceTokenizer(Tokenizer):
    @cached_property
    def _library(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)

    def split(self, texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
        # SentencePiece prepends a space to every non-empty text.
        prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
        return super().split(pc.if_else(pc.equal(texts, ""), texts, prefixed))

    def encode_pretokens(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # A line feed never merges into a piece, so it separates the prepended space from the pre-token.
        prefix_length = len(self._library.encode("\n"))
        encoded = self.encode_texts(
            _to_python_strings(pc.binary_replace_slice(pretokens, 0, 0, "\n"))
        )
        return _to_ragged_array([ids[prefix_length:] for ids in encoded])

    def encode_texts(self, texts: Sequence[str]) -> list[list[int]]:
        return self._library.encode(list(texts), num_threads=1)


def load_tokenizer(file: str, folder: str | None = None) -> Tokenizer:
    """Load a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file.

    A relative ``file`` is resolved against ``folder``, which defaults to ``$TOKENIZER_DIR``. Only
    the driver needs the file. Raises ``ValueError`` if tokens cross pre-token boundaries.
    """
    path = Path(folder or os.environ.get("TOKENIZER_DIR", "")) / file
    content = path.read_bytes()
    if path.suffix == ".model":
        tokenizer = _SentencePieceTokenizer(content)
    else:
        config = json.loads(content)
        pretokenizer_type = (
            None
            if config["normalizer"]
            else (config["pre_tokenizer"] or {}).get("type")
        )
        tokenizer = (
            _ByteLevelTokenizer if pretokenizer_type == "ByteLevel" else _JsonTokenizer
        )(content)
    ids, _ = Encoder(tokenizer).encode(pa.array([_PROBE_TEXT]))
    if [ids.tolist()] != tokenizer.encode_texts([_PROBE_TEXT]):
        raise ValueError(
            f"The tokens of {path} do not keep to the boundaries of words."
        )
    return tokenizer


class Encoder:
    """Encodes batches of texts, caching the token ids of short pre-tokens in a fixed-size hash table.

    Each slot stores the full bytes of the last pre-token that hashed to it, and the span of its
    token ids packed as ``start << 32 | length``.
    """

    def __init__(self, tokenizer: Tokenizer, end_id: int | None = None) -> None:
        self.tokenizer = tokenizer
        self.end_id = end_id
        self._forget()

    def __reduce__(self) -> tuple:
        return Encoder, (self.tokenizer, self.end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and offsets of ``texts``, appending ``end_id`` to each if it is set."""
        pretokens, offsets = self.tokenizer.split(texts)
        spans = self._places_of(pretokens)
        lengths = spans & 0xFFFFFFFF
        ids = self._ids[concat_ranges(spans >> 32, lengths)]
        offsets = lengths_to_offsets(lengths)[offsets]
        if self.end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _forget(self) -> None:
        self._table = np.zeros((1 << _SLOT_BITS, _KEY_WORDS + 1), np.uint64)
        self._ids, self._n_ids = np.empty(_REMEMBERED_IDS, "<u4"), 0

    def _places_of(self, pretokens: pa.Array) -> np.ndarray:
        data, offsets = from_string_array(pretokens)
        if self._n_ids + len(data) > len(self._ids):
            self._forget()
        starts, sizes = offsets[:-1], np.diff(offsets)
        key = [
            read_padded_uint64(data, starts, sizes, 8 * word)
            for word in range(_KEY_WORDS)
        ]
        key[-1] |= sizes.astype(np.uint64) << 56
        slots = mix_bits(reduce(lambda acc, word: 1_000_003 * acc ^ word, key))
        slots = (slots >> 64 - _SLOT_BITS).view(np.int64)

        *cached_key, spans = self._table.take(slots, axis=0).T
        key_mismatch = np.logical_or.reduce(
            [cached != word for cached, word in zip(cached_key, key)]
        )
        misses = np.flatnonzero(key_mismatch | (sizes >= 8 * _KEY_WORDS))
        spans[misses] = self._learn(pretokens.take(misses))
        cacheable = misses[sizes[misses] < 8 * _KEY_WORDS]
        self._table[slots[cacheable]] = np.column_stack(
            [column[cacheable] for column in (*key, spans)]
        )
        return spans.astype(np.int64)

    def _learn(self, pretokens: pa.Array) -> np.ndarray:
        dict_array = pretokens.dictionary_encode()
        ids, offsets = self.tokenizer.encode_pretokens(dict_array.dictionary)
        start, self._n_ids = self._n_ids, self._n_ids + len(ids)
        if self._n_ids > len(self._ids):
            self._ids = np.resize(self._ids, self._n_ids)
        self._ids[start : self._n_ids] = ids
        return ((start + offsets[:-1]) << 32 | np.diff(offsets))[
            dict_array.indices.to_numpy()
        ]


def to_id_bytes(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Serialize rows of token ids to a binary column of little-endian unsigned 32-bit integers."""
    return to_string_array(
        ids.astype("<u4", copy=False).view(np.uint8), 4 * offsets
    ).view(pa.binary())


def _to_python_strings(texts: pa.Array) -> list[str]:
    return texts.to_numpy(zero_copy_only=False).tolist()


def _to_ragged_array(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    offsets = lengths_to_offsets(np.fromiter(map(len, rows), np.int64, len(rows)))
    return np.fromiter(chain.from_iterable(rows), "<u4", offsets[-1]), offsets
