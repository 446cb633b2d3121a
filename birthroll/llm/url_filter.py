"""URL allow and block rules, matched in a single pass by a bit-parallel automaton."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from birthroll.llm.batches import from_string_array
from birthroll.llm.corpus import CachedBroadcast

Verdict = Literal["allow", "block"]

MAX_STATES = 1 << 21
_STATE_WORDS_PER_BATCH = 1 << 16
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

_BYTES = np.arange(256)
_NOT_SLASH = _BYTES != ord("/")
_IS_UTF8_CONTINUATION = _BYTES >> 6 == 2


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``.

    Both ``host`` and ``path`` support wildcards: ``?`` matches one character and ``*`` any number
    of characters, excluding slashes; ``**`` matches anything.
    """

    verdict: Verdict
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        """The rule as a glob pattern over the canonical form ``.<host>/<path>``."""
        return f"*.{self.host.translate(_ASCII_LOWER)}/{self.path}**"


class GlobAutomaton:
    """A multi-pattern glob matcher based on Shift-And (Baeza-Yates and Gonnet, 1992).

    Each pattern has one start bit and one bit per character it consumes, and all patterns are
    packed into an array of 64-bit words. The transition for each byte is
    ``state = (state << 1) & enter[byte] | state & stay[byte]``; star wildcards are self-loops.
    """

    def __init__(self, globs: Sequence[str]) -> None:
        n_states = sum(len(glob.encode()) + 1 for glob in globs)
        if n_states > MAX_STATES:
            raise ValueError(
                f"The patterns may have {MAX_STATES} bytes in all, not {n_states}."
            )
        n_words = n_states // 64 + 1
        self._enter, self._stay = np.zeros((2, 256, n_words), np.uint64)
        self._first, self._last = np.zeros((2, n_words), np.uint64)
        accept_bits, bit = [], 0
        for glob in globs:
            _set_bit(self._first, bit)
            for advance_bytes, loop_bytes in _iter_transitions(glob):
                if advance_bytes is not None:
                    bit += 1
                    _set_bit(self._enter, bit, advance_bytes)
                if loop_bytes is not None:
                    _set_bit(self._stay, bit, loop_bytes)
            _set_bit(self._last, bit)
            accept_bits.append(bit)
            bit += 1
        self._last_bits = np.array(accept_bits, np.int64)
        self._settled = self._last & np.bitwise_and.reduce(self._stay, axis=0)

    def first_match(self, texts: pa.Array) -> np.ndarray:
        """Return the index of each text's first fully matching pattern, or the pattern count if none."""
        batch_size = max(1, _STATE_WORDS_PER_BATCH // len(self._first))
        matches = np.empty(len(texts), np.int64)
        for start in range(0, len(texts), batch_size):
            accepted = (
                self._run(*from_string_array(texts[start : start + batch_size]))
                & self._last
            )
            word_index = (accepted != 0).argmax(axis=1)
            bits = accepted[np.arange(len(word_index)), word_index]
            lowest_set_bit = 64 * word_index + np.bitwise_count(
                ~bits & (bits - np.uint64(1))
            )
            pattern_index = np.searchsorted(self._last_bits, lowest_set_bit)
            matches[start : start + batch_size] = np.where(
                bits != 0, pattern_index, len(self._last_bits)
            )
        return matches

    def _run(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each text's final state, stopping early once no further byte could change it."""
        final_states = np.tile(self._first, (len(offsets) - 1, 1))
        rows = np.flatnonzero(np.diff(offsets))
        state = final_states[rows]
        positions = offsets[rows]
        while len(rows):
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state = (
                shifted & self._enter[data[positions]]
                | state & self._stay[data[positions]]
            )
            positions += 1
            is_active = (positions < offsets[rows + 1]) & (state & ~self._settled).any(
                axis=1
            )
            if not is_active.all():
                final_states[rows] = state
                rows = rows[is_active]
                state = state[is_active]
                positions = positions[is_active]
        return final_states


def _iter_transitions(
    glob: str,
) -> Iterator[tuple[np.ndarray | int | None, np.ndarray | None]]:
    """For each glob token, yield the bytes that advance the state and those that self-loop, if any."""
    for token in re.findall(rb"\*+|[^*]", glob.encode()):
        if token == b"?":
            yield _NOT_SLASH & ~_IS_UTF8_CONTINUATION, _IS_UTF8_CONTINUATION
        elif token.startswith(b"*"):
            yield None, _NOT_SLASH if token == b"*" else _BYTES
        else:
            yield token[0], None


def _set_bit(masks: np.ndarray, bit: int, *rows: np.ndarray | int) -> None:
    masks[*rows, bit // 64] |= np.uint64(1 << bit % 64)


def classify_urls(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    default: Verdict = "allow",
    url_column: str = "url",
) -> DataFrame:
    """Add each URL's ``host``, ``path``, matching ``rule`` and ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends before ``?`` or
    ``#``. The longest matching rule applies, with ties resolved in favor of block rules and then
    by input order. If no rule matches, the verdict is ``default``. Rules are limited to 2 MiB in
    total, which bounds the size of the broadcast masks.

    Every row is kept and classified independently, without a shuffle. A null URL, or one without
    ``://``, gets an empty host and path. Existing columns with these four names are overwritten.
    """
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
    )
    outcomes = pa.array(
        [*[(rule.name, rule.verdict) for rule in sorted_rules], (None, default)],
        pa.struct({"rule": pa.string(), "verdict": pa.string()}),
    )
    automaton = CachedBroadcast(
        pages.sparkSession, GlobAutomaton([rule.glob for rule in sorted_rules])
    )

    @F.arrow_udf("rule string, verdict string")
    def match_rules(canonical_urls: pa.Array) -> pa.Array:
        return outcomes.take(automaton.value.first_match(canonical_urls))

    url = F.coalesce(F.col(url_column).cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed_df = pages.withColumns({"host": host, "path": path})
    classified_df = parsed_df.withColumn(
        "rule", match_rules(F.concat(F.lit("."), "host", F.lit("/"), "path"))
    )
    return classified_df.withColumns(
        {"rule": F.col("rule.rule"), "verdict": F.col("rule.verdict")}
    )
