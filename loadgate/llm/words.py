"""Tokenise batches of texts into case-insensitive 64-bit word and n-gram hashes."""

import re
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from enum import Enum
from functools import cache

import numpy as np
import pyarrow as pa

from loadgate.llm.tasks import lengths_to_offsets, expand_run_lengths

# Texts are hashed in chunks of about this many code points, to fit in the CPU cache.
_CHUNK_SIZE = 1 << 16
_HASH_BASE = 0x9E3779B97F4A7C15
_SPACE = re.compile(r"\s")


class SplitMode(Enum):
    """Tokenisation mode. A word is a run of characters of the same class.

    Values are ``(letter_class, symbol_class)``, where class 0 marks a separator.
    """

    ON_SPACE = (1, 1)
    LETTERS_AND_DIGITS = (1, 0)
    WITH_SYMBOLS = (1, 2)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers using the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. Text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    _starts: np.ndarray
    _ends: np.ndarray
    _origins: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def span(self, text_index: int, first_word: int, last_word: int) -> tuple[int, int]:
        """Return the code point offsets within a text of ``first_word`` through ``last_word``."""
        text_offset = self._origins[text_index]
        return int(self._starts[first_word] - text_offset), int(
            self._ends[last_word] - text_offset
        )

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and first word index of each n-gram. N-grams never span two texts."""
        num_windows = max(len(self.hashes) - n + 1, 0)
        hashes = np.zeros(num_windows, np.uint64)
        for step in range(n):
            hashes *= np.uint64(_HASH_BASE)
            hashes += self.hashes[step : step + num_windows]
        text_indices, offsets = expand_run_lengths(np.maximum(self.counts - n + 1, 0))
        first_words = self.bounds[text_indices] + offsets
        return mix64(hashes[first_words]), first_words


def split_words(
    texts: pa.Array, split: SplitMode, prefix_length: int | None = None
) -> Words:
    """Tokenise non-null texts and hash each word, truncated to ``prefix_length`` if given."""
    strings = texts.to_pylist()
    text_offsets = (
        lengths_to_offsets(np.array([len(text) + 1 for text in strings], np.int64)) + 1
    )
    chunk_arrays = zip(*_hash_chunks(f" {' '.join(strings)} ", split, prefix_length))
    hashes, starts, ends = map(np.concatenate, chunk_arrays)
    return Words(
        hashes, np.searchsorted(starts, text_offsets), starts, ends, text_offsets
    )


def _hash_chunks(
    text: str, split: SplitMode, prefix_length: int | None
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield word hashes, starts and ends per chunk. Chunks begin and end with whitespace."""
    chunk_start = 0
    while chunk_start < len(text) - 1:
        chunk_end = _SPACE.search(
            text, min(chunk_start + _CHUNK_SIZE, len(text) - 1)
        ).end()
        codes = np.frombuffer(
            text[chunk_start:chunk_end].encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        classes = _char_class_table(split)[codes]
        boundaries = np.flatnonzero(classes[1:] != classes[:-1]) + 1
        start_indices = np.flatnonzero(classes[boundaries])
        starts = boundaries[start_indices]
        ends = boundaries[start_indices + 1]
        # A substring's polynomial hash is the difference of two prefix sums times an inverse power.
        powers, inverse_powers = (
            _default_powers() if len(codes) <= 2 * _CHUNK_SIZE else _powers(len(codes))
        )
        prefix_sums = np.cumsum(_lowercase_table()[codes] * powers[: len(codes)])
        hash_ends = (
            ends if prefix_length is None else np.minimum(ends, starts + prefix_length)
        )
        yield mix64(
            (prefix_sums[hash_ends - 1] - prefix_sums[starts - 1])
            * inverse_powers[starts]
        ), starts + chunk_start, ends + chunk_start
        chunk_start = chunk_end - 1


def _powers(count: int) -> tuple[np.ndarray, ...]:
    bases = (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    return tuple(np.cumprod(np.full(count, base, np.uint64)) for base in bases)


@cache
def _default_powers() -> tuple[np.ndarray, ...]:
    return _powers(2 * _CHUNK_SIZE)


def _characters() -> np.ndarray:
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


@cache
def _lowercase_table() -> np.ndarray:
    """Map each code point to its lowercase code point plus one, so that none maps to zero."""
    codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    uppercase_codes = np.flatnonzero(np.strings.isupper(_characters()))
    codes[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    return codes + 1


@cache
def _char_class_table(split: SplitMode) -> np.ndarray:
    letter, symbol = split.value
    classes = np.full(sys.maxunicode + 1, symbol, np.uint8)
    classes[np.strings.isalnum(_characters())] = letter
    classes[
        [code for code in range(0x20000) if unicodedata.category(chr(code))[0] == "M"]
    ] = letter
    classes[np.strings.isspace(_characters())] = 0
    return classes


class HashSet:
    """A sorted set of hashes with a low-bit prefilter that quickly rejects most non-members."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self._maybe = np.zeros(1 << min(len(self.hashes).bit_length() + 5, 25), bool)
        self._maybe[self._slots(self.hashes)] = True

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._maybe) - 1)

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the probes that are in the set, and their indices in ``hashes``."""
        probe_indices = np.flatnonzero(self._maybe[self._slots(probes)])
        hash_indices = np.searchsorted(self.hashes, probes[probe_indices]).clip(
            max=len(self.hashes) - 1
        )
        is_match = self.hashes[hash_indices] == probes[probe_indices]
        return probe_indices[is_match], hash_indices[is_match]
