"""Vectorised word splitting and hashing over texts concatenated into one array of code points."""

import unicodedata
from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.typing import DTypeLike

# The odd multipliers of the SplitMix64 generator.
_BASE = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


class JoinedTexts:
    """Concatenated texts, each terminated by a newline. Positions are code point offsets."""

    def __init__(self, texts: Sequence[str]) -> None:
        self.count = len(texts)
        self.string = "\n".join([*texts, ""])
        self.starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.codes = np.frombuffer(self.string.encode("utf-32-le"), "<u4").astype(
            np.intp
        )
        self._alphabet = np.flatnonzero(np.bincount(self.codes))

    def per_char(self, func: Callable[[str], int], dtype: DTypeLike) -> np.ndarray:
        """Map `func` over all characters, calling it only once per distinct character."""
        lookup = np.zeros(self._alphabet.max(initial=0) + 1, dtype)
        lookup[self._alphabet] = [func(chr(code)) for code in self._alphabet]
        return lookup[self.codes]

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position. Positions must be ascending."""
        return np.repeat(
            np.arange(self.count), np.diff(np.searchsorted(positions, self.starts))
        )

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of words, i.e. runs of letters, marks and digits."""
        boundaries = np.flatnonzero(
            np.diff(self.per_char(_is_word_char, bool), prepend=False)
        )
        return boundaries[::2], boundaries[1::2]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a case-insensitive, position-independent 64-bit hash of each span."""
        prefix_sums, powers = self._polynomial
        inverse_power = np.uint64(pow(_BASE, -len(powers), 2**64))
        return mix64(
            (prefix_sums[ends] - prefix_sums[starts])
            * powers[len(self.codes) - starts]
            * inverse_power
        )

    def spans(
        self, starts: np.ndarray, ends: np.ndarray, **fields: object
    ) -> pa.ListArray:
        """Group ascending spans by text, as structs of `start`, `end` and any extra `fields`."""
        text_offsets = self.starts[self.owners(starts)]
        fields = {"start": starts - text_offsets, "end": ends - text_offsets, **fields}
        structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return pa.ListArray.from_arrays(np.searchsorted(starts, self.starts), structs)

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        powers = np.cumprod(np.full(len(self.codes) + 1, _BASE, np.uint64))
        terms = self.per_char(lower_code, np.uint64)
        terms *= powers[:-1]
        return np.cumulative_sum(terms, include_initial=True), powers


def lower_code(char: str) -> int:
    """Return the first code point of the lowercased character, so that offsets are preserved."""
    return ord(char.lower()[0])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix in which every output bit depends on every input bit."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * np.uint64(_FIRST_MIX)
    values = (values ^ (values >> 27)) * np.uint64(_SECOND_MIX)
    return values ^ (values >> 31)


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of integers."""
    return mix64(mix64(first) + second.astype(np.uint64, copy=False))


def is_duplicate_in_group(group_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that already occurred earlier in their group."""
    keys = hash_pairs(group_ids, hashes)
    return (
        pd.Series(keys.ravel(), copy=False).duplicated().to_numpy().reshape(keys.shape)
    )


def is_run_end(group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the last position in each run of equal, non-negative ids."""
    return np.diff(group_ids, append=-1) != 0


def positions_in_runs(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal, non-negative ids."""
    positions = np.arange(len(group_ids))
    return positions - np.maximum.accumulate(
        positions * (np.diff(group_ids, prepend=-1) != 0)
    )


def _is_word_char(char: str) -> bool:
    return unicodedata.category(char)[0] in "LMN"
