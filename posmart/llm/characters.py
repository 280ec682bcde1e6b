"""Vectorised hashing of characters, substrings and words."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np
import regex

from posmart.llm.workers import sizes_to_offsets

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15

_BETWEEN_WORDS, _WHOLE_WORD = 0, 2


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@cache
def character_mask(character_class: str) -> np.ndarray:
    """Return a boolean mask of the code points in a character class such as ``\\p{L}``."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    mask = np.zeros(len(code_points), bool)
    for match in regex.finditer(
        f"{character_class}+", code_points.tobytes().decode("utf-32-le", "replace")
    ):
        mask[match.start() : match.end()] = True
    return mask


class SpanHasher:
    """Constant-time polynomial hash of any substring. Equal substrings have equal hashes across texts."""

    def __init__(self, code_points: np.ndarray):
        self._powers = _powers(len(code_points).bit_length())
        self._sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(
            (code_points + 1) * self._powers[: len(code_points)], out=self._sums[1:]
        )

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        size = len(self._sums) - 1
        aligned_hashes = (self._sums[ends] - self._sums[starts]) * self._powers[
            size - starts
        ]
        return mix64(aligned_hashes * pow(GOLDEN_GAMMA, -size, 1 << 64))


class WordSpans(NamedTuple):
    """Word spans for a batch of texts, as offsets into the concatenated case-folded texts."""

    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    hash_span: SpanHasher

    @property
    def bounds(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_starts)

    @property
    def hashes(self) -> np.ndarray:
        return self.hash_span(self.starts, self.ends)


def find_words(texts: Sequence[str]) -> WordSpans:
    """Tokenise texts into runs of letters, marks and digits, or single characters in scripts without spaces."""
    casefolded = [f"{text.casefold()}\n" for text in texts]
    code_points = to_code_points("".join(casefolded))
    char_types = _build_char_type_table().take(code_points)
    prev_types = np.roll(char_types, 1)
    is_boundary = (char_types != prev_types) | (char_types == _WHOLE_WORD)
    return WordSpans(
        np.flatnonzero(is_boundary & (char_types != _BETWEEN_WORDS)),
        np.flatnonzero(is_boundary & (prev_types != _BETWEEN_WORDS)),
        sizes_to_offsets([len(text) for text in casefolded]),
        SpanHasher(code_points),
    )


@cache
def _build_char_type_table() -> np.ndarray:
    char_types = character_mask(r"[\p{L}\p{M}\p{N}]").astype(np.uint8)
    char_types[
        character_mask(r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}]")
    ] = _WHOLE_WORD
    return char_types


@lru_cache(maxsize=4)
def _powers(bits: int) -> np.ndarray:
    factors = np.full(1 << bits, GOLDEN_GAMMA, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)
