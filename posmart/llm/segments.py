"""Join keys and candidate verification for a partition-based edit distance join (Pass-Join; Li et al., 2011).

A line with edit threshold t is split into t + 1 segments. Any matching line must contain one of them
unchanged and near its original position. Segments are indexed by length bucket and segment number,
each line probes with only the substrings that could match a segment, and candidates are verified with
a banded bit-parallel edit distance. Long lines also get two word-level segments, at least one of which
is unaffected by a single-word edit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash

from posmart.llm import tiles
from posmart.llm.characters import GOLDEN_GAMMA, SpanHasher, to_code_points, mix64
from posmart.llm.edit_distance import within_edits
from posmart.llm.workers import (
    sizes_to_offsets,
    list_array,
    concat_ranges,
    struct_array,
    to_str_list,
)

_SPACED_WORD_PATTERN = re.compile(r"\S+\s*")


@dataclass(frozen=True)
class LineRule:
    """Criteria for treating two lines as duplicates, ignoring leading and trailing whitespace.

    Identical lines match at any length, but blank lines are never duplicates. Lines of
    ``min_chars`` or more may differ by one edit for every ``segment_chars`` characters of the shorter
    line beyond its first ``segment_chars``, up to ``max_edits``. By default that is 1 edit from 24
    characters, 2 from 36 and 3 from 48. ``block_members`` does not affect the result.

    Lines of at least ``long_words`` words also match if one word is substituted, inserted or deleted,
    regardless of edit distance, unless that word makes up more than half of its line.
    """

    max_edits: int = 3
    segment_chars: int = 12
    min_chars: int = 10
    block_members: int = tiles.BLOCK_MEMBERS
    long_words: int = 20

    def __post_init__(self):
        if (
            not 0 <= self.max_edits <= self.segment_chars
            or min(self.segment_chars, self.min_chars) < 1
        ):
            raise ValueError(
                "Lengths must be positive, and max_edits from 0 to segment_chars."
            )
        if self.long_words < 2:
            raise ValueError("A long line must have two words or more.")

    @property
    def gram_chars(self) -> int:
        return (self.segment_chars + 1) // 2

    def allowed_edits(self, lengths: np.ndarray) -> np.ndarray:
        return np.minimum(
            np.maximum(lengths // self.segment_chars - 1, 0), self.max_edits
        )

    def describe(self, texts: pa.Array) -> pa.ListArray:
        """Return the line number, length, digest and index keys of each text's non-blank lines."""
        line_numbers, lines, bounds = [], [], [0]
        for text in to_str_list(texts):
            for line_number, line in enumerate(map(str.strip, text.split("\n"))):
                if line:
                    line_numbers.append(line_number)
                    lines.append(line)
            bounds.append(len(lines))
        metadata = struct_array(
            line=np.array(line_numbers, np.int32),
            length=np.fromiter(map(len, lines), np.int32),
            digest=pa.array(
                [xxhash.xxh3_128_digest(line.encode()) for line in lines], pa.binary()
            ),
            keys=self._keys(lines),
        )
        return list_array(np.array(bounds), metadata)

    def find_repeats(self, tile: pa.RecordBatch) -> Iterator[tuple]:
        """Yield the tile members that are near duplicates of an earlier member."""
        lines = [line.strip() for line in to_str_list(tile["text"])]
        lengths = np.fromiter(map(len, lines), np.int32)
        line_limits = self.allowed_edits(lengths) * (lengths >= self.min_chars)
        signatures = _bigram_parities(lines)
        pair_limits = np.minimum(line_limits[:, None], line_limits)
        pending_pairs = np.tril(tiles.build_comparison_mask(tile), -1)
        pairs = pending_pairs & (abs(lengths[:, None] - lengths) <= pair_limits)
        for row in np.flatnonzero(pairs.any(axis=1)).tolist():
            # Each edit removes at most two bigrams and adds at most two.
            is_candidate = pairs[row] & (
                np.bitwise_count(signatures ^ signatures[row]) <= 4 * pair_limits[row]
            )
            candidates = (
                other
                for other in np.flatnonzero(is_candidate)
                if lines[other] != lines[row]
            )
            if any(
                within_edits(lines[row], lines[other], int(pair_limits[row, other]))
                for other in candidates
            ):
                pending_pairs[row] = False
                yield (tile["member"][row].as_py(),)
        for row in self._reworded(lines, pending_pairs):
            yield (tile["member"][row].as_py(),)

    def grams(self, texts: pa.Array) -> pa.ListArray:
        """Return the hashes of each line's character n-grams of length ``gram_chars``."""
        lines = [line.strip() for line in to_str_list(texts)]
        bounds = sizes_to_offsets(list(map(len, lines)))
        hash_span = SpanHasher(to_code_points("".join(lines)))
        counts = np.maximum(np.diff(bounds) - self.gram_chars + 1, 0)
        starts = concat_ranges(bounds[:-1], counts)
        return list_array(
            sizes_to_offsets(counts),
            hash_span(starts, starts + self.gram_chars).view(np.int64),
        )

    def grams_at_risk(self, texts: pa.Array) -> pa.Array:
        """Return an upper bound on how many of each line's n-grams can be missing from a matching line."""
        tokenized = (
            _split_words_with_whitespace(line.strip()) for line in to_str_list(texts)
        )
        word_limits = (
            (
                max(map(len, words)) + self.gram_chars
                if len(words) >= self.long_words
                else 0
            )
            for words in tokenized
        )
        return pa.array(
            np.maximum(
                np.fromiter(word_limits, np.int64), self.max_edits * self.gram_chars
            )
        )

    def _reworded(self, lines: Sequence[str], pairs: np.ndarray) -> Iterator[int]:
        """Yield the indices of long lines that differ by one word from a long candidate line in ``pairs``."""
        if not pairs.any():
            return
        tokenized = list(map(_split_words_with_whitespace, lines))
        counts = np.fromiter(map(len, tokenized), np.int32)
        pairs = (
            pairs
            & (np.minimum(counts[:, None], counts) >= self.long_words)
            & (abs(counts[:, None] - counts) <= 1)
        )
        if not pairs.any():
            return
        signatures = _word_parities(tokenized)
        for row in np.flatnonzero(pairs.any(axis=1)).tolist():
            is_candidate = pairs[row] & (
                np.bitwise_count(signatures ^ signatures[row]) <= 2
            )
            if any(
                _differ_by_one_word(tokenized[row], tokenized[other])
                for other in np.flatnonzero(is_candidate)
            ):
                yield row

    def _word_keys(self, line: str) -> Iterator[int]:
        """Yield a long line's prefix and suffix keys, for its own length bucket and that of one word fewer."""
        words = line.split()
        own_width, shorter_width = (
            n // self.long_words * self.long_words // 2
            for n in (len(words), len(words) - 1)
        )
        for width in {own_width, shorter_width} - {0}:
            for side, segment in enumerate((words[:width], words[-width:])):
                yield xxhash.xxh3_64_intdigest(
                    " ".join(segment).encode(), side
                ) & ~1 | (width == own_width)

    def _keys(self, lines: Sequence[str]) -> pa.ListArray:
        """Return each line's probe hashes. The lowest bit is set only for the line's own segments."""
        bounds = sizes_to_offsets(list(map(len, lines)))
        lengths = np.diff(bounds)
        hash_span = SpanHasher(to_code_points("".join(lines)))
        buckets = lengths // self.segment_chars
        min_buckets = (lengths - self.max_edits) // self.segment_chars
        # Each line probes its own length bucket, plus the one below if a match could be that short.
        probe_rows = np.concatenate(
            [np.arange(len(lines)), np.flatnonzero(min_buckets < buckets)]
        )
        bucket_lengths = (
            np.concatenate([buckets, min_buckets[min_buckets < buckets]])
            * self.segment_chars
        )
        word_keys = [list(self._word_keys(line)) for line in lines]
        line_id_chunks = [
            np.repeat(np.arange(len(lines)), np.fromiter(map(len, word_keys), np.int64))
        ]
        keys = [np.fromiter(chain.from_iterable(word_keys), np.uint64)]
        for edits in range(1, self.max_edits + 1):
            selected = np.flatnonzero(self.allowed_edits(bucket_lengths) == edits)
            rows = probe_rows[selected]
            width = bucket_lengths[selected] // (edits + 1)
            for segment, shift, offsets in _probe_offsets(edits, width, lengths[rows]):
                starts = bounds[rows] + offsets
                index = (
                    bucket_lengths[selected] * (self.max_edits + 1) + segment
                ).view(np.uint64)
                is_segment = (selected < len(lines)) & (shift == 0)
                keys.append(
                    mix64(hash_span(starts, starts + width) + index) << 1 | is_segment
                )
                line_id_chunks.append(rows)
        line_ids = np.concatenate(line_id_chunks)
        keys_by_line = np.concatenate(keys)[np.argsort(line_ids, kind="stable")]
        return list_array(
            sizes_to_offsets(np.bincount(line_ids, minlength=len(lines))),
            keys_by_line.view(np.int64),
        )


def _probe_offsets(
    edits: int, width: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (segment number, shift, start offsets in the probing lines) for each allowed segment shift.

    Some segment i must match with at most i edits before it and ``edits - i`` after it. The first half
    of the segments are anchored to the start of the line and the rest to its end, to minimise shifts.
    """
    for segment in range(edits + 1):
        edits_after = edits - segment
        base_offsets = (
            segment * width
            if segment <= edits_after
            else lengths - (edits_after + 1) * width
        )
        for shift in range(-min(segment, edits_after), min(segment, edits_after) + 1):
            yield segment, shift, base_offsets + shift


def _split_words_with_whitespace(line: str) -> list[str]:
    """Split a line into words, keeping each word's trailing whitespace."""
    return _SPACED_WORD_PATTERN.findall(f"{line} ")


def _differ_by_one_word(first: list[str], second: list[str]) -> bool:
    """Return whether the lines differ by exactly one substituted or inserted word of at most half its line."""
    shorter, longer = sorted((first, second), key=len)
    diff_index = next(
        (i for i, word in enumerate(shorter) if word != longer[i]), len(shorter)
    )
    suffix_start = diff_index + (len(shorter) == len(longer))
    if diff_index == len(longer) or shorter[suffix_start:] != longer[diff_index + 1 :]:
        return False
    changed_chars = max(
        map(len, [longer[diff_index], *shorter[diff_index:suffix_start]])
    )
    return changed_chars <= sum(map(len, longer)) - len(longer[diff_index])


def _word_parities(tokenized: Sequence[list[str]]) -> np.ndarray:
    """Return a 64-bit signature per line, where each bit is the parity of a hash bucket's word count."""
    buckets = (
        np.fromiter(map(hash, chain.from_iterable(tokenized)), np.int64).view(np.uint64)
        % 64
    )
    return np.bitwise_xor.reduceat(
        np.uint64(1) << buckets, sizes_to_offsets(list(map(len, tokenized)))[:-1]
    )


def _bigram_parities(lines: Sequence[str]) -> np.ndarray:
    """Return a 64-bit signature per line, where each bit is the parity of a hash bucket's character bigram count."""
    code_points = to_code_points("".join(f"\n{line}" for line in lines)).astype(
        np.uint64
    )
    buckets = (code_points << 21 | np.roll(code_points, -1)) * GOLDEN_GAMMA >> 58
    return np.bitwise_xor.reduceat(
        np.uint64(1) << buckets,
        sizes_to_offsets([len(line) + 1 for line in lines])[:-1],
    )
