"""Approximate matching of many items in texts using CGK embedding, bit sampling and exact verification.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each
step emits the current symbol, and a random bit determined by the step and symbol decides whether to
advance. After an edit, two walks diverge until they resynchronise, so a small edit distance maps to
a small Hamming distance. Sampling a few steps of the output then gives a locality-sensitive hash (LSH).

Symbols here are words, and a window starts at every word of a text. Walks that reach the same
position at the same step are merged, which makes it affordable to embed every window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np

from posmart.llm.characters import GOLDEN_GAMMA
from posmart.llm.workers import sizes_to_offsets, split_into_chunks, concat_ranges

_RANDOM_BITS = 64
_SAMPLED_STEPS = 3
_TRIALS = 2000
# Items whose lengths are within this factor share hash tables.
_LENGTH_CLASS_RATIO = 1.6
_CELLS_PER_STEP = 1 << 19


class PackedSequences:
    """Concatenated sequences of word hashes. Each ends with a 0 sentinel that walks never advance past."""

    def __init__(self, hashes: np.ndarray, lengths: np.ndarray):
        self.lengths = lengths
        self.starts = sizes_to_offsets(lengths + 1)[:-1]
        self.symbols = np.zeros(len(hashes) + len(lengths), np.uint64)
        self.symbols[concat_ranges(self.starts, lengths)] = hashes

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, side="right") - 1


class CgkWalker:
    """Runs CGK walks over packed sequences. Each step's random bit comes from the current word's 64-bit hash."""

    def __init__(self, sequences: PackedSequences):
        self.symbols = sequences.symbols
        byte_planes = np.ascontiguousarray(
            sequences.symbols.view(np.uint8).reshape(-1, 8).T
        )
        self._moves = [
            byte_planes[bit_idx // 8] >> bit_idx % 8 & 1
            for bit_idx in range(_RANDOM_BITS)
        ]

    def advance(self, positions: np.ndarray, bit_indices: Sequence[int]) -> np.ndarray:
        for bit_idx in bit_indices:
            positions = positions + self._moves[bit_idx].take(positions)
        return positions

    def advance_all(self, bit_indices: Sequence[int]) -> np.ndarray:
        """Advance walks from every position as one bitset and return the distinct end positions."""
        size = len(self.symbols)
        position_mask = (1 << size) - 1
        for bit_idx in bit_indices:
            advance_mask = position_mask & self._move_sets[bit_idx]
            position_mask = position_mask ^ advance_mask | advance_mask << 1
        packed = np.frombuffer(
            position_mask.to_bytes(size // 8 + 1, "little"), np.uint8
        )
        return np.flatnonzero(np.unpackbits(packed, bitorder="little").view(bool))

    @cached_property
    def _move_sets(self) -> list[int]:
        return [
            int.from_bytes(np.packbits(moves, bitorder="little"), "little")
            for moves in self._moves
        ]


class HashTable:
    """LSH table for items of similar length, using one embedding and one sample of its steps."""

    def __init__(
        self,
        sequences: PackedSequences,
        walker: CgkWalker,
        items: np.ndarray,
        rng: np.random.Generator,
    ):
        # End the window as soon as any item ends, so an exact copy collides regardless of what follows it.
        bit_indices = []
        positions = sequences.starts[items]
        while sequences.symbols[positions].all():
            bit_indices.append(int(rng.integers(_RANDOM_BITS)))
            positions = walker.advance(positions, bit_indices[-1:])
        steps = np.sort(
            rng.choice(
                len(bit_indices), min(_SAMPLED_STEPS, len(bit_indices)), replace=False
            )
        )
        self._legs = [
            segment.tolist() for segment in np.split(np.array(bit_indices), steps)[:-1]
        ]
        self._shift = 64 - max(len(items) * 16, 1 << 13).bit_length()

        positions = sequences.starts[items]
        signatures = np.uint64(0)
        self._gates = []
        for segment in self._legs:
            positions = walker.advance(positions, segment)
            signatures = (signatures + sequences.symbols[positions]) * GOLDEN_GAMMA
            self._gates.append(np.zeros(1 << 64 - self._shift, bool))
            self._gates[-1][signatures >> self._shift] = True
        order = np.argsort(signatures, kind="stable")
        self._signatures = signatures[order]
        self._items = items[order].astype(np.int32)
        self._offsets = (positions - sequences.starts[items])[order].astype(np.int32)

    def collisions(self, walker: CgkWalker) -> Iterator[np.ndarray]:
        """Yield collisions as arrays of three rows: item, packed text position and word offset in the item.

        A window is pruned as soon as its partial signature matches no item's signature prefix.
        """
        positions = walker.advance_all(self._legs[0])
        signatures = np.uint64(0)
        for segment, prefix_filter in zip(
            [[], *self._legs[1:]], self._gates, strict=True
        ):
            positions = walker.advance(positions, segment)
            signatures = (signatures + walker.symbols.take(positions)) * GOLDEN_GAMMA
            hits = np.flatnonzero(
                prefix_filter.take((signatures >> self._shift).view(np.int64))
            )
            positions = positions[hits]
            signatures = signatures[hits]
        bucket_starts = np.searchsorted(self._signatures, signatures)
        counts = (
            np.searchsorted(self._signatures, signatures, side="right") - bucket_starts
        )
        for chunk in split_into_chunks(counts):
            entries = concat_ranges(bucket_starts[chunk], counts[chunk])
            yield np.stack(
                [
                    self._items[entries],
                    np.repeat(positions[chunk], counts[chunk]),
                    self._offsets[entries],
                ]
            )


class Match(NamedTuple):
    """An occurrence of an item in a text. ``start`` and ``end`` are word offsets in the text."""

    text: int
    item: int
    edits: int
    start: int
    end: int


class ItemIndex:
    """LSH index with enough hash tables to reach the target recall at the maximum edit distance."""

    def __init__(
        self, items: PackedSequences, edit_ratios: np.ndarray, recall: float, seed: int
    ):
        self._items = items
        self._limits = np.floor(items.lengths * edit_ratios + 1e-9).astype(np.int64)
        self.tables: list[HashTable] = []
        walker = CgkWalker(items)
        length_classes = np.floor(np.log(items.lengths) / math.log(_LENGTH_CLASS_RATIO))
        for length_class in np.unique(length_classes):
            rng = np.random.default_rng([seed, int(length_class)])
            self._add_tables(
                walker, np.flatnonzero(length_classes == length_class), recall, rng
            )

    def search(self, texts: PackedSequences) -> list[Match]:
        """Return the best match of each item in each text, sorted by text and item."""
        walker, best_matches = CgkWalker(texts), {}
        for item, position, offset in _concat_in_batches(
            hits for table in self.tables for hits in table.collisions(walker)
        ):
            candidates = np.stack(
                [self._limits[item], item, texts.owners(position), position - offset]
            )
            candidates = candidates[:, np.lexsort(candidates[::-1])]
            edit_limits, *unique_candidates = candidates[
                :, np.diff(candidates, prepend=-1).any(axis=0)
            ]
            for chunk in _split_by_band_width(edit_limits):
                for match in self._verify(
                    texts, *(column[chunk] for column in unique_candidates)
                ):
                    best_matches[match[:2]] = min(
                        match, best_matches.get(match[:2], match)
                    )
        return sorted(best_matches.values())

    def _add_tables(
        self,
        walker: CgkWalker,
        items: np.ndarray,
        recall: float,
        rng: np.random.Generator,
    ) -> None:
        """Add tables until recall on randomly edited items reaches the target plus two standard errors."""
        originals = rng.choice(items, _TRIALS)
        edited_copies = [self._edited_copy(item, rng) for item in originals]
        trials = PackedSequences(
            np.concatenate(edited_copies),
            np.array([len(copy) for copy in edited_copies]),
        )
        trial_walker = CgkWalker(trials)
        found = np.zeros(_TRIALS, bool)
        while found.mean() < min(
            recall + 2 * math.sqrt(recall * (1 - recall) / _TRIALS), 1
        ):
            self.tables.append(HashTable(self._items, walker, items, rng))
            for item, position, offset in self.tables[-1].collisions(trial_walker):
                trial = trials.owners(position)
                max_edits = self._limits[item]
                drift = position - offset - trials.starts[trial] - max_edits
                found[trial[(originals[trial] == item) & (abs(drift) <= max_edits)]] = (
                    True
                )

    def _edited_copy(self, item: int, rng: np.random.Generator) -> np.ndarray:
        """Return an item with the maximum number of random edits, prefixed by one random word per edit."""
        start = self._items.starts[item]
        length = self._items.lengths[item]
        num_edits = self._limits[item]
        words = self._items.symbols[start : start + length].tolist()
        noise = rng.integers(1, 1 << 64, 2 * num_edits, dtype=np.uint64).tolist()
        for position in sorted(
            rng.choice(length, num_edits, replace=False), reverse=True
        ):
            word = noise.pop()
            words[position : position + 1] = ([], [word], [word, words[position]])[
                word % 3
            ]
        return np.array(noise + words, np.uint64)

    def _verify(
        self,
        texts: PackedSequences,
        items: np.ndarray,
        text_ids: np.ndarray,
        origins: np.ndarray,
    ) -> Iterator[Match]:
        """Verify candidates by exact edit distance to the best text span starting near each origin.

        An alignment through the colliding word stays within the edit limit of its diagonal, so only
        that band of the DP matrix is computed, row by row for all candidates at once. Each cell
        encodes ``cost * width + start_column``, where ``start_column`` is where its path began.
        """
        radius = self._limits[items].max()
        width = 2 * radius + 1
        columns = np.arange(width)
        dp, row = np.tile(columns, (len(items), 1)), 0
        while len(items):
            starts = texts.starts[text_ids]
            positions = (origins + row - radius)[:, None] + columns
            words = texts.symbols[
                positions.clip(
                    starts[:, None] - 1, (starts + texts.lengths[text_ids])[:, None]
                )
            ]
            deletion_costs = dp[:, 1:] + width
            dp = dp + width * (
                words != self._items.symbols[self._items.starts[items] + row, None]
            )
            np.minimum(dp[:, :-1], deletion_costs, out=dp[:, :-1])
            dp = np.minimum.accumulate(dp - width * columns, axis=1) + width * columns
            row += 1
            edits, start_columns = np.divmod(dp.min(axis=1), width)
            within_limit = edits <= self._limits[items]
            finished = self._items.lengths[items] == row
            for i in np.flatnonzero(within_limit & finished):
                span = (
                    origins[i]
                    - radius
                    - starts[i]
                    + np.array([start_columns[i], row + dp[i].argmin()])
                )
                yield Match(
                    *map(
                        int,
                        (
                            text_ids[i],
                            items[i],
                            edits[i],
                            *span.clip(0, texts.lengths[text_ids[i]]),
                        ),
                    )
                )
            if not (active := within_limit & ~finished).all():
                items = items[active]
                text_ids = text_ids[active]
                origins = origins[active]
                dp = dp[active]


def _concat_in_batches(arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate arrays column-wise into batches of bounded size."""
    buffer, size = [], 0
    for array in arrays:
        buffer.append(array)
        size += array.size
        if size >= _CELLS_PER_STEP:
            yield np.concatenate(buffer, axis=1)
            buffer, size = [], 0
    if size:
        yield np.concatenate(buffer, axis=1)


def _split_by_band_width(edit_limits: np.ndarray) -> Iterator[slice]:
    """Split candidates, sorted by ascending edit limit, into slices with a bounded number of DP cells."""
    stop = len(edit_limits)
    while stop:
        start = max(stop - _CELLS_PER_STEP // (2 * edit_limits[stop - 1] + 1) - 1, 0)
        yield slice(start, stop)
        stop = start
