"""Word shingling and Jaccard similarity estimation with bottom-k sketches."""

from __future__ import annotations

import math
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from posmart.llm.characters import GOLDEN_GAMMA, mix64
from posmart.llm.workers import (
    sizes_to_offsets,
    list_array,
    concat_ranges,
    to_bytes_list,
    get_value_sizes,
)

_PADDING = np.iinfo(np.int64).max
_VALUES_PER_PRODUCT = 2048


def build_shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return each text's distinct ``width``-word shingles as 64-bit hashes in ascending order.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``width`` words produces a single shingle. Null texts and texts without words produce none.
    """
    tokenized = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = tokenized.flatten().dictionary_encode()
    codes = words.indices.to_numpy()
    is_word = (get_value_sizes(words.dictionary) > 0)[codes]
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_bytes_list(words.dictionary)), np.uint64
    )
    word_counts = np.diff(
        sizes_to_offsets(is_word)[sizes_to_offsets(get_value_sizes(tokenized))]
    )

    starts = sizes_to_offsets(np.maximum(word_counts, width))
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = hashes[codes[is_word]]
    shingles = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        shingles = shingles * GOLDEN_GAMMA + padded[offset : offset + len(shingles)]
    shingles = mix64(shingles).view(np.int64)

    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    shingles = shingles[concat_ranges(starts[:-1], shingle_counts)]
    bounds = sizes_to_offsets(shingle_counts)
    for start, stop in pairwise(bounds.tolist()):
        shingles[start:stop].sort()
    is_new = np.append(shingles != np.roll(shingles, 1), True)
    is_new[bounds] = True
    return list_array(sizes_to_offsets(is_new)[bounds], shingles[is_new[:-1]])


def min_sketch_overlap(
    similarity: float, sketch_size: int, false_negative_rate: float
) -> int:
    """Return the union-sketch overlap threshold for the given similarity and target false negative rate."""
    probabilities = (
        math.comb(sketch_size, overlap)
        * similarity**overlap
        * (1 - similarity) ** (sketch_size - overlap)
        for overlap in range(sketch_size)
    )
    return max(sum(cdf <= false_negative_rate for cdf in accumulate(probabilities)), 1)


def count_pairwise_overlaps(sketches: pa.ListArray) -> np.ndarray:
    """Count the values shared by each pair of sketches, using an inverted index."""
    sketch_ids = pc.list_parent_indices(sketches).to_numpy()
    num_sketches = len(sketches)
    _, value_ids, frequencies = np.unique(
        sketches.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = frequencies[value_ids] > 1
    sketch_ids = sketch_ids[is_shared]
    value_ids = (np.cumsum(frequencies > 1) - 1)[value_ids[is_shared]]
    overlaps = np.zeros((num_sketches, num_sketches), np.float32)
    num_shared = np.count_nonzero(frequencies > 1)
    for start in range(0, num_shared, _VALUES_PER_PRODUCT):
        incidence = np.zeros(
            (num_sketches, min(num_shared - start, _VALUES_PER_PRODUCT)), np.float32
        )
        in_chunk = (value_ids >= start) & (value_ids < start + _VALUES_PER_PRODUCT)
        incidence[sketch_ids[in_chunk], value_ids[in_chunk] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps


def to_padded_matrix(sketches: pa.ListArray, sketch_size: int) -> np.ndarray:
    """Return a matrix with one sketch per row, padding short sketches to ``sketch_size``."""
    matrix = np.full((len(sketches), sketch_size), _PADDING)
    matrix[np.arange(sketch_size) < get_value_sizes(sketches)[:, None]] = (
        sketches.flatten()
    )
    return matrix


def union_sketch_counts(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each row, the number of union-sketch values present in both sets and the union sketch's size.

    The k smallest values of two sketches form the sketch of the union and a uniform sample of it, so
    the ratio of the two counts is an unbiased estimate of the Jaccard similarity.
    """
    merged = np.sort(np.concatenate([left, right], axis=1), axis=1)
    is_duplicate = np.zeros(merged.shape, bool)
    is_duplicate[:, 1:] = merged[:, 1:] == merged[:, :-1]
    in_sketch = (merged != _PADDING) & (
        np.cumsum(~is_duplicate, axis=1, dtype=np.int16) <= left.shape[1]
    )
    return (in_sketch & is_duplicate).sum(axis=1), (in_sketch & ~is_duplicate).sum(
        axis=1
    )
