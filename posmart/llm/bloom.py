"""Distributed Bloom filters for membership tests and duplicate detection.

Two filters are built together: *seen* records every hash, and *twice* records bits set more than once.
Both are blocked Bloom filters, with all bits of a hash in one 32-bit word. Their size grows with the
table, so they are partitioned into stripes and each task shuffles only the words it updated. The
requested filter is then folded to a bounded size and collected on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from posmart.llm.workers import Batches, chunked_udf, map_batches, to_bytes_list
from posmart.session import get_shuffle_partitions

MAX_FILTER_BYTES = 1 << 27

_BITS_PER_HASH = 4
_MAX_WORDS_PER_ROW = {"seen": 1, "twice": 4}
_STRIPE_WORDS = 1 << 22
_CELL_DTYPE = np.dtype(
    [("offset", np.uint32), ("seen", np.uint32), ("twice", np.uint32)]
)


def build_duplicate_filter(
    df: DataFrame, hash_col: Column, max_bytes: int = MAX_FILTER_BYTES
) -> Column:
    """Scan the rows once and return a predicate that is true for every row with a duplicate 64-bit hash.

    The false positive rate is below 0.1%, and rises once the table exceeds ten rows per byte of
    ``max_bytes``, which limits the size of the collected and broadcast filter.
    """
    return _build_bloom_predicate(df, hash_col, "twice", max_bytes)


def build_membership_filter(
    df: DataFrame, hash_col: Column, max_bytes: int = MAX_FILTER_BYTES
) -> Column:
    """Return a predicate, usable on any table, that is true whenever ``hash_col`` matches a hash in ``df``.

    As a pre-filter for a join with ``df``, it drops about 99% of non-matching rows before the shuffle.
    It becomes less selective once ``df`` exceeds one row per two bytes of ``max_bytes``.
    """
    return _build_bloom_predicate(df, hash_col, "seen", max_bytes)


def _build_bloom_predicate(
    df: DataFrame, hash_col: Column, kind: str, max_bytes: int
) -> Column:
    spark = df.sparkSession
    num_words = _floor_power_of_two(_MAX_WORDS_PER_ROW[kind] * df.count())
    folded_words = min(num_words, _floor_power_of_two(max_bytes // 4))
    stripe_words = min(
        folded_words,
        _STRIPE_WORDS,
        _floor_power_of_two(num_words // get_shuffle_partitions(spark)),
    )
    build_partials = partial(
        _build_partial_filters, words=num_words, stripe_words=stripe_words
    )
    partials_df = map_batches(
        df.select(hash_col.alias("hash")), build_partials, "stripe long, cells binary"
    )
    stripes_df = _merge_by_stripe(
        partials_df, col("stripe"), partial(_merge_cells, size=stripe_words, kind=kind)
    )
    if folded_words < num_words:
        stripes_df = _merge_by_stripe(
            stripes_df, col("stripe") % (folded_words // stripe_words), _merge_bits
        )
    folded_filter = np.zeros((folded_words // stripe_words, stripe_words), np.uint32)
    for stripe, bits in stripes_df.collect():
        folded_filter[stripe] = np.frombuffer(bits, np.uint32)
    broadcast_filter = spark.sparkContext.broadcast(folded_filter.ravel())

    def might_contain(hash_array: pa.Array) -> pa.Array:
        word_idx, mask = _locate_bits(hash_array, len(broadcast_filter.value))
        return pa.array((broadcast_filter.value[word_idx] & mask) == mask)

    return chunked_udf(might_contain, "boolean")(hash_col)


def _floor_power_of_two(number: int) -> int:
    return 1 << (max(number, 1).bit_length() - 1)


def _locate_bits(hash_array: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's word index (from its low bits) and bit mask (from its high bits)."""
    hashes = hash_array.to_numpy().view(np.uint64)
    bits = [
        np.uint64(1) << ((hashes >> (59 - 5 * probe)) & 31)
        for probe in range(_BITS_PER_HASH)
    ]
    return (hashes & (words - 1)).astype(np.int64), np.bitwise_or.reduce(bits).astype(
        np.uint32
    )


def _build_partial_filters(batches: Batches, words: int, stripe_words: int) -> Batches:
    """Build both filters for one partition and yield the updated words, packed into one row per stripe."""
    hash_arrays = [batch.column(0) for batch in batches if batch.num_rows]
    if not hash_arrays:
        return
    word_idx, mask = _locate_bits(pa.concat_arrays(hash_arrays), words)
    updated_words, cell_idx = np.unique(word_idx, return_inverse=True)
    cells = np.zeros(len(updated_words), _CELL_DTYPE)
    cells["offset"] = updated_words % stripe_words
    for bit in range(32):
        counts = np.bincount(
            cell_idx[(mask >> bit) & 1 == 1], minlength=len(updated_words)
        )
        cells["seen"] |= (counts > 0).astype(np.uint32) << bit
        cells["twice"] |= (counts > 1).astype(np.uint32) << bit
    stripes, starts = np.unique(updated_words // stripe_words, return_index=True)
    packed = [
        cells[start:stop].tobytes() for start, stop in pairwise([*starts, len(cells)])
    ]
    yield pa.record_batch({"stripe": stripes, "cells": packed})


def _merge_by_stripe(
    df: DataFrame, stripe: Column, merge: Callable[[Iterator[bytes]], np.ndarray]
) -> DataFrame:
    """Merge each stripe's partial filters, streaming them into one accumulator to bound memory."""

    def merge_group(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        merged = merge(
            part for batch in batches for part in to_bytes_list(batch["cells"])
        )
        yield pa.record_batch({"stripe": [key[0].as_py()], "cells": [merged.tobytes()]})

    return (
        df.withColumn("stripe", stripe)
        .groupBy("stripe")
        .applyInArrow(merge_group, df.schema)
    )


def _merge_cells(parts: Iterator[bytes], size: int, kind: str) -> np.ndarray:
    seen, seen_twice = np.zeros((2, size), np.uint32)
    for part in parts:
        cells = np.frombuffer(part, _CELL_DTYPE)
        seen_twice[cells["offset"]] |= cells["twice"] | (
            cells["seen"] & seen[cells["offset"]]
        )
        seen[cells["offset"]] |= cells["seen"]
    return seen if kind == "seen" else seen_twice


def _merge_bits(parts: Iterator[bytes]) -> np.ndarray:
    merged = np.frombuffer(next(parts), np.uint32).copy()
    for part in parts:
        merged |= np.frombuffer(part, np.uint32)
    return merged
