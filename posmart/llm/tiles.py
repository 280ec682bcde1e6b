"""Pairwise comparison of posting list members in tiles of bounded size, regardless of list length.

A *posting* adds a ``member`` to the list for a ``key``. Near-duplicates share most of their lists, so
lists with the same smallest member (the *leader*) are merged. Most lists fit in one block and are
compared in a single tile. Longer lists take two passes. The first compares within blocks at linear
cost, which resolves nearly all members of a large near-duplicate cluster. The second compares the
unresolved members with all others, so no relevant pair is missed. Pairs are generated only inside
a tile and are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sign,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from posmart.llm.workers import Batches, map_batches
from posmart.operators.joins import lookup
from posmart.session import ScratchSpace

BLOCK_MEMBERS = 128

# The second pass replicates a member to every block of its list, so its blocks are larger by this factor.
_SECOND_SWEEP_FACTOR = 4
# One in this many members is also assigned to a second block, which connects a cluster across blocks.
_GUEST_EVERY = 16
_ROWS_PER_BATCH = 4096


def drop_singleton_keys(postings: DataFrame) -> DataFrame:
    """Drop nearly all postings whose key occurs only once (the common case) in one balanced shuffle.

    Range partitioning by key and member spreads long lists across tasks. Postings at a batch boundary
    are kept because their key may also occur in another batch.
    """

    def filter_singletons(batches: Batches) -> Batches:
        for batch in batches:
            is_same_key = np.diff(batch["key"].to_numpy()) == 0
            yield batch.filter(
                np.append(is_same_key, True) | np.append(True, is_same_key)
            )

    sorted_postings = postings.repartitionByRange("key", "member").sortWithinPartitions(
        "key"
    )
    return map_batches(sorted_postings, filter_singletons, postings.schema)


def with_prefix_filter_values(
    sets: DataFrame, values: str, max_missing: Column, scratch: ScratchSpace
) -> DataFrame:
    """Apply prefix filtering: keep the sets that may have a match and add the ``values`` to index as ``listed``.

    If a match lacks at most ``max_missing`` of a set's values, their rarest shared value is among the
    ``max_missing + 1`` rarest values of each. Values unique to one set do not need to be indexed.
    """
    postings = drop_singleton_keys(sets.select(explode(values).alias("key"), "member"))
    postings = scratch.store(postings, "postings")
    shared_postings = lookup(
        postings, postings.groupBy("key").count().where("count > 1"), "key", "inner"
    )
    rarest_first = sort_array(collect_list(struct("count", "key")))["key"]
    shared_values = shared_postings.groupBy("member").agg(rarest_first.alias("listed"))
    prefix_length = greatest(
        max_missing + 1 - (size(values) - size("listed")), lit(0)
    ).cast("int")
    return (
        sets.join(shared_values, "member")
        .where(prefix_length > 0)
        .withColumn("listed", F.slice("listed", 1, prefix_length))
    )


def build_candidate_lists(
    postings: DataFrame, block_members: int, scratch: ScratchSpace
) -> DataFrame:
    """Build merged candidate lists with columns ``key``, ``member``, ``weight`` and ``blocks`` (the block count).

    A candidate list has at least two members and a posting that is ``indexed`` rather than probe-only.
    ``weight`` is how many members a posting counts as in a block, capped so that any two fit in one.
    """
    is_candidate = F.max("indexed") & (F.min("member") != F.max("member"))
    leaders = postings.groupBy("key").agg(
        when(is_candidate, xxhash64(F.min("member"))).alias("leader")
    )
    weight = least("weight", lit(max(block_members // 2, 1))).alias("weight")
    merged_lists = lookup(postings, leaders.dropna(), "key", "inner").select(
        col("leader").alias("key"), "member", weight
    )
    return scratch.store(
        with_block_counts(merged_lists.distinct(), block_members), "lists"
    )


def with_block_counts(posting_lists: DataFrame, block_members: int) -> DataFrame:
    block_counts = posting_lists.groupBy("key").agg(
        ceil(F.sum("weight") / block_members).alias("blocks")
    )
    return lookup(posting_lists, block_counts, "key")


def build_initial_tiles(posting_lists: DataFrame) -> DataFrame:
    """Build one first-pass tile per block, with columns ``key``, ``tile``, ``side`` and ``member``."""
    primary_block = _salted_bucket(0, col("blocks"))
    secondary_block = when(
        _salted_bucket(1, lit(_GUEST_EVERY)) == 0, _salted_bucket(2, col("blocks"))
    ).otherwise(primary_block)
    tile_id = explode(array_distinct(array(primary_block, secondary_block)))
    return posting_lists.select(
        "key", tile_id.alias("tile"), lit(0).alias("side"), "member"
    )


def build_remaining_tiles(posting_lists: DataFrame, block_members: int) -> DataFrame:
    """Build second-pass tiles that cover each pair in a list once, unless both members are ``settled``."""
    is_settled = col("settled")
    open_blocks = col("open_blocks")
    settled_blocks = col("settled_blocks")
    block_capacity = block_members * _SECOND_SWEEP_FACTOR
    block_counts = posting_lists.groupBy("key").agg(
        ceil(F.sum(col("weight") * (~is_settled).cast("int")) / block_capacity).alias(
            "open_blocks"
        ),
        ceil(F.sum(col("weight") * is_settled.cast("int")) / block_capacity).alias(
            "settled_blocks"
        ),
    )
    total_blocks = open_blocks + settled_blocks
    own_block = when(
        is_settled, open_blocks + _salted_bucket(3, settled_blocks)
    ).otherwise(_salted_bucket(3, open_blocks))
    blocks_to_compare = sequence(
        lit(0), when(is_settled, open_blocks).otherwise(total_blocks) - 1
    )
    other_block = col("other")
    return (
        lookup(posting_lists, block_counts.where(open_blocks > 0), "key", "inner")
        .withColumn("other", explode(blocks_to_compare))
        .select(
            "key",
            (
                least(own_block, other_block) * total_blocks
                + greatest(own_block, other_block)
            ).alias("tile"),
            sign(own_block - other_block).cast("int").alias("side"),
            "member",
        )
    )


def build_comparison_mask(tile: pa.RecordBatch) -> np.ndarray:
    """Return a boolean mask of the row pairs to compare: all pairs within one block or across two."""
    side = tile["side"].to_numpy()
    return side[:, None] == -side


def for_each_tile(
    tiles: DataFrame,
    compare: Callable[[pa.RecordBatch], Iterable[tuple]],
    schema: StructType,
) -> DataFrame:
    """Apply ``compare`` to each tile, sorted by ascending member, and return the resulting rows."""
    arrow_schema = to_arrow_schema(schema)

    def compare_tiles(batches: Batches) -> Batches:
        for rows in batched(
            chain.from_iterable(map(compare, _regroup_batches_by_tile(batches))),
            _ROWS_PER_BATCH,
        ):
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=arrow_schema)

    # Avoid a grouped UDF: with so many tiny tiles, one Arrow stream per group would dominate the cost.
    sorted_tiles = tiles.repartition("key", "tile").sortWithinPartitions(
        "key", "tile", "member"
    )
    return map_batches(sorted_tiles, compare_tiles, schema)


def _salted_bucket(salt: int, choices: Column) -> Column:
    return pmod(xxhash64(lit(salt), "key", "member"), choices)


def _regroup_batches_by_tile(batches: Batches) -> Batches:
    def iter_tile_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            keys = batch["key"].to_numpy()
            tile_ids = batch["tile"].to_numpy()
            boundaries = np.flatnonzero(np.diff(keys) | np.diff(tile_ids)) + 1
            for start, stop in pairwise([0, *boundaries.tolist(), len(keys)]):
                yield (keys[start], tile_ids[start]), batch.slice(start, stop - start)

    for _, group in groupby(iter_tile_slices(), itemgetter(0)):
        parts = [part for _, part in group]
        yield parts[0] if len(parts) == 1 else pa.concat_batches(parts)
