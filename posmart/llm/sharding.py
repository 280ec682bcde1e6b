"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Rows are assigned in a fixed order, each to the first virtual node clockwise whose shard has spare
capacity. Rows in the same arc of the ring are interchangeable, so allocation needs only per-arc row
counts, whose number depends only on the number of virtual nodes. Each node is allocated a range of
consecutive ranks. All per-row work uses built-in Spark functions.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import chain, cycle, pairwise, repeat

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    element_at,
    explode,
    expr,
    from_json,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    size,
    when,
    xxhash64,
)

from posmart.llm.rows import text_or_empty, make_unique_column_name
from posmart.operators.joins import lookup
from posmart.session import ScratchSpace, configure_session, materialize

RING_SIZE = 1 << 60

# monotonically_increasing_id() stores the row number in this many low bits, below the partition ID.
_ROW_NUMBER_BITS = 33


def assign_shards(
    docs: DataFrame,
    shards: int,
    key: Column | None = None,
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add a zero-based ``shard`` column and a ``slot`` column numbering each shard's rows consecutively from 0.

    Without ``slack``, shard row counts differ by at most one. With it, a shard may exceed the mean by
    that fraction, and fewer rows are reassigned when shards or rows are added.

    ``key`` determines a row's ring position and defaults to the full text, with null treated as empty.
    Rows that share a key are assigned first, so they stay co-located unless such groups alone exceed a
    shard's capacity. Ties are broken by ``doc_id``, nulls first, and each duplicate row gets its own slot.
    """
    if shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "There must be a shard and a virtual node, and the slack cannot be negative."
        )
    spark = configure_session(docs.sparkSession)
    order_col, rank_col, range_col = (
        make_unique_column_name(docs, name) for name in ("turn", "rank", "span")
    )
    ranked, total_rows = _rank_by_ring_position(
        docs, text_or_empty() if key is None else key, order_col, rank_col
    )

    ring = build_hash_ring(spark, shards, virtual_nodes)
    # Each of the two passes has an arc before every node, plus a final arc that wraps around to the first node.
    arc_starts = [
        offset + start
        for offset in (0, RING_SIZE)
        for start in (0, *(position + 1 for position, _ in ring))
    ]
    with_arcs = _join_ranges(
        ranked.select(order_col),
        order_col,
        [[start] for start in arc_starts],
        2 * RING_SIZE,
        range_col,
    )
    counts_by_start = dict(with_arcs.groupBy(col(range_col)[0]).count().collect())
    arc_counts = [counts_by_start.get(start, 0) for start in arc_starts]

    total_capacity = total_rows + int(total_rows * slack)
    capacities = [
        total_capacity // shards + (shard < total_capacity % shards)
        for shard in range(shards)
    ]
    counts_by_pass = arc_counts[: len(ring) + 1], arc_counts[len(ring) + 1 :]
    shard_ranges = _allocate_shard_ranges(
        [shard for _, shard in ring], counts_by_pass, capacities
    )
    first_rank, shard, first_slot = (col(range_col)[field] for field in range(3))
    assigned = _join_ranges(ranked, rank_col, shard_ranges, total_rows, range_col)
    output_columns = {
        "shard": shard.cast("int"),
        "slot": first_slot + col(rank_col) - first_rank,
    }
    return assigned.withColumns(output_columns).drop(order_col, rank_col, range_col)


def write_shards(docs: DataFrame, folder: str, shards: int, **options) -> None:
    """Write the rows as Parquet to ``folder/shard=<n>``, with each file sorted by slot.

    Ranking already partitions the rows by ring position, so no additional shuffle is needed.
    """
    sharded = assign_shards(docs, shards, **options)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def hash_to_ring(*key: Column | str) -> Column:
    return pmod(xxhash64(*key), lit(RING_SIZE))


def build_hash_ring(
    spark: SparkSession, shards: int, virtual_nodes: int
) -> list[tuple[int, int]]:
    """Return the virtual nodes as sorted (position, shard) pairs. A shard's positions are independent of the others."""
    nodes = spark.range(shards).withColumn(
        "replica", explode(sequence(lit(1), lit(virtual_nodes)))
    )
    return sorted(
        map(tuple, nodes.select(hash_to_ring("id", "replica"), "id").collect())
    )


def _rank_by_ring_position(
    docs: DataFrame, key: Column, order_col: str, rank_col: str
) -> tuple[DataFrame, int]:
    """Add the sort key ``order_col`` and global rank ``rank_col``, and return the result with its row count.

    Shared keys sort by ring position. Unique keys are offset by ``RING_SIZE``, so they are assigned in
    a second pass. Range partitioning by sort key and ID stays balanced even when keys are skewed.
    """
    with ScratchSpace(docs.sparkSession, "ring") as scratch:
        hashed = scratch.store(docs.withColumn(order_col, hash_to_ring(key)), "points")
        groups = (
            hashed.groupBy(order_col)
            .agg(count("*").alias(rank_col))
            .filter(col(rank_col) > 1)
        )
        offset = when(col(rank_col).isNull(), RING_SIZE).otherwise(0)
        keyed = lookup(hashed, scratch.store(groups, "groups"), order_col).withColumn(
            order_col, col(order_col) + offset
        )
        ordered = keyed.repartitionByRange(order_col, "doc_id").sortWithinPartitions(
            order_col, "doc_id"
        )
        numbered = materialize(
            ordered.withColumn(rank_col, monotonically_increasing_id()), "ring-order"
        )
    partition_stats = numbered.groupBy(shiftright(rank_col, _ROW_NUMBER_BITS)).agg(
        F.min(rank_col), count("*")
    )
    ranges, total_rows, end = [], 0, 0
    for _, first_id, row_count in sorted(partition_stats.collect()):
        ranges.append([first_id, total_rows])
        total_rows = total_rows + row_count
        end = first_id + row_count
    range_col = make_unique_column_name(numbered, "span")
    rank = col(rank_col) - col(range_col)[0] + col(range_col)[1]
    return (
        _join_ranges(numbered, rank_col, ranges, end, range_col)
        .withColumn(rank_col, rank)
        .drop(range_col),
        total_rows,
    )


def _allocate_shard_ranges(
    node_shards: list[int], counts_by_pass: Sequence[list[int]], capacities: list[int]
) -> list[list[int]]:
    """Return row ranges as [first rank, shard, first slot]. Excess rows overflow to the next node clockwise."""
    ranges = []
    loads = [0] * len(capacities)
    assigned = 0
    for arc_counts in counts_by_pass:
        pending, target = 0, assigned + sum(arc_counts)
        for shard, arc_count in zip(
            cycle(node_shards), chain(arc_counts, repeat(0)), strict=False
        ):
            if assigned == target:
                break
            pending += arc_count
            if range_size := min(pending, capacities[shard] - loads[shard]):
                ranges.append([assigned, shard, loads[shard]])
                loads[shard] += range_size
                assigned = assigned + range_size
                pending = pending - range_size
    return ranges


def _join_ranges(
    df: DataFrame, column: str, ranges: list[list[int]], end: int, range_col: str
) -> DataFrame:
    """Add the range containing ``column``. Each range runs from its first element up to the next range's start.

    Values are split into one bin per range, which turns the range join into an equi-join. The
    broadcast side has at most twice as many rows as there are ranges, and the number of ranges is
    bounded by the number of virtual nodes or partitions.
    """
    bin_col = make_unique_column_name(df, "cell")
    bin_width = end // max(len(ranges), 1) + 1
    bin_rows = [
        [bin_id, *current_range, next_range[0]]
        for current_range, next_range in pairwise([*ranges, [end]])
        for bin_id in range(
            current_range[0] // bin_width, (next_range[0] - 1) // bin_width + 1
        )
    ]
    entries = explode(from_json(lit(json.dumps(bin_rows)), "array<array<long>>")).alias(
        range_col
    )
    bins = df.sparkSession.range(1, numPartitions=1).select(entries)
    bins = bins.select(
        col(range_col)[0].alias(bin_col),
        F.slice(range_col, 2, size(range_col)).alias(range_col),
    )
    joined = df.withColumn(bin_col, expr(f"{column} div {bin_width}")).join(
        broadcast(bins), bin_col
    )
    return joined.filter(
        col(column).between(col(range_col)[0], element_at(range_col, -1) - 1)
    ).drop(bin_col)
