"""Shuffle and join helpers that keep per-task memory bounded as the data grows.

Spark sizes post-shuffle partitions by compressed bytes. Narrow rows compress so well that one task
can receive millions of them, all of which any sort or aggregation in that task then holds in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from posmart.session import materialize

# A task can aggregate or sort this many rows in a few hundred megabytes.
TASK_ROWS = 400_000
# About 50 MB as a hash table with a few code columns per row.
MAX_BROADCAST_ROWS = 500_000


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition about ``row_count`` rows by ``keys``, targeting at most ``TASK_ROWS`` per partition.

    Use this before grouping by high-cardinality keys. Otherwise Spark also runs a partial
    aggregation before the shuffle, which fills memory and barely reduces the data.
    """
    num_partitions = max(
        -(-row_count // TASK_ROWS), df.sparkSession.sparkContext.defaultParallelism
    )
    return df.repartition(num_partitions, *keys)


def prepare_hash_join_table(table: DataFrame, label: str) -> DataFrame:
    """Materialize a lookup table with unique keys and hint a hash join, so the probe side is never sorted.

    Small tables are broadcast. Large ones use a shuffle hash join, where each task holds only its partition.
    """
    lookup_df = materialize(table, label)
    return lookup_df.hint(
        "broadcast" if lookup_df.count() <= MAX_BROADCAST_ROWS else "shuffle_hash"
    )
