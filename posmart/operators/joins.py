"""Joins and unions shared by the jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, greatest, lit


def lookup(
    rows: DataFrame, table: DataFrame, code: str, how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup table on the possibly skewed join key ``code``.

    Spark broadcasts the table if it is small and otherwise splits the skewed partitions of
    ``rows``. AQE only does so when both sides come directly from a shuffle, which is not true of a
    table just grouped by the key. Recomputing the key forces the planner to add that shuffle.
    """
    return rows.join(table.withColumn(code, greatest(code, code)), code, how)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Overwrite or insert whole rows, including null values. ``changes`` must have one row per key."""
    return (
        target.join(changes, list(keys), "anti")
        .unionByName(changes)
        .select(target.columns)
    )


def compare_multisets(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences in both inputs, as ``old_copies`` and ``new_copies``."""
    combined = old.withColumn("is_new", lit(False)).unionByName(
        new.withColumn("is_new", lit(True))
    )
    return combined.groupBy(old.columns).agg(
        count_if(~col("is_new")).alias("old_copies"),
        count_if("is_new").alias("new_copies"),
    )
