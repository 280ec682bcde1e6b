"""Handle data skew by separating very large groups from small ones, which are cheaper to process."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from posmart.session import materialize

# Largest group that can safely be collected into a single row.
MAX_SMALL_GROUP_ROWS = 1024


class GroupSplit(NamedTuple):
    """Rows in small groups, rows in large groups (``None`` if there are none), and the total group count."""

    ordinary: DataFrame
    large: DataFrame | None
    group_count: int


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], max_rows: int = MAX_SMALL_GROUP_ROWS
) -> GroupSplit:
    """Split rows by whether their group size exceeds ``max_rows``. Keys must not be null.

    A single pass finds the keys of large groups and counts all other groups under a null key.
    """
    keys = list(keys)
    key_if_large = when(col("count") > max_rows, struct(keys)).alias("name")
    group_stats = df.groupBy(keys).count().select(key_if_large).groupBy("name").count()
    group_stats = materialize(group_stats, "group-census")
    group_count, large_count = group_stats.agg(F.sum("count"), count("name")).first()
    if not large_count:
        return GroupSplit(df, None, group_count or 0)
    large_keys = group_stats.dropna().select("name.*")
    return GroupSplit(
        df.join(large_keys, keys, "anti"),
        df.join(large_keys, keys, "semi"),
        group_count,
    )
