"""Hierarchical rollup aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, grouping_id


def build_monthly_rollup(
    df: DataFrame, hierarchy: Sequence[str], measures: Sequence[Column]
) -> DataFrame:
    """Aggregate the measures by ``sale_month`` at each level of ``hierarchy``. Depth 0 is the monthly total.

    Codes below a row's ``depth`` are null. Use ``depth`` to distinguish these from null codes in the data.
    """
    keys = ["sale_month", *hierarchy]
    grouping_sets = [keys[: depth + 1] for depth in range(len(keys))]
    depth = (len(hierarchy) - bit_count(grouping_id())).alias("depth")
    totals_df = df.groupingSets(grouping_sets, *keys).agg(depth, *measures)
    return totals_df.select(
        "sale_month", "depth", *hierarchy, *totals_df.columns[len(keys) + 1 :]
    )
