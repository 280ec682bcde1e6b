"""Compute running aggregates over a whole table without a single-partition sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, lit, spark_partition_id

from posmart.session import materialize

_RANGE_COLUMN = "_range"
_IS_ROW_COLUMN = "_is_row"


def with_preceding_aggregates(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima that exclude the current row and are null for the first row.

    ``order_by`` must have no ties. Rows are range-partitioned and materialized so that both passes
    see the same partition boundaries. The first pass aggregates each partition. The second runs a
    window within each partition, seeded by an offset row that aggregates all earlier partitions.
    """
    values = {**(sums or {}), **(maxima or {})}
    aggregates = {name: F.sum(name) for name in sums or {}}
    aggregates |= {name: F.max(name) for name in maxima or {}}

    def aggregate_preceding(input_df: DataFrame, window) -> DataFrame:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return input_df.withColumns(
            {name: agg.over(preceding) for name, agg in aggregates.items()}
        )

    partitioned = df.withColumns(values).repartitionByRange(*order_by)
    with_range_id = materialize(
        partitioned.withColumn(_RANGE_COLUMN, spark_partition_id()), "ranges"
    )
    totals = with_range_id.groupBy(_RANGE_COLUMN).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    # An unpartitioned window is safe here because there is only one row per range.
    offsets = aggregate_preceding(totals, Window.orderBy(_RANGE_COLUMN))
    seeded = with_range_id.withColumn(_IS_ROW_COLUMN, lit(True)).unionByName(
        offsets, allowMissingColumns=True
    )
    range_window = Window.partitionBy(_RANGE_COLUMN).orderBy(
        asc_nulls_first(_IS_ROW_COLUMN), *order_by
    )
    return (
        aggregate_preceding(seeded, range_window)
        .filter(_IS_ROW_COLUMN)
        .drop(_RANGE_COLUMN, _IS_ROW_COLUMN)
    )
