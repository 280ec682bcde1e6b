"""Exact arithmetic on decimal(38,9).

Spark's ``+``, ``-`` and ``*`` reduce the scale at this precision; ``sum`` and negation preserve
all nine decimal places. Differences are therefore written as sums of signed amounts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import ceil, coalesce, floor, lit, try_divide, when
from pyspark.sql.types import DecimalType

MONEY = DecimalType(38, 9)


def zero_if_null(amount: Column | str) -> Column:
    return coalesce(amount, lit(0).cast(MONEY))


def multiply_money(amount: Column, factor: Column | int) -> Column:
    """Multiply an amount by an integer, preserving all nine decimal places."""
    factor = lit(factor)
    integer_part = when(amount < 0, ceil(amount)).otherwise(floor(amount))
    exact_product = (
        (integer_part * factor).cast("decimal(28,0)") + amount % 1 * factor
    ).cast(MONEY)
    return (
        when(factor == 1, amount).when(factor == -1, -amount).otherwise(exact_product)
    )


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null unless ``denominator`` is positive."""
    return when(
        denominator > 0,
        try_divide(numerator.cast("double"), denominator.cast("double")),
    )
