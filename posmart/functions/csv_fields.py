"""Column expressions for parsing the feeds' CSV dialects.

Fields are comma-separated. A field that starts with the quote character extends to the closing
quote and may contain commas, line breaks and doubled quotes. An empty field is null.

Per-field expressions are built as SQL strings: the feeds have about seventy fields, and just
constructing the equivalent Column objects takes seconds.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract_all, split, when
from pyspark.sql.types import DataType, DecimalType, LongType

_INTEGER_PATTERN = r"\A *[+-]?[0-9]++ *\z"
_MANTISSA_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_DECIMAL_PATTERN = rf"\A *{_MANTISSA_PATTERN}(?:[eE][+-]?[0-9]++)? *\z"
# Spark's cast rejects zero with a large exponent and takes minutes on a huge negative exponent.
_ZERO_PATTERN = rf"\A *(?:[+-]?[0.]++[eE]|{_MANTISSA_PATTERN}[eE]-0*+[0-9]{{5}})"


def split_record(record: Column, quote: str | None = "'") -> Column:
    """Split a record into any number of raw fields, preserving quotes."""
    if quote is None:
        return split(record, ",")
    quote_re = re.escape(quote)
    # Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
    quoted_pattern = (
        f"{quote_re}[^{quote_re}]*+(?:{quote_re}{quote_re}[^{quote_re}]*+)*+{quote_re}"
    )
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({quoted_pattern}|[^,]*+),")
    )
    return when(record.contains(quote), raw_fields).otherwise(split(record, ","))


def unquote_sql(field: str, quote: str = '"\'"') -> str:
    """Build SQL that unquotes a field from :func:`split_record`. ``quote`` is also SQL and may be null."""
    return f"""CASE WHEN {field} IN ('', {quote} || {quote}) THEN NULL
        WHEN startswith({field}, {quote}) AND endswith({field}, {quote})
        THEN replace(substr({field}, 2, length({field}) - 2), {quote} || {quote}, {quote})
        ELSE {field} END"""


def parse_field_sql(field: str, data_type: DataType) -> str:
    """Build SQL that casts a field to its column's type, yielding null if invalid or out of range."""
    if isinstance(data_type, LongType):
        return f"if({field} RLIKE r'{_INTEGER_PATTERN}', try_cast({field} AS bigint), NULL)"
    if isinstance(data_type, DecimalType):
        normalized = f"if({field} RLIKE r'{_ZERO_PATTERN}', '0', {field})"
        return f"if({field} RLIKE r'{_DECIMAL_PATTERN}', try_cast({normalized} AS {data_type.simpleString()}), NULL)"
    return field
