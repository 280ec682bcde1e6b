"""Validate records against their feed: encoding, field count, required fields and numeric types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import StringType

from posmart.functions.csv_fields import parse_field_sql
from posmart.sources.feeds import Feed

MISSING = "missing"
BAD_NUMBER = "bad_number"
INVALID_BYTES = "invalid_bytes"


def build_first_error_sql(feed: Feed, field_exprs: Sequence[str]) -> str:
    """Build a SQL expression for a record's first validation error as ``column:reason``, or null if valid.

    Record-level checks on the ``record_text`` and ``shape`` columns run before those on ``field_exprs``.
    """
    cases = [f"WHEN NOT is_valid_utf8(record_text) THEN 'record:{INVALID_BYTES}'"]
    for shape, allowed in (
        ("short", feed.format.allow_short),
        ("long", feed.format.allow_long),
    ):
        if not allowed:
            cases.append(f"WHEN shape = '{shape}' THEN 'record:{shape}'")
    for field, field_expr in zip(feed.fields, field_exprs):
        if not field.nullable:
            cases.append(f"WHEN {field_expr} IS NULL THEN '{field.name}:{MISSING}'")
        if not isinstance(field.dataType, StringType):
            parse_failed = f"{field_expr} IS NOT NULL AND {parse_field_sql(field_expr, field.dataType)} IS NULL"
            cases.append(f"WHEN {parse_failed} THEN '{field.name}:{BAD_NUMBER}'")
    return f"CASE {' '.join(cases)} END"
