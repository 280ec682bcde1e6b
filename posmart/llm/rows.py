"""Telling rows apart, picking some and adding working columns, whatever else a table holds."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    row_number,
    to_json,
    xxhash64,
)

# A limit on a window that is this small is also applied before the shuffle.
_ROWS_PER_BUCKET = 100


def id_sort_key(id_column: str, tie_breaker: Column) -> Column:
    """A key that is never null and orders rows by ID, null IDs last, and then by ``tie_breaker``."""
    row_id = col(id_column)
    return F.struct(
        row_id.isNull().alias("unnamed"),
        row_id.alias("id"),
        tie_breaker.alias("version"),
    )


def document_key() -> Column:
    """Identifies a document. Rows that share an ID but not their text are different documents."""
    return id_sort_key("doc_id", xxhash64("text"))


def make_unique_column_name(rows: DataFrame, wish: str) -> str:
    taken = {name.lower() for name in rows.columns}
    while wish in taken:
        wish = f"_{wish}"
    return wish


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct once."""
    name = make_unique_column_name(rows, "fields")
    packed = rows.withColumn(name, struct)
    fields = packed.schema[name].dataType.names
    return packed.withColumns({field: col(name)[field] for field in fields}).drop(name)


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """One of the rows that share a key. A hash of all their columns picks it, so that reruns agree."""
    return sample_per_group(rows, key, xxhash64(to_json(F.struct("*"))), 1)


def sample_per_group(
    rows: DataFrame, group: str, row_hash: Column, limit: int
) -> DataFrame:
    """At most ``limit`` rows of each group, picked by hash in small buckets, so no group meets in a task."""
    buckets = math.ceil(limit / _ROWS_PER_BUCKET)
    place = make_unique_column_name(rows, "place")
    in_bucket = Window.partitionBy(group, pmod(place, buckets)).orderBy(place)
    numbered = rows.withColumn(place, row_hash).withColumn(
        place, row_number().over(in_bucket)
    )
    return numbered.filter(col(place) <= limit // buckets).drop(place)


def collect_classes(rows: DataFrame, limit: int) -> dict:
    """A value for each class, from rows of the two. More than ``limit`` classes are an error."""
    classes = dict(rows.limit(limit + 1).collect())
    if len(classes) > limit:
        raise ValueError(
            f"The column {rows.columns[0]} has more than {limit} distinct values."
        )
    return classes
