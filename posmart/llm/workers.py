"""Run NumPy code on executors over bounded-size chunks of Arrow data."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from posmart.session import configure_session, set_defaults, ship_library

Batches = Iterator[pa.RecordBatch]

# Approximate input size per call. Vectorized code needs tens of bytes of memory per byte of text.
CHUNK_SIZE = 1 << 19

_ARROW_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def chunked_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF from a function that maps Arrow arrays to an array of the same length.

    ``func`` is called on chunks of rows, sized so that its first argument totals about ``CHUNK_SIZE``.
    """
    _configure_workers(SparkSession.active())

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for chunk in split_into_chunks(get_value_sizes(columns[0])):
                yield func(*(column[chunk] for column in columns))

    # Mark as nondeterministic so that Spark does not evaluate the UDF twice when a filter uses its result.
    return arrow_udf(apply, return_type).asNondeterministic()


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    _configure_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def split_into_chunks(sizes: np.ndarray, limit: int = CHUNK_SIZE) -> list[slice]:
    """Split rows into contiguous slices whose total size, excluding each slice's last row, is below ``limit``."""
    starts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    ]


def get_value_sizes(column: pa.Array) -> np.ndarray:
    """Return each string's byte length or each list's length (0 if null). Primitive values have size 1."""
    if pa.types.is_primitive(column.type):
        return np.ones(len(column), np.int64)
    length_func = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    return length_func(column).fill_null(0).to_numpy().astype(np.int64)


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_bytes_list(column: pa.Array) -> list[bytes]:
    """Convert a text column to a list of bytes, treating nulls as empty."""
    return (
        column.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def to_str_list(column: pa.Array) -> list[str]:
    """Convert a text column to a list of strings, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
    return [raw.decode(errors="replace") for raw in to_bytes_list(column)]


def list_array(
    offsets: np.ndarray, values, null_mask: pa.Array | None = None
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=null_mask
    )


def struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def _configure_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size for Python workers and make this library importable on them."""
    ship_library(set_defaults(configure_session(spark), _ARROW_DEFAULTS))
