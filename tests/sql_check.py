"""Helpers for comparing a DataFrame with the result of a DuckDB query on the same extract."""

from __future__ import annotations

from types import SimpleNamespace

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from posmart.queries.statements import prepend_shared_ctes
from posmart.sources.extract import SCHEMAS


def run_sql(statement: str, extract_folder: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{extract_folder}/{name}.parquet'"
            )
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()


def fetch_rows(
    statement: str, extract_folder: str, result_df: DataFrame | None = None
) -> list[SimpleNamespace]:
    """Run a statement with the shared CTEs and return its rows. ``result_df``, if given, is registered as ``result``."""
    tables = {} if result_df is None else {"result": result_df.toArrow()}
    rows = run_sql(prepend_shared_ctes(statement), extract_folder, **tables).to_pylist()
    return [SimpleNamespace(**row) for row in rows]


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a small tolerance."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    non_float_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = [(name, "ascending") for name in non_float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.schema.names:
        if name not in non_float_columns:
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            assert actual[name].to_pylist() == expected[name].to_pylist(), name
