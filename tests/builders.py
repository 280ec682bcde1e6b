"""Builders for small synthetic test inputs."""

from __future__ import annotations

import gzip
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from posmart.cli import NOTICE_SCHEMA
from posmart.operators.sales import get_valid_sale_lines
from posmart.session import create_small_df
from posmart.sources.extract import SCHEMAS
from posmart.sources.feeds import ID_CHANGES, SALES
from posmart.sources.warehouse import Table, Warehouse

# 07:00 on 2024-07-02 in Japan.
CLOCK = datetime(2024, 7, 1, 22)

_DEFAULT_SALE_LINE = {
    "purchase_date": "20240701",
    "purchase_time": "120000",
    "office": "01",
    "member": "1",
    "jan_code": "p",
    "amount": Decimal(100),
    "quantity": Decimal(1),
    "profit": Decimal(20),
    "posnumber": "1",
    "sheetnumber": "1",
    "dummy": "x",
    "delivery_date": date(2024, 7, 2),
}


def make_sale_line(**values) -> dict:
    return _DEFAULT_SALE_LINE | values


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of an extract table. Missing columns default to null."""
    schema = SCHEMAS[table_name]
    return create_small_df(
        spark,
        [[row.get(name) for name in schema.names] for row in rows],
        schema.toDDL(),
    )


def staged(spark: SparkSession, *lines: dict) -> DataFrame:
    return make_df(spark, SALES.table, list(lines))


def build_sales_df(spark: SparkSession, *lines: dict) -> DataFrame:
    """Build a DataFrame of valid sale lines in the format that reports expect."""
    return get_valid_sale_lines(staged(spark, *lines))


def write_staging_sales(warehouse: Warehouse, *lines: dict) -> Table:
    return warehouse.table(SALES.table).replace(
        staged(warehouse.spark, *lines), SALES.partition_by
    )


def id_changes(spark: SparkSession, *changes: tuple) -> DataFrame:
    rows = [
        dict(zip(ID_CHANGES.columns, map(str, (*change, "x")))) for change in changes
    ]
    return make_df(spark, ID_CHANGES.table, rows)


def sales_csv(*lines: dict) -> str:
    return "".join(
        ",".join(str(line[name]) for name in SALES.columns) + "\n" for line in lines
    )


def count_rows(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset of tuples, or of scalars for a single column."""
    selected_df = df.select(*columns) if columns else df
    return Counter(
        row[0] if len(row) == 1 else tuple(row) for row in selected_df.collect()
    )


def expected_counts(*rows) -> Counter:
    """Return the given rows as a multiset, for comparison with :func:`count_rows`."""
    return Counter(rows)


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class FakeLandingBucket:
    """A local landing folder that returns an arrival notification for each uploaded file."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.folder = folder
        self.arrivals = 0

    def put(self, stem: str, content: str | bytes, extension: str = "csv.gz") -> dict:
        return self.put_raw(
            stem,
            gzip.compress(content.encode() if isinstance(content, str) else content),
            extension,
        )

    def put_raw(self, stem: str, content: bytes, extension: str = "csv.gz") -> dict:
        self.arrivals += 1
        path = self.folder / str(self.arrivals) / f"{stem}.{extension}"
        path.parent.mkdir(parents=True)
        path.write_bytes(content)
        notice = {
            "arrival_id": self.arrivals,
            "bucket": "landing",
            "name": f"data/{path.name}",
        }
        return notice | {"size": len(content), "path": str(path)}

    def notices(self, *notices: dict) -> DataFrame:
        return create_small_df(
            self.spark, [list(notice.values()) for notice in notices], NOTICE_SCHEMA
        )
