"""Helpers for inspecting shuffles and sorts in Spark query plans."""

import re

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import spark_partition_id

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def count_column_shuffles(df: DataFrame, column: str) -> int:
    """Count the shuffles in the query plan whose input includes ``column``."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    exchange_inputs = re.findall(r"^\(\d+\) Exchange\s+Input (.*)", plan, re.MULTILINE)
    return sum(bool(re.search(rf"\b{column}#", columns)) for columns in exchange_inputs)


def write_requires_sort(df: DataFrame, partition_column: str) -> bool:
    """Return whether a partitioned write falls back to sorting because a task reaches the open file writer limit."""
    max_writers = int(
        df.sparkSession.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    )
    partitions_per_task = (
        df.select(spark_partition_id().alias("task"), partition_column)
        .distinct()
        .groupBy("task")
        .count()
    )
    return any(
        partition_count >= max_writers
        for _, partition_count in partitions_per_task.collect()
    )


def capture_writes(monkeypatch, table: str) -> list[DataFrame]:
    """Patch the Parquet writer and return a list that collects each DataFrame later written to ``table``."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        if f"/{table}/data/" in path:
            written_dfs.append(writer._df)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return written_dfs
