"""Read an extract: a folder with one Parquet file or folder per table, named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from posmart.session import configure_session
from posmart.sources.feeds import FEEDS, MEMBERS, PRODUCTS
from posmart.sources.files import literal_path

NOTICES = "landing_files"
RECORDS = "landing_records"
RAW_UPLOADS = "raw_uploads"
RUN_HISTORY = "run_history"

SCHEMAS = {
    **{feed.table: feed.table_schema for feed in FEEDS.values()},
    # An extract holds the full history of product and member deliveries, tagged by delivery date.
    **{feed.table: feed.dated_schema for feed in (PRODUCTS, MEMBERS)},
    NOTICES: StructType()
    .add("arrival_id", LongType())
    .add("arrived_at", TimestampNTZType())
    .add("bucket", StringType())
    .add("name", StringType())
    .add("size", LongType()),
    RECORDS: StructType()
    .add("record_id", LongType())
    .add("arrival_id", LongType())
    .add("record_text", StringType()),
    RAW_UPLOADS: StructType()
    .add("upload_id", LongType())
    .add("name", StringType())
    .add("content", BinaryType()),
    RUN_HISTORY: StructType()
    .add("run_id", LongType())
    .add("start_time", TimestampNTZType())
    .add("end_time", TimestampNTZType())
    .add("job_type", StringType())
    .add("statement_type", StringType())
    .add("state", StringType())
    .add("error_result", StructType().add("reason", StringType())),
}


class Extract:
    """Read-only access to the tables of an extract, with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure_session(spark)
        self.folder = folder

    def location(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            literal_path(self.location(name))
        )
