"""List uploaded CSV files, rebuild them from a record table, and read their records."""

from __future__ import annotations

import gzip
import io
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    encode,
    lit,
    pmod,
    replace,
    shiftleft,
    substr,
    url_decode,
    when,
    xxhash64,
)

from posmart.operators.notices import filter_notices_by_feed
from posmart.session import run_concurrently, ship_library, create_small_df
from posmart.sources.csv_files import CorruptFileError, read_records
from posmart.sources.feeds import Feed, FileFormat
from posmart.sources.files import HadoopFileSystem, literal_path

# Spark loads a whole file as a single value. Files above this size are streamed by the task instead.
WHOLE_FILE_BYTES = 1 << 29

_RECORDS_SCHEMA = "file string, feed string, record binary, damage string"


class FileRoute(NamedTuple):
    """A file's feed and the number of header rows to skip."""

    feed: Feed
    header_rows: int


def list_uploads(
    spark: SparkSession, bucket_folder: str, since: datetime | None = None
) -> DataFrame:
    """Build upload notices from a folder listing, for sources that do not send notifications.

    If ``since`` is given, only files modified after it are listed. The arrival ID combines the file's
    modification time with a hash of its name, so it is stable across listings. Empty files are included.
    """
    fs = HadoopFileSystem(spark)
    bucket = fs.qualify(bucket_folder)
    files_df = create_small_df(
        spark, fs.walk(bucket), "path string, modified bigint, size bigint"
    )
    if since:
        files_df = files_df.filter(
            col("modified")
            > since.replace(tzinfo=since.tzinfo or UTC).timestamp() * 1000
        )
    relative_path = substr("path", lit(len(bucket.rstrip("/")) + 2))
    arrival_id = shiftleft("modified", 20) + pmod(xxhash64(relative_path), 1 << 20)
    return files_df.select(
        arrival_id.alias("arrival_id"),
        lit(bucket).alias("bucket"),
        relative_path.alias("name"),
        "size",
        "path",
    )


def write_uploads(
    notices: DataFrame, records: DataFrame, folder: str, feeds: Iterable[Feed] = ()
) -> DataFrame:
    """Write archived records back to gzip CSV files and return the notices with a ``path`` column.

    Files for the given feeds use the feed's encoding and line ending; all others use the defaults. Each
    upload is written as a folder of part files in record order, so large uploads are spread across tasks.
    """
    spark = notices.sparkSession
    feeds_by_format = defaultdict(list)
    for feed in feeds:
        feeds_by_format[FileFormat(feed.format.encoding, feed.format.line_end)].append(
            feed
        )
    feeds_by_format.pop(FileFormat(), None)
    notices_by_format = {
        fmt: filter_notices_by_feed(notices, group)
        for fmt, group in feeds_by_format.items()
    }
    notices_by_format[FileFormat()] = filter_notices_by_feed(
        notices, sum(feeds_by_format.values(), []), invert=True
    )
    jobs = [
        partial(
            _write_files,
            records.join(format_notices, "arrival_id", "semi"),
            fmt,
            f"{folder}/{index}",
        )
        for index, (fmt, format_notices) in enumerate(notices_by_format.items())
    ]
    path_rows = [
        (int(path.rpartition("=")[2]), path)
        for paths in run_concurrently(spark, jobs)
        for path in paths
    ]
    paths_df = create_small_df(spark, path_rows, "arrival_id bigint, path string")
    empty_file_path = f"{folder}/empty.csv.gz"
    HadoopFileSystem(spark).write_bytes(empty_file_path, gzip.compress(b""))
    return notices.join(paths_df, "arrival_id", "left").fillna(empty_file_path, "path")


def read_file_contents(spark: SparkSession, files: Iterable[str]) -> DataFrame:
    """Return each ``file`` with its ``content``, which is null for large files. Empty files produce no row."""
    files_df = spark.read.format("binaryFile").load(
        [literal_path(file) for file in files]
    )
    files_df = files_df.withColumn("file", _decoded_file_path())
    within_size_limit = col("length") <= WHOLE_FILE_BYTES
    large_files_df = files_df.filter(~within_size_limit).select("file", lit(None))
    return (
        files_df.filter(within_size_limit)
        .select("file", "content")
        .union(large_files_df)
    )


def split_files_into_records(
    contents: DataFrame, routes: Mapping[str, FileRoute]
) -> DataFrame:
    """Return one row per record with ``file``, ``feed`` and ``record_text``, decompressing each file once.

    A corrupt file also produces a row with the error type in ``damage`` and does not affect
    other files. Any other read error is raised, since it may be transient.
    """

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(
                batch["file"].to_pylist(), batch["content"], strict=True
            ):
                with _open(file, content) as stream:
                    yield from _iter_record_batches(file, stream, routes[file])

    ship_library(contents.sparkSession)
    # Each file is split by a single task. Rebalance the records to parallelize field parsing and validation.
    records = contents.mapInArrow(split_partition, _RECORDS_SCHEMA).hint("rebalance")
    return records.select(
        "file", "feed", col("record").cast("string").alias("record_text"), "damage"
    )


def _open(file: str, content: pa.BinaryScalar) -> BinaryIO:
    if content.is_valid:
        return pa.BufferReader(content.as_buffer())
    if file.startswith("file:"):
        return io.FileIO(file.removeprefix("file:"))
    fs, path = FileSystem.from_uri(file.replace("s3a://", "s3://", 1))
    return fs.open_input_stream(path, compression=None)


def _iter_record_batches(
    file: str, stream: BinaryIO, route: FileRoute
) -> Iterator[pa.RecordBatch]:
    def build_batch(
        records: list[bytes | None], error_type: str | None = None
    ) -> pa.RecordBatch:
        def repeat(value: str | None) -> pa.Array:
            return pa.repeat(pa.scalar(value, pa.string()), len(records))

        columns = [
            repeat(file),
            repeat(route.feed.name),
            pa.array(records, pa.binary()),
            repeat(error_type),
        ]
        return pa.record_batch(columns, ["file", "feed", "record", "damage"])

    rows_to_skip = route.header_rows
    try:
        for records in read_records(stream, route.feed.format):
            if len(records) > rows_to_skip:
                yield build_batch(records[rows_to_skip:])
            rows_to_skip = max(rows_to_skip - len(records), 0)
    except CorruptFileError as error:
        yield build_batch([None], str(error))


def _write_files(records: DataFrame, form: FileFormat, folder: str) -> list[str]:
    """Write one partition folder per upload and return the folder paths."""
    text = col("record_text")
    if form.line_end == "any":
        # Double a trailing carriage return, since the reader consumes one as part of the line ending.
        text = when(text.endswith("\r"), concat(text, lit("\r"))).otherwise(text)
    if form.encoding != FileFormat.encoding:
        text = encode(text, form.encoding).cast("string")
    (
        records.repartitionByRange("arrival_id", "record_id")
        .sortWithinPartitions("arrival_id", "record_id")
        .select("arrival_id", text)
        .write.partitionBy("arrival_id")
        .option("encoding", form.encoding)
        .text(
            folder,
            compression="gzip",
            lineSep="\r\n" if form.line_end == "crlf" else "\n",
        )
    )
    return HadoopFileSystem(records.sparkSession).entries(folder)


def _decoded_file_path() -> Column:
    """Return the decoded path of a row's source file, which Spark reports as a percent-encoded URI."""
    uri = col("_metadata.file_path")
    return when(
        uri.contains("%"), url_decode(replace(uri, lit("+"), lit("%2B")))
    ).otherwise(uri)
