"""Load uploads: audit each notice, validate each file in full, then overwrite its target.

Files are decompressed and parsed once, into scratch space. Validation and table writes both use that
copy, so the loaded data is exactly what was validated. Only one row per file is collected to the driver.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.types import StructType

from posmart.functions.clock import to_japan_datetime
from posmart.operators.notices import EXTENSION, FOLDER, SMALL_FILE_BYTES, audit_notices
from posmart.operators.records import validate_records, typed_columns
from posmart.session import ScratchSpace, run_concurrently, create_small_df
from posmart.sources.feeds import APPEND, DELIVERY_DATE, FEEDS, Feed
from posmart.sources.files import HadoopFileSystem
from posmart.sources.settings import read_settings
from posmart.sources.tables import LOAD_LOG
from posmart.sources.uploads import (
    FileRoute,
    read_file_contents,
    split_files_into_records,
)
from posmart.sources.warehouse import UNPARTITIONED, Table, Warehouse

log = logging.getLogger(__name__)

CURRENT = "current"
SUPERSEDED = "superseded"
SEALED_DAY = "sealed_day"
MISSING_FILE = "missing_file"

REPORT_SCHEMA = (
    "arrival_id bigint, feed string, delivery_date date, status string, damage string,"
    " record_count bigint, bad_count bigint, warned boolean"
)


@dataclass
class Upload:
    """An upload and its validation results. ``named_day`` is the date in its file name, if any."""

    arrival_id: int
    path: str
    feed: Feed | None
    named_day: date | None
    arrived_at: datetime | None
    warnings: list[str]
    files: list[str] = field(default_factory=list)
    damage: str | None = None
    record_count: int | None = None
    bad_count: int | None = None

    @property
    def day(self) -> date | None:
        """The delivery date that the file overwrites. Only set for daily feeds."""
        return self.named_day if self.feed and self.feed.daily else None

    @property
    def refusal(self) -> str | None:
        """The rejection reason, if any, based on the checks run so far."""
        if self.feed is None:
            return "unknown_feed"
        if self.feed.daily and self.day is None:
            return "undated"
        if self.damage:
            return "damaged"
        if (self.bad_count or 0) > self.feed.budget:
            return "failed"
        return None

    @property
    def part(self) -> str:
        """The target partition in the feed's table. In append mode, each file gets its own partition."""
        if self.feed.mode == APPEND:
            return str(self.arrival_id)
        return self.day.isoformat() if self.day else UNPARTITIONED


@dataclass(frozen=True)
class ValidatedUploads:
    """Uploads in arrival order, with the materialized ``records`` of all readable files."""

    uploads: list[Upload]
    records: DataFrame | None

    def passing(self) -> dict[Feed, list[Upload]]:
        """Return the uploads that passed validation, grouped by feed."""
        uploads_by_feed = defaultdict(list)
        for upload in self.uploads:
            if not upload.refusal:
                uploads_by_feed[upload.feed].append(upload)
        return dict(uploads_by_feed)

    def good_records(self, feed: Feed, uploads: Mapping[str, Upload]) -> DataFrame:
        """Return the valid, typed records of one feed's uploads, with each upload's key as ``_part``."""
        file_partitions = [
            (file, partition)
            for partition, upload in uploads.items()
            for file in upload.files
        ]
        valid_df = self.records.filter(
            col("file").isin([file for file, _ in file_partitions]) & ~col("bad")
        )
        if len(uploads) == 1:
            return valid_df.select(
                *typed_columns(feed), lit(next(iter(uploads))).alias("_part")
            )
        file_partitions_df = create_small_df(
            valid_df.sparkSession, file_partitions, "file string, _part string"
        )
        return valid_df.join(file_partitions_df, "file").select(
            *typed_columns(feed), "_part"
        )


def load_uploads(
    notices_df: DataFrame, warehouse_folder: str, settings_folder: str | None = None
) -> DataFrame:
    """Load the files referenced by the notices, then log and return the outcome of each.

    Feeds are read from the settings folder, defaulting to the nine built-in feeds. A notice has
    ``arrival_id``, ``bucket``, ``name`` and ``size``. It may have a ``path`` to read instead of the
    bucket, or include the file inline as ``content``. A rejected file leaves its target unchanged
    and has the ``status`` ``unknown_feed``, ``undated``, ``damaged``, ``failed`` or ``sealed_day``.
    Any other file is ``current``, or ``superseded`` by a file with a higher arrival ID in this load
    or an earlier one. Loading is therefore idempotent and independent of how notices are ordered
    or batched.
    """
    spark = notices_df.sparkSession
    warehouse = Warehouse(spark, warehouse_folder)
    feeds = read_settings(spark, settings_folder) if settings_folder else FEEDS
    with ScratchSpace(spark, "load") as scratch:
        checked = check_uploads(notices_df, scratch, feeds)
        tables = store_passing(warehouse, checked)
    report_rows = [
        _build_report_row(upload, tables.get(upload.feed)) for upload in checked.uploads
    ]
    report_df = create_small_df(spark, report_rows, REPORT_SCHEMA)
    ensure_load_log(warehouse).append(report_df.coalesce(1))
    return report_df


def ensure_load_log(warehouse: Warehouse) -> Table:
    return warehouse.table(LOAD_LOG).create(StructType.fromDDL(REPORT_SCHEMA))


def filter_pending_notices(notices_df: DataFrame, warehouse_folder: str) -> DataFrame:
    """Filter out notices whose file was accepted by an earlier load."""
    load_log_df = ensure_load_log(
        Warehouse(notices_df.sparkSession, warehouse_folder)
    ).read()
    return notices_df.join(
        load_log_df.filter(col("status").isin(CURRENT, SUPERSEDED)),
        "arrival_id",
        "anti",
    )


def check_uploads(
    notices_df: DataFrame, scratch: ScratchSpace, feeds: Mapping[str, Feed] = FEEDS
) -> ValidatedUploads:
    """Audit, route and validate each upload. Nothing is written outside the scratch space."""
    audited = {
        row.arrival_id: row
        for row in audit_notices(notices_df.drop("content"), feeds.values()).collect()
    }
    uploads = [
        _build_upload_from_notice(audited[arrival_id], feeds)
        for arrival_id in sorted(audited)
    ]
    records_df = _parse_and_count(
        notices_df, [upload for upload in uploads if not upload.refusal], scratch
    )
    for upload in uploads:
        for warning in upload.warnings:
            log.warning("Upload %s %s.", upload.arrival_id, warning)
        if upload.refusal:
            log.warning(
                "Upload %s is refused: %s.",
                upload.arrival_id,
                upload.damage or upload.refusal,
            )
    return ValidatedUploads(uploads, records_df)


def store_passing(warehouse: Warehouse, checked: ValidatedUploads) -> dict[Feed, Table]:
    """Write the valid uploads of all feeds concurrently and return each feed's table."""
    uploads = checked.passing()
    write_tasks = [
        partial(_write_latest_uploads, warehouse, checked, feed, uploads[feed])
        for feed in uploads
    ]
    write_tasks += [
        partial(_write_history, warehouse, checked, feed, uploads[feed])
        for feed in uploads
        if feed.history
    ]
    return dict(
        zip(uploads, run_concurrently(warehouse.spark, write_tasks), strict=False)
    )


def _write_latest_uploads(
    warehouse: Warehouse,
    checked: ValidatedUploads,
    feed: Feed,
    uploads: Sequence[Upload],
) -> Table:
    table = warehouse.table(feed.table).create(feed.table_schema, feed.partition_by)
    return _overwrite_partitions(
        table,
        feed.partition_by,
        checked,
        feed,
        {upload.part: upload for upload in uploads},
    )


def _write_history(
    warehouse: Warehouse,
    checked: ValidatedUploads,
    feed: Feed,
    uploads: Sequence[Upload],
) -> Table:
    """Store the latest file per date, using the date in its name or falling back to its JST arrival date."""
    table = warehouse.table(feed.history).create(feed.dated_schema, DELIVERY_DATE.name)
    uploads_by_date = {}
    for upload in uploads:
        # A notice with neither date defaults to today, so it must not be assigned a new date on replay.
        if (
            upload.named_day
            or upload.arrived_at
            or all(upload.arrival_id > loaded_id for loaded_id in table.stamps.values())
        ):
            delivery_date = (
                upload.named_day
                or to_japan_datetime(upload.arrived_at or datetime.now(UTC)).date()
            )
            uploads_by_date[delivery_date.isoformat()] = upload
    return _overwrite_partitions(
        table, DELIVERY_DATE.name, checked, feed, uploads_by_date
    )


def _overwrite_partitions(
    table: Table,
    partition_by: str | None,
    checked: ValidatedUploads,
    feed: Feed,
    uploads: Mapping[str, Upload],
) -> Table:
    """Write each upload to its partition, unless it is sealed or already holds the same or a newer upload."""
    pending = {
        partition: upload
        for partition, upload in uploads.items()
        if not table.has_seen(partition, upload.arrival_id)
        and partition not in table.sealed
    }
    if not pending:
        return table
    records_df = checked.good_records(feed, pending)
    if partition_by is None:
        return table.replace(
            records_df.drop("_part"), stamp=pending[UNPARTITIONED].arrival_id
        )
    output_df = records_df.withColumn(
        partition_by, col("_part").cast(table.schema[partition_by].dataType)
    ).drop("_part")
    return table.partitioned(partition_by).replace_days(
        output_df,
        {partition: upload.arrival_id for partition, upload in pending.items()},
    )


def _build_upload_from_notice(notice: Row, feeds: Mapping[str, Feed]) -> Upload:
    checks = {
        f"has no more than {SMALL_FILE_BYTES} bytes": notice.too_small,
        f"is not in the folder {FOLDER}": not notice.folder_ok,
        f"does not have the extension {EXTENSION}": not notice.format_ok,
    }
    return Upload(
        arrival_id=notice.arrival_id,
        path=notice.asDict().get("path") or notice.uri,
        feed=feeds.get(notice.feed),
        named_day=notice.delivery_date,
        arrived_at=notice.asDict().get("arrived_at"),
        warnings=[warning for warning, applies in checks.items() if applies],
    )


def _parse_and_count(
    notices_df: DataFrame, uploads: list[Upload], scratch: ScratchSpace
) -> DataFrame | None:
    """Parse the uploaded files into scratch space, and set each upload's file error or record counts."""
    spark = notices_df.sparkSession
    has_inline_content = "content" in notices_df.columns
    if has_inline_content:
        listings = [[str(upload.arrival_id)] for upload in uploads]
    else:
        fs = HadoopFileSystem(spark)
        listings = run_concurrently(
            spark, [partial(fs.entries, upload.path) for upload in uploads]
        )
    routes = {}
    for upload, listing in zip(uploads, listings, strict=True):
        upload.files, upload.damage = listing, None if listing else MISSING_FILE
        for index, file in enumerate(listing):
            routes[file] = FileRoute(
                upload.feed, upload.feed.format.header_rows if index == 0 else 0
            )
    if not routes:
        return None

    if has_inline_content:
        contents_df = notices_df.select(
            col("arrival_id").cast("string").alias("file"), "content"
        )
        contents_df = contents_df.filter(col("file").isin(list(routes))).dropDuplicates(
            ["file"]
        )
    else:
        contents_df = read_file_contents(spark, routes)
    feeds = list(dict.fromkeys(upload.feed for upload in uploads))
    records_df = scratch.store(
        validate_records(split_files_into_records(contents_df, routes), feeds),
        "records",
    )
    _record_validation_results(uploads, records_df)
    return records_df


def _record_validation_results(uploads: list[Upload], records_df: DataFrame) -> None:
    # Use ``damage`` as a grouping key: aggregating this string column would make Spark sort every record.
    counts_df = records_df.groupBy("file", "damage").agg(
        count("*").alias("records"), count_if("bad").alias("bad")
    )
    counts_by_file = defaultdict(list)
    for row in counts_df.collect():
        counts_by_file[row.file].append(row)
    for upload in (upload for upload in uploads if upload.files):
        upload_counts = [row for file in upload.files for row in counts_by_file[file]]
        upload.damage = next((row.damage for row in upload_counts if row.damage), None)
        if not upload.damage:
            upload.record_count = sum(row.records for row in upload_counts)
            upload.bad_count = sum(row.bad for row in upload_counts)


def _build_report_row(upload: Upload, table: Table | None) -> tuple:
    status = upload.refusal
    if status is None and not table.has_seen(upload.part, upload.arrival_id):
        log.warning(
            "Upload %s is refused: the lines of %s were restored from a backup.",
            upload.arrival_id,
            upload.day,
        )
        status = SEALED_DAY
    elif status is None:
        status = (
            CURRENT if table.stamps[upload.part] == upload.arrival_id else SUPERSEDED
        )
    return (
        upload.arrival_id,
        upload.feed and upload.feed.name,
        upload.day,
        status,
        upload.damage,
        upload.record_count,
        upload.bad_count,
        bool(upload.warnings),
    )
