"""Versioned Parquet tables in a warehouse folder, with atomic commits.

Spark writes every change to a new folder. The change is then committed as a small numbered
manifest that lists the folders making up the table::

    <table>/data/write_id=<id>/[<partition column>=<day>/]part-*.parquet
    <table>/versions/<number>/table.json

As a result, a job can overwrite the table it reads, a failed job leaves the table unchanged, and
only one of two concurrent commits of the same version succeeds. Writes never delete data:
:meth:`Table.unused_folders` lists what can be cleaned up afterwards.
"""

from __future__ import annotations

import dataclasses
import json
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from posmart.session import (
    configure_session,
    create_empty_df,
    create_concurrent_write_session,
)
from posmart.sources.files import HadoopFileSystem, base_name, literal_path

PartitionFolders = Mapping[str, list[str]]

# Partition key for unpartitioned tables. Other tables use the partition value, usually a yyyy-MM-dd date.
UNPARTITIONED = ""
# Codes are numeric strings, which Spark's default codec, Snappy, compresses poorly.
COMPRESSION = "zstd"
_WRITE_PREFIX = "write_id="
_WRITE_TIME_FORMAT = "%Y%m%dT%H%M%S%f"
# An append triggers compaction once a partition has this many folders.
_MAX_FOLDERS = 32


class MissingTableError(LookupError):
    """Raised when a required table does not exist in the warehouse."""


class PartitionRewrite(NamedTuple):
    """The partitions to overwrite, their full new contents, and whether those are clustered by day."""

    parts: list[str]
    rows: DataFrame
    clustered: bool = False


def get_partition_values(df: DataFrame, column: str) -> list[str]:
    """Return the distinct partition values as strings. The date range or bucket count bounds the result size."""
    values_df = df.select(column).distinct()
    return sorted(
        value for (value,) in values_df.select(values_df[0].cast("string")).collect()
    )


class Warehouse:
    """A catalog of the tables stored under one root folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure_session(spark)
        self.files = HadoopFileSystem(spark)
        self.folder = self.files.qualify(folder)

    def table(self, name: str, version: int | None = None) -> Table:
        """Return a snapshot of a table at ``version``, defaulting to the latest."""
        versions_folder = f"{self.folder}/{name}/versions"
        if version is None:
            version = max(
                (int(base_name(v)) for v in self.files.entries(versions_folder)),
                default=0,
            )
        if version == 0:
            return Table(self, name)
        manifest = json.loads(
            self.files.read_text(f"{versions_folder}/{version:010d}/table.json")
        )
        schema = StructType.fromJson(manifest.pop("schema"))
        return Table(self, name, version, schema, **manifest)

    def tables(self) -> list[Table]:
        candidates = (
            self.table(base_name(entry)) for entry in self.files.entries(self.folder)
        )
        return [table for table in candidates if table.exists]

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()


@dataclass(frozen=True)
class Table:
    """An immutable table snapshot. Reads use this version; writes commit and return a newer one.

    ``parts`` maps each partition to its folders. ``stamps`` holds the sequence number of the latest
    write to a partition (an upload's arrival ID, a source table's version or a micro-batch ID), so
    stale or duplicate writes are no-ops. A ``sealed`` partition holds rows that may belong to other
    partitions, so uploads must not overwrite it. ``notes`` holds metadata for the job that wrote the table.
    """

    warehouse: Warehouse
    name: str
    version: int = 0
    schema: StructType | None = None
    partition_by: str | None = None
    parts: PartitionFolders = field(default_factory=dict)
    stamps: Mapping[str, int] = field(default_factory=dict)
    sealed: list[str] = field(default_factory=list)
    notes: Mapping[str, Any] = field(default_factory=dict)

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def stamp(self) -> int | None:
        """The table-level sequence number."""
        return self.stamps.get(UNPARTITIONED)

    def latest(self) -> Table:
        return self.warehouse.table(self.name)

    def folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        return [
            f"{self._data}/{folder}" if folder.startswith(_WRITE_PREFIX) else folder
            for partition in (self.parts if partitions is None else partitions)
            for folder in self.parts.get(partition, ())
        ]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions, listing only the folders needed."""
        self._require()
        spark = self.warehouse.spark
        folders = self.folders(partitions)
        if not folders:
            return create_empty_df(spark, self.schema)
        reader = spark.read.schema(self.schema)
        if self.partition_by:
            reader = reader.option("basePath", self._data)
        return reader.parquet(*map(literal_path, folders)).select(self.schema.names)

    def read_through(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Like :meth:`read`, for rows clustered by day that will be written to a partitioned table without a shuffle.

        Spark would otherwise sort them by day again, and spill all of them once tasks exceed their memory.
        """
        warehouse = Warehouse(
            create_concurrent_write_session(self.warehouse.spark), self.warehouse.folder
        )
        return self._with(warehouse=warehouse).read(partitions)

    def read_disk(self) -> DataFrame:
        """Read every data file in the table's folder, even unreferenced ones, without the partition column."""
        self._require()
        reader = self.warehouse.spark.read.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        df = (
            reader.parquet(literal_path(self._data))
            if self.warehouse.files.exists(self._data)
            else self.read([])
        )
        return df.drop(self.partition_by) if self.partition_by else df

    def size(self, partitions: Iterable[str] | None = None) -> int:
        """Return the size in bytes of the whole table or the given partitions."""
        return sum(map(self.warehouse.files.size, self.folders(partitions)))

    def parts_changed_in(self, other: Table) -> list[str]:
        """Return the partitions that another version of the table added, replaced or removed."""
        partitions = {*self.parts, *other.parts}
        return sorted(
            partition
            for partition in partitions
            if self.parts.get(partition) != other.parts.get(partition)
        )

    def has_seen(self, partition: str, stamp: int) -> bool:
        """Return whether a write with this sequence number or a higher one has been committed."""
        return partition in self.stamps and self.stamps[partition] >= stamp

    def create(
        self, df_or_schema: DataFrame | StructType, partition_by: str | None = None
    ) -> Table:
        """Create the table if it does not exist, either from a DataFrame or empty from a schema."""
        if self.exists:
            return self
        if isinstance(df_or_schema, StructType):
            new_table = self._with(schema=df_or_schema, partition_by=partition_by)
        else:
            new_table = self._filled_with(df_or_schema, partition_by)
        return self._publish(lambda latest: latest if latest.exists else new_table)

    def adopt(self, location: str, schema: StructType) -> Table:
        """Create the table over external Parquet data, without copying or modifying it."""
        new_table = self._with(
            schema=schema,
            parts={UNPARTITIONED: [self.warehouse.files.qualify(location)]},
        )
        return self._publish(lambda latest: latest if latest.exists else new_table)

    def replace(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        *,
        stamp: int | None = None,
        clustered: bool = False,
        notes: Mapping[str, Any] | None = None,
    ) -> Table:
        """Overwrite the table, unless a write with a higher ``stamp`` has already been committed.

        Set ``clustered`` to skip the shuffle when the rows are already clustered by day.
        """
        new_table = self._filled_with(df, partition_by, clustered)._with(
            notes=notes or {}
        )
        if stamp is None:
            return self._publish(lambda latest: new_table)
        stamped_table = new_table._with(stamps={UNPARTITIONED: stamp})
        return self._publish(
            lambda latest: (
                latest if latest.has_seen(UNPARTITIONED, stamp + 1) else stamped_table
            )
        )

    def replace_sealed(
        self,
        df: DataFrame,
        partition_by: str,
        days: list[str],
        stamps: Mapping[str, int],
    ) -> Table:
        """Overwrite with recovered rows clustered by day, seal ``days`` and restore the lost table's ``stamps``."""
        new_table = self._filled_with(df, partition_by, clustered=True)._with(
            sealed=days, stamps=stamps
        )
        return self._publish(lambda latest: new_table)

    def copy_from(
        self, source: Table, stamps: Mapping[str, int], notes: Mapping[str, Any]
    ) -> Table:
        """Copy ``source`` incrementally, writing only the partitions that changed since the last copy."""
        same_layout = (self.schema, self.partition_by) == (
            source.schema,
            source.partition_by,
        )
        last_copy = self.notes.get("copied", {}) if same_layout else {}
        partitions = {
            partition: self.parts[partition]
            for partition, folders in source.parts.items()
            # External data may change in place, but folders written by a table are immutable.
            if last_copy.get(partition) == [folders, self.parts.get(partition)]
            and folders[0].startswith(_WRITE_PREFIX)
        }
        if pending := sorted(source.parts.keys() - partitions.keys()):
            df = (
                source.read_through(pending)
                if source.partition_by
                else source.read(pending)
            )
            partitions |= self._write(df, source.partition_by, clustered=True)
        notes = {
            **notes,
            "copied": {p: [source.parts[p], partitions[p]] for p in partitions},
        }
        metadata = {
            "schema": source.schema,
            "partition_by": source.partition_by,
            "sealed": source.sealed,
        }
        return self._publish(
            lambda latest: latest._with(
                parts=partitions, stamps=stamps, notes=notes, **metadata
            )
        )

    def rebuild_from(
        self,
        source: Table,
        df: DataFrame,
        partition_by: str | None = None,
        clustered_rows: DataFrame | None = None,
    ) -> Table:
        """Overwrite with rows derived from ``source``, unless already rebuilt from a newer source version.

        ``clustered_rows`` are additional rows, already clustered by day, that are written without a shuffle.
        """
        new_table = self._filled_with(df, partition_by)._with(
            stamps={UNPARTITIONED: source.version}
        )
        if clustered_rows is not None:
            written = self._write(clustered_rows, partition_by, clustered=True)
            new_table = new_table._changed(
                {
                    p: new_table.parts.get(p, []) + folders
                    for p, folders in written.items()
                }
            )

        def apply_change(latest: Table) -> Table:
            is_superseded = (
                source.version < (latest.stamp or 0) <= source.latest().version
            )
            return latest if is_superseded else new_table

        return self._publish(apply_change)

    def replace_days(self, df: DataFrame, stamps: Mapping[str, int]) -> Table:
        """Overwrite each day in ``stamps``, skipping stale or duplicate writes. Days without rows are dropped."""
        written = self._write(df, self.partition_by)

        def apply_change(latest: Table) -> Table:
            pending = {
                day: stamp
                for day, stamp in stamps.items()
                if not latest.has_seen(day, stamp)
            }
            return latest._changed(
                {day: written.get(day, []) for day in pending}, pending
            )

        return self._publish(apply_change)

    def try_replace_days(
        self, df: DataFrame, days: Iterable[str], stamp: int
    ) -> Table | None:
        """Overwrite ``days`` on top of this exact version. Return None if another job committed first."""
        written = self._write(df, self.partition_by)
        return self._claim(
            self._changed(
                {day: written.get(day, []) for day in days}, {UNPARTITIONED: stamp}
            )
        )

    def drop_days_before(self, cutoff_day: str) -> Table:
        """Drop the partitions before ``cutoff_day``. This is a metadata-only operation."""
        self._require()
        if self.partition_by is None:
            raise ValueError(f"The table {self.name} is not partitioned.")
        return self._publish(
            lambda latest: latest._changed(
                {day: [] for day in latest.parts if day < cutoff_day}
            )
        )

    def append(
        self,
        df: DataFrame,
        once: tuple[str, int] | None = None,
        *,
        clustered: bool = False,
    ) -> Table:
        """Append rows. Pass a (writer ID, batch ID) pair as ``once`` to make the append idempotent."""
        table = self.create(df.schema.toNullable())
        written = table._write(
            df.select(table.schema.names), table.partition_by, clustered
        )

        def apply_change(latest: Table) -> Table:
            if once and latest.has_seen(*once):
                return latest
            updated_partitions = {
                p: latest.parts.get(p, []) + folders for p, folders in written.items()
            }
            return latest._changed(updated_partitions, dict([once]) if once else None)

        return self._publish(apply_change)._compacted()

    def rewrite(
        self,
        plan: Callable[[Table, list[str]], PartitionRewrite],
        subset: list[str] | None = None,
    ) -> Table:
        """Update or delete rows by rewriting partitions. ``plan`` receives a snapshot and the partitions to check.

        These are all non-empty partitions, or those in ``subset``, whether empty or not.
        If another job commits concurrently, only the partitions it changed are replanned, so
        the result is the same as running the two jobs serially.
        """
        previous: PartitionFolders = {}
        results: dict[str, list[str]] = {}
        while True:
            latest = self.latest()
            all_partitions = latest.parts if latest.partition_by else [UNPARTITIONED]
            current = {
                p: latest.parts.get(p, [])
                for p in (all_partitions if subset is None else subset)
            }
            pending = [p for p in current if previous.get(p) != current[p]]
            results.update({p: current[p] for p in pending})
            partitions, df, clustered = plan(latest, pending)
            if partitions:
                written = latest._write(df, latest.partition_by, clustered)
                results.update({p: written.get(p, []) for p in partitions})
            if committed := latest._claim(
                latest._changed({p: results[p] for p in current})
            ):
                return committed
            previous = current

    def update(self, transform: Callable[[DataFrame], DataFrame]) -> Table:
        """Apply ``transform`` to an unpartitioned table without losing concurrent writes."""
        return self.rewrite(
            lambda latest, partitions: PartitionRewrite(
                partitions, transform(latest.read(partitions))
            )
        )

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the partitions, existing or not, that the rows of ``df`` belong to."""
        if self.partition_by is None:
            return [] if df.isEmpty() else [UNPARTITIONED]
        return get_partition_values(df, self.partition_by)

    def partitioned(self, column: str) -> Table:
        """Return the table partitioned by ``column``, with a one-time rewrite if needed."""
        table = self
        while table.partition_by != column:
            table = (
                table._claim(table._filled_with(table.read(), column)) or table.latest()
            )
        return table

    def unused_folders(
        self, keep_versions: int, since: datetime, pinned: int | None = None
    ) -> list[str]:
        """List the folders of overwritten data, orphaned writes and expired versions that no retained version uses.

        Retains the latest ``keep_versions`` versions, the ``pinned`` one, and any that were current after ``since``.
        Writes started after ``since`` are also excluded, because their job may still be running.
        """
        fs = self.warehouse.files
        older, retained = fs.entries(self._versions), []
        while older and (
            len(retained) < max(keep_versions, 1)
            or fs.modified(f"{retained[-1]}/table.json") > since
        ):
            retained.append(older.pop())
        retained += [version for version in older if int(base_name(version)) == pinned]
        used = {
            f
            for version in retained
            for f in self.warehouse.table(self.name, int(base_name(version))).folders()
        }
        used_parents = {folder.rpartition("/")[0] for folder in used}
        cutoff = f"{_WRITE_PREFIX}{since.astimezone(UTC):{_WRITE_TIME_FORMAT}}"
        unused_data = [
            folder
            for write_folder in fs.entries(self._data)
            if base_name(write_folder).startswith(_WRITE_PREFIX)
            and base_name(write_folder) < cutoff
            for folder in (
                fs.entries(write_folder)
                if write_folder in used_parents
                else [write_folder]
            )
            if folder not in used
        ]
        return [version for version in older if version not in retained] + unused_data

    @property
    def _data(self) -> str:
        return f"{self.warehouse.folder}/{self.name}/data"

    @property
    def _versions(self) -> str:
        return f"{self.warehouse.folder}/{self.name}/versions"

    def _require(self) -> None:
        if not self.exists:
            raise MissingTableError(
                f"There is no table {self.name} in {self.warehouse.folder}."
            )

    def _with(self, **changes) -> Table:
        return dataclasses.replace(self, **changes)

    def _changed(
        self, partitions: PartitionFolders, stamps: Mapping[str, int] | None = None
    ) -> Table:
        non_empty = {
            partition: folders
            for partition, folders in {**self.parts, **partitions}.items()
            if folders
        }
        return self._with(parts=non_empty, stamps={**self.stamps, **(stamps or {})})

    def _filled_with(
        self, df: DataFrame, partition_by: str | None, clustered: bool = False
    ) -> Table:
        partitions = self._write(df, partition_by, clustered)
        return Table(
            self.warehouse,
            self.name,
            0,
            df.schema.toNullable(),
            partition_by,
            partitions,
        )

    def _write(
        self, df: DataFrame, partition_by: str | None, clustered: bool = False
    ) -> PartitionFolders:
        """Write ``df`` to a new folder without committing it."""
        location = self.warehouse.files.new_folder(
            f"{self._data}/{_WRITE_PREFIX}{datetime.now(UTC):{_WRITE_TIME_FORMAT}}-"
        )
        folder = base_name(location)
        if partition_by is None:
            df.write.parquet(location, compression=COMPRESSION)
            return {UNPARTITIONED: [folder]}
        # Rebalancing writes one file per small partition and splits large partitions across tasks.
        clustered_df = df if clustered else df.hint("rebalance", partition_by)
        clustered_df.write.partitionBy(partition_by).parquet(
            location, compression=COMPRESSION
        )
        names = map(base_name, self.warehouse.files.entries(location))
        return {
            name.removeprefix(f"{partition_by}="): [f"{folder}/{name}"]
            for name in names
        }

    def _compacted(self) -> Table:
        """Compact each partition that has reached ``_MAX_FOLDERS`` into a single folder."""
        fragmented = [
            partition
            for partition, folders in self.parts.items()
            if len(folders) >= _MAX_FOLDERS
        ]
        if not fragmented:
            return self
        df = self.read(fragmented)
        written = self._write(
            df if self.partition_by else df.hint("rebalance"), self.partition_by
        )
        return (
            self._claim(
                self._changed(
                    {partition: written.get(partition, []) for partition in fragmented}
                )
            )
            or self
        )

    def _publish(self, apply_change: Callable[[Table], Table]) -> Table:
        """Apply a change to the latest version and commit it, retrying on conflict."""
        while True:
            latest = self.latest()
            if committed := latest._claim(apply_change(latest)):
                return committed

    def _claim(self, new_table: Table) -> Table | None:
        """Commit ``new_table`` as the next version. Return None if another job committed first."""
        if new_table == self:
            return self
        fs = self.warehouse.files
        next_version = f"{self.version + 1:010d}"
        # Check later versions too, because cleanup of old versions may have freed the next number.
        if any(
            base_name(version) >= next_version for version in fs.entries(self._versions)
        ):
            return None
        manifest = {
            name: getattr(new_table, name)
            for name in ("partition_by", "parts", "stamps", "sealed", "notes")
        }
        manifest_json = json.dumps({"schema": new_table.schema.jsonValue(), **manifest})
        committed = fs.publish_text(
            f"{self._versions}/{next_version}", "table.json", manifest_json
        )
        return new_table._with(version=self.version + 1) if committed else None
