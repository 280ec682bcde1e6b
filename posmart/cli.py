"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from posmart.audits.tables import diff_fact_tables
from posmart.plans import backup, fact, purge, reclaim, refresh, run_log, setup
from posmart.plans.load import CURRENT, SUPERSEDED, load_uploads, filter_pending_notices
from posmart.plans.masters import MASTER_TABLES, merge_uploads
from posmart.queries.catalog import get_named_queries
from posmart.session import releasing_scratch, start_session
from posmart.sources.extract import RUN_HISTORY, Extract
from posmart.sources.feeds import FEEDS
from posmart.sources.settings import write_settings
from posmart.sources.tables import FACT, REPORTING_TABLES
from posmart.sources.uploads import list_uploads
from posmart.sources.warehouse import MissingTableError, Warehouse
from posmart.streaming.arrivals import load_arrivals

# A command returns True if it completed but rejected input or used a fallback.
Command = Callable[[SparkSession, Namespace], bool | None]
FAILED, NEEDS_ATTENTION = 1, 3

NOTICE_SCHEMA = (
    "arrival_id bigint, bucket string, name string, size bigint, path string"
)
PURGE_RULES = {
    "utc": purge.purge_staging,
    "japan-day": purge.purge_staging_by_japan_day,
    "fact": purge.purge_fact,
}

_ARGUMENTS = {
    "warehouse": {"help": "the warehouse folder"},
    "backup": {"help": "the backup folder"},
    "extract": {"help": "a folder with one <table>.parquet per table"},
    "data": {"help": "an extract or a warehouse folder, which is only read"},
    "notices": {"help": "a file or folder of upload notices, as JSON lines"},
    "checkpoint": {"help": "the stream's checkpoint folder"},
    "folder": {"help": "the folder of feed settings"},
    "--settings": {
        "help": "a folder of feed settings (default: the nine built-in feeds)"
    },
    "bucket": {"help": "the folder that holds the upload folder data/"},
    "feed": {"choices": [feed.name for feed in MASTER_TABLES]},
    "name": {
        "choices": sorted(get_named_queries()),
        "metavar": "name",
        "help": "see the command list",
    },
    "statement": {"help": "a Spark SQL query over the warehouse's tables"},
    "--clock": {
        "type": datetime.fromisoformat,
        "help": "ISO time, UTC unless it has a zone (default: now)",
    },
    "--since": {
        "type": datetime.fromisoformat,
        "help": "only files changed after this ISO time",
    },
    "--steps": {
        "nargs": "+",
        "choices": list(refresh.STEPS),
        "help": "only these, no fallback",
    },
    "--mode": {"choices": ["full", "strict", "incremental"], "default": "full"},
    "--rule": {"choices": list(PURGE_RULES), "default": "utc"},
    "--months": {"type": int, "help": "whole months to keep before the current one"},
    "--tables": {
        "nargs": "+",
        "default": REPORTING_TABLES,
        "help": "default: the reporting tables",
    },
    "--drain": {
        "action": "store_true",
        "help": "stop once the waiting notices are loaded",
    },
    "--keep-versions": {
        "type": int,
        "default": 10,
        "help": "versions to keep readable",
    },
    "--min-age-days": {"type": float, "default": 2, "help": "leave out younger writes"},
    "--output": {
        "help": "a new folder for the whole result; without it the first rows are shown"
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("posmart").setLevel(logging.INFO)
    spark = start_session(f"posmart {options.command}")
    run_log_context = nullcontext()
    if options.kind:
        run_log_context = run_log.recorded_run(
            Warehouse(spark, options.warehouse), options.kind
        )
    try:
        with releasing_scratch(spark), run_log_context:
            needs_attention = options.run(spark, options)
    except MissingTableError as error:
        print(error, file=sys.stderr)
        return FAILED
    return NEEDS_ATTENTION if needs_attention else 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="posmart", description="A point-of-sale warehouse on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *arguments: str, kind: tuple | None = None
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.set_defaults(run=handler, kind=kind, clock=datetime.now(UTC))

    add_command("import", _import, "warehouse", "extract")
    add_command("setup", _setup, "warehouse", "--clock")
    add_command("settings", _settings, "folder")
    add_command("load", _load, "warehouse", "notices", "--settings", kind=run_log.LOAD)
    add_command(
        "scan", _scan, "warehouse", "bucket", "--since", "--settings", kind=run_log.LOAD
    )
    add_command(
        "watch", _watch, "warehouse", "notices", "checkpoint", "--settings", "--drain"
    )
    add_command("merge", _merge, "warehouse", "notices", "feed", kind=run_log.LOAD)
    add_command(
        "refresh", _refresh, "warehouse", "--clock", "--steps", kind=run_log.SCRIPT
    )
    add_command("retry", _retry, "warehouse", "--clock", kind=run_log.SCRIPT)
    add_command("fact", _fact, "warehouse", "--mode")
    add_command("wide", _wide, "warehouse")
    add_command(
        "purge",
        _purge,
        "warehouse",
        "--clock",
        "--rule",
        "--months",
        kind=run_log.DELETE,
    )
    add_command("backup", _backup, "warehouse", "backup", "--tables", kind=run_log.COPY)
    add_command("compare", _compare, "warehouse", "backup", "--output")
    add_command(
        "restore", _restore, "warehouse", "backup", "--tables", kind=run_log.COPY
    )
    add_command("unused", _unused, "warehouse", "--keep-versions", "--min-age-days")
    add_command("sql", _sql, "warehouse", "statement", "--output")
    add_command("query", _query, "name", "data", "--output")
    add_command("list", _list)
    return parser


def _import(spark: SparkSession, options: Namespace) -> None:
    """Copy an extract's loaded tables into a warehouse that lacks them."""
    print(
        "Imported:",
        *setup.import_history(Extract(spark, options.extract), options.warehouse),
    )


def _setup(spark: SparkSession, options: Namespace) -> None:
    """Create the missing tables."""
    print(
        "Created:", *setup.initialize_warehouse(spark, options.warehouse, options.clock)
    )


def _settings(spark: SparkSession, options: Namespace) -> None:
    """Export the built-in feed settings to a folder so they can be edited and extended."""
    write_settings(spark, options.folder, FEEDS.values())


def _load(spark: SparkSession, options: Namespace) -> bool:
    """Validate and load the files listed in the upload notices."""
    return _load_and_report(_read_notices(spark.read, options.notices), options)


def _scan(spark: SparkSession, options: Namespace) -> bool:
    """Scan a bucket for files not yet loaded, then validate and load them without upload notices."""
    uploads = list_uploads(spark, options.bucket, options.since)
    return _load_and_report(filter_pending_notices(uploads, options.warehouse), options)


def _watch(spark: SparkSession, options: Namespace) -> None:
    """Load files as their upload notices appear in a folder."""
    notices = _read_notices(
        spark.readStream.option("maxFilesPerTrigger", 1000), options.notices
    )
    writer = load_arrivals(
        notices, options.warehouse, options.checkpoint, options.settings
    )
    trigger = (
        {"availableNow": True} if options.drain else {"processingTime": "30 seconds"}
    )
    writer.trigger(**trigger).start().awaitTermination()


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Merge multiple product or member files directly into their master table."""
    merge_uploads(
        _read_notices(spark.read, options.notices),
        options.warehouse,
        FEEDS[options.feed],
    )


def _refresh(spark: SparkSession, options: Namespace) -> bool:
    """Run the nightly refresh."""
    if options.steps:
        refresh.run_steps(
            Warehouse(spark, options.warehouse), options.clock, options.steps
        )
        return False
    return refresh.refresh(spark, options.warehouse, options.clock).degraded


def _retry(spark: SparkSession, options: Namespace) -> bool:
    """Retry the refresh if the previous script run failed or has not finished."""
    history = Warehouse(spark, options.warehouse).read(RUN_HISTORY)
    result = refresh.retry(history, options.warehouse, options.clock)
    print(result)
    return result.rerun and result.outcome.degraded


def _fact(spark: SparkSession, options: Namespace) -> bool:
    """Update the fact table from staging without restating member IDs."""
    warehouse = Warehouse(spark, options.warehouse)
    if options.mode == "strict":
        violations = fact.rebuild_fact_strictly(warehouse)
        violations.show(truncate=False)
        return not violations.isEmpty()
    if options.mode == "incremental":
        fact.update_fact(warehouse).show()
    else:
        fact.rebuild_fact(warehouse)
    return False


def _wide(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the wide reporting table."""
    fact.rebuild_wide_table(Warehouse(spark, options.warehouse))


def _purge(spark: SparkSession, options: Namespace) -> None:
    """Delete sales older than the retention period."""
    retention_kwargs = {} if options.months is None else {"months": options.months}
    PURGE_RULES[options.rule](
        spark, options.warehouse, options.clock, **retention_kwargs
    )


def _backup(spark: SparkSession, options: Namespace) -> None:
    """Copy the reporting tables to the backup folder."""
    backup.copy_tables(spark, options.warehouse, options.backup, options.tables).show()


def _compare(spark: SparkSession, options: Namespace) -> None:
    """List the dates on which the fact table differs from its backup."""
    fact_tables = [
        Warehouse(spark, folder).read(FACT)
        for folder in (options.backup, options.warehouse)
    ]
    _write_or_show(diff_fact_tables(*fact_tables), options.output)


def _restore(spark: SparkSession, options: Namespace) -> None:
    """Restore a warehouse from the backup folder."""
    backup.restore(spark, options.backup, options.warehouse, options.tables).show()


def _unused(spark: SparkSession, options: Namespace) -> None:
    """List folders of superseded data and old versions that can be cleaned up."""
    warehouse = Warehouse(spark, options.warehouse)
    min_age = timedelta(days=options.min_age_days)
    for _, folder in reclaim.unused_folders(warehouse, options.keep_versions, min_age):
        print(folder)


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Query the warehouse's tables."""
    for table in Warehouse(spark, options.warehouse).tables():
        table.read().createOrReplaceTempView(table.name)
    _write_or_show(spark.sql(options.statement), options.output)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query on an extract or a warehouse."""
    _write_or_show(
        get_named_queries()[options.name](spark, options.data), options.output
    )


def _list(_spark: SparkSession, _options: Namespace) -> None:
    """List the named queries."""
    for name, query in get_named_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _load_and_report(notices: DataFrame, options: Namespace) -> bool:
    """Load the files, print each file's status, and return whether any were rejected."""
    report = load_uploads(notices, options.warehouse, options.settings)
    report.show(report.count(), truncate=False)
    return not report.filter(~report.status.isin(CURRENT, SUPERSEDED)).isEmpty()


def _read_notices(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    return reader.schema(NOTICE_SCHEMA).json(path, mode="FAILFAST")


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)
