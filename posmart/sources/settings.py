"""Read and write feed configuration, stored as one ``<feed>.json`` per feed in a settings folder.

::

    {"table": "coupon_master", "budget": 0, "mode": "replace",
     "fields": [{"name": "code", "type": "bigint", "required": true}, {"name": "label"}],
     "format": {"encoding": "UTF-16LE", "line_end": "crlf", "header_rows": 1}}

The keys and their defaults match the fields of :class:`Feed` and :class:`FileFormat`.
"""

from __future__ import annotations

import dataclasses
import json
from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql.types import LongType, StringType, StructField

from posmart.functions.money import MONEY
from posmart.sources.feeds import Feed, FileFormat
from posmart.sources.files import HadoopFileSystem, base_name

FIELD_TYPES = {"string": StringType(), "bigint": LongType(), "decimal": MONEY}


class SettingsError(ValueError):
    """Raised when a settings folder is empty or contains an invalid feed definition."""


def read_settings(spark: SparkSession, folder: str) -> dict[str, Feed]:
    """Read the feeds in a settings folder, keyed by name. An invalid file raises before any data is loaded."""
    fs, feeds = HadoopFileSystem(spark), {}
    for path in (entry for entry in fs.entries(folder) if entry.endswith(".json")):
        name = base_name(path).removesuffix(".json")
        try:
            config = json.loads(fs.read_text(path))
            fields = tuple(_build_field(**field) for field in config.pop("fields"))
            feeds[name] = Feed(
                name,
                fields=fields,
                format=FileFormat(**config.pop("format", {})),
                **config,
            )
        except (LookupError, TypeError, ValueError) as error:
            raise SettingsError(
                f"{path} does not describe a feed: {error!r}"
            ) from error
    if not feeds:
        raise SettingsError(f"There are no feed settings in {folder}.")
    return feeds


def write_settings(spark: SparkSession, folder: str, feeds: Iterable[Feed]) -> None:
    """Write a settings file for each feed, skipping files that already exist."""
    fs = HadoopFileSystem(spark)
    type_names = {data_type: name for name, data_type in FIELD_TYPES.items()}
    for feed in feeds:
        fields = [
            {"name": f.name, "type": type_names[f.dataType], "required": not f.nullable}
            for f in feed.fields
        ]
        config = dataclasses.asdict(feed) | {"fields": fields}
        path = f"{folder}/{config.pop('name')}.json"
        if not fs.exists(path):
            fs.write_text(path, json.dumps(config, indent=2))


def _build_field(
    name: str, type: str = "string", required: bool = False
) -> StructField:
    return StructField(name, FIELD_TYPES[type], nullable=not required)
