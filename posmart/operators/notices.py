"""Validate and route uploads using notice metadata, without reading the files."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, regexp_extract, regexp_replace, when

from posmart.functions.clock import parse_day
from posmart.sources.feeds import FEEDS, Feed

T = TypeVar("T")

# Uploads are expected as data/<feed>.csv.gz or data/diff_<feed>_<yyyyMMdd>.csv.gz.
FOLDER = "data/"
EXTENSION = "csv.gz"
SMALL_FILE_BYTES = 100
BUCKET_SCHEME = "gs://"

_STEM_PATTERN = r"\A[^/]*/([^.]*)"
_DATED_STEM_PATTERN = r"(?s)\Adiff_(.+)_([0-9]{8})\z"


def audit_notices(
    notices: DataFrame, feeds: Collection[Feed] = FEEDS.values()
) -> DataFrame:
    """Return one row per upload, with validation flags and routing columns.

    Adds ``uri`` and the flags ``too_small``, ``folder_ok`` and ``format_ok``. The routing columns
    ``feed``, ``delivery_date``, ``target_table`` and ``budget`` are all null for an unknown feed.
    """
    name, feed = col("name"), col("feed")
    delivery_date = parse_day(
        regexp_extract(_extract_stem(name), _DATED_STEM_PATTERN, 2)
    )
    return (
        notices.distinct()
        .withColumn("feed", _extract_feed_name(name, feeds))
        .withColumns(
            {
                "uri": concat(lit(BUCKET_SCHEME), "bucket", lit("/"), name),
                "too_small": col("size") <= SMALL_FILE_BYTES,
                "folder_ok": name.startswith(FOLDER),
                "format_ok": regexp_extract(name, r"(?s)\.(.*)", 1) == EXTENSION,
                "delivery_date": when(feed.isNotNull(), delivery_date),
                "target_table": when(
                    feed.isNotNull(),
                    lookup_feed_setting(lambda spec: spec.table, feeds),
                ),
                "budget": when(
                    feed.isNotNull(),
                    lookup_feed_setting(lambda spec: spec.budget, feeds),
                ),
            }
        )
    )


def filter_notices_by_feed(
    notices: DataFrame, feeds: Iterable[Feed], *, invert: bool = False
) -> DataFrame:
    """Keep notices whose file name matches one of ``feeds``, or exclude them if ``invert`` is set."""
    return notices.filter(_extract_feed_name(col("name"), feeds).isNull() == invert)


def lookup_feed_setting(
    get_setting: Callable[[Feed], T],
    feeds: Iterable[Feed],
    as_column: Callable[[T], Column] = lit,
) -> Column:
    """Build an expression for the setting of each row's ``feed``, which must be one of ``feeds``."""
    feed_names_by_value = defaultdict(list)
    for feed in feeds:
        feed_names_by_value[get_setting(feed)].append(feed.name)
    *other_values, default_value = feed_names_by_value
    result = as_column(default_value)
    for value in other_values:
        result = when(
            col("feed").isin(feed_names_by_value[value]), as_column(value)
        ).otherwise(result)
    return result


def _extract_stem(name: Column) -> Column:
    return regexp_extract(name, _STEM_PATTERN, 1)


def _extract_feed_name(name: Column, feeds: Iterable[Feed]) -> Column:
    feed_name = regexp_replace(_extract_stem(name), _DATED_STEM_PATTERN, "$1")
    return when(feed_name.isin([feed.name for feed in feeds]), feed_name)
