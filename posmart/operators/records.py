"""Parse, validate and cast uploaded records, stored as one row of raw text each."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    size,
    struct,
    substring_index,
    when,
)

from posmart.functions.csv_fields import parse_field_sql, split_record, unquote_sql
from posmart.operators.joins import lookup
from posmart.operators.notices import (
    audit_notices,
    filter_notices_by_feed,
    lookup_feed_setting,
)
from posmart.operators.validation import build_first_error_sql
from posmart.session import materialize
from posmart.sources.feeds import FEEDS, MAX_FEED_WIDTH, Feed


def field_columns(width: int) -> list[str]:
    return [f"field_{position}" for position in range(1, width + 1)]


FIELD_COLUMNS = field_columns(MAX_FEED_WIDTH)


def parse_record_fields(
    notices: DataFrame, records: DataFrame, feeds: Collection[Feed] = FEEDS.values()
) -> DataFrame:
    """Split records from the feeds' completed uploads into ``field_1``, ``field_2`` and so on.

    ``field_count`` is the number of fields in the raw record, and ``shape`` compares it with the
    feed's schema: ``short``, ``exact`` or ``long``. Fields beyond the schema are null.
    """
    routes = audit_notices(filter_notices_by_feed(notices, feeds), feeds).select(
        "arrival_id", "feed", "budget"
    )
    return _with_parsed_fields(records.join(routes, "arrival_id"), feeds)


def validate_records(records: DataFrame, feeds: Collection[Feed]) -> DataFrame:
    """Parse ``record_text`` according to each record's ``feed`` and flag invalid records as ``bad``."""
    validated = _with_validation_error(_with_parsed_fields(records, feeds), feeds)
    return validated.withColumn("bad", col("fault").isNotNull()).drop(
        "record_text", "fault", "field_count", "shape"
    )


def typed_columns(feed: Feed) -> list[Column]:
    """Return expressions that cast and rename a valid record's fields to match the feed's schema."""
    field_mapping = zip(field_columns(len(feed.fields)), feed.fields, strict=True)
    return [
        expr(f"{parse_field_sql(column, field.dataType)} AS `{field.name}`")
        for column, field in field_mapping
    ]


def find_rejected_records(notices: DataFrame, records: DataFrame) -> DataFrame:
    """Return each invalid record with its first error and whether its file exceeds the error budget."""
    # A filter on the error would be pushed down below the split, re-evaluating it for every field.
    error_if_any = explode(when(col("fault").isNotNull(), array("fault")))
    errors = _with_validation_error(
        parse_record_fields(notices, records), FEEDS.values()
    ).select(
        "record_id",
        "arrival_id",
        "feed",
        "budget",
        "record_text",
        error_if_any.alias("fault"),
    )
    rejected = materialize(errors, "bad-records")
    rejected_counts = rejected.groupBy("arrival_id").agg(
        F.count("*").alias("bad_count")
    )
    return lookup(rejected, rejected_counts, "arrival_id").select(
        "record_id",
        "arrival_id",
        "feed",
        substring_index("fault", ":", 1).alias("column_name"),
        substring_index("fault", ":", -1).alias("reason"),
        "record_text",
        (col("bad_count") > col("budget")).alias("over_budget"),
    )


def compute_file_validation_results(
    notices: DataFrame, records: DataFrame, feeds: Collection[Feed] = FEEDS.values()
) -> DataFrame:
    """Return the record counts, error budget and ``passes`` flag for each upload of the given feeds."""
    record_counts = (
        _with_validation_error(parse_record_fields(notices, records, feeds), feeds)
        .groupBy("arrival_id")
        .agg(F.count("*").alias("record_count"), F.count("fault").alias("bad_count"))
    )
    is_missing_date = (
        lookup_feed_setting(lambda feed: feed.daily, feeds)
        & col("delivery_date").isNull()
    )
    return (
        audit_notices(filter_notices_by_feed(notices, feeds), feeds)
        .select("arrival_id", "feed", "delivery_date", "budget")
        .join(record_counts, "arrival_id", "left")
        .fillna(0, ["record_count", "bad_count"])
        .withColumn("passes", (col("bad_count") <= col("budget")) & ~is_missing_date)
    )


def get_valid_typed_records(
    notices: DataFrame, records: DataFrame, feed: Feed
) -> DataFrame:
    """Return one feed's valid records, with ``arrival_id`` and the feed's typed columns."""
    validated = _with_validation_error(
        parse_record_fields(notices, records, [feed]), [feed]
    )
    # Use a generator: a filter would be pushed down below the split, re-evaluating it for every field.
    record_if_valid = when(col("fault").isNull(), array(struct(typed_columns(feed))))
    return validated.select("arrival_id", inline(record_if_valid))


def _with_parsed_fields(records: DataFrame, feeds: Collection[Feed]) -> DataFrame:
    width = col("width")
    count = size("written")
    text = col("record_text")
    dialect = {
        "width": lookup_feed_setting(lambda feed: len(feed.fields), feeds),
        "mark": lookup_feed_setting(lambda feed: feed.format.quote, feeds).cast(
            "string"
        ),
        "null_marker": lookup_feed_setting(lambda feed: feed.format.null_marker, feeds),
        "written": lookup_feed_setting(
            lambda feed: feed.format.quote,
            feeds,
            lambda quote: split_record(text, quote),
        ),
    }
    template = (
        "nullif({}, null_marker)"
        if any(feed.format.null_marker for feed in feeds)
        else "{}"
    )
    fields = {
        name: expr(
            f"if(width > {index}, {template.format(unquote_sql(f'get(written, {index})', 'mark'))}, NULL)"
        )
        for index, name in enumerate(
            field_columns(max(MAX_FEED_WIDTH, *(len(feed.fields) for feed in feeds)))
        )
    }
    shape = when(count < width, "short").when(count == width, "exact").otherwise("long")
    return (
        records.withColumns(dialect)
        .withColumns({"field_count": count, "shape": shape, **fields})
        .drop(*dialect)
    )


def _with_validation_error(
    parsed_records: DataFrame, feeds: Collection[Feed]
) -> DataFrame:
    error = lookup_feed_setting(
        lambda feed: build_first_error_sql(feed, field_columns(len(feed.fields))),
        feeds,
        expr,
    )
    return parsed_records.withColumn("fault", error)
