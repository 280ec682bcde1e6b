"""Feed configuration classes and definitions of the nine feeds uploaded by the stores' head office."""

from __future__ import annotations

import codecs
import re
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from posmart.functions.money import MONEY

DELIVERY_DATE = StructField("delivery_date", DateType())
ARRIVAL_ID = StructField("arrival_id", LongType())

REPLACE = "replace"
DAILY = "daily"
APPEND = "append"
_PARTITION_FIELDS = {REPLACE: [], DAILY: [DELIVERY_DATE], APPEND: [ARRIVAL_ID]}
_IDENTIFIER = re.compile(r"[A-Za-z][A-Za-z0-9_]*")


@dataclass(frozen=True)
class FileFormat:
    """CSV format options for a feed. Fields are comma-separated, and empty fields are null.

    ``line_end`` is ``lf``, ``crlf`` or ``any`` to accept both. Setting ``quote`` to None disables
    quoting. A field equal to ``null_marker``, quoted or not, is also null. The first
    ``header_rows`` records are skipped without validation. A record with too few or too many fields
    is invalid unless ``allow_short`` (pad with nulls) or ``allow_long`` (drop extra fields) permits it.
    """

    encoding: str = "UTF-8"
    line_end: str = "any"
    quote: str | None = "'"
    null_marker: str = ""
    header_rows: int = 0
    allow_short: bool = True
    allow_long: bool = True

    def __post_init__(self):
        codecs.lookup(self.encoding)
        if self.line_end not in ("any", "lf", "crlf") or self.header_rows < 0:
            raise ValueError(
                "The line end must be any, lf or crlf, and header_rows not negative."
            )
        if self.quote is not None and not re.fullmatch(r"(?!,)[!-~]", self.quote):
            raise ValueError(
                "The quote must be one visible ASCII character other than a comma."
            )


@dataclass(frozen=True)
class Feed:
    """Schema and load settings for one type of upload.

    ``fields`` are in file order, and non-nullable fields are required. A file with more than
    ``budget`` invalid records is rejected. ``mode`` determines whether a file overwrites ``table``
    (``replace``), overwrites one delivery date partition (``daily``), or is appended under its
    arrival ID (``append``). The optional ``history`` table also retains the latest file for each day.
    """

    name: str
    table: str
    budget: int
    fields: tuple[StructField, ...]
    mode: str = REPLACE
    format: FileFormat = FileFormat()
    history: str | None = None

    def __post_init__(self):
        if self.mode not in _PARTITION_FIELDS or self.budget < 0 or not self.fields:
            raise ValueError(
                "A feed needs fields, a budget from 0, and the mode replace, daily or append."
            )
        columns = [name.lower() for name in self.table_schema.names]
        identifiers = self.name, self.table, self.history or self.table, *columns
        if not all(map(_IDENTIFIER.fullmatch, identifiers)) or len(set(columns)) < len(
            columns
        ):
            raise ValueError(
                "Names must be of letters, digits and underscores, and columns distinct."
            )

    @property
    def daily(self) -> bool:
        return self.mode == DAILY

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def partition_by(self) -> str | None:
        return next((field.name for field in _PARTITION_FIELDS[self.mode]), None)

    @property
    def table_schema(self) -> StructType:
        return StructType([*self.fields, *_PARTITION_FIELDS[self.mode]]).toNullable()

    @property
    def dated_schema(self) -> StructType:
        """The schema of the feed's history table."""
        return StructType([*self.fields, DELIVERY_DATE]).toNullable()


def _required_fields(
    *names: str, of: DataType = StringType()
) -> tuple[StructField, ...]:
    return tuple(StructField(name, of, nullable=False) for name in names)


def _optional_fields(
    *names: str, of: DataType = StringType()
) -> tuple[StructField, ...]:
    return tuple(StructField(name, of) for name in names)


def _category_columns(prefix: str) -> list[str]:
    """Return the code and name columns for a leaf category and its three hierarchy levels, broadest first."""
    return [
        f"{prefix}{level}{suffix}"
        for level in ("", "1", "2", "3")
        for suffix in ("", "_name")
    ]


SALES = Feed(
    "transaction",
    table="transaction_source",
    budget=0,
    fields=(
        *_required_fields(
            "purchase_date", "purchase_time", "office", "member", "jan_code"
        ),
        *_required_fields("amount", "quantity", "profit", of=MONEY),
        *_required_fields("posnumber", "sheetnumber", "dummy"),
    ),
    mode=DAILY,
)
PRODUCTS = Feed(
    "jan",
    table="jan_source",
    budget=10,
    fields=(
        *_required_fields("jan_code", "jan_name"),
        *_optional_fields(
            "item_code", "check_flag", "maker_code", "brand_code", "alt_item"
        ),
        *_required_fields("dummy"),
    ),
    history="jan_deliveries",
)
MEMBERS = Feed(
    "member",
    table="member_source",
    budget=40,
    fields=(
        *_required_fields("member_code", "sex"),
        *_required_fields("birthyear", of=LongType()),
        *_optional_fields("zip", "belong"),
        *_optional_fields("admission_date", of=LongType()),
        *_required_fields("dummy"),
    ),
    history="member_deliveries",
)
ID_CHANGES = Feed(
    "old_new_id",
    table="old_new_id_source",
    budget=10,
    fields=_required_fields("old_id", "new_id", "dummy"),
)
OFFICES = Feed(
    "office",
    table="office_master",
    budget=10,
    fields=(
        *_required_fields("office_code", "office_name", "region_code", "region_name"),
        *_required_fields(
            "zone_code", "zone_name", "size", "location", "store_type", "sub_type"
        ),
        *_required_fields("pharmacy", "alcohol", "dummy"),
    ),
)
ITEMS = Feed(
    "item",
    table="item_master",
    budget=30,
    fields=_optional_fields(*_category_columns("item_code"), "dummy"),
)
ALT_ITEMS = Feed(
    "alt_item",
    table="alt_item_master",
    budget=70,
    fields=_required_fields(*_category_columns("alt_code"), "dummy"),
)
MAKERS = Feed(
    "maker",
    table="maker_master",
    budget=4000,
    fields=_required_fields("maker_code", "maker_name", "dummy"),
)
BRANDS = Feed(
    "brand",
    table="brand_master",
    budget=70,
    fields=_required_fields("brand_code", "brand_name", "dummy"),
)

# Feeds whose tables are read as loaded, without being merged into a master table.
SNAPSHOT_FEEDS = (OFFICES, ITEMS, ALT_ITEMS, MAKERS, BRANDS)
FEEDS = {
    feed.name: feed for feed in (SALES, PRODUCTS, MEMBERS, ID_CHANGES, *SNAPSHOT_FEEDS)
}
MAX_FEED_WIDTH = max(len(feed.fields) for feed in FEEDS.values())
