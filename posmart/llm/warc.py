"""Write web pages to WARC archives and read archives in parallel splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    lower,
    md5,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    substr,
    to_json,
    when,
)

from posmart.llm.rows import id_sort_key, text_or_empty
from posmart.llm.warc_chain import (
    extract_content_length,
    extract_header_field,
    extract_header,
    read_record_bytes,
)
from posmart.operators.joins import lookup
from posmart.session import ScratchSpace, configure_session

# The profile that the WARC standard defines for a revisit whose payload is stored elsewhere.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CRLF = "\r\n"
_HTTP_HEAD = f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}Content-Length: "


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 100,
    compression: str = "none",
) -> None:
    """Write one WARC record per row to a new folder. Each part file is a complete archive.

    The payload is the full ``html`` in UTF-8, with null treated as empty. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` (nulls last) becomes the response and
    the rest become revisits. Exact duplicates of a response row are also written as responses. Headers for
    a null ID or URL are omitted, line breaks in URLs are percent-encoded, and other columns are ignored.
    """
    html = text_or_empty("html")
    digest = sha2(html, 256)
    record_hash = md5(to_json(struct("page_id", "url", "digest")))
    uuid = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    captures = pages.select(
        "page_id", "url", html.alias("html"), digest.alias("digest")
    )
    captures = captures.withColumn("record", id_sort_key("page_id", uuid))
    duplicate_digests = (
        captures.filter(octet_length("html") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("record").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    with ScratchSpace(configure_session(pages.sparkSession), "warc-writer") as scratch:
        records = lookup(
            captures, scratch.store(duplicate_digests, "originals"), "digest"
        )
        record_text = _format_record(captured_at)
        records.select(record_text).write.text(
            folder, compression=compression, lineSep=_CRLF * 2
        )


def read_archives(
    spark: SparkSession, location: str, skip_damage: bool = False
) -> DataFrame:
    """Read a folder of WARC archives into one row per record, with its main header fields and ``payload``.

    The payload is the body for HTTP messages and the whole block for other records. Record-like text
    inside a payload is not parsed as a record. A truncated or corrupt file raises
    ``DamagedArchiveError``; with ``skip_damage``, the records before the corruption are returned
    instead. Uncompressed files are read in splits, and each ``.gz`` file is read by a single task.
    """
    records = read_record_bytes(spark, location, skip_damage).withColumn(
        "header", extract_header(col("value"))
    )
    header = col("header")
    block = substr(
        col("value").cast("binary"),
        octet_length(header) + 5,
        extract_content_length(header),
    )
    is_http = lower(extract_header_field(header, "Content-Type")).startswith(
        "application/http"
    )
    payload_offset = when(
        is_http, octet_length(extract_header(col("block").cast("string"))) + 4
    ).otherwise(0)
    return records.withColumn("block", block).select(
        "file",
        extract_header_field(header, "WARC-Type").alias("record_type"),
        extract_header_field(header, "WARC-Record-ID").alias("record_id"),
        extract_header_field(header, "WARC-Refers-To").alias("refers_to"),
        extract_header_field(header, "WARC-Target-URI").alias("url"),
        extract_header_field(header, "WARC-Date").alias("captured_at"),
        extract_header_field(header, "WARC-Payload-Digest").alias("stated_digest"),
        extract_header_field(header, "WARC-Page-ID").try_cast("long").alias("page_id"),
        substr(col("block"), payload_offset + 1).alias("payload"),
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from the response it refers to, and add ``original_page_id``.

    Revisits with no matching response in ``records`` get nulls.
    """
    responses = records.filter("record_type = 'response'").groupBy(
        col("record_id").alias("refers_to")
    )
    originals = responses.agg(any_value(struct("page_id", *columns)).alias("original"))
    is_revisit = col("record_type").eqNullSafe("revisit")
    inherited_columns = {name: col("original")[name] for name in columns}
    revisits = lookup(records.filter(is_revisit), originals, "refers_to")
    resolved_revisits = revisits.withColumns(
        inherited_columns | {"original_page_id": col("original.page_id")}
    )
    return records.filter(~is_revisit).unionByName(
        resolved_revisits.drop("original"), allowMissingColumns=True
    )


def _format_record(captured_at: str) -> Column:
    """Serialize a WARC record without its two trailing CRLFs."""
    is_revisit = coalesce(col("original") != col("record"), lit(False))
    payload = when(is_revisit, "").otherwise(col("html"))
    http_header = concat(lit(_HTTP_HEAD), octet_length("html"), lit(_CRLF * 2))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record.version"),
        "WARC-Date": lit(captured_at),
        "WARC-Target-URI": regexp_replace(
            regexp_replace("url", "\r", "%0D"), "\n", "%0A"
        ),
        "WARC-Page-ID": col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("original.version")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header) + octet_length(payload),
    }
    header_lines = [concat(lit(f"{name}: "), value) for name, value in fields.items()]
    return concat(
        concat_ws(_CRLF, lit("WARC/1.1"), *header_lines),
        lit(_CRLF * 2),
        http_header,
        payload,
    )
