"""Test that CSV record splitting matches a byte-by-byte reference parser."""

import csv
import gzip
import io
import zlib
from itertools import product

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from posmart.queries.loading import raw_upload_load
from posmart.sources.csv_files import (
    BROKEN_GZIP,
    BROKEN_QUOTING,
    GZIP_MAGIC,
    CorruptFileError,
    read_records,
)
from posmart.sources.feeds import FileFormat


def outcome(
    content: bytes, chunk_size: int = 1 << 16, **format_options
) -> list[bytes] | str:
    """Return the file's records, or the corruption type if it cannot be parsed."""
    try:
        return sum(
            read_records(io.BytesIO(content), FileFormat(**format_options), chunk_size),
            [],
        )
    except CorruptFileError as error:
        return str(error)


def parse_byte_by_byte(content: bytes) -> list[bytes] | str:
    try:
        text = gzip.decompress(content) if content.startswith(GZIP_MAGIC) else content
    except (OSError, EOFError, zlib.error):
        return BROKEN_GZIP
    records, start, state = [], 0, "new field"
    for offset, byte in enumerate(text.decode("latin-1")):
        if state == "quoted":
            state = "closed" if byte == "'" else state
        elif byte == "'" and state != "plain":
            state = "quoted"
        elif byte == "\n":
            records.append(text[start:offset].removesuffix(b"\r"))
            start, state = offset + 1, "new field"
        elif byte == ",":
            state = "new field"
        elif state == "closed" and not text.startswith(b"\r\n", offset):
            return BROKEN_QUOTING
        else:
            state = "plain"
    return (
        BROKEN_QUOTING
        if state == "quoted"
        else records + [text[start:]] * (start < len(text))
    )


@settings(max_examples=2000, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"a", b",", b"'", b"''", b"\n", b"\r", b"\r\n", b"\xff"])
    ),
    st.integers(1, 9),
)
def test_records_are_independent_of_chunk_boundaries(tokens, chunk_size):
    text = b"".join(tokens)
    multi_member_gzip = gzip.compress(text[:3]) + gzip.compress(text[3:])
    assert (
        outcome(text, chunk_size)
        == outcome(multi_member_gzip, chunk_size)
        == parse_byte_by_byte(text)
    )


def test_quoting_errors_match_strict_csv_parser():
    def fails_strict_parsing(text):
        try:
            list(csv.reader(io.StringIO(text), quotechar="'", strict=True))
        except csv.Error:
            return True
        return False

    for lines in product(["'", "''", "a'", "a,'b", "','", "'a',b"], repeat=3):
        text = "\nplain\n".join(lines) + "\n"
        assert (outcome(text.encode()) == BROKEN_QUOTING) == fails_strict_parsing(text)


def test_truncated_gzip_is_reported_as_corrupt():
    compressed = gzip.compress(b"1,a,x\n" * 50)
    assert {
        outcome(compressed[:size]) for size in range(len(GZIP_MAGIC), len(compressed))
    } == {BROKEN_GZIP}


@pytest.mark.parametrize(
    ("form", "records"),
    [
        ({"line_end": "lf"}, [b"'a\nb',\r", b"c", b"d"]),
        ({"line_end": "crlf"}, [b"'a\nb',", b"c\nd"]),
        ({"quote": None}, [b"'a", b"b',", b"c", b"d"]),
        ({"encoding": "UTF-16LE"}, [b"'a\nb',", b"c", b"d"]),
    ],
)
def test_file_format_determines_record_boundaries(form, records):
    assert (
        outcome("'a\nb',\r\nc\nd".encode(form.get("encoding", "UTF-8")), 3, **form)
        == records
    )


def test_raw_upload_validation_matches_reference_parser(spark, small_extract):
    uploads = pq.read_table(f"{small_extract}/raw_uploads.parquet").to_pylist()
    expected_by_id = {
        row["upload_id"]: parse_byte_by_byte(row["content"]) for row in uploads
    }
    report = raw_upload_load(spark, small_extract).collect()
    assert sorted(row.upload_id for row in report) == sorted(expected_by_id)
    assert {row.damage for row in report} == {None, BROKEN_GZIP, BROKEN_QUOTING}
    for row in (row for row in report if row.status not in ("unknown_feed", "undated")):
        expected = expected_by_id[row.upload_id]
        assert (row.damage, row.record_count) == (
            (expected, None) if isinstance(expected, str) else (None, len(expected))
        )
