"""WARC read and write tests. All pages, archives and corruption cases are synthetic."""

import re
from random import Random

import pytest

from posmart.llm.warc import read_archives, resolve_revisits, write_archives
from posmart.llm.warc_chain import DamagedArchiveError
from tests.builders import count_rows, expected_counts, settings
from tests.llm.corpus import build_pages_df, prose


def build_warc_record(record_id: str, block: bytes, length: int | None = None) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: {record_id}\r\ncontent-length: {length or len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_blocks_sequentially(content: bytes) -> list[bytes]:
    """Parse an archive sequentially from its first byte and return its content blocks."""
    blocks = []
    while content:
        header, _, rest = content.partition(b"\r\n\r\n")
        length = int(re.search(rb"Content-Length: (\d+)", header)[1])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and rest[length : length + 4] == b"\r\n\r\n"
        )
        blocks.append(rest[:length])
        content = rest[length + 4 :]
    return blocks


def collect_payloads(records_df):
    return expected_counts(
        *((row.record_id, bytes(row.payload)) for row in records_df.collect())
    )


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_edge_case_rows_round_trip_and_duplicates_become_revisits_of_min_id(
    spark, tmp_path, compression
):
    threshold_html = "é" * 50
    short_html = "x" * 99
    long_html = prose(Random(1), 200_000)
    embedded_record_html = (
        f"<pre>\r\n\r\n{build_warc_record('quoted', b'inner').decode()}</pre>"
    )
    rows = [
        *(
            (3, "u", threshold_html),
            (2, None, threshold_html),
            (None, "u", threshold_html),
        ),
        *(
            (4, "u", short_html),
            (5, "u", short_html),
            (6, "u", None),
            (7, "u\r\nWARC-Type: revisit", ""),
        ),
        *((8, "u", long_html), (8, "u", long_html), (9, "u", embedded_record_html)),
    ]
    write_archives(
        build_pages_df(spark, rows), str(tmp_path / "archives"), compression=compression
    )
    records_df = resolve_revisits(
        read_archives(spark, str(tmp_path / "archives")), "payload"
    )
    assert count_rows(
        records_df.selectExpr(
            "page_id", "record_type", "original_page_id", "string(payload)"
        )
    ) == expected_counts(
        (3, "revisit", 2, threshold_html),
        (None, "revisit", 2, threshold_html),
        *(
            (page_id, "response", None, html or "")
            for page_id, _, html in rows
            if page_id not in (3, None)
        ),
    )


def test_each_output_file_is_a_complete_archive(spark, tmp_path):
    html_pages = [f"<p>page {number}\n" for number in range(20)]
    write_archives(
        build_pages_df(spark, [(n, "u", html) for n, html in enumerate(html_pages)]),
        str(tmp_path / "archives"),
    )
    blocks = [
        block
        for file in (tmp_path / "archives").glob("part-*")
        for block in read_blocks_sequentially(file.read_bytes())
    ]
    assert sorted(
        block.partition(b"\r\n\r\n")[2].decode() for block in blocks
    ) == sorted(html_pages)


@pytest.mark.parametrize("split_bytes", ["128m", "173"])
def test_ignores_records_embedded_in_payloads_regardless_of_split_size(
    spark, tmp_path, split_bytes
):
    plain_record = build_warc_record("plain", b"\x00\xff\xfe binary")
    blocks = {
        "nested": b"\r\n\r\n" + plain_record * 3,
        "plain": b"\x00\xff\xfe binary",
        "ends with its host": build_warc_record("false", b"text")[:-4],
        "leaps far": b"\n" + build_warc_record("false", b"", length=500),
        "bare magic": b"WARC/1.\nWARC/1.1\r\n\nWARC/1.",
        "empty": b"",
        **{f"page {number}": b"text " * number for number in range(12)},
        "twice nested": build_warc_record("false", plain_record),
    }
    (tmp_path / "crawl.warc").write_bytes(
        b"".join(
            build_warc_record(record_id, block) for record_id, block in blocks.items()
        )
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert collect_payloads(read_archives(spark, str(tmp_path))) == expected_counts(
            *blocks.items()
        )


def test_corrupt_archive_raises_unless_skip_damage_is_set(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        build_warc_record("before", b"a")
        + build_warc_record("cut off", b"b" * 100)[:-50]
    )
    (tmp_path / "short.warc").write_bytes(
        build_warc_record("wrong length", b"abc", length=1)
        + build_warc_record("after", b"c")
    )
    (tmp_path / "sound.warc").write_bytes(build_warc_record("sound", b"d"))
    with pytest.raises(DamagedArchiveError, match="cut.warc"):
        read_archives(spark, str(tmp_path))
    assert collect_payloads(
        read_archives(spark, str(tmp_path), skip_damage=True)
    ) == expected_counts(("before", b"a"), ("sound", b"d"))
