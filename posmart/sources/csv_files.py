"""Split an uploaded file into records, reading it in chunks.

Spark's CSV reader is unsuitable for potentially corrupt files: it infers compression from the extension,
fails the whole scan on one corrupt gzip stream or very wide record, and silently repairs invalid bytes
and unclosed quotes. This module only splits records. Fields are parsed and validated by column expressions.
"""

from __future__ import annotations

import codecs
import re
import zlib
from collections import deque
from collections.abc import Iterator
from functools import cache, partial
from itertools import chain
from typing import BinaryIO

from posmart.sources.feeds import FileFormat

BROKEN_GZIP = "broken_gzip"
BROKEN_QUOTING = "broken_quoting"
GZIP_MAGIC = b"\x1f\x8b"

_CHUNK_BYTES = 1 << 22
_GZIP_WBITS = 31
# Spark values cannot reach this size, so a quoted field still open at this length is treated as unclosed.
_VALUE_SIZE_LIMIT = 1 << 31
_LINE_END_PATTERNS = {"any": r"\r?\n", "lf": r"\n", "crlf": r"\r\n"}

# Map undecodable input to an invalid UTF-8 byte, so it stays invalid after transcoding.
_DECODE_ERROR_HANDLER = "posmart-keep-invalid"
codecs.register_error(_DECODE_ERROR_HANDLER, lambda error: ("\udcff", error.end))


class CorruptFileError(ValueError):
    """Raised when a file cannot be split into records. The message identifies the type of corruption."""


def read_records(
    file: BinaryIO, file_format: FileFormat, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield batches of records from a gzip or uncompressed file, as UTF-8 without line endings.

    The final line ending is optional, and an empty line counts as a record.
    """
    chunks = _transcode_to_utf8(
        _read_decompressed_chunks(file, chunk_bytes), file_format.encoding
    )
    try:
        yield from _split_records(chunks, file_format)
    except CorruptFileError:
        # Corrupt gzip data yields garbage before its checksum fails. Drain the stream to surface that root cause.
        deque(chunks, maxlen=0)
        raise


def _read_decompressed_chunks(file: BinaryIO, chunk_bytes: int) -> Iterator[bytes]:
    magic = file.read(len(GZIP_MAGIC))
    chunks = chain([magic], iter(partial(file.read, chunk_bytes), b""))
    if magic != GZIP_MAGIC:
        yield from chunks
        return
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    try:
        for compressed in chunks:
            while compressed:
                decompressor = (
                    zlib.decompressobj(_GZIP_WBITS)
                    if decompressor.eof
                    else decompressor
                )
                yield decompressor.decompress(compressed, chunk_bytes)
                compressed = (
                    decompressor.unused_data
                    if decompressor.eof
                    else decompressor.unconsumed_tail
                )
    except zlib.error as error:
        raise CorruptFileError(BROKEN_GZIP) from error
    if not decompressor.eof:
        raise CorruptFileError(BROKEN_GZIP)


def _transcode_to_utf8(chunks: Iterator[bytes], encoding: str) -> Iterator[bytes]:
    if codecs.lookup(encoding).name == "utf-8":
        return chunks
    decoded_chunks = codecs.iterdecode(chunks, encoding, _DECODE_ERROR_HANDLER)
    return (text.encode(errors="surrogateescape") for text in decoded_chunks)


def _split_records(
    chunks: Iterator[bytes], file_format: FileFormat
) -> Iterator[list[bytes]]:
    record_pattern, partial_record_pattern = _compile_record_patterns(
        file_format.quote, file_format.line_end
    )

    def split_buffer(data: bytes) -> tuple[list[bytes], bytes]:
        matches = record_pattern.findall(data)
        remainder = matches.pop()[1] if matches and matches[-1][1] else b""
        return [record for record, _ in matches], remainder

    buffer, scanned_bytes = bytearray(), 0
    for chunk in chunks:
        buffer += chunk
        # When a record spans many chunks, only rescan it once the buffer has doubled in size.
        if len(buffer) >= 2 * scanned_bytes:
            records, remainder = split_buffer(bytes(buffer))
            if len(
                remainder
            ) >= _VALUE_SIZE_LIMIT or not partial_record_pattern.fullmatch(remainder):
                raise CorruptFileError(BROKEN_QUOTING)
            buffer = bytearray(remainder)
            scanned_bytes = len(remainder)
            yield records
    records, remainder = split_buffer(bytes(buffer))
    trailing, remainder = split_buffer(
        remainder and remainder + (b"\n" if file_format.line_end == "lf" else b"\r\n")
    )
    if remainder:
        raise CorruptFileError(BROKEN_QUOTING)
    yield records + trailing


@cache
def _compile_record_patterns(
    quote: str | None, line_end: str
) -> tuple[re.Pattern, re.Pattern]:
    """Compile two regexes: one for a terminated record or the remaining input, and one for a partial record."""
    eol = _LINE_END_PATTERNS[line_end]
    quote_re = re.escape(quote or "")
    unquoted = rf"[^\r\n{quote_re}]++|(?!{eol})[\r\n]"
    record, unclosed_field = f"(?:{unquoted})*+", ""
    if quote:
        unclosed_field = (
            f"{quote_re}[^{quote_re}]*+(?:{quote_re}{quote_re}[^{quote_re}]*+)*+"
        )
        quoted = rf"{unclosed_field}{quote_re}(?=,|{eol}|\r?\Z)"
        record = f"(?:{quoted}|(?!{quote_re}))(?:{unquoted}|(?<=,){quoted}|(?<!,){quote_re})*+"
    patterns = f"({record}){eol}|(.+)", f"(?:{record})?+(?:{unclosed_field})?"
    return tuple(re.compile(pattern.encode(), re.DOTALL) for pattern in patterns)
