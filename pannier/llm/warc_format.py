"""Encode WARC 1.1 records (ISO 28500) and recover valid records from possibly corrupt files."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 31
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
RECORD_START = re.compile(re.escape(GZIP_MAGIC) + b"|" + VERSION_LINE.pattern)
FIELD_PATTERN = re.compile(r"([!-9;-~]+):[ \t]*([^\r\n]*)")
MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}

#: Maximum record header size, and the chunk size for file reads.
MAX_HEADER_BYTES = 1024 * 1024
READ_BYTES = 8192

#: Maximum size of a record or decompressed gzip member held in memory.
MAX_RECORD_BYTES = 256 * 1024 * 1024


class Record(NamedTuple):
    """A valid record and its byte range in the file. Field names are lowercase."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    """A byte range with no valid record, and the first validation error found in it."""

    offset: int
    length: int
    problem: str


class CorruptRecordError(ValueError):
    """Raised when a record or gzip member fails validation."""


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting None-valued fields and adding the block's length and digest."""
    digest = hashlib.sha256(block).hexdigest()
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), BLANK_LINE, block, BLANK_LINE]
    )


def recover_records(
    file: BinaryIO, max_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record | Gap]:
    """Yield all valid records in a seekable plain or gzipped file, and the gaps between them.

    After a validation error, scanning resumes at the next byte and looks for a gzip member or
    version line that passes all checks. Lengths declared in corrupt data are never trusted. Records
    and gaps inside a valid gzip member all report that member's offset and length.
    """
    return _recover_records(file, max_bytes, RECORD_START)


def _recover_records(
    file: BinaryIO, max_bytes: int, start_pattern: re.Pattern
) -> Iterator[Record | Gap]:
    offset = 0
    size = file.seek(0, io.SEEK_END)
    gap = None
    while offset < size:
        try:
            entries, end = _read_entries(file, offset, max_bytes, start_pattern)
        except CorruptRecordError as error:
            gap = gap or Gap(offset, 0, str(error))
            offset = _find_next_record_start(file, offset + 1, start_pattern)
            continue
        if gap:
            yield gap._replace(length=offset - gap.offset)
        yield from entries
        offset, gap = end, None
    if gap:
        yield gap._replace(length=size - gap.offset)


def _read_entries(
    file: BinaryIO, offset: int, max_bytes: int, start_pattern: re.Pattern
) -> tuple[list[Record | Gap], int]:
    """Parse the record or gzip member at ``offset`` and return its entries and end offset."""
    file.seek(offset)
    match = start_pattern.match(file.read(16))
    if match is None:
        raise CorruptRecordError("no record starts here")
    file.seek(offset)
    if match[0] != GZIP_MAGIC:
        return [_read_record(file, max_bytes)], file.tell()
    content = io.BytesIO(_inflate_member(file, max_bytes))
    member_range = {"offset": offset, "length": file.tell() - offset}
    entries = _recover_records(content, max_bytes, VERSION_LINE)
    return [entry._replace(**member_range) for entry in entries], file.tell()


def _find_next_record_start(
    file: BinaryIO, offset: int, start_pattern: re.Pattern
) -> int:
    """Return the first candidate record start at or after ``offset``, or the EOF offset if none."""
    file.seek(offset)
    window = b""
    while chunk := file.read(READ_BYTES):
        window = window[-16:] + chunk
        if match := start_pattern.search(window):
            return file.tell() - len(window) + match.start()
    return file.tell()


def _inflate_member(file: BinaryIO, max_bytes: int) -> bytes:
    """Decompress one gzip member and seek to its end. zlib verifies the checksum and length."""
    decompressor = zlib.decompressobj(GZIP_WBITS)
    content = bytearray()
    while not decompressor.eof:
        if not (chunk := file.read(READ_BYTES)):
            raise CorruptRecordError("gzip member is cut off")
        try:
            content += decompressor.decompress(chunk)
        except zlib.error as error:
            raise CorruptRecordError("gzip member is corrupt") from error
        if len(content) > max_bytes:
            raise CorruptRecordError("gzip member exceeds the size limit")
    file.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return bytes(content)


def _read_record(file: BinaryIO, max_bytes: int) -> Record:
    offset = file.tell()
    fields = _read_fields(file)
    if not MANDATORY_FIELDS <= fields.keys():
        raise CorruptRecordError("header lacks a mandatory field")
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise CorruptRecordError("content length is no number")
    if (length := int(fields["content-length"])) > max_bytes:
        raise CorruptRecordError("record exceeds the size limit")
    block = file.read(length)
    if file.read(len(BLANK_LINE)) != BLANK_LINE:
        raise CorruptRecordError("record does not end at its stated length")
    if not _digest_matches(fields.get("warc-block-digest", ""), block):
        raise CorruptRecordError("block digest does not match")
    return Record(offset, file.tell() - offset, fields, block)


def _read_fields(file: BinaryIO) -> dict[str, str]:
    """Parse a header from the version line to the blank line, comma-joining repeated fields."""
    file.readline()
    header = bytearray()
    while (line := file.readline(MAX_HEADER_BYTES)) != b"\r\n":
        header += line
        if not line.endswith(b"\r\n") or len(header) > MAX_HEADER_BYTES:
            raise CorruptRecordError("header is cut off")
    fields: dict[str, str] = {}
    for field_line in re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )[:-1]:
        if not (match := FIELD_PATTERN.fullmatch(field_line)):
            raise CorruptRecordError("header has a malformed line")
        name = match[1].lower()
        value = match[2].rstrip(" \t")
        # A truncated header runs into the next header, which produces duplicate fields.
        if name in fields and name in MANDATORY_FIELDS:
            raise CorruptRecordError("header repeats a mandatory field")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _digest_matches(expected_digest: str, block: bytes) -> bool:
    """Verify a hex or Base32 digest. Return True if it is missing or its algorithm is unknown."""
    algorithm, _, value = expected_digest.lower().rstrip("=").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    return value == digest.hex() or value == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
