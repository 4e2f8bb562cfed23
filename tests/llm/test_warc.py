"""WARC round-trip and recovery tests. All pages and corrupt records are synthetic."""

import base64
import gzip
import hashlib
import io

import pytest

from pannier.llm.reports import report_archived_pages
from pannier.llm.warc_format import Gap, Record, encode_record, recover_records


def record(block):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x:1>",
        "WARC-Date": "2024-01-01",
    }
    return encode_record(fields, block)


def member(block):
    return gzip.compress(record(block), mtime=0)


def read(data, **limits):
    """Parse WARC bytes and return the recovered record blocks and the gaps."""
    entries = list(recover_records(io.BytesIO(data), **limits))
    blocks = [entry.block for entry in entries if isinstance(entry, Record)]
    return blocks, [entry for entry in entries if isinstance(entry, Gap)]


@pytest.mark.parametrize(
    "damaged, problem",
    [
        (b"\x00" * 20_000 + b"\x1f\x8b\x08WARC/1.0\r\n", "no record starts here"),
        (record(b"abc").replace(b"abc", b"abd"), "block digest does not match"),
        (
            record(b"abc").replace(b"Length: 3", b"Length: 99"),
            "does not end at its stated length",
        ),
        (
            record(b"abc").replace(b"Length: 3", b"Length: -3"),
            "content length is no number",
        ),
        (record(b"abc").replace(b"WARC-Date", b"Date"), "lacks a mandatory field"),
        (member(b"abc")[:-8] + bytes(8), "gzip member is corrupt"),
        (gzip.compress(b"no record"), "no record starts here"),
        (member(bytes(9_000)), "exceeds the size limit"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_gap_reports_validation_error(damaged, problem):
    blocks, (gap,) = read(record(b"a") + damaged + member(b"b"), max_bytes=5_000)
    assert (blocks, gap.offset, gap.length) == (
        [b"a", b"b"],
        len(record(b"a")),
        len(damaged),
    )
    assert problem in gap.problem


def test_reads_header_variants_and_nested_archives():
    inner = record(b"inner") + member(b"inner")
    digest = base64.b32encode(hashlib.sha1(inner).digest()).decode()
    header = (
        "WARC/1.0\r\nwarc-type:resource\r\nWARC-Record-ID: <urn:x:2>\r\nWARC-Date:\r\n 2024\r\n"
        f"WARC-Block-Digest: sha1:{digest}\r\nContent-Length: {len(inner)}\r\n\r\n"
    )
    outer = header.encode() + inner + b"\r\n\r\n"
    assert read(outer + gzip.compress(outer * 2)) == ([inner] * 3, [])
