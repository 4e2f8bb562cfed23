"""Write web pages to WARC archives and read them back, recovering records from corrupt files.

Tasks stream their files record by record through PyArrow, so the folder must be accessible to
both Spark and PyArrow: a shared mount, HDFS, S3 or Google Cloud Storage.
"""

from __future__ import annotations

import datetime
import io
import itertools
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, sha2, struct, when
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema

from pannier.llm.columns import encode_utf8
from pannier.llm.warc_format import (
    BLANK_LINE,
    GZIP_WBITS,
    MAX_RECORD_BYTES,
    Gap,
    Record,
    encode_record,
    recover_records,
)
from pannier.operators.joins import broadcast_if_small, join_lookup
from pannier.runtime.scratch import MeasuredTable, materialize, measure
from pannier.sources.filesystem import SharedPath

#: Minimum payload size to deduplicate. Smaller ones are cheaper to store again than to reference.
MIN_REVISIT_BYTES = 100

#: A task rolls over to a new file after this many bytes, as the WARC standard recommends.
FILE_BYTES = 10**9

#: Approximate size in bytes of file I/O buffers and of the batches returned to Spark.
BUFFER_BYTES = 4 * 1024 * 1024

COMPRESSION_LEVEL = 3
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ENTRY_SCHEMA = (
    "path string, offset long, length long, problem string, record_type string, url string, "
    "fields map<string, string>, http_header string, payload binary"
)


def write_warc(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write pages to ``.warc.gz`` files in a new folder, with one record and gzip member per page.

    Identical payloads of at least ``MIN_REVISIT_BYTES`` are deduplicated: the page with the
    smallest id becomes a response record and the rest become revisit records. ``Page-Id``,
    ``Refers-To-Page-Id`` and ``Payload-Length`` are extension header fields. Returns each file's
    ``path`` and ``n_records``.

    Null HTML becomes an empty payload, a missing URL becomes ``about:blank``, and spaces and control
    characters in URLs and ids are percent-encoded. Rows that tie for the smallest id are all
    responses. A page with a null id is never referenced. Other columns are ignored, and empty input
    produces an empty folder. Files are renamed into place only when complete, and a retried task
    overwrites its own files, so losing an executor does not duplicate records.
    """
    if SharedPath(pages.sparkSession, folder).names():
        raise FileExistsError(f"{folder} is not empty")
    payload = encode_utf8(html_col)
    refers_to = col("refers_to")
    page_key = struct(col(id_col).alias("id"), sha2(payload, 256).alias("digest"))
    records_df = pages.select(page_key, col(url_col), payload).toDF(
        "page", "url", "payload"
    )
    output_df = records_df.join(
        broadcast_if_small(_find_revisits(records_df)), "page", "left"
    ).select(
        col("page.id").cast("string").alias("id"),
        refers_to.cast("string"),
        "url",
        "page.digest",
        length("payload").alias("length"),
        when(refers_to.isNull(), col("payload")).alias("payload"),
    )
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    now = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(_write_files, folder.rstrip("/"), now, file_bytes)
    return materialize(
        output_df.mapInArrow(write_partition, "path string, n_records long")
    )


def read_warc(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read the WARC files under a path or glob, returning one row per valid record or gap.

    Files may be uncompressed or consist of gzip members. ``path``, ``offset`` and ``length`` locate
    each entry. A gap is a quarantined byte range whose only other value is ``problem``; reading
    resumes after it. A record has its ``record_type``, ``url``, all header ``fields`` keyed by
    lowercase name, and its content block split into ``http_header``, if any, and ``payload``.

    A record or gzip member larger than ``max_record_bytes`` is reported as a gap, since it may be a
    decompression bomb. Empty files and folders produce no rows.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    schema = to_arrow_schema(DataType.fromDDL(ENTRY_SCHEMA))
    read_partition = partial(_read_files, schema, max_record_bytes)
    return files_df.select("path").mapInArrow(read_partition, ENTRY_SCHEMA)


def _find_revisits(records_df: DataFrame) -> MeasuredTable:
    """Map each duplicate ``page`` to its original, ``refers_to``, shuffling only ids and digests."""
    eligible_df = records_df.where(length("payload") >= MIN_REVISIT_BYTES)
    keys_df = materialize(eligible_df.select("page.*"))
    original_id = F.min("id").alias("refers_to")
    group_size = count("*").alias("size")
    originals = measure(
        keys_df.groupBy("digest").agg(original_id, group_size).where(col("size") > 1)
    )
    return measure(
        join_lookup(keys_df, originals, ["digest"], load="size")
        .where(col("id").isNull() | (col("id") != col("refers_to")))
        .select(struct("id", "digest").alias("page"), "refers_to")
        .distinct()
    )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow filesystem and path for a Hadoop path, which unlike a URI is unescaped."""
    if not (uri := re.fullmatch(r"(\w+):(//[^/]*)?(/.*)", path)):
        return fs.LocalFileSystem(), path
    scheme = "s3" if uri[1] == "s3a" else uri[1]
    return fs.FileSystem.from_uri(f"{scheme}:{uri[2] or '//'}{quote(uri[3])}")


def _write_files(
    folder: str, date: str, file_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_filesystem(folder)
    pages = (page for batch in batches for page in batch.to_pylist())
    # Both loops share one iterator; the outer loop consumes only the first page of each file.
    for file_index, first_page in enumerate(pages):
        filename = (
            f"part-{TaskContext.get().partitionId():05d}-{file_index:05d}.warc.gz"
        )
        temp_path = f"{path}/.{filename}.{uuid.uuid4().hex}"
        n_records = 0
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=BUFFER_BYTES
        ) as file:
            for page in itertools.chain([first_page], pages):
                file.write(
                    zlib.compress(
                        _encode_page_record(page, date), COMPRESSION_LEVEL, GZIP_WBITS
                    )
                )
                n_records += 1
                if file.tell() >= file_bytes:
                    break
        filesystem.move(temp_path, f"{path}/{filename}")
        yield pa.record_batch(
            {"path": [f"{folder}/{filename}"], "n_records": [n_records]}
        )


def _encode_page_record(page: dict, date: str) -> bytes:
    def make_record_id(page_id: str | None) -> str:
        name = f"{date} {page['digest']} {page_id}"
        return f"<{(uuid.uuid5(uuid.NAMESPACE_OID, name) if page_id else uuid.uuid4()).urn}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page["id"]),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_value(page["url"]) or "about:blank",
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http;msgtype=response",
        "Page-Id": _escape_header_value(page["id"]),
        "Payload-Length": page["length"],
    }
    if page["refers_to"] is not None:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(page["refers_to"]),
            "Refers-To-Page-Id": _escape_header_value(page["refers_to"]),
        }
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {page['length']}"
    )
    return encode_record(
        fields, http_header.encode() + BLANK_LINE + (page["payload"] or b"")
    )


def _escape_header_value(value: str | None) -> str | None:
    return value and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), value)


def _read_files(
    schema: pa.Schema, max_record_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for hadoop_path in (
        hadoop_path for batch in batches for hadoop_path in batch["path"].to_pylist()
    ):
        filesystem, path = _resolve_filesystem(hadoop_path)
        rows, n_bytes = [], 0
        with io.BufferedReader(filesystem.open_input_file(path), BUFFER_BYTES) as file:
            for entry in recover_records(file, max_record_bytes):
                rows.append({"path": hadoop_path, **_record_to_row(entry)})
                n_bytes += entry.length + len(rows[-1].get("payload", b""))
                if n_bytes >= BUFFER_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


def _record_to_row(entry: Record | Gap) -> dict:
    if isinstance(entry, Gap):
        return entry._asdict()
    http_header, payload = None, entry.block
    if entry.fields.get("content-type", "").startswith("application/http"):
        header, _, payload = entry.block.partition(BLANK_LINE)
        http_header = header.decode("latin-1")
    return {
        "offset": entry.offset,
        "length": entry.length,
        "record_type": entry.fields["warc-type"],
        "url": entry.fields.get("warc-target-uri"),
        "fields": entry.fields,
        "http_header": http_header,
        "payload": payload,
    }
