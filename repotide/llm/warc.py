"""Write web pages to WARC archives and read archives of any size in parallel.

Each record is a separate gzip member, so archives are splittable at any byte offset. Tasks access
files through `pyarrow.fs`, which supports mounted directories, HDFS, S3 and GCS.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from repotide.llm.batches import SLICE_BYTES, slice_batches
from repotide.llm.corpus import sanitize_text
from repotide.llm.warc_members import (
    ArchiveScanner,
    Member,
    encode_head,
    encode_record,
    split_head,
)
from repotide.operators.lookup import lookup_join
from repotide.plans.lineage import materialize
from repotide.plans.shipping import ships_with_tasks
from repotide.session import get_shuffle_partitions
from repotide.sources.locations import Location

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_SCHEMA = """path string, offset long, record_type string, url string,
    headers map<string, string>, http_headers map<string, string>, payload binary,
    declared_sha1 string"""
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per page to the empty `folder`; return each archive's `path` and `size`.

    Identical HTML of at least `min_revisit_bytes` is deduplicated: the page with the largest
    `page_id` is a `response`, and the others are `revisit` records that refer to it and store no
    payload. Archives are renamed into place once complete, so a retried task replaces its own file.

    Null HTML becomes an empty payload, and payloads are never truncated. Null URLs are omitted, and
    whitespace in URLs is percent-encoded. Duplicate rows produce identical records; a page with a
    null id is always a response. Other columns are ignored, and empty input writes no archive.
    """
    target = Location(pages.sparkSession, folder)
    if target.children():
        raise FileExistsError(f"{folder} is not empty")
    target.make_folder()
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        sanitize_text("html").alias("text"),
    ).withColumn("content", F.unhex(F.sha2("text", 256)))

    # Deduplicate on digests only. The HTML is distributed by page, so duplicates cause no skew.
    large_pages = hashed_pages.where(F.octet_length("text") >= min_revisit_bytes)
    digests = materialize(large_pages.select("page_id", "content"))
    originals = digests.groupBy("content").agg(F.max("page_id").alias("original"))
    revisits = (
        lookup_join(digests, originals, ["content"])
        .where("page_id < original")
        .distinct()
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_partition, folder=target.qualified(), date=date)
    records = lookup_join(hashed_pages, revisits, ["page_id", "content"])
    return materialize(records.mapInArrow(write_partition, "path string, size long"))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` and `size` of all `.warc.gz` files under `folder`."""
    options = {"pathGlobFilter": "*.warc.gz", "recursiveFileLookup": "true"}
    files = spark.read.load(folder, "binaryFile", **options)
    return files.select("path", F.col("length").alias("size"))


def read_archives(archives: DataFrame, split_bytes: int = 32 << 20) -> DataFrame:
    """Read every record in `archives` (path, size) exactly once, regardless of `split_bytes`.

    Each task scans its split for the gzip magic bytes, decodes candidates until it finds a valid
    record, and reads all records that start in the split. Header names are lowercased. `payload`
    is the block after any HTTP headers, and `declared_sha1` is the record's payload digest in hex.

    Empty files and empty input produce no rows, and a file listed twice is read once. A corrupt
    archive fails the read with its name and offset rather than silently dropping records.
    """
    offsets = F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes))
    splits = (
        archives.where(F.col("path").isNotNull() & (F.col("size") > 0))
        .select("path", F.explode(offsets).alias("start"))
        .repartition(get_shuffle_partitions(archives.sparkSession), "path", "start")
        .distinct()
    )
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    read_splits = partial(
        _read_ranges, split_bytes=split_bytes, schema=to_arrow_schema(schema)
    )
    return splits.mapInArrow(read_splits, schema)


def extract_page_id(header: str) -> Column:
    """Extract the page id from a record id that `write_archives` wrote to `header`."""
    return F.split_part(F.col("headers")[header], F.lit(":"), F.lit(3)).try_cast("long")


def _record_id(page_id: int | None, content_hash: bytes) -> str:
    return f"<urn:page:{'unknown' if page_id is None else page_id}:{content_hash[:8].hex()}>"


def _encode_page(page: dict, date: str) -> bytes:
    payload = page["text"].encode()
    is_revisit = page["original"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["content"]),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["url"] is not None:
        headers["WARC-Target-URI"] = _INVALID_HEADER_CHARS.sub(
            lambda match: quote(match[0]), page["url"]
        )
    if is_revisit:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(page["original"], page["content"])
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_head = encode_head("HTTP/1.1 200 OK", http_headers)
    return encode_record(headers, http_head if is_revisit else http_head + payload)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path, which is a URI without percent-encoding."""
    return fs.FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe=":/@")
    )


@ships_with_tasks
def _write_partition(
    batches: Iterable[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in slice_batches(batches) for page in batch.to_pylist())
    if (first_page := next(pages, None)) is None:
        return
    filesystem, root = _resolve_filesystem(folder)
    filename = f"part-{TaskContext.get().partitionId():06}.warc.gz"
    temp_path = f"{root}/.{filename}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        size = sum(
            file.write(_encode_page(page, date)) for page in chain([first_page], pages)
        )
    filesystem.move(temp_path, f"{root}/{filename}")
    yield pa.record_batch({"path": [f"{folder}/{filename}"], "size": [size]})


def _read_ranges(
    batches: Iterable[pa.RecordBatch], split_bytes: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        filesystem, path = _resolve_filesystem(split["path"])
        with filesystem.open_input_file(path) as file:
            scanner = ArchiveScanner(file, split["path"])
            for member in scanner.members(split["start"], split["start"] + split_bytes):
                records.append(_member_to_row(split["path"], member))
                buffered_bytes += len(member.block) + member.end - member.start
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, schema)


def _member_to_row(path: str, member: Member) -> dict:
    headers = member.headers
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = split_head(member.block) if is_http else ({}, member.block)
    return {
        "path": path,
        "offset": member.start,
        "record_type": headers["warc-type"],
        "url": headers.get("warc-target-uri"),
        "headers": headers,
        "http_headers": http_headers,
        "payload": payload,
        "declared_sha1": _sha1_hex(headers.get("warc-payload-digest", "")),
    }


def _sha1_hex(digest: str) -> str | None:
    if re.fullmatch("sha1:[A-Z2-7]{32}", digest):
        return base64.b32decode(digest[5:]).hex()
    return digest[5:].lower() if re.fullmatch("sha1:[0-9A-Fa-f]{40}", digest) else None
