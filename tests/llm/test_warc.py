from __future__ import annotations

import gzip
import hashlib
import random

import pyarrow as pa
import pytest

from repotide.llm import queries
from repotide.llm.warc import (
    list_archives,
    extract_page_id,
    read_archives,
    write_archives,
)
from repotide.llm.warc_members import GZIP_MAGIC, ArchiveScanner, encode_record
from tests.llm.support import PAGES_SCHEMA, run_corpus_sql, make_df, generate_text
from tests.support.compare import collect_sorted_rows


def record(block: bytes) -> bytes:
    return encode_record({"WARC-Type": "resource"}, block, level=0)


def read_blocks(archive: bytes, split_bytes: int) -> list[bytes]:
    scanner = ArchiveScanner(pa.BufferReader(archive), "test")
    offsets = range(0, len(archive), split_bytes)
    return [
        member.block
        for offset in offsets
        for member in scanner.members(offset, offset + split_bytes)
    ]


@pytest.mark.parametrize("split", [37, 1000, 70_000, 10**9])
def test_reads_each_record_once_with_nested_archive_payloads(split):
    nested_records = [record(random.Random(n).randbytes(3000)) for n in range(50)]
    blocks = [
        b"",
        GZIP_MAGIC * 9,
        nested_records[0],
        gzip.compress(b"other"),
        b"".join(nested_records),
        b"last",
    ]
    assert read_blocks(b"".join(map(record, blocks)), split) == blocks


def test_handles_split_boundaries_at_any_offset():
    blocks = [b"one", b"two", b"three"]
    archive = b"".join(map(record, blocks))
    assert all(
        read_blocks(archive, split) == blocks for split in range(1, len(archive) + 1)
    )


@pytest.mark.parametrize("split", [500, 50_000, 10**9])
def test_raises_on_corrupt_archive(split):
    archive = b"".join(record(random.Random(n).randbytes(2000)) for n in range(100))
    # Simulate corruption by truncating the archive or overwriting bytes in the middle.
    for corrupt_archive in (
        archive[:-5],
        archive[:150_000] + b"????" + archive[150_004:],
    ):
        with pytest.raises(ValueError, match="damaged"):
            read_blocks(corrupt_archive, split)


def test_round_trip_of_edge_case_rows(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    long_html = generate_text(1, 300_000)
    rows = [
        (None, "http://a.example/", large_html),
        (1, None, None),
        (2, "http://a.example/a b\r\nWARC-Type: x", ""),
        (3, "http://a.example/ü", large_html),
        (3, "http://a.example/ü", large_html),
        (4, "", large_html),
        (5, "u", small_html),
        (6, "u", small_html),
        (7, "u", "\r\n\r\nWARC/1.1\r\n" + long_html),
    ]
    output_dir = str(tmp_path / "my 100% + archives")
    archives_df = write_archives(make_df(spark, rows, PAGES_SCHEMA), output_dir)
    assert collect_sorted_rows(archives_df) == collect_sorted_rows(
        list_archives(spark, output_dir)
    )

    records_df = read_archives(archives_df, split_bytes=50_000).withColumns(
        {
            "page_id": extract_page_id("warc-record-id"),
            "refers_to": extract_page_id("warc-refers-to"),
        }
    )
    expected = []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        record_fields = (
            ("revisit", 4, b"") if page_id == 3 else ("response", None, payload)
        )
        url = url and url.replace(" ", "%20").replace("\r\n", "%0D%0A")
        expected.append(
            (page_id, url, hashlib.sha1(payload).hexdigest(), *record_fields)
        )
    columns = "page_id", "url", "declared_sha1", "record_type", "refers_to", "payload"
    assert collect_sorted_rows(records_df, *columns) == expected

    files = list(tmp_path.glob("*/*.warc.gz"))
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )
    with pytest.raises(FileExistsError):
        write_archives(make_df(spark, rows, PAGES_SCHEMA), output_dir)


def test_empty_table(spark, tmp_path):
    assert (
        read_archives(
            write_archives(make_df(spark, [], PAGES_SCHEMA), str(tmp_path))
        ).count()
        == 0
    )


def test_query_matches_reference_sql(spark, sample_tables):
    expected = run_corpus_sql(queries.WARC_ROUND_TRIP_SQL, sample_tables)
    assert collect_sorted_rows(
        queries.warc_round_trip(spark, sample_tables)
    ) == collect_sorted_rows(expected)
