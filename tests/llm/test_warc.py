"""Tests for lossless WARC round trips and selective reads through the sparse index."""

import gzip
import json
from base64 import b32encode
from hashlib import sha1
from pathlib import Path

import pytest

from claimloom.llm.queries import archived_pages
from claimloom.llm.warc import WarcArchive
from claimloom.llm.warc_records import format_record, parse_record
from claimloom.operators.frames import create_literal_df
from tests.llm.corpora import generate_text, read_stored_rows, with_clashing_columns
from tests.support import assert_same_rows, settings, values

PAGE_SCHEMA = "page_id long, url string, html string"
# To catch naive parsing, the second page embeds a WARC record and the third URL injects a header.
PAGES = [
    (0, "https://www.Example.org/a?b=1#top", "<p>é😀</p>"),
    (1, "http://example.org/a b%20c", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"),
    (2, "http://example.organic/\r\nWARC-Type: x", "<p>é😀</p>"),
    (3, None, None),
    (4, "", ""),
    (None, "no scheme", ""),
    (None, "http://例え.test/ü", "only copy"),
    (5, "http://example.net/", "twice"),
    (5, "http://example.net/", "twice"),
    (6, "http://example.net/long", generate_text(6, 200_000)),
    *((100 + n, "http://hot.test/", f"version {n % 7}") for n in range(40)),
]


def expected_records(pages):
    min_id_by_html = {}
    for page_id, _, html in sorted(
        (page for page in pages if page[0] is not None), reverse=True
    ):
        min_id_by_html[html or ""] = page_id
    for page_id, url, html in pages:
        payload = (html or "").encode()
        original_id = min_id_by_html.get(html or "")
        length_and_digest = len(payload), b32encode(sha1(payload).digest()).decode()
        if original_id == page_id:
            yield page_id, url, "response", None, *length_and_digest, html or ""
        else:
            yield page_id, url, "revisit", original_id, *length_and_digest, None


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive = WarcArchive(spark, str(tmp_path_factory.mktemp("archive") / "odd name"))
    pages_df = with_clashing_columns(create_literal_df(spark, PAGES, PAGE_SCHEMA))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        archive.write(pages_df, file_bytes=1000, block_captures=3)
    return archive


def test_edge_case_pages_and_skewed_url_round_trip(spark, archive):
    fetched_df = archive.fetch(create_literal_df(spark, PAGES, PAGE_SCHEMA))
    assert_same_rows(fetched_df.collect(), expected_records(PAGES))


def test_url_and_domain_lookups_return_only_matching_pages(spark, archive):
    urls = [
        "ftp://WWW.example.org/a?b=1",
        "http://www.example.org/a",
        "http://zz/",
        "http://aa/",
    ]
    assert values(
        archive.fetch(create_literal_df(spark, zip(urls), "url string")), "page_id"
    ) == [0]
    domains_df = create_literal_df(
        spark, zip(["Example.org", "www.example.org"]), "domain string"
    )
    assert values(archive.fetch_domains(domains_df), "page_id") == [0, 1]


def test_files_are_standard_gzip_and_index_directory_is_sparse(archive):
    files = list(Path(archive.folder, "records").iterdir())
    assert len(files) > 8 and all(file.name.endswith(".warc.gz") for file in files)
    content = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    assert content.count(b"WARC/1.1\r\nWARC-Type: ") == len(PAGES)
    for file in Path(archive.folder, "index").glob("*.index.gz"):
        *blocks, directory = map(
            json.loads, gzip.decompress(file.read_bytes()).splitlines()
        )
        keys = [capture[0] for block in blocks for capture in block]
        assert keys == sorted(keys) and [entry[0] for entry in directory] == keys[::3]


def test_write_raises_if_archive_exists(spark, archive):
    with pytest.raises(FileExistsError):
        archive.write(create_literal_df(spark, [], PAGE_SCHEMA))


def test_empty_archive_returns_no_rows(spark, tmp_path):
    archive = WarcArchive(spark, str(tmp_path))
    archive.write(create_literal_df(spark, [], PAGE_SCHEMA))
    assert (
        archive.fetch(create_literal_df(spark, PAGES[:4], PAGE_SCHEMA)).collect() == []
    )


def test_corrupted_payload_fails_digest_check():
    record = format_record(1, "http://a.test/", b"intact", None, "2026-01-01T00:00:00Z")
    with pytest.raises(ValueError, match="digest"):
        parse_record(record.replace(b"intact", b"broken"))


def test_report_matches_expected_record_for_every_page(spark, sample_tables):
    records = expected_records(
        read_stored_rows(sample_tables, "pages", "page_id", "url", "html")
    )
    expected = [(record[0], *record[4:6], *record[2:4]) for record in records]
    assert_same_rows(archived_pages(spark, sample_tables).collect(), expected)
