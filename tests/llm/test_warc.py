import base64
import gzip
import hashlib

import pytest

from tests.llm.support import (
    as_multiset,
    frame,
    random_text,
    read_parquet_rows,
    with_clashing_columns,
)
from tickloom.llm import jobs
from tickloom.llm.capture_index import url_key
from tickloom.llm.warc import WebArchive

PAGES_SCHEMA = "page_id long, url string, html string"
REPORT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def expected_records(pages):
    first_id_by_payload = {}
    for page_id, _, html in sorted(
        pages, key=lambda page: (page[0] is None, page[0] or 0)
    ):
        payload = (html or "").encode()
        type_and_reference = (
            ("revisit", first_id_by_payload[payload])
            if payload in first_id_by_payload
            else ("response", None)
        )
        first_id_by_payload.setdefault(payload, page_id)
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_reference


def urls(spark, *values):
    return frame(spark, [(value,) for value in values], "url string")


def test_all_pages_round_trip(spark, corpus_dir):
    pages = read_parquet_rows(corpus_dir, "pages", "page_id", "url", "html")
    assert as_multiset(jobs.archived_pages(spark, corpus_dir)) == as_multiset(
        expected_records(pages)
    )


def test_edge_case_rows_round_trip(spark, tmp_path):
    # This synthetic payload mimics the header of another WARC record.
    header_like_payload = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    pages = [
        (5, None, None),
        (0, "", ""),
        *[(1, "http://a.test/", header_like_payload)] * 2,
        (None, "http://a.test/ x\r\nWARC-Type: revisit", header_like_payload),
        (None, "no url at all: 中", "alone"),
        (2, "http://a.test/", random_text(1, 500_000)),
        *(
            (page_id, f"http://b.test/{page_id % 3}", "copied")
            for page_id in range(10, 310)
        ),
    ]
    pages_df = with_clashing_columns(frame(spark, pages, PAGES_SCHEMA))
    archive = WebArchive.write(
        pages_df, str(tmp_path / "an archive"), archive_bytes=5_000, block_captures=7
    )
    records = archive.fetch(pages_df).collect()
    assert as_multiset(records, *REPORT_COLUMNS) == as_multiset(expected_records(pages))
    payloads = {
        bytes(record.payload).decode()
        for record in records
        if record.record_type == "response"
    }
    assert payloads == {html or "" for _, _, html in pages}
    with pytest.raises(FileExistsError):
        WebArchive.write(pages_df, str(tmp_path / "an archive"))


def test_writes_standard_gzipped_warc_without_deduplicating_small_payloads(
    spark, tmp_path
):
    pages = [
        (1, "http://a.test/", "tiny"),
        (2, "http://a.test/", "tiny"),
        (3, "x", "large"),
        (4, "y", "large"),
    ]
    WebArchive.write(
        frame(spark, pages, PAGES_SCHEMA), str(tmp_path), min_revisit_bytes=5
    )
    data = b"".join(
        gzip.decompress(path.read_bytes())
        for path in tmp_path.glob("records/*.warc.gz")
    )
    records = []
    while data:
        header_block, data = data.split(b"\r\n\r\n", 1)
        version, *lines = header_block.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        size = int(headers["Content-Length"])
        assert version == "WARC/1.1" and data[size : size + 4] == b"\r\n\r\n"
        records.append(
            (
                headers["WARC-Page-ID"],
                headers["WARC-Type"],
                data[:size].split(b"\r\n\r\n")[1],
            )
        )
        data = data[size + 4 :]
    expected_responses = [
        ("1", "response", b"tiny"),
        ("2", "response", b"tiny"),
        ("3", "response", b"large"),
    ]
    assert sorted(records) == [*expected_responses, ("4", "revisit", b"")]


def test_fetch_matches_urls_by_scope(spark, tmp_path):
    host_paths = [
        "site.test/a",
        "www.site.test/a/b",
        "site.test/b",
        "m.site.test/a",
        "site-two.test/a",
        "site.test:81/",
    ]
    pages = [
        (page_id, f"http://{host_path}", host_path)
        for page_id, host_path in enumerate(host_paths)
    ]
    WebArchive.write(frame(spark, pages, PAGES_SCHEMA), str(tmp_path), block_captures=2)
    archive = WebArchive.open(spark, str(tmp_path))
    lookup_df = urls(
        spark, "HTTPS://Site.test/a#top", "site.test/a/", "http://absent.test/"
    )
    for scope, page_ids in {
        "exact": [0],
        "prefix": [0, 1],
        "host": [0, 1, 2],
        "domain": [0, 1, 2, 3, 5],
    }.items():
        assert (
            sorted(
                record.page_id for record in archive.fetch(lookup_df, scope).collect()
            )
            == page_ids
        )


def test_fetch_reads_only_required_index_blocks(spark, tmp_path):
    pages = [
        (page_id, f"http://site.test/{page_id:03}", str(page_id))
        for page_id in range(100)
    ]
    archive = WebArchive.write(
        frame(spark, pages, PAGES_SCHEMA), str(tmp_path), block_captures=10
    )
    # Corrupt the first index block so that any lookup that reads it fails.
    (shard,) = tmp_path.glob("index/blocks/*.cdx.gz")
    shard.write_bytes(bytes(20) + shard.read_bytes()[20:])
    assert as_multiset(
        archive.fetch(urls(spark, "http://site.test/055")), "page_id"
    ) == as_multiset([(55,)])
    with pytest.raises(Exception, match="zlib"):
        archive.fetch(urls(spark, "http://site.test/005")).collect()


def test_url_key_canonicalizes_urls():
    assert (
        url_key("http://user@www.Example.org:80/A?y=2&x=1#top")
        == "org,example)/a?x=1&y=2"
    )
    assert url_key("https://m.example.org/é x") == "org,example,m)/%C3%A9%20x"
    assert url_key(None) == url_key("") == ")/"


def test_empty_table(spark, tmp_path):
    assert (
        WebArchive.write(frame(spark, [], PAGES_SCHEMA), str(tmp_path))
        .fetch(urls(spark, "http://a.test/"))
        .collect()
        == []
    )
