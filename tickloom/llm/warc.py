"""Web archives in the WARC 1.1 format, with deduplicated payloads and records indexed by URL."""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, sha1, struct, unhex

from tickloom.llm.batches import map_partitions
from tickloom.llm.capture_index import CAPTURES_SCHEMA, CaptureIndex, url_key
from tickloom.llm.expressions import text_or_empty
from tickloom.llm.rows import BloomFilter, bloom_inner_join, materialise
from tickloom.llm.shared_files import MemberWriter, read_members
from tickloom.operators.skew import first_per_key
from tickloom.session import get_parallelism
from tickloom.sources import files

RECORDS_SCHEMA = (
    "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, "
    "refers_to long, refers_to_url string"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HEADER_TERMINATOR = b"\r\n\r\n"
# Reads from each archive file are grouped into chunks of about this many bytes.
_READ_CHUNK_BYTES = 2**20


@dataclass(frozen=True)
class WebArchive:
    """A directory of ``.warc.gz`` files and their capture index, on a file system accessible to Spark and PyArrow."""

    spark: SparkSession
    uri: str

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "WebArchive":
        return cls(spark, files.qualify_path(spark, path))

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        path: str,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 0,
        archive_bytes: int = 10**9,
        block_captures: int = 3_000,
    ) -> "WebArchive":
        """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new archive at ``path``.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the first row by ID (nulls last) and URL
        becomes a response record, and the rest become revisit records, including exact duplicates of that row.
        Null HTML and null URLs are treated as empty, and characters not allowed in a header are percent-encoded.
        Other columns are ignored. Empty input produces an empty archive. ``path`` must not already contain one.
        """
        archive = cls.open(pages.sparkSession, path)
        if files.exists(archive.spark, archive.index.uri):
            raise FileExistsError(f"{path} already holds an archive")
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        write_partition = partial(
            _write_archives, f"{archive.uri}/records", date, archive_bytes
        )
        captures = map_partitions(
            _plan_warc_records(pages, min_revisit_bytes),
            write_partition,
            CAPTURES_SCHEMA,
        )
        archive.index.write(materialise(captures), block_captures)
        return archive

    @property
    def index(self) -> CaptureIndex:
        return CaptureIndex(self.spark, f"{self.uri}/index")

    def fetch(self, urls: DataFrame, scope: str = "exact") -> DataFrame:
        """Read the records located by ``CaptureIndex.find`` from their byte ranges, as ``RECORDS_SCHEMA`` rows.

        Response payloads are verified against their digests. A revisit record has a null ``payload``, but carries
        the payload size, digest, page ID and URL of the original response.
        """
        locations = self.index.find(urls, scope).select("archive", "offset", "length")
        locations = locations.repartition(
            get_parallelism(self.spark),
            "archive",
            floor(col("offset") / _READ_CHUNK_BYTES),
        )
        read_partition = partial(_read_records, f"{self.uri}/records")
        return map_partitions(
            locations.sortWithinPartitions("archive", "offset"),
            read_partition,
            RECORDS_SCHEMA,
        )


def _plan_warc_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Deduplicate payloads and return the response and revisit records to write.

    The shuffle is limited to digests and one copy per task of each duplicated payload.
    """
    payload = text_or_empty("html").cast("binary")
    page_id = col("page_id").cast("long")
    page = struct(
        page_id.isNull().alias("unnamed"),
        page_id.alias("page_id"),
        text_or_empty("url").alias("url"),
    )
    rows = pages.select(
        page.alias("page"),
        payload.alias("payload"),
        unhex(sha1(payload)).alias("digest"),
    )
    rows = rows.withColumn("size", F.length("payload"))
    dedup_eligible = col("size") >= min_revisit_bytes

    digests = materialise(rows.filter(dedup_eligible).drop("payload"))
    duplicate_digests = digests.groupBy("digest", "size").agg(
        F.min("page").alias("original"), count("*").alias("copies")
    )
    duplicate_digests = materialise(duplicate_digests.filter("copies > 1"))
    duplicates = bloom_inner_join(
        digests, duplicate_digests.select("digest", "original"), "digest", ["page"]
    )
    revisits = duplicates.exceptAll(
        duplicate_digests.withColumn("page", col("original")).select(
            *duplicates.columns
        )
    )

    candidate_duplicates, unique_rows = BloomFilter(duplicate_digests, "digest").split(
        rows.filter(dedup_eligible)
    )
    responses = first_per_key(candidate_duplicates, ["digest"], ["page"]).unionByName(
        unique_rows
    )
    if min_revisit_bytes:
        responses = responses.unionByName(rows.filter(~dedup_eligible))
    records = responses.unionByName(revisits, allowMissingColumns=True)
    original_columns = (
        col(f"original.{name}").alias(f"original_{name}") for name in ("page_id", "url")
    )
    return records.select(
        "page.page_id", "page.url", "payload", "digest", "size", *original_columns
    )


def _write_archives(
    folder_uri: str, date: str, archive_bytes: int, records: Iterator[tuple]
) -> Iterator[tuple]:
    for first_record in records:
        index_entries = []
        with MemberWriter(folder_uri, ".warc.gz") as writer:
            for record in chain([first_record], records):
                index_entries.append(
                    (url_key(record[1]), *writer.add(_serialize_record(date, *record)))
                )
                if writer.size >= archive_bytes:
                    break
            file_name = writer.publish()
        yield from (
            (key, file_name, offset, length) for key, offset, length in index_entries
        )


def _serialize_record(
    date, page_id, url, payload, digest, size, original_page_id, original_url
) -> bytes:
    block = _HTTP_HEADER_TEMPLATE % size + (payload or b"")
    is_revisit = payload is None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=string.punctuation),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To-Target-URI": quote(original_url, safe=string.punctuation),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original_page_id,
        }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return b"".join(
        ["\r\n".join(lines).encode(), _HEADER_TERMINATOR, block, _HEADER_TERMINATOR]
    )


def _read_records(folder_uri: str, places: Iterator[tuple]) -> Iterator[tuple]:
    for record in read_members(folder_uri, places):
        headers, block = _split_headers(record)
        http_headers, payload = _split_headers(block[: int(headers["Content-Length"])])
        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
        if headers["WARC-Type"] == "revisit":
            payload = None
        elif base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(
                f"The payload of record {headers['WARC-Record-ID']} does not match its digest"
            )
        page_id, refers_to = (
            headers.get(name) for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
        )
        yield (
            page_id and int(page_id),
            headers["WARC-Target-URI"],
            headers["WARC-Type"],
            payload,
            int(http_headers["Content-Length"]),
            digest,
            refers_to and int(refers_to),
            headers.get("WARC-Refers-To-Target-URI"),
        )


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_HEADER_TERMINATOR)
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body
