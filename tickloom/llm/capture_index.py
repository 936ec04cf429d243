"""A two-level index from URL to archive record.

Captures are sorted by a key that starts with the reversed host, which clusters a domain with its subdomains.
Each sorted shard is a file of gzip blocks with a footer holding a sparse directory, one entry per block. A
lookup binary-searches the shards, then the shard's directory, and reads only the required blocks' byte ranges.
"""

import json
import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.batches import map_partitions
from tickloom.llm.shared_files import MemberReader, MemberWriter

CAPTURES_SCHEMA = "url_key string, archive string, offset long, length long"

_SHARDS_SCHEMA = "first_key string, last_key string, shard string, directory_offset long, directory_length long"
_SEARCHES_SCHEMA = "shard string, directory_offset long, directory_length long, low string, high string"
_URL_PATTERN = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)(:[^/?#]*)?([^?#]*)(?:\?([^#]*))?"
)
# Keys contain only printable ASCII, so these sentinels sort before and after any key character.
_BEFORE_ALL, _AFTER_ALL = " ", "\x7f"


def url_key(url: str | None) -> str:
    """The sort key of a URL: ``http://www.Example.org/a?y=2&x=1#top`` gives ``org,example)/a?x=1&y=2``.

    Case, scheme, credentials, a leading ``www``, default ports, the order of parameters and the fragment make
    no difference. Any text has a key, and a null URL has that of the empty one.
    """
    host, port, path, query = _URL_PATTERN.match((url or "").strip().lower()).groups("")
    reversed_host = ",".join(reversed(host.strip(".").removeprefix("www.").split(".")))
    sorted_query = "?" + "&".join(sorted(query.split("&"))) if query else ""
    key = f"{reversed_host}{'' if port in (':80', ':443') else port}){path or '/'}{sorted_query}"
    return quote(key, safe=string.punctuation)


def _key_ranges(url: str | None, scope: str) -> list[tuple[str, str]]:
    key = url_key(url)
    if scope == "exact":
        return [(key, key + _BEFORE_ALL)]
    host = key.partition(")")[0]
    prefixes = {
        "prefix": [key],
        "host": [f"{host})"],
        "domain": [f"{host})", f"{host},", f"{host}:"],
    }
    return [(prefix, prefix + _AFTER_ALL) for prefix in prefixes[scope]]


@dataclass(frozen=True)
class CaptureIndex:
    """A capture index stored under ``uri``. Only files listed in its shard manifest are read."""

    spark: SparkSession
    uri: str

    def write(self, captures: DataFrame, block_captures: int) -> None:
        """Index a stored table with ``CAPTURES_SCHEMA``. A URL's captures may span multiple blocks and shards."""
        sort_columns = ("url_key", "archive", "offset")
        sorted_captures = (
            captures.select(*sort_columns, "length")
            .repartitionByRange(*sort_columns)
            .sortWithinPartitions(*sort_columns)
        )
        shards = map_partitions(
            sorted_captures,
            partial(_write_shard, f"{self.uri}/blocks", block_captures),
            _SHARDS_SCHEMA,
        )
        shards.write.parquet(f"{self.uri}/shards")

    def find(self, urls: DataFrame, scope: str = "exact") -> DataFrame:
        """Return the captures (``CAPTURES_SCHEMA``) that match any ``url``. Each capture is returned once.

        ``scope`` is ``exact`` (the same key), ``prefix``, ``host``, or ``domain`` (the host and its subdomains).
        """
        if scope not in ("exact", "prefix", "host", "domain"):
            raise ValueError(f"Unknown scope {scope!r}")
        # Safe to collect: the manifest has one row per write task, regardless of the number of captures.
        shards = sorted(
            map(
                tuple,
                self.spark.read.schema(_SHARDS_SCHEMA)
                .parquet(f"{self.uri}/shards")
                .collect(),
            )
        )
        searches = map_partitions(
            urls.select("url"),
            partial(_route_to_shards, shards, scope),
            _SEARCHES_SCHEMA,
        ).distinct()
        searches = searches.repartition("shard").sortWithinPartitions("shard", "low")
        return map_partitions(
            searches, partial(_search_shards, f"{self.uri}/blocks"), CAPTURES_SCHEMA
        )


def _write_shard(
    folder_uri: str, block_captures: int, captures: Iterator[tuple]
) -> Iterator[tuple]:
    blocks = iter(lambda: list(islice(captures, block_captures)), [])
    if first_block := next(blocks, None):
        with MemberWriter(folder_uri, ".cdx.gz") as writer:
            directory = []
            for block in chain([first_block], blocks):
                lines = "".join("%s %s %d %d\n" % capture for capture in block)
                directory.append(
                    (block[0][0], block[-1][0], *writer.add(lines.encode()))
                )
            directory_range = writer.add(json.dumps(directory).encode())
            yield directory[0][0], directory[-1][1], writer.publish(), *directory_range


def _find_overlapping(entries: list, low: str, high: str) -> list:
    """Return the sorted shard or block entries, each ``(first_key, last_key, ...)``, that overlap [low, high)."""
    return entries[
        bisect_left(entries, low, key=itemgetter(1)) : bisect_left(
            entries, high, key=itemgetter(0)
        )
    ]


def _route_to_shards(
    shards: list[tuple], scope: str, urls: Iterator[tuple]
) -> Iterator[tuple]:
    for (url,) in urls:
        for low, high in _key_ranges(url, scope):
            yield from (
                (*shard[2:], low, high)
                for shard in _find_overlapping(shards, low, high)
            )


def _search_shards(folder_uri: str, searches: Iterator[tuple]) -> Iterator[tuple]:
    for (shard, *directory_range), shard_searches in groupby(
        searches, key=lambda search: search[:3]
    ):
        with MemberReader(folder_uri, shard) as reader:
            yield from _scan_key_ranges(
                reader,
                json.loads(reader.read(*directory_range)),
                (search[3:] for search in shard_searches),
            )


def _scan_key_ranges(
    reader: MemberReader, directory: list, key_ranges: Iterator[tuple[str, str]]
) -> Iterator[tuple]:
    """Yield the captures in ``key_ranges``, which must be in ascending order and may overlap."""

    @lru_cache(maxsize=1)
    def read_block(offset: int, length: int) -> list[list[str]]:
        return [
            line.split(" ")
            for line in reader.read(offset, length).decode().splitlines()
        ]

    high_water_mark = ""
    for low, high in key_ranges:
        low, high_water_mark = max(low, high_water_mark), max(high, high_water_mark)
        for _, _, *byte_range in _find_overlapping(directory, low, high):
            block = read_block(*byte_range)
            start, end = (
                bisect_left(block, bound, key=itemgetter(0)) for bound in (low, high)
            )
            yield from (
                (key, archive, int(offset), int(length))
                for key, archive, offset, length in block[start:end]
            )
