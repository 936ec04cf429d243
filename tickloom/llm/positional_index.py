"""A positional inverted index with phrase and proximity search, using only DataFrame operations.

A word is a run of digits, letters a-z and non-ASCII characters, after lowercasing A-Z. Each word is stored
as a 64-bit hash, its term. The index is sharded by document, so building it requires no shuffle and the
posting list of a frequent term is spread across all shards.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    array_sort,
    col,
    collect_list,
    collect_set,
    element_at,
    explode,
    floor,
    least,
    lit,
    posexplode,
    size,
    struct,
    xxhash64,
)

from tickloom.llm.expressions import find_all, lower_ascii, text_or_empty
from tickloom.llm.rows import BloomFilter, adaptive_join, row_key, materialise
from tickloom.session import new_run_folder

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Appended after the last word of every document, so its position equals the document's word count.
_END_SENTINEL = ""


def tokenize_words(text_col: str = "text") -> Column:
    """Split a text column into words for indexing. Null text yields an empty array."""
    return find_all(lower_ascii(text_or_empty(text_col)), _WORD_PATTERN)


@dataclass(frozen=True)
class PositionalIndex:
    """An index of (``row_key``, ``position``, ``term``) postings, sorted by term within each file.

    Searches take a DataFrame of ``query_id`` (unique) and ``words``. They return ``query_id``, ``row_key``,
    ``doc_id`` and the word positions ``start`` and ``end`` (exclusive). Matches in duplicate rows are returned
    once. An empty query matches nothing.
    """

    postings: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        path: str | None = None,
        vocabulary: DataFrame | None = None,
    ) -> "PositionalIndex":
        """Index ``doc_id`` and ``text`` into the new directory ``path``, by default under the shared directory.

        If ``vocabulary`` (a DataFrame with a ``word`` column) is given, queries may only use those words.
        """
        spark = documents.sparkSession
        words_with_sentinel = array_append(tokenize_words(), _END_SENTINEL)
        texts = documents.select(row_key().alias("row_key"), "text")
        tokens = texts.select(
            "row_key", posexplode(words_with_sentinel).alias("position", "word")
        )
        postings = tokens.select("row_key", "position", xxhash64("word").alias("term"))
        if vocabulary is not None:
            indexed_words = vocabulary.select("word").union(
                spark.range(1).select(lit(_END_SENTINEL))
            )
            postings = BloomFilter(
                indexed_words.select(xxhash64("word").alias("term")), "term"
            ).suspects(postings)
        path = path or new_run_folder(spark)
        postings.sortWithinPartitions("term").write.parquet(path)
        return cls(spark.read.schema(postings.schema).parquet(path))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        return cls(spark.read.parquet(path))

    def documents(self) -> DataFrame:
        """Return ``row_key``, ``doc_id`` and ``n_words`` for every indexed row."""
        sentinels = self.postings.filter(col("term") == xxhash64(lit(_END_SENTINEL)))
        return sentinels.select(
            "row_key", "row_key.doc_id", col("position").cast("long").alias("n_words")
        )

    def phrase_matches(self, queries: DataFrame) -> DataFrame:
        """Find all exact phrase matches for each query, including overlapping ones.

        Candidate start positions are the postings of the query's rarest term minus that term's offset. They are
        intersected with the second rarest term's postings first, so few are checked against the long posting lists.
        """
        terms = self._terms_by_rarity(queries)
        anchors = self._occurrences(terms.filter("rank = 0"))
        starts = anchors.select(
            "query_id",
            "n_terms",
            "row_key",
            (col("position") - col("offset")).alias("start"),
        )
        second_rarest = terms.filter(col("rank") == least(lit(1), col("n_terms") - 1))
        candidates = materialise(
            self._intersect(starts, second_rarest, self.postings).distinct()
        )
        term_hits = self._intersect(
            candidates,
            terms,
            BloomFilter(candidates, "row_key").suspects(self.postings),
        )
        matches = (
            term_hits.groupBy(*candidates.columns).count().filter("count = n_terms")
        )
        return _as_matches(matches, col("start"), col("start") + col("n_terms"))

    def proximity_matches(self, queries: DataFrame, width: int) -> DataFrame:
        """Find spans of at most ``width`` words that contain all distinct words of a query, in any order.

        Returns the shortest match starting at each occurrence of a query word that can begin such a span.
        """
        terms = self._terms_by_rarity(
            queries.select("query_id", array_distinct("words").alias("words"))
        )
        block = floor(col("position") / width)
        # A span that starts in one block of ``width`` words ends in that block or the next.
        start_block = explode(array(block - 1, block)).alias("block")
        anchors = self._occurrences(terms.filter("rank = 0"))
        anchor_blocks = materialise(
            anchors.select("query_id", "row_key", start_block).distinct()
        )
        postings = BloomFilter(anchor_blocks, "row_key").suspects(
            BloomFilter(terms, "term").suspects(self.postings)
        )
        block_hits = (
            adaptive_join(anchor_blocks, terms, "query_id", ["row_key", "block"])
            .join(postings.select("*", start_block), ["row_key", "block", "term"])
            .groupBy("query_id", "n_terms", "row_key", "block")
            .agg(array_sort(collect_set(struct("position", "term"))).alias("hits"))
        )
        candidates = block_hits.select(
            "*", explode("hits.position").alias("position")
        ).filter(block == col("block"))
        candidates = candidates.withColumn(
            "hits", F.filter("hits", lambda hit: hit["position"] >= col("position"))
        )
        hit_terms = array_distinct("hits.term")
        end = (
            element_at(
                "hits.position",
                array_position("hits.term", element_at(hit_terms, -1)).cast("int"),
            )
            + 1
        )
        matches = candidates.filter(
            (size(hit_terms) == col("n_terms")) & (end - col("position") <= width)
        )
        return _as_matches(matches, col("position"), end)

    def _terms_by_rarity(self, queries: DataFrame) -> DataFrame:
        """Return each query's terms with their ``offset`` in the query and frequency ``rank`` (0 is the rarest)."""
        terms = queries.select("query_id", posexplode("words").alias("offset", "word"))
        terms = terms.select("query_id", "offset", xxhash64("word").alias("term"))
        term_counts = materialise(
            BloomFilter(terms, "term")
            .suspects(self.postings)
            .select("term")
            .union(terms.select("term").distinct())
            .groupBy("term")
            .count()
        )
        by_query = adaptive_join(terms, term_counts, "term", ["query_id"]).groupBy(
            "query_id"
        )
        by_query = by_query.agg(
            array_sort(collect_list(struct("count", "offset", "term"))).alias("terms")
        )
        ranked = by_query.select(
            "query_id",
            size("terms").alias("n_terms"),
            posexplode("terms").alias("rank", "of"),
        )
        return materialise(
            ranked.select("query_id", "n_terms", "rank", "of.offset", "of.term")
        )

    def _occurrences(self, terms: DataFrame) -> DataFrame:
        return adaptive_join(self.postings, terms, "term", ["row_key", "position"])

    @staticmethod
    def _intersect(
        starts: DataFrame, terms: DataFrame, postings: DataFrame
    ) -> DataFrame:
        """Return each candidate start once for each of its query's ``terms`` found at the expected offset."""
        expected = adaptive_join(
            starts,
            terms.select("query_id", "offset", "term"),
            "query_id",
            ["row_key", "start"],
        )
        expected = expected.withColumn("position", col("start") + col("offset"))
        term_postings = BloomFilter(terms, "term").suspects(postings)
        return expected.join(
            term_postings, ["term", "position", "row_key"], "left_semi"
        ).select(*starts.columns)


def _as_matches(matches: DataFrame, start: Column, end: Column) -> DataFrame:
    return matches.select(
        "query_id", "row_key", "row_key.doc_id", start.alias("start"), end.alias("end")
    )
