"""Detect benchmark contamination in training documents using phrase search over a positional index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    transform,
    xxhash64,
)

from tickloom.llm.expressions import index_range, let
from tickloom.llm.positional_index import PositionalIndex, tokenize_words
from tickloom.llm.rows import (
    bloom_left_join,
    restore_columns,
    adaptive_join,
    row_key,
    stash_columns,
    materialise,
)

WINDOW_WORDS = 13
HIT_PERCENT = 5


def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    hit_percent: int = HIT_PERCENT,
) -> DataFrame:
    """Measure the overlap of each document (``doc_id``, ``text``) with the benchmark (``item_id``, ``text``).

    A window is an n-gram of ``window_words`` words from a benchmark item, or the entire item if it is shorter.
    A document word is a hit if any window match covers it. Returns one row per document row with ``row_key``,
    ``doc_id``, ``n_words``, ``n_hit``, the sorted matching ``item_ids``, and ``contaminated``, which is true
    when there is at least one hit and hits make up at least ``hit_percent`` percent of the words.

    Documents with null or empty text are uncontaminated, and items with null or empty text produce no windows.
    Duplicate items count once. Items with a null ID contribute hits but are omitted from ``item_ids``. Other
    columns are ignored.
    """
    windows = benchmark.select(
        "item_id",
        explode(_sliding_windows(tokenize_words(), window_words)).alias("words"),
    )
    windows = windows.withColumn("query_id", xxhash64("words"))
    index = PositionalIndex.build(
        documents, vocabulary=benchmark.select(explode(tokenize_words()).alias("word"))
    )
    matches = index.phrase_matches(windows.select("query_id", "words").distinct())

    # Per-document aggregation state is bounded by the document length and the number of benchmark items.
    spans = collect_set(sequence("start", col("end") - 1))
    hits = (
        adaptive_join(
            matches,
            windows.select("query_id", "item_id").distinct(),
            "query_id",
            ["row_key", "start"],
        )
        .groupBy("row_key")
        .agg(
            F.size(array_distinct(flatten(spans))).alias("n_hit"),
            collect_set("item_id").alias("item_ids"),
        )
    )
    n_hit = coalesce("n_hit", lit(0)).cast("long")
    return (
        index.documents()
        .join(hits, "row_key", "left")
        .select(
            "row_key",
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            array_sort(coalesce("item_ids", array())).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= hit_percent * col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    hit_percent: int = HIT_PERCENT,
) -> DataFrame:
    """Drop the rows of ``documents`` flagged by ``measure_contamination``, preserving all columns."""
    report = measure_contamination(documents, benchmark, window_words, hit_percent)
    contaminated_keys = materialise(
        report.filter("contaminated").select("row_key", "contaminated").distinct()
    )
    joined = bloom_left_join(
        stash_columns(documents, row_key=row_key()), contaminated_keys
    )
    return restore_columns(joined.filter(isnull("contaminated")), documents)


def _sliding_windows(words: Column, size: int) -> Column:
    def build_windows(tokens: Column) -> Column:
        n_windows = greatest(F.size(tokens) - size + 1, least(F.size(tokens), lit(1)))
        return transform(index_range(n_windows), lambda i: F.slice(tokens, i + 1, size))

    return let(words, build_windows)
