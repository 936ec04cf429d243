"""Rule-based quality filtering using only native DataFrame operations.

Two base rules check each document independently, for minimum length and maximum repetition. The boilerplate
rule works across a host's documents: it removes lines that many of them share, and rejects documents with
too little text remaining.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from tickloom.llm.expressions import find_all, index_range, let, once, text_or_empty
from tickloom.llm.rows import (
    restore_columns,
    adaptive_join,
    row_key,
    stash_columns,
    materialise,
)

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # A line is boilerplate if its document frequency within a host exceeds both this count and this fraction.
    max_line_documents: int = 5
    max_line_share: float = 0.005
    # A document with lines removed is marked depleted if its remaining characters fall below this count or fraction.
    min_chars_left: int = 100
    min_share_left: float = 0.3


def apply_quality_rules(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    host_column: str = "source",
) -> DataFrame:
    """Add quality statistics and filter flags to ``documents`` (``doc_id``, ``text`` and the ``host_column``).

    - ``n_words``, ``word_chars``: number of words, split on ASCII whitespace, and their total code points.
    - ``n_symbols``: number of characters from ``#*$%&|<>``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a trigram that occurs more than once in the text.
    - ``base_failed``: too few words, or too many repeated words. All of the above describe the input text.
    - ``n_removed_lines``, ``clean_text``: number of boilerplate lines, and the text without them.
    - ``depleted``: too little text remains after removal. ``kept``: neither ``base_failed`` nor ``depleted``.

    Lines are compared after normalising case, whitespace and numbers; blank lines are never removed.
    Exact duplicates count as one document, so a frequently crawled page is not mistaken for boilerplate. Rows
    with a null host are grouped as one host. Null text has no words and fails; its ``clean_text`` is empty.
    """
    rows = stash_columns(
        documents, row_key=row_key(), host=xxhash64(host_column), text=text_or_empty()
    )
    with_stats = rows.select(
        "*", once(_compute_statistics(col("text"))).alias("figures")
    )
    with_boilerplate = with_stats.join(
        _find_boilerplate_lines(rows, rules), ["row_key", "host"], "left"
    )

    stats = {name: col("figures")[name].cast("long") for name in STATISTICS}
    base_failed = (stats["n_words"] < rules.min_words) | (
        100 * stats["n_repeat_words"] > rules.max_repeat_percent * stats["n_words"]
    )
    n_chars = col("figures.n_chars")
    min_remaining_chars = greatest(
        lit(rules.min_chars_left), rules.min_share_left * n_chars
    )
    is_depleted = coalesce(
        n_chars - col("removed_chars") < min_remaining_chars, lit(False)
    )
    return restore_columns(
        with_boilerplate,
        documents,
        **stats,
        base_failed=base_failed,
        n_removed_lines=coalesce(array_size("removed_lines"), lit(0)).cast("long"),
        clean_text=_remove_lines(col("text"), col("removed_lines")),
        depleted=is_depleted,
        kept=~base_failed & ~is_depleted,
    )


def _find_boilerplate_lines(rows: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the line numbers and total length of the boilerplate lines in each row that has any."""
    exploded = rows.select(
        "row_key", "host", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    line_hash = let(
        _normalise_line(col("line")), lambda line: when(line != "", xxhash64(line))
    )
    lines = materialise(
        exploded.select(
            "row_key",
            "host",
            "line_no",
            line_hash.alias("line_hash"),
            length("line").alias("chars"),
        )
    )

    # Distinct counts also shuffle by document, which avoids skew when a line is on every page of a large host.
    n_documents = count_distinct("row_key.content_hash")
    host_counts = (
        lines.filter("line_no = 0")
        .groupBy("host")
        .agg(n_documents.alias("host_documents"))
    )
    line_counts = (
        lines.dropna(subset="line_hash")
        .groupBy("host", "line_hash")
        .agg(n_documents.alias("line_documents"))
    )
    line_counts = line_counts.filter(col("line_documents") > rules.max_line_documents)
    boilerplate = adaptive_join(
        line_counts, materialise(host_counts), "host", ["line_hash"]
    )
    boilerplate = boilerplate.filter(
        col("line_documents") > rules.max_line_share * col("host_documents")
    )

    host_line_key = xxhash64("host", "line_hash").alias("hosted_line")
    boilerplate = materialise(boilerplate.select(host_line_key))
    removed_lines = adaptive_join(
        lines.select("*", host_line_key), boilerplate, "hosted_line", ["row_key"]
    )
    removed_lines = removed_lines.groupBy("row_key", "host").agg(
        collect_set(struct("line_no", "chars")).alias("lines")
    )
    return removed_lines.select(
        "row_key",
        "host",
        col("lines.line_no").alias("removed_lines"),
        aggregate("lines.chars", lit(0), lambda total, chars: total + chars + 1).alias(
            "removed_chars"
        ),
    )


def _normalise_line(line: Column) -> Column:
    normalised = regexp_replace(lower(line), r"\s\s+|[\t-\r]", " ")
    return trim(regexp_replace(normalised, r"\d+", "0"))


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        return array_join(
            transform(
                array_except(index_range(size(lines)), line_numbers), lambda i: lines[i]
            ),
            "\n",
        )

    return when(line_numbers.isNull(), text).otherwise(
        let(split(text, "\n"), join_remaining_lines)
    )


def _compute_statistics(text: Column) -> Column:
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        find_all(text, r"\S+"),
        lambda words: struct(
            length(text).alias("n_chars"),
            size(words).alias("n_words"),
            length(array_join(words, "")).alias("word_chars"),
            regexp_count(text, lit(_SYMBOL_PATTERN)).alias("n_symbols"),
            let(
                non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ).alias("n_dup_lines"),
            _count_repeated_words(words).alias("n_repeat_words"),
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting within each row to avoid a shuffle.

    The first pass sorts longs that pack each n-gram's hash and start index, to find the few candidate
    duplicates. The second pass sorts the candidates by their text to rule out hash collisions.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_REPEAT_WINDOW_WORDS)]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), 32) + start

    def resolve_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("window"), start.alias("start")
        )

    starts = index_range(size(words) - _REPEAT_WINDOW_WORDS + 1)
    candidates = _values_with_duplicate_keys(
        transform(starts, pack_hash_and_start), lambda packed: shiftright(packed, 32)
    )
    repeated = _values_with_duplicate_keys(
        transform(candidates, resolve_ngram), lambda ngram: ngram["window"]
    )
    word_indices = transform(
        repeated,
        lambda ngram: sequence(
            ngram["start"], ngram["start"] + _REPEAT_WINDOW_WORDS - 1
        ),
    )
    return size(array_distinct(flatten(word_indices)))


def _values_with_duplicate_keys(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the values whose key occurs more than once. The key must be a prefix of the values' sort order."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: key(value).isin(
                [key(get(sorted_values, i + offset)) for offset in (-1, 1)]
            ),
        )

    return let(sort_array(values), keep_adjacent_duplicates)
