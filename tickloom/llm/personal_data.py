"""Detect and redact personal data (PII) using only DataFrame operations.

Regexes detect the protected entities: email addresses, IP addresses, card numbers and phone numbers.
Masking these is not enough when a quasi-identifier such as a nickname or street identifies the same person, so
corpus statistics are also used to find terms that reveal an entity. Following the C-sanitisation model of
Sánchez and Batet, a term t discloses this fraction of the information content of an entity e::

    PMI(e; t) / IC(e) = log(p(e, t) / (p(e) p(t))) / -log p(e)

The ratio is 1 if t never occurs without e, and 0 if the two are independent. A term at or above the
threshold is replaced by a generalised form, or removed if that form still discloses too much.
Probabilities are document frequencies: t and e co-occur whenever a text contains both, at any distance.
"""

import codecs
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_sort,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    decode,
    encode,
    explode,
    expr,
    forall,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    log,
    lower,
    make_valid_utf8,
    posexplode,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

from tickloom.llm.expressions import (
    find_all,
    let,
    let_all,
    locate_all,
    once,
    prefix_scan,
    text_or_empty,
)
from tickloom.llm.rows import (
    BloomFilter,
    bloom_left_join,
    restore_columns,
    adaptive_join,
    row_key,
    stash_columns,
    materialise,
)

_TERM_PATTERN = r"[\p{L}\p{N}\p{M}]+"
_STEM_CHARS = 3
# Four bytes per code point. The decoder strips a leading byte-order mark, so one is prepended to every slice.
_FIXED_WIDTH_ENCODING = "UTF-32"
_EMPTY_SPANS_SQL = "cast(array() as array<struct<start: int, end: int, kind: string, replacement: string>>)"


@dataclass(frozen=True)
class DisclosureLimits:
    """Thresholds for deciding whether a term reveals an entity."""

    # A term is revealing if it discloses at least this fraction of an entity's information content.
    threshold: float = 0.95
    # Minimum support in distinct texts, since any rare word can co-occur with an entity once by chance.
    min_texts: int = 3


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, r"\D", "")


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, i: Column) -> Column:
        return (
            when(i % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    reversed_digits = find_all(reverse(value), r"\d")
    luhn_sum = aggregate(
        transform(reversed_digits, apply_luhn_weight),
        lit(0),
        lambda acc, digit: acc + digit,
    )
    return length(_extract_digits(value)).between(16, 19) & (luhn_sum % 10 == 0)


@dataclass(frozen=True)
class _Pattern:
    kind: str
    regex: str
    is_valid: Callable[[Column], Column]
    canonical: Callable[[Column], Column]


# The lookbehinds and possessive quantifiers do not affect what matches. They keep matching linear and avoid
# stack overflows on long runs of letters or digits.
_PATTERNS = (
    _Pattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        lower,
    ),
    _Pattern("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip, lower),
    _Pattern("card", r"[0-9](?:[ -]?[0-9])++", _is_card, _extract_digits),
    _Pattern(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(8, 15),
        _extract_digits,
    ),
)

PATTERN_KINDS = tuple(pattern.kind for pattern in _PATTERNS)
TERM_KINDS = ("generalised", "removed")


def sanitise(
    documents: DataFrame, limits: DisclosureLimits = DisclosureLimits()
) -> DataFrame:
    """Add personal data ``spans`` and ``sanitised_text`` to ``documents`` (``doc_id``, ``text``).

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind`` and ``replacement``; spans are
    ordered by start. An entity is replaced by its kind in brackets, such as ``[EMAIL]``. A revealing term is
    replaced by its first three characters and an asterisk, or by ``[REMOVED]``, in every document that contains
    it, whether or not the entity is present. Spans of different kinds may overlap; a span fully covered by
    earlier spans adds no replacement text.

    Null text is treated as empty and has no spans, and invalid UTF-8 bytes become U+FFFD. Duplicate rows get
    the same result; each contributes to the probabilities, but they count as one text towards ``min_texts``.
    """
    rows = stash_columns(
        documents, row_key=row_key(), text=make_valid_utf8(text_or_empty())
    )
    texts = rows.select("row_key", "text")
    mentions = materialise(_extract_mentions(texts))
    terms = materialise(_revealing_terms(texts, mentions, limits))

    matches = mentions.select("row_key", "span").unionByName(
        _find_term_occurrences(texts, terms), allowMissingColumns=True
    )
    matches_by_row = matches.groupBy("row_key").agg(
        collect_set("span").alias("entities"), collect_set("use").alias("uses")
    )
    spans = array_sort(concat("entities", _term_spans(col("text"), col("uses"))))
    annotated = bloom_left_join(rows, materialise(matches_by_row))
    annotated = annotated.select(
        "*", once(coalesce(spans, expr(_EMPTY_SPANS_SQL))).alias("spans")
    )
    return restore_columns(
        annotated,
        documents,
        "spans",
        sanitised_text=_replace_spans(col("text"), col("spans")),
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return one row per entity mention, with its ``span`` and a hash of its canonical form."""
    text = col("text")

    def find_mentions(pattern: _Pattern) -> Column:
        def to_mention(match: Column) -> Column:
            mention = struct(
                _make_span(
                    match, lit(pattern.kind), lit(f"[{pattern.kind.upper()}]")
                ).alias("span"),
                xxhash64(lit(pattern.kind), pattern.canonical(match["value"])).alias(
                    "entity"
                ),
            )
            return when(pattern.is_valid(match["value"]), mention)

        matches = let_all(
            find_all(text, pattern.regex), split(text, pattern.regex), body=locate_all
        )
        return array_compact(transform(matches, to_mention))

    return texts.filter(text.rlike("[0-9@]")).select(
        "row_key", inline(concat(*map(find_mentions, _PATTERNS)))
    )


def _recurring_entities(mentions: DataFrame, min_texts: int) -> DataFrame:
    """Return each ``entity`` in at least ``min_texts`` texts, with its ``entity_rows`` count, once per ``row_key``.

    Entities in exactly the same rows are revealed by the same terms, so only one representative is kept. Variants
    of a long address list therefore cost no more than variants of a text with a single address.
    """
    # Each mention appears once per duplicate of its row.
    mention_counts = mentions.groupBy("row_key", "span", "entity").agg(
        count("*").alias("rows")
    )
    row_entities = materialise(
        mention_counts.groupBy("row_key", "entity").agg(F.max("rows").alias("rows"))
    )
    entity_stats = row_entities.groupBy("entity").agg(
        F.sum("rows").alias("entity_rows"),
        _count_distinct_texts(),
        bit_xor(xxhash64("row_key")).alias("rows_hash"),
    )
    by_row_set = entity_stats.filter(col("texts") >= min_texts).groupBy(
        "entity_rows", "rows_hash"
    )
    return adaptive_join(
        row_entities,
        materialise(by_row_set.agg(F.min("entity").alias("entity"))),
        "entity",
        ["row_key"],
    ).select("row_key", "entity", "entity_rows")


def _revealing_terms(
    texts: DataFrame, mentions: DataFrame, limits: DisclosureLimits
) -> DataFrame:
    """Return the hashes of terms and generalised forms that meet the disclosure threshold for any entity.

    Probabilities are fractions of all rows, and a row contains a generalised form if any of its terms maps to it.
    Each entity is paired with every co-occurring term except those that cannot reveal it: terms in too few texts,
    and terms so frequent that they would stay below the threshold even if all of the entity's rows contained them.
    All counts are partially aggregated before the shuffle, so frequent words and entities do not cause skew.
    """
    information_content = log(texts.count() / col("entity_rows"))
    has_min_support = col("texts") >= limits.min_texts

    def meets_threshold(joint_rows: Column) -> Column:
        pmi = information_content + log(joint_rows / col("term_rows"))
        return (information_content > 0) & (
            pmi >= limits.threshold * information_content
        )

    entities = materialise(_recurring_entities(mentions, limits.min_texts))
    cooccurring_terms = materialise(
        _explode_term_forms(BloomFilter(entities, "row_key").suspects(texts))
    )
    candidates = materialise(
        cooccurring_terms.groupBy("term")
        .agg(_count_distinct_texts())
        .filter(has_min_support)
    )
    term_counts = (
        BloomFilter(candidates, "term")
        .suspects(_explode_term_forms(texts))
        .groupBy("term")
        .agg(count("*").alias("term_rows"))
    )

    pairs = adaptive_join(
        cooccurring_terms, materialise(term_counts), "term", ["row_key"]
    )
    pairs = adaptive_join(pairs, entities, "row_key", ["term"]).filter(
        meets_threshold(col("entity_rows"))
    )
    joint_counts = pairs.groupBy("entity", "entity_rows", "term", "term_rows").agg(
        count("*").alias("rows"), _count_distinct_texts()
    )
    return (
        joint_counts.filter(has_min_support & meets_threshold(col("rows")))
        .select("term")
        .distinct()
    )


def _find_term_occurrences(texts: DataFrame, revealing_terms: DataFrame) -> DataFrame:
    """Return each occurrence (``use``) of a revealing term: its word index and its stem, if safe to substitute."""
    words = texts.select(
        "row_key", posexplode(_extract_terms(col("text"))).alias("number", "word")
    )
    matches = adaptive_join(
        words.withColumn("term", xxhash64("word")), revealing_terms, "term", ["row_key"]
    )
    matches = matches.withColumn("stem", _stem(col("word"))).withColumn(
        "term", xxhash64("stem")
    )
    matches = adaptive_join(
        matches,
        revealing_terms.withColumn("stem_reveals", lit(True)),
        "term",
        ["row_key"],
        "left",
    )
    safe_stem = when(isnull("stem_reveals"), col("stem"))
    return matches.select(
        "row_key", struct("number", safe_stem.alias("stem")).alias("use")
    )


def _extract_terms(text: Column) -> Column:
    return find_all(lower(text), _TERM_PATTERN)


def _stem(term: Column) -> Column:
    """Return the generalised form of a term, or null if the term is too short."""
    return when(
        length(term) > _STEM_CHARS, concat(substring(term, 1, _STEM_CHARS), lit("*"))
    )


def _explode_term_forms(texts: DataFrame) -> DataFrame:
    """Explode each row into its distinct words and generalised forms, hashed as ``term``."""
    words = array_distinct(_extract_terms(col("text")))
    words_and_stems = let(
        words, lambda tokens: array_union(tokens, transform(tokens, _stem))
    )
    forms = texts.select("row_key", explode(words_and_stems).alias("form")).dropna(
        subset="form"
    )
    return forms.select("row_key", xxhash64("form").alias("term"))


def _count_distinct_texts() -> Column:
    return count_distinct("row_key.content_hash").alias("texts")


def _make_span(match: Column, kind: Column, replacement: Column) -> Column:
    start = match["start"].alias("start")
    end = match["end"].alias("end")
    return struct(start, end, kind.alias("kind"), replacement.alias("replacement"))


def _term_spans(text: Column, occurrences: Column) -> Column:
    generalised, removed = TERM_KINDS

    def to_span(term_offsets: Column, occurrence: Column) -> Column:
        kind = when(occurrence["stem"].isNull(), removed).otherwise(generalised)
        return _make_span(
            term_offsets[occurrence["number"]],
            kind,
            coalesce(occurrence["stem"], lit("[REMOVED]")),
        )

    term_offsets = let_all(
        find_all(text, _TERM_PATTERN), split(text, _TERM_PATTERN), body=locate_all
    )
    spans = let(
        term_offsets,
        lambda offsets: transform(
            occurrences, lambda occurrence: to_span(offsets, occurrence)
        ),
    )
    return when(size(occurrences) > 0, spans).otherwise(expr(_EMPTY_SPANS_SQL))


def _replace_spans(text: Column, spans: Column) -> Column:
    """Apply the span replacements, slicing in UTF-32 because a UTF-8 substring takes time linear in its offset."""

    def apply_replacements(
        encoded: Column, sorted_spans: Column, running_max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return decode(
                concat(
                    lit(codecs.BOM_UTF32_BE),
                    encoded.substr(4 * start + 1, 4 * (end - start)),
                ),
                _FIXED_WIDTH_ENCODING,
            )

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(running_max_ends, i - 1), lit(0))
            return when(
                span["end"] > prev_end,
                concat(slice_text(prev_end, span["start"]), span["replacement"]),
            )

        suffix = substr(text, array_max(running_max_ends) + 1)
        return concat(array_join(transform(sorted_spans, build_segment), ""), suffix)

    keyed_spans = transform(
        spans, lambda span: struct(span["start"], -span["end"], span.alias("span"))
    )
    spans_by_start = array_sort(keyed_spans)["span"]
    redacted = let_all(
        encode(text, _FIXED_WIDTH_ENCODING),
        spans_by_start,
        prefix_scan(spans_by_start["end"], greatest),
        body=apply_replacements,
    )
    return when(size(spans) > 0, redacted).otherwise(text)
