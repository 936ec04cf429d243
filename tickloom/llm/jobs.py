"""Jobs that run the corpus operators on a directory of tables and return one report row per document or page.

The directory contains ``documents``, ``pages``, ``benchmark`` and ``labels``, each stored as ``NAME.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    col,
    concat,
    concat_ws,
    crc32,
    inline,
    length,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    transform,
)

from tickloom.llm import bpe
from tickloom.llm.decontamination import measure_contamination
from tickloom.llm.expressions import text_or_empty
from tickloom.llm.html_extraction import extract_main_text
from tickloom.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from tickloom.llm.personal_data import PATTERN_KINDS, TERM_KINDS, sanitise
from tickloom.llm.quality_classifier import score_quality, train_quality_model
from tickloom.llm.quality_rules import STATISTICS, apply_quality_rules
from tickloom.llm.repeats import remove_repeats
from tickloom.llm.url_filters import ALLOW, BLOCK, classify_urls
from tickloom.llm.warc import WebArchive
from tickloom.session import new_run_folder

# Curated URL rules as (host, path prefix, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
QUALITY_FOLDS = 5
QUALITY_THRESHOLD = 0.3


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and flag an overlap of 5% or more."""
    report = measure_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    item_ids_csv = array_join(array_sort(col("item_ids").cast("array<string>")), ",")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    report = tokenize(read_corpus_table(spark, data_dir, "documents"), tokenizer_file)
    return report.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def tokenize(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Encode and decode ``documents``, by default with ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``."""
    vocabulary = bpe.load_vocabulary(
        tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return bpe.encode_and_decode(documents, vocabulary).withColumns(
        {
            "n_tokens": _array_size("token_ids"),
            "ids_sha256": sha2("packed_ids", 256),
            "decoded_sha256": sha2("decoded_text", 256),
        }
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed from each document when all duplicated 200-byte substrings are dropped."""
    n_bytes = octet_length(text_or_empty()).cast("long")
    return remove_repeats(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        _array_size("removed_spans").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base rules and boilerplate removal."""
    evaluated = apply_quality_rules(read_corpus_table(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id", *STATISTICS, "base_failed", "kept", "n_removed_lines", "depleted"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the curated rules, falling back to token rules mined from their verdicts."""
    rules = spark.range(1).select(
        inline(array(*(struct(*map(lit, rule)) for rule in URL_RULES)))
    )
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, rules.toDF("host", "path", "verdict")).drop("url")


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to an indexed web archive, then look up every URL and read its records back."""
    pages = read_corpus_table(spark, data_dir, "pages")
    records = WebArchive.write(pages, out_dir or new_run_folder(spark)).fetch(pages)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a connected component, at 85% Jaccard similarity on three-word shingles."""
    documents = read_corpus_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(
        documents, SimilarityConfig(shingle_words=3, percent=85)
    )
    is_kept = col("doc_id").eqNullSafe(col("component_id"))
    return groups.select("doc_id", "n_shingles", "component_id", is_kept.alias("kept"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's spans of personal data and of quasi-identifiers inferred from the corpus."""

    def spans_of_kind(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(kinds: tuple[str, ...]) -> Column:
        spans = concat(*map(spans_of_kind, kinds))
        labels = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(labels, ",")

    return sanitise(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            _array_size(spans_of_kind(kind)).alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(PATTERN_KINDS), 256).alias("base_sha256"),
        format_spans(PATTERN_KINDS + TERM_KINDS).alias("spans"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, stripping markup and boilerplate."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained with one fifth of the labels held out."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = (crc32(col("doc_id").cast("string")) % QUALITY_FOLDS).eqNullSafe(0)
    train_labels = labels.filter(~is_held_out).select(
        "doc_id", col("quality").alias("label")
    )
    scored = score_quality(
        documents, train_quality_model(documents, train_labels, metadata=["n_chars"])
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _array_size(values: Column | str) -> Column:
    return size(values).cast("long")
