"""From raw documents to training tokens: filter, deduplicate, decontaminate, sanitise and encode.

Each stage is written to shared storage as Parquet and read back by the next, so losing an executor recomputes at
most part of one stage. Every stage except the last preserves its input columns, including any extra columns.
An empty input passes through all stages and produces an empty result.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tickloom.llm.decontamination import drop_contaminated
from tickloom.llm.jobs import read_corpus_table, tokenize
from tickloom.llm.near_duplicates import drop_near_duplicates
from tickloom.llm.personal_data import sanitise
from tickloom.llm.quality_rules import apply_quality_rules
from tickloom.llm.rows import restore_columns, stash_columns, materialise


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules and strip per-source boilerplate lines.

    Null and empty texts are dropped as too short. Null sources are grouped together. Duplicate rows get the same result.
    """
    passed_df = apply_quality_rules(
        _alias_input_columns(docs, "doc_id", "text", "source")
    ).filter("kept")
    return _restore_with_text(passed_df, docs, col("clean_text"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group linked by 80% similarity on five-word shingles.

    Null ids sort last. Duplicate rows are kept once. Texts without words never match and are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which under 5% of the words are covered by 13-grams shared with a benchmark item.

    Null and empty texts are kept. Duplicate rows get the same result.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact personal data and the terms that disclose it. All rows are kept; null text becomes an empty string."""
    return _restore_with_text(
        sanitise(_alias_input_columns(docs, "doc_id", "text")),
        docs,
        col("sanitised_text"),
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``token_ids``, the token count, and SHA-256 digests of the ids and decoded text.

    Null or empty text produces no tokens.
    """
    encoded_df = tokenize(_alias_input_columns(docs, "text"))
    return restore_columns(
        encoded_df, docs, "n_tokens", "ids_sha256", "decoded_sha256", "token_ids"
    ).drop("text")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", remove_personal_data),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs


def _alias_input_columns(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Alias the columns of ``docs`` so that an operator's output columns cannot overwrite them."""
    return stash_columns(docs, **{name: col(name) for name in required_columns})


def _restore_with_text(
    processed_df: DataFrame, docs: DataFrame, text: Column
) -> DataFrame:
    return restore_columns(
        processed_df, docs, text=text, n_chars=length(text).cast("long")
    )
