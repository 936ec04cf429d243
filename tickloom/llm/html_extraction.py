"""Main-text extraction using a decision tree that classifies text blocks as content or boilerplate.

Following Kohlschütter, Fankhauser and Nejdl (2010), the features are the word count and link density of a
block and its neighbours, plus a few flags from the surrounding markup. The tree is trained with Spark ML
and evaluated as a single column expression on each page's row, so blocks are never shuffled.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    inline,
    lit,
    make_valid_utf8,
    when,
    xxhash64,
)

from tickloom.llm.batches import batch_udf
from tickloom.llm.expressions import text_or_empty
from tickloom.llm.html_blocks import FEATURES, extract_text_blocks
from tickloom.llm.html_examples import example_pages
from tickloom.llm.rows import restore_columns, stash_columns, materialise

_BLOCK_SEPARATOR = "\n\n"


@dataclass(frozen=True)
class Split:
    """An internal decision tree node. Each child is another split or a leaf prediction (``True`` for content)."""

    feature: str
    threshold: float
    at_most: "Split | bool"
    above: "Split | bool"


def train_block_tree(
    labelled_pages: DataFrame, max_depth: int = 8, max_pages: int = 5_000
) -> Split | bool:
    """Train a decision tree on up to ``max_pages`` hash-sampled rows of ``html`` and expected ``main_text``.

    A block is labelled as content if it equals one of the blank-line-separated blocks in ``main_text``.
    Nulls are treated as empty strings. Raises ``ValueError`` if the sample contains no text blocks.
    """
    sample = (
        labelled_pages.select("html", "main_text")
        .orderBy(xxhash64("html", "main_text"))
        .limit(max_pages)
    )
    expected_blocks = F.split(text_or_empty("main_text"), _BLOCK_SEPARATOR).alias(
        "wanted"
    )
    blocks = sample.select(expected_blocks, _blocks().alias("blocks")).select(
        "wanted", inline("blocks")
    )
    label = array_contains("wanted", col("text")).cast("double").alias("label")
    training_data = materialise(blocks.select("features", label))
    if training_data.isEmpty():
        raise ValueError("The labelled pages hold no text to learn from")
    training_data = training_data.withColumn("features", array_to_vector("features"))
    model = DecisionTreeClassifier(
        maxDepth=max_depth, maxBins=128, minInstancesPerNode=2, seed=0
    ).fit(training_data)
    return _convert_tree_node(model._java_obj.rootNode())


def extract_main_text(pages: DataFrame, tree: Split | bool | None = None) -> DataFrame:
    """Add a ``text`` column with the content blocks of ``html`` in document order, separated by blank lines.

    If ``tree`` is omitted, one is trained on the built-in examples. Null or empty HTML and pages without content
    yield an empty string. Unclosed and unmatched tags are tolerated, and there is no length or nesting limit.
    """
    if tree is None:
        tree = train_block_tree(example_pages(pages.sparkSession))
    content_blocks = F.filter(
        "blocks", lambda block: _predict_is_content(tree, block["features"])
    )
    return restore_columns(
        stash_columns(pages, blocks=_blocks()),
        pages,
        text=array_join(content_blocks["text"], _BLOCK_SEPARATOR),
    )


def _blocks() -> Column:
    def parse_pages(pages: pa.Array) -> pa.ListArray:
        block_type = pa.struct(
            [("text", pa.string()), ("features", pa.list_(pa.float64()))]
        )
        return pa.array(
            [extract_text_blocks(html) for html in pages.to_pylist()],
            pa.list_(block_type),
        )

    parse_udf = batch_udf(
        parse_pages, "array<struct<text: string, features: array<double>>>"
    )
    return parse_udf(make_valid_utf8(text_or_empty("html")))


def _convert_tree_node(node) -> Split | bool:
    if node.numDescendants() == 0:
        return bool(node.prediction())
    split = node.split()
    children = _convert_tree_node(node.leftChild()), _convert_tree_node(
        node.rightChild()
    )
    return Split(FEATURES[split.featureIndex()], split.threshold(), *children)


def _predict_is_content(tree: Split | bool, features: Column) -> Column:
    if isinstance(tree, bool):
        return lit(tree)
    split_condition = features[FEATURES.index(tree.feature)] <= tree.threshold
    return when(split_condition, _predict_is_content(tree.at_most, features)).otherwise(
        _predict_is_content(tree.above, features)
    )
