"""Document quality scoring with a factorisation machine (Rendle, 2010).

Each document is encoded as a sparse vector x of hashed words, binned structural statistics and hashed metadata.
Each feature has a weight w and a latent vector v, and pairwise interactions are modelled as <v_i, v_j>. The sum
over all pairs is ((sum v_i x_i)^2 - sum (v_i x_i)^2) / 2, so scoring is linear in the length of the text.
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    floor,
    lit,
    log2,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType
from xxhash import xxh3_64_intdigest

from tickloom.llm.batches import batch_udf, map_partitions, sizes_to_offsets
from tickloom.llm.expressions import text_or_empty
from tickloom.llm.rows import materialise
from tickloom.operators.skew import first_per_key

# Character classes whose relative frequencies are used as structural features.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:",
    "!?",
    "|",
    "#*$%&<>=_~^@/\\{}[]",
    "\n",
)
_CLASS_MEMBERS = np.array(
    [
        [chr(byte) in char_class for byte in range(256)]
        for char_class in _CHARACTER_CLASSES
    ],
    float,
)
_NUM_STATISTICS = len(_CHARACTER_CLASSES) + 7
_NUM_BINS = 16
_METADATA_BUCKETS = 2**10
_SPARSE_ENTRY_DTYPE = np.dtype([("feature", "<i4"), ("value", "<f4")])


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters."""

    word_buckets: int = 2**14
    rank: int = 4
    # Maximum number of labelled documents to train on, sampled by a hash of their id.
    max_documents: int = 24_000
    # Approximate shard size. Each round runs Adam on every shard, then averages the parameters across shards.
    shard_documents: int = 4_000
    rounds: int = 3
    steps: int = 60
    batch_documents: int = 64
    learning_rate: float = 0.02
    # L2 penalties. Word features are numerous and sparse, so they are regularised more strongly than the others.
    penalty: float = 1e-3
    word_penalty: float = 1e-2


@dataclass(frozen=True)
class FactorisationMachine:
    """A model with one ``parameters`` row per feature: its weight, then its latent vector. Feature 0 is the bias."""

    parameters: np.ndarray
    metadata: tuple[str, ...]

    @property
    def word_buckets(self) -> int:
        return len(self.parameters) - _word_feature_offset()

    def probabilities(self, vectors: Sequence[np.ndarray]) -> np.ndarray:
        return self._forward(vectors)[0]

    def gradient(self, vectors: Sequence[np.ndarray], labels: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean logistic loss."""
        probabilities, entries, terms, sums = self._forward(vectors)
        doc_indices = np.repeat(
            np.arange(len(vectors)), [len(vector) for vector in vectors]
        )
        entry_grads = sums[doc_indices] - terms
        entry_grads[:, 0] = 1
        entry_grads *= (
            (probabilities - labels)[doc_indices] * entries["value"] / len(vectors)
        )[:, None]
        return np.column_stack(
            [
                np.bincount(entries["feature"], grad, len(self.parameters))
                for grad in entry_grads.T
            ]
        )

    def _forward(self, vectors: Sequence[np.ndarray]) -> tuple[np.ndarray, ...]:
        entries = np.frombuffer(b"".join(vectors), _SPARSE_ENTRY_DTYPE)
        starts = sizes_to_offsets([len(vector) for vector in vectors])[:-1]
        terms = (
            self.parameters.take(entries["feature"], axis=0) * entries["value"][:, None]
        )
        sums = np.add.reduceat(terms, starts)
        squares = np.add.reduceat(
            np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), starts
        )
        logits = sums[:, 0] + (np.square(sums[:, 1:]).sum(axis=1) - squares) / 2
        return (1 + np.tanh(logits / 2)) / 2, entries, terms, sums


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    training: TrainingConfig = TrainingConfig(),
) -> FactorisationMachine:
    """Train a model on ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label`` of 0 or 1).

    ``metadata`` lists extra feature columns. Numeric ones are binned by order of magnitude; the rest are categorical.
    Label rows with a null or no matching document are dropped, and multiple labels for one id are averaged.
    Documents are deduplicated by id. If there are no labelled documents, the model always predicts 0.5.
    """
    mean_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    sample = mean_labels.orderBy(xxhash64("doc_id")).limit(training.max_documents)
    rows = documents.select(
        "doc_id", _build_model_inputs(documents, metadata).alias("inputs")
    ).join(broadcast(sample), "doc_id")

    def encode_features(inputs: pa.StructArray) -> pa.Array:
        return pa.array(
            [
                vector.tobytes()
                for vector in _vectorise_batch(inputs, training.word_buckets)
            ],
            pa.binary(),
        )

    rows = rows.select(
        "doc_id",
        "label",
        batch_udf(encode_features, "binary")(col("inputs")).alias("vector"),
    )
    examples = materialise(first_per_key(rows, ["doc_id"], ["vector"]))
    n_shards = math.ceil(examples.count() / training.shard_documents)

    shape = (_word_feature_offset() + training.word_buckets, 1 + training.rank)
    if not n_shards:
        return FactorisationMachine(np.zeros(shape), tuple(metadata))
    shards = examples.withColumn("shard", pmod(xxhash64("doc_id"), lit(n_shards)))
    shards = shards.repartitionByRange(n_shards, "shard").sortWithinPartitions(
        "shard", "doc_id"
    )
    shards = shards.select("shard", "label", "vector")
    model = FactorisationMachine(
        np.random.default_rng(0).normal(0, 0.01, shape), tuple(metadata)
    )
    for round_no in range(training.rounds):
        fit_partition = partial(_fit_shards, model, training, round_no)
        shard_models = map_partitions(
            shards, fit_partition, "shard long, parameters binary"
        )
        parameters = [
            np.frombuffer(row.parameters).reshape(shape)
            for row in sorted(shard_models.collect())
        ]
        model = FactorisationMachine(np.mean(parameters, axis=0), model.metadata)
    return model


def score_quality(documents: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Add a ``score`` column with the predicted probability of label 1, computed over the full ``text``.

    Null text is scored as an empty string, and null metadata is treated as its own category. Requires no shuffle.
    """

    def score_batch(inputs: pa.StructArray) -> pa.Array:
        return pa.array(
            model.probabilities(_vectorise_batch(inputs, model.word_buckets))
        )

    return documents.withColumn(
        "score",
        batch_udf(score_batch, "double")(
            _build_model_inputs(documents, model.metadata)
        ),
    )


def _word_feature_offset() -> int:
    return 1 + _NUM_STATISTICS * _NUM_BINS + _METADATA_BUCKETS


def _build_model_inputs(documents: DataFrame, metadata: Sequence[str]) -> Column:
    def hash_to_bucket(col_name: str) -> Column:
        is_numeric = isinstance(documents.schema[col_name].dataType, NumericType)
        category = floor(log2(col_name)) if is_numeric else col(col_name).cast("string")
        return pmod(F.hash(lit(col_name), category), lit(_METADATA_BUCKETS))

    buckets = array(*map(hash_to_bucket, metadata)).cast("array<int>")
    return struct(
        text_or_empty().cast("binary").alias("text"), buckets.alias("metadata")
    )


def _vectorise_batch(inputs: pa.StructArray, word_buckets: int) -> list[np.ndarray]:
    texts, metadata = (field.to_pylist() for field in inputs.flatten())
    return [
        _vectorise_document(text, buckets, word_buckets)
        for text, buckets in zip(texts, metadata)
    ]


def _vectorise_document(
    text: bytes, metadata_buckets: list[int], word_buckets: int
) -> np.ndarray:
    """Encode a document as sparse (feature, value) entries. Word features are L2-normalised."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    buckets, counts = np.unique(
        (word_hashes % word_buckets).astype(np.int32), return_counts=True
    )
    bins = np.minimum(
        _structural_features(text, word_hashes, counts) * _NUM_BINS, _NUM_BINS - 1
    ).astype(int)
    one_hot_indices = [
        0,
        *(1 + _NUM_BINS * np.arange(_NUM_STATISTICS) + bins),
        *(1 + _NUM_STATISTICS * _NUM_BINS + b for b in metadata_buckets),
    ]
    vector = np.ones(len(one_hot_indices) + len(buckets), _SPARSE_ENTRY_DTYPE)
    vector["feature"] = np.concatenate(
        [one_hot_indices, _word_feature_offset() + buckets]
    )
    vector["value"][len(one_hot_indices) :] = np.sqrt(counts / max(len(word_hashes), 1))
    return vector


def _structural_features(
    text: bytes, word_hashes: np.ndarray, bucket_counts: np.ndarray
) -> np.ndarray:
    """Compute text statistics scaled to roughly [0, 1]. Ratios are small, so take their square roots for binning."""
    n_bytes = max(len(text), 1)
    n_words = max(len(word_hashes), 1)
    lines = text.split(b"\n")
    bigram_hashes = np.sort(word_hashes[:-1] * 31 + word_hashes[1:])
    ratios = [
        *_CLASS_MEMBERS
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / n_bytes,
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / n_words,
        np.count_nonzero(bigram_hashes[1:] == bigram_hashes[:-1]) / n_words,
        bucket_counts.max(initial=0) / n_words,
        1 - len(set(lines)) / len(lines),
    ]
    return np.array(
        [
            *np.sqrt(ratios),
            len(bucket_counts) / n_words,
            math.log2(n_words) / 16,
            n_bytes / n_words / 16,
        ]
    )


def _fit_shards(
    start: FactorisationMachine,
    training: TrainingConfig,
    round_no: int,
    rows: Iterator[tuple],
) -> Iterator[tuple[int, bytes]]:
    penalties = np.full((len(start.parameters), 1), training.penalty)
    penalties[_word_feature_offset() :] = training.word_penalty
    for shard, examples in groupby(rows, key=lambda row: row[0]):
        _, labels, serialised = zip(*examples)
        labels, vectors = np.array(labels), [
            np.frombuffer(vector, _SPARSE_ENTRY_DTYPE) for vector in serialised
        ]
        rng = np.random.default_rng([round_no, shard])
        model = FactorisationMachine(start.parameters.copy(), start.metadata)
        first_moment = 0
        second_moment = 0
        for step in range(1, training.steps + 1):
            batch = rng.integers(len(vectors), size=training.batch_documents)
            gradient = (
                model.gradient([vectors[i] for i in batch], labels[batch])
                + penalties * model.parameters
            )
            first_moment = 0.9 * first_moment + 0.1 * gradient
            second_moment = 0.99 * second_moment + 0.01 * gradient**2
            direction = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-3)
            )
            model.parameters[:] -= training.learning_rate / (1 + round_no) * direction
        yield shard, model.parameters.tobytes()
