"""Quality classifier using a factorization machine over hashed words, text statistics and metadata.

Each feature has a weight and a latent vector, and pairwise interactions are dot products of those
vectors (Rendle, "Factorization machines", 2010). The sum over all pairs is half the difference
between the squared sum and the sum of squares, so scoring is linear in a document's feature count.

Feature extraction and scoring run on the executors. Training uses a bounded sample of feature rows.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.corpus import sample_labelled_docs, null_to_empty

# Byte classes whose relative frequencies are used as text structure features.
_BYTE_CLASSES = [
    list(byte_class)
    for byte_class in (
        b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        b"0123456789",
        b"#*$%&|<>",
        b".,",
        b"!?",
        b"\n",
    )
]
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ROWS_PER_BATCH = 128


class SparseRows(NamedTuple):
    """Sparse feature rows stored as flat arrays of feature indices and values, plus row sizes."""

    features: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    def row_sums(self, terms: np.ndarray) -> np.ndarray:
        return np.add.reduceat(terms, np.cumsum(self.sizes) - self.sizes, axis=-1)


class Features(NamedTuple):
    """A document's hashed word features and dense features (text statistics and metadata)."""

    buckets: np.ndarray
    values: np.ndarray
    numbers: np.ndarray


@dataclass
class FactorizationMachine:
    """A fitted model. Features are ordered as word hash buckets, dense features, then bias term."""

    buckets: int
    metadata: tuple[str, ...]
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def encode(self, documents: Sequence[Features]) -> SparseRows:
        """Append standardized dense features to the word features, damping outliers with arcsinh."""
        dense_indices = np.arange(self.buckets, len(self.weights))
        indices, values = [], []
        for document in documents:
            scaled = np.arcsinh((document.numbers - self.centre) / self.spread)
            indices += [document.buckets, dense_indices]
            values += [document.values, np.where(np.isfinite(scaled), scaled, 0), [1.0]]
        sizes = np.array(
            [len(document.buckets) + len(dense_indices) for document in documents]
        )
        return SparseRows(np.concatenate(indices), np.concatenate(values), sizes)

    def logits(self, rows: SparseRows) -> np.ndarray:
        """Return the sum of the linear term and all pairwise interactions for each row."""
        terms = self.factors.take(rows.features, axis=1) * rows.values
        pairwise = (rows.row_sums(terms) ** 2 - rows.row_sums(terms**2)).sum(axis=0) / 2
        return rows.row_sums(self.weights[rows.features] * rows.values) + pairwise

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        return (1 + np.tanh(self.logits(rows) / 2)) / 2

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the mean log loss gradient: one row for the weights, then one per factor."""
        errors = np.repeat(self.probabilities(rows) - labels, rows.sizes) * rows.values
        terms = self.factors.take(rows.features, axis=1) * rows.values
        other_term_sums = np.repeat(rows.row_sums(terms), rows.sizes, axis=1) - terms
        grads = [errors, *(errors * other_term_sums)]
        grad_sums = [
            np.bincount(rows.features, grad, len(self.weights)) for grad in grads
        ]
        return np.stack(grad_sums) / len(labels)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    sample_size: int = 10_000,
    num_buckets: int = 4096,
    rank: int = 8,
) -> FactorizationMachine:
    """Fit a model to ``labels`` (doc_id, label) using up to ``sample_size`` documents.

    ``metadata`` lists numeric columns of ``docs`` to use as additional features. Training holds at
    most ``sample_size`` times ``num_buckets`` word values, regardless of text length. Null labels
    are ignored, and if no document is labelled, every score is 0.5.
    """

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, documents in _iter_feature_batches(batches, num_buckets):
            columns = dict(zip(Features._fields, map(list, zip(*documents))))
            yield pa.record_batch(
                {"doc_id": rows["doc_id"], "label": rows["label"]} | columns
            )

    sample = (
        sample_labelled_docs(_select_model_inputs(docs, metadata), labels, sample_size)
        .select("doc.*", "label")
        .mapInArrow(
            featurize_batches,
            "doc_id long, label int,"
            " buckets array<int>, values array<float>, numbers array<double>",
        )
        .toArrow()
        .sort_by("doc_id")
    )
    documents = list(
        map(Features, *(sample[name].to_numpy() for name in Features._fields))
    )
    empty_doc = extract_features(b"", [None] * len(metadata), num_buckets)
    dense_features = np.ma.masked_invalid(
        [document.numbers for document in documents or [empty_doc]]
    )
    num_features = num_buckets + dense_features.shape[1] + 1
    model = FactorizationMachine(
        num_buckets,
        tuple(metadata),
        centre=dense_features.mean(axis=0).filled(0),
        spread=dense_features.std(axis=0).filled(0) + 0.01,
        weights=np.zeros(num_features),
        factors=np.zeros((rank, num_features)),
    )
    if documents:
        train(model, documents, sample["label"].to_numpy())
    return model


def score_quality(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row, in one pass without a shuffle.

    Null text is treated as empty, and null metadata is imputed with the training sample mean. Rows
    are scored independently and without truncation, so null ids, duplicate rows and long texts need
    no special handling. Columns that the model does not use are ignored.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, documents in _iter_feature_batches(batches, model.buckets):
            scores = model.probabilities(model.encode(documents))
            yield pa.record_batch({"doc_id": rows["doc_id"], "score": scores})

    return _select_model_inputs(docs, model.metadata).mapInArrow(
        score_batches, "doc_id long, score double"
    )


def train(
    model: FactorizationMachine,
    documents: Sequence[Features],
    labels: np.ndarray,
    steps: int = 600,
    batch_size: int = 64,
    learning_rate: float = 0.1,
    l2_penalty: float = 1e-4,
) -> None:
    """Fit the model's weights and factors in place using AdaGrad on seeded mini-batches."""
    rng = np.random.default_rng(0)
    parameters = np.vstack([model.weights, rng.normal(0, 0.01, model.factors.shape)])
    model.weights, model.factors = parameters[0], parameters[1:]
    squared_grad_sum = np.full_like(parameters, 1e-3)
    for _ in range(steps):
        batch_indices = rng.integers(len(documents), size=batch_size)
        rows = model.encode([documents[i] for i in batch_indices])
        gradient = model.gradient(rows, labels[batch_indices]) + l2_penalty * parameters
        squared_grad_sum += gradient**2
        parameters -= learning_rate * gradient / np.sqrt(squared_grad_sum)


def extract_features(
    text: bytes, metadata: Sequence[float | None], num_buckets: int
) -> Features:
    """Extract features from UTF-8 text. Word values are L2-normalized; null metadata becomes NaN."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    counts = np.bincount((hashes % num_buckets).view(np.int64))
    bucket_ids = np.flatnonzero(counts).astype(np.int32)
    n_words = max(len(words), 1)

    bigrams = hashes[:-1] * _HASH_MULTIPLIER + hashes[1:]
    trigrams = bigrams[:-1] * _HASH_MULTIPLIER + hashes[2:]
    lines = [line for line in text.split(b"\n") if line.strip()]
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
        len(text), 1
    )
    dense_features = [
        math.log1p(len(words)),
        math.log1p(len(text) / n_words),
        np.count_nonzero(hashes[1:] == hashes[:-1]) / n_words,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
        *(
            (np.diff(np.sort(ngrams)) == 0).sum() / n_words
            for ngrams in (hashes, bigrams, trigrams)
        ),
        *(byte_freqs[byte_class].sum() for byte_class in _BYTE_CLASSES),
        *np.arcsinh(np.array(metadata, float)),
    ]
    return Features(
        bucket_ids,
        np.sqrt(counts[bucket_ids] / n_words, dtype=np.float32),
        np.array(dense_features),
    )


def _select_model_inputs(docs: DataFrame, metadata: Sequence[str]) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"),
        null_to_empty("text").cast("binary").alias("text"),
        F.array(*metadata).cast("array<double>").alias("metadata"),
    )


def _iter_feature_batches(
    batches: Iterator[pa.RecordBatch], num_buckets: int
) -> Iterator[tuple[pa.RecordBatch, list[Features]]]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            rows = batch.slice(start, _ROWS_PER_BATCH)
            inputs = zip(rows["text"].to_pylist(), rows["metadata"].to_pylist())
            yield rows, [
                extract_features(text, metadata, num_buckets)
                for text, metadata in inputs
            ]
