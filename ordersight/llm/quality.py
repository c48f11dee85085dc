"""A quality classifier based on random-indexing word vectors (Kanerva, Kristoferson and Holst, 2000).

Each word has a sparse random *index vector* derived from its hash. Its *word vector* is the sum of its neighbours'
index vectors across the corpus, so words used in similar contexts get similar vectors. Word *shapes* (length, first
byte and last byte) are embedded the same way and serve as a fallback for out-of-vocabulary words. The vectors are
pooled per document, and a small neural network maps the pooled features to a calibrated probability.

Each frequent word has a dedicated row in the embedding table. Rare words and shapes are hashed into shared rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.llm.arrays import GOLDEN_GAMMA, Lists, mix64, mark_run_starts
from ordersight.llm.counts import count_keys
from ordersight.llm.merging import merge_arrays
from ordersight.llm.network import Network, fit_network
from ordersight.llm.text import text_or_empty
from ordersight.llm.text_arrays import (
    chunk_slices,
    split_batches,
    hash_spans,
    to_utf8_bytes,
    word_spans,
)

DIMENSIONS = 32
DEFAULT_THRESHOLD = 0.3

_SHAPE_ROWS = 1 << 12
_ROWS_PER_BLOCK = 1 << 10
# Number of non-zero (+1 or -1) entries per index vector.
_NON_ZEROS = 2
_N_FEATURES = 2 * (DIMENSIONS + 3) + 1


def _build_byte_classes() -> np.ndarray:
    """Map digits, uppercase, lowercase and non-ASCII bytes to one class each, and all other bytes to themselves."""
    classes = np.arange(256, dtype=np.uint64)
    for first, last in (b"09", b"AZ", b"az", b"\x80\xff"):
        classes[first : last + 1] = first
    return classes


_BYTE_CLASSES = _build_byte_classes()
_LENGTH_BUCKETS = np.array([length.bit_length() for length in range(65)], np.uint64)


# The frequent-word hashes and the embedding table (dedicated word rows, then shared word rows, then shape rows).
WordVectors = tuple[pd.Index, np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """Word and shape vectors, plus the network trained on their pooled features."""

    vectors: WordVectors
    network: Network


def fit_word_vectors(
    docs: DataFrame, own_rows: int = 32_768, shared_rows: int = 16_384
) -> WordVectors:
    """Sum neighbouring index vectors over all untruncated texts, then subtract the mean context and normalize.

    Args:
        own_rows: Number of most frequent words, by exact count, that get a dedicated row.
        shared_rows: Number of hash buckets for all other words. Each dedicated or shared row adds 128 bytes to the
            broadcast and 512 bytes to task memory.
    """
    if own_rows < 0 or shared_rows < 1:
        raise ValueError(
            "own_rows must not be negative, and shared_rows must be positive."
        )
    texts = docs.select(text_or_empty().alias("text"))
    top_words = (
        count_keys(texts, _hash_words)
        .orderBy(F.desc("count"), "key")
        .limit(own_rows)
        .toArrow()
    )
    vocabulary = pd.Index(top_words["key"].to_numpy().view(np.uint64))
    n_rows = len(vocabulary) + shared_rows + _SHAPE_ROWS

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        signed_counts = np.zeros(n_rows * 2 * DIMENSIONS, np.int64)
        for batch in split_batches(batches):
            term_hashes, term_rows = _extract_terms(batch["text"], vocabulary, n_rows)
            left = np.flatnonzero(~mark_run_starts(term_rows[0].owners)) - 1
            entries = [
                _index_entry(hashes, entry)
                for hashes in term_hashes
                for entry in range(_NON_ZEROS)
            ]
            for focus, neighbour in ((left, left + 1), (left + 1, left)):
                starts = [rows.values[focus] * (2 * DIMENSIONS) for rows in term_rows]
                for entry in (term_entries[neighbour] for term_entries in entries):
                    for start in starts:
                        np.add.at(signed_counts, start + entry, 1)
        return np.subtract(*signed_counts.reshape(n_rows, 2, DIMENSIONS).swapaxes(0, 1))

    return vocabulary, _centre_and_normalize(
        merge_arrays(texts, sum_contexts, np.zeros((n_rows, DIMENSIONS), np.int64))
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    *,
    vectors: WordVectors | None = None,
    max_examples: int = 50_000,
    hidden_units: int = 32,
    seed: int = 0,
) -> QualityModel:
    """Fit word vectors on all of ``docs``, then train the network on the 0/1 ``labels`` joined on ``doc_id``.

    Null ids, null labels and labels with no matching document are ignored; multiple labels for an id are averaged.
    With no labels or a single label value, every text scores the smoothed positive rate (0.5 with no labels). Other
    columns in both tables are ignored.

    Args:
        vectors: Pretrained vectors from :func:`fit_word_vectors`, to use a custom table size or a different corpus.
        max_examples: Maximum number of labelled training documents, sampled by id hash. Bounds the amount of data
            broadcast and collected, at about 300 bytes per example.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    vectors = vectors or fit_word_vectors(texts)
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)

    def featurize(text_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                row.tobytes()
                for row in _build_pooled_features(text_batch, *broadcast_vectors.value)
            ],
            pa.binary(),
        )

    sample_key = F.xxhash64("doc_id", F.lit(seed))
    doc_labels = labels.select(
        "doc_id", F.col(label_column).cast("double").alias("label")
    ).where("label BETWEEN 0 AND 1")
    doc_labels = doc_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    sampled = (
        doc_labels.join(texts.select("doc_id").distinct(), "doc_id")
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )
    pooled = texts.join(F.broadcast(sampled), "doc_id").withColumn(
        "pool", F.arrow_udf(featurize, "binary")("text")
    )
    # Reapply the limit because documents may have duplicate ids.
    examples = (
        pooled.select("doc_id", "pool", "label")
        .orderBy(sample_key, "doc_id", "pool")
        .limit(max_examples)
    )
    return QualityModel(
        vectors,
        fit_network(
            *_collect_features_and_labels(examples.toArrow()), hidden_units, seed
        ),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add or replace ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

    Only ``text`` is read, without truncation. Null texts and texts with no words are scored with all-zero features.
    All rows are preserved, and empty input gives empty output.
    """
    scored = docs.withColumn("score", _predict_score(docs, model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows for which :func:`score_quality` predicts 1, unchanged."""
    return docs.where(_predict_score(docs, model) >= threshold)


def _predict_score(docs: DataFrame, model: QualityModel) -> Column:
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(model.vectors)
    network = model.network

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            network.probabilities(
                _build_pooled_features(texts, *broadcast_vectors.value)
            )
        )

    return F.arrow_udf(score, "double")(text_or_empty())


def _collect_features_and_labels(examples: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Copy features and labels into NumPy arrays so the Arrow table can be freed before training."""
    features = (
        np.frombuffer(serialized.as_py(), np.float32) for serialized in examples["pool"]
    )
    return (
        np.fromiter(features, (np.float32, _N_FEATURES), len(examples)),
        examples["label"].to_numpy().copy(),
    )


def _hash_words(batch: pa.RecordBatch) -> np.ndarray:
    data = to_utf8_bytes(batch["text"])
    starts, lengths = word_spans(data)
    return hash_spans(data.values, starts.values, lengths)


def _extract_terms(
    texts: pa.Array, vocabulary: pd.Index, n_rows: int
) -> tuple[list[np.ndarray], list[Lists]]:
    """Return the word and shape hashes, and their embedding table row indices grouped by text."""
    data = to_utf8_bytes(texts)
    starts, lengths = word_spans(data)
    first, last = (
        _BYTE_CLASSES.take(data.values[pos])
        for pos in (starts.values, starts.values + lengths - 1)
    )
    shapes = mix64(
        (first << 16 | last << 8 | _LENGTH_BUCKETS.take(lengths, mode="clip"))
        * GOLDEN_GAMMA
    )
    words = hash_spans(data.values, starts.values, lengths)
    vocab_row = vocabulary.get_indexer(words)
    shape_offset = n_rows - _SHAPE_ROWS
    shared_row = len(vocabulary) + (words % (shape_offset - len(vocabulary))).view(
        np.int64
    )
    rows = np.where(vocab_row < 0, shared_row, vocab_row), shape_offset + (
        shapes & (_SHAPE_ROWS - 1)
    ).view(np.int64)
    return [words, shapes], [Lists(indices, starts.offsets) for indices in rows]


def _index_entry(hashes: np.ndarray, entry: int) -> np.ndarray:
    """Encode one non-zero entry of each index vector as its dimension, offset by ``DIMENSIONS`` if its value is -1."""
    return (hashes >> (56 - 8 * entry)).astype(np.uint8) & (2 * DIMENSIONS - 1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def _centre_and_normalize(contexts: np.ndarray) -> np.ndarray:
    """Centre unit context vectors on the mean direction and renormalize, in blocks to avoid copying the table."""
    average = _l2_normalize(contexts.sum(0, dtype=float))
    vectors = np.empty(contexts.shape, np.float32)
    for start in range(0, len(contexts), _ROWS_PER_BLOCK):
        block = contexts[start : start + _ROWS_PER_BLOCK].astype(float)
        vectors[start : start + len(block)] = _l2_normalize(
            _l2_normalize(block) - block.any(1, keepdims=True) * average
        )
    return vectors


def _build_pooled_features(
    texts: pa.Array, vocabulary: pd.Index, vectors: np.ndarray
) -> np.ndarray:
    """Build one feature row per text: pooled word vectors, pooled shape vectors and log word count."""
    features = np.zeros((len(texts), _N_FEATURES), np.float32)
    for chunk in chunk_slices(texts):
        words, shapes = _extract_terms(texts[chunk], vocabulary, len(vectors))[1]
        features[chunk] = np.column_stack(
            [
                *_pool_vectors(words, vectors),
                *_pool_vectors(shapes, vectors),
                np.log1p(words.lengths),
            ]
        )
    return features


def _pool_vectors(rows: Lists, vectors: np.ndarray) -> list[np.ndarray]:
    """Return each text's mean vector, its norm, and the fractions of distinct and consecutively repeated vectors."""
    sizes = np.maximum(rows.lengths, 1)
    flat_indices = rows.owners * len(vectors) + rows.values
    distinct, counts = np.unique(flat_indices, return_counts=True)
    offsets = np.searchsorted(distinct, np.arange(len(rows) + 1) * len(vectors))
    unique_rows = Lists(distinct % len(vectors), offsets)
    weights = Lists(counts.astype(np.float32), offsets)
    sums = [
        weight @ vectors.take(indices, axis=0)
        for indices, weight in zip(unique_rows, weights, strict=True)
    ]
    means = np.array(sums) / sizes[:, None]
    return [
        means,
        np.linalg.norm(means, axis=1),
        unique_rows.lengths / sizes,
        rows.sum(~mark_run_starts(flat_indices)) / sizes,
    ]
