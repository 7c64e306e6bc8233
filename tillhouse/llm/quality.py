"""A quality classifier based on supervised subword embeddings (Joulin et al., 2017).

Each document is represented by the mean embedding of its hashed words, word bigrams and character
n-grams, which is fed to a softmax layer. The model is trained on a bounded sample, then scores the
full text of each document without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, xxhash64

from tillhouse.llm.arrays import (
    iter_byte_windows,
    hash_ngrams,
    trailing_bytes,
    iter_batch_slices,
    split_words,
    sigmoid,
    hash_to_slots,
    hash_words,
)
from tillhouse.llm.columns import sanitize_utf8
from tillhouse.llm.sampling import bottom_k_by_hash, sample_texts
from tillhouse.llm.steps import materialize_step
from tillhouse.runtime.tasks import register_module_by_value

register_module_by_value(__name__)

_WORD_NGRAMS = (1, 2)
# Character n-grams are computed over UTF-8 bytes and span word boundaries.
_CHAR_NGRAMS = (3, 5)
_LEARNING_RATE = 0.5
_TRAINING_SLICE_BYTES = 2**17


@dataclass(frozen=True)
class QualityModel:
    """Classifier weights: one ``embeddings`` row per hash bucket and one ``output`` row per label (0 and 1)."""

    embeddings: np.ndarray
    output: np.ndarray


def train(
    docs_df: DataFrame,
    labels_df: DataFrame,
    sample_rows: int = 4096,
    sample_bytes: int = 2**24,
    bucket_bits: int = 19,
    embedding_dim: int = 8,
    steps: int = 20_000,
    seed: int = 0,
) -> QualityModel:
    """Train on ``labels_df`` (``doc_id``, ``quality``) for ``steps`` iterations of stochastic gradient descent.

    Training uses the full text of labelled documents, capped at ``sample_rows`` and ``sample_bytes``.
    Labels other than 0 and 1, null ids and ids with conflicting labels are ignored, and duplicates
    count once. With no training examples, every text scores 0.5.
    """
    valid_labels_df = (
        labels_df.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .where(col("quality").isin(0, 1))
        .join(docs_df.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels_df = bottom_k_by_hash(
        materialize_step(
            valid_labels_df.withColumn("_lot", xxhash64(lit(seed), "doc_id"))
        ),
        sample_rows,
    )
    labelled_df = docs_df.select("doc_id", sanitize_utf8().alias("text")).join(
        broadcast(sampled_labels_df), "doc_id"
    )
    sample = sample_texts(
        materialize_step(labelled_df.select("text", "quality")),
        sample_rows,
        sample_bytes,
        seed,
    )
    examples = list(
        zip(
            _count_features(sample["text"].combine_chunks(), bucket_bits),
            map(int, sample["quality"].to_pylist()),
        )
    )
    return _fit_sgd(
        examples, bucket_bits, embedding_dim, steps, np.random.default_rng(seed)
    )


def with_scores(docs_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add or overwrite ``score``, the probability of label 1. All rows are preserved; null text is scored as empty."""
    return docs_df.withColumn("score", _build_score_column(docs_df.sparkSession, model))


def accepted(docs_df: DataFrame, model: QualityModel, threshold: float) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged."""
    return docs_df.where(_build_score_column(docs_df.sparkSession, model) >= threshold)


def _build_score_column(spark: SparkSession, model: QualityModel) -> Column:
    # Averaging and the output layer are both linear, so only one logit per bucket needs to be broadcast.
    broadcast_logits = spark.sparkContext.broadcast(
        model.embeddings @ (model.output[1] - model.output[0])
    )

    def score_slice(texts: pa.Array) -> np.ndarray:
        logits = broadcast_logits.value
        logit_sums = np.zeros(len(texts))
        feature_counts = np.zeros(len(texts))
        for row_indices, buckets in _extract_features(
            texts, len(logits).bit_length() - 1
        ):
            offsets = row_indices.searchsorted(
                np.arange(len(texts) + 1, dtype=row_indices.dtype)
            )
            nonempty_rows = np.flatnonzero(np.diff(offsets))
            logit_sums[nonempty_rows] += np.add.reduceat(
                logits[buckets], offsets[nonempty_rows], dtype=np.float64
            )
            feature_counts += np.diff(offsets)
        return sigmoid(logit_sums / feature_counts)

    @arrow_udf("double")
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    score_slice(texts[batch_slice])
                    for batch_slice in iter_batch_slices(texts)
                ]
            )
        )

    return score_batch(sanitize_utf8())


def _extract_features(
    texts: pa.Array, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield feature batches as pairs of arrays: ascending row indices and their hash buckets.

    Bucket 0 marks the end of a text. Mean pooling cannot detect repetition, so a word n-gram that
    already occurred in the text maps to bucket n instead of its hash bucket.
    """
    yield np.arange(len(texts)), np.zeros(len(texts), np.int64)
    words = split_words(texts)
    hashes = hash_words(words)
    for width in _WORD_NGRAMS:
        ngrams = hash_ngrams(hashes, words.rows, width)
        is_duplicate = pd.Index(ngrams + words.rows.astype(np.uint64)).duplicated()
        yield words.rows, np.where(
            is_duplicate, width, hash_to_slots(ngrams, width, bucket_bits)
        )
    for row_indices, windows in iter_byte_windows(texts):
        for width in _CHAR_NGRAMS:
            yield row_indices, hash_to_slots(
                trailing_bytes(windows, width), width, bucket_bits
            )


def _count_features(
    texts: pa.Array, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct buckets and their counts for each text."""
    for batch_slice in iter_batch_slices(texts, _TRAINING_SLICE_BYTES):
        features = _extract_features(texts[batch_slice], bucket_bits)
        keys = np.concatenate(
            [
                row_indices.astype(np.int64) << bucket_bits | buckets
                for row_indices, buckets in features
            ]
        )
        keys, counts = np.unique(keys, return_counts=True)
        offsets = np.flatnonzero(np.diff(keys >> bucket_bits)) + 1
        for buckets, bucket_counts in zip(
            np.split((keys % 2**bucket_bits).astype(np.int32), offsets),
            np.split(counts, offsets),
        ):
            yield buckets, bucket_counts.astype(
                np.min_scalar_type(bucket_counts.max(initial=0))
            )


def _fit_sgd(
    examples: list,
    bucket_bits: int,
    embedding_dim: int,
    steps: int,
    rng: np.random.Generator,
) -> QualityModel:
    # Initialize embeddings to zero so that buckets unseen in training contribute no signal.
    embeddings = np.zeros((2**bucket_bits, embedding_dim), np.float32)
    row_view = embeddings.view(f"V{embeddings.strides[0]}").ravel()
    output = rng.normal(0, embedding_dim**-0.5, (2, embedding_dim)).astype(np.float32)
    order = rng.permutation(steps) % len(examples) if examples else ()
    for step, example_index in enumerate(order):
        (buckets, bucket_counts), label = examples[example_index]
        weights = np.divide(bucket_counts, bucket_counts.sum(), dtype=np.float32)
        vectors = embeddings.take(buckets, axis=0)
        hidden = weights @ vectors
        logits = output @ hidden
        exp_logits = np.exp(logits - logits.max())
        error = exp_logits / exp_logits.sum()
        error[label] -= 1
        error *= _LEARNING_RATE * (1 - step / steps)
        vectors -= weights[:, None] @ (error @ output)[None]
        row_view.put(buckets, vectors.view(row_view.dtype))
        output -= np.outer(error, hidden)
    return QualityModel(embeddings, output)
