"""Sparse multinomial logistic regression on TF-IDF character n-grams.

The weights are learned by follow-the-regularised-leader with elastic-net penalties (McMahan et al.,
"Ad Click Prediction: a View from the Trenches", 2013) and the probabilities are calibrated by
temperature scaling (Guo et al., "On Calibration of Modern Neural Networks", 2017).
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    element_at,
    lit,
    make_valid_utf8,
    xxhash64,
)

from controlscope.llm.batches import (
    HASH_FACTOR,
    ROW_BYTES,
    SparseRows,
    to_list_array,
    code_points,
    map_texts,
    release_memory,
    iter_text_chunks,
)
from controlscope.llm.corpus import draw_balanced_sample

FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS
# Sized so that a row index within a chunk and a feature index fit in one 32-bit sort key.
CHUNK_BYTES = ROW_BYTES << (30 - FEATURE_BITS)


@dataclass(frozen=True)
class ClassifierTrainingConfig:
    """Hyperparameters for training a text classifier.

    Document frequencies are computed over all input texts. The weights and the temperature are
    fitted on at most ``max_examples`` full texts, with every ``calibration_step``-th held out for
    calibration. ``alpha`` and ``beta`` set the per-feature learning rates.
    """

    ngram_sizes: tuple[int, ...] = (1, 2, 3)
    max_examples: int = 6000
    calibration_step: int = 5
    min_updates: int = 8000
    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 0.02
    l2: float = 0.01


@dataclass(frozen=True)
class TextClassifier:
    """A fitted model. ``slots`` maps a feature to its row of ``weights``; row 0 is all zeros."""

    labels: tuple[str, ...]
    ngram_sizes: tuple[int, ...]
    idf: np.ndarray
    slots: np.ndarray
    weights: np.ndarray
    log_priors: np.ndarray
    temperature: float = 1.0

    def posteriors(self, text: Column | str) -> Column:
        """Return an array of probabilities in ``labels`` order. Null text is treated as empty."""
        return map_texts(text, lambda: self._posteriors, "array<double>", CHUNK_BYTES)

    def likeliest(self, posteriors: Column) -> Column:
        """Return the most probable label, choosing the first on a tie."""
        position = array_position(posteriors, array_max(posteriors)).cast("int")
        return element_at(lit(list(self.labels)), position)

    def logits(self, rows: SparseRows) -> np.ndarray:
        """Compute the uncalibrated score of each TF-IDF row for each label."""
        slots = self.slots[rows.features]
        return np.column_stack(
            [rows.row_sums(weights[slots] * rows.values) for weights in self.weights.T]
        )

    def _posteriors(self, texts: pa.Array) -> pa.Array:
        logits = self.logits(tf_idf(count_ngrams(texts, self.ngram_sizes), self.idf))
        return to_list_array(softmax(logits / self.temperature + self.log_priors))


def fit_classifier(
    texts_df: DataFrame,
    label: Column,
    config: ClassifierTrainingConfig = ClassifierTrainingConfig(),
    labels_df: DataFrame | None = None,
) -> TextClassifier | None:
    """Fit a classifier that predicts ``label`` from ``text``.

    Texts are paired with labels by ``draw_balanced_sample``. Return None if no text is labelled.
    """
    sample_df, label_counts = draw_balanced_sample(
        texts_df, label.cast("string"), config.max_examples, labels_df
    )
    sample_labels, ngrams = _collect_examples(sample_df, config)
    release_memory()
    if not sample_labels:
        return None
    doc_freqs, num_docs = np.split(
        _document_frequencies(texts_df, config.ngram_sizes), [FEATURES]
    )
    idf = (1 + np.log((1 + num_docs) / (1 + doc_freqs))).astype(np.float32)
    rows = tf_idf(ngrams, idf)

    class_names, class_ids, sample_counts = np.unique(
        sample_labels, return_inverse=True, return_counts=True
    )
    step = config.calibration_step
    holdout_indices = np.concatenate(
        [
            np.flatnonzero(class_ids == class_id)[step - 1 :: step]
            for class_id in range(len(class_names))
        ]
    )
    train_indices = np.setdiff1d(np.arange(len(class_ids)), holdout_indices)
    weights = fit_ftrl(rows, class_ids, train_indices, config)
    is_nonzero = weights.any(axis=1)
    model = TextClassifier(
        labels=tuple(class_names.tolist()),
        ngram_sizes=config.ngram_sizes,
        idf=idf,
        slots=(np.cumsum(is_nonzero) * is_nonzero).astype(np.int32),
        weights=np.vstack([np.zeros(len(class_names)), weights[is_nonzero]]).astype(
            np.float32
        ),
        # Correct for balanced sampling by restoring the true class priors.
        log_priors=np.log([label_counts[name] for name in class_names] / sample_counts),
    )
    temperature = fit_temperature(
        model.logits(rows)[holdout_indices], class_ids[holdout_indices]
    )
    del ngrams, rows, weights
    release_memory()
    return replace(model, temperature=temperature)


def count_ngrams(texts: pa.Array, sizes: tuple[int, ...]) -> SparseRows:
    """Count the hashed character n-grams in each text after lowercasing and space padding."""
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    characters = code_points(padded).clip(ord(" "))
    row_keys = np.arange(len(padded) + 1, dtype=np.uint32) << FEATURE_BITS
    char_row_keys = np.repeat(row_keys[:-1], list(map(len, padded)))
    keys = []
    hashes = np.zeros(len(characters) + 1, np.uint32)
    for size in range(1, max(sizes) + 1):
        hashes = (hashes[:-1] + characters[size - 1 :]) * HASH_FACTOR
        if size in sizes:
            start_row_keys = char_row_keys[: len(hashes)]
            keys.append(
                (start_row_keys | hashes >> (32 - FEATURE_BITS))[
                    start_row_keys == char_row_keys[size - 1 :]
                ]
            )
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    features = (unique_keys & (FEATURES - 1)).astype(np.int32)
    return SparseRows(
        np.searchsorted(unique_keys, row_keys), features, counts.astype(np.float32)
    )


def tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Compute L2-normalised TF-IDF rows with sublinear term frequency scaling."""
    values = (1 + np.log(counts.values)) * idf[counts.features]
    norms = np.sqrt(counts.row_sums(values * values)).astype(np.float32)
    return counts._replace(values=values / np.repeat(norms, np.diff(counts.offsets)))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_ftrl(
    rows: SparseRows,
    class_ids: np.ndarray,
    train_indices: np.ndarray,
    config: ClassifierTrainingConfig,
) -> np.ndarray:
    """Fit a feature-by-class weight matrix with online FTRL-Proximal updates.

    Every training example is used, and small training sets are repeated to reach ``min_updates``.
    """
    linear, grad_sq_sum = np.zeros((2, FEATURES, class_ids.max() + 1), np.float32)

    def solve_weights(linear: np.ndarray, scale: np.ndarray) -> np.ndarray:
        thresholded = linear - linear.clip(-config.l1, config.l1)
        return -thresholded / ((config.beta + scale) / config.alpha + config.l2)

    for index in np.resize(train_indices, max(len(train_indices), config.min_updates)):
        entries = slice(rows.offsets[index], rows.offsets[index + 1])
        features = rows.features[entries]
        values = rows.values[entries]
        active_linear = linear.take(features, axis=0)
        active_sq_sum = grad_sq_sum.take(features, axis=0)
        scale = np.sqrt(active_sq_sum)
        weights = solve_weights(active_linear, scale)
        error = softmax(values @ weights)
        error[class_ids[index]] -= 1
        gradient = np.outer(values, error)
        active_sq_sum += gradient * gradient
        sigma = (np.sqrt(active_sq_sum) - scale) / config.alpha
        linear[features], grad_sq_sum[features] = (
            active_linear + gradient - sigma * weights,
            active_sq_sum,
        )
    return solve_weights(linear, np.sqrt(grad_sq_sum))


def fit_temperature(logits: np.ndarray, class_ids: np.ndarray) -> float:
    """Find the temperature that minimises log loss, or return 1 if there are no examples.

    Label smoothing with one pseudo-count stops perfect predictions from driving it to zero.
    """
    num_examples, num_classes = logits.shape
    if not num_examples:
        return 1.0
    targets = (np.eye(num_classes)[class_ids] * num_examples + 1 / num_classes) / (
        num_examples + 1
    )

    def loss(temperature: float) -> float:
        return -(targets * np.log(softmax(logits / temperature).clip(1e-300))).sum()

    return float(min(np.geomspace(1 / 16, 16, 161), key=loss))


def _document_frequencies(df: DataFrame, sizes: tuple[int, ...]) -> np.ndarray:
    """Return each feature's document frequency, followed by the total document count."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            doc_counts[-1] += len(batch)
            for texts in iter_text_chunks(batch["text"], CHUNK_BYTES):
                doc_counts[:-1] += np.bincount(
                    count_ngrams(texts, sizes).features, minlength=FEATURES
                )
        features = np.flatnonzero(doc_counts)
        yield pa.record_batch({"feature": features, "texts": doc_counts[features]})

    texts_df = df.dropna(subset="text").select(make_valid_utf8("text").alias("text"))
    partial_counts_df = texts_df.mapInArrow(count_partition, "feature long, texts long")
    totals = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("texts").alias("texts"))
        .toArrow()
    )
    return np.bincount(
        totals["feature"].to_numpy(), totals["texts"].to_numpy(), FEATURES + 1
    )


def _collect_examples(
    sample_df: DataFrame, config: ClassifierTrainingConfig
) -> tuple[list[str], SparseRows]:
    """Collect the sample's labels and n-gram counts, whose size is bounded for any text length."""

    def count_and_compress(texts: pa.Array) -> pa.Array:
        return _compress_rows(count_ngrams(texts, config.ngram_sizes))

    ngrams = map_texts("text", lambda: count_and_compress, "binary", CHUNK_BYTES)
    sample = (
        sample_df.select(
            "label", xxhash64("text").alias("place"), ngrams.alias("ngrams")
        )
        .toArrow()
        .sort_by([("place", "ascending"), ("label", "ascending")])
    )
    return sample["label"].to_pylist(), _decompress_rows(sample["ngrams"].to_pylist())


def _compress_rows(counts: SparseRows) -> pa.Array:
    """Compress each row. Delta-encoding features and shuffling bytes gives long runs of zeros."""

    def compress_row(start: int, end: int) -> bytes:
        deltas = np.diff(counts.features[start:end], prepend=0)
        entries = np.column_stack([deltas, counts.values[start:end]]).astype("<i4")
        return zlib.compress(entries.view(np.uint8).T.tobytes())

    return pa.array(starmap(compress_row, pairwise(counts.offsets)), pa.binary())


def _decompress_rows(rows: list[bytes]) -> SparseRows:
    features = [np.empty(0, np.int32)]
    values = [np.empty(0, np.float32)]
    for row in rows:
        byte_planes = np.frombuffer(zlib.decompress(row), np.uint8).reshape(8, -1)
        deltas, counts = byte_planes.T.copy().view("<i4").T
        features.append(deltas.cumsum(dtype=np.int32))
        values.append(counts.astype(np.float32))
    offsets = np.cumsum(list(map(len, features)))
    return SparseRows(offsets, np.concatenate(features), np.concatenate(values))
