"""Score documents for toxicity with string-kernel SVMs trained on labelled sentences.

Labels may apply to sentences or to longer texts. Every sentence in a clean text is labelled clean.
In a toxic text, a sentence is labelled toxic if it contains a word stem or bigram that is strongly
overrepresented in toxic texts, falling back to the highest-scoring sentence. The text's remaining
sentences are excluded from training.

The kernel is applied at two scales: single words and overlapping windows that span words. Each word
position takes the larger of the two margins.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from controlscope.llm.batches import (
    HASH_FACTOR,
    ArrayFunction,
    WordCache,
    limit_text_batches,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
    run_bounds,
)
from controlscope.llm.corpus import draw_balanced_sample, in_fold, read_table
from controlscope.llm.string_kernel import (
    KernelMachine,
    LabelledSentences,
    SvmTrainingConfig,
    argmax_per_group,
    fit_word_svm,
)
from controlscope.llm.window_kernel import WindowKernel, Windows, fit_window_svm

CHUNK_BYTES = 4 << 20
SENTENCE_END = r"[.!?]\s+|\n"
STEM_LENGTHS = (4, 5, 6, 8)
# Minimum run of single-character tokens that is also treated as one spelled-out word.
MIN_SPELLED_OUT_LETTERS = 3
PAIR_BITS = 22


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Hyperparameters for training a toxicity model.

    The sample is capped at ``max_texts`` full texts and ``max_characters``, half for each class.
    """

    max_texts: int = 8000
    max_characters: int = 32_000_000
    words: SvmTrainingConfig = SvmTrainingConfig()
    windows: SvmTrainingConfig = SvmTrainingConfig(
        WindowKernel(), landmarks=384, hard_words=1000
    )


class WordOccurrences(NamedTuple):
    """The text index and ``vocabulary`` index of each word occurrence, in order."""

    vocabulary: pa.Array
    text: np.ndarray
    word: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """Word and window SVMs, with logistic ``weights`` that map their margins to a probability."""

    machine: KernelMachine
    window_machine: KernelMachine
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null text is treated as empty."""
        return map_texts(text, self.scorer, "double", CHUNK_BYTES)

    def scorer(self) -> ArrayFunction:
        """Build a function that scores texts and caches word margins."""
        return partial(
            self._scores, WordCache(lambda words: pa.array(self.machine.margins(words)))
        )

    def _scores(self, margin_cache: WordCache, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        width = self.window_machine.kernel.width
        windows = Windows(words.vocabulary, words.word, words.text, width)
        word_margins = margin_cache(words.vocabulary).to_numpy()[words.word]
        features = _calibration_features(
            words.text, word_margins, windows.margins(self.window_machine), len(texts)
        )
        return pa.array(_sigmoid(features @ self.weights))


def fit_toxicity(
    texts_df: DataFrame,
    labels_df: DataFrame | None = None,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel | None:
    """Fit a model that predicts ``toxic`` from ``text``, ignoring rows where either is missing.

    ``toxic`` is a column of ``texts_df``, or of ``labels_df`` joined on ``doc_id``. Return None
    unless both the toxic and the clean texts contain words.
    """
    if labels_df is not None:
        texts_df = texts_df.select("doc_id", "text")
        labels_df = labels_df.select("doc_id", "toxic").distinct()
    sample_df, label_counts = draw_balanced_sample(
        texts_df, col("toxic").cast("boolean"), config.max_texts, labels_df
    )
    if len(label_counts) < 2:
        return None
    label_window = Window.partitionBy("label").orderBy(xxhash64("text"))
    max_chars_per_class = config.max_characters // 2
    sample = (
        sample_df.filter(F.length("text") <= max_chars_per_class)
        .withColumn("characters", F.sum(F.length("text")).over(label_window))
        .filter(col("characters") <= max_chars_per_class)
        .toArrow()
        .sort_by([("label", "ascending"), ("characters", "ascending")])
    )
    texts = sample["text"].combine_chunks()
    is_toxic = sample["label"].to_numpy()
    return fit_toxicity_sample(
        texts, is_toxic, label_counts[True] / sum(label_counts.values()), config
    )


def score_toxicity(documents_df: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is toxic, and ``predicted`` (0 or 1).

    Null or empty text scores the same as text with no suspect words. Without a model, every score
    is 0. Rows are scored independently, so duplicates and rows without an id are kept, and empty
    input returns no rows. Existing columns with these names are replaced; all others pass through.
    """
    scored_df = documents_df.withColumn(
        "score", model.score("text") if model else lit(0.0)
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on four of five label folds and score every document."""
    limit_text_batches(spark)
    documents_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold(5, 0)
    labels_df = read_table(spark, data_dir, "labels").filter(~held_out)
    scored_df = score_toxicity(documents_df, fit_toxicity(documents_df, labels_df))
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def fit_toxicity_sample(
    texts: pa.Array,
    is_toxic: np.ndarray,
    toxic_prior: float,
    config: ToxicityTrainingConfig,
) -> ToxicityModel | None:
    """Fit the model on a sample and calibrate it to ``toxic_prior``, the corpus toxicity rate."""
    sentences = pc.split_pattern_regex(texts, SENTENCE_END)
    words = split_words(sentences.flatten())
    text_ids = pc.list_parent_indices(sentences).to_numpy().astype(np.int32)[words.text]
    release_memory()
    if len(np.unique(is_toxic[text_ids])) < 2:
        return None
    sentences, witnesses = label_sentences(words, text_ids, is_toxic)
    word_svm = fit_word_svm(sentences, config.words)
    del sentences
    windows = Windows(
        words.vocabulary, words.word, text_ids, config.windows.kernel.width
    )
    witnesses = witnesses[:: 1 + len(witnesses) // config.windows.hard_words]
    window_svm = fit_window_svm(windows, witnesses, ~is_toxic[text_ids], config.windows)
    word_margins = word_svm.margins(words.vocabulary).astype(np.float32)[words.word]
    features = _calibration_features(
        text_ids, word_margins, windows.margins(window_svm), len(texts)
    )
    sample_weights = np.where(
        is_toxic, toxic_prior / is_toxic.mean(), (1 - toxic_prior) / (~is_toxic).mean()
    )
    return ToxicityModel(
        word_svm, window_svm, _platt_scaling(features, is_toxic, sample_weights)
    )


def split_words(texts: pa.Array) -> WordOccurrences:
    """Split texts into lowercase words without punctuation, so ``I.d-iot!`` becomes ``idiot``."""
    tokens = pc.utf8_split_whitespace(texts)
    dict_encoded = tokens.flatten().dictionary_encode()
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(dict_encoded.dictionary), r"[^\p{L}\p{N}]+", ""
    )
    word_ids = dict_encoded.indices.to_numpy()
    text_ids = np.repeat(
        np.arange(len(texts), dtype=np.int32), tokens.value_lengths().to_numpy()
    )
    lengths = pc.utf8_length(normalised).to_numpy()[word_ids]
    text_ids, word_ids, lengths = (
        column[lengths > 0] for column in (text_ids, word_ids, lengths)
    )

    bounds = run_bounds(np.where(lengths == 1, text_ids, -1))
    is_spelled_out = (np.diff(bounds) >= MIN_SPELLED_OUT_LETTERS) & (
        lengths[bounds[:-1]] == 1
    )
    starts = bounds[:-1][is_spelled_out]
    sizes = np.diff(bounds)[is_spelled_out]
    letters = pa.ListArray.from_arrays(
        lengths_to_offsets(sizes),
        normalised.take(word_ids[concat_ranges(starts, sizes)]),
    )
    word_ids[starts] = len(normalised) + np.arange(len(starts))

    merged = pa.concat_arrays(
        [normalised, pc.binary_join(letters, "")]
    ).dictionary_encode()
    return WordOccurrences(
        merged.dictionary, text_ids, merged.indices.to_numpy()[word_ids]
    )


def label_sentences(
    words: WordOccurrences, text_ids: np.ndarray, is_toxic: np.ndarray
) -> tuple[LabelledSentences, np.ndarray]:
    """Derive sentence labels from text labels, with ``text_ids`` mapping each word to its text.

    Return the sentences whose labels can be explained by single words, and the start index of each
    toxic sentence's witness (its highest-scoring word or phrase).
    """
    stem_scores, bigram_scores = _log_likelihood_ratios(words, text_ids, is_toxic)
    is_phrase = bigram_scores > np.maximum(
        stem_scores, np.log(len(text_ids), dtype=np.float32)
    )
    scores = np.where(is_phrase, bigram_scores, stem_scores)
    is_candidate = scores > np.log(len(words.vocabulary))
    is_candidate[argmax_per_group(text_ids, scores)] = True
    candidates = np.flatnonzero(is_candidate & is_toxic[text_ids])
    witnesses = candidates[argmax_per_group(words.text[candidates], scores[candidates])]
    train_mask = ~is_toxic[text_ids] | np.isin(
        words.text, words.text[witnesses[~is_phrase[witnesses]]]
    )
    columns = (words.text, words.word, is_toxic[text_ids], stem_scores)
    return (
        LabelledSentences(
            words.vocabulary, *(column[train_mask] for column in columns)
        ),
        witnesses,
    )


def _log_likelihood_ratios(
    words: WordOccurrences, text_ids: np.ndarray, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute toxicity log-likelihood ratios for the stem and the bigram at each word position."""
    is_first = _is_first_in_context(words.word, is_toxic[text_ids])
    first_text_ids = text_ids[is_first]
    first_word_ids = words.word[is_first]
    base_rate = is_toxic[first_text_ids].mean()
    # Assume a toxic indicator appears in clean texts at one tenth of the rate expected by chance.
    indicator_rate = 1 - (1 - base_rate) / 10
    log_ratios = np.where(
        is_toxic,
        np.log(indicator_rate / base_rate),
        np.log((1 - indicator_rate) / (1 - base_rate)),
    )

    def sum_log_ratios(keys: np.ndarray, num_keys: int) -> np.ndarray:
        packed_keys = keys.astype(np.int64) * len(is_toxic) + first_text_ids
        packed_keys.sort()
        packed_keys = packed_keys[run_bounds(packed_keys)[:-1]]
        return np.bincount(
            packed_keys // len(is_toxic),
            log_ratios[packed_keys % len(is_toxic)],
            num_keys,
        ).astype(np.float32)

    stem_scores = np.full(len(words.vocabulary), -np.inf, np.float32)
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words.vocabulary, 0, length).dictionary_encode()
        stem_ids = stems.indices.to_numpy()
        np.maximum(
            stem_scores,
            sum_log_ratios(stem_ids[first_word_ids], len(stem_scores))[stem_ids],
            out=stem_scores,
        )
    left_ids = words.word.view(np.uint32)
    right_ids = np.roll(words.word, -1).view(np.uint32)
    bigram_hashes = (left_ids * HASH_FACTOR ^ right_ids) * HASH_FACTOR >> (
        32 - PAIR_BITS
    )
    return (
        stem_scores[words.word],
        sum_log_ratios(bigram_hashes[is_first], 1 << PAIR_BITS)[bigram_hashes],
    )


def _is_first_in_context(word_ids: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Flag each centred trigram's first occurrence per class, since duplicates add no evidence."""
    context_hashes = is_toxic.astype(np.uint32)
    for shifted_ids in (np.roll(word_ids, 1), word_ids, np.roll(word_ids, -1)):
        context_hashes = (context_hashes * HASH_FACTOR) ^ shifted_ids.view(np.uint32)
    is_first = np.zeros(len(word_ids), bool)
    is_first[np.unique(context_hashes, return_index=True)[1]] = True
    return is_first


def _calibration_features(
    text_ids: np.ndarray,
    word_margins: np.ndarray,
    window_margins: np.ndarray,
    num_texts: int,
) -> np.ndarray:
    """Build per-text features: maximum margin, log-scaled sum of positive margins and intercept."""
    margins = np.maximum(word_margins, window_margins)
    is_suspect = margins > -1
    text_ids = text_ids[is_suspect]
    margins = margins[is_suspect].clip(max=1)
    max_margins = np.full(num_texts, -1.0)
    np.maximum.at(max_margins, text_ids, margins)
    log_margin_sums = np.log1p(np.bincount(text_ids, margins.clip(0), num_texts))
    return np.column_stack([max_margins, log_margin_sums, np.ones(num_texts)])


def _platt_scaling(
    features: np.ndarray, is_toxic: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression by Newton's method.

    L2 regularisation keeps the weights finite when the classes are separable.
    """
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (probs - is_toxic)) + weights
        hessian = (features.T * sample_weights * probs * (1 - probs)) @ features
        weights -= np.linalg.solve(hessian + np.eye(len(weights)), gradient)
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
