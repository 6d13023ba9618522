"""Score texts by their probability under a neural language model trained on the full corpus.

The network predicts *symbols*. Each frequent word has a dedicated symbol. All other words share one
symbol per suffix class, within which probability is proportional to their smoothed counts. Every
word in the corpus therefore has its own probability, an unseen word has a small one, and they sum
to 1 for any context.

Training uses every token. Texts are assigned pseudo-randomly to rounds, and each round is split
into shards of bounded size (the ``lane`` column). Each shard trains a copy of the weights, and the
next round starts from their average. Word counts remain a distributed table: each task keeps the
counts of frequent words in memory, and the rare words in each text are looked up with a join.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    monotonically_increasing_id,
)

from controlscope.llm.batches import (
    to_binary_array,
    limit_text_batches,
    map_texts,
    lengths_to_offsets,
)
from controlscope.llm.corpus import in_fold, lot, deduplicate_by_key, read_table
from controlscope.llm.log_bilinear import OptimizerConfig, Network, Weights, train
from controlscope.llm.word_counts import (
    CHUNK_BYTES,
    Lexicon,
    count_words,
    get_suffix_classes,
    build_lexicon,
    split_tokens,
)
from controlscope.operators.joins import lookup
from controlscope.sources.workspace import Scratch, materialize

SYMBOL_DTYPE = np.dtype("<u2")
# Number of tasks that pre-aggregate the trained weights before the final sum on the driver.
NUM_MERGE_TASKS = 8
WEIGHT_SUMS_SCHEMA = "tokens long, weighted binary"
TEXT_STATS_SCHEMA = """struct<
    n_tokens: long, held: long, log_counts: double, log_context: double, rare: array<string>
>"""


@dataclass(frozen=True)
class LanguageModelConfig:
    """Architecture and training hyperparameters for a language model.

    The top ``own_words`` words get dedicated symbols; the rest map to ``endings`` suffix classes.
    Only the top ``context_words`` remain distinct when used as context. ``features`` is the
    embedding dimension, and ``smoothing`` is added to every count. Training runs for ``rounds``
    rounds on shards of about ``lane_tokens`` tokens. Each task keeps the counts of ``held_words``
    words in memory, which should be at least ``own_words``.
    """

    own_words: int = 16_384
    context_words: int = 1024
    endings: int = 512
    features: int = 16
    smoothing: float = 0.1
    rounds: int = 4
    lane_tokens: int = 1 << 20
    held_words: int = 1 << 18
    descent: OptimizerConfig = OptimizerConfig()

    def __post_init__(self) -> None:
        if self.endings + self.own_words > np.iinfo(SYMBOL_DTYPE).max:
            raise ValueError(
                "the own words and endings together must fit into two bytes"
            )


@dataclass(frozen=True)
class SymbolVocabulary:
    """The model's symbols: ``endings`` suffix classes, followed by the top ``lexicon`` words.

    For each symbol, ``masses`` holds the total smoothed count of its words and ``contexts`` holds
    its context ID.
    """

    lexicon: Lexicon
    endings: int
    masses: np.ndarray
    contexts: np.ndarray

    def symbols(self, words: pa.Array, ranks: np.ndarray) -> np.ndarray:
        """Map each word to its symbol, given its rank in the lexicon."""
        has_dedicated_symbol = (ranks >= 0) & (self.endings + ranks < len(self.masses))
        symbols = np.where(
            has_dedicated_symbol,
            self.endings + ranks,
            get_suffix_classes(words, self.endings),
        )
        return symbols.astype(SYMBOL_DTYPE)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text's symbols as a single binary value."""
        words, word_indices, lengths = split_tokens(texts)
        symbols = self.symbols(words, self.lexicon.ranks(words))
        return to_binary_array(symbols[word_indices], lengths_to_offsets(lengths))

    def before(self, symbols: np.ndarray) -> np.ndarray:
        """Return the two preceding context IDs for each symbol in concatenated texts.

        The context at the start of each text is padded with end tokens.
        """
        end_symbol = SYMBOL_DTYPE.type(self.endings)
        prev_ids = np.append(end_symbol, self.contexts[symbols[:-1]])
        return np.column_stack(
            [
                prev_ids,
                np.where(prev_ids == end_symbol, end_symbol, np.roll(prev_ids, 1)),
            ]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model, with the ``counts`` of its ``distinct`` words, which sum to ``tokens``."""

    counts: DataFrame
    tokens: int
    distinct: int
    smoothing: float
    alphabet: SymbolVocabulary
    network: Network


def fit_language_model(
    documents: DataFrame, modelling: LanguageModelConfig = LanguageModelConfig()
) -> LanguageModel:
    """Fit a language model on the full ``text`` of every document, treating null as empty.

    Word counts include duplicate rows, while the network trains on the output of
    ``deduplicate_by_key``. The result is independent of the input partitioning. Empty input
    produces a model with no known words. Other columns are ignored.
    """
    texts = documents.select("doc_id", "text")
    counts_df = materialize(count_words(texts, modelling.endings))
    token_counts, distinct_counts = np.zeros((2, modelling.endings), np.int64)
    for suffix_class, *class_counts in (
        counts_df.groupBy("ending").agg(F.sum("count"), count("*")).collect()
    ):
        token_counts[suffix_class], distinct_counts[suffix_class] = class_counts
    lexicon = build_lexicon(counts_df, modelling.held_words)
    # Reserve probability mass for one unseen word in each suffix class.
    alphabet = _build_symbol_vocabulary(
        lexicon, token_counts + modelling.smoothing * (distinct_counts + 1), modelling
    )
    weights = _train(
        deduplicate_by_key(texts, "doc_id", "text"),
        alphabet,
        token_counts.sum(),
        modelling,
    )
    network = Network.of(weights, alphabet.masses / alphabet.masses.sum())
    totals = (int(token_counts.sum()), int(distinct_counts.sum()))
    return LanguageModel(counts_df, *totals, modelling.smoothing, alphabet, network)


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each ``doc_id`` with ``score``, the log10 probability of its text and end token.

    ``n_known`` is how many of its ``n_tokens`` were seen among the model's ``train_tokens``.
    ``base_score`` is the smoothed unigram score, so the difference is the contribution of context.

    A null or empty text consists of just the end token, and long texts are not truncated. Rows are
    scored independently, so duplicates and rows with a null ID are preserved. Empty input returns
    no rows. Other columns are ignored.
    """
    smoothing = model.smoothing
    compute_stats = partial(
        _compute_text_stats, model.alphabet, model.network, smoothing
    )
    stats_col = map_texts(
        "text", lambda: compute_stats, TEXT_STATS_SCHEMA, CHUNK_BYTES
    ).alias("reading")
    # Materialize the generated IDs with their rows so they stay stable if a task is lost later.
    row_id = monotonically_increasing_id().alias("row")
    stats_df = materialize(
        documents.select("doc_id", stats_col).select("doc_id", row_id, "reading.*")
    )

    rare_words_df = stats_df.select("row", explode("rare").alias("word"))
    log_count_gain = F.sum(log10(1 + col("count") / smoothing)).alias("gain")
    rare_counts_df = lookup(
        rare_words_df,
        model.counts.select("word", "count"),
        ["word"],
        "inner",
        small=False,
    )
    rare_stats_df = rare_counts_df.groupBy("row").agg(
        count("*").alias("known"), log_count_gain
    )
    n_tokens = col("n_tokens")
    log_counts = col("log_counts") + coalesce("gain", lit(0))
    log_total = math.log10(model.tokens + smoothing * (model.distinct + 1))
    return stats_df.join(rare_stats_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("held") + coalesce("known", lit(0))).alias("n_known"),
        lit(model.tokens).cast("long").alias("train_tokens"),
        (log_counts - n_tokens * log_total).alias("base_score"),
        (log_counts + col("log_context")).alias("score"),
    )


def held_out() -> Column:
    """Return a predicate for the 10% of documents held out from training for evaluation."""
    return in_fold(10, 0)


def run_lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on 90% of the documents and score all of them."""
    limit_text_batches(spark)
    documents = read_table(spark, data_dir, "documents")
    scored_df = score_texts(
        documents, fit_language_model(documents.filter(~held_out()))
    )
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), *scored_df.columns[1:]
    )


def _build_symbol_vocabulary(
    lexicon: Lexicon, suffix_masses: np.ndarray, modelling: LanguageModelConfig
) -> SymbolVocabulary:
    """Give the top words dedicated symbols and subtract their mass from their suffix classes."""
    num_classes = modelling.endings
    suffix_classes = get_suffix_classes(
        lexicon.words[: modelling.own_words], num_classes
    )
    counts = lexicon.counts[: modelling.own_words]
    word_masses = counts + modelling.smoothing
    masses = np.append(
        suffix_masses
        - np.bincount(suffix_classes, word_masses * (counts > 0), num_classes),
        word_masses,
    )
    context_ids = np.arange(len(masses), dtype=SYMBOL_DTYPE)
    context_ids[num_classes + modelling.context_words :] = suffix_classes[
        modelling.context_words :
    ]
    return SymbolVocabulary(lexicon, num_classes, masses, context_ids)


def _train(
    texts: DataFrame,
    alphabet: SymbolVocabulary,
    num_tokens: int,
    modelling: LanguageModelConfig,
) -> Weights:
    dimensions = (
        int(alphabet.contexts.max()) + 1,
        len(alphabet.masses),
        modelling.features,
    )
    weights = Weights.initial(*dimensions)
    num_shards = 1 + int(num_tokens) // (modelling.rounds * modelling.lane_tokens)
    encoded_df = texts.select(
        "doc_id",
        floor(lot("lane", "doc_id") * num_shards).alias("lane"),
        map_texts("text", lambda: alphabet.encode, "binary", CHUNK_BYTES).alias(
            "symbols"
        ),
        floor(lot("round", "doc_id") * modelling.rounds).alias("round"),
    )
    num_partitions = min(
        num_shards, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    with Scratch(texts.sparkSession) as scratch:
        staged_df = scratch.store(encoded_df, "round")
        for round_index in range(modelling.rounds):
            train_partition = partial(
                _train_shards, weights, alphabet, modelling.descent
            )
            weight_sums_df = (
                staged_df.filter(col("round") == round_index)
                .repartitionById(num_partitions, col("lane").cast("int"))
                .sortWithinPartitions("lane", "doc_id")
                .mapInArrow(train_partition, WEIGHT_SUMS_SCHEMA)
                .repartition(min(num_partitions, NUM_MERGE_TASKS))
                .mapInArrow(_merge_weight_batches, WEIGHT_SUMS_SCHEMA)
            )
            for round_tokens, weighted_sum in _decode_weight_sums(
                _merge_weight_batches(weight_sums_df.toArrow().to_batches())
            ):
                weights = weights.refilled(weighted_sum / round_tokens)
    return weights


def _train_shards(
    start: Weights,
    alphabet: SymbolVocabulary,
    descent: OptimizerConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def train_shard(shard: Iterable[dict]) -> tuple[int, np.ndarray]:
        symbols = np.frombuffer(b"".join(row["symbols"] for row in shard), SYMBOL_DTYPE)
        weights = train(start, alphabet.before(symbols), symbols, descent)
        return len(symbols), weights.flat().astype(float) * len(symbols)

    rows = (row for batch in batches for row in batch.to_pylist())
    return _reduce_weight_sums(
        train_shard(shard) for _, shard in groupby(rows, itemgetter("lane"))
    )


def _merge_weight_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return _reduce_weight_sums(_decode_weight_sums(batches))


def _decode_weight_sums(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    return ((row["tokens"], np.frombuffer(row["weighted"])) for row in rows)


def _reduce_weight_sums(
    partial_sums: Iterable[tuple[int, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Sum token counts and token-weighted model weights into one row, if there are any tokens."""
    total_tokens, weighted_sum = 0, 0
    for num_tokens, partial_sum in partial_sums:
        total_tokens = total_tokens + num_tokens
        weighted_sum = weighted_sum + partial_sum
    if total_tokens:
        yield pa.record_batch(
            {"tokens": [total_tokens], "weighted": [weighted_sum.tobytes()]}
        )


def _compute_text_stats(
    alphabet: SymbolVocabulary, network: Network, smoothing: float, texts: pa.Array
) -> pa.Array:
    """Return each text's ``rare`` words and its scoring statistics, treating those words as unseen.

    A token's probability is its smoothed count times (symbol probability / symbol mass). The logs
    of the two factors are summed separately.
    """
    words, word_indices, lengths = split_tokens(texts)
    ranks = alphabet.lexicon.ranks(words)
    offsets = lengths_to_offsets(lengths)
    symbols = alphabet.symbols(words, ranks)[word_indices]
    counts = np.where(ranks >= 0, alphabet.lexicon.counts[ranks], 0)
    log_context = network.log_probabilities(alphabet.before(symbols), symbols)
    log_context -= np.log(alphabet.masses)[symbols]
    rare_positions = np.flatnonzero((ranks < 0)[word_indices])
    columns = {
        "n_tokens": lengths.astype(np.int64),
        "held": np.add.reduceat(
            (counts > 0)[word_indices], offsets[:-1], dtype=np.int64
        ),
        "log_counts": np.add.reduceat(
            np.log10(counts + smoothing)[word_indices], offsets[:-1]
        ),
        "log_context": np.add.reduceat(log_context, offsets[:-1]) / math.log(10),
        "rare": pa.ListArray.from_arrays(
            np.searchsorted(rare_positions, offsets),
            words.take(word_indices[rare_positions]),
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
