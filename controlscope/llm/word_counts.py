"""Exact corpus word counts, and a size-limited lexicon of frequent words shared with every task."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2, make_valid_utf8, octet_length

from controlscope.llm.batches import HASH_FACTOR, release_memory, iter_text_chunks

# End-of-text token. It cannot collide with a word, since words are never empty.
END_TOKEN = ""
CHUNK_BYTES = 4 << 20
SUFFIX_BYTES = 3
# Longer words are excluded from the lexicon regardless of frequency.
FREQUENT_WORD_BYTES = 64


class Tokens(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts.

    ``words`` holds the distinct words, ``places`` each token's index into ``words``, and
    ``lengths`` the number of tokens in each text.
    """

    words: pa.Array
    places: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class Lexicon:
    """The end token, then the most frequent ``words`` in descending order of their ``counts``."""

    words: pa.Array
    counts: np.ndarray

    def ranks(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in the lexicon, or -1 if absent. ``words`` must be distinct."""
        indices = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        ranks = np.full(len(words), -1)
        ranks[indices[indices >= 0]] = np.flatnonzero(indices >= 0)
        return ranks


def split_tokens(texts: pa.Array) -> Tokens:
    """Lowercase ASCII letters, split on ASCII whitespace and append the end token to each text."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), " ", ""
    )
    tokens = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
    encoded = tokens.flatten().dictionary_encode()
    return Tokens(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        tokens.value_lengths().to_numpy(),
    )


def get_suffix_classes(words: pa.Array, num_classes: int) -> np.ndarray:
    """Bucket words by a hash of their suffix, which reflects language, form and punctuation."""
    suffixes = pc.binary_slice(words.cast(pa.binary()), -SUFFIX_BYTES)
    lengths = pc.binary_length(suffixes).to_numpy()
    buffer = np.frombuffer(
        bytes(SUFFIX_BYTES) + (suffixes.buffers()[2] or b""), np.uint8
    )
    ends = np.cumsum(lengths) + SUFFIX_BYTES
    hashes = np.zeros(len(words), np.uint32)
    for offset in range(1, SUFFIX_BYTES + 1):
        hashes = (hashes + buffer[ends - offset] * (lengths >= offset)) * HASH_FACTOR
    return (hashes.astype(np.int64) * num_classes >> 32).astype(np.int32)


def count_words(texts: DataFrame, num_suffix_classes: int) -> DataFrame:
    """Return each ``word``, end token included, with its suffix class ``ending`` and ``count``."""

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, indices, _ in map(
                split_tokens, iter_text_chunks(batch["text"], CHUNK_BYTES)
            ):
                columns = [
                    words,
                    get_suffix_classes(words, num_suffix_classes),
                    np.bincount(indices),
                ]
                yield pa.record_batch(columns, ["word", "ending", "count"])
        release_memory()

    utf8_df = texts.select(make_valid_utf8("text").alias("text"))
    partial_counts = utf8_df.mapInArrow(
        count_chunks, "word string, ending int, count long"
    )
    return partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count"))


def build_lexicon(counts: DataFrame, max_words: int) -> Lexicon:
    """Build a lexicon of at most ``max_words`` words.

    The frequency cutoff comes from a histogram, which avoids sorting the full vocabulary.
    """
    bucket = floor(8 * log2("count"))
    candidates = counts.filter(octet_length("word").between(1, FREQUENT_WORD_BYTES))
    histogram = sorted(candidates.groupBy(bucket).count().collect(), reverse=True)
    cumulative_sizes = np.cumsum([size for _, size in histogram])
    top_buckets = [
        key for (key, _), size in zip(histogram, cumulative_sizes) if size < max_words
    ]
    selected = (
        candidates.filter(bucket.isin(top_buckets))
        .union(counts.filter(col("word") == END_TOKEN))
        .toArrow()
    )
    is_end = pc.field("word") == END_TOKEN
    ranked = selected.filter(~is_end).sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    words = pa.concat_arrays(
        [pa.array([END_TOKEN]), *ranked["word"].cast(pa.string()).chunks]
    )
    end_token_count = sum(selected.filter(is_end)["count"].to_pylist())
    return Lexicon(words, np.append(end_token_count, ranked["count"].to_numpy()))
