"""NumPy and Arrow helpers for processing size-bounded batches inside Spark tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

ArrayFunction = Callable[[pa.Array], pa.Array]

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
# Per-row overhead added to each text's length, so a chunk's row count is bounded too.
ROW_BYTES = 64
# 2^32 divided by the golden ratio, the standard constant for multiplicative hashing.
HASH_FACTOR = np.uint32(0x9E3779B1)


class SparseRows(NamedTuple):
    """CSR matrix: row ``i`` spans ``offsets[i]:offsets[i + 1]`` of ``features`` and ``values``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def row_sums(self, entries: np.ndarray) -> np.ndarray:
        """Sum ``entries`` by row, given one scalar or vector per stored entry."""
        sums = np.zeros((len(self.offsets) - 1, *entries.shape[1:]))
        non_empty = np.diff(self.offsets) > 0
        sums[non_empty] = np.add.reduceat(entries, self.offsets[:-1][non_empty])
        return sums


def limit_text_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to ``BATCH_BYTES``, unless a limit is already configured.

    With Spark's default, each batch of documents uses hundreds of megabytes of off-heap executor
    memory. Entry points call this; the operators themselves never change the session config.
    """
    spark.conf.set(
        BATCH_BYTES_CONFIG_KEY, spark.conf.get(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))
    )


def map_texts(
    text: Column | str,
    make_transform: Callable[[], ArrayFunction],
    result_type: str,
    chunk_bytes: int,
) -> Column:
    """Map each text to a value, using the function that ``make_transform`` builds once per task.

    Invalid UTF-8 bytes are read as replacement characters.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for batch in batches:
            if transform is None:
                transform = make_transform()
                release_memory()
            yield from map(transform, iter_text_chunks(batch, chunk_bytes))
        del transform
        release_memory()

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in filters on its result.
    return arrow_udf(apply, result_type).asNondeterministic()(make_valid_utf8(text))


def release_memory() -> None:
    """Release unused memory to the OS, so long-lived workers do not stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_text_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``chunk_bytes``, without splitting any text.

    Nulls become empty strings.
    """
    texts = texts.fill_null("")
    end_offsets = np.cumsum(
        pc.binary_length(texts).to_numpy() + ROW_BYTES, dtype=np.int64
    )
    for start, end in pairwise(run_bounds(end_offsets // chunk_bytes)):
        yield texts[start:end]


def code_points(texts: list[str]) -> np.ndarray:
    """Return the Unicode code points of the concatenated texts."""
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def group_by_key(keys: np.ndarray, values: np.ndarray) -> dict[int, np.ndarray]:
    """Group values by key, preserving their order within each group."""
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    return {
        keys[start].item(): values[start:end]
        for start, end in pairwise(run_bounds(keys))
    }


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(np.arange(num_rows + 1) * num_cols, matrix.ravel())


def to_binary_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the ids between each pair of consecutive offsets into one Arrow binary value."""
    buffers = [
        None,
        pa.py_buffer((offsets * ids.itemsize).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class WordCache:
    """Cache for an expensive per-word function, which is evaluated only for cache misses.

    The cache is cleared once it exceeds ``max_bytes``, which affects performance but not results.
    """

    def __init__(self, compute: ArrayFunction, max_bytes: int = 32 << 20):
        self._compute = compute
        self._max_bytes = max_bytes
        self._forget()

    def __call__(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._values.nbytes > self._max_bytes:
            self._forget()
        # Build the hash table from the requested words and probe it with the much larger cache.
        requested = words.cast(pa.string()).dictionary_encode()
        matches = (
            pc.index_in(self._words, requested.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(requested.dictionary), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = requested.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, misses])
        self._values = pa.concat_arrays([self._values, self._compute(misses)])
        return self._values.take(cache_indices[requested.indices.to_numpy()])

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._values = self._compute(self._words)
