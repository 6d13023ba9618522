"""Utilities for working with embeddings as DataFrame columns and NumPy matrices."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, exists, forall
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from controlscope.llm.batches import group_by_key
from controlscope.llm.corpus import deduplicate_by_key

# The rounding error of a cosine varies with its position in a matrix product, but is far smaller.
ROUNDING_TOLERANCE = 1e-12
PAIR_BATCH_SIZE = 1 << 13
# Maximum distance from the zero point, so the difference of two quantised values fits in a long.
MAX_QUANTISED_MAGNITUDE = 1 << 61


@dataclass(frozen=True)
class Quantiser:
    """Quantises each component c to the long ``floor(scale * c) + zero`` for exact arithmetic.

    A component cannot be quantised if it is null or non-finite, or if its scaled magnitude reaches
    ``MAX_QUANTISED_MAGNITUDE``.
    """

    scale: int
    zero: int = 0

    def matrices(self, vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (row indices, quantised matrix) for each vector length.

        Vectors that are null, empty or cannot be fully quantised are skipped.
        """
        lengths = vectors.value_lengths().fill_null(0).to_numpy()
        for length, indices in group_by_key(
            lengths[lengths > 0], np.flatnonzero(lengths)
        ).items():
            components = vectors.take(indices).flatten().to_numpy(zero_copy_only=False)
            matrix = components.astype(np.float64).reshape(-1, length)
            if (
                valid := (np.abs(matrix) < MAX_QUANTISED_MAGNITUDE / self.scale).all(
                    axis=1
                )
            ).any():
                yield indices[valid], np.floor(matrix[valid] * self.scale).astype(
                    np.int64
                ) + self.zero

    def map(self, func: Callable[[np.ndarray], pa.Array], result_type: str) -> Column:
        """Apply ``func`` to quantised ``embedding`` matrices; skipped vectors give null."""
        arrow_type = to_arrow_type(DataType.fromDDL(result_type))

        def apply(vectors: pa.Array) -> pa.Array:
            results = [pa.nulls(1, arrow_type)]
            result_indices = np.zeros(len(vectors), np.int64)
            for indices, matrix in self.matrices(vectors):
                result_indices[indices] = sum(map(len, results)) + np.arange(
                    len(indices)
                )
                results.append(func(matrix).cast(arrow_type))
            return pa.concat_arrays(results).take(result_indices)

        # Marked nondeterministic so the optimizer does not copy the UDF into filters on its result.
        return arrow_udf(apply, result_type).asNondeterministic()("embedding")


def select_embeddings(embeddings: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``vec_id``, ``embedding`` and ``extra_columns``, then apply ``deduplicate_by_key``."""
    df = embeddings.select(col("vec_id").cast("long"), "embedding", *extra_columns)
    return deduplicate_by_key(df, *df.columns)


def is_valid_embedding() -> Column:
    """Check that ``embedding`` is non-null, non-zero and has only finite components."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    return (is_finite & exists("embedding", lambda value: value != 0)).eqNullSafe(True)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to the rows of a float64 matrix.

    Each row is scaled by a power of two, which preserves cosine similarity and keeps its squares
    within floating-point range.
    """
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def pair_cosines(
    left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Return the cosine similarity of ``left[i]`` and ``right[j]``, bit-identical in any batch."""
    cosines = np.empty(len(i))
    for start in range(0, len(i), PAIR_BATCH_SIZE):
        batch = slice(start, start + PAIR_BATCH_SIZE)
        a, b = left[i[batch]], right[j[batch]]
        cosines[batch] = (a * b).sum(axis=1) / np.sqrt(
            (a * a).sum(axis=1) * (b * b).sum(axis=1)
        )
    return cosines
