"""PCA whitening of embeddings, using covariances that are exact until the final division.

Vectors are quantised to integers. For n vectors that sum to S, the centred values u = n * x - S are
also integers. Tasks compute exact sums of squares for each dimension and for the sum of each pair
of dimensions, and the polarisation identity

    cov(a, b) = (var(a + b) - var(a) - var(b)) / 2

recovers the full covariance matrix from these variances. There is no cancellation error and
summation order is irrelevant, so the fit is bit-identical for any partitioning. Vectors are never
shuffled: each task emits one partial sum per pair of dimensions.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_size, broadcast, col, get, posexplode

from controlscope.llm.batches import to_list_array, group_by_key
from controlscope.llm.corpus import read_table
from controlscope.llm.vectors import Quantiser
from controlscope.sources.tables import create_local_df
from controlscope.sources.workspace import materialize

# Batch size and limb width are chosen so that summing the squared limb-pair sums fits in a long.
ROW_BATCH_SIZE = 1024
LIMB_BITS = 25
# Partial sums are split into digits of this width, which Spark can sum over two billion tasks.
DIGIT_BITS = 32
# Spark's maximum decimal precision.
DECIMAL_DIGITS = 38
DEFAULT_QUANTISER = Quantiser(scale=1024, zero=100_000)


class Mean(NamedTuple):
    """Exact mean of integer vectors, stored as their ``count`` and per-dimension ``sums``."""

    count: int
    sums: np.ndarray

    def centred(self, matrix: np.ndarray) -> np.ndarray:
        """Return ``count * matrix - sums`` exactly, using Python ints if int64 could overflow."""
        shifted = matrix - (self.sums // self.count).astype(np.int64)
        dtype = (
            np.int64
            if (int(np.abs(shifted).max()) + 1) * self.count < 1 << 63
            else object
        )
        return shifted.astype(dtype) * self.count - (self.sums % self.count).astype(
            dtype
        )


@dataclass(frozen=True)
class Axes:
    """Principal axes for one vector length, stored as columns in descending order of variance."""

    mean: Mean
    covariance: np.ndarray
    variances: np.ndarray
    directions: np.ndarray

    @classmethod
    def of(cls, mean: Mean, covariance: np.ndarray) -> "Axes":
        """Compute the principal axes by eigendecomposition of ``covariance``.

        Each direction is oriented so that its largest-magnitude entry is positive. Variances within
        rounding error are set to zero.
        """
        variances, directions = (
            array[..., ::-1] for array in np.linalg.eigh(covariance)
        )
        tolerance = len(variances) * np.finfo(float).eps * variances[0]
        largest_entries = directions[
            np.abs(directions).argmax(axis=0), np.arange(len(variances))
        ]
        variances = np.where(variances > tolerance, variances, 0)
        return cls(mean, covariance, variances, directions * np.sign(largest_entries))

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each axis."""
        return self.variances / (np.trace(self.covariance) or 1)

    def whitened(self, matrix: np.ndarray, components: int | None) -> np.ndarray:
        """Project the rows onto the first ``components`` axes and scale to unit variance."""
        stddev = np.sqrt(self.variances[:components])
        projection = self.directions[:, :components] / np.where(
            stddev > 0, stddev, np.inf
        )
        return (self.mean.centred(matrix) / self.mean.count).astype(float) @ projection


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening transform: the quantiser and the principal axes per vector length."""

    grid: Quantiser
    axes: dict[int, Axes]


def fit_whitening(
    embeddings: DataFrame, grid: Quantiser = DEFAULT_QUANTISER
) -> Whitening:
    """Fit a whitening transform in two passes over every ``embedding`` that can be quantised.

    Each vector length is fitted separately. Rows are not deduplicated, and empty input produces no
    axes. Axes with equal variance form an arbitrary orthogonal basis of their subspace.
    """

    def compute_sums_and_count(matrix: np.ndarray) -> np.ndarray:
        high, low = (
            half.sum(axis=0).astype(object) for half in np.divmod(matrix, 1 << 32)
        )
        return np.append((high << 32) + low, len(matrix))

    def sum_centred_squares(matrix: np.ndarray) -> np.ndarray:
        return squared_pair_sums(means[matrix.shape[1]].centred(matrix))

    sums = _exact_totals(embeddings, grid, compute_sums_and_count)
    means = {length: Mean(totals[-1], totals[:-1]) for length, totals in sums.items()}
    axes = {
        length: Axes.of(means[length], covariance_from_squares(totals, means[length]))
        for length, totals in _exact_totals(
            embeddings, grid, sum_centred_squares
        ).items()
    }
    return Whitening(grid, axes)


def whiten(
    embeddings: DataFrame, whitening: Whitening, components: int | None = None
) -> DataFrame:
    """Add ``whitened`` (the first ``components`` coordinates, or all if None) and ``deviation``.

    ``deviation`` is the exact squared distance from the mean, multiplied by the squared count. Its
    38 digits suffice for a quadrillion unit vectors; it is null on overflow. Zero-variance axes
    produce the coordinate 0.

    Rows are dropped if their vector is null or empty, has an entry that is null or cannot be
    quantised, or has a length not seen during fitting. Rows are transformed independently, so
    duplicates and rows without an id are kept, and empty input produces no rows. Existing columns
    with these two names are overwritten; all others pass through.
    """

    def transform(matrix: np.ndarray) -> pa.Array:
        if not (axes := whitening.axes.get(matrix.shape[1])):
            return pa.nulls(len(matrix))
        columns = [
            to_list_array(axes.whitened(matrix, components)),
            _squared_deviations(axes.mean, matrix),
        ]
        return pa.StructArray.from_arrays(columns, ["whitened", "deviation"])

    result_type = (
        f"struct<whitened: array<double>, deviation: decimal({DECIMAL_DIGITS})>"
    )
    result_struct = whitening.grid.map(transform, result_type)
    df = embeddings.withColumn("whitened", result_struct).dropna(subset="whitened")
    return df.withColumns(
        {name: col("whitened")[name] for name in ("whitened", "deviation")}
    )


def whitening_report(
    embeddings: DataFrame, whitening: Whitening, components: int = 8
) -> DataFrame:
    """Explode the output of ``whiten`` to one row per ``component`` and add fit diagnostics.

    ``n`` is the number of fitted vectors and ``explained`` is the explained variance ratio.
    ``identity_error`` is the maximum absolute difference between the recomputed covariance of the
    whitened rows and the identity matrix; it is 1 if too few distinct vectors leave an axis with
    zero variance. ``deviation`` is cast to long, so it overflows to null from a few million vectors
    upwards; ``wide_deviation`` keeps full precision.
    """
    length = array_size("embedding").alias("length")
    whitened_df = materialize(
        whiten(embeddings, whitening, components).select(
            "vec_id", length, "deviation", "whitened"
        )
    )
    errors = _identity_errors(whitened_df, components)
    stats = [
        (length, index, axes.mean.count, ratio, errors.get(length))
        for length, axes in whitening.axes.items()
        for index, ratio in enumerate(axes.explained[:components].tolist())
    ]
    schema = "length int, place int, n long, explained double, identity_error double"
    exploded_df = whitened_df.select(
        "*", posexplode("whitened").alias("place", "value")
    )
    # Small enough to broadcast: one row per vector length and component.
    stats_df = broadcast(create_local_df(embeddings.sparkSession, stats, schema))
    return exploded_df.join(stats_df, ["length", "place"]).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        "n",
        col("deviation").try_cast("long").alias("deviation"),
        col("value").alias("whitened"),
        "explained",
        "identity_error",
        col("deviation").alias("wide_deviation"),
    )


def run_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all embeddings and report the first eight whitened components of each."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return whitening_report(embeddings, fit_whitening(embeddings))


def squared_pair_sums(values: np.ndarray) -> np.ndarray:
    """Return exact sums of squares over the rows, in upper-triangular order.

    Entry (i, i) covers column i alone; entry (i, j) covers the sum of columns i and j.
    """
    limbs = []
    while np.abs(values).max() >> LIMB_BITS:
        limbs.append(values & (1 << LIMB_BITS) - 1)
        values = values >> LIMB_BITS
    limbs_by_column = np.array([*limbs, values], np.int64).transpose(2, 0, 1).copy()
    products = []
    for column, column_limbs in enumerate(limbs_by_column):
        sums = limbs_by_column[column:] + column_limbs
        sums[0] = column_limbs
        products.append(np.einsum("pan,pbn->pab", sums, sums))
    shifts = np.arange(len(limbs) + 1).astype(object) * LIMB_BITS
    return (np.concatenate(products).astype(object) << shifts + shifts[:, None]).sum(
        axis=(1, 2)
    )


def covariance_from_squares(squares: np.ndarray, mean: Mean) -> np.ndarray:
    """Recover the covariance matrix from the ``squared_pair_sums`` of all centred vectors."""
    i, j = np.triu_indices(len(mean.sums))
    diagonal = squares[i == j]
    doubled = np.where(i == j, 2 * squares, squares - diagonal[i] - diagonal[j])
    covariance = np.empty((len(diagonal), len(diagonal)))
    covariance[i, j] = covariance[j, i] = doubled / (2 * mean.count**3)
    return covariance


def _exact_totals(
    embeddings: DataFrame,
    grid: Quantiser,
    sum_batch: Callable[[np.ndarray], np.ndarray],
) -> dict[int, np.ndarray]:
    """Sum the arbitrary-precision integers returned by ``sum_batch`` for each vector length."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for _, matrix in grid.matrices(batch["embedding"]):
                chunks = np.split(
                    matrix, range(ROW_BATCH_SIZE, len(matrix), ROW_BATCH_SIZE)
                )
                totals[matrix.shape[1]] = sum(
                    map(sum_batch, chunks), totals.get(matrix.shape[1], 0)
                )
        for length, total in totals.items():
            last_pos = int(np.abs(total).max()).bit_length() // DIGIT_BITS
            for pos in range(last_pos + 1):
                # The most significant digit carries the sign.
                digit = total >> pos * DIGIT_BITS & (
                    -1 if pos == last_pos else (1 << DIGIT_BITS) - 1
                )
                columns = np.broadcast_arrays(
                    length, np.arange(len(total)), pos, digit.astype(int)
                )
                yield pa.record_batch(
                    list(columns), ["length", "entry", "place", "digit"]
                )

    schema = "length long, entry long, place long, digit long"
    digits_df = embeddings.select("embedding").mapInArrow(aggregate_partition, schema)
    digit_sums = digits_df.groupBy("length", "entry", "place").sum("digit").toArrow()
    lengths, entries, positions, sums = (
        column.to_numpy() for column in digit_sums.columns
    )
    values = sums.astype(object) << positions.astype(object) * DIGIT_BITS
    totals_by_length = {}
    for length, indices in group_by_key(lengths, np.arange(len(digit_sums))).items():
        totals_by_length[length] = np.zeros(entries[indices].max() + 1, object)
        np.add.at(totals_by_length[length], entries[indices], values[indices])
    return totals_by_length


def _identity_errors(df: DataFrame, components: int) -> dict[int, float]:
    """Return the maximum absolute entry of ``cov(whitened) - I`` for each ``length``.

    The values are already centred, so plain sums lose no precision. Unlike the equivalent
    ``covar_pop`` calls, their aggregation buffer is small enough for whole-stage code generation.
    """

    def mean(value: Column) -> Column:
        return F.sum(value) / F.count("*")

    values = [get("whitened", index) for index in range(components)]
    errors = (
        F.abs(mean(a * b) - mean(a) * mean(b) - int(a is b))
        for a, b in combinations_with_replacement(values, 2)
    )
    return dict(df.groupBy("length").agg(array_max(F.array(*errors))).collect())


def _squared_deviations(mean: Mean, matrix: np.ndarray) -> pa.Array:
    centred = mean.centred(matrix)
    if int(np.abs(centred).max()) ** 2 * centred.shape[1] >> 63:
        centred = centred.astype(object)
    squares = (centred * centred).sum(axis=1).tolist()
    limit = 10**DECIMAL_DIGITS
    return pa.array(
        [n if n < limit else None for n in squares], pa.decimal128(DECIMAL_DIGITS)
    )
