"""Exact quantiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from controlscope.operators.joins import lookup
from controlscope.operators.sequences import Sequences


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, **probabilities: float
) -> DataFrame:
    """Compute per-group quantiles of non-null ``value_col``, one column per named probability.

    Quantile q lies at zero-based position q * (n - 1) and is interpolated linearly. Spark's
    built-in ``percentile`` holds all of a group's values in one task; this ranks them across tasks
    and selects the two values around each position. Groups with only null values are omitted.
    """
    non_null_df = df.filter(col(value_col).isNotNull())
    ranked_df = Sequences(non_null_df, keys, [value_col]).running_totals(
        _through=col("copies")
    )
    group_sizes = non_null_df.groupBy(*keys).agg(count("*").alias("_size"))

    def value_at(position: Column) -> Column:
        return F.min(when(col("_through") > position, col(value_col)))

    def compute_quantile(q: float) -> Column:
        position = (col("_size") - 1) * q
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    return (
        lookup(
            ranked_df,
            group_sizes,
            keys,
            "inner",
            nulls_match=True,
            skewed_like=non_null_df,
        )
        .groupBy(*keys, "_size")
        .agg(*(compute_quantile(q).alias(name) for name, q in probabilities.items()))
        .drop("_size")
    )
