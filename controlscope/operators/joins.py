"""Skew-aware joins between a large DataFrame and a lookup table of unknown size."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from controlscope.operators.skew import hot_values

BROADCAST_SETTING = "spark.controlscope.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20


def fits_broadcast(table: DataFrame, size_factor: float = 1) -> bool:
    """Check if ``table``'s uncompressed size times ``size_factor`` fits the broadcast limit."""
    limit = int(
        table.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    fixed_bytes = lit(8 * (len(table.columns) + 2)).cast("long")
    [(total_bytes,)] = table.agg(
        F.sum(sum(_variable_column_sizes(table), fixed_bytes))
    ).collect()
    return (total_bytes or 0) * size_factor <= limit


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    small: bool | None = None,
    skewed_like: DataFrame | None = None,
    few_matches: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``table`` on ``keys``, handling any skew in ``rows``.

    The join keys must have the same names and types on both sides. ``how`` is left, inner,
    left_semi or left_anti. A table within the broadcast limit is broadcast, so ``rows`` is not
    shuffled. Otherwise both sides are shuffled and the hot keys of ``rows`` are salted.

    The size check evaluates ``table`` an extra time; to skip it, set ``small`` to False or to an
    earlier result of ``fits_broadcast``. Hot key detection evaluates ``rows`` an extra time; if
    ``rows`` is the output of a shuffle, pass its input, with the same keys, as ``skewed_like``.

    Set ``few_matches`` if no key is frequent in ``table``. If its size per partition is within the
    broadcast limit, a shuffled hash join is then used to avoid buffering and sorting ``rows``.
    """
    if small is None:
        small = fits_broadcast(table)
    skew_df = rows if skewed_like is None else skewed_like
    if nulls_match:
        key_struct = struct(*keys)
        rows, table, skew_df = (
            df.withColumn("_key", key_struct) for df in (rows, table, skew_df)
        )
        options = {"small": small, "skewed_like": skew_df, "few_matches": few_matches}
        return lookup(rows, table.drop(*keys), ["_key"], how, **options).drop("_key")
    if small:
        return rows.join(broadcast(table), list(keys), how)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if few_matches and fits_broadcast(table, 1 / num_partitions):
        table = table.hint("shuffle_hash")
    return salted_join(rows, table, list(keys), how, find_hot_keys(skew_df, keys))


def shuffled_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run ``lookup`` as a sort-merge join, which also prevents Spark from auto-broadcasting."""
    return lookup(rows, table.hint("merge"), keys, how, small=False)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each hot key's hash to its salt count. Empty for streams, which cannot be sampled."""
    return {} if rows.isStreaming else hot_values(rows, xxhash64(*keys))


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str,
    hot_keys: dict[int, int],
) -> DataFrame:
    """Join with the hot keys of ``rows`` salted, replicating their ``table`` rows for each salt."""
    if not hot_keys:
        return rows.join(table, keys, how)
    if rows.select(keys).dtypes != table.select(keys).dtypes:
        raise TypeError(f"both sides must have the same types for {keys}")
    salt_count = _salt_count(xxhash64(*keys), hot_keys)
    # Salt by partition id: unlike a random number it is stable across task retries, and unlike
    # a row hash it also distributes duplicate rows.
    salted_df = rows.withColumn("_salt", spark_partition_id() % salt_count)
    replicated_df = table.withColumn("_salt", explode(sequence(lit(0), salt_count - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _salt_count(key_hash: Column, hot_keys: dict[int, int]) -> Column:
    """Return a key's salt count, rounded up to a power of two so a few ``isin`` checks suffice."""
    hashes_by_count = defaultdict(list)
    for hash_value, num_salts in hot_keys.items():
        hashes_by_count[1 << (num_salts - 1).bit_length()].append(hash_value)
    counts = (
        when(key_hash.isin(hashes), count) for count, hashes in hashes_by_count.items()
    )
    return coalesce(*counts, lit(1))


def _variable_column_sizes(table: DataFrame) -> list[Column]:
    variable_width_types = StringType | BinaryType | ArrayType | MapType | StructType
    return [
        coalesce(octet_length(col(field.name).cast("string")), lit(0))
        for field in table.schema
        if isinstance(field.dataType, variable_width_types)
    ]
