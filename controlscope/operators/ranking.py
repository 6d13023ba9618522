"""Top-N and latest-row selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, row_number, struct, xxhash64

from controlscope.operators.joins import lookup
from controlscope.operators.skew import hot_values

# Maximum number of hot groups excluded by individual predicates, which can be pushed to the scan.
SKIPPED_GROUPS = 32


def window_over(keys: Sequence[Column | str]) -> WindowSpec:
    """Partition a window by ``keys``. A leading hash avoids comparing long, similar sort keys."""
    return Window.partitionBy(xxhash64(*keys), *keys)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark limits each input partition to ``n`` rows per group before the shuffle.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(window_over(keys).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank_col) <= n)


def get_latest_rows(
    df: DataFrame, keys: Sequence[Column | str], time_col: str
) -> DataFrame:
    """Return the rows with the latest ``time_col`` per group. Ties are kept; nulls rank last.

    Spark drops each input partition's older rows before the shuffle, so a long history does not
    cause skew. Ties cannot be dropped, so groups with many rows on one timestamp bypass the
    window and are filtered by a semi join against their maximum timestamp.
    """
    key_hash = xxhash64(*keys)
    hot_keys = hot_values(
        df, struct(key_hash.alias("group"), xxhash64(time_col).alias("time"))
    )
    if not hot_keys:
        return _latest_by_rank(df, window_over(keys), time_col)
    is_hot = key_hash.isin([hot_key.group for hot_key in hot_keys])
    ranked_df = _latest_by_rank(df.filter(~is_hot), window_over(keys), time_col)
    return ranked_df.unionByName(
        _latest_by_semi_join(df.filter(is_hot), keys, time_col)
    )


def get_latest_rows_bucketed(
    df: DataFrame,
    hash_col: str,
    keys: Sequence[Column | str],
    time_col: str,
    hot_hashes: Sequence[int],
) -> DataFrame:
    """Like ``get_latest_rows``, but avoid shuffling a table bucketed by a hash of the keys.

    ``hot_hashes`` lists the groups that would overload their bucket's task, largest first. That
    task skips their data pages, and they are filtered in parallel against their latest timestamp.
    """
    key_hash = col(hash_col)
    window = Window.partitionBy(hash_col, *keys)
    if not hot_hashes:
        return _latest_by_rank(df, window, time_col)
    non_hot_df = df.filter(~key_hash.isin(hot_hashes[SKIPPED_GROUPS:]))
    for hash_value in hot_hashes[:SKIPPED_GROUPS]:
        non_hot_df = non_hot_df.filter(key_hash != hash_value)
    latest_hot_df = _latest_by_semi_join(
        df.filter(key_hash.isin(hot_hashes)), keys, time_col
    )
    return _latest_by_rank(non_hot_df, window, time_col).unionByName(latest_hot_df)


def _latest_by_rank(df: DataFrame, window: WindowSpec, time_col: str) -> DataFrame:
    rank = F.rank().over(window.orderBy(desc_nulls_last(time_col)))
    return df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def _latest_by_semi_join(
    df: DataFrame, keys: Sequence[Column | str], time_col: str
) -> DataFrame:
    keyed = df.withColumn("_group", struct(*keys))
    latest = keyed.groupBy("_group").agg(F.max(time_col).alias(time_col))
    return lookup(
        keyed, latest, ["_group", time_col], "left_semi", nulls_match=True
    ).drop("_group")
