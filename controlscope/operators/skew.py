"""Hot key detection and data skew mitigation."""

import math
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, spark_partition_id

SAMPLE_SEED = 17
SAMPLE_RATE = 0.01
# Minimum occurrences in a sample needed to estimate a key's frequency reliably.
MIN_SAMPLE_COUNT = 20
SKETCH_MERGE_SALTS = 256
COUNTERS_PER_SLICE = 2
TASK_ROWS_SETTING = "spark.controlscope.taskRows"
DEFAULT_TASK_ROWS = 200_000


def slice_count(spark: SparkSession) -> int:
    """Return the number of equal work slices: four per shuffle task, for good load balancing."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return 4 * max(num_partitions, spark.sparkContext.defaultParallelism)


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that bounds the rows per task: 1, or a multiple of the core count."""
    needed = math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * math.ceil(needed / num_cores) if needed > 1 else 1


def sketch_merge_salt() -> Column:
    """Return a salt column to group by, so no single task merges every partition's sketch."""
    return (spark_partition_id() % SKETCH_MERGE_SALTS).alias("lane")


def hot_values(df: DataFrame, value_col: Column) -> dict:
    """Map each value whose rows exceed one slice to the number of slices it needs.

    ``value_col`` must not be null. The result is estimated from a sample and has at most
    ``slice_count`` entries. It is only used to distribute work, so estimation errors affect
    performance but not correctness.
    """
    num_slices = slice_count(df.sparkSession)
    counts_df = (
        df.sample(SAMPLE_RATE, SAMPLE_SEED)
        .select(value_col.alias("value"))
        .rollup("value")
        .count()
        .filter(col("count") >= MIN_SAMPLE_COUNT)
    )
    sample_counts = dict(counts_df.orderBy(desc("count")).take(num_slices + 1))
    slice_size = sample_counts.pop(None, 0) / num_slices
    return {
        key: math.ceil(n / slice_size)
        for key, n in sample_counts.items()
        if n > slice_size
    }


class Tally(NamedTuple):
    """An incrementally updated Misra-Gries summary of a growing table's frequent values.

    ``counts`` holds (value, row count) pairs, most frequent first. The summary stays small and
    undercounts by at most about one slice of ``row_count``, regardless of how the rows were
    batched. Like ``hot_values``, it is only used to distribute work.
    """

    row_count: int = 0
    counts: Sequence[Sequence] = ()

    def adding(self, df: DataFrame, value_col: Column, row_count: int) -> "Tally":
        """Return the summary updated with ``row_count`` new rows, sampling only large batches."""
        num_counters = COUNTERS_PER_SLICE * slice_count(df.sparkSession)
        rate = min(1.0, num_counters * MIN_SAMPLE_COUNT / max(row_count, 1))
        counts_df = df.sample(rate, SAMPLE_SEED).groupBy(value_col).count()
        frequent = counts_df.orderBy(desc("count")).take(num_counters + 1)
        totals = Counter(dict(self.counts)) + Counter(
            {key: round(n / rate) for key, n in frequent}
        )
        ranked = totals.most_common(num_counters + 1)
        cutoff = sum(n for _, n in ranked[num_counters:])
        return Tally(
            self.row_count + row_count,
            [(k, n - cutoff) for k, n in ranked if n > cutoff],
        )

    def hot_values(self, spark: SparkSession) -> list:
        """Return the values exceeding both one slice and a minimum count, most frequent first."""
        threshold = max(
            self.row_count / slice_count(spark), MIN_SAMPLE_COUNT / SAMPLE_RATE
        )
        return [key for key, n in self.counts if n > threshold]
