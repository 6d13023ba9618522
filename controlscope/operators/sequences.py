"""Ordered window operations on groups that are too large for one task.

A regular window sends each group to one task. This module samples a few rows per task to choose
range boundaries (*cuts*) within large groups, and runs the windows per slice between two cuts. Each
cut is an actual row of its group, so the last row of a slice gets its successor without reading
another slice. Running totals are offset by the totals of the preceding slices. Small groups have no
cuts and form a single slice. The task count scales with the row count, so task size stays bounded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    get,
    lead,
    lit,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from controlscope.operators.skew import (
    MIN_SAMPLE_COUNT,
    SAMPLE_SEED,
    slice_count,
    task_count,
)


class Sequences:
    """Rows grouped by ``keys`` and sorted by ``order_by``, ascending with nulls first.

    Null keys are grouped like any other value. ``df`` is evaluated several times and must be
    deterministic.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self._rows = df.select(*keys, *order_by)
        self._is_grouped = bool(keys)
        self._group = struct(*keys) if keys else lit(0)
        self._position = struct(*order_by)
        # A leading hash lets the sort avoid comparing long, similar keys.
        self._in_slice = Window.partitionBy("_hash", *keys, "_slice").orderBy(*order_by)

        spark, row_count = df.sparkSession, df.count()
        self._tasks = task_count(spark, row_count)

        # Materialize the cuts so that every later evaluation uses the same slice boundaries.
        self._cuts = None
        self._most_cuts = 0
        self._masses = []
        sample_size = max(slice_count(spark), 4 * self._tasks) * MIN_SAMPLE_COUNT
        if row_count > sample_size:
            cuts_df = self._sample_cuts(sample_size / row_count)
            cuts_arrow = cuts_df.toArrow()
            self._cuts = df.sparkSession.createDataFrame(
                cuts_arrow, cuts_df.schema
            ).drop("masses")
            self._most_cuts = max(
                (len(cuts) for cuts in cuts_arrow["_cuts"]), default=0
            )
            self._masses = [
                h for hashes in cuts_arrow["masses"].to_pylist() for h in hashes
            ]

    def steps(self) -> DataFrame:
        """Return the distinct key and order values, with two additional columns.

        ``copies`` is the number of matching input rows. ``next`` is a struct of the next distinct
        row's order columns, or null at the end of the group.
        """
        return self._sliced_steps("left").drop("_hash", "_slice")

    def running_totals(self, **amounts: Column) -> DataFrame:
        """Return ``steps`` with an inclusive cumulative sum of each named, non-null amount."""
        window = self._in_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        totals_df = self._sliced_steps("left").withColumns(
            {name: F.sum(amount).over(window) for name, amount in amounts.items()}
        )
        if self._most_cuts:
            # Safe to broadcast: one row per slice of a split group, at most twice the cut count.
            offsets_df = broadcast(self._totals_before_slices(amounts))
            totals_df = (
                totals_df.withColumn("_group", self._group)
                .join(offsets_df, ["_group", "_slice"], "left")
                .withColumns(
                    {n: col(n) + coalesce(f"_carried.{n}", lit(0)) for n in amounts}
                )
            )
        return totals_df.drop("_group", "_hash", "_slice", "_carried")

    def _sample_cuts(self, fraction: float) -> DataFrame:
        """Sample sorted cuts for each large group, about four per task overall regardless of skew.

        ``masses`` holds the hashes of hot rows: those selected more than once, whose duplicates
        alone would fill a slice.
        """
        row_number = F.row_number().over(
            Window.partitionBy("_group").orderBy("position")
        )
        cuts = sort_array(collect_set("position"))
        hot_row_hash = when(col("count") > 1, xxhash64("_group", "position"))
        return (
            self._rows.sample(fraction, SAMPLE_SEED)
            .select(self._group.alias("_group"), self._position.alias("position"))
            .withColumn("place", row_number)
            .filter(col("place") % MIN_SAMPLE_COUNT == 0)
            .groupBy("_group", "position")
            .count()
            .groupBy("_group")
            .agg(cuts.alias("_cuts"), collect_list(hot_row_hash).alias("masses"))
        )

    def _sliced_steps(self, how: str) -> DataFrame:
        """Compute ``steps`` per slice, for all groups (``left``) or only split ones (``inner``)."""
        # The duplicate count and the windows share a single shuffle.
        df = self._dealt(self._assign_slices(how))
        steps_df = df.groupBy(df.drop("copies").columns).agg(
            F.sum("copies").alias("copies")
        )
        next_position = lead(self._position).over(self._in_slice)
        return steps_df.withColumn("next", coalesce(next_position, "_next_cut")).drop(
            "_next_cut"
        )

    def _thinned(self) -> DataFrame:
        """Add a ``copies`` count, collapsing the duplicates of each hot row into a single row.

        Only hot rows are pre-aggregated: map-side aggregation of all rows would require each task
        to hold its entire input.
        """
        df, one = self._rows, lit(1).cast("long")
        if not self._masses:
            return df.withColumn("copies", one)
        is_hot = xxhash64(self._group, self._position).isin(self._masses)
        hot_counts_df = (
            df.filter(is_hot).groupBy(df.columns).agg(count("*").alias("copies"))
        )
        return df.filter(~is_hot).withColumn("copies", one).unionByName(hot_counts_df)

    def _dealt(self, df: DataFrame) -> DataFrame:
        """Repartition so that each slice is processed by one task.

        By default, Spark sizes partitions by compressed bytes, far less than a sort's memory use.
        """
        if self._tasks == 1:
            return df.repartition("_hash")
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return df.repartition(max(self._tasks, num_partitions), "_hash")

    def _assign_slices(self, how: str) -> DataFrame:
        """Add ``_slice`` (the number of cuts at or before the row), ``_next_cut`` and ``_hash``.

        The binary search is unrolled into projections to keep it in whole-stage codegen. Never
        filter on ``_slice``: predicate pushdown would inline each projection into the next.
        """
        df = self._thinned().withColumns({"_group": self._group, "_slice": lit(0)})
        if not self._most_cuts:
            df = df.withColumn("_cuts", array())
        elif self._is_grouped:
            df = df.join(broadcast(self._cuts), "_group", how)
        else:
            df = df.withColumn("_cuts", self._cuts.select("_cuts").scalar())
        slice_index = col("_slice")
        for bit in reversed(range(self._most_cuts.bit_length())):
            at_or_after_cut = (
                try_element_at("_cuts", slice_index + 2**bit) <= self._position
            )
            df = df.withColumn(
                "_slice", slice_index + when(at_or_after_cut, 2**bit).otherwise(0)
            )
        return df.withColumns(
            {
                "_next_cut": get("_cuts", slice_index),
                "_hash": xxhash64("_group", slice_index),
            }
        ).drop("_group", "_cuts")

    def _totals_before_slices(self, amounts: dict[str, Column]) -> DataFrame:
        group_window = Window.partitionBy("_group").orderBy("_slice")
        preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        offsets = struct(
            *(F.sum(name).over(preceding_window).alias(name) for name in amounts)
        )
        return (
            self._sliced_steps("inner")
            .groupBy(self._group.alias("_group"), "_slice")
            .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
            .select("_group", "_slice", offsets.alias("_carried"))
        )
