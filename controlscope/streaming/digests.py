"""Deduplicate rows against all earlier batches without scanning the full history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    lit,
    pmod,
    when,
    xxhash64,
)

from controlscope.operators.joins import fits_broadcast, lookup
from controlscope.operators.skew import hot_values, task_count
from controlscope.sources.datasets import Dataset
from controlscope.sources.month_folders import month_folder

BUCKET_ROWS = 1 << 20
# Number of small appends after which a bucket is compacted.
COMPACT_AFTER = 32


class DigestIndex:
    """An index of the digests of all rows seen so far, partitioned by month and hash bucket.

    The binary ``digest_col`` must cover the ``date`` column so that duplicates share a bucket. A
    month's bucket count doubles when it exceeds ``bucket_rows`` digests per bucket; the same applies
    to rows with a null date. A lookup therefore reads at most about ``bucket_rows`` digests per row,
    regardless of how late the row arrives or how long the history is.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        digest_col: str,
        date: str,
        bucket_rows: int = BUCKET_ROWS,
    ):
        self._digest = digest_col
        self._date = date
        self._bucket_rows = bucket_rows
        self.dataset = Dataset(spark, folder, partition_by="bucket")

    def last_batch(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        return self.dataset.notes().get("batch", -1)

    def within_reach(self, df: DataFrame) -> DataFrame:
        """Return the stored digests that could match a row in ``df``, without listing other buckets.

        Most rows in a batch are recent, so older files within their month are also skipped by date.
        """
        bucket_set = collect_set(self._bucket(self._widths()))
        min_day = F.min(self._day())
        month_stats = (
            df.groupBy(self._month()).agg(F.count("*"), bucket_set, min_day).collect()
        )
        stored_df = self.dataset.read(
            bucket for _, _, buckets, _ in month_stats for bucket in buckets
        )
        if dated_months := [
            (count, first_day) for _, count, _, first_day in month_stats if first_day
        ]:
            _, first_day = max(dated_months)
            day = col(self._date)
            stored_df = stored_df.filter(
                day.isNull() | (day < first_day.replace(day=1)) | (day >= first_day)
            )
        return stored_df.select(self._digest)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the distinct rows of ``df`` not yet indexed, in balanced partitions of bounded size.

        A single shuffle by digest serves both the deduplication and the anti join against the index.
        For a small batch, only the matching stored digests are shuffled.
        """
        num_partitions = task_count(df.sparkSession, df.count())
        new_df = self._without_mass_copies(df) if num_partitions > 1 else df
        new_df = new_df.repartition(num_partitions, self._digest).distinct()
        if self.dataset.partitions():
            stored_df = self.within_reach(df)
            incoming_df = df.select(self._digest)
            if fits_broadcast(incoming_df):
                stored_df = lookup(
                    stored_df, incoming_df, [self._digest], "left_semi", small=True
                )
            new_df = new_df.join(stored_df, self._digest, "left_anti")
        return new_df.select(df.columns).coalesce(num_partitions)

    def add(self, new_df: DataFrame, batch_id: int) -> None:
        """Atomically commit the digests of a batch's new rows together with the batch ID."""
        row_counts = self.dataset.notes().get("sizes", {})
        old_bucket_counts = self._widths()
        for month, count in new_df.groupBy(self._month()).count().collect():
            row_counts[month] = row_counts.get(month, 0) + count
        bucket_counts = {
            month: self._width(row_count) for month, row_count in row_counts.items()
        }
        buckets_to_split = [
            f"{month}_{bucket_id}"
            for month, num_buckets in old_bucket_counts.items()
            if num_buckets != bucket_counts[month]
            for bucket_id in range(num_buckets)
        ]
        entries_df = new_df.select(self._digest, self._day().alias(self._date))
        if buckets_to_split:
            entries_df = entries_df.union(
                self.dataset.read(buckets_to_split).select(entries_df.columns)
            )
        bucketed_df = entries_df.withColumn("bucket", self._bucket(bucket_counts)).hint(
            "rebalance", "bucket"
        )
        self.dataset.replace_partitions(
            bucketed_df,
            buckets_to_split,
            batch=batch_id,
            sizes=row_counts,
            widths=bucket_counts,
        )
        self.dataset.merge_small_appends(COMPACT_AFTER)

    def _without_mass_copies(self, df: DataFrame) -> DataFrame:
        """Deduplicate hot digests with map-side aggregation so that they do not skew the shuffle."""
        digest_hash = xxhash64(self._digest)
        if not (hot_hashes := hot_values(df, digest_hash)):
            return df
        is_hot = digest_hash.isin(list(hot_hashes))
        return df.filter(~is_hot).union(df.filter(is_hot).distinct())

    def _widths(self) -> dict[str, int]:
        return self.dataset.notes().get("widths", {})

    def _width(self, row_count: int) -> int:
        return 1 << ((row_count - 1) // self._bucket_rows).bit_length()

    def _day(self) -> Column:
        # Unlike timestamp_ntz, a date supports predicate pushdown to Parquet statistics.
        return col(self._date).cast("date")

    def _month(self) -> Column:
        return month_folder(col(self._date))

    def _bucket(self, bucket_counts: dict[str, int]) -> Column:
        month = self._month()
        cases = (
            when(
                month.isin(
                    [name for name in bucket_counts if bucket_counts[name] == count]
                ),
                count,
            )
            for count in set(bucket_counts.values()) - {1}
        )
        bucket_id = pmod(xxhash64(self._digest), coalesce(*cases, lit(1)))
        return concat_ws("_", month, bucket_id)
