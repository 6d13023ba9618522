"""Append-only and upsert table sinks for streaming queries."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.streaming import StreamingQuery

from controlscope.sources.datasets import Dataset
from controlscope.sources.tables import create_local_df
from controlscope.streaming.runtime import Pace, start_query

TOMBSTONE_COLUMN = "_withdrawn"
COMPACT_AFTER = 32


class AppendOnlyTable:
    """A compressed Parquet table, partitioned by one column, with exactly-once streaming appends.

    Each micro-batch adds about one file to each partition it touches. Small appends are compacted
    into one once there are ``compact_after`` of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition_by: str,
        compact_after: int = COMPACT_AFTER,
    ):
        self._spark, self._folder = spark, folder
        self._schema = schema
        self._compact_after = compact_after
        self.dataset = Dataset(
            spark, posixpath.join(folder, "table"), partition_by=partition_by
        )

    def follow(self, stream_df: DataFrame, config: Pace) -> StreamingQuery:
        """Start a query that appends the stream to this table."""
        writer = stream_df.writeStream.foreachBatch(self.append)
        return start_query(self._spark, writer, self._folder, config)

    def last_batch(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        return self.dataset.notes().get("batch", -1)

    def append(self, batch: DataFrame, batch_id: int, balanced: bool = False) -> None:
        """Append a batch. Its ID is committed atomically with its rows, so replays are idempotent.

        Set ``balanced`` to skip the shuffle when the batch is already evenly partitioned.
        """
        if self.last_batch() < batch_id:
            balanced_df = (
                batch
                if balanced
                else batch.hint("rebalance", self.dataset.partition_by)
            )
            self.dataset.append(balanced_df, batch=batch_id)
        self.dataset.merge_small_appends(self._compact_after)

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        if not self.dataset.exists():
            return create_local_df(self._spark, [], self._schema)
        return self.dataset.read()


class UpsertTable:
    """A merge-on-read table with one row per key, updated by a streaming aggregation.

    Each micro-batch writes only its changed rows, so its cost does not grow with the table. Reads
    return the latest row per key, and after ``compact_after`` batches the changes are compacted
    into one snapshot. A row whose optional ``_withdrawn`` column is true deletes its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        compact_after: int = COMPACT_AFTER,
    ):
        self._spark, self._folder = spark, folder
        self._keys = list(keys)
        self._compact_after = compact_after
        self.dataset = Dataset(spark, posixpath.join(folder, "table"))

    def follow(self, updates: DataFrame, config: Pace) -> StreamingQuery:
        """Start a query that upserts the output of a streaming aggregation into this table."""
        writer = updates.writeStream.outputMode("update").foreachBatch(self.upsert)
        return start_query(self._spark, writer, self._folder, config)

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Write one row per changed key. A replayed batch writes the same rows again."""
        if TOMBSTONE_COLUMN not in changes.columns:
            changes = changes.withColumn(TOMBSTONE_COLUMN, lit(False))
        self.dataset.append(changes.withColumn("_batch", lit(batch_id).cast("long")))
        if len(self.dataset.folders()) > self._compact_after:
            stored_df = self.dataset.read()
            self.dataset.replace(self._newest(stored_df).select(stored_df.columns))

    def read(self, grouped_by: Sequence[str] = ()) -> DataFrame:
        """Return the table as of the last committed batch.

        Callers that then group by a subset of the keys can pass ``grouped_by`` to save a shuffle.
        """
        df = self.dataset.read()
        df = df.repartition(*grouped_by) if grouped_by else df
        return self._newest(df).drop(TOMBSTONE_COLUMN, "_batch")

    def _newest(self, df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in self._keys]
        latest = df.groupBy(self._keys).agg(
            *(max_by(c, "_batch").alias(c) for c in value_cols)
        )
        return latest.filter(~col(TOMBSTONE_COLUMN))
