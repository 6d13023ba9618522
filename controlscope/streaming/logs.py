"""Streaming jobs over the import engine's log. They start, resume and are read like the action jobs."""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    floor,
    length,
    lit,
    pmod,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from controlscope.functions.logs import is_problem
from controlscope.functions.text import folded
from controlscope.functions.times import year_month
from controlscope.operators.joins import lookup
from controlscope.sources.datasets import Dataset
from controlscope.sources.schemas import SCHEMAS
from controlscope.streaming.runtime import AVAILABLE_NOW, Pace, start_query
from controlscope.streaming.sinks import COMPACT_AFTER, AppendOnlyTable, UpsertTable

UNDATED = "undated"

LINE_FIELDS = ("log_id", "log_date", "log_type", "fk_htr_id")
RUN_FIELDS = ("htr_id", "htr_date_start", "htr_idsyst_target", "htr_warning")
RUN_KEYS = ("htr_id", "fk_htr_id")
SETTLED = "settled"
# Run IDs increase over time, so a batch touches few ID ranges. Ranges map to buckets round-robin.
RUN_SPAN = 1 << 16
RUN_BUCKETS = 256


class HourlyCounts:
    """Counts log lines and problems per module in one-hour tumbling windows."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = UpsertTable(spark, folder, ["window_start", "log_module"])

    def start(self, log_df: DataFrame, pace: Pace = AVAILABLE_NOW) -> StreamingQuery:
        """Start the aggregation query. Lines with a null date are skipped."""
        counts_df = (
            log_df.groupBy(window("log_date", "1 hour"), *folded("log_module"))
            .agg(
                count("*").alias("line_count"),
                count_if(is_problem()).alias("problem_count"),
            )
            .withColumn("window_start", col("window.start"))
            .drop("window")
        )
        return self._table.follow(counts_df, pace)

    def read(self) -> DataFrame:
        """Return the counts for all hourly windows so far, including incomplete ones."""
        return self._table.read()


class LiveArchive:
    """Streams log lines into compressed monthly archives, replacing a nightly roll-up."""

    def __init__(
        self, spark: SparkSession, folder: str, compact_after: int = COMPACT_AFTER
    ):
        schema = f"{SCHEMAS['build_log']}, bucket string"
        self._table = AppendOnlyTable(spark, folder, schema, "bucket", compact_after)

    def start(self, log_df: DataFrame, pace: Pace = AVAILABLE_NOW) -> StreamingQuery:
        """Start the stateless archiving query."""
        bucket = coalesce(year_month(col("log_date")), lit(UNDATED))
        return self._table.follow(log_df.withColumn("bucket", bucket), pace)

    def read(self) -> DataFrame:
        """Return every archived line with its ``bucket``: the month as ``yyyyMM``, or ``undated``."""
        return self._table.read()

    def summary(self) -> DataFrame:
        """Return per-bucket reconciliation metrics for detecting lost, duplicated or truncated lines."""
        return (
            self.read()
            .groupBy("bucket")
            .agg(
                count("*").alias("line_count"),
                count_distinct("log_id").alias("distinct_ids"),
                F.min("log_id").alias("first_id"),
                F.max("log_id").alias("last_id"),
                coalesce(F.sum(length("log_message")), lit(0)).alias("message_chars"),
            )
        )


class ErrorFeed:
    """Joins problem log lines to their import runs, regardless of which stream delivers first.

    Spark's stream-stream outer join requires a watermark and keeps all lines of a run in one task's
    state. Here lines are written immediately, and unmatched lines stay pending in a bucket keyed by
    run ID. A batch reads only the buckets it references and rewrites only those with new matches.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._runs = Dataset(
            spark, posixpath.join(folder, "runs"), partition_by="bucket"
        )
        self._feed = Dataset(
            spark, posixpath.join(folder, "table"), partition_by="state"
        )

    def start(
        self, log_df: DataFrame, runs_df: DataFrame, pace: Pace = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start a single query over both streams, so that their offsets are checkpointed together."""
        lines_df = log_df.filter(is_problem()).select(*LINE_FIELDS)
        combined_df = lines_df.unionByName(
            runs_df.select(*RUN_FIELDS), allowMissingColumns=True
        )
        writer = combined_df.writeStream.foreachBatch(self.take_batch)
        return start_query(self._spark, writer, self._folder, pace)

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch of lines and runs. Both tables record its ID, so replays are idempotent."""
        runs_df = batch_df.filter(col("htr_id").isNotNull()).select(*RUN_FIELDS)
        lines_df = batch_df.filter(col("log_id").isNotNull()).select(*LINE_FIELDS)
        run_buckets, line_buckets = batch_df.agg(
            *(collect_set(_bucket(key)) for key in RUN_KEYS)
        ).first()
        if self._runs.notes().get("batch", -1) < batch_id:
            bucketed_df = runs_df.withColumn("bucket", _bucket("htr_id"))
            self._runs.append(bucketed_df.hint("rebalance", "bucket"), batch=batch_id)
        if self._feed.notes().get("batch", -1) < batch_id:
            if matched_buckets := self._buckets_met(runs_df, run_buckets):
                lines_df = lines_df.unionByName(
                    self._feed.read(matched_buckets).select(*LINE_FIELDS)
                )
            lookup_df = self._runs.read([*line_buckets, *matched_buckets]).withColumn(
                "fk_htr_id", col("htr_id")
            )
            joined_df = lookup(lines_df, lookup_df, ["fk_htr_id"]).select(
                *LINE_FIELDS, *RUN_FIELDS, _pending_bucket()
            )
            self._feed.replace_partitions(
                joined_df.hint("rebalance", "state"), matched_buckets, batch=batch_id
            )
        for table in (self._runs, self._feed):
            table.merge_small_appends(COMPACT_AFTER)

    def read(self) -> DataFrame:
        """Return one row per problem line. The run columns are null until the run arrives."""
        return self._feed.read().drop("fk_htr_id", "state")

    def _buckets_met(self, runs_df: DataFrame, buckets: list[str]) -> list[str]:
        """Return the ``buckets`` that contain a pending line matching a run in ``runs_df``."""
        if not set(buckets) & set(self._feed.partitions()):
            return []
        run_ids_df = runs_df.select(col("htr_id").alias("fk_htr_id"))
        matched_df = lookup(
            self._feed.read(buckets), run_ids_df, ["fk_htr_id"], "left_semi"
        )
        return matched_df.agg(collect_set("state")).first()[0]


def _bucket(run_id_col: str) -> Column:
    return pmod(floor(col(run_id_col) / RUN_SPAN), lit(RUN_BUCKETS)).cast("string")


def _pending_bucket() -> Column:
    """Return the ``state`` column: the run's bucket for a pending line, otherwise ``SETTLED``."""
    is_pending = col("fk_htr_id").isNotNull() & col("htr_id").isNull()
    return when(is_pending, _bucket("fk_htr_id")).otherwise(SETTLED).alias("state")
