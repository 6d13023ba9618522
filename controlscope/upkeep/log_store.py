"""Tiered log storage: a small hot table of recent lines and a compressed archive per month."""

import posixpath
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    every,
    lit,
    xxhash64,
)

from controlscope.functions.times import (
    start_of_next_month,
    timestamp_ntz_literal,
    year_month,
)
from controlscope.settings import REPORTING_TIME
from controlscope.sources.datasets import Dataset
from controlscope.sources.tables import Tables, create_local_df
from controlscope.sources.workspace import output_folder

HOT_DAYS = 8
ARCHIVE_DAYS = 366

EXPIRY_SCHEMA = """
    archive_month string, newest_date timestamp_ntz, rows_before bigint, expired boolean
"""


class LogStore:
    """Log lines keyed by ``log_id``, each in the hot table or in a monthly archive partition."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.hot = Dataset(spark, posixpath.join(folder, "hot"))
        self.archive = Dataset(
            spark, posixpath.join(folder, "archive"), partition_by="archive_month"
        )

    def catch_up(self, log_df: DataFrame, now: datetime | None = None) -> None:
        """Ingest the lines of ``log_df`` that are not yet stored, including late arrivals.

        Lines older than the expiry cutoff are skipped. If ``now`` is given, lines past the hot
        retention period go directly to the archive; all others go to the hot table.
        """
        new_lines = self._missing(log_df.filter(~self._has_expired()))
        if now:
            self.add_to_archive(new_lines.filter(_older_than(now, HOT_DAYS)))
            new_lines = new_lines.filter(~_older_than(now, HOT_DAYS))
        self.hot.append(new_lines)

    def compact(self, now: datetime, days: int = HOT_DAYS) -> None:
        """Move hot lines older than ``days`` to the archive. Lines with a null date stay hot.

        Lines are archived before they are removed from the hot table. An interruption between the
        two steps leaves them in both, and rerunning the compaction completes the move.
        """
        lines = self.hot.read()
        should_archive = _older_than(now, days)
        self.add_to_archive(lines.filter(should_archive))
        self.hot.replace(lines.filter(~should_archive))

    def add_to_archive(self, lines: DataFrame) -> None:
        """Append dated lines to their monthly partitions, skipping archived or expired lines.

        No archive file is rewritten, and IDs are read only from files that could hold a duplicate.
        """
        lines = lines.filter(~self._has_expired())
        lines = lines.withColumn("archive_month", year_month(col("log_date")))
        if self.archive.partitions():
            months, min_log_id = lines.agg(
                collect_set("archive_month"), F.min("log_id")
            ).first()
            archived = self.archive.read(months).filter(
                col("log_id") >= lit(min_log_id)
            )
            lines = lines.join(archived, "log_id", "left_anti").select(lines.columns)
        # Rebalance so a small month becomes one file and a skewed month is split across tasks.
        self.archive.append(lines.hint("rebalance", "archive_month"))

    def expire(self, now: datetime, days: int = ARCHIVE_DAYS) -> DataFrame:
        """Drop months whose latest line is older than ``days``; return every month's status."""
        month_stats = (
            self.archive.read()
            .groupBy("archive_month")
            .agg(
                F.max("log_date"),
                count("*"),
                every(_older_than(now, days)).alias("expired"),
            )
            .collect()
        )
        if expired := {
            month: latest for month, latest, _, is_expired in month_stats if is_expired
        }:
            cutoff = min(
                now - timedelta(days=days), start_of_next_month(max(expired.values()))
            )
            self.archive.drop_partitions(expired, expired_before=cutoff.isoformat())
        return create_local_df(self._spark, month_stats, EXPIRY_SCHEMA)

    def lines(self) -> DataFrame:
        """Return every stored line with its ``store`` and, if archived, its ``archive_month``."""
        null_month = lit(None).cast("string")
        lines = self.hot.read().withColumns(
            {"store": lit("hot"), "archive_month": null_month}
        )
        if self.archive.exists():
            lines = lines.unionByName(
                self.archive.read().withColumn("store", lit("archive"))
            )
        return lines

    def lines_between(self, start: datetime, end: datetime) -> DataFrame:
        """Return the lines in ``[start, end)`` with their ``store``, pruning all other months."""
        first, last = (
            t.year * 100 + t.month for t in (start, end - timedelta(microseconds=1))
        )
        lines = self.hot.read().withColumn("store", lit("hot"))
        if months := [
            month for month in self.archive.partitions() if first <= int(month) <= last
        ]:
            archived = self.archive.read(months).drop("archive_month")
            lines = lines.unionByName(archived.withColumn("store", lit("archive")))
        date = col("log_date")
        return lines.filter(
            (date >= timestamp_ntz_literal(start)) & (date < timestamp_ntz_literal(end))
        )

    def summary(self) -> DataFrame:
        """Return stats per month and for the hot table, to detect missing or duplicate lines."""
        return (
            self.lines()
            .groupBy(coalesce("archive_month", "store").alias("bucket"))
            .agg(
                count("*").alias("line_count"),
                count_distinct("log_id").alias("distinct_ids"),
                F.min("log_date").alias("first_date"),
                F.max("log_date").alias("last_date"),
            )
        )

    def _has_expired(self) -> Column:
        cutoff = self.archive.notes().get("expired_before")
        return _older_than(datetime.fromisoformat(cutoff), 0) if cutoff else lit(False)

    def _missing(self, log_df: DataFrame) -> DataFrame:
        """Return the lines not yet stored, anti-joining only the months whose checksums differ."""
        tier_dfs = [tier.read() for tier in (self.hot, self.archive) if tier.exists()]
        if not tier_dfs:
            return log_df
        stored = reduce(
            DataFrame.union, (df.select("log_id", "log_date") for df in tier_dfs)
        )
        month = coalesce(year_month(col("log_date")), lit("undated"))

        def get_checksums(lines: DataFrame) -> set:
            checksums = lines.groupBy(month).agg(
                count("*"), bit_xor(xxhash64("log_id"))
            )
            return set(checksums.collect())

        mismatch = month.isin(
            [name for name, *_ in get_checksums(log_df) - get_checksums(stored)]
        )
        missing = log_df.filter(mismatch).join(
            stored.filter(mismatch), "log_id", "left_anti"
        )
        return missing.select(log_df.columns)


def _older_than(now: datetime, days: int) -> Column:
    date = col("log_date")
    return date.isNotNull() & (date < timestamp_ntz_literal(now - timedelta(days=days)))


def run_compact_logs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = REPORTING_TIME,
) -> DataFrame:
    """Ingest new log lines, archive those past hot retention and return all stored lines."""
    store = LogStore(spark, output_folder(spark, out_dir, "log_store"))
    store.catch_up(Tables(spark, data_dir)["build_log"], now)
    store.compact(now)
    return store.lines()


def run_expire_archives(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = REPORTING_TIME,
) -> DataFrame:
    """Archive lines past hot retention, drop expired months and return a per-month report."""
    store = LogStore(spark, output_folder(spark, out_dir, "log_store"))
    store.add_to_archive(
        Tables(spark, data_dir)["build_log"].filter(_older_than(now, HOT_DAYS))
    )
    expiry_report = store.expire(now)
    remaining = (
        store.archive.read()
        .groupBy("archive_month")
        .agg(count("*").alias("rows_after"))
    )
    return expiry_report.join(remaining, "archive_month", "left").fillna(
        0, ["rows_after"]
    )
