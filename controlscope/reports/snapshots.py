"""Snapshot storage that retains every version of a report."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from controlscope.functions.times import format_compact_timestamp
from controlscope.sources.datasets import Dataset
from controlscope.sources.formats import CSV


class SnapshotStore:
    """CSV snapshots of a report, partitioned by run time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.dataset = Dataset(spark, folder, CSV, partition_by="snapshot")

    def write(self, report_df: DataFrame, run_time: datetime) -> None:
        """Write a snapshot. A rerun with the same run time overwrites only that snapshot."""
        self.dataset.write_partition(report_df, format_compact_timestamp(run_time))

    def current(self) -> DataFrame:
        """Return the snapshot with the latest run time."""
        return self.dataset.read(self.dataset.partitions()[-1:]).drop("snapshot")

    def history(self) -> DataFrame:
        """Return all snapshots' rows with their ``snapshot`` timestamp and ``is_current`` flag."""
        df = self.dataset.read()
        return df.withColumn(
            "is_current", col("snapshot") == self.dataset.partitions()[-1]
        )
