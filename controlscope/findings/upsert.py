"""A persisted latest-status table maintained by incremental batch upserts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from controlscope.functions.actions import RECORD_AND_CONTROL, is_placeholder
from controlscope.functions.text import fold, qualified_name
from controlscope.operators.joins import fits_broadcast
from controlscope.operators.ranking import get_latest_rows
from controlscope.sources.datasets import Dataset
from controlscope.sources.workspace import Scratch


class LatestStatusTable:
    """Table of each finding's latest actions, with ties kept and exact duplicates removed.

    The table is partitioned by source database, and a batch rewrites only the affected fiscal
    years. If the batch is small, other findings in those partitions are copied without a shuffle.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.dataset = Dataset(spark, folder, partition_by="database_hash")

    def merge(self, actions: DataFrame) -> None:
        """Upsert a batch atomically. The merge is idempotent and handles late-arriving rows."""
        updates = actions.filter(~is_placeholder()).select(
            qualified_name().alias("full_name"),
            "ccs_id",
            *RECORD_AND_CONTROL,
            "ccs_date",
            "ccs_status",
            crc32("database_name").alias("database_hash"),
        )
        if not self.dataset.exists():
            self.dataset.replace(_newest(updates))
            return
        with Scratch(actions.sparkSession) as scratch:
            batch = scratch.store(updates)
            partitions = [
                value for (value,) in batch.select("database_hash").distinct().collect()
            ]
            self.dataset.replace_partitions(
                _upsert_batch(self.dataset.read(partitions), batch), partitions
            )

    def read(self) -> DataFrame:
        """Read the table as of the last completed merge."""
        return self.dataset.read().drop("database_hash")


def _finding_key_columns() -> list[Column]:
    return [col("full_name"), *map(fold, RECORD_AND_CONTROL)]


def _newest(df: DataFrame) -> DataFrame:
    return get_latest_rows(df, _finding_key_columns(), "ccs_date").distinct()


def _upsert_batch(existing: DataFrame, batch: DataFrame) -> DataFrame:
    # Hash collisions are harmless: an extra finding is re-ranked and its rows stay unchanged.
    finding_hash = xxhash64(*_finding_key_columns())
    batch_keys = batch.select(finding_hash.alias("named"))
    if not fits_broadcast(batch_keys):
        return _newest(existing.unionByName(batch))
    matched, unmatched = (
        existing.join(broadcast(batch_keys), finding_hash == col("named"), how)
        for how in ("left_semi", "left_anti")
    )
    return unmatched.unionByName(_newest(matched.unionByName(batch)))
