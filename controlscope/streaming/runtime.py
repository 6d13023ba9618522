"""Helpers for reading file streams and starting streaming queries.

No job here sets a watermark: audit rows arrive months late and must still be counted. State
therefore grows with the number of keys, and is kept in RocksDB rather than on the executor heap.
"""

import posixpath
import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from controlscope.sources.schemas import SCHEMAS

CHANGELOG_CHECKPOINT_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    CHANGELOG_CHECKPOINT_SETTING: "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger and state store settings for a streaming job.

    With an ``interval`` such as "1 minute" the job keeps running; without one it processes the
    available data and stops. ``state_partitions`` defaults to the session's shuffle partitions
    and cannot be changed after the job's first start.
    """

    interval: str | None = None
    state_partitions: int | None = None


AVAILABLE_NOW = Pace()


def read_file_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the Parquet files arriving in ``path`` as a stream with the table's declared schema."""
    # Use a glob so the path can also be a single file, which Spark otherwise refuses to stream.
    parent, name = posixpath.split(path.rstrip("/"))
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(posixpath.join(parent, "{" + name + "}"))


def start_query(
    spark: SparkSession, writer: DataStreamWriter, base_dir: str, config: Pace
) -> StreamingQuery:
    """Start a streaming query, or resume it from the checkpoint under ``base_dir``."""
    settings = dict(STATE_SETTINGS)
    if not config.interval:
        # Let the next run load a state snapshot instead of replaying a changelog key by key.
        settings[CHANGELOG_CHECKPOINT_SETTING] = "false"
    if config.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(config.state_partitions)
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    checkpoint_dir = posixpath.join(base_dir, "progress")
    writer = writer.trigger(**trigger).option("checkpointLocation", checkpoint_dir)

    # A query copies the session config on start, so the old values can be restored immediately.
    with _query_start_lock:
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            _configure(spark, settings)
            return writer.start()
        finally:
            _configure(spark, previous_settings)


def _configure(spark: SparkSession, settings: dict[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
