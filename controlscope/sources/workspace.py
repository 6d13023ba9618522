"""Working storage that outlives an executor: the folder named by ``spark.checkpoint.dir``."""

import atexit
import tempfile

from pyspark.sql import DataFrame, SparkSession

from controlscope.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_working_tables: list[tuple[SparkSession, str]] = []


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local sessions fall back to a temp directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="controlscope-"))
    return context.getCheckpointDir()


def output_folder(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return ``output_dir`` if given, otherwise a new path in the shared checkpoint directory."""
    return output_dir or files.allocate_path(shared_folder(spark), job_name)


class Scratch:
    """Intermediate tables in the checkpoint directory, deleted when the ``with`` block exits.

    Materializing a table truncates the lineage, survives executor loss and gives the planner
    accurate size statistics. Nothing that outlives the block may depend on these tables.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = files.allocate_path(shared_folder(spark), "scratch")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        files.delete_if_owned(self._spark, self._folder)

    def new_folder(self) -> str:
        """Allocate an unused path that is cleaned up along with the other scratch tables."""
        return files.allocate_path(self._folder, "table")

    def store(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write ``df`` to a scratch table partitioned by the given columns and read it back."""
        return _materialise(df, self.new_folder(), *partition_by)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a working table that returned results can safely depend on."""
    path = files.allocate_path(shared_folder(df.sparkSession), "table")
    _working_tables.append((df.sparkSession, path))
    return _materialise(df, path)


@atexit.register
def discard_working_tables() -> None:
    """Delete the tables written by ``materialize``.

    Runs at process exit. Long-running processes should call it once their results are saved.
    """
    while _working_tables:
        files.delete_if_owned(*_working_tables.pop())


def _materialise(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    df.write.parquet(path, partitionBy=partition_by or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)
