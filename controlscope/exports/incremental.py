"""Incremental export of rows added since the last run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from controlscope.sources.datasets import Dataset
from controlscope.sources.formats import COMPRESSED_CSV


class IncrementalExport:
    """Compressed CSV export, partitioned by run, for tables with increasing integer IDs.

    IDs must increase in arrival order. New rows are detected by ID rather than date, so
    late-arriving and undated rows are not missed. The high-water mark is committed together with
    the run's files, so an interrupted run leaves the published export unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str, id_column: str):
        self.dataset = Dataset(spark, folder, COMPRESSED_CSV, partition_by="export_run")
        self._id = col(id_column)

    def extend(self, source: DataFrame) -> int:
        """Export rows with IDs above the high-water mark and return the run number."""
        metadata = self.dataset.notes()
        run_number = metadata.get("run", 0) + 1
        high_water_mark = metadata.get("highest_id")
        new_rows = (
            source
            if high_water_mark is None
            else source.filter(self._id > high_water_mark)
        )
        [(max_id,)] = new_rows.agg(F.max(self._id)).collect()
        # Rows added to a live source after this point are left for the next run.
        batch = new_rows.filter(self._id <= lit(max_id)).withColumn(
            "export_run", lit(run_number)
        )
        self.dataset.append(
            batch,
            run=run_number,
            highest_id=high_water_mark if max_id is None else max_id,
        )
        return run_number

    def read(self) -> DataFrame:
        """Return all exported rows, with ``export_run`` identifying the run that wrote each."""
        return self.dataset.read()
