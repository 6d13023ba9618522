"""Restore a typed table from a CSV dump."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when
from pyspark.sql.types import StringType, StructField, StructType

from controlscope.functions.text import quote_name
from controlscope.sources.datasets import Dataset
from controlscope.sources.formats import CSV, Csv

LOADED = "loaded"
QUARANTINED = "quarantined"
MALFORMED = "malformed_record"


class RestoredTable:
    """A table restored from a dump, with a quarantine for invalid records."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._dataset = Dataset(spark, folder, partition_by="_outcome")

    def load(
        self, dump_paths: str | list[str], schema: str, dialect: Csv = CSV
    ) -> None:
        """Parse the dump in a single pass and atomically replace the table and its quarantine.

        A record is quarantined if a field cannot be cast to its type or the field count is wrong.
        Empty fields are valid nulls. A header that does not match ``schema`` fails the whole load.
        """
        target_schema = StructType.fromDDL(schema)
        string_schema = StructType(
            [StructField(n, StringType()) for n in [*target_schema.names, MALFORMED]]
        )
        paths = [dump_paths] if isinstance(dump_paths, str) else dump_paths
        read_options = {"enforceSchema": False, "columnNameOfCorruptRecord": MALFORMED}
        raw_df = dialect.load(self._spark, paths, string_schema, **read_options)
        is_invalid = col(MALFORMED).isNotNull()
        typed_columns = []
        for field in target_schema:
            raw_value = col(quote_name(field.name))
            typed_value = raw_value.try_cast(field.dataType)
            is_invalid |= raw_value.isNotNull() & typed_value.isNull()
            typed_columns.append(typed_value.alias(field.name))
        self._dataset.replace(
            raw_df.select(
                *typed_columns,
                when(is_invalid, struct("*")).alias("_original"),
                when(is_invalid, QUARANTINED).otherwise(LOADED).alias("_outcome"),
            )
        )

    def rows(self) -> DataFrame:
        """Return the valid records, cast to the target schema."""
        return self._dataset.read([LOADED]).drop("_original", "_outcome")

    def quarantine(self) -> DataFrame:
        """Return the quarantined records with the raw text of each field.

        ``malformed_record`` holds the full text of a record with too many or too few fields.
        """
        return self._dataset.read([QUARANTINED]).select("_original.*")
