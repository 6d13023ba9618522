"""The audit application's tables, stored as Parquet in one directory."""

import posixpath
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from controlscope.sources import files
from controlscope.sources.parquet_tables import read_with_merged_schema
from controlscope.sources.schemas import SCHEMAS, SOURCE_TABLE_COLUMNS


class TableSource(Protocol):
    """Interface that reports use to read the application's tables from a directory or live databases."""

    spark: SparkSession

    def __getitem__(self, name: str) -> DataFrame:
        """Read the table with its declared schema."""

    def as_stored(self, name: str) -> DataFrame:
        """Read the table with its stored schema."""

    def check_reachable(self) -> None:
        """Raise ``FileNotFoundError`` unless at least one table is accessible."""


@dataclass(frozen=True)
class Tables:
    """The tables in ``folder``, each stored as a file or directory named ``<name>.parquet``."""

    spark: SparkSession
    folder: str
    substitutes: Mapping[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        """Read the table with its declared schema, which avoids opening files for schema inference."""
        if name in self.substitutes:
            return self.substitutes[name].to(StructType.fromDDL(SCHEMAS[name]))
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def as_stored(self, name: str) -> DataFrame:
        """Read the table with the merged schema of its files, including undeclared columns."""
        if name in self.substitutes:
            return self.substitutes[name]
        # Partition type inference would otherwise read schema_name=0042 as the integer 42.
        return read_with_merged_schema(
            self.spark, self.path(name), texts=SOURCE_TABLE_COLUMNS
        )

    def path(self, name: str) -> str:
        """Return the path of the table's file or directory."""
        return posixpath.join(self.folder, f"{name}.parquet")

    def substituting(self, overrides: Mapping[str, DataFrame]) -> "Tables":
        """Return a copy of this source with some tables overridden, e.g. by their trimmed versions."""
        return replace(self, substitutes={**self.substitutes, **overrides})

    def check_reachable(self) -> None:
        """Raise ``FileNotFoundError`` unless at least one table is accessible."""
        if not any(files.exists(self.spark, self.path(name)) for name in SCHEMAS):
            raise FileNotFoundError(f"no source table found in {self.folder}")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side records, such as one row per job output.

    Arrow embeds the data in the plan as a local relation, so reading it starts no Python worker.
    """
    struct_type = StructType.fromDDL(schema)
    rows = list(rows)
    column_values = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(column_values), struct_type)
