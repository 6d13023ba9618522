"""File formats for stored results."""

import posixpath
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_json
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from controlscope.functions.code_pages import CARRIER_ENCODING, code_page
from controlscope.functions.text import quote_name, quote_text
from controlscope.sources import files

# Multiline CSV files are not splittable, so cap the number of records per file.
CSV_RECORDS_PER_FILE = 1_000_000


@dataclass(frozen=True, kw_only=True)
class Parquet:
    """Typed, compressed, lossless storage."""

    compression: str = "zstd"

    def storable(self, df: DataFrame) -> DataFrame:
        """Return ``df`` unchanged, as Parquet needs no type conversion."""
        return df

    def save(self, df: DataFrame, path: str, *partition_by: str) -> None:
        """Write ``df`` to a new folder."""
        self._writer(df, partition_by).save(path)

    def load(
        self, spark: SparkSession, folders: Sequence[str], schema: StructType
    ) -> DataFrame:
        """Read all files in ``folders``, without partition discovery."""
        return spark.read.schema(schema).parquet(*folders, recursiveFileLookup=True)

    def _writer(self, df: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
        return _writer(df, "parquet", partition_by).option(
            "compression", self.compression
        )


@dataclass(frozen=True)
class Bucketed(Parquet):
    """Parquet bucketed by one column, so joins, aggregations and windows on it avoid a shuffle.

    Each task writes one file per bucket it has rows for, so the input should already be partitioned
    by the column. Spark supports bucketing only through a catalog, so each read and write creates
    a temporary external table and then drops it.
    """

    column: str
    buckets: int

    def save(self, df: DataFrame, path: str, *partition_by: str) -> None:
        """Write ``df`` to a new folder."""
        spark, column = df.sparkSession, self.column
        writer = (
            self._writer(df, partition_by).bucketBy(self.buckets, column).sortBy(column)
        )
        with passing_table(spark) as table_name:
            writer.saveAsTable(table_name, path=files.qualify_path(spark, path))

    def load(
        self, spark: SparkSession, folders: Sequence[str], schema: StructType
    ) -> DataFrame:
        """Read all files in ``folders``, with one task per bucket where that avoids a shuffle."""
        if not folders:
            return super().load(spark, folders, schema)
        paths = [files.qualify_path(spark, folder) for folder in folders]
        parent = posixpath.commonprefix(paths).rpartition("/")[0]
        path_glob = (
            parent + "/{" + ",".join(path[len(parent) + 1 :] for path in paths) + "}"
        )
        with passing_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
                f"OPTIONS (path {quote_text(path_glob)}, recursiveFileLookup true) "
                f"CLUSTERED BY ({quote_name(self.column)}) INTO {self.buckets} BUCKETS"
            )
            return spark.table(table_name)


@dataclass(frozen=True)
class Csv:
    """CSV with a header, every field quoted and embedded quotes doubled.

    Leading and trailing spaces, line breaks, backslashes and microseconds all survive a round trip.
    Nulls and empty strings are written identically and both read back as null. Nested values are
    written as JSON and binary values as hex. ``encoding`` may be any single-byte code page, such as
    windows-1252; each unsupported code point is replaced with one question mark.
    """

    separator: str = ","
    encoding: str = "UTF-8"
    compression: str = "none"

    def __post_init__(self) -> None:
        # Fail fast on an unsupported encoding, before any job starts.
        code_page(self.encoding)

    def storable(self, df: DataFrame) -> DataFrame:
        """Convert columns with types that CSV does not support to strings."""
        conversions = {field.name: _as_text(field) for field in df.schema}
        conversions = {
            name: expr for name, expr in conversions.items() if expr is not None
        }
        return df.withColumns(conversions) if conversions else df

    def save(self, df: DataFrame, path: str, *partition_by: str) -> None:
        """Write ``df`` to a new folder."""
        df = self.storable(df)
        if codec := code_page(self.encoding):
            df = _map_values_and_names(df, codec.to_carriers, codec.carry)
        _writer(df, "csv", partition_by).option(
            "zlib.compress.level", "BEST_SPEED"
        ).save(
            path,
            **self._dialect(),
            quoteAll=True,
            compression=self.compression,
            maxRecordsPerFile=CSV_RECORDS_PER_FILE,
            timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
            timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        )

    def load(
        self,
        spark: SparkSession,
        folders: Sequence[str],
        schema: StructType | None = None,
        **options: str | bool,
    ) -> DataFrame:
        """Read all files in ``folders``. With no schema, columns are strings named by the header."""
        codec = code_page(self.encoding)
        reader = spark.read.options(**self._dialect(), **options)
        if codec and schema:
            schema = StructType(
                [StructField(codec.carry(c.name), c.dataType) for c in schema]
            )
        df = reader.csv(list(folders), schema, multiLine=True, recursiveFileLookup=True)
        return (
            _map_values_and_names(df, codec.from_carriers, codec.uncarry)
            if codec
            else df
        )

    def _dialect(self) -> dict[str, str | bool]:
        codec = code_page(self.encoding)
        # An explicit lineSep stops Spark from normalizing line breaks inside values.
        return {
            "sep": codec.carry(self.separator) if codec else self.separator,
            "encoding": CARRIER_ENCODING if codec else self.encoding,
            "header": True,
            "escape": '"',
            "lineSep": "\n",
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }


def choose_bucket_count(df: DataFrame) -> int:
    """Choose one bucket per input file, at least one per core and at most one per shuffle partition."""
    spark = df.sparkSession
    target_count = max(len(df.inputFiles()), spark.sparkContext.defaultParallelism)
    return min(target_count, int(spark.conf.get("spark.sql.shuffle.partitions")))


@contextmanager
def passing_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, keeping its files."""
    table_name = f"spark_catalog.default.buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _writer(
    df: DataFrame, format_name: str, partition_by: Sequence[str]
) -> DataFrameWriter:
    writer = df.write.format(format_name)
    return writer.partitionBy(*partition_by) if partition_by else writer


def _map_values_and_names(
    df: DataFrame, value_fn: Callable[[Column], Column], name_fn: Callable[[str], str]
) -> DataFrame:
    def map_column(field: StructField) -> Column:
        value = col(quote_name(field.name))
        is_string = isinstance(field.dataType, StringType)
        return (value_fn(value) if is_string else value).alias(name_fn(field.name))

    return df.select(list(map(map_column, df.schema)))


def _as_text(field: StructField) -> Column | None:
    if isinstance(field.dataType, ArrayType | MapType | StructType | VariantType):
        return to_json(quote_name(field.name))
    if isinstance(field.dataType, BinaryType):
        return F.hex(quote_name(field.name))
    if isinstance(field.dataType, NullType):
        return lit(None).cast("string")
    return None


FileFormat = Parquet | Csv

PARQUET = Parquet()
CSV = Csv()
COMPRESSED_CSV = Csv(compression="gzip")
# The system code page for Western Windows locales, which report consumers use.
SYSTEM_CSV = Csv(encoding="windows-1252")
