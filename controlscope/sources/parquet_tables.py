"""Read externally written Parquet tables, taking schemas and row counts from the file footers."""

import re
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    MapType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from controlscope.functions.text import quote_name
from controlscope.sources import files
from controlscope.sources.sessions import clone_session

# Only the DataSource V2 reader can push a count down to the Parquet footers.
FOOTER_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}
# An empty file contains only a footer, which stays below this size even with thousands of columns.
EMPTY_FILE_BYTES = 1 << 20
# Below this file size, scanning the rows is cheaper than running a separate job for the table.
SMALL_FILE_BYTES = 8 << 20
PLACEHOLDER_SCHEMA = "unread int"
# Schema of the binaryFile source, which opens a file only if its content column is selected.
LISTING_COLUMNS = "path string, modificationTime timestamp, length long, content binary"
# Within each family, a union widens its inputs to a common type without losing values.
TYPE_FAMILIES = (
    IntegralType | DecimalType,
    ByteType | ShortType | IntegerType | FloatType | DoubleType,
    DateType | TimestampNTZType,
    ArrayType,
    MapType,
    StructType,
)


class TableSize(NamedTuple):
    """A table's row count and, if known, its size in bytes."""

    row_count: int
    size_bytes: int | None


@dataclass(frozen=True)
class FolderTable:
    """A table stored as a Parquet file or directory. ``path`` is a literal path, not a glob."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read the table with the merged schema of all its files."""
        return read_with_merged_schema(self.spark, _escape_glob(self.path))

    def size(self) -> TableSize:
        """Return the row count and size in bytes."""
        return get_table_size(self.spark, _escape_glob(self.path))

    def parquet_files(self) -> list[str]:
        """List the URIs of the table's files without opening them."""
        return _scan_without_columns(self.spark, [_escape_glob(self.path)]).inputFiles()


def read_with_merged_schema(
    spark: SparkSession, path: str, texts: tuple[str, ...] = ()
) -> DataFrame:
    """Read a table whose schema may have evolved across files.

    The result includes all columns, with nulls where a file lacks one. A widened column (e.g. int
    to bigint) takes the wider type. A column with incompatible types (e.g. int and string, or bigint
    and double) is cast to string to avoid data loss. Column names are matched case-insensitively.
    ``texts`` lists partition columns to keep as strings even if their values look numeric.
    """
    if (df := _try_read_merged(spark, path)) is None:
        return _read_and_union_by_schema(spark, path, texts)
    schema = _with_string_types(df.schema, texts)
    return df if schema == df.schema else spark.read.schema(schema).parquet(path)


def create_footer_session(spark: SparkSession) -> SparkSession:
    """Return a clone of ``spark`` that counts rows from footers, leaving ``spark`` unchanged."""
    return clone_session(spark, FOOTER_SETTINGS)


def list_non_empty_files(
    spark: SparkSession, paths: list[str], texts: tuple[str, ...] = ()
) -> DataFrame:
    """List non-empty files with their partition columns ``texts``, path, size and modification time.

    Values come from the file listing. Only files small enough to be empty are opened to check for rows.
    """
    partition_ddl = [f"{name} string" for name in texts]
    listing_df = spark.read.schema(", ".join([LISTING_COLUMNS, *partition_ddl])).load(
        paths, "binaryFile"
    )
    is_small = col("_metadata.file_size") < EMPTY_FILE_BYTES
    small_df = _scan_without_columns(spark, paths, *partition_ddl).filter(
        is_small & (col("_metadata.row_index") == 0)
    )
    columns = [
        *texts,
        *(
            f"_metadata.file_{suffix}"
            for suffix in ("path", "size", "modification_time")
        ),
    ]
    return listing_df.filter(~is_small).select(columns).union(small_df.select(columns))


def measure_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Return one row with the ``row_count``, ``file_count`` and ``size_bytes`` of non-empty files.

    In a session from ``create_footer_session``, the row count is computed without scanning rows.
    """
    count_df = (
        spark.read.schema(PLACEHOLDER_SCHEMA)
        .parquet(*paths)
        .agg(F.count("*").alias("row_count"))
    )
    sizes_df = list_non_empty_files(spark, list(paths)).select(
        col("file_size").alias("length")
    )
    return count_df.unionByName(sizes_df, allowMissingColumns=True).agg(
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        F.count("length").alias("file_count"),
        coalesce(F.sum("length"), lit(0)).alias("size_bytes"),
    )


def get_table_size(spark: SparkSession, *paths: str) -> TableSize:
    """Collect the row count and size in bytes computed by ``measure_files``."""
    stats = measure_files(create_footer_session(spark), *paths).first()
    return TableSize(stats.row_count, stats.size_bytes)


def get_small_table_sizes(
    spark: SparkSession, uris_by_table: Mapping[Hashable, list[str]]
) -> dict[Hashable, TableSize]:
    """Compute the sizes of multiple tables from their file URIs in one scan that reads no columns.

    Files of ``SMALL_FILE_BYTES`` or more are not opened, and their tables are omitted from the result.
    """
    uri_lookup = {
        urlsplit(unquote(uri)): uri for uris in uris_by_table.values() for uri in uris
    }
    df = _scan_without_columns(
        spark, (_escape_glob(unquote(uri)) for uri in uri_lookup.values())
    )
    small_df = df.filter(col("_metadata.file_size") < SMALL_FILE_BYTES)
    counts = (
        small_df.groupBy("_metadata.file_path", "_metadata.file_size").count().collect()
    )
    file_sizes = {
        uri_lookup[urlsplit(unquote(path))]: TableSize(count, size)
        for path, size, count in counts
    }

    def is_small(uri: str) -> bool:
        return (
            uri in file_sizes
            or files.get_size_bytes(spark, unquote(uri)) < SMALL_FILE_BYTES
        )

    def sum_file_sizes(uris: list[str]) -> TableSize:
        sizes = [file_sizes[uri] for uri in uris if uri in file_sizes]
        return TableSize(
            sum(size.row_count for size in sizes),
            sum(size.size_bytes for size in sizes),
        )

    return {
        name: sum_file_sizes(uris)
        for name, uris in uris_by_table.items()
        if all(map(is_small, uris))
    }


def input_paths(df: DataFrame) -> list[str]:
    """Return the input files of ``df`` as decoded, glob-escaped paths that a reader accepts."""
    return [_escape_glob(unquote(uri)) for uri in df.inputFiles()]


def input_row_count(df: DataFrame) -> int:
    """Count the rows in the Parquet input files of ``df`` using only their footers."""
    if not (paths := [path for path in input_paths(df) if path.endswith(".parquet")]):
        return 0
    return (
        create_footer_session(df.sparkSession)
        .read.schema(PLACEHOLDER_SCHEMA)
        .parquet(*paths)
        .count()
    )


def _scan_without_columns(
    spark: SparkSession, paths: Iterable[str], *partition_ddl: str
) -> DataFrame:
    # Select the V1 reader by class name, because only V1 exposes each row's source file.
    return spark.read.schema(", ".join([PLACEHOLDER_SCHEMA, *partition_ddl])).load(
        list(paths),
        "org.apache.spark.sql.execution.datasources.parquet.ParquetFileFormat",
    )


def _escape_glob(path: str) -> str:
    return re.sub(r"[][\\*?{}]", r"\\\g<0>", path)


def _try_read_merged(spark: SparkSession, *paths: str) -> DataFrame | None:
    """Read the files in one scan with ``mergeSchema``, or return None if column types conflict."""
    try:
        return spark.read.parquet(*paths, mergeSchema=True)
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        return None


def _with_string_types(schema: StructType, texts: tuple[str, ...]) -> StructType:
    string_type = StringType()
    return StructType(
        [StructField(c.name, string_type) if c.name in texts else c for c in schema]
    )


def _list_files_oldest_first(spark: SparkSession, folder: str) -> list[str]:
    listing_df = (
        spark.read.format("binaryFile").load(folder).select("modificationTime", "path")
    )
    return [_escape_glob(path) for _, path in sorted(listing_df.collect())]


def _split_by_compatible_schema(
    spark: SparkSession, paths: list[str]
) -> Iterator[tuple[StructType, list]]:
    """Split files with conflicting schemas into mergeable groups, yielding ``(schema, paths)`` pairs.

    Column types rarely change, so recursively bisecting the files by age terminates quickly.
    """
    midpoint = len(paths) // 2
    for group in (paths[:midpoint], paths[midpoint:]):
        if (df := _try_read_merged(spark, *group)) is None:
            yield from _split_by_compatible_schema(spark, group)
        else:
            yield df.schema, group


def _read_and_union_by_schema(
    spark: SparkSession, folder: str, texts: tuple[str, ...]
) -> DataFrame:
    """Union one scan per distinct file schema, placing the partition columns last."""
    partition_schema = _with_string_types(
        spark.read.schema(PLACEHOLDER_SCHEMA).parquet(folder).schema[1:], texts
    )
    paths_by_schema = defaultdict(list)
    for schema, paths in _split_by_compatible_schema(
        spark, _list_files_oldest_first(spark, folder)
    ):
        data_fields = (
            field for field in schema if field.name not in partition_schema.names
        )
        paths_by_schema[StructType([*data_fields, *partition_schema])] += paths
    # Unlike the input paths, basePath is not treated as a glob, so it must be unescaped.
    conflicts = _find_type_conflicts(paths_by_schema)
    base_path = re.sub(r"\\(.)", r"\1", folder)

    def read_group(schema: StructType) -> DataFrame:
        df = (
            spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*paths_by_schema[schema])
        )
        columns_to_cast = (name for name in schema.names if name.lower() in conflicts)
        return df.withColumns(
            {name: col(quote_name(name)).cast("string") for name in columns_to_cast}
        )

    merged_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        map(read_group, paths_by_schema),
    )
    return merged_df.select(
        *map(quote_name, sorted(merged_df.columns, key=partition_schema.names.count))
    )


def _find_type_conflicts(schemas: Iterable[StructType]) -> set[str]:
    """Return the lowercase names of columns whose types differ and share no type family."""
    types_by_column = defaultdict(set)
    for field in chain.from_iterable(schemas):
        types_by_column[field.name.lower()] |= {field.dataType} - {NullType()}

    def are_compatible(types: set[DataType]) -> bool:
        return any(
            all(isinstance(data_type, family) for data_type in types)
            for family in TYPE_FAMILIES
        )

    return {
        name
        for name, types in types_by_column.items()
        if len(types) > 1 and not are_compatible(types)
    }
