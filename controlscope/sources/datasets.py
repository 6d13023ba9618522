"""Versioned storage for tables and reports, with atomic commits."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substring_index
from pyspark.sql.types import StructType

from controlscope.sources import files
from controlscope.sources.formats import PARQUET, FileFormat
from controlscope.sources.versions import Version, VersionedFolder

UNPARTITIONED = "all"
# Folders below this size are candidates for compaction.
SMALL_BYTES = 32 << 20

Partition = str | int


class Dataset:
    """Files with a common schema in a versioned folder, optionally partitioned by one column.

    Partition values become folder names, so they must be non-null numbers or simple strings, such
    as years and months. Extra keyword arguments to the write methods are committed atomically with
    the data as ``notes`` metadata, so a job's checkpoint never gets ahead of its data.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_format: FileFormat = PARQUET,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.file_format = file_format
        self.partition_by = partition_by
        self._versions = VersionedFolder(spark, folder)

    def exists(self) -> bool:
        """Return whether the dataset has been written, even if it is empty."""
        return "schema" in self.notes()

    def notes(self) -> dict:
        """Return the latest value of each metadata entry."""
        return self._versions.current().notes

    def partitions(self) -> list[str]:
        """Return the stored partition values as sorted strings."""
        return sorted(self._versions.current().parts)

    def folders(self, partitions: Iterable[Partition] | None = None) -> list[str]:
        """Return the current data folders of all or selected partitions, for non-Spark readers."""
        return self._folders(self._versions.current(), partitions)

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the current version. Unselected partitions are pruned before file listing."""
        return self._read(self._versions.current(), partitions)

    def replace(self, df: DataFrame, **notes) -> None:
        """Overwrite the dataset with ``df``, which may be derived from its current contents."""
        self._add(df, partial(self._write, df, []), None, notes)

    def append(self, df: DataFrame, **notes) -> None:
        """Append ``df`` without modifying existing files."""
        self._add(df, partial(self._write, df, []), [], notes)

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[Partition], **notes
    ) -> None:
        """Truncate the given partitions and append ``df``.

        A listed partition that receives no rows is still written, as a file with no records.
        """
        names = [str(partition) for partition in partitions]
        self._add(df, partial(self._write, df, names), names, notes)

    def write_partition(self, df: DataFrame, partition: Partition, **notes) -> None:
        """Overwrite one partition, preserving row order. ``df`` omits the partition column."""
        with_partition_df = df.withColumn(self.partition_by, lit(partition))
        name = str(partition)
        self._add(with_partition_df, partial(self._write_one, df, name), [name], notes)

    def drop_partitions(self, partitions: Iterable[Partition], **notes) -> None:
        """Drop the given partitions."""
        base_version = self._versions.current()
        dropped = {str(partition) for partition in partitions}
        remaining_parts = {
            name: part
            for name, part in base_version.parts.items()
            if name not in dropped
        }
        self._versions.publish(
            Version(remaining_parts, base_version.notes | notes), based_on=base_version
        )

    def annotate(self, **notes) -> None:
        """Commit metadata without writing any data."""
        self.drop_partitions([], **notes)

    def merge_small_appends(self, num_appends: int) -> None:
        """Compact each partition's last ``num_appends`` appends into one if they are all small.

        When called after each append, this keeps the file count proportional to the data size at a
        bounded cost.
        """

        def is_small(folder: str) -> bool:
            return (
                files.get_size_bytes(self.spark, self._versions.absolute(folder))
                < SMALL_BYTES
            )

        base_version = self._versions.current()
        candidates = {
            name: part[-num_appends:]
            for name, part in base_version.parts.items()
            if len(part) >= num_appends
        }
        candidates = {
            name: folders
            for name, folders in candidates.items()
            if all(map(is_small, folders))
        }
        if not candidates:
            return
        partition_cols = [self.partition_by] if self.partition_by else []
        df = self._read(Version(candidates, base_version.notes), None).hint(
            "rebalance", *partition_cols
        )
        parts = base_version.parts | {
            name: base_version.parts[name][:-num_appends] for name in candidates
        }
        with self._versions.draft() as staging_dir:
            for name, folder in self._write(df, [], staging_dir).items():
                parts[name].append(folder)
        self._versions.publish(
            Version(parts, base_version.notes), based_on=base_version
        )

    def _read(
        self, version: Version, partitions: Iterable[Partition] | None
    ) -> DataFrame:
        if "schema" not in version.notes:
            raise FileNotFoundError(
                f"nothing has been written to {self._versions.folder}"
            )
        schema = StructType.fromJson(version.notes["schema"])
        file_schema = StructType(
            [field for field in schema if field.name != self.partition_by]
        )
        df = self.file_format.load(
            self.spark, self._folders(version, partitions), file_schema
        )
        if self.partition_by is None:
            return df
        partition_value = substring_index(
            substring_index("_metadata.file_path", "=", -1), "/", 1
        )
        partition_value = partition_value.cast(schema[self.partition_by].dataType)
        return df.withColumn(self.partition_by, partition_value).to(schema)

    def _folders(
        self, version: Version, partitions: Iterable[Partition] | None
    ) -> list[str]:
        names = (
            version.parts
            if partitions is None
            else {str(value) for value in partitions}
        )
        relative_paths = [
            folder for name in sorted(names) for folder in version.parts.get(name, [])
        ]
        return [self._versions.absolute(folder) for folder in relative_paths]

    def _add(
        self,
        df: DataFrame,
        write_fn: Callable[[str], dict[str, str]],
        overwrite_partitions: list[str] | None,
        notes: dict,
    ) -> None:
        """Commit the files ``write_fn`` stages, replacing the given partitions (all if ``None``)."""
        base_version = self._versions.current()
        dropped = (
            base_version.parts if overwrite_partitions is None else overwrite_partitions
        )
        parts = {
            name: part
            for name, part in base_version.parts.items()
            if name not in dropped
        }
        schema = self.file_format.storable(df).schema.toNullable()
        stored_schema = (
            StructType.fromJson(base_version.notes["schema"]) if parts else schema
        )
        if stored_schema.simpleString() != schema.simpleString():
            raise ValueError(
                f"cannot add {schema.simpleString()} to {stored_schema.simpleString()}"
            )

        with self._versions.draft() as staging_dir:
            for name, folder in write_fn(staging_dir).items():
                parts[name] = [*parts.get(name, []), folder]
        notes = {**base_version.notes, **notes, "schema": schema.jsonValue()}
        self._versions.publish(Version(parts, notes), based_on=base_version)

    def _write(
        self, df: DataFrame, required_partitions: list[str], staging_dir: str
    ) -> dict[str, str]:
        path = self._versions.absolute(staging_dir)
        if self.partition_by is None:
            self.file_format.save(df, path)
            return {UNPARTITIONED: staging_dir}
        self.file_format.save(df, path, self.partition_by)
        names = files.list_names(self.spark, path, folders_only=True)
        partition_paths = {
            name.split("=", 1)[1]: f"{staging_dir}/{name}"
            for name in names
            if "=" in name
        }
        for name in set(required_partitions) - set(partition_paths):
            partition_paths |= self._write_one(df.limit(0), name, staging_dir)
        if not partition_paths:
            files.delete_if_owned(self.spark, path)
        return partition_paths

    def _write_one(
        self, df: DataFrame, partition: str, staging_dir: str
    ) -> dict[str, str]:
        folder = f"{staging_dir}/{self.partition_by}={partition}"
        self.file_format.save(
            df.drop(self.partition_by), self._versions.absolute(folder)
        )
        return {partition: folder}
