"""Action tables stored in a folder tree partitioned by database, schema and table.

The layout is ``database_name=fy2022/schema_name=0042/table_name=T_FI00_CCS/``, and the files hold
only the action columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from controlscope.settings import DEFAULT_SCOPE, Scope
from controlscope.sources.parquet_tables import (
    PLACEHOLDER_SCHEMA,
    list_non_empty_files,
    create_footer_session,
)
from controlscope.sources.schemas import (
    ACTION_COLUMNS,
    SCHEMAS,
    SOURCE_TABLE_COLUMNS,
    SOURCE_TABLE_SCHEMA,
    TABLE_TYPE,
)
from controlscope.sources.workspace import materialize


def write_table_folders(actions_df: DataFrame, root: str) -> None:
    """Write the unioned actions to a new folder tree, partitioned by source table.

    Rebalancing writes a small table as one file and splits a large one across several tasks.
    """
    actions_df.hint("rebalance", *SOURCE_TABLE_COLUMNS).write.partitionBy(
        *SOURCE_TABLE_COLUMNS
    ).parquet(root)


def union_table_folders(
    spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Read all in-scope action tables, with each row's source database, schema and table.

    This is a single scan regardless of table count: Spark lists the tree in parallel and prunes
    out-of-scope partitions. The explicit schema keeps codes such as ``0042`` as strings.
    """
    df = spark.read.schema(SCHEMAS["ccs_actions"]).parquet(root)
    return df.filter(scope.covers_action_table()).select(
        *_source_table_columns(), *ACTION_COLUMNS
    )


def describe_table_folders(spark: SparkSession, root: str) -> DataFrame:
    """Build a ``table_files`` catalog from a folder tree, with one row per non-empty file.

    This supports discovery, inventory and import coverage where no catalog exists. Tables may have
    any schema, since no data columns are read. Row counts come from Parquet footers, which Spark
    aggregates only per table, so the count is set on each table's first file and null on the rest.
    """
    df = (
        create_footer_session(spark)
        .read.schema(f"{PLACEHOLDER_SCHEMA}, {SOURCE_TABLE_SCHEMA}")
        .parquet(root)
    )
    table_counts_df = materialize(df.groupBy(*SOURCE_TABLE_COLUMNS).count()).select(
        *_source_table_columns(), "count"
    )
    files_df = list_non_empty_files(spark, [root], SOURCE_TABLE_COLUMNS)
    files_df = materialize(
        files_df.select(
            *_source_table_columns(), *files_df.drop(*SOURCE_TABLE_COLUMNS).columns
        )
    )
    first_files_df = files_df.groupBy(*SOURCE_TABLE_COLUMNS).agg(
        F.min("file_path").alias("file_path")
    )
    row_counts_df = first_files_df.join(
        table_counts_df, list(SOURCE_TABLE_COLUMNS)
    ).select("file_path", "count")
    return files_df.join(row_counts_df, "file_path", "left").select(
        xxhash64("file_path").alias("file_id"),
        *SOURCE_TABLE_COLUMNS,
        lit(TABLE_TYPE).alias("object_type"),
        lit(False).alias("is_system"),
        col("count").alias("row_count"),
        col("file_size").alias("size_bytes"),
        col("file_modification_time").cast("timestamp_ntz").alias("written_at"),
    )


def _source_table_columns() -> list[Column]:
    # Spark's partition paths encode empty strings and nulls alike, and these columns are never null.
    return [coalesce(name, lit("")).alias(name) for name in SOURCE_TABLE_COLUMNS]
