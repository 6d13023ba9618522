"""Monthly partitioning of timestamped tables, so filters on recent rows scan few files.

Spark cannot use Parquet statistics for ``timestamp_ntz`` columns, so sorting alone enables no data
skipping. It can prune files by path, such as ``month_of_log_date=202403/part-0.parquet``.
Partition folders would add a column to a catalog table, so those tables encode the month in the
file name instead, as in ``part-0.month_of_log_date=202403.parquet``.
"""

import re
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_extract

from controlscope.functions.text import quote_name
from controlscope.functions.times import timestamp_ntz_literal, year_month
from controlscope.sources import files


def folder_level(column: str) -> str:
    """Return the name of the month partition column derived from ``column``."""
    return "month_of_" + re.sub(r"\W", "_", column.lower(), flags=re.ASCII)


def month_folder(timestamp: Column) -> Column:
    """Return the month partition value as ``yyyyMM``, or ``undated`` for a null timestamp."""
    return coalesce(year_month(timestamp), lit("undated"))


def move_to_monthly_files(
    spark: SparkSession, folder: str, partition_col: str, destination: str
) -> None:
    """Move a folder tree, flattening the leaf ``partition_col`` folders into the file names."""
    files.make_folder(spark, destination)
    for name in files.list_names(spark, folder, folders_only=True):
        if not name.startswith(f"{partition_col}="):
            move_to_monthly_files(
                spark, f"{folder}/{name}", partition_col, f"{destination}/{name}"
            )
            continue
        for file in files.list_names(spark, f"{folder}/{name}"):
            stem, _, extension = file.partition(".")
            files.move(
                spark,
                f"{folder}/{name}/{file}",
                f"{destination}/{stem}.{name}.{extension}",
            )


def filter_after(df: DataFrame, column: str, cutoff: datetime) -> DataFrame:
    """Filter any table to rows after ``cutoff``, pruning files whose path has an earlier month."""
    is_after_cutoff = col(quote_name(column)) > timestamp_ntz_literal(cutoff)
    try:
        path = df.metadataColumn("_metadata").file_path
    except AnalysisException:
        return df.filter(is_after_cutoff)
    month = regexp_extract(path, rf"[/.]{folder_level(column)}=(\d{{6}})[/.]", 1)
    return df.filter(
        is_after_cutoff
        & ((month == "") | (month >= f"{cutoff.year:04}{cutoff.month:02}"))
    )
