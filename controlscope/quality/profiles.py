"""Column profiling: null counts, raw and normalized distinct counts, lengths and ranges."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import (
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from controlscope.exports.dumps import WAREHOUSE_TABLES
from controlscope.functions.text import exact_text, fold, quote_name, compact_key
from controlscope.sources.tables import Tables, create_local_df


def profile_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of exact statistics per table and column, including for empty tables.

    ``folded_values``, ``blank_count`` and ``max_length`` apply to strings, the min/max numbers to
    integers and the min/max times to timestamps; they are null for other types. Each table is
    scanned once, and only its distinct values are shuffled, with long values hashed.
    """
    column_specs = [
        (name, field.name, isinstance(field.dataType, StringType))
        for name, df in tables.items()
        for field in df.schema
    ]
    column_ids = {spec[:2]: i for i, spec in enumerate(column_specs)}
    schema = "column int, table_name string, column_name string, is_text boolean"
    columns_df = create_local_df(
        spark, [(i, *spec) for i, spec in enumerate(column_specs)], schema
    )
    cell_dfs = [
        df.select(
            inline(
                array(*(_cell_struct(column_ids[name, c.name], c) for c in df.schema))
            )
        )
        for name, df in tables.items()
    ]

    def coalesce_count(name: str, condition: Column = lit(True)) -> Column:
        return when(condition, coalesce(name, lit(0))).alias(name)

    return columns_df.join(
        _compute_column_stats(reduce(DataFrame.union, cell_dfs)), "column", "left"
    ).select(
        "table_name",
        "column_name",
        *map(coalesce_count, ("row_count", "null_count", "distinct_values")),
        *(
            coalesce_count(name, col("is_text"))
            for name in ("folded_values", "blank_count")
        ),
        "max_length",
        "min_number",
        "max_number",
        "min_time",
        "max_time",
    )


def run_profile_warehouse(
    spark: SparkSession, data_dir: str, table_names: Iterable[str] = WAREHOUSE_TABLES
) -> DataFrame:
    """Profile every column of the warehouse tables."""
    tables = Tables(spark, data_dir)
    return profile_tables(spark, {name: tables.as_stored(name) for name in table_names})


def _cell_struct(column_id: int, field: StructField) -> Column:
    value = col(quote_name(field.name))

    def cast_if_type(source_type: type, target_type: str) -> Column:
        return (value if isinstance(field.dataType, source_type) else lit(None)).cast(
            target_type
        )

    text = cast_if_type(StringType, "string")
    range_types = IntegralType | TimestampType | TimestampNTZType
    other_value = text if isinstance(field.dataType, range_types) else exact_text(field)
    return struct(
        lit(column_id).alias("column"),
        value.isNotNull().alias("filled"),
        cast_if_type(IntegralType, "long").alias("number"),
        cast_if_type(TimestampType | TimestampNTZType, "timestamp_ntz").alias("time"),
        compact_key(other_value).alias("other"),
        compact_key(fold(text)).alias("folded"),
        length(text).alias("length"),
    )


def _compute_column_stats(cells_df: DataFrame) -> DataFrame:
    """Aggregate statistics by distinct value, then by normalized value, then by column."""
    is_not_null = col("filled")
    normalized = col("folded")
    frequency = col("count")
    metrics = {
        "row_count": (F.sum, frequency),
        "null_count": (F.sum, when(~is_not_null, frequency)),
        "distinct_values": (F.sum, is_not_null.cast("long")),
        "blank_count": (F.sum, when(length(normalized) == 0, frequency)),
        "max_length": (F.max, "length"),
        "min_number": (F.min, "number"),
        "max_number": (F.max, "number"),
        "min_time": (F.min, "time"),
        "max_time": (F.max, "time"),
    }
    return (
        cells_df.groupBy(cells_df.columns)
        .count()
        .groupBy("column", "folded")
        .agg(*(agg_fn(expr).alias(name) for name, (agg_fn, expr) in metrics.items()))
        .groupBy("column")
        .agg(
            count(normalized).alias("folded_values"),
            *(agg_fn(name).alias(name) for name, (agg_fn, _) in metrics.items()),
        )
    )
