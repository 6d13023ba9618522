"""Row- and column-level reconciliation between two stored versions of a set of tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    count_if,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from controlscope.functions.text import (
    digest,
    exact_text,
    join_items,
    quote_name,
    compact_key,
)
from controlscope.operators.joins import lookup
from controlscope.sources.tables import Tables
from controlscope.sources.workspace import materialize


def compare_table(old_df: DataFrame, new_df: DataFrame, key_column: str) -> DataFrame:
    """Return one row per ``key_column`` value (as ``row_key``) whose rows differ between versions.

    Comparison is exact and null-safe, and duplicate rows count. ``change_type`` is ``added``,
    ``removed`` or ``changed``; for changed keys, ``changed_columns`` lists the columns whose sets
    of values differ. A column missing from one version is treated as null there. Rows are shuffled
    as hashes; individual values are shuffled only for changed keys.
    """

    def prepare_side(df: DataFrame, other_df: DataFrame, is_new: bool) -> DataFrame:
        aligned_df = df.unionByName(other_df.limit(0), allowMissingColumns=True).to(
            schema
        )
        values = array(*map(exact_text, schema)).alias("values")
        row_key = struct(col(quote_name(key_column)).alias("row_key")).alias("key")
        return aligned_df.select(row_key, values, lit(is_new).alias("is_new"))

    schema = old_df.unionByName(new_df, allowMissingColumns=True).schema
    combined_df = prepare_side(old_df, new_df, False).union(
        prepare_side(new_df, old_df, True)
    )
    is_new = col("is_new")
    old_count = col("old_rows")
    new_count = col("new_rows")
    change_type = (
        when(old_count == 0, "added")
        .when(new_count == 0, "removed")
        .otherwise("changed")
    )
    diff_df = materialize(
        combined_df.groupBy(
            "key", digest(*(col("values")[i] for i in range(len(schema))))
        )
        .agg(count_if(~is_new).alias("old"), count_if(is_new).alias("new"))
        .groupBy("key")
        .agg(
            F.sum("old").alias("old_rows"),
            F.sum("new").alias("new_rows"),
            bool_or(col("old") != col("new")).alias("differs"),
        )
        .filter("differs")
        .select("key", change_type.alias("change_type"), old_count, new_count)
    )
    changed_keys_df = diff_df.filter(col("change_type") == "changed").select("key")
    column_names = transform(
        sort_array(collect_set("pos")), lambda i: lit(schema.names)[i]
    )
    changed_columns_df = (
        lookup(combined_df, changed_keys_df, ["key"], "left_semi")
        .select("key", is_new, posexplode("values"))
        .groupBy("key", "pos", compact_key(col("col")))
        .agg((F.min(is_new) == F.max(is_new)).alias("one_sided"))
        .filter("one_sided")
        .groupBy("key")
        .agg(join_items(column_names, ",").alias("changed_columns"))
    )
    return diff_df.join(changed_columns_df, "key", "left").select(
        "key.row_key", "change_type", old_count, new_count, "changed_columns"
    )


def compare_versions(
    old_tables: Tables, new_tables: Tables, key_columns: Mapping[str, str]
) -> DataFrame:
    """Run ``compare_table`` on each table in ``key_columns``, casting mixed key types to string."""
    diff_dfs = [
        compare_table(
            old_tables.as_stored(name), new_tables.as_stored(name), key_column
        ).select(lit(name).alias("table_name"), "*")
        for name, key_column in key_columns.items()
    ]
    if len({df.schema["row_key"].dataType for df in diff_dfs}) > 1:
        diff_dfs = [
            df.withColumn("row_key", col("row_key").cast("string")) for df in diff_dfs
        ]
    return reduce(DataFrame.union, diff_dfs)
