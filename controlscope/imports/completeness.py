"""Import completeness checks: missing inputs per company, blocked reports and row count changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    try_divide,
    when,
)

from controlscope.catalog.inventory import is_user_table
from controlscope.functions.text import fold, folded
from controlscope.operators.graphs import shortest_path_lengths
from controlscope.reports.configuration import input_tokens, is_enabled
from controlscope.reports.coverage import each_token_supplied
from controlscope.settings import DEFAULT_SCOPE, Scope
from controlscope.sources.tables import Tables

YEAR_AND_CODE = ("fiscal_year", "cpy_code")


def find_coverage_gaps_by_company(
    catalog: DataFrame,
    table_files: DataFrame,
    companies: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return the inputs of enabled reports that have no data, per company and fiscal year."""
    required_inputs = _get_required_inputs(catalog.filter(is_enabled())).groupBy(
        "token"
    )
    required_inputs = required_inputs.agg(count("*").alias("reports_affected"))
    return (
        _find_missing_inputs(required_inputs, table_files, companies, scope)
        .join(required_inputs, "token")
        .select(*YEAR_AND_CODE, col("token").alias("refquery"), "reports_affected")
    )


def find_blocked_reports(
    catalog: DataFrame,
    table_files: DataFrame,
    companies: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return the enabled reports that cannot be rebuilt, per company and fiscal year.

    An input that names a report, enabled or not, refers to that report's output. ``depth`` is 0 if
    a report directly needs a missing table, otherwise the number of dependency hops to one that does.
    """
    producers = catalog.select(
        fold("rpt_code").alias("token"), col("rpt_code").alias("source")
    )
    inputs = _get_required_inputs(catalog)
    table_inputs = inputs.join(producers, "token", "left_anti").withColumnRenamed(
        "rpt_code", "node"
    )
    dependency_edges = inputs.join(producers, "token").withColumnRenamed(
        "rpt_code", "target"
    )
    directly_blocked = _find_missing_inputs(
        table_inputs, table_files, companies, scope
    ).join(table_inputs, "token")
    return (
        shortest_path_lengths(directly_blocked, dependency_edges, YEAR_AND_CODE)
        .withColumnRenamed("node", "rpt_code")
        .join(catalog.filter(is_enabled()), "rpt_code", "left_semi")
        .select(*YEAR_AND_CODE, "rpt_code", "depth")
    )


def import_volume_change(
    table_files: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compare each table's row count with the previous fiscal year. Missing tables count as 0."""
    extended_scope = Scope(
        (*scope.years, *(year - 1 for year in scope.years)), scope.database_prefix
    )
    # Each file contributes to its own year's row_count and to the next year's previous_rows.
    contributions = table_files.filter(
        is_user_table() & extended_scope.covers_database()
    ).select(
        scope.fiscal_year(),
        *folded("schema_name", "table_name"),
        coalesce("row_count", lit(0)).alias("rows"),
        explode(lit([0, 1])).alias("years_later"),
    )
    row_count = col("rows")
    year_offset = col("years_later")
    return (
        contributions.withColumn("fiscal_year", col("fiscal_year") + year_offset)
        .filter(col("fiscal_year").isin(*scope.years))
        .groupBy("fiscal_year", "schema_name", "table_name")
        .agg(
            F.sum(when(year_offset == 0, row_count).otherwise(0)).alias("row_count"),
            F.sum(when(year_offset == 1, row_count).otherwise(0)).alias(
                "previous_rows"
            ),
        )
        .filter((col("row_count") > 0) | (col("previous_rows") > 0))
        .withColumn("ratio", try_divide("row_count", "previous_rows"))
    )


def _get_required_inputs(catalog: DataFrame) -> DataFrame:
    """Return each report's distinct, normalized, non-empty input tokens."""
    raw_tokens = catalog.select("rpt_code", explode(input_tokens()).alias("token"))
    return (
        raw_tokens.select("rpt_code", *folded("token"))
        .filter(col("token") != "")
        .distinct()
    )


def _find_missing_inputs(
    required_inputs: DataFrame,
    table_files: DataFrame,
    companies: DataFrame,
    scope: Scope,
) -> DataFrame:
    """Return one row per fiscal year, company and required ``token`` that has no data.

    The set difference of required and available tokens produces only the missing rows. Both sets
    are bounded by the number of inputs in the report catalog.
    """
    is_populated = is_user_table() & scope.covers_database() & (col("row_count") > 0)
    available_inputs = (
        table_files.filter(is_populated)
        .select(scope.fiscal_year(), fold("schema_name").alias("schema"), "table_name")
        .distinct()
        .select("fiscal_year", "schema", each_token_supplied())
        .join(required_inputs, "token", "left_semi")
        .groupBy("fiscal_year", "schema")
        .agg(collect_set("token").alias("present"))
    )
    missing_tokens = array_except("needed", coalesce("present", array()))
    return (
        companies.select(
            "cpy_code", fold("cpy_code").alias("schema"), scope.each_year()
        )
        .join(available_inputs, ["fiscal_year", "schema"], "left")
        .withColumn("needed", required_inputs.agg(collect_set("token")).scalar())
        .select(*YEAR_AND_CODE, explode(missing_tokens).alias("token"))
    )


def run_coverage_gaps_by_company(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """List missing inputs per company, which the coverage report omits if any company has them."""
    tables = Tables(spark, data_dir)
    return find_coverage_gaps_by_company(
        tables["report_catalog"], tables["table_files"], tables["companies"], scope
    )


def run_blocked_reports(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Trace missing imports downstream through the report dependency graph."""
    tables = Tables(spark, data_dir)
    return find_blocked_reports(
        tables["report_catalog"], tables["table_files"], tables["companies"], scope
    )


def run_import_volume_change(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compare table row counts year over year to detect incomplete imports."""
    return import_volume_change(Tables(spark, data_dir)["table_files"], scope)
