"""User-defined SQL reports with tables, columns and values bound at run time."""

from collections.abc import Iterable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from controlscope.functions.text import quote_name
from controlscope.reports.publishing import single_report
from controlscope.sources.tables import Tables
from controlscope.sources.views import temporary_view

COUNT_MATCHES_SQL = """
    SELECT :table_name AS table_name, :column_name AS column_name, :value AS bound_value,
           count(*) AS row_count
    FROM IDENTIFIER(:table)
    WHERE lower(rtrim(IDENTIFIER(:column))) = lower(rtrim(:value))
"""


@dataclass(frozen=True)
class SqlIdentifier:
    """A query parameter that represents a single SQL identifier, such as a column name."""

    text: str


def query_with_params(
    spark: SparkSession, query: str, parameters: Mapping[str, Any]
) -> DataFrame:
    """Run SQL with named parameters, which are bound and never interpolated into the query.

    Reference a DataFrame or ``SqlIdentifier`` as ``IDENTIFIER(:parameter)``, and any other value
    as ``:parameter``.
    """
    with ExitStack() as stack:

        def bind(value: Any) -> Any:
            if isinstance(value, DataFrame):
                return stack.enter_context(temporary_view(value))
            return quote_name(value.text) if isinstance(value, SqlIdentifier) else value

        return spark.sql(
            query, args={name: bind(value) for name, value in parameters.items()}
        )


def write_custom_report(
    tables: Tables,
    param_sets: Iterable[tuple[str, str, str]],
    folder: str,
    query: str = COUNT_MATCHES_SQL,
) -> DataFrame:
    """Run the query for each (table, column, value), write the results and read them back."""

    def run_query(table: str, column: str, value: str) -> DataFrame:
        identifiers = {"table": tables[table], "column": SqlIdentifier(column)}
        literals = {"table_name": table, "column_name": column, "value": value}
        return query_with_params(tables.spark, query, identifiers | literals)

    report = single_report(tables.spark, folder)
    report.replace(
        reduce(DataFrame.unionByName, [run_query(*params) for params in param_sets])
    )
    return report.read()
