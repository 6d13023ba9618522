"""Build the yearly action reports directly from the databases in a table catalog."""

import posixpath
from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from controlscope.operators.tasks import FAILED, run_in_parallel
from controlscope.reports.actions import all_actions, latest_status
from controlscope.reports.publishing import yearly_report, years_at_once
from controlscope.settings import DEFAULT_SCOPE, Scope
from controlscope.sources.databases import Database
from controlscope.sources.datasets import Dataset
from controlscope.sources.schemas import SOURCE_TABLE_SCHEMA
from controlscope.sources.tables import TableSource, create_local_df
from controlscope.staging.consolidation import stage_actions
from controlscope.staging.gathering import gather_action_tables

REPORTS = {"all_actions": all_actions, "latest_status": latest_status}


class CatalogRun(NamedTuple):
    """The staged input rows of the reports, and the failed tables with their ``reason``."""

    staged: DataFrame
    failed_tables: DataFrame


def report_from_catalog(
    databases: Iterable[Database],
    dimensions: TableSource,
    base_dir: str,
    scope: Scope = DEFAULT_SCOPE,
) -> CatalogRun:
    """Stage the action tables and overwrite each year's history and latest-status reports.

    Companies, rules and statuses come from ``dimensions``. Rows are not validated. Tables that
    could not be read are listed in ``base_dir/failed_tables``.
    """
    spark = dimensions.spark
    actions, failures = gather_action_tables(spark, databases, scope)
    failed_tables = Dataset(spark, posixpath.join(base_dir, "failed_tables"))
    failure_rows = [
        (*table_id, FAILED, reason) for table_id, reason in failures.items()
    ]
    failed_tables.replace(
        create_local_df(
            spark, failure_rows, f"{SOURCE_TABLE_SCHEMA}, status string, reason string"
        )
    )
    staged_df = stage_actions(actions, dimensions["companies"], scope)

    def write_report(name: str) -> None:
        report_df = REPORTS[name](
            staged_df, dimensions["ccm_rules"], dimensions["ccm_statuses"]
        )
        output = yearly_report(spark, posixpath.join(base_dir, name))
        output.replace_partitions(years_at_once(report_df), scope.years)

    run_in_parallel(spark, {name: partial(write_report, name) for name in REPORTS})
    return CatalogRun(staged_df.drop("fiscal_year"), failed_tables.read())
