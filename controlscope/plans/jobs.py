"""Report job definitions and the switches that select them."""

import posixpath
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from controlscope.catalog.listing import MASTER_TABLES
from controlscope.exports import extracts
from controlscope.exports.dumps import Bundle, warehouse_of
from controlscope.exports.requests import Request, export_requests
from controlscope.operators.tasks import FAILED, OK
from controlscope.plans.fiscal_year import write_fiscal_year_reports
from controlscope.reports.actions import all_actions, latest_status
from controlscope.reports.configuration import in_code_order
from controlscope.reports.errors import recent_errors
from controlscope.reports.publishing import yearly_report, years_at_once
from controlscope.reports.user_access import user_access_of
from controlscope.settings import DEFAULT_SCOPE, REPORTING_TIME, Scope
from controlscope.sources.databases import Database
from controlscope.sources.formats import CSV, Csv
from controlscope.sources.tables import TableSource
from controlscope.sources.views import temporary_view
from controlscope.staging.consolidation import stage_actions

MODES = ("all", "explicit", "negate")

# The switch for each job of a full run, longest-running first. The error report has no switch.
SWITCH_BY_JOB = {
    "fiscal_year_reports": "fiscal_year",
    "export_warehouse": "warehouse",
    "export_master_tables": "master",
    "user_access": "users",
    "export_company_view": "special",
    "export_company_table": "special",
    "export_filtered_extract": "special",
    "recent_errors": None,
    "report_configuration": "configuration",
}
SWITCHES = tuple(dict.fromkeys(filter(None, SWITCH_BY_JOB.values())))
# The job that replaces the three default extracts when specific extracts are requested.
REQUESTED_EXTRACTS = "export_business_extracts"


class JobOutput(NamedTuple):
    """An output written by a job, with the row count obtained by reading it back."""

    name: str
    row_count: int | None
    status: str = OK


# A job takes the run directory and returns the outputs it wrote there.
Job = Callable[[str], list[JobOutput]]


def select_jobs(mode: str, switches: Iterable[str] = ()) -> list[str]:
    """Select ``all`` jobs, those whose switch is set (``explicit``) or the rest (``negate``)."""
    switches = set(switches)
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    if not switches <= set(SWITCHES):
        raise ValueError(f"switches must be among {SWITCHES}, not {sorted(switches)}")
    return [
        job
        for job, switch in SWITCH_BY_JOB.items()
        if mode == "all" or (switch in switches) == (mode == "explicit")
    ]


@dataclass(frozen=True)
class ReportJobs:
    """The inputs, settings and jobs of a report run.

    Each public method except ``named`` is a job with the same name as its output directory.
    ``requests`` specifies extracts from the fiscal-year ``databases``. All output uses the CSV
    ``dialect``, and finding hashes are computed using the ``hash_charset`` encoding.
    """

    tables: TableSource
    master: Database | None = None
    now: datetime = REPORTING_TIME
    scope: Scope = DEFAULT_SCOPE
    clock24: bool = False
    warehouse: Database | None = None
    dialect: Csv = CSV
    hash_charset: str = "UTF-8"
    databases: Sequence[Database] = ()
    requests: Sequence[Request] = ()

    def named(self, names: Iterable[str]) -> dict[str, Job]:
        """Return the named jobs in the given order. No data is read until a job runs."""
        if self.requests:
            names = [
                REQUESTED_EXTRACTS if SWITCH_BY_JOB.get(n) == "special" else n
                for n in names
            ]
        return {name: getattr(self, name) for name in names}

    def fiscal_year_reports(self, run_dir: str) -> list[JobOutput]:
        """Write the three reports for each fiscal year, using only valid source tables."""
        settings = (self.scope, self.clock24, self.dialect, self.hash_charset)
        return [
            JobOutput(
                f"{output.report}_{output.fiscal_year}", output.row_count, output.status
            )
            for output in write_fiscal_year_reports(self.tables, run_dir, *settings)
        ]

    def all_actions(self, run_dir: str) -> list[JobOutput]:
        """Write only the control history, without validation. Not part of a full run."""
        return self._yearly(run_dir, "all_actions", all_actions)

    def latest_status(self, run_dir: str) -> list[JobOutput]:
        """Write only the latest-status report, without validation. Not part of a full run."""
        build = partial(latest_status, hash_charset=self.hash_charset)
        return self._yearly(run_dir, "latest_status", build)

    def report_configuration(self, run_dir: str) -> list[JobOutput]:
        """Export the report catalog."""
        catalog_df = self.tables.as_stored("report_catalog")
        return self._csv(run_dir, "report_configuration", in_code_order(catalog_df))

    def recent_errors(self, run_dir: str) -> list[JobOutput]:
        """Write the recent errors report."""
        report_df = recent_errors(
            self.tables["build_log"], self.tables["import_runs"], self.now
        )
        return self._csv(run_dir, "recent_errors", report_df)

    def user_access(self, run_dir: str) -> list[JobOutput]:
        """Write the user access report."""
        return self._csv(run_dir, "user_access", user_access_of(self.tables))

    def export_company_view(self, run_dir: str) -> list[JobOutput]:
        """Export the view of one company's actions."""
        actions = self.tables["ccs_actions"]
        statuses = self.tables["ccm_statuses"]
        with temporary_view(extracts.company_view(actions, statuses)) as view_name:
            return self._csv(
                run_dir, "export_company_view", self.tables.spark.table(view_name)
            )

    def export_company_table(self, run_dir: str) -> list[JobOutput]:
        """Export one company's action table."""
        df = extracts.company_table(self.tables["ccs_actions"])
        table_dir = extracts.folder_name(
            extracts.YEAR, extracts.COMPANY, extracts.COMPANY_TABLE
        )
        return self._csv(run_dir, "export_company_table", df, table_dir)

    def export_filtered_extract(self, run_dir: str) -> list[JobOutput]:
        """Export the log lines of one module."""
        df = self.tables.as_stored(extracts.FILTERED_TABLE)
        df = extracts.matching_rows(df, extracts.FILTER_COLUMN, extracts.FILTER_VALUE)
        return self._csv(run_dir, "export_filtered_extract", df)

    def export_business_extracts(self, run_dir: str) -> list[JobOutput]:
        """Export the requested tables and views."""
        sink_args = (posixpath.join(run_dir, REQUESTED_EXTRACTS), self.dialect)
        summary_df = export_requests(
            self.tables.spark,
            self.databases,
            self.requests,
            *sink_args,
            self.scope.database_prefix,
        )
        return [
            JobOutput(r.extract_name, r.row_count, r.status)
            for r in summary_df.collect()
        ]

    def export_warehouse(self, run_dir: str) -> list[JobOutput]:
        """Export all warehouse tables, defaulting to the application's tables."""
        warehouse = self.warehouse or warehouse_of(self.tables)
        return self._dump(run_dir, "export_warehouse", warehouse, None)

    def export_master_tables(self, run_dir: str) -> list[JobOutput]:
        """Export the allowlisted tables of the master database."""
        if self.master is None:
            raise ValueError("no master database was given")
        return self._dump(run_dir, "export_master_tables", self.master, MASTER_TABLES)

    def _yearly(
        self, run_dir: str, name: str, build: Callable[..., DataFrame]
    ) -> list[JobOutput]:
        tables, years = self.tables, self.scope.years
        staged_df = stage_actions(
            tables["ccs_actions"], tables["companies"], self.scope
        )
        report_df = build(
            staged_df, tables["ccm_rules"], tables["ccm_statuses"], self.clock24
        )
        output = yearly_report(
            tables.spark, posixpath.join(run_dir, name), self.dialect
        )
        output.replace_partitions(years_at_once(report_df), years)
        counts_by_year = dict(
            output.read(years).groupBy("fiscal_year").count().collect()
        )
        return [
            JobOutput(f"{name}_{year}", counts_by_year.get(year, 0)) for year in years
        ]

    def _dump(
        self,
        run_dir: str,
        name: str,
        database: Database,
        allowed_tables: Iterable[str] | None,
    ) -> list[JobOutput]:
        bundle = Bundle(self.tables.spark, posixpath.join(run_dir, name), self.dialect)
        bundle.replace(database, allowed_tables)
        manifest = bundle.manifest().collect()
        status = OK if all(entry.status == OK for entry in manifest) else FAILED
        return [
            JobOutput(name, sum(entry.row_count or 0 for entry in manifest), status)
        ]

    def _csv(
        self, run_dir: str, name: str, df: DataFrame, *subdirs: str
    ) -> list[JobOutput]:
        exported_df = extracts.export(
            df, posixpath.join(run_dir, name, *subdirs), self.dialect
        )
        return [JobOutput(name, exported_df.count())]
