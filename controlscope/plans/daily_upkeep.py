"""Daily maintenance: archive and expire logs, apply table retention, then publish all reports."""

import posixpath
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from controlscope.operators.tasks import OK, attempt
from controlscope.plans.jobs import JobOutput, ReportJobs
from controlscope.plans.report_run import publish_reports
from controlscope.settings import REPORTING_TIME
from controlscope.sources import files
from controlscope.sources.tables import Tables, create_local_df
from controlscope.sources.versions import INDEX, find_stale_paths
from controlscope.upkeep.log_store import LogStore
from controlscope.upkeep.retention import POLICIES, Policy, apply_retention

AWAITING_REMOVAL = "awaiting removal"

SUMMARY_SCHEMA = """
    step string, target string, rows_removed bigint, rows_after bigint, status string,
    stale_rows bigint, stale_bytes bigint, stale_paths array<string>
"""


def run_daily_maintenance(
    tables: Tables,
    base_dir: str,
    now: datetime = REPORTING_TIME,
    policies: Sequence[Policy] = POLICIES,
    make_jobs: Callable[[Tables], ReportJobs] = ReportJobs,
) -> DataFrame:
    """Run all maintenance steps as of ``now`` and return a summary row per step and target.

    The log store, trimmed tables and reports are written to ``logs``, ``trimmed`` and ``reports``
    under ``base_dir``; the source is never modified. ``make_jobs`` builds the report jobs from the
    trimmed tables. A failed step is recorded and the remaining steps continue, reading a table
    untrimmed if its retention step failed.

    A run never deletes an earlier run's output. If a step leaves expired or superseded data in
    storage, its status is ``awaiting removal`` and the ``stale_`` columns give the size and paths.
    Rows are counted for tables only, and a report job's files are listed with its first output.
    """
    tables.check_reachable()
    store = LogStore(tables.spark, posixpath.join(base_dir, "logs"))

    def count_archived_rows() -> int:
        return store.archive.read().count() if store.archive.exists() else 0

    def compact() -> tuple[int, int]:
        archived_before = count_archived_rows()
        store.catch_up(tables["build_log"], now)
        store.compact(now)
        return count_archived_rows() - archived_before, store.hot.read().count()

    def expire() -> tuple[int, int]:
        dropped = sum(
            month.rows_before for month in store.expire(now).collect() if month.expired
        )
        return dropped, count_archived_rows()

    def check_stale(status: str, *path_parts: str) -> tuple:
        return _with_stale_data(
            tables.spark, status, posixpath.join(base_dir, *path_parts)
        )

    summary = []
    for step, target, step_fn in (
        ("compact", "hot", compact),
        ("expire", "archive", expire),
    ):
        outcome = attempt(step, step_fn)
        counts = outcome.value or (None, None)
        summary.append(
            (step, target, *counts, *check_stale(outcome.status, "logs", target))
        )

    trimmed, trims = apply_retention(
        tables, policies, now, posixpath.join(base_dir, "trimmed")
    )
    for trim in trims:
        counts = (trim.rows_removed, trim.rows_kept)
        summary.append(
            (
                "trim",
                trim.table,
                *counts,
                *check_stale(trim.status, "trimmed", trim.table),
            )
        )

    run = publish_reports(
        replace(make_jobs(trimmed), now=now), posixpath.join(base_dir, "reports")
    )
    for job, result in run.results().items():
        first, *others = result.outputs or [JobOutput(job, None, result.status)]
        stale_info = check_stale(first.status, "reports", job)
        summary.append(("report", first.name, None, first.row_count, *stale_info))
        summary += [
            ("report", o.name, None, o.row_count, o.status, 0, 0, []) for o in others
        ]
    return create_local_df(tables.spark, summary, SUMMARY_SCHEMA)


def _with_stale_data(
    spark: SparkSession, status: str, step_dir: str
) -> tuple[str, int, int, list]:
    """Return a step's status with the row count, size in bytes and paths of its stale data."""
    paths = [
        path for path in find_stale_paths(spark, step_dir) if f"/{INDEX}/" not in path
    ]
    if not paths:
        return status, 0, 0, []
    reader = spark.read.schema("unread int").option("pathGlobFilter", "*.parquet")
    row_count = reader.parquet(*paths, recursiveFileLookup=True).count()
    size_bytes = sum(files.get_size_bytes(spark, path) for path in paths)
    return AWAITING_REMOVAL if status == OK else status, row_count, size_bytes, paths
