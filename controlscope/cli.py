"""Command-line interface. Exits with code 1 if any step of a job fails."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import posixpath
import re
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import controlscope
from controlscope.exports.extracts import export
from controlscope.exports.pseudonyms import run_pseudonymize_audit_data
from controlscope.exports.requests import Request, export_requests
from controlscope.operators.tasks import FAILED
from controlscope.plans.daily_run import DailyRun, daily_run
from controlscope.plans.daily_upkeep import run_daily_maintenance
from controlscope.plans.from_catalog import report_from_catalog
from controlscope.plans.jobs import MODES, SWITCHES, ReportJobs
from controlscope.plans.live_tables import MASTER, WAREHOUSE, LiveTables
from controlscope.plans.report_run import publish_reports
from controlscope.plans.shared_folder import publish_shared_folder
from controlscope.quality.reconciliation import compare_versions
from controlscope.reports.custom import query_with_params
from controlscope.settings import DEFAULT_SCOPE, SESSION_SETTINGS, Scope
from controlscope.sources.databases import (
    Database,
    databases_in_catalog,
    databases_in_folder,
)
from controlscope.sources.datasets import Dataset
from controlscope.sources.folder_tree import describe_table_folders
from controlscope.sources.formats import CSV, SYSTEM_CSV, Csv
from controlscope.sources.tables import Tables, TableSource
from controlscope.sources.versions import find_stale_paths
from controlscope.staging.consolidation import stage_actions
from controlscope.staging.table import StagingTable
from controlscope.streaming.actions import (
    LiveStaging,
    LiveStatus,
    OverdueReviews,
    ReviewSessions,
)
from controlscope.streaming.logs import ErrorFeed, HourlyCounts, LiveArchive
from controlscope.streaming.runtime import Pace, read_file_stream
from controlscope.upkeep.log_search import LogSearch, search_logs
from controlscope.upkeep.log_store import LogStore
from controlscope.upkeep.retention import POLICIES, Policy

MAX_DISPLAY_ROWS = 40
REQUEST_FORMAT = "YEAR:SCHEMA:NAME[:COLUMN=VALUE]"
QUERY_PACKAGES = (
    "access",
    "catalog",
    "exports",
    "findings",
    "imports",
    "models",
    "plans",
    "quality",
    "reports",
    "staging",
    "upkeep",
)
# Options of the query command, forwarded to queries that have a parameter with the same name.
EXTRACT_OPTIONS = ("company", "table", "column", "value")
QUERY_OPTIONS = ("year", *EXTRACT_OPTIONS, "policies", "staging", "hash_charset")

# Maps each streaming job name to its class and streaming input tables.
STREAMS = {
    "staging": (LiveStaging, ["ccs_actions"]),
    "status": (LiveStatus, ["ccs_actions"]),
    "overdue": (OverdueReviews, ["ccs_actions"]),
    "sessions": (ReviewSessions, ["ccs_actions"]),
    "counts": (HourlyCounts, ["build_log"]),
    "archive": (LiveArchive, ["build_log"]),
    "errors": (ErrorFeed, ["build_log", "import_runs"]),
}


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the ``run_<name>(spark, data_dir)`` queries on the audit tables, keyed by name."""
    packages = (
        importlib.import_module(f"controlscope.{name}") for name in QUERY_PACKAGES
    )
    return {
        name.removeprefix("run_"): function
        for package in packages
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for name, function in vars(importlib.import_module(module.name)).items()
        if name.startswith("run_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    try:
        return options.command(options)
    except (FileNotFoundError, ConnectionError) as error:
        logging.error("%s", error)
        return 1


def _report(options: argparse.Namespace) -> int:
    run = publish_reports(
        _jobs(options, _get_table_source(options)),
        options.out,
        options.mode,
        options.switches,
        archive=options.archive,
        resume=options.resume,
    )
    return _show_result(run.summary())


def _publish(options: argparse.Namespace) -> int:
    settings = (_dialect(options), options.now, _scope(options), options.hash_charset)
    return _show_result(
        publish_shared_folder(_get_table_source(options), options.out, *settings)
    )


def _catalog(options: argparse.Namespace) -> int:
    live_tables = _create_live_tables(options)
    dimensions = _load_tables(options) if options.data else live_tables
    run = report_from_catalog(
        live_tables.databases, dimensions, options.out, live_tables.scope
    )
    return _show_result(run.failed_tables)


def _daily(options: argparse.Namespace) -> int:
    run_config = DailyRun(
        options.now, options.policies, options.requests, dialect=_dialect(options)
    )
    return _show_result(
        daily_run(_create_live_tables(options), options.out, run_config)
    )


def _stage(options: argparse.Namespace) -> int:
    tables = _get_table_source(options)
    staging_table = StagingTable(_get_spark_session(), options.out, options.buckets)
    actions = stage_actions(tables["ccs_actions"], tables["companies"], _scope(options))
    print(
        (
            staging_table.append(actions)
            if options.append
            else staging_table.replace(actions)
        ),
        "actions staged",
    )
    return 0


def _search(options: argparse.Namespace) -> int:
    search = LogSearch(options.phrase, options.start, options.end, options.context)
    matches = search_logs(LogStore(_get_spark_session(), options.store), search)
    sorted_matches = matches.orderBy("fk_htr_id", "log_date", "log_id")
    return _show_result(export(sorted_matches, options.out, _dialect(options)))


def _handover(options: argparse.Namespace) -> int:
    secret = options.secret_file.read_text(encoding="utf-8").strip()
    return _show_result(
        run_pseudonymize_audit_data(
            _get_spark_session(), options.data, options.out, secret
        )
    )


def _extract(options: argparse.Namespace) -> int:
    databases = _discover_databases(options)
    dialect = _dialect(options)
    return _show_result(
        export_requests(
            _get_spark_session(), databases, options.requests, options.out, dialect
        )
    )


def _compare(options: argparse.Namespace) -> int:
    old_tables, new_tables = (
        Tables(_get_spark_session(), folder) for folder in (options.old, options.new)
    )
    result = Dataset(_get_spark_session(), options.out)
    result.replace(compare_versions(old_tables, new_tables, dict(options.key)))
    return _show_result(result.read())


def _upkeep(options: argparse.Namespace) -> int:
    tables = _load_tables(options)
    jobs_factory = partial(_jobs, options)
    return _show_result(
        run_daily_maintenance(
            tables, options.out, options.now, options.policies, jobs_factory
        )
    )


def _query(options: argparse.Namespace) -> int:
    query = find_queries()[options.name]
    parameters = inspect.signature(query).parameters.keys()
    query_kwargs = {
        name: value
        for name in QUERY_OPTIONS
        if (value := getattr(options, name)) is not None
    }
    if "secret" in parameters:
        logging.error(
            "%s needs a secret, which the handover command takes", options.name
        )
        return 1
    if _dialect(options) != CSV:
        query_kwargs["dialect"] = _dialect(options)
    if unsupported := query_kwargs.keys() - parameters:
        logging.error("%s takes no %s", options.name, ", ".join(sorted(unsupported)))
        return 1
    common_kwargs = {
        "now": options.now,
        "scope": _scope(options),
        "out_dir": posixpath.join(options.out, options.name),
    }
    query_kwargs |= {
        name: common_kwargs[name] for name in common_kwargs.keys() & parameters
    }
    result = Dataset(
        _get_spark_session(), posixpath.join(options.out, "results", options.name)
    )
    result.replace(query(_get_spark_session(), options.data, **query_kwargs))
    return _show_result(result.read())


def _sql(options: argparse.Namespace) -> int:
    tables = Tables(_get_spark_session(), options.data)
    parameters = {name: tables.as_stored(name) for name in options.tables} | dict(
        options.value
    )
    sql_text = options.file.read_text(encoding="utf-8")
    result = query_with_params(tables.spark, sql_text, parameters)
    export(result, options.out, _dialect(options)).show(MAX_DISPLAY_ROWS)
    return 0


def _stream(options: argparse.Namespace) -> int:
    job_class, table_names = STREAMS[options.name]
    tables = Tables(_get_spark_session(), options.data)
    inputs = [
        read_file_stream(tables.spark, tables.path(name), name) for name in table_names
    ]
    if job_class is LiveStaging:
        job = LiveStaging(tables.spark, options.out, _scope(options))
        inputs.append(tables["companies"])
    else:
        job = job_class(tables.spark, options.out)
    job.start(*inputs, pace=Pace(options.interval)).awaitTermination()
    return _show_result(
        job.read(options.now) if job_class is OverdueReviews else job.read()
    )


def _list(_: argparse.Namespace) -> int:
    for name, query in sorted(find_queries().items()):
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
    return 0


def _current(options: argparse.Namespace) -> int:
    for path in Dataset(_get_spark_session(), options.folder).folders():
        print(path)
    return 0


def _leftovers(options: argparse.Namespace) -> int:
    for path in find_stale_paths(_get_spark_session(), options.folder):
        print(path)
    return 0


def _get_spark_session() -> SparkSession:
    return (
        SparkSession.builder.appName("controlscope")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def _scope(options: argparse.Namespace) -> Scope:
    return Scope(tuple(sorted(set(options.years))))


def _dialect(options: argparse.Namespace) -> Csv:
    return Csv(options.separator, options.encoding)


def _load_tables(options: argparse.Namespace) -> Tables:
    tables = Tables(_get_spark_session(), options.data)
    if imported_dir := getattr(options, "imported", None):
        return tables.substituting(
            {"table_files": describe_table_folders(tables.spark, imported_dir)}
        )
    return tables


def _create_live_tables(options: argparse.Namespace) -> LiveTables:
    return LiveTables(
        _get_spark_session(), _discover_databases(options), _scope(options)
    )


def _get_table_source(options: argparse.Namespace) -> TableSource:
    if not (options.data or options.catalogs or options.databases):
        raise FileNotFoundError("name the source by --data, --catalogs or --databases")
    return _load_tables(options) if options.data else _create_live_tables(options)


def _discover_databases(options: argparse.Namespace) -> list[Database]:
    if options.databases:
        return databases_in_folder(_get_spark_session(), options.databases)
    databases_per_catalog = (
        databases_in_catalog(_get_spark_session(), name, options.namespaces)
        for name in options.catalogs
    )
    return [database for databases in databases_per_catalog for database in databases]


def _jobs(options: argparse.Namespace, tables: TableSource) -> ReportJobs:
    live_tables = (
        tables if isinstance(tables, LiveTables) else _create_live_tables(options)
    )
    dump_databases = {
        name: (
            Database.from_folder(name, tables.spark, folder)
            if folder
            else live_tables.database(name)
        )
        for name, folder in {
            MASTER: options.master,
            WAREHOUSE: options.warehouse,
        }.items()
    }
    return ReportJobs(
        tables,
        now=options.now,
        scope=live_tables.scope,
        clock24=options.clock24,
        dialect=_dialect(options),
        hash_charset=options.hash_charset,
        databases=live_tables.databases,
        requests=options.requests,
        **dump_databases,
    )


def _zoneless_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo:
        raise argparse.ArgumentTypeError(
            "the source's times have no zone, so give none"
        )
    return timestamp


def _policy(text: str) -> Policy:
    match = re.fullmatch(r"([^:]+):([^:]+):(\d+)", text)
    if not match:
        raise argparse.ArgumentTypeError(f"{text!r} is not TABLE:COLUMN:MONTHS")
    return Policy(match[1], match[2], int(match[3]))


def _request(text: str) -> Request:
    match = re.fullmatch(r"(\d+):([^:]+):([^:]+)(?::([^=]+)=(.*))?", text, re.DOTALL)
    if not match:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not YEAR:SCHEMA:NAME[:COLUMN=VALUE]"
        )
    return Request(int(match[1]), match[2], match[3], match[4], match[5] or "")


def _show_result(result: DataFrame) -> int:
    result.show(MAX_DISPLAY_ROWS, truncate=60)
    return int(
        "status" in result.columns
        and not result.filter(result.status == FAILED).isEmpty()
    )


def _build_dialect_parser(default: Csv) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--separator", default=default.separator, help="between a CSV's fields"
    )
    parser.add_argument(
        "--encoding",
        default=default.encoding,
        help="UTF-8, or a code page such as windows-1252",
    )
    return parser


def _build_database_parser(required: bool) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    source_group = parser.add_mutually_exclusive_group(required=required)
    source_group.add_argument(
        "--catalogs", nargs="+", default=(), help="Spark or JDBC catalogs"
    )
    source_group.add_argument(
        "--databases", help="or a folder with <database>/<schema>/<table>"
    )
    parser.add_argument(
        "--namespaces", default="*", help="a pattern for the catalogs' namespaces"
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    def create_parent_parser(
        *parents: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        return argparse.ArgumentParser(add_help=False, parents=parents)

    output_args = create_parent_parser()
    data_args = create_parent_parser()
    year_args = create_parent_parser()
    policy_args = create_parent_parser()
    output_args.add_argument("--out", required=True, help="folder to write to")
    data_args.add_argument(
        "--data", required=True, help="folder with <table>.parquet for each table"
    )
    year_args.add_argument("--years", type=int, nargs="+", default=DEFAULT_SCOPE.years)
    policy_args.add_argument(
        "--policies",
        nargs="+",
        type=_policy,
        default=POLICIES,
        metavar="TABLE:COLUMN:MONTHS",
    )
    run_args = create_parent_parser(output_args, year_args)
    run_args.add_argument(
        "--now",
        type=_zoneless_time,
        default=datetime.now().replace(microsecond=0),
        help="the source system's wall-clock time, as 2024-03-31T10:00 (default: the clock)",
    )
    dialect_args = _build_dialect_parser(CSV)
    database_args = _build_database_parser(required=True)
    source_args = create_parent_parser(_build_database_parser(required=False))
    source_args.add_argument(
        "--data", help="a folder of tables to use in place of the databases' own"
    )
    request_args = create_parent_parser()
    request_args.add_argument(
        "--requests", nargs="+", type=_request, default=(), metavar=REQUEST_FORMAT
    )
    report_args = create_parent_parser(run_args, dialect_args)
    report_args.add_argument(
        "--imported", help="a tree of tables to measure in place of table_files"
    )
    report_args.add_argument(
        "--hash-charset", default="UTF-8", help="of the findings' hashes"
    )
    dump_args = create_parent_parser(report_args, request_args)
    dump_args.add_argument(
        "--master", help="the master database, as <schema>/<table> folders"
    )
    dump_args.add_argument(
        "--warehouse", help="likewise (default: the large tables of --data)"
    )
    dump_args.add_argument(
        "--clock24", action="store_true", help="print hours from 00 to 23"
    )

    parser = argparse.ArgumentParser(
        prog="controlscope", description=controlscope.__doc__
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, description: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    report = add_command(
        "report",
        _report,
        "publish the reports, extracts and dumps",
        dump_args,
        source_args,
    )
    report.add_argument("mode", choices=MODES)
    report.add_argument("--switches", nargs="+", choices=SWITCHES, default=())
    report.add_argument(
        "--archive", action="store_true", help="keep earlier runs beside this one"
    )
    report.add_argument(
        "--resume", action="store_true", help="finish the last run in the folder"
    )

    add_command(
        "publish",
        _publish,
        "put the standard reports at fixed paths",
        report_args,
        source_args,
    )
    catalog = add_command(
        "catalog",
        _catalog,
        "write only the action reports",
        output_args,
        year_args,
        database_args,
    )
    catalog.add_argument(
        "--data", help="a folder with the companies, rules and statuses"
    )

    daily_parents = (
        run_args,
        database_args,
        policy_args,
        request_args,
        _build_dialect_parser(SYSTEM_CSV),
    )
    add_command(
        "daily",
        _daily,
        "trim live tables in place, then publish everything from them",
        *daily_parents,
    )

    stage = add_command(
        "stage",
        _stage,
        "store the actions by finding",
        output_args,
        year_args,
        source_args,
    )
    stage.add_argument(
        "--append", action="store_true", help="add them to the stored ones"
    )
    stage.add_argument(
        "--buckets", type=int, help="the tasks of later reports; default: by size"
    )

    extract = add_command(
        "extract",
        _extract,
        "dump any tables or views to CSV",
        output_args,
        database_args,
        dialect_args,
    )
    extract.add_argument("requests", nargs="+", type=_request, metavar=REQUEST_FORMAT)

    search = add_command(
        "search", _search, "find a phrase in a log store", output_args, dialect_args
    )
    search.add_argument("phrase")
    search.add_argument(
        "--store", required=True, help="the log store, as OUT/logs of upkeep"
    )
    search.add_argument("--start", required=True, type=_zoneless_time, help="included")
    search.add_argument("--end", required=True, type=_zoneless_time, help="excluded")
    search.add_argument(
        "--context", type=int, default=LogSearch.context, help="lines on each side"
    )

    handover = add_command(
        "handover",
        _handover,
        "copy the tables under pseudonyms",
        data_args,
        output_args,
    )
    handover.add_argument("--secret-file", required=True, type=Path)

    compare = add_command(
        "compare", _compare, "list the rows in which two folders differ", output_args
    )
    compare.add_argument("old")
    compare.add_argument("new")
    compare.add_argument(
        "--key", nargs=2, action="append", required=True, metavar=("TABLE", "COLUMN")
    )

    maintenance_parents = (
        dump_args,
        data_args,
        policy_args,
        _build_database_parser(required=False),
    )
    add_command(
        "upkeep",
        _upkeep,
        "archive logs, trim tables, then publish all",
        *maintenance_parents,
    )

    query = add_command(
        "query",
        _query,
        "run one query and store its result",
        run_args,
        data_args,
        dialect_args,
    )
    query.add_argument("name", choices=sorted(find_queries()), metavar="name")
    query.add_argument("--year", type=int, help="of an extract")
    for name in EXTRACT_OPTIONS:
        query.add_argument(f"--{name}", help="of an extract")
    query.add_argument("--staging", help="a folder that the stage command filled")
    query.add_argument("--hash-charset", help="of the findings' hashes")
    query.add_argument(
        "--policies", nargs="+", type=_policy, metavar="TABLE:COLUMN:MONTHS"
    )

    sql = add_command(
        "sql",
        _sql,
        "write the result of your own query as CSV",
        data_args,
        output_args,
        dialect_args,
    )
    sql.add_argument("file", type=Path)
    sql.add_argument(
        "--tables", nargs="+", default=(), help="used as IDENTIFIER(:<table>)"
    )
    sql.add_argument(
        "--value", nargs=2, action="append", default=[], metavar=("NAME", "TEXT")
    )

    stream = add_command(
        "stream",
        _stream,
        "run a live job on the files as they arrive",
        run_args,
        data_args,
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--interval", help='keep running, as in "1 minute"; else stop when done'
    )

    add_command("list", _list, "name the queries")
    add_command(
        "current", _current, "print the current folders of one output"
    ).add_argument("folder")
    leftovers = add_command(
        "leftovers", _leftovers, "print the superseded paths under a folder"
    )
    leftovers.add_argument("folder")
    return parser
