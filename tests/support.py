"""Test helpers for building small tables and comparing results."""

import csv
import json
import math
import re
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from controlscope.sources.schemas import SCHEMAS
from controlscope.sources.tables import create_local_df

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(15,2)": pa.decimal128(15, 2),
    "array<string>": pa.list_(pa.string()),
}

at = datetime.fromisoformat


def make_action(**overrides):
    """Return a valid review action for a synthetic finding, with optional field overrides."""
    return {
        "ccs_id": 1,
        "database_name": "fy2022",
        "schema_name": "0042",
        "table_name": "T_FI00_CCS",
        "ccs_key": "K",
        "ccs_ccm_code": "C1",
        "ccs_ccm_name": "Twice",
        "ccs_usr_login": "ann",
        "ccs_date": at("2022-05-01 09:00"),
        "ccs_status": 2,
    } | overrides


def arrow_schema(table):
    tokens = [token.removesuffix(",") for token in SCHEMAS[table].split()]
    return pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in zip(tokens[::2], tokens[1::2])]
    )


def make_table_df(spark, table, rows=()):
    """Create a DataFrame from dicts using the table's declared schema. Missing values are null."""
    columns = arrow_schema(table).names
    return create_local_df(
        spark, [[row.get(name) for name in columns] for row in rows], SCHEMAS[table]
    )


def write_table(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema(table)), path)


def write_tables(folder, **rows_by_table):
    """Write every source table, empty unless rows are given for it, and return the folder path."""
    for table in SCHEMAS:
        write_table(
            Path(folder) / f"{table}.parquet", table, rows_by_table.get(table, ())
        )
    return str(folder)


def collect_tuples(df):
    """Collect a DataFrame's rows as tuples, preserving row order."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def collect_multiset(df, *columns):
    """Collect a DataFrame's rows into a Counter, optionally selecting only the given columns."""
    return Counter(collect_tuples(df.select(*columns) if columns else df))


def values(df, column):
    """Collect one column's values, sorted with nulls last."""
    return [
        value for (value,) in sorted(collect_tuples(df.select(column)), key=_sort_key)
    ]


def connect_duckdb(folder):
    """Return a DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def assert_matches_sql(df, sql, folder):
    """Assert columns and rows match a DuckDB query, in any row order and within float tolerance."""
    cursor = connect_duckdb(folder).execute(sql)
    assert df.columns == [column[0] for column in cursor.description]
    expected = sorted(cursor.fetchall(), key=_sort_key)
    actual = sorted(collect_tuples(df), key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def list_data_files(*folders):
    """Map each data file under the folders to its modification time in nanoseconds."""
    paths = (path for folder in folders for path in Path(folder).rglob("part-*"))
    return {path: path.stat().st_mtime_ns for path in sorted(paths)}


def read_csv_records(folder, separator=",", encoding="utf-8"):
    """Read all CSV records under a folder without using Spark."""
    records = []
    for path in list_data_files(folder):
        with path.open(encoding=encoding, newline="") as file:
            records += csv.DictReader(file, delimiter=separator)
    return records


def read_event_log(spark):
    """Drain the listener bus so the event log includes the last job, then return the log's path."""
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return next(Path(sc.getConf().get("spark.eventLog.dir")).glob("local-*"))


@contextmanager
def watched(spark):
    """Yield a Counter that is populated on exit with the block's task metrics from the event log."""
    stats = Counter()
    offset = read_event_log(spark).stat().st_size
    yield stats
    with read_event_log(spark).open("rb") as log:
        log.seek(offset)
        task_end_events = (
            line for line in log if line.startswith(b'{"Event":"SparkListenerTaskEnd"')
        )
        for metrics in (json.loads(line)["Task Metrics"] for line in task_end_events):
            stats["rows read"] += metrics["Input Metrics"]["Records Read"]
            stats["rows shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            stats["bytes shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            shuffle_records_read = metrics["Shuffle Read Metrics"]["Total Records Read"]
            stats["most rows in a task"] = max(
                stats["most rows in a task"], shuffle_records_read
            )


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def planned(spark):
    """Yield a list, populated on exit with operator descriptions from every plan the block ran."""
    operators = []
    offset = read_event_log(spark).stat().st_size
    yield operators
    with read_event_log(spark).open("rb") as log:
        log.seek(offset)
        nodes = [
            json.loads(line)["sparkPlanInfo"]
            for line in log
            if b'"sparkPlanInfo"' in line
        ]
    while nodes:
        node = nodes.pop()
        operators.append(node["simpleString"])
        nodes += node["children"]


def get_fiscal_year_sorts(operators):
    """Return the operators captured by ``planned`` that sort only by fiscal year."""
    return [
        op
        for op in operators
        if re.match(r"Sort \[fiscal_year#\d+ ASC NULLS FIRST\]", op)
    ]


def without_broadcasts(spark):
    """Temporarily disable broadcast joins so that every lookup uses the large-table code path."""
    thresholds = {
        "spark.controlscope.broadcastBytes": -1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    return configured(spark, thresholds)


def _sort_key(row):
    return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]


def _values_match(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
