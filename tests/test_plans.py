"""Tests for selecting, running, resuming and summarizing multi-step jobs."""

import subprocess
import sys
from pathlib import Path

import pytest

from controlscope.cli import find_queries, main
from controlscope.plans.daily_upkeep import run_daily_maintenance
from controlscope.plans.jobs import SWITCHES
from controlscope.sources.datasets import Dataset
from controlscope.sources.tables import Tables
from controlscope.streaming.logs import LiveArchive
from tests.support import (
    make_action,
    at,
    list_data_files,
    planned,
    collect_tuples,
    get_fiscal_year_sorts,
    values,
    write_table,
    write_tables,
)

NOW_ARGS = ("--now", "2024-03-31T10:00")

PREVIOUS_RUN_SCRIPT = """
import sys
from pyspark.sql import SparkSession
from controlscope.sources.workspace import materialize
from controlscope.upkeep.log_store import run_compact_logs

data, out, shared = sys.argv[1:]
settings = {"spark.ui.enabled": "false", "spark.checkpoint.dir": shared}
spark = SparkSession.builder.master("local[1]").config(map=settings).getOrCreate()
materialize(run_compact_logs(spark, data, out))
spark.stop()
"""


def test_maintenance_reports_stale_files_from_previous_process(spark, tmp_path):
    dates = ["2023-04-01", "2023-04-02", "2024-01-01"]
    log_rows = [{"log_id": n, "log_date": at(date)} for n, date in enumerate(dates)]
    write_table(tmp_path / "build_log.parquet", "build_log", log_rows)
    output_dir = tmp_path / "out"
    checkpoint_dir = tmp_path / "shared"
    command = [
        sys.executable,
        "-c",
        PREVIOUS_RUN_SCRIPT,
        tmp_path,
        output_dir / "logs",
        checkpoint_dir,
    ]
    subprocess.run(command, check=True, timeout=300, cwd=Path(__file__).parent.parent)
    assert not list_data_files(checkpoint_dir)

    summary_df = run_daily_maintenance(
        Tables(spark, str(tmp_path)), str(output_dir), at("2024-07-01")
    )
    [expiry] = summary_df.filter("step = 'expire'").collect()
    [stale_partition] = expiry.stale_paths
    assert (expiry.rows_removed, expiry.rows_after, expiry.status) == (
        2,
        1,
        "awaiting removal",
    )
    assert stale_partition.endswith("=202304") and expiry.stale_rows == 2
    assert expiry.stale_bytes == sum(
        path.stat().st_size for path in list_data_files(stale_partition)
    )
    assert summary_df.count() == 22


def test_report_command_exits_with_1_until_all_jobs_succeed(spark, tmp_path):
    write_table(tmp_path / "import_runs.parquet", "import_runs", [])
    command = [
        "report",
        "negate",
        "--data",
        str(tmp_path),
        "--out",
        str(tmp_path / "out"),
    ]
    assert main([*command, "--switches", *SWITCHES]) == 1
    write_table(tmp_path / "build_log.parquet", "build_log", [])
    assert main([*command, "--resume", "--switches", *SWITCHES]) == 0


def test_query_command_writes_result(spark, odd_dir, tmp_path):
    command = [
        "query",
        "import_volume_change",
        "--data",
        odd_dir,
        "--out",
        str(tmp_path),
    ]
    assert main([*command, "--years", "2022"]) == 0
    result_df = Dataset(
        spark, str(tmp_path / "results" / "import_volume_change")
    ).read()
    assert set(values(result_df, "fiscal_year")) == {2022}


def test_sql_command_binds_tables_and_values(spark, odd_dir, tmp_path):
    query_file = tmp_path / "query.sql"
    query_file.write_text(
        "SELECT cpy_label FROM IDENTIFIER(:companies) WHERE cpy_code = :code"
    )
    command = [
        "sql",
        str(query_file),
        "--data",
        odd_dir,
        "--out",
        str(tmp_path / "out"),
    ]
    assert main([*command, "--tables", "companies", "--value", "code", "EU7B"]) == 0
    [output_file] = list_data_files(tmp_path)
    assert output_file.read_text() == '"cpy_label"\n"velquorin Sud"\n'


@pytest.mark.parametrize(
    "file", ["build_log.parquet/first.parquet", "build_log.parquet"]
)
def test_stream_command_processes_available_files(spark, tmp_path, file):
    log_row = {"log_id": 1, "log_date": at("2024-03-01")}
    write_table(tmp_path / file, "build_log", [log_row])
    assert (
        main(["stream", "archive", "--data", str(tmp_path), "--out", f"{tmp_path}/out"])
        == 0
    )
    assert values(LiveArchive(spark, f"{tmp_path}/out").read(), "bucket") == ["202403"]


def test_list_command_describes_every_query(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(find_queries())


def test_maintenance_does_not_sort_reports_by_fiscal_year(spark, tmp_path):
    tables = Tables(spark, write_tables(tmp_path / "data", ccs_actions=[make_action()]))
    with planned(spark) as plan_nodes:
        summary_df = run_daily_maintenance(tables, f"{tmp_path}/out", policies=[])
    assert plan_nodes and not get_fiscal_year_sorts(plan_nodes)
    row_counts = dict(collect_tuples(summary_df.select("target", "rows_after")))
    assert row_counts["all_actions_2022"] == row_counts["latest_status_2022"] == 1
