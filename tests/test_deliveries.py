"""Tests for catalog-based reports, publishing to fixed paths and on-demand extracts."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from controlscope.cli import main
from tests.support import (
    make_action,
    list_data_files,
    read_csv_records,
    values,
    write_table,
    write_tables,
)


def test_publish_replaces_report_written_by_another_process(spark, tmp_path):
    catalog_row = {"rpt_code": "R", "rpt_selected": 1, "rpt_import_map": "GL"}
    data_dir = write_tables(
        tmp_path,
        ccs_actions=[make_action(ccs_comment='é;"€😀')],
        report_catalog=[catalog_row],
    )
    imported_path = (
        tmp_path / "tree/database_name=fy2022/schema_name=0042/table_name=GL/0.parquet"
    )
    write_table(imported_path, "companies", [{"cpy_code": "1"}])
    shared_dir = tmp_path / "shared"
    report_dir = tmp_path / "shared" / "report_ccm_all_input_2022.csv"
    report_dir.mkdir(parents=True)
    (report_dir / "part-old.csv").write_text("by\nanother process\n")
    (shared_dir / "notes.txt").write_text("mine")

    options = [
        "--separator",
        ";",
        "--encoding",
        "ISO-8859-1",
        "--imported",
        f"{tmp_path}/tree",
    ]
    assert (
        main(["publish", "--data", data_dir, "--out", str(shared_dir), *options]) == 0
    )
    assert [r["ccs_comment"] for r in read_csv_records(report_dir, ";", "latin-1")] == [
        'é;"??'
    ]
    assert read_csv_records(shared_dir / "_earlier") == [{"by": "another process"}]
    [coverage_row] = read_csv_records(
        shared_dir / "report_imported_raw_tables_2022.csv", ";"
    )
    assert (coverage_row["table_name"], coverage_row["row_count"]) == ("GL", "1")
    [empty_report] = list_data_files(shared_dir / "report_ccm_all_input_2021.csv")
    assert empty_report.read_text().startswith('"schema_name";"table_name"')
    assert (
        len(list(shared_dir.glob("*.csv"))) == 12
        and not (shared_dir / "_REFRESHING").exists()
    )
    assert (shared_dir / "notes.txt").read_text() == "mine"


@pytest.fixture
def business(tmp_path):
    schema_dir = tmp_path / "live" / "fy2022" / "dbo"
    schema_dir.mkdir(parents=True)
    table = pa.table(
        {"a.b": ["Lfbk ", "x' OR '1'='1", None], "amount": [1.5, None, 3.0]}
    )
    pq.write_table(table, schema_dir / "MM03.parquet")
    return str(tmp_path / "live")


def test_extract_command_applies_filter_and_csv_separator(spark, business, tmp_path):
    path_args = ["--databases", business, "--out", f"{tmp_path}/out"]
    assert (
        main(["extract", "2022:dbo:MM03:a.b=LFBK", *path_args, "--separator", "|"]) == 0
    )
    assert read_csv_records(tmp_path / "out" / "2022-dbo-MM03", "|") == [
        {"a.b": "Lfbk ", "amount": "1.5"}
    ]
