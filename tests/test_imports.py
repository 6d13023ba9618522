"""Tests for the import and storage catalog analyses against hand-computed results."""

from collections import Counter
from datetime import date
from controlscope.imports import completeness, problems, runs
from controlscope.settings import Scope
from tests.support import at, collect_multiset, make_table_df, collect_tuples, values

ONE_YEAR = Scope((2022,))


def make_data_file(table, **overrides):
    """Return a ``table_files`` row for one data file of a company's table."""
    location = {"database_name": "fy2022", "schema_name": "0042", "table_name": table}
    return (
        location | {"object_type": "U", "is_system": False, "row_count": 1} | overrides
    )


def reports(spark, *rows):
    columns = ("rpt_code", "rpt_selected", "rpt_import_map")
    return make_table_df(
        spark, "report_catalog", [dict(zip(columns, row)) for row in rows]
    )


def make_single_company_df(spark):
    return make_table_df(
        spark, "companies", [{"cpy_code": "0042", "cpy_label": "Nord"}]
    )


def make_build_log(spark, *row_overrides):
    rows = [
        {"log_id": n, "log_type": "ERROR"} | overrides
        for n, overrides in enumerate(row_overrides)
    ]
    return make_table_df(spark, "build_log", rows)


def test_coverage_counts_only_non_empty_tables_in_company_schema(spark):
    catalog_df = reports(
        spark, ("A", 1, "GL|gl |PO||VIEW"), ("B", 1, "PO|ELSE"), ("C", 0, "OFF")
    )
    files = [
        make_data_file("T_gl"),
        make_data_file("PO", row_count=0),
        make_data_file("VIEW", object_type="V"),
        make_data_file("ELSE", schema_name="0007"),
    ]
    gaps_df = completeness.find_coverage_gaps_by_company(
        catalog_df,
        make_table_df(spark, "table_files", files),
        make_single_company_df(spark),
        ONE_YEAR,
    )
    assert collect_multiset(gaps_df, "refquery", "reports_affected") == Counter(
        [("po", 2), ("view", 1), ("else", 1)]
    )


def test_missing_import_propagates_through_disabled_reports_and_cycles(spark):
    catalog_df = reports(
        spark,
        ("A", 0, "GONE"),
        ("B", 1, "a|C"),
        ("C", 1, "B|GL"),
        ("D", 1, "GL|D"),
        (
            "E",
            1,
            "C|GONE",
        ),
    )
    files_df = make_table_df(spark, "table_files", [make_data_file("GL")])
    blocked_df = completeness.find_blocked_reports(
        catalog_df, files_df, make_single_company_df(spark), ONE_YEAR
    )
    assert collect_multiset(blocked_df, "rpt_code", "depth") == Counter(
        [("B", 1), ("C", 2), ("E", 0)]
    )


def test_error_signatures_mask_numbers_and_use_first_line_only(spark):
    log_df = make_build_log(
        spark,
        {
            "log_message": "Row 12 bad\r\n at x",
            "fk_htr_id": 1,
            "log_date": at("2024-01-01"),
        },
        {"log_message": "Row 7 bad", "log_type": "error "},
        {"log_type": ""},
        {"log_type": None},
        {"log_type": "Info"},
    )
    assert collect_multiset(problems.summarize_error_signatures(log_df)) == Counter(
        [
            ("error", "Row # bad", 2, 1, *[at("2024-01-01")] * 2),
            ("", None, 1, 0, None, None),
        ]
    )


def test_error_spike_must_exceed_twice_the_trailing_28_day_mean(spark):
    counts = {"2024-01-01": 70, "2024-01-29": 5, "2024-01-30": 5, "2024-06-01": 4}
    log_df = make_build_log(
        spark, *({"log_date": at(day)} for day in Counter(counts).elements())
    )
    assert sorted(
        collect_tuples(problems.find_error_spike_days(log_df).drop("log_module"))
    ) == [
        (date(2024, 1, 1), 70, 0),
        (date(2024, 1, 30), 5, 5),
    ]


def make_timed_run(run_id, start_hour, end_hour, system="PX1"):
    times = [hour and at(f"2024-01-01 {hour:02}:00") for hour in (start_hour, end_hour)]
    target = {"htr_idsyst_target": system, "htr_mandant_target": "100"}
    return {
        "htr_id": run_id,
        "htr_date_start": times[0],
        "htr_date_end": times[1],
    } | target


def test_first_problem_uses_lowest_log_id_even_with_null_message(spark):
    run_lines = [
        {"log_type": "INFO", "log_message": "Start"},
        {},
        {"log_message": "Later"},
    ]
    log_df = make_build_log(
        spark, *(line | {"fk_htr_id": 1} for line in run_lines), {"fk_htr_id": 9}
    )
    runs_df = make_table_df(
        spark, "import_runs", [make_timed_run(1, 1, 2), make_timed_run(2, 2, 1)]
    )
    assert sorted(
        collect_tuples(runs.summarize_import_run_health(runs_df, log_df))
    ) == [
        (1, 3, 2, 1, None, 3600.0),
        (2, 0, 0, None, None, None),
    ]


def test_overlap_excludes_adjacent_runs_and_includes_equal_start_times(spark):
    import_runs = [
        make_timed_run(1, 1, 3),
        make_timed_run(2, 1, 2, "px1 "),
        make_timed_run(3, 2, 4),
        make_timed_run(4, 4, 5),
        make_timed_run(5, 1, 5, "QA7"),
        make_timed_run(6, 1, None),
        make_timed_run(7, 2, 2),
    ]
    overlaps_df = runs.find_overlapping_import_runs(
        make_table_df(spark, "import_runs", import_runs)
    )
    assert sorted(collect_tuples(overlaps_df)) == [(1, 2, 0), (2, 1, 0), (3, 1, 1)]
