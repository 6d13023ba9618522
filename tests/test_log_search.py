"""Tests for log store search against a brute-force scan of every run."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest

from controlscope.cli import main
from controlscope.settings import REPORTING_TIME
from controlscope.upkeep.log_search import LogSearch, search_logs
from controlscope.upkeep.log_store import LogStore
from tests.support import (
    at,
    list_data_files,
    make_table_df,
    read_csv_records,
    collect_tuples,
    without_broadcasts,
)

START = at("2024-02-01")
END = at("2024-03-30")
HOT_FROM = at("2024-03-23 10:00")
MESSAGES = [None, "", "100 done.", "ÉCHEC 100% (.*)", *["fine"] * 12]


@pytest.fixture(scope="module")
def lines():
    """Return log lines for one huge run and many short ones, with tied and range-boundary dates."""
    choice = random.Random(0).choice
    days = [None, *(at("2024-01-25") + timedelta(days=n) for n in range(67))]
    return [
        {
            "log_id": log_id,
            "log_date": choice(days),
            "log_message": choice(MESSAGES),
            "fk_htr_id": choice([None, 0, 0, choice(range(1, 90))]),
        }
        for log_id in range(3000)
    ]


@pytest.fixture(scope="module")
def folder(spark, lines, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("logs")
    store = LogStore(spark, str(store_dir))
    store.catch_up(make_table_df(spark, "build_log", lines), REPORTING_TIME)
    # Simulate an interrupted compaction that left one month in both the hot store and the archive.
    store.hot.append(store.archive.read(["202402"]).drop("archive_month"))
    # Intentionally corrupt a month outside the search range so that reading it would fail.
    for path in list_data_files(*store.archive.folders(["202401"])):
        path.write_bytes(b"not parquet")
    return store_dir


def brute_force_search(lines, phrase, context):
    lines_by_run, results = defaultdict(list), []
    for line in lines:
        if line["log_date"] and START <= line["log_date"] < END:
            is_hit = (
                line["log_message"] is not None
                and phrase in line["log_message"].lower()
            )
            lines_by_run[line["fk_htr_id"]].append(
                (line["log_date"], line["log_id"], is_hit)
            )
    for run_id, run_lines in lines_by_run.items():
        run_lines, radius = sorted(run_lines), 0 if run_id is None else context
        for i, (date, log_id, is_hit) in enumerate(run_lines):
            if any(hit for *_, hit in run_lines[max(0, i - radius) : i + radius + 1]):
                results.append(
                    (log_id, is_hit, "archive" if date < HOT_FROM else "hot")
                )
    return sorted(results)


@pytest.mark.parametrize(
    "phrase, context", [("échec 100% (.*", 2), ("done.", 0), ("1_0", 9)]
)
def test_search_returns_hits_with_context_lines_from_same_run(
    spark, lines, folder, phrase, context
):
    files_before = list_data_files(folder)
    search = LogSearch(phrase.upper(), START, END, context)
    with without_broadcasts(spark):
        result_df = search_logs(LogStore(spark, str(folder)), search)
        actual = sorted(collect_tuples(result_df.select("log_id", "is_hit", "store")))
    assert (
        actual == brute_force_search(lines, phrase, context)
        and list_data_files(folder) == files_before
    )


def test_search_command_writes_results_to_csv(spark, lines, folder, tmp_path):
    options = ["--start", START.isoformat(), "--end", END.isoformat(), "--context", "7"]
    assert (
        main(
            ["search", "done", "--store", str(folder), "--out", str(tmp_path), *options]
        )
        == 0
    )
    written_ids = sorted(int(record["log_id"]) for record in read_csv_records(tmp_path))
    assert written_ids == [
        log_id for log_id, *_ in brute_force_search(lines, "done", 7)
    ]
