"""Tests for streaming jobs with late data, redelivery, restarts and replayed batches."""

from collections import Counter
from contextlib import nullcontext
from functools import partial
from itertools import count

import pytest
from controlscope.settings import REPORTING_TIME
from controlscope.sources.tables import create_local_df
from controlscope.streaming.actions import (
    LiveStaging,
    LiveStatus,
    OverdueReviews,
    ReviewSessions,
)
from controlscope.streaming.logs import ErrorFeed, HourlyCounts, LiveArchive
from controlscope.streaming.runtime import STATE_SETTINGS, Pace, read_file_stream
from controlscope.streaming.sinks import UpsertTable
from tests.support import (
    make_action,
    at,
    collect_multiset,
    list_data_files,
    make_table_df,
    collect_tuples,
    values,
    without_broadcasts,
    write_table,
)


class StreamingHarness:
    """Writes one input file per micro-batch and restarts the job from its checkpoint on each run."""

    def __init__(self, spark, base_dir, kind, *tables):
        self.spark = spark
        self.home = base_dir
        self.kind = kind
        self.tables = tables
        self.numbers = count()
        for table in tables:
            (base_dir / table).mkdir()

    def deliver(self, *rows, table=None):
        table = table or self.tables[0]
        write_table(self.home / table / f"{next(self.numbers)}.parquet", table, rows)
        return self

    def run(self, *static_dfs):
        job = self.kind(self.spark, str(self.home / "job"))
        streams = [
            read_file_stream(self.spark, str(self.home / t), t, 1) for t in self.tables
        ]
        job.start(
            *streams, *static_dfs, pace=Pace(state_partitions=2)
        ).awaitTermination()
        return job

    def crash_before_the_last_commit(self):
        """Simulate a crash between the sink write and the checkpoint commit of the last batch."""
        commits_dir = self.home / "job" / "progress" / "commits"
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in [
            *commits_dir.glob(f"{last_batch_id}*"),
            *commits_dir.glob(f".{last_batch_id}.*"),
        ]:
            path.unlink()
        return self


def flag(date, **overrides):
    return make_action(ccs_usr_login="", ccs_status=1, ccs_date=at(date), **overrides)


def line(log_id, date=None, **overrides):
    return {
        "log_id": log_id,
        "log_date": date and at(date),
        "log_type": "ERROR",
    } | overrides


def test_each_distinct_action_is_staged_exactly_once(spark, tmp_path):
    def make_companies_df(label):
        return make_table_df(
            spark, "companies", [{"cpy_code": "0042", "cpy_label": label}]
        )

    harness = StreamingHarness(spark, tmp_path, LiveStaging, "ccs_actions")
    harness.deliver(make_action(), make_action(), flag("2022-01-01")).run(
        make_companies_df("Old")
    )
    harness.deliver(
        make_action(),
        make_action(ccs_comment=""),
        make_action(ccs_key="k", ccs_date=None),
    )
    harness.run(make_companies_df("New"))
    staged_df = (
        harness.crash_before_the_last_commit().run(make_companies_df("New")).read()
    )
    assert collect_multiset(
        staged_df, "company", "ccs_key", "ccs_comment", "fiscal_year"
    ) == Counter(
        [("Old", "K", None, 2022), ("New", "K", "", 2022), ("New", "k", None, 2022)]
    )


def test_late_review_is_counted_without_overwriting_latest_status(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path, LiveStatus, "ccs_actions")
    harness.deliver(make_action(ccs_status=10), make_action(ccs_status=10)).run()
    harness.deliver(
        make_action(ccs_status=5, ccs_date=at("2021-01-01")), flag("2023-01-01")
    )
    harness.deliver(make_action(ccs_status=4, ccs_key="k ")).run()
    status_df = harness.crash_before_the_last_commit().run().read()
    actual_df = status_df.select("last_date", "last_statuses", "review_count")
    assert collect_tuples(actual_df) == [(at("2022-05-01 09:00"), "4,10", 4)]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
    assert not any(spark.conf.get(name, None) for name in STATE_SETTINGS)


def test_late_arriving_review_within_deadline_retracts_overdue_entry(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path, OverdueReviews, "ccs_actions")
    harness.deliver(flag("2024-01-01", ccs_key="a"), flag("2024-01-01", ccs_key="b"))
    harness.deliver(flag("2024-03-01 10:00", ccs_key="due now"))
    assert values(harness.run().read(REPORTING_TIME), "ccs_key") == ["a", "b"]

    job = harness.deliver(
        make_action(ccs_key="a", ccs_date=at("2024-01-31")),
        make_action(ccs_key="b", ccs_date=at("2024-04-01")),
    ).run()
    assert collect_tuples(
        job.read(REPORTING_TIME).select("ccs_key", "reviewed_at")
    ) == [("b", None)]
    assert collect_multiset(
        job.read(at("2024-04-02")), "ccs_key", "reviewed_at"
    ) == Counter([("b", at("2024-04-01")), ("due now", None)])


def test_reviews_are_buffered_in_state_store_until_flag_arrives(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path, OverdueReviews, "ccs_actions")
    job = harness.deliver(
        make_action(ccs_key="timely"), make_action(ccs_key="late")
    ).run()
    assert UpsertTable(spark, str(tmp_path / "job"), []).dataset.read().isEmpty()
    assert not list(tmp_path.rglob("*.changelog"))
    harness.deliver(
        flag("2022-04-20", ccs_key="timely"), flag("2022-01-01", ccs_key="late")
    ).run()
    overdue_df = job.read(REPORTING_TIME).select("ccs_key", "reviewed_at")
    assert collect_tuples(overdue_df) == [("late", at("2022-05-01 09:00"))]


def test_late_action_merges_two_sessions(spark, tmp_path):
    def make_action_at(time, **overrides):
        return make_action(ccs_date=at(f"2023-03-26 {time}"), **overrides)

    harness = StreamingHarness(spark, tmp_path, ReviewSessions, "ccs_actions")
    harness.deliver(
        make_action_at("01:45"),
        make_action_at("02:45"),
        make_action_at("03:15:00.000001"),
    )
    assert harness.run().read().count() == 3
    job = harness.deliver(
        make_action_at("02:15", ccs_usr_login="ANN", ccs_status=4)
    ).run()
    assert sorted(collect_tuples(job.read())) == [
        ("ann", at("2023-03-26 01:45"), at("2023-03-26 02:45"), 3, 1),
        ("ann", *[at("2023-03-26 03:15:00.000001")] * 2, 1, 0),
    ]


def test_future_timestamp_does_not_drop_other_log_lines(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path, HourlyCounts, "build_log")
    harness.deliver(line(1, "2023-03-26 02:00"), line(2, "2099-01-01"), line(3)).run()
    job = harness.deliver(line(4, "2023-03-26 02:59:59.999999", log_type=None)).run()
    assert sorted(collect_tuples(job.read())) == [
        (at("2023-03-26 02:00"), None, 2, 1),
        (at("2099-01-01"), None, 1, 1),
    ]


def test_each_log_line_is_archived_exactly_once(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path, LiveArchive, "build_log")
    harness.deliver(line(1, "2024-03-01", log_message="é😀"), line(2)).run()
    harness.deliver(line(3, "2024-03-31")).run()
    summary_df = harness.crash_before_the_last_commit().run().summary()
    assert sorted(collect_tuples(summary_df)) == [
        ("202403", 2, 2, 1, 3, 2),
        ("undated", 1, 1, 2, 2, 0),
    ]


@pytest.fixture(params=["few runs", "too many runs to broadcast"])
def run_count(spark, request):
    with nullcontext() if request.param == "few runs" else without_broadcasts(spark):
        yield


def test_log_lines_join_import_runs_regardless_of_arrival_order(
    spark, tmp_path, run_count
):
    def collect_feed(job):
        return sorted(collect_tuples(job.read().select("log_id", "htr_id")))

    harness = StreamingHarness(spark, tmp_path, ErrorFeed, "build_log", "import_runs")
    harness.deliver({"htr_id": 7}, table="import_runs").run()
    harness.deliver(
        line(1, fk_htr_id=7), line(2, fk_htr_id=8), line(3, fk_htr_id=9), line(4)
    )
    assert collect_feed(harness.run()) == [(1, 7), (2, None), (3, None), (4, None)]
    harness.deliver({"htr_id": 8}, table="import_runs")
    harness.deliver(line(5, fk_htr_id=8), line(6, log_type="info")).run()
    replayed_job = harness.crash_before_the_last_commit().run()
    assert collect_feed(replayed_job) == [(1, 7), (2, 8), (3, None), (4, None), (5, 8)]


def test_unmatched_log_lines_are_rewritten_only_when_their_run_arrives(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path, ErrorFeed, "build_log", "import_runs")
    harness.deliver(line(1, fk_htr_id=9)).run()
    pending_files = list_data_files(tmp_path / "job" / "table")
    harness.deliver(line(2, fk_htr_id=9)).deliver(
        {"htr_id": 8}, table="import_runs"
    ).run()
    assert (
        pending_files
        and pending_files.items() < list_data_files(tmp_path / "job" / "table").items()
    )
    job = harness.deliver({"htr_id": 9}, table="import_runs").run()
    assert values(job.read(), "htr_id") == [9, 9]


def test_compaction_limits_small_file_count(spark, tmp_path):
    harness = StreamingHarness(
        spark, tmp_path, partial(LiveArchive, compact_after=3), "build_log"
    )
    for log_id in range(0, 16, 2):
        harness.deliver(line(log_id, "2024-03-01"), line(log_id + 1))
    assert values(harness.run().read(), "log_id") == list(range(16))
    assert len(list_data_files(tmp_path / "job" / "table")) <= 4


@pytest.mark.parametrize("compact_after", [1, 2, 10])
def test_compaction_preserves_upsert_results(spark, tmp_path, compact_after):
    batches = [
        (0, [("a", 1, False), ("b", 1, False), (None, 1, False)]),
        (1, [("a", None, False), ("b", 1, True)]),
        (2, [(None, 3, False), ("c", 1, True)]),
        (2, [(None, 3, False), ("c", 1, True)]),
    ]
    table = UpsertTable(spark, str(tmp_path), ["key"], compact_after)
    for batch_id, rows in batches:
        table.upsert(
            create_local_df(spark, rows, "key string, n int, _withdrawn boolean"),
            batch_id,
        )
    assert collect_multiset(table.read()) == Counter([("a", None), (None, 3)])
    assert len(table.dataset.folders()) <= compact_after
