"""Tests that log store ingestion, compaction and retention cause no unintended data loss."""

import pyarrow.parquet as pq
import pytest
from controlscope.settings import REPORTING_TIME
from controlscope.sources.datasets import Dataset
from controlscope.upkeep.log_store import LogStore, run_expire_archives
from tests.support import at, list_data_files, make_table_df, collect_tuples, values


def make_build_log(spark, *dates):
    rows = [
        {"log_id": log_id, "log_date": date and at(date)}
        for log_id, date in enumerate(dates)
    ]
    return make_table_df(spark, "build_log", rows)


def get_archive_months(store):
    return [
        month
        for _, month in sorted(
            collect_tuples(store.lines().select("log_id", "archive_month"))
        )
    ]


def test_compaction_appends_to_partitions_without_rewriting_files(spark, tmp_path):
    dates = ["2024-01-05", "2024-03-01", "2024-03-20", "2024-03-23 10:00", None]
    store = LogStore(spark, str(tmp_path))
    store.catch_up(make_build_log(spark, *dates))
    store.compact(at("2024-03-15 10:00"))
    archived_files = list_data_files(*store.archive.folders())

    store.catch_up(make_build_log(spark, *dates, "2024-02-01"))
    store.compact(REPORTING_TIME)
    assert get_archive_months(store) == [
        "202401",
        "202403",
        "202403",
        None,
        None,
        "202402",
    ]
    assert archived_files.items() < list_data_files(*store.archive.folders()).items()
    assert all(path.name.endswith(".zstd.parquet") for path in archived_files)


def test_compaction_recovers_from_interruption_between_archiving_and_cleanup(
    spark, tmp_path, monkeypatch
):
    store = LogStore(spark, str(tmp_path))
    store.catch_up(make_build_log(spark, "2022-05-01", "2024-03-01", "2024-03-30"))

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Dataset, "replace", raise_interrupt)
        store.compact(REPORTING_TIME)
    assert values(store.lines(), "log_id") == [0, 0, 1, 1, 2]

    restarted_store = LogStore(spark, str(tmp_path))
    restarted_store.compact(REPORTING_TIME)
    assert get_archive_months(restarted_store) == ["202205", "202403", None]


def test_expired_partitions_are_dropped_and_not_reingested(spark, tmp_path):
    log_df = make_build_log(spark, "2023-02-28", "2023-03-01", "2023-03-31 10:00")
    store = LogStore(spark, str(tmp_path))
    store.catch_up(log_df)
    store.compact(REPORTING_TIME)
    retained_files = list_data_files(*store.archive.folders(["202303"]))

    assert values(store.expire(REPORTING_TIME).filter("expired"), "archive_month") == [
        "202302"
    ]
    assert list_data_files(tmp_path / "archive") == retained_files
    store.catch_up(log_df)
    assert values(store.expire(REPORTING_TIME), "expired") == [False]
    assert get_archive_months(store) == ["202303", "202303"]


@pytest.mark.parametrize("now", [None, REPORTING_TIME])
def test_ingests_late_arriving_row_with_lower_id(spark, tmp_path, now):
    log_df = make_build_log(
        spark, "2024-01-01", "2024-01-02", None, "2024-03-30", "2024-03-30"
    )
    store = LogStore(spark, str(tmp_path))
    store.catch_up(log_df.filter("log_id IN (1, 3)"), now)
    # January's row count is unchanged, but its row has a different log_id.
    store.catch_up(log_df.filter("log_id != 1"), now)
    store.catch_up(log_df, now)
    assert values(store.lines(), "log_id") == [0, 1, 2, 3, 4]


def test_archive_expiration_is_idempotent(spark, odd_dir, tmp_path):
    first_run = run_expire_archives(spark, odd_dir, str(tmp_path)).collect()
    second_run = run_expire_archives(spark, odd_dir, str(tmp_path)).collect()
    assert any(month.expired for month in first_run)
    assert sorted(second_run) == sorted(
        month for month in first_run if not month.expired
    )
