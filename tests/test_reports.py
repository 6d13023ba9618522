"""Tests for report edge cases and output files."""

import csv
import re

import pytest
from controlscope.reports.custom import SqlIdentifier, query_with_params
from controlscope.reports.snapshots import SnapshotStore
from controlscope.sources.tables import create_local_df
from tests.support import at, configured, list_data_files, collect_tuples, values


def read_csv_records(*folders):
    """Read CSV records from the folders in file order, as a non-Spark consumer would."""
    records = []
    for path in list_data_files(*folders):
        with path.open(encoding="utf-8", newline="") as csv_file:
            records += csv.DictReader(csv_file)
    return records


@pytest.fixture
def several_files(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield


def test_bound_identifiers_and_values_prevent_sql_injection(spark):
    # The SQL injection payloads are synthetic test data.
    df = create_local_df(spark, [("x' OR '1'='1",), ("y",)], "`odd.name` string")
    query = "SELECT count(*) FROM IDENTIFIER(:t) WHERE IDENTIFIER(:c) = :v"
    parameters = {"t": df, "c": SqlIdentifier("odd.name"), "v": "x' OR '1'='1"}
    assert collect_tuples(query_with_params(spark, query, parameters)) == [(1,)]
    with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
        query_with_params(
            spark,
            query,
            parameters | {"c": SqlIdentifier("odd.name` OR true OR `odd.name")},
        )
    assert not [view for view in spark.catalog.listTables() if view.isTemporary]


def test_rerun_overwrites_only_its_own_snapshot(spark, tmp_path):
    snapshots = SnapshotStore(spark, str(tmp_path))
    snapshots.write(spark.range(1), at("2024-02-29 10:00"))
    first_snapshot_files = list_data_files(tmp_path)
    snapshots.write(spark.range(5, 7), at("2024-03-31 10:00"))
    snapshots.write(spark.range(8, 9), at("2024-03-31 10:00"))
    assert sorted(collect_tuples(snapshots.history())) == [
        (0, "20240229100000", False),
        (8, "20240331100000", True),
    ]
    assert first_snapshot_files.items() <= list_data_files(tmp_path).items()

    snapshots.write(spark.range(0), at("2024-04-30 10:00"))
    assert snapshots.current().isEmpty()
    assert values(snapshots.history(), "is_current") == [False, False]
