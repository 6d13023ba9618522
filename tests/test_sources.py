"""Tests for versioned datasets, CSV output, scratch storage and folder trees."""

import csv
import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, raise_error, when
from controlscope.settings import Scope
from controlscope.sources import files
from controlscope.sources.datasets import Dataset
from controlscope.sources.folder_tree import (
    union_table_folders,
    write_table_folders,
)
from controlscope.sources.formats import CSV
from controlscope.sources.tables import Tables, create_local_df
from controlscope.sources.versions import Version, VersionedFolder, find_stale_paths
from controlscope.sources.workspace import Scratch, materialize, shared_folder
from tests.support import (
    make_action,
    at,
    collect_multiset,
    list_data_files,
    make_table_df,
    collect_tuples,
    values,
    write_table,
)


def make_yearly_df(spark, *years):
    return create_local_df(
        spark, [(year, f"of {year}") for year in years], "year int, text string"
    )


def test_failed_write_preserves_previous_version(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path))
    dataset.replace(spark.range(3), step=1)
    files_before = list_data_files(tmp_path)
    with pytest.raises(Exception, match="on purpose"):
        failing_col = when(col("id") < 90, col("id")).otherwise(
            raise_error("on purpose")
        )
        dataset.replace(
            spark.range(0, 100, 1, 1).select(failing_col.alias("id")), step=2
        )
    assert values(dataset.read(), "id") == [0, 1, 2]
    assert dataset.notes()["step"] == 1
    assert list_data_files(tmp_path) == files_before


def test_dataset_can_be_overwritten_from_its_own_data(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path))
    dataset.replace(spark.range(5))
    dataset.replace(dataset.read().filter("id > 2"))
    assert values(dataset.read(), "id") == [3, 4]
    assert list_data_files(tmp_path) == list_data_files(*dataset.folders())


def test_partitions_are_updated_independently(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path / "a=b c"), CSV, partition_by="year")
    dataset.replace(make_yearly_df(spark, 2021, 2022, 2023))
    untouched_files = list_data_files(*dataset.folders([2021]))
    dataset.replace_partitions(make_yearly_df(spark, 2022, 2022), [2022, 2023])
    dataset.append(make_yearly_df(spark, 2024))
    assert values(dataset.read(), "year") == [2021, 2022, 2022, 2024]
    assert collect_tuples(dataset.read([2024, 1999])) == [(2024, "of 2024")]
    assert list_data_files(*dataset.folders([2021])) == untouched_files
    assert [path.read_text() for path in list_data_files(*dataset.folders([2023]))] == [
        '"text"\n'
    ]


def test_append_rejects_schema_mismatch(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path))
    dataset.append(spark.range(1))
    with pytest.raises(ValueError, match="cannot add"):
        dataset.append(make_yearly_df(spark, 2021))
    assert collect_tuples(dataset.read()) == [(0,)]


def test_concurrent_write_conflict_fails_without_data_loss(spark, tmp_path):
    versions = VersionedFolder(spark, str(tmp_path))
    stale_version = versions.current()
    Dataset(spark, str(tmp_path)).append(spark.range(1))
    with pytest.raises(RuntimeError, match="another writer"):
        versions.publish(Version(), based_on=stale_version)
    assert collect_tuples(Dataset(spark, str(tmp_path)).read()) == [(0,)]


def test_stale_files_from_previous_run_are_listed_but_not_deleted(
    spark, tmp_path, monkeypatch
):
    dataset = Dataset(spark, str(tmp_path / "report"), partition_by="year")
    dataset.replace(make_yearly_df(spark, 2021, 2022))
    [stale_partition] = dataset.folders([2021])
    files_before = list_data_files(tmp_path)
    monkeypatch.setattr(files, "_created", set())
    dataset.drop_partitions([2021])
    assert values(dataset.read(), "year") == [2022]
    assert list_data_files(tmp_path) == files_before
    assert find_stale_paths(spark, str(tmp_path)) == [stale_partition]


def test_delete_if_owned_skips_unowned_paths(spark, tmp_path):
    unowned_file = tmp_path / "theirs.txt"
    unowned_file.write_text("keep")
    Dataset(spark, str(tmp_path)).replace(spark.range(1))
    owned_path = files.allocate_path(str(tmp_path), "own")
    for path in (
        tmp_path,
        unowned_file,
        f"{owned_path}/..",
        f"{owned_path}/../theirs.txt",
    ):
        assert not files.delete_if_owned(spark, str(path))
    assert unowned_file.read_text() == "keep"


def test_intermediate_tables_are_stored_in_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )
    paths_before = set(Path(checkpoint_dir).iterdir())
    with Scratch(spark) as scratch:
        assert scratch.store(spark.range(3)).count() == 3
        assert set(Path(checkpoint_dir).iterdir()) > paths_before
    assert set(Path(checkpoint_dir).iterdir()) == paths_before


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


SPECIAL_CHARS = st.sampled_from(list('"\\,;\r\n\t #\x00\x85\ufeff\u2028é😀'))
CELLS = st.none() | st.text(SPECIAL_CHARS | st.characters(codec="utf-8"), max_size=8)


def test_union_table_folders_preserves_names_and_skips_out_of_scope_tables(
    spark, tmp_path
):
    in_scope_rows = [
        make_action(),
        make_action(),
        make_action(schema_name="", table_name="t_a/b=%20 [x]_ccs"),
        make_action(schema_name="1e3 ", ccs_usr_login=None, ccs_status=1),
    ]
    out_of_scope_rows = [
        make_action(table_name="T_CCS"),
        make_action(database_name="fy2020"),
    ]
    root = tmp_path / "tree"
    write_table_folders(
        make_table_df(spark, "ccs_actions", in_scope_rows + out_of_scope_rows),
        str(root),
    )
    # Deliberately corrupt the out-of-scope tables so that reading them would fail.
    for path in list_data_files(
        root / "database_name=fy2020", *root.rglob("table_name=T_CCS")
    ):
        path.write_bytes(b"not parquet")

    expected_df = make_table_df(spark, "ccs_actions", in_scope_rows)
    actual_df = union_table_folders(spark, str(root))
    assert collect_multiset(actual_df, *expected_df.columns) == collect_multiset(
        expected_df
    )
    empty_df = union_table_folders(spark, str(root), Scope(years=(1999,)))
    assert empty_df.dtypes == actual_df.dtypes and empty_df.isEmpty()


def test_actions_table_loads_from_folder_tree_and_preserves_leading_zeros(
    spark, tmp_path
):
    actions_df = make_table_df(spark, "ccs_actions", [make_action()])
    write_table_folders(actions_df, str(tmp_path / "ccs_actions.parquet"))
    tables = Tables(spark, str(tmp_path))
    for df in (tables["ccs_actions"], tables.as_stored("ccs_actions")):
        assert collect_multiset(df, *actions_df.columns) == collect_multiset(actions_df)
