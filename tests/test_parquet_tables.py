"""Tests for schema merging across Parquet files with differing columns."""

from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from controlscope.sources.parquet_tables import read_with_merged_schema
from controlscope.sources.tables import Tables
from tests.support import at, collect_multiset, get_executed_plan, values


def write_files(folder, *tables):
    folder.mkdir(parents=True)
    for index, columns in enumerate(tables):
        pq.write_table(pa.table(columns), folder / f"{index}.parquet")
    return str(folder)


def test_schema_merge_widens_types_and_ignores_column_case(spark, tmp_path):
    narrow_data = {
        "id": pa.array([1], pa.int32()),
        "amount": pa.array([0.5], pa.float32()),
    }
    wide_data = {"ID": [2**40], "amount": [0.1], "note": ["x"]}
    write_files(
        tmp_path / "a b" / "year=2022", narrow_data, narrow_data, wide_data, narrow_data
    )
    df = read_with_merged_schema(spark, f"{tmp_path}/a b")
    assert (
        df.schema.simpleString()
        == "struct<id:bigint,amount:double,note:string,year:int>"
    )
    assert collect_multiset(df) == {(1, 0.5, None, 2022): 3, (2**40, 0.1, "x", 2022): 1}


def test_schema_merge_casts_incompatible_types_to_string(spark, tmp_path):
    old_data = {
        "code": [42],
        "a.b": [2**53 + 1],
        "sent": [True],
        "day": [date(2024, 3, 31)],
    }
    new_data = {
        "CODE": ["0042"],
        "a.b": [0.5],
        "sent": [2],
        "day": [at("2024-03-31 02:30")],
    }
    write_files(tmp_path / "t" / "company=0007", old_data, new_data, old_data, new_data)
    write_files(tmp_path / "t" / "company=0042", old_data)
    df = read_with_merged_schema(spark, f"{tmp_path}/t", texts=("company",))
    assert df.columns == ["code", "a.b", "sent", "day", "company"]
    assert get_executed_plan(df).count("FileScan") == 2
    assert collect_multiset(df) == {
        ("42", str(2**53 + 1), "true", at("2024-03-31"), "0007"): 2,
        ("42", str(2**53 + 1), "true", at("2024-03-31"), "0042"): 1,
        ("0042", "0.5", "2", at("2024-03-31 02:30"), "0007"): 2,
    }
