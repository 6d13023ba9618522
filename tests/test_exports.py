"""Tests for bundles, extracts, incremental exports and restores."""

import pytest
from pyspark.sql.functions import lit, raise_error
from controlscope.exports.incremental import IncrementalExport
from controlscope.exports.restore import RestoredTable
from tests.support import at, list_data_files, collect_tuples, values, write_table


def test_failed_incremental_export_does_not_advance_watermark(spark, tmp_path):
    def make_source_df(count):
        return spark.range(count).withColumn("text", lit("x"))

    def export(df):
        return IncrementalExport(spark, str(tmp_path), "id").extend(df)

    assert [export(make_source_df(0)), export(make_source_df(2))] == [1, 2]
    files_before = list_data_files(tmp_path)
    with pytest.raises(Exception, match="on purpose"):
        export(
            make_source_df(4).withColumn(
                "text", raise_error("on purpose").cast("string")
            )
        )
    assert [
        export(make_source_df(4)),
        export(make_source_df(4)),
        export(make_source_df(5)),
    ] == [3, 4, 5]
    exported_df = (
        IncrementalExport(spark, str(tmp_path), "id").read().select("id", "export_run")
    )
    assert sorted(collect_tuples(exported_df)) == [
        (0, 2),
        (1, 2),
        (2, 3),
        (3, 3),
        (4, 5),
    ]
    assert files_before.items() <= list_data_files(tmp_path).items()


def test_restore_quarantines_malformed_records_with_raw_text(spark, tmp_path):
    # Synthetic data: every record after the second is intentionally malformed.
    dump = tmp_path / "dump.csv"
    dump.write_bytes(
        b'"id","at","note"\n'
        b'"1","2023-03-26 02:30:00.000001","two\r\nlines"\n'
        b'"","",""\n'
        b'"n/a","","a"\n'
        b'"99999999999","","b"\n'
        b'"5","2023-02-30 00:00:00","c"\n'
        b'"6",""\n'
        b'"7","","d","surplus"\n'
    )
    table = RestoredTable(spark, str(tmp_path / "table"))
    table.load(str(dump), "id int, at timestamp_ntz, note string")
    assert set(collect_tuples(table.rows())) == {
        (1, at("2023-03-26 02:30:00.000001"), "two\r\nlines"),
        (None, None, None),
    }
    assert set(collect_tuples(table.quarantine())) == {
        ("n/a", None, "a", None),
        ("99999999999", None, "b", None),
        ("5", "2023-02-30 00:00:00", "c", None),
        ("6", None, None, '"6",""'),
        ("7", None, "d", '"7","","d","surplus"'),
    }


@pytest.mark.parametrize("header", ['"b","a"', '"a"', '"a","b","c"'])
def test_restore_rejects_mismatched_header(spark, tmp_path, header):
    dump = tmp_path / "dump.csv"
    dump.write_text(f'{header}\n"1","2"\n')
    table = RestoredTable(spark, str(tmp_path / "table"))
    with pytest.raises(Exception, match="(?i)header"):
        table.load(str(dump), "a int, b int")
    with pytest.raises(FileNotFoundError):
        table.rows()
