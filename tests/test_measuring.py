"""Tests for collecting live table statistics in bulk, checked against filesystem metadata."""

from pyspark.sql import SparkSession
from controlscope.sources.parquet_tables import create_footer_session
from controlscope.sources.workspace import CHECKPOINT_DIR_SETTING, shared_folder
from tests.support import collect_tuples, write_table


def get_table_sizes(catalog_df):
    rows = collect_tuples(catalog_df.select("table_name", "row_count", "size_bytes"))
    return {name: tuple(size) for name, *size in rows}


def test_footer_session_inherits_checkpoint_dir_set_at_runtime(spark, tmp_path):
    original_dir = shared_folder(spark)
    session = SparkSession.builder.config(
        CHECKPOINT_DIR_SETTING, str(tmp_path)
    ).getOrCreate()
    try:
        assert shared_folder(create_footer_session(session)) == str(tmp_path)
    finally:
        SparkSession.builder.config(CHECKPOINT_DIR_SETTING, original_dir).getOrCreate()
