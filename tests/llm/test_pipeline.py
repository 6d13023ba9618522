"""End-to-end pipeline tests on a synthetic corpus with injected data quality issues."""

import pytest
from pyspark.sql.functions import col, concat, length, lit, when

import corpus_pipeline
from controlscope.llm.__main__ import main
from tests.llm.support import documents, generate_text
from tests.support import collect_tuples, values

LANGUAGES = ("en", "de", "de", "fr")


@pytest.fixture
def folder(spark, tmp_path):
    labels_df = spark.range(200).select(
        col("id").alias("doc_id"), lit(1).alias("quality")
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    clean_rows = [
        (n, generate_text(n, 50, LANGUAGES[n % 4]), LANGUAGES[n % 4], "web")
        for n in range(200)
    ]
    unique_text = generate_text("own", 20)
    rewrapped_text = clean_rows[0][1].upper().replace(" ", "\n", 3)
    long_text = "\n".join(generate_text(f"long {n}", 50, "fr") for n in range(2000))
    dirty_rows = [
        (200, None),
        (201, "404"),
        (202, f"{unique_text}\n{clean_rows[4][1]}"),
        (203, rewrapped_text),
        clean_rows[1],
        (12, f"z {clean_rows[12][1]}", "en", "web"),
        (204, f"{long_text}\n{clean_rows[16][1]}"),
    ]
    extra_columns = {
        name: lit("own")
        for name in ("score", "removed", "original", "row", "copies", "ids")
    }
    docs_df = documents(spark, clean_rows + dirty_rows).withColumns(
        {"n_chars": length("text").cast("long"), **extra_columns}
    )
    # Deliberately corrupt one text by appending an invalid UTF-8 byte.
    corrupted_text = concat("text", lit(b"\xff").cast("string"))
    stage_dfs = [
        docs_df.withColumn(
            "text", when(docs_df.doc_id == 8, corrupted_text).otherwise(docs_df.text)
        )
    ]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1], folder).write.parquet(f"{folder}/{name}")
        stage_dfs.append(spark.read.parquet(f"{folder}/{name}"))
    _, lang_filtered_df, line_deduped_df, deduped_df, mixed_df, chunks_df = stage_dfs

    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    assert set(values(lang_filtered_df, "doc_id")) == {*range(200), 202, 203, 204}
    assert collect_tuples(
        line_deduped_df.filter("doc_id = 202").select("text", "n_chars", "lang")
    ) == [(unique_text, len(unique_text), "en")]
    assert set(values(line_deduped_df.filter("doc_id IN (12, 204)"), "text")) == {
        clean_rows[12][1],
        long_text,
    }
    assert values(deduped_df, "doc_id") == [*range(200), 202, 204]
    assert (
        mixed_df.filter("lang = 'en'").count() > 40
        and 0 < mixed_df.filter("lang = 'de'").count() < 40
    )
    assert values(chunks_df.filter("start = 0"), "doc_id") == values(mixed_df, "doc_id")


def test_empty_corpus_produces_no_chunks(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()


def test_cli_writes_operator_output(spark, folder):
    documents(spark, [(1, "Released under the MIT License.")]).write.parquet(
        f"{folder}/documents.parquet"
    )
    main(["license_scan", "--data", folder, "--out", f"{folder}/found"])
    assert values(spark.read.parquet(f"{folder}/found"), "license") == ["MIT"]
