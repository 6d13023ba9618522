"""Tests for deduplication by ID and for the shuffle volume of the corpus operators."""

from contextlib import nullcontext

import pytest
from pyspark.sql.functions import col, create_map, floor, least, lit, spark_partition_id

from controlscope.llm.corpus import IdBuckets, draw_balanced_sample, deduplicate_by_key
from controlscope.llm.line_dedup import remove_repeated_blocks
from controlscope.llm.mixing import mix_documents
from controlscope.llm.simhash import drop_near_duplicates
from controlscope.sources.tables import create_local_df
from controlscope.sources.workspace import Scratch, materialize
from tests.llm.support import DOCUMENTS
from tests.support import collect_tuples, watched, without_broadcasts

ROWS = [
    (None, "no id", "en", "web"),
    (1, "alone", "en", "web"),
    (2, None, "en", "web"),
    (2, "b", "en", "web"),
    (2, "a", "de", "books"),
    *((3, "tied", "en", f"source {n}") for n in range(9)),
]


@pytest.mark.parametrize("joins", [nullcontext, without_broadcasts])
def test_deduplication_is_independent_of_row_order(spark, joins):
    def deduplicate(rows):
        df = create_local_df(spark, rows, DOCUMENTS).coalesce(1)
        df = df.withColumns({"row": create_map(lit(1), "source"), "place": lit("own")})
        result = deduplicate_by_key(df, "doc_id", "text")
        assert result.dtypes == df.dtypes
        return sorted(collect_tuples(result.drop("row", "place")))

    with joins(spark):
        forward_result = deduplicate(ROWS)
        reversed_result = deduplicate(ROWS[::-1])
    assert forward_result == reversed_result
    assert [row[:2] for row in forward_result] == [(1, "alone"), (2, "a"), (3, "tied")]
    assert set(forward_result) <= set(ROWS)


def test_deduplication_shuffles_only_duplicate_ids(spark):
    df = spark.range(0, 100, numPartitions=5).select(
        least("id", lit(98)).alias("doc_id"), floor(col("id") / 20).alias("home")
    )
    result = deduplicate_by_key(df, "doc_id").withColumn("now", spark_partition_id())
    assert [
        doc_id for doc_id, before, after in collect_tuples(result) if before != after
    ] == [98]


@pytest.fixture(scope="module")
def heavy(spark):
    """Create 200 synthetic 32 KB texts that no codec can compress by more than half."""
    text = "array_join(transform(sequence(1, 500), n -> sha2(concat_ws('-', id, n), 256)), '')"
    return materialize(spark.range(200).selectExpr("id AS doc_id", f"{text} AS text"))


def test_balanced_sampling_shuffles_only_sampled_texts(spark, heavy):
    labels = heavy.select("doc_id", (col("doc_id") < 50).alias("rare"))
    with without_broadcasts(spark), watched(spark) as metrics:
        sample_df, counts = draw_balanced_sample(heavy, col("rare"), 12, labels)
        examples = sorted(collect_tuples(sample_df))
    assert counts == {False: 150, True: 50} and metrics["bytes shuffled"] < 14 * 32_000
    joined_sample = draw_balanced_sample(heavy.join(labels, "doc_id"), col("rare"), 12)
    assert examples and examples == sorted(collect_tuples(joined_sample.rows))


def test_cleaning_stages_do_not_shuffle_bucketed_texts(spark, heavy):
    with without_broadcasts(spark), Scratch(spark) as scratch:
        buckets = IdBuckets(scratch, heavy)
        docs = buckets.store(buckets.deal(heavy))
        with watched(spark) as metrics:
            docs = buckets.store(remove_repeated_blocks(docs))
            docs = buckets.store(drop_near_duplicates(docs))
            docs = buckets.store(mix_documents(docs, None))
        assert docs.count() == 200 and metrics["bytes shuffled"] < 200 * 32_000 / 6
