"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory of the corpus tables, and
processes the full output of the previous stage. All but the last preserve their input columns,
including any extra ones. Empty input produces empty output, and no stage truncates long texts.
From the second stage on, rows with a null ``doc_id`` are dropped and the rest are deduplicated by
``doc_id``, keeping the text that sorts first. Every stage limits the session's Arrow batch size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from controlscope.llm import language, line_dedup, mixing, packing, simhash
from controlscope.llm.batches import limit_text_batches
from controlscope.llm.corpus import IdBuckets, read_table
from controlscope.llm.tokens import Vocabulary
from controlscope.sources.workspace import Scratch, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters or match no known language; fill null ``lang``."""
    limit_text_batches(spark)
    model = language.fit_language_classifier(docs.filter(~language.held_out()))
    return language.filter_by_language_score(docs, model)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove blocks seen in an earlier document and recompute ``n_chars``; drop no documents."""
    limit_text_batches(spark)
    texts = docs.select("doc_id", "text", struct("*").alias("original"))
    updated = (
        col("original")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("long"))
    )
    return (
        line_dedup.remove_repeated_blocks(texts)
        .select(updated.alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster. Null and empty texts form one cluster."""
    limit_text_batches(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the default domain mixture without replacement, dropping texts with no words."""
    limit_text_batches(spark)
    model = mixing.fit_domains(docs, read_table(spark, sf_dir, "labels"))
    return mixing.mix_documents(docs, model)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack chunks of token IDs into sequences. A null text yields only the end-of-text token."""
    limit_text_batches(spark)
    return packing.with_checksums(packing.pack_documents(docs, Vocabulary.load()))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_dedup", drop_near_duplicates),
    ("domain_mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    The texts are shuffled once, to bucket them by ID. Later shuffles carry only derived results.
    """
    (_, first_stage), *cleaning_stages, (_, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        buckets = IdBuckets(scratch, docs)
        docs = buckets.store(buckets.deal(first_stage(spark, docs, sf_dir)))
        for _, stage in cleaning_stages:
            docs = buckets.store(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))
