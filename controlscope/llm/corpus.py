"""Shared helpers for reading corpus tables, deduplicating ids, assigning folds and sampling."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from controlscope.operators.joins import fits_broadcast, lookup
from controlscope.operators.ranking import top_n_per_group
from controlscope.sources.formats import Bucketed, choose_bucket_count
from controlscope.sources.tables import Tables
from controlscope.sources.workspace import Scratch, materialize


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir`` using its stored schema."""
    return Tables(spark, data_dir).as_stored(name)


def deduplicate_by_key(df: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Keep one row per non-null ``key``: the first by ``order_by``, ascending with nulls last.

    Ties are broken by a hash of all columns, so the result is deterministic. Rows with a unique key
    are not shuffled unless there are too many duplicate keys to broadcast.
    """
    df = df.filter(col(key).isNotNull())
    duplicate_keys = df.groupBy(key).count().filter(col("count") > 1).select(key)
    if duplicate_keys.isEmpty():
        return df

    def keep_first_per_key(candidates: DataFrame) -> DataFrame:
        order = [asc_nulls_last(f"row.{name}") for name in order_by]
        row_hash = xxhash64(col("row").cast("string"))
        return top_n_per_group(candidates, [key], [*order, row_hash], 1, "place")

    duplicate_keys, wrapped = materialize(duplicate_keys), wrap_in_struct(df, key)
    if not fits_broadcast(duplicate_keys):
        return keep_first_per_key(wrapped).select("row.*")
    unique, duplicates = (
        wrapped.join(broadcast(duplicate_keys), key, how) for how in ("anti", "semi")
    )
    return (
        unique.select("row")
        .union(keep_first_per_key(duplicates).select("row"))
        .select("row.*")
    )


def wrap_in_struct(df: DataFrame, key: str) -> DataFrame:
    """Select ``key`` and a ``row`` struct of all columns, avoiding clashes with helper columns."""
    return df.select(key, struct("*").alias("row"))


class IdBuckets:
    """Scratch tables bucketed by ``doc_id``, so result joins and id checks do not shuffle text."""

    def __init__(self, scratch: Scratch, corpus: DataFrame):
        self._scratch = scratch
        self._layout = Bucketed("doc_id", choose_bucket_count(corpus))

    def deal(self, documents: DataFrame) -> DataFrame:
        """Repartition documents into their buckets. Not needed for data derived from ``store``."""
        return documents.hint("rebalance", self._layout.buckets, "doc_id")

    def store(self, documents: DataFrame) -> DataFrame:
        """Materialize the documents as a bucketed table and read it back."""
        path = self._scratch.new_folder()
        self._layout.save(documents, path)
        return self._layout.load(documents.sparkSession, [path], documents.schema)


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``.

    Evaluates to false for a null id.
    """
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def lot(salt: str, *columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1) that is stable across task retries.

    Different salts give independent values.
    """
    return shiftrightunsigned(xxhash64(lit(salt), *columns), 11) / float(1 << 53)


class TrainingSample(NamedTuple):
    """Sampled ``label`` and ``text`` rows, with per-label counts for the full dataset."""

    rows: DataFrame
    counts: dict


def draw_balanced_sample(
    texts: DataFrame, label: Column, max_rows: int, labels: DataFrame | None = None
) -> TrainingSample:
    """Sample at most ``max_rows`` distinct labelled texts, roughly balanced across labels.

    ``label`` is an expression over the columns of ``texts`` and of ``labels``, joined on
    ``doc_id``. That join excludes the text column, and only sampled texts are shuffled.
    """
    texts = texts.dropna(subset="text").withColumn("ticket", lot("sample", "text"))
    if labels is None:
        labelled = texts.select(label.alias("label"), "ticket", "text").dropna()
    else:
        joined = lookup(texts.drop("text"), labels, ["doc_id"], "inner")
        labelled = materialize(
            joined.select(label.alias("label"), "ticket", "doc_id").dropna()
        )
    counts = dict(sorted(labelled.groupBy("label").count().collect()))
    fractions = (
        when(col("label") == value, max_rows / len(counts) / n)
        for value, n in counts.items()
    )
    sample_key = col("ticket") / coalesce(*fractions, lit(1))
    candidates = labelled.filter(sample_key < 1)
    if labels is None:
        sample = candidates.distinct().orderBy(sample_key, "label").limit(max_rows)
    else:
        deduplicated = candidates.groupBy("label", "ticket").agg(
            F.min("doc_id").alias("doc_id")
        )
        ids = broadcast(deduplicated.orderBy(sample_key, "label").limit(max_rows))
        sample = (
            texts.select("doc_id", "ticket", "text")
            .join(ids, ["doc_id", "ticket"])
            .distinct()
        )
    return TrainingSample(
        sample.select("label", make_valid_utf8("text").alias("text")), counts
    )
