"""Cluster reviewers by behaviour to find those who close findings without comment or evidence."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, count, count_if, lit

from controlscope.functions.actions import has_login, is_closing, login
from controlscope.operators.tasks import run_in_parallel
from controlscope.sources.tables import Tables
from controlscope.sources.workspace import materialize

FEATURE_COLUMNS = ("close_share", "comment_share", "file_share")
# K-means can converge to a poor local optimum, so keep the best of several initialisations.
KMEANS_RUNS = 4


def build_reviewer_features(actions: DataFrame, min_actions: int = 10) -> DataFrame:
    """Compute close, comment and attachment rates for logins with at least ``min_actions``."""
    conditions = (is_closing(), col("ccs_comment") != "", col("ccs_file") != "")
    shares = [count_if(condition) / count("*") for condition in conditions]
    return (
        actions.filter(has_login())
        .groupBy(login())
        .agg(count("*"), *shares)
        .toDF("login", "actions", *FEATURE_COLUMNS)
        .filter(col("actions") >= min_actions)
    )


def with_segments(features_df: DataFrame, num_segments: int = 4) -> DataFrame:
    """Add ``segment``, the k-means cluster of each reviewer's features.

    Segments are numbered by how well their members document their work, so 0 is the one to audit.
    """
    features_df = materialize(features_df)
    if features_df.isEmpty():
        return features_df.withColumn("segment", lit(0))
    vectors_df = VectorAssembler(
        inputCols=FEATURE_COLUMNS, outputCol="features"
    ).transform(features_df)
    tasks = {
        seed: partial(KMeans(k=num_segments, seed=seed).fit, vectors_df)
        for seed in range(KMEANS_RUNS)
    }
    candidates = run_in_parallel(features_df.sparkSession, tasks).values()
    model = min(candidates, key=lambda candidate: candidate.summary.trainingCost)
    documentation_scores = [
        comment + file - close for close, comment, file in model.clusterCenters()
    ]
    ranking = sorted(
        range(len(documentation_scores)), key=documentation_scores.__getitem__
    )
    segment = (array_position(lit(ranking), col("prediction")) - 1).cast("int")
    return model.transform(vectors_df).select(
        *features_df.columns, segment.alias("segment")
    )


def run_reviewer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reviewers with at least ten actions into four behavioural segments."""
    return with_segments(
        build_reviewer_features(Tables(spark, data_dir)["ccs_actions"])
    )
