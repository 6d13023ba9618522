"""Graph analysis of reviewer collaboration, based on shared findings and handovers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from controlscope.functions.actions import (
    FINDING_KEY,
    finding_columns,
    has_login,
    login,
)
from controlscope.functions.text import digest
from controlscope.operators.cooccurrence import link_by_two_shared_groups
from controlscope.operators.graphs import connected_components
from controlscope.operators.joins import lookup
from controlscope.operators.page_rank import page_rank
from controlscope.operators.sequences import Sequences
from controlscope.sources.tables import Tables
from controlscope.sources.workspace import Scratch, materialize


def find_reviewer_groups(actions: DataFrame) -> DataFrame:
    """Group logins into connected components, linking those that share at least two findings.

    Each group is identified by its smallest login. An isolated login forms a group of size one.
    """
    user_actions = actions.filter(has_login())
    memberships = user_actions.select(
        login().alias("member"), digest(*finding_columns()).alias("group")
    )
    with Scratch(actions.sparkSession) as scratch:
        non_root_members = connected_components(
            link_by_two_shared_groups(memberships, scratch)
        )
    non_root_members = non_root_members.toDF("login", "group_login")
    login_groups = (
        user_actions.select(login())
        .distinct()
        .join(non_root_members, "login", "left")
        .withColumn("group_login", coalesce("group_login", "login"))
    )
    group_sizes = non_root_members.groupBy("group_login").agg(
        (count("*") + 1).alias("group_size")
    )
    with_sizes = lookup(login_groups, group_sizes, ["group_login"]).fillna(
        1, ["group_size"]
    )
    return with_sizes.select("login", "group_login", "group_size")


def count_handovers(actions: DataFrame) -> DataFrame:
    """Return handover counts as (``source``, ``target``, ``weight``) edges.

    A handover is a pair of consecutive actions on the same finding by different logins.
    """
    order_by = ("ccs_date", "ccs_id", "login")
    user_actions = actions.filter(has_login() & col("ccs_date").isNotNull()).select(
        *finding_columns(), "ccs_date", "ccs_id", login()
    )
    return (
        Sequences(user_actions, FINDING_KEY, order_by)
        .steps()
        .filter(col("login") != col("next.login"))
        .groupBy(col("login").alias("source"), col("next.login").alias("target"))
        .agg(count("*").alias("weight"))
    )


def compute_handover_pagerank(actions: DataFrame) -> DataFrame:
    """Return the ``received`` count and PageRank ``score`` of each login in the handover graph."""
    edges = materialize(count_handovers(actions))
    received_counts = edges.groupBy(col("target").alias("login")).agg(
        F.sum("weight").alias("received")
    )
    scores = page_rank(edges).withColumnRenamed("node", "login")
    ranked = scores.join(received_counts, "login", "left").fillna(0, ["received"])
    return ranked.select("login", "received", "score")


def run_reviewer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of collaborating reviewers to help select an independent second reviewer."""
    return find_reviewer_groups(Tables(spark, data_dir)["ccs_actions"])


def run_handover_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by handover PageRank to identify key-person dependencies."""
    return compute_handover_pagerank(Tables(spark, data_dir)["ccs_actions"])
