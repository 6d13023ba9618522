"""Link members that share at least two groups, without enumerating all pairs in each group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from controlscope.operators.joins import fits_broadcast, lookup
from controlscope.sources.workspace import Scratch


def link_by_two_shared_groups(memberships: DataFrame, scratch: Scratch) -> DataFrame:
    """Return edges with the same connected components as the "shares two or more groups" graph.

    ``memberships`` must have non-null ``member`` and ``group`` columns. Two members in two groups
    form a four-cycle, and each cycle is found from its highest-degree node, as in Chiba and
    Nishizeki, "Arboricity and Subgraph Listing Algorithms" (1985). Paths are followed only through
    the lower-degree endpoint of a membership, so high-degree groups and members are never expanded
    into pairs. The members common to two groups are returned as a star rather than a clique.
    """
    distinct_df = scratch.store(memberships.select("member", "group").distinct())
    # Every lookup table that uses this flag has at most one row per membership.
    can_broadcast = fits_broadcast(distinct_df)

    def with_degree(df: DataFrame, node_col: str) -> DataFrame:
        degrees = df.groupBy(node_col).agg(count("*").alias(f"{node_col}_degree"))
        cycle_candidates = degrees.filter(col(f"{node_col}_degree") > 1)
        return scratch.store(
            lookup(df, cycle_candidates, [node_col], "inner", small=can_broadcast)
        )

    edges = with_degree(with_degree(distinct_df, "group"), "member")
    member_ranks_higher = col("member_degree") > col("group_degree")

    def find_wedges(
        end_col: str, middle_col: str, end_ranks_higher: Column
    ) -> DataFrame:
        """Return each two-hop path top - middle - end in which ``top`` ranks highest by degree."""
        rank = struct(
            col(f"{end_col}_degree").alias("degree"), col(end_col).alias("name")
        )
        top_nodes = edges.filter(end_ranks_higher).select(middle_col, rank.alias("top"))
        joined = lookup(
            edges, top_nodes, [middle_col], "inner", small=can_broadcast
        ).filter(rank < col("top"))
        return joined.select(col("top.name").alias("top"), middle_col, end_col)

    member_edges = (
        find_wedges("member", "group", member_ranks_higher)
        .groupBy("top", "member")
        .count()
        .filter(col("count") > 1)
        .select(col("top").alias("source"), col("member").alias("target"))
    )
    group_wedges = scratch.store(find_wedges("group", "member", ~member_ranks_higher))
    star_centres = (
        group_wedges.groupBy("top", "group")
        .agg(F.min("member").alias("source"), count("*").alias("count"))
        .filter(col("count") > 1)
    )
    star_edges = lookup(group_wedges, star_centres, ["top", "group"], "inner")
    return member_edges.unionByName(
        star_edges.select("source", col("member").alias("target"))
    )
