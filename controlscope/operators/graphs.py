"""Graph algorithms implemented as iterative joins and aggregations.

Each takes (``source``, ``target``) edges and runs to convergence, regardless of graph diameter.
Adjacency lists are never collected, so the cost of a high-degree node is linear in its edges. State
is checkpointed after every iteration, which truncates the query plan and limits the work lost on
executor failure to one iteration.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from controlscope.operators.joins import fits_broadcast, lookup, shuffled_lookup
from controlscope.sources.workspace import Scratch, materialize

# Approximate number of lookup tables sharing the broadcast limit, as each iteration adds new ones.
LOOKUPS_PER_SEARCH = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``, omitting that node itself.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). They shorten paths geometrically and never raise the edge count.
    """
    canonical_edges = edges.filter(col("source") != col("target")).select(
        greatest("source", "target").alias("high"),
        least("source", "target").alias("low"),
    )
    with Scratch(edges.sparkSession) as scratch:
        current_edges = scratch.store(canonical_edges.distinct())
        # Every lookup table below has at most one row per edge.
        can_broadcast = fits_broadcast(current_edges, LOOKUPS_PER_SEARCH)
        join = partial(lookup, small=True) if can_broadcast else shuffled_lookup
        while not _is_star_forest(current_edges):
            large_star_edges = _large_star(current_edges, join)
            # The next step reads these edges three times, so avoid recomputing a shuffle join.
            large_star_edges = (
                large_star_edges if can_broadcast else scratch.store(large_star_edges)
            )
            current_edges = scratch.store(
                _small_star(large_star_edges, join).distinct()
            )
        return materialize(current_edges.toDF("node", "component"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame, join: Callable[..., DataFrame]) -> DataFrame:
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = join(edges, min_neighbours, ["low"])
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame, join: Callable[..., DataFrame]) -> DataFrame:
    joined = join(edges, _min_neighbours(edges), ["high"], "inner")
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("lowest").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has exactly one edge."""
    endpoints_by_node = edges.unpivot([], ["high", "low"], "end", "node").groupBy(
        "node"
    )
    violates_star = bool_or(col("end") == "high") & (F.count("*") > 1)
    return (
        endpoints_by_node.agg(violates_star.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def shortest_path_lengths(
    seeds: DataFrame, edges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the minimum hop count, ``depth``, from a seed to each reachable ``node``.

    ``seeds`` must contain ``node`` and the ``keys`` columns. Each key group is searched
    independently, but all groups share the same breadth-first search iterations.
    """
    with Scratch(seeds.sparkSession) as scratch:
        distinct_edges = scratch.store(
            edges.select(col("source").alias("node"), "target").distinct()
        )
        can_broadcast = fits_broadcast(distinct_edges)
        visited = scratch.store(
            seeds.select(*keys, "node", lit(0).alias("depth")).distinct()
        )
        for depth in count():
            frontier = visited.filter(col("depth") == depth)
            if frontier.isEmpty():
                break
            neighbours = lookup(
                frontier, distinct_edges, ["node"], "inner", small=can_broadcast
            ).select(
                *keys, col("target").alias("node"), (col("depth") + 1).alias("depth")
            )
            merged = visited.unionByName(neighbours).groupBy(*keys, "node")
            visited = scratch.store(merged.agg(F.min("depth").alias("depth")))
        return materialize(visited)
