"""Near-duplicate embedding detection by exact cosine similarity search over cover trees.

Each label's vectors are sorted so that similar ones tend to be adjacent, then split into *blocks*
with one cover tree per block. The highest nodes whose radius is at most twice the distance
threshold become *clusters* (the ``bough`` column): balls with a measured covering radius and a
bounded number of vectors. Only their centres and radii are indexed in the second-level trees, which
are searched by dual-tree traversal. Cluster pairs that are too far apart are pruned. Pairs so close
that all their vectors match are *fully linked* and are counted without comparing vectors, which
handles large groups of near duplicates. The remaining pairs form a candidate table, and vectors are
shuffled for comparison only for these.

Sort order and size settings affect pruning but never the result. For uniformly distributed vectors,
every cluster is a single vector, no exact method prunes much, and the cost approaches a blockwise
all-pairs comparison within each label.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement, pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from controlscope.llm.batches import to_list_array, group_by_key, run_bounds
from controlscope.llm.components import find_component_roots, find_connected_components
from controlscope.llm.corpus import read_table
from controlscope.llm.cover_tree import (
    RESOLUTION,
    CoverTree,
    find_pairs_within_distance,
    cosine_to_distance,
)
from controlscope.llm.vectors import (
    ROUNDING_TOLERANCE,
    as_matrix,
    select_embeddings,
    is_valid_embedding,
    pair_cosines,
    normalise_rows,
)
from controlscope.operators.joins import lookup
from controlscope.sources.workspace import Scratch, materialize

# Each row is either a node's link count and local component root, or a (node, other) pair.
LINK_RESULT_SCHEMA = "node long, links long, root long, other long"
NUM_HYPERPLANES = 62
SEED = 5


@dataclass(frozen=True)
class SimilarityConfig:
    """Search settings. Vectors are linked when their cosine similarity is at least ``threshold``.

    Each tree holds at most ``block_rows`` points, and each task processes two buckets of about
    ``task_boughs`` clusters. These two sizes affect only performance.
    """

    threshold: float = 0.98
    block_rows: int = 1536
    task_boughs: int = 12_288

    @property
    def reach(self) -> float:
        """The maximum Euclidean distance between linked unit vectors."""
        return cosine_to_distance(self.threshold)


class Links(NamedTuple):
    """An edge list within one task, stored as the row indices of both endpoints."""

    first: np.ndarray
    second: np.ndarray


LinkAggregator = Callable[[pa.Table, Iterable[Links]], pa.Table]


def find_near_duplicate_vectors(
    embeddings: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each ``vec_id``.

    ``component_id`` is the smallest id in the connected component, and ``kept`` marks that row.

    Only vectors with the same length and the same non-null ``label`` are compared. A vector that is
    null, zero or has a null or non-finite element has no links. Exact duplicates are collapsed
    first and each task reduces its links to counts and a forest, so no group is ever expanded into
    all its pairs. Empty input returns no rows. Ids are deduplicated with ``deduplicate_by_key``;
    other columns are ignored.
    """
    with Scratch(embeddings.sparkSession) as scratch:
        members, distinct = collapse_exact_duplicates(embeddings, scratch)
        clustered = scratch.store(assign_clusters(distinct, config))
        cluster_pairs = scratch.store(
            find_candidate_cluster_pairs(clustered, config, count_whole=True)
        )
        compared = _compare_cluster_pairs(
            clustered, cluster_pairs, config, _summarize_links
        )
        link_stats = scratch.store(
            compared.drop("other").unionByName(
                _count_fully_linked_pairs(clustered, cluster_pairs)
            )
        )
        roots = find_connected_components(
            link_stats.select("node", "root").toDF("source", "target")
        )
        degrees = link_stats.groupBy("node").agg(F.sum("links").alias("links"))
        node_stats = (
            distinct.select("node", "copies")
            .join(degrees, "node", "left")
            .join(roots, "node", "left")
        )
        vector_stats = lookup(members, node_stats, ["node"], small=False).fillna(
            {"links": 0, "copies": 1}
        )
        component = coalesce("component", "node")
        return materialize(
            vector_stats.select(
                "vec_id",
                (col("links") + col("copies") - 1).alias("n_links"),
                component.alias("component_id"),
                (component == col("vec_id")).alias("kept"),
            )
        )


def find_similar_pairs(
    embeddings: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """List the pairs that ``find_near_duplicate_vectors`` links, with exact duplicates collapsed.

    Returns the pairs (``node`` < ``other``) and a mapping from each ``vec_id`` to its ``node``.
    """
    with Scratch(embeddings.sparkSession) as scratch:
        members, distinct = collapse_exact_duplicates(embeddings, scratch)
        clustered = scratch.store(assign_clusters(distinct, config))
        cluster_pairs = scratch.store(
            find_candidate_cluster_pairs(clustered, config, count_whole=False)
        )
        pairs = _compare_cluster_pairs(
            clustered, cluster_pairs, config, _links_to_pairs
        ).select("node", "other")
        return materialize(pairs), materialize(members)


def collapse_exact_duplicates(
    embeddings: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Collapse exact duplicates into one ``node``, identified by their smallest ``vec_id``.

    Returns the mapping from ``vec_id`` to ``node``, and the nodes that are valid for comparison.
    """
    rows = select_embeddings(embeddings, "label")
    blocking_key = to_json(struct("label", array_size("embedding").alias("length")))
    is_comparable = is_valid_embedding() & col("label").isNotNull()
    content = when(is_comparable, concat(blocking_key, to_json("embedding")))
    digest = unhex(sha2(coalesce(content, col("vec_id").cast("string")), 256))
    hashed = rows.select(
        "vec_id",
        "embedding",
        digest.alias("digest"),
        when(is_comparable, blocking_key).alias("space"),
    )
    distinct = scratch.store(
        hashed.groupBy("digest", "space", "embedding").agg(
            F.min("vec_id").alias("node"), count("*").alias("copies")
        )
    )
    canonical_ids = distinct.select("digest", "node")
    members = lookup(
        hashed.select("vec_id", "digest"), canonical_ids, ["digest"], small=False
    )
    return scratch.store(members.drop("digest")), distinct.drop("digest").dropna(
        subset="space"
    )


def assign_clusters(distinct: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Add each node's cluster id, ``bough``, which is the id of a representative node.

    The representative's row also holds the cluster's ``centre``, ``radius`` and ``all_copies``.
    """

    def cluster_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            boundaries = run_bounds(
                batch["space"].dictionary_encode().indices.to_numpy()
            )
            for start, end in pairwise(boundaries):
                for block in _split_into_blocks(
                    np.arange(start, end), config.block_rows
                ):
                    yield _cluster_block(batch.take(block), 2 * config.reach)

    sort_keys = ["space", "side", col("embedding")[0], "node"]
    cluster_schema = "bough long, centre array<float>, radius double, all_copies long"
    return (
        distinct.withColumn("side", _hyperplane_signature())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("side")
        .mapInArrow(
            cluster_batches, f"{distinct.schema.toNullable().toDDL()}, {cluster_schema}"
        )
    )


def find_candidate_cluster_pairs(
    clustered: DataFrame, config: SimilarityConfig, count_whole: bool
) -> DataFrame:
    """Return the cluster pairs (``node``, ``other``) whose vectors must be compared.

    With ``count_whole``, a fully linked pair instead adds each cluster's vector count to the
    other's ``links``. These summary rows have a ``root``: a cluster in the same component.
    """
    clusters = clustered.filter(col("node") == col("bough")).select(
        "space", "node", "centre", "radius", col("all_copies").alias("copies")
    )
    bucket_counts = clusters.groupBy("space").agg(
        ceil(count("*") / config.task_boughs).alias("lots")
    )
    replicated = lookup(clusters, bucket_counts, ["space"], "inner").select(
        *clusters.columns,
        (1 + pmod(xxhash64("node"), col("lots"))).alias("lot"),
        explode(sequence(lit(1), "lots")).alias("met"),
    )

    def traverse(rows: pa.Table) -> pa.Table:
        return _traverse_cluster_trees(rows, config, count_whole)

    bucket_pair = (
        least("lot", "met").alias("low"),
        greatest("lot", "met").alias("high"),
    )
    return replicated.groupBy("space", *bucket_pair).applyInArrow(
        traverse, LINK_RESULT_SCHEMA
    )


def run_embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each embedding's near-duplicate count and connected component."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def _hyperplane_signature() -> Column:
    """Return an LSH signature, one bit per fixed random hyperplane; close vectors share most bits."""

    @arrow_udf("long")
    def compute_signatures(vectors: pa.Array) -> pa.Array:
        signatures = np.zeros(len(vectors), np.int64)
        lengths = vectors.value_lengths().to_numpy()
        for length, indices in group_by_key(lengths, np.arange(len(vectors))).items():
            normals = np.random.default_rng(SEED).normal(size=(length, NUM_HYPERPLANES))
            signatures[indices] = (
                as_matrix(vectors.take(indices)) @ normals > 0
            ) @ 2 ** np.arange(NUM_HYPERPLANES)
        return pa.array(signatures)

    return compute_signatures("embedding")


def _split_into_blocks(indices: np.ndarray, max_size: int) -> list[np.ndarray]:
    return np.array_split(indices, -(-len(indices) // max_size)) if len(indices) else []


def _cluster_block(block: pa.RecordBatch, max_radius: float) -> pa.RecordBatch:
    """Cluster one block, centring each cluster on its mean vector to keep the radius small."""
    points = normalise_rows(as_matrix(block["embedding"]))
    assignments = CoverTree(points).heads(min(max_radius, 1))
    sums = np.zeros(points.shape)
    radii = np.zeros(len(points))
    np.add.at(sums, assignments, points)
    centres = sums.astype(np.float32)
    residuals = points - normalise_rows(centres[assignments].astype(float))
    np.maximum.at(radii, assignments, np.linalg.norm(residuals, axis=1))
    cluster_cols = {
        "bough": block["node"].take(assignments),
        "centre": to_list_array(centres).take(
            pa.array(assignments, mask=assignments != np.arange(len(assignments)))
        ),
        "radius": radii,
        "all_copies": np.bincount(
            assignments, block["copies"].to_numpy(), len(assignments)
        ).astype(np.int64),
    }
    return pa.record_batch(
        [*block.columns, *cluster_cols.values()], [*block.column_names, *cluster_cols]
    )


def _traverse_cluster_trees(
    clusters: pa.Table, config: SimilarityConfig, count_whole: bool
) -> pa.Table:
    """Run dual-tree traversal between two buckets of clusters, or within a single bucket."""
    centres = normalise_rows(as_matrix(clusters["centre"]))
    radii = clusters["radius"].to_numpy()
    side = pc.subtract(clusters["lot"], clusters["met"]).to_numpy()
    candidate_pairs = []

    def build_trees(mask: np.ndarray) -> list[tuple[np.ndarray, CoverTree]]:
        blocks = _split_into_blocks(np.flatnonzero(mask), config.block_rows)
        return [(block, CoverTree(centres[block], radii[block])) for block in blocks]

    def iter_fully_linked_pairs() -> Iterator[Links]:
        within_bucket = combinations_with_replacement(build_trees(side == 0), 2)
        for (a, left), (b, right) in [
            *within_bucket,
            *product(build_trees(side < 0), build_trees(side > 0)),
        ]:
            for src, dst, cosines in find_pairs_within_distance(
                left, right, config.reach
            ):
                src, dst = a[src], b[dst]
                is_canonical = (src <= dst) | (left is not right)
                upper_bound = (
                    cosine_to_distance(cosines) + radii[src] + radii[dst] + RESOLUTION
                )
                fully_linked = count_whole & (upper_bound < config.reach)
                candidate_pairs.append(
                    Links(
                        src[is_canonical & ~fully_linked],
                        dst[is_canonical & ~fully_linked],
                    )
                )
                yield Links(
                    src[is_canonical & fully_linked], dst[is_canonical & fully_linked]
                )

    link_stats = _summarize_links(clusters, iter_fully_linked_pairs())
    return pa.concat_tables([link_stats, _links_to_pairs(clusters, candidate_pairs)])


def _count_fully_linked_pairs(
    clustered: DataFrame, cluster_pairs: DataFrame
) -> DataFrame:
    """Derive each node's ``links`` count and ``root`` from the fully linked cluster pairs."""
    link_stats = cluster_pairs.dropna(subset="root").withColumnRenamed("node", "bough")
    totals = link_stats.groupBy("bough").agg(
        F.sum("links").alias("reached"),
        bool_or(col("other").isNotNull()).alias("closed"),
    )
    self_links = when(col("closed"), col("copies")).otherwise(0)
    node_links = (
        clustered.select("node", "bough", "copies")
        .join(totals, "bough")
        .select(
            "node",
            (col("reached") - self_links).alias("links"),
            col("bough").alias("root"),
        )
    )
    cluster_links = link_stats.filter(col("bough") != col("root")).select(
        "bough", lit(0), "root"
    )
    return node_links.filter(col("links") > 0).union(cluster_links)


def _compare_cluster_pairs(
    clustered: DataFrame,
    cluster_pairs: DataFrame,
    config: SimilarityConfig,
    aggregate: LinkAggregator,
) -> DataFrame:
    """Compare the vectors of each candidate cluster pair and apply ``aggregate`` to the links."""
    pairs = cluster_pairs.filter(col("root").isNull()).select(
        col("node").alias("one"), "other"
    )
    exploded_pairs = pairs.withColumn(
        "bough", explode(array_distinct(array("one", "other")))
    )
    vectors = clustered.select("bough", "node", "copies", "embedding")

    def compare(rows: pa.Table) -> pa.Table:
        return aggregate(rows, [_links(rows, config.threshold)])

    pair_vectors = lookup(exploded_pairs, vectors, ["bough"], "inner", small=False)
    return pair_vectors.groupBy("one", "other").applyInArrow(
        compare, LINK_RESULT_SCHEMA
    )


def _links(rows: pa.Table, threshold: float) -> Links:
    """Find vector pairs with cosine at least ``threshold``, between two clusters or within one."""
    vectors = as_matrix(rows["embedding"])
    cluster_ids = rows["bough"].to_numpy()
    a, b = (
        np.flatnonzero(cluster_ids == rows[side][0].as_py())
        for side in ("one", "other")
    )
    cosines = normalise_rows(vectors[a]) @ normalise_rows(vectors[b]).T
    i, j = np.nonzero(np.abs(cosines - threshold) < ROUNDING_TOLERANCE)
    cosines[i, j] = pair_cosines(vectors, vectors, a[i], b[j])
    is_linked = cosines >= threshold
    i, j = np.nonzero(np.triu(is_linked, 1) if a[0] == b[0] else is_linked)
    return Links(a[i], b[j])


def _links_to_pairs(rows: pa.Table, links: Iterable[Links]) -> pa.Table:
    min_ids, max_ids = np.sort(
        rows["node"].to_numpy()[np.hstack([np.empty((2, 0), int), *links])], axis=0
    )
    nulls = pa.nulls(len(min_ids), pa.int64())
    return pa.table({"node": min_ids, "links": nulls, "root": nulls, "other": max_ids})


def _summarize_links(rows: pa.Table, links: Iterable[Links]) -> pa.Table:
    """Return each linked node's degree, weighted by ``copies``, and its task-local component root.

    A node with a self-loop counts its own copies and is flagged by setting ``other`` to its own id.
    """
    nodes = rows["node"].to_numpy()
    copies = rows["copies"].to_numpy()
    counts = np.zeros(len(nodes))
    roots = np.arange(len(nodes))
    has_self_loop = np.zeros(len(nodes), bool)
    for src, dst in links:
        has_self_loop[src[src == dst]] = True
        counts += np.bincount(src, copies[dst], len(nodes))
        counts += np.bincount(dst, copies[src] * (src != dst), len(nodes))
        roots = find_component_roots(roots[src], roots[dst], len(nodes))[roots]
    columns = [
        nodes,
        counts.astype(np.int64),
        nodes[roots],
        pa.array(nodes, mask=~has_self_loop),
    ]
    return pa.table(columns, ["node", "links", "root", "other"]).filter(counts > 0)
