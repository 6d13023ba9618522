"""Approximate nearest neighbour search by cosine similarity, using a k-means tree index.

The top-level tree (``crown``) is fitted on a bounded sample and assigns every vector to one of its
leaves, called *cells*. Neighbouring cells are packed into *shards* of roughly equal size, and an
oversized cell is split across several. Executors fit a subtree for each oversized cell within a
shard, so leaves stay small regardless of table size.

A query is routed once to each shard that holds cells it probes, and is compared only with the
vectors in the probed leaves. The probe count is calibrated: a sample of queries is answered by
brute force, and the count is increased until the search reaches the target recall on that sample.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from controlscope.llm.batches import group_by_key, lengths_to_offsets, concat_ranges
from controlscope.llm.corpus import lot, read_table
from controlscope.llm.kmeans_tree import KMeansTree
from controlscope.llm.vectors import (
    ROUNDING_TOLERANCE,
    as_matrix,
    select_embeddings,
    is_valid_embedding,
    pair_cosines,
    normalise_rows,
)
from controlscope.operators.joins import fits_broadcast, lookup
from controlscope.operators.ranking import top_n_per_group
from controlscope.sources.tables import create_local_df
from controlscope.sources.workspace import materialize

MATCHES_SCHEMA = (
    "vec_id long, shard long, cell int, leaf int, query_id long, score double"
)
# Number of cosine similarities held in memory at a time.
COSINE_BATCH_SIZE = 1 << 21
# Minimum number of sampled points needed for a useful centroid.
MIN_LEAF_POINTS = 8
# A cell gets a subtree when its row count exceeds this multiple of ``leaf_rows``.
SUBTREE_THRESHOLD_LEAVES = 4

log = logging.getLogger(__name__)

# Row indices of a group of queries and of the candidates they are all compared with.
ProbeGroup = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SearchConfig:
    """Settings for finding the ``count`` nearest neighbours at a target ``recall``.

    The top-level tree is fitted on at most ``sample_rows`` vectors, leaves hold about ``leaf_rows``,
    and probe counts are calibrated on at most ``calibration_queries`` queries. A task holds up to
    roughly ``shard_rows`` vectors and ``block_queries`` queries.
    """

    count: int = 5
    recall: float = 0.95
    branching: int = 32
    leaf_rows: int = 64
    sample_rows: int = 65_536
    calibration_queries: int = 256
    shard_rows: int = 4096
    block_queries: int = 8192


class Calibration(NamedTuple):
    """Number of cells and of leaves per subtree to probe, and the recall against brute force."""

    visits: int
    subtree_visits: int
    recall: float


@dataclass(frozen=True)
class TreeIndex:
    """Index over vectors of one dimension. ``rows`` includes their ``shard``, ``cell`` and ``leaf``.

    For an oversized cell, one row per shard also stores the serialized ``subtree``.
    """

    crown: KMeansTree
    rows: DataFrame
    cell_sizes: np.ndarray
    dimension: int


def nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the nearest ``vec_id`` values for each ``query_id``, with ``rank`` and cosine ``score``.

    Both inputs need ``vec_id`` and ``embedding``. A query is compared only with vectors of the same
    dimension and never matches its own id. Ties go to the smaller id, and all candidates are
    returned if there are too few. Vectors that are null, zero or have a null or non-finite component
    are skipped. If either input is empty, so is the result. Duplicate ids are resolved by
    ``deduplicate_by_key``; other columns are ignored.
    """
    queries = select_embeddings(queries)
    matches = create_local_df(embeddings.sparkSession, [], MATCHES_SCHEMA)
    for index in build_indexes(embeddings, config):
        index_queries = _filter_by_dimension(queries, index.dimension)
        calibration = calibrate(index, index_queries, config)
        log.info("%s of %s cells", calibration, index.crown.leaf_count)
        matches = matches.union(search_index(index, index_queries, calibration, config))
    return _top_k_matches(matches, config.count).select(
        "query_id", "rank", "vec_id", "score"
    )


def build_indexes(
    embeddings: DataFrame, config: SearchConfig = SearchConfig()
) -> list[TreeIndex]:
    """Build one index per embedding dimension, covering all valid vectors."""
    df = select_embeddings(embeddings)
    dimension_counts = (
        df.filter(is_valid_embedding())
        .groupBy(array_size("embedding"))
        .count()
        .collect()
    )
    return [
        _build_index(df, dimension, row_count, config)
        for dimension, row_count in sorted(dimension_counts)
    ]


def calibrate(
    index: TreeIndex, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> Calibration:
    """Increase probe counts until recall is two standard errors above the target, or reaches 1.

    Subtrees may account for half of the allowed misses, and the top-level tree for the rest.
    """
    query_sample = (
        queries.orderBy(lot("probe", "vec_id"))
        .limit(config.calibration_queries)
        .toArrow()
    )

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_pairs = (np.arange(len(query_sample)), np.arange(len(batch)))
            yield from _search_probe_groups(
                config.count, query_sample, pa.table(batch), [all_pairs]
            ).to_batches()

    ground_truth = _top_k_matches(
        index.rows.mapInArrow(brute_force_search, MATCHES_SCHEMA), config.count
    ).toArrow()
    if not len(ground_truth):
        return Calibration(index.crown.leaf_count, config.shard_rows, 1.0)
    query_vectors = dict(
        zip(
            query_sample["vec_id"].to_pylist(),
            normalise_rows(as_matrix(query_sample["embedding"])),
        )
    )
    cell_ranks = np.zeros(len(ground_truth), int)
    cells = ground_truth["cell"].to_numpy()
    for query_id, indices in group_by_key(
        ground_truth["query_id"].to_numpy(), np.arange(len(ground_truth))
    ).items():
        cell_ranks[indices] = _leaf_probe_ranks(index.crown, query_vectors[query_id])[
            cells[indices]
        ]
    subtree_ranks = np.ones(len(ground_truth), int)
    if index.cell_sizes.max() > SUBTREE_THRESHOLD_LEAVES * config.leaf_rows:
        for match_idx, rank in _subtree_probe_ranks(
            index, query_vectors, ground_truth
        ).collect():
            subtree_ranks[match_idx] = rank

    target_recall = min(
        1,
        config.recall
        + 2 * math.sqrt(config.recall * (1 - config.recall) / len(ground_truth)),
    )
    cell_probes = 1
    subtree_probes = int(
        np.quantile(subtree_ranks, (1 + target_recall) / 2, method="higher")
    )
    while (
        recall := np.mean(
            (cell_ranks <= cell_probes) & (subtree_ranks <= subtree_probes)
        )
    ) < target_recall:
        cell_probes = math.ceil(cell_probes * 1.1)
    return Calibration(
        min(cell_probes, index.crown.leaf_count), subtree_probes, float(recall)
    )


def search_index(
    index: TreeIndex,
    queries: DataFrame,
    calibration: Calibration,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each query's top matches from every shard it probes."""
    top_tree = index.crown
    cell_sizes = index.cell_sizes
    first_shards, shard_counts = _layout(cell_sizes, config)

    def route_query(query_vector: np.ndarray) -> list[tuple[int, np.ndarray]]:
        cells = _select_leaves_to_probe(
            top_tree, query_vector, cell_sizes, calibration.visits, config.count + 1
        )
        shards = concat_ranges(first_shards[cells], shard_counts[cells])
        return list(group_by_key(shards, np.repeat(cells, shard_counts[cells])).items())

    @arrow_udf("array<struct<shard: long, cells: array<int>>>")
    def route_queries(vectors: pa.Array) -> pa.Array:
        route_type = pa.struct([("shard", pa.int64()), ("cells", pa.list_(pa.int32()))])
        return pa.array(
            map(route_query, normalise_rows(as_matrix(vectors))), pa.list_(route_type)
        )

    routed = materialize(
        queries.select("vec_id", "embedding", inline(route_queries("embedding")))
    )
    # Replicate each shard once per block of queries routed to it; skip shards with no queries.
    num_blocks = ceil(F.count("*") / config.block_queries).alias("blocks")
    block_counts = routed.groupBy("shard").agg(num_blocks)
    can_broadcast = fits_broadcast(block_counts)
    candidates = lookup(
        index.rows, block_counts, ["shard"], "inner", small=can_broadcast
    ).select(*index.rows.columns, explode(sequence(lit(1), "blocks")).alias("block"))
    salted_queries = lookup(
        routed, block_counts, ["shard"], "inner", small=can_broadcast
    ).select(
        *routed.columns, (1 + pmod(xxhash64("vec_id"), col("blocks"))).alias("block")
    )

    def search_block(block_queries: pa.Table, block_candidates: pa.Table) -> pa.Table:
        probe_groups = _iter_probe_groups(
            block_queries, block_candidates, calibration.subtree_visits, config.count
        )
        return _search_probe_groups(
            config.count, block_queries, block_candidates, probe_groups
        )

    keys = ["shard", "block"]
    return (
        salted_queries.groupBy(keys)
        .cogroup(candidates.groupBy(keys))
        .applyInArrow(search_block, MATCHES_SCHEMA)
    )


def run_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter(col("vec_id") % 50 == 0))


def _filter_by_dimension(df: DataFrame, dimension: int) -> DataFrame:
    return df.filter(is_valid_embedding() & (array_size("embedding") == dimension))


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(matches, ["query_id"], [desc("score"), "vec_id"], k, "rank")


def _layout(
    cell_sizes: np.ndarray, config: SearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's first shard and the number of shards it spans."""
    return lengths_to_offsets(cell_sizes)[:-1] // config.shard_rows, -(
        -cell_sizes // config.shard_rows
    )


def _build_index(
    df: DataFrame, dimension: int, row_count: int, config: SearchConfig
) -> TreeIndex:
    df = _filter_by_dimension(df, dimension)
    sample_key = lot("tree", "vec_id")
    sample_df = (
        df.filter(sample_key < 2 * config.sample_rows / row_count)
        .orderBy(sample_key)
        .limit(config.sample_rows)
    )
    sample = normalise_rows(as_matrix(sample_df.toArrow()["embedding"]))
    leaf_points = max(MIN_LEAF_POINTS, config.leaf_rows * len(sample) // row_count)
    top_tree = KMeansTree.fit(sample, config.branching, leaf_points)

    @arrow_udf("int")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        return pa.array(top_tree.leaves_of(normalise_rows(as_matrix(vectors))))

    def fit_subtree(group: pa.Table) -> pa.Table:
        group = group.sort_by("vec_id")
        points = normalise_rows(as_matrix(group["embedding"]))
        subtree = KMeansTree.fit(points, config.branching, config.leaf_rows)
        group = group.append_column("leaf", pa.array(subtree.leaves_of(points)))
        subtree_column = pa.array([subtree.to_bytes(), *[None] * (len(group) - 1)])
        return group.append_column("subtree", subtree_column)

    assigned = materialize(df.withColumn("cell", assign_cells("embedding")))
    cell_sizes = np.zeros(top_tree.leaf_count, np.int64)
    for cell, count in assigned.groupBy("cell").count().collect():
        cell_sizes[cell] = count
    is_oversized = cell_sizes > SUBTREE_THRESHOLD_LEAVES * config.leaf_rows
    # Small enough to broadcast: one row per cell, and there are fewer cells than sampled rows.
    layout_columns = (
        column.tolist() for column in (*_layout(cell_sizes, config), is_oversized)
    )
    schema = "cell int, first long, shards long, crowded boolean"
    layout = create_local_df(
        df.sparkSession, zip(range(len(cell_sizes)), *layout_columns), schema
    )
    shard = (col("first") + pmod(xxhash64("vec_id"), col("shards"))).alias("shard")
    regular_df, oversized_df = (
        assigned.join(broadcast(layout.filter(condition)), "cell").select(
            *assigned.columns, shard
        )
        for condition in ("NOT crowded", "crowded")
    )
    indexed = regular_df.withColumns(
        {"leaf": lit(0), "subtree": lit(None).cast("binary")}
    )
    if is_oversized.any():
        with_subtrees = oversized_df.groupBy("shard", "cell").applyInArrow(
            fit_subtree, indexed.schema
        )
        indexed = indexed.union(materialize(with_subtrees))
    return TreeIndex(top_tree, indexed, cell_sizes, dimension)


def _leaf_probe_ranks(tree: KMeansTree, query_vector: np.ndarray) -> np.ndarray:
    """Return each leaf's 1-based rank in the query's probe order."""
    return np.argsort(list(tree.best_bins(query_vector))) + 1


def _subtree_probe_ranks(
    index: TreeIndex, query_vectors: dict[int, np.ndarray], ground_truth: pa.Table
) -> DataFrame:
    """Return the row index and leaf probe rank of each ground-truth match that is in a subtree."""

    def get_probe_rank(subtree: bytes, query_id: int, leaf: int) -> int:
        query_vector = query_vectors[query_id]
        return _leaf_probe_ranks(
            KMeansTree.from_bytes(subtree, len(query_vector)), query_vector
        )[leaf]

    @arrow_udf("long")
    def get_probe_ranks(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(get_probe_rank, *(column.to_pylist() for column in columns)), pa.int64()
        )

    numbered = ground_truth.append_column("place", pa.array(range(len(ground_truth))))
    matches = broadcast(index.rows.sparkSession.createDataFrame(numbered))
    subtrees = index.rows.select("shard", "cell", "subtree").dropna()
    subtree_matches = subtrees.join(matches, ["shard", "cell"])
    return subtree_matches.select(
        "place", get_probe_ranks("subtree", "query_id", "leaf")
    )


def _select_leaves_to_probe(
    tree: KMeansTree,
    query_vector: np.ndarray,
    leaf_sizes: np.ndarray,
    num_probes: int,
    rows_needed: int,
) -> np.ndarray:
    """Select the first ``num_probes`` leaves, adding more until they hold ``rows_needed`` vectors."""
    leaves = []
    for leaf in tree.best_bins(query_vector):
        leaves.append(leaf)
        rows_needed -= leaf_sizes[leaf]
        if len(leaves) >= num_probes and rows_needed <= 0:
            break
    return np.array(leaves, np.int32)


def _iter_probe_groups(
    queries: pa.Table, candidates: pa.Table, num_probes: int, k: int
) -> Iterator[ProbeGroup]:
    """Yield the query and candidate row indices for each probed leaf in a shard."""
    probed_cells = queries["cells"].combine_chunks()
    leaves = candidates["leaf"].to_numpy()
    queries_by_cell = group_by_key(
        probed_cells.flatten().to_numpy(),
        pc.list_parent_indices(probed_cells).to_numpy(),
    )
    candidates_by_cell = group_by_key(
        candidates["cell"].to_numpy(), np.arange(len(candidates))
    )
    subtree_rows = candidates.filter(candidates["subtree"].is_valid())
    subtrees = dict(
        zip(subtree_rows["cell"].to_pylist(), subtree_rows["subtree"].to_pylist())
    )
    query_vectors = normalise_rows(as_matrix(queries["embedding"]))
    for cell in queries_by_cell.keys() & candidates_by_cell.keys():
        query_idx, candidate_idx = queries_by_cell[cell], candidates_by_cell[cell]
        if cell not in subtrees:
            yield query_idx, candidate_idx
            continue
        tree = KMeansTree.from_bytes(subtrees[cell], query_vectors.shape[1])
        leaf_sizes = np.bincount(leaves[candidate_idx], minlength=tree.leaf_count)
        probes = [
            _select_leaves_to_probe(tree, v, leaf_sizes, num_probes, k + 1)
            for v in query_vectors[query_idx]
        ]
        leaf_queries = group_by_key(
            np.concatenate(probes), np.repeat(query_idx, list(map(len, probes)))
        )
        leaf_candidates = group_by_key(leaves[candidate_idx], candidate_idx)
        yield from (
            (leaf_queries[leaf], leaf_candidates[leaf])
            for leaf in leaf_queries.keys() & leaf_candidates.keys()
        )


def _search_probe_groups(
    k: int, queries: pa.Table, candidates: pa.Table, probe_groups: Iterable[ProbeGroup]
) -> pa.Table:
    """Return each query's top ``k`` candidates across its probe groups.

    A matrix product per group gives a shortlist, which is reranked by exact cosine similarity so
    that rounding errors do not affect ties.
    """
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()

    def select_top_k(
        i: np.ndarray, j: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        order = np.lexsort((candidate_ids[j], -scores, i))
        top_idx = order[np.arange(len(i)) - np.searchsorted(i[order], i[order]) < k]
        return i[top_idx], j[top_idx], scores[top_idx]

    partial_results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    if len(queries) and len(candidates):
        query_vectors = as_matrix(queries["embedding"])
        candidate_vectors = as_matrix(candidates["embedding"])
        unit_queries = normalise_rows(query_vectors)
        unit_candidates = normalise_rows(candidate_vectors)
        top_scores = np.full((len(queries), k), -2.0)
        for query_idx, candidate_idx in probe_groups:
            for batch_idx in np.array_split(
                query_idx, 1 + len(query_idx) * len(candidate_idx) // COSINE_BATCH_SIZE
            ):
                approx_scores = _approx_cosines(
                    unit_queries[batch_idx], unit_candidates[candidate_idx]
                )
                approx_scores[
                    query_ids[batch_idx, None] == candidate_ids[candidate_idx]
                ] = -np.inf
                top_scores[batch_idx] = np.partition(
                    np.hstack([top_scores[batch_idx], approx_scores]), -k
                )[:, -k:]
                i, j = np.nonzero(
                    approx_scores >= top_scores[batch_idx, :1] - ROUNDING_TOLERANCE
                )
                i, j = batch_idx[i], candidate_idx[j]
                partial_results.append(
                    select_top_k(
                        i, j, pair_cosines(query_vectors, candidate_vectors, i, j)
                    )
                )
    i, j, scores = select_top_k(*map(np.concatenate, zip(*partial_results)))
    matched = candidates.select(["vec_id", "shard", "cell", "leaf"]).take(j)
    return matched.append_column("query_id", [query_ids[i]]).append_column(
        "score", [scores]
    )


def _approx_cosines(
    unit_queries: np.ndarray, unit_candidates: np.ndarray
) -> np.ndarray:
    return unit_queries @ unit_candidates.T
