"""Tests for cover trees and embedding deduplication against brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from controlscope.llm.cover_tree import (
    CoverTree,
    find_pairs_within_distance,
    cosine_to_distance,
)
from controlscope.llm.embedding_dedup import (
    SimilarityConfig,
    assign_clusters,
    collapse_exact_duplicates,
    find_near_duplicate_vectors,
    find_similar_pairs,
)
from controlscope.llm.vectors import normalise_rows
from controlscope.sources.workspace import Scratch
from tests.llm.support import (
    UNUSABLE_VECTORS,
    cosine_matrix,
    embeddings,
    reference_components,
)
from tests.support import collect_multiset, collect_tuples, watched

make_clustered_vectors = SimilarityConfig(block_rows=40, task_boughs=24)


def clustered(seed, count=600, dimension=6):
    """Generate vectors with one dominant cluster, loose clusters, and exact and scaled copies."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(30, dimension))[rng.integers(-15, 30, count).clip(0)]
    vectors = centres + rng.normal(size=centres.shape) * rng.choice(
        [0.02, 0.3], (count, 1)
    )
    return np.vstack([vectors, vectors[:20], vectors[10:30] * 3])


@pytest.mark.parametrize("dimension", [2, 6, 64])
def test_cover_tree_satisfies_nesting_separation_and_covering(dimension):
    tree = CoverTree(normalise_rows(clustered(0, 300, dimension)))
    assert sorted(tree.centre[tree.is_leaf]) == list(range(340))
    assert (
        np.linalg.norm(tree.points - tree.points[tree.heads(0.3)], axis=1).max() <= 0.3
    )
    for node in np.flatnonzero(tree.radius > 1e-5):
        children = tree.children(np.array([node]))
        level_radius = 2 ** np.floor(np.log2(tree.radius[node] - 1e-6 / 4))
        distances = cosine_to_distance(
            cosine_matrix(tree.points[tree.centre[children]])
        )
        assert tree.centre[children[0]] == tree.centre[node]
        assert tree.radius[children].max() <= level_radius + 1e-6
        assert distances[np.triu_indices(len(children), 1)].min() > level_radius - 1e-6


@pytest.mark.parametrize("dimension, reach", [(2, 0.01), (6, 0.2), (64, 0.4), (6, 1.9)])
def test_traversal_finds_each_pair_within_distance_once(dimension, reach):
    points = normalise_rows(clustered(1, 300, dimension))
    batches = find_pairs_within_distance(
        CoverTree(points[:200]), CoverTree(points[200:]), reach
    )
    pairs = [pair for left, right, _ in batches for pair in zip(left, right)]
    assert sorted(pairs) == list(
        zip(*np.nonzero(cosine_to_distance(points[:200] @ points[200:].T) <= reach))
    )


def test_edges_and_components_match_brute_force(spark):
    vectors = clustered(2)
    labels = [(0, 0, 0, 1, None)[n % 5] for n in range(len(vectors))]
    cosines = cosine_matrix(vectors)
    ids = range(len(vectors))
    candidates = (
        (a, b) for a, b in combinations(ids, 2) if labels[a] == labels[b] is not None
    )
    edges = [pair for pair in candidates if cosines[pair] >= 0.98]
    degrees = Counter(v for edge in edges for v in edge)
    roots = reference_components(ids, edges)
    df = embeddings(spark, vectors, labels)
    result = find_near_duplicate_vectors(df, make_clustered_vectors)
    assert sorted(collect_tuples(result)) == [
        (n, degrees[n], roots[n], roots[n] == n) for n in ids
    ]

    pairs, members = find_similar_pairs(df, make_clustered_vectors)
    node_ids = dict(collect_tuples(members.select("vec_id", "node")))
    expected = {
        tuple(sorted((node_ids[a], node_ids[b])))
        for a, b in edges
        if node_ids[a] != node_ids[b]
    }
    assert collect_multiset(pairs) == Counter(expected)


def test_empty_blocks_add_no_edges(spark):
    df = embeddings(spark, [[1.0, n / 1000] for n in range(30)])
    config = SimilarityConfig(block_rows=1, task_boughs=2)
    assert collect_multiset(
        find_near_duplicate_vectors(df, config), "n_links", "component_id"
    ) == {(29, 0): 30}
    assert collect_multiset(find_similar_pairs(df, config)[0]) == Counter(
        combinations(range(30), 2)
    )


def test_dense_near_duplicate_cluster_is_counted_without_block_comparisons(
    spark, monkeypatch
):
    def fail_if_called(*_):
        raise AssertionError("two blocks were compared")

    monkeypatch.setattr("controlscope.llm.embedding_dedup._links", fail_if_called)
    vectors = 1 + np.random.default_rng(3).normal(scale=0.02, size=(2000, 16))
    df = embeddings(spark, [*vectors, *vectors[:500]])
    result = find_near_duplicate_vectors(df, SimilarityConfig(block_rows=40))
    assert collect_multiset(result, "n_links", "component_id") == {(2499, 0): 2500}


def test_tight_clusters_need_few_comparisons_and_shuffle_scales_linearly(
    spark, tmp_path
):
    rng, shuffled_rows = np.random.default_rng(4), []
    for num_clusters in (500, 2000):
        vectors = np.tile(rng.normal(size=(num_clusters, 64)), (16, 1))
        vectors += rng.normal(scale=0.05, size=vectors.shape)
        columns = {
            "vec_id": range(len(vectors)),
            "embedding": list(vectors.astype("f4")),
        }
        pq.write_table(pa.table(columns), tmp_path / f"{num_clusters}.parquet")
        df = spark.read.parquet(f"{tmp_path}/{num_clusters}.parquet").withColumn(
            "label", lit(0)
        )
        with watched(spark) as metrics:
            actual = collect_multiset(
                find_near_duplicate_vectors(df), "n_links", "component_id"
            )
        assert actual == {(15, root): 16 for root in range(num_clusters)}
        shuffled_rows.append(metrics["rows shuffled"])
    with Scratch(spark) as scratch:
        _, distinct = collapse_exact_duplicates(df, scratch)
        num_centres = (
            assign_clusters(distinct, SimilarityConfig()).filter("node = bough").count()
        )
    assert (num_centres / len(vectors)) ** 2 < 0.1 and shuffled_rows[
        1
    ] < 5 * shuffled_rows[0]


def test_invalid_vectors_have_no_edges_and_threshold_is_inclusive(spark):
    valid_vectors = [
        [1.0, 0.0],
        [3e200, 4e200],
        [3e-200, -4.000001e-200],
        [1.0] * 3,
        [2.0] * 3,
    ]
    df = embeddings(spark, [*valid_vectors, *UNUSABLE_VECTORS * 2])
    df = df.union(df).withColumns({name: lit(1) for name in ("node", "space", "kept")})
    assert sorted(
        collect_tuples(find_near_duplicate_vectors(df, SimilarityConfig(0.6)))
    ) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 0, 2, True),
        (3, 1, 3, True),
        (4, 1, 3, False),
        *((n, 0, n, True) for n in range(5, 17)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(embeddings(spark, [])).isEmpty()
