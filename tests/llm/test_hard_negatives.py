"""Tests for lookup-table scoring and hard negative mining against brute-force inner products."""

import math
from importlib.resources import files

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from controlscope.llm.bit_planes import (
    unpack_planes,
    inner_products,
    pack_planes,
    stack_planes,
)
from controlscope.llm.hard_negatives import (
    MiningConfig,
    TopKSearch,
    mine_hard_negatives,
    run_hard_negatives,
)
from tests.llm.support import UNUSABLE_VECTORS, embeddings
from tests.support import (
    assert_matches_sql,
    configured,
    collect_tuples,
    watched,
    without_broadcasts,
)


def reference_hard_negatives(vectors, labels, anchors):
    quantized = np.array(
        [[math.floor(256 * x) for x in vector] for vector in vectors], object
    )
    for anchor in anchors:
        ranked = sorted(
            (-score, i) for i, score in enumerate(quantized @ quantized[anchor])
        )
        positives = [
            (i, -s) for s, i in ranked if labels[i] == labels[anchor] and i != anchor
        ]
        negatives = [(i, -s) for s, i in ranked if labels[i] != labels[anchor]]
        for positive, pos_score in positives[:5]:
            hard_negatives = [
                (i, s)
                for i, s in negatives
                if 30 * pos_score <= 100 * s <= 90 * pos_score
            ]
            for rank, (negative, score) in enumerate(hard_negatives[:10], 1):
                yield anchor, positive, rank, negative, pos_score, score


@settings(deadline=None)
@given(dimensions=st.integers(1, 20), bits=st.integers(0, 29), seed=st.integers(0, 99))
def test_lookup_table_inner_products_are_exact(dimensions, bits, seed):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(-(2**bits), 2**bits, (600, dimensions), endpoint=True)
    matrix >>= rng.integers(0, 9, (600, 1))
    matrix[:4] = np.array([[-(2**bits)], [2**bits - 1], [0], [-1]])
    planes = stack_planes(pack_planes(matrix), dimensions)
    assert np.array_equal(unpack_planes(planes)[:, :dimensions], matrix)
    assert np.array_equal(
        inner_products(unpack_planes(planes[:9]), planes), matrix[:9] @ matrix.T
    )


@settings(deadline=None)
@given(
    scores=st.lists(st.integers(-5, 5), max_size=40),
    count=st.integers(0, 6),
    shards=st.integers(1, 9),
)
def test_top_k_search_merges_shards_and_breaks_ties_by_id(scores, count, shards):
    search = TopKSearch((), count, (-2, 3))
    score_array = np.array(scores, np.int32)
    for ids in np.array_split(np.arange(len(scores)), shards):
        search.offer(ids, score_array[ids], ids % 5 > 0)
    ranked = sorted(
        (-score, n) for n, score in enumerate(scores) if n % 5 and -2 <= score <= 3
    )
    assert list(zip(-search.scores, search.ids)) == ranked[:count]


def test_shuffle_does_not_grow_with_shard_count_across_batch_boundaries(spark):
    rng, shuffled_rows = np.random.default_rng(2), []
    vectors = rng.integers(-9, 10, (600, 9)) / 256
    labels = rng.integers(0, 3, 600).tolist()
    df = embeddings(spark, vectors, labels)
    for shard_rows in (40, 4):
        small_batches = configured(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 23}
        )
        with small_batches, watched(spark) as metrics:
            config = MiningConfig(shard_rows=shard_rows, lane_rows=100)
            actual = collect_tuples(
                mine_hard_negatives(df, df.filter("vec_id % 20 = 0"), config)
            )
        assert sorted(actual) == sorted(
            reference_hard_negatives(vectors, labels, range(0, 600, 20))
        )
        shuffled_rows.append(metrics["rows shuffled"])
    assert shuffled_rows[1] < 1.1 * shuffled_rows[0]


def test_empty_blocks_and_partitions_do_not_affect_results(spark):
    vectors = np.random.default_rng(3).integers(1, 9, (12, 3)) / 256
    labels = [0, 1] * 6
    df = embeddings(spark, vectors, labels)
    actual = collect_tuples(
        mine_hard_negatives(df, df, MiningConfig(block_anchors=1, lane_rows=1))
    )
    assert actual and sorted(actual) == sorted(
        reference_hard_negatives(vectors, labels, range(12))
    )


def test_sharded_mining_matches_reference_with_ties_duplicates_and_label_skew(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (450, 9)) / 256
    vectors[::3] = vectors[0]
    labels = rng.choice([0, 0, 0, 1, 2, 3], 450).tolist()
    labels[10], labels[20], labels[21] = 7, 8, 8
    df = embeddings(spark, vectors, labels)
    with without_broadcasts(spark):
        config = MiningConfig(block_anchors=16, shard_rows=60)
        actual = collect_tuples(
            mine_hard_negatives(df, df.filter("vec_id % 10 = 0"), config)
        )
    assert sorted(actual) == sorted(
        reference_hard_negatives(vectors, labels, range(0, 450, 10))
    )


def test_score_range_is_inclusive_and_invalid_rows_are_ignored(spark):
    def make_vectors(*scores):
        return [[score / 256, 0.0] for score in scores]

    positives = make_vectors(1, 100, 0, -50)
    negatives = make_vectors(91, 90, 30, 29, -30)
    edge_cases = [[0.2, 1e9], [0.2, 0.0, 0.0], *UNUSABLE_VECTORS, *make_vectors(50)]
    df = embeddings(
        spark, positives + negatives + edge_cases, [0] * 4 + [1] * 13 + [None]
    )
    colliding = {
        name: lit("own") for name in ("planes", "length", "rank", "shard", "positives")
    }
    df = df.union(df).withColumns(colliding)
    anchors = df.filter("vec_id = 0 OR vec_id > 8 AND vec_id <> 13")
    assert sorted(collect_tuples(mine_hard_negatives(df, anchors))) == [
        (0, 1, 1, 5, 100, 90),
        (0, 1, 2, 6, 100, 30),
        (0, 2, 1, 13, 0, 0),
    ]


@pytest.mark.parametrize("rows, anchors", [(0, 1), (1, 0)])
def test_empty_corpus_or_anchors_returns_no_rows(spark, rows, anchors):
    df = embeddings(spark, [[1.0]])
    result = mine_hard_negatives(df.limit(rows), df.limit(anchors))
    assert result.isEmpty() and dict(result.dtypes)["rank"] == "int"


def test_matches_reference_sql_on_sample_data(spark, data_root):
    sql = (
        files("controlscope.llm")
        .joinpath("hard_negatives.sql")
        .read_text(encoding="utf-8")
    )
    assert_matches_sql(
        run_hard_negatives(spark, f"{data_root}/sf0.1"), sql, data_root / "sf0.1"
    )
