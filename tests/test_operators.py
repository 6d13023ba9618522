"""Tests that the generic operators match brute-force results and handle data skew."""

import random
import re
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    isnull,
    least,
    lit,
    raise_error,
    repeat,
    spark_partition_id,
    when,
)

from controlscope.operators.cooccurrence import link_by_two_shared_groups
from controlscope.operators.graphs import connected_components, shortest_path_lengths
from controlscope.operators.joins import (
    BROADCAST_SETTING,
    fits_broadcast,
    find_hot_keys,
    lookup,
)
from controlscope.operators.page_rank import page_rank
from controlscope.operators.quantiles import exact_quantiles
from controlscope.operators.ranking import get_latest_rows
from controlscope.operators.responses import first_responses
from controlscope.operators.sequences import Sequences
from controlscope.operators.skew import (
    COUNTERS_PER_SLICE,
    TASK_ROWS_SETTING,
    Tally,
    slice_count,
)
from controlscope.operators.tasks import try_run_all
from controlscope.sources.tables import create_local_df
from controlscope.sources.workspace import Scratch
from tests import brute_force
from tests.support import (
    collect_multiset,
    configured,
    get_executed_plan,
    planned,
    collect_tuples,
    without_broadcasts,
)

EDGE_SCHEMA = "source int, target int"


@pytest.fixture
def many_tasks(spark):
    settings = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with configured(spark, settings):
        yield


def make_skewed_df(spark, num_rows=60_000):
    """Build a DataFrame where key 0 has half of the rows and other keys have three rows each."""
    key = when(col("id") % 2 == 0, 0).otherwise(floor(col("id") / 6) + 1)
    return spark.range(0, num_rows, 1, 16).withColumn("key", key)


def largest_task_share(df):
    arrow_table = df.withColumn("task", spark_partition_id()).toArrow()
    return max(Counter(arrow_table["task"].to_pylist()).values()) / arrow_table.num_rows


def test_broadcast_threshold_counts_string_bytes(spark):
    df = spark.range(10).withColumn("text", repeat(lit("é"), 500))
    with configured(spark, {BROADCAST_SETTING: 9_000}):
        assert fits_broadcast(df.select("id"))
        assert not fits_broadcast(df)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_lookup_matches_plain_join(spark, how, nulls_match):
    df = make_skewed_df(spark).withColumn("key", when(col("id") % 5 > 0, col("key")))
    lookup_df = create_local_df(
        spark, [(0, "a"), (0, "b"), (7, "c"), (None, "d")], "key long, tag string"
    )
    join_condition = (
        df.key.eqNullSafe(lookup_df.key) if nulls_match else df.key == lookup_df.key
    )
    expected_df = df.join(lookup_df, join_condition, how).drop(lookup_df.key)
    with without_broadcasts(spark):
        joined_df = lookup(df, lookup_df, ["key"], how, nulls_match=nulls_match)
        assert "_salt" in get_executed_plan(joined_df)
        assert collect_multiset(joined_df, *expected_df.columns) == collect_multiset(
            expected_df
        )


def test_salted_lookup_spreads_hot_key_across_partitions(spark, many_tasks):
    df = make_skewed_df(spark)
    lookup_df = spark.range(20_000).select(col("id").alias("key"), F.hex("id"))
    assert len(find_hot_keys(df, ["key"])) == 1
    with without_broadcasts(spark):
        assert largest_task_share(df.join(lookup_df, "key", "left")) > 0.5
        assert largest_task_share(lookup(df, lookup_df, ["key"])) < 0.15


def test_lookup_detects_hot_keys_without_evaluating_input(spark):
    df = make_skewed_df(spark)
    failing_df = df.filter(raise_error("computed too early").isNull())
    with without_broadcasts(spark):
        joined_df = lookup(
            failing_df, df.select("key").distinct(), ["key"], skewed_like=df
        )
        assert "_salt" in get_executed_plan(joined_df)


def test_salted_lookup_rejects_mismatched_join_key_types(spark):
    with without_broadcasts(spark), pytest.raises(TypeError):
        lookup(
            make_skewed_df(spark), create_local_df(spark, [(0,)], "key int"), ["key"]
        )


def test_latest_rows_applies_partial_group_limit_before_single_shuffle(spark):
    plan = get_executed_plan(get_latest_rows(make_skewed_df(spark), ["key"], "id"))
    assert plan.count("Exchange") == 1
    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize("instant", [None, 5])
def test_latest_rows_keeps_ties_without_partition_skew(spark, many_tasks, instant):
    time_col = when(col("key") == 0, lit(instant)).otherwise(col("id"))
    latest_df = get_latest_rows(
        make_skewed_df(spark).withColumn("time", time_col), ["key"], "time"
    )
    assert latest_df.count() == 30_000 + 10_000
    assert largest_task_share(latest_df) < 0.15


def test_latest_rows_selects_newer_row_over_many_ties(spark):
    df = make_skewed_df(spark).withColumn("time", (col("id") == 500).cast("int"))
    assert collect_tuples(get_latest_rows(df, ["key"], "time").filter("key = 0")) == [
        (500, 0, 1)
    ]


@pytest.mark.parametrize("mass_copies", [0, 3000])
def test_sequences_match_per_group_sort(spark, mass_copies):
    rng = random.Random(1)
    groups = [("a", None)] * 6 + [(None, "a")] * 3 + [(None, None), ("b", "c")]
    rows = [
        (*rng.choice(groups), rng.choice([None, *range(300)]), rng.choice([None, 1, 2]))
        for _ in range(3000)
    ] + [("a", None, 150, None)] * mass_copies
    counts_by_group = defaultdict(Counter)
    for row in rows:
        counts_by_group[row[:2]][row[2:]] += 1
    expected = []
    for group, step_counts in counts_by_group.items():
        steps = sorted(
            step_counts, key=lambda step: [(value is not None, value) for value in step]
        )
        totals = accumulate(step_counts[step] for step in steps)
        for step, next_step, total in zip(steps, [*steps[1:], None], totals):
            expected.append(
                (*group, *step, next_step is None, *(next_step or (None, None)), total)
            )

    df = create_local_df(spark, rows, "g string, h string, x int, y int")
    result_df = Sequences(df, ["g", "h"], ["x", "y"]).running_totals(
        total=col("copies")
    )
    actual = collect_multiset(
        result_df, "g", "h", "x", "y", isnull("next"), "next.x", "next.y", "total"
    )
    assert "_carried" in get_executed_plan(result_df)
    assert actual == Counter(expected)


def test_sequences_split_skewed_group_with_single_shuffle(spark, many_tasks):
    steps_df = Sequences(make_skewed_df(spark), ["key"], ["id"]).steps()
    assert get_executed_plan(steps_df).count("Exchange hashpartitioning") == 1
    assert largest_task_share(steps_df.select("next.id")) < 0.15


@pytest.mark.parametrize("distinct", [20_000, 10_000])
def test_sequences_scale_partitions_with_row_count(spark, distinct):
    capped_id = least("id", lit(distinct - 1))
    df = spark.range(20_000).select(
        (capped_id % 2 * capped_id).alias("key"), capped_id.alias("id")
    )
    with configured(spark, {TASK_ROWS_SETTING: 1000}):
        totals_df = Sequences(df, ["key"], ["id"]).running_totals(place=col("copies"))
    rows = collect_tuples(totals_df.select(spark_partition_id(), "key", "id", "place"))
    assert (
        len(rows) == distinct and max(Counter(row[0] for row in rows).values()) < 2500
    )
    assert all(
        position == row_id // 2 + 1 for _, key, row_id, position in rows if key == 0
    )


def test_sequences_plan_stays_small_with_thousands_of_range_boundaries(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": 4000}):
        sequences = Sequences(make_skewed_df(spark, 200_000), ["key"], ["id"])
    numbered_df = sequences.running_totals(place=col("copies")).filter("key = 0")
    assert len(get_executed_plan(numbered_df)) < 40_000
    assert numbered_df.filter("place = id / 2 + 1").count() == 100_000


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(2)
    groups = {
        "one": [3.0],
        "two": [1.0, 2.0],
        None: [float(rng.randrange(4)) for _ in range(501)],
        "hot": [rng.random() for _ in range(4000)],
    }
    rows = [
        (group, value)
        for group, samples in groups.items()
        for value in [*samples, None]
    ]
    df = create_local_df(spark, [*rows, ("no values", None)], "g string, v double")
    result_df = exact_quantiles(df, ["g"], "v", low=0.0, mid=0.5, high=0.9, top=1.0)
    assert {row[0]: list(row[1:]) for row in collect_tuples(result_df)} == {
        group: pytest.approx(np.quantile(samples, [0, 0.5, 0.9, 1]), rel=1e-12)
        for group, samples in groups.items()
    }


def test_first_response_is_at_or_after_first_trigger(spark):
    timelines = {
        "after": ([5, 8], [7, 9]),
        "before": ([5], [1]),
        None: ([5], [1, 6, 9]),
        "same instant": ([5], [1, 5]),
        "unanswered": ([5], []),
        "untriggered": ([], [1]),
    }
    rows = [
        (group, time, is_trigger)
        for group, timeline in timelines.items()
        for times, is_trigger in zip(timeline, (True, False))
        for time in times
    ]
    events_df = create_local_df(spark, rows, "g string, time int, flag boolean")
    assert collect_multiset(
        first_responses(events_df, ["g"], "time", "flag")
    ) == Counter(
        [
            ("after", 5, 7),
            ("before", 5, None),
            (None, 5, 6),
            ("same instant", 5, 5),
            ("unanswered", 5, None),
        ]
    )


def test_connected_components_on_long_chain_hub_and_random_graph(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (7777, 7777),
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(170)
    ]
    labels = brute_force.components({node for edge in edges for node in edge}, edges)
    result_df = connected_components(create_local_df(spark, edges, EDGE_SCHEMA))
    assert collect_multiset(result_df) == Counter(
        item for item in labels.items() if item[0] != item[1]
    )


def test_shortest_path_lengths_on_cyclic_graph(spark):
    edges_df = create_local_df(
        spark, [(1, 2), (2, 3), (3, 4), (1, 3), (4, 1), (8, 9), (9, 8)], EDGE_SCHEMA
    )
    seeds_df = create_local_df(
        spark, [("a", 1), ("b", 4), ("b", 4)], "g string, node int"
    )
    assert sorted(collect_tuples(shortest_path_lengths(seeds_df, edges_df, ["g"]))) == [
        *[("a", 1, 0), ("a", 2, 1), ("a", 3, 1), ("a", 4, 2)],
        *[("b", 1, 1), ("b", 2, 2), ("b", 3, 2), ("b", 4, 0)],
    ]


@pytest.mark.parametrize(
    "members, groups, count", [(60, 200, 330), (400, 40, 330), (90, 90, 260)]
)
def test_links_yield_same_components_as_all_pairs(spark, members, groups, count):
    rng = random.Random(members)
    memberships = [
        (rng.randrange(members), rng.randrange(groups)) for _ in range(count)
    ]
    pairs = brute_force.pairs_sharing_two_groups(memberships)
    with Scratch(spark) as scratch:
        memberships_df = create_local_df(
            spark, memberships * 2, "member int, group int"
        )
        links = collect_tuples(link_by_two_shared_groups(memberships_df, scratch))
    assert links and {
        (min(link), max(link)) for link in links if len(set(link)) > 1
    } <= set(pairs)
    nodes = range(members)
    assert brute_force.components(nodes, links) == brute_force.components(nodes, pairs)


def test_two_large_groups_yield_star_graph_instead_of_all_pairs(spark):
    memberships_df = spark.range(100_000).selectExpr(
        "id div 2 AS member", "id % 2 AS group"
    )
    with Scratch(spark) as scratch:
        assert link_by_two_shared_groups(memberships_df, scratch).count() == 50_000


def test_page_rank_with_hub_chain_cycle_and_dangling_nodes(spark):
    weights = {(n, n + 1): 1 for n in range(60)}
    weights |= {(100 + n, 100 + (n + 1) % 7): 2 for n in range(7)} | {(30, 100): 5}
    weights |= {(200, leaf): leaf % 3 + 1 for leaf in range(1000, 4000)}
    weights |= {(leaf, 200): 1 for leaf in range(1000, 1500)} | {
        (200, 0): 900,
        (0, 0): 1,
    }
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = create_local_df(spark, rows, f"{EDGE_SCHEMA}, weight int")
    assert find_hot_keys(edges_df, ["source"])
    scores = dict(collect_tuples(page_rank(edges_df)))
    assert scores == pytest.approx(brute_force.page_rank(weights), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1, abs=1e-9)


def test_failed_step_does_not_abort_other_steps(spark):
    outcomes = try_run_all(spark, {"bad": lambda: 1 / 0, "good": spark.range(3).count})
    assert [(outcome.status, outcome.value) for outcome in outcomes.values()] == [
        ("failed", None),
        ("ok", 3),
    ]
    assert "ZeroDivisionError" in outcomes["bad"].error


def test_tally_stays_bounded_and_detects_hot_value_in_later_batches(spark):
    id_col = col("id")
    tally = Tally()
    num_slices = slice_count(spark)
    tally = tally.adding(spark.range(40_000), id_col % 200, 40_000)
    for start in range(40_000, 60_000, 5000):
        value_col = when(id_col % 2 == 0, -1).otherwise(id_col)
        tally = tally.adding(spark.range(start, start + 5000), value_col, 5000)
    assert (
        tally.row_count == 60_000
        and len(tally.counts) <= COUNTERS_PER_SLICE * num_slices
    )
    assert tally.hot_values(spark) == [-1]
    assert abs(dict(tally.counts)[-1] - 10_000) < 60_000 / num_slices
    assert tally.adding(spark.range(0), id_col, 0) == tally


def test_connected_components_does_not_broadcast_small_edge_list_per_iteration(spark):
    edges_df = create_local_df(
        spark, [(n, n + 1) for n in range(400) if n % 4 < 3], EDGE_SCHEMA
    )
    with configured(spark, {BROADCAST_SETTING: 20_000}):
        assert fits_broadcast(edges_df)
        with planned(spark) as plan_nodes:
            components = dict(collect_tuples(connected_components(edges_df)))
    assert components == {n: n - n % 4 for n in range(400) if n % 4}
    assert plan_nodes and not any(
        node.startswith("BroadcastExchange") for node in plan_nodes
    )
