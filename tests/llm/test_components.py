"""Tests that connected components do not depend on how the edges are partitioned."""

import random

import pytest

from controlscope.llm.components import find_connected_components
from controlscope.sources.tables import create_local_df
from tests.llm.support import reference_components
from tests.support import configured, collect_tuples


@pytest.mark.parametrize("links_at_once", [40, 10_000])
def test_components_match_reference(spark, links_at_once):
    rng = random.Random(0)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *(rng.choices(range(100, 400), k=2) for _ in range(150)),
    ]
    edges_df = create_local_df(spark, edges, "source long, target long").repartition(3)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 25}):
        actual = dict(
            collect_tuples(find_connected_components(edges_df, links_at_once))
        )
    expected = reference_components(range(400), edges)
    assert actual == {node: root for node, root in expected.items() if root != node}
