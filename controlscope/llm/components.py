"""Connected components, contracted locally within tasks and then merged across tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from controlscope.operators.graphs import connected_components
from controlscope.sources.workspace import Scratch

EDGE_BATCH_SIZE = 1 << 20


def find_connected_components(
    edges: DataFrame, batch_size: int = EDGE_BATCH_SIZE
) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, the smallest id it is connected to.

    Each batch of ``batch_size`` (``source``, ``target``) edges is first replaced by star graphs
    with the same connectivity. This removes most edges from dense clusters of near duplicates
    before the first distributed iteration.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= batch_size:
                yield _to_star_edges(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield _to_star_edges(pa.concat_batches(buffer))

    with Scratch(edges.sparkSession) as scratch:
        stored_edges = scratch.store(edges.select("source", "target"))
        coalesced = stored_edges.coalesce(1 + stored_edges.count() // batch_size)
        return connected_components(
            coalesced.mapInArrow(contract_edges, stored_edges.schema)
        )


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest index in each node's component, given edges from ``src`` to ``dst``."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        a, b = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [column.to_numpy(zero_copy_only=False) for column in edges.columns]
    )
    nodes, indices = np.unique(endpoints, return_inverse=True)
    roots = find_component_roots(*indices.reshape(2, -1), len(nodes))
    return pa.record_batch([nodes, nodes[roots]], schema=edges.schema)
