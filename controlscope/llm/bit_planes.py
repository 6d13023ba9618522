"""Exact integer inner products using lookup tables (the Method of Four Russians).

A vector is stored as two's complement *bit planes*, least significant first, with one byte per
group of eight dimensions. Each byte is a bitmask selecting a subset of its group. An anchor's sums
over all 256 subsets of every group are precomputed, so its product with a plane takes one lookup
per group. The per-plane products are then shifted and added; the sign plane has negative weight.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from controlscope.llm.batches import to_binary_array, lengths_to_offsets

GROUP_SIZE = 8
# Sized so that a batch's score accumulators fit in the CPU cache alongside the lookup tables.
CANDIDATE_BATCH_SIZE = 512


def pack_planes(matrix: np.ndarray) -> pa.Array:
    """Pack each row into one binary value, using only as many bit planes as that row needs."""
    plane_counts = np.frexp(np.maximum(matrix, ~matrix).max(axis=1))[1] + 1
    plane_bits = (matrix >> plane & 1 for plane in range(plane_counts.max()))
    planes = np.stack(
        [np.packbits(bits, axis=1, bitorder="little") for bits in plane_bits], axis=1
    )
    used_planes = planes[np.arange(plane_counts.max()) < plane_counts[:, None]]
    return to_binary_array(
        used_planes.ravel(), lengths_to_offsets(plane_counts * planes.shape[2])
    )


def stack_planes(packed: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Stack packed rows into a (row, plane, group) byte array, sign-extending shorter rows."""
    num_groups = -(-dimensions // GROUP_SIZE)
    plane_counts = pc.binary_length(packed).to_numpy() // num_groups
    planes = np.frombuffer(b"".join(packed.to_pylist()), np.uint8).reshape(
        -1, num_groups
    )
    plane_indices = np.minimum(np.arange(plane_counts.max()), plane_counts[:, None] - 1)
    return planes[lengths_to_offsets(plane_counts)[:-1, None] + plane_indices]


def unpack_planes(planes: np.ndarray) -> np.ndarray:
    """Decode stacked bit planes into vectors, zero-padded to a multiple of ``GROUP_SIZE``."""
    bits = np.unpackbits(planes, axis=2, bitorder="little").astype(np.int64)
    values = bits << np.arange(planes.shape[1])[:, None]
    return values[:, :-1].sum(axis=1) - values[:, -1]


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Build lookup tables of the anchors' subset sums, indexed by (group, bitmask, anchor)."""
    entries = anchors.T.reshape(-1, GROUP_SIZE, len(anchors))
    tables = np.zeros((len(entries), 1 << GROUP_SIZE, len(anchors)), anchors.dtype)
    for bit in range(GROUP_SIZE):
        tables[:, 1 << bit : 2 << bit] = tables[:, : 1 << bit] + entries[:, bit, None]
    return tables


def inner_products(anchors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Compute all anchor-candidate inner products, in integer types just wide enough to be exact."""
    max_l1_norm = int(np.abs(anchors).sum(axis=1).max())
    sign_plane = planes.shape[1] - 1
    tables = subset_sums(anchors.astype(np.min_scalar_type(-max_l1_norm - 1)))
    dtype = np.int32 if max_l1_norm << sign_plane < 1 << 31 else np.int64

    def score_plane(plane: np.ndarray) -> np.ndarray:
        return sum(table.take(masks, axis=0) for table, masks in zip(tables, plane.T))

    scores = np.empty((len(anchors), len(planes)), dtype)
    for start in range(0, len(planes), CANDIDATE_BATCH_SIZE):
        batch = planes[start : start + CANDIDATE_BATCH_SIZE]
        acc = -score_plane(batch[:, sign_plane]).astype(dtype)
        for plane in reversed(range(sign_plane)):
            acc <<= 1
            acc += score_plane(batch[:, plane])
        scores[:, start : start + len(batch)] = acc.T
    return scores
