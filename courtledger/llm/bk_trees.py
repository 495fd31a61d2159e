"""Vectorized construction and search of batches of BK-trees over 64-bit fingerprints.

A tree is stored as two parallel lists. ``nodes`` holds the fingerprints, root first. ``edges`` encodes each node's
parent index and Hamming distance to that parent as ``parent * 65 + distance``, with -1 for the root.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from courtledger.llm.batches import (
    unflatten_lists,
    flatten_lists,
    offsets_to_row_indices,
)

_BITS = 64
_DISTANCES = _BITS + 1
_PROBE_BATCH_SIZE = 1024


def grow(nodes: pa.Array) -> pa.ListArray:
    """Build a BK-tree for each fingerprint list and return its edges. Each iteration adds a level to all trees."""
    values, offsets = flatten_lists(nodes)
    roots = offsets[offsets_to_row_indices(offsets)]
    edges = np.full(len(values), -1, np.int32)
    pending = np.flatnonzero(np.arange(len(values)) != roots)
    parents = roots[pending]
    while len(pending):
        candidate_edges = parents * _DISTANCES + _hamming_distance(
            values[pending], values[parents]
        )
        new_edges, first_indices, inverse = np.unique(
            candidate_edges, return_index=True, return_inverse=True
        )
        children = pending[first_indices]
        edges[children] = new_edges - roots[children] * _DISTANCES
        still_pending = children[inverse] != pending
        pending = pending[still_pending]
        parents = children[inverse][still_pending]
    return unflatten_lists(edges, offsets)


def search(
    nodes: pa.Array, edges: pa.Array, probes: pa.Array, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (probe, neighbor) pairs within ``radius`` from each row's tree, excluding exact matches.

    By the triangle inequality, a probe at distance d from a node only follows the edges from d - radius to d + radius.
    """
    values, offsets = flatten_lists(nodes)
    local_edges, _ = flatten_lists(edges)
    keys = np.where(
        local_edges < 0,
        -1,
        local_edges + offsets[offsets_to_row_indices(offsets)] * _DISTANCES,
    )
    children = np.argsort(keys)
    keys = keys[children]
    all_probes, probe_offsets = flatten_lists(probes)
    roots = offsets[offsets_to_row_indices(probe_offsets)]

    for start in range(0, len(all_probes), _PROBE_BATCH_SIZE):
        probe = all_probes[start : start + _PROBE_BATCH_SIZE]
        node = roots[start : start + _PROBE_BATCH_SIZE]
        pairs = []
        while len(probe):
            distance = _hamming_distance(probe, values[node])
            is_neighbor = (distance <= radius) & (distance > 0)
            pairs.append((probe[is_neighbor], values[node[is_neighbor]]))
            first = np.searchsorted(
                keys, node * _DISTANCES + np.maximum(distance - radius, 0)
            )
            count = (
                np.searchsorted(
                    keys,
                    node * _DISTANCES + np.minimum(distance + radius, _BITS),
                    "right",
                )
                - first
            )
            edge_indices = np.repeat(
                first - (np.cumsum(count) - count), count
            ) + np.arange(count.sum())
            probe = np.repeat(probe, count)
            node = children[edge_indices]
        yield tuple(map(np.concatenate, zip(*pairs)))


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
