"""Partition-local graph algorithms for ``mapInPandas``, run on one in-memory chunk at a time.

Results are correct for any partitioning of the graph. The fewer edges cross chunk boundaries, the
fewer global iterations are needed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Chunk size in rows, which limits how much data a task buffers in memory.
PIECE_ROWS = 500_000


def choose_leaders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Assign each ``node`` a ``leader``: the node with the lowest hash in its local component.

    Input rows are edges: ``child``, ``parent`` and their hashes, ``child_lot`` and ``parent_lot``.
    The output column ``lot`` is the leader's hash.
    """
    for edges in _iter_complete_groups(batches):
        endpoint_ids, nodes = pd.factorize(pd.concat([edges.child, edges.parent]))
        hashes = np.empty(len(nodes), np.int64)
        hashes[endpoint_ids] = np.concatenate([edges.child_lot, edges.parent_lot])
        hash_order = hashes.argsort()
        leaders = hash_order[
            _label_connected_components(
                hash_order.argsort()[endpoint_ids].reshape(2, -1), len(nodes)
            )
        ]
        yield pd.DataFrame(
            {
                "node": nodes[hash_order],
                "leader": nodes[leaders],
                "lot": hashes[leaders],
            }
        )


def settle_waves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Resolve tables whose parents are all resolved: drop their edges, set ``floor`` to the wave.

    Rows with a ``parent`` are edges weighted by ``steps``. Rows without one are tables, where
    ``open`` counts their unresolved edges. A chunk may contain only some of those edges.
    """
    for chunk in _iter_complete_groups(batches):
        tables, edges = chunk[chunk.parent.isna()], chunk[chunk.parent.notna()]
        table_index = pd.Index(tables.child)
        children = table_index.get_indexer(edges.child)
        parents = table_index.get_indexer(edges.parent)
        is_local = (children >= 0) & (parents >= 0)
        in_degree, waves = (
            tables[name].to_numpy(np.int64, copy=True) for name in ("open", "floor")
        )
        steps = edges.steps.to_numpy(np.int64)[is_local]
        _propagate_waves(children[is_local], parents[is_local], steps, in_degree, waves)
        yield tables.assign(
            open=np.where(in_degree, tables.open, 0),
            floor=np.where(in_degree, tables.floor, waves),
        )
        yield edges[~edges.child.isin(table_index[in_degree == 0])]


def _propagate_waves(
    children: np.ndarray,
    parents: np.ndarray,
    steps: np.ndarray,
    in_degree: np.ndarray,
    waves: np.ndarray,
) -> None:
    """Propagate waves from resolved tables to their children, level by level (Kahn's algorithm).

    Updates ``in_degree`` and ``waves`` in place.
    """
    parent_order = np.argsort(parents)
    out_degree = np.bincount(parents, minlength=len(in_degree))
    end_offsets = np.cumsum(out_degree)
    frontier = np.flatnonzero(in_degree == 0)
    while len(frontier):
        edge_counts = out_degree[frontier]
        offsets = np.repeat(end_offsets[frontier] - np.cumsum(edge_counts), edge_counts)
        edge_ids = parent_order[offsets + np.arange(len(offsets))]
        np.maximum.at(
            waves, children[edge_ids], waves[parents[edge_ids]] + steps[edge_ids]
        )
        child_ids, resolved_counts = np.unique(children[edge_ids], return_counts=True)
        in_degree[child_ids] -= resolved_counts
        frontier = child_ids[in_degree[child_ids] == 0]


def _label_connected_components(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node with the lowest zero-based node ID in its connected component."""
    labels = np.arange(num_nodes)
    while (labels_differ := labels[edges[0]] != labels[edges[1]]).any():
        edges = labels[edges[:, labels_differ]]
        np.minimum.at(labels, edges.max(axis=0), edges.min(axis=0))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _iter_complete_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= PIECE_ROWS:
            yield pd.concat(buffer)
            buffer = []
    if buffer:
        yield pd.concat(buffer)
