"""Executor-side step of `connected_components`, applied to one Arrow batch at a time."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a batch of edges to the root of its connected component within that batch.

    The root is the node with the lowest priority value, read from `source_lot` and `target_lot`.
    """
    for batch in batches:
        endpoints = pa.concat_arrays(
            [batch["source"], batch["target"]]
        ).dictionary_encode()
        nodes = endpoints.dictionary
        node_indices = endpoints.indices.to_numpy()
        priorities = np.empty(len(nodes), dtype=np.int64)
        priorities[node_indices] = np.concatenate(
            [batch["source_lot"], batch["target_lot"]]
        )
        sort_order = np.argsort(priorities, kind="stable")
        sources, targets = np.split(np.argsort(sort_order)[node_indices], 2)
        roots = min_component_labels(len(nodes), sources, targets)
        yield pa.record_batch(
            {"node": nodes.take(sort_order), "root": nodes.take(sort_order[roots])}
        )


def min_component_labels(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to `num_nodes` - 1 with the smallest node ID in their connected component."""
    roots = np.arange(num_nodes)
    while not np.array_equal(roots[sources], roots[targets]):
        source_roots = roots[sources]
        target_roots = roots[targets]
        np.minimum.at(
            roots,
            np.maximum(source_roots, target_roots),
            np.minimum(source_roots, target_roots),
        )
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
