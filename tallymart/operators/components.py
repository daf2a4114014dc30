"""Connected components by iterative graph contraction.

Each iteration assigns random priorities, replaces every node with the lowest-priority node it is
known to be connected to, and drops the resulting self-loops. Using only direct neighbours removes a
constant fraction of the nodes in expectation (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020), so even a long chain takes O(log n) iterations on a shrinking graph.
Each task also computes the local components of its own edges, like a map-side combiner.
This does not require grouping edges by node, so high-degree nodes cause no task skew.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.operators.groups import first_per_group
from tallymart.scratch import materialize
from tallymart.session import runs_on_executors

# Approximate number of edges a task processes per chunk.
MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(
    edges: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Label each ``node`` with its ``component``, given edges in string columns ``a`` and ``b``.

    The label is an arbitrary node of the component. Every iteration is materialised to shared
    scratch storage, so losing an executor only loses its part of the current iteration.
    """
    contractions = []
    edges = materialize(edges.hint("rebalance"), "edges")
    while not contractions or not edges.isEmpty():
        seed = len(contractions)
        contractions.append(
            materialize(_find_representatives(edges, seed, edges_in_memory), "nodes")
        )
        edges = materialize(_contract_edges(edges, contractions[-1]), "edges")

    labels = contractions.pop()
    for contraction in reversed(contractions):
        resolved = contraction.join(
            labels.toDF("component", "final"), "component", "left"
        )
        labels = materialize(
            resolved.selectExpr("node", "coalesce(final, component) AS component"),
            "nodes",
        )
    return labels


def _contract_edges(edges: DataFrame, contraction: DataFrame) -> DataFrame:
    return (
        edges.join(contraction.toDF("a", "new_a"), "a")
        .join(contraction.toDF("b", "new_b"), "b")
        .filter("new_a != new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )


def _find_representatives(
    edges: DataFrame, seed: int, edges_in_memory: int
) -> DataFrame:
    """Map each node to the lowest-priority node across the chunk-local components containing it."""

    def hash_priority(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    candidates = edges.withColumns(
        {"priority_a": hash_priority("a"), "priority_b": hash_priority("b")}
    ).mapInArrow(
        partial(_union_find_in_chunks, size=edges_in_memory),
        "node string, component string",
    )
    return first_per_group(
        candidates, ["node"], [hash_priority("component"), "component"]
    )


@runs_on_executors
def _union_find_in_chunks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            buffer.append(batch.slice(start, size))
            if sum(map(len, buffer)) >= size:
                yield _union_find(pa.Table.from_batches(buffer))
                buffer = []
    if buffer:
        yield _union_find(pa.Table.from_batches(buffer))


def _union_find(chunk: pa.Table) -> pa.RecordBatch:
    """Run union-find on nodes indexed by priority: link roots to smaller roots, then compress paths."""
    endpoints = pa.concat_arrays(
        chunk["a"].chunks + chunk["b"].chunks
    ).dictionary_encode()
    nodes = endpoints.dictionary
    codes = endpoints.indices.to_numpy()
    priority = np.empty(len(nodes), np.int64)
    priority[codes] = np.concatenate([chunk["priority_a"], chunk["priority_b"]])

    order = np.argsort(priority)
    a, b = np.split(np.argsort(order)[codes], 2)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return pa.record_batch(
        {"node": nodes.take(order), "component": nodes.take(order[root])}
    )
