"""Find all pairs of 64-bit fingerprints within a Hamming distance using vantage-point trees.

A node splits its fingerprints by their distance to a vantage point. By the triangle inequality,
two close fingerprints' distances to that point differ by at most the search distance, the *slack*.
The inner child therefore holds everything up to the radius plus the slack, and the outer child
everything beyond the radius. No close pair is missed, although the children are searched separately.

This overlap compounds with depth. Two fingerprints within distance k are within k // 2 on their
upper or their lower 32 bits, so there is one tree for each half. For k = 3 the replication factor
then grows with the 0.23rd power of the number of leaves instead of the 0.59th.

The top levels of the trees are fitted on a bounded sample, and their leaves define the shards of a
single shuffle. Each task builds its shard's subtree. The sample affects skew, never the result.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_SIZE = 8192
# Once the sample reaches this cap, shards grow beyond their target size.
MAX_SAMPLE_SIZE = 1 << 20

_SAMPLE_PER_SHARD = 64
_LEAF_SIZE = 192
_COMPARISONS_PER_BLOCK = 1 << 20
_HALF_MASKS = (0xFFFFFFFF00000000, 0x00000000FFFFFFFF)
_FULL_MASK = 0xFFFFFFFFFFFFFFFF


class _VantageSplit(NamedTuple):
    """A split by the distance to ``vantage`` on the bits of ``mask``; fields may be arrays."""

    vantage: int
    mask: int
    radius: int
    slack: int

    def sides(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distance = np.bitwise_count((points ^ self.vantage) & self.mask)
        return distance <= self.radius + self.slack, distance > self.radius


class _VantageForest(NamedTuple):
    """Per-node arrays of split parameters, inner child index and tree index.

    ``inner_child`` is 0 for a leaf. Otherwise, the outer child is at ``inner_child + 1``.
    """

    cuts: np.ndarray
    inner_child: np.ndarray
    tree: np.ndarray


def find_close_pairs(
    points: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return every pair ``a`` < ``b`` within ``max_distance``.

    ``points`` must be a materialized table of distinct ``point`` values.
    """
    return _search_shards(
        points, max_distance, shard_size, _collect_distinct_edges
    ).distinct()


def find_spanning_edges(
    points: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as ``find_close_pairs``.

    Each shard emits fewer edges than it has points.
    """
    return _search_shards(points, max_distance, shard_size, _collect_spanning_edges)


def _search_shards(
    points: DataFrame, max_distance: int, shard_size: int, collect_edges: Callable
) -> DataFrame:
    num_points = points.count()
    sample_size = min(num_points * _SAMPLE_PER_SHARD // shard_size, MAX_SAMPLE_SIZE)
    is_sampled = F.pmod(F.xxhash64("point"), F.lit(max(num_points, 1))) < sample_size
    sample = np.sort(
        _to_uint64(points.filter(is_sampled).select("point").toArrow()["point"])
    )
    forest = _fit_forest(sample, max_distance)

    def search_shard(shard: pa.Table) -> pa.Table:
        values = np.sort(shard["point"].to_numpy())
        half_mask = _HALF_MASKS[shard["tree"][0].as_py()]
        a, b = collect_edges(
            _find_close_pairs_in_shard(values.view(np.uint64), half_mask, max_distance),
            len(values),
        )
        return pa.table({"a": values[a], "b": values[b]})

    return (
        points.select("point")
        .mapInArrow(
            partial(_route_to_shards, forest), "shard bigint, tree bigint, point bigint"
        )
        .groupBy("shard")
        .applyInArrow(search_shard, "a bigint, b bigint")
    )


def _to_uint64(column: pa.Array) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _choose_split(
    points: np.ndarray, half_mask: int, max_distance: int
) -> _VantageSplit | None:
    """Return the first candidate split whose best radius saves over 10% of comparisons, or None."""
    size = len(points)
    for mask, slack in ((half_mask, max_distance // 2), (_FULL_MASK, max_distance)):
        for vantage in points[size // 8 :: max(size // 4, 1)].tolist():
            distance = np.bitwise_count((points ^ vantage) & mask)
            cdf = np.bincount(distance, minlength=65 + slack).cumsum() / size
            cost = cdf[slack:] ** 2 + (1 - cdf[:65]) ** 2
            if cost.min() < 0.9:
                return _VantageSplit(vantage, mask, int(cost.argmin()), slack)
    return None


def _fit_forest(sample: np.ndarray, max_distance: int) -> _VantageForest:
    pending = dict.fromkeys((0, 1), sample)
    trees = [0, 1]
    splits = []
    children = []
    while pending:
        points = pending.pop(len(splits))
        tree = trees[len(splits)]
        split = len(points) > _SAMPLE_PER_SHARD and _choose_split(
            points, _HALF_MASKS[tree], max_distance
        )
        splits.append(split or (0, 0, 0, 0))
        children.append(len(trees) if split else 0)
        for in_child in split.sides(points) if split else ():
            pending[len(trees)] = points[in_child]
            trees.append(tree)
    return _VantageForest(
        np.array(splits, np.uint64), np.array(children), np.array(trees)
    )


def _route_to_shards(
    forest: _VantageForest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route each point to its leaf shards in both trees, replicating it where children overlap."""
    for batch in batches:
        points = np.tile(_to_uint64(batch["point"]), 2)
        nodes = np.repeat([0, 1], len(batch))
        while len(points):
            is_leaf = forest.inner_child[nodes] == 0
            shards = nodes[is_leaf]
            leaf_points = points[is_leaf].view(np.int64)
            yield pa.record_batch(
                {"shard": shards, "tree": forest.tree[shards], "point": leaf_points}
            )
            points, nodes = points[~is_leaf], nodes[~is_leaf]
            inner, outer = _VantageSplit(*forest.cuts[nodes].T).sides(points)
            children = forest.inner_child[nodes]
            points = np.append(points[inner], points[outer])
            nodes = np.append(children[inner], children[outer] + 1)


def _find_close_pairs_in_shard(
    points: np.ndarray, half_mask: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of close pairs in blocks; overlapping nodes may produce duplicates."""
    pending = [np.arange(len(points))]
    while pending:
        indices = pending.pop()
        values = points[indices]
        if len(indices) > _LEAF_SIZE and (
            split := _choose_split(values, half_mask, max_distance)
        ):
            pending += [indices[in_child] for in_child in split.sides(values)]
            continue
        step = max(_COMPARISONS_PER_BLOCK // len(indices), 1)
        for start in range(0, len(indices), step):
            distance = np.bitwise_count(
                values[start : start + step, None] ^ values[start:]
            )
            a, b = np.divmod(
                np.flatnonzero(distance <= max_distance), len(indices) - start
            )
            yield indices[start + a[a < b]], indices[start + b[a < b]]


def _collect_distinct_edges(
    blocks: Iterator, size: int
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(np.concatenate([a * size + b for a, b in blocks])), size)


def _collect_spanning_edges(
    blocks: Iterator, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find over the blocks to avoid materializing every pair in a dense cluster."""
    parent = np.arange(size)

    def find_roots(nodes: np.ndarray) -> np.ndarray:
        while ((grandparents := parent[parent[nodes]]) != parent[nodes]).any():
            parent[nodes] = grandparents
        return grandparents

    for a, b in blocks:
        while len(a):
            a, b = find_roots(a), find_roots(b)
            a, b = a[a != b], b[a != b]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
    non_roots = np.flatnonzero(parent != np.arange(size))
    return find_roots(non_roots), non_roots
