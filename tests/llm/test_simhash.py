"""Check SimHash fingerprints, VP-tree search and near-duplicate groups against brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tallymart.llm import queries
from tallymart.llm.buffers import hash_spans
from tallymart.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tallymart.llm.vantage_trees import find_close_pairs, find_spanning_edges
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    index_by_id,
    documents,
    prose,
    split_words,
)
from tests.support import to_row_multiset


def reference_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def reference_simhash_groups(texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    component_ids = reference_connected_components(fingerprints, edges)
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    ]


def make_edge_case_fingerprints():
    """Return random points with neighbours, a random walk, a hypercube and a low-bit cluster."""
    rng = random.Random(3)

    def flip_random_bits(point, n_bits):
        return point ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    points = [rng.getrandbits(64) for _ in range(2500)]
    points += [flip_random_bits(point, rng.randint(1, 5)) for point in points[:1500]]
    for _ in range(300):
        points.append(flip_random_bits(points[-1], 3))
    points += [points[0] ^ vertex << 28 for vertex in range(256)]
    points += [rng.getrandbits(20) for _ in range(500)]
    return np.unique(np.array(points, np.uint64).view(np.int64))


def brute_force_pairs(points, max_distance):
    unsigned = points.view(np.uint64)
    neighbours = (
        np.flatnonzero(np.bitwise_count(unsigned ^ point) <= max_distance)
        for point in unsigned
    )
    return [
        (points[i].item(), points[j].item())
        for i, indices in enumerate(neighbours)
        for j in indices
        if i < j
    ]


def test_span_hashes_match_xxhash_across_lengths():
    data = random.Random(0).randbytes(200)
    starts, ends = np.arange(80), 2 * np.arange(80)
    expected = [
        xxhash.xxh64_intdigest(data[a:b], 42) for a, b in zip(starts, ends, strict=True)
    ]
    assert (
        hash_spans(np.frombuffer(data, np.uint8), starts, ends, 42).tolist() == expected
    )


@pytest.mark.parametrize(
    ("max_distance", "shard_size"), [(3, 300), (3, 8192), (1, 300), (4, 900)]
)
def test_vp_tree_search_matches_brute_force(spark, max_distance, shard_size):
    points = make_edge_case_fingerprints()
    points_df = spark.createDataFrame(pa.table({"point": points}))
    expected = brute_force_pairs(points, max_distance)
    assert to_row_multiset(
        find_close_pairs(points_df, max_distance, shard_size)
    ) == to_row_multiset(expected)
    edges = to_row_multiset(find_spanning_edges(points_df, max_distance, shard_size))
    assert reference_connected_components(
        points.tolist(), edges
    ) == reference_connected_components(points.tolist(), expected)


def test_groups_match_brute_force_with_many_duplicates(spark):
    words = split_words(prose(0, 900))
    sliding_windows = [
        " ".join(words[start : start + 600]) for start in range(0, 200, 2)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *sliding_windows,
        *map(prose, range(90)),
        *[prose(7).upper()] * 100,
    ]
    texts.append(prose(1, 100_000))
    expected = reference_simhash_groups(dict(enumerate(texts)))
    assert to_row_multiset(
        near_duplicate_groups(documents(spark, texts), shard_size=64)
    ) == to_row_multiset(expected)
    deduped_rows = to_row_multiset(
        drop_near_duplicates(documents(spark, texts)), "doc_id", "text"
    )
    assert deduped_rows == to_row_multiset(
        [
            (doc_id, texts[doc_id])
            for doc_id in {component_id for _, _, component_id in expected}
        ]
    )


def test_deduplication_handles_duplicate_rows_and_null_ids(spark):
    a, b, c = map(prose, range(3))
    rows = [(None, a), (5, a), (5, a), (5, b), (None, c), (None, c), (8, None), (9, "")]
    docs = documents(spark, rows)
    deduped_rows = to_row_multiset(drop_near_duplicates(docs), "doc_id", "text")
    assert deduped_rows == to_row_multiset([(5, a), (5, b), (None, c), (8, None)])
    groups = to_row_multiset(near_duplicate_groups(docs), "doc_id", "component_id")
    assert groups == to_row_multiset(
        [(None, 5), *[(5, 5)] * 3, *[(None, None)] * 2, (8, 8), (9, 8)]
    )


def test_near_duplicates_query_matches_brute_force_on_sample_corpus(spark, data_root):
    texts = index_by_id(
        queries.read_table(spark, data_root / "sf0.01", "documents"), "text"
    )
    assert to_row_multiset(
        queries.near_duplicates(spark, data_root / "sf0.01")
    ) == to_row_multiset(reference_simhash_groups(texts))
