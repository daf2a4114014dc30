"""Near-duplicate detection with SimHash (Charikar, "Similarity estimation techniques", 2002).

Texts are read once, and only their fingerprints are shuffled. Fingerprints are deduplicated before
the similarity search, so its cost does not depend on the number of exact duplicates.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.llm.buffers import (
    hash_spans,
    lengths_to_offsets,
    concat_ranges,
    sliced_udf,
    split_words,
    to_bytes,
    to_list_array,
)
from tallymart.llm.frames import join_lookup, sanitised_text
from tallymart.llm.vantage_trees import SHARD_SIZE, find_spanning_edges
from tallymart.operators.components import connected_components
from tallymart.operators.groups import first_per_group
from tallymart.scratch import materialize

HASH_SEED = 42

_BYTE_LSB_MASK = 0x0101010101010101


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash as a bigint, by bitwise majority vote over XXH64 shingle hashes.

    ASCII letters are lowercased, and each shingle is ``shingle_words`` consecutive words joined by
    spaces. Repeated shingles count each time. Shorter text forms a single shingle, text without
    words has fingerprint 0, and tied bits resolve to 0.
    """
    fingerprint_udf = sliced_udf(
        partial(_compute_fingerprints, shingle_words), "bigint"
    )
    return fingerprint_udf(F.coalesce(text, F.lit("")))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return ``doc_id``, the hex ``fingerprint`` and ``component_id`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the
    smallest id in the row's connected component, including its own.

    Null or empty text has fingerprint 0 and is matched like any other. Text is never truncated.
    Duplicate rows and rows with null ids are preserved, and a component with only null ids has a
    null ``component_id``. Other columns are ignored, and empty input produces empty output.
    """
    grouped = _with_canonical_identity(docs, shingle_words, max_distance, shard_size)
    fingerprint_hex = F.lower(F.lpad(F.hex("point"), 16, "0"))
    return grouped.select(
        "identity.doc_id",
        fingerprint_hex.alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep one row per group from ``near_duplicate_groups``, with its columns unchanged.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a hash of the
    text, then by a hash of all columns.
    """
    grouped = _with_canonical_identity(docs, shingle_words, max_distance, shard_size)
    canonical_keys = grouped.filter("identity = leader").select("identity").distinct()
    keyed_rows = docs.select(F.struct("*").alias("row"), _row_identity_key())
    deduplicated = first_per_group(
        keyed_rows, ["identity"], [F.xxhash64(F.col("row").cast("string"))]
    )
    return deduplicated.join(canonical_keys, "identity", "left_semi").select("row.*")


def _row_identity_key() -> Column:
    """Build the key that identifies a row. The smallest key in a group marks its canonical row."""
    fields = [
        F.isnull("doc_id").alias("no_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    ]
    return F.struct(*fields).alias("identity")


def _with_canonical_identity(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Return each row's ``identity``, fingerprint (``point``) and canonical identity (``leader``).

    The canonical identity is the smallest one in the row's connected component.
    """
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "need at least one word per shingle and a distance of zero or more"
        )
    fingerprint = simhash(sanitised_text(), shingle_words).alias("point")
    fingerprints = materialize(
        docs.select(_row_identity_key(), fingerprint), "fingerprints"
    )
    distinct_fingerprints = materialize(
        first_per_group(fingerprints, ["point"], ["identity"]), "distinct-fingerprints"
    )

    edges = find_spanning_edges(distinct_fingerprints, max_distance, shard_size)
    components = connected_components(
        edges.selectExpr("string(a) AS a", "string(b) AS b")
    )
    members = distinct_fingerprints.join(
        components.selectExpr("bigint(node) AS point", "component"), "point"
    )
    members = materialize(members, "linked")
    canonical_by_component = members.groupBy("component").agg(
        F.min("identity").alias("leader")
    )
    canonical_by_member = _join_canonical_identity(
        "component", members, canonical_by_component
    ).select("point", "leader")
    canonical_or_self = F.coalesce("leader", "identity")
    canonical_lookup = distinct_fingerprints.join(
        canonical_by_member, "point", "left"
    ).withColumn("leader", canonical_or_self)
    return _join_canonical_identity("point", fingerprints, canonical_lookup)


def _join_canonical_identity(
    join_key: str, df: DataFrame, canonical_identities: DataFrame
) -> DataFrame:
    """Add the canonical identity (``leader``) to each row.

    The join is salted because the lookup table grows with the corpus and a single hot key can
    cover a third of the rows.
    """
    lookup = materialize(
        canonical_identities.selectExpr(f"{join_key} AS key", "leader AS value"),
        "leaders",
    )
    joined = join_lookup(
        df, F.col(join_key), lookup, F.col("identity"), broadcast_rows=0
    )
    return joined.selectExpr("row.*", "value AS leader")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words, text_offsets = split_words(pc.ascii_lower(texts))
    joined_bytes, _ = to_bytes(
        pc.binary_join(to_list_array(words, [0, len(words)]), " ")
    )
    word_starts = to_bytes(words)[1] + np.arange(len(words) + 1)

    n_words = np.diff(text_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    shingle_starts = concat_ranges(text_offsets[:-1], n_shingles)
    shingle_ends = shingle_starts + np.repeat(
        np.minimum(n_words, shingle_words), n_shingles
    )
    hashes = hash_spans(
        joined_bytes,
        word_starts[shingle_starts],
        word_starts[shingle_ends] - 1,
        HASH_SEED,
    )

    majority_bits = (
        2 * _count_set_bits(hashes, lengths_to_offsets(n_shingles))
        > n_shingles[:, None]
    )
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))


def _count_set_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count how many of each text's hashes have each bit set.

    Eight bit positions are summed at once in one-byte counters, so chunks are limited to 255
    hashes to avoid overflow.
    """
    chunk_starts = np.union1d(
        offsets[offsets < len(hashes)], np.arange(0, len(hashes), 255)
    )
    bit_counts = np.zeros((len(chunk_starts) + 1, 8, 8), np.int64)
    for bit in range(8):
        packed_counts = np.add.reduceat(hashes >> bit & _BYTE_LSB_MASK, chunk_starts)
        bit_counts[1:, :, bit] = (
            packed_counts.astype("<u8").view(np.uint8).reshape(-1, 8)
        )
    bit_counts = bit_counts.reshape(-1, 64).cumsum(axis=0)
    return np.diff(bit_counts[np.searchsorted(chunk_starts, offsets)], axis=0)
