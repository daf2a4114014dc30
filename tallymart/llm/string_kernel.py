"""The gap-weighted subsequence kernel on words (Lodhi et al., "Text classification using string
kernels", 2002), implemented with sparse feature vectors.

Each word is padded with boundary markers and has one feature per subsequence of its UTF-8 bytes.
Each occurrence is weighted by a factor of ``DECAY`` per skipped byte, and the vector is
L2-normalised. The kernel of two words is the dot product of their vectors, so inserting a character
only partly reduces their similarity. Subsequences are hashed into ``BUCKETS`` feature buckets.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymart.llm.buffers import (
    offsets_to_parent_indices,
    concat_ranges,
    find_run_starts,
    iter_slices,
    to_bytes,
)

SUBSEQUENCE_LENGTHS = (3, 4)
MAX_SKIPPED_BYTES = 2
DECAY = 0.7
BUCKET_BITS = 22
BUCKETS = 1 << BUCKET_BITS

# 0xFF never occurs in valid UTF-8, so it is safe to use as a boundary marker.
_WORD_BOUNDARY = b"\xff"
_SKIP_BITS = MAX_SKIPPED_BYTES.bit_length()
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_SLICE_BYTES = 1 << 14


class SparseVectors(NamedTuple):
    """Sparse vectors in coordinate (COO) format, sorted by word index."""

    word: np.ndarray
    bucket: np.ndarray
    value: np.ndarray


def vectorise_words(words: pa.BinaryArray) -> SparseVectors:
    """Compute the L2-normalised feature vector of each word. Words must be non-empty."""
    keys = np.concatenate(list(_iter_subsequence_occurrences(words)))
    keys.sort()
    entries = keys >> _SKIP_BITS
    n_skipped = keys & (1 << _SKIP_BITS) - 1
    run_starts = find_run_starts(entries)
    values = np.add.reduceat(
        (DECAY ** np.arange(MAX_SKIPPED_BYTES + 1))[n_skipped], run_starts
    )
    word_indices = entries[run_starts] >> BUCKET_BITS
    buckets = entries[run_starts] & BUCKETS - 1
    return SparseVectors(
        word_indices,
        buckets,
        values / np.sqrt(np.bincount(word_indices, values * values))[word_indices],
    )


def project(words: pa.BinaryArray, weights: np.ndarray) -> np.ndarray:
    """Compute the dot product of each word's feature vector with the dense vector ``weights``."""
    products = np.zeros(len(words))
    for word_slice in iter_slices(to_bytes(words)[1], _SLICE_BYTES):
        word_indices, buckets, values = vectorise_words(words[word_slice])
        products[word_slice] = np.bincount(word_indices, values * weights[buckets])
    return products


def compute_kernel_matrix(
    words: pa.BinaryArray, landmarks: pa.BinaryArray
) -> np.ndarray:
    """Compute the kernel for each word-landmark pair by summing over their shared subsequences."""
    landmark_vectors = vectorise_words(landmarks)
    inverted_index = SparseVectors(
        *(field[np.argsort(landmark_vectors.bucket)] for field in landmark_vectors)
    )
    matrix = np.zeros((len(words), len(landmarks)), np.float32)
    for word_slice in iter_slices(to_bytes(words)[1], _SLICE_BYTES // 8):
        word_indices, buckets, values = vectorise_words(words[word_slice])
        match_starts = np.searchsorted(inverted_index.bucket, buckets)
        match_counts = (
            np.searchsorted(inverted_index.bucket, buckets, "right") - match_starts
        )
        match_indices = concat_ranges(match_starts, match_counts)
        flat_indices = (
            np.repeat(word_indices * len(landmarks), match_counts)
            + inverted_index.word[match_indices]
        )
        products = np.repeat(values, match_counts) * inverted_index.value[match_indices]
        matrix[word_slice].flat = np.bincount(
            flat_indices, products, matrix[word_slice].size
        )
    return matrix


def _iter_subsequence_occurrences(words: pa.BinaryArray) -> Iterator[np.ndarray]:
    """Yield arrays of subsequence occurrences, each bit-packed as (word index, bucket, skip count)."""
    data, offsets = to_bytes(
        pc.binary_join_element_wise(_WORD_BOUNDARY, words, _WORD_BOUNDARY, b"")
    )
    word_indices = offsets_to_parent_indices(offsets)
    remaining_bytes = offsets[1:][word_indices] - np.arange(len(data))
    symbols = data.astype(np.uint64) + 1
    for span in range(
        min(SUBSEQUENCE_LENGTHS), max(SUBSEQUENCE_LENGTHS) + MAX_SKIPPED_BYTES + 1
    ):
        starts = np.flatnonzero(remaining_bytes >= span)
        first, *inner, last = (symbols[starts + offset] for offset in range(span))
        for length in (
            length
            for length in SUBSEQUENCE_LENGTHS
            if 0 <= span - length <= MAX_SKIPPED_BYTES
        ):
            base_keys = word_indices[starts] << BUCKET_BITS + _SKIP_BITS | span - length
            for middle in combinations(inner, length - 2):
                packed_symbols = reduce(
                    lambda acc, symbol: acc << 9 | symbol, (first, *middle, last)
                )
                buckets = (packed_symbols * _HASH_MULTIPLIER >> 64 - BUCKET_BITS).view(
                    np.int64
                )
                yield base_keys | buckets << _SKIP_BITS
