"""SentencePiece encoding and decoding, with seeded BPE-dropout.

BPE maintains a priority queue of adjacent symbol pairs that form a piece and merges the pair with
the highest score, breaking ties leftmost first. Here a candidate is dropped if the hash of the
seed, document id, position and symbol pair falls below the dropout rate (based on Provilkov,
Emelianenko and Voita, "BPE-Dropout", 2020). Segmentations vary by seed but are deterministic across
task retries.

Encoding and decoding each take a single pass with no shuffle.
"""

import heapq
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.llm.buffers import (
    decode_code_points,
    from_bytes,
    lengths_to_offsets,
    concat_ranges,
    sliced_udf,
    iter_slices,
    to_bytes,
    to_list_array,
    to_struct_array,
)
from tallymart.llm.frames import flatten, pair_rows_with_value, sanitised_text
from tallymart.llm.pieces import SentencePieceModel

# Approximate number of bytes processed at once, which bounds the memory used by merge queues.
_WINDOW_SIZE = 1 << 18
# Longer pre-tokens use a heap, because a linear scan for each merge would be quadratic.
_MAX_SCAN_LENGTH = 48

_NO_CANDIDATE = 1 << 62
_TOMBSTONE = -1
_POSITION_BITS = 32
_UINT64_MASK = (1 << 64) - 1
# SplitMix64 multipliers.
_STEP = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


def encode_documents(
    docs: DataFrame, model: SentencePieceModel, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the text).

    With ``dropout=0`` the ids match the SentencePiece library, except that a literal U+2581 uses
    byte fallback, since it would otherwise decode to a space. No BOS or EOS token is added.

    Null and empty texts produce no tokens, and texts are never truncated. Rows with the same text
    and ``doc_id`` (including null) get identical ids. Empty input produces empty output.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")
    result_type = "token_ids array<int>, n_tokens bigint, round_trip boolean"
    encode_udf = sliced_udf(
        _BpeEncoder(model, dropout).encode, result_type, 6 * _WINDOW_SIZE
    )
    return flatten(
        pair_rows_with_value(
            docs, encode_udf(sanitised_text(), F.xxhash64(F.lit(seed), "doc_id"))
        )
    )


def decode_documents(encoded: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``text`` column.

    A null array decodes to an empty string. Null, control and out-of-vocabulary ids are skipped,
    and invalid UTF-8 is replaced with U+FFFD.
    """
    decode_udf = sliced_udf(partial(_decode, model), "binary")
    ids = F.coalesce(F.col("token_ids").cast("array<int>"), F.array())
    text = F.make_valid_utf8(decode_udf(ids).cast("string"))
    return flatten(pair_rows_with_value(encoded, F.struct(text.alias("text"))))


def hash_merge_candidate(position_key, pair):
    """Return the 32-bit hash that determines whether a merge candidate is dropped.

    ``position_key`` is the document key plus the byte offset of the left symbol, and ``pair`` is
    ``left id << 32 | right id``. Accepts both Python integers and uint64 arrays.
    """
    mixed = (position_key * _STEP ^ pair) * _FIRST_MIX & _UINT64_MASK
    return ((mixed ^ mixed >> 31) * _SECOND_MIX & _UINT64_MASK) >> 32


def _decode(model: SentencePieceModel, token_ids: pa.ListArray) -> pa.BinaryArray:
    ids = token_ids.flatten().fill_null(-1).to_numpy()
    valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(model.surfaces)))
    data, offsets = to_bytes(model.surfaces.take(valid_ids).fill_null(b""))
    text_offsets = offsets[
        lengths_to_offsets(pc.list_value_length(token_ids).to_numpy())
    ]
    texts = from_bytes(data, text_offsets).cast(pa.binary())
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
    )


class _BpeEncoder:
    """A BPE encoder with dropout. The last merge table row is a sentinel for unmergeable pairs."""

    def __init__(self, model: SentencePieceModel, dropout: float):
        self.model = model
        self.cutoff = round(dropout * 2**32)
        self.unknown = len(model.surfaces)

        pieces = model.pieces
        code_point_to_id = {
            ord(piece): i for piece, i in pieces.items() if len(piece) == 1
        }
        self.character_ids = np.full(max(code_point_to_id) + 2, self.unknown, np.int32)
        self.character_ids[list(code_point_to_id)] = list(code_point_to_id.values())

        merges = {
            pieces[piece[:split]] << 32 | pieces[piece[split:]]: i
            for piece, i in pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in pieces and piece[split:] in pieces
        }
        self.pairs = pd.Index(list(merges))
        self.products = np.array([*merges.values(), self.unknown])
        _, ranks = np.unique(-model.scores[self.products[:-1]], return_inverse=True)
        self.priorities = np.append(ranks << _POSITION_BITS, _NO_CANDIDATE)

    @cached_property
    def merges(self) -> dict[int, tuple[int, int]]:
        rows = zip(
            self.priorities[:-1].tolist(), self.products[:-1].tolist(), strict=True
        )
        return dict(zip(self.pairs.tolist(), rows, strict=True))

    def encode(self, texts: pa.Array, doc_keys: pa.Array) -> pa.StructArray:
        """Encode texts in windows, so one long text needs no more memory than many short ones."""
        data, offsets, is_boundary = self.model.pre_tokenize(texts)
        pre_token_offsets = np.flatnonzero(is_boundary)
        base_keys = doc_keys.to_numpy() - offsets[:-1]
        ids_by_byte = np.empty(len(data), np.int32)
        for window in iter_slices(pre_token_offsets, _WINDOW_SIZE):
            bounds = pre_token_offsets[window.start : window.stop + 1]
            start, stop = bounds[0], bounds[-1]
            position_keys = np.arange(start, stop) + base_keys.repeat(
                np.diff(offsets.clip(start, stop))
            )
            ids_by_byte[start:stop] = self._ids(
                data[start:stop], position_keys.view(np.uint64), bounds - start
            )

        token_starts = np.flatnonzero(ids_by_byte != _TOMBSTONE)
        text_offsets = np.searchsorted(token_starts, offsets)
        token_ids = to_list_array(ids_by_byte[token_starts], text_offsets)
        round_trip = pc.equal(_decode(self.model, token_ids), texts.cast(pa.binary()))
        return to_struct_array(
            token_ids=token_ids, n_tokens=np.diff(text_offsets), round_trip=round_trip
        )

    def _ids(
        self, data: np.ndarray, position_keys: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return the token id starting at each byte, if any. Unknown characters use byte fallback."""
        starts = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        char_ids = self.character_ids.take(decode_code_points(data), mode="clip")
        ids = np.full(len(data), _TOMBSTONE)
        ids[starts[:-1]] = self._merge(
            char_ids, position_keys[starts[:-1]], starts.searchsorted(bounds)
        )
        unknown = np.flatnonzero(char_ids == self.unknown)
        fallback_positions = concat_ranges(
            starts[unknown], starts[unknown + 1] - starts[unknown]
        )
        ids[fallback_positions] = self.model.byte_ids[data[fallback_positions]]
        return ids

    def _merge(
        self, char_ids: np.ndarray, position_keys: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Apply BPE merges to a batch of pre-tokens, one merge per pre-token per iteration.

        Symbols form linked lists that share a sentinel node. Each candidate is stored at its left
        symbol with its priority and position packed into one integer, so the minimum within a
        pre-token is its next merge.
        """
        sentinel = len(char_ids)
        symbols, position_keys = np.append(char_ids, self.unknown), np.append(
            position_keys, np.uint64(0)
        )
        prev_idx = np.arange(-1, sentinel)
        next_idx = np.arange(1, sentinel + 2)
        prev_idx[bounds], next_idx[bounds - 1] = sentinel, sentinel
        candidates, merge_indices = np.empty((2, sentinel + 1), np.int64)

        def update_candidates(left: np.ndarray) -> None:
            pair = symbols[left] << 32 | symbols[next_idx[left]]
            merge_idx = self.pairs.get_indexer(pair)
            merge_idx[
                hash_merge_candidate(position_keys[left], pair.view(np.uint64))
                < self.cutoff
            ] = -1
            candidates[left], merge_indices[left] = (
                self.priorities[merge_idx] | left,
                merge_idx,
            )

        update_candidates(np.arange(sentinel + 1))
        spans = np.column_stack([bounds[:-1], bounds[1:]])
        lengths = np.diff(bounds)
        active_spans = spans.compress(
            (lengths > 1) & (lengths <= _MAX_SCAN_LENGTH), axis=0
        )
        while len(active_spans):
            best = np.minimum.reduceat(candidates, active_spans.ravel())[::2]
            mergeable = np.flatnonzero(best < _NO_CANDIDATE)
            active_spans, left = (
                active_spans.take(mergeable, axis=0),
                best[mergeable] & (1 << _POSITION_BITS) - 1,
            )
            right = next_idx[left]
            successor = next_idx[right]
            predecessor = prev_idx[left]
            symbols[left], symbols[right] = (
                self.products[merge_indices[left]],
                _TOMBSTONE,
            )
            candidates[left] = candidates[right] = _NO_CANDIDATE
            next_idx[left], prev_idx[successor] = successor, left
            update_candidates(
                np.append(
                    left.compress(successor < sentinel),
                    predecessor.compress(predecessor < sentinel),
                )
            )

        for start, stop in spans[lengths > _MAX_SCAN_LENGTH].tolist():
            symbols[start:stop] = self._merge_long(
                symbols[start:stop].tolist(), position_keys[start:stop]
            )
        return symbols[:sentinel]

    def _merge_long(self, symbols: list[int], position_keys: np.ndarray) -> list[int]:
        """Apply the same merges as ``_merge`` to a single long pre-token, using a heap."""
        end = len(symbols)
        prev_idx = list(range(-1, end))
        next_idx = list(range(1, end + 1))
        heap = []

        def get_pair(left: int) -> int | None:
            if left >= 0 and next_idx[left] < end:
                return symbols[left] << 32 | symbols[next_idx[left]]
            return None

        def push_candidate(left: int) -> None:
            if (pair := get_pair(left)) in self.merges:
                heapq.heappush(heap, (self.merges[pair][0], left, pair))

        for left in range(end):
            push_candidate(left)
        while heap:
            _, left, pair = heapq.heappop(heap)
            if (
                get_pair(left) == pair
                and hash_merge_candidate(position_keys.item(left), pair) >= self.cutoff
            ):
                right = next_idx[left]
                symbols[left], symbols[right] = self.merges[pair][1], _TOMBSTONE
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidate(prev_idx[left])
                push_candidate(left)
        return symbols
