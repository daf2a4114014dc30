"""NumPy views of Arrow batches for vectorized text processing.

Ragged data is a flat array with *offsets*: item ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Approximate bytes of text a task processes at a time. A longer text gets its own slice.
SLICE_BYTES = 1 << 19
# Approximate Arrow batch size in bytes, slightly below the largest slice size in use.
_BATCH_BYTES = 15 << 18

# The five primes of XXH64.
_P1 = np.uint64(0x9E3779B185EBCA87)
_P2 = np.uint64(0xC2B2AE3D27D4EB4F)
_P3 = np.uint64(0x165667B19E3779F9)
_P4 = np.uint64(0x85EBCA77C2B2AE63)
_P5 = np.uint64(0x27D4EB2F165667C5)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of the session's Arrow batches.

    By default they grow to 64 MB, and an executor holds several off-heap copies of each.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES)


def sliced_udf(
    func: Callable[..., pa.Array], return_type: str, slice_size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to slices of bounded size.

    The UDF's first argument determines row sizes and must be a non-null string or array column.
    Also calls ``configure_arrow_batch_size`` on the active session.
    """
    configure_arrow_batch_size(SparkSession.active())

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            size_fn = (
                pc.list_value_length
                if pa.types.is_list(columns[0].type)
                else pc.binary_length
            )
            for rows in iter_slices(
                lengths_to_offsets(size_fn(columns[0]).to_numpy()), slice_size
            ):
                yield func(*(column[rows] for column in columns))

    return F.arrow_udf(process_batches, return_type)


def iter_slices(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Yield slices of ragged items totalling at most ``size`` elements, or one oversized item."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1, start + 1
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one index array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and offsets for a string array without nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from bytes and offsets without copying the bytes."""
    offsets_buffer = pa.array(offsets).cast(pa.int32()).buffers()[1]
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def decode_code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into Unicode code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)


def is_not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & (data - np.uint8(0x09) > 4)


def split_words(
    texts: pa.Array, is_word_byte: Callable[[np.ndarray], np.ndarray] = is_not_space
) -> tuple[pa.StringArray, np.ndarray]:
    """Return the words (byte runs matching ``is_word_byte``) and each text's offsets into them."""
    data, offsets = to_bytes(texts)
    in_word = is_word_byte(data)
    mid_word = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[:-1], in_word[1:], out=mid_word[1:-1])
    mid_word[offsets] = False
    starts = np.flatnonzero(in_word & ~mid_word[:-1])
    ends = np.flatnonzero(in_word & ~mid_word[1:])
    words = from_bytes(data[in_word], lengths_to_offsets(ends - starts + 1))
    return words, np.searchsorted(starts, offsets)


def hash_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Compute the XXH64 hash of each ``data[start:end]``.

    Spans under 32 bytes are grouped by length and hashed in vectorized batches, because per-call
    overhead would exceed the cost of hashing them.
    """
    hashes = np.empty(len(starts), np.uint64)
    lengths = np.minimum(ends - starts, 32).astype(np.uint8)
    spans_by_length = np.split(
        np.argsort(lengths, kind="stable"),
        np.bincount(lengths, minlength=33).cumsum()[:-1],
    )
    padded = data.tobytes() + bytes(8)
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    for length, spans in enumerate(spans_by_length[:32]):
        if len(spans):
            hashes[spans] = _short_xxh64(uint64_view, starts[spans], length, seed)
    long_spans = spans_by_length[32]
    bounds = zip(starts[long_spans].tolist(), ends[long_spans].tolist(), strict=True)
    hashes[long_spans] = np.fromiter(
        (xxhash.xxh64_intdigest(padded[a:b], seed) for a, b in bounds), "u8"
    )
    return hashes


def _short_xxh64(uint64_view: np.ndarray, starts: np.ndarray, length: int, seed: int):
    def rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
        return values << bits | values >> (64 - bits)

    state = np.full(len(starts), seed + length, np.uint64) + _P5
    for offset in range(0, length - 7, 8):
        state ^= rotate_left(uint64_view[starts + offset] * _P2, 31) * _P1
        state = rotate_left(state, 27) * _P1 + _P4
    tail = uint64_view[starts + length // 8 * 8]
    if length & 4:
        state = rotate_left(state ^ (tail & 0xFFFFFFFF) * _P1, 23) * _P2 + _P3
        tail >>= 32
    for _ in range(length & 3):
        state = rotate_left(state ^ (tail & 0xFF) * _P5, 11) * _P1
        tail >>= 8
    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32
