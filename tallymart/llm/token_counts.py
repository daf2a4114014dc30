"""Exact token counts without fully tokenizing each document.

A text's token count is the sum of its pre-tokens' token counts, and pre-tokens repeat heavily
across a corpus. Each distinct pre-token is therefore tokenized once, and the counts are joined to
each document's pre-token frequencies and summed.

Word frequencies are highly skewed, so the join is split in two. A bounded set of the most frequent
("shared") pre-tokens is joined map-side during the scan. The rest are rare and use a shuffle join.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.llm.buffers import (
    lengths_to_offsets,
    sliced_udf,
    iter_slices,
    to_bytes,
    to_list_array,
    to_struct_array,
    configure_arrow_batch_size,
)
from tallymart.llm.frames import flatten, pair_rows_with_value, sanitised_text
from tallymart.scratch import materialize

# Larger slices contain more repeated pre-tokens, which means fewer lookups and rows to aggregate.
_SLICE_BYTES = 1 << 22
# Maximum byte length of a shared pre-token. Bounds the size of the lookup table sent to every task.
_MAX_SHARED_LENGTH = 32
_SPLIT_SCHEMA = (
    "shared_tokens bigint, rare array<struct<pre_token: string, frequency: bigint>>"
)


class Tokenizer(Protocol):
    """Token counting interface for models from ``load_model`` or ``load_json_tokenizer``."""

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
        """Return the pre-tokens and each text's offsets into them. No token spans two pre-tokens."""

    def piece_counter(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a function that counts the tokens in each pre-token."""


def count_tokens(
    docs: DataFrame, model: Tokenizer, max_shared: int = 250_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, matching the model's native library.

    BOS and EOS tokens are not counted. ``max_shared`` caps the number of pre-tokens sent to every
    task and does not affect the counts.

    Null or empty text counts as 0, and text is never truncated. Duplicate rows and rows with null
    ids are preserved, other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select("doc_id", sanitised_text().alias("text"))
    vocabulary = materialize(build_pre_token_vocabulary(texts, model), "pre-tokens")
    shared = _select_most_frequent(vocabulary, max_shared)
    lookup_udf = sliced_udf(
        partial(_look_up_shared_counts, model, shared), _SPLIT_SCHEMA, _SLICE_BYTES
    )

    # Materialize so the non-deterministic row ids stay stable across reads and task retries.
    partial_counts = materialize(
        flatten(pair_rows_with_value(texts, lookup_udf("text"))).select(
            F.monotonically_increasing_id().alias("row_number"),
            "doc_id",
            F.octet_length("text").cast("bigint").alias("n_bytes"),
            "shared_tokens",
            "rare",
        ),
        "pre-token-frequencies",
    )
    rare_counts = (
        partial_counts.select("row_number", F.inline("rare"))
        .join(vocabulary.drop("frequency"), "pre_token")
        .groupBy("row_number")
        .agg(F.sum(F.col("frequency") * F.col("n_pieces")).alias("rare_tokens"))
    )
    return partial_counts.join(rare_counts, "row_number", "left").selectExpr(
        "doc_id", "n_bytes", "shared_tokens + coalesce(rare_tokens, 0) AS n_tokens"
    )


def build_pre_token_vocabulary(docs: DataFrame, model: Tokenizer) -> DataFrame:
    """Return each distinct ``pre_token`` with its corpus ``frequency`` and token count ``n_pieces``."""
    configure_arrow_batch_size(docs.sparkSession)
    frequency_schema = "pre_token string, frequency bigint"
    return (
        docs.select(sanitised_text())
        .mapInArrow(partial(_count_pre_tokens, model), frequency_schema)
        .groupBy("pre_token")
        .agg(F.sum("frequency").alias("frequency"))
        .mapInArrow(
            partial(_with_piece_counts, model), f"{frequency_schema}, n_pieces bigint"
        )
    )


def _select_most_frequent(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent short pre-tokens without sorting the vocabulary.

    Frequencies are bucketed on a log scale, two buckets per doubling, and only whole buckets are
    selected.
    """
    candidates = vocabulary.filter(F.octet_length("pre_token") <= _MAX_SHARED_LENGTH)
    frequency_bucket = F.floor(2 * F.log2("frequency"))
    histogram = sorted(
        candidates.groupBy(frequency_bucket).count().collect(), reverse=True
    )
    n_buckets = np.searchsorted(
        np.cumsum([size for _, size in histogram]), limit, "right"
    )
    selected = candidates.filter(
        frequency_bucket.isin([bucket for bucket, _ in histogram[:n_buckets]])
    )
    return selected.select("pre_token", "n_pieces").toArrow().combine_chunks()


def _count_pre_tokens(
    model: Tokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (texts,) in (batch.columns for batch in batches):
        for row_slice in iter_slices(to_bytes(texts)[1], _SLICE_BYTES):
            frequencies = model.pre_tokens(texts[row_slice])[0].value_counts()
            yield pa.record_batch(frequencies.flatten(), ["pre_token", "frequency"])


def _with_piece_counts(
    model: Tokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    count_pieces = model.piece_counter()
    for batch in batches:
        yield batch.append_column(
            "n_pieces", pa.array(count_pieces(batch["pre_token"]))
        )


def _look_up_shared_counts(
    model: Tokenizer, shared: pa.Table, texts: pa.Array
) -> pa.StructArray:
    """Return each text's token total for pre-tokens in ``shared`` and the frequencies of the rest."""
    pre_tokens, text_offsets = model.pre_tokens(texts)
    lookup_indices = (
        pc.index_in(pre_tokens, shared["pre_token"]).fill_null(-1).to_numpy()
    )
    cumulative_tokens = lengths_to_offsets(
        np.append(shared["n_pieces"].to_numpy(), 0)[lookup_indices]
    )

    rare_indices = np.flatnonzero(lookup_indices < 0)
    encoded = pre_tokens.take(rare_indices).dictionary_encode()
    text_indices = np.searchsorted(text_offsets, rare_indices, "right") - 1
    packed_keys, frequencies = np.unique(
        text_indices << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    rare_entries = to_struct_array(
        pre_token=encoded.dictionary.take(packed_keys & 0xFFFFFFFF),
        frequency=frequencies,
    )
    return to_struct_array(
        shared_tokens=np.diff(cumulative_tokens[text_offsets]),
        rare=to_list_array(
            rare_entries, np.searchsorted(packed_keys >> 32, np.arange(len(texts) + 1))
        ),
    )
