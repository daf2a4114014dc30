"""Format conversations as training text with a loss mask.

Conversations are rendered in batches: offsets are computed from the segment lengths, then markers,
roles and texts are scattered into a single buffer that backs the output column.
"""

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.llm.buffers import (
    from_bytes,
    lengths_to_offsets,
    concat_ranges,
    sliced_udf,
    to_bytes,
    to_list_array,
    to_struct_array,
)
from tallymart.llm.frames import sanitised_text

_ESCAPE = "\\"
_TURNS_PER_SLICE = 1024
_FORMATTED_SCHEMA = (
    "n_turns bigint, text string, loss_spans array<struct<start: bigint, stop: bigint>>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format in which each turn is ``turn_start``, role, ``role_end``, text and ``turn_end``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of each marker and ``reserved`` string. This prevents a text from injecting another
    turn or a special token.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "<unk>",
        "[INST]",
        "[/INST]",
        "<|endoftext|>",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        for control in self.controls:
            suffixes = tuple(control[i:] for i in range(1, len(control)))
            has_overlap = any(other.startswith(suffixes) for other in self.controls)
            is_substring = sum(control in other for other in self.controls) > 1
            if not suffixes or _ESCAPE in control or has_overlap or is_substring:
                raise ValueError(
                    f"control string {control!r} cannot be escaped unambiguously"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, texts: pa.Array) -> pa.Array:
        """Escape all backslashes and control strings in the texts."""
        texts = pc.replace_substring(texts, _ESCAPE, 2 * _ESCAPE)
        for control in self.controls:
            texts = pc.replace_substring(
                texts, control, control[0] + _ESCAPE + control[1:]
            )
        return texts

    def unescape(self, text: str) -> str:
        """Reverse ``escape`` for a single role or text."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into one ``(role, text)`` pair per turn."""
        turns = (
            turn.removeprefix(self.turn_start)
            for turn in formatted.split(self.turn_end)[:-1]
        )
        fields = (turn.split(self.role_end) for turn in turns)
        return [(self.unescape(role), self.unescape(text)) for role, text in fields]


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one row per conversation.

    Returns ``conv_id``, ``part``, ``n_turns``, ``text`` and ``loss_spans``, which holds the
    ``[start, stop)`` code point range of each text from a trained role. A conversation whose turn
    count or turn numbers exceed ``turns_per_part`` is split into several rows, to be read in
    ``part`` order. It therefore need not fit in one row, and its turns are spread across tasks.

    Turns are ordered by number (nulls first), then by role and text; duplicate rows are kept. Null
    roles and texts become empty strings, texts are never truncated, and rows with a null
    ``conv_id`` form one conversation. Other columns are ignored. Empty input gives empty output.
    """
    sanitised_df = turns.select(
        "conv_id",
        "turn",
        F.expr(f"greatest(turn div {turns_per_part}, 0) AS block"),
        F.coalesce(F.make_valid_utf8("role"), F.lit("")).alias("role"),
        sanitised_text().alias("text"),
    )
    turn_window = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    parts_df = (
        sanitised_df.withColumn("place", F.row_number().over(turn_window) - 1)
        .groupBy("conv_id", "block", F.expr(f"place div {turns_per_part} AS overflow"))
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias(
                "turns"
            )
        )
    )
    render_udf = sliced_udf(
        partial(_render_conversations, template), _FORMATTED_SCHEMA, _TURNS_PER_SLICE
    )
    part = F.struct("block", "overflow").alias("part")
    formatted_df = parts_df.select(
        "conv_id", part, render_udf("turns").alias("formatted")
    )
    return formatted_df.select("conv_id", "part", "formatted.*")


def _render_conversations(
    template: ChatTemplate, conversations: pa.ListArray
) -> pa.StructArray:
    turns = conversations.flatten()
    conv_offsets = lengths_to_offsets(pc.list_value_length(conversations).to_numpy())
    segments = [
        pa.repeat(template.turn_start, len(turns)),
        template.escape(turns.field("role")),
        pa.repeat(template.role_end, len(turns)),
        template.escape(turns.field("text")),
        pa.repeat(template.turn_end, len(turns)),
    ]
    stride, text_index = len(segments), 3

    def compute_offsets(length_fn) -> np.ndarray:
        return lengths_to_offsets(
            np.column_stack([length_fn(segment) for segment in segments]).ravel()
        )

    byte_offsets = compute_offsets(pc.binary_length)
    char_offsets = compute_offsets(pc.utf8_length)
    output = np.frombuffer(pa.allocate_buffer(byte_offsets[-1]), np.uint8)
    for segment_index, (data, offsets) in enumerate(map(to_bytes, segments)):
        output[
            concat_ranges(byte_offsets[segment_index:-1:stride], np.diff(offsets))
        ] = data

    is_trained_role = pc.is_in(
        turns.field("role"), pa.array(template.trained_roles, pa.string())
    )
    loss_turns = np.flatnonzero(is_trained_role.to_numpy(zero_copy_only=False))
    conv_starts = np.repeat(
        char_offsets[stride * conv_offsets[:-1]], np.diff(conv_offsets)
    )
    spans = to_struct_array(
        start=char_offsets[stride * loss_turns + text_index] - conv_starts[loss_turns],
        stop=char_offsets[stride * loss_turns + text_index + 1]
        - conv_starts[loss_turns],
    )
    return to_struct_array(
        n_turns=np.diff(conv_offsets),
        text=from_bytes(output, byte_offsets[stride * conv_offsets]),
        loss_spans=to_list_array(spans, np.searchsorted(loss_turns, conv_offsets)),
    )
