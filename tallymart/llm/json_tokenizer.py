"""Load a ``tokenizers`` JSON file and split text into pre-tokens that it never merges."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallymart.llm.buffers import from_bytes, to_bytes

# Lookup mask of the bytes that can end a UTF-8 whitespace character; the highest is U+3000.
_MAY_END_SPACE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)
_PROBE_TEXT = "It's of the  same 12 345, \t(é É) 語  \n\n in a . end "


@dataclass(frozen=True)
class JsonTokenizer:
    """Serialized tokenizer sent to tasks; its size is bounded by the vocabulary."""

    serialized: str

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
        """Split before each space that follows a word; return pre-tokens and per-text offsets."""
        data, offsets = to_bytes(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == ord(" ")) & ~_MAY_END_SPACE.take(data[:-1])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return from_bytes(data, boundaries), np.searchsorted(boundaries, offsets)

    def piece_counter(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a function that counts the tokens in each pre-token."""
        tokenizer = Tokenizer.from_str(self.serialized)

        def count_tokens(pre_tokens: pa.Array) -> np.ndarray:
            # Avoid the library's batch API, which would start one thread per core in every task.
            encodings = (
                tokenizer.encode(p, add_special_tokens=False)
                for p in pre_tokens.to_pylist()
            )
            return np.fromiter(map(len, encodings), np.int64)

        return count_tokens


def load_json_tokenizer(path: str) -> JsonTokenizer:
    """Load a tokenizer on the driver, with truncation, padding and dropout disabled.

    Special strings in a text encode to one token each, as is the library's default. Raises
    ``ValueError`` if a probe text encodes differently as a whole than as separate pre-tokens, for
    example when tokens span words.
    """
    config = json.loads(Path(path).read_bytes()) | {"truncation": None, "padding": None}
    config["model"].pop("dropout", None)
    json_tokenizer = JsonTokenizer(json.dumps(config))

    tokenizer = Tokenizer.from_str(json_tokenizer.serialized)
    probe = _PROBE_TEXT + "".join(
        f"{added['content']}  a " for added in config["added_tokens"]
    )
    pre_tokens = json_tokenizer.pre_tokens(pa.array([probe]))[0].to_pylist()
    whole, *parts = (
        tokenizer.encode(t, add_special_tokens=False) for t in [probe, *pre_tokens]
    )
    if whole.ids != [token_id for part in parts for token_id in part.ids]:
        raise ValueError("need a tokenizer whose tokens end where words end")
    return json_tokenizer
