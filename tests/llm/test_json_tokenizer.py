"""Compare ``.json`` tokenizer token counts with the tokenizers library run on full texts."""

import os
import random
from pathlib import Path

import pytest
from tokenizers import AddedToken, Tokenizer

from tallymart.llm.json_tokenizer import load_json_tokenizer
from tallymart.llm.token_counts import count_tokens
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import to_row_multiset


def get_tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def scrambled(seed):
    rng = random.Random(seed)
    fragments = [
        *"     \n\r\t\x1c\x85\xa0 　́.,'sé1Σ語🙂",
        "the",
        "'ll",
        "<|endoftext|>",
    ]
    return "".join(rng.choices(fragments, k=rng.randint(1, 60)))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_counts_match_tokenizers_library(spark, name):
    texts = [*EDGE_CASE_TEXTS, prose(0, 20_000), *map(scrambled, range(2000))]
    counts_df = count_tokens(
        documents(spark, texts), load_json_tokenizer(get_tokenizer_path(name)), 200
    )
    hf_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(hf_tokenizer.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in enumerate(text or "" for text in texts)
    ]
    assert to_row_multiset(counts_df) == to_row_multiset(expected)


def test_token_counts_ignore_truncation_and_padding_settings(spark, tmp_path):
    hf_tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    hf_tokenizer.enable_truncation(2)
    hf_tokenizer.enable_padding(length=9)
    hf_tokenizer.save(str(tmp_path / "padded.json"))
    tokenizer = load_json_tokenizer(tmp_path / "padded.json")
    counts_df = count_tokens(documents(spark, ["a.b.c d", None]), tokenizer)
    assert to_row_multiset(counts_df, "doc_id", "n_tokens") == to_row_multiset(
        [(0, 6), (1, 0)]
    )


@pytest.mark.parametrize("token", ["New York", AddedToken("<mask>", rstrip=True)])
def test_rejects_tokens_that_cross_word_boundaries(tmp_path, token):
    hf_tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    hf_tokenizer.add_tokens([token])
    hf_tokenizer.save(str(tmp_path / "spanning.json"))
    with pytest.raises(ValueError, match="end where words end"):
        load_json_tokenizer(tmp_path / "spanning.json")
