"""Check token encoding, decoding and counting against SentencePiece and a reference BPE."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tallymart.llm import queries
from tallymart.llm.merge_dropout import (
    decode_documents,
    encode_documents,
    hash_merge_candidate,
)
from tallymart.llm.token_counts import count_tokens, build_pre_token_vocabulary
from tests.llm.support import EDGE_CASE_TEXTS, index_by_id, documents, prose
from tests.support import to_row_multiset


def scrambled(seed):
    rng = random.Random(seed)
    return "".join(rng.choices("   \n\r;){eethinoasé.,=-01語🙂", k=rng.randint(1, 120)))


TEXTS = [*EDGE_CASE_TEXTS, *map(prose, range(10)), *map(scrambled, range(200))]


def reference_bpe_dropout(model, text, doc_seed, dropout):
    """Encode the full text with BPE-dropout, applying one merge at a time."""
    prefixed = f" {text}" if text else ""
    piece_ids = model.pieces
    symbols = [
        (len(prefixed[:i].encode()), symbol) for i, symbol in enumerate(prefixed)
    ]
    while candidates := [
        (-model.scores[piece_ids[left + right]], i)
        for i, ((offset, left), (_, right)) in enumerate(pairwise(symbols))
        if left + right in piece_ids
        and hash_merge_candidate(
            doc_seed + offset, piece_ids[left] << 32 | piece_ids[right]
        )
        >= dropout * 2**32
    ]:
        i = min(candidates)[1]
        symbols[i : i + 2] = [(symbols[i][0], symbols[i][1] + symbols[i + 1][1])]
    ids_per_symbol = (
        [piece_ids[s]] if s in piece_ids else model.byte_ids[list(s.encode())]
        for _, s in symbols
    )
    return [token_id for token_ids in ids_per_symbol for token_id in token_ids]


def test_token_ids_match_sentencepiece_without_dropout(spark, piece_model, library):
    texts = [*TEXTS, prose(0, 120_000)]
    actual = index_by_id(
        encode_documents(documents(spark, texts), piece_model, dropout=0), "token_ids"
    )
    assert actual == {k: library.encode(text or "") for k, text in enumerate(texts)}


@pytest.mark.parametrize("dropout", [0.25, 1.0])
def test_dropout_matches_reference_bpe_with_same_seed(spark, piece_model, dropout):
    texts = [text and text[-150:] for text in TEXTS]
    docs = documents(spark, texts).withColumn("key", F.xxhash64(F.lit(5), "doc_id"))
    for row in encode_documents(docs, piece_model, dropout, seed=5).collect():
        assert row.token_ids == reference_bpe_dropout(
            piece_model, row.text, row.key % 2**64, dropout
        )


def test_encoding_round_trips_with_dropout(spark, piece_model, library):
    texts = [*TEXTS, "▁a mark ▁▁ in the text▁"]
    encoded_df = encode_documents(documents(spark, texts), piece_model, dropout=0.3)
    for row in decode_documents(encoded_df.drop("text"), piece_model).collect():
        assert row.text == library.decode(row.token_ids) == (texts[row.doc_id] or "")
        assert row.round_trip and row.n_tokens == len(row.token_ids)


def test_segmentations_vary_by_seed_and_id_but_not_by_partition(spark, piece_model):
    def get_token_ids(seed, partitions):
        docs = documents(spark, [prose(1)] * 4, partitions)
        return index_by_id(encode_documents(docs, piece_model, seed=seed), "token_ids")

    baseline = get_token_ids(0, 1)
    assert baseline == get_token_ids(0, 4) != get_token_ids(1, 1)
    assert len(set(map(tuple, baseline.values()))) == 4


def test_decoding_skips_null_special_and_out_of_range_ids(spark, piece_model, library):
    word_ids = library.encode("word")
    lead_byte_id = int(piece_model.byte_ids[0xE3])
    rows = [
        (0, None),
        (1, []),
        (2, [1, *word_ids, None, -4, 10**6, 2]),
        (3, [lead_byte_id]),
    ]
    encoded_df = spark.createDataFrame(rows, "doc_id bigint, token_ids array<bigint>")
    actual = index_by_id(decode_documents(encoded_df, piece_model), "text")
    assert actual == {0: "", 1: "", 2: "word", 3: "�"}


@pytest.mark.parametrize("max_shared", [0, 40, 250_000])
def test_token_counts_match_sentencepiece_for_any_join_split(
    spark, piece_model, library, max_shared
):
    texts = [*TEXTS, "▁a mark ▁▁ in the text▁", "\U0010ffff", prose(0, 20_000)]
    counts_df = count_tokens(documents(spark, texts), piece_model, max_shared)
    indexed_texts = enumerate(text or "" for text in texts)
    assert to_row_multiset(counts_df) == to_row_multiset(
        [(k, len(t.encode()), len(library.encode(t))) for k, t in indexed_texts]
    )


def test_vocabulary_has_one_row_per_pre_token(spark, piece_model):
    vocabulary_df = build_pre_token_vocabulary(
        documents(spark, ["the cat\nthe", "the the"]), piece_model
    )
    assert to_row_multiset(vocabulary_df) == to_row_multiset(
        [(" the", 3, 1), (" cat", 1, 1), ("\n", 1, 1), ("the", 1, 1)]
    )


def test_token_queries_match_sentencepiece_on_sample_corpus(spark, data_root, library):
    data_dir = data_root / "sf0.001"
    texts = index_by_id(queries.read_table(spark, data_dir, "documents"), "text")
    expected_counts = {
        doc_id: len(library.encode(text)) for doc_id, text in texts.items()
    }
    actual = to_row_multiset(
        queries.document_tokens(spark, data_dir), "doc_id", "n_tokens", "over_limit"
    )
    assert actual == to_row_multiset(
        [(doc_id, count, count > 4096) for doc_id, count in expected_counts.items()]
    )
    encodings = index_by_id(queries.dropout_encodings(spark, data_dir), "token_ids")
    assert {
        doc_id: library.decode(token_ids) for doc_id, token_ids in encodings.items()
    } == texts
