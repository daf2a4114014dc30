"""Check multiset fingerprints against a Python reference and verify their additive properties."""

import hashlib
import random
import re
import struct

import pytest
import xxhash
from pyspark.sql import functions as F

from tallymart.llm import multiset_hash
from tallymart.llm.multiset_hash import (
    fingerprint,
    fingerprint_documents,
    estimate_cosine_similarity,
    to_hex,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    prose,
    split_words,
)
from tests.support import make_df


def reference_fingerprint(text):
    lanes = [0] * 128
    for line in filter(None, (text or "").split("\n")):
        for lane, value in enumerate(
            struct.unpack(">16I", hashlib.sha512(line.encode()).digest())
        ):
            lanes[lane] += value
        words = split_words(
            re.sub("[\u0e00-\u0e7f\u3040-\u30ff\u3400-\u9fff]", r" \g<0> ", line)
        )
        for i in range(len(words)):
            shingle_hash = 42
            for word in words[max(i - 2, 0) : i + 1]:
                shingle_hash = xxhash.xxh64_intdigest(word.encode(), shingle_hash)
            lane, is_negative = divmod(
                int.from_bytes(shingle_hash.to_bytes(8), signed=True) % 224, 2
            )
            lanes[16 + lane] += -1 if is_negative else 1
    return "".join(f"{lane % 2**32:08x}" for lane in lanes)


def mean_similarity(spark, rows):
    pairs_df = make_df(spark, "kind bigint, a string, b string", rows)
    similarity = estimate_cosine_similarity(
        fingerprint(F.col("a")), fingerprint(F.col("b"))
    )
    return dict(pairs_df.groupBy("kind").agg(F.avg(similarity)).collect())


def test_fingerprints_match_reference_without_python_udfs(spark):
    texts = [*EDGE_CASE_TEXTS, prose(0, 100_000), "a\nb", "b\n\na\n", "a\nb\nb", "ab"]
    fingerprints_df = fingerprint_documents(documents(spark, texts))
    assert not re.search(
        "EvalPython|InArrow|InPandas", fingerprints_df._jdf.queryExecution().toString()
    )
    actual = index_by_id(fingerprints_df, "fingerprint")
    assert actual == {
        doc_id: reference_fingerprint(text) for doc_id, text in enumerate(texts)
    }
    *_, original, reordered, repeated, concatenated = (
        actual[doc_id] for doc_id in range(len(texts))
    )
    assert original == reordered and len({original, repeated, concatenated}) == 3


def test_stored_fingerprint_updates_incrementally(spark):
    stored_df = make_df(
        spark, "digits string", [(reference_fingerprint("a\nb\nc\nb"),)]
    )
    vector = multiset_hash.subtract_paragraphs(
        multiset_hash.from_hex(F.col("digits")), F.lit("b\nc")
    )
    updated = multiset_hash.inserted(vector, F.lit("d"))
    assert stored_df.select(to_hex(updated)).first()[0] == reference_fingerprint(
        "d\na\nb"
    )


def test_lanes_wrap_on_overflow(spark):
    boundary_vector = multiset_hash.from_hex(F.lit("7fffffff80000000" * 64))
    updated = multiset_hash.from_hex(
        to_hex(multiset_hash.inserted(boundary_vector, F.lit("a")))
    )
    assert (
        spark.range(1)
        .select(
            multiset_hash.subtract_paragraphs(updated, F.lit("a")) == boundary_vector
        )
        .first()[0]
    )


def test_group_fingerprint_matches_combined_texts(spark):
    rows = [(1, "a\nb", "en", None), (1, "a\nb", "en", None), (2, None, "en", "s")]
    actual = dict(
        multiset_hash.fingerprint_groups(documents(spark, rows), ["source"]).collect()
    )
    assert actual == {None: reference_fingerprint("b\nb\na\na"), "s": "0" * 1024}


def test_similarity_tracks_paragraph_overlap(spark):
    rng = random.Random(0)

    def make_pair(overlap):
        lines = [str(rng.random()) for _ in range(20 - overlap)]
        return overlap, "\n".join(lines[:10]), "\n".join(lines[-10:])

    rows = [make_pair(overlap) for overlap in (0, 5, 9, 10) for _ in range(40)]
    rows += [(-1, "", "x"), (-2, "", None)]
    means = mean_similarity(spark, rows)
    assert means == pytest.approx(
        {-2: 1, -1: 0, 0: 0.05, 5: 0.5, 9: 0.9, 10: 1}, abs=0.05
    )


@pytest.mark.parametrize("space", [" ", ""])
def test_similarity_tracks_word_overlap_within_paragraph(spark, space):
    rng = random.Random(0)

    def make_pair(overlap):
        words = [chr(0x4E00 + rng.randrange(2000)) for _ in range(200 - overlap)]
        words = [f"w{ord(word)}" for word in words] if space else words
        return overlap, space.join(words[:100]), space.join(words[-100:])

    means = mean_similarity(
        spark, [make_pair(overlap) for overlap in (0, 50, 90) for _ in range(40)]
    )
    assert means == pytest.approx({0: 0.04, 50: 0.48, 90: 0.88}, abs=0.05)


def test_fingerprints_are_whitespace_sensitive(spark):
    texts = ["a b", "a  b", "a b ", "a\tb", " ", "\t", ""]
    fingerprints = index_by_id(
        fingerprint_documents(documents(spark, texts), lanes=17), "fingerprint"
    )
    assert len(set(fingerprints.values())) == len(texts)
    with pytest.raises(ValueError, match="lanes"):
        fingerprint(F.col("text"), lanes=16)
