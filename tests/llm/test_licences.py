"""Check the suffix automaton and base phrases against brute force, and test modified notices."""

import random
import re

import pytest

from tallymart.llm import queries
from tallymart.llm.licence_texts import NOTICES, LicenceTemplate
from tallymart.llm.licences import _SuffixAutomaton, scan_licences
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    index_by_id,
    documents,
    prose,
)

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
MIT_NOTICE = max((notice.text for notice in NOTICES if notice.label == "mit"), key=len)


def reference_base(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    return {
        "n_words": len(words),
        "n_base": len(matches),
        "first_word": min(matches, default=[None])[0],
        "last_word": max(matches, default=[None])[0],
        "base_labels": ",".join(sorted({label for _, label in matches})),
    }


def test_matching_statistics_match_brute_force():
    rng = random.Random(0)
    for _ in range(60):
        texts = ["".join(rng.choices("abc", k=rng.randint(2, 12))) for _ in range(4)]
        automaton = _SuffixAutomaton(
            [LicenceTemplate("x", " ".join(text)) for text in texts], 2
        )
        word_ids = {word: k for k, word in enumerate(automaton.vocabulary.to_pylist())}
        stream = "".join(rng.choices("abcd", [5, 5, 5, 1], k=50))
        actual = automaton.matching_statistics(
            [word_ids.get(word, -1) for word in stream]
        )
        assert [length for _, length in actual] == [
            max(
                n
                for n in range(end + 1)
                if any(stream[end - n : end] in text for text in texts)
            )
            for end in range(1, 51)
        ]


def test_base_phrase_positions_match_brute_force(spark):
    rng = random.Random(1)
    fragments = "CC |by-|BY\n|all rights |reserved.|reservedé |GNU |Lesser |general_public |License, "
    random_texts = [
        "".join(rng.choices(fragments.split("|"), k=n % 40)) for n in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "ends in cc",
        "by begins",
        *random_texts,
        f"{prose(0, 100_000)} CC-BY",
    ]
    results = index_by_id(scan_licences(documents(spark, texts, partitions=1)))
    for doc_id, text in enumerate(texts):
        assert results[doc_id].items() >= reference_base(text).items()
        assert set(results[doc_id]["base_labels"].split(",")) <= {
            "",
            *results[doc_id]["labels"].split(","),
        }


def test_detects_each_notice_with_its_label(spark):
    results = index_by_id(
        scan_licences(documents(spark, [f"{prose(1)} {n.text} x" for n in NOTICES]))
    )
    for doc_id, notice in enumerate(NOTICES):
        expected = {
            notice.label,
            *filter(None, results[doc_id]["base_labels"].split(",")),
        }
        assert (
            set(results[doc_id]["labels"].split(",")),
            results[doc_id]["score"],
        ) == (expected, 1.0)


def test_matches_are_chained_across_edits_but_only_in_order(spark):
    # The notice is intentionally corrupted.
    edited = MIT_NOTICE.replace("any person", "anyone at Example Ltd").replace(
        "merge, publish, ", ""
    )
    words = MIT_NOTICE.split()
    reordered = " ".join(words[35:] + words[:35])
    with_gap = " ".join([*words[:35], prose(0), *words[35:]])
    results = index_by_id(
        scan_licences(
            documents(
                spark, [f"a b {edited}", reordered, with_gap, f"{MIT_NOTICE} " * 2]
            )
        )
    )

    (span,) = results[0]["spans"]
    assert (span["label"], span["first_word"]) == ("mit", 2)
    assert span["last_word"] == results[0]["n_words"] - 1
    assert span["covered"] == span["template_last"] + 1 - 4
    assert results[0]["score"] == pytest.approx(1 - 4 / (span["template_last"] + 1))
    assert results[1]["labels"] == results[2]["labels"] == ""
    assert [span["coverage"] for span in results[3]["spans"]] == [1.0, 1.0]


def test_licence_query_matches_reference_on_sample_corpus(spark, data_root):
    texts = index_by_id(
        queries.read_table(spark, data_root / "sf0.01", "documents"), "text"
    )
    results = index_by_id(queries.licence_findings(spark, data_root / "sf0.01"))
    for doc_id, text in texts.items():
        assert results[doc_id].items() >= reference_base(text).items()
        assert ("mit" in results[doc_id]["labels"]) == ("the MIT License" in text)
