"""Check text counts against a Python reference, and test IQR bounds per language and source."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tallymart.llm import queries
from tallymart.llm.frames import sanitised_text
from tallymart.llm.quality_rules import (
    judge_documents,
    fit_iqr_bounds,
    sketch_signals,
    text_counts,
)
from tallymart.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    prose,
    split_words,
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def with_symbols(seed):
    return prose(seed).replace(" ", " | ")


def make_short_texts(size):
    """Yield distinct synthetic texts of 10 to 40 words, 7% intentionally corrupted with symbols."""
    rng = random.Random(0)
    vocabulary = sorted(set(split_words(prose(0, 5000))))
    for doc_id in range(size):
        words = rng.choices(vocabulary, k=rng.randint(10, 40))
        n_symbols = rng.randint(len(words) // 2, len(words)) if doc_id % 100 < 7 else 0
        yield " ".join(words) + "#" * n_symbols


def test_text_counts_match_reference(spark):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "#\n", "\n"], k=n)) for n in range(120)
    ]
    boundary_text = "a b c d e " * 2 + " ".join(map(str, range(40)))
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        boundary_text,
        "x " * 6,
        f"{prose(1, 30_000)}\n" * 3,
    ]
    results = index_by_id(judge_documents(documents(spark, texts), ["doc_id"]))
    for doc_id, text in enumerate(texts):
        assert results[doc_id].items() >= reference_counts(text).items()
        assert results[doc_id]["kept"] is not None
        assert not (results[doc_id]["base_failed"] and results[doc_id]["kept"])


def test_outlier_bounds_depend_on_source(spark):
    doubled_words = " ".join(f"{word} {word}" for word in split_words(prose(2)))
    groups = {
        ("en", "web"): [*map(prose, range(60)), with_symbols(1), doubled_words],
        ("en", "tables"): list(map(with_symbols, range(55))),
        (None, None): [
            prose(seed, 400).replace("a ", "a").replace("o ", "o") for seed in range(9)
        ],
        ("de", "big"): list(map(prose, range(70))),
        ("de", "tiny"): [with_symbols(7), with_symbols(8)],
    }
    rows = [(text, *group) for group, texts in groups.items() for text in texts]
    result_df = judge_documents(
        documents(spark, [(k, *row) for k, row in enumerate(rows)])
    )
    rejected = sorted(
        (row.source, row.outliers) for row in result_df.where("NOT kept").collect()
    )
    assert rejected == [
        ("tiny", ["symbols"]),
        ("tiny", ["symbols"]),
        ("web", ["stutter"]),
        ("web", ["symbols"]),
    ]


def test_duplicates_do_not_skew_outlier_bounds(spark):
    result_df = judge_documents(
        documents(spark, [*map(prose, range(60)), *[with_symbols(0)] * 300])
    )
    assert {
        doc_id for doc_id, is_kept in index_by_id(result_df, "kept").items() if is_kept
    } == set(range(60))


def test_sketches_deduplicate_by_text_not_by_counts(spark):
    texts = [f"{prose(0)} {k:03d}" for k in range(100)]
    counts_df = documents(spark, texts * 2).withColumn(
        "counts", text_counts(sanitised_text())
    )
    assert {row.documents for row in sketch_signals(counts_df).collect()} == {100}


def test_iqr_bounds_for_short_texts_are_stable_as_source_grows(spark):
    bounds_per_size = []
    for size in (10_000, 200_000):
        docs = documents(spark, make_short_texts(size), partitions=8)
        result_df = judge_documents(docs, ["doc_id"])
        assert result_df.where("kept = (doc_id % 100 < 7)").count() == 0
        counts_df = docs.withColumn("counts", text_counts(sanitised_text()))
        bounds_per_size.append(
            fit_iqr_bounds(sketch_signals(materialize(counts_df, "counts")))
            .first()
            .fences
        )
    small, large = bounds_per_size
    for signal, bounds in small.items():
        assert tuple(large[signal]) == pytest.approx(tuple(bounds), rel=0.05)


def test_merged_sketches_match_full_dataset_quartiles(spark):
    texts = [f"{prose(k, 100)} {'#' * (k * k // 40)}" for k in range(200)]
    counts_df = documents(spark, texts).withColumn(
        "counts", text_counts(sanitised_text())
    )
    sketches = [
        sketch_signals(counts_df.where(predicate))
        for predicate in ("doc_id < 70", "doc_id >= 70")
    ]
    merged_bounds = fit_iqr_bounds(sketches[0].union(sketches[1]), width=0).collect()
    assert merged_bounds == fit_iqr_bounds(sketch_signals(counts_df), width=0).collect()
    exact_q3 = np.quantile(
        [k * k // 40 / 101 for k in range(200)], 0.75, method="inverted_cdf"
    )
    assert merged_bounds[0].fences["symbols"].high == pytest.approx(exact_q3, rel=0.01)


def test_quality_query_separates_high_and_low_quality_without_python_udfs(
    spark, data_root
):
    verdicts_df = queries.quality_verdicts(spark, data_root / "sf0.01")
    assert not re.search(
        "Python|Arrow|Pandas", verdicts_df._jdf.queryExecution().toString()
    )
    labels_df = queries.read_table(spark, data_root / "sf0.01", "labels")
    labelled_pdf = (
        verdicts_df.where("NOT base_failed").join(labels_df, "doc_id").toPandas()
    )
    retention_rates = labelled_pdf.groupby("quality").kept.mean()
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.05
