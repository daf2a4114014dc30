"""Tests for the quality and toxicity models: numerical correctness and held-out accuracy."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallymart.llm import queries, string_kernel
from tallymart.llm.fitting import minimise
from tallymart.llm.ordinal_quality import fit_ordinal_model, grade_documents
from tallymart.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.support import index_by_id, documents, prose
from tests.support import make_df

# These insults are only used in synthetic sentences.
INSULTS = ("nitwit", "blockhead", "dunce", "imbecile")


def reference_kernel(left, right):
    def get_subsequence_weights(word):
        padded, weights = b"^" + word + b"^", Counter()
        for length in string_kernel.SUBSEQUENCE_LENGTHS:
            for indices in combinations(range(len(padded)), length):
                if (
                    skipped := indices[-1] - indices[0] + 1 - length
                ) <= string_kernel.MAX_SKIPPED_BYTES:
                    weights[bytes(padded[i] for i in indices)] += (
                        string_kernel.DECAY**skipped
                    )
        return weights

    a = get_subsequence_weights(left)
    b = get_subsequence_weights(right)
    return (
        sum(a[key] * b[key] for key in a)
        / math.hypot(*a.values())
        / math.hypot(*b.values())
    )


@pytest.fixture(scope="module")
def insult_model(spark):
    texts = [
        f"{prose(k, 6)} {INSULTS[k % 4] if k < 60 else ''} {prose(-k, 5)}"
        for k in range(500)
    ]
    labels_df = make_df(
        spark, "doc_id bigint, toxic bigint", [(k, int(k < 60)) for k in range(500)]
    )
    return fit_toxicity_model(documents(spark, texts), labels_df)


def test_optimiser_minimises_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        gradient = [2 * (x - 1) - 400 * x * (y - x * x), 200 * (y - x * x)]
        return (x - 1) ** 2 + 100 * (y - x * x) ** 2, np.array(gradient)

    assert minimise(rosenbrock, np.zeros(2)) == pytest.approx([1, 1], abs=1e-3)


def test_kernel_matrix_matches_reference():
    words = [
        word.encode()
        for word in ("a", "banana", "ban-ana", "bandana", "ananas", "größe")
    ]
    actual = string_kernel.compute_kernel_matrix(pa.array(words), pa.array(words[1:]))
    expected = [
        [reference_kernel(word, landmark) for landmark in words[1:]] for word in words
    ]
    assert actual == pytest.approx(np.array(expected), abs=1e-6)


def test_detects_obfuscated_insults_without_false_positives(spark, insult_model):
    obfuscated = [
        "NITWIT!",
        "n.i.t.w.i.t",
        "d u n c e",
        "blockxhead",
        "imbeciile",
        "du-nce",
    ]
    obfuscated += ["\u200b".join("dunce"), "nit·wit", "bloxckhxead"]
    texts = [
        f"{prose(k + 900, 4)} {word} {prose(k + 800, 4)}"
        for k, word in enumerate(obfuscated)
    ]
    texts += [prose(seed, 5 + seed % 90) for seed in range(1000, 1200)]
    predictions = index_by_id(
        score_toxicity(documents(spark, texts), insult_model), "predicted"
    )
    assert {doc_id for doc_id, toxic in predictions.items() if toxic} == set(
        range(len(obfuscated))
    )


def test_detects_insult_at_end_of_long_text(spark, insult_model):
    long_text = prose(0, 20_000)
    texts = [long_text, f"{long_text} nitwit", None, "", "?!"]
    scores = index_by_id(score_toxicity(documents(spark, texts), insult_model), "score")
    assert scores[0] < 0.3 <= scores[1] <= 1
    assert scores[2] == scores[3] == scores[4] == 0


def test_surrounding_clean_text_does_not_dilute_toxicity_score(spark, insult_model):
    clean_texts = [prose(0, n_words) for n_words in (1_000, 20_000, 300_000)]
    templates = ("nitwit {0}", "{0} nitwit {0}", "{0} nitwit", "{0} blockxhead {0}")
    texts = [
        *clean_texts,
        *(template.format(text) for template in templates for text in clean_texts),
    ]
    results = index_by_id(score_toxicity(documents(spark, texts), insult_model))
    assert [results[doc_id]["predicted"] for doc_id in range(15)] == [0] * 3 + [1] * 12
    for shortest_id in range(3, 15, 3):
        assert results[shortest_id + 2]["score"] == pytest.approx(
            results[shortest_id]["score"], abs=0.02
        )


def test_duplicate_toxic_texts_do_not_make_benign_words_toxic(spark):
    toxic_texts = [f"{prose(k, 9)} nitwit" for k in range(30)] + [
        f"{prose(0)} zucchini nitwit"
    ] * 40
    texts = toxic_texts + [prose(k, 40) for k in range(100, 400)]
    labels_df = make_df(
        spark, "doc_id bigint, toxic bigint", [(k, int(k < 70)) for k in range(370)]
    )
    model = fit_toxicity_model(documents(spark, texts), labels_df)
    benign_margin, insult_margin = model.margins(pa.array([b"zucchini", b"nitwit"]))
    assert benign_margin < 0 < insult_margin


def test_ordinal_model_recovers_five_ordered_grades(spark):
    def make_graded_text(seed):
        rng = random.Random(seed)
        markers = rng.choices(["lucid", "spam$$"], [seed % 5, 4 - seed % 5], k=60)
        return f"{prose(seed, 40)} {' and '.join(markers)}"

    docs = documents(spark, list(map(make_graded_text, range(600))))
    labels_df = docs.where("doc_id < 400").selectExpr("doc_id", "doc_id % 5 AS grade")
    model = fit_ordinal_model(docs, labels_df, grades=5, max_per_grade=60)
    assert (np.diff(model.thresholds) > 0).all()
    graded_pdf = grade_documents(
        docs.where("doc_id >= 400"), model, min_grade=3
    ).toPandas()
    assert (graded_pdf.expected_grade - graded_pdf.doc_id % 5).abs().mean() < 0.3
    assert (graded_pdf.kept == (graded_pdf.doc_id % 5 >= 3)).mean() > 0.93


@pytest.mark.parametrize(
    "labels", [[], [(0, None), (None, 1), (1, 7)], [(0, 0), (0, 0), (2, 0)]]
)
def test_degenerate_labels_yield_no_toxic_predictions_and_valid_grades(spark, labels):
    docs = documents(spark, [prose(0), prose(1), None])
    labels_df = make_df(spark, "doc_id bigint, toxic bigint", labels)
    scored_df = score_toxicity(docs, fit_toxicity_model(docs, labels_df))
    assert set(index_by_id(scored_df, "predicted").values()) == {0}
    model = fit_ordinal_model(
        docs, labels_df.withColumn("grade", F.col("toxic")), grades=3
    )
    assert all(
        0 <= x <= 2
        for x in index_by_id(grade_documents(docs, model), "expected_grade").values()
    )


def held_out(spark, data_dir, query):
    labels_df = queries.read_table(spark, data_dir, "labels")
    return query(spark, data_dir).where("held_out").join(labels_df, "doc_id").toPandas()


def test_toxicity_on_held_out_documents(spark, data_root):
    pdf = held_out(spark, data_root / "sf0.1", queries.toxicity_scores)
    assert pdf.predicted[pdf.toxic == 1].mean() > 0.85
    assert pdf.predicted[pdf.toxic == 0].mean() < 0.02


def test_quality_on_held_out_documents(spark, data_root):
    pdf = held_out(spark, data_root / "sf0.1", queries.quality_grades)
    assert (pdf.kept == (pdf.quality == 1)).mean() > 0.97
    mean_grades = pdf.groupby(pdf.quality * (2 - pdf.toxic)).expected_grade.mean()
    assert mean_grades[0] < 0.5 < mean_grades[1] < mean_grades[2]
