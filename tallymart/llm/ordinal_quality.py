"""An ordinal quality classifier: cumulative-link regression on hashed text features.

A single weight vector scores each text, and ordered thresholds map the score to grades:
P(grade >= k) = sigmoid(score - threshold k) (McCullagh, "Regression models for ordinal data",
1980).

Each word contributes whole-word, prefix and suffix features. All words that repeat the preceding
word share one whole-word feature. Feature values are square roots of relative frequencies, which
normalises for text length. Scoring is a single pass with no shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.llm.buffers import (
    hash_spans,
    offsets_to_parent_indices,
    sliced_udf,
    split_words,
    to_bytes,
    to_list_array,
    to_struct_array,
)
from tallymart.llm.fitting import minimise, sigmoid
from tallymart.llm.frames import (
    flatten,
    sample_per_class,
    pair_rows_with_value,
    sanitised_text,
)

_PREFIX_BYTES = 5
_SUFFIX_BYTES = 2


@dataclass(frozen=True)
class OrdinalModel:
    """One weight per hash bucket, and increasing thresholds for grades 1 and above."""

    weights: np.ndarray
    thresholds: np.ndarray


def fit_ordinal_model(
    docs: DataFrame,
    ratings: DataFrame,
    grades: int,
    max_per_grade: int = 1000,
    buckets: int = 1 << 17,
    ridge: float = 0.01,
    seed: int = 0,
) -> OrdinalModel:
    """Fit the model on a stratified sample of at most ``max_per_grade`` documents per ``grade``.

    Grades start at 0, and the sample is reweighted to match their distribution in ``ratings``. Null
    and out-of-range grades are ignored. If a document has several ratings, the highest is used.
    With no ratings, all texts get the same score.
    """
    if grades < 2:
        raise ValueError("need at least two grades")
    labels = ratings.select("doc_id", F.col("grade").alias("label"))
    features_udf = sliced_udf(
        partial(_extract_feature_lists, buckets),
        "bucket array<int>, value array<float>",
    )
    sample = (
        sample_per_class(docs, labels, grades, max_per_grade, seed)
        .select("doc_id", "label", "weight", features_udf("text").alias("features"))
        .select("doc_id", "label", "weight", "features.*")
        .toArrow()
        .sort_by("doc_id")
    )
    return _fit_on_sample(sample, grades, buckets, ridge)


def grade_documents(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (P(grade >= ``min_grade``)) and ``kept``.

    ``kept`` is true when the tail probability is at least ``min_probability``. Null and empty texts
    get grade 0 with probability 1. Texts are never truncated, duplicate rows get identical results,
    and empty input produces empty output.
    """
    if not 1 <= min_grade <= len(model.thresholds):
        raise ValueError(f"min_grade must lie between 1 and {len(model.thresholds)}")
    predict = partial(_predict_grades, model, min_grade, min_probability)
    grade_udf = sliced_udf(
        predict, "expected_grade double, tail_probability double, kept boolean"
    )
    return flatten(pair_rows_with_value(docs, grade_udf(sanitised_text())))


def _extract_features(
    buckets: int, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse feature matrix in COO format: text indices, buckets and values."""
    words, text_offsets = split_words(pc.ascii_lower(texts))
    data, offsets = to_bytes(words)
    starts = offsets[:-1]
    ends = offsets[1:]
    word_to_text = offsets_to_parent_indices(text_offsets)
    word_hashes = hash_spans(data, starts, ends, seed=0)
    word_hashes[1:][
        (word_hashes[1:] == word_hashes[:-1]) & (word_to_text[1:] == word_to_text[:-1])
    ] = 0
    prefix_hashes = hash_spans(
        data, starts, np.minimum(starts + _PREFIX_BYTES, ends), seed=1
    )
    suffix_hashes = hash_spans(
        data, np.maximum(ends - _SUFFIX_BYTES, starts), ends, seed=2
    )

    bucket_idx = (
        np.stack([word_hashes, prefix_hashes, suffix_hashes]) % buckets
    ).astype(np.int64)
    entries, counts = np.unique(word_to_text << 32 | bucket_idx, return_counts=True)
    text_idx = entries >> 32
    return (
        text_idx,
        entries & 0xFFFFFFFF,
        np.sqrt(counts / (len(bucket_idx) * np.diff(text_offsets)[text_idx])),
    )


def _extract_feature_lists(buckets: int, texts: pa.Array) -> pa.StructArray:
    text_idx, bucket_idx, values = _extract_features(buckets, texts)
    offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    return to_struct_array(
        bucket=to_list_array(bucket_idx.astype(np.int32), offsets),
        value=to_list_array(values.astype(np.float32), offsets),
    )


def _predict_grades(
    model: OrdinalModel, min_grade: int, min_probability: float, texts: pa.Array
):
    text_idx, bucket_idx, values = _extract_features(len(model.weights), texts)
    scores = np.bincount(text_idx, values * model.weights[bucket_idx], len(texts))
    has_words = np.bincount(text_idx, minlength=len(texts)) > 0
    tail_probs = sigmoid(scores[:, None] - model.thresholds) * has_words[:, None]
    expected = tail_probs.sum(axis=1)
    tail_prob = tail_probs[:, min_grade - 1]
    return to_struct_array(
        expected_grade=expected,
        tail_probability=tail_prob,
        kept=tail_prob >= min_probability,
    )


def _fit_on_sample(
    sample: pa.Table, grades: int, buckets: int, ridge: float
) -> OrdinalModel:
    """Fit the model to a sample, parameterising thresholds by log gaps to keep them ordered."""
    labels = sample["label"].to_numpy()
    sample_weights = sample["weight"].to_numpy()
    text_idx = pc.list_parent_indices(sample["bucket"]).to_numpy()
    bucket_idx = pc.list_flatten(sample["bucket"]).to_numpy().astype(np.int64)
    values = pc.list_flatten(sample["value"]).to_numpy()

    def unpack(params: np.ndarray) -> OrdinalModel:
        first_threshold = params[buckets]
        log_gaps = params[buckets + 1 :]
        return OrdinalModel(
            params[:buckets], np.cumsum([first_threshold, *np.exp(log_gaps)])
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = unpack(params)
        scores = np.bincount(text_idx, values * model.weights[bucket_idx], len(labels))
        bounds = np.array([-np.inf, *model.thresholds, np.inf])
        low = bounds[labels] - scores
        high = bounds[labels + 1] - scores
        loss = (
            np.logaddexp(0, low)
            + np.logaddexp(0, -high)
            - np.log(-np.expm1(low - high))
        )

        gap_term = 1 / np.expm1(high - low)
        grad_low = sample_weights * (sigmoid(low) + gap_term)
        grad_high = sample_weights * (-sigmoid(-high) - gap_term)
        grad_bounds = np.bincount(
            np.append(labels, labels + 1), np.append(grad_low, grad_high), grades + 1
        )
        grad_gaps = np.cumsum(grad_bounds[-2:0:-1])[::-1] * np.append(
            1, np.diff(model.thresholds)
        )
        grad_weights = np.bincount(
            bucket_idx, values * -(grad_low + grad_high)[text_idx], buckets
        )
        penalty = ridge / 2 * (params @ params)
        return (
            sample_weights @ loss + penalty,
            np.append(grad_weights, grad_gaps) + ridge * params,
        )

    return unpack(
        minimise(
            objective, np.zeros(buckets + grades - 1), max_steps=60, tolerance=1e-4
        )
    )
