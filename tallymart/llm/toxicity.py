"""Toxicity classification using a support vector machine (SVM) with a subsequence string kernel.

The SVM scores words and is trained on labelled sentences, each represented by its highest-scoring
word (Andrews, Tsochantaridis and Hofmann, "Support vector machines for multiple-instance learning",
2002). All sentences of a clean text are labelled clean. A sentence of a toxic text is labelled
toxic if it contains a stem that is significantly overrepresented in toxic texts. Training
alternates between fitting the SVM and mining hard negatives from the clean sentences with Spark.

The kernel is approximated by a few landmark words (Williams and Seeger, "Using the Nyström method
to speed up kernel machines", 2001). Their weighted feature vectors are summed into a single weight
vector, so inference needs no per-landmark kernel evaluations. Word scores are cached within each
task, and scoring requires no shuffle.
"""

import math
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.llm.buffers import (
    SLICE_BYTES,
    from_bytes,
    hash_spans,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    sliced_udf,
    iter_slices,
    split_words,
    to_bytes,
    to_struct_array,
    configure_arrow_batch_size,
)
from tallymart.llm.fitting import minimise, sigmoid
from tallymart.llm.frames import (
    WORD_PATTERN,
    flatten,
    sample_per_class,
    bind_once,
    pair_rows_with_value,
    sanitised_text,
)
from tallymart.llm.string_kernel import (
    BUCKETS,
    compute_kernel_matrix,
    project,
    vectorise_words,
)
from tallymart.scratch import materialize

DEFAULT_THRESHOLD = 0.3

_SENTENCE_END_PATTERN = r"(?<=\p{L}\p{L}[.!?])\s|\n"
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))
_NON_ASCII_SPACE_PATTERN = r"[^\x00-\x7F\PZ]"
_NON_ASCII_NON_WORD_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"
# In bytes. Longer words, as in scripts without spaces, are split into windows with 50% overlap.
_MAX_WORD_LENGTH = 24
# Prefix lengths in bytes. A word's stems are the word itself and its prefixes of these lengths.
_STEM_BYTES = range(3, 13)
_STEM_BITS = 40
# Cap each stem's count per text, since a text may repeat a harmless name many times.
_MAX_OCCURRENCES_PER_TEXT = 3
# Minimum ratio of a stem's frequency in toxic texts to that in clean texts for it to count as toxic.
_TOXIC_STEM_RATIO = 20
# Number of most frequent toxic words to augment with character insertions.
_AUGMENTED_WORD_COUNT = 32
# A word's log odds are linear in its margin. This offset is the initial value for calibration.
_ODDS_SLOPE, _ODDS_OFFSET = 5.0, 3.0
# Passage length in words. Passages overlap by 50%, and the most toxic one sets the text's score.
_PASSAGE_WORDS = 256
# The log odds that a text is labelled toxic for a reason that none of its words explains.
_LOG_UNEXPLAINED_RATE = math.log(0.01)
# Larger slices contain more duplicate words, which only need to be scored once.
_SCORING_SLICE_BYTES = 1 << 22


@dataclass(frozen=True)
class ToxicityModel:
    """SVM weights (the weighted sum of landmark feature vectors), bias and log-odds offset."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float
    odds_offset: float = _ODDS_OFFSET

    def margins(self, words: pa.BinaryArray) -> np.ndarray:
        """Return the SVM decision value for each word."""
        return project(words, self._direction) + self.bias

    @cached_property
    def _direction(self) -> np.ndarray:
        dense_weights = np.zeros(BUCKETS, np.float32)
        dense_weights[self.buckets] = self.weights
        return dense_weights


class _CachedWordScorer:
    """Wrap a word scoring function, caching the scores of up to ``capacity`` distinct words."""

    def __init__(
        self, judge: Callable[[pa.BinaryArray], np.ndarray], capacity: int = 600_000
    ):
        self.judge, self.capacity = judge, capacity
        self.words = pa.array([], pa.binary())
        self.margins = np.zeros(0)

    def __call__(self, words: pa.BinaryArray) -> np.ndarray:
        num_cached = len(self.words)
        encoded = pa.concat_arrays([self.words, words]).dictionary_encode()
        margins = np.append(self.margins, self.judge(encoded.dictionary[num_cached:]))
        self.words, self.margins = (
            encoded.dictionary[: self.capacity],
            margins[: self.capacity],
        )
        return margins[encoded.indices[num_cached:].to_numpy()]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 2000,
    num_landmarks: int = 768,
    cost: float = 10.0,
    num_iterations: int = 3,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on at most ``max_per_class`` texts per ``toxic`` value (0 or 1) in ``labels``.

    Texts may be single sentences or whole documents; near duplicates are removed. Each iteration
    collects at most ``max_per_class`` words to the driver. Null and other labels are ignored, and
    an id with several labels takes the highest. Without toxic examples, the model flags nothing.
    """
    configure_arrow_batch_size(docs.sparkSession)
    labelled = labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
    sample = materialize(
        sample_per_class(docs, labelled, 2, max_per_class, seed), "labelled-texts"
    )
    sample = _deduplicate_sample(sample)
    sentences = sample.withColumn(
        "text", F.explode(F.split("text", _SENTENCE_END_PATTERN))
    )

    model = ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -1.0)
    scorer, toxic_words, clean_words = (
        _fit_stem_scorer(sample, 10 * max_per_class),
        {},
        {},
    )
    for _ in range(num_iterations):
        new_toxic, new_clean = _select_training_words(sentences, scorer, max_per_class)
        toxic_words |= new_toxic
        if not toxic_words:
            return model
        clean_words = {
            w: n for w, n in (new_clean | clean_words).items() if w not in toxic_words
        }
        model = _fit_svm(toxic_words, clean_words, num_landmarks, cost)
        scorer = model.margins
        sentences = sentences.filter("label = 0")
    return _calibrate_model(model, sample)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add a ``score`` from 0 to 1, and ``predicted``: 1 if it is at least the threshold, else 0.

    A text's odds are the maximum over its passages, so clean text elsewhere cannot dilute an
    insult. A passage's odds are the mean of its word odds. These grow exponentially with the
    margin, so one clear insult dominates, while a borderline word matters only in a short text or
    when repeated within a passage. Case, punctuation and invisible characters are ignored, and a
    run of single letters is merged into one word.

    Null texts and texts without words score 0, and long texts are never truncated. Duplicate rows
    get equal scores, and empty input produces empty output.
    """
    score = F.col("value")
    prediction = F.struct(
        score.alias("score"), (score >= threshold).cast("int").alias("predicted")
    )
    return flatten(
        pair_rows_with_value(docs, _toxicity_score(model)).withColumn(
            "value", prediction
        )
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that ``score_toxicity`` scores below the threshold, preserving the schema."""
    return docs.filter(_toxicity_score(model) < threshold)


def _toxicity_score(model: ToxicityModel) -> Column:
    return 1 - 1 / (1 + _max_passage_odds(model) * math.exp(model.odds_offset))


def _max_passage_odds(model: ToxicityModel) -> Column:
    compute_odds = partial(_pool_passage_odds, _CachedWordScorer(model.margins))
    return sliced_udf(compute_odds, "double", _SCORING_SLICE_BYTES)(sanitised_text())


def _calibrate_model(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """Fit the log-odds offset to text-level labels; borderline words in clean texts lower it."""
    rows = sample.select(
        "doc_id", "label", "weight", _max_passage_odds(model).alias("odds")
    ).toArrow()
    rows = rows.filter(pc.field("odds") > 0).sort_by("doc_id")
    _, label, weight, odds = (column.to_numpy() for column in rows.columns)

    def objective(shift: np.ndarray) -> tuple[float, np.ndarray]:
        logits = np.log(odds) + _ODDS_OFFSET + shift
        loss = np.logaddexp(0, logits) - label * np.logaddexp(
            _LOG_UNEXPLAINED_RATE, logits
        )
        gradient = sigmoid(logits) - label * sigmoid(logits - _LOG_UNEXPLAINED_RATE)
        return weight @ loss + shift @ shift / 2, weight @ gradient + shift

    return replace(
        model, odds_offset=_ODDS_OFFSET + minimise(objective, np.zeros(1)).item()
    )


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Drop texts that share a MinHash with an earlier text of the same label.

    Otherwise, every rare word in a heavily duplicated toxic text would look like an insult.
    """

    def compute_minhashes(words: Column) -> Column:
        def compute_minhash(seed: int) -> Column:
            def hash_shingle(word: Column, index: Column) -> Column:
                next_words = (F.get(words, index + offset) for offset in range(1, 5))
                return F.xxhash64(F.lit(seed), "label", word, *next_words)

            start_words = F.slice(words, 1, F.greatest(F.size(words) - 4, F.lit(1)))
            return F.array_min(F.transform(start_words, hash_shingle))

        return F.array(*map(compute_minhash, range(3)))

    signature = bind_once(
        F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0), compute_minhashes
    )
    seen_hashes, duplicate_ids = set(), []
    for doc_id, hashes in sorted(sample.select("doc_id", signature).collect()):
        if seen_hashes.intersection(hashes):
            duplicate_ids.append(doc_id)
        seen_hashes.update(hashes)
    return sample.filter(~F.col("doc_id").isin(duplicate_ids))


def _fit_stem_scorer(sample: DataFrame, max_stems: int) -> Callable:
    """Return a function that scores a word by its most toxic stem; scores above 0 are significant.

    A stem's evidence is the log-likelihood ratio of it being toxic versus neutral. The threshold
    corrects for the number of candidate stems, and is capped at a third of the highest evidence so
    that very small samples still yield toxic stems.
    """
    length = F.length("text")
    base_rate = sample.agg(
        F.try_divide(F.sum(length * F.col("label")), F.sum(length))
    ).first()[0]
    base_rate = min(max(base_rate or 0.0, 0.01), 0.75)
    toxic_llr = math.log(0.95 / base_rate)
    clean_llr = math.log(0.05 / (1 - base_rate))
    stems = (
        sample.mapInArrow(
            _count_stems_per_label, "stem bigint, label int, texts bigint, uses bigint"
        )
        .groupBy("stem")
        .agg(
            F.expr(
                "if(sum(label * texts) > 1, sum(label * uses), sum(label * texts)) AS toxic"
            ),
            F.expr("sum((1 - label) * uses) AS clean"),
        )
        .filter(
            F.col("toxic") / base_rate
            >= _TOXIC_STEM_RATIO * F.col("clean") / (1 - base_rate)
        )
        .select(
            "stem",
            (toxic_llr * F.col("toxic") + clean_llr * F.col("clean")).alias("evidence"),
        )
        .orderBy(F.desc("evidence"), "stem")
        .limit(max_stems)
        .toArrow()
    )
    evidence = stems["evidence"].to_numpy()
    threshold = min(math.log1p(len(evidence)), evidence.max(initial=0) / 3)
    return partial(
        _score_words_by_stem, stems["stem"], np.append(evidence, -1) - threshold
    )


def _select_training_words(
    sentences: DataFrame, judge: Callable, limit: int
) -> tuple[dict, dict]:
    """Select the top-scoring words of toxic sentences (positives) and clean ones (hard negatives).

    Return two dicts, toxic then clean, mapping each word to the number of sentences it represents.
    """
    find_top_word = partial(_find_max_margin_word, _CachedWordScorer(judge))
    top_word_udf = sliced_udf(
        find_top_word, "word binary, margin double", _SCORING_SLICE_BYTES
    )
    candidates = (
        sentences.select("label", top_word_udf("text").alias("worst"))
        .groupBy("label", "worst.word")
        .agg(F.max("worst.margin").alias("margin"), F.count("*").alias("sentences"))
        .filter("margin > 0 OR label = 0 AND margin IS NOT NULL")
        .orderBy(F.desc("margin"), F.xxhash64("word"), "label")
    )
    counts_by_label = {1: {}, 0: {}}
    for row in candidates.take(limit):
        counts_by_label[row.label][bytes(row.word)] = row.sentences
    return counts_by_label[1], counts_by_label[0]


def _fit_svm(
    toxic: dict, clean: dict, num_landmarks: int, cost: float
) -> ToxicityModel:
    """Minimise the squared hinge loss in the feature space spanned by the landmarks."""
    top_toxic = sorted(toxic, key=toxic.get, reverse=True)[: num_landmarks // 2]
    step = math.ceil(max(len(clean), 1) / (num_landmarks - len(top_toxic)))
    landmarks = pa.array(top_toxic + list(clean)[::step], pa.binary())
    eigvals, eigvecs = np.linalg.eigh(compute_kernel_matrix(landmarks, landmarks))
    whitening = eigvecs[:, eigvals > 1e-3] / np.sqrt(eigvals[eigvals > 1e-3])

    augmented = {
        variant: (toxic[word] / toxic[top_toxic[0]]) ** 2
        for word in top_toxic[:_AUGMENTED_WORD_COUNT]
        for variant in _generate_insertion_variants(word)
    }
    features = (
        compute_kernel_matrix(
            pa.array([*clean, *toxic, *augmented], pa.binary()), landmarks
        )
        @ whitening
    )
    labels = np.repeat([-1.0, 1.0], [len(clean), len(toxic) + len(augmented)])
    sample_weights = cost * np.append(
        np.sqrt([*clean.values(), *toxic.values()]), [*augmented.values()]
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        coef, bias = params[:-1], params[-1]
        hinge = np.maximum(1 - labels * (features @ coef.astype(np.float32) + bias), 0)
        margin_gradient = (-2 * sample_weights * labels * hinge).astype(np.float32)
        loss = coef @ coef / 2 + sample_weights @ hinge**2
        return loss, np.append(coef + margin_gradient @ features, margin_gradient.sum())

    params = minimise(objective, np.zeros(features.shape[1] + 1))
    landmark_idx, bucket, value = vectorise_words(landmarks)
    buckets, bucket_idx = np.unique(bucket, return_inverse=True)
    weights = np.bincount(bucket_idx, value * (whitening @ params[:-1])[landmark_idx])
    return ToxicityModel(buckets, weights, float(params[-1]))


def _generate_insertion_variants(word: bytes) -> Iterator[bytes]:
    """Yield the word with ``*``, which no token contains, inserted at one or two inner positions."""
    for count in (1, 2):
        for positions in combinations(range(1, len(word)), count):
            yield b"*".join(
                word[start:stop] for start, stop in pairwise([0, *positions, len(word)])
            )


def _tokenize_words(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the normalised words for the kernel and each text's offsets into the word array."""
    data, offsets = to_bytes(pc.utf8_lower(texts))
    is_punct = _IS_PUNCTUATION.take(data)
    stripped = from_bytes(
        data[~is_punct], offsets - np.searchsorted(np.flatnonzero(is_punct), offsets)
    )
    normalised = pc.replace_substring_regex(stripped, _NON_ASCII_SPACE_PATTERN, " ")
    words, text_offsets = split_words(
        pc.replace_substring_regex(normalised, _NON_ASCII_NON_WORD_PATTERN, "")
    )

    is_letter = np.pad(pc.utf8_length(words).to_numpy() == 1, 1)
    between_letters = is_letter[:-1] & is_letter[1:]
    between_letters[text_offsets] = False
    in_run = between_letters & (
        np.roll(between_letters, 1) | np.roll(between_letters, -1)
    )
    data, offsets = to_bytes(words)
    offsets = offsets[~in_run]
    text_offsets -= np.searchsorted(np.flatnonzero(in_run), text_offsets)

    lengths = np.diff(offsets)
    stride = _MAX_WORD_LENGTH // 2
    if (lengths > _MAX_WORD_LENGTH).any():
        window_offsets = lengths_to_offsets(np.maximum((lengths - 1) // stride, 1))
        word_idx = offsets_to_parent_indices(window_offsets)
        text_offsets = window_offsets[text_offsets]
        starts = offsets[word_idx] + stride * (
            np.arange(len(word_idx)) - window_offsets[word_idx]
        )
        lengths = np.minimum(offsets[word_idx + 1] - starts, _MAX_WORD_LENGTH)
        data = data[concat_ranges(starts, lengths)]
        offsets = lengths_to_offsets(lengths)
    return from_bytes(data, offsets).cast(pa.binary()), text_offsets


def _pool_passage_odds(judge: Callable, texts: pa.Array) -> pa.Array:
    """Return each text's highest mean word odds over its passages; a short text is one passage."""
    words, text_offsets = _tokenize_words(texts)
    lengths = np.diff(text_offsets)
    text_idx = offsets_to_parent_indices(text_offsets)
    stride = _PASSAGE_WORDS // 2
    # A passage is two adjacent blocks. Pad each text with an empty block where no passage starts,
    # so that passages never cross text boundaries.
    block_offsets = lengths_to_offsets((lengths + stride - 1) // stride + 1)
    block_idx = (
        block_offsets[text_idx]
        + (np.arange(len(words)) - text_offsets[text_idx]) // stride
    )
    block_sums = np.bincount(
        block_idx, np.exp(_ODDS_SLOPE * judge(words)), block_offsets[-1] + 1
    )
    passage_sums = block_sums[:-1] + block_sums[1:]
    passage_sums[block_offsets[1:] - 1] = 0
    max_sums = np.maximum.reduceat(passage_sums, block_offsets[:-1])
    return pa.array(max_sums / np.clip(lengths, 1, _PASSAGE_WORDS))


def _find_max_margin_word(judge: Callable, texts: pa.Array) -> pa.StructArray:
    """Return each text's highest-margin word (first on ties) and margin; nulls if it has no words."""
    words, text_offsets = _tokenize_words(texts)
    margins = judge(words)
    text_idx = offsets_to_parent_indices(text_offsets)
    max_margins = np.full(len(texts), -np.inf)
    np.maximum.at(max_margins, text_idx, margins)
    max_idx = np.append(np.flatnonzero(margins == max_margins[text_idx]), 0)
    argmax = pa.array(
        max_idx[np.searchsorted(max_idx[:-1], text_offsets[:-1])],
        mask=np.diff(text_offsets) == 0,
    )
    return to_struct_array(
        word=words.take(argmax), margin=pa.array(margins).take(argmax)
    )


def _hash_stems(words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each stem's word index and hash. Prefixes and whole words use different hash seeds."""
    data, offsets = to_bytes(words)
    chunks = [
        (np.arange(len(words)), hash_spans(data, offsets[:-1], offsets[1:], seed=0))
    ]
    for size in _STEM_BYTES:
        eligible = np.flatnonzero(np.diff(offsets) > size)
        chunks.append(
            (
                eligible,
                hash_spans(data, offsets[eligible], offsets[eligible] + size, seed=1),
            )
        )
    word_idx, hashes = map(np.concatenate, zip(*chunks, strict=True))
    return word_idx, (hashes >> 64 - _STEM_BITS).view(np.int64)


def _count_stems_per_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial text and occurrence counts per stem and label."""
    for batch in batches:
        for rows in iter_slices(to_bytes(batch["text"])[1], 2 * SLICE_BYTES):
            text_idx, stems, counts = _count_stems_per_text(batch["text"][rows])
            table = pa.table(
                {
                    "stem": stems,
                    "label": batch["label"][rows].take(text_idx),
                    "uses": counts,
                }
            )
            by_stem = table.group_by(["stem", "label"], use_threads=False)
            aggregated = by_stem.aggregate([("uses", "count"), ("uses", "sum")])
            yield from aggregated.rename_columns(
                ["stem", "label", "texts", "uses"]
            ).to_batches()


def _count_stems_per_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text indices, stem hashes and capped counts; a bigram repeated in a text counts once."""
    words, text_offsets = _tokenize_words(texts)
    text_idx = offsets_to_parent_indices(text_offsets)
    codes = words.dictionary_encode().indices.to_numpy()
    _, text_word_ids = np.unique(text_idx << 32 | codes, return_inverse=True)
    next_codes = codes[
        np.minimum(np.arange(len(codes)) + 1, text_offsets[text_idx + 1] - 1)
    ]
    _, bigram_starts = np.unique(text_word_ids << 32 | next_codes, return_index=True)
    word_idx, stems = _hash_stems(words.take(bigram_starts))
    pairs, counts = np.unique(
        text_idx[bigram_starts][word_idx] << _STEM_BITS | stems, return_counts=True
    )
    return *np.divmod(pairs, 1 << _STEM_BITS), np.minimum(
        counts, _MAX_OCCURRENCES_PER_TEXT
    )


def _score_words_by_stem(
    stems: pa.Array, ratings: np.ndarray, words: pa.BinaryArray
) -> np.ndarray:
    """Return each word's highest stem score; ``ratings[-1]`` is the default for unknown stems."""
    word_idx, hashes = _hash_stems(words)
    scores = np.full(len(words), -np.inf)
    np.maximum.at(
        scores, word_idx, ratings[pc.index_in(hashes, stems).fill_null(-1).to_numpy()]
    )
    return scores
