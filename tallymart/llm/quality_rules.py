"""Quality filters with thresholds fitted per language and source, using only Spark SQL functions.

Text statistics are computed once per document. The resulting signals are aggregated into quantile
sketches, whose quartiles give wide interquartile range (IQR) bounds for each language and source.
The bounds are then joined back to the documents. Unlike a fixed percentile cutoff, IQR bounds
remove nothing from a source that has no outliers.

A sketch is a table of counts per logarithmic bucket (Masson, Rim and Lee, "DDSketch", 2019).
Sketches merge by addition, so they are independent of partitioning, and sketches from several
corpora can be combined with a union.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.llm.frames import (
    WORD_PATTERN,
    flatten,
    bind_once,
    join_lookup,
    sanitised_text,
)
from tallymart.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 5

# Base rule thresholds, applied to every language and source.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Adjacent buckets differ by this factor, which limits a quantile's relative error to 1%.
_BUCKET_GROWTH_FACTOR = 1.02
_MIN_SKETCH_VALUE = 1e-6


class QualitySignal(NamedTuple):
    """A ratio of two text counts.

    ``least_spread`` is a floor on the IQR, since a smaller spread is assumed to be due to chance.
    ``may_be_low`` disables the lower bound.
    """

    name: str
    numerator: str
    denominator: str
    least_spread: float
    may_be_low: bool = True

    def of(self, counts: Column) -> Column:
        return F.try_divide(counts[self.numerator], counts[self.denominator])


QUALITY_SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.8, may_be_low=False),
    QualitySignal("symbols", "n_symbols", "n_words", 0.04),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.12),
    QualitySignal("stutter", "n_stutter_words", "n_words", 0.08),
)


def judge_documents(
    docs: DataFrame,
    columns: Sequence[str] = ("*",),
    width: float = 3.0,
    min_documents: int = 50,
) -> DataFrame:
    """Return ``columns`` plus the ``text_counts`` fields, ``base_failed``, ``outliers`` and ``kept``.

    ``outliers`` lists the signals that are out of bounds. A document is kept if it has no outliers
    and passes the base rules. See ``fit_iqr_bounds`` for the other parameters.

    Null or empty text has no words and fails the base rules. Text is never truncated. A null
    language or source forms its own group. Bounds are inclusive. Duplicate rows and rows with null
    ids are preserved, and empty input produces empty output.
    """
    return flatten(_evaluate_quality(docs, columns, width, min_documents))


def drop_rejected(
    docs: DataFrame, width: float = 3.0, min_documents: int = 50
) -> DataFrame:
    """Return the rows that ``judge_documents`` marks as kept, with their columns unchanged."""
    return (
        _evaluate_quality(docs, ["*"], width, min_documents)
        .filter("value.kept")
        .select("row.*")
    )


def text_counts(text: Column) -> Column:
    """Return a struct of the text statistics used by the quality rules.

    - ``n_words``: number of words.
    - ``word_chars``: total code points in those words.
    - ``n_symbols``: matches of ``SYMBOL_PATTERN``.
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: words covered by any 5-gram that occurs more than once.
    - ``n_lines``: lines that contain a word.
    - ``n_stutter_words``: words equal to the preceding word.
    """

    def build_counts(words: Column, lines: Column) -> Column:
        consecutive_repeats = F.filter(
            words, lambda word, i: word == F.get(words, i - 1)
        )
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_stutter_words": F.size(consecutive_repeats),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        all_words,
        lambda words: bind_once(all_lines, lambda lines: build_counts(words, lines)),
    )


def sketch_signals(doc_stats: DataFrame, text_hash: Column | None = None) -> DataFrame:
    """Build quantile sketches (``documents`` per bucket) from ``lang``, ``source`` and ``counts``.

    Texts that fail the base rules are excluded as unrepresentative. The rest are deduplicated per
    language and source so that heavily duplicated texts do not skew the distribution. Pass
    ``text_hash`` as the deduplication key if the ``text`` column has been dropped.
    """
    counts = F.col("counts")
    text_hash = _text_hash() if text_hash is None else text_hash

    def bucketize(signal: QualitySignal) -> Column:
        bucket = F.ceil(
            F.log(
                _BUCKET_GROWTH_FACTOR,
                F.greatest(signal.of(counts), F.lit(_MIN_SKETCH_VALUE)),
            )
        )
        return F.struct(F.lit(signal.name).alias("signal"), bucket.alias("bucket"))

    return (
        doc_stats.filter(~_fails_base_rules(counts))
        .select("lang", "source", "counts", text_hash)
        .distinct()
        .select("lang", "source", F.inline(F.array(*map(bucketize, QUALITY_SIGNALS))))
        .groupBy("lang", "source", "signal", "bucket")
        .agg(F.count("*").alias("documents"))
    )


def fit_iqr_bounds(
    sketches: DataFrame, width: float = 3.0, min_documents: int = 50
) -> DataFrame:
    """Fit ``fences``, a map of signal to ``low`` and ``high`` bounds, per ``lang`` and ``source``.

    Bounds lie ``width`` IQRs outside the quartiles. A source with fewer than ``min_documents`` in
    a language falls back to bounds from the merged sketches of that whole language.
    """
    source_bounds = _compute_group_bounds(sketches, ["lang", "source"], width)
    lang_bounds = _compute_group_bounds(sketches, ["lang"], width).selectExpr(
        "lang AS language", "fences AS wider"
    )
    bounds = F.when(F.col("documents") >= min_documents, F.col("fences")).otherwise(
        F.col("wider")
    )
    joined = source_bounds.join(lang_bounds, F.expr("lang <=> language"))
    return joined.select("lang", "source", bounds.alias("fences"))


def _evaluate_quality(
    docs: DataFrame, columns: Sequence[str], width: float, min_documents: int
) -> DataFrame:
    counts = text_counts(sanitised_text()).alias("counts")
    document = F.struct(*columns).alias("document")
    doc_stats = docs.select(document, "lang", "source", counts, _text_hash())
    doc_stats = materialize(doc_stats, "text-counts")
    sketches = materialize(sketch_signals(doc_stats, F.col("text_hash")), "sketches")
    bounds = fit_iqr_bounds(sketches, width, min_documents)

    join_key = F.struct("lang", "source")
    bounds_lookup = bounds.select(join_key.alias("key"), F.col("fences").alias("value"))
    joined = join_lookup(
        doc_stats,
        join_key,
        materialize(bounds_lookup, "fences"),
        member=F.col("counts"),
    )
    verdict = _verdict(F.col("row.counts"), F.col("value"))
    return joined.select(F.col("row.document").alias("row"), verdict.alias("value"))


def _text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def _verdict(counts: Column, bounds: Column) -> Column:
    def flag_outlier(signal: QualitySignal) -> Column:
        signal_bounds = bounds[signal.name]
        return F.when(
            ~signal.of(counts).between(signal_bounds["low"], signal_bounds["high"]),
            signal.name,
        )

    outliers = F.array_compact(F.array(*map(flag_outlier, QUALITY_SIGNALS)))
    return (
        counts.withField("base_failed", _fails_base_rules(counts))
        .withField("kept", ~_fails_base_rules(counts) & (F.size(outliers) == 0))
        .withField("outliers", outliers)
    )


def _fails_base_rules(counts: Column) -> Column:
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    return (counts["n_words"] < MIN_WORDS) | is_repetitive


def _compute_group_bounds(
    sketches: DataFrame, group_cols: list[str], width: float
) -> DataFrame:
    """Merge each group's sketches and compute IQR bounds. A sketch has at most about 2,000 buckets."""
    merged = (
        sketches.groupBy(*group_cols, "signal", "bucket")
        .agg(F.sum("documents").alias("size"))
        .groupBy(*group_cols, "signal")
        .agg(
            F.sort_array(F.collect_list(F.struct("bucket", "size"))).alias("sketch"),
            F.sum("size").alias("documents"),
        )
    )
    q1 = _estimate_quantile(F.col("sketch"), 0.25 * F.col("documents"))
    q3 = _estimate_quantile(F.col("sketch"), 0.75 * F.col("documents"))
    min_iqr = F.create_map(
        *(F.lit(x) for s in QUALITY_SIGNALS for x in (s.name, s.least_spread))
    )
    margin = width * F.greatest(q3 - q1, min_iqr[F.col("signal")])
    no_lower_bound = F.col("signal").isin(
        [signal.name for signal in QUALITY_SIGNALS if signal.may_be_low]
    )
    lower_bound = F.when(no_lower_bound, -math.inf).otherwise(q1 - margin)
    bounds_entry = F.struct(
        "signal", F.struct(lower_bound.alias("low"), (q3 + margin).alias("high"))
    )
    return merged.groupBy(*group_cols).agg(
        F.map_from_entries(F.collect_list(bounds_entry)).alias("fences"),
        F.max("documents").alias("documents"),
    )


def _estimate_quantile(sketch: Column, rank: Column) -> Column:
    """Return the midpoint of the first bucket whose cumulative count reaches ``rank``."""

    def accumulate(acc: Column, entry: Column) -> Column:
        updated = entry.withField("size", acc["size"] + entry["size"])
        return F.when(acc["size"] < rank, updated).otherwise(acc)

    initial = F.expr("named_struct('bucket', 0L, 'size', 0L)")
    return (
        2
        * F.pow(
            _BUCKET_GROWTH_FACTOR, F.aggregate(sketch, initial, accumulate)["bucket"]
        )
        / (1 + _BUCKET_GROWTH_FACTOR)
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    Duplicates are found by sorting the n-grams. The sort is skipped if all their hashes are distinct.
    """
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)

    def get_ngram_words(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(WINDOW_WORDS)]

    def build_ngram(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram_words(start)).alias("words"),
            start.alias("start"),
        )

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            adjacent_matches = [
                ngram["words"] == F.get(ngrams, i + offset)["words"]
                for offset in (-1, 1)
            ]
            return adjacent_matches[0] | adjacent_matches[1]

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        new_word_counts = F.transform(
            duplicate_starts,
            lambda start, i: F.least(
                start - F.get(duplicate_starts, i - 1), F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram_words(start)))
    return (
        F.when(F.size(words) <= WINDOW_WORDS, 0)
        .when(F.size(F.array_distinct(hashes)) > F.size(words) - WINDOW_WORDS, 0)
        .otherwise(
            bind_once(
                bind_once(
                    F.sort_array(F.transform(starts, build_ngram)),
                    find_duplicate_starts,
                ),
                count_covered_words,
            )
        )
    )
