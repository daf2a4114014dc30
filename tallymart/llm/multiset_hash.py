"""Fingerprint texts as multisets of paragraphs, using only built-in Spark SQL functions.

Each paragraph is hashed to a wide vector, and a fingerprint is the lane-wise sum of these vectors
modulo 2^32 (based on Bellare and Micciancio, "A new paradigm for collision-free hashing", 1997).
Fingerprints are order-independent and can be updated incrementally: inserting or deleting
paragraphs adds or subtracts their vectors, without reading the rest of the text.

A paragraph's vector has two parts. The *exact* lanes hold its SHA-512 and distinguish any two
multisets, barring a deliberate collision attack. The *sketch* lanes hold a signed hash of its
three-word shingles (Weinberger et al., "Feature hashing for large scale multitask learning", 2009),
so fingerprints can also estimate text similarity, even if every paragraph was edited.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.llm.frames import (
    WORD_PATTERN,
    flatten,
    bind_once,
    pair_rows_with_value,
    sanitised_text,
)

LANES = 128
LANE_BITS = 32
EXACT_LANES = 512 // LANE_BITS
PARAGRAPH_SEPARATOR = "\n"

_LANE_DIGITS = LANE_BITS // 4
# Thai, kana and Han are written without spaces, so each of their characters counts as a word.
_UNSPACED_SCRIPT_PATTERN = r"[\u0E00-\u0E7F\u3040-\u30FF\u3400-\u9FFF]"


def fingerprint_documents(docs: DataFrame, lanes: int = LANES) -> DataFrame:
    """Add each text's ``fingerprint`` as lowercase hex, in a single pass with no shuffle.

    Null, empty and newline-only texts get an all-zero fingerprint. Texts are never truncated,
    duplicate rows get identical fingerprints, and empty input produces empty output.
    """
    value = to_hex(fingerprint(sanitised_text(), lanes))
    return flatten(pair_rows_with_value(docs, F.struct(value.alias("fingerprint"))))


def fingerprint_groups(
    docs: DataFrame, by: Sequence[str], lanes: int = LANES
) -> DataFrame:
    """Compute one ``fingerprint`` over each group's paragraphs, to compare shards of two corpora.

    Null keys form their own group, and duplicate rows are all counted. Partial aggregation means
    each task shuffles only one sum per group.
    """
    vector = fingerprint(sanitised_text(), lanes)
    vectors = docs.select(F.struct(*by).alias("row"), vector.alias("vector"))
    sums = F.array(
        *(F.sum(F.col("vector")[lane].cast("decimal(20)")) for lane in range(lanes))
    )
    total = F.transform(
        sums, lambda lane: _wrap_to_int32((lane % 2**LANE_BITS).cast("bigint"))
    )
    value = F.struct(to_hex(total).alias("fingerprint"))
    return flatten(vectors.groupBy("row").agg(value.alias("value")))


def fingerprint(text: Column, lanes: int = LANES) -> Column:
    """Sum the hash vectors of a text's paragraphs (its non-empty lines)."""
    if lanes <= EXACT_LANES:
        raise ValueError(f"need more than {EXACT_LANES} lanes")

    def build_vector(paragraphs: Column) -> Column:
        sums = F.concat(
            _sum_paragraph_hashes(paragraphs),
            _sketch_shingles(paragraphs, lanes - EXACT_LANES),
        )
        return F.transform(sums, _wrap_to_int32)

    lines = F.split(F.coalesce(text, F.lit("")), PARAGRAPH_SEPARATOR)
    return bind_once(F.array_remove(lines, ""), build_vector)


def inserted(vector: Column, paragraphs: Column, lanes: int = LANES) -> Column:
    """Return the fingerprint after inserting the given text's paragraphs at any position."""
    return F.zip_with(
        vector, fingerprint(paragraphs, lanes), lambda a, b: _wrap_to_int32(a + b)
    )


def subtract_paragraphs(
    vector: Column, paragraphs: Column, lanes: int = LANES
) -> Column:
    """Return the fingerprint after removing the given text's paragraphs."""
    return F.zip_with(
        vector, fingerprint(paragraphs, lanes), lambda a, b: _wrap_to_int32(a - b)
    )


def estimate_cosine_similarity(left: Column, right: Column) -> Column:
    """Estimate the cosine similarity of two texts' shingle counts, clamped to [0, 1].

    Identical fingerprints score 1, and a text with no words scores 0 against any other. For
    unrelated texts the error is about 1 / sqrt(number of sketch lanes).
    """

    def dot(a: Column, b: Column) -> Column:
        products = F.slice(
            F.zip_with(a, b, lambda x, y: x * y), EXACT_LANES + 1, F.size(a)
        )
        return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)

    def compute_similarity(a: Column, b: Column) -> Column:
        cosine = F.try_divide(dot(a, b), F.sqrt(dot(a, a) * dot(b, b)))
        return F.when(a == b, 1.0).otherwise(
            F.least(F.greatest(cosine, F.lit(0.0)), F.lit(1.0))
        )

    return bind_once(
        left, lambda a: bind_once(right, lambda b: compute_similarity(a, b))
    )


def to_hex(vector: Column) -> Column:
    """Format a fingerprint as a hex string with eight digits per lane."""
    digits = F.transform(
        vector,
        lambda lane: F.lpad(
            F.hex(lane.bitwiseAND(2**LANE_BITS - 1)), _LANE_DIGITS, "0"
        ),
    )
    return F.lower(F.array_join(digits, ""))


def from_hex(hex_string: Column) -> Column:
    """Parse a hex-encoded fingerprint into a vector."""
    lanes = F.regexp_extract_all(hex_string, F.lit(f".{{{_LANE_DIGITS}}}"), 0)
    return F.transform(
        lanes, lambda lane: _wrap_to_int32(F.conv(lane, 16, 10).cast("bigint"))
    )


def _sum_paragraph_hashes(paragraphs: Column) -> Column:
    def add_hash(acc: Column, paragraph: Column) -> Column:
        return F.zip_with(acc, from_hex(F.sha2(paragraph, 512)), lambda a, b: a + b)

    return F.aggregate(
        paragraphs, F.array_repeat(F.lit(0).cast("bigint"), EXACT_LANES), add_hash
    )


def _sketch_shingles(paragraphs: Column, lanes: int) -> Column:
    """Build a signed feature-hashing sketch in which each shingle adds 1 or -1 to one lane.

    A shingle is a word plus up to two preceding words from the same paragraph.
    """

    def tokenize(paragraph: Column) -> Column:
        return F.regexp_extract_all(
            F.regexp_replace(paragraph, _UNSPACED_SCRIPT_PATTERN, " $0 "),
            F.lit(WORD_PATTERN),
            0,
        )

    def hash_shingles(words: Column) -> Column:
        def hash_to_bucket(word: Column, i: Column) -> Column:
            shingle_hash = F.xxhash64(F.get(words, i - 2), F.get(words, i - 1), word)
            return F.pmod(shingle_hash, F.lit(2 * lanes)).cast("int")

        return F.transform(words, hash_to_bucket)

    def to_signed_counts(counts: Column) -> Column:
        indices = F.sequence(F.lit(0), F.lit(lanes - 1))
        return F.transform(
            indices, lambda i: (counts[2 * i] - counts[2 * i + 1]).cast("bigint")
        )

    buckets = F.flatten(
        F.transform(paragraphs, lambda line: bind_once(tokenize(line), hash_shingles))
    )
    return bind_once(_build_histogram(buckets, 2 * lanes), to_signed_counts)


def _build_histogram(values: Column, size: int) -> Column:
    """Count each integer in ``[0, size)`` in an array, without a separate pass per integer.

    The values are doubled and sorted together with odd separators. Each count is then the number
    of elements between two consecutive separators.
    """
    separators = F.sequence(F.lit(-1), F.lit(2 * size - 1), F.lit(2))
    merged = F.sort_array(
        F.concat(F.transform(values, lambda value: 2 * value), separators)
    )
    separator_positions = F.array_compact(
        F.transform(merged, lambda item, i: F.when(item % 2 != 0, i))
    )
    indices = F.sequence(F.lit(0), F.lit(size - 1))
    return bind_once(
        separator_positions,
        lambda pos: F.transform(indices, lambda i: pos[i + 1] - pos[i] - 1),
    )


def _wrap_to_int32(lane: Column) -> Column:
    """Wrap a lane modulo 2^32 into the signed 32-bit range."""
    return F.shiftright(F.shiftleft(lane, 64 - LANE_BITS), 64 - LANE_BITS)
