"""Mix sources to target weights using hash-based sampling.

Each document gets a deterministic sampling hash (``draw``). A source is repeated for a number of
full passes, plus one extra copy of each document whose hash is below the source's threshold. The
threshold is found from a histogram of word counts by hash: only the bucket where the cumulative
count crosses the target is subdivided, until it holds a single document. Documents are never
sorted, and skewed sources are partially aggregated within each task.

Mixes are nested: a larger budget includes every document at least as often as a smaller one.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.llm.frames import WORD_PATTERN, flatten, join_lookup, sanitised_text
from tallymart.operators.groups import union_by_name
from tallymart.scratch import materialize

_SAMPLING_HASH_BITS = 60
_BUCKET_BITS = 10


def compute_document_sizes(
    docs: DataFrame, size: Column | None = None, seed: int = 0
) -> DataFrame:
    """Return a materialized table of each row's ``doc_id``, ``source``, ``size`` and ``draw``.

    ``size`` defaults to the word count, but can be another measure such as a token count. Null
    texts and null or negative sizes count as 0. Other columns are ignored.
    """
    size = (
        F.regexp_count(sanitised_text(), F.lit(WORD_PATTERN)) if size is None else size
    )
    size = F.greatest(size.cast("bigint"), F.lit(0))
    sizes = docs.select(
        "doc_id", "source", size.alias("size"), _sampling_hash(seed).alias("draw")
    )
    return materialize(sizes, "sizes")


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern`` in source name order.

    Names are ordered by code point, with nulls last. Only the distinct names are sorted.
    """
    source_idx = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit([float(weight) for weight in pattern])[source_idx % len(pattern)]
    return docs.select("source").distinct().select("source", weight.alias("weight"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = 3,
) -> DataFrame:
    """Compute ``source_size``, ``target``, ``passes`` and ``threshold`` per source and budget.

    A budget is a fraction of the total size, allocated to sources by ``weight``. Targets are capped
    at ``max_repeats`` times the source size, and any excess is redistributed to the other sources
    by weight. Each source ends up within half a document of its target, rounding down on ties.

    Null is treated as a separate source. Sources without a positive weight get no allocation, and
    if a source has several weights the largest is used. Rows sharing a ``doc_id`` are counted
    individually but included or excluded together.
    """
    key = F.struct("source").alias("key")
    valid_weights = (
        weights.filter("weight > 0").groupBy(key).agg(F.max("weight").alias("weight"))
    )
    sources = (
        sizes.groupBy(key)
        .agg(F.sum("size").alias("source_size"))
        .join(valid_weights, "key", "left")
    )
    sources = materialize(
        sources.withColumn("weight", F.col("weight").cast("double")), "sources"
    )

    cap = max_repeats * F.col("source_size")
    levels = [
        F.lit(x)
        for b in set(budgets)
        for x in (float(b), _solve_words_per_weight(sources, cap, b))
    ]
    target = F.least(cap.cast("double"), F.zeroifnull(F.col("level") * F.col("weight")))
    targets = (
        sources.select("*", F.explode(F.create_map(*levels)).alias("budget", "level"))
        .withColumn("target", target)
        .withColumn(
            "passes", F.expr("bigint(round(target)) div greatest(source_size, 1)")
        )
        .withColumn("missing", F.expr("bigint(round(target)) - passes * source_size"))
    )
    thresholds = _compute_sampling_thresholds(
        sizes.filter("size > 0").select(key, "size", "draw"), targets
    )
    plan = targets.join(thresholds, ["key", "budget"], "left").fillna(0, "threshold")
    plan = plan.select(
        "key.source", "budget", "source_size", "target", "passes", "threshold"
    )
    return materialize(plan, "mix-plan")


def build_mix_report(
    sizes: DataFrame, plan: DataFrame, budget: float = 1.0
) -> DataFrame:
    """Add ``source_size``, ``target``, ``copies`` and ``taken`` (words sampled) to each row.

    ``sizes`` is the output of ``compute_document_sizes``.
    """
    copies = _copy_count(F.col("row.draw"))
    report = F.struct(
        "value.source_size",
        "value.target",
        copies.alias("copies"),
        (copies * F.col("row.size")).alias("taken"),
    )
    return flatten(_join_plan(sizes, plan, budget).select("row", report.alias("value")))


def apply_mix(
    docs: DataFrame, plan: DataFrame, budget: float = 1.0, seed: int = 0
) -> DataFrame:
    """Return each row, unchanged, as many times as the mix plan specifies.

    ``seed`` must match the one passed to ``compute_document_sizes``. Empty texts are sampled like
    any other, but sources that have no words or are missing from the plan are dropped. Empty input
    produces empty output.
    """
    hashed_docs = docs.select(
        F.struct("*").alias("document"), "source", _sampling_hash(seed).alias("draw")
    )
    copies = F.array_repeat(F.lit(True), _copy_count(F.col("row.draw")).cast("int"))
    repeated = _join_plan(hashed_docs, plan, budget).select(
        "row.document", F.explode(copies)
    )
    return repeated.select("document.*")


def _sampling_hash(seed: int) -> Column:
    """Hash ``doc_id``, falling back to the text when the id is null."""
    hashed = F.xxhash64(
        F.lit(seed), "doc_id", F.when(F.isnull("doc_id"), F.col("text"))
    )
    return F.shiftrightunsigned(hashed, 64 - _SAMPLING_HASH_BITS)


def _join_plan(df: DataFrame, plan: DataFrame, budget: float) -> DataFrame:
    budget_plan = plan.filter(F.col("budget") == budget)
    lookup = budget_plan.select(
        F.struct("source").alias("key"), F.struct("*").alias("value")
    )
    return join_lookup(df, F.struct("source"), lookup, member=F.col("draw"))


def _copy_count(sampling_hash: Column) -> Column:
    return F.zeroifnull(
        F.col("value.passes") + (sampling_hash < F.col("value.threshold")).cast("int")
    )


def _solve_words_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Find the words per unit weight that meet the budget, by water-filling up to ``cap``."""
    level, prev_n_uncapped = 0.0, None
    while True:
        is_capped = cap <= level * F.col("weight")
        total_size, capped_size, uncapped_weight, n_uncapped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
            F.count_if(~is_capped),
        ).first()
        if not n_uncapped:
            return math.inf
        if n_uncapped == prev_n_uncapped:
            return level
        level = max(level, (budget * total_size - capped_size) / uncapped_weight)
        prev_n_uncapped = n_uncapped


def _compute_sampling_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash threshold that samples ``missing`` words for each ``key`` and ``budget``."""
    search_cols = ["key", "budget", "missing"]
    pending = targets.filter("missing > 0").selectExpr(*search_cols, "0L AS parent")
    resolved = []
    for shift in range(_SAMPLING_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        candidates = sizes.withColumn(
            "parent", F.shiftright("draw", shift + _BUCKET_BITS)
        )
        if resolved:
            candidates = candidates.join(pending, ["key", "parent"], "left_semi")
        boundaries = materialize(
            pending.join(_build_histogram(candidates, shift), ["key", "parent"])
            .withColumn("missing", F.col("missing") - F.col("below"))
            .filter("missing >= 0 AND missing < size"),
            "boundary-buckets",
        )
        resolved.append(boundaries.filter("low = high"))
        pending = boundaries.filter("low < high").selectExpr(
            *search_cols, "bucket AS parent"
        )
        if pending.isEmpty():
            break
    threshold_expr = "low + int(2 * missing > size) AS threshold"
    return union_by_name(*resolved).selectExpr("key", "budget", threshold_expr)


def _build_histogram(sizes: DataFrame, shift: int) -> DataFrame:
    """Compute each bucket's size, hash range and exclusive prefix sum (``below``) per parent."""
    window = Window.partitionBy("key", "parent").orderBy("bucket")
    return (
        sizes.groupBy("key", "parent", F.shiftright("draw", shift).alias("bucket"))
        .agg(
            F.sum("size").alias("size"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
        .withColumn("below", F.sum("size").over(window) - F.col("size"))
    )
