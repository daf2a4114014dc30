"""Approximate aggregations that shuffle small, mergeable sketches instead of all ids or delays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions.text import is_empty
from tallymart.functions.times import business_date, parse_time, seconds_between
from tallymart.operators.calendar import date_ordered_window

_TASKS_PER_MERGE = 1_000

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14

# A frequent-items sketch of this size overcounts by at most 0.022% of the rows and never
# undercounts. The top-k limit is large enough to include every id that can reach HOT_SHARE.
HOT_SHARE = 0.001
_TRACKED_IDS = 10_000
_LISTED_IDS = 2_000
# Both sizes scale inversely with the share, up to Spark's limit of one million tracked items.
FINEST_SHARE = 0.00001

# A KLL sketch of this size has a rank error below 0.1% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 3_000


def build_daily_id_sketches(raw: DataFrame) -> DataFrame:
    """Return the row count and HyperLogLog sketch of non-empty ids for each load date."""
    return _sketch_by_key(
        raw.filter(~is_empty("customer_id")),
        key=business_date("loaded_at"),
        value=F.col("customer_id"),
        build=f"hll_sketch_agg(value, {_REGISTER_BITS})",
        merge="hll_union_agg(sketch)",
    ).toDF("load_date", "id_rows", "sketch")


def extend_id_sketches(sketches: DataFrame, raw_rows: DataFrame) -> DataFrame:
    """Merge additional raw rows, from any load date, into the daily sketches."""
    return (
        sketches.unionByName(build_daily_id_sketches(raw_rows))
        .groupBy("load_date")
        .agg(
            F.sum("id_rows").alias("id_rows"), F.hll_union_agg("sketch").alias("sketch")
        )
    )


def estimate_distinct_ids(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct id counts using only the daily sketches."""
    running_window = date_ordered_window("load_date")
    return sketches.select(
        "load_date",
        "id_rows",
        F.sum("id_rows").over(running_window).alias("id_rows_to_date"),
        F.hll_sketch_estimate("sketch").alias("distinct_ids"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(running_window)).alias(
            "distinct_ids_to_date"
        ),
    )


def find_hot_ids(raw: DataFrame, share: float = HOT_SHARE) -> DataFrame:
    """Find all ids in at least ``share`` of the rows with an id; may include some just below it."""
    max_tracked, top_k = (
        round(size * HOT_SHARE / share) for size in (_TRACKED_IDS, _LISTED_IDS)
    )
    sketch = _sketch_by_key(
        raw.filter(~is_empty("customer_id")),
        key=F.lit("all"),
        value=F.col("customer_id"),
        build=f"approx_top_k_accumulate(value, {max_tracked})",
        merge=f"approx_top_k_combine(sketch, {max_tracked})",
    )
    return sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (customer_id, estimated_rows)",
        "row_count AS total_rows",
    ).filter(f"estimated_rows >= {share} * total_rows")


def estimate_load_delay_quantiles(raw: DataFrame) -> DataFrame:
    """Estimate each shop's p50, p90 and p99 delay from record creation to load, in seconds."""
    sketches = _sketch_by_key(
        raw,
        key=F.col("shop_id"),
        value=seconds_between(parse_time("created_at"), F.col("loaded_at")),
        build=f"kll_sketch_agg_bigint(value, {_QUANTILE_SKETCH_SIZE})",
        merge=f"kll_merge_agg_bigint(sketch, {_QUANTILE_SKETCH_SIZE})",
    )
    quantile_exprs = (
        f"kll_sketch_get_quantile_bigint(sketch, {percentile} / 100) AS p{percentile}_seconds"
        for percentile in (50, 90, 99)
    )
    return sketches.selectExpr("key AS shop_id", "row_count", *quantile_exprs)


def _sketch_by_key(
    df: DataFrame, key: Column, value: Column, build: str, merge: str
) -> DataFrame:
    """Return the ``row_count`` and ``sketch`` of non-null values for each ``key`` that has any.

    Every task produces a partial sketch for a hot key. A two-level merge prevents a large scan
    from sending hundreds of thousands of them to a single task.
    """
    partition_group = F.expr(
        f"spark_partition_id() DIV {_TASKS_PER_MERGE} AS neighbours"
    )
    return (
        df.select(key.alias("key"), value.alias("value"), partition_group)
        .groupBy("key", "neighbours")
        .agg(F.count("value").alias("row_count"), F.expr(build).alias("sketch"))
        .filter("row_count > 0")
        .groupBy("key")
        .agg(F.sum("row_count").alias("row_count"), F.expr(merge).alias("sketch"))
    )
