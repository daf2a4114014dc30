"""Per-group operations that are resistant to data skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of buckets a skewed group is split into; also the maximum rows per window partition.
SALT_BUCKETS = 2048


def compute_partition_count(df: DataFrame, rows_per_task: int) -> int:
    """Return enough partitions for at most about ``rows_per_task`` rows each, and one per core.

    Triggers a count. Spark sizes tasks by compressed bytes, which underestimates the work when
    rows multiply within a task.
    """
    default_parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(df.count() / rows_per_task), default_parallelism)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep each group's first row.

    Spark also applies the rank filter before the shuffle, so each input partition emits one row
    per group regardless of the group's size.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def keep_small_groups(
    df: DataFrame, group_col: str, member_col: str, max_size: int
) -> DataFrame:
    """Keep all rows of the groups with at most ``max_size`` rows, adding their ``group_size``.

    Each input partition shuffles at most ``max_size + 1`` rows per group, which is enough to
    detect an oversized group.
    """
    ordered_window = Window.partitionBy(group_col).orderBy(member_col)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.withColumn("_rank", F.row_number().over(ordered_window))
        .filter(F.col("_rank") <= max_size + 1)
        .withColumn("group_size", F.count("*").over(unbounded_window))
        .filter(F.col("group_size") <= max_size)
        .drop("_rank")
    )


def with_group_min_rank(
    df: DataFrame, group_col: str, member_col: str, rank: Column
) -> DataFrame:
    """Keep groups with multiple rows, adding ``group_size`` and the minimum rank as ``leader``.

    A plain window or a join with the aggregate would put a whole group in one task. Rows are
    salted by ``member_col`` instead, and only the per-salt aggregates are combined. The input is
    scanned twice, so it should be materialised.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(member_col), F.lit(SALT_BUCKETS)))
    group_window = Window.partitionBy(group_col)
    group_stats = (
        salted.groupBy(group_col, "_salt")
        .agg(F.count("*").alias("size"), F.min(rank).alias("least"))
        .select(
            group_col,
            "_salt",
            F.sum("size").over(group_window).alias("group_size"),
            F.min("least").over(group_window).alias("leader"),
        )
        .filter("group_size > 1")
    )
    return salted.join(group_stats, [group_col, "_salt"]).drop("_salt")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    result, *remaining = dfs
    for df in remaining:
        result = result.unionByName(df, allowMissingColumns=True)
    return result


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression per column, aliased to the column name, with null sums replaced by 0."""
    return [F.expr(f"coalesce(sum({column}), 0) AS {column}") for column in columns]
