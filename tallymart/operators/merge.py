"""Helpers for upserting by key, since plain Parquet tables have no MERGE statement."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """Raised when multiple source rows share a key, which would make a merge nondeterministic."""


def require_unique_keys(source: DataFrame, key_cols: Sequence[str]) -> None:
    """Raise if two rows share a key. Keys containing a null never match and are ignored."""
    duplicate = (
        source.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .count()
        .filter("count > 1")
        .first()
    )
    if duplicate is not None:
        key_values = ", ".join(f"{column}={duplicate[column]}" for column in key_cols)
        raise DuplicateKeyError(f"{duplicate['count']} source rows have {key_values}")


def fill_missing_columns_from_target(
    source: DataFrame, target: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add columns missing from the source, using the target's values or null for new keys."""
    missing_cols = [column for column in target.columns if column not in source.columns]
    return source.join(target.select(*key_cols, *missing_cols), list(key_cols), "left")


def upsert(
    target: DataFrame,
    source: DataFrame,
    key_cols: Sequence[str],
    null_safe: bool = False,
) -> DataFrame:
    """Return all source rows plus the target rows with no matching key in the source."""
    equality_op = "<=>" if null_safe else "="
    join_condition = F.expr(
        " AND ".join(f"{column} {equality_op} new_{column}" for column in key_cols)
    )
    source_keys = source.selectExpr(
        *(f"{column} AS new_{column}" for column in key_cols)
    )
    return target.join(source_keys, join_condition, "left_anti").unionByName(source)


def with_merge_action(
    merged: DataFrame,
    original_target: DataFrame,
    source: DataFrame,
    key_cols: Sequence[str],
) -> DataFrame:
    """Mark each row of a merged table as ``inserted``, ``updated`` or ``kept``."""
    existing_keys = original_target.select(*key_cols, F.lit("updated").alias("action"))
    actions = (
        source.select(*key_cols)
        .join(existing_keys, list(key_cols), "left")
        .fillna({"action": "inserted"})
    )
    return merged.join(actions, list(key_cols), "left").fillna({"action": "kept"})
