"""DataFrame helpers shared by the corpus operators.

Operators nest the caller's columns in a ``row`` struct and their own results in a ``value``
struct, so input column names cannot collide with internal ones.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.operators.groups import SALT_BUCKETS, union_by_name
from tallymart.scratch import materialize

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maximum row count for broadcasting a lookup table, assuming narrow rows.
MAX_BROADCAST_ROWS = 100_000


def sanitised_text() -> Column:
    """Return ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used per array element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def pair_rows_with_value(df: DataFrame, value: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add a computed ``value`` column."""
    return df.select(F.struct("*").alias("row"), value.alias("value"))


def flatten(df: DataFrame) -> DataFrame:
    """Expand ``row`` and then ``value`` into columns; ``value`` fields override same-named ones."""
    value_cols = {name.lower() for name in df.schema["value"].dataType.names}
    row_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in value_cols
    ]
    return df.select(*(F.col("row")[name].alias(name) for name in row_cols), "value.*")


def join_lookup(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    member: Column,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left join a materialized lookup table on ``key``, returning ``row`` and ``value``.

    The lookup table is counted and broadcast if it is small. Otherwise the join key is salted by
    ``member`` and each value is replicated to the salts in use, so a skewed key cannot overload one
    task. Unmatched rows get a null ``value``. Wrap the key in a struct for a null-safe join.
    """
    salt = F.pmod(F.xxhash64(member), F.lit(SALT_BUCKETS))
    keyed_df = df.select(
        F.struct("*").alias("row"), key.alias("key"), salt.alias("salt")
    )
    if broadcast_rows and lookup_df.count() <= broadcast_rows:
        return keyed_df.join(F.broadcast(lookup_df), "key", "left").select(
            "row", "value"
        )
    salted_lookup_df = keyed_df.select("key", "salt").distinct().join(lookup_df, "key")
    return keyed_df.join(salted_lookup_df, ["key", "salt"], "left").select(
        "row", "value"
    )


def sample_per_class(
    docs: DataFrame, labels: DataFrame, n_classes: int, max_per_class: int, seed: int
) -> DataFrame:
    """Draw a stratified sample of at most ``max_per_class`` documents per class.

    ``labels`` has ``doc_id`` and ``label``. Null ids, null labels and labels outside
    ``[0, n_classes)`` are ignored. Duplicate ids resolve to their maximum label and maximum text.
    The ids with the smallest seeded hashes are selected, independent of partitioning.

    Returns ``doc_id``, ``label``, ``weight`` and ``text``. The weights average 1 and restore the
    class proportions of the full labelled set.
    """
    valid_df = materialize(
        labels.filter(F.col("label").between(0, n_classes - 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi"),
        "labels",
    )
    class_filters = [F.col("label") == label for label in range(n_classes)]
    class_counts = valid_df.agg(*map(F.count_if, class_filters)).first()
    sample_rate = sum(min(n, max_per_class) for n in class_counts) / max(
        sum(class_counts), 1
    )
    weight = F.lit([sample_rate * max(n / max_per_class, 1) for n in class_counts])[
        F.col("label")
    ]

    sort_keys = [F.xxhash64(F.lit(seed), "doc_id"), "doc_id"]
    sample_df = union_by_name(
        *(
            valid_df.filter(cond).orderBy(*sort_keys).limit(max_per_class)
            for cond in class_filters
        )
    )
    texts_df = docs.select("doc_id", "text").join(F.broadcast(sample_df), "doc_id")
    by_document = texts_df.groupBy("doc_id", "label", weight.alias("weight"))
    return by_document.agg(F.max(sanitised_text()).alias("text"))
