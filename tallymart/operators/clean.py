"""The clean layer: typed records, deduplicated to the latest record per customer.

IDs are compared exactly and never normalised, so null, the empty string and each whitespace-only
variant count as separate customers. They are kept here and counted in the data quality metrics.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions.text import normalized
from tallymart.functions.times import (
    business_day_end,
    parse_time,
    repair_time,
    timestamp_literal,
)
from tallymart.operators.groups import first_per_group
from tallymart.scratch import fits_broadcast
from tallymart.tables import RECORD_FIELDS

# The value of created_at in a CSV header row.
CREATED_AT_HEADER = "created_at"

_OLD_AND_NEW_COLUMNS = ("old_email", "old_created_at", "new_email", "new_created_at")


def is_record() -> Column:
    """Return a filter that is true for data rows, false for headers and null if ``created_at`` is null."""
    return F.col("created_at") != CREATED_AT_HEADER


def latest_first_order() -> list[Column]:
    """Return the sort order for deduplicating cleaned records: latest timestamp, then smallest email."""
    return [F.desc_nulls_last("created_at"), F.asc_nulls_first("email")]


def precedence_key(
    created_at_col: str = "created_at", email_col: str = "email"
) -> Column:
    """Return ``latest_first_order`` as a single sort key; the smaller value takes precedence."""
    return F.expr(
        f"struct({created_at_col} IS NULL AS undated, "
        f"TIMESTAMP_NTZ '1970-01-01' - {created_at_col} AS age, {email_col} AS email)"
    )


def clean_records(raw: DataFrame) -> DataFrame:
    """Return the data rows with normalised emails and parsed timestamps (null if invalid)."""
    return raw.filter(is_record()).withColumns(
        {"email": normalized("email"), "created_at": parse_time("created_at")}
    )


def get_latest_per_customer(records: DataFrame) -> DataFrame:
    """Return the latest cleaned record for each customer."""
    return first_per_group(
        records.select(*RECORD_FIELDS), ["customer_id"], latest_first_order()
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """Return one cleaned row per customer, regardless of input order or duplicate rows."""
    return get_latest_per_customer(clean_records(raw))


def get_customer_timestamps(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each customer's latest timestamp, which is all the marts need from the clean table.

    This is a plain hash aggregate: it neither reads emails nor sorts.
    """
    return (
        raw.filter(is_record())
        .groupBy(*by, "customer_id")
        .agg(F.max(parse_time("created_at")).alias("created_at"))
    )


def clean_with_lineage(raw: DataFrame) -> DataFrame:
    """Return the clean table with the load time and source file of each record's first occurrence."""
    lineage_cols = ["loaded_at", "file_id"]
    records = clean_records(raw).select(*RECORD_FIELDS, *lineage_cols)
    return first_per_group(
        records, ["customer_id"], [*latest_first_order(), *lineage_cols]
    )


def get_raw_as_of(raw: DataFrame, as_of_date: date) -> DataFrame:
    """Return the raw rows loaded before the end of the given business day."""
    return raw.filter(
        F.col("loaded_at") < timestamp_literal(business_day_end(as_of_date))
    )


def _prefix_columns(clean: DataFrame, prefix: str) -> DataFrame:
    return clean.selectExpr(
        f"true AS in_{prefix}",
        f"customer_id AS {prefix}_id",
        f"email AS {prefix}_email",
        f"created_at AS {prefix}_created_at",
    )


def _join_old_and_new(old: DataFrame, new: DataFrame, how: str) -> DataFrame:
    """Null-safe join two clean tables on ID. Both have unique IDs, so the join cannot be skewed."""
    return _prefix_columns(old, "old").join(
        _prefix_columns(new, "new"), F.expr("old_id <=> new_id"), how
    )


def _new_takes_precedence() -> Column:
    has_precedence = precedence_key("new_created_at", "new_email") < precedence_key(
        "old_created_at", "old_email"
    )
    return F.isnotnull("in_new") & (F.isnull("in_old") | has_precedence)


def merge_latest(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two clean tables, recording the ``action`` for each ID. Ties keep the existing row."""
    return (
        _join_old_and_new(existing, incoming, "full")
        .withColumn("wins", _new_takes_precedence())
        .selectExpr(
            "coalesce(old_id, new_id) AS customer_id",
            "if(wins, new_email, old_email) AS email",
            "if(wins, new_created_at, old_created_at) AS created_at",
            "CASE WHEN NOT wins THEN 'kept' WHEN in_old THEN 'updated' ELSE 'inserted' END action",
        )
    )


def get_records_to_upsert(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return old and new values for incoming customers that are new or supersede an existing row.

    For a small batch, existing rows are prefiltered with a semi join, which can broadcast the batch
    where the outer join cannot. For a large batch they are shuffled either way, so prefiltering
    would only scan the batch a second time.
    """
    incoming_ids = incoming.selectExpr("customer_id AS wanted_id")
    if fits_broadcast(incoming_ids):
        existing = existing.join(
            incoming_ids, F.expr("customer_id <=> wanted_id"), "left_semi"
        )
    upserts = _join_old_and_new(existing, incoming, "right").filter(
        _new_takes_precedence()
    )
    return upserts.selectExpr("new_id AS customer_id", *_OLD_AND_NEW_COLUMNS)


def repair_timestamp_formats(raw: DataFrame) -> DataFrame:
    """Return raw rows with a misformatted but recoverable timestamp, converted to the standard format."""
    invalid = raw.filter(F.isnull(parse_time("created_at")))
    repaired = invalid.withColumn(
        "created_at", repair_time("created_at").cast("string")
    )
    return repaired.filter("created_at IS NOT NULL")


def diff_customers(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the customers ``added``, ``removed`` or ``changed`` between two clean tables."""
    change_type = """
        CASE WHEN in_old IS NULL THEN 'added'
             WHEN in_new IS NULL THEN 'removed'
             WHEN NOT (old_email <=> new_email AND old_created_at <=> new_created_at) THEN 'changed'
        END"""
    return (
        _join_old_and_new(old, new, "full")
        .selectExpr(
            "coalesce(old_id, new_id) AS customer_id",
            f"{change_type} AS change_type",
            *_OLD_AND_NEW_COLUMNS,
        )
        .filter("change_type IS NOT NULL")
    )
