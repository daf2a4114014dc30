"""Duplicate customer detection by exact ID, normalised ID or shared email."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions.text import is_empty, normalized
from tallymart.functions.times import parse_time
from tallymart.operators.clean import precedence_key
from tallymart.operators.groups import sum_columns, with_group_min_rank
from tallymart.operators.sketches import FINEST_SHARE, HOT_SHARE, find_hot_ids
from tallymart.tables import RECORD_FIELDS


def summarise_duplicate_ids(raw: DataFrame) -> DataFrame:
    """Summarise each ID with multiple raw rows: exact duplicates, changes and timestamp ties.

    Most IDs are processed in one task each after a single shuffle. The few skewed IDs use
    multi-stage aggregation instead. This call eagerly runs a frequency sketch to find them; both
    paths are exact, so the sketch's approximation error cannot affect the result.
    """
    records = raw.filter(~is_empty("customer_id")).select(*RECORD_FIELDS)
    is_skewed = F.col("customer_id").isin(_find_skewed_ids(raw))
    unskewed_summary = _aggregate_id_counts(
        _count_with_window(records.filter(~is_skewed))
    )
    skewed_summary = _aggregate_id_counts(
        _count_with_staged_aggregation(records.filter(is_skewed))
    )
    return unskewed_summary.unionByName(skewed_summary)


def _find_skewed_ids(raw: DataFrame) -> list[str]:
    """Return the hot IDs and any other ID with enough rows to fill a shuffle partition."""
    num_partitions = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_share = max(min(1 / num_partitions, HOT_SHARE), FINEST_SHARE)
    return [row.customer_id for row in find_hot_ids(raw, min_share).collect()]


def _count_with_window(records: DataFrame) -> DataFrame:
    """Return per-row partial counts for duplicate IDs, counting each record and email on its first row.

    Emails are normalised after the shuffle to avoid shuffling both the raw and normalised values.
    """
    ordered_window = Window.partitionBy("customer_id").orderBy(
        "address", "email", "created_at"
    )
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_new_record = F.row_number().over(ordered_window) == F.rank().over(ordered_window)
    # Nulls sort first and match the null that lag returns on the first row, so they are never counted.
    is_new_email = ~F.col("address").eqNullSafe(F.lag("address").over(ordered_window))
    return (
        records.repartition("customer_id")
        .withColumn("address", normalized("email"))
        .withColumns(
            {
                "rows_of_id": F.count("*").over(unbounded_window),
                "distinct_records": is_new_record.cast("int"),
                "distinct_emails": is_new_email.cast("int"),
            }
        )
        .filter("rows_of_id > 1")
        .withColumn("time", parse_time("created_at"))
        .selectExpr(
            "customer_id",
            "address AS email",
            "1 AS row_count",
            "distinct_records",
            "distinct_emails",
            "time AS first_time",
            "time AS last_time",
        )
    )


def _count_with_staged_aggregation(records: DataFrame) -> DataFrame:
    """Return partial counts per ID and email, aggregating first by record and then by email.

    Each stage aggregates map-side, so no single task receives all rows for an ID or an email.
    """
    record_counts = records.groupBy(*RECORD_FIELDS).count()
    return (
        record_counts.withColumn("time", parse_time("created_at"))
        .groupBy("customer_id", normalized("email").alias("email"))
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("distinct_records"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
        .withColumn("distinct_emails", F.isnotnull("email").cast("int"))
    )


def _aggregate_id_counts(partial_counts: DataFrame) -> DataFrame:
    min_latest_email = F.min(precedence_key("last_time"))["email"]
    max_latest_email = F.max(F.struct("last_time", "email"))["email"]
    is_tie = F.isnotnull(F.max("last_time")) & ~min_latest_email.eqNullSafe(
        max_latest_email
    )
    return (
        partial_counts.groupBy("customer_id")
        .agg(
            *sum_columns("row_count", "distinct_records", "distinct_emails"),
            F.min("first_time").alias("first_created_at"),
            F.max("last_time").alias("last_created_at"),
            is_tie.alias("decided_by_email"),
        )
        .filter("row_count > 1")
    )


def find_id_variants(clean: DataFrame) -> DataFrame:
    """Find customers whose IDs differ only in case or padding, and flag the surviving record."""
    customers = clean.filter(~is_empty("customer_id")).withColumn(
        "plain_id", normalized("customer_id")
    )
    rank = F.struct(precedence_key(), "customer_id")
    return with_group_min_rank(customers, "plain_id", "customer_id", rank).selectExpr(
        "customer_id",
        "plain_id",
        "group_size AS variants",
        "customer_id = leader.customer_id AS is_survivor",
    )


def find_shared_emails(clean: DataFrame) -> DataFrame:
    """Find emails shared by multiple customers, with the earliest customer for each."""
    earliest = F.min(F.struct(F.isnull("created_at"), "created_at", "customer_id"))
    return (
        clean.filter(~is_empty("customer_id") & (F.col("email") != ""))
        .groupBy("email")
        .agg(
            F.count("*").alias("customer_count"),
            earliest["customer_id"].alias("first_customer_id"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
        )
        .filter("customer_count > 1")
    )
