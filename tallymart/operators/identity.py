"""Identity resolution: link customer IDs to the same person through shared emails."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions.text import is_empty
from tallymart.functions.times import business_month
from tallymart.operators.calendar import date_ordered_window
from tallymart.operators.clean import clean_records, get_customer_timestamps
from tallymart.operators.components import connected_components
from tallymart.operators.groups import (
    keep_small_groups,
    sum_columns,
    with_group_min_rank,
)

# An ID or email with more links than this is treated as a shared account or placeholder.
MAX_LINKS = 10


def _drop_empty_ids(raw: DataFrame) -> DataFrame:
    return raw.filter(~is_empty("customer_id"))


def resolve_identities(raw: DataFrame, max_links: int = MAX_LINKS) -> DataFrame:
    """Assign a ``person`` label to each ``customer_id`` linked to another. Most IDs are unlinked."""
    pairs = clean_records(_drop_empty_ids(raw)).select("customer_id", "email")
    links = pairs.filter("email != ''").distinct()
    shared_email_links = keep_small_groups(
        links, "email", "customer_id", max_links
    ).filter("group_size > 1")
    personal_id_links = keep_small_groups(links, "customer_id", "email", max_links)

    # Link the IDs that share an email to the smallest one to avoid generating all pairs.
    edges = (
        shared_email_links.join(personal_id_links, ["customer_id", "email"])
        .select(
            F.min("customer_id").over(Window.partitionBy("email")).alias("a"),
            F.col("customer_id").alias("b"),
        )
        .filter("a != b")
    )
    return connected_components(edges).toDF("customer_id", "person")


def identity_clusters(raw: DataFrame, max_links: int = MAX_LINKS) -> DataFrame:
    """Return every customer ID with its cluster ID (the smallest member ID) and cluster size."""
    clusters = with_group_min_rank(
        resolve_identities(raw, max_links),
        "person",
        "customer_id",
        F.col("customer_id"),
    )
    customer_ids = clean_records(_drop_empty_ids(raw)).select("customer_id").distinct()
    return customer_ids.join(clusters, "customer_id", "left").selectExpr(
        "customer_id",
        "coalesce(leader, customer_id) AS cluster_id",
        "coalesce(group_size, 1) AS cluster_size",
    )


def count_monthly_person_signups(
    raw: DataFrame, max_links: int = MAX_LINKS
) -> DataFrame:
    """Count new accounts and persons per month; a person is new in the month of their first account."""
    first_month = F.min("signup_month").over(Window.partitionBy("person"))
    return (
        get_customer_timestamps(_drop_empty_ids(raw))
        .filter("created_at IS NOT NULL")
        .join(resolve_identities(raw, max_links), "customer_id", "left")
        .groupBy(
            F.coalesce("person", "customer_id").alias("person"),
            business_month("created_at").alias("signup_month"),
        )
        .agg(F.count("*").alias("new_accounts"))
        .withColumn("is_first", F.col("signup_month") == first_month)
        .groupBy("signup_month")
        .agg(*sum_columns("new_accounts"), F.count_if("is_first").alias("new_persons"))
        .withColumn(
            "cumulative_persons",
            F.sum("new_persons").over(date_ordered_window("signup_month")),
        )
    )
