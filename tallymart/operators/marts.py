"""Signups per business day and month.

The clean table keeps only each customer's latest record, so the marts count customers at their
latest timestamp, not their first. ``count_first_and_latest_signups`` measures the difference.
Only ``daily_signups`` scans customer rows; the other marts are derived from its small output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.times import business_date, parse_time
from tallymart.operators.calendar import (
    day_range_window,
    fill_missing_dates,
    date_ordered_window,
)
from tallymart.operators.groups import sum_columns

# Lookback for the rolling 90-day window. The current date is also included, so it spans 91 dates.
RECENT_DAYS = 90


def daily_signups(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count customers per date, omitting dates without signups and customers without a timestamp."""
    return (
        clean.filter("created_at IS NOT NULL")
        .groupBy(*by, business_date("created_at").alias("signup_date"))
        .agg(F.count("*").alias("new_customers"))
    )


def daily_cumulative(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return new and cumulative customer counts for every date from the first signup to the last."""
    running_total = F.sum("new_customers").over(date_ordered_window("signup_date", by))
    return fill_missing_dates(
        daily.withColumn("cumulative_customers", running_total),
        "signup_date",
        ["new_customers"],
        by,
    )


def monthly_signups(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate daily signups by month, omitting months without signups."""
    month = F.trunc("signup_date", "month").alias("signup_month")
    return daily.groupBy(*by, month).agg(*sum_columns("new_customers"))


def monthly_growth(monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the running total and the growth rate over the previous month with signups, skipping gaps."""
    month_window = date_ordered_window("signup_month", by)
    return monthly.withColumns(
        {
            "cumulative_customers": F.sum("new_customers").over(month_window),
            "prev_month_new_customers": F.lag("new_customers").over(month_window),
        }
    ).withColumn(
        "mom_growth_rate",
        F.expr(
            "try_divide(new_customers - prev_month_new_customers, prev_month_new_customers)"
        ),
    )


def compute_rolling_signups(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute rolling 90-day signups for every date from the first signup to the last."""
    rolling_window = day_range_window("signup_date", -RECENT_DAYS, 0, by)
    gap_filled = fill_missing_dates(daily, "signup_date", ["new_customers"], by)
    return gap_filled.withColumn(
        "signups_90d", F.sum("new_customers").over(rolling_window)
    )


def count_first_and_latest_signups(raw: DataFrame) -> DataFrame:
    """Count each date's first signups, latest signups and first signups superseded on a later date."""
    date_ranges = (
        raw.select("customer_id", business_date(parse_time("created_at")).alias("day"))
        .groupBy("customer_id")
        .agg(F.min("day").alias("first_day"), F.max("day").alias("latest_day"))
        .filter("first_day IS NOT NULL")
    )
    unpivoted = date_ranges.selectExpr(
        "stack(2, first_day, 1, 0, int(first_day != latest_day), latest_day, 0, 1, 0) "
        "AS (signup_date, first_signups, latest_signups, moved_away)"
    )
    return unpivoted.groupBy("signup_date").agg(
        *sum_columns("first_signups", "latest_signups", "moved_away")
    )


def compute_net_changes(date_changes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ``net_change`` per date when customers move from ``old_date`` to ``new_date``.

    A null date means the customer is not in the mart. Dates with no net change are omitted.
    """
    return (
        date_changes.selectExpr(
            *by, "stack(2, old_date, -1, new_date, 1) AS (signup_date, net_change)"
        )
        .filter("signup_date IS NOT NULL")
        .groupBy(*by, "signup_date")
        .agg(*sum_columns("net_change"))
        .filter("net_change != 0")
    )


def apply_signup_changes(daily: DataFrame, timestamp_changes: DataFrame) -> DataFrame:
    """Apply customer timestamp changes to the daily mart, dropping dates whose count falls to zero."""
    date_changes = timestamp_changes.select(
        business_date("old_created_at").alias("old_date"),
        business_date("new_created_at").alias("new_date"),
    )
    return (
        daily.unionByName(
            compute_net_changes(date_changes).withColumnRenamed(
                "net_change", "new_customers"
            )
        )
        .groupBy("signup_date")
        .agg(*sum_columns("new_customers"))
        .filter("new_customers > 0")
    )


def compare_signups(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two snapshots of the daily mart, labelling each date with its merge ``action``."""
    action = """
        CASE WHEN old_customers IS NULL THEN 'inserted'
             WHEN new_customers IS NULL THEN 'deleted'
             WHEN old_customers != new_customers THEN 'updated'
             ELSE 'kept'
        END"""
    return (
        old.withColumnRenamed("new_customers", "old_customers")
        .join(new, "signup_date", "full")
        .withColumn("action", F.expr(action))
        .fillna(0, ["old_customers", "new_customers"])
    )
