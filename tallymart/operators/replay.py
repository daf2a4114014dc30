"""Point-in-time counts for each layer on every past day, reconstructed in one pass over raw.

Rebuilding the clean layer for each day would cost O(days * rows). Instead, each id's state changes
are converted to deltas per load date, and running sums of the deltas give the daily counts. Rows
are pre-aggregated to one per id and load date, so even a hot key has at most one row per day in
its window partition.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions.times import business_date
from tallymart.operators.calendar import fill_missing_dates, date_ordered_window
from tallymart.operators.marts import RECENT_DAYS, compute_net_changes
from tallymart.operators.quality import summarise_ids, with_quality_flags
from tallymart.tables import QUALITY_COUNTS

# The delta that one id contributes to each count on one load date. The 90-day signup count also
# changes on days without a load, so it is handled separately.
_DELTA_EXPRS = {
    "raw_row_count": "raw_rows",
    "clean_row_count": "enters_clean",
    "raw_created_at_invalid_count": "raw_rows - valid_rows",
    "clean_created_at_null_count": "enters_clean - enters_marts",
    "customer_id_empty_count": "if(no_id, raw_rows + enters_clean, 0)",
    "raw_duplicate_customer_id_keys": "int(NOT no_id AND old_rows < 2 AND old_rows + raw_rows > 1)",
    "raw_duplicate_customer_id_rows": "if(no_id, NULL, raw_rows - int(old_rows = 0))",
    "mart_latest_cumulative": "enters_marts",
}


def _compute_daily_id_states(raw: DataFrame) -> DataFrame:
    """Summarise rows per id and load date, with the id's state before (old) and after (new)."""
    prior_window = date_ordered_window("load_date", ["customer_id"]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        summarise_ids(raw, [business_date("loaded_at").alias("load_date")])
        .withColumns(
            {
                "old_rows": F.coalesce(F.sum("raw_rows").over(prior_window), F.lit(0)),
                "had_record": F.max("has_record").over(prior_window),
                "old_date": F.max("signup_date").over(prior_window),
            }
        )
        .withColumn("new_date", F.greatest("old_date", "signup_date"))
    )


def compute_signup_restatements(raw: DataFrame) -> DataFrame:
    """Return the old and new values of the daily mart counts changed on each load date."""
    date_changes = _compute_daily_id_states(raw).filter("NOT old_date <=> new_date")
    running_total = F.sum("net_change").over(
        date_ordered_window("load_date", ["signup_date"])
    )
    return (
        compute_net_changes(date_changes, by=["load_date"])
        .withColumn("new_customers", running_total)
        .selectExpr(
            "load_date",
            "signup_date",
            "new_customers - net_change AS old_customers",
            "new_customers",
            "net_change",
        )
    )


def replay_daily_quality(raw: DataFrame) -> DataFrame:
    """Reconstruct the quality record as of each date from the first load to the last."""
    running_window = date_ordered_window("run_date")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts = _compute_daily_deltas(_compute_daily_id_states(raw)).select(
        "run_date",
        *(F.sum(name).over(running_window).alias(name) for name in QUALITY_COUNTS),
        F.max("last_load").over(full_window).alias("last_load"),
    )
    return with_quality_flags(
        fill_missing_dates(counts.filter("run_date <= last_load"), "run_date")
    )


def _compute_daily_deltas(id_states: DataFrame) -> DataFrame:
    """Compute the daily delta of each count from load and expiry events.

    A customer is a recent signup from the load that sets their signup date until that date expires.
    Each load cancels the expiry of the old date and schedules one for the new date. An expiry that
    is already in the past takes effect on the load date.
    """
    transitions = id_states.selectExpr(
        "*",
        "int(has_record IS TRUE AND had_record IS NOT TRUE) AS enters_clean",
        "int(old_date IS NULL AND new_date IS NOT NULL) AS enters_marts",
    )
    events_sql = f"""
        stack(3, load_date, true, enters_marts,
                 old_date + {RECENT_DAYS + 1}, false, 1,
                 new_date + {RECENT_DAYS + 1}, false, -1) AS (due_date, is_load, recent_signups)"""
    load_delta_exprs = [
        f"sum({delta}) FILTER (WHERE is_load) AS {name}"
        for name, delta in _DELTA_EXPRS.items()
    ]
    return (
        transitions.selectExpr("*", events_sql)
        .filter("due_date IS NOT NULL")
        .groupBy(F.greatest("due_date", "load_date").alias("run_date"))
        .agg(
            *map(F.expr, load_delta_exprs),
            F.sum("recent_signups").alias("mart_daily_signups_sum_90d"),
            F.max("load_date").alias("last_load"),
        )
    )
