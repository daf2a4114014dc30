"""Deduplicate and upsert shop quality reports, including late, duplicate and corrected ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.operators.groups import first_per_group
from tallymart.tables import QUALITY_COUNTS, SHOP_DAY_KEY


def has_full_key() -> Column:
    """Return a predicate that is true when both ``shop_id`` and ``run_date`` are non-null."""
    return F.isnotnull("shop_id") & F.isnotnull("run_date")


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the most recently measured report per shop-day, breaking ties by highest report id."""
    return first_per_group(
        reports.filter(has_full_key()),
        SHOP_DAY_KEY,
        [F.desc("measured_at"), F.desc("report_id")],
    )


def filter_newer_reports(latest_reports: DataFrame, history: DataFrame) -> DataFrame:
    """Keep reports whose shop-day has no applied report or only an older one."""
    version = F.struct("measured_at", "report_id")
    applied = history.filter("report_id IS NOT NULL").select(
        *SHOP_DAY_KEY, version.alias("applied")
    )
    is_newer = F.isnull("applied") | (version > F.col("applied"))
    return (
        latest_reports.join(applied, SHOP_DAY_KEY, "left")
        .filter(is_newer)
        .drop("applied")
    )


def upsert_reports(history: DataFrame, latest_reports: DataFrame) -> DataFrame:
    """Return the history with the given reports upserted by shop and date."""
    return history.join(latest_reports, SHOP_DAY_KEY, "left_anti").unionByName(
        latest_reports.select(history.columns)
    )


def find_key_conflicts(reports: DataFrame, history: DataFrame) -> DataFrame:
    """Find duplicate shop-day keys and count their distinct reports and measurements."""
    # Rows sharing a report_id are exact duplicates, so each report is in only one measurement group.
    measurements = (
        reports.filter(has_full_key())
        .groupBy(*SHOP_DAY_KEY, *QUALITY_COUNTS)
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct("report_id").alias("reports"),
        )
    )
    return (
        measurements.groupBy(SHOP_DAY_KEY)
        .agg(
            F.sum("deliveries").alias("source_rows"),
            F.sum("reports").alias("distinct_reports"),
            F.count("*").alias("distinct_measurements"),
        )
        .filter("source_rows > 1")
        .join(
            history.selectExpr(*SHOP_DAY_KEY, "true AS matches_target"),
            SHOP_DAY_KEY,
            "left",
        )
        .fillna({"matches_target": False})
    )
