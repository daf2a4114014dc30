"""Queries that build and report on the signup marts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymart import tables
from tallymart.operators import marts, replay
from tallymart.operators.clean import get_customer_timestamps
from tallymart.operators.groups import union_by_name
from tallymart.plans.customers import (
    merge_records,
    rebuild_clean,
    rebuild_daily_signups,
)
from tallymart.plans.daily import run_incremental
from tallymart.plans.marts import register_mart_views, refresh_marts
from tallymart.scratch import materialize
from tallymart.sources.extracts import Extracts
from tallymart.tables import SHOP_KEY


def _compute_daily_signups(
    extracts: Extracts, group_cols: Sequence[str] = ()
) -> DataFrame:
    return marts.daily_signups(
        get_customer_timestamps(extracts.read("raw_customers"), group_cols), group_cols
    )


def daily_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of new customers per day (Tokyo time)."""
    extracts = Extracts(spark, data_dir)
    return extracts.warehouse().replace(
        tables.DAILY_SIGNUPS, _compute_daily_signups(extracts)
    )


def daily_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gap-filled daily mart of new and cumulative customers."""
    extracts = Extracts(spark, data_dir)
    return extracts.warehouse().replace(
        tables.DAILY_CUMULATIVE,
        marts.daily_cumulative(_compute_daily_signups(extracts)),
    )


def monthly_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of new customers per month (Tokyo time)."""
    extracts = Extracts(spark, data_dir)
    return extracts.warehouse().replace(
        tables.MONTHLY_SIGNUPS, marts.monthly_signups(_compute_daily_signups(extracts))
    )


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly mart with its running total and month-over-month growth."""
    extracts = Extracts(spark, data_dir)
    growth_df = marts.monthly_growth(
        marts.monthly_signups(_compute_daily_signups(extracts))
    )
    return extracts.warehouse().replace(tables.MONTHLY_GROWTH, growth_df)


def marts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all four marts from the published clean table and return their union."""
    warehouse = Extracts(spark, data_dir).warehouse(tables.CLEAN)
    refresh_marts(warehouse)
    return union_by_name(
        *(
            warehouse.read(mart)
            .withColumnRenamed(mart.key[0], "period_start")
            .selectExpr(f"'{mart.name}' AS mart", "*")
            for mart in tables.MARTS
        )
    )


def marts_publish_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and query the mart views before and after merging in the raw records."""
    extracts = Extracts(spark, data_dir)
    warehouse = extracts.warehouse(tables.CLEAN)

    def publish_and_read(version: int) -> DataFrame:
        refresh_marts(warehouse)
        register_mart_views(warehouse)
        query_template = "SELECT {0} AS edition, '{1}' AS table_name, * FROM {1}"
        view_dfs = (
            spark.sql(query_template.format(version, view_name)).withColumnRenamed(
                mart.key[0], "period_start"
            )
            for view_name, mart in tables.MARTS_BY_VIEW_NAME.items()
        )
        return materialize(union_by_name(*view_dfs), "reading")

    before_df = publish_and_read(1)
    merge_records(warehouse, extracts.read("raw_customers"))
    return before_df.unionByName(publish_and_read(2))


def daily_signups_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily mart from pending uploads and compare old and new counts."""
    extracts = Extracts(spark, data_dir)
    warehouse = extracts.warehouse(tables.RAW)
    rebuild_clean(warehouse)
    with warehouse.draft() as draft:
        before_df = rebuild_daily_signups(draft)
    run_incremental(warehouse, extracts.inbox())
    return marts.compare_signups(before_df, warehouse.read(tables.DAILY_SIGNUPS))


def signups_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each day's load changed the daily mart, including restatements of past dates."""
    return replay.compute_signup_restatements(
        Extracts(spark, data_dir).read("raw_customers")
    )


def first_signup_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily signups by each customer's earliest record and, like the mart, by the latest."""
    return marts.count_first_and_latest_signups(
        Extracts(spark, data_dir).read("raw_customers")
    )


def signups_rolling_90d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monitored 90-day rolling signup count for each day."""
    return marts.compute_rolling_signups(
        _compute_daily_signups(Extracts(spark, data_dir))
    )


def shop_daily_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gap-filled daily mart of new and cumulative customers for every shop."""
    extracts = Extracts(spark, data_dir)
    cumulative_df = marts.daily_cumulative(
        _compute_daily_signups(extracts, SHOP_KEY), SHOP_KEY
    )
    return extracts.warehouse().replace(tables.SHOP_DAILY_CUMULATIVE, cumulative_df)


def shop_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly growth mart for every shop."""
    extracts = Extracts(spark, data_dir)
    growth_df = marts.monthly_growth(
        marts.monthly_signups(_compute_daily_signups(extracts, SHOP_KEY), SHOP_KEY),
        SHOP_KEY,
    )
    return extracts.warehouse().replace(tables.SHOP_MONTHLY_GROWTH, growth_df)
