"""Queries that compute and store data quality metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallymart.operators import marts, quality, reports, triage
from tallymart.operators.clean import get_customer_timestamps
from tallymart.operators.merge import with_merge_action
from tallymart.operators.profiling import defect_counts
from tallymart.plans import monitoring, shops
from tallymart.plans.customers import rebuild_clean, rebuild_daily_signups
from tallymart.queries import LAST_RECORDED_DAY, UPLOAD_DAY
from tallymart.sources.extracts import Extracts
from tallymart.sources.warehouse import Warehouse
from tallymart.tables import DAILY_CUMULATIVE, SHOP_KEY, QUALITY, RAW, SHOP_QUALITY


def raw_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows, empty ids and invalid timestamps as a quick check, without shuffling ids."""
    counts_df = Extracts(spark, data_dir).read("raw_customers").agg(*defect_counts())
    return counts_df.toDF(
        "raw_row_count", "customer_id_empty_count", "raw_created_at_invalid_count"
    )


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate ids in the raw table and the extra rows they account for."""
    counts_df = quality.compute_raw_counts(
        Extracts(spark, data_dir).read("raw_customers")
    )
    return counts_df.select(
        "raw_duplicate_customer_id_keys", "raw_duplicate_customer_id_rows"
    )


def clean_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers, empty ids and null timestamps in the published clean table."""
    return quality.clean_counts(Extracts(spark, data_dir).read("stored_customers"))


def mart_counts(
    spark: SparkSession, data_dir: str, run_date: date = LAST_RECORDED_DAY
) -> DataFrame:
    """Compute recent and cumulative signup counts for marts derived from the raw table."""
    daily_df = marts.daily_signups(
        get_customer_timestamps(Extracts(spark, data_dir).read("raw_customers"))
    )
    return quality.compute_mart_counts(
        daily_df, marts.daily_cumulative(daily_df), run_date
    )


def quality_daily(
    spark: SparkSession, data_dir: str, run_date: date | None = LAST_RECORDED_DAY
) -> DataFrame:
    """Build the clean table and daily marts, then compute and store the day's quality record."""
    warehouse = Extracts(spark, data_dir).warehouse(RAW)
    _build_daily_marts(warehouse)
    return monitoring.record_quality(warehouse, run_date)


def quality_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert quality records for the last recorded day and the next; return the full history."""
    warehouse = Extracts(spark, data_dir).warehouse(RAW, QUALITY)
    _build_daily_marts(warehouse)
    for run_date in (LAST_RECORDED_DAY, UPLOAD_DAY):
        monitoring.record_quality(warehouse, run_date)
    return warehouse.read(QUALITY)


def quality_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the quality record for every past date from the raw data as of that date."""
    return monitoring.backfill_quality(Extracts(spark, data_dir).warehouse(RAW))


def shop_quality_daily(
    spark: SparkSession, data_dir: str, run_date: date | None = LAST_RECORDED_DAY
) -> DataFrame:
    """Compute and upsert the quality record for every shop, including shops with no raw rows."""
    warehouse = Extracts(spark, data_dir).warehouse(RAW, SHOP_QUALITY)
    return shops.record_shop_quality(warehouse, run_date)


def quality_reports_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending reports into the shop history and return it with each row's merge action."""
    extracts = Extracts(spark, data_dir)
    warehouse = extracts.warehouse(SHOP_QUALITY)
    with warehouse.draft() as draft:
        upserted_df = shops.merge_reports(draft, extracts.read("quality_reports"))
    before_df = extracts.read("shop_quality_history")
    after_df = warehouse.read(SHOP_QUALITY).select(before_df.columns)
    return with_merge_action(after_df, before_df, upserted_df, SHOP_QUALITY.key)


def merge_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate shop/date keys in the pending reports, which would fail a strict merge."""
    extracts = Extracts(spark, data_dir)
    return reports.find_key_conflicts(
        extracts.read("quality_reports"), extracts.read("shop_quality_history")
    )


def missing_run_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a shop had no quality run, so no alert could fire."""
    return triage.find_run_gaps(Extracts(spark, data_dir).read("shop_quality_history"))


def quality_contradictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shop days with inconsistent counts, such as marts that lag behind the clean table."""
    return quality.find_invariant_violations(
        Extracts(spark, data_dir).read("shop_quality_history"), SHOP_KEY
    )


def _build_daily_marts(warehouse: Warehouse) -> None:
    rebuild_clean(warehouse)
    with warehouse.draft() as draft:
        draft.replace(
            DAILY_CUMULATIVE, marts.daily_cumulative(rebuild_daily_signups(draft))
        )
