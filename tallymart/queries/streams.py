"""Queries that replay an extract through a streaming job and return its output table."""

import math

from pyspark.sql import DataFrame, SparkSession

from tallymart import tables
from tallymart.session import small_file_read_conf
from tallymart.sources.extracts import Extracts
from tallymart.streaming import layers, monitors
from tallymart.streaming.sink import drain

BATCHES = 3


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Ingest CSV uploads into the raw layer as they arrive, processing each file exactly once."""
    extracts = Extracts(spark, data_dir)
    warehouse = extracts.warehouse()
    files_per_batch = math.ceil(extracts.read("customer_files").count() / batches) or 1
    with small_file_read_conf(spark):
        drain(layers.ingest_uploads(warehouse, extracts.inbox(), files_per_batch))
    return warehouse.read(tables.RAW_RECORDS)


def stream_clean_customers(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Incrementally update the clean table from a stream of raw records."""
    extracts = Extracts(spark, data_dir)
    warehouse = extracts.warehouse()
    drain(layers.maintain_clean(warehouse, extracts.replay("raw_customers", batches)))
    return warehouse.read(tables.CLEAN)


def stream_daily_signups(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Incrementally update the daily mart, reassigning signup dates as newer records arrive."""
    extracts = Extracts(spark, data_dir)
    warehouse = extracts.warehouse()
    raw_stream = extracts.replay("raw_customers", batches)
    drain(layers.maintain_clean(warehouse, raw_stream, with_signups=True))
    return warehouse.read(tables.DAILY_SIGNUPS)


def stream_raw_quality_hourly(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Count raw data quality issues per shop and hour as records arrive."""
    extracts = Extracts(spark, data_dir)
    warehouse = extracts.warehouse()
    drain(
        monitors.count_hourly_defects(
            warehouse, extracts.replay("raw_customers", batches)
        )
    )
    return warehouse.read(tables.SHOP_HOURLY_QUALITY)


def stream_duplicate_counts(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Maintain duplicate counts per shop, regardless of how late the duplicates arrive."""
    extracts = Extracts(spark, data_dir)
    warehouse = extracts.warehouse()
    drain(
        monitors.count_duplicates(warehouse, extracts.replay("raw_customers", batches))
    )
    return warehouse.read(tables.SHOP_DUPLICATES)


def stream_shop_alerts(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Evaluate incoming reports, re-evaluating subsequent days after a late or corrected report."""
    extracts = Extracts(spark, data_dir)
    warehouse = extracts.warehouse(tables.SHOP_QUALITY, tables.THRESHOLDS)
    drain(
        monitors.judge_reports(warehouse, extracts.replay("quality_reports", batches))
    )
    return warehouse.read(tables.SHOP_ALERTS).drop("created_at")
