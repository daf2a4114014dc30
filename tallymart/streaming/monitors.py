"""Streaming data quality metrics and alerts, updated between daily runs.

There are no watermarks: rows can arrive years late and must still be counted.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallymart.functions.text import is_empty
from tallymart.operators.alerts import ThresholdRule
from tallymart.operators.groups import union_by_name, sum_columns
from tallymart.operators.profiling import defect_counts
from tallymart.plans.shops import merge_reports
from tallymart.session import enable_rocksdb_state_store
from tallymart.sources.warehouse import Transaction, Warehouse
from tallymart.streaming.sink import build_warehouse_writer
from tallymart.tables import SHOP_DUPLICATES, SHOP_HOURLY_QUALITY, THRESHOLDS


def count_hourly_defects(
    warehouse: Warehouse, raw_stream: DataFrame
) -> DataStreamWriter:
    """Maintain counts of rows, empty ids and invalid timestamps per shop and load hour.

    The counts are additive, so the stored table is the only state and windows never close.
    """

    def process_batch(txn: Transaction, df: DataFrame) -> None:
        by_hour = df.groupBy(
            "shop_id", F.window("loaded_at", "1 hour").start.alias("hour_start")
        )
        txn.accumulate(SHOP_HOURLY_QUALITY, by_hour.agg(*defect_counts()))

    return build_warehouse_writer(
        raw_stream, warehouse, "hourly_quality", process_batch
    )


def count_duplicates(warehouse: Warehouse, raw_stream: DataFrame) -> DataStreamWriter:
    """Maintain counts of distinct ids, duplicate keys and duplicate rows per shop.

    The RocksDB state store holds each id's row count and the min, max and sum of its rows' batch
    timestamps. These show whether all of its rows, or all but one, arrived in the current
    micro-batch, so the cost scales with batch size rather than with the number of known ids.
    """
    enable_rocksdb_state_store(raw_stream.sparkSession)
    batch_time = F.unix_millis(F.current_timestamp()).cast("decimal(19)")
    # Each row is also counted under a null id, whose state holds the shop's total.
    keys = F.explode(F.array("customer_id", F.lit(None))).alias("id")
    updated_ids_df = (
        raw_stream.filter(~is_empty("customer_id"))
        .select("shop_id", keys, batch_time.alias("time"))
        .groupBy("shop_id", "id")
        .agg(
            *map(
                F.expr,
                ["count(*) n", "min(time) low", "max(time) high", "sum(time) total"],
            )
        )
        .withColumn("now", batch_time)
    )
    is_new_duplicate = "now IN (low, high) AND total = low + high + (n - 2) * now"
    deltas_df = updated_ids_df.selectExpr(
        "shop_id",
        "bigint(id IS NOT NULL AND low = high) AS distinct_ids",
        f"bigint(id IS NOT NULL AND n > 1 AND {is_new_duplicate}) AS duplicate_keys",
        "if(id IS NULL, n, NULL) AS all_rows",
    )

    def process_batch(txn: Transaction, df: DataFrame) -> None:
        stored_df = txn.read(SHOP_DUPLICATES)
        totals_df = (
            union_by_name(
                stored_df.selectExpr("*", "distinct_ids + duplicate_rows AS all_rows"),
                df,
            )
            .groupBy("shop_id")
            .agg(
                *sum_columns("distinct_ids", "duplicate_keys"),
                F.max("all_rows").alias("all_rows"),
            )
            .withColumn("duplicate_rows", F.expr("all_rows - distinct_ids"))
        )
        txn.replace(SHOP_DUPLICATES, totals_df)

    return build_warehouse_writer(deltas_df, warehouse, "duplicates", process_batch)


def judge_reports(
    warehouse: Warehouse, report_stream: DataFrame, run_time: datetime | None = None
) -> DataStreamWriter:
    """Merge reports into the shop quality history and evaluate alerts using global thresholds."""

    def process_batch(txn: Transaction, reports_df: DataFrame) -> None:
        merge_reports(txn, reports_df, ThresholdRule(txn.read(THRESHOLDS)), run_time)

    return build_warehouse_writer(
        report_stream, warehouse, "reports", process_batch, repeatable=True
    )
