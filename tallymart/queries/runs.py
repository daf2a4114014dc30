"""End-to-end scheduled pipeline runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallymart.operators.groups import union_by_name
from tallymart.plans import daily, monitoring
from tallymart.plans.marts import refresh_marts
from tallymart.queries import UPLOAD_DAY
from tallymart.sources.extracts import Extracts
from tallymart.sources.warehouse import Warehouse
from tallymart.tables import ALERTS, CLEAN, MARTS, QUALITY, RAW, THRESHOLDS

_MONITORING_TABLES = (QUALITY, ALERTS, THRESHOLDS)


def daily_run(
    spark: SparkSession, data_dir: str, run_date: date | None = UPLOAD_DAY
) -> DataFrame:
    """Run the full daily job, from ingesting pending uploads to evaluating the day's alerts."""
    extracts = Extracts(spark, data_dir)
    return daily.run_daily(
        extracts.warehouse(RAW, *_MONITORING_TABLES), extracts.inbox(), run_date
    )


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery by stopping and resuming the daily job twice; return table row counts."""
    extracts = Extracts(spark, data_dir)
    root_uri = extracts.warehouse(RAW, *_MONITORING_TABLES).root.uri
    inbox = extracts.inbox()
    for last_step in ("load", "quality", "alerts"):
        warehouse = Warehouse(spark, root_uri)
        daily.run_daily(warehouse, inbox, UPLOAD_DAY, stop_after=last_step, resume=True)
    snapshot = Warehouse(spark, root_uri).snapshot()
    return union_by_name(
        *(
            snapshot.read(table).selectExpr(
                f"'{table.name}' AS table_name", "count(*) AS row_count"
            )
            for table in (RAW, CLEAN, *MARTS, *_MONITORING_TABLES)
        )
    )


def ops_run(
    spark: SparkSession, data_dir: str, run_date: date | None = UPLOAD_DAY
) -> DataFrame:
    """Refresh the marts from the published clean table, then run only the monitoring steps."""
    warehouse = Extracts(spark, data_dir).warehouse(RAW, CLEAN, *_MONITORING_TABLES)
    refresh_marts(warehouse)
    return daily.run_monitoring(warehouse, run_date)


def missed_runs_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing dates in the quality history and evaluate alerts for all affected dates."""
    return monitoring.catch_up(
        Extracts(spark, data_dir).warehouse(RAW, QUALITY, THRESHOLDS)
    )


def ops_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all quality records and alerts from the raw table, using default settings."""
    return monitoring.rebuild_monitoring(Extracts(spark, data_dir).warehouse(RAW))
