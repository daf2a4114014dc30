"""Queries for managing alert settings and backtesting them against historical metrics."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallymart.models.incidents import get_incident_labels
from tallymart.operators import settings, tuning
from tallymart.operators.alerts import ThresholdRule
from tallymart.plans.monitoring import update_settings, seed_settings
from tallymart.plans.shops import refresh_shop_settings
from tallymart.sources.extracts import Extracts
from tallymart.tables import SHOP_KEY, SHOP_QUALITY, THRESHOLDS

PROPOSED_CHANGES = {
    "raw_created_at_invalid_count": {
        "metric_type": settings.ERROR_OR_KPI,
        "threshold_abs": 5,
        "threshold_rate": 0.5,
        "is_enabled": True,
    },
    "clean_row_count": {"metric_type": settings.CUMULATIVE},
    "mart_daily_signups_sum_90d": {"is_enabled": False},
}


def thresholds_seed_merge(
    spark: SparkSession, data_dir: str, run_time: datetime | None = datetime(2025, 1, 1)
) -> DataFrame:
    """Upsert the eight default settings and return the full thresholds table."""
    warehouse = Extracts(spark, data_dir).warehouse(THRESHOLDS)
    seed_settings(warehouse, run_time)
    return warehouse.read(THRESHOLDS)


def threshold_edit_impact(
    spark: SparkSession,
    data_dir: str,
    changes: Mapping[str, Mapping] = PROPOSED_CHANGES,
    run_time: datetime | None = datetime(2025, 1, 1),
) -> DataFrame:
    """Update individual settings and count the historical alerts each would add or remove."""
    warehouse = Extracts(spark, data_dir).warehouse(THRESHOLDS, SHOP_QUALITY)
    previous_df = warehouse.read(THRESHOLDS)
    update_settings(warehouse, changes, run_time)
    return tuning.compute_edit_impact(
        warehouse.read(SHOP_QUALITY), previous_df, warehouse.read(THRESHOLDS)
    )


def shop_thresholds_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each shop's effective settings, with shop edits overriding the global settings."""
    extracts = Extracts(spark, data_dir)
    warehouse = extracts.warehouse(SHOP_QUALITY, THRESHOLDS)
    return refresh_shop_settings(warehouse, extracts.read("threshold_edits"))


def threshold_config_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shop settings that suppress an alert, prevent its evaluation or trigger it daily."""
    extracts = Extracts(spark, data_dir)
    edits_df = extracts.read("threshold_edits")
    shops_df = settings.get_distinct_shop_ids(
        extracts.read("shop_quality_history"), edits_df
    )
    effective_df = settings.resolve_shop_settings(
        shops_df, edits_df, extracts.read("alert_thresholds")
    )
    return settings.audit_settings(shops_df, effective_df)


def alert_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the three alert rules to show where their results differ."""
    extracts = Extracts(spark, data_dir)
    return tuning.compare_rules(
        extracts.read("shop_quality_history"), extracts.read("alert_thresholds")
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest tighter and looser thresholds over the full history to estimate alert volume."""
    extracts = Extracts(spark, data_dir)
    return tuning.sweep_thresholds(
        extracts.read("shop_quality_history"), extracts.read("alert_thresholds")
    )


def threshold_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose thresholds for each shop and metric from its own history."""
    return tuning.calibrate_thresholds(
        Extracts(spark, data_dir).read("shop_quality_history")
    )


def alert_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-metric precision and recall of live alerts against reviewed incident labels."""
    extracts = Extracts(spark, data_dir)
    rule = ThresholdRule(extracts.read("alert_thresholds"))
    alerts_df = rule.judge(extracts.read("shop_quality_history"), SHOP_KEY)
    return tuning.compute_alert_accuracy(
        alerts_df, get_incident_labels(extracts.read("incident_reviews"))
    )
