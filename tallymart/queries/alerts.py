"""Queries that evaluate alert rules on quality records and report on the resulting alerts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallymart.operators import metrics, recovery, triage
from tallymart.operators.alerts import (
    LegacyThresholds,
    PreviousDayRule,
    ShopThresholdRule,
    ThreeDayMeanRule,
    ThresholdRule,
)
from tallymart.plans.monitoring import raise_alerts
from tallymart.plans.shops import backfill_shop_alerts, raise_shop_alerts
from tallymart.queries import LAST_RECORDED_DAY, LAST_RUN_TIME
from tallymart.sources.extracts import Extracts
from tallymart.tables import ALERTS, SHOP_KEY, QUALITY, SHOP_QUALITY, THRESHOLDS


def _live_rule(extracts: Extracts) -> ThresholdRule:
    return ThresholdRule(extracts.read("alert_thresholds"))


def _shop_rule(extracts: Extracts) -> ShopThresholdRule:
    return ShopThresholdRule(
        extracts.read("alert_thresholds"), extracts.read("threshold_edits")
    )


def metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each shop's daily quality records into one row per monitored metric."""
    return metrics.unpivot_monitored_metrics(
        Extracts(spark, data_dir).read("shop_quality_history"), SHOP_KEY
    )


def metric_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop metric's previous value and its mean over the three preceding runs."""
    return metrics.compute_run_baselines(
        Extracts(spark, data_dir).read("shop_quality_history"), SHOP_KEY
    )


def alerts_thresholds(
    spark: SparkSession, data_dir: str, run_date: date | None = LAST_RECORDED_DAY
) -> DataFrame:
    """Evaluate one date with the live rule: configured thresholds against the three-day mean."""
    return raise_alerts(
        Extracts(spark, data_dir).warehouse(QUALITY, THRESHOLDS), run_date
    )


def alerts_avg3d(
    spark: SparkSession,
    data_dir: str,
    run_date: date | None = LAST_RECORDED_DAY,
    thresholds: LegacyThresholds = LegacyThresholds(),
) -> DataFrame:
    """Evaluate one date with the legacy three-day-mean rule."""
    warehouse = Extracts(spark, data_dir).warehouse(QUALITY)
    return raise_alerts(warehouse, run_date, rule=ThreeDayMeanRule(thresholds))


def alerts_prev_day(
    spark: SparkSession,
    data_dir: str,
    run_date: date | None = LAST_RECORDED_DAY,
    thresholds: LegacyThresholds = LegacyThresholds(),
) -> DataFrame:
    """Evaluate one date with the legacy previous-day rule."""
    warehouse = Extracts(spark, data_dir).warehouse(QUALITY)
    return raise_alerts(warehouse, run_date, rule=PreviousDayRule(thresholds))


def alerts_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the live rule's alerts for the last recorded day and return the full alert history."""
    warehouse = Extracts(spark, data_dir).warehouse(QUALITY, THRESHOLDS, ALERTS)
    raise_alerts(warehouse, LAST_RECORDED_DAY, LAST_RUN_TIME)
    return warehouse.read(ALERTS)


def alerts_partial_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the previous-day rule's alerts, preserving the existing three-day-mean columns."""
    warehouse = Extracts(spark, data_dir).warehouse(QUALITY, ALERTS)
    raise_alerts(warehouse, LAST_RECORDED_DAY, LAST_RUN_TIME, PreviousDayRule())
    return warehouse.read(ALERTS)


def shop_alerts_daily(
    spark: SparkSession, data_dir: str, run_date: date | None = LAST_RECORDED_DAY
) -> DataFrame:
    """Evaluate one date for every shop using per-shop settings, and store the alerts."""
    extracts = Extracts(spark, data_dir)
    return raise_shop_alerts(
        extracts.warehouse(SHOP_QUALITY), run_date, rule=_shop_rule(extracts)
    )


def alerts_backfill_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill alerts for all shops and dates with the live rule."""
    warehouse = Extracts(spark, data_dir).warehouse(SHOP_QUALITY, THRESHOLDS)
    return backfill_shop_alerts(warehouse, LAST_RUN_TIME)


def alerts_backfill_avg3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill alerts for all shops and dates with the legacy three-day-mean rule."""
    warehouse = Extracts(spark, data_dir).warehouse(SHOP_QUALITY)
    return backfill_shop_alerts(warehouse, LAST_RUN_TIME, ThreeDayMeanRule())


def alerts_backfill_prev_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill alerts for all shops and dates with the legacy previous-day rule."""
    warehouse = Extracts(spark, data_dir).warehouse(SHOP_QUALITY)
    return backfill_shop_alerts(warehouse, LAST_RUN_TIME, PreviousDayRule())


def alerts_thresholds_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce each shop's historical alerts using the settings in effect on each date."""
    extracts = Extracts(spark, data_dir)
    alerts = _shop_rule(extracts).judge(extracts.read("shop_quality_history"))
    return alerts.select(
        "shop_id",
        "run_date",
        "metric_name",
        "metric_value",
        "avg_3d",
        "is_spike",
        "is_drop",
        "is_anomaly",
        "threshold_abs",
        "threshold_rate",
        "edit_id",
    )


def alerts_baseline_without_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate shop metrics against anomaly-free baselines, so a recovery does not alert again."""
    extracts = Extracts(spark, data_dir)
    history = extracts.read("shop_quality_history")
    settings = extracts.read("alert_thresholds")
    return recovery.evaluate_with_anomaly_free_baseline(history, settings)


def alerts_rejudge_late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the alerts raised or withdrawn by late-arriving reports, including on subsequent dates."""
    extracts = Extracts(spark, data_dir)
    history = extracts.read("shop_quality_history")
    reports = extracts.read("quality_reports")
    return triage.find_alert_changes(_live_rule(extracts), history, reports)


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group alerts on consecutive days into episodes, so each incident is counted once."""
    extracts = Extracts(spark, data_dir)
    history = extracts.read("shop_quality_history")
    return triage.build_alert_episodes(
        _live_rule(extracts).judge(history, SHOP_KEY), history
    )


def alert_daily_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate alerts into one notification row per shop and date."""
    extracts = Extracts(spark, data_dir)
    history = extracts.read("shop_quality_history")
    return triage.build_daily_digest(
        _live_rule(extracts).judge(history, SHOP_KEY), history
    )
