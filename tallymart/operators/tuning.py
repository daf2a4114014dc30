"""Backtests on shop history for tuning alert rules and thresholds before deployment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.operators.alerts import PreviousDayRule, ThreeDayMeanRule, apply_settings
from tallymart.operators.groups import union_by_name, sum_columns
from tallymart.operators.metrics import compute_day_baselines, with_baseline_deltas
from tallymart.operators.settings import (
    CUMULATIVE,
    get_active_settings,
    default_metric_type,
)
from tallymart.tables import SHOP_KEY, SHOP_DAY_KEY, SHOP_METRIC_KEY

SWEEP_PERCENTS = (25, 50, 100, 200, 400)

_VERDICT_SQL = """
    CASE WHEN is_spike THEN 'spike'
         WHEN is_drop THEN 'drop'
         WHEN is_anomaly IS NULL THEN 'unknown'
         ELSE 'normal'
    END"""


def compare_rules(history: DataFrame, settings: DataFrame) -> DataFrame:
    """Count shop-days and shops per metric and combination of the three rules' results.

    The rules are applied in sequence to the same baselines, which avoids joining their results.
    """
    daily_metrics = compute_day_baselines(history, SHOP_KEY)
    for name, rule in {
        "prev_day": PreviousDayRule(),
        "avg3d": ThreeDayMeanRule(),
    }.items():
        daily_metrics = rule.flag(daily_metrics).selectExpr(
            *daily_metrics.columns, f"{_VERDICT_SQL} AS {name}_verdict"
        )
    active_settings = get_active_settings(settings).withColumn("is_judged", F.lit(True))
    return (
        apply_settings(daily_metrics.join(active_settings, "metric_name", "left"))
        .withColumn(
            "thresholds_verdict", F.expr(f"if(is_judged, {_VERDICT_SQL}, 'not_judged')")
        )
        .groupBy(
            "metric_name", "prev_day_verdict", "avg3d_verdict", "thresholds_verdict"
        )
        .agg(
            F.count("*").alias("shop_days"), F.count_distinct("shop_id").alias("shops")
        )
    )


def sweep_thresholds(
    history: DataFrame, settings: DataFrame, percents: Sequence[int] = SWEEP_PERCENTS
) -> DataFrame:
    """Compute the alert volume per active metric with its thresholds scaled to each percentage."""
    trial_keys = ["metric_name", "factor_percent"]
    trials = (
        get_active_settings(settings)
        .withColumn("factor_percent", F.explode(F.lit(list(percents))))
        .withColumn("threshold_abs", F.expr("threshold_abs * (factor_percent / 100)"))
        .withColumn("threshold_rate", F.expr("threshold_rate * (factor_percent / 100)"))
    )
    # Aggregating per shop first reuses the baseline partitioning and avoids a distinct count.
    shop_counts = (
        apply_settings(
            compute_day_baselines(history, SHOP_KEY).join(trials, "metric_name")
        )
        .groupBy("shop_id", *trial_keys)
        .agg(
            F.count("*").alias("judged_days"),
            F.count_if("is_spike").alias("spikes"),
            F.count_if("is_drop").alias("drops"),
            F.count_if("is_anomaly").alias("anomalies"),
            F.count_if(F.isnull("is_anomaly")).alias("undecided"),
        )
    )
    return (
        union_by_name(shop_counts, trials.select(trial_keys))
        .groupBy(trial_keys)
        .agg(
            *sum_columns("judged_days", "spikes", "drops", "anomalies", "undecided"),
            F.expr("count_if(anomalies > 0) AS alerted_shops"),
        )
    )


def calibrate_thresholds(history: DataFrame, quantile: float = 0.95) -> DataFrame:
    """Propose thresholds per shop and metric from a quantile of past deviations from baseline."""

    def build_percentile_sql(delta_col: str) -> str:
        return f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY abs({delta_col}))"

    return (
        with_baseline_deltas(compute_day_baselines(history, SHOP_KEY))
        .filter(
            F.isnotnull("delta_from_avg")
            & (default_metric_type("metric_name") != CUMULATIVE)
        )
        .groupBy(SHOP_METRIC_KEY)
        .agg(
            F.count("*").alias("observed_days"),
            F.expr(
                f"floor({build_percentile_sql('delta_from_avg')}) + 1 AS proposed_abs"
            ),
            F.expr(build_percentile_sql("rate_from_avg")).alias(
                f"rate_p{quantile * 100:.0f}"
            ),
        )
    )


def compute_alert_accuracy(alerts: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute alert precision and recall per metric on labelled shop-days."""
    return (
        alerts.join(labels, SHOP_DAY_KEY)
        .groupBy("metric_name")
        .agg(
            F.count("*").alias("labelled_days"),
            F.expr("count_if(is_anomaly AND is_incident) AS true_alerts"),
            F.expr("count_if(is_anomaly AND NOT is_incident) AS false_alerts"),
            F.expr(
                "count_if(is_anomaly IS NOT TRUE AND is_incident) AS missed_incidents"
            ),
        )
        .selectExpr(
            "*",
            "try_divide(true_alerts, true_alerts + false_alerts) AS alert_precision",
            "try_divide(true_alerts, true_alerts + missed_incidents) AS incident_recall",
        )
    )


def compute_edit_impact(
    history: DataFrame, old_settings: DataFrame, new_settings: DataFrame
) -> DataFrame:
    """Return the new settings with counts of the historical alerts each would raise or withdraw.

    The old and new settings are both evaluated in a single pass over the shop history.
    """

    def with_alert_flag(
        daily_metrics: DataFrame, settings: DataFrame, flag_col: str
    ) -> DataFrame:
        active_settings = get_active_settings(settings).withColumn(
            "is_active", F.lit(True)
        )
        flagged = apply_settings(
            daily_metrics.join(active_settings, "metric_name", "left")
        )
        return flagged.selectExpr(
            *daily_metrics.columns, f"(is_active AND is_anomaly) IS TRUE AS {flag_col}"
        )

    comparison = with_alert_flag(
        with_alert_flag(
            compute_day_baselines(history, SHOP_KEY), old_settings, "before"
        ),
        new_settings,
        "after",
    )
    counts = comparison.groupBy("metric_name").agg(
        F.expr("count_if(after AND NOT before) AS raised_alerts"),
        F.expr("count_if(before AND NOT after) AS withdrawn_alerts"),
    )
    return new_settings.join(counts, "metric_name", "left").fillna(
        0, ["raised_alerts", "withdrawn_alerts"]
    )
