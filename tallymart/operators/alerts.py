"""The three alert rules.

A rule evaluates every date in the history it is given, so daily runs and backfills share one
implementation; ``evaluate_date`` and ``evaluate_affected_dates`` filter the history first. Flags
follow SQL's three-valued logic: null means unknown because a value or threshold is missing.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.operators.calendar import expand_dates
from tallymart.operators.metrics import (
    BASELINE_DAYS,
    compute_day_baselines,
    with_baseline_deltas,
)
from tallymart.operators.settings import (
    CUMULATIVE,
    ROW,
    get_active_settings,
    default_metric_type,
    with_effective_settings,
)
from tallymart.tables import ALERTS, SHOP_KEY

ALERT_COLUMNS = tuple(column for column in ALERTS.columns if column != "created_at")
_MEAN_COLUMNS = ("avg_3d", "delta_from_avg", "rate_from_avg")


class AlertRule(Protocol):
    """Interface for rules that compute alert rows from a data quality history."""

    def judge(self, history: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return one row per date and evaluated metric."""


@dataclass(frozen=True)
class LegacyThresholds:
    """Thresholds for the legacy rules: one pair for row counts and one for all other metrics."""

    row_abs: int = 50
    row_rate: float = 0.3
    error_abs: int = 5
    error_rate: float = 1.0


@dataclass(frozen=True)
class ThresholdRule:
    """Current rule: compare against the three-day mean using thresholds from the settings table.

    Only enabled metrics are evaluated, and each row records the thresholds that were applied.
    """

    settings: DataFrame
    version = "v2_avg3d_thresholds"

    def judge(self, history: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        baselines = compute_day_baselines(history, by).join(
            get_active_settings(self.settings), "metric_name"
        )
        return _build_alert_rows(apply_settings(baselines), self.version, by)


@dataclass(frozen=True)
class ShopThresholdRule:
    """Per-shop variant of the current rule, using each shop's effective setting on each date.

    Output rows also include that setting's ``edit_id``, which is null for a common setting.
    """

    common: DataFrame
    edits: DataFrame
    version = ThresholdRule.version

    def judge(self, history: DataFrame, by: Sequence[str] = SHOP_KEY) -> DataFrame:
        baselines = with_effective_settings(
            compute_day_baselines(history, by), self.edits, self.common
        )
        return _build_alert_rows(
            apply_settings(baselines), self.version, [*by, "edit_id"]
        )


@dataclass(frozen=True)
class ThreeDayMeanRule:
    """Legacy v2 rule: compare against the three-day mean using fixed thresholds."""

    limits: LegacyThresholds = LegacyThresholds()
    version = "v2_avg3d"

    def judge(self, history: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        return _build_alert_rows(
            self.flag(compute_day_baselines(history, by)), self.version, by
        )

    def flag(self, baselines: DataFrame) -> DataFrame:
        """Add this rule's anomaly flag and threshold columns."""
        return _apply_legacy_thresholds(baselines, "avg_3d", "prev_value", self.limits)


@dataclass(frozen=True)
class PreviousDayRule:
    """Legacy v1 rule: compare against the previous calendar day using fixed thresholds."""

    limits: LegacyThresholds = LegacyThresholds()
    version = "v1.1"

    def judge(self, history: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        baselines = compute_day_baselines(history, by).withColumn(
            "prev_value", F.col("yesterday_value")
        )
        return _build_alert_rows(self.flag(baselines), self.version, by).drop(
            *_MEAN_COLUMNS
        )

    def flag(self, baselines: DataFrame) -> DataFrame:
        """Add this rule's anomaly flag and threshold columns."""
        return _apply_legacy_thresholds(
            baselines, "yesterday_value", "yesterday_value", self.limits
        )


def evaluate_date(
    rule: AlertRule, history: DataFrame, run_date: date, by: Sequence[str] = ()
) -> DataFrame:
    """Return the alerts for one date, scanning only that date and its baseline window."""
    date_col = F.col("run_date")
    recent_history = history.filter(
        date_col.between(run_date - timedelta(days=BASELINE_DAYS), run_date)
    )
    return rule.judge(recent_history, by).filter(date_col == run_date)


def evaluate_affected_dates(
    rule: AlertRule,
    history: DataFrame,
    changed_dates: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the alerts for ``changed_dates`` and any date whose baseline includes one of them."""
    join_keys = [*by, "run_date"]
    affected_dates = expand_dates(
        changed_dates.select(join_keys), "run_date", 0, BASELINE_DAYS
    )
    return rule.judge(select_required_history(history, changed_dates, by), by).join(
        affected_dates, join_keys, "left_semi"
    )


def select_required_history(
    history: DataFrame, changed_dates: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the history rows needed to evaluate every date affected by ``changed_dates``."""
    join_keys = [*by, "run_date"]
    required_dates = expand_dates(
        changed_dates.select(join_keys), "run_date", -BASELINE_DAYS, BASELINE_DAYS
    )
    return history.join(required_dates, join_keys, "left_semi")


def apply_settings(baselines: DataFrame) -> DataFrame:
    """Add the current rule's anomaly flags using each row's metric type and thresholds."""
    return _with_anomaly_flags(
        baselines, *_build_spike_and_drop_sql("avg_3d", "prev_value", settle_rate=True)
    )


def build_anomaly_sql(value: str, mean: str, previous: str) -> str:
    """Build the current rule's SQL predicate for these operands, using the row's type and thresholds."""
    return " OR ".join(
        _build_spike_and_drop_sql(mean, previous, settle_rate=True, value=value)
    )


def _apply_legacy_thresholds(
    baselines: DataFrame, baseline: str, previous: str, thresholds: LegacyThresholds
) -> DataFrame:
    """Flag anomalies using fixed thresholds. The row-count pair is recorded whichever pair applied."""
    is_row_metric = F.col("metric_type") == ROW
    with_thresholds = baselines.withColumn(
        "metric_type", default_metric_type("metric_name")
    ).withColumns(
        {
            "threshold_abs": F.when(is_row_metric, thresholds.row_abs).otherwise(
                thresholds.error_abs
            ),
            "threshold_rate": F.when(is_row_metric, thresholds.row_rate).otherwise(
                thresholds.error_rate
            ),
        }
    )
    flagged = _with_anomaly_flags(
        with_thresholds,
        *_build_spike_and_drop_sql(baseline, previous, settle_rate=False),
    )
    return flagged.withColumns(
        {
            "threshold_abs": F.lit(thresholds.row_abs).cast("bigint"),
            "threshold_rate": F.lit(float(thresholds.row_rate)),
        }
    )


def _build_spike_and_drop_sql(
    baseline: str, previous: str, settle_rate: bool, value: str = "metric_value"
) -> tuple[str, str]:
    """Build SQL predicates for a spike and a drop that reach the absolute or rate threshold.

    Both are false when the baseline is null. A cumulative metric never alerts on an increase and
    alerts on any decrease. With ``settle_rate``, an undefined rate does not make the result null:
    at a zero baseline only the absolute threshold applies.
    """

    def build_predicate(delta: str, cumulative_condition: str) -> str:
        rate = f"try_divide({delta}, {baseline})"
        rate_condition = f"{rate} >= threshold_rate"
        if settle_rate:
            rate_condition = (
                f"{baseline} != 0 AND coalesce({rate}, 0) >= threshold_rate"
            )
        threshold_condition = f"{delta} >= threshold_abs OR ({rate_condition})"
        condition = f"if(metric_type = '{CUMULATIVE}', {cumulative_condition}, {threshold_condition})"
        return f"({baseline} IS NOT NULL AND {condition})"

    return (
        build_predicate(f"{value} - {baseline}", cumulative_condition="false"),
        build_predicate(
            f"{baseline} - {value}", cumulative_condition=f"{value} < {previous}"
        ),
    )


def _with_anomaly_flags(
    baselines: DataFrame, spike_sql: str, drop_sql: str
) -> DataFrame:
    flagged = baselines.selectExpr(
        "*", f"{spike_sql} AS is_spike", f"{drop_sql} AS is_drop"
    )
    return flagged.selectExpr("*", "is_spike OR is_drop AS is_anomaly")


def _build_alert_rows(
    flagged: DataFrame, rule_version: str, extra_cols: Sequence[str]
) -> DataFrame:
    versioned = with_baseline_deltas(flagged).withColumn(
        "rule_version", F.lit(rule_version)
    )
    return versioned.select(*extra_cols, *ALERT_COLUMNS)
