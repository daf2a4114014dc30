"""Unsupervised anomaly scores per shop day, requiring no labels or configured thresholds."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.models.deviations import (
    LOOKBACK_DAYS,
    compute_deviations_from_medians,
    log_scale_metrics,
)
from tallymart.operators.calendar import (
    date_ordered_window,
    sorted_array_median,
    with_moving_medians,
)
from tallymart.tables import MONITORED_METRICS, SHOP_KEY, SHOP_DAY_KEY

# Added to the median absolute deviation to avoid division by zero for near-constant metrics.
_MIN_SPREAD = 0.002
# The long-term baseline is the median of the runs at these offsets from the current day.
_LONG_TERM_DAY_OFFSETS = (-28, -21, -14, -7, 7, 14, 21, 28)
# A recent baseline further than this from the long-term one is treated as a persistent fault.
_PERSISTENT_FAULT_THRESHOLD = math.log(2)


def compute_anomaly_scores(history: DataFrame) -> DataFrame:
    """Score each shop day by the L2 norm of its scaled metric deviations.

    Each deviation is divided by the median absolute deviation for that shop and metric over the
    full history, which is robust to faults.
    """
    shop_window = Window.partitionBy("shop_id")
    scaled_deviations = compute_deviations_from_medians(
        _with_baseline_medians(history)
    ).withColumns(
        {
            name: F.col(name) / (F.median(F.abs(name)).over(shop_window) + _MIN_SPREAD)
            for name in MONITORED_METRICS
        }
    )
    sum_of_squares = " + ".join(
        f"coalesce({name} * {name}, 0)" for name in MONITORED_METRICS
    )
    return scaled_deviations.selectExpr(
        *SHOP_DAY_KEY, f"sqrt({sum_of_squares}) AS unusual_score"
    )


def _with_baseline_medians(history: DataFrame) -> DataFrame:
    """Add each metric's ``<name>_median`` over the preceding runs, regardless of date gaps.

    Fall back to the long-term baseline if there are no such runs or a fault affects most of them.
    """
    window = date_ordered_window("run_date", SHOP_KEY)

    def get_long_term_values(name: str) -> Column:
        values = F.array(
            *(F.lag(name, offset).over(window) for offset in _LONG_TERM_DAY_OFFSETS)
        )
        return F.sort_array(F.array_compact(values))

    def choose_baseline(name: str) -> Column:
        recent = F.col(f"{name}_median")
        long_term = sorted_array_median(f"{name}_far")
        is_faulty = F.abs(recent - long_term) > _PERSISTENT_FAULT_THRESHOLD
        return F.when(F.isnull(recent) | is_faulty, long_term).otherwise(recent)

    lookback = window.rowsBetween(-LOOKBACK_DAYS, -1)
    return (
        with_moving_medians(log_scale_metrics(history), MONITORED_METRICS, lookback)
        .withColumns(
            {f"{name}_far": get_long_term_values(name) for name in MONITORED_METRICS}
        )
        .withColumns(
            {f"{name}_median": choose_baseline(name) for name in MONITORED_METRICS}
        )
    )
