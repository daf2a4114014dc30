"""Relative deviations of shop metrics from their recent baselines, comparable across shop sizes."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.operators.calendar import day_range_window, with_moving_medians
from tallymart.tables import MONITORED_METRICS, SHOP_KEY, SHOP_DAY_KEY

# Added to a count before taking its logarithm, so that going from 1 to 2 is not a doubling.
_PSEUDOCOUNT = 10
# A seven-day median is robust to incidents lasting up to three days.
LOOKBACK_DAYS = 7
_CAMPAIGN_LIFT = math.log(1.5)


def log_scale(count_expr: str) -> Column:
    """Log-transform a count so that equal differences represent equal relative changes."""
    return F.expr(f"ln(if({count_expr} < 0, 0, double({count_expr})) + {_PSEUDOCOUNT})")


def log_scale_metrics(history: DataFrame) -> DataFrame:
    """Return the log-transformed monitored metrics for each shop day."""
    return history.select(
        *SHOP_DAY_KEY, *(log_scale(name).alias(name) for name in MONITORED_METRICS)
    )


def compute_deviations(history: DataFrame) -> DataFrame:
    """Compute each monitored metric's relative deviation per shop day, or null if it is undefined.

    The baseline is the median of the preceding week, so no future data is used.
    """
    lookback = day_range_window("run_date", -LOOKBACK_DAYS, -1, SHOP_KEY)
    return compute_deviations_from_medians(
        with_moving_medians(log_scale_metrics(history), MONITORED_METRICS, lookback)
    )


def compute_deviations_from_medians(metrics: DataFrame) -> DataFrame:
    """Compute each metric's deviation from ``<name>_median``, minus growth shared by the metrics.

    A campaign lifts all metrics equally, whereas an incident makes them diverge. Shared growth
    above the expected campaign lift is not subtracted.
    """
    deltas = metrics.selectExpr(
        *SHOP_DAY_KEY, *(f"{m} - {m}_median AS {m}" for m in MONITORED_METRICS)
    )
    non_null_count = " + ".join(
        f"int({name} IS NOT NULL)" for name in MONITORED_METRICS
    )
    sorted_deltas = F.sort_array(F.array(*MONITORED_METRICS), asc=False)
    shared_growth = F.greatest(
        F.get(sorted_deltas, F.expr(f"int(({non_null_count}) / 2)")), F.lit(0.0)
    )
    return deltas.withColumn(
        "harmless", F.least(shared_growth, F.lit(_CAMPAIGN_LIFT))
    ).selectExpr(
        *SHOP_DAY_KEY, *(f"{name} - harmless AS {name}" for name in MONITORED_METRICS)
    )
