"""Unpivot wide data quality records to one row per metric and compute baselines for alert rules.

Windows run over the wide rows and the result is unpivoted afterwards, so shuffles and sorts process
one row per day instead of eight. The input history has one row per date (and per ``by`` group).
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.operators.calendar import day_range_window, date_ordered_window
from tallymart.tables import MONITORED_METRICS

BASELINE_DAYS = 3


def unpivot_metrics(
    history: DataFrame,
    id_cols: Sequence[str],
    metrics: Sequence[str] = MONITORED_METRICS,
    **measures: Callable[[str], Column],
) -> DataFrame:
    """Unpivot to one row per record and metric, keeping null values.

    Each function in ``measures`` takes a metric's column name and returns an extra output column.
    """
    wide = history.withColumns(
        {
            f"{metric}_{name}": measure(metric)
            for name, measure in measures.items()
            for metric in metrics
        }
    )
    stack_args = ", ".join(
        ", ".join([f"'{metric}'", metric, *(f"{metric}_{name}" for name in measures)])
        for metric in metrics
    )
    aliases = ", ".join(["metric_name", "metric_value", *measures])
    return wide.selectExpr(
        *id_cols, f"stack({len(metrics)}, {stack_args}) AS ({aliases})"
    )


def unpivot_monitored_metrics(history: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the value of each monitored metric on each date."""
    return unpivot_metrics(history, [*by, "run_date"])


def compute_run_baselines(history: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each metric with its previous value and mean over the previous three runs, not days."""
    run_window = date_ordered_window("run_date", by)
    baseline_window = run_window.rowsBetween(-3, -1)
    return unpivot_metrics(
        history,
        [*by, "run_date"],
        prev_value=lambda metric: F.lag(metric).over(run_window),
        avg_3_runs=lambda metric: F.avg(metric).over(baseline_window),
    )


def compute_day_baselines(history: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each metric with yesterday's value and the previous three days' latest value and mean.

    Missing days leave fewer values in the baseline; the window is not extended to older dates.
    """
    run_window = date_ordered_window("run_date", by)
    baseline_window = day_range_window("run_date", -BASELINE_DAYS, -1, by)
    return unpivot_metrics(
        history.withColumn(
            "days_since", F.date_diff("run_date", F.lag("run_date").over(run_window))
        ),
        [*by, "run_date", "days_since"],
        last_value=lambda metric: F.lag(metric).over(run_window),
        avg_3d=lambda metric: F.avg(metric).over(baseline_window),
    ).selectExpr(
        *by,
        "run_date",
        "metric_name",
        "metric_value",
        "if(days_since = 1, last_value, NULL) AS yesterday_value",
        f"if(days_since <= {BASELINE_DAYS}, last_value, NULL) AS prev_value",
        "avg_3d",
    )


def with_baseline_deltas(baselines: DataFrame) -> DataFrame:
    """Add the absolute and relative change against both baselines; rates are null for a zero baseline."""
    return baselines.selectExpr(
        "*",
        "metric_value - avg_3d AS delta_from_avg",
        "try_divide(metric_value - avg_3d, avg_3d) AS rate_from_avg",
        "metric_value - prev_value AS delta_value",
        "try_divide(metric_value - prev_value, prev_value) AS change_rate",
    )
