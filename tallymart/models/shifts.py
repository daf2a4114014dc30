"""Detect level shifts and gradual drifts, which a three-day baseline absorbs and stops reporting.

A metric's level is its centred moving median over two weeks of runs, which preserves step changes
and ignores short incidents. For each day, the levels one week later and earlier are compared.

A metric is expected to follow its initial trend or to grow with the shop; any other change is
*unexplained*. Consecutive days with unexplained change in the same direction form a period. A period
with enough total change is a ``shift`` if one step accounts for most of it, and a ``drift`` otherwise.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.models.deviations import log_scale
from tallymart.operators.calendar import date_ordered_window, with_moving_medians
from tallymart.operators.groups import compute_partition_count
from tallymart.operators.metrics import unpivot_metrics
from tallymart.tables import MONITORED_METRICS, SHOP_KEY, SHOP_DAY_KEY, SHOP_METRIC_KEY

_WEEK = 7
_OPENING_RUNS = 6 * _WEEK
# Minimum unexplained two-week change needed to start or extend a period.
_SLACK = 0.02
# Size metrics. Their median change estimates shop growth, which each is expected to keep up with.
_SIZES = ("raw_row_count", "clean_row_count", "mart_latest_cumulative")
# This rolling sum stays flat in a steadily growing shop, and a campaign raises it for 90 days.
_ROLLING = "mart_daily_signups_sum_90d"
# Limit partition size: each shop day unpivots to a row per metric, held in several sorts at once.
_DAYS_PER_TASK = 50_000


def detect_level_shifts(history: DataFrame, min_change: float = 0.15) -> DataFrame:
    """Return one row per shift or drift whose unexplained relative change reaches ``min_change``.

    A shift starts and ends on the day of its step. It is only detected after persisting for a week.
    """
    by_shop = history.repartition(
        compute_partition_count(history, _DAYS_PER_TASK), *SHOP_KEY
    )
    periods = (
        _group_shift_periods(_with_unexplained_changes(_compute_levels(by_shop)))
        .groupBy(*SHOP_METRIC_KEY, "sign", "stretch")
        .agg(
            F.count("*").alias("runs"),
            F.min("run_date").alias("first_day"),
            F.max("run_date").alias("last_day"),
            F.min_by("behind", "run_date").alias("level_before"),
            F.max_by("ahead", "run_date").alias("level_after"),
            # A change appears on each day of a two-week window, so divide the sum by its length.
            F.expr(
                f"greatest(abs(sum(excess)) / {2 * _WEEK}, max(abs(excess))) AS amount"
            ),
            F.expr("max(struct(sign * step AS size, run_date)) AS step"),
        )
    )
    is_significant = "amount * sqrt(greatest(level_before, level_after)) >= 2"
    min_amount = math.log1p(min_change) * F.expr(
        f"if(metric_name = '{_ROLLING}', 2, 1)"
    )
    return (
        periods.filter((F.col("amount") >= min_amount) & (F.col("runs") > _WEEK))
        .filter(is_significant)
        .withColumn("is_shift", F.expr("step.size >= amount / 2"))
        .selectExpr(
            *SHOP_METRIC_KEY,
            "if(is_shift, 'shift', 'drift') AS kind",
            "if(sign > 0, 'up', 'down') AS direction",
            "if(is_shift, step.run_date, first_day) AS start_date",
            "if(is_shift, step.run_date, last_day) AS end_date",
            "level_before",
            "level_after",
            "expm1(sign * amount) AS unexplained_change",
        )
    )


def _compute_levels(history: DataFrame) -> DataFrame:
    """Return the current, previous-run, week-earlier and week-later levels per day and metric."""
    window = date_ordered_window("run_date", SHOP_KEY)
    smoothed = with_moving_medians(
        history, MONITORED_METRICS, window.rowsBetween(-_WEEK, _WEEK)
    )

    def level_at(offset: int) -> Callable[[str], Column]:
        return lambda metric: F.lead(f"{metric}_median", offset).over(window)

    offsets = {"behind": -_WEEK, "yesterday": -1, "today": 0, "ahead": _WEEK}
    measures = {name: level_at(offset) for name, offset in offsets.items()}
    return unpivot_metrics(smoothed, SHOP_DAY_KEY, **measures).dropna(
        subset=["behind", "ahead"]
    )


def _with_initial_trend(levels: DataFrame) -> DataFrame:
    """Add ``trend``, the expected two-week change extrapolated from the metric's first weeks.

    Later data is excluded, so even a long-running drift never becomes part of the baseline.
    """
    series_window = Window.partitionBy(SHOP_METRIC_KEY)

    def initial_median(expr: str) -> Column:
        return F.median(F.expr(f"if(run <= {_OPENING_RUNS}, {expr}, NULL)")).over(
            series_window
        )

    elapsed_fortnights = (F.col("run") - initial_median("run")) / (2 * _WEEK)
    return (
        levels.withColumn("run", F.row_number().over(series_window.orderBy("run_date")))
        .withColumn("gain", F.greatest(initial_median("ahead - behind"), F.lit(0.0)))
        .withColumn(
            "foreseen", initial_median("behind") + F.col("gain") * elapsed_fortnights
        )
        .withColumn("trend", log_scale("foreseen + gain") - log_scale("foreseen"))
    )


def _with_unexplained_changes(levels: DataFrame) -> DataFrame:
    """Add ``excess`` (the two-week change outside the expected range) and ``step`` (daily change).

    The expected range lies between the metric's trend and the shop's growth. Shop growth is the
    observed change in the size metrics, clamped to what a slowdown or a campaign could explain.
    """

    def size_metric_median(expr: str) -> Column:
        sizes = F.expr(f"if(metric_name IN {_SIZES}, {expr}, NULL)")
        return F.median(sizes).over(Window.partitionBy(SHOP_DAY_KEY))

    metric_trend = f"if(metric_name IN {_SIZES}, usual, least(trend, usual))"
    lower_bound = f"if(metric_name = '{_ROLLING}', 0, least({metric_trend}, growth))"
    return (
        _with_initial_trend(levels)
        .withColumn("move", log_scale("ahead") - log_scale("behind"))
        .withColumns(
            {"usual": size_metric_median("trend"), "actual": size_metric_median("move")}
        )
        .withColumn("growth", F.expr("greatest(0, least(actual, 1.5 * usual + 0.01))"))
        .withColumn("most", F.expr(f"greatest({metric_trend}, growth)"))
        .withColumn(
            "excess", F.expr(f"move - greatest({lower_bound}, least(move, most))")
        )
        .withColumn("step", log_scale("today") - log_scale("yesterday"))
    )


def _group_shift_periods(changes: DataFrame) -> DataFrame:
    """Return days with unexplained change; consecutive days of one sign share a ``stretch`` id."""
    window = date_ordered_window("run_date", SHOP_METRIC_KEY)
    return (
        changes.withColumn(
            "sign", F.expr(f"if(abs(excess) >= {_SLACK}, sign(excess), 0)")
        )
        .withColumn("turns", F.col("sign") != F.lag("sign").over(window))
        .withColumn("stretch", F.count_if("turns").over(window))
        .filter("sign != 0")
    )
