"""A variant of the production alert rule that excludes anomalous days from later baselines.

Each result depends on the previous three, and recursively on the entire history, which window
functions cannot express. Instead, each shop and metric series is collected into an array (bounded
by the number of days) and folded with an accumulator that holds the last three anomaly flags.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.operators.alerts import apply_settings, build_anomaly_sql
from tallymart.operators.calendar import date_ordered_window
from tallymart.operators.metrics import BASELINE_DAYS, unpivot_metrics
from tallymart.operators.settings import get_active_settings
from tallymart.tables import SHOP_KEY

# Sets of previous runs are encoded as bitmasks; bit 0 is the most recent run.
_RUN_BIT_POSITIONS = range(BASELINE_DAYS)
_ALL_RUNS_MASK = (1 << BASELINE_DAYS) - 1


def evaluate_with_anomaly_free_baseline(
    history: DataFrame, settings: DataFrame
) -> DataFrame:
    """Evaluate each shop-day against the non-anomalous runs of the previous three days."""
    active_settings = get_active_settings(settings)
    day_struct = F.struct(
        "run_date",
        "metric_value",
        "left_out",
        *(f"earlier_{bit}" for bit in _RUN_BIT_POSITIONS),
    )
    series = (
        _with_previous_runs(history)
        .join(active_settings, "metric_name")
        .groupBy("shop_id", *active_settings.columns)
        .agg(F.sort_array(F.collect_list(day_struct)).alias("day"))
        .withColumn("recent", F.expr(_build_anomaly_mask_sql()))
    )
    daily_metrics = series.select(
        "shop_id", *active_settings.columns, F.inline(F.arrays_zip("day", "recent"))
    )
    baseline_exprs = (
        f"{sql} AS {name}"
        for name, sql in _build_baseline_sql("day", "int(recent)").items()
    )
    return apply_settings(
        daily_metrics.selectExpr("*", "day.*", *baseline_exprs)
    ).select(
        "shop_id",
        "run_date",
        "metric_name",
        "metric_value",
        "prev_value",
        "avg_3d",
        "baseline_days",
        "is_spike",
        "is_drop",
        "is_anomaly",
    )


def _build_baseline_sql(day: str, anomaly_mask: str) -> dict[str, str]:
    """Build SQL for a day's baselines, excluding runs that are anomalous or beyond the lookback."""
    is_included = [
        f"getbit({day}.left_out | {anomaly_mask}, {bit}) = 0"
        for bit in _RUN_BIT_POSITIONS
    ]
    values = [
        f"if({is_included[bit]}, double({day}.earlier_{bit}), NULL)"
        for bit in _RUN_BIT_POSITIONS
    ]
    count_sql = " + ".join(f"int({value} IS NOT NULL)" for value in values)
    sum_sql = " + ".join(f"coalesce({value}, 0)" for value in values)
    prev_value_cases = " ".join(
        f"WHEN {is_included[bit]} THEN {day}.earlier_{bit}"
        for bit in _RUN_BIT_POSITIONS
    )
    return {
        "prev_value": f"CASE {prev_value_cases} END",
        "avg_3d": f"try_divide({sum_sql}, {count_sql})",
        "baseline_days": count_sql,
    }


def _build_anomaly_mask_sql() -> str:
    """Build SQL for each day's bitmask of prior anomalies, accumulated as one digit per day."""
    baseline_exprs = _build_baseline_sql("this", "trail.recent")
    baseline_struct = f"struct({baseline_exprs['prev_value']} AS previous, {baseline_exprs['avg_3d']} AS mean)"
    anomaly_predicate = build_anomaly_sql("this.metric_value", "it.mean", "it.previous")
    is_anomaly = f"exists(array({baseline_struct}), it -> {anomaly_predicate}) IS TRUE"
    next_mask = f"(trail.recent << 1 | int({is_anomaly})) & {_ALL_RUNS_MASK}"
    return f"""aggregate(
        day,
        named_struct('recent', 0, 'digits', ''),
        (trail, this) -> named_struct('recent', {next_mask}, 'digits', trail.digits || trail.recent),
        trail -> split(trail.digits, ''))"""


def _with_previous_runs(history: DataFrame) -> DataFrame:
    """Unpivot metrics with three lagged values; ``left_out`` masks runs missing or too old."""
    shop_window = date_ordered_window("run_date", SHOP_KEY)
    ages = [
        F.date_diff("run_date", F.lag("run_date", bit + 1).over(shop_window))
        for bit in _RUN_BIT_POSITIONS
    ]
    excluded_mask = sum(
        F.when(ages[bit] <= BASELINE_DAYS, 0).otherwise(1 << bit)
        for bit in _RUN_BIT_POSITIONS
    )
    lag_fns = {
        f"earlier_{bit}": lambda metric, offset=bit + 1: F.lag(metric, offset).over(
            shop_window
        )
        for bit in _RUN_BIT_POSITIONS
    }
    id_cols = ["shop_id", "run_date", "left_out"]
    return unpivot_metrics(
        history.withColumn("left_out", excluded_mask), id_cols, **lag_fns
    )
