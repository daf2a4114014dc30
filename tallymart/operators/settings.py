"""Alert settings: defaults, per-shop overrides of the common settings, and validation."""

import json
from collections.abc import Mapping
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.times import business_date, timestamp_literal
from tallymart.operators.calendar import date_ordered_window
from tallymart.operators.groups import first_per_group, union_by_name
from tallymart.tables import (
    MONITORED_METRICS,
    SHOP_METRIC_KEY,
    SHOP_THRESHOLDS,
    THRESHOLDS,
)

ROW = "row"
ERROR_OR_KPI = "error_or_kpi"
CUMULATIVE = "cumulative"

# The default type, absolute threshold and relative threshold of each monitored metric.
DEFAULT_THRESHOLDS = (
    ("raw_row_count", ROW, 500, 0.2),
    ("clean_row_count", ROW, 500, 0.2),
    ("customer_id_empty_count", ERROR_OR_KPI, 10, 0.5),
    ("raw_duplicate_customer_id_rows", ERROR_OR_KPI, 10, 0.5),
    ("raw_created_at_invalid_count", ERROR_OR_KPI, 5, 0.5),
    ("clean_created_at_null_count", ERROR_OR_KPI, 5, 0.5),
    ("mart_daily_signups_sum_90d", ERROR_OR_KPI, 100, 0.3),
    ("mart_latest_cumulative", CUMULATIVE, 0, 0.0),
)

SETTING_VALUE_COLUMNS = ("metric_type", "threshold_abs", "threshold_rate", "is_enabled")

_SETTING_COLUMNS = ("metric_name", "metric_type", "threshold_abs", "threshold_rate")


def default_settings(spark: SparkSession, run_time: datetime) -> DataFrame:
    """Return the defaults as rows of the settings table, all enabled."""
    defaults = pa.Table.from_pylist(
        [dict(zip(_SETTING_COLUMNS, row, strict=True)) for row in DEFAULT_THRESHOLDS]
    )
    return spark.createDataFrame(defaults).withColumns(
        {"is_enabled": F.lit(True), "updated_at": timestamp_literal(run_time)}
    )


def apply_setting_changes(
    settings: DataFrame, changes: Mapping[str, Mapping], run_time: datetime
) -> DataFrame:
    """Return updated settings for the metrics in ``changes``; omitted fields keep their values."""
    if unknown_fields := {name for patch in changes.values() for name in patch} - set(
        SETTING_VALUE_COLUMNS
    ):
        raise ValueError(f"a setting has no {', '.join(sorted(unknown_fields))}")
    fields = ", ".join(
        f"{name}: {THRESHOLDS.types[name]}" for name in SETTING_VALUE_COLUMNS
    )
    schema = f"array<struct<metric_name: string, named: array<string>, new: struct<{fields}>>>"
    rows = [
        {"metric_name": metric, "named": list(patch), "new": dict(patch)}
        for metric, patch in changes.items()
    ]
    edits = F.from_json(F.lit(json.dumps(rows)), schema, {"mode": "FAILFAST"})
    update_exprs = (
        f"if(array_contains(named, '{c}'), new.{c}, {c}) AS {c}"
        for c in SETTING_VALUE_COLUMNS
    )
    return (
        settings.sparkSession.tvf.inline(edits)
        .join(settings, "metric_name", "left")
        .selectExpr("metric_name", *update_exprs)
        .withColumn("updated_at", timestamp_literal(run_time))
    )


def default_metric_type(metric_col: str) -> Column:
    """Map a column of metric names to their default metric types."""
    cases = " ".join(
        f"WHEN '{name}' THEN '{metric_type}'"
        for name, metric_type, *_ in DEFAULT_THRESHOLDS
    )
    return F.expr(f"CASE {metric_col} {cases} END")


def get_active_settings(settings: DataFrame) -> DataFrame:
    """Return enabled settings for monitored metrics, with a broadcast hint (at most eight rows)."""
    is_active = F.col("is_enabled") & F.col("metric_name").isin(*MONITORED_METRICS)
    return F.broadcast(settings.filter(is_active).select(*_SETTING_COLUMNS))


def _latest_edit_first() -> list[Column]:
    return [F.desc("updated_at"), F.desc("edit_id")]


def get_distinct_shop_ids(*sources: DataFrame) -> DataFrame:
    """Return the distinct shop ids across the given DataFrames."""
    return union_by_name(*(source.select("shop_id") for source in sources)).distinct()


def resolve_shop_settings(
    shops: DataFrame, edits: DataFrame, common_settings: DataFrame
) -> DataFrame:
    """Return each shop's latest edit per metric, falling back to the common setting."""
    # The common table is a small, manually maintained list, so attach it as a scalar subquery.
    common_array = common_settings.agg(
        F.collect_list(F.struct(*common_settings.columns))
    ).scalar()
    fallbacks = shops.select("shop_id", common_array.alias("common")).select(
        "shop_id", F.inline("common")
    )
    candidates = union_by_name(fallbacks, edits.filter("metric_name IS NOT NULL"))
    precedence_order = [F.isnull("edit_id"), *_latest_edit_first()]
    return first_per_group(candidates, SHOP_METRIC_KEY, precedence_order).select(
        SHOP_THRESHOLDS.columns
    )


def with_effective_settings(
    daily_metrics: DataFrame, edits: DataFrame, common_settings: DataFrame
) -> DataFrame:
    """As-of join each shop, date and metric to its effective setting, keeping only enabled rows.

    An edit takes effect on its business date. Each day's last edit is unioned with the metric
    rows and forward-filled, which avoids a range join between dates and edits.
    """
    setting = F.struct(
        "metric_type", "threshold_abs", "threshold_rate", "is_enabled", "edit_id"
    )
    dated_edits = edits.filter(
        F.col("metric_name").isin(*MONITORED_METRICS)
    ).withColumn("run_date", business_date("updated_at"))
    daily_edits = first_per_group(
        dated_edits, [*SHOP_METRIC_KEY, "run_date"], _latest_edit_first()
    ).select(*SHOP_METRIC_KEY, "run_date", setting.alias("edit"))
    fallbacks = (
        get_active_settings(common_settings)
        .selectExpr("*", "true AS is_enabled", "bigint(NULL) AS edit_id")
        .select("metric_name", setting.alias("fallback"))
    )
    latest_edit = F.last("edit", ignorenulls=True).over(
        date_ordered_window("run_date", SHOP_METRIC_KEY)
    )
    return (
        union_by_name(daily_metrics, daily_edits)
        .withColumn("own", latest_edit)
        .filter("edit IS NULL")
        .join(fallbacks, "metric_name", "left")
        .withColumn("setting", F.coalesce("own", "fallback"))
        .filter("setting.is_enabled")
        .select(*daily_metrics.columns, "setting.*")
    )


def audit_settings(shops: DataFrame, settings: DataFrame) -> DataFrame:
    """Find misconfigurations that suppress a shop's alert, make it null or trigger it every day."""
    expected = shops.select(
        "shop_id",
        F.explode(F.lit(list(MONITORED_METRICS))).alias("metric_name"),
        F.lit(True).alias("is_monitored"),
    )
    checks_sql = f"""
        CASE WHEN is_set IS NULL THEN array('missing')
             WHEN is_monitored IS NULL THEN array('unknown_metric')
             ELSE array(
                 if(is_enabled, NULL, 'not_enabled'),
                 if(metric_type IN {ROW, ERROR_OR_KPI, CUMULATIVE}, NULL, 'unknown_type'),
                 if(needs_thresholds AND (threshold_abs IS NULL OR threshold_rate IS NULL),
                    'null_threshold', NULL),
                 if(needs_thresholds AND (threshold_abs <= 0 OR threshold_rate <= 0),
                    'nonpositive_threshold', NULL))
        END"""
    return (
        settings.selectExpr(
            "*",
            "true AS is_set",
            f"NOT metric_type <=> '{CUMULATIVE}' AS needs_thresholds",
        )
        .join(expected, SHOP_METRIC_KEY, "full")
        .selectExpr(*SHOP_METRIC_KEY, f"explode({checks_sql}) AS problem")
        .filter("problem IS NOT NULL")
    )
