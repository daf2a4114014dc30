"""On-call triage views of shop alerts: episodes, digests, corrections and gaps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.operators.alerts import AlertRule, select_required_history
from tallymart.operators.calendar import date_ordered_window
from tallymart.operators.groups import union_by_name
from tallymart.operators.metrics import BASELINE_DAYS
from tallymart.operators.reports import get_latest_reports, upsert_reports
from tallymart.tables import SHOP_KEY, SHOP_DAY_KEY, SHOP_METRIC_KEY


def build_alert_episodes(alerts: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row per sequence of consecutive anomalous days for each shop and metric."""
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    episode_key = F.date_sub(
        "run_date",
        F.row_number().over(date_ordered_window("run_date", SHOP_METRIC_KEY)),
    )
    last_runs = history.groupBy("shop_id").agg(F.max("run_date").alias("last_run"))
    return (
        alerts.filter("is_anomaly")
        .withColumn("stretch", episode_key)
        .groupBy(*SHOP_METRIC_KEY, "stretch")
        .agg(
            F.min("run_date").alias("start_date"),
            F.max("run_date").alias("end_date"),
            F.count("*").alias("day_count"),
            F.count_if("is_spike").alias("spike_days"),
            F.count_if("is_drop").alias("drop_days"),
            F.max(F.abs("delta_from_avg")).alias("peak_delta"),
        )
        .join(last_runs, "shop_id")
        .withColumn("is_open", F.expr("end_date = last_run"))
        .drop("stretch", "last_run")
    )


def build_daily_digest(alerts: DataFrame, history: DataFrame) -> DataFrame:
    """Summarise each shop-day with an anomaly or an empty layer, counting new alerts separately."""

    def concat_flagged_metrics(flag_col: str) -> Column:
        metric_names = F.collect_list(F.when(F.col(flag_col), F.col("metric_name")))
        return F.array_join(F.sort_array(metric_names), ",")

    anomalies = alerts.filter("is_anomaly").withColumn(
        "last_anomaly",
        F.lag("run_date").over(date_ordered_window("run_date", SHOP_METRIC_KEY)),
    )
    empty_layer_days = history.filter("alert_raw_zero OR alert_clean_zero").select(
        SHOP_DAY_KEY
    )
    return (
        union_by_name(anomalies, empty_layer_days)
        .groupBy(SHOP_DAY_KEY)
        .agg(
            F.bool_or(F.isnull("metric_name")).alias("layer_empty"),
            F.count("metric_name").alias("anomaly_count"),
            F.expr(
                "count_if(is_anomaly AND NOT last_anomaly <=> run_date - 1) new_anomaly_count"
            ),
            concat_flagged_metrics("is_spike").alias("spike_metrics"),
            concat_flagged_metrics("is_drop").alias("drop_metrics"),
        )
    )


def find_alert_changes(
    rule: AlertRule, history: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return the alerts that upserting the reports would raise or withdraw.

    Only the history around each reported date is evaluated, before and after the upsert.
    """
    latest_reports = get_latest_reports(reports)
    reported_days = latest_reports.selectExpr(*SHOP_DAY_KEY, "true AS day_reported")
    required_history = select_required_history(history, reported_days, SHOP_KEY)
    join_keys = [*SHOP_DAY_KEY, "metric_name"]

    def evaluate_rule(records: DataFrame, prefix: str) -> DataFrame:
        return rule.judge(records, SHOP_KEY).selectExpr(
            *join_keys,
            f"metric_value AS {prefix}_value",
            f"is_anomaly AS {prefix}_alert",
        )

    return (
        evaluate_rule(required_history, "old")
        .join(
            evaluate_rule(upsert_reports(required_history, latest_reports), "new"),
            join_keys,
            "right",
        )
        .filter("(old_alert IS TRUE) != (new_alert IS TRUE)")
        .join(reported_days, SHOP_DAY_KEY, "left")
        .selectExpr(
            *join_keys,
            "if(new_alert, 'raised', 'withdrawn') AS change_type",
            "old_value",
            "new_value",
            "day_reported IS TRUE AS day_reported",
        )
    )


def find_run_gaps(history: DataFrame) -> DataFrame:
    """Find missing date ranges between each shop's first run and the latest run of any shop."""
    return (
        history.select(
            *SHOP_DAY_KEY,
            F.lead("run_date")
            .over(date_ordered_window("run_date", SHOP_KEY))
            .alias("next_run"),
            history.agg(F.max("run_date")).scalar().alias("horizon"),
        )
        .selectExpr(
            "shop_id",
            "run_date + 1 AS gap_start",
            "coalesce(next_run - 1, horizon) AS gap_end",
            "date_diff(gap_end, run_date) AS missed_days",
            "next_run IS NULL AS is_open",
            f"missed_days >= {BASELINE_DAYS} AS loses_baseline",
        )
        .filter("missed_days > 0")
    )
