"""DuckDB reference SQL for the metric and alert queries.

The SQL helpers operate per shop; marketplace-wide queries reuse them with a placeholder shop id 0.
"""

from collections.abc import Callable

from tallymart.queries.common_sql import metric_values
from tallymart.queries.quality_sql import QUALITY_REPORTS_MERGE

_KEY_COLUMNS = "shop_id, run_date, metric_name"
_MEAN_COLUMNS = "avg_3d, delta_from_avg, rate_from_avg"
_FLAG_COLUMNS = "is_spike, is_drop, is_anomaly"


def changes(history: str = "shop_quality_history", lookback_days: int = 3) -> str:
    """Build a self-join subquery comparing each metric with its baselines from preceding days."""
    return f"""(
        WITH metrics AS {metric_values(history)}
        SELECT now.*,
            first(past.metric_value ORDER BY past.run_date DESC) AS prev_value,
            sum(past.metric_value)::DOUBLE / count(past.metric_value) AS avg_3d,
            now.metric_value - avg_3d AS delta_from_avg,
            delta_from_avg / nullif(avg_3d, 0) AS rate_from_avg,
            now.metric_value - prev_value AS delta_value,
            delta_value / nullif(prev_value, 0) AS change_rate
        FROM metrics now LEFT JOIN metrics past
            ON past.shop_id = now.shop_id AND past.metric_name = now.metric_name
            AND past.run_date BETWEEN now.run_date - {lookback_days} AND now.run_date - 1
        GROUP BY now.shop_id, now.run_date, now.metric_name, now.metric_value)"""


def with_live_flags(relation: str) -> str:
    """Build a subquery adding the live rule's flags to a relation with baselines and settings."""
    return f"""(
        SELECT *, verdicts[1] AS is_spike, verdicts[2] AS is_drop, is_spike OR is_drop AS is_anomaly
        FROM (
            SELECT *, [
                CASE WHEN avg_3d IS NULL THEN false
                     WHEN metric_type = 'cumulative' THEN way < 0 AND metric_value < prev_value
                     ELSE way * (metric_value - avg_3d) >= threshold_abs OR avg_3d <> 0
                        AND coalesce(way * (metric_value - avg_3d) / avg_3d, 0) >= threshold_rate
                END FOR way IN [1, -1]] AS verdicts
            FROM {relation}))"""


def _live_alert_rows(changes_with_settings: str) -> str:
    return f"""
        SELECT {_KEY_COLUMNS}, metric_value, prev_value, {_MEAN_COLUMNS}, delta_value, change_rate, {_FLAG_COLUMNS},
            'v2_avg3d_thresholds' AS rule_version, threshold_abs, threshold_rate
        FROM {with_live_flags(changes_with_settings)} WHERE is_enabled"""


def live_rule(history: str, settings: str = "alert_thresholds") -> str:
    """Build a query that evaluates the live rule on every row of ``history``."""
    return _live_alert_rows(f"{changes(history)} JOIN {settings} USING (metric_name)")


def _archived_rule(history: str, lookback_days: int, version: str) -> str:
    is_row_count = "metric_name LIKE '%row_count'"
    return f"""
        SELECT * EXCLUDE (verdicts), verdicts[1] AS is_spike, verdicts[2] AS is_drop,
            is_spike OR is_drop AS is_anomaly, '{version}' AS rule_version,
            50::BIGINT AS threshold_abs, 0.3::DOUBLE AS threshold_rate
        FROM (
            SELECT *, [
                avg_3d IS NOT NULL AND if(
                    metric_name = 'mart_latest_cumulative',
                    way < 0 AND delta_value < 0,
                    way * delta_from_avg >= if({is_row_count}, 50, 5)
                        OR way * rate_from_avg >= if({is_row_count}, 0.3, 1.0)::DOUBLE)
                FOR way IN [1, -1]] AS verdicts
            FROM {changes(history, lookback_days)})"""


def _mean_rule(history: str) -> str:
    return _archived_rule(history, 3, "v2_avg3d")


def _previous_day_rule(history: str) -> str:
    return f"SELECT * EXCLUDE ({_MEAN_COLUMNS}) FROM ({_archived_rule(history, 1, 'v1.1')})"


def marketplace_alerts(
    rule: Callable[[str], str], history: str = "quality_history"
) -> str:
    """Build a query that evaluates ``rule`` on every date of a history without a shop id column."""
    return f"SELECT * EXCLUDE (shop_id) FROM ({rule(f'(SELECT 0 AS shop_id, * FROM {history})')})"


METRICS_LONG = f"SELECT * FROM {metric_values('shop_quality_history')}"

METRIC_BASELINES = f"""
    SELECT * EXCLUDE (earlier), earlier[1] AS prev_value, list_avg(earlier) AS avg_3_runs
    FROM (
        SELECT *, [lag(metric_value, 1) OVER runs, lag(metric_value, 2) OVER runs,
            lag(metric_value, 3) OVER runs] AS earlier
        FROM ({METRICS_LONG})
        WINDOW runs AS (PARTITION BY shop_id, metric_name ORDER BY run_date))"""

_LAST_DAY_FILTER = "WHERE run_date = DATE '2024-12-31'"

ALERTS_THRESHOLDS = f"{marketplace_alerts(live_rule)} {_LAST_DAY_FILTER}"
ALERTS_AVG3D = f"{marketplace_alerts(_mean_rule)} {_LAST_DAY_FILTER}"
ALERTS_PREV_DAY = f"{marketplace_alerts(_previous_day_rule)} {_LAST_DAY_FILTER}"


def _upsert_alerts(alerts: str) -> str:
    return f"""
        WITH judged AS (SELECT *, TIMESTAMP '2024-12-31 14:55:00' AS created_at FROM ({alerts}))
        FROM alert_history ANTI JOIN judged USING (run_date, metric_name)
        UNION ALL BY NAME FROM judged"""


ALERTS_HISTORY_MERGE = _upsert_alerts(ALERTS_THRESHOLDS)
ALERTS_PARTIAL_MERGE = _upsert_alerts(f"""
    FROM ({ALERTS_PREV_DAY})
    LEFT JOIN (SELECT run_date, metric_name, {_MEAN_COLUMNS} FROM alert_history)
        USING (run_date, metric_name)""")

ALERTS_BACKFILL_THRESHOLDS = live_rule("shop_quality_history")
ALERTS_BACKFILL_AVG3D = _mean_rule("shop_quality_history")
ALERTS_BACKFILL_PREV_DAY = _previous_day_rule("shop_quality_history")

_CHANGES_WITH_EFFECTIVE_SETTINGS = f"""(
    WITH days AS {changes()}
    FROM (
        SELECT days.*, edit.* EXCLUDE (shop_id, metric_name)
        FROM days JOIN threshold_edits edit USING (shop_id, metric_name)
        WHERE updated_at < run_date + INTERVAL 15 HOUR
        UNION ALL BY NAME
        FROM days JOIN alert_thresholds USING (metric_name))
    QUALIFY 1 = row_number() OVER (
        PARTITION BY {_KEY_COLUMNS} ORDER BY edit_id IS NULL, updated_at DESC, edit_id DESC))"""

ALERTS_THRESHOLDS_AS_OF = f"""
    SELECT {_KEY_COLUMNS}, metric_value, avg_3d, {_FLAG_COLUMNS}, threshold_abs, threshold_rate, edit_id
    FROM {with_live_flags(_CHANGES_WITH_EFFECTIVE_SETTINGS)} WHERE is_enabled"""

SHOP_ALERTS_DAILY = f"SELECT * FROM ({_live_alert_rows(_CHANGES_WITH_EFFECTIVE_SETTINGS)}) {_LAST_DAY_FILTER}"

_RECURSIVE_STEP = """(
    SELECT days.*,
        [day FOR day IN walk.sound_days IF day.run_date >= days.run_date - 3] AS usable,
        usable[-1].metric_value AS prev_value,
        [day.metric_value FOR day IN usable IF day.metric_value IS NOT NULL] AS known,
        len(known)::INTEGER AS baseline_days,
        list_sum(known)::DOUBLE / len(known) AS avg_3d
    FROM walk JOIN days USING (shop_id, metric_name) WHERE days.nth = walk.nth + 1)"""

ALERTS_BASELINE_WITHOUT_ANOMALIES = f"""
    WITH RECURSIVE days AS MATERIALIZED (
        SELECT *, rank() OVER (PARTITION BY shop_id, metric_name ORDER BY run_date) AS nth,
            [struct_pack(run_date, metric_value)] AS itself
        FROM ({METRICS_LONG}) JOIN alert_thresholds USING (metric_name) WHERE is_enabled),
    walk AS (
        SELECT {_KEY_COLUMNS}, metric_value, NULL::BIGINT AS prev_value, NULL::DOUBLE AS avg_3d,
            0 AS baseline_days, false AS is_spike, false AS is_drop, false AS is_anomaly,
            nth, itself AS sound_days
        FROM days WHERE nth = 1
        UNION ALL
        SELECT {_KEY_COLUMNS}, metric_value, prev_value, avg_3d, baseline_days, {_FLAG_COLUMNS},
            nth, if(is_anomaly, usable, usable || itself)
        FROM {with_live_flags(_RECURSIVE_STEP)})
    SELECT * EXCLUDE (nth, sound_days) FROM walk"""

ALERTS_REJUDGE_LATE_REPORTS = f"""
    SELECT {_KEY_COLUMNS}, if(later.is_anomaly, 'raised', 'withdrawn') AS change_type,
        earlier.metric_value AS old_value, later.metric_value AS new_value,
        reported IS NOT NULL AS day_reported
    FROM ({ALERTS_BACKFILL_THRESHOLDS}) earlier
    FULL JOIN ({live_rule(f"({QUALITY_REPORTS_MERGE})")}) later USING ({_KEY_COLUMNS})
    LEFT JOIN (SELECT DISTINCT shop_id, run_date, true AS reported FROM quality_reports)
        USING (shop_id, run_date)
    WHERE (earlier.is_anomaly IS TRUE) <> (later.is_anomaly IS TRUE)"""

_ANOMALIES = f"""(
    WITH anomalies AS (FROM ({ALERTS_BACKFILL_THRESHOLDS}) WHERE is_anomaly)
    SELECT *, NOT EXISTS (
        FROM anomalies eve
        WHERE eve.shop_id = day.shop_id AND eve.metric_name = day.metric_name
            AND eve.run_date = day.run_date - 1) AS is_new
    FROM anomalies day)"""

ALERT_EPISODES = f"""
    WITH days AS (
        SELECT *, max(run_date) FILTER (is_new) OVER (
            PARTITION BY shop_id, metric_name ORDER BY run_date) AS start_date
        FROM {_ANOMALIES}),
    shops AS (SELECT shop_id, max(run_date) AS last_run FROM shop_quality_history GROUP BY ALL)
    SELECT shop_id, metric_name, start_date, max(run_date) AS end_date, count(*) AS day_count,
        count(*) FILTER (is_spike) AS spike_days, count(*) FILTER (is_drop) AS drop_days,
        max(abs(delta_from_avg)) AS peak_delta, bool_or(run_date = last_run) AS is_open
    FROM days JOIN shops USING (shop_id) GROUP BY ALL"""

ALERT_DAILY_DIGEST = f"""
    SELECT shop_id, run_date, (alert_raw_zero OR alert_clean_zero) IS TRUE AS layer_empty,
        count(metric_name) AS anomaly_count, count(*) FILTER (is_new) AS new_anomaly_count,
        coalesce(string_agg(metric_name ORDER BY metric_name) FILTER (is_spike), '') spike_metrics,
        coalesce(string_agg(metric_name ORDER BY metric_name) FILTER (is_drop), '') drop_metrics
    FROM shop_quality_history LEFT JOIN {_ANOMALIES} USING (shop_id, run_date)
    GROUP BY shop_id, run_date, layer_empty HAVING layer_empty OR anomaly_count > 0"""
