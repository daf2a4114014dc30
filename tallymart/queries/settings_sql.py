"""DuckDB reference SQL for the alert settings queries."""

from tallymart.operators.settings import DEFAULT_THRESHOLDS
from tallymart.queries import alerts_sql
from tallymart.tables import MONITORED_METRICS

DEFAULT_SETTINGS = f"""(
    SELECT name AS metric_name, kind AS metric_type, count::BIGINT AS threshold_abs,
        rate::DOUBLE AS threshold_rate, true AS is_enabled, TIMESTAMP '2025-01-01' AS updated_at
    FROM (VALUES {", ".join(map(str, DEFAULT_THRESHOLDS))}) AS defaults (name, kind, count, rate))"""

THRESHOLDS_SEED_MERGE = f"""
    SELECT * FROM {DEFAULT_SETTINGS}
    UNION ALL BY NAME
    FROM alert_thresholds WHERE metric_name NOT IN {MONITORED_METRICS}"""

_SHOPS = "(SELECT shop_id FROM shop_quality_history UNION SELECT shop_id FROM threshold_edits)"

SHOP_THRESHOLDS_MERGE = f"""
    WITH edited AS (
        SELECT DISTINCT ON (shop_id, metric_name) * FROM threshold_edits
        WHERE metric_name IS NOT NULL ORDER BY shop_id, metric_name, updated_at DESC, edit_id DESC),
    copies AS (
        SELECT shop_id,
            unnest((SELECT list(common) FROM alert_thresholds common), recursive := true)
        FROM {_SHOPS})
    FROM copies ANTI JOIN edited USING (shop_id, metric_name) UNION ALL BY NAME FROM edited"""

_AUDIT_CHECKS = {
    "unknown_metric": "NOT monitored",
    "not_enabled": "monitored AND is_enabled IS NOT TRUE",
    "unknown_type": "monitored AND kind NOT IN ('row', 'error_or_kpi', 'cumulative')",
    "null_threshold": "compared AND threshold_abs + threshold_rate IS NULL",
    "nonpositive_threshold": "compared AND least(threshold_abs, threshold_rate) <= 0",
}

THRESHOLD_CONFIG_AUDIT = f"""
    WITH settings AS (
        SELECT *, metric_name IN {MONITORED_METRICS} AS monitored,
            coalesce(metric_type, '') AS kind, monitored AND kind <> 'cumulative' AS compared
        FROM ({SHOP_THRESHOLDS_MERGE}))
    SELECT *, 'missing' AS problem
    FROM (SELECT shop_id, unnest({list(MONITORED_METRICS)}) AS metric_name FROM {_SHOPS})
    ANTI JOIN settings USING (shop_id, metric_name)""" + "".join(
    f" UNION ALL SELECT shop_id, metric_name, '{problem}' FROM settings WHERE {predicate}"
    for problem, predicate in _AUDIT_CHECKS.items()
)


def _verdicts(alerts_query: str, alias: str) -> str:
    return f"""(
        SELECT shop_id, run_date, metric_name,
            CASE WHEN is_anomaly THEN if(is_spike, 'spike', 'drop')
                 WHEN NOT is_anomaly THEN 'normal' ELSE 'unknown' END AS {alias}
        FROM ({alerts_query}))"""


ALERT_RULE_COMPARISON = f"""
    SELECT metric_name, prev_day_verdict, avg3d_verdict,
        coalesce(live_verdict, 'not_judged') AS thresholds_verdict,
        count(*) AS shop_days, count(DISTINCT shop_id) AS shops
    FROM {_verdicts(alerts_sql.ALERTS_BACKFILL_PREV_DAY, "prev_day_verdict")}
    NATURAL JOIN {_verdicts(alerts_sql.ALERTS_BACKFILL_AVG3D, "avg3d_verdict")}
    NATURAL LEFT JOIN {_verdicts(alerts_sql.ALERTS_BACKFILL_THRESHOLDS, "live_verdict")}
    GROUP BY ALL"""

_SCALED_SETTINGS = """(
    SELECT * REPLACE (
        threshold_abs * (factor_percent / 100) AS threshold_abs,
        threshold_rate * (factor_percent / 100) AS threshold_rate)
    FROM (SELECT *, unnest([25, 50, 100, 200, 400]) AS factor_percent FROM alert_thresholds)
    WHERE is_enabled)"""
_CHANGES_WITH_SCALED_SETTINGS = (
    f"{alerts_sql.changes()} JOIN {_SCALED_SETTINGS} USING (metric_name)"
)

THRESHOLD_SWEEP = f"""
    SELECT metric_name, factor_percent, count(*) AS judged_days,
        count(*) FILTER (is_spike) AS spikes,
        count(*) FILTER (is_drop) AS drops,
        count(*) FILTER (is_anomaly) AS anomalies,
        count(*) - count(is_anomaly) AS undecided,
        count(DISTINCT shop_id) FILTER (is_anomaly) AS alerted_shops
    FROM {alerts_sql.with_live_flags(_CHANGES_WITH_SCALED_SETTINGS)} GROUP BY ALL"""


def _percentile_95(column: str) -> str:
    return f"list(abs({column}) ORDER BY abs({column}))[(95 * count({column}) + 99) // 100]"


THRESHOLD_CALIBRATION = f"""
    SELECT shop_id, metric_name, count(delta_from_avg) AS observed_days,
        floor({_percentile_95("delta_from_avg")})::BIGINT + 1 AS proposed_abs,
        {_percentile_95("rate_from_avg")} AS rate_p95
    FROM {alerts_sql.changes()} WHERE metric_name <> 'mart_latest_cumulative'
    GROUP BY shop_id, metric_name HAVING observed_days > 0"""

ALERT_ACCURACY = f"""
    WITH labels AS (
        SELECT shop_id, run_date, last(is_incident ORDER BY reviewed_at, review_id) AS is_incident
        FROM incident_reviews WHERE is_incident IS NOT NULL GROUP BY ALL)
    SELECT metric_name, count(*) AS labelled_days,
        count(*) FILTER (is_anomaly AND is_incident) AS true_alerts,
        count(*) FILTER (is_anomaly) - true_alerts AS false_alerts,
        count(*) FILTER (is_incident) - true_alerts AS missed_incidents,
        true_alerts / nullif(count(*) FILTER (is_anomaly), 0) AS alert_precision,
        true_alerts / nullif(count(*) FILTER (is_incident), 0) AS incident_recall
    FROM ({alerts_sql.ALERTS_BACKFILL_THRESHOLDS}) JOIN labels USING (shop_id, run_date)
    GROUP BY metric_name"""

THRESHOLD_EDIT_IMPACT = f"""
    WITH changes (metric_name, kind, count, rate, enabled, moment) AS (VALUES
        ('raw_created_at_invalid_count', 'error_or_kpi', 5, 0.5, true, TIMESTAMP '2025-01-01'),
        ('clean_row_count', 'cumulative', NULL, NULL, NULL, TIMESTAMP '2025-01-01'),
        ('mart_daily_signups_sum_90d', NULL, NULL, NULL, false, TIMESTAMP '2025-01-01')),
    edited AS (
        SELECT metric_name, coalesce(kind, metric_type) AS metric_type,
            coalesce(count, threshold_abs) AS threshold_abs,
            coalesce(rate, threshold_rate) AS threshold_rate,
            coalesce(enabled, is_enabled) AS is_enabled, coalesce(moment, updated_at) AS updated_at
        FROM alert_thresholds FULL JOIN changes USING (metric_name)),
    net AS (
        SELECT metric_name, sum(side) AS change
        FROM (SELECT *, 1 AS side FROM ({alerts_sql.live_rule("shop_quality_history", "edited")})
              UNION ALL SELECT *, -1 FROM ({alerts_sql.ALERTS_BACKFILL_THRESHOLDS}))
        WHERE is_anomaly GROUP BY shop_id, run_date, metric_name)
    SELECT edited.*, count(*) FILTER (change = 1) AS raised_alerts,
        count(*) FILTER (change = -1) AS withdrawn_alerts
    FROM edited LEFT JOIN net USING (metric_name) GROUP BY ALL"""
