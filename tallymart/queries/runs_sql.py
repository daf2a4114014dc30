"""Reference DuckDB SQL for the scheduled pipeline runs."""

from functools import partial

from tallymart.queries.alerts_sql import live_rule, marketplace_alerts
from tallymart.queries.common_sql import ROWS_WITH_UPLOADS, customers
from tallymart.queries.marts_sql import marts
from tallymart.queries.quality_sql import QUALITY_BACKFILL, upsert_history, record
from tallymart.queries.settings_sql import DEFAULT_SETTINGS

_RUN_DATE = "2025-01-01"
_HISTORY_AFTER_DAILY_RUN = upsert_history(record(_RUN_DATE, ROWS_WITH_UPLOADS))


def _alerts_for_run_date(history_sql: str) -> str:
    return f"{marketplace_alerts(live_rule, f'({history_sql})')} WHERE run_date = DATE '{_RUN_DATE}'"


DAILY_RUN = _alerts_for_run_date(_HISTORY_AFTER_DAILY_RUN)

OPS_RUN = _alerts_for_run_date(
    upsert_history(record(_RUN_DATE, clean="stored_customers"))
)

_TABLES_AFTER_DAILY_RUN = {
    "raw": f"FROM {ROWS_WITH_UPLOADS}",
    "clean": f"FROM {customers(ROWS_WITH_UPLOADS)}",
    **marts(customers(ROWS_WITH_UPLOADS)),
    "quality": _HISTORY_AFTER_DAILY_RUN,
    "alerts": f"""
        SELECT run_date, metric_name FROM alert_history
        UNION SELECT run_date, metric_name FROM ({DAILY_RUN})""",
    "thresholds": "FROM alert_thresholds",
}

DAILY_RUN_RESTART = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({query})"
    for name, query in _TABLES_AFTER_DAILY_RUN.items()
)

MISSED_RUNS_CATCH_UP = f"""
    WITH missed AS MATERIALIZED (
        FROM ({QUALITY_BACKFILL}) ANTI JOIN quality_history USING (run_date)),
    completed AS (FROM quality_history UNION ALL BY NAME FROM missed)
    SELECT *, run_date IN (SELECT run_date FROM missed) AS was_missed
    FROM ({marketplace_alerts(live_rule, "completed")}) judged
    WHERE EXISTS (FROM missed WHERE judged.run_date - missed.run_date BETWEEN 0 AND 3)"""

OPS_HISTORY_REBUILD = marketplace_alerts(
    partial(live_rule, settings=DEFAULT_SETTINGS), f"({QUALITY_BACKFILL})"
)
