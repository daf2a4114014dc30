"""Reference DuckDB SQL for the data quality queries."""

from tallymart.queries.common_sql import (
    CUSTOMERS,
    QUALITY_COLUMNS,
    TYPED_ROWS,
    tokyo_date,
    trimmed,
)
from tallymart.tables import QUALITY_COUNTS

_IS_EMPTY_ID = f"coalesce({trimmed('customer_id')}, '') = ''"


def _quality_records(run_keys: str, source: str, clean: str | None = None) -> str:
    """Return SQL that aggregates typed rows into a record per shop and date in ``run_keys``."""
    rebuilt_clean = """(
        SELECT shop_id, run_date, customer_id, max(moment) AS created_at
        FROM seen WHERE is_record GROUP BY ALL)"""
    return f"""(
        WITH seen AS NOT MATERIALIZED {source},
        facts AS (
            SELECT shop_id, run_date, has_id, count(*) AS sent, count(moment) AS valid
            FROM seen GROUP BY shop_id, run_date, customer_id, has_id
            UNION ALL BY NAME
            SELECT shop_id, run_date, NOT {_IS_EMPTY_ID} AS has_id, 1 AS customer,
                {tokyo_date("created_at")} AS signup_date
            FROM {clean or rebuilt_clean}
            UNION ALL BY NAME
            FROM {run_keys})
        SELECT shop_id, run_date,
            coalesce(sum(sent), 0)::BIGINT AS raw_row_count,
            count(customer) AS clean_row_count,
            coalesce(sum(sent - valid), 0)::BIGINT AS raw_created_at_invalid_count,
            count(customer) - count(signup_date) AS clean_created_at_null_count,
            coalesce(sum(coalesce(sent, customer)) FILTER (NOT has_id), 0)::BIGINT
                AS customer_id_empty_count,
            count(*) FILTER (has_id AND sent > 1) AS raw_duplicate_customer_id_keys,
            (sum(sent - 1) FILTER (has_id))::BIGINT AS raw_duplicate_customer_id_rows,
            count(*) FILTER (run_date - signup_date <= 90) AS mart_daily_signups_sum_90d,
            count(signup_date) AS mart_latest_cumulative,
            raw_row_count = 0 AS alert_raw_zero,
            clean_row_count = 0 AS alert_clean_zero,
            raw_created_at_invalid_count <> 0 AS alert_raw_created_at_invalid,
            clean_created_at_null_count <> 0 AS alert_clean_created_at_null
        FROM facts GROUP BY shop_id, run_date)"""


def record(run_date: str, source: str = TYPED_ROWS, clean: str | None = None) -> str:
    """Return SQL for the marketplace-wide quality record on ``run_date``.

    The clean table is derived from ``source`` unless ``clean`` is provided.
    """
    key_exprs = f"0 AS shop_id, DATE '{run_date}' AS run_date"
    records_sql = _quality_records(
        f"(SELECT {key_exprs})",
        f"(SELECT * EXCLUDE (shop_id), {key_exprs} FROM {source})",
        clean and f"(SELECT *, {key_exprs} FROM {clean})",
    )
    return f"SELECT * EXCLUDE (shop_id) FROM {records_sql}"


def upsert_history(records_sql: str) -> str:
    """Return SQL for the quality history after upserting the given records by ``run_date``."""
    return f"""
        WITH measured AS ({records_sql})
        FROM measured UNION ALL BY NAME FROM quality_history ANTI JOIN measured USING (run_date)"""


RAW_COUNTS = f"""
    SELECT count(*) AS raw_row_count, count(*) FILTER (NOT has_id) AS customer_id_empty_count,
        count(*) FILTER (moment IS NULL) AS raw_created_at_invalid_count
    FROM {TYPED_ROWS}"""

CLEAN_COUNTS = f"""
    SELECT count(*) AS clean_row_count, count(*) FILTER ({_IS_EMPTY_ID}) AS customer_id_empty_count,
        count(*) - count(created_at) AS clean_created_at_null_count
    FROM stored_customers"""

MART_COUNTS = f"""
    SELECT count(*) FILTER (DATE '2024-12-31' - {tokyo_date("created_at")} <= 90)
            AS mart_daily_signups_sum_90d,
        count(created_at) AS mart_latest_cumulative
    FROM {CUSTOMERS}"""

QUALITY_DAILY = record("2024-12-31")

DUPLICATE_COUNTS = f"""
    SELECT raw_duplicate_customer_id_keys, raw_duplicate_customer_id_rows FROM ({QUALITY_DAILY})"""

QUALITY_HISTORY_MERGE = upsert_history(
    f"{QUALITY_DAILY} UNION ALL {record('2025-01-01')}"
)

_LOAD_DAYS = f"""(
    SELECT 0 AS shop_id,
        unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS run_date
    FROM {TYPED_ROWS})"""
_ROWS_AS_OF_DAY = f"""(
    SELECT days.*, customer_id, has_id, is_record, moment
    FROM {_LOAD_DAYS} days JOIN {TYPED_ROWS} ON load_date <= run_date)"""

QUALITY_BACKFILL = (
    f"SELECT * EXCLUDE (shop_id) FROM {_quality_records(_LOAD_DAYS, _ROWS_AS_OF_DAY)}"
)

_SHOP_RUNS = """(
    SELECT shop_id, DATE '2024-12-31' AS run_date
    FROM (SELECT shop_id FROM raw_customers UNION SELECT shop_id FROM shop_quality_history))"""
_SHOP_ROWS = f"(SELECT *, DATE '2024-12-31' AS run_date FROM {TYPED_ROWS})"

SHOP_QUALITY_DAILY = f"SELECT * FROM {_quality_records(_SHOP_RUNS, _SHOP_ROWS)}"

QUALITY_REPORTS_MERGE = f"""
    SELECT shop_id, run_date, {QUALITY_COLUMNS},
        CASE WHEN report_id IS NULL THEN 'kept'
             WHEN bool_or(report_id IS NULL) OVER shop_day THEN 'updated'
             ELSE 'inserted' END AS action
    FROM (FROM shop_quality_history UNION ALL BY NAME FROM quality_reports)
    WHERE shop_id IS NOT NULL AND run_date IS NOT NULL
    WINDOW shop_day AS (PARTITION BY shop_id, run_date)
    QUALIFY 1 = row_number() OVER (shop_day ORDER BY measured_at DESC NULLS LAST, report_id DESC)"""

MERGE_KEY_CONFLICTS = f"""
    SELECT shop_id, run_date, count(*) AS source_rows,
        count(DISTINCT report_id) AS distinct_reports,
        count(DISTINCT [{", ".join(QUALITY_COUNTS)}]) AS distinct_measurements,
        EXISTS (
            FROM shop_quality_history stored
            WHERE stored.shop_id = sent.shop_id AND stored.run_date = sent.run_date
        ) AS matches_target
    FROM quality_reports sent WHERE shop_id IS NOT NULL AND run_date IS NOT NULL
    GROUP BY shop_id, run_date HAVING count(*) > 1"""

MISSING_RUN_GAPS = """
    WITH horizon AS (SELECT max(run_date) FROM shop_quality_history),
    expected AS (
        SELECT shop_id,
            unnest(generate_series(min(run_date), (FROM horizon), INTERVAL 1 DAY))::DATE AS run_date
        FROM shop_quality_history GROUP BY shop_id),
    missed AS (
        SELECT *, run_date - (rank() OVER (PARTITION BY shop_id ORDER BY run_date))::INTEGER AS gap
        FROM expected ANTI JOIN shop_quality_history USING (shop_id, run_date))
    SELECT shop_id, min(run_date) AS gap_start, max(run_date) AS gap_end,
        count(*)::INTEGER AS missed_days, max(run_date) = (FROM horizon) AS is_open,
        count(*) >= 3 AS loses_baseline
    FROM missed GROUP BY shop_id, gap"""

_CONTRADICTION_CHECKS = {
    "clean_exceeds_raw": "clean_row_count + raw_duplicate_customer_id_rows > raw_row_count",
    "undated_exceed_invalid": "clean_created_at_null_count > raw_created_at_invalid_count",
    "keys_exceed_rows": "raw_duplicate_customer_id_keys > raw_duplicate_customer_id_rows",
    "marts_out_of_step": "mart_latest_cumulative + clean_created_at_null_count <> clean_row_count",
    "recent_exceed_total": "mart_daily_signups_sum_90d > mart_latest_cumulative",
}

QUALITY_CONTRADICTIONS = " UNION ALL ".join(
    f"SELECT shop_id, run_date, '{name}' AS problem FROM shop_quality_history WHERE {predicate}"
    for name, predicate in _CONTRADICTION_CHECKS.items()
)
