"""DuckDB reference SQL for the streaming jobs' output after all input has been processed."""

from tallymart.queries.alerts_sql import live_rule
from tallymart.queries.clean_sql import CLEAN_CUSTOMERS
from tallymart.queries.common_sql import TYPED_ROWS
from tallymart.queries.marts_sql import DAILY_SIGNUPS
from tallymart.queries.quality_sql import QUALITY_REPORTS_MERGE
from tallymart.queries.raw_sql import RAW_CSV_LOAD

STREAM_CSV_INGEST = RAW_CSV_LOAD
STREAM_CLEAN_CUSTOMERS = CLEAN_CUSTOMERS
STREAM_DAILY_SIGNUPS = DAILY_SIGNUPS

STREAM_RAW_QUALITY_HOURLY = f"""
    SELECT shop_id, date_trunc('hour', loaded_at) AS hour_start, count(*) AS row_count,
        count(*) FILTER (NOT has_id) AS empty_id_rows,
        count(*) FILTER (moment IS NULL) AS invalid_time_rows
    FROM {TYPED_ROWS} GROUP BY ALL"""

STREAM_DUPLICATE_COUNTS = f"""
    SELECT shop_id,
        count(*) FILTER (nth = 1) AS distinct_ids,
        count(*) FILTER (nth = 2) AS duplicate_keys,
        count(*) FILTER (nth > 1) AS duplicate_rows
    FROM (
        SELECT shop_id, row_number() OVER (PARTITION BY shop_id, customer_id) AS nth
        FROM {TYPED_ROWS} WHERE has_id)
    GROUP BY shop_id"""

STREAM_SHOP_ALERTS = f"""
    SELECT * FROM ({live_rule(f"({QUALITY_REPORTS_MERGE})")}) judged
    WHERE EXISTS (
        FROM quality_reports report
        WHERE report.shop_id = judged.shop_id
            AND judged.run_date - report.run_date BETWEEN 0 AND 3)"""
