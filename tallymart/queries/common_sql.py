"""DuckDB SQL expressions and subqueries shared by the reference queries."""

from tallymart.tables import MONITORED_METRICS, QUALITY_COUNTS, QUALITY_FLAGS

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"

QUALITY_COLUMNS = ", ".join(QUALITY_COUNTS + QUALITY_FLAGS)


def trimmed(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def tokyo_date(utc_timestamp: str) -> str:
    """Return SQL that converts a UTC timestamp to its Tokyo business date."""
    return f"CAST({utc_timestamp} + INTERVAL 9 HOUR AS DATE)"


def typed_rows(source: str = "raw_customers") -> str:
    """Return SQL that adds the normalised email, parsed timestamp, load date and validity flags."""
    timestamp_pattern = r"\d{4}-\d{1,2}-\d{1,2} ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d"
    return f"""(
        SELECT *,
            lower({trimmed("email")}) AS address,
            {trimmed("created_at")} AS time_text,
            CASE WHEN regexp_full_match(time_text, '{timestamp_pattern}') AND time_text >= '0001'
                THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S') END AS moment,
            {tokyo_date("loaded_at")} AS load_date,
            coalesce({trimmed("customer_id")} <> '', false) AS has_id,
            coalesce(created_at <> 'created_at', false) AS is_record
        FROM {source})"""


def customers(source: str) -> str:
    """Return SQL that deduplicates typed rows to the latest record for each customer."""
    return f"""(
        SELECT customer_id,
            first(address ORDER BY moment DESC NULLS LAST, address NULLS FIRST) AS email,
            max(moment) AS created_at
        FROM {source} WHERE is_record GROUP BY customer_id)"""


def metric_values(history: str) -> str:
    """Return SQL that unpivots the history to one row per shop, date and monitored metric."""
    selects = (
        f"SELECT shop_id, run_date, '{metric}' AS metric_name, {metric} AS metric_value FROM wide"
        for metric in MONITORED_METRICS
    )
    return f"(WITH wide AS MATERIALIZED (FROM {history}) {' UNION ALL '.join(selects)})"


TYPED_ROWS = typed_rows()
CUSTOMERS = customers(TYPED_ROWS)

CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_CSV_LINE_PATTERN = f"^{CSV_FIELD_PATTERN},{CSV_FIELD_PATTERN},{CSV_FIELD_PATTERN}$"


def _csv_value(position: int) -> str:
    field = f"regexp_extract(line, '{_CSV_LINE_PATTERN}', {position})"
    return (
        f"""nullif(replace(regexp_replace({field}, '^"|"$', '', 'g'), '""', '"'), '')"""
    )


UPLOAD_LINES = f"""(
    SELECT *, regexp_matches(line, '{_CSV_LINE_PATTERN}') AS is_good,
        {_csv_value(1)} AS customer_id, {_csv_value(2)} AS email, {_csv_value(3)} AS created_at
    FROM (
        SELECT shop_id, file_id, uploaded_at AS loaded_at,
            unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
        FROM (
            SELECT *, list_filter(
                regexp_split_to_array(regexp_replace(content, '^\\x{{FEFF}}', ''), '[\\r\\n]'),
                lambda piece: piece <> '') AS lines
            FROM customer_files)))"""

UPLOADED_ROWS = f"""(
    SELECT customer_id, email, created_at, shop_id, file_id, loaded_at
    FROM {UPLOAD_LINES} WHERE is_good)"""

ROWS_WITH_UPLOADS = typed_rows(
    f"(FROM raw_customers UNION ALL BY NAME FROM {UPLOADED_ROWS})"
)
