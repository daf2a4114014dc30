"""Reference DuckDB SQL for the upload and raw layer queries."""

from tallymart.queries.common_sql import (
    CSV_FIELD_PATTERN,
    TYPED_ROWS,
    UPLOAD_LINES,
    UPLOADED_ROWS,
    tokyo_date,
    trimmed,
)

RAW_CSV_LOAD = f"SELECT * FROM {UPLOADED_ROWS}"

CSV_REJECTED_LINES = f"""
    SELECT shop_id, file_id, loaded_at, line,
        CASE WHEN regexp_full_match(line, '{CSV_FIELD_PATTERN}(,{CSV_FIELD_PATTERN}){{3,}}') THEN 'too_many_fields'
             WHEN regexp_full_match(line, '{CSV_FIELD_PATTERN}(,{CSV_FIELD_PATTERN})*') THEN 'too_few_fields'
             ELSE 'bad_quoting' END AS problem
    FROM {UPLOAD_LINES} WHERE NOT is_good"""

CSV_FILE_VALIDATION = f"""
    WITH lines AS (
        SELECT *, [lower({trimmed("name")}) FOR name IN [customer_id, email, created_at]] AS names
        FROM {UPLOAD_LINES})
    SELECT file_id,
        count(line) AS line_count,
        count(*) FILTER (NOT is_good) AS bad_lines,
        min(line_number) FILTER (NOT is_good) AS first_bad_line,
        coalesce(min(
            CASE WHEN names = ['customer_id', 'email', 'created_at'] THEN 'expected'
                 WHEN names @> ['customer_id', 'email', 'created_at'] THEN 'reordered' END
        ) FILTER (line_number = 1), 'missing') AS header
    FROM customer_files LEFT JOIN lines USING (file_id)
    GROUP BY file_id"""

RAW_QUARANTINE = f"""
    SELECT customer_id, email, created_at, shop_id, file_id, loaded_at,
        CASE WHEN customer_id IS NULL THEN 'missing' WHEN NOT has_id THEN 'blank' END AS id_problem,
        CASE WHEN time_text IS NULL THEN 'missing'
             WHEN time_text = '' THEN 'blank'
             WHEN lower(time_text) = 'created_at' THEN 'header'
             WHEN moment IS NULL THEN 'unparsable' END AS time_problem
    FROM {TYPED_ROWS} WHERE NOT has_id OR moment IS NULL"""

LAYER_RECONCILIATION = f"""
    WITH ranked AS (
        SELECT *, is_record AND 1 = row_number() OVER (
            PARTITION BY customer_id, is_record
            ORDER BY moment DESC NULLS LAST, address NULLS FIRST, loaded_at) AS wins
        FROM {TYPED_ROWS})
    SELECT load_date,
        count(*) AS raw_rows,
        count(*) FILTER (created_at IS NULL) AS null_time_rows,
        count(*) FILTER (created_at = 'created_at') AS header_rows,
        count(*) FILTER (is_record AND NOT wins) AS superseded_rows,
        count(*) FILTER (wins AND moment IS NULL) AS undated_rows,
        count(moment) FILTER (wins) AS counted_rows
    FROM ranked GROUP BY load_date"""

DUPLICATE_ID_REPORT = f"""
    WITH marked AS (
        SELECT *, moment = max(moment) OVER (PARTITION BY customer_id) AS is_last
        FROM {TYPED_ROWS} WHERE has_id)
    SELECT customer_id,
        count(*) AS row_count,
        count(DISTINCT [email, created_at]) AS distinct_records,
        count(DISTINCT address) AS distinct_emails,
        min(moment) AS first_created_at,
        max(moment) AS last_created_at,
        count(DISTINCT [address]) FILTER (is_last) > 1 AS decided_by_email
    FROM marked GROUP BY customer_id HAVING count(*) > 1"""

FILE_QUALITY = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY loaded_at, file_id) AS seen
        FROM {TYPED_ROWS})
    SELECT file_id,
        count(*) AS row_count,
        count(*) FILTER (NOT has_id) AS empty_id_rows,
        count(*) FILTER (moment IS NULL) AS invalid_time_rows,
        count(*) FILTER (has_id AND seen = 1) AS new_ids,
        count(*) FILTER (has_id AND seen > 1) AS duplicate_rows
    FROM numbered GROUP BY file_id"""

RESENT_FILES = """
    WITH files AS (
        SELECT file_id, min(loaded_at) AS loaded_at, count(*) AS record_count,
            list_sort(list([customer_id, email, created_at])) AS records
        FROM raw_customers WHERE created_at IS DISTINCT FROM 'created_at' GROUP BY file_id)
    SELECT file_id,
        first(file_id) OVER (PARTITION BY records ORDER BY loaded_at, file_id) AS original_file_id,
        record_count
    FROM files QUALIFY file_id <> original_file_id"""

INVALID_TIME_SHAPES = f"""
    SELECT shop_id,
        regexp_replace(regexp_replace(created_at, '[0-9]', '9', 'g'), '[a-zA-Z]', 'a', 'g') shape,
        count(*) AS row_count,
        count(DISTINCT file_id) AS file_count,
        min(created_at) AS example,
        min(loaded_at) AS first_loaded_at,
        max(loaded_at) AS last_loaded_at
    FROM {TYPED_ROWS} WHERE created_at IS NOT NULL AND moment IS NULL GROUP BY ALL"""

LATE_ARRIVAL_PROFILE = f"""
    WITH records AS (
        SELECT {tokyo_date("moment")} AS created_on, min(load_date) AS arrived_on
        FROM {TYPED_ROWS} WHERE moment IS NOT NULL GROUP BY customer_id, moment),
    delays AS (
        SELECT date_trunc('month', created_on)::DATE AS created_month,
            (arrived_on - created_on)::INTEGER AS delay_days,
            cume_dist() OVER (PARTITION BY created_month ORDER BY delay_days) AS arrived_share
        FROM records)
    SELECT created_month, delay_days, count(*) AS records, arrived_share
    FROM delays GROUP BY ALL"""

RAW_COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT {tokyo_date("loaded_at")} AS load_date, '{column}' AS column_name,
        count(*) AS row_count,
        count(*) - count({column}) AS null_count,
        count(*) FILTER ({trimmed(column)} = '') AS blank_count,
        count(*) FILTER ({trimmed(column)} NOT IN ('', {column})) AS padded_count,
        count(DISTINCT {column}) AS distinct_count,
        max(length({column}))::INTEGER AS max_length
    FROM raw_customers GROUP BY load_date"""
    for column in ("customer_id", "email", "created_at")
)
