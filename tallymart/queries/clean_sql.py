"""Reference DuckDB SQL for the clean layer queries."""

from tallymart.queries.common_sql import (
    CUSTOMERS,
    TYPED_ROWS,
    ROWS_WITH_UPLOADS,
    customers,
    tokyo_date,
    trimmed,
    typed_rows,
)

CLEAN_CUSTOMERS = f"SELECT * FROM {CUSTOMERS}"

FILES_TO_CLEAN = f"SELECT * FROM {customers(ROWS_WITH_UPLOADS)}"

CLEAN_INCREMENTAL_MERGE = f"""
    WITH both_sides AS (
        SELECT *, false AS is_new FROM stored_customers UNION ALL SELECT *, true FROM {CUSTOMERS})
    SELECT customer_id, email, created_at,
        CASE WHEN NOT is_new THEN 'kept'
             WHEN count(*) OVER (PARTITION BY customer_id) = 1 THEN 'inserted'
             ELSE 'updated' END AS action
    FROM both_sides
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id ORDER BY created_at DESC NULLS LAST, email NULLS FIRST, is_new)"""

CLEAN_REPLACE_DIFF = f"""
    WITH rebuilt AS {CUSTOMERS},
    gone AS (SELECT *, true AS present FROM (FROM stored_customers EXCEPT FROM rebuilt)),
    come AS (SELECT *, true AS present FROM (FROM rebuilt EXCEPT FROM stored_customers))
    SELECT coalesce(gone.customer_id, come.customer_id) AS customer_id,
        CASE WHEN gone.present AND come.present THEN 'changed'
             WHEN gone.present THEN 'removed' ELSE 'added' END AS change_type,
        gone.email AS old_email, gone.created_at AS old_created_at,
        come.email AS new_email, come.created_at AS new_created_at
    FROM gone FULL JOIN come ON gone.customer_id IS NOT DISTINCT FROM come.customer_id"""

CLEAN_AS_OF = f"""
    SELECT DISTINCT ON (customer_id)
        customer_id, address AS email, moment AS created_at, loaded_at, file_id
    FROM {TYPED_ROWS} WHERE is_record AND load_date <= DATE '2024-09-30'
    ORDER BY customer_id, moment DESC NULLS LAST, address NULLS FIRST, loaded_at, file_id"""

CLEAN_VERSION_HISTORY = f"""
    WITH records AS (
        SELECT customer_id, address, moment, min(loaded_at) AS valid_from
        FROM {TYPED_ROWS} WHERE is_record GROUP BY ALL),
    ever_in_force AS (
        FROM records
        QUALIFY valid_from < coalesce(min(valid_from) OVER (
            PARTITION BY customer_id ORDER BY moment DESC NULLS LAST, address NULLS FIRST
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 'infinity'))
    SELECT customer_id, row_number() OVER loads AS version, address AS email, moment AS created_at,
        valid_from, lead(valid_from) OVER loads AS valid_to
    FROM ever_in_force WINDOW loads AS (PARTITION BY customer_id ORDER BY valid_from)"""

ID_VARIANT_GROUPS = f"""
    WITH plain AS (SELECT *, lower({trimmed("customer_id")}) AS plain_id FROM {CUSTOMERS})
    SELECT customer_id, plain_id,
        count(*) OVER (PARTITION BY plain_id) AS variants,
        1 = row_number() OVER (
            PARTITION BY plain_id
            ORDER BY created_at DESC NULLS LAST, email NULLS FIRST, customer_id) AS is_survivor
    FROM plain WHERE plain_id <> '' QUALIFY variants > 1"""

SHARED_EMAILS = f"""
    SELECT email, count(*) AS customer_count,
        first(customer_id ORDER BY created_at NULLS LAST, customer_id) AS first_customer_id,
        min(created_at) AS first_created_at, max(created_at) AS last_created_at
    FROM {CUSTOMERS} WHERE email <> '' AND {trimmed("customer_id")} <> ''
    GROUP BY email HAVING count(*) > 1"""

IDENTITY_CLUSTERS = f"""
    WITH RECURSIVE used AS (
        SELECT DISTINCT customer_id, address FROM {TYPED_ROWS} WHERE is_record AND has_id),
    links AS (
        FROM used WHERE address <> ''
        QUALIFY count(*) OVER (PARTITION BY customer_id) <= 10
            AND count(*) OVER (PARTITION BY address) <= 10),
    reached (customer_id, origin) AS (
        SELECT customer_id, customer_id FROM used
        UNION
        SELECT there.customer_id, origin
        FROM reached JOIN links here USING (customer_id) JOIN links there USING (address))
    SELECT customer_id, min(origin) AS cluster_id, count(*) AS cluster_size
    FROM reached GROUP BY customer_id"""

PERSON_MONTHLY_SIGNUPS = f"""
    WITH accounts AS (
        SELECT date_trunc('month', {tokyo_date("created_at")})::DATE AS signup_month,
            row_number() OVER (PARTITION BY cluster_id ORDER BY created_at) AS nth
        FROM {CUSTOMERS} JOIN ({IDENTITY_CLUSTERS}) USING (customer_id)
        WHERE created_at IS NOT NULL)
    SELECT signup_month, count(*) AS new_accounts, count(*) FILTER (nth = 1) AS new_persons,
        (sum(new_persons) OVER (ORDER BY signup_month))::BIGINT AS cumulative_persons
    FROM accounts GROUP BY signup_month"""

_TZ_OFFSET_PATTERN = r"(Z|[-+]\d\d:[0-5]\d)$"
_REFORMATTED_ROWS = typed_rows(rf"""(
    SELECT customer_id, email, loaded_at, regexp_extract(time_text, '{_TZ_OFFSET_PATTERN}') AS zone,
        regexp_replace(
            regexp_replace(regexp_replace(time_text, '{_TZ_OFFSET_PATTERN}', ''), '\.\d+$', ''),
            '^(\d+)/(\d+)/', '\1-\2-').replace('T', ' ') AS created_at
    FROM {TYPED_ROWS} WHERE moment IS NULL)""")

QUARANTINE_REPLAY = f"""
    WITH repaired AS (
        SELECT customer_id, address, is_record,
            if(length(zone) < 6, 0, (zone[1] || '1')::INT * (zone[2:3]::INT * 60 + zone[5:6]::INT))
                AS ahead,
            moment - to_minutes(ahead) AS utc
        FROM {_REFORMATTED_ROWS} WHERE time_text = created_at),
    all_rows AS (
        SELECT customer_id, address, is_record, moment FROM {TYPED_ROWS}
        UNION ALL
        SELECT customer_id, address, is_record, utc FROM repaired
        WHERE abs(ahead) <= 14 * 60 AND year(utc) BETWEEN 1 AND 9999)
    SELECT before.customer_id, before.email AS old_email, before.created_at AS old_created_at,
        after.email AS new_email, after.created_at AS new_created_at
    FROM {CUSTOMERS} before JOIN {customers("all_rows")} after
        ON before.customer_id IS NOT DISTINCT FROM after.customer_id
    WHERE old_email IS DISTINCT FROM new_email OR old_created_at IS DISTINCT FROM new_created_at"""
