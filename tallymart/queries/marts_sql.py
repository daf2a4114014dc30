"""Reference DuckDB SQL for the signup mart queries.

The SQL builders group by shop; marketplace-wide queries use a placeholder ``shop_id`` of 0.
"""

from tallymart.queries.common_sql import (
    CUSTOMERS,
    TYPED_ROWS,
    ROWS_WITH_UPLOADS,
    customers,
    tokyo_date,
)


def signups(clean_table: str) -> str:
    """Return SQL that selects the ``signup_date`` of each customer with a non-null timestamp."""
    return f"""(
        SELECT 0 AS shop_id, {tokyo_date("created_at")} AS signup_date
        FROM {clean_table} WHERE signup_date IS NOT NULL)"""


def _daily_signups(dates: str) -> str:
    return f"(SELECT shop_id, signup_date, count(*) AS new_customers FROM {dates} GROUP BY ALL)"


def _daily_cumulative(dates: str) -> str:
    return f"""(
        WITH dates AS {dates},
        padded AS (
            SELECT *, 1 AS customer FROM dates
            UNION ALL
            SELECT shop_id, unnest(range(min(signup_date), max(signup_date), INTERVAL 1 DAY))::DATE,
                NULL
            FROM dates GROUP BY shop_id)
        SELECT shop_id, signup_date, count(customer) AS new_customers,
            (sum(count(customer)) OVER days)::BIGINT AS cumulative_customers
        FROM padded GROUP BY shop_id, signup_date
        WINDOW days AS (PARTITION BY shop_id ORDER BY signup_date))"""


def _monthly_signups(dates: str) -> str:
    return f"""(
        SELECT shop_id, signup_date - day(signup_date)::INTEGER + 1 AS signup_month,
            count(*) AS new_customers
        FROM {dates} GROUP BY ALL)"""


def _monthly_growth(dates: str) -> str:
    return f"""(
        WITH months AS {_monthly_signups(dates)}
        SELECT this.*,
            (this.new_customers + coalesce(sum(past.new_customers), 0))::BIGINT
                AS cumulative_customers,
            arg_max(past.new_customers, past.signup_month) AS prev_month_new_customers,
            (this.new_customers - prev_month_new_customers) / prev_month_new_customers
                AS mom_growth_rate
        FROM months this LEFT JOIN months past
            ON past.shop_id = this.shop_id AND past.signup_month < this.signup_month
        GROUP BY this.shop_id, this.signup_month, this.new_customers)"""


def marts(clean_table: str) -> dict[str, str]:
    """Return SQL for the four marts built from ``clean_table``, keyed by mart name."""
    builders = {
        "daily_signups": _daily_signups,
        "daily_cumulative": _daily_cumulative,
        "monthly_signups": _monthly_signups,
        "monthly_growth": _monthly_growth,
    }
    return {
        name: f"SELECT * EXCLUDE (shop_id) FROM {build_sql(signups(clean_table))}"
        for name, build_sql in builders.items()
    }


DAILY_SIGNUPS = marts(CUSTOMERS)["daily_signups"]
DAILY_CUMULATIVE = marts(CUSTOMERS)["daily_cumulative"]
MONTHLY_SIGNUPS = marts(CUSTOMERS)["monthly_signups"]
MONTHLY_GROWTH = marts(CUSTOMERS)["monthly_growth"]

MARTS_REFRESH = " UNION ALL BY NAME ".join(
    f"SELECT '{name}' AS mart, * FROM ({query}) AS periods (period_start)"
    for name, query in marts("stored_customers").items()
)

DAILY_SIGNUPS_INCREMENTAL = f"""
    SELECT signup_date,
        count(*) FILTER (NOT is_after) AS old_customers,
        count(*) FILTER (is_after) AS new_customers,
        CASE WHEN old_customers = new_customers THEN 'kept'
             WHEN old_customers = 0 THEN 'inserted'
             WHEN new_customers = 0 THEN 'deleted' ELSE 'updated' END AS action
    FROM (
        SELECT *, false AS is_after FROM {signups(CUSTOMERS)}
        UNION ALL
        SELECT *, true FROM {signups(customers(ROWS_WITH_UPLOADS))})
    GROUP BY signup_date"""

SIGNUPS_RESTATEMENT = f"""
    WITH dated AS (FROM {TYPED_ROWS} WHERE moment IS NOT NULL),
    days AS (
        SELECT unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS day
        FROM dated),
    as_of AS (
        SELECT day, {tokyo_date("max(moment)")} AS signup_date
        FROM days JOIN dated ON load_date <= day GROUP BY day, customer_id),
    both_days AS (
        SELECT day, signup_date, false AS is_old FROM as_of
        UNION ALL
        SELECT day + 1, signup_date, true FROM as_of)
    SELECT day AS load_date, signup_date,
        count(*) FILTER (is_old) AS old_customers,
        count(*) FILTER (NOT is_old) AS new_customers,
        new_customers - old_customers AS net_change
    FROM both_days SEMI JOIN days USING (day)
    GROUP BY day, signup_date HAVING net_change <> 0"""

FIRST_SIGNUP_DAILY = f"""
    WITH spans AS (
        SELECT {tokyo_date("min(moment)")} AS first_day, {tokyo_date("max(moment)")} AS latest_day
        FROM {TYPED_ROWS} WHERE moment IS NOT NULL GROUP BY customer_id)
    SELECT signup_date,
        count(*) FILTER (signup_date = first_day) AS first_signups,
        count(*) FILTER (signup_date = latest_day) AS latest_signups,
        count(*) FILTER (signup_date < latest_day) AS moved_away
    FROM (SELECT *, unnest(list_distinct([first_day, latest_day])) AS signup_date FROM spans)
    GROUP BY signup_date"""

SIGNUPS_ROLLING_90D = f"""
    SELECT signup_date, new_customers,
        cumulative_customers - lag(cumulative_customers, 91, 0) OVER (ORDER BY signup_date)
            AS signups_90d
    FROM ({DAILY_CUMULATIVE})"""

_SHOP_SIGNUPS = f"""(
    SELECT shop_id, {tokyo_date("max(moment)")} AS signup_date
    FROM {TYPED_ROWS} WHERE moment IS NOT NULL GROUP BY shop_id, customer_id)"""

SHOP_DAILY_CUMULATIVE = f"SELECT * FROM {_daily_cumulative(_SHOP_SIGNUPS)}"
SHOP_MONTHLY_GROWTH = f"SELECT * FROM {_monthly_growth(_SHOP_SIGNUPS)}"

_MERGED_CUSTOMERS = f"""(
    SELECT max(created_at) AS created_at
    FROM (FROM stored_customers UNION ALL FROM {CUSTOMERS}) GROUP BY customer_id)"""

MARTS_PUBLISH_BY_NAME = " UNION ALL BY NAME ".join(
    f"SELECT {version} AS edition, 'customer_{name}' AS table_name, * FROM ({query}) t(period_start)"
    for version, clean_table in enumerate(["stored_customers", _MERGED_CUSTOMERS], 1)
    for name, query in marts(clean_table).items()
)
