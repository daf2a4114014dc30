"""Names, schemas and keys of the warehouse tables.

Every timestamp is a ``timestamp_ntz`` in UTC, so no result depends on the session time zone.
"""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A table definition. ``part`` is the SQL expression for a row's partition value, if any."""

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...] = ()
    part: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())


# Pass as ``by`` to apply an operator to each shop independently.
SHOP_KEY = ("shop_id",)

SHOP_DAY_KEY = ["shop_id", "run_date"]
SHOP_METRIC_KEY = ["shop_id", "metric_name"]

# The partition for rows with a null date.
UNDATED_PARTITION = "undated"

# The metrics in a daily quality record.
QUALITY_COUNTS = (
    "raw_row_count",
    "clean_row_count",
    "raw_created_at_invalid_count",
    "clean_created_at_null_count",
    "customer_id_empty_count",
    "raw_duplicate_customer_id_keys",
    "raw_duplicate_customer_id_rows",
    "mart_daily_signups_sum_90d",
    "mart_latest_cumulative",
)
QUALITY_FLAGS = (
    "alert_raw_zero",
    "alert_clean_zero",
    "alert_raw_created_at_invalid",
    "alert_clean_created_at_null",
)
MONITORED_METRICS = tuple(
    name for name in QUALITY_COUNTS if name != "raw_duplicate_customer_id_keys"
)


def _count_types(*columns: str) -> dict[str, str]:
    return dict.fromkeys(columns, "bigint")


def day_partition_expr(column: str) -> str:
    """Return SQL for the daily partition, such as ``2024-12-05``, of a date or timestamp column."""
    return f"coalesce(string(date({column})), '{UNDATED_PARTITION}')"


# Hash partitioning for the clean table. It uses the same hash as Spark's shuffle, so a task that
# has just ranked customers writes to only a few partitions.
NUM_ID_PARTITIONS = 16
_ID_PARTITION_EXPR = f"lpad(pmod(hash(customer_id), {NUM_ID_PARTITIONS}), 5, '0')"

_SHOP_TYPES = {"shop_id": "bigint"}
_SOURCE_METADATA_TYPES = {
    **_SHOP_TYPES,
    "file_id": "bigint",
    "loaded_at": "timestamp_ntz",
}
_QUALITY_TYPES = {
    **_count_types(*QUALITY_COUNTS),
    **dict.fromkeys(QUALITY_FLAGS, "boolean"),
}

# Raw layer

RECORD_FIELDS = ("customer_id", "email", "created_at")
_SOURCE_PATH_TYPES = {"source_path": "string"}
# The export schema of the raw table, without ``source_path``.
RAW_RECORDS = Table(
    "raw", {**dict.fromkeys(RECORD_FIELDS, "string"), **_SOURCE_METADATA_TYPES}
)
RAW = Table("raw", {**RAW_RECORDS.types, **_SOURCE_PATH_TYPES})
LOADED_FILES = Table(
    "loaded_files",
    {
        "inbox": "string",
        **_SOURCE_PATH_TYPES,
        **_SOURCE_METADATA_TYPES,
        "status": "string",
        **_count_types("loaded_rows", "rejected_lines"),
        "problem": "string",
    },
    ("inbox", "source_path"),
)
REJECTED_LINES = Table(
    "rejected_lines",
    {
        **_SOURCE_METADATA_TYPES,
        "line": "string",
        "problem": "string",
        **_SOURCE_PATH_TYPES,
    },
)
QUARANTINE = Table(
    "quarantine",
    {**RAW_RECORDS.types, "id_problem": "string", "time_problem": "string"},
)
REPAIRED = Table("repaired", RAW_RECORDS.types)

# Clean layer

CLEAN = Table(
    "clean",
    {"customer_id": "string", "email": "string", "created_at": "timestamp_ntz"},
    ("customer_id",),
    _ID_PARTITION_EXPR,
)

# Marts

DAILY_SIGNUPS = Table(
    "daily_signups",
    {"signup_date": "date", "new_customers": "bigint"},
    ("signup_date",),
)
DAILY_CUMULATIVE = Table(
    "daily_cumulative",
    {**DAILY_SIGNUPS.types, "cumulative_customers": "bigint"},
    ("signup_date",),
)
MONTHLY_SIGNUPS = Table(
    "monthly_signups",
    {"signup_month": "date", "new_customers": "bigint"},
    ("signup_month",),
)
MONTHLY_GROWTH = Table(
    "monthly_growth",
    {
        **MONTHLY_SIGNUPS.types,
        **_count_types("cumulative_customers", "prev_month_new_customers"),
        "mom_growth_rate": "double",
    },
    ("signup_month",),
)
MARTS = (DAILY_SIGNUPS, DAILY_CUMULATIVE, MONTHLY_SIGNUPS, MONTHLY_GROWTH)
MARTS_BY_VIEW_NAME = {f"customer_{mart.name}": mart for mart in MARTS}
SHOP_DAILY_CUMULATIVE = Table(
    "shop_daily_cumulative",
    {**_SHOP_TYPES, **DAILY_CUMULATIVE.types},
    ("shop_id", "signup_date"),
)
SHOP_MONTHLY_GROWTH = Table(
    "shop_monthly_growth",
    {**_SHOP_TYPES, **MONTHLY_GROWTH.types},
    ("shop_id", "signup_month"),
)

# Marketplace-wide monitoring

QUALITY = Table("quality", {"run_date": "date", **_QUALITY_TYPES}, ("run_date",))
THRESHOLDS = Table(
    "thresholds",
    {
        "metric_name": "string",
        "metric_type": "string",
        "threshold_abs": "bigint",
        "threshold_rate": "double",
        "is_enabled": "boolean",
        "updated_at": "timestamp_ntz",
    },
    ("metric_name",),
)
ALERTS = Table(
    "alerts",
    {
        "run_date": "date",
        "metric_name": "string",
        "metric_value": "bigint",
        "prev_value": "bigint",
        "avg_3d": "double",
        "delta_from_avg": "double",
        "rate_from_avg": "double",
        "delta_value": "bigint",
        "change_rate": "double",
        "is_spike": "boolean",
        "is_drop": "boolean",
        "is_anomaly": "boolean",
        "rule_version": "string",
        "threshold_abs": "bigint",
        "threshold_rate": "double",
        "created_at": "timestamp_ntz",
    },
    ("run_date", "metric_name"),
)
ID_SKETCHES = Table(
    "id_sketches",
    {"load_date": "date", "id_rows": "bigint", "sketch": "binary"},
    ("load_date",),
)

# Per-shop monitoring

_REPORT_TYPES = {"report_id": "bigint", "measured_at": "timestamp_ntz"}
SHOP_QUALITY = Table(
    "shop_quality",
    {**_SHOP_TYPES, **QUALITY.types, **_REPORT_TYPES},
    ("shop_id", "run_date"),
    day_partition_expr("run_date"),
)
REJECTED_REPORTS = Table("rejected_reports", SHOP_QUALITY.types, ("report_id",))
SHOP_THRESHOLDS = Table(
    "shop_thresholds",
    {**_SHOP_TYPES, **THRESHOLDS.types, "edit_id": "bigint"},
    ("shop_id", "metric_name"),
)
SHOP_ALERTS = Table(
    "shop_alerts",
    {**_SHOP_TYPES, **ALERTS.types},
    ("shop_id", "run_date", "metric_name"),
    day_partition_expr("run_date"),
)
SHOP_HOURLY_QUALITY = Table(
    "shop_hourly_quality",
    {
        **_SHOP_TYPES,
        "hour_start": "timestamp_ntz",
        **_count_types("row_count", "empty_id_rows", "invalid_time_rows"),
    },
    ("shop_id", "hour_start"),
    day_partition_expr("hour_start"),
)
SHOP_DUPLICATES = Table(
    "shop_duplicates",
    {**_SHOP_TYPES, **_count_types("distinct_ids", "duplicate_keys", "duplicate_rows")},
    ("shop_id",),
)
INCIDENT_MODEL = Table(
    "incident_model", {"feature": "string", "weight": "double"}, ("feature",)
)

TABLES_BY_NAME = {
    table.name: table for table in list(vars().values()) if isinstance(table, Table)
}
