"""The daily quality record: nine counts and four flags across the raw, clean and mart layers."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions.text import is_empty
from tallymart.functions.times import business_date, parse_time
from tallymart.operators.clean import is_record
from tallymart.operators.groups import union_by_name
from tallymart.operators.marts import RECENT_DAYS
from tallymart.tables import SHOP_KEY, QUALITY_COUNTS

# Raw counts from per-id summaries. The duplicate row count is null, not 0, if there are no ids.
_RAW_COUNT_EXPRS = (
    "coalesce(sum(raw_rows), 0) AS raw_row_count",
    "coalesce(sum(raw_rows) FILTER (WHERE no_id), 0) AS customer_id_empty_count",
    "coalesce(sum(raw_rows - valid_rows), 0) AS raw_created_at_invalid_count",
    "count_if(NOT no_id AND raw_rows > 1) AS raw_duplicate_customer_id_keys",
    "sum(raw_rows - 1) FILTER (WHERE NOT no_id) AS raw_duplicate_customer_id_rows",
)

_FLAG_EXPRS = (
    "raw_row_count = 0 AS alert_raw_zero",
    "clean_row_count = 0 AS alert_clean_zero",
    "raw_created_at_invalid_count > 0 AS alert_raw_created_at_invalid",
    "clean_created_at_null_count > 0 AS alert_clean_created_at_null",
)

# Conditions that every quality record satisfies when its layers are in sync.
_INVARIANTS = {
    "clean_exceeds_raw": "clean_row_count <= raw_row_count - raw_duplicate_customer_id_rows",
    "undated_exceed_invalid": "clean_created_at_null_count <= raw_created_at_invalid_count",
    "keys_exceed_rows": "raw_duplicate_customer_id_keys <= raw_duplicate_customer_id_rows",
    "marts_out_of_step": "mart_latest_cumulative = clean_row_count - clean_created_at_null_count",
    "recent_exceed_total": "mart_daily_signups_sum_90d <= mart_latest_cumulative",
}


def summarise_ids(raw: DataFrame, group_keys: Sequence[Column | str] = ()) -> DataFrame:
    """Return each id's row counts, signup date and whether it qualifies for the clean layer."""
    return (
        raw.withColumn("time", parse_time("created_at"))
        .groupBy("customer_id", *group_keys)
        .agg(
            F.count("*").alias("raw_rows"),
            F.count("time").alias("valid_rows"),
            F.bool_or(is_record()).alias("has_record"),
            business_date(F.max("time")).alias("signup_date"),
        )
        .withColumn("no_id", is_empty("customer_id"))
    )


def compute_raw_counts(raw: DataFrame) -> DataFrame:
    """Count raw rows (including headers), defects and duplicates in one scan, returning one row."""
    return summarise_ids(raw).selectExpr(*_RAW_COUNT_EXPRS)


def clean_counts(clean: DataFrame) -> DataFrame:
    """Return one row with the counts of customers, empty ids and null timestamps."""
    return clean.agg(
        F.count("*").alias("clean_row_count"),
        F.count_if(is_empty("customer_id")).alias("customer_id_empty_count"),
        F.count_if(F.isnull("created_at")).alias("clean_created_at_null_count"),
    )


def compute_mart_counts(
    daily: DataFrame, cumulative: DataFrame, run_date: date
) -> DataFrame:
    """Return one row with 90-day signups (including future dates) and the max cumulative total."""
    recent_signups = daily.filter(
        F.col("signup_date") >= _recent_window_start(run_date)
    )
    return union_by_name(
        recent_signups.select("new_customers"),
        cumulative.select("cumulative_customers"),
    ).selectExpr(
        "coalesce(sum(new_customers), 0) AS mart_daily_signups_sum_90d",
        "coalesce(max(cumulative_customers), 0) AS mart_latest_cumulative",
    )


def measure_layers(
    raw: DataFrame,
    clean: DataFrame,
    daily: DataFrame,
    cumulative: DataFrame,
    run_date: date,
) -> DataFrame:
    """Compute the quality record for the given layers, whether or not they are in sync.

    Per-layer counts are unioned and summed, so empty ids are counted in both raw and clean.
    """
    counts = union_by_name(
        compute_raw_counts(raw),
        clean_counts(clean),
        compute_mart_counts(daily, cumulative, run_date),
    ).selectExpr(*(f"sum({name}) AS {name}" for name in QUALITY_COUNTS))
    return with_quality_flags(counts.withColumn("run_date", F.lit(run_date)))


def measure_shops(raw: DataFrame, known_shops: DataFrame, run_date: date) -> DataFrame:
    """Compute a quality record per shop, treating each shop's raw rows as an independent dataset.

    Clean and mart counts are derived from one summary per shop and id. Shops in ``known_shops``
    with no raw rows get the quality record for empty layers.
    """
    id_summaries = summarise_ids(raw, SHOP_KEY).withColumn(
        "is_recent", F.col("signup_date") >= _recent_window_start(run_date)
    )
    downstream_exprs = (
        "count_if(has_record) AS clean_row_count",
        "count_if(has_record AND no_id) AS clean_empty_ids",
        "count_if(has_record AND signup_date IS NULL) AS clean_created_at_null_count",
        "count_if(is_recent) AS mart_daily_signups_sum_90d",
        "count(signup_date) AS mart_latest_cumulative",
    )
    counts = (
        union_by_name(id_summaries, known_shops.select("shop_id"))
        .groupBy("shop_id")
        .agg(*map(F.expr, _RAW_COUNT_EXPRS + downstream_exprs))
        .withColumn(
            "customer_id_empty_count",
            F.expr("customer_id_empty_count + clean_empty_ids"),
        )
    )
    return with_quality_flags(counts.withColumn("run_date", F.lit(run_date)), SHOP_KEY)


def with_quality_flags(counts: DataFrame, key_cols: Sequence[str] = ()) -> DataFrame:
    """Add the alert flags to the nine counts of each ``run_date`` to form a quality record."""
    return counts.selectExpr(*key_cols, "run_date", *QUALITY_COUNTS, *_FLAG_EXPRS)


def find_invariant_violations(
    history: DataFrame, key_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per record and violated invariant; checks that evaluate to null pass.

    No baseline is needed, so a stale or incomplete layer is detected on every day it persists.
    """
    checks_sql = ", ".join(
        f"if(NOT ({condition}), '{name}', NULL)"
        for name, condition in _INVARIANTS.items()
    )
    check_results = history.selectExpr(
        *key_cols, "run_date", f"explode(array({checks_sql})) AS problem"
    )
    return check_results.filter("problem IS NOT NULL")


def _recent_window_start(run_date: date) -> date:
    return run_date - timedelta(days=RECENT_DAYS)
