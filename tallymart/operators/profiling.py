"""Data profiling for the raw layer: defective rows, failure reasons and row outcomes.

Aggregations use partial aggregation before each shuffle, so the rows of a skewed shop, date or
customer id are never concentrated in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions.text import is_blank, is_empty, normalized, shape, trimmed
from tallymart.functions.times import business_date, business_month, parse_time
from tallymart.operators.clean import CREATED_AT_HEADER, clean_with_lineage, is_record
from tallymart.operators.groups import (
    union_by_name,
    compute_partition_count,
    sum_columns,
)
from tallymart.tables import RECORD_FIELDS

_PROFILED_ROWS_PER_TASK = 250_000
# Hash partitioning distributes salts unevenly; using many salts per task balances the load.
_SALTS_PER_TASK = 64


def _load_date() -> Column:
    return business_date("loaded_at").alias("load_date")


def defect_counts() -> list[Column]:
    """Return aggregates that count raw rows, empty ids and invalid timestamps."""
    return [
        F.count("*").alias("row_count"),
        F.count_if(is_empty("customer_id")).alias("empty_id_rows"),
        (F.count("*") - F.count(parse_time("created_at"))).alias("invalid_time_rows"),
    ]


def find_defective_rows(raw: DataFrame) -> DataFrame:
    """Return raw rows with an invalid id or timestamp, with the failure reasons appended."""
    id_problem = F.when(F.isnull("customer_id"), "missing").when(
        is_blank("customer_id"), "blank"
    )
    time_problem = (
        F.when(F.isnotnull(parse_time("created_at")), None)
        .when(F.isnull("created_at"), "missing")
        .when(is_blank("created_at"), "blank")
        .when(normalized("created_at") == CREATED_AT_HEADER, "header")
        .otherwise("unparsable")
    )
    return raw.filter(
        is_empty("customer_id") | F.isnull(parse_time("created_at"))
    ).withColumns({"id_problem": id_problem, "time_problem": time_problem})


def count_row_outcomes(raw: DataFrame) -> DataFrame:
    """Count rows per load date by outcome: dropped, superseded, kept undated or counted."""
    raw_counts = raw.groupBy(_load_date()).agg(
        F.count("*").alias("raw_rows"),
        F.count_if(F.isnull("created_at")).alias("null_time_rows"),
        F.count_if(~is_record()).alias("header_rows"),
    )
    retained_rows = clean_with_lineage(raw).select(
        _load_date(),
        F.expr("int(created_at IS NULL) AS undated_rows"),
        F.expr("int(created_at IS NOT NULL) AS counted_rows"),
    )
    dropped_cols = ["null_time_rows", "header_rows"]
    retained_cols = ["undated_rows", "counted_rows"]
    superseded_sql = " - ".join(["raw_rows", *dropped_cols, *retained_cols])
    return (
        union_by_name(raw_counts, retained_rows)
        .groupBy("load_date")
        .agg(*sum_columns("raw_rows", *dropped_cols, *retained_cols))
        .selectExpr(
            "load_date",
            "raw_rows",
            *dropped_cols,
            f"{superseded_sql} AS superseded_rows",
            *retained_cols,
        )
    )


def profile_invalid_timestamp_formats(raw: DataFrame) -> DataFrame:
    """Summarise unparsable timestamps per shop and format: rows, files and load time range."""
    return (
        raw.filter(F.isnotnull("created_at") & F.isnull(parse_time("created_at")))
        .groupBy("shop_id", shape("created_at").alias("shape"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("file_id").alias("file_count"),
            F.min("created_at").alias("example"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def profile_arrival_delays(raw: DataFrame) -> DataFrame:
    """Return the distribution of days from creation to first load, per creation month."""
    first_arrivals = (
        raw.withColumn("time", parse_time("created_at"))
        .groupBy("customer_id", "time")
        .agg(F.min("loaded_at").alias("arrived_at"))
    )
    delay = F.date_diff(business_date("arrived_at"), business_date("time"))
    month_window = Window.partitionBy("created_month")
    # Drop invalid timestamps by their zero count; filtering on the timestamp would parse it twice.
    return (
        first_arrivals.groupBy(
            business_month("time").alias("created_month"), delay.alias("delay_days")
        )
        .agg(F.count("time").alias("records"))
        .filter("records > 0")
        .withColumn(
            "arrived_share",
            F.sum("records").over(month_window.orderBy("delay_days"))
            / F.sum("records").over(month_window),
        )
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Return null, blank, padded and distinct counts and max length per load date and text column.

    Cardinality is high, so an aggregating task holds nearly all of its input. Both aggregation
    stages therefore size their partitions by row count. The first groups by salt to reduce
    skewed values, and the second combines the partial counts.
    """
    num_partitions = compute_partition_count(raw, _PROFILED_ROWS_PER_TASK)
    salt = F.pmod(
        F.xxhash64("loaded_at", *RECORD_FIELDS), F.lit(num_partitions * _SALTS_PER_TASK)
    )
    stack_args = ", ".join(f"'{name}', {name}" for name in RECORD_FIELDS)
    # Unlike unpivot, stack preserves partitioning, so the first aggregation needs no extra shuffle.
    stack_sql = f"stack({len(RECORD_FIELDS)}, {stack_args}) AS (column_name, value)"
    group_keys = ["load_date", "column_name", "value"]
    value_counts = (
        raw.select(_load_date(), *RECORD_FIELDS, salt.alias("salt"))
        .repartition(num_partitions, "salt")
        .selectExpr("salt", "load_date", stack_sql)
        .groupBy("salt", *group_keys)
        .count()
        .repartition(num_partitions, *group_keys)
        .groupBy(*group_keys)
        .agg(F.sum("count").alias("count"))
        .withColumn("core", trimmed("value"))
    )
    return value_counts.groupBy("load_date", "column_name").agg(
        F.expr("sum(count) AS row_count"),
        F.expr("sum(if(value IS NULL, count, 0)) AS null_count"),
        F.expr("sum(if(core = '', count, 0)) AS blank_count"),
        F.expr("sum(if(core NOT IN ('', value), count, 0)) AS padded_count"),
        F.expr("count(value) AS distinct_count"),
        F.expr("max(length(value)) AS max_length"),
    )
