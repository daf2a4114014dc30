"""File-level data quality checks, run before and after loading."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions.csv_lines import split_lines, is_good_line, parse_line
from tallymart.functions.text import is_empty, normalized
from tallymart.operators.clean import CREATED_AT_HEADER
from tallymart.operators.groups import (
    first_per_group,
    union_by_name,
    sum_columns,
    with_group_min_rank,
)
from tallymart.operators.profiling import defect_counts
from tallymart.scratch import materialize
from tallymart.tables import RECORD_FIELDS


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Report line count, malformed lines and header status per pending upload, without a shuffle."""
    first_line = F.when(F.get("is_good", 0), F.get("lines", 0))
    header_status = (
        F.when(F.col("names") == F.lit(list(RECORD_FIELDS)), "expected")
        .when(F.sort_array("names") == F.lit(sorted(RECORD_FIELDS)), "reordered")
        .otherwise("missing")
    )
    return (
        uploads.withColumn("lines", split_lines(F.coalesce("content", F.lit(""))))
        .withColumn("is_good", F.transform("lines", is_good_line))
        .withColumn("first", parse_line(first_line))
        .withColumn(
            "names", F.array(*(normalized(f"first.{field}") for field in RECORD_FIELDS))
        )
        .withColumn("header", header_status)
        .selectExpr(
            "file_id",
            "bigint(size(is_good)) AS line_count",
            "bigint(size(array_remove(is_good, true))) AS bad_lines",
            "nullif(array_position(is_good, false), 0) AS first_bad_line",
            "header",
        )
    )


def measure_file_quality(raw: DataFrame) -> DataFrame:
    """Count the defects, first-seen IDs and duplicate-ID rows in each loaded file."""
    with_id = raw.filter(~is_empty("customer_id")).select(
        "customer_id", "loaded_at", "file_id"
    )
    first_occurrences = first_per_group(
        with_id, ["customer_id"], ["loaded_at", "file_id"]
    )
    return (
        union_by_name(
            raw.groupBy("file_id").agg(*defect_counts()),
            first_occurrences.selectExpr("file_id", "1 AS new_ids"),
        )
        .groupBy("file_id")
        .agg(*sum_columns("row_count", "empty_id_rows", "invalid_time_rows", "new_ids"))
        .selectExpr("*", "row_count - empty_id_rows - new_ids AS duplicate_rows")
    )


def find_duplicate_files(raw: DataFrame) -> DataFrame:
    """Find files that contain the same records as an earlier file, in any order.

    Files are compared by their record count and three sums of independent 64-bit record hashes.
    The sums are order-independent, account for duplicates and are aggregated map-side, so a file
    of any size is shuffled as one small row.
    """
    hash_sums = [F.sum(_record_hash(seed)).alias(f"sum_{seed}") for seed in range(3)]
    fingerprints = (
        raw.filter(~F.col("created_at").eqNullSafe(CREATED_AT_HEADER))
        .groupBy("file_id")
        .agg(
            F.min("loaded_at").alias("loaded_at"),
            F.struct(F.count("*").alias("record_count"), *hash_sums).alias(
                "fingerprint"
            ),
        )
    )
    load_order = F.struct("loaded_at", "file_id")
    return (
        with_group_min_rank(
            materialize(fingerprints, "files"), "fingerprint", "file_id", load_order
        )
        .filter("file_id != leader.file_id")
        .selectExpr(
            "file_id", "leader.file_id AS original_file_id", "fingerprint.record_count"
        )
    )


def _record_hash(seed: int) -> Column:
    # xxhash64 skips nulls, so their positions are hashed as well.
    null_flags = [F.isnull(field) for field in RECORD_FIELDS]
    return F.xxhash64(F.lit(seed), *null_flags, *RECORD_FIELDS).cast("decimal(28, 0)")
