"""Version history (SCD Type 2) of each customer's clean record.

A record becomes a version if it takes precedence over all records loaded before it. A record that
fails this check within any subset of its id's records also fails it against the full set, so the
filter runs in two stages: first per id, load date and input bucket, which spreads hot keys across
tasks, and then per id on the few remaining records.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.operators.clean import clean_records, latest_first_order, precedence_key

# Maximum number of buckets per id and load date.
_NUM_BUCKETS = 64


def build_version_history(raw: DataFrame) -> DataFrame:
    """Return each customer's numbered versions with validity intervals based on load time."""
    bucket = F.struct(
        F.col("loaded_at").cast("date"), F.spark_partition_id() % _NUM_BUCKETS
    ).alias("part")
    records = clean_records(raw).select(
        "customer_id", "email", "created_at", "loaded_at", bucket
    )
    versions = _filter_superseding_records(
        _filter_superseding_records(records, "customer_id", "part"), "customer_id"
    )
    customer_window = Window.partitionBy("customer_id").orderBy("loaded_at")
    return versions.select(
        "customer_id",
        F.row_number().over(customer_window).cast("bigint").alias("version"),
        "email",
        "created_at",
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(customer_window).alias("valid_to"),
    )


def _filter_superseding_records(records: DataFrame, *partition_cols: str) -> DataFrame:
    """Keep records that supersede all others in their partition loaded at or before that time."""
    prior_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("loaded_at", *latest_first_order())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_prior_best = records.withColumn(
        "best", F.min(precedence_key()).over(prior_window)
    )
    return with_prior_best.filter(
        F.isnull("best") | (precedence_key() < F.col("best"))
    ).drop("best")
