"""Queries that build the clean table and analyze its customer records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallymart.operators import clean, duplicates, identity, versions
from tallymart.plans import customers, daily, ingest
from tallymart.sources.extracts import Extracts
from tallymart.tables import CLEAN, RAW


def _read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return Extracts(spark, data_dir).read("raw_customers")


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the clean table from raw, keeping the latest record for each customer."""
    return customers.rebuild_clean(Extracts(spark, data_dir).warehouse(RAW))


def files_to_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending uploads into the raw table, then fully rebuild the clean table."""
    extracts = Extracts(spark, data_dir)
    warehouse = extracts.warehouse(RAW)
    ingest.load_uploads(warehouse, extracts.inbox())
    return customers.rebuild_clean(warehouse)


def clean_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge raw records into the published clean table and report each id's merge action."""
    extracts = Extracts(spark, data_dir)
    return customers.merge_records(
        extracts.warehouse(CLEAN), extracts.read("raw_customers")
    )


def clean_replace_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the clean table and return its diff against the previously published version."""
    warehouse = Extracts(spark, data_dir).warehouse(RAW, CLEAN)
    previous_clean = warehouse.read(CLEAN)
    return clean.diff_customers(previous_clean, customers.rebuild_clean(warehouse))


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair timestamp formats in quarantined rows and return the changed customers."""
    warehouse = Extracts(spark, data_dir).warehouse(RAW)
    customers.rebuild_clean(warehouse)
    ingest.quarantine_defects(warehouse)
    return daily.replay_quarantine(warehouse)


def clean_as_of(
    spark: SparkSession, data_dir: str, as_of_date: date = date(2024, 9, 30)
) -> DataFrame:
    """Reconstruct the clean table as of the end of the given date, with each record's lineage."""
    return clean.clean_with_lineage(
        clean.get_raw_as_of(_read_raw(spark, data_dir), as_of_date)
    )


def clean_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every version of each customer's clean record with its validity period."""
    return versions.build_version_history(_read_raw(spark, data_dir))


def id_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customers in the clean table whose ids differ only in case or padding."""
    return duplicates.find_id_variants(clean_customers(spark, data_dir))


def shared_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails shared by multiple clean customers: duplicate registrations and placeholders."""
    return duplicates.find_shared_emails(
        clean.clean_customers(_read_raw(spark, data_dir))
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids that are linked, directly or transitively, by shared emails."""
    return identity.identity_clusters(_read_raw(spark, data_dir))


def person_monthly_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly signups by distinct person to show overcounting from duplicate registrations."""
    return identity.count_monthly_person_signups(_read_raw(spark, data_dir))
