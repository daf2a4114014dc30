"""Queries that ingest uploads and profile the raw layer."""

from pyspark.sql import DataFrame, SparkSession

from tallymart.operators import duplicates, files, profiling, sketches
from tallymart.plans import ingest, monitoring
from tallymart.sources.extracts import Extracts
from tallymart.tables import RAW, REJECTED_LINES


def _read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return Extracts(spark, data_dir).read("raw_customers")


def raw_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending CSV uploads into an empty raw table as unvalidated strings."""
    extracts = Extracts(spark, data_dir)
    return ingest.load_uploads(extracts.warehouse(), extracts.inbox()).drop(
        "source_path"
    )


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending uploads and return the rejected lines with their rejection reasons."""
    extracts = Extracts(spark, data_dir)
    warehouse = extracts.warehouse()
    ingest.load_uploads(warehouse, extracts.inbox())
    return warehouse.read(REJECTED_LINES).drop("source_path")


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each pending upload against the three-column schema before it is loaded."""
    return files.validate_uploads(Extracts(spark, data_dir).read("customer_files"))


def raw_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw rows with an invalid id or timestamp so they can be fixed at the source."""
    return ingest.quarantine_defects(Extracts(spark, data_dir).warehouse(RAW))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts across the raw, clean and mart layers for each load date."""
    return profiling.count_row_outcomes(_read_raw(spark, data_dir))


def duplicate_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each duplicate id: exact duplicates, updates or timestamp ties broken by email."""
    return duplicates.summarise_duplicate_ids(_read_raw(spark, data_dir))


def file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw quality counts per file to identify the upload that triggered an alert."""
    return files.measure_file_quality(_read_raw(spark, data_dir))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate a previously loaded file."""
    return files.find_duplicate_files(_read_raw(spark, data_dir))


def invalid_time_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group invalid timestamps by shop and format to show which exports changed and when."""
    return profiling.profile_invalid_timestamp_formats(_read_raw(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival delays in days to show how long late data can change a signup count."""
    return profiling.profile_arrival_delays(_read_raw(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the three string columns per load date to detect drift that quality counts miss."""
    return profiling.profile_columns(_read_raw(spark, data_dir))


def approx_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per load date and estimate daily and cumulative distinct id counts."""
    sketches_df = monitoring.update_id_sketches(
        Extracts(spark, data_dir).warehouse(RAW)
    )
    return sketches.estimate_distinct_ids(sketches_df)


def approx_hot_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter ids in the raw table, such as guest accounts."""
    return sketches.find_hot_ids(_read_raw(spark, data_dir))


def approx_load_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-shop quantiles of the delay between record creation and load."""
    return sketches.estimate_load_delay_quantiles(_read_raw(spark, data_dir))
