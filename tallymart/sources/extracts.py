"""Table extracts stored as ``<name>.parquet``, used for analysis or to seed a warehouse."""

import math

from pyspark.sql import DataFrame, SparkSession

from tallymart import tables
from tallymart.scratch import scratch_path
from tallymart.sources.delivery import deliver_uploads
from tallymart.sources.warehouse import Warehouse
from tallymart.tables import Table

SCHEMAS = {
    "raw_customers": tables.RAW_RECORDS.schema,
    "customer_files": (
        "file_id bigint, shop_id bigint, file_name string, uploaded_at timestamp_ntz, "
        "content string"
    ),
    "stored_customers": tables.CLEAN.schema,
    "quality_history": tables.QUALITY.schema,
    "alert_thresholds": tables.THRESHOLDS.schema,
    "alert_history": tables.ALERTS.schema,
    "shop_quality_history": f"shop_id bigint, {tables.QUALITY.schema}",
    "migrated_quality_history": f"shop_id bigint, {tables.QUALITY.schema}",
    "quality_reports": tables.SHOP_QUALITY.schema,
    "threshold_edits": tables.SHOP_THRESHOLDS.schema,
    "incident_reviews": (
        "review_id bigint, shop_id bigint, run_date date, is_incident boolean, "
        "reviewed_at timestamp_ntz"
    ),
}

_EXTRACT_BY_TABLE = {
    tables.RAW.name: "raw_customers",
    tables.CLEAN.name: "stored_customers",
    tables.QUALITY.name: "quality_history",
    tables.THRESHOLDS.name: "alert_thresholds",
    tables.ALERTS.name: "alert_history",
    tables.SHOP_QUALITY.name: "shop_quality_history",
}

_FILES_PER_BATCH = 4


class Extracts:
    """Read-only access to the extracts in a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        """Return an extract's path, which may be a single file or a directory."""
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read an extract with its declared schema to avoid a schema inference job."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def warehouse(self, *seed_tables: Table) -> Warehouse:
        """Create a warehouse in scratch space and seed the given tables from their extracts."""
        warehouse = Warehouse(self.spark, scratch_path(self.spark, "warehouse"))
        with warehouse.draft() as transaction:
            for table in seed_tables:
                transaction.adopt(table, self.path(_EXTRACT_BY_TABLE[table.name]))
        return warehouse

    def inbox(self) -> str:
        """Write pending uploads as CSV files to a new scratch inbox and return its path."""
        inbox = scratch_path(self.spark, "inbox")
        deliver_uploads(self.read("customer_files"), inbox)
        return inbox

    def replay(self, name: str, num_batches: int) -> DataFrame:
        """Replay an extract as a stream of approximately ``num_batches`` micro-batches.

        The file source cannot split a file across batches, so the extract is first split into files
        in scratch space. Intended for test runs; production jobs stream from their own source.
        """
        df = self.read(name)
        replay_dir = scratch_path(self.spark, "replay")
        rows_per_file = math.ceil(df.count() / (num_batches * _FILES_PER_BATCH))
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(replay_dir)
        files = self.spark.read.schema(SCHEMAS[name]).parquet(replay_dir).inputFiles()
        files_per_batch = max(len(files) // num_batches, 1)
        reader = self.spark.readStream.schema(SCHEMAS[name])
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(replay_dir)
