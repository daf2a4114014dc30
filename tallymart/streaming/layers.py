"""Streaming updates to the raw layer, the clean layer and the daily signups mart."""

import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallymart.plans.customers import add_records, add_records_and_signups
from tallymart.plans.ingest import append_files, new_files, filter_readable_files
from tallymart.sources.folders import Folder
from tallymart.sources.uploads import read_listed_lines, source_path, escape_glob
from tallymart.sources.warehouse import Transaction, Warehouse
from tallymart.streaming.sink import build_warehouse_writer


def ingest_uploads(
    warehouse: Warehouse,
    inbox: str,
    files_per_batch: int = 10_000,
    subfolders: str = "",
) -> DataStreamWriter:
    """Append uploads to the raw table as they arrive, skipping those already in ``loaded_files``.

    The file source lists and tracks every file under its path. To bound that state, restrict it to
    some ``subfolders``, such as ``2025-01-*``, and start another stream for the next month. Spark
    does not report zero-byte files; the next batch load records those in ``loaded_files``.

    For a high-volume inbox, run the stream within ``session.small_file_read_conf``.
    """
    folder = Folder(warehouse.spark, inbox)

    def process_batch(txn: Transaction, paths_df: DataFrame) -> None:
        files_df = new_files(txn, folder, paths_df)
        append_files(
            txn, files_df, read_listed_lines(folder, filter_readable_files(files_df))
        )

    file_stream = (
        warehouse.spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        # By default the source ignores files that are a week older than the newest it has seen.
        .options(
            maxFileAge="36500d",
            maxFilesPerTrigger=files_per_batch,
            recursiveFileLookup=True,
        )
        .load(f"{escape_glob(folder.uri)}/{subfolders}")
        .select(source_path(folder, F.col("_metadata.file_path")), "length")
    )
    name = f"uploads-{zlib.crc32(f'{folder.uri}/{subfolders}'.encode()):08x}"
    return build_warehouse_writer(
        file_stream, warehouse, name, process_batch, repeatable=True
    )


def maintain_clean(
    warehouse: Warehouse, raw_stream: DataFrame, *, with_signups: bool = False
) -> DataStreamWriter:
    """Incrementally update the clean table and, optionally, the daily signups mart.

    The clean table is the only state. Records are ranked by event time, so late data is accepted.
    """
    process_batch = add_records_and_signups if with_signups else add_records
    return build_warehouse_writer(
        raw_stream, warehouse, "clean", process_batch, repeatable=True
    )
