"""Ingest uploaded files into the raw table exactly once, tracking every file in a ledger.

Files are never removed from an inbox, so a high-volume inbox should have one subfolder per arrival
date, such as ``2025-01-01``. A loaded date folder is closed (no longer listed) once two later ones
exist. The cost of a run then depends only on recent uploads, not on the age of the inbox.
"""

import re
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions.times import utc_now
from tallymart.operators.groups import union_by_name, sum_columns
from tallymart.operators.profiling import find_defective_rows
from tallymart.scratch import materialize
from tallymart.session import small_file_read_conf
from tallymart.sources.folders import Folder
from tallymart.sources.uploads import (
    file_problem,
    listed_paths,
    parse_lines,
    read_lines,
    read_listed_lines,
    with_source_metadata,
)
from tallymart.sources.warehouse import Transaction, Warehouse
from tallymart.tables import LOADED_FILES, QUARANTINE, RAW, REJECTED_LINES

_DAY_FOLDER = re.compile(r"\d{4}-\d\d-\d\d")
_OPEN_DAYS = 2
_BITMAP_BYTES = 1 << 17

_STATUS = """
    CASE WHEN problem IS NOT NULL THEN 'unusable'
         WHEN loaded_rows + rejected_lines = 0 THEN 'empty'
         WHEN rejected_lines = 0 THEN 'loaded'
         WHEN loaded_rows = 0 THEN 'rejected'
         ELSE 'partial'
    END"""


def load_uploads(
    warehouse: Warehouse,
    inbox: str,
    load_time: datetime | None = None,
    reopen: bool = False,
) -> DataFrame:
    """Append new inbox files to the raw table and return the appended rows.

    Valid rows, rejected lines and the ledger are committed atomically, so an interruption cannot
    lose a file or load it twice. If ``reopen`` is set, closed date folders are scanned as well.
    """
    folder = Folder(warehouse.spark, inbox)
    closed_days_key = f"closed days of {folder.uri}"
    with small_file_read_conf(warehouse.spark), warehouse.draft() as draft:
        entries = [name for name in folder.names("") if not name.startswith((".", "_"))]
        closed_days = set() if reopen else set(draft.manifest.get(closed_days_key, ()))
        lines = (
            read_lines(folder, sorted(set(entries) - closed_days))
            if closed_days
            else read_lines(folder)
        )
        draft.manifest[closed_days_key] = list(filter(_DAY_FOLDER.fullmatch, entries))[
            :-_OPEN_DAYS
        ]

        paths = listed_paths(folder, lines)
        files = new_files(draft, folder, paths)
        if files.isEmpty():
            return draft.spark.createDataFrame([], RAW.schema)

        def read_with_spark(selected_files: DataFrame) -> DataFrame:
            return (
                _filter_by_paths(lines, selected_files)
                if selected_files.count() < paths.count()
                else lines
            )

        new_lines = read_listed_lines(
            folder, filter_readable_files(files), read_with_spark
        )
        return append_files(draft, files, new_lines, load_time)


def new_files(draft: Transaction, inbox: Folder, paths: DataFrame) -> DataFrame:
    """Return the listed ``source_path`` values not yet in the ledger, with a ``problem`` column."""
    listed_files = paths.withColumn("inbox", F.lit(inbox.uri))
    join_keys = list(LOADED_FILES.key)
    # The semi join lets Spark broadcast the listing instead of shuffling the ledger.
    processed_files = draft.read(LOADED_FILES).join(
        listed_files, join_keys, "left_semi"
    )
    unprocessed_files = listed_files.join(processed_files, join_keys, "left_anti")
    return materialize(
        unprocessed_files.withColumn("problem", file_problem()), "new-files"
    )


def filter_readable_files(files: DataFrame) -> DataFrame:
    """Filter the output of ``new_files`` to files whose ``problem`` is null."""
    return files.filter(F.isnull("problem"))


def append_files(
    draft: Transaction,
    files: DataFrame,
    lines: DataFrame,
    load_time: datetime | None = None,
) -> DataFrame:
    """Append and return the valid rows, store rejected lines and record the files in the ledger."""
    if files.isEmpty():
        return draft.spark.createDataFrame([], RAW.schema)
    load_time = load_time or utc_now()
    # Rebalance to compact many small uploads into a few well-sized Parquet files.
    parsed = parse_lines(with_source_metadata(lines, load_time).hint("rebalance"))
    valid_rows, rejected_lines = draft.append_split(
        parsed, F.isnull("problem"), RAW, REJECTED_LINES
    )

    ledger = (
        union_by_name(
            files,
            valid_rows.selectExpr("source_path", "1 AS loaded_rows"),
            rejected_lines.selectExpr("source_path", "1 AS rejected_lines"),
        )
        .groupBy("source_path")
        .agg(
            F.max("inbox").alias("inbox"),
            F.max("problem").alias("problem"),
            *sum_columns("loaded_rows", "rejected_lines"),
        )
    )
    draft.append(
        LOADED_FILES,
        with_source_metadata(ledger, load_time).withColumn("status", F.expr(_STATUS)),
    )
    return valid_rows


def quarantine_defects(warehouse: Warehouse) -> DataFrame:
    """Overwrite the quarantine table with the defective raw rows, leaving raw unchanged."""
    return warehouse.replace(QUARANTINE, find_defective_rows(warehouse.read(RAW)))


def _filter_by_paths(lines: DataFrame, paths: DataFrame) -> DataFrame:
    """Keep the lines from ``paths``. The path filter prunes files, which the join alone cannot."""
    candidate_lines = lines.filter(file_problem().isNull() & _path_bloom_filter(paths))
    return candidate_lines.join(paths, "source_path", "left_semi")


def _path_bloom_filter(paths: DataFrame) -> Column:
    """Build a fixed-size Bloom filter predicate for ``paths``; false positives are possible."""
    path_hash = F.xxhash64("source_path")
    byte_index = F.pmod(F.shiftright(path_hash, 3), F.lit(_BITMAP_BYTES)).cast("int")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1), path_hash.bitwiseAND(7).cast("int")
    )
    byte_masks = (
        paths.groupBy(byte_index.alias("byte"))
        .agg(F.bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(_BITMAP_BYTES, np.uint8)
    bitmap[byte_masks["byte"].to_numpy()] = byte_masks["bits"].to_numpy()
    byte_value = F.conv(
        F.hex(F.substring(F.lit(bitmap.tobytes()), byte_index + 1, 1)), 16, 10
    )
    return byte_value.cast("int").bitwiseAND(bit_mask) != 0
