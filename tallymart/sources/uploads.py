"""Read and parse CSV uploads from an inbox directory.

Files may have any name and be in any subdirectory. Each is identified by its ``source_path``
relative to the inbox. Only names starting with a dot or an underscore are skipped, as in-progress
uploads. A file name may encode the upload time (UTC), shop ID and file ID::

    2025-01-01/20250101T083000.000000_shop17_file1000042.csv

Files are read as text, and valid lines are parsed as CSV with three string columns. Spark's CSV
source would skip lines of only spaces and repair malformed quoting; both must be quarantined.
"""

import codecs
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import datetime
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions.csv_lines import parse_line, get_line_error
from tallymart.functions.times import timestamp_literal
from tallymart.operators.groups import compute_partition_count
from tallymart.scratch import materialize, scratch_path
from tallymart.session import runs_on_executors
from tallymart.sources.folders import Folder

# Fallback shop ID for files whose name does not include one.
UNKNOWN_SHOP = -1

# Matches metadata in the name of a file, or of a directory containing one upload's part files.
_STATED_ORIGIN = (
    r"(?:^|[/=])(\d{8}T[\d.]+)_shop(-?\d+)_file(-?\d+)\.(?i:csv)(?:/[^/]+)?\z"
)
# Hadoop decompresses files with these extensions on read and fails the job if it cannot.
_PACKED = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zip|zst|zstd)\z"

_SMALL_FILE_BYTES = 4 << 20
_SMALL_FILES_PER_TASK = 5_000


def read_lines(inbox: Folder, entries: Sequence[str] = ("",)) -> DataFrame:
    """Read non-empty lines and their ``source_path`` from an inbox or selected entries in it.

    Files are listed once, during this call, and filtering on the path prunes files from the scan.
    The text source splits lines on LF, CRLF or CR, strips the BOM and splits large files.
    """
    paths = [escape_glob(f"{inbox.uri}/{entry}") for entry in entries]
    lines_df = inbox.spark.read.option("recursiveFileLookup", True).text(paths)
    path = source_path(inbox, F.col("_metadata.file_path"))
    return lines_df.filter("value != ''").select(path, F.col("value").alias("line"))


def listed_paths(inbox: Folder, lines_df: DataFrame) -> DataFrame:
    """Return the ``source_path`` of every file listed by ``read_lines``, including empty files."""
    manifest_dir = Folder(inbox.spark, scratch_path(inbox.spark, "listing"))
    manifest_dir.write_input_files("addresses", lines_df)
    uris_df = inbox.spark.read.text(escape_glob(manifest_dir.resolve("addresses")))
    return uris_df.select(source_path(inbox, F.col("value")))


def read_listed_lines(
    inbox: Folder,
    files: DataFrame,
    fallback_reader: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Like ``read_lines``, for a DataFrame of ``source_path`` and optional ``length`` in bytes.

    Spark spends far longer listing and opening a small file than reading it, so tasks read small
    files directly with Arrow. Files that are large enough to split or inaccessible to Arrow use
    ``fallback_reader``, which by default collects their paths and reads them with Spark.
    """
    fallback_reader = fallback_reader or partial(_read_by_path, inbox)
    if (arrow_location := inbox.through_arrow()) is None:
        return fallback_reader(files)
    if "length" not in files.columns:
        schema = "source_path string, length bigint"
        sizes_df = _repartition_paths(files).mapInArrow(
            partial(_get_file_sizes, *arrow_location), schema
        )
        files = materialize(sizes_df, "file-lengths")
    is_small = F.coalesce(F.col("length") <= _SMALL_FILE_BYTES, F.lit(False))
    small_files = files.filter(is_small)
    large_files = files.filter(~is_small)
    lines_df = (
        _repartition_paths(small_files)
        .mapInArrow(
            partial(_read_files, *arrow_location), "source_path string, line binary"
        )
        .withColumn("line", F.col("line").cast("string"))
    )
    return (
        lines_df
        if large_files.isEmpty()
        else lines_df.unionByName(fallback_reader(large_files))
    )


def _read_by_path(inbox: Folder, files: DataFrame) -> DataFrame:
    return read_lines(
        inbox, [path for (path,) in files.select("source_path").collect()]
    )


def _repartition_paths(files: DataFrame) -> DataFrame:
    num_partitions = compute_partition_count(files, _SMALL_FILES_PER_TASK)
    return files.select("source_path").repartition(num_partitions, "source_path")


@runs_on_executors
def _get_file_sizes(
    store: FileSystem, root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        file_infos = store.get_file_info(
            [f"{root}/{path}" for path in batch["source_path"].to_pylist()]
        )
        yield batch.append_column(
            "length", pa.array([info.size for info in file_infos], pa.int64())
        )


@runs_on_executors
def _read_files(
    store: FileSystem, root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    paths, lines, buffered_bytes = [], [], 0
    for batch in batches:
        for path in batch["source_path"].to_pylist():
            with store.open_input_file(f"{root}/{path}") as file:
                content = file.read()
            file_lines = list(
                filter(None, content.removeprefix(codecs.BOM_UTF8).splitlines())
            )
            paths += [path] * len(file_lines)
            lines += file_lines
            buffered_bytes += len(content) + len(path) * len(file_lines)
            if lines and buffered_bytes >= _SMALL_FILE_BYTES:
                yield pa.record_batch({"source_path": paths, "line": lines})
                paths, lines, buffered_bytes = [], [], 0
    if lines:
        yield pa.record_batch({"source_path": paths, "line": lines})


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark's readers treat the path literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def source_path(inbox: Folder, file_uri: Column) -> Column:
    """Convert a percent-encoded file URI, as returned by Spark, to an inbox-relative path."""
    decoded_uri = F.url_decode(F.replace(file_uri, F.lit("+"), F.lit("%2B")))
    inbox_depth = len([segment for segment in inbox.uri.split("/") if segment])
    return F.regexp_replace(decoded_uri, f"^(?:[^/]+/+){{{inbox_depth}}}", "").alias(
        "source_path"
    )


def build_upload_path() -> Column:
    """Build an upload path that encodes ``uploaded_at``, ``shop_id`` and ``file_id``."""
    # Casting preserves the timestamp; date_format would convert it via the session time zone.
    uploaded_at = F.col("uploaded_at").cast("string")
    day = F.substring_index(uploaded_at, " ", 1)
    timestamp = F.translate(uploaded_at, " -:", "T")
    return F.format_string(
        "%s/%s_shop%s_file%s.csv", day, timestamp, "shop_id", "file_id"
    )


def with_source_metadata(df: DataFrame, load_time: datetime) -> DataFrame:
    """Add ``shop_id``, ``file_id`` and ``loaded_at`` columns parsed from ``source_path``.

    Missing or unparseable values default to ``UNKNOWN_SHOP``, a negative hash of the path and
    ``load_time``, respectively.
    """

    def extract_group(group: int) -> Column:
        return F.nullif(
            F.regexp_extract("source_path", _STATED_ORIGIN, group), F.lit("")
        )

    uploaded_at = F.regexp_replace(
        extract_group(1), r"^(....)(..)(..)T(..)(..)", "$1-$2-$3 $4:$5:"
    )
    path_hash = F.xxhash64("source_path").bitwiseOR(-(2**63))
    return df.withColumns(
        {
            "shop_id": F.coalesce(
                extract_group(2).try_cast("bigint"), F.lit(UNKNOWN_SHOP)
            ),
            "file_id": F.coalesce(extract_group(3).try_cast("bigint"), path_hash),
            "loaded_at": F.coalesce(
                uploaded_at.try_cast("timestamp_ntz"), timestamp_literal(load_time)
            ),
        }
    )


def file_problem() -> Column:
    """Return the reason the file at ``source_path`` is unreadable as plain text, or null."""
    path = F.col("source_path")
    return F.when(path.rlike(_PACKED), "compressed").when(
        path.rlike(":[^/]*$"), "colon_in_name"
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse valid lines into fields; for malformed lines, keep ``line`` and set ``problem``."""
    line = F.col("line")
    return (
        lines_df.withColumn("problem", get_line_error(line))
        .withColumn("record", parse_line(F.when(F.isnull("problem"), line)))
        .withColumn("line", F.when(F.isnotnull("problem"), line))
        .select("record.*", *lines_df.columns, "problem")
    )
