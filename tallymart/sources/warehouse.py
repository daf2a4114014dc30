"""Parquet tables with atomic commits.

Spark's own overwrite deletes a table before it writes the new one, and a failed append leaves
partial output behind. Here a job writes to new folders and then commits a small versioned
manifest that lists the folders of each table::

    <root>/_manifests/0000000007.json
    <root>/quality/<unique id>/part-*.parquet
    <root>/shop_alerts/<unique id>/part=2024-12-05/part-*.parquet

A folder holds the rows whose partition value starts with its ``part=`` value: a day, or a month
after a bulk write. An unpartitioned folder can hold any row. A merge rewrites only the folders of
the affected partitions.

Files are immutable and never deleted, so readers keep a consistent snapshot for as long as they
need it, and the output of a failed job is never visible.
"""

import json
import re
import threading
import uuid
from collections import ChainMap
from collections.abc import Collection, Iterator, MutableMapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.operators.groups import sum_columns
from tallymart.operators.merge import (
    require_unique_keys,
    upsert,
    fill_missing_columns_from_target,
)
from tallymart.scratch import materialize
from tallymart.session import full_shuffle_parallelism
from tallymart.sources.folders import Folder
from tallymart.tables import Table

_MANIFEST_DIR = "_manifests"
_PARTITION_PATTERN = re.compile(r"/part=([^/]+)$")
_MONTH_LENGTH = len("2024-12")
_PUBLISH_LOCK = threading.Lock()


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the same table while this transaction was open."""


class LostCheckpointError(RuntimeError):
    """A stream restarted with a new checkpoint after earlier batches were committed."""


def parts_of(table: Table, rows: DataFrame) -> set[str] | None:
    """Return the distinct partition values of ``rows``, or None if the table is unpartitioned."""
    if table.part is None:
        return None
    return {part for (part,) in rows.selectExpr(table.part).distinct().collect()}


def _list_partitions(root: Folder, folder: str) -> list[str]:
    return [f"{folder}/{name}" for name in root.names(folder) if "=" in name]


def _cast_to_schema(table: Table, rows: DataFrame) -> DataFrame:
    casts = (
        f"CAST({column} AS {dtype}) AS {column}"
        for column, dtype in table.types.items()
    )
    return rows.selectExpr(*casts)


class Snapshot:
    """A consistent view of all tables, as defined by one manifest."""

    def __init__(self, root: Folder, manifest: MutableMapping):
        self.spark = root.spark
        self.manifest = manifest
        self._root = root

    def folders(self, table: Table) -> list[str]:
        """Return the paths of a table's Parquet folders, for readers outside Spark."""
        return [self._root.resolve(folder) for folder in self._entries(table)]

    def has(self, table: Table) -> bool:
        """Return whether anything has been written to a table."""
        return bool(self._entries(table))

    def read(self, table: Table, parts: Collection[str] | None = None) -> DataFrame:
        """Read a table, pruning folders by ``parts`` if given. A missing table reads as empty."""
        return self._scan(table, self._holding(table, parts))

    def is_built_from(self, table: Table, *sources: Table) -> bool:
        """Return whether a table's lineage exactly matches the current folders of ``sources``."""
        return self._used_by(table) == self._entries(*sources)

    def has_only_grown(self, table: Table, source: Table) -> bool:
        """Return whether ``source`` still contains every folder in the lineage of ``table``."""
        lineage = self._used_by(table)
        return lineage is not None and set(lineage) <= set(self._entries(source))

    def read_new_to(self, table: Table, source: Table) -> DataFrame:
        """Read the folders of ``source`` that are not yet in the lineage of ``table``."""
        lineage = set(self._used_by(table) or ())
        return self._scan(
            source, [path for path in self._entries(source) if path not in lineage]
        )

    def _used_by(self, table: Table) -> list[str] | None:
        return self.manifest.get(f"sources of {table.name}")

    def _entries(self, *tables: Table) -> list[str]:
        return [
            folder for table in tables for folder in self.manifest.get(table.name, [])
        ]

    def _holding(self, table: Table, parts: Collection[str] | None) -> list[str]:
        if parts is None:
            return self._entries(table)
        prefixes = {part[:length] for part in parts for length in range(len(part) + 1)}
        return [
            f
            for f in self._entries(table)
            if "".join(_PARTITION_PATTERN.findall(f)) in prefixes
        ]

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            # limit(0) tells the optimizer the relation is empty, so it can eliminate joins with it.
            return self.spark.createDataFrame([], table.schema).limit(0)
        return self.spark.read.schema(table.schema).parquet(
            *map(self._root.resolve, folders)
        )


class Transaction(Snapshot):
    """Staged changes to any number of tables, visible only to this transaction until committed.

    Write methods that return a DataFrame return the written rows, read back from their files.
    """

    def adopt(self, table: Table, path: str) -> None:
        """Register existing Parquet files as a new table, without copying or modifying them."""
        if self.has(table):
            raise ValueError(f"table {table.name} already exists")
        self.manifest[table.name] = [Folder(self.spark, path).uri]

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Create a table or replace all of its rows."""
        self.manifest[table.name] = self._write(table, rows, bulk=True)
        return self.read(table)

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows to a table."""
        return self._add(table, self._write(table, rows))

    def append_split(
        self, rows: DataFrame, condition: Column, valid: Table, invalid: Table
    ) -> tuple[DataFrame, DataFrame]:
        """Append rows matching ``condition`` to ``valid``, the rest to ``invalid``, in one pass."""
        folder = f"{valid.name}/{uuid.uuid4().hex}"
        routed_df = rows.withColumn(
            "table", F.when(condition, valid.name).otherwise(invalid.name)
        )
        routed_df.write.partitionBy("table").parquet(self._root.resolve(folder))

        def register_partition(table: Table) -> DataFrame:
            partition_path = f"{folder}/table={table.name}"
            return self._add(
                table, [partition_path] if self._root.exists(partition_path) else []
            )

        return register_partition(valid), register_partition(invalid)

    def merge(
        self,
        table: Table,
        rows: DataFrame,
        *,
        check_keys: bool = True,
        nulls_match: bool = False,
        bulk: bool = False,
        materialized: bool = False,
    ) -> DataFrame:
        """Upsert rows on the table's key; nothing is deleted.

        Columns missing from ``rows`` keep their stored values, and null keys never match unless
        ``nulls_match`` is set. Duplicate keys raise ``DuplicateKeyError`` before the table changes;
        ``check_keys=False`` skips that check and its shuffle when keys are unique by construction.

        The input is read several times, so it is first materialized to scratch space;
        ``materialized=True`` skips that copy when it is read directly from immutable files.

        A ``bulk`` merge, meant for backfills, partitions by month and so needs no shuffle to write.
        The next incremental merge into such a month splits it into daily partitions.
        """
        if not set(table.columns) <= set(rows.columns):
            rows = fill_missing_columns_from_target(rows, self.read(table), table.key)
        initial_folders = None if self.has(table) else self._write(table, rows, bulk)
        if initial_folders is None:
            typed_df = _cast_to_schema(table, rows)
            source_df = typed_df if materialized else materialize(typed_df, table.name)
        else:
            source_df = self._scan(table, initial_folders)
        if check_keys:
            require_unique_keys(source_df, table.key)

        if initial_folders is not None:
            self._exchange(table, [], initial_folders)
        elif (parts := parts_of(table, source_df)) != set():
            old_folders = self._holding(table, parts)
            merged_df = upsert(
                self._scan(table, old_folders), source_df, table.key, nulls_match
            )
            self._exchange(table, old_folders, self._write(table, merged_df, bulk))
        return source_df

    def accumulate(self, table: Table, counts_df: DataFrame) -> None:
        """Add counts to the stored totals for each key, rewriting only the affected partitions."""
        counts_df = materialize(_cast_to_schema(table, counts_df), table.name)
        old_folders = self._holding(table, parts_of(table, counts_df))
        sums = sum_columns(
            *(column for column in table.columns if column not in table.key)
        )
        df = self._scan(table, old_folders).unionByName(counts_df)
        self._exchange(
            table, old_folders, self._write(table, df.groupBy(*table.key).agg(*sums))
        )

    def mark_built_from(self, table: Table, *sources: Table) -> None:
        """Record the current folders of ``sources`` as a table's lineage, for incremental jobs."""
        self.manifest[f"sources of {table.name}"] = self._entries(*sources)

    def claim_batch(
        self, stream_name: str, query_id: str, batch_id: int, idempotent: bool
    ) -> bool:
        """Record a micro-batch in this transaction; return False if it was already applied.

        Batch ids are only meaningful within one checkpoint, identified by ``query_id``. A new
        checkpoint replays old rows, which is only safe for an ``idempotent`` job.
        """
        manifest_key = f"stream {stream_name}"
        last_query_id, last_batch_id = self.manifest.get(manifest_key) or (query_id, -1)
        if last_query_id != query_id and not idempotent:
            raise LostCheckpointError(
                f"stream {stream_name} has a new checkpoint and would count rows twice; "
                "restore the old checkpoint or start the stream in a new warehouse"
            )
        if last_query_id == query_id and batch_id <= last_batch_id:
            return False
        self.manifest[manifest_key] = [query_id, batch_id]
        return True

    def _add(self, table: Table, folders: list[str]) -> DataFrame:
        self._exchange(table, [], folders)
        return self._scan(table, folders)

    def _exchange(
        self, table: Table, old_folders: list[str], new_folders: list[str]
    ) -> None:
        retained_folders = [
            folder for folder in self._entries(table) if folder not in old_folders
        ]
        self.manifest[table.name] = retained_folders + new_folders

    def _write(self, table: Table, rows: DataFrame, bulk: bool = False) -> list[str]:
        folder = f"{table.name}/{uuid.uuid4().hex}"
        typed_df = _cast_to_schema(table, rows)
        path = self._root.resolve(folder)
        if table.part is None:
            typed_df.write.parquet(path)
            return [folder]
        if bulk:
            output_df = typed_df.withColumn(
                "part", F.expr(f"left({table.part}, {_MONTH_LENGTH})")
            )
        else:
            output_df = typed_df.withColumn("part", F.expr(table.part)).hint(
                "rebalance", "part"
            )
        # Use full parallelism: every partition needs its own file, however few rows it has.
        with full_shuffle_parallelism(output_df.sparkSession):
            output_df.write.partitionBy("part").parquet(path)
        return _list_partitions(self._root, folder)


class Warehouse:
    """The tables under one root folder.

    Jobs may commit to different tables concurrently. Across separate applications this requires
    a file system whose rename fails if the destination exists, such as HDFS.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        manifest_names = self.root.names(_MANIFEST_DIR)
        self._version = (
            int(manifest_names[-1].removesuffix(".json")) if manifest_names else 0
        )

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest committed version."""
        return Snapshot(self.root, self._latest()[1])

    def read(self, table: Table) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot().read(table)

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Create or replace one table, commit it and return its rows."""
        with self.draft() as txn:
            return txn.replace(table, rows)

    @contextmanager
    def draft(self) -> Iterator[Transaction]:
        """Open a transaction and commit it atomically if the block exits without an error."""
        _, base = self._latest()
        changes: dict = {}
        yield Transaction(self.root, ChainMap(changes, base))
        if changes:
            self._publish(base, changes)

    def _publish(self, base: dict, changes: dict) -> None:
        with _PUBLISH_LOCK:
            while True:
                version, current = self._latest()
                conflicts = [
                    name for name in changes if current.get(name) != base.get(name)
                ]
                if conflicts:
                    raise ConcurrentWriteError(
                        f"changed by another job: {', '.join(conflicts)}"
                    )
                manifest_json = json.dumps(current | changes, indent=1)
                if self.root.create_text(_manifest_name(version + 1), manifest_json):
                    return

    def _latest(self) -> tuple[int, dict]:
        version = self._version
        while self.root.exists(_manifest_name(version + 1)):
            version += 1
        self._version = version
        return version, self._manifest(version)

    def _manifest(self, version: int) -> dict:
        return (
            json.loads(self.root.read_text(_manifest_name(version))) if version else {}
        )


def _manifest_name(version: int) -> str:
    return f"{_MANIFEST_DIR}/{version:010d}.json"
