"""Test atomic commits and upserts by key."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallymart.operators.merge import DuplicateKeyError
from tallymart.scratch import scratch_path
from tallymart.sources.warehouse import ConcurrentWriteError, Warehouse
from tallymart.tables import DAILY_SIGNUPS, Table, day_partition_expr
from tests.support import to_row_multiset, day, make_df

PAIRS_TABLE = Table("pairs", {"k": "string", "a": "bigint", "b": "bigint"}, ("k",))
OTHER_TABLE = Table("other", PAIRS_TABLE.types, PAIRS_TABLE.key)
DAYS_TABLE = Table(
    "days", {"d": "date", "n": "bigint"}, ("d",), day_partition_expr("d")
)


@pytest.fixture
def filled(spark, warehouse):
    warehouse.replace(
        PAIRS_TABLE, make_df(spark, PAIRS_TABLE, [("x", 1, 2), (None, 3, 4)])
    )
    return warehouse


def merge(warehouse, table, source_df):
    with warehouse.draft() as draft:
        draft.merge(table, source_df)
    return to_row_multiset(warehouse.read(table))


def test_missing_table_reads_as_empty_with_declared_schema(warehouse):
    df = warehouse.read(PAIRS_TABLE)
    assert df.isEmpty()
    assert df.dtypes == list(PAIRS_TABLE.types.items())


def test_reader_keeps_snapshot_when_table_is_overwritten_from_itself(filled):
    original_df = filled.read(PAIRS_TABLE)
    filled.replace(PAIRS_TABLE, original_df.withColumn("a", F.col("a") * 10))
    assert to_row_multiset(original_df, "a") == to_row_multiset([(1,), (3,)])
    assert to_row_multiset(filled.read(PAIRS_TABLE), "a") == to_row_multiset(
        [(10,), (30,)]
    )


def test_failed_write_commits_no_tables(spark, filled):
    rows_before = to_row_multiset(filled.read(PAIRS_TABLE))
    with pytest.raises(Exception, match="broken row"), filled.draft() as draft:
        draft.replace(OTHER_TABLE, draft.read(PAIRS_TABLE))
        draft.replace(
            PAIRS_TABLE,
            draft.read(PAIRS_TABLE).withColumn("a", F.raise_error("broken row")),
        )
    reopened_warehouse = Warehouse(spark, filled.root.uri)
    assert to_row_multiset(reopened_warehouse.read(PAIRS_TABLE)) == rows_before
    assert not reopened_warehouse.snapshot().has(OTHER_TABLE)


def test_uncommitted_changes_are_visible_only_within_draft(spark, filled):
    with filled.draft() as draft:
        draft.append(PAIRS_TABLE, make_df(spark, PAIRS_TABLE, [("y",)]))
        assert (draft.read(PAIRS_TABLE).count(), filled.read(PAIRS_TABLE).count()) == (
            3,
            2,
        )
    assert filled.read(PAIRS_TABLE).count() == 3


def test_concurrent_writes_conflict_only_on_same_table(spark, filled):
    concurrent_writer = Warehouse(spark, filled.root.uri)
    with filled.draft() as draft:
        draft.replace(PAIRS_TABLE, make_df(spark, PAIRS_TABLE, []))
        concurrent_writer.replace(OTHER_TABLE, make_df(spark, OTHER_TABLE, [("y",)]))
    assert (filled.read(PAIRS_TABLE).count(), filled.read(OTHER_TABLE).count()) == (
        0,
        1,
    )

    with pytest.raises(ConcurrentWriteError), filled.draft() as draft:
        draft.replace(OTHER_TABLE, make_df(spark, OTHER_TABLE, []))
        concurrent_writer.replace(OTHER_TABLE, make_df(spark, OTHER_TABLE, [("z",)]))
    assert to_row_multiset(filled.read(OTHER_TABLE), "k") == to_row_multiset([("z",)])


def test_merge_overwrites_with_nulls_and_never_matches_a_null_key(spark, filled):
    source_rows = [("x", None, 9), ("y", 5, 6), (None, 7, 7), (None, 8, 8)]
    assert merge(
        filled, PAIRS_TABLE, make_df(spark, PAIRS_TABLE, source_rows)
    ) == to_row_multiset([*source_rows, (None, 3, 4)])


def test_merge_preserves_columns_missing_from_source(spark, filled):
    source_df = make_df(spark, "k string, a bigint", [("x", 8), ("y", 9)])
    expected = to_row_multiset([("x", 8, 2), ("y", 9, None), (None, 3, 4)])
    assert merge(filled, PAIRS_TABLE, source_df) == expected
    assert merge(filled, PAIRS_TABLE, source_df) == expected


def test_merge_rejects_duplicate_keys(spark, filled):
    manifest_before = filled.snapshot().manifest
    with pytest.raises(DuplicateKeyError, match="2 source rows have k=y"):
        merge(filled, PAIRS_TABLE, make_df(spark, PAIRS_TABLE, [("y", 1), ("y", 2)]))
    assert filled.snapshot().manifest == manifest_before


def test_only_affected_partitions_are_rewritten(spark, warehouse):
    warehouse.replace(
        DAYS_TABLE,
        make_df(spark, DAYS_TABLE, [(day(1), 1), (day(40), 1), (day(41), 1)]),
    )
    jan_dir, feb_dir = warehouse.snapshot().folders(DAYS_TABLE)
    merge(warehouse, DAYS_TABLE, make_df(spark, DAYS_TABLE, [(day(41), 2)]))
    _, feb_9_dir, feb_10_dir = warehouse.snapshot().folders(DAYS_TABLE)
    with warehouse.draft() as draft:
        draft.accumulate(
            DAYS_TABLE, make_df(spark, DAYS_TABLE, [(day(41), 5), (day(70), 5)])
        )

    snapshot = warehouse.snapshot()
    assert set(snapshot.folders(DAYS_TABLE)) & {
        jan_dir,
        feb_dir,
        feb_9_dir,
        feb_10_dir,
    } == {jan_dir, feb_9_dir}
    assert to_row_multiset(snapshot.read(DAYS_TABLE)) == to_row_multiset(
        [(day(1), 1), (day(40), 1), (day(41), 7), (day(70), 5)]
    )
    assert to_row_multiset(
        snapshot.read(DAYS_TABLE, parts=["2024-03-10"])
    ) == to_row_multiset([(day(70), 5)])


def test_single_day_merge_does_not_rewrite_other_partitions(spark, warehouse):
    def merge_day(day_number, value):
        with warehouse.draft() as draft:
            draft.merge(
                DAYS_TABLE, make_df(spark, DAYS_TABLE, [(day(day_number), value)])
            )
        return warehouse.snapshot().folders(DAYS_TABLE)

    (first_day_dir,) = merge_day(1, 1)
    assert merge_day(2, 1)[0] == first_day_dir
    assert merge_day(2, 5)[0] == first_day_dir
    assert to_row_multiset(warehouse.read(DAYS_TABLE)) == to_row_multiset(
        [(day(1), 1), (day(2), 5)]
    )


def test_registered_external_files_are_not_modified(spark, warehouse, tmp_path):
    source_dir = tmp_path / "export"
    make_df(spark, PAIRS_TABLE, [("x", 1, 2)]).write.parquet(str(source_dir))
    contents_before = {path: path.read_bytes() for path in source_dir.iterdir()}
    with warehouse.draft() as draft:
        draft.adopt(PAIRS_TABLE, source_dir)
    assert merge(
        warehouse, PAIRS_TABLE, make_df(spark, PAIRS_TABLE, [("x", 5, 6)])
    ) == to_row_multiset([("x", 5, 6)])
    assert {path: path.read_bytes() for path in source_dir.iterdir()} == contents_before

    with pytest.raises(ValueError, match="already exists"), warehouse.draft() as draft:
        draft.adopt(PAIRS_TABLE, source_dir)


def test_replace_retains_previous_versions_on_disk(spark, warehouse):
    version_dirs = []
    for count in range(3):
        warehouse.replace(
            DAILY_SIGNUPS, make_df(spark, DAILY_SIGNUPS, [(day(1), count)])
        )
        version_dirs += warehouse.snapshot().folders(DAILY_SIGNUPS)
    assert all(Path(uri.removeprefix("file:")).exists() for uri in version_dirs)


def test_scratch_path_is_under_shared_checkpoint_dir(spark):
    assert scratch_path(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "x")
