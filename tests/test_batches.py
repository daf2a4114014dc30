"""Test the cost and results of batch upserts into the clean table. IDs and emails are synthetic."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tallymart import tables
from tallymart.plans import customers
from tallymart.scratch import materialize
from tests.support import at, to_row_multiset, day, make_raw_df

EARLY = "2024-01-02 00:00:00"
LATE = "2024-01-04 00:00:00"
IGNORED_RECORDS = [("customer_id", "email", "created_at"), ("A", "a", None)]
FIRST_BATCH = [
    (None, "b", EARLY),
    ("", None, "soon"),
    ("A", " A ", EARLY),
    ("B", "b", LATE),
] * 2
SECOND_BATCH = [
    (None, None, EARLY),
    ("", "x", LATE),
    ("A", "z", LATE),
    ("B", "a", EARLY),
    ("C", "", ""),
]

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(params=["small", "large"])
def batch_size(request, spark):
    """Run with both batch sizes. A one-byte broadcast threshold forces the large-batch path."""
    original_threshold = spark.conf.get(BROADCAST_THRESHOLD_KEY)
    spark.conf.set(
        BROADCAST_THRESHOLD_KEY, "1" if request.param == "large" else original_threshold
    )
    yield request.param
    spark.conf.set(BROADCAST_THRESHOLD_KEY, original_threshold)


def add(warehouse, records):
    with warehouse.draft() as draft:
        return to_row_multiset(
            customers.add_records_and_signups(
                draft, make_raw_df(warehouse.spark, records)
            )
        )


def test_file_backed_rows_are_not_rematerialized(spark, warehouse):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))

    def upsert_and_list_new_checkpoints(records):
        existing_paths = set(checkpoint_dir.iterdir())
        add(warehouse, records)
        return sorted(
            path.name.split("-")[0]
            for path in set(checkpoint_dir.iterdir()) - existing_paths
        )

    assert upsert_and_list_new_checkpoints(FIRST_BATCH) == []
    assert upsert_and_list_new_checkpoints(SECOND_BATCH) == ["changes", "incoming"]


def test_only_small_batches_are_rescanned_to_prune_existing_rows(
    warehouse, batch_size, monkeypatch, capsys
):
    captured_dfs = {}

    def capture_and_materialize(df, purpose):
        captured_dfs[purpose] = df
        return materialize(df, purpose)

    add(warehouse, [(f"C{i}", None, EARLY) for i in range(500)])
    monkeypatch.setattr(customers, "materialize", capture_and_materialize)
    monkeypatch.setattr(
        customers, "parts_of", parts_of_spy := Mock(wraps=customers.parts_of)
    )
    assert add(warehouse, [("C1", None, LATE)]) == to_row_multiset(
        [("C1", None, at(EARLY), None, at(LATE))]
    )

    captured_dfs["changes"].explain("formatted")
    plan = capsys.readouterr().out
    if batch_size == "large":
        assert (plan.count(") Scan parquet"), parts_of_spy.call_count) == (2, 0)
    else:
        scanned_partitions = {
            Path(file).parent
            for file in captured_dfs["changes"].inputFiles()
            if "part=" in file
        }
        assert "BroadcastHashJoin LeftSemi" in plan
        assert len(scanned_partitions) == 1


@pytest.mark.usefixtures("batch_size")
def test_upsert_changes_for_empty_initial_incremental_and_replayed_batches(warehouse):
    assert add(warehouse, []) == add(warehouse, IGNORED_RECORDS) == {}
    assert not warehouse.snapshot().has(tables.CLEAN)
    assert add(warehouse, FIRST_BATCH) == to_row_multiset(
        [
            (None, None, None, "b", at(EARLY)),
            ("", None, None, None, None),
            ("A", None, None, "a", at(EARLY)),
            ("B", None, None, "b", at(LATE)),
        ]
    )
    assert add(warehouse, SECOND_BATCH) == to_row_multiset(
        [
            (None, "b", at(EARLY), None, at(EARLY)),
            ("", None, None, "x", at(LATE)),
            ("A", "a", at(EARLY), "z", at(LATE)),
            ("C", None, None, "", None),
        ]
    )
    manifest_before_replay = warehouse.snapshot().manifest
    assert (
        add(warehouse, FIRST_BATCH + SECOND_BATCH)
        == add(warehouse, IGNORED_RECORDS)
        == {}
    )
    assert warehouse.snapshot().manifest == manifest_before_replay
    assert to_row_multiset(
        warehouse.read(tables.CLEAN), "customer_id", "email"
    ) == to_row_multiset([(None, None), ("", "x"), ("A", "z"), ("B", "b"), ("C", "")])
    assert to_row_multiset(warehouse.read(tables.DAILY_SIGNUPS)) == to_row_multiset(
        [(day(2), 1), (day(4), 3)]
    )
