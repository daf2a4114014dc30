"""Test exactly-once results for streams that fail just before or after committing a batch."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from tallymart import tables
from tallymart.plans.ingest import load_uploads
from tallymart.plans.monitoring import seed_settings
from tallymart.queries import streams, streams_sql
from tallymart.sources.folders import Folder
from tallymart.sources.warehouse import Warehouse
from tallymart.streaming import monitors
from tallymart.streaming.layers import ingest_uploads, maintain_clean
from tallymart.streaming.sink import drain
from tests.support import (
    at,
    to_row_multiset,
    day,
    make_df,
    make_raw_df,
    run_sql,
    upload,
)


@pytest.mark.parametrize(
    "name",
    [
        "stream_csv_ingest",
        "stream_clean_customers",
        "stream_daily_signups",
        "stream_raw_quality_hourly",
        "stream_duplicate_counts",
        "stream_shop_alerts",
    ],
)
def test_restarts_do_not_lose_or_duplicate_rows(spark, awkward_dir, monkeypatch, name):
    original_create_text = Folder.create_text

    def fail_before_commit(*args):
        raise OSError("power cut")

    def fail_after_commit(*args):
        original_create_text(*args)
        raise OSError("power cut")

    def drain_with_restarts(writer):
        for inject_failure in (fail_after_commit, fail_before_commit):
            with monkeypatch.context() as patch:
                patch.setattr(Folder, "create_text", inject_failure)
                with pytest.raises(StreamingQueryException, match="power cut"):
                    drain(writer)
        drain(writer)

    monkeypatch.setattr(streams, "drain", drain_with_restarts)
    expected = run_sql(getattr(streams_sql, name.upper()), awkward_dir)
    assert to_row_multiset(
        getattr(streams, name)(spark, awkward_dir)
    ) == to_row_multiset(expected)


def test_stream_and_batch_loads_share_inbox_without_duplicates(warehouse, inbox):
    upload(inbox, 1, "a,b,c\nshort")
    load_uploads(warehouse, inbox)
    upload(inbox, 2, "a,b,c\nshort")
    drain(ingest_uploads(warehouse, inbox))
    os.utime(upload(inbox, 3, "a,b,c", uploaded_at="20010101T000000"), (1e9, 1e9))
    drain(ingest_uploads(warehouse, inbox))

    assert load_uploads(warehouse, inbox).isEmpty()
    assert to_row_multiset(warehouse.read(tables.RAW), "file_id") == to_row_multiset(
        [(1,), (2,), (3,)]
    )
    assert to_row_multiset(
        warehouse.read(tables.REJECTED_LINES), "file_id"
    ) == to_row_multiset([(1,), (2,)])


@pytest.fixture
def send(warehouse, tmp_path):
    """Return a function that appends a batch to the file source and runs a streaming job."""

    def run_batch(job, batch_df, checkpoint="first", warehouse=warehouse):
        batch_df.write.mode("append").parquet(str(tmp_path / "arrived"))
        stream_df = warehouse.spark.readStream.schema(batch_df.schema).parquet(
            str(tmp_path / "arrived")
        )
        drain(
            job(warehouse, stream_df).option(
                "checkpointLocation", str(tmp_path / checkpoint)
            )
        )

    return run_batch


def test_new_rows_are_ingested_after_checkpoint_loss(
    spark, warehouse, inbox, tmp_path, send
):
    for file_id, checkpoint in enumerate(["first", "fresh"]):
        upload(inbox, file_id, "a,b,c")
        writer = ingest_uploads(warehouse, inbox)
        drain(
            writer.option("checkpointLocation", str(tmp_path / f"{checkpoint} uploads"))
        )
        send(
            maintain_clean, make_raw_df(spark, [(checkpoint, None, "soon")]), checkpoint
        )
    assert to_row_multiset(warehouse.read(tables.RAW), "file_id") == to_row_multiset(
        [(0,), (1,)]
    )
    assert to_row_multiset(
        warehouse.read(tables.CLEAN), "customer_id"
    ) == to_row_multiset([("first",), ("fresh",)])


def test_hourly_aggregation_fails_after_checkpoint_loss(spark, warehouse, send):
    batch_df = make_raw_df(spark, [("A", None, "soon")])
    send(monitors.count_hourly_defects, batch_df)
    with pytest.raises(StreamingQueryException, match="has a new checkpoint"):
        send(monitors.count_hourly_defects, batch_df, checkpoint="fresh")
    assert to_row_multiset(
        warehouse.read(tables.SHOP_HOURLY_QUALITY), "row_count"
    ) == to_row_multiset([(1,)])


def test_single_row_batch_rewrites_only_affected_partitions(spark, warehouse, send):
    def make_reports_df(day_numbers, report_id):
        common_fields = {
            "shop_id": 1,
            "raw_row_count": report_id,
            "measured_at": at("2024-02-01"),
        }
        rows = [
            common_fields | {"run_date": day(day_number), "report_id": report_id}
            for day_number in day_numbers
        ]
        return make_df(spark, tables.SHOP_QUALITY, rows)

    def get_rewritten_days(table):
        new_partition_dirs = set(warehouse.snapshot().folders(table)) - set(
            snapshot_before.folders(table)
        )
        return sorted(int(path[-2:]) for path in new_partition_dirs)

    seed_settings(warehouse)
    send(monitors.judge_reports, make_reports_df(range(1, 13), 1))
    snapshot_before = warehouse.snapshot()
    send(monitors.judge_reports, make_reports_df([5], 2))
    assert get_rewritten_days(tables.SHOP_QUALITY) == [5]
    assert get_rewritten_days(tables.SHOP_ALERTS) == [5, 6, 7, 8]


def test_late_row_rewrites_one_partition_of_hourly_counts(spark, warehouse, send):
    def make_loads_df(*day_numbers):
        return make_raw_df(
            spark, [("A", None, None, 1, 1, at(f"2024-01-0{n}")) for n in day_numbers]
        )

    send(monitors.count_hourly_defects, make_loads_df(1, 2, 3))
    first_day_dir, _, third_day_dir = warehouse.snapshot().folders(
        tables.SHOP_HOURLY_QUALITY
    )
    send(monitors.count_hourly_defects, make_loads_df(2))
    assert warehouse.snapshot().folders(tables.SHOP_HOURLY_QUALITY)[:2] == [
        first_day_dir,
        third_day_dir,
    ]
    assert to_row_multiset(warehouse.read(tables.SHOP_HOURLY_QUALITY), "row_count") == {
        (1,): 2,
        (2,): 1,
    }


def test_duplicates_are_counted_incrementally_with_on_disk_state(
    spark, warehouse, tmp_path, send
):
    new_session_warehouse = Warehouse(spark.newSession(), warehouse.root.uri)
    expected_by_batch = {
        "A": (1, 0, 0),
        "BB": (2, 1, 1),
        "AAC": (3, 2, 3),
        "ABB": (3, 2, 6),
        "C": (3, 3, 7),
    }
    for customer_ids, expected_counts in expected_by_batch.items():
        batch_df = make_raw_df(
            spark, [(customer_id, None, None) for customer_id in customer_ids]
        )
        send(monitors.count_duplicates, batch_df, warehouse=new_session_warehouse)
        assert to_row_multiset(
            warehouse.read(tables.SHOP_DUPLICATES)
        ) == to_row_multiset([(1, *expected_counts)])
    assert any((tmp_path / "first" / "state").rglob("*.changelog"))
