"""End-to-end tests for scheduled jobs: results, idempotency and recovery. Customer data is synthetic."""

import pytest

from tallymart import tables
from tallymart.functions import times
from tallymart.operators.clean import clean_customers
from tallymart.plans import customers, daily, ingest, monitoring, shops
from tallymart.sources.extracts import Extracts
from tallymart.sources.warehouse import Warehouse
from tests.support import at, to_row_multiset, day, make_df, make_raw_df, upload

RUN_TIME = at("2024-01-05 01:00:00")
FIRST_UPLOAD = """customer_id,email,created_at
A,ann_old@example.com,2024-01-01 10:00:00
B,,2024-01-02 15:00:00
A, Ann@Example.com,2024-01-01 10:00:00
"""
SECOND_UPLOAD = "A,,2024-02-01 00:00:00\nB,b@example.com,2023-01-01 00:00:00\nC,,soon"
PUBLISHED_TABLES = (
    tables.RAW,
    tables.CLEAN,
    *tables.MARTS,
    tables.QUALITY,
    tables.ALERTS,
)


@pytest.fixture
def seeded(warehouse, inbox):
    monitoring.seed_settings(warehouse, RUN_TIME)
    upload(inbox, 1, FIRST_UPLOAD)
    return warehouse


def snapshot_tables(warehouse, selected_tables=PUBLISHED_TABLES):
    return {
        table.name: to_row_multiset(warehouse.read(table)) for table in selected_tables
    }


def test_daily_run_resumes_after_failure_and_is_idempotent(seeded, inbox, monkeypatch):
    def raise_storage_error(warehouse):
        raise OSError("storage is gone")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is gone"
    ):
        patch.setattr(daily, "refresh_marts", raise_storage_error)
        daily.run_daily(seeded, inbox, day(5), RUN_TIME)
    failure_snapshot = seeded.snapshot()
    assert failure_snapshot.has(tables.CLEAN)
    assert not failure_snapshot.has(tables.QUALITY)

    reopened_warehouse = Warehouse(seeded.spark, seeded.root.uri)
    alerts_df = daily.run_daily(
        reopened_warehouse, inbox, day(5), RUN_TIME, resume=True
    )
    table_rows = snapshot_tables(seeded)
    assert seeded.snapshot().folders(tables.CLEAN) == failure_snapshot.folders(
        tables.CLEAN
    )
    assert to_row_multiset(alerts_df, "is_anomaly") == {(False,): 8}
    assert table_rows["clean"] == to_row_multiset(
        [
            ("A", "ann@example.com", at("2024-01-01 10:00")),
            ("B", None, at("2024-01-02 15:00")),
        ]
    )
    assert table_rows["daily_cumulative"] == to_row_multiset(
        [(day(1), 1, 1), (day(2), 0, 1), (day(3), 1, 2)]
    )
    assert table_rows["monthly_growth"] == to_row_multiset([(day(1), 2, 2, None, None)])
    counts = (4, 2, 1, 0, 0, 1, 1, 2, 2)
    flags = (False, False, True, False)
    assert table_rows["quality"] == to_row_multiset([(day(5), *counts, *flags)])

    daily.run_daily(seeded, inbox, day(5), RUN_TIME)
    assert snapshot_tables(seeded) == table_rows


def test_recent_signups_span_91_dates(spark, warehouse):
    signups_df = make_df(
        spark, tables.DAILY_SIGNUPS, [(day(1), 1), (day(2), 10), (day(999), 100)]
    )
    warehouse.replace(tables.DAILY_SIGNUPS, signups_df)
    record = monitoring.record_quality(warehouse, day(92)).first()
    assert record.mart_daily_signups_sum_90d == 110


def test_records_quality_of_empty_layers_for_current_date(warehouse, monkeypatch):
    monkeypatch.setattr(times, "utc_now", lambda: at("2024-01-04 15:00:00"))
    counts = (0, 0, 0, 0, 0, 0, None, 0, 0)
    flags = (True, True, False, False)
    assert to_row_multiset(monitoring.record_quality(warehouse)) == to_row_multiset(
        [(day(5), *counts, *flags)]
    )


def test_incremental_runs_match_full_rebuild(seeded, inbox):
    daily.run_incremental(seeded, inbox)
    upload(inbox, 2, SECOND_UPLOAD)
    daily.run_incremental(seeded, inbox)
    upload(inbox, 3, SECOND_UPLOAD)
    daily.run_incremental(seeded, inbox)
    mart_rows = snapshot_tables(seeded, tables.MARTS)
    clean_rows = to_row_multiset(seeded.read(tables.CLEAN))
    assert mart_rows["daily_signups"] == to_row_multiset([(day(3), 1), (day(32), 1)])

    daily.run_daily(seeded, inbox, stop_after="marts")
    assert snapshot_tables(seeded, tables.MARTS) == mart_rows
    assert to_row_multiset(seeded.read(tables.CLEAN)) == clean_rows


@pytest.mark.parametrize("last_step", ["load", "clean"])
def test_incremental_run_completes_partial_daily_run(seeded, inbox, last_step):
    daily.run_daily(seeded, inbox, stop_after=last_step)
    daily.run_incremental(seeded, inbox)
    assert to_row_multiset(seeded.read(tables.DAILY_SIGNUPS)) == to_row_multiset(
        [(day(1), 1), (day(3), 1)]
    )
    assert seeded.snapshot().read_new_to(tables.CLEAN, tables.RAW).isEmpty()


def test_clean_table_files_match_full_rebuild_after_each_batch(spark, warehouse):
    all_records = []

    def merge_batch(records):
        previous_folders = set(warehouse.snapshot().folders(tables.CLEAN))
        with warehouse.draft() as draft:
            customers.add_records_and_signups(draft, make_raw_df(spark, records))
        all_records.extend(records)
        folders = warehouse.snapshot().folders(tables.CLEAN)
        assert to_row_multiset(spark.read.parquet(*folders)) == to_row_multiset(
            clean_customers(make_raw_df(spark, all_records))
        )
        return len(set(folders) - previous_folders)

    large_batch = [(f"C{i}", None, "2024-01-02 00:00:00") for i in range(5_000)]
    assert merge_batch(large_batch) == tables.NUM_ID_PARTITIONS
    assert (
        merge_batch(
            [("C1", None, "2024-01-04 00:00:00"), ("C2", None, "2024-01-01 00:00:00")]
        )
        == 1
    )
    assert merge_batch([(None, "b", "2024-01-04 00:00:00")]) == 1
    assert merge_batch([(None, "a", "2024-01-04 00:00:00")]) == 1
    assert merge_batch(all_records[:]) == 0
    assert to_row_multiset(warehouse.read(tables.DAILY_SIGNUPS)) == to_row_multiset(
        [(day(2), 4_999), (day(4), 2)]
    )
    assert (
        merge_batch([(key, None, "2024-01-05 00:00:00") for key, _, _ in large_batch])
        == tables.NUM_ID_PARTITIONS
    )
    assert to_row_multiset(warehouse.read(tables.DAILY_SIGNUPS)) == to_row_multiset(
        [(day(4), 1), (day(5), 5_000)]
    )


def test_catalog_marts_update_only_after_successful_refresh(
    spark, seeded, inbox, monkeypatch
):
    spark.sql(f"CREATE DATABASE dashboards LOCATION '{inbox.parent / 'dashboards'}'")

    def read_monthly_signups():
        return to_row_multiset(
            spark.newSession().sql("SELECT * FROM dashboards.customer_monthly_signups")
        )

    daily.run_daily(seeded, inbox, stop_after="marts", database="dashboards")
    assert read_monthly_signups() == to_row_multiset([(day(1), 2)])
    upload(inbox, 2, SECOND_UPLOAD)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(daily, "derive_marts", None)
        daily.run_incremental(seeded, inbox, database="dashboards")
    assert read_monthly_signups() == to_row_multiset([(day(1), 2)])
    daily.run_incremental(seeded, inbox, database="dashboards")
    assert read_monthly_signups() == to_row_multiset([(day(1), 1), (day(32), 1)])


def test_quarantine_replay_updates_marts_once_and_persists_after_rebuild(
    spark, warehouse
):
    records = [
        ("A", "old", "2024-01-01 00:00:00"),
        ("A", "NEW", " 2024/1/3T09:00:00.999+09:00"),
        ("B", "kept", "2024-01-02 00:00:00"),
        ("B", "older", "2024-01-02T08:00:00+09:00"),
        (None, "x", "2024-01-04T00:00:00Z"),
        ("C", "x", "2024/01-04 00:00:00"),
    ]
    warehouse.replace(tables.RAW, make_raw_df(spark, records))
    customers.rebuild_clean(warehouse)
    ingest.quarantine_defects(warehouse)
    assert to_row_multiset(daily.replay_quarantine(warehouse)) == to_row_multiset(
        [
            ("A", "old", at("2024-01-01"), "new", at("2024-01-03")),
            (None, "x", None, "x", at("2024-01-04")),
        ]
    )
    replay_snapshot = warehouse.snapshot()
    assert to_row_multiset(
        replay_snapshot.read(tables.MONTHLY_SIGNUPS)
    ) == to_row_multiset([(day(1), 3)])
    assert to_row_multiset(
        replay_snapshot.read(tables.RAW), *tables.RECORD_FIELDS
    ) == to_row_multiset(records)
    assert daily.replay_quarantine(warehouse).isEmpty()
    assert warehouse.snapshot().manifest == replay_snapshot.manifest
    assert to_row_multiset(customers.rebuild_clean(warehouse)) == to_row_multiset(
        replay_snapshot.read(tables.CLEAN)
    )


def test_update_settings_upserts_only_specified_fields(seeded):
    before = to_row_multiset(seeded.read(tables.THRESHOLDS))
    changes = {
        "raw_row_count": {"metric_type": "cumulative", "threshold_rate": None},
        "Raw_Row_Count ": {"threshold_abs": 3},
    }
    for _ in range(2):
        monitoring.update_settings(seeded, changes, at("2025-01-01"))
        after = to_row_multiset(seeded.read(tables.THRESHOLDS))
        assert len(after & before) == 7
        assert sorted((after - before).elements()) == [
            ("Raw_Row_Count ", None, 3, None, None, at("2025-01-01")),
            ("raw_row_count", "cumulative", 500, None, True, at("2025-01-01")),
        ]
    with pytest.raises(ValueError, match="has no limit"):
        monitoring.update_settings(seeded, {"raw_row_count": {"limit": 1}})


def test_catch_up_is_idempotent_and_rebuild_recomputes_history(spark, seeded):
    raw_records = [("A", None, None, 1, n, at(f"2024-01-0{n}")) for n in (1, 4)]
    seeded.replace(tables.RAW, make_raw_df(spark, raw_records))
    seeded.replace(
        tables.QUALITY, make_df(spark, tables.QUALITY, [(day(1), 7), (day(4), 7)])
    )
    monitoring_tables = (tables.QUALITY, tables.ALERTS)

    alert_counts = to_row_multiset(
        monitoring.catch_up(seeded, RUN_TIME), "run_date", "was_missed"
    )
    assert alert_counts == {(day(2), True): 8, (day(3), True): 8, (day(4), False): 8}
    table_rows = snapshot_tables(seeded, monitoring_tables)
    assert [record[1] for record in sorted(table_rows["quality"])] == [7, 1, 1, 7]
    assert monitoring.catch_up(seeded).isEmpty()
    assert snapshot_tables(seeded, monitoring_tables) == table_rows

    monitoring.rebuild_monitoring(seeded, RUN_TIME)
    table_rows = snapshot_tables(seeded, monitoring_tables)
    assert [record[1] for record in sorted(table_rows["quality"].elements())] == [
        1,
        1,
        1,
        2,
    ]
    assert table_rows["alerts"].total() == 4 * 8


def test_late_arriving_report_does_not_overwrite_newer_report(spark, warehouse):
    def merge_report(report_id, measured_at, shop_id=1):
        report = {"shop_id": shop_id, "run_date": day(1), "report_id": report_id}
        batch_df = make_df(
            spark, tables.SHOP_QUALITY, [report | {"measured_at": at(measured_at)}]
        )
        with warehouse.draft() as draft:
            shops.merge_reports(draft, batch_df)

    merge_report(1, "2024-01-03")
    merge_report(2, "2024-01-02")
    merge_report(3, "2024-01-04", shop_id=None)
    merge_report(3, "2024-01-04", shop_id=None)
    assert to_row_multiset(
        warehouse.read(tables.SHOP_QUALITY), "report_id"
    ) == to_row_multiset([(1,)])
    assert to_row_multiset(
        warehouse.read(tables.REJECTED_REPORTS), "report_id"
    ) == to_row_multiset([(3,)])


def test_shop_jobs_are_idempotent(spark, awkward_dir):
    extracts = Extracts(spark, awkward_dir)
    warehouse = extracts.warehouse(tables.RAW, tables.SHOP_QUALITY, tables.THRESHOLDS)
    output_tables = (tables.SHOP_QUALITY, tables.SHOP_ALERTS, tables.REJECTED_REPORTS)

    def run_jobs():
        shops.record_shop_quality(warehouse, day(366))
        with warehouse.draft() as draft:
            shops.merge_reports(draft, extracts.read("quality_reports"))
        shops.backfill_shop_alerts(warehouse, RUN_TIME)
        return snapshot_tables(warehouse, output_tables)

    assert run_jobs() == run_jobs()
    for table in output_tables:
        assert set(to_row_multiset(warehouse.read(table), *table.key).values()) == {1}


def test_customer_merge_is_idempotent(spark, awkward_dir):
    extracts = Extracts(spark, awkward_dir)
    warehouse = extracts.warehouse(tables.CLEAN)
    raw_df = extracts.read("raw_customers")
    merged_rows = to_row_multiset(
        customers.merge_records(warehouse, raw_df), *tables.CLEAN.columns
    )
    assert set(
        to_row_multiset(customers.merge_records(warehouse, raw_df), "action")
    ) == {("kept",)}
    assert to_row_multiset(warehouse.read(tables.CLEAN)) == merged_rows
