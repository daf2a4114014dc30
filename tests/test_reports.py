"""Test reports against hand-computed expected rows. All shop and customer data is synthetic."""

import pyarrow.parquet as pq
import pytest

from tallymart.queries import alerts, marts, quality, raw, settings
from tallymart.sources.extracts import SCHEMAS
from tests.support import make_arrow_table, at, to_row_multiset, day

ROWS, CLEAN = "raw_row_count", "clean_row_count"
THRESHOLDS = [(ROWS, "row", 50, 9.0, True), (CLEAN, "row", 50, 9.0, True)]


@pytest.fixture
def folder(tmp_path):
    def write_extracts(**extracts):
        for name, rows in extracts.items():
            pq.write_table(
                make_arrow_table(SCHEMAS[name], rows), tmp_path / f"{name}.parquet"
            )
        return str(tmp_path)

    return write_extracts


def make_history_records(shop_id, counts_by_day):
    """Build history records from a mapping of day number to raw count or (raw, clean) counts."""
    return [
        (shop_id, day(n), *(c if isinstance(c, tuple) else (c,)))
        for n, c in counts_by_day.items()
    ]


def test_alert_episodes_end_at_non_anomalous_day_or_date_gap(spark, folder):
    # From day 2 onward, the baseline means are 100, 130, 110, 120 and 165.
    counts = {1: 100, 2: 160, 3: 70, 4: 130, 5: 200, 7: 15}
    data_dir = folder(
        shop_quality_history=make_history_records(1, counts),
        alert_thresholds=THRESHOLDS,
    )
    assert sorted(
        to_row_multiset(alerts.alert_episodes(spark, data_dir)).elements()
    ) == [
        (1, ROWS, day(2), day(3), 2, 1, 1, 60.0, False),
        (1, ROWS, day(5), day(5), 1, 1, 0, 80.0, False),
        (1, ROWS, day(7), day(7), 1, 0, 1, 150.0, True),
    ]


def test_daily_digest_distinguishes_new_and_ongoing_alerts(spark, folder):
    records = make_history_records(
        1, {1: (100, 100), 2: (200, 100), 3: (300, 200), 4: (200, 10)}
    )
    clean_zero_record = {"shop_id": 2, "run_date": day(1), "alert_clean_zero": True}
    data_dir = folder(
        shop_quality_history=[*records, clean_zero_record], alert_thresholds=THRESHOLDS
    )
    assert sorted(
        to_row_multiset(alerts.alert_daily_digest(spark, data_dir)).elements()
    ) == [
        (1, day(2), False, 1, 1, ROWS, ""),
        (1, day(3), False, 2, 1, f"{CLEAN},{ROWS}", ""),
        (1, day(4), False, 1, 0, "", CLEAN),
        (2, day(1), True, 0, 0, "", ""),
    ]


def test_threshold_edit_takes_effect_on_its_tokyo_date(spark, folder):
    edits = [
        (5, 1, ROWS, "row", 1, 9.0, True, at("2024-01-02 15:00:00")),
        (6, 1, ROWS, "row", 10, None, True, at("2024-01-02 15:00:00")),
        (2, 1, ROWS, "row", 10, 9.0, False, at("2024-01-04 14:59:59")),
        (1, 1, ROWS, "row", 99, None, True, at("2024-01-05 00:00:00")),
        (9, 2, ROWS, "row", 1, 0.0, True, at("2023-01-01 00:00:00")),
    ]
    data_dir = folder(
        shop_quality_history=make_history_records(
            1, {1: 100, 2: 120, 3: 120, 4: 60, 5: 100}
        ),
        alert_thresholds=THRESHOLDS[:1],
        threshold_edits=[(*edit, edit_id) for edit_id, *edit in edits],
    )
    assert sorted(
        to_row_multiset(alerts.alerts_thresholds_as_of(spark, data_dir)).elements()
    ) == [
        (1, day(1), ROWS, 100, None, False, False, False, 50, 9.0, None),
        (1, day(2), ROWS, 120, 100.0, False, False, False, 50, 9.0, None),
        (1, day(3), ROWS, 120, 110.0, True, None, True, 10, None, 6),
        (1, day(5), ROWS, 100, 100.0, None, None, None, 99, None, 1),
    ]


def test_calibration_sets_thresholds_just_above_an_observed_change(spark, folder):
    # Twenty isolated pairs of consecutive days, with day-over-day changes of 1 to 20.
    paired_counts = {
        10 * k + offset: 100 - k * offset for k in range(1, 21) for offset in (0, 1)
    }
    records = (
        make_history_records(1, paired_counts)
        + make_history_records(2, {1: 0, 2: 0})
        + make_history_records(3, {1: 2, 2: 3, 3: 5})
    )
    result_df = settings.threshold_calibration(
        spark, folder(shop_quality_history=records)
    )
    assert to_row_multiset(result_df) == to_row_multiset(
        [(1, ROWS, 20, 20, 0.19), (2, ROWS, 1, 1, None), (3, ROWS, 2, 3, 1.0)]
    )


def test_restatements_exclude_net_zero_changes(spark, folder):
    def make_record(customer_id, signup_day, loaded_at):
        return customer_id, None, f"2024-01-0{signup_day} 00:00:00", 1, 1, at(loaded_at)

    records = [
        make_record("A", 1, "2024-01-05 14:59:59"),
        make_record("B", 2, "2024-01-05 01:00:00"),
        make_record("A", 2, "2024-01-05 15:00:00"),
        make_record("B", 3, "2024-01-06 01:00:00"),
        make_record("B", 1, "2024-01-07 01:00:00"),
    ]
    result_df = marts.signups_restatement(spark, folder(raw_customers=records))
    assert sorted(to_row_multiset(result_df).elements()) == [
        (day(5), day(1), 0, 1, 1),
        (day(5), day(2), 0, 1, 1),
        (day(6), day(1), 1, 0, -1),
        (day(6), day(3), 0, 1, 1),
    ]


def test_duplicate_files_have_identical_record_multisets(spark, folder):
    a = ("A", None, None)
    b = ("B", "b", "x")
    header = ("customer_id", "email", "created_at")
    files = {
        1: [a, b, b],
        2: [b, header, a, b],
        3: [a, a, b],
        4: [("A", "", None), b, b],
    }
    files |= {5: [b, b, a], 6: [header], 7: [header], 8: [(None, "A", None), b, b]}
    records = [
        (*record, file_id, file_id, at("2024-01-02" if file_id == 1 else "2024-01-01"))
        for file_id, file_records in files.items()
        for record in file_records
    ]
    result_df = raw.resent_files(spark, folder(raw_customers=records))
    assert to_row_multiset(result_df) == to_row_multiset([(1, 2, 3), (5, 2, 3)])


def test_consistency_checks_report_each_violation_and_ignore_nulls(spark, folder):
    counts = {
        1: (10, 7, 2, 1, 0, 2, 3, 6, 6),
        2: (10, 8, 2, 2, 0, 2, 3, 6, 6),
        3: (10, 7, 0, 1, 0, 4, 3, 6, 6),
        4: (10, 7, 2, 1, 0, 2, 3, 6, 5),
        5: (None, 99, None, 1, 0, 9, None, 6, None),
    }
    result_df = quality.quality_contradictions(
        spark, folder(shop_quality_history=make_history_records(1, counts))
    )
    assert sorted(to_row_multiset(result_df).elements()) == [
        (1, day(2), "clean_exceeds_raw"),
        (1, day(3), "keys_exceed_rows"),
        (1, day(3), "undated_exceed_invalid"),
        (1, day(4), "marts_out_of_step"),
        (1, day(4), "recent_exceed_total"),
    ]


def test_alert_accuracy_uses_latest_non_null_verdict_per_day(spark, folder):
    day_two_counts = {1: 200, 2: 200, 3: 200, 4: 100, 5: 100, 6: 200, 7: 200}
    verdicts = [
        (1, False),
        (1, True),
        (1, None),
        (2, False),
        (3, False),
        (4, True),
        (5, False),
    ]
    data_dir = folder(
        shop_quality_history=[
            record
            for shop_id, n in day_two_counts.items()
            for record in make_history_records(shop_id, {1: 100, 2: n})
        ],
        alert_thresholds=THRESHOLDS[:1],
        incident_reviews=[
            (k, shop_id, day(2), verdict, at(f"2024-02-0{k + 1}"))
            for k, (shop_id, verdict) in enumerate([*verdicts, (6, False)])
        ],
    )
    assert to_row_multiset(settings.alert_accuracy(spark, data_dir)) == to_row_multiset(
        [(ROWS, 6, 1, 3, 1, 0.25, 0.5)]
    )
