"""Test alert rules against five days of metrics with hand-computed anomaly flags."""

import itertools

import pytest

from tallymart.operators.alerts import (
    LegacyThresholds,
    PreviousDayRule,
    ThreeDayMeanRule,
    ThresholdRule,
    evaluate_date,
)
from tallymart.operators.groups import union_by_name
from tallymart.operators.recovery import evaluate_with_anomaly_free_baseline
from tallymart.operators.settings import default_settings
from tallymart.tables import QUALITY, THRESHOLDS
from tests.support import SHOP_HISTORY_SCHEMA, at, to_row_multiset, day, make_df

METRIC_SERIES = {
    "raw_row_count": [700, 1000, 1000, 1000, 1500],
    "clean_row_count": [700, 1000, 1000, 1000, 790],
    "customer_id_empty_count": [9, 0, 0, 0, 3],
    "raw_duplicate_customer_id_rows": [9, 2, None, None, 20],
    "raw_created_at_invalid_count": [1, 10, 10, 10, 14],
    "clean_created_at_null_count": [1, 4, 4, 4, 2],
    "mart_daily_signups_sum_90d": [1, 300, 300, 300, 300],
    "mart_latest_cumulative": [40, 50, 60, 70, 65],
}
SPIKE = (True, False, True)
DROP = (False, True, True)
CALM = (False, False, False)
OPEN = (None, None, None)


@pytest.fixture
def rules(spark):
    threshold_rule = ThresholdRule(default_settings(spark, at("2024-01-01")))
    return {
        "previous day": PreviousDayRule(),
        "mean": ThreeDayMeanRule(),
        "live": threshold_rule,
    }


def make_history_df(spark, days=(1, 2, 3, 4, 5)):
    records = [
        {"run_date": day(day_number)}
        | {name: values[day_number - 1] for name, values in METRIC_SERIES.items()}
        for day_number in days
    ]
    return make_df(spark, QUALITY, records)


def get_anomaly_flags(rule, history_df):
    alerts = {
        row.metric_name: row
        for row in evaluate_date(rule, history_df, day(5)).collect()
    }
    return [
        (row.is_spike, row.is_drop, row.is_anomaly)
        for row in map(alerts.get, METRIC_SERIES)
    ]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("previous day", [SPIKE, DROP, OPEN, CALM, CALM, CALM, CALM, DROP]),
        ("mean", [SPIKE, DROP, OPEN, SPIKE, CALM, CALM, CALM, DROP]),
        ("live", [SPIKE, DROP, CALM, SPIKE, CALM, DROP, CALM, DROP]),
    ],
)
def test_anomaly_flags_with_full_history(spark, rules, name, expected):
    assert get_anomaly_flags(rules[name], make_history_df(spark)) == expected


def test_missing_previous_day_suppresses_only_previous_day_rule(spark, rules):
    history_df = make_history_df(spark, days=(1, 2, 3, 5))
    assert get_anomaly_flags(rules["previous day"], history_df) == [CALM] * 8
    assert get_anomaly_flags(rules["live"], history_df) == [
        SPIKE,
        DROP,
        CALM,
        SPIKE,
        CALM,
        DROP,
        CALM,
        CALM,
    ]


def test_baseline_excludes_records_older_than_three_days(spark, rules):
    for rule in rules.values():
        assert (
            get_anomaly_flags(rule, make_history_df(spark, days=(1, 5))) == [CALM] * 8
        )


def test_thresholds_are_inclusive_and_row_thresholds_are_recorded(spark):
    rule = PreviousDayRule(
        LegacyThresholds(row_abs=500, row_rate=9, error_abs=4, error_rate=9)
    )
    assert get_anomaly_flags(rule, make_history_df(spark)) == [
        SPIKE,
        CALM,
        OPEN,
        CALM,
        SPIKE,
        CALM,
        CALM,
        DROP,
    ]
    assert set(
        to_row_multiset(
            rule.judge(make_history_df(spark)), "threshold_abs", "threshold_rate"
        )
    ) == {(500, 9.0)}


def test_single_pass_matches_per_date_evaluation(spark, rules):
    history_df = make_history_df(spark, days=(1, 2, 4, 5))
    per_date_df = union_by_name(
        *(
            evaluate_date(rules["live"], history_df, day(day_number))
            for day_number in range(1, 6)
        )
    )
    assert to_row_multiset(rules["live"].judge(history_df)) == to_row_multiset(
        per_date_df
    )


def test_recovery_is_not_flagged_and_level_shift_alerts_three_times(spark, rules):
    """The series is long enough for the scan's state to span several Arrow batches."""
    values = [1000] * 4 + [9000] + [1000] * 4 + [5000] * 4
    expected_flags = [True] * 3 + [False] + [True] + [False] * 4 + [True] * 3 + [False]
    repeats = 2_000
    history_df = make_df(
        spark,
        SHOP_HISTORY_SCHEMA,
        [(1, day(n), v) for n, v in enumerate(values * repeats)],
    )

    alerts_df = evaluate_with_anomaly_free_baseline(history_df, rules["live"].settings)
    rows = to_row_multiset(
        alerts_df.filter("metric_name = 'raw_row_count'"), "run_date", "is_anomaly"
    )
    assert [flag for _, flag in sorted(rows)] == [False] * 3 + (
        expected_flags * repeats
    )[3:]


def test_baseline_excludes_exactly_the_anomalous_days(spark):
    """The NumPy scan and the SQL flags implement the same logic, so compare them on edge cases."""
    thresholds = [
        (5, 0.5),
        (5, None),
        (None, 0.5),
        (None, None),
        (0, 9.0),
        (99, 0.0),
        (99, -1.0),
    ]
    settings = [(None, *pair) for pair in thresholds] + [("cumulative", 0, 0.0)]
    threshold_rows = [
        (name, *setting, True)
        for name, setting in zip(METRIC_SERIES, settings, strict=True)
    ]
    value_pairs = list(itertools.product([None, -10, 0, 4, 5, 10, 15], repeat=2))
    records = [
        {"shop_id": shop_id, "run_date": day(day_number)}
        | dict.fromkeys(METRIC_SERIES, value)
        for shop_id, pair in enumerate(value_pairs)
        for day_number, value in enumerate([*pair, 1], start=1)
    ]
    alerts_df = evaluate_with_anomaly_free_baseline(
        make_df(spark, SHOP_HISTORY_SCHEMA, records),
        make_df(spark, THRESHOLDS, threshold_rows),
    )

    rows_by_key = {
        (row.shop_id, row.metric_name, row.run_date): row for row in alerts_df.collect()
    }
    for (shop_id, pair), name in itertools.product(
        enumerate(value_pairs), METRIC_SERIES
    ):
        baseline_values = (
            pair[:1] if rows_by_key[shop_id, name, day(2)].is_anomaly else pair
        )
        last_row = rows_by_key[shop_id, name, day(3)]
        assert last_row.prev_value == baseline_values[-1]
        assert last_row.baseline_days == len(baseline_values) - baseline_values.count(
            None
        )
