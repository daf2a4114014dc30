"""Tests for the ML jobs: holdout accuracy, robustness and data leakage."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymart.models import shifts
from tallymart.models.forecast import forecast_signups
from tallymart.models.shifts import detect_level_shifts
from tallymart.models.unusual import compute_anomaly_scores
from tallymart.plans.shops import score_incidents, train_incident_model
from tallymart.queries import learned, marts_sql
from tallymart.sources.extracts import Extracts
from tallymart.tables import MONITORED_METRICS, SHOP_QUALITY
from tests.support import SHOP_HISTORY_SCHEMA, to_row_multiset, day, make_df, run_sql

SHOP_SIGNUPS_SCHEMA = "shop_id bigint, signup_date date, new_customers bigint"


@pytest.fixture
def sample(data_root):
    return str(data_root / "sf0.01")


def compute_roc_auc(scores_pdf, score_col):
    labelled_pdf = scores_pdf.dropna(subset="is_incident")
    is_incident = labelled_pdf.is_incident.astype(bool)
    num_positives = is_incident.sum()
    num_negatives = (~is_incident).sum()
    return (
        labelled_pdf[score_col].rank()[is_incident].mean() - (num_positives + 1) / 2
    ) / num_negatives


def test_forecast_outperforms_recent_mean_baseline(spark, sample):
    forecast_pdf = learned.signup_forecast(spark, sample).toPandas()
    assert set(forecast_pdf.groupby("shop_id").signup_date.nunique()) == {28}

    mart_pdf = run_sql(marts_sql.SHOP_DAILY_CUMULATIVE, sample).to_pandas()
    actual = mart_pdf.groupby("signup_date").new_customers.sum()
    cutoff_date = date(2024, 12, 3)
    recent_mean = actual[cutoff_date - timedelta(days=27) : cutoff_date].mean()
    holdout = actual[cutoff_date + timedelta(days=1) : cutoff_date + timedelta(days=28)]

    totals_pdf = forecast_pdf.groupby("signup_date").sum()
    assert totals_pdf.actual_customers.equals(holdout)
    mae = (totals_pdf.predicted_customers - holdout).abs().mean()
    assert mae <= 0.5 * (holdout - recent_mean).abs().mean()


def test_forecast_captures_per_shop_trend_and_seasonality(spark):
    def simulate_signups(shop_id, day_number):
        if shop_id == 1:
            return (200 + 2 * day_number) * (2 if day_number % 7 == 0 else 1)
        return (3000 - 4 * day_number) * (2 if day_number % 7 == 3 else 1)

    history = [
        (shop, day(n), simulate_signups(shop, n))
        for shop in (1, 2)
        for n in range(1, 351)
    ]
    edge_cases = [(1, day(351), 10**6), (3, date(1970, 1, 1), 1), (4, day(360), 5)]
    forecast = forecast_signups(
        make_df(spark, SHOP_SIGNUPS_SCHEMA, history + edge_cases), day(350)
    ).collect()

    expected = {
        (shop, day(n)): simulate_signups(shop, n)
        for shop in (1, 2)
        for n in range(351, 379)
    }
    expected |= {(3, day(n)): 0 for n in range(351, 379)}
    assert {row[:2]: row[2] for row in forecast} == pytest.approx(expected, rel=0.03)


def test_incident_classifier_meets_holdout_auc_threshold(spark, sample):
    scores_pdf = learned.incident_classifier(spark, sample).toPandas()
    assert scores_pdf.incident_score.between(0, 1).all()
    assert compute_roc_auc(scores_pdf, "incident_score") >= 0.85


def test_incident_scores_have_no_leakage_from_future_labels_or_metrics(spark, sample):
    extracts = Extracts(spark, sample)
    warehouse = extracts.warehouse(SHOP_QUALITY)
    reviews_df = extracts.read("incident_reviews")
    holdout_start = date(2024, 11, 1)
    is_before_cutoff = F.col("run_date") < date(2024, 11, 20)

    model = to_row_multiset(train_incident_model(warehouse, reviews_df, holdout_start))
    scores = to_row_multiset(
        score_incidents(warehouse, holdout_start).where(is_before_cutoff)
    )

    flipped_labels_df = reviews_df.withColumn(
        "is_incident", F.col("is_incident") == (reviews_df.run_date < holdout_start)
    )
    warehouse.replace(
        SHOP_QUALITY,
        warehouse.read(SHOP_QUALITY).where(is_before_cutoff).repartition(3),
    )
    assert (
        to_row_multiset(
            train_incident_model(warehouse, flipped_labels_df, holdout_start)
        )
        == model
    )
    assert to_row_multiset(score_incidents(warehouse, holdout_start)) == scores


def test_anomaly_scores_meet_auc_threshold(spark, sample):
    scores_pdf = learned.unusual_shop_days(spark, sample).toPandas()
    assert compute_roc_auc(scores_pdf, "unusual_score") >= 0.85


def test_correlated_spikes_zeros_after_gaps_and_sustained_zeros_score_highest(spark):
    anomaly_factors = {(1, 40): 100, (2, 49): 0} | {
        (3, day_number): 0 for day_number in range(40, 47)
    }
    rng = random.Random(1)

    def make_record(shop_id, day_number):
        level = anomaly_factors.get((shop_id, day_number), 1) * (5_000 + 5 * day_number)
        counts = {
            name: int(level * rng.uniform(0.99, 1.01)) for name in MONITORED_METRICS
        }
        return {"shop_id": shop_id, "run_date": day(day_number), **counts}

    runs = [
        (s, n)
        for s in (1, 2, 3)
        for n in range(1, 91)
        if not (s == 2 and 41 <= n <= 48)
    ]
    scores_df = compute_anomaly_scores(
        make_df(spark, SHOP_HISTORY_SCHEMA, [make_record(*run) for run in runs])
    )
    top_scores_df = scores_df.orderBy(F.desc("unusual_score")).limit(
        len(anomaly_factors)
    )
    assert to_row_multiset(top_scores_df, "shop_id", "run_date") == to_row_multiset(
        [(shop, day(n)) for shop, n in anomaly_factors]
    )


@pytest.mark.parametrize(
    ("query", "score"),
    [
        (learned.unusual_shop_days, "unusual_score"),
        (learned.incident_classifier, "incident_score"),
    ],
)
def test_scores_every_day_despite_nulls_and_no_training_data(
    spark, awkward_dir, query, score
):
    scores = query(spark, awkward_dir).toPandas()[score]
    assert (
        len(scores) == Extracts(spark, awkward_dir).read("shop_quality_history").count()
    )
    assert (np.isfinite(scores) & (scores >= 0)).all()


def test_detects_shifts_and_drifts_but_ignores_short_outages_and_growth(spark):
    changes = {
        1: ("clean_row_count", lambda day_number: 0.6 if day_number >= 60 else 1),
        2: (
            "customer_id_empty_count",
            lambda day_number: 1.006 ** min(max(day_number - 40, 0), 70),
        ),
        3: ("raw_row_count", lambda day_number: 2 if day_number >= 90 else 1),
        4: ("clean_row_count", lambda day_number: 0 if 50 <= day_number <= 53 else 1),
        5: ("raw_row_count", lambda day_number: 1),
        6: ("clean_row_count", lambda day_number: 0 if day_number > 146 else 1),
        7: (
            "mart_latest_cumulative",
            lambda day_number: min(1, 22_400 / (20_000 + 80 * day_number)),
        ),
    }
    rng = random.Random(5)
    records = []
    for shop_id, (metric, factor_fn) in changes.items():
        for day_number in range(1, 151):
            level = (0 if shop_id == 5 else 20_000) + 80 * day_number
            counts = {
                name: level + rng.randint(0, level // 500) for name in MONITORED_METRICS
            }
            counts[metric] = (
                None
                if day_number % 23 == 0
                else int(counts[metric] * factor_fn(day_number))
            )
            if day_number % 17:
                records.append(
                    {"shop_id": shop_id, "run_date": day(day_number), **counts}
                )

    shifts_df = detect_level_shifts(make_df(spark, SHOP_HISTORY_SCHEMA, records))
    step, drift, doubling, plateau = sorted(shifts_df.collect())
    assert step[:6] == (1, "clean_row_count", "shift", "down", day(60), day(60))
    assert step.unexplained_change == pytest.approx(-0.4, abs=0.05)
    assert drift[:4] == (2, "customer_id_empty_count", "drift", "up")
    assert day(30) <= drift.start_date <= day(50) and day(100) <= drift.end_date <= day(
        120
    )
    assert drift.unexplained_change == pytest.approx(0.52, abs=0.05)
    assert doubling[:5] == (3, "raw_row_count", "shift", "up", day(90))
    assert plateau[:4] == (7, "mart_latest_cumulative", "drift", "down")


def test_attributes_long_running_drift_to_changed_metric(spark):
    def make_record(day_number):
        drifted_count = int(10_000 * (1 + max(day_number - 60, 0) / 120))
        counts = dict.fromkeys(MONITORED_METRICS, 5_000) | {
            "raw_row_count": drifted_count
        }
        return {"shop_id": 1, "run_date": day(day_number), **counts}

    (drift,) = detect_level_shifts(
        make_df(spark, SHOP_HISTORY_SCHEMA, list(map(make_record, range(1, 181))))
    ).collect()
    assert drift[:4] == (1, "raw_row_count", "drift", "up")
    assert day(50) <= drift.start_date <= day(65) and drift.end_date >= day(165)


def test_partition_count_scales_with_shop_count(spark, monkeypatch):
    monkeypatch.setattr(shifts, "_DAYS_PER_TASK", 200, raising=False)
    counts = dict.fromkeys(MONITORED_METRICS, 5_000)
    daily_records = [
        counts
        | {
            "run_date": day(day_number),
            "raw_row_count": 5_000 if day_number < 70 else 9_000,
        }
        for day_number in range(1, 101)
    ]
    num_cores = spark.sparkContext.defaultParallelism
    for num_tasks in (num_cores + 1, 2 * num_cores + 1):
        shop_ids = range(2 * num_tasks)
        history = [
            record | {"shop_id": shop_id}
            for record in daily_records
            for shop_id in shop_ids
        ]
        shifts_df = detect_level_shifts(make_df(spark, SHOP_HISTORY_SCHEMA, history))
        assert shifts_df.rdd.getNumPartitions() == num_tasks
        assert to_row_multiset(shifts_df, "shop_id", "start_date") == to_row_multiset(
            [(shop, day(70)) for shop in shop_ids]
        )


def test_detects_changes_injected_into_sample_history(spark, sample, tmp_path):
    history_df = Extracts(spark, sample).read("shop_quality_history")
    shop_stats_df = history_df.groupBy("shop_id").agg(
        F.count("*").alias("runs"), F.median("raw_row_count")
    )
    largest_shops = (
        shop_stats_df.where("runs > 160")
        .orderBy(shop_stats_df[2].desc())
        .select("shop_id")
        .take(3)
    )
    elapsed_days_sql = "greatest(date_diff(run_date, DATE '2024-09-01'), 0)"
    injected_changes = [
        ("raw_row_count", "drift", "up", f"1 + {elapsed_days_sql} / 120"),
        ("clean_row_count", "shift", "down", f"if({elapsed_days_sql} > 30, 0.5, 1)"),
        (
            "raw_created_at_invalid_count",
            "shift",
            "up",
            f"if({elapsed_days_sql} > 60, 2, 1)",
        ),
    ]
    expected = set()
    for (shop_id,), (metric, kind, direction, factor_sql) in zip(
        largest_shops, injected_changes, strict=True
    ):
        scaled_metric_sql = (
            f"bigint({metric} * if(shop_id = {shop_id}, {factor_sql}, 1))"
        )
        history_df = history_df.withColumn(metric, F.expr(scaled_metric_sql))
        expected.add((shop_id, metric, kind, direction))
    history_df.write.parquet(str(tmp_path / "shop_quality_history.parquet"))

    def collect_shifts(data_dir):
        shifts_df = learned.metric_level_shifts(spark, data_dir)
        return set(
            to_row_multiset(shifts_df, "shop_id", "metric_name", "kind", "direction")
        )

    assert collect_shifts(tmp_path) - collect_shifts(sample) == expected


def test_detects_level_shifts_in_most_migrated_shops(spark, sample):
    shops = to_row_multiset(
        Extracts(spark, sample).read("migrated_quality_history"), "shop_id"
    )
    assert (
        len(to_row_multiset(learned.migrated_level_shifts(spark, sample), "shop_id"))
        > len(shops) / 2
    )
