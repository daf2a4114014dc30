"""Model forecasts and scores, joined with actuals and labels for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallymart.models import forecast, incidents, shifts, unusual
from tallymart.operators import marts
from tallymart.operators.clean import get_customer_timestamps
from tallymart.plans import shops
from tallymart.scratch import materialize
from tallymart.sources.extracts import Extracts
from tallymart.tables import SHOP_KEY, SHOP_DAY_KEY, SHOP_QUALITY


def signup_forecast(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2024, 12, 3)
) -> DataFrame:
    """Forecast each shop's signups for the four weeks after ``cutoff_date``."""
    customers_df = get_customer_timestamps(
        Extracts(spark, data_dir).read("raw_customers"), SHOP_KEY
    )
    daily_df = materialize(marts.daily_signups(customers_df, SHOP_KEY), "signups")
    return (
        forecast.forecast_signups(daily_df, cutoff_date)
        .join(daily_df, ["shop_id", "signup_date"], "left")
        .selectExpr(
            "shop_id",
            "signup_date",
            "coalesce(new_customers, 0) AS actual_customers",
            "predicted_customers",
        )
    )


def incident_classifier(
    spark: SparkSession, data_dir: str, first_scored_day: date = date(2024, 11, 1)
) -> DataFrame:
    """Train on labels before ``first_scored_day``, save the model and score shop days from then."""
    extracts = Extracts(spark, data_dir)
    warehouse = extracts.warehouse(SHOP_QUALITY)
    reviews_df = extracts.read("incident_reviews")
    shops.train_incident_model(warehouse, reviews_df, before=first_scored_day)
    return (
        shops.score_incidents(warehouse, since=first_scored_day)
        .join(incidents.get_incident_labels(reviews_df), SHOP_DAY_KEY, "left")
        .select(*SHOP_DAY_KEY, "is_incident", "incident_score")
    )


def unusual_shop_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each shop day against the shop's baseline."""
    extracts = Extracts(spark, data_dir)
    labels_df = incidents.get_incident_labels(extracts.read("incident_reviews"))
    return unusual.compute_anomaly_scores(extracts.read("shop_quality_history")).join(
        labels_df, SHOP_DAY_KEY, "left"
    )


def metric_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect level shifts and gradual drift in each shop's metrics."""
    return shifts.detect_level_shifts(
        Extracts(spark, data_dir).read("shop_quality_history")
    )


def migrated_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect level shifts and gradual drift for shops migrated from another platform."""
    return shifts.detect_level_shifts(
        Extracts(spark, data_dir).read("migrated_quality_history")
    )
