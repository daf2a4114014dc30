"""Per-shop signup forecasts using a linear weekly trend and day-of-week seasonality.

The trend is fitted by exponentially weighted least squares, which needs only two sums per shop and
weekday. Days without signups contribute nothing to those sums, so the sparse daily mart is enough.
Seasonality and growth estimates for small shops are shrunk towards the marketplace-wide values.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.operators.groups import sum_columns

# Weight of each week relative to the following week. The weights form a geometric distribution.
_DECAY = 0.8
_MEAN_AGE = _DECAY / (1 - _DECAY)
_AGE_VARIANCE = _DECAY / (1 - _DECAY) ** 2

# Strength of the marketplace prior on seasonality and growth, in equivalent weekly shop signups.
_PRIOR_SIGNUPS = 10


def forecast_signups(
    daily: DataFrame, cutoff_date: date, horizon_weeks: int = 4
) -> DataFrame:
    """Forecast ``predicted_customers`` per shop and day for the weeks after ``cutoff_date``.

    Only data up to and including ``cutoff_date`` is used.
    """
    weekday_trends = _fit_weekday_trends(
        daily.filter(F.col("signup_date") <= cutoff_date), cutoff_date
    )

    # There are at most seven rows, so the unpartitioned window and the broadcast are safe.
    global_window = Window.partitionBy()
    market_prior = F.broadcast(
        weekday_trends.groupBy("weekday")
        .agg(*sum_columns("level", "slope"))
        .select(
            "weekday",
            F.try_divide("level", F.sum("level").over(global_window)).alias(
                "market_share"
            ),
            F.try_divide(
                F.sum("slope").over(global_window), F.sum("level").over(global_window)
            ).alias("growth"),
        )
    )

    shop_window = Window.partitionBy("shop_id")
    level, slope = (
        F.sum(name).over(shop_window).cast("double") for name in ("level", "slope")
    )
    total_weight = f"(weekly_level + {_PRIOR_SIGNUPS})"
    fitted = (
        weekday_trends.withColumns({"weekly_level": level, "weekly_slope": slope})
        .join(market_prior, "weekday")
        .selectExpr(
            "shop_id",
            "weekday",
            "weekly_level",
            f"(level + {_PRIOR_SIGNUPS} * coalesce(market_share, 0)) / {total_weight} AS share",
            f"(weekly_slope + {_PRIOR_SIGNUPS} * coalesce(growth, 0)) / {total_weight} AS growth",
            f"explode(sequence(1, {horizon_weeks})) AS week",
        )
    )
    trend = f"greatest(1 + growth * (week + {_MEAN_AGE}), 0)"
    return fitted.select(
        "shop_id",
        F.date_add(F.lit(cutoff_date), F.expr("7 * week - weekday")).alias(
            "signup_date"
        ),
        F.expr(f"weekly_level * share * {trend} AS predicted_customers"),
    )


def _fit_weekday_trends(history: DataFrame, cutoff_date: date) -> DataFrame:
    """Return seven rows per shop with each weekday's weighted mean and weekly slope.

    Weekdays are numbered backwards from ``cutoff_date``. Sums use decimals so that the result does
    not depend on aggregation order.
    """
    daily = (
        history.repartition("shop_id")
        .withColumn("days_back", F.date_diff(F.lit(cutoff_date), "signup_date"))
        .selectExpr(
            "shop_id",
            "new_customers",
            "days_back % 7 AS weekday",
            "days_back DIV 7 age",
        )
    )
    # Campaign spikes don't recur, so cap each day relative to adjacent values for the same weekday.
    window = Window.partitionBy("shop_id", "weekday").orderBy("age")
    adjacent_max = F.greatest(
        F.lag("new_customers").over(window), F.lead("new_customers").over(window)
    )
    capped_signups = "least(new_customers, 1.25 * nearby + 3 * sqrt(nearby))"
    weighted = f"{capped_signups} * {1 - _DECAY} * pow({_DECAY}, age)"
    terms = daily.withColumn("nearby", adjacent_max).selectExpr(
        "shop_id",
        "weekday",
        f"CAST({weighted} AS decimal(22, 9)) AS level",
        f"CAST({weighted} * ({_MEAN_AGE} - age) / {_AGE_VARIANCE} AS decimal(22, 9)) AS slope",
    )
    dense_trends = (
        terms.groupBy("shop_id", "weekday")
        .agg(*sum_columns("level", "slope"))
        .selectExpr("*", "explode(sequence(0, 6)) AS slot")
        .groupBy("shop_id", "slot")
        .agg(
            *(
                F.expr(f"sum(if(weekday = slot, {n}, 0)) AS {n}")
                for n in ("level", "slope")
            )
        )
    )
    return dense_trends.withColumnRenamed("slot", "weekday")
