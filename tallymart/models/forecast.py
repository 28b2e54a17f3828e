"""Seven-day payment volume forecast: overall trend x weekday share x currency share.

Trend and weekly seasonality are estimated across all currencies, since the counts of low-volume
currencies are mostly noise.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    datediff,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    percentile,
    try_divide,
    weekday,
    when,
)

from tallymart.functions.times import Day, as_date, date_literal, explode_date_range
from tallymart.operators.payments import filter_dated_payments
from tallymart.runtime import materialize

# Half-life of the exponential decay used to weight historical weeks.
HALF_LIFE_WEEKS = 4
# The forecast weekly total is clamped to within this factor of the weighted historical mean.
MAX_TREND_FACTOR = 1.5


def forecast_week(transactions: DataFrame, first_day: Day) -> DataFrame:
    """Return ``forecast`` and ``actual`` payment counts per known currency for the seven days from ``first_day``.

    The forecast uses all history strictly before ``first_day``, with exponentially decaying weights.
    """
    start = date_literal(first_day)
    last_day = as_date(first_day) + timedelta(days=6)
    daily_volumes = materialize(
        filter_dated_payments(transactions)
        .filter(
            isnotnull("currency_code") & (col("date_update") <= date_literal(last_day))
        )
        .groupBy(
            col("currency_code").alias("currency_from"), col("date_update").alias("day")
        )
        .agg(count("*").alias("volume"))
    )
    history = daily_volumes.filter(col("day") < start).withColumn(
        "week", floor(datediff("day", start) / 7)
    )
    age_weeks = history.agg(F.max("week")).scalar() - col("week")
    history = materialize(
        history.withColumn("weight", F.pow(lit(0.5), age_weeks / HALF_LIFE_WEEKS))
    )
    forecast = (
        col("weighted_volume") * _compute_trend_ratio(history) * col("weekday_share")
    )
    return (
        history.groupBy("currency_from")
        .agg(F.sum(col("weight") * col("volume")).alias("weighted_volume"))
        .withColumn("day", explode_date_range(first_day, last_day))
        .withColumn("weekday", weekday("day"))
        .join(_weekday_shares(history), "weekday", "left")
        .join(daily_volumes, ["currency_from", "day"], "left")
        .select(
            "currency_from",
            col("day").alias("forecast_date"),
            coalesce("volume", lit(0)).alias("actual"),
            F.round(coalesce(forecast, lit(0.0)), 3).alias("forecast"),
        )
    )


def _compute_trend_ratio(history: DataFrame) -> Column:
    """Return the predicted week 0 total divided by the weighted sum of weekly totals, as a scalar subquery.

    The prediction comes from a weighted linear regression on the weekly totals.
    """
    week = col("week")
    total = col("total")
    weight = col("weight")

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    week_variance = weighted_mean(week * week) - weighted_mean(week) ** 2
    slope = when(
        week_variance > 1e-6,
        try_divide(
            weighted_mean(week * total) - weighted_mean(week) * weighted_mean(total),
            week_variance,
        ),
    ).otherwise(0)
    predicted_total = weighted_mean(total) - slope * weighted_mean(week)
    clamped_total = least(
        greatest(predicted_total, weighted_mean(total) / MAX_TREND_FACTOR),
        weighted_mean(total) * MAX_TREND_FACTOR,
    )
    weekly_totals = history.groupBy("week", "weight").agg(
        F.sum("volume").alias("total")
    )
    return weekly_totals.agg(clamped_total / F.sum(weight * total)).scalar()


def _weekday_shares(history: DataFrame) -> DataFrame:
    """Estimate each weekday's share of weekly volume, using a weighted median for robustness to spikes such as paydays."""
    share = col("total") / F.sum("total").over(Window.partitionBy("week"))
    median_shares = (
        history.groupBy("week", "weight", weekday("day").alias("weekday"))
        .agg(F.sum("volume").alias("total"))
        .withColumn("share", share)
        .groupBy("weekday")
        .agg(percentile("share", 0.5, ceil(col("weight") * 1e9)).alias("share"))
    )
    return median_shares.select(
        "weekday",
        (col("share") / median_shares.agg(F.sum("share")).scalar()).alias(
            "weekday_share"
        ),
    )
