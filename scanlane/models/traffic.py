"""Forecast hourly intake traffic from its daily and weekly seasonality.

The forecast is the day-of-week mean multiplied by an hour-of-day seasonal factor. With 31
parameters instead of 168, a few weeks of history are enough. Requests are aggregated to hourly counts
first, so all later steps operate on one row per hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, coalesce, col, floor, lit, pmod, try_divide, when

from scanlane.functions.times import (
    DAY_US,
    HOUR_US,
    period_index,
    period_start,
    get_time_range,
)

HOURS_PER_WEEK = 168


def forecast_hours(
    requests: DataFrame, holdout_hours: int = HOURS_PER_WEEK, hours_ahead: int = 0
) -> DataFrame:
    """Forecast the last `holdout_hours` of the data, padded to whole UTC days, plus `hours_ahead` future hours.

    Only hours before the holdout are used for training; if there are none, the result is empty. `actual`
    is null for future hours, and `constant` is a baseline equal to the mean of the training hours.
    """
    first_us, last_us = get_time_range(requests, "received_at") or (0, -1)
    start_hour = first_us // DAY_US * 24
    end_hour = (last_us // DAY_US + 1) * 24
    hour = col("hour")
    hourly_counts = requests.groupBy(
        period_index("received_at", HOUR_US).alias("hour")
    ).count()
    is_forecast_hour = hour >= end_hour - holdout_hours
    series = (
        requests.sparkSession.range(start_hour, end_hour + hours_ahead)
        .toDF("hour")
        .join(hourly_counts, "hour", "left")
        .withColumn("actual", when(hour < end_hour, coalesce("count", lit(0))))
    )
    training_mean = avg(when(~is_forecast_hour, col("actual")))
    with_means = series.withColumns(
        {
            "constant": training_mean.over(Window.partitionBy()),
            "of_hour": training_mean.over(Window.partitionBy(pmod(hour, 24))),
            "of_weekday": training_mean.over(
                Window.partitionBy(floor(pmod(hour, HOURS_PER_WEEK) / 24))
            ),
        }
    )
    hourly_factor = coalesce(try_divide("of_hour", "constant"), lit(1.0))
    return with_means.filter(is_forecast_hour & col("constant").isNotNull()).select(
        period_start(hour, HOUR_US).alias("hour_start"),
        "actual",
        (coalesce("of_weekday", "constant") * hourly_factor).alias("forecast"),
        "constant",
    )


def holdout_error(forecasts: DataFrame) -> DataFrame:
    """Return a single row with the holdout mean squared error of the forecast and the constant baseline."""
    return forecasts.selectExpr(
        "count(actual) as holdout_hours",
        "avg(pow(forecast - actual, 2)) as model_mse",
        "avg(pow(constant - actual, 2)) as constant_mse",
    )
