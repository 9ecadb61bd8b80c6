"""Daily demand forecasting per category.

A single category's series is too noisy to estimate trend or weekly seasonality, so both are fitted on total demand
and allocated top-down: forecast = overall linear trend * weekday factor * category share. The share is the category's
median daily share, so that rare bulk orders don't inflate every day's forecast. The full history is used, with recent
days weighted more heavily.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    lit,
    percentile,
    pmod,
    sequence,
    try_divide,
    when,
)

from tillflow.functions.amounts import zero_if_null, sum_or_zero
from tillflow.operators.stock import get_demand_lines

# Half-life of the exponentially decaying sample weights used in the fit.
HALF_LIFE_DAYS = 182

# The baseline forecast is the mean over this many days before the first forecast day.
BASELINE_DAYS = 28


def aggregate_daily_demand(
    lines: DataFrame, products: DataFrame, forecast_start: date
) -> DataFrame:
    """Sum units per category and `day`, the offset from `forecast_start` (negative for historical days)."""
    day = datediff(col("order_date").cast("date"), lit(forecast_start))
    return (
        get_demand_lines(lines)
        .join(products, "product_id")
        .groupBy("category_id", day.alias("day"))
        .agg(F.sum("quantity").alias("units"))
    )


def _forecast_total_demand(history: DataFrame, n_days: int) -> Column:
    """Return expected total demand on `day`, fitted on the driver from the daily totals of the last `n_days`."""
    totals = dict(history.groupBy("day").sum("units").collect())
    days = np.arange(-n_days, 0)
    units = np.array([totals.get(day, 0) for day in days], float)
    weights = np.exp2(days / HALF_LIFE_DAYS)

    def average_by_weekday(values: np.ndarray) -> np.ndarray:
        return np.bincount(days % 7, weights * values) / np.bincount(days % 7, weights)

    # Centre each day on its weekday's mean so that weekly seasonality does not bias the slope.
    offsets = days - average_by_weekday(days)[days % 7]
    slope = (
        np.sum(weights * offsets * units) / np.sum(weights * offsets**2)
        if n_days >= 14
        else 0.0
    )
    intercept = np.average(units - slope * days, weights=weights)
    trend_means = average_by_weekday(np.maximum(intercept + slope * days, 0))
    weekday_factors = np.divide(
        average_by_weekday(units), trend_means, out=np.zeros(7), where=trend_means > 0
    )
    trend = greatest(float(intercept) + float(slope) * col("day"), lit(0.0))
    return trend * get(lit(weekday_factors.tolist()), pmod("day", lit(7)))


def forecast(
    daily_demand: DataFrame, forecast_start: date, horizon_days: int
) -> DataFrame:
    """Return forecast, baseline and actual units per forecast day for each category with historical demand."""
    day, units = col("day"), col("units")
    history = daily_demand.where(day < 0)
    [min_day] = history.agg(zero_if_null(F.min(day))).first()
    training_days = max(-min_day, 7)
    expected_total = _forecast_total_demand(history, training_days)

    # Each category has one row per day here, so window partitions stay small regardless of order volume.
    calendar = explode(
        sequence(lit(-max(training_days, BASELINE_DAYS)), lit(horizon_days - 1))
    )
    category_days = history.select("category_id").distinct().withColumn("day", calendar)
    by_category = Window.partitionBy("category_id")
    daily_share = when(
        day.between(-training_days, -1), try_divide(units, expected_total)
    )
    share = percentile(
        daily_share, 0.5, ceil(1000 * F.pow(2, day / HALF_LIFE_DAYS))
    ).over(by_category)
    baseline = avg(when(day.between(-BASELINE_DAYS, -1), units)).over(by_category)
    return (
        category_days.join(daily_demand, ["category_id", "day"], "left")
        .fillna(0, ["units"])
        .withColumns(
            {
                "forecast_units": zero_if_null(share) * expected_total,
                "baseline_units": baseline,
            }
        )
        .where(day >= 0)
        .withColumns(
            {"forecast_day": date_add(lit(forecast_start), day), "actual_units": units}
        )
        .select(
            "category_id",
            "forecast_day",
            "actual_units",
            "forecast_units",
            "baseline_units",
        )
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the total absolute error of the forecast and of the baseline."""
    actual = col("actual_units")
    return forecasts.agg(
        sum_or_zero(actual).alias("actual_units"),
        sum_or_zero(F.abs(col("forecast_units") - actual)).alias("forecast_error"),
        sum_or_zero(F.abs(col("baseline_units") - actual)).alias("baseline_error"),
    )
