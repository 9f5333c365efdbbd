"""Forecast daily payment volume per location one week ahead."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, get, lit, posexplode

from tillstream.functions.common import is_non_empty
from tillstream.functions.times import to_utc_date
from tillstream.operators.scoring import filter_with_event_time
from tillstream.sources.scratch import materialize

DAYS_PER_WEEK = 7

# Half-life of the exponential decay used to estimate each location's share of all payments.
_HALF_LIFE_DAYS = 28


def forecast_week(
    payments_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Forecast the week after ``end_date`` for each location with a payment from ``start_date`` to ``end_date``.

    A single location's daily counts are too noisy to estimate weekly seasonality or trend. Both are
    fitted on the total across locations, which is then allocated by each location's recent share.
    ``actual`` and ``last_week`` are included for evaluation only and are not inputs to the forecast.
    """
    num_days = (end_date - start_date).days + 1
    day_index = datediff(to_utc_date("paid_at"), lit(start_date))
    all_counts_df = (
        filter_with_event_time(payments_df.filter(is_non_empty("location")))
        .groupBy("location", day_index.alias("index"))
        .count()
    )
    counts_df = materialize(
        all_counts_df.filter(col("index").between(0, num_days + DAYS_PER_WEEK - 1))
    )
    history_df = counts_df.filter(col("index") < num_days)

    daily_totals = np.zeros(num_days)
    for day, count in history_df.groupBy("index").sum("count").collect():
        daily_totals[day] = count
    weights = 0.5 ** (np.arange(num_days)[::-1] / _HALF_LIFE_DAYS)
    normalized_forecast = _extend(daily_totals) / max(
        float(weights @ daily_totals), 1e-12
    )

    levels_df = history_df.groupBy("location").agg(
        F.sum(col("count") * get(lit(weights.tolist()), "index")).alias("level")
    )
    forecast_df = levels_df.select(
        "*", posexplode(lit(normalized_forecast.tolist())).alias("ahead", "per_unit")
    )
    for name, offset in (("actual", num_days), ("last_week", num_days - DAYS_PER_WEEK)):
        observed_df = counts_df.select(
            "location", (col("index") - offset).alias("ahead"), col("count").alias(name)
        )
        forecast_df = forecast_df.join(
            observed_df, ["location", "ahead"], "left"
        ).fillna(0, [name])
    return forecast_df.select(
        "location",
        date_add(lit(end_date + timedelta(days=1)), "ahead").alias("day"),
        (col("level") * col("per_unit")).alias("forecast"),
        "actual",
        "last_week",
    )


def _extend(daily_totals: np.ndarray) -> np.ndarray:
    """Forecast the next week of a daily series using a linear trend with multiplicative weekday seasonality."""
    past_days = np.arange(len(daily_totals))
    future_days = np.arange(len(daily_totals), len(daily_totals) + DAYS_PER_WEEK)
    overall_mean = daily_totals.mean()
    if len(daily_totals) < 2 * DAYS_PER_WEEK or overall_mean == 0:
        return np.full(DAYS_PER_WEEK, overall_mean)
    seasonal_factors = np.array(
        [
            daily_totals[weekday::DAYS_PER_WEEK].mean() / overall_mean
            for weekday in range(DAYS_PER_WEEK)
        ]
    )
    design_matrix = (
        np.column_stack([past_days, np.ones(len(past_days))])
        * seasonal_factors[past_days % DAYS_PER_WEEK, None]
    )
    slope, intercept = np.linalg.lstsq(design_matrix, daily_totals)[0]
    return (
        np.maximum(intercept + slope * future_days, 0)
        * seasonal_factors[future_days % DAYS_PER_WEEK]
    )
