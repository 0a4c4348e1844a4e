"""Forecast each owner's daily signings using one level per weekday plus a shared linear trend."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    floor,
    get,
    lit,
    pmod,
    sequence,
    transform,
    when,
)

from inkledger.functions.times import timestamp_ntz_literal
from inkledger.functions.values import all_not_null

DAYS_PER_WEEK = 7
MIN_FORECAST = 1e-6


def fit_volume(documents: DataFrame, first_day: date, weeks: int) -> DataFrame:
    """Fit a least-squares model for each owner with signings in the training weeks. Days without signings count as 0.

    The prediction t days after ``first_day`` is ``levels[t mod 7] + trend * t``. Over whole weeks the fit has a closed
    form to which empty days contribute nothing, so it needs one aggregation with eight sums per owner. The trend is
    the regression on the centred week number, and each level is its weekday's mean minus the trend at its mean day.
    """
    if weeks < 2:
        raise ValueError("a trend needs at least two weeks")
    start = datetime.combine(first_day, time())
    end = start + timedelta(weeks=weeks)
    in_training = (col("updated") >= timestamp_ntz_literal(start)) & (
        col("updated") < timestamp_ntz_literal(end)
    )
    day = datediff(col("updated").cast("date"), lit(first_day))
    mean_week = (weeks - 1) / 2
    sum_of_squares = sum((week - mean_week) ** 2 for week in range(weeks))
    trend = col("trend")
    levels = transform(
        "totals",
        lambda total, weekday: total / weeks
        - trend * (weekday + DAYS_PER_WEEK * mean_week),
    )
    return (
        documents.filter(all_not_null("owner_id") & in_training)
        .groupBy("owner_id")
        .agg(
            count("*").alias("training_documents"),
            (
                F.sum(floor(day / DAYS_PER_WEEK) - mean_week)
                / (DAYS_PER_WEEK * DAYS_PER_WEEK * sum_of_squares)
            ).alias("trend"),
            array(
                *(
                    count_if(day % DAYS_PER_WEEK == weekday)
                    for weekday in range(DAYS_PER_WEEK)
                )
            ).alias("totals"),
        )
        .select(
            "owner_id",
            "training_documents",
            lit(first_day).alias("first_day"),
            levels.alias("levels"),
            "trend",
        )
    )


def forecast_volume(
    models: DataFrame, first_day: date, days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Return each model's non-negative ``forecast`` for ``days`` dates starting at ``first_day``."""
    dates = sequence(lit(first_day), lit(first_day + timedelta(days=days - 1)))
    day = datediff("forecast_date", "first_day")
    prediction = get("levels", pmod(day, lit(DAYS_PER_WEEK))) + col("trend") * day
    forecast = (
        when(prediction >= MIN_FORECAST, prediction).otherwise(0.0).alias("forecast")
    )
    models_by_date = models.withColumn("forecast_date", explode(dates))
    return models_by_date.select(
        "owner_id", "forecast_date", "training_documents", forecast
    )
