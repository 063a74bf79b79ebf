"""Forecasts of daily counts from the same weekdays of the weeks before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.calendar import iso_weekday

WEEKS = 8


def daily_counts(rows: DataFrame, key: str, ts: str) -> DataFrame:
    """(``key``, day, n) for every day with rows; rows without a key or time are left out."""
    return rows.filter(F.col(key).isNotNull() & F.col(ts).isNotNull()).groupBy(key, F.to_date(ts).alias("day")).agg(F.count(F.lit(1)).alias("n"))


def forecast_days(counts: DataFrame, key: str, first: dt.date, last: dt.date, weeks: int = WEEKS) -> DataFrame:
    """(``key``, day, forecast) from ``first`` to ``last`` for every key that was seen before ``first``.

    The forecast is the mean count on the same weekday over the ``weeks`` before
    ``first``, days without rows counting as 0. Later rows are not looked at.
    """
    seen = counts.filter(F.col("day") < F.lit(first))
    recent = F.col("day") >= F.lit(first - dt.timedelta(weeks=weeks))
    by_weekday = [(F.coalesce(F.sum(F.when(recent & (iso_weekday(F.col("day")) == d), F.col("n"))), F.lit(0)) / weeks) for d in range(1, 8)]
    means = seen.groupBy(key).agg(F.array(*by_weekday).alias("means"))
    days = means.select(key, "means", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    return days.select(key, "day", F.get("means", iso_weekday(F.col("day")) - 1).alias("forecast"))
