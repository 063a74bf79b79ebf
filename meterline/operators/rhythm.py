"""Rhythms in hourly counts: how strongly they swing with the day and with the week."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.calendar import iso_weekday

WEEK = 168  # hours
SWINGS = {"daily_swing": 7, "weekly_swing": 1}  # turns a week
NO_SWING = 1e-9


def hours_of_week(first_day: str, last_day: str) -> dict[int, int]:
    """How often each hour of the week, 0 being Monday midnight, occurs from the first to the last day."""
    start, end = dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day)
    weeks, rest = divmod((end - start).days + 1, 7)
    extra = {(start.weekday() + i) % 7 for i in range(rest)}
    return {h: weeks + (h // 24 in extra) for h in range(WEEK)}


def weekly_rhythm(rows: DataFrame, key: str, ts: str, first_day: str, last_day: str) -> DataFrame:
    """(``key``, per_hour, daily_swing, weekly_swing) of the rows' frequency from the first to the last day.

    The mean number of rows in each hour of the week is taken apart into waves;
    a swing is the height of the one wave that turns once a day or once a week,
    in rows per hour. Rows are first counted per key and hour, so only 168
    numbers per key are summed. NULL is a key.
    """
    hour = (iso_weekday(F.col(ts)) - 1) * 24 + F.hour(ts)
    counts = rows.groupBy(key, hour.alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    often = F.element_at(F.array(*[F.lit(float(n)) for n in hours_of_week(first_day, last_day).values()]), F.col("hour") + 1)
    means = counts.select(key, "hour", (F.col("n") / often).alias("x"))

    def swing(turns: int) -> F.Column:
        angle = F.col("hour") * (2 * math.pi * turns / WEEK)
        size = F.sqrt(F.sum(F.col("x") * F.cos(angle)) ** 2 + F.sum(F.col("x") * F.sin(angle)) ** 2) / (WEEK / 2)
        return F.when(size < NO_SWING, 0.0).otherwise(size)

    return means.groupBy(key).agg((F.sum("x") / WEEK).alias("per_hour"), *[swing(n).alias(c) for c, n in SWINGS.items()])
