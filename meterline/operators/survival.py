"""Times until users come back, with those who have not come back yet counted as censored."""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.calendar import seconds_between
from meterline.sources.storage import cut_lineage


def waiting_times(events: DataFrame, user: str = "user_id", ts: str = "ts", kind: str = "event_type") -> DataFrame:
    """(``kind``, hours, returned) for every event: how long its user took to the next later event of any kind.

    Without a later event the user had not returned by the latest time of all
    events, so the true time is longer than ``hours``. Waits of zero are left
    out, and so are events with a NULL. A user's next time is looked up within the day first and
    then among the first times of the days, so a user with very many events is
    spread over as many tasks as there are days.
    """
    rows = events.select(user, ts, kind).dropna()
    end = rows.agg(F.max(ts).alias("end"))  # one row
    counted = rows.groupBy(user, ts, kind).agg(F.count(F.lit(1)).alias("n"))
    moments = cut_lineage(counted.groupBy(user, ts).agg(F.collect_list(F.struct(kind, "n")).alias("kinds"))
                          .withColumn("day", F.to_date(ts)))
    days = moments.groupBy(user, "day").agg(F.min(ts).alias("first"))
    days = days.select(user, "day", F.lead("first").over(Window.partitionBy(user).orderBy("day")).alias("next_day"))
    today = F.lead(ts).over(Window.partitionBy(user, "day").orderBy(ts))
    waits = moments.withColumn("next", today).join(days, [user, "day"]).withColumn("next", F.coalesce("next", "next_day"))
    waits = waits.join(F.broadcast(end)).select(
        F.inline("kinds"), (seconds_between(F.col(ts), F.coalesce("next", "end")) / 3600).alias("hours"),
        F.col("next").isNotNull().alias("returned"))
    return waits.filter("hours > 0").select(kind, "hours", "returned", F.explode(F.expr("sequence(1L, n)"))).drop("col")


def return_quantiles(waits: DataFrame, shares: dict[str, float], kind: str = "event_type") -> DataFrame:
    """(``kind``, n_returned, n_censored, one column for each of ``shares``): hours by which that share has returned.

    A Weibull model is fitted by maximum likelihood: the logarithm of the time
    is a constant per kind plus a common spread times extreme-value noise.
    Kinds that nobody returned from have no finite constant and get NULL.
    """
    spark = waits.sparkSession
    counts = waits.groupBy(kind).agg(F.count_if("returned").alias("n_returned"), F.count_if(~F.col("returned")).alias("n_censored"))
    rows = counts.orderBy(kind).collect()  # one row per kind, as many as the model has constants
    kinds = [r[kind] for r in rows if r["n_returned"]]
    constants, spread = {}, 0.0
    if kinds:
        # The first kind is the intercept; the leading zero keeps the vector from being empty.
        flags = F.array(F.lit(0.0), *[(F.col(kind) == k).cast("double") for k in kinds[1:]])
        data = waits.filter(F.col(kind).isin(kinds)).select(
            array_to_vector(flags).alias("features"), F.col("hours").alias("label"), F.col("returned").cast("double").alias("censor"))
        model = AFTSurvivalRegression(maxIter=500, tol=1e-12).fit(data)
        constants = {k: model.intercept + (model.coefficients[i] if i else 0.0) for i, k in enumerate(kinds)}
        spread = model.scale
    found = [(*r, *[math.exp(constants[r[kind]]) * (-math.log(1 - p)) ** spread if r[kind] in constants else None
                    for p in shares.values()]) for r in rows]
    columns = ", ".join(f"{name} double" for name in shares)
    return spark.createDataFrame(found, f"{kind} string, n_returned long, n_censored long, {columns}")
