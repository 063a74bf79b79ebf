"""Analytical views of bronze: calendars, rankings, shares, rollups, quantiles.

Wherever a per-trip result needs a per-group value (a mean, a month total),
the group values are aggregated first and joined back, instead of a window
over all trips: a window partitioned by zone would put a hot zone's every
trip into one task, while the aggregate is partial-combined and small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.calendar import iso_weekday, seconds_between
from meterline.functions.money import cents_to_amount, exact_mean, sum_cents
from meterline.operators.joins import bounded_broadcast
from meterline.sources.storage import cut_lineage


def _count() -> "F.Column":
    return F.count(F.lit(1)).alias("trips_count")


def trips_per_borough_month(bronze: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per (pickup_year, pickup_month, taxi_type, pickup borough); unknown ids give NULL."""
    per_zone = bronze.groupBy("pickup_year", "pickup_month", "taxi_type", "pickup_location_id").agg(_count())
    lookup = bounded_broadcast(zones.select(F.col("LocationID").cast("int").alias("pickup_location_id"),
                                            F.col("Borough").alias("borough")))
    return (per_zone.join(lookup, "pickup_location_id", "left")
            .groupBy("pickup_year", "pickup_month", "taxi_type", "borough")
            .agg(F.sum("trips_count").alias("trips_count")))


def daily_trip_summary(bronze: DataFrame) -> DataFrame:
    """Per pickup date and fleet: trips, mean distance and mean total amount."""
    return bronze.groupBy(F.to_date("pickup_ts").alias("pickup_date"), "taxi_type").agg(
        _count(), F.avg("trip_distance").alias("avg_distance"),
        exact_mean(F.col("total_amount")).alias("avg_total"))


def hourly_pickup_profile(bronze: DataFrame) -> DataFrame:
    """Trips per fleet, ISO weekday (1 = Monday) and wall-clock hour of pickup."""
    return bronze.groupBy("taxi_type", iso_weekday(F.col("pickup_ts")).alias("weekday"),
                          F.hour("pickup_ts").cast("int").alias("hour")).agg(_count())


def top_pickup_zones(bronze: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest non-NULL pickup zones per month, fleets pooled; ties by zone id.

    The ranking window runs over (month, zone) counts, at most one row per
    zone and month, never over trips.
    """
    counts = (bronze.filter(F.col("pickup_location_id").isNotNull())
              .groupBy("pickup_year", "pickup_month", "pickup_location_id").agg(_count()))
    w = Window.partitionBy("pickup_year", "pickup_month").orderBy(F.desc("trips_count"), F.asc("pickup_location_id"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
            .select("pickup_year", "pickup_month", "rank", "pickup_location_id", "trips_count"))


def monthly_revenue_rollup(bronze: DataFrame) -> DataFrame:
    """Trips and revenue by (year, month, fleet) with subtotals per month, per year and in total."""
    months = bronze.groupBy("pickup_year", "pickup_month", "taxi_type").agg(
        _count(), sum_cents(F.col("total_amount")).alias("cents"))
    return (months.rollup("pickup_year", "pickup_month", "taxi_type")
            .agg(F.grouping_id().alias("gid"), F.sum("trips_count").alias("trips_count"),
                 cents_to_amount(F.sum("cents")).alias("revenue"))
            .select("pickup_year", "pickup_month", "taxi_type",
                    (3 - F.bit_count("gid")).cast("int").alias("level"), "trips_count", "revenue"))


def fleet_share_by_month(bronze: DataFrame, fleets: tuple[str, ...] = ("yellow", "green")) -> DataFrame:
    """Per month the trips of each fleet side by side (a pivot) and yellow's share."""
    wide = bronze.groupBy("pickup_year", "pickup_month").pivot("taxi_type", list(fleets)).agg(F.count(F.lit(1)))
    y = F.coalesce(F.col("yellow"), F.lit(0)).cast("bigint")
    g = F.coalesce(F.col("green"), F.lit(0)).cast("bigint")
    return wide.select("pickup_year", "pickup_month", y.alias("yellow_trips"), g.alias("green_trips"),
                       (y / (y + g)).alias("yellow_share"))


def zone_month_over_month(bronze: DataFrame) -> DataFrame:
    """Per pickup zone and month, trips and the change from the immediately preceding calendar month."""
    counts = (bronze.filter(F.col("pickup_location_id").isNotNull())
              .groupBy("pickup_location_id", "pickup_year", "pickup_month").agg(_count())
              .withColumn("month_index", F.col("pickup_year") * 12 + F.col("pickup_month") - 1))
    prev = counts.select("pickup_location_id", (F.col("month_index") + 1).alias("month_index"),
                         F.col("trips_count").alias("prev_trips"))
    return (counts.join(prev, ["pickup_location_id", "month_index"], "left")
            .select("pickup_location_id", "pickup_year", "pickup_month", "trips_count", "prev_trips",
                    (F.col("trips_count") - F.col("prev_trips")).alias("change")))


def zone_share_of_month(bronze: DataFrame) -> DataFrame:
    """Each pickup zone's share of its month's trips, fleets pooled; NULL zone is a group."""
    counts = bronze.groupBy("pickup_location_id", "pickup_year", "pickup_month").agg(_count())
    w = Window.partitionBy("pickup_year", "pickup_month")
    month_trips = F.sum("trips_count").over(w)
    return counts.select("pickup_location_id", "pickup_year", "pickup_month", "trips_count",
                         month_trips.alias("month_trips"), (F.col("trips_count") / month_trips).alias("share"))


def cost_deviation_by_zone(bronze: DataFrame) -> DataFrame:
    """Each trip's total amount minus the mean of its pickup zone and month (fleets pooled).

    Group means are a small aggregate, written once and broadcast after a size
    check, so trips are not shuffled by zone.
    """
    keys = ["pickup_location_id", "pickup_year", "pickup_month"]
    means = bronze.groupBy(*keys).agg(exact_mean(F.col("total_amount")).alias("group_mean"))
    m = bounded_broadcast(cut_lineage(means)).alias("m")
    b = bronze.alias("b")
    cond = [F.col(f"b.{k}").eqNullSafe(F.col(f"m.{k}")) for k in keys]
    return b.join(m, cond, "left").select(
        "b.taxi_type", "b.pickup_ts", "b.pickup_location_id", "b.total_amount", "m.group_mean",
        (F.col("b.total_amount") - F.col("m.group_mean")).alias("deviation"))


def median_cost_by_pickup_location(bronze: DataFrame) -> DataFrame:
    """Exact median of non-NULL total_amount per zone and month, and the count of values.

    ``median`` keeps a value -> count map per group and merges partial maps,
    so its memory follows the number of distinct amounts, not of trips.
    """
    return bronze.groupBy("pickup_location_id", "pickup_year", "pickup_month").agg(
        F.count("total_amount").alias("n_values"), F.median("total_amount").alias("median_cost"))


def fare_per_mile(bronze: DataFrame) -> DataFrame:
    """Per trip: fare amount per mile, NULL unless the distance is above 0."""
    ok = F.col("trip_distance") > 0
    return bronze.select("taxi_type", "pickup_ts", "trip_distance", "fare_amount",
                         F.when(ok, F.col("fare_amount") / F.col("trip_distance")).alias("fare_per_mile"))


def trip_duration_quantiles(bronze: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of trip duration (seconds) per fleet and month.

    The sketch keeps O(accuracy) values per group and merges partial sketches,
    with a rank error of at most n / accuracy.
    """
    duration = F.floor(seconds_between(F.col("pickup_ts"), F.col("dropoff_ts")))
    rows = bronze.filter(F.col("dropoff_ts").isNotNull()).select(
        "taxi_type", "pickup_year", "pickup_month", duration.alias("duration_s"))
    q = F.percentile_approx("duration_s", [0.5, 0.9], accuracy)
    return (rows.groupBy("taxi_type", "pickup_year", "pickup_month").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("taxi_type", "pickup_year", "pickup_month", "n", F.col("q")[0].cast("bigint").alias("median_s"),
                    F.col("q")[1].cast("bigint").alias("p90_s")))


def approx_distinct_routes(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct (pickup, dropoff) zone pairs per month."""
    route = F.when(F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull(),
                   F.struct("pickup_location_id", "dropoff_location_id"))
    return bronze.groupBy("pickup_year", "pickup_month").agg(
        F.approx_count_distinct(route, rsd).alias("routes"))


def peak_trips_under_way(bronze: DataFrame) -> DataFrame:
    """(taxi_type, day, peak_trips, peak_ts): most trips under way at one moment of each day, and when first.

    A trip is under way from its pickup up to, but not at, its dropoff; trips
    without a later dropoff are skipped. Pickups and dropoffs are first added
    up per moment. The running number then restarts in every hour from the
    total of the hours before, so no window holds more than an hour of a
    fleet, or one row per hour.
    """
    trips = bronze.filter(F.col("dropoff_ts") > F.col("pickup_ts"))
    ends = F.array(F.struct(F.col("pickup_ts").alias("at"), F.lit(1).alias("change")),
                   F.struct(F.col("dropoff_ts").alias("at"), F.lit(-1).alias("change")))
    changes = cut_lineage(trips.select("taxi_type", F.inline(ends)).groupBy("taxi_type", "at")
                          .agg(F.sum("change").alias("change")))
    days = changes.groupBy("taxi_type").agg(F.min(F.to_date("at")).alias("first"), F.max(F.to_date("at")).alias("last"))
    midnights = days.select("taxi_type", F.explode(F.sequence("first", "last").cast("array<timestamp_ntz>")).alias("at"),
                            F.lit(0).cast("bigint").alias("change"))
    moments = (changes.unionByName(midnights).groupBy("taxi_type", "at").agg(F.sum("change").alias("change"))
               .withColumns({"day": F.to_date("at"), "hour": F.hour("at")}))
    hour = ["taxi_type", "day", "hour"]
    earlier = Window.partitionBy("taxi_type").orderBy("day", "hour").rowsBetween(Window.unboundedPreceding, -1)
    before = moments.groupBy(*hour).agg(F.sum("change").alias("change")).select(
        *hour, F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    running = F.col("before") + F.sum("change").over(Window.partitionBy(*hour).orderBy("at"))
    return (moments.join(before, hour).withColumn("under_way", running).groupBy("taxi_type", "day")
            .agg(F.max("under_way").alias("peak_trips"), F.min_by("at", F.struct(-F.col("under_way"), "at")).alias("peak_ts"))
            .filter("peak_trips > 0"))


def trip_length_classes(bronze: DataFrame) -> DataFrame:
    """Trips, distance range and mean cost per fleet of the short, medium and long third of all trips.

    The boundaries are exact; their memory follows the number of distinct distances.
    """
    trips = bronze.filter(F.col("trip_distance").isNotNull())
    third = "percentile_disc({k} / 3D) WITHIN GROUP (ORDER BY trip_distance)"
    low, high = trips.agg(*[F.expr(third.format(k=k)) for k in (1, 2)]).first()
    length = F.when(F.col("trip_distance") < low, "short").when(F.col("trip_distance") < high, "medium").otherwise("long")
    return trips.groupBy("taxi_type", length.alias("length_class")).agg(
        _count(), F.min("trip_distance").alias("min_distance"), F.max("trip_distance").alias("max_distance"),
        exact_mean(F.col("total_amount")).alias("avg_total"))
