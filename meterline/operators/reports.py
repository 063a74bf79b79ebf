"""Data-quality reports over raw trips and bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.calendar import ntz_literal, pickup_month, pickup_year, year_range_predicate
from meterline.operators.joins import bounded_broadcast


def out_of_range_reasons(raw: DataFrame, fleet: str, pickup_column: str, first_year: int = 2020,
                         last_year: int = 2021) -> DataFrame:
    """Count the rows of one fleet's raw table that bronze drops, per reason."""
    ts = F.col(pickup_column)
    lo = ntz_literal(f"{first_year}-01-01 00:00:00")
    hi = ntz_literal(f"{last_year + 1}-01-01 00:00:00")
    reason = (F.when(ts.isNull(), F.lit("null_pickup")).when(ts < lo, F.lit("before_range"))
              .when(ts >= hi, F.lit("after_range")))
    return (raw.select(reason.alias("reason")).filter(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.count(F.lit(1)).alias("trips_count"))
            .select(F.lit(fleet).alias("taxi_type"), "reason", "trips_count"))


def duplicate_rows(raw: DataFrame, fleet: str, pickup_column: str, first_year: int = 2020,
                   last_year: int = 2021) -> DataFrame:
    """Rows, distinct rows and repeated rows per pickup month of one fleet's raw table.

    Rows are compared on all stored columns, NULLs equal to NULLs. The first
    aggregation groups by every column (rows spread by their full hash, so only
    exact repeats share a task); the second is a small count per month.
    """
    ts = F.col(pickup_column)
    in_range = raw.filter(year_range_predicate(ts, first_year, last_year))
    distinct = in_range.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (distinct.groupBy(pickup_year(ts).alias("pickup_year"), pickup_month(ts).alias("pickup_month"))
            .agg(F.sum("copies").alias("rows_count"), F.count(F.lit(1)).alias("distinct_rows"))
            .select(F.lit(fleet).alias("taxi_type"), "pickup_year", "pickup_month", "rows_count",
                    "distinct_rows", (F.col("rows_count") - F.col("distinct_rows")).alias("repeated_rows")))


def unknown_zones(bronze: DataFrame, zones: DataFrame) -> DataFrame:
    """(taxi_type, side, location_id, trips_count) for zone ids absent from the lookup.

    Ids are counted per fleet and side first (a small aggregate), and only then
    checked against the broadcast lookup, so the anti join sees one row per id.
    """
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(f"{side}_location_id").alias("location_id"))
                      for side in ("pickup", "dropoff")])
    counted = (bronze.select("taxi_type", F.inline(sides)).filter(F.col("location_id").isNotNull())
               .groupBy("taxi_type", "side", "location_id").agg(F.count(F.lit(1)).alias("trips_count")))
    known = bounded_broadcast(zones.select(F.col("LocationID").cast("int").alias("location_id")))
    return counted.join(known, "location_id", "left_anti").select("taxi_type", "side", "location_id", "trips_count")
