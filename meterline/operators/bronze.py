"""Bronze: both fleets conformed into one 21-column trip table.

The steps are separate functions (normalize, tag, union, filter, calendar)
and ``build_bronze`` composes them. Everything stays one lazy plan: Catalyst
pushes the pickup range into each fleet's Parquet scan and prunes the columns
a consumer does not read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.calendar import pickup_month, pickup_quarter, pickup_year, year_range_predicate
from meterline.sources.trips import FLEETS, Fleet, conform_schema

FIRST_YEAR = 2020
LAST_YEAR = 2021

# Bronze trip columns from the shared source columns, in bronze order; the
# pickup and dropoff entries are filled from each fleet's own column names.
BRONZE_SOURCE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("VendorID", "vendor_id"),
    ("PULocationID", "pickup_location_id"),
    ("{pickup}", "pickup_ts"),
    ("DOLocationID", "dropoff_location_id"),
    ("{dropoff}", "dropoff_ts"),
    ("RatecodeID", "rate_code_id"),
    ("passenger_count", "passenger_count"),
    ("store_and_fwd_flag", "store_and_fwd_flag"),
    ("trip_distance", "trip_distance"),
    ("total_amount", "total_amount"),
    ("fare_amount", "fare_amount"),
    ("extra", "extra"),
    ("mta_tax", "mta_tax"),
    ("tip_amount", "tip_amount"),
    ("tolls_amount", "tolls_amount"),
    ("improvement_surcharge", "improvement_surcharge"),
    ("congestion_surcharge", "congestion_surcharge"),
)

TRIP_COLUMNS = tuple(target for _, target in BRONZE_SOURCE_COLUMNS)
BRONZE_COLUMNS = TRIP_COLUMNS + ("taxi_type", "pickup_year", "pickup_month", "pickup_quarter")


def normalize(df: DataFrame, fleet: Fleet, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename a conformed fleet table to the 17 shared trip columns.

    ``keep`` carries further source columns (such as ``payment_type``) along
    under their own names, for jobs that need them beside bronze.
    """
    cols = [
        F.col(src.format(pickup=fleet.pickup_column, dropoff=fleet.dropoff_column)).alias(dst)
        for src, dst in BRONZE_SOURCE_COLUMNS
    ]
    cols += [F.col(name) for name in keep]
    return df.select(*cols)


def tag_fleet(df: DataFrame, name: str) -> DataFrame:
    """Add the constant fleet tag ``taxi_type``."""
    return df.withColumn("taxi_type", F.lit(name))


def union_fleets(*dfs: DataFrame) -> DataFrame:
    """UNION ALL by column name; repeated rows stay."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def filter_years(df: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR,
                 ts_column: str = "pickup_ts") -> DataFrame:
    """Keep pickups from Jan 1 of ``first_year`` to the end of ``last_year``; NULL pickups go."""
    return df.filter(year_range_predicate(F.col(ts_column), first_year, last_year))


def add_calendar(df: DataFrame, ts_column: str = "pickup_ts") -> DataFrame:
    """Add pickup_year, pickup_month and pickup_quarter."""
    ts = F.col(ts_column)
    return df.select("*", pickup_year(ts).alias("pickup_year"), pickup_month(ts).alias("pickup_month"),
                     pickup_quarter(ts).alias("pickup_quarter"))


def fleet_bronze(raw: DataFrame, fleet: Fleet, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """One fleet's share of bronze: conform, filter on the raw pickup column, rename, tag."""
    conformed = conform_schema(raw, fleet.schema)
    in_range = conformed.filter(year_range_predicate(F.col(fleet.pickup_column), first_year, last_year))
    return tag_fleet(normalize(in_range, fleet, keep), fleet.name)


def build_bronze(raw_by_fleet: dict[str, DataFrame], first_year: int = FIRST_YEAR,
                 last_year: int = LAST_YEAR, keep: tuple[str, ...] = (),
                 fleets: tuple[Fleet, ...] = FLEETS) -> DataFrame:
    """Bronze from the raw trip tables of each fleet, keyed by fleet name.

    Columns: the 17 trip columns, any ``keep`` columns, ``taxi_type``, then
    ``pickup_year``, ``pickup_month`` and ``pickup_quarter``.
    """
    parts = [fleet_bronze(raw_by_fleet[f.name], f, first_year, last_year, keep) for f in fleets]
    unioned = union_fleets(*parts)
    return add_calendar(unioned)
