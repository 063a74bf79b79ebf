"""Loading the trip tables of a data folder and building bronze from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.operators.bronze import FIRST_YEAR, LAST_YEAR, build_bronze
from meterline.sources.tables import table_path
from meterline.sources.trips import FLEETS, scan_trips


def load_raw_trips(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Each fleet's trip table ``{root}/{fleet}_trips.parquet``, as delivered."""
    return {f.name: scan_trips(spark, table_path(root, f.file_stem())) for f in FLEETS}


def load_bronze(spark: SparkSession, root: str, keep: tuple[str, ...] = (),
                first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Bronze over the trip tables of ``root`` for the given pickup years."""
    return build_bronze(load_raw_trips(spark, root), first_year, last_year, keep)


# Reference SQL (DuckDB dialect) for bronze over tables yellow_trips and
# green_trips: the same casts, filter and calendar columns as build_bronze.
BRONZE_SQL = """
SELECT CASE WHEN VendorID = floor(VendorID) AND VendorID BETWEEN -2147483648 AND 2147483647
            THEN CAST(VendorID AS INTEGER) END AS vendor_id,
       CASE WHEN PULocationID = floor(PULocationID) AND PULocationID BETWEEN -2147483648 AND 2147483647
            THEN CAST(PULocationID AS INTEGER) END AS pickup_location_id,
       CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup_ts,
       CASE WHEN DOLocationID = floor(DOLocationID) AND DOLocationID BETWEEN -2147483648 AND 2147483647
            THEN CAST(DOLocationID AS INTEGER) END AS dropoff_location_id,
       CAST(tpep_dropoff_datetime AS TIMESTAMP) AS dropoff_ts,
       CASE WHEN RatecodeID = floor(RatecodeID) AND RatecodeID BETWEEN -2147483648 AND 2147483647
            THEN CAST(RatecodeID AS INTEGER) END AS rate_code_id,
       CASE WHEN passenger_count = floor(passenger_count) AND passenger_count BETWEEN -2147483648 AND 2147483647
            THEN CAST(passenger_count AS INTEGER) END AS passenger_count,
       store_and_fwd_flag, trip_distance, total_amount, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, congestion_surcharge,
       'yellow' AS taxi_type,
       CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
       CAST(quarter(tpep_pickup_datetime) AS INTEGER) AS pickup_quarter
FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2020-01-01 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2022-01-01 00:00:00'
UNION ALL
SELECT CASE WHEN VendorID = floor(VendorID) AND VendorID BETWEEN -2147483648 AND 2147483647
            THEN CAST(VendorID AS INTEGER) END,
       CASE WHEN PULocationID = floor(PULocationID) AND PULocationID BETWEEN -2147483648 AND 2147483647
            THEN CAST(PULocationID AS INTEGER) END,
       CAST(lpep_pickup_datetime AS TIMESTAMP),
       CASE WHEN DOLocationID = floor(DOLocationID) AND DOLocationID BETWEEN -2147483648 AND 2147483647
            THEN CAST(DOLocationID AS INTEGER) END,
       CAST(lpep_dropoff_datetime AS TIMESTAMP),
       CASE WHEN RatecodeID = floor(RatecodeID) AND RatecodeID BETWEEN -2147483648 AND 2147483647
            THEN CAST(RatecodeID AS INTEGER) END,
       CASE WHEN passenger_count = floor(passenger_count) AND passenger_count BETWEEN -2147483648 AND 2147483647
            THEN CAST(passenger_count AS INTEGER) END,
       store_and_fwd_flag, trip_distance, total_amount, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, congestion_surcharge,
       'green',
       CAST(year(lpep_pickup_datetime) AS INTEGER),
       CAST(month(lpep_pickup_datetime) AS INTEGER),
       CAST(quarter(lpep_pickup_datetime) AS INTEGER)
FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2020-01-01 00:00:00'
  AND lpep_pickup_datetime < TIMESTAMP '2022-01-01 00:00:00'
"""

# Exact mean of a money column in DuckDB, matching functions.money.exact_mean.
# Format with the column name.
EXACT_MEAN_SQL = ("CASE WHEN count({c}) > 0 THEN CAST(CAST(sum(CAST(round({c} * 100) AS BIGINT)) AS BIGINT) AS DOUBLE)"
                  " / 100.0 / CAST(count({c}) AS DOUBLE) END")
EXACT_SUM_SQL = "CAST(CAST(sum(CAST(round({c} * 100) AS BIGINT)) AS BIGINT) AS DOUBLE) / 100.0"
