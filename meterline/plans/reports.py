"""Report jobs over bronze and the raw trip tables, with reference SQL for each."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators import analytics, reports
from meterline.operators.ordering import sorted_with_position
from meterline.plans.trips import BRONZE_SQL, EXACT_MEAN_SQL, EXACT_SUM_SQL, load_bronze, load_raw_trips
from meterline.sources.files import read_merged, sql_on_file
from meterline.sources.tables import read_table, table_path
from meterline.sources.trips import FLEETS


def out_of_range_trip_report(spark: SparkSession, root: str) -> DataFrame:
    """Per fleet, the trip rows bronze drops, by reason (null, before or after the range)."""
    raw = load_raw_trips(spark, root)
    parts = [reports.out_of_range_reasons(raw[f.name], f.name, f.pickup_column) for f in FLEETS]
    return reduce(DataFrame.unionByName, parts)


OUT_OF_RANGE_TRIP_REPORT_SQL = """
SELECT taxi_type, reason, count(*) AS trips_count FROM (
  SELECT 'yellow' AS taxi_type,
         CASE WHEN tpep_pickup_datetime IS NULL THEN 'null_pickup'
              WHEN tpep_pickup_datetime < TIMESTAMP '2020-01-01' THEN 'before_range'
              WHEN tpep_pickup_datetime >= TIMESTAMP '2022-01-01' THEN 'after_range' END AS reason
  FROM yellow_trips
  UNION ALL
  SELECT 'green',
         CASE WHEN lpep_pickup_datetime IS NULL THEN 'null_pickup'
              WHEN lpep_pickup_datetime < TIMESTAMP '2020-01-01' THEN 'before_range'
              WHEN lpep_pickup_datetime >= TIMESTAMP '2022-01-01' THEN 'after_range' END
  FROM green_trips
) WHERE reason IS NOT NULL GROUP BY 1, 2
"""


def duplicate_trip_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows per fleet and pickup month, over all stored columns."""
    raw = load_raw_trips(spark, root)
    parts = [reports.duplicate_rows(raw[f.name], f.name, f.pickup_column) for f in FLEETS]
    return reduce(DataFrame.unionByName, parts)


DUPLICATE_TRIP_REPORT_SQL = """
WITH y AS (SELECT * FROM yellow_trips WHERE tpep_pickup_datetime >= TIMESTAMP '2020-01-01'
                                        AND tpep_pickup_datetime < TIMESTAMP '2022-01-01'),
     g AS (SELECT * FROM green_trips WHERE lpep_pickup_datetime >= TIMESTAMP '2020-01-01'
                                       AND lpep_pickup_datetime < TIMESTAMP '2022-01-01'),
     r AS (
       SELECT 'yellow' AS taxi_type, tpep_pickup_datetime AS ts, 1 AS is_row, 0 AS is_distinct FROM y
       UNION ALL SELECT 'yellow', tpep_pickup_datetime, 0, 1 FROM (SELECT DISTINCT * FROM y)
       UNION ALL SELECT 'green', lpep_pickup_datetime, 1, 0 FROM g
       UNION ALL SELECT 'green', lpep_pickup_datetime, 0, 1 FROM (SELECT DISTINCT * FROM g))
SELECT taxi_type, CAST(year(ts) AS INTEGER) AS pickup_year, CAST(month(ts) AS INTEGER) AS pickup_month,
       CAST(sum(is_row) AS BIGINT) AS rows_count, CAST(sum(is_distinct) AS BIGINT) AS distinct_rows,
       CAST(sum(is_row) - sum(is_distinct) AS BIGINT) AS repeated_rows
FROM r GROUP BY 1, 2, 3
"""


def trips_with_unknown_zone(spark: SparkSession, root: str) -> DataFrame:
    """Bronze trips per fleet and side whose zone id is not in the zone lookup."""
    return reports.unknown_zones(load_bronze(spark, root), read_table(spark, root, "taxi_zones"))


TRIPS_WITH_UNKNOWN_ZONE_SQL = f"""
WITH bronze AS ({BRONZE_SQL}),
sides AS (
  SELECT taxi_type, 'pickup' AS side, pickup_location_id AS location_id FROM bronze
  UNION ALL SELECT taxi_type, 'dropoff', dropoff_location_id FROM bronze
)
SELECT taxi_type, side, location_id, count(*) AS trips_count FROM sides
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL)
GROUP BY 1, 2, 3
"""


def trips_per_borough_month(spark: SparkSession, root: str) -> DataFrame:
    """Trips per pickup borough, month and fleet."""
    return analytics.trips_per_borough_month(load_bronze(spark, root), read_table(spark, root, "taxi_zones"))


TRIPS_PER_BOROUGH_MONTH_SQL = f"""
WITH bronze AS ({BRONZE_SQL})
SELECT b.pickup_year, b.pickup_month, b.taxi_type, z.Borough AS borough, count(*) AS trips_count
FROM bronze b LEFT JOIN taxi_zones z ON b.pickup_location_id = z.LocationID
GROUP BY 1, 2, 3, 4
"""


def daily_trip_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per pickup day and fleet: trips, mean distance and mean total amount."""
    return analytics.daily_trip_summary(load_bronze(spark, root))


DAILY_TRIP_SUMMARY_SQL = f"""
WITH bronze AS ({BRONZE_SQL})
SELECT CAST(pickup_ts AS DATE) AS pickup_date, taxi_type, count(*) AS trips_count,
       avg(trip_distance) AS avg_distance,
       {EXACT_MEAN_SQL.format(c='total_amount')} AS avg_total
FROM bronze GROUP BY 1, 2
"""


def hourly_pickup_profile(spark: SparkSession, root: str) -> DataFrame:
    """Trips by ISO weekday and hour of pickup per fleet."""
    return analytics.hourly_pickup_profile(load_bronze(spark, root))


HOURLY_PICKUP_PROFILE_SQL = f"""
WITH bronze AS ({BRONZE_SQL})
SELECT taxi_type, CAST(isodow(pickup_ts) AS INTEGER) AS weekday, CAST(hour(pickup_ts) AS INTEGER) AS hour,
       count(*) AS trips_count
FROM bronze GROUP BY 1, 2, 3
"""


def top_pickup_zones_per_month(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest pickup zones per month, fleets pooled."""
    return analytics.top_pickup_zones(load_bronze(spark, root), 10)


TOP_PICKUP_ZONES_PER_MONTH_SQL = f"""
WITH bronze AS ({BRONZE_SQL}),
counts AS (SELECT pickup_year, pickup_month, pickup_location_id, count(*) AS trips_count
           FROM bronze WHERE pickup_location_id IS NOT NULL GROUP BY 1, 2, 3),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY pickup_year, pickup_month
                      ORDER BY trips_count DESC, pickup_location_id) AS INTEGER) AS rank FROM counts)
SELECT pickup_year, pickup_month, rank, pickup_location_id, trips_count FROM ranked WHERE rank <= 10
"""


def monthly_revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and trips by year, month and fleet with month, year and grand subtotals."""
    return analytics.monthly_revenue_rollup(load_bronze(spark, root))


MONTHLY_REVENUE_ROLLUP_SQL = f"""
WITH bronze AS ({BRONZE_SQL})
SELECT pickup_year, pickup_month, taxi_type,
       CAST(3 - grouping(pickup_year) - grouping(pickup_month) - grouping(taxi_type) AS INTEGER) AS level,
       count(*) AS trips_count, {EXACT_SUM_SQL.format(c='total_amount')} AS revenue
FROM bronze GROUP BY ROLLUP (pickup_year, pickup_month, taxi_type)
"""


def fleet_share_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per month the trips of each fleet side by side and yellow's share."""
    return analytics.fleet_share_by_month(load_bronze(spark, root))


FLEET_SHARE_BY_MONTH_SQL = f"""
WITH bronze AS ({BRONZE_SQL})
SELECT pickup_year, pickup_month,
       count(*) FILTER (WHERE taxi_type = 'yellow') AS yellow_trips,
       count(*) FILTER (WHERE taxi_type = 'green') AS green_trips,
       CAST(count(*) FILTER (WHERE taxi_type = 'yellow') AS DOUBLE)
         / (count(*) FILTER (WHERE taxi_type = 'yellow') + count(*) FILTER (WHERE taxi_type = 'green')) AS yellow_share
FROM bronze GROUP BY 1, 2
"""


def zone_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    """Per pickup zone and month, trips and the change from the previous calendar month."""
    return analytics.zone_month_over_month(load_bronze(spark, root))


ZONE_MONTH_OVER_MONTH_SQL = f"""
WITH bronze AS ({BRONZE_SQL}),
c AS (SELECT pickup_location_id, pickup_year, pickup_month, count(*) AS trips_count,
             pickup_year * 12 + pickup_month - 1 AS idx
      FROM bronze WHERE pickup_location_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT c.pickup_location_id, c.pickup_year, c.pickup_month, c.trips_count, p.trips_count AS prev_trips,
       c.trips_count - p.trips_count AS change
FROM c LEFT JOIN c p ON p.pickup_location_id = c.pickup_location_id AND p.idx = c.idx - 1
"""


def zone_share_of_month(spark: SparkSession, root: str) -> DataFrame:
    """Each pickup zone's share of its month's trips."""
    return analytics.zone_share_of_month(load_bronze(spark, root))


ZONE_SHARE_OF_MONTH_SQL = f"""
WITH bronze AS ({BRONZE_SQL}),
c AS (SELECT pickup_location_id, pickup_year, pickup_month, count(*) AS trips_count FROM bronze GROUP BY 1, 2, 3)
SELECT pickup_location_id, pickup_year, pickup_month, trips_count,
       CAST(sum(trips_count) OVER (PARTITION BY pickup_year, pickup_month) AS BIGINT) AS month_trips,
       trips_count / sum(trips_count) OVER (PARTITION BY pickup_year, pickup_month) AS share
FROM c
"""


def cost_deviation_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Each trip's total amount minus the mean of its pickup zone and month."""
    return analytics.cost_deviation_by_zone(load_bronze(spark, root))


COST_DEVIATION_BY_ZONE_SQL = f"""
WITH bronze AS ({BRONZE_SQL}),
m AS (SELECT pickup_location_id, pickup_year, pickup_month,
             {EXACT_MEAN_SQL.format(c='total_amount')} AS group_mean FROM bronze GROUP BY 1, 2, 3)
SELECT b.taxi_type, b.pickup_ts, b.pickup_location_id, b.total_amount, m.group_mean,
       b.total_amount - m.group_mean AS deviation
FROM bronze b LEFT JOIN m ON b.pickup_location_id IS NOT DISTINCT FROM m.pickup_location_id
  AND b.pickup_year = m.pickup_year AND b.pickup_month = m.pickup_month
"""


def median_cost_by_pickup_location(spark: SparkSession, root: str) -> DataFrame:
    """Exact median total amount per pickup zone and month, fleets pooled."""
    return analytics.median_cost_by_pickup_location(load_bronze(spark, root))


MEDIAN_COST_BY_PICKUP_LOCATION_SQL = f"""
WITH bronze AS ({BRONZE_SQL}),
v AS (SELECT pickup_location_id, pickup_year, pickup_month, total_amount,
             row_number() OVER (PARTITION BY pickup_location_id, pickup_year, pickup_month ORDER BY total_amount) AS r,
             count(total_amount) OVER (PARTITION BY pickup_location_id, pickup_year, pickup_month) AS n
      FROM bronze WHERE total_amount IS NOT NULL),
g AS (SELECT DISTINCT pickup_location_id, pickup_year, pickup_month FROM bronze),
med AS (SELECT pickup_location_id, pickup_year, pickup_month, max(n) AS n_values,
               sum(total_amount) / count(*) AS median_cost
        FROM v WHERE r IN ((n + 1) // 2, (n + 2) // 2) GROUP BY 1, 2, 3)
SELECT g.pickup_location_id, g.pickup_year, g.pickup_month, coalesce(med.n_values, 0) AS n_values, med.median_cost
FROM g LEFT JOIN med ON g.pickup_location_id IS NOT DISTINCT FROM med.pickup_location_id
  AND g.pickup_year = med.pickup_year AND g.pickup_month = med.pickup_month
"""


def fare_per_mile(spark: SparkSession, root: str) -> DataFrame:
    """Per trip, fare amount per mile."""
    return analytics.fare_per_mile(load_bronze(spark, root))


FARE_PER_MILE_SQL = f"""
WITH bronze AS ({BRONZE_SQL})
SELECT taxi_type, pickup_ts, trip_distance, fare_amount,
       CASE WHEN trip_distance > 0 THEN fare_amount / trip_distance END AS fare_per_mile
FROM bronze
"""


def sorted_total_amounts(spark: SparkSession, root: str) -> DataFrame:
    """All non-NULL bronze total amounts in one global ascending order with positions."""
    amounts = load_bronze(spark, root).select("total_amount").filter(F.col("total_amount").isNotNull())
    return sorted_with_position(amounts, "total_amount")


SORTED_TOTAL_AMOUNTS_SQL = f"""
WITH bronze AS ({BRONZE_SQL})
SELECT row_number() OVER (ORDER BY total_amount) AS position, total_amount
FROM bronze WHERE total_amount IS NOT NULL
"""


def trip_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of trip duration per fleet and month."""
    return analytics.trip_duration_quantiles(load_bronze(spark, root))


def approx_distinct_routes(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct pickup-dropoff zone pairs per month."""
    return analytics.approx_distinct_routes(load_bronze(spark, root))


def trips_by_fleet_file_sql(spark: SparkSession, root: str) -> DataFrame:
    """Ad hoc SQL with ordinal grouping over the bronze view: trips and mean distance per fleet and quarter."""
    load_bronze(spark, root).createOrReplaceTempView("taxis_bronze")
    return spark.sql(
        "SELECT taxi_type, pickup_year, pickup_quarter, count(*) AS trips_count, "
        "avg(trip_distance) AS avg_distance FROM taxis_bronze GROUP BY 1, 2, 3")


TRIPS_BY_FLEET_FILE_SQL_SQL = f"""
WITH bronze AS ({BRONZE_SQL})
SELECT taxi_type, pickup_year, pickup_quarter, count(*) AS trips_count,
       avg(trip_distance) AS avg_distance
FROM bronze GROUP BY 1, 2, 3
"""


def sql_on_trip_file(spark: SparkSession, root: str) -> DataFrame:
    """Trips per vendor, by SQL on the yellow trip file's path, with no table registered."""
    return sql_on_file(spark, "SELECT VendorID, count(*) AS trips_count FROM {table} GROUP BY VendorID",
                       table_path(root, "yellow_trips"))


SQL_ON_TRIP_FILE_SQL = "SELECT VendorID, count(*) AS trips_count FROM yellow_trips GROUP BY VendorID"


def merged_schema_read(spark: SparkSession, root: str) -> DataFrame:
    """Both fleets' trip files read as one data set with the union of their columns."""
    merged = read_merged(spark, [table_path(root, "yellow_trips"), table_path(root, "green_trips")])
    return merged.select(*MERGED_COLUMNS)


MERGED_COLUMNS = (
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "lpep_pickup_datetime", "lpep_dropoff_datetime",
    "passenger_count", "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
    "total_amount", "congestion_surcharge", "airport_fee", "ehail_fee", "trip_type",
)

MERGED_SCHEMA_READ_SQL = """
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, CAST(NULL AS TIMESTAMP) AS lpep_pickup_datetime,
       CAST(NULL AS TIMESTAMP) AS lpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag,
       PULocationID, DOLocationID, CAST(payment_type AS DOUBLE) AS payment_type, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
       CAST(NULL AS DOUBLE) AS ehail_fee, CAST(NULL AS DOUBLE) AS trip_type
FROM yellow_trips
UNION ALL
SELECT VendorID, NULL, NULL, lpep_pickup_datetime, lpep_dropoff_datetime, passenger_count, trip_distance,
       RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, NULL, ehail_fee, trip_type
FROM green_trips
"""


def peak_trips_under_way(spark: SparkSession, root: str) -> DataFrame:
    """Largest number of trips under way at the same moment, per day and fleet."""
    return analytics.peak_trips_under_way(load_bronze(spark, root))


PEAK_TRIPS_UNDER_WAY_SQL = f"""
WITH t AS (SELECT taxi_type, pickup_ts, dropoff_ts FROM ({BRONZE_SQL}) WHERE dropoff_ts > pickup_ts),
d AS (SELECT taxi_type, unnest(generate_series(min(pickup_ts)::DATE::TIMESTAMP, max(dropoff_ts)::DATE::TIMESTAMP,
                                               INTERVAL 1 DAY)) AS moment, 0 AS c FROM t GROUP BY 1),
c AS (SELECT taxi_type, moment, sum(c) AS c FROM (SELECT * FROM d UNION ALL SELECT taxi_type, pickup_ts, 1 FROM t
      UNION ALL SELECT taxi_type, dropoff_ts, -1 FROM t) GROUP BY 1, 2),
r AS (SELECT taxi_type, moment, sum(c) OVER (PARTITION BY taxi_type ORDER BY moment) AS n FROM c),
k AS (SELECT *, row_number() OVER (PARTITION BY taxi_type, moment::DATE ORDER BY n DESC, moment) AS k FROM r)
SELECT taxi_type, moment::DATE AS day, CAST(n AS BIGINT) AS peak_trips, moment AS peak_ts FROM k WHERE k = 1 AND n > 0
"""


def trip_length_classes(spark: SparkSession, root: str) -> DataFrame:
    """Short, medium and long trips, equal thirds by distance, with their cost per fleet."""
    return analytics.trip_length_classes(load_bronze(spark, root))


TRIP_LENGTH_CLASSES_SQL = f"""
WITH b AS (SELECT * FROM ({BRONZE_SQL}) WHERE trip_distance IS NOT NULL),
c AS (SELECT trip_distance AS d, sum(count(*)) OVER (ORDER BY trip_distance) AS upto, sum(count(*)) OVER () AS n
      FROM b GROUP BY 1),
e AS (SELECT min(d) FILTER (WHERE 3 * upto >= n) AS low, min(d) FILTER (WHERE 3 * upto >= 2 * n) AS high FROM c)
SELECT taxi_type, CASE WHEN trip_distance < low THEN 'short' WHEN trip_distance < high THEN 'medium' ELSE 'long' END
         AS length_class, count(*) AS trips_count, min(trip_distance) AS min_distance, max(trip_distance) AS max_distance,
       {EXACT_MEAN_SQL.format(c='total_amount')} AS avg_total
FROM b, e GROUP BY 1, 2
"""
