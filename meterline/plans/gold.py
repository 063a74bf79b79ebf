"""Gold jobs: the three monthly aggregates and the shared rollup, over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.operators import gold
from meterline.plans.trips import BRONZE_SQL, EXACT_MEAN_SQL, EXACT_SUM_SQL, load_bronze


def trips_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Trips per pickup year, month and fleet for 2020-2021."""
    return gold.trips_per_month(load_bronze(spark, root))


def trips_per_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Trips per pickup year, quarter and fleet for 2020-2021."""
    return gold.trips_per_quarter(load_bronze(spark, root))


def monthly_longest_trip(spark: SparkSession, root: str) -> DataFrame:
    """Largest trip distance per pickup year, month and fleet."""
    return gold.monthly_longest_trip(load_bronze(spark, root))


def avg_cost_by_pickup_location(spark: SparkSession, root: str) -> DataFrame:
    """Mean total amount per pickup zone and month, fleets pooled, in presentation order."""
    return gold.order_by_cost(gold.avg_cost_by_pickup_location(load_bronze(spark, root)))


def gold_shared_rollup(spark: SparkSession, root: str) -> DataFrame:
    """One pass over bronze giving the partial sums behind all three gold tables."""
    return gold.shared_rollup(load_bronze(spark, root))


TRIPS_PER_MONTH_SQL = f"""
WITH bronze AS ({BRONZE_SQL})
SELECT pickup_year, pickup_month, taxi_type, count(*) AS trips_count
FROM bronze GROUP BY 1, 2, 3
"""

TRIPS_PER_QUARTER_SQL = f"""
WITH bronze AS ({BRONZE_SQL})
SELECT pickup_year, pickup_quarter, taxi_type, count(*) AS trips_count
FROM bronze GROUP BY 1, 2, 3
"""

MONTHLY_LONGEST_TRIP_SQL = f"""
WITH bronze AS ({BRONZE_SQL})
SELECT pickup_year, pickup_month, taxi_type, max(trip_distance) AS longest_trip
FROM bronze GROUP BY 1, 2, 3
"""

AVG_COST_BY_PICKUP_LOCATION_SQL = f"""
WITH bronze AS ({BRONZE_SQL})
SELECT pickup_location_id, pickup_year, pickup_month,
       {EXACT_MEAN_SQL.format(c='total_amount')} AS avg_trip_cost
FROM bronze GROUP BY 1, 2, 3
ORDER BY pickup_year, pickup_month, avg_trip_cost DESC
"""

GOLD_SHARED_ROLLUP_SQL = f"""
WITH bronze AS ({BRONZE_SQL})
SELECT pickup_year, pickup_month, taxi_type, pickup_location_id,
       count(*) AS trips_count, max(trip_distance) AS max_distance,
       {EXACT_SUM_SQL.format(c='total_amount')} AS sum_total,
       count(total_amount) AS n_total
FROM bronze GROUP BY 1, 2, 3, 4
"""

PUBLISH_GOLD_JDBC_SQL = TRIPS_PER_MONTH_SQL
