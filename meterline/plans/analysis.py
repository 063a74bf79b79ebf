"""Feature, statistics and sampling jobs over bronze and the vector tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.operators import features, forecast, rhythm, sampling, statistics
from meterline.operators.bronze import FIRST_YEAR, LAST_YEAR
from meterline.plans.trips import BRONZE_SQL, load_bronze
from meterline.sources.storage import cut_lineage, run_folder
from meterline.sources.tables import read_table

EMBEDDING_DIM = 64


def encode_trip_categories(spark: SparkSession, root: str) -> DataFrame:
    """Frequency index of fleet and store-and-forward flag values."""
    return features.frequency_index(load_bronze(spark, root), ["taxi_type", "store_and_fwd_flag"])


ENCODE_TRIP_CATEGORIES_SQL = f"""
WITH bronze AS ({BRONZE_SQL}),
v AS (SELECT 'taxi_type' AS column_name, taxi_type AS value FROM bronze
      UNION ALL SELECT 'store_and_fwd_flag', store_and_fwd_flag FROM bronze),
c AS (SELECT column_name, value, count(*) AS count FROM v WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value, count,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) - 1 AS INTEGER) AS index
FROM c
"""


def distance_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Trips per fleet in fixed trip-distance buckets."""
    return features.distance_buckets(load_bronze(spark, root))


DISTANCE_BUCKETS_SQL = f"""
WITH bronze AS ({BRONZE_SQL})
SELECT taxi_type,
       CAST(CASE WHEN trip_distance < 0 THEN 0 WHEN trip_distance < 1 THEN 1 WHEN trip_distance < 2 THEN 2
                 WHEN trip_distance < 5 THEN 3 WHEN trip_distance < 10 THEN 4 WHEN trip_distance < 20 THEN 5
                 WHEN trip_distance < 'infinity'::DOUBLE THEN 6 END AS INTEGER) AS bucket,
       count(*) AS trips_count
FROM bronze GROUP BY 1, 2
"""


def standardize_trip_measures(spark: SparkSession, root: str) -> DataFrame:
    """Standard scores of trip distance and total amount over bronze."""
    return features.standardize(load_bronze(spark, root), {"trip_distance": "distance_z", "total_amount": "total_z"},
                                ["taxi_type", "pickup_ts"])


STANDARDIZE_TRIP_MEASURES_SQL = f"""
WITH bronze AS ({BRONZE_SQL}),
s AS (SELECT avg(trip_distance) AS md, stddev_samp(trip_distance) AS sd_d,
             avg(total_amount) AS mt, stddev_samp(total_amount) AS sd_t FROM bronze)
SELECT taxi_type, pickup_ts, (trip_distance - md) / sd_d AS distance_z, (total_amount - mt) / sd_t AS total_z
FROM bronze, s
"""


def impute_trip_measures(spark: SparkSession, root: str) -> DataFrame:
    """Missing distance, total amount and passenger count filled with column means."""
    return features.impute_means(load_bronze(spark, root), ["trip_distance", "total_amount", "passenger_count"],
                                 ["taxi_type", "pickup_ts"])


IMPUTE_TRIP_MEASURES_SQL = f"""
WITH bronze AS ({BRONZE_SQL}),
s AS (SELECT avg(trip_distance) AS md, avg(total_amount) AS mt,
             avg(passenger_count) AS mp FROM bronze)
SELECT taxi_type, pickup_ts, coalesce(trip_distance, md) AS trip_distance, coalesce(total_amount, mt) AS total_amount,
       coalesce(CAST(passenger_count AS DOUBLE), mp) AS passenger_count
FROM bronze, s
"""


def assemble_trip_features(spark: SparkSession, root: str) -> DataFrame:
    """One numeric feature list per trip for model training."""
    return features.trip_features(load_bronze(spark, root))


_MINUTES_SQL = "(CAST(epoch_us(dropoff_ts) - epoch_us(pickup_ts) AS DOUBLE) / 1e6 / 60.0)"

ASSEMBLE_TRIP_FEATURES_SQL = f"""
WITH bronze AS ({BRONZE_SQL})
SELECT taxi_type, pickup_ts, total_amount,
       [trip_distance, CAST(passenger_count AS DOUBLE), fare_amount, tip_amount, CAST(hour(pickup_ts) AS DOUBLE),
        {_MINUTES_SQL}] AS features
FROM bronze
WHERE trip_distance IS NOT NULL AND passenger_count IS NOT NULL AND fare_amount IS NOT NULL
  AND tip_amount IS NOT NULL AND dropoff_ts IS NOT NULL
"""


def polynomial_trip_features(spark: SparkSession, root: str) -> DataFrame:
    """Degree-two expansion of trip distance and duration."""
    return features.polynomial_features(load_bronze(spark, root))


POLYNOMIAL_TRIP_FEATURES_SQL = f"""
WITH bronze AS ({BRONZE_SQL}),
t AS (SELECT taxi_type, pickup_ts, trip_distance AS x, {_MINUTES_SQL} AS y FROM bronze)
SELECT taxi_type, pickup_ts, [x, x * x, y, x * y, y * y] AS expanded FROM t
WHERE x IS NOT NULL AND y IS NOT NULL
"""


def payment_chi_square_selection(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """Chi-square association of categorical yellow-trip features with card payment; keep the k strongest."""
    from meterline.operators.bronze import fleet_bronze
    from meterline.sources.trips import YELLOW

    yellow = fleet_bronze(read_table(spark, root, "yellow_trips"), YELLOW, keep=("payment_type", "VendorID", "RatecodeID"))
    rows = (yellow.filter(F.col("payment_type").isin(1, 2))
            .select(F.col("VendorID").cast("string").alias("VendorID"),
                    F.col("RatecodeID").cast("string").alias("RatecodeID"),
                    F.col("passenger_count").cast("string").alias("passenger_count"),
                    F.hour("pickup_ts").cast("string").alias("pickup_hour"),
                    F.when(F.col("payment_type") == 1, "1").otherwise("0").alias("label"))
            .dropna())
    tests = statistics.chi_square_independence(rows, ["VendorID", "RatecodeID", "passenger_count", "pickup_hour"], "label")
    w = Window.orderBy(F.desc("statistic"), F.asc("feature"))
    return tests.withColumn("selected", F.row_number().over(w) <= k)


def fleet_payment_chi_square(spark: SparkSession, root: str) -> DataFrame:
    """Chi-square test of independence between fleet and payment type."""
    bronze = load_bronze(spark, root, keep=("payment_type",))
    rows = (bronze.filter(F.col("payment_type").isNotNull())
            .select("taxi_type", F.col("payment_type").cast("string").alias("payment_type")))
    return statistics.chi_square_independence(rows, ["taxi_type"], "payment_type").select("statistic", "dof", "p_value")


def trip_column_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per fleet, summary statistics of distance and total amount."""
    return statistics.measure_summary(load_bronze(spark, root), "taxi_type", ["trip_distance", "total_amount"])


TRIP_COLUMN_SUMMARY_SQL = f"""
WITH bronze AS ({BRONZE_SQL}),
v AS (SELECT taxi_type, 'trip_distance' AS measure, trip_distance AS v FROM bronze
      UNION ALL SELECT taxi_type, 'total_amount', total_amount FROM bronze)
SELECT taxi_type, measure, count(v) AS n, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN var_samp(v) END AS variance, min(v) AS min, max(v) AS max,
       count(*) FILTER (WHERE v <> 0) AS num_nonzero, sum(abs(v)) AS l1
FROM v WHERE v IS NOT NULL GROUP BY 1, 2
"""


def trip_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson and Spearman correlation between distance, fare, tip and total amount."""
    return statistics.pairwise_correlation(load_bronze(spark, root),
                                           ["trip_distance", "fare_amount", "tip_amount", "total_amount"])


def distance_kernel_density(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel density of trip distance at 0, 1, 2, 5 and 10 miles, bandwidth 1."""
    return statistics.gaussian_kde(load_bronze(spark, root), "trip_distance", [0.0, 1.0, 2.0, 5.0, 10.0], 1.0)


DISTANCE_KERNEL_DENSITY_SQL = f"""
WITH bronze AS ({BRONZE_SQL}),
p AS (SELECT * FROM (VALUES (0.0), (1.0), (2.0), (5.0), (10.0)) t(point))
SELECT CAST(p.point AS DOUBLE) AS point, avg(exp(-((p.point - b.trip_distance) ^ 2) / 2.0) / sqrt(2 * pi())) AS density
FROM p, (SELECT trip_distance FROM bronze WHERE trip_distance IS NOT NULL) b GROUP BY p.point
"""


def _complete_embeddings(spark: SparkSession, root: str) -> DataFrame:
    e = read_table(spark, root, "embeddings")
    ok = (F.size("embedding") == EMBEDDING_DIM) & F.forall("embedding", lambda x: x.isNotNull())
    return e.filter(F.col("embedding").isNotNull() & ok)


def embedding_column_cosine(spark: SparkSession, root: str) -> DataFrame:
    """Exact cosine similarity between every pair of embedding dimensions."""
    gram = statistics.gram_matrix(_complete_embeddings(spark, root), "embedding", EMBEDDING_DIM)
    return statistics.column_cosine(gram)


def embedding_pca_variance(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Eigenvalues of the embedding covariance and their share of its trace, top k components."""
    gram = statistics.gram_matrix(_complete_embeddings(spark, root), "embedding", EMBEDDING_DIM)
    cov = statistics.covariance_matrix(gram, EMBEDDING_DIM)
    if cov is None:
        return spark.createDataFrame([], "component int, eigenvalue double, explained double")
    eig = np.sort(np.linalg.eigvalsh(cov))[::-1][:k]
    trace = float(np.trace(cov))
    rows = [(i + 1, float(v), float(v) / trace) for i, v in enumerate(eig)]
    return spark.createDataFrame(rows, "component int, eigenvalue double, explained double")


def train_test_split_trips(spark: SparkSession, root: str) -> DataFrame:
    """Each bronze trip labelled 'train' or 'test', about 80/20, reproducibly."""
    bronze = load_bronze(spark, root).select("taxi_type", "pickup_ts", "pickup_location_id", "total_amount")
    return sampling.split_parts(bronze, 0.2, seed=42)


def stratified_trip_sample(spark: SparkSession, root: str) -> DataFrame:
    """Exact-size sample per fleet: 1% of yellow and 10% of green trips."""
    bronze = load_bronze(spark, root).select("taxi_type", "pickup_ts", "pickup_location_id", "total_amount")
    return sampling.exact_stratified_sample(bronze, "taxi_type", {"yellow": 0.01, "green": 0.1}, seed=42)


def trips_not_in_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Bronze trips matching no hold-out trip (zone 161, days 1-7 of a month)."""
    cols = ["taxi_type", "pickup_ts", "pickup_location_id", "total_amount"]
    bronze = load_bronze(spark, root).select(*cols)
    holdout = bronze.filter((F.col("pickup_location_id") == 161) & (F.dayofmonth("pickup_ts") <= 7))
    return sampling.set_difference(bronze, holdout, cols)


TRIPS_NOT_IN_HOLDOUT_SQL = f"""
WITH bronze AS ({BRONZE_SQL}),
h AS (SELECT DISTINCT taxi_type, pickup_ts, pickup_location_id, total_amount FROM bronze
      WHERE pickup_location_id = 161 AND day(pickup_ts) <= 7)
SELECT b.taxi_type, b.pickup_ts, b.pickup_location_id, b.total_amount FROM bronze b
WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.taxi_type IS NOT DISTINCT FROM b.taxi_type
  AND h.pickup_ts IS NOT DISTINCT FROM b.pickup_ts AND h.pickup_location_id IS NOT DISTINCT FROM b.pickup_location_id
  AND h.total_amount IS NOT DISTINCT FROM b.total_amount)
"""


def one_hot_trip_features(spark: SparkSession, root: str) -> DataFrame:
    """Design matrix for cost models: distance plus one-hot coded fleet, vendor and rate code.

    What each place of the feature list stands for is written beside it.
    """
    categories = ["taxi_type", "vendor_id", "rate_code_id"]
    bronze = load_bronze(spark, root).dropna(subset=["total_amount", "trip_distance", *categories])
    rows, positions = features.one_hot(bronze, ["trip_distance"], categories)
    positions.write.parquet(run_folder(spark, "one_hot_positions"))
    return rows.select("taxi_type", "pickup_ts", "vendor_id", "rate_code_id", F.col("total_amount").alias("label"), "features")


def _listed_sql(column: str) -> str:
    return (f"(SELECT coalesce(list(v ORDER BY n DESC, v), [])[:-2] FROM (SELECT {column} AS v, count(*) AS n "
            f"FROM b GROUP BY 1))")


ONE_HOT_TRIP_FEATURES_SQL = f"""
WITH b AS MATERIALIZED (SELECT * FROM ({BRONZE_SQL}) WHERE total_amount IS NOT NULL AND trip_distance IS NOT NULL
                        AND vendor_id IS NOT NULL AND rate_code_id IS NOT NULL),
l AS (SELECT {_listed_sql("taxi_type")} AS t, {_listed_sql("vendor_id")} AS v, {_listed_sql("rate_code_id")} AS r)
SELECT taxi_type, pickup_ts, vendor_id, rate_code_id, total_amount AS label,
       [trip_distance] || list_transform(t, lambda x: CAST(x = taxi_type AS DOUBLE))
         || list_transform(v, lambda x: CAST(x = vendor_id AS DOUBLE))
         || list_transform(r, lambda x: CAST(x = rate_code_id AS DOUBLE)) AS features
FROM b, l
"""


def fleet_fare_distribution_test(spark: SparkSession, root: str) -> DataFrame:
    """Kolmogorov-Smirnov test of whether both fleets' fares follow the same distribution."""
    found = statistics.distribution_gap(load_bronze(spark, root), "taxi_type", "fare_amount", "yellow", "green")
    return spark.createDataFrame([found], "n_yellow bigint, n_green bigint, statistic double, p_value double")


# The p-value's series has no closed form; the first hundred terms are exact for statistics that are not close to 0.
FLEET_FARE_DISTRIBUTION_TEST_SQL = f"""
WITH v AS (SELECT fare_amount AS x, count(*) FILTER (WHERE taxi_type = 'yellow') AS y,
                  count(*) FILTER (WHERE taxi_type = 'green') AS g
           FROM ({BRONZE_SQL}) WHERE fare_amount IS NOT NULL GROUP BY 1),
n AS (SELECT CAST(sum(y) AS BIGINT) AS n_yellow, CAST(sum(g) AS BIGINT) AS n_green FROM v),
d AS (SELECT max(abs(s.y / n_yellow - s.g / n_green)) AS statistic
      FROM (SELECT sum(y) OVER (ORDER BY x) AS y, sum(g) OVER (ORDER BY x) AS g FROM v) s, n)
SELECT n_yellow, n_green, statistic,
       (SELECT 2 * sum((-1) ^ (i - 1) * exp(-2 * i * i * statistic ^ 2 * n_yellow * n_green / (n_yellow + n_green)))
        FROM range(1, 101) r(i)) AS p_value
FROM n, d
"""


def monthly_fare_interval(spark: SparkSession, root: str) -> DataFrame:
    """Mean fare per pickup month with its 95% bootstrap interval."""
    fares = sampling.resampled_means(load_bronze(spark, root), ["pickup_year", "pickup_month"], "fare_amount")
    return fares.select("pickup_year", "pickup_month", F.col("rows_count").alias("trips_count"),
                        F.col("mean").alias("avg_fare"), "low", "high")


def zone_pickup_rhythm(spark: SparkSession, root: str) -> DataFrame:
    """How strongly each pickup zone's demand swings with the day and with the week."""
    found = rhythm.weekly_rhythm(load_bronze(spark, root), "pickup_location_id", "pickup_ts",
                                 f"{FIRST_YEAR}-01-01", f"{LAST_YEAR}-12-31")
    return found.select("pickup_location_id", F.col("per_hour").alias("trips_per_hour"), "daily_swing", "weekly_swing")


ZONE_PICKUP_RHYTHM_SQL = f"""
WITH c AS (SELECT pickup_location_id, (isodow(pickup_ts) - 1) * 24 + hour(pickup_ts) AS h, count(*) AS n
           FROM ({BRONZE_SQL}) GROUP BY 1, 2),
x AS (SELECT pickup_location_id, h, n / CASE WHEN h // 24 IN (2, 3, 4) THEN 105 ELSE 104 END AS x FROM c),
s AS (SELECT pickup_location_id, sum(x) / 168 AS trips_per_hour,
             sqrt(sum(x * cos(2 * pi() * 7 * h / 168)) ^ 2 + sum(x * sin(2 * pi() * 7 * h / 168)) ^ 2) / 84 AS d,
             sqrt(sum(x * cos(2 * pi() * h / 168)) ^ 2 + sum(x * sin(2 * pi() * h / 168)) ^ 2) / 84 AS w
      FROM x GROUP BY 1)
SELECT pickup_location_id, trips_per_hour, CASE WHEN d < 1e-9 THEN 0 ELSE d END AS daily_swing,
       CASE WHEN w < 1e-9 THEN 0 ELSE w END AS weekly_swing FROM s
"""


def forecast_zone_demand(spark: SparkSession, root: str) -> DataFrame:
    """Trips per pickup zone and day of the latest known month beside what was forecast for them before it began.

    The forecast for the month after it, learned from all trips, is written beside.
    """
    counts = cut_lineage(forecast.daily_counts(load_bronze(spark, root), "pickup_location_id", "pickup_ts"))
    known, following = dt.date(LAST_YEAR, 12, 1), dt.date(LAST_YEAR + 1, 1, 1)
    ahead = forecast.forecast_days(counts, "pickup_location_id", following, dt.date(LAST_YEAR + 1, 1, 31))
    ahead.write.parquet(run_folder(spark, "forecast_zone_demand"))
    found = forecast.forecast_days(counts, "pickup_location_id", known, following - dt.timedelta(days=1))
    return found.join(counts, ["pickup_location_id", "day"], "left").select(
        "pickup_location_id", F.col("day").alias("pickup_date"), F.coalesce("n", F.lit(0)).alias("trips_count"), "forecast")


FORECAST_ZONE_DEMAND_SQL = f"""
WITH c AS (SELECT pickup_location_id AS z, CAST(pickup_ts AS DATE) AS day, count(*) AS n
           FROM ({BRONZE_SQL}) WHERE pickup_location_id IS NOT NULL GROUP BY 1, 2),
d AS (SELECT z, CAST(t AS DATE) AS day FROM (SELECT DISTINCT z FROM c WHERE day < DATE '2021-12-01'),
      generate_series(DATE '2021-12-01', DATE '2021-12-31', INTERVAL 1 DAY) s(t))
SELECT d.z AS pickup_location_id, d.day AS pickup_date, coalesce(any_value(now.n), 0) AS trips_count,
       coalesce(sum(past.n), 0) / 8 AS forecast
FROM d LEFT JOIN c now ON now.z = d.z AND now.day = d.day
LEFT JOIN c past ON past.z = d.z AND past.day >= DATE '2021-10-06' AND past.day < DATE '2021-12-01'
                AND isodow(past.day) = isodow(d.day)
GROUP BY 1, 2
"""
