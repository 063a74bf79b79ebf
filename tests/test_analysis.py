import math

import numpy as np
import pytest

from meterline.plans import analysis
from meterline.plans.trips import BRONZE_SQL
from tests.oracle import assert_matches_sql, duck, rows_of_spark

CASES = [
    (analysis.encode_trip_categories, analysis.ENCODE_TRIP_CATEGORIES_SQL),
    (analysis.distance_buckets, analysis.DISTANCE_BUCKETS_SQL),
    (analysis.standardize_trip_measures, analysis.STANDARDIZE_TRIP_MEASURES_SQL),
    (analysis.impute_trip_measures, analysis.IMPUTE_TRIP_MEASURES_SQL),
    (analysis.assemble_trip_features, analysis.ASSEMBLE_TRIP_FEATURES_SQL),
    (analysis.polynomial_trip_features, analysis.POLYNOMIAL_TRIP_FEATURES_SQL),
    (analysis.trip_column_summary, analysis.TRIP_COLUMN_SUMMARY_SQL),
    (analysis.distance_kernel_density, analysis.DISTANCE_KERNEL_DENSITY_SQL),
    (analysis.trips_not_in_holdout, analysis.TRIPS_NOT_IN_HOLDOUT_SQL),
    (analysis.fleet_fare_distribution_test, analysis.FLEET_FARE_DISTRIBUTION_TEST_SQL),
    (analysis.zone_pickup_rhythm, analysis.ZONE_PICKUP_RHYTHM_SQL),
    (analysis.forecast_zone_demand, analysis.FORECAST_ZONE_DEMAND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small, odd, job, sql):
    for root in (small, odd):
        assert_matches_sql(job(spark, root), root, sql, rel=1e-9)


def _bronze_frame(root):
    return duck(root).execute(BRONZE_SQL).df()


def test_correlation_against_pandas(spark, small):
    got = {(r.method, r.x, r.y): r.r for r in analysis.trip_correlation(spark, small).collect()}
    cols = ["trip_distance", "fare_amount", "tip_amount", "total_amount"]
    frame = _bronze_frame(small)[cols].dropna()
    for method in ("pearson", "spearman"):
        want = frame.corr(method=method)
        for i, a in enumerate(cols):
            for b in cols[i + 1:]:
                assert math.isclose(got[(method, a, b)], want.loc[a, b], rel_tol=1e-9)


def test_chi_square_matches_contingency(spark, small):
    frame = _bronze_frame(small)
    raw = duck(small).execute(
        "SELECT 'yellow' AS f, payment_type AS p FROM yellow_trips WHERE tpep_pickup_datetime >= '2020-01-01' "
        "AND tpep_pickup_datetime < '2022-01-01' AND payment_type IS NOT NULL UNION ALL "
        "SELECT 'green', CAST(payment_type AS BIGINT) FROM green_trips WHERE lpep_pickup_datetime >= '2020-01-01' "
        "AND lpep_pickup_datetime < '2022-01-01' AND payment_type IS NOT NULL").df()
    table = raw.groupby(["f", "p"]).size().unstack(fill_value=0).to_numpy().astype(float)
    expected = table.sum(1, keepdims=True) * table.sum(0, keepdims=True) / table.sum()
    stat = ((table - expected) ** 2 / expected).sum()
    row = analysis.fleet_payment_chi_square(spark, small).first()
    assert math.isclose(row.statistic, stat, rel_tol=1e-9)
    assert row.dof == (table.shape[0] - 1) * (table.shape[1] - 1)
    assert 0.0 <= row.p_value <= 1.0
    assert len(frame) > 0


def test_selection_marks_top_two(spark, small):
    rows = analysis.payment_chi_square_selection(spark, small).collect()
    assert sorted(r.feature for r in rows) == ["RatecodeID", "VendorID", "passenger_count", "pickup_hour"]
    top = sorted(rows, key=lambda r: (-r.statistic, r.feature))[:2]
    assert {r.feature for r in rows if r.selected} == {r.feature for r in top}


def test_embedding_gram_jobs(spark, small):
    emb = duck(small).execute("SELECT embedding FROM embeddings WHERE embedding IS NOT NULL").df()
    x = np.stack([np.asarray(v, dtype=np.float64) for v in emb.embedding if len(v) == 64 and all(e is not None for e in v)])
    cov = np.cov(x, rowvar=False)
    eig = np.sort(np.linalg.eigvalsh(cov))[::-1]
    got = analysis.embedding_pca_variance(spark, small).orderBy("component").collect()
    for r in got:
        assert math.isclose(r.eigenvalue, eig[r.component - 1], rel_tol=1e-7)
        assert math.isclose(r.explained, eig[r.component - 1] / np.trace(cov), rel_tol=1e-7)
    norms = np.linalg.norm(x, axis=0)
    cos = {(r.i, r.j): r.similarity for r in analysis.embedding_column_cosine(spark, small).collect()}
    assert len(cos) == 64 * 63 // 2
    for (i, j), s in list(cos.items())[:200]:
        assert math.isclose(s, x[:, i] @ x[:, j] / (norms[i] * norms[j]), rel_tol=1e-7, abs_tol=1e-12)


def test_sampling_laws(spark, small, medium):
    for root in (small, medium):
        frame = _bronze_frame(root)
        n = frame.groupby("taxi_type").size()
        sample = analysis.stratified_trip_sample(spark, root)
        got = {r.taxi_type: r.c for r in sample.groupBy("taxi_type").count().withColumnRenamed("count", "c").collect()}
        assert got["yellow"] == math.ceil(0.01 * n["yellow"])
        assert got["green"] == math.ceil(0.1 * n["green"])
        again = sorted(rows_of_spark(analysis.stratified_trip_sample(spark, root)), key=str)
        assert again == sorted(rows_of_spark(sample), key=str)
    parts = analysis.train_test_split_trips(spark, medium)
    counts = {r.part: r["count"] for r in parts.groupBy("part").count().collect()}
    share = counts["test"] / (counts["test"] + counts["train"])
    assert abs(share - 0.2) <= 0.01
    assert sorted(rows_of_spark(parts), key=str) == sorted(rows_of_spark(analysis.train_test_split_trips(spark, medium)), key=str)


def test_forecast_is_better_than_last_week(spark, medium):
    rows = analysis.forecast_zone_demand(spark, medium).toPandas()
    last_week = duck(medium).execute(f"""
        SELECT pickup_location_id, isodow(pickup_ts) AS weekday, count(*) AS guess FROM ({BRONZE_SQL})
        WHERE pickup_ts >= '2021-11-24' AND pickup_ts < '2021-12-01' GROUP BY 1, 2""").df()
    rows["weekday"] = [day.isoweekday() for day in rows["pickup_date"]]
    rows = rows.merge(last_week, "left", ["pickup_location_id", "weekday"]).fillna({"guess": 0})
    error = lambda column: ((rows[column] - rows["trips_count"]) ** 2).mean()
    assert error("forecast") < error("guess")
