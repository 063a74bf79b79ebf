"""Jobs on empty tables, and on values that are rare but allowed; the rows are made up for the tests."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from meterline.operators import analytics, features, statistics
from meterline.operators.graph import connected_components
from meterline.operators.json_properties import properties
from meterline.operators.sequences import frequent_sequences
from meterline.plans import analysis, models, streams
from tests.conftest import TABLES


@pytest.fixture(scope="module")
def empty(spark, small, scratch):
    for name in TABLES:
        spark.read.parquet(f"{small}/{name}.parquet").filter(F.lit(False)).coalesce(1).write.parquet(f"{scratch}/empty/{name}.parquet")
    return f"{scratch}/empty"


JOBS = [
    streams.stream_gold_upkeep, streams.stream_fleet_ab_test, streams.stream_user_sessions, streams.stream_card_payment_prediction,
    analysis.embedding_pca_variance, analysis.monthly_fare_interval, analysis.zone_pickup_rhythm,
    models.embedding_near_pairs, models.nearest_embeddings, models.frequent_part_sets, models.similar_parts,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_empty_tables_give_no_rows(spark, small, empty, job):
    found = job(spark, empty)
    assert found.count() == 0 and found.columns


def test_distances_with_three_decimals_keep_their_mean(spark):
    distances = [0.004, 0.004, 0.004, 0.014]
    trips = spark.createDataFrame([("yellow", d, 1.0) for d in distances], "taxi_type string, trip_distance double, total_amount double")
    mean = sum(distances) / 4
    daily = analytics.daily_trip_summary(trips.withColumn("pickup_ts", F.expr("timestamp_ntz'2021-01-01 00:00:00'"))).first()
    assert daily["avg_distance"] == pytest.approx(mean, rel=1e-12)
    summary = statistics.measure_summary(trips, "taxi_type", ["trip_distance"]).first()
    assert (summary["mean"], summary["l1"]) == pytest.approx((mean, 4 * mean), rel=1e-12)
    assert features.column_stats(trips, ["trip_distance"])["trip_distance"][0] == pytest.approx(mean, rel=1e-12)
    filled = features.impute_means(trips.unionByName(trips.limit(1).withColumn("trip_distance", F.lit(None).cast("double"))),
                                   ["trip_distance"], [])
    assert sorted(r[0] for r in filled.collect())[3] == pytest.approx(mean, rel=1e-12)


def test_properties_too_large_for_a_double_or_with_broken_names():
    huge = "9" * 400
    assert properties(f'{{"a": {huge}, "b": -{huge}, "c": 1}}') == [
        {"path": "a", "number": math.inf}, {"path": "b", "number": -math.inf}, {"path": "c", "number": 1.0}]
    assert properties('{"x": {"\\ud800": 2}}') == [{"path": "x.�", "number": 2.0}]


def test_components_of_chains_and_rings(spark):
    chain = [(i + 1, i) if i % 3 else (i, i + 1) for i in range(70)]
    edges = spark.createDataFrame(chain + [(100, 101), (101, 102), (102, 100), (200, 200)], "src int, dst int")
    assert dict(connected_components(edges).collect()) == {**{i: 0 for i in range(71)}, 100: 100, 101: 100, 102: 100}
    assert connected_components(edges.limit(0)).count() == 0


def test_sequences_of_repeated_rows_and_one_busy_user(spark):
    rows = [(1, "a", 1), (1, "a", 1), (1, "b", 2), (2, "b", 1), (2, "a", 2), (2, "a", 3), (3, None, 1), (None, "a", 1)]
    rows += [(4, "ab"[i % 2], i) for i in range(500)]
    table = spark.createDataFrame(rows, "user int, kind string, at int")
    found = {"".join(r["sequence"]): r["freq"] for r in frequent_sequences(table, "user", "kind", ["at"], 0.6, 3).collect()}
    assert found == {"a": 3, "b": 3, "aa": 3, "ab": 2, "ba": 2, "aab": 2, "baa": 2}
