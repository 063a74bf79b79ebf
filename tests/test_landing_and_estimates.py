"""Landing of files, estimates within their error, log lines from a topic, shared views and plain file formats."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np

from meterline.plans import reports, streams
from meterline.plans.trips import BRONZE_SQL
from meterline.sources import catalog, files
from tests.oracle import duck


def test_duration_quantiles_are_near_the_exact_ones(spark, medium):
    trips = duck(medium).execute(f"""
        SELECT taxi_type, pickup_year, pickup_month, epoch_us(dropoff_ts) - epoch_us(pickup_ts) AS micros
        FROM ({BRONZE_SQL}) WHERE dropoff_ts IS NOT NULL""").df()
    groups = {k: np.sort(g.to_numpy() // 1_000_000) for k, g in trips.groupby(["taxi_type", "pickup_year", "pickup_month"])["micros"]}
    found = reports.trip_duration_quantiles(spark, medium).collect()
    assert len(found) == len(groups)
    for r in found:
        seconds = groups[r["taxi_type"], r["pickup_year"], r["pickup_month"]]
        assert r["n"] == len(seconds)
        for share, value in ((0.5, r["median_s"]), (0.9, r["p90_s"])):
            first, last = np.searchsorted(seconds, value) + 1, np.searchsorted(seconds, value, "right")
            assert first <= last  # a value of the group
            assert first - 1 <= (share + 0.01) * len(seconds) and last + 1 >= (share - 0.01) * len(seconds)


def test_route_estimates_are_near_the_exact_counts(spark, medium):
    exact = dict(((y, m), n) for y, m, n in duck(medium).execute(f"""
        SELECT pickup_year, pickup_month, count(DISTINCT (pickup_location_id, dropoff_location_id)) FROM ({BRONZE_SQL})
        WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL GROUP BY 1, 2""").fetchall())
    found = {(r[0], r[1]): r[2] for r in reports.approx_distinct_routes(spark, medium).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] / n - 1) <= 0.05 for k, n in exact.items())


def test_topic_lines_are_counted_per_trip_file(spark, small):
    lines = [r[0] for r in duck(small).execute("SELECT value FROM access_lines").fetchall()]
    named = Counter(m[1] for m in (re.search(r'"[A-Z]+ \S*?([a-z]+_tripdata_\d{4}-\d{2})\.parquet\S* HTTP', line) for line in lines) if m)
    found = {r["trip_file"]: r["requests"] for r in streams.kafka_trip_lines(spark, small).collect()}
    assert found.keys() <= named.keys() and sum(found.values()) >= 0.9 * sum(named.values())
    assert all(n <= named[name] for name, n in found.items())


def test_shared_views_are_seen_by_other_sessions(spark):
    catalog.shared_view(spark.range(3), "three_rows")
    assert spark.newSession().table("global_temp.three_rows").count() == 3


def test_plain_json_delimited_text_and_lines(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"a": {"b": 1}}\n{"c": "x"}\n')
    found = files.read_json(spark, f"{tmp_path}/a.json")
    assert found.select("a.b", "c").collect() == [(1, None), (None, "x")]
    (tmp_path / "a.csv").write_text("n;s\n1;x\n2;\n")
    assert files.read_csv(spark, f"{tmp_path}/a.csv", sep=";").collect() == [(1, "x"), (2, None)]
    (tmp_path / "a.txt").write_text("ann, 3\nbob, many\n")
    schema = spark.createDataFrame([], "name string, n int").schema
    assert files.parse_text(spark, f"{tmp_path}/a.txt", schema).collect() == [("ann", 3), ("bob", None)]
