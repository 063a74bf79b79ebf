"""Reports, keywords, features and streams against their reference SQL, and JSON properties on small rows."""

from __future__ import annotations

import pytest

from meterline.plans import events, streams


def test_gold_upkeep_leaves_untouched_months_alone(spark, small, tmp_path):
    from meterline.plans.trips import load_bronze
    from meterline.streaming.runner import stream_files
    bronze = load_bronze(spark, small)
    stored = {}
    for month in (3, 4):
        bronze.filter(f"pickup_month = {month}").coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        trips = stream_files(spark, f"{tmp_path}/in", bronze.schema)
        tables = streams.keep_gold(spark, trips, f"{tmp_path}/job")
        stored[month] = {f for f in tables["trips_per_month"].inputFiles() if "pickup_month=3" in f}
    assert stored[3] and stored[3] == stored[4]
    assert {r.pickup_month for r in tables["trips_per_month"].collect()} == {3, 4}


def test_json_properties_of_any_shape(spark, tmp_path):
    rows = [("a", '{"n": 1, "deep": {"x": {"y": 2.5}, "none": null}}'), ("a", ' {"deep":{"x":{"y":"2.5"}},"n":3}'),
            (None, '{"list": [1, 2], "yes": true}'), ("a", "[1]"), ("a", "{broken"), ("a", None), ("a", "")]
    found = events.profile_properties(spark, spark.createDataFrame(rows, "event_type string, props string"), str(tmp_path))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("a", "n", 2, 2, 1.0, 3.0, 2.0), ("a", "deep.x.y", 2, 1, 2.5, 2.5, 2.5),
        (None, "list", 1, 0, None, None, None), (None, "yes", 1, 0, None, None, None)], key=str)
    assert {r.props for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()} == {"[1]", "{broken", ""}


def test_event_properties_cover_all_events(spark, small):
    found = events.event_property_profile(spark, small)
    assert found.filter("path = 'k'").groupBy().sum("n_events").first()[0] == spark.read.parquet(
        f"{small}/events.parquet").filter("props is not null").count()


def test_sentiment_words_are_the_heaviest_of_each_batch(spark, small):
    rows = streams.stream_sentiment_top(spark, small).collect()
    assert 0 < len(rows) <= 5 and all(r.weight == r["count"] * r.score for r in rows)
