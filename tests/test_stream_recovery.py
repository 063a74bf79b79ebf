"""Streams that stop and go on: each job runs on some of its files, then again after more have landed."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterline.functions.distributions import student_t_two_sided, welch_test
from meterline.operators.bronze import build_bronze
from meterline.plans import streams
from meterline.sources.trips import FLEETS
from meterline.streaming.runner import stream_files


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


def _land(df, path, part):
    df.filter(F.pmod(F.xxhash64(*df.columns), F.lit(2)) == part).coalesce(1).write.mode("append").parquet(path)


def _bronze(spark, small, folder, part):
    found = {}
    for fleet in FLEETS:
        raw = spark.read.parquet(f"{small}/{fleet.file_stem()}.parquet")
        _land(raw, f"{folder}/{fleet.name}", part)
        found[fleet.name] = stream_files(spark, f"{folder}/{fleet.name}", raw.schema, files_per_batch=1)
    return found, build_bronze(found)


def test_blocked_words_are_counted_once_over_a_restart(spark, folder):
    docs = spark.createDataFrame([("x a",), ("x y",), ("b x",), ("c",), ("y z",)], "text string")
    for part in (0, 1):
        _land(docs, f"{folder}/in", part)
        lines = stream_files(spark, f"{folder}/in", docs.schema, files_per_batch=1)
        counts = streams.blocklist_counts(spark, lines, ["a", "b", "c"], f"{folder}/job")
    assert {r["word"]: r["count"] for r in counts.collect()} == {"x": 3, "y": 2, "z": 1}


def test_trip_ingest_appends_once_over_a_restart(spark, small, folder):
    for part in (0, 1):
        found, _ = _bronze(spark, small, folder, part)
        bronze = streams.ingest_trips(spark, found, f"{folder}/job")
    whole = streams.stream_trip_file_ingest(spark, small)
    assert bronze.count() == whole.count() and bronze.exceptAll(whole).count() == 0


def test_models_go_on_from_their_stored_state(spark, small, folder):
    for part in (0, 1):
        _, bronze = _bronze(spark, small, folder, part)
        line = streams.fare_line(spark, bronze, f"{folder}/line")
        centres = streams.pickup_centres(spark, bronze, f"{folder}/centres")
        tests = streams.fleet_ab_test(spark, bronze, f"{folder}/tests")
    last = line.orderBy(F.desc("batch_id")).first()
    whole = streams.stream_online_fare_regression(spark, small).orderBy(F.desc("batch_id")).first()
    assert last.n_seen == whole.n_seen and last.slope == pytest.approx(whole.slope)
    assert centres.select("batch_id").distinct().count() == line.count() > 1
    assert centres.filter("weight > 0").count() > 0
    once = streams.stream_fleet_ab_test(spark, small).first()
    assert tests.orderBy(F.desc("batch_id")).first().n_yellow == once.n_yellow
    assert tests.orderBy(F.desc("batch_id")).first().p_value == pytest.approx(once.p_value)


DAY = dt.datetime(2024, 1, 1)


def _events(spark, hours):
    return spark.createDataFrame([(u, DAY + dt.timedelta(hours=h)) for u, h in hours], "user_id long, ts timestamp_ntz")


def _sessions(rows):
    return sorted((r.user_id, (r.session_start - DAY).total_seconds() / 3600, r.num_events) for r in rows)


def test_sessions_are_reported_once_when_they_expire(spark, folder):
    events = _events(spark, [(1, 0.0), (1, 9.0), (1, 19.0), (2, 1.0), (1, 40.0), (2, 2.0)])  # 9 to 19 is exactly the gap
    reported = []
    for some in (events.filter("ts < '2024-01-01 20:00'"), events.filter("ts >= '2024-01-01 20:00'")):
        some.coalesce(1).write.mode("append").parquet(f"{folder}/in")
        streams.report_sessions(stream_files(spark, f"{folder}/in", events.schema), "10 hours", f"{folder}/job")
        reported.append(_sessions(spark.read.parquet(f"{folder}/job/sessions").collect()))
    assert reported == [[(1, 0.0, 2), (2, 1.0, 2)], [(1, 0.0, 2), (1, 19.0, 1), (2, 1.0, 2)]]
    whole = streams.user_sessions(spark, events, "10 hours", f"{folder}/whole")
    assert _sessions(whole.collect()) == [(1, 0.0, 2), (1, 19.0, 1), (1, 40.0, 1), (2, 1.0, 2)]


def test_finished_sessions_leave_the_state(spark, folder):
    held = []
    for day in range(8):  # forty new users a day, who never come back
        _events(spark, [(100 * day + u, 24.0 * day + u / 10) for u in range(40)]).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        progress = streams.report_sessions(stream_files(spark, f"{folder}/in", "user_id long, ts timestamp_ntz"), "10 hours",
                                           f"{folder}/job")
        held.append(progress[-1]["stateOperators"][0]["numRowsTotal"])
    assert max(held) == 40
    assert spark.read.parquet(f"{folder}/job/sessions").distinct().count() == 7 * 40


def test_no_events_give_no_sessions(spark, folder):
    assert streams.user_sessions(spark, _events(spark, [(1, 0.0)]).limit(0), "10 hours", folder).count() == 0


def test_p_values_match_known_quantiles(spark):
    assert student_t_two_sided(spark, 2.228138852, 10) == pytest.approx(0.05, abs=1e-8)
    assert student_t_two_sided(spark, -12.70620474, 1) == pytest.approx(0.05, abs=1e-8)
    assert student_t_two_sided(spark, 0.0, 7) == pytest.approx(1.0)
    assert welch_test(spark, 1, 2.0, 0.0, 9, 1.0, 3.0) == (None, None, None)
