"""Distribution tests, bootstrap intervals, rhythms and waiting times against NumPy, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline.functions.distributions import kolmogorov_tail
from meterline.operators.ordering import running_totals
from meterline.operators.rhythm import weekly_rhythm
from meterline.operators.statistics import distribution_gap
from meterline.operators.survival import return_quantiles, waiting_times


def test_kolmogorov_tail_at_known_points():
    assert kolmogorov_tail(1.3580986) == pytest.approx(0.05, abs=1e-6)
    assert kolmogorov_tail(0.8275736) == pytest.approx(0.5, abs=1e-6)
    assert kolmogorov_tail(1 - 1e-12) == pytest.approx(kolmogorov_tail(1 + 1e-12), abs=1e-10)
    assert kolmogorov_tail(0.0) == 1.0 and kolmogorov_tail(0.05) == pytest.approx(1.0)


def test_gap_between_distributions_with_ties(spark):
    rows = [("a", v) for v in [1.0, 1.0, 2.0, 5.0, None]] + [("b", v) for v in [1.0, 2.0, 2.0, 2.0, 9.0]] + [("c", 0.0)]
    table = spark.createDataFrame(rows, "fleet string, fare double")
    found = distribution_gap(table, "fleet", "fare", "a", "b")
    assert found[:2] == (4, 5) and found[2] == pytest.approx(0.5 - 0.2)
    assert distribution_gap(table, "fleet", "fare", "b", "a")[2:] == found[2:]
    assert distribution_gap(table, "fleet", "fare", "a", "none") == (4, 0, None, None)


def test_running_totals(spark):
    table = spark.range(1000).select(F.col("id").alias("x"), (F.col("id") % 7).alias("n"), F.lit(1).alias("one")).repartition(5)
    got = sorted(tuple(r) for r in running_totals(table, "x", ["n", "one"]).collect())
    assert got == [(i, int(s), i + 1) for i, s in enumerate(np.cumsum(np.arange(1000) % 7))]


def test_rhythm_of_a_wave(spark):
    monday = dt.datetime(2021, 1, 4)
    rows = [("day", monday + dt.timedelta(hours=h)) for h in range(168) for _ in range(round(10 + 6 * math.cos(2 * math.pi * h / 24)))]
    rows += [("even", monday + dt.timedelta(hours=h)) for h in range(168)]
    table = spark.createDataFrame(rows, "zone string, ts timestamp_ntz")
    got = {r["zone"]: r for r in weekly_rhythm(table, "zone", "ts", "2021-01-04", "2021-01-10").collect()}
    assert got["day"]["daily_swing"] == pytest.approx(6, abs=0.2) and got["day"]["weekly_swing"] == 0
    assert tuple(got["even"])[1:] == (1.0, 0.0, 0.0)


def _best_fit(waits):
    """(constant per kind, spread) that make the waits most likely, by bisection of the likelihood's slope."""
    kinds = sorted({k for k, _, back in waits if back})
    data = {k: np.array([(h, back) for own, h, back in waits if own == k], float).T for k in kinds}
    returned = sum(b.sum() for _, b in data.values())

    def slope(power):
        logs = sum((np.log(h) * b).sum() for h, b in data.values())
        means = sum(b.sum() * (h**power * np.log(h)).sum() / (h**power).sum() for h, b in data.values())
        return returned / power + logs - means

    low, high = 1e-3, 100.0
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if slope(middle) > 0 else (low, middle)
    return {k: math.log((h**low).sum() / b.sum()) / low for k, (h, b) in data.items()}, 1 / low


def test_waiting_times_and_return_quantiles(spark):
    start, rng = dt.datetime(2024, 1, 1), np.random.default_rng(2)
    rows = [(int(u), start + dt.timedelta(minutes=int(m)), k) for u, m, k in
            zip(rng.integers(0, 12, 400), rng.integers(0, 30_000, 400), rng.choice(["view", "buy"], 400))]
    rows += rows[:20] + [(99, start + dt.timedelta(days=3), "left"), (1, None, "view"), (None, start, "view"), (2, start, None)]
    whole = [r for r in rows if None not in r]
    end = max(ts for _, ts, _ in whole)
    want = []
    for user, ts, kind in whole:
        later = [t for u, t, _ in whole if u == user and t > ts]
        hours = ((min(later) if later else end) - ts).total_seconds() / 3600
        want += [(kind, pytest.approx(hours), bool(later))] if hours else []
    waits = waiting_times(spark.createDataFrame(rows, "user_id long, ts timestamp_ntz, event_type string"))
    got = sorted((tuple(r) for r in waits.collect()), key=lambda r: (r[0], r[2], r[1]))
    assert got == sorted(want, key=lambda r: (r[0], r[2], r[1].expected))
    constants, spread = _best_fit(got)
    for r in return_quantiles(waits, {"half": 0.5}).collect():
        assert (r["n_returned"], r["n_censored"]) == tuple(sum(g[0] == r["event_type"] and g[2] == b for g in got) for b in (True, False))
        if r["event_type"] == "left":
            assert r["half"] is None
        else:
            assert r["half"] == pytest.approx(math.exp(constants[r["event_type"]]) * math.log(2) ** spread, rel=1e-4)


def test_one_kind_or_no_events(spark):
    schema = "user_id long, ts timestamp_ntz, event_type string"
    assert return_quantiles(waiting_times(spark.createDataFrame([], schema)), {"half": 0.5}).count() == 0
    start = dt.datetime(2024, 1, 1)
    waits = waiting_times(spark.createDataFrame([(1, start + dt.timedelta(hours=h * h), "view") for h in range(20)], schema))
    constants, spread = _best_fit([tuple(r) for r in waits.collect()])
    found = return_quantiles(waits, {"half": 0.5}).first()["half"]
    assert found == pytest.approx(math.exp(constants["view"]) * math.log(2) ** spread, rel=1e-4)
