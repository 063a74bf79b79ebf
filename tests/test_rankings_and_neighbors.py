"""Recommendation quality, nearest neighbours and calibrated scores against plain computations, on rows made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline.operators import neighbors
from meterline.operators.cooccurrence import similar_items
from meterline.plans import models
from tests.oracle import assert_matches_sql, duck


def _quality(relevant, suggested, k):
    precision, gain = [], []
    for user, items in relevant.items():
        first = suggested.get(user, [])[:k]
        precision.append(len(items & set(first)) / k)
        best = sum(1 / math.log2(i + 2) for i in range(min(k, len(items))))
        gain.append(sum(1 / math.log2(i + 2) for i, item in enumerate(first) if item in items) / best)
    return np.mean(precision), np.mean(gain)


def test_recommendations_are_judged_on_orders_they_did_not_see(spark):
    """Two groups of customers buy from their own half of the parts, so the model can know what comes next."""
    rng = np.random.default_rng(1)
    rows, orders = [], {}
    for order in range(1200):
        customer = int(rng.integers(0, 80))
        parts = rng.choice(12, 5, replace=False) + 12 * (customer % 2)
        orders.setdefault(customer, []).append((order // 300, order, {int(p) for p in parts}))
        rows += [(customer, int(p), order, order // 300) for p in parts]
    rows += [(500, 1, 5000, 1), (501, 2, 5001, None)]  # one order, and one without a day
    got = {r["k"]: r for r in models.judge_recommendations(
        spark.createDataFrame(rows, "customer int, part int, order long, day int")).collect()}
    held = {c: max(own)[2] for c, own in orders.items() if len(own) > 1}
    seen = [p for c, own in orders.items() for o in own for p in o[2] if c not in held or o != max(own)] + [1]
    popular = sorted(set(seen), key=lambda p: (-seen.count(p), p))[:5]
    for k in (1, 3, 5):
        assert got[k]["customers"] == len(held)
        assert (got[k]["popular_precision"], got[k]["popular_ndcg"]) == pytest.approx(_quality(held, dict.fromkeys(held, popular), k))
        assert got[k]["model_precision"] > 1.3 * got[k]["popular_precision"]
    none = models.judge_recommendations(spark.createDataFrame([], "customer int, part int, order long, day int")).collect()
    assert [tuple(r) for r in none] == [(k, 0, None, None, None, None) for k in (1, 3, 5)]


def _recall(rows, vectors, k):
    apart = np.sqrt(((vectors[:, None] - vectors[None]) ** 2).sum(2))
    np.fill_diagonal(apart, np.inf)
    limit = np.sort(apart, axis=1)[:, k - 1]
    assert all(r["distance"] == pytest.approx(apart[r["id"], r["neighbor"]], abs=1e-9) for r in rows)
    assert len({(r["id"], r["neighbor"]) for r in rows}) == len({(r["id"], r["rank"]) for r in rows}) == k * len(vectors)
    return np.mean([r["distance"] <= limit[r["id"]] + 1e-9 for r in rows])


def test_nearest_neighbors_of_groups_and_scattered_vectors(spark, monkeypatch):
    needed, most = [], neighbors._lists_needed
    monkeypatch.setattr(neighbors, "_lists_needed", lambda *a: needed.append(most(*a)) or needed[-1])
    rng = np.random.default_rng(2)
    grouped = np.repeat(5 * rng.standard_normal((60, 8)), 10, axis=0) + 0.1 * rng.standard_normal((600, 8))
    grouped[::3] = grouped[0] + 0.01 * rng.standard_normal((200, 8))  # a third of all rows are near copies
    grouped[:150:3] = grouped[0]  # and some are equal
    scattered = rng.standard_normal((600, 8))
    for vectors in (grouped, scattered):
        vectors = vectors.astype("f4").astype(float)
        table = spark.createDataFrame(list(enumerate(vectors.tolist())), "id long, v array<float>")
        assert _recall(neighbors.nearest_neighbors(table, 2, listed=20).collect(), vectors, 2) >= 0.9
    assert needed[0] <= 10 < 30 == math.ceil(600 / 20)  # groups need few lists


def test_few_or_no_vectors_to_be_near(spark):
    found = lambda rows: sorted(tuple(r) for r in neighbors.nearest_neighbors(spark.createDataFrame(rows, "id long, v array<float>")).collect())
    assert found([]) == found([(1, [1.0])]) == []
    assert found([(1, [1.0]), (2, [4.0])]) == [(1, 1, 2, 3.0), (2, 1, 1, 3.0)]
    assert found([(1, [1.0]), (2, [1.0]), (3, [1.0])]) == [(1, 1, 2, 0.0), (1, 2, 3, 0.0), (2, 1, 1, 0.0), (2, 2, 3, 0.0),
                                                            (3, 1, 1, 0.0), (3, 2, 2, 0.0)]


def test_odd_vectors_have_no_neighbors(spark, odd):
    usable = duck(odd).execute("SELECT vec_id FROM embeddings WHERE len([x for x in embedding if isfinite(x)]) = 64").fetchall()
    found = models.nearest_embeddings(spark, odd).groupBy("vec_id").count().collect()
    assert {r["vec_id"]: r["count"] for r in found} == {i: 2 for i, in usable}


def test_calibrated_scores_are_monotone_and_closer_to_the_truth(spark, medium):
    rows = models.calibrate_card_payment(spark, medium).toPandas()
    assert len(rows) == models.classify_card_payment_linear(spark, medium).first()["test_rows"]
    assert rows["card_probability"].between(0, 1).all() and rows["raw_score"].between(0, 1).all()
    ordered = rows.sort_values("raw_score")
    assert (ordered["card_probability"].diff().dropna() >= 0).all()
    assert rows.groupby("raw_score")["card_probability"].nunique().max() == 1
    error = lambda column: ((rows[column] - rows["label"]) ** 2).mean()
    assert error("card_probability") < error("raw_score")


def test_calibration_of_no_trips(spark, medium, tmp_path):
    for name in ("yellow_trips", "green_trips"):
        spark.read.parquet(f"{medium}/{name}.parquet").filter(F.lit(False)).write.parquet(f"{tmp_path}/{name}.parquet")
    assert models.calibrate_card_payment(spark, str(tmp_path)).count() == 0


def test_similar_items_within_the_error_bound(spark):
    """Common items are sampled here, as ``shared`` is small; 400 sampled baskets are 20% off in one case of 16,000."""
    rng = np.random.default_rng(3)
    often = np.array([0.5] * 6 + [0.02] * 10)
    held = rng.random((20_000, 16)) < often
    held[:, 1] |= held[:, 0] & (rng.random(20_000) < 0.8)
    held[:, 12] = held[:, 11]
    rows = [(int(b), int(i)) for b, i in zip(*held.nonzero())]
    table = spark.createDataFrame(rows + rows[:500] + [(1, None), (None, 1)], "basket long, item long")
    got = {(r["a"], r["b"]): r["similarity"] for r in similar_items(table, "basket", "item", 0.4, shared=400).collect()}
    sizes = held.sum(0)
    exact = {(a, b): (held[:, a] & held[:, b]).sum() / math.sqrt(sizes[a] * sizes[b]) for a in range(16) for b in range(a + 1, 16)}
    assert all(abs(s / exact[p] - 1) <= 0.2 for p, s in got.items())
    assert {p for p, s in exact.items() if s >= 0.5} <= set(got) and got[11, 12] == 1.0
    assert any(abs(s - exact[p]) > 1e-9 for p, s in got.items())  # some were sampled


def test_similar_parts_match_sql(spark, small, odd):
    for root in (small, odd):
        assert_matches_sql(models.similar_parts(spark, root), root, models.SIMILAR_PARTS_SQL)
