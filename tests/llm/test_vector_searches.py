"""Clusters and hard negatives of vectors against brute force in NumPy, on rows made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline.llm import code_clusters, hard_negatives, queries

ODD_VECTORS = [None, [], [0.5] * 7, [float("nan")] * 8, [None] * 8, [float("inf")] * 8]


def _clusters(rows, count, rounds, scale):
    rows = sorted(rows, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    vectors = np.floor(np.array([v for _, v in rows], "f4").astype(float) * scale).astype(int)
    centroids = vectors[:count].copy()
    for turn in range(rounds + 1):
        apart = ((vectors[:, None] - centroids[None]) ** 2).sum(2)
        if turn < rounds:
            for c in set(apart.argmin(1)):
                mine = vectors[apart.argmin(1) == c]
                centroids[c] = mine.sum(0) // len(mine)
    return {k: (int(c), int(d)) for (k, _), c, d in zip(rows, apart.argmin(1), apart.min(1))}, centroids


def test_clusters_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(code_clusters, "CHUNK", 50)
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((300, 7)).tolist() + [[0.25] * 7] * 150  # a third of all rows are alike
    rows = list(enumerate(vectors))
    odd = [(1000 + i, v) for i, v in enumerate(ODD_VECTORS) if v is None or len(v) != 7]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("cluster", F.lit("mine"))
    members, clusters = code_clusters.cluster_vectors(table, count=6, rounds=4, dims=7)
    want, centroids = _clusters(rows, 6, 4, 64)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in members.collect()} == want
    found = {r["cluster"]: r for r in clusters.collect()}
    assert [found[c]["centroid"] for c in range(6)] == centroids.tolist()
    for c in range(6):
        distances = [d for own, d in want.values() if own == c]
        assert (found[c]["size"], found[c]["inertia"]) == (len(distances), sum(distances))


def test_clusters_of_few_equal_or_no_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    members, clusters = code_clusters.cluster_vectors(spark.createDataFrame([], schema))
    assert members.count() == clusters.count() == 0
    same = spark.createDataFrame([(i % 2, [1.0, 2.0]) for i in range(4)], schema)
    members, clusters = code_clusters.cluster_vectors(same, count=3, dims=2)
    assert sorted(tuple(r) for r in members.collect()) == [(0, 0, 0), (0, 0, 0), (1, 0, 0), (1, 0, 0)]
    assert {r["cluster"]: r["size"] for r in clusters.collect()} == {0: 4, 1: 0, 2: 0}


def test_components_beyond_exact_products_are_refused(spark):
    with pytest.raises(Exception, match="too large"):
        code_clusters.cluster_vectors(spark.createDataFrame([(1, [1e30] * 64)], "vec_id long, embedding array<double>"))


def test_cluster_query_counts_all_vectors(spark, small):
    rows = queries.embedding_clusters(spark, small).collect()
    table = spark.read.parquet(f"{small}/embeddings.parquet")
    want, centroids = _clusters([(r["vec_id"], r["embedding"]) for r in table.collect()], 16, 3, 64)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in rows} == want
    assert {r["inertia"] for r in rows} == {sum(d for _, d in want.values())}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    assert all(r["centroid_sha256"] == digests[r["cluster"]] for r in rows)


def _negatives(rows, anchors, least_percent):
    keys, labels = (np.array([r[i] for r in rows]) for i in range(2))
    vectors = np.floor(np.array([r[2] for r in rows], "f4").astype(float) * 256).astype(int)
    found = set()
    for n in np.flatnonzero(np.isin(keys, anchors)):
        scores = vectors @ vectors[n]
        order = [i for i in np.lexsort((keys, -scores)) if keys[i] != keys[n]]
        for p in [i for i in order if labels[i] == labels[n]][:5]:
            near = [i for i in order if labels[i] != labels[n]
                    and least_percent * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            found |= {tuple(map(int, (keys[n], keys[p], rank, keys[i], scores[p], scores[i])))
                      for rank, i in enumerate(near[:5], 1)}
    return found


@pytest.mark.parametrize("spread", [0.15, 3.0])  # within groups: near copies, or vectors in all directions
def test_hard_negatives_equal_brute_force(spark, spread):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((12, 8))
    vectors = centres[rng.integers(0, 12, 500)] + spread * rng.standard_normal((500, 8))
    vectors[::3] = vectors[0] + 0.02 * rng.standard_normal((len(vectors[::3]), 8))  # a third are near copies
    vectors[5:25] = vectors[5]  # equal scores
    rows = [(i, int(n), v) for i, (n, v) in enumerate(zip(rng.integers(0, 4, 500), vectors.tolist()))]
    odd = [(1000 + i, 1, v) for i, v in enumerate(ODD_VECTORS) if v is None or len(v) not in (0, 7)] + [(1100, None, [9.0] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<float>").withColumn("rank", F.lit(0))
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 11 == 0, bucket=32, first=3).collect()
    want = _negatives(rows, list(range(0, 500, 11)), 80)
    assert len(got) == len(want) > 100 and {tuple(r) for r in got} == want


def test_hard_negatives_of_short_vectors_and_empty_tables(spark):
    schema = "vec_id long, label int, embedding array<double>"
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    rows = [(1, 0, [1.0, 1.0]), (2, 0, [1.0]), (3, 1, [1.0, 0.0]), (3, 1, [1.0, 0.0]), (4, 1, []), (5, 1, [-1.0, 0.0])]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, schema), F.col("vec_id") == 1, scale=1)
    assert [tuple(r) for r in found.collect()] == [(1, 2, 1, 3, 1, 1)]


def test_search_sends_no_vectors_through_the_driver(spark):
    table = spark.createDataFrame([(i, i % 2, [float(i), 1.0]) for i in range(20)], "vec_id long, label int, embedding array<float>")
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") < 5, bucket=4)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join Inner, (stripe" in line]
    assert joins and all("strategy=merge" in line for line in joins)
