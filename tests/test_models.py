"""Model jobs: held-out quality bounds, and patterns and similar pairs against brute force."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from meterline.plans import models
from tests.oracle import assert_matches_sql, duck


def test_payment_classifiers_hold_their_quality(spark, medium):
    linear = models.classify_card_payment_linear(spark, medium).first()
    assert linear.auc >= 0.9 and linear.accuracy >= 0.85
    for row in models.classify_card_payment_trees(spark, medium).collect():
        assert row.auc >= 0.9 and row.accuracy >= 0.85, row


def test_total_amount_regressions_hold_their_quality(spark, medium):
    assert models.regress_total_amount(spark, medium).first().r2 >= 0.7
    assert all(r.r2 >= 0.7 for r in models.regress_total_amount_trees(spark, medium).collect())


def test_tuning_reports_every_setting(spark, small):
    rows = models.tune_total_amount_model(spark, small).collect()
    assert len({(r.reg_param, r.elastic_net) for r in rows}) == 6 and all(r.cv_rmse > 0 for r in rows)


def test_prediction_errors_match_sql(spark, small, odd):
    for root in (small, odd):
        assert_matches_sql(models.evaluate_total_predictions(spark, root), root, models.EVALUATE_TOTAL_PREDICTIONS_SQL, rel=1e-6)


def test_clusters_hold_every_trip(spark, small):
    from meterline.plans.trips import load_bronze
    trips = load_bronze(spark, small).dropna(subset=["trip_distance", "total_amount"]).count()
    sums = models.cluster_pickups(spark, small).groupBy("model").sum("trips").collect()
    assert len(sums) == 3 and all(r["sum(trips)"] == trips for r in sums)


def test_topics_and_vectors_cover_all_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").count()
    topics = models.document_topics(spark, small).collect()
    assert len(topics) == docs and all(len(r.topic_mixture) == 5 for r in topics)
    assert all(r.topic_mixture[r.top_topic] == max(r.topic_mixture) for r in topics)
    vectors = models.word_embeddings(spark, small).collect()
    assert len(vectors) == docs and np.isfinite([r.vector for r in vectors]).all()


def test_recommendations_are_ranked_by_score(spark, small):
    by_customer = defaultdict(list)
    for r in models.recommend_parts(spark, small).orderBy("customer", "rank").collect():
        by_customer[r.customer].append(r)
    assert by_customer
    for rows in by_customer.values():
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1)) and len({r.part for r in rows}) == len(rows)
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))


def _supports(baskets):
    counts = Counter()
    for items in baskets:
        counts.update(s for n in range(1, len(items) + 1) for s in combinations(sorted(items), n))
    return counts


def test_frequent_part_sets_match_counted_supports(spark, small):
    sql = "SELECT list(DISTINCT l_partkey) FROM lineitem WHERE l_partkey IS NOT NULL GROUP BY l_orderkey"
    want = {s: n for s, n in _supports(r[0] for r in duck(small).execute(sql).fetchall()).items() if n >= 3}
    assert {tuple(r["items"]): r.freq for r in models.frequent_part_sets(spark, small).collect()} == want


def test_brand_rules_match_counted_supports(spark, small):
    sql = """SELECT list(DISTINCT p_brand) FROM lineitem JOIN part ON l_partkey = p_partkey
             WHERE p_brand IS NOT NULL GROUP BY l_orderkey"""
    baskets = [r[0] for r in duck(small).execute(sql).fetchall()]
    counts, n, want = _supports(baskets), len(baskets), {}
    for items, both in counts.items():
        for one in items if len(items) > 1 else ():
            rest = tuple(i for i in items if i != one)
            if 100 * both >= n and 100 * both >= 15 * counts[rest]:
                want[rest, one] = (both / n, both / counts[rest], both / counts[rest] / (counts[one,] / n))
    got = {(tuple(r.antecedent), r.consequent): (r.support, r.confidence, r.lift)
           for r in models.brand_association_rules(spark, small).collect()}
    assert want and got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_frequent_event_sequences_match_counted_supports(spark, small):
    sql = """SELECT list(event_type ORDER BY ts, event_id) FROM events
             WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND ts IS NOT NULL GROUP BY user_id"""
    histories = [r[0] for r in duck(small).execute(sql).fetchall()]
    counts = Counter()
    for history in histories:
        found = {()}
        for event in history:
            found |= {s + (event,) for s in found if len(s) < 3}
        counts.update(found - {()})
    want = {s: n for s, n in counts.items() if 2 * n >= len(histories)}
    assert {tuple(r.sequence): r.freq for r in models.frequent_event_sequences(spark, small).collect()} == want


def test_document_near_duplicates_are_true_and_nearly_all(spark, small):
    con = duck(small)
    docs, items = ([(r[0], set(r[1].lower().split())) for r in con.execute(q).fetchall() if r[1]] for q in (
        "SELECT doc_id, text FROM documents", "SELECT item_id, text FROM benchmark"))
    want = {(d, i): 1 - len(a & b) / len(a | b) for d, a in docs for i, b in items if a and b and len(a & b) > 0.4 * len(a | b)}
    got = models.document_near_duplicates(spark, small).collect()
    assert len({(r.doc_id, r.item_id) for r in got}) == len(got) >= 0.9 * len(want)
    assert all(r.distance == pytest.approx(want[r.doc_id, r.item_id]) for r in got)


def test_embedding_near_pairs_are_true_and_mostly_found(spark, small):
    rows = duck(small).execute("SELECT vec_id, embedding FROM embeddings WHERE len(embedding) = 64").fetchall()
    rows = [r for r in rows if None not in r[1]]
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)
    a, b = np.triu_indices(len(ids), 1)
    distance = np.sqrt(((x[a] - x[b]) ** 2).sum(axis=1))
    near = np.flatnonzero(distance <= np.quantile(distance, 0.001) * (1 + 1e-9))
    want = {(min(ids[a[k]], ids[b[k]]), max(ids[a[k]], ids[b[k]])): distance[k] for k in near}
    got = models.embedding_near_pairs(spark, small).collect()
    assert len({(r.vec_a, r.vec_b) for r in got}) == len(got) >= 0.8 * len(want)
    assert all(r.distance == pytest.approx(want[r.vec_a, r.vec_b], abs=1e-5) for r in got)
