"""Neighbours in lists longer than a distance matrix is wide, on rows made up for the tests."""

from __future__ import annotations

import numpy as np

from meterline.operators import neighbors


def test_a_long_list_is_searched_in_narrow_matrices(monkeypatch):
    vectors, seen, pick = np.random.default_rng(6).standard_normal((90, 4)), [], np.argpartition
    monkeypatch.setattr(neighbors, "COLUMNS", 20, raising=False)
    monkeypatch.setattr(np, "argpartition", lambda table, *rest, **named: seen.append(table.shape[1]) or pick(table, *rest, **named))
    found = neighbors._closest(np.arange(90), vectors, np.arange(90), vectors, 2)
    apart = np.linalg.norm(vectors[:, None] - vectors, axis=2) + np.diag([np.inf] * 90)
    assert max(seen) <= 20
    assert found["other"].to_numpy().reshape(90, 2).tolist() == apart.argsort(axis=1)[:, :2].tolist()
